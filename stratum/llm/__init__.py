"""Operators that prepare web-scale text for training language models.

Each module holds one operator with its own general interface and a thin
query over the tables of a data folder:

- ``exact_dedup``   copies of a text found through streaming keyed state
- ``url_rules``     association rules over URL tokens, and listed URL rules
- ``disclosure``    personal data, and terms that give it away
- ``hash_ring``     bounded-load consistent hashing into shards
- ``token_files``   token ids stored as wavelet matrices
- ``packing``       documents packed into fixed-length training sequences
- ``quality``       repetition rules and an n-gram likelihood ratio
- ``near_dups``     exact Jaccard join of word shingles
- ``sampled_pieces`` reproducible sampled subword segmentation
- ``secrets``       credentials found by pattern and by entropy
- ``prefix_trie``   conversations that begin alike, as a trie
- ``turn_repair``   broken conversations and their cheapest repairs
- ``source_mix``    overlapping sources mixed to target weights
"""
