"""Quality, secrets, personal data, URLs, shards, tokens and packing on small made-up inputs.

All credentials and personal data below are invented for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import disclosure, hash_ring, packing, quality, sampled_pieces, secrets, token_files, url_rules
from stratum.llm.tokens import WordTokens, read_vocabulary, vocabulary_path
from stratum.llm.wavelet import WaveletMatrix

ODD = [(1, "Plain words, and more."), (2, None), (3, ""), (4, "ünï çödé ▁ 漢字 🙂\tx"), (None, "no id"), (5, "twice"), (5, "twice"), (6, "lang " * 9000)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(*r, "x", 1) for r in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, length int")


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(vocabulary_path())


def test_text_counts():
    text = b"a b c d e\na b c d e\n\n# x\xc2\xa0y\n \n"
    assert quality.text_counts(text) == (12, 14, 1, 1, 10)
    assert quality.text_counts(b"") == (0, 0, 0, 0, 0)


def test_quality_separates_held_out_documents(spark):
    rng = random.Random(1)
    words = ["river", "stone", "walks", "under", "quiet", "morning", "light", "and", "then", "hills"]
    texts = [" ".join(rng.choices(words, k=80)) + f" {i}" for i in range(60)]
    rows = [(i, t if i % 3 else re.sub(" ", "%%% &&", t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(30)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good_documents(docs, labels).collect()}
    assert kept == {i for i in range(60) if i % 3}


def test_quality_of_odd_rows(spark, odd):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = quality.quality_verdicts(odd, quality.fit_log_ratios(odd, none)).collect()
    assert len(rows) == len(ODD) and not any(r.kept for r in rows)
    assert quality.quality_verdicts(odd.limit(0), np.zeros(quality.BUCKETS)).count() == 0


def window_entropy(word, width=secrets.WIDTH):
    best = 0.0
    for i in range(len(word) - width + 1):
        shares = np.unique(list(word[i : i + width]), return_counts=True)[1] / width
        best = max(best, float(-(shares * np.log2(shares)).sum()))
    return best


def test_incremental_entropy_equals_direct_entropy():
    rng = random.Random(5)
    for _ in range(200):
        word = "".join(rng.choices("0123456789abcdef"[: rng.randrange(4, 17)], k=rng.randrange(20, 50)))
        bar = rng.uniform(1.5, 4)
        classes = any("a" <= c for c in word) and all(
            any(c.isdigit() for c in word[i : i + 20]) and any(c >= "a" for c in word[i : i + 20]) for i in range(len(word) - 19)
        )
        if classes and abs(window_entropy(word) - bar) > 1e-9:
            assert secrets.random_looking(word, bars={"hex": bar, "mixed": 9}) == (window_entropy(word) >= bar)


@pytest.mark.parametrize(
    "word",
    ["9C41F7A2E05BD83610AF", "K7QZ2MXW5RTB3HVN6JPD", "k8qz1mxw5rtb0hvn9jpd", "q7ZxP2mK9vLw4TnB8sRd", "9c41F7a2E05bD83610Af"],
)
def test_random_strings_of_every_class_are_found(word):
    """The strings are made up for the test."""
    text = f"see {word} there"
    assert secrets.scan(text.encode(), []) == ([], [(4, "entropy", 24)])


def test_words_with_digits_are_not_random():
    for word in ("internationalisation2", "CHAPTER-12-OF-THE-LONG-BOOK", "a-walk-in-the-hills-2019", "0000000000000000000A"):
        assert not secrets.random_looking(word)


def test_random_strings_are_masked_whole_beside_known_patterns():
    """The credentials are made up for the test."""
    pair = "AKIA" + "Q2" * 8 + "/" + "q7ZxP2mK9vLw4TnB8sRd" * 2
    around_hex = "Zq9XvTk2LmWb7RsYp4Hd" + "0f3a" * 6 + "Gn5"
    for word, kind in ((pair, "access"), (around_hex, "hex")):
        known, added = secrets.scan(f"a {word} b".encode(), [])
        assert [k for _, k, _ in known] == [kind] and added == [(2, "entropy", 2 + len(word))]
        assert secrets.mask(f"a {word} b", known + added) == "a [SECRET] b"
    known, added = secrets.scan(f"token={around_hex} {'0f3a' * 6}".encode(), [])
    assert [k for _, k, _ in known] == ["assign", "hex", "hex"] and not added


def test_secrets_are_found_and_masked(spark):
    random_string = "q7ZxP2mK9vLw4TnB8sRd"
    rows = [
        (1, 'é Password = "hunter22" ok'), (2, "token: abc"), (3, "AKIA" + "Q2" * 8), (4, "0f" * 12),
        (5, f"key {random_string} end"), (6, f"sha256-{random_string}"), (7, "ordinary" * 4), (8, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    found = {r.doc_id: r.spans for r in secrets.find_secrets(docs).collect()}
    assert found == {1: "assign:2:22", 2: "", 3: "access:0:20", 4: "hex:0:24", 5: "entropy:4:24", 6: "", 7: "", 8: ""}
    clean = {r.doc_id: (r.text, r.n_chars) for r in secrets.mask_secrets(docs).collect()}
    assert clean[5] == ("key [SECRET] end", 16) and clean[7] == ("ordinary" * 4, 32) and clean[8] == (None, None)


def test_personal_data_and_telling_terms(spark, odd):
    text = "mail a.b@c.example.org, 10.0.0.256 10.0.0.25; 4111 1111 1111 1111 or +44 20 7946 0000 12"
    kinds = [(k, text[a:b]) for k, a, b in disclosure.entities(text)]
    assert kinds == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0000 12"),
    ]
    rows = [(i, f"{'abcdefgh'[i % 8] * 5} zanzibar joe@x.example the {'stuvwxyz'[i % 8] * 5}") for i in range(6)]
    rows += [(i, f"the usual words {' '.join(c * 5 for c in 'abcdefghstuvwxyz')} without anyone") for i in range(6, 60)]
    found = {r.doc_id: r.spans for r in disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == "email:15:28,term:6:14" and found[30] == ""
    assert disclosure.sanitise(rows[0][1], found[0]) == "aaaaa [TERM] [EMAIL] the sssss"
    assert disclosure.find_personal_data(odd).count() == len(ODD)
    assert disclosure.find_personal_data(odd.limit(0)).count() == 0


def plain_entities(text):
    """The same patterns, tried from every character."""
    email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    return [("email", *s) for s in email] + [("ip", *s) for s in ip]


def test_entities_are_found_in_one_pass():
    """The strings are made up for the test."""
    rng = random.Random(6)
    for _ in range(4000):
        text = "".join(rng.choices("a1.@_-2 %", k=rng.randrange(30)))
        assert [e for e in disclosure.entities(text) if e[0] in ("email", "ip")] == plain_entities(text), text
    start = time.process_time()
    for text in ("7" * 1_000_000, "a" * 1_000_000 + " @", "a@" + "b" * 1_000_000, "1." * 500_000, "+1" + "(" * 1_000_000):
        disclosure.entities(text)
    assert time.process_time() - start < 5


def test_terms_tell_about_entities_seen_once(spark):
    """The address and the name are made up for the test."""
    usual = "the usual words without anyone"
    far = f"Quorvex wrote {usual * 20} joe@x.example and quorvex left"
    rows = [(0, far), (1, f"{usual} but quorvex"), *((i, usual) for i in range(2, 400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in disclosure.find_personal_data(docs).collect()}
    clean = {i: disclosure.sanitise(text, found[i]) for i, text in rows}
    assert "quorvex" not in clean[0].lower() and clean[0].count("[TERM]") >= 2 and clean[0].count("usual") == 20
    assert clean[1] == f"{usual} but [TERM]"
    assert all(clean[i] == usual for i in range(2, 400))


def test_urls(spark):
    bad = [(f"https://spam.example.org/win/{i}?ref=1", True) for i in range(20)]
    good = [(f"https://spam.example.org/read/{i}", False) for i in range(40)] + [("http://a.example.org/win/1", False)] * 30
    labelled = spark.createDataFrame(bad + good, "url string, bad boolean")
    urls = [
        "x://WWW.Example.com/en/1?q", "http://example.com/en/", "http://m.example.com/fr", "http://a.net/es/2", "http://notnet/es/",
        "https://spam.example.org/win/99?ref=2", "https://spam.example.org/read/9", None, "no scheme", "http://example.com",
    ]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.url_verdicts(pages, labelled).collect()}
    assert found[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[1][2:] == ("example.com/en/", "block") and found[2][2:] == ("com/", "allow") and found[3][2:] == ("net/es/", "block")
    assert found[4][2:] == (None, "allow") and found[5][2:] == (None, "block") and found[6][2:] == (None, "allow")
    assert found[7] == found[8] == ("", "", None, "allow") and found[9] == ("example.com", "", None, "allow")
    assert url_rules.url_verdicts(pages, labelled.limit(0)).count() == len(urls)


def test_url_rules_need_a_number_of_urls_and_more_than_chance(spark):
    good = [(f"http://good{i % 50}.example.org/{i}", False) for i in range(12000)]
    bad = [(f"http://bad.example.net/{i}", True) for i in range(15)] + [("http://few.example.net/1", True)] * 3
    found = url_rules.mine_rules(spark.createDataFrame(good + bad, "url string, bad boolean")).collect()
    tokens = {t for r in found for t in r.tokens}
    assert "host=bad.example.net" in tokens or "host=example.net" in tokens
    assert "host=few.example.net" not in tokens
    mostly = [(f"http://a.example.org/{i}", i % 10 < 7) for i in range(400)] + [(f"http://b.example.org/{i}", i % 10 < 6) for i in range(400)]
    assert not url_rules.mine_rules(spark.createDataFrame(mostly, "url string, bad boolean")).collect()


def test_shards_are_even_and_few_documents_move(spark, odd):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    rows = hash_ring.assign_shards(docs, 7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [428] * 3 + [429] * 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    few, more = ({r.doc_id: r.shard for r in hash_ring.assign_shards(docs, n, slack=0.25).collect()} for n in (10, 11))
    assert sum(few[i] != more[i] for i in few) < 0.25 * len(few)
    assert sorted(r.size for r in hash_ring.assign_shards(odd, 3).collect()) == sorted(8 + len((t or "").encode()) for _, t in ODD)
    assert hash_ring.assign_shards(odd.limit(0), 3).count() == 0


def test_wavelet_matrix_answers_like_the_plain_sequence():
    values = np.random.default_rng(2).integers(0, 40, 3001).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, 6).to_bytes())
    assert (matrix.values() == values).all() and [matrix[i] for i in range(0, 3001, 97)] == values[::97].tolist()
    for value in (0, 7, 39, 63):
        places = np.flatnonzero(values == value)
        assert matrix.rank(value) == len(places) and matrix.rank(value, 1000) == (places < 1000).sum()
        assert [matrix.select(value, k) for k in range(0, len(places), 9)] == places[::9].tolist()
    assert len(WaveletMatrix.from_bytes(WaveletMatrix.build(values[:0], 6).to_bytes()).values()) == 0


@cache
def plain_tokenizer(vocabulary):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)


def plain_ids(vocabulary, text, end):
    return plain_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids + [end]


def checksum(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_letters_before_signs_have_the_tokenizers_ids(vocabulary):
    tokens = WordTokens(vocabulary)
    pieces = [f"{before}{chr(c)}{sign}" for c in range(0x3000) if chr(c).isalpha() for before in ("", "ab") for sign in ".,"]
    wrong = [p for p in pieces if tokens.encode(p) != np.array(plain_ids(vocabulary, p, 0)[:-1], dtype="<u4").tobytes()]
    assert not wrong


def test_token_files_hold_the_tokenizers_ids(odd, vocabulary):
    expected = sorted((len(i), checksum(i)) for i in (plain_ids(vocabulary, t, 1) for _, t in ODD))
    rows = token_files.store_tokens(odd, vocabulary).orderBy("start").collect()
    assert sorted((r.n_tokens, r.ids_crc32) for r in rows) == expected
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 5, 6]
    assert token_files.store_tokens(odd.limit(0), vocabulary).count() == 0


def test_packing_is_whole_and_tight(odd, vocabulary):
    rows = packing.pack_documents(odd, vocabulary, capacity=64).collect()
    expected = []
    for doc_id, text in ODD:
        ids = plain_ids(vocabulary, text, 0)
        expected += [(doc_id or -1, k, at, len(ids[at : at + 64]), checksum(ids[at : at + 64])) for k, at in enumerate(range(0, len(ids), 64))]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    assert packing.pack_documents(odd.limit(0), vocabulary).count() == 0


def test_plan_fills_sequences_without_gaps():
    rng = random.Random(4)
    histogram = {n: rng.randrange(30) for n in range(1, 101)}
    sequences = {}
    for length, low, high, first, offset in packing.plan_sequences(histogram, 100):
        for k in range(high - low):
            sequences.setdefault(first + k, []).append((offset, length))
    placed = [length for pieces in sequences.values() for _, length in pieces]
    assert {n: placed.count(n) for n in histogram} == histogram
    for pieces in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(pieces), sorted(pieces)[1:])) and sum(n for _, n in pieces) <= 100
    assert len(sequences) <= 1.15 * sum(placed) / 100 + 1


def test_sampled_pieces_are_lossless_and_repeatable(odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], sampled_pieces.MODEL), "rb") as file:
        model = file.read()
    first, second = (sampled_pieces.sample_pieces(odd, model).orderBy("doc_id", "ids_crc32").collect() for _ in range(2))
    assert first == second and all(r.lossless for r in first) and len(first) == len(ODD)
    assert sampled_pieces.sample_pieces(odd, model, seed=1).agg(F.sum("ids_crc32")).first()[0] != sum(r.ids_crc32 for r in first)


def ways_of(weights, word):
    """Weight of every way to cut a word into pieces."""
    if not word:
        return {(): 1.0}
    return {
        (word[:k], *rest): weights[word[:k]] * w
        for k in range(1, len(word) + 1) if word[:k] in weights for rest, w in ways_of(weights, word[k:]).items()
    }


def test_samples_follow_the_lattice_weights():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], sampled_pieces.MODEL), "rb") as file:
        lattice = sampled_pieces.PieceLattice(file.read())
    weights, n = {piece: float(np.exp(lattice.weights[i])) for piece, i in lattice.pieces.items()}, 6000
    found = lattice.sample(["the hills and"] * n, [str(k) for k in range(n)])
    cuts = [tuple(lattice.texts[i].decode() for i in ids.tolist()) for ids in found]
    for word in ("the", " hills", " and"):
        ways = ways_of(weights, word.replace(" ", sampled_pieces.SPACE))
        seen = Counter(next(cut[i:j] for i in range(len(cut)) for j in range(i + 1, len(cut) + 1) if "".join(cut[i:j]) == word) for cut in cuts)
        for way, weight in ways.items():
            share = seen[tuple(p.replace(sampled_pieces.SPACE, " ") for p in way)] / n
            assert abs(share - weight / sum(ways.values())) < 0.03


def test_samples_do_not_depend_on_what_is_read_together():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], sampled_pieces.MODEL), "rb") as file:
        lattice = sampled_pieces.PieceLattice(file.read(), limit=50)
    documents = [t or "" for _, t in ODD] + ["x" * 3000, "  ", " a"]
    keys = [str(k) for k in range(len(documents))]
    together = lattice.sample(documents, keys)
    for text, key, ids in zip(documents, keys, together):
        assert lattice.sample([text], [key])[0].tolist() == ids.tolist() and lattice.decode(ids) == text


def test_pieces_are_found_at_every_place_longest_first():
    pieces = {p: i for i, p in enumerate(["a", "b", "ab", "ba", "bab", "aba", "漢", "a漢"])}
    text = "ababx\ud801bab漢a漢"
    ends, numbers = sampled_pieces.PieceTrie(pieces).find(text)
    expected = [(end, pieces[text[start : end + 1]]) for end in range(len(text)) for start in range(end + 1) if text[start : end + 1] in pieces]
    assert [*zip(ends.tolist(), numbers.tolist())] == expected
