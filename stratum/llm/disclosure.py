"""Personal data, and terms that give it away.

Masking an address does little if a rare word in the same text occurs with that
address alone. So each term of a document that holds a protected entity is
weighed by how much about the entity stays unknown to who reads the term: the
entity's own information less what the two share over the corpus. No bit left
means that the term gives the entity away. Terms that leave too little are
masked too, wherever they occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.frames import keyed_texts, rows_to_batch, texts
from stratum.sources.io import materialize, read_table

KINDS = ("email", "ip", "card", "phone")
# These two pass over each run of letters or digits once. It is an entity if the rest follows, which is the group.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
#: Bits about an entity that must stay unknown to who reads a term: one bit is an even chance.
UNKNOWN_BITS = 1.0
#: Bits of the filter that finds most texts' terms not to be telling, and terms that a task counts before it hands them on.
FILTER_BITS, COUNTED = 1 << 25, 200_000
SIGNS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the personal data in a text, by kind and then by place."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    found += [("ip", *m.span()) for m in IP.finditer(text) if m[1] and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def readable(text: str, found: Sequence[tuple[str, int, int]]) -> str:
    """The text with blanks in place of its entities, so that all else keeps its place."""
    parts, at = [], 0
    for start, end in sorted((start, end) for _, start, end in found):
        if end > at:
            parts += [text[at:start], " " * (end - max(start, at))]
            at = end
    return "".join(parts) + text[at:]


def _joined(spans: Sequence[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def term_sightings(docs: DataFrame) -> DataFrame:
    """Two kinds of rows: a ``term`` with a part of its number of documents, and the ``entities`` and ``terms`` of a document."""
    names = pa.list_(pa.string())
    schema = pa.schema([("term", pa.string()), ("n", pa.int64()), ("entities", names), ("terms", names)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            rows = []
            for text in texts(batch):
                found = entities(text)
                terms = {t.lower() for t in set(TERM.findall(readable(text, found)))}
                counts.update(terms)
                if found:
                    rows.append((None, None, list({f"{kind}:{text[a:b].lower()}" for kind, a, b in found}), list(terms)))
            yield rows_to_batch(rows, schema)
            if len(counts) > COUNTED:
                yield rows_to_batch([(t, n, None, None) for t, n in counts.items()], schema)
                counts.clear()
        yield rows_to_batch([(t, n, None, None) for t, n in counts.items()], schema)

    return keyed_texts(docs).mapInArrow(read, "term string, n long, entities array<string>, terms array<string>")


def telling_terms(docs: DataFrame, unknown: float = UNKNOWN_BITS) -> DataFrame:
    """Every ``term`` that leaves no more than ``unknown`` bits about some entity.

    These are the bits of the share of a term's documents that hold the entity,
    so the bar is the same in a small and in a large corpus. Entities that occur
    in the same documents are weighed once.
    """
    sightings = materialize(term_sightings(docs).withColumn("row", F.monotonically_increasing_id()))
    held = sightings.select("row", F.explode("entities").alias("entity"))
    places = [F.bit_xor(F.xxhash64("row", F.lit(i))) for i in (0, 1)]
    same = held.groupBy("entity").agg(F.struct(*places).alias("places"), F.count("*").alias("with_entity"))
    groups = materialize(held.join(same, "entity").select("row", "places", "with_entity").distinct())
    most = groups.select(F.max("with_entity").alias("most"))

    def tells(both: str) -> Column:
        return F.col(both) >= 2.0**-unknown * F.col("with_term")

    term_docs = sightings.filter("term is not null").groupBy("term").agg(F.sum("n").alias("with_term"))
    # A term tells most if all documents with the entity have it; one that is too frequent even then needs no pairs.
    rare = term_docs.join(F.broadcast(most)).filter(tells("most"))
    met = sightings.select("row", F.explode("terms").alias("term")).join(rare, "term").join(groups, "row")
    pairs = met.filter(tells("with_entity")).groupBy("term", "places", "with_term")
    return pairs.agg(F.count("*").alias("both")).filter(tells("both")).select("term").distinct()


def term_filter(terms: DataFrame) -> bytes:
    """A bit for the checksum of each term; a term whose bit is not set is not among them."""
    bit = F.crc32(F.col("term").cast("binary")) % FILTER_BITS + 1
    parts = terms.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = bytearray(FILTER_BITS // 8)
    for part, some in parts.collect():
        bits[(part - 1) * len(some) : part * len(some)] = some
    return bytes(bits)


def entity_table(docs: DataFrame, bits: bytes) -> DataFrame:
    """Each document's entities, and the places of its terms that pass the filter."""
    counts = [(f"n_{k}", pa.int64()) for k in KINDS]
    place = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    terms = pa.list_(pa.struct([("term", pa.string()), ("places", pa.list_(place))]))
    schema = pa.schema([("doc_id", pa.int64()), *counts, ("base_sha256", pa.string()), ("base", pa.string()), ("terms", terms)])

    def passes(term: str) -> bool:
        bit = crc32(term.encode()) % FILTER_BITS
        return bool(bits[bit >> 3] >> (bit & 7) & 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch)):
                found = entities(text)
                rest = readable(text, found)
                places = {t: [] for t in set(TERM.findall(rest)) if passes(t.lower())}
                for m in TERM.finditer(rest) if places else ():
                    if m[0] in places:
                        places[m[0]].append({"start": m.start(), "end": m.end()})
                kinds, base = [k for k, _, _ in found], _joined(found)
                near = [{"term": t.lower(), "places": p} for t, p in places.items()]
                rows.append((doc_id, *map(kinds.count, KINDS), sha256(base.encode()).hexdigest(), base, near))
            yield rows_to_batch(rows, schema)

    return keyed_texts(docs).mapInArrow(
        find,
        f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, base string, "
        "terms array<struct<term: string, places: array<struct<start: long, end: long>>>>",
    )


def find_personal_data(docs: DataFrame, unknown: float = UNKNOWN_BITS) -> DataFrame:
    """One row for each document with the counts and places of its entities and telling terms.

    A null text counts as empty and has no spans; repeated rows and null ids
    give a row each; an empty table gives an empty result; other columns are
    ignored.
    """
    telling = materialize(telling_terms(docs, unknown))
    found = materialize(entity_table(docs, term_filter(telling)).withColumn("row", F.monotonically_increasing_id()))
    told = found.select("row", F.explode("terms").alias("t")).select("row", "t.*").join(telling, "term")
    terms = told.groupBy("row").agg(F.array_sort(F.flatten(F.collect_list("places"))).alias("told"))
    places = F.transform("told", lambda t: F.concat(F.lit("term:"), t["start"], F.lit(":"), t["end"]))
    spans = F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), places)
    return found.join(terms, "row", "left").select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", spans.alias("spans"))


def sanitise(text: str, spans: str) -> str:
    """The text with each span replaced by the sign of its kind; of overlapping spans the first counts."""
    places = sorted((int(s), int(e), kind) for kind, s, e in (span.split(":") for span in spans.split(",") if span))
    parts, at = [], 0
    for start, end, kind in places:
        if start >= at:
            parts += [text[at:start], SIGNS[kind]]
        at = max(at, end)
    return "".join(parts) + text[at:]


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data, and terms that give it away, in every text of ``documents``."""
    return find_personal_data(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
