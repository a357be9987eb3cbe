"""Documents packed into training sequences of a fixed number of tokens.

Lengths are whole numbers up to the sequence length, so the packing is planned
on their histogram, whose size does not depend on the corpus, and Spark gives
each piece its place by its rank among pieces of the same length. Pieces longer
than a third of a sequence go first: no more than two fit together, and each
takes the largest partner that fits. Shorter pieces then fill the gaps, the
longest first, each into the smallest gap that holds it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.frames import keyed_texts, rows_to_batch, texts
from stratum.llm.tokens import WordTokens, read_vocabulary, vocabulary_path
from stratum.sources.io import materialize, read_table

CAPACITY = 2048
#: Pieces of one length are ranked in so many parts.
PARTS = 64
END = 0
PIECES = pa.schema(
    [("doc_id", pa.int64()), ("row", pa.int64()), ("piece", pa.int32())]
    + [(c, pa.int64()) for c in ("start", "length", "ids_crc32")]
)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of at most ``capacity``: length, start and checksum."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, last = WordTokens(vocabulary), end.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, row, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), texts(batch)):
                ids = tokens.encode(text) + last
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield rows_to_batch(rows, PIECES)

    numbered = keyed_texts(docs).withColumn("row", F.monotonically_increasing_id())
    return numbered.mapInArrow(cut, "doc_id long, row long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: (length, first rank, end rank, first sequence, offset), one piece to each sequence in turn."""
    left = {length: n for length, n in histogram.items() if n}
    ranked = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of (first sequence, number of sequences)
    plan, opened = [], 0

    def place(length: int, first: int, count: int, free: int) -> None:
        plan.append((length, ranked[length], ranked[length] + count, first, capacity - free))
        ranked[length] += count
        left[length] -= count

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            free = capacity - length
            partner = next((p for p in large if p <= min(free, length) and left[p] > (p == length)), None)
            count = left[length]
            if partner is not None:
                count = left[length] // 2 if partner == length else min(count, left[partner])
            place(length, opened, count, capacity)
            if partner is not None:
                place(partner, opened, count, free)
                free -= partner
            gaps.setdefault(free, []).append((opened, count))
            opened += count
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            free = next((g for g in range(length, capacity + 1) if gaps.get(g)), None)
            if free is None:
                free, count = capacity, -(-left[length] // (capacity // length))
                gaps[free] = [(opened, count)]
                opened += count
            first, count = gaps[free].pop()
            used = min(count, left[length])
            if used < count:
                gaps[free].append((first + used, count - used))
            place(length, first, used, free)
            gaps.setdefault(free - length, []).append((first, used))
    return plan


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = END
) -> DataFrame:
    """The place of every piece of every document: ``sequence_id`` and ``offset``.

    A null or empty text is its end id alone; a text longer than ``capacity`` is
    cut, and only its last piece may be shorter. Repeated rows and null ids are
    packed like any other row; equal lengths are told apart by their row, so
    ties don't matter. An empty table gives an empty result; other columns are
    ignored.
    """
    pieces = materialize(token_pieces(docs, vocabulary, capacity, end))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(PARTS)))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = dict(sizes.groupBy("length").agg(F.sum("n")).collect())  # a row for each length up to the capacity
    plan = docs.sparkSession.createDataFrame(
        plan_sequences(histogram, capacity), "length long, low long, high long, first long, offset long"
    )
    own = Window.partitionBy("length", "part").orderBy("row", "piece")
    ranked = pieces.withColumn("nth", F.row_number().over(own) - 1)
    ranked = ranked.join(F.broadcast(before), ["length", "part"])  # at most capacity x PARTS rows
    ranked = ranked.withColumn("rank", F.col("before") + F.col("nth"))
    # The plan's size is bounded by the capacity, whatever the number of pieces.
    placed = ranked.join(F.broadcast(plan), "length").filter("low <= rank AND rank < high")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    vocabulary = read_vocabulary(vocabulary_file or vocabulary_path())
    return pack_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), vocabulary)
