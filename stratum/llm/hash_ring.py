"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Documents hash onto a ring of cells, and each shard owns many points of it. A
document belongs to the first point at or after its cell; once that shard is
full, it goes on clockwise to the next shard with room. Loads are planned on
the number of documents in each cell, which is bounded by the ring and not by
the corpus; Spark then gives each document its place by its rank in its cell.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.frames import keyed_texts
from stratum.sources.io import materialize, read_table

CELL_BITS = 14
POINTS = 64
#: What each document adds to the bytes of its text.
RECORD_BYTES = 8


def ring_points(shards: int, points: int = POINTS, cell_bits: int = CELL_BITS) -> list[tuple[int, int]]:
    """Cell and shard of every virtual node, in ring order."""

    def cell(shard: int, point: int) -> int:
        digest = blake2b(f"{shard}:{point}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") >> (64 - cell_bits)

    return sorted((cell(s, p), s) for s in range(shards) for p in range(points))


def capacities(total: int, shards: int, slack: float = 0.0) -> list[int]:
    """The most documents each shard takes; without slack they add up to all documents."""
    if slack:
        return [-int(-(1 + slack) * total // shards)] * shards
    return [total // shards + (s < total % shards) for s in range(shards)]


def plan_ring(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, end rank, shard, first slot) for the documents of each cell.

    Documents at home come first, so overflow from elsewhere never displaces them.
    """
    ring = ring_points(shards)
    room, filled = capacities(sum(counts.values()), shards, slack), [0] * shards
    plan, overflow, at = [], [], 0

    def place(cell: int, low: int, high: int, shard: int) -> int:
        taken = min(high - low, room[shard] - filled[shard])
        if taken:
            plan.append((cell, low, low + taken, shard, filled[shard]))
            filled[shard] += taken
        return low + taken

    for cell in sorted(counts):
        while at < len(ring) and ring[at][0] < cell:
            at += 1
        low = place(cell, 0, counts[cell], ring[at % len(ring)][1])
        if low < counts[cell]:
            overflow.append((cell, low, at % len(ring)))
    for cell, low, point in overflow:
        while low < counts[cell]:
            point = (point + 1) % len(ring)
            low = place(cell, low, counts[cell], ring[point][1])
    return plan


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    Without ``slack`` the shards' counts differ by one at most; with it, a
    shard takes up to that share above the mean and fewer documents move when
    shards are added. A null id is placed by its text, a null text weighs no
    bytes, repeated rows get a slot each, and equal ids are ordered by their
    row. An empty table gives an empty result; other columns are ignored.
    """
    ring_hash = F.xxhash64(F.coalesce(F.col("doc_id"), F.xxhash64("text")))
    text = F.coalesce("text", F.lit(""))
    rows = keyed_texts(docs).select(
        "doc_id", (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        ring_hash.alias("place"), F.shiftrightunsigned(ring_hash, 64 - CELL_BITS).alias("cell"),
    )
    rows = materialize(rows)
    counts = dict(rows.groupBy("cell").count().collect())  # a row for each cell of the ring at most
    plan = docs.sparkSession.createDataFrame(
        plan_ring(counts, shards, slack), "cell long, low long, high long, shard int, first long"
    )
    order = Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    # The plan has a row for each cell, and one more for each shard that fills up.
    placed = ranked.join(F.broadcast(plan), "cell").filter("low <= rank AND rank < high")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("rank") - F.col("low")).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All ``documents`` in 24 shards whose counts differ by one at most."""
    placed = assign_shards(read_table(spark, data_dir, "documents", ["doc_id", "text"]), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
