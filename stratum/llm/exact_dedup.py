"""Exact copies of texts through streaming keyed state.

A fingerprint log (digest, document id and place of each row) feeds a
Structured Streaming aggregation. Its state, held on disk by RocksDB and never
expired, keeps for each digest the largest id seen, where that row's content
lies (file and row), and how often the digest came. More fingerprints can be
appended to the log later; the state goes on from where it was.

A digest alone does not make two texts equal: where one came more than once, the
rows are also grouped by their full bytes, and digests that stand for several
texts are settled by the texts. Texts whose digest came once are not moved.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.frames import free_name
from stratum.sources.io import materialize, shared_dir, table_path

#: State on disk; its files take the room they need instead of being allocated ahead, as there are many small ones.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
PLACE = ("file_path", "row_index")
#: The map of repeated digests: bits in one chunk, and most chunks there can be.
CHUNK_BITS, MAP_CHUNKS = 1 << 15, 1 << 14


def normalised(text: str) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.length(value) == F.octet_length(value)
    return F.when(ascii_only, F.lower(value)).otherwise(
        F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def fingerprints(docs: DataFrame, digest=text_digest) -> DataFrame:
    """Digest, id and place of every row of a file-backed table."""
    return docs.select(
        digest(normalised("text")).alias("digest"),
        F.col("doc_id").cast("long").alias("doc_id"),
        *(F.col(f"_metadata.{c}").alias(c) for c in PLACE),
    )


def update_state(spark: SparkSession, log_dir: str, state_dir: str) -> DataFrame:
    """Feed the fingerprints that are new in ``log_dir`` to the state, and return the state.

    One row for each digest: ``keeper`` (id and place of the row with the
    largest id) and ``group_size``.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        log = spark.readStream.schema(spark.read.parquet(log_dir).schema).parquet(log_dir)
        state = log.groupBy("digest").agg(
            F.max(F.struct("doc_id", *PLACE)).alias("keeper"), F.count("*").alias("group_size")
        )
        query = (
            state.writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", state_dir).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        stored = spark.read.format("statestore").load(state_dir)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return stored.select("key.digest", F.col("value.max").alias("keeper"), F.col("value.count").alias("group_size"))


def possible_copies(docs: DataFrame, repeated: DataFrame, digest=text_digest) -> DataFrame:
    """``digest`` and normalised ``text`` of all rows whose digest is in ``repeated``, and of few others.

    A bitmap of hashed digests goes to every task, so most texts that occur once
    are left out where they are read. It has 16 bits a digest, 64 MB at most;
    when it is full, more single texts pass, which costs work but no results.
    """
    chunks = min(MAP_CHUNKS, max(1, 16 * repeated.count() // CHUNK_BITS + 1))
    at = F.pmod(F.xxhash64("digest"), F.lit(chunks * CHUNK_BITS))
    chunk, bit = F.floor(at / CHUNK_BITS).alias("chunk"), F.pmod(at, F.lit(CHUNK_BITS))
    bitmap = repeated.groupBy(chunk).agg(F.bitmap_construct_agg(bit).alias("bits"))
    text = normalised("text")
    rows = docs.select(digest(text).alias("digest"), text.alias("text")).select("*", chunk, bit.alias("bit"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    is_set = F.expr("bit % 8").cast("int")
    found = rows.join(F.broadcast(bitmap), "chunk").where(F.floor(byte / F.pow(F.lit(2), is_set)) % 2 == 1)
    return found.select("digest", "text")


def ambiguous_digests(docs: DataFrame, repeated: DataFrame, digest=text_digest) -> DataFrame:
    """Which of the ``repeated`` digests several different texts share, by comparing full bytes.

    Copies collapse before the shuffle, so a text held by a third of all rows
    moves once for each task that read it.
    """
    different = possible_copies(docs, repeated, digest).groupBy("digest", "text").agg(F.count("*"))
    return different.groupBy("digest").agg(F.count("*").alias("texts")).filter("texts > 1").select("digest")


def copy_groups(docs: DataFrame, digest=text_digest) -> DataFrame:
    """Each row's place, id, digest, group size, and the place and id of the row that stays.

    ``docs`` must be read from files, since rows are located by file and row
    index. Texts are equal when identical after lower-casing A-Z; null equals
    the empty text. The row with the largest id stays; a null id is smaller
    than any other, and the place decides between repeated ids, so exactly one
    row of a group stays. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    base = f"{shared_dir(spark)}/exact-dedup/{uuid.uuid4().hex}"
    fingerprints(docs, digest).write.parquet(f"{base}/log")
    log = spark.read.parquet(f"{base}/log")
    state = update_state(spark, f"{base}/log", f"{base}/state")
    repeated = state.filter("group_size > 1").select("digest")
    ambiguous = materialize(ambiguous_digests(docs, repeated, digest))
    groups = log.join(state, "digest")
    if not ambiguous.isEmpty():
        text = normalised("text")
        shared = docs.select(
            digest(text).alias("digest"), text.alias("text"), F.col("doc_id").cast("long").alias("doc_id"),
            *(F.col(f"_metadata.{c}").alias(c) for c in PLACE),
        ).join(ambiguous, "digest", "left_semi")
        keepers = shared.groupBy("digest", "text").agg(
            F.max(F.struct("doc_id", *PLACE)).alias("keeper"), F.count("*").alias("group_size")
        )
        settled = shared.join(keepers, ["digest", "text"]).select(groups.columns)
        groups = groups.join(ambiguous, "digest", "left_anti").unionByName(settled)
    same_place = [F.col(c) == F.col(f"keeper.{c}") for c in PLACE]
    return groups.select(
        *PLACE, "doc_id", "digest", "group_size", F.col("keeper.doc_id").alias("keep_id"),
        (same_place[0] & same_place[1]).alias("kept"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns. ``docs`` must be read from files."""
    dropped = copy_groups(docs).filter("NOT kept")
    names = {c: free_name(docs, f"dropped_{c}") for c in PLACE}
    dropped = dropped.select(*(F.col(c).alias(n) for c, n in names.items()))
    match = [F.col(f"_metadata.{c}") == F.col(n) for c, n in names.items()]
    return docs.join(dropped, match, "left_anti")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every row of ``documents``: which copy of its text stays, and how many there are."""
    groups = copy_groups(spark.read.parquet(table_path(data_dir, "documents")))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
