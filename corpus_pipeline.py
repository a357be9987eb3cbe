"""The training corpus from raw documents, in stages that can be rerun one by one.

Each stage reads what the one before it kept, as Parquet, and returns the
documents that stay with all their columns; the last one returns their places
in the training sequences.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from stratum.llm.exact_dedup import drop_copies
from stratum.llm.near_dups import keep_one_of_each
from stratum.llm.packing import pack_documents
from stratum.llm.quality import keep_good_documents
from stratum.llm.secrets import mask_secrets
from stratum.llm.tokens import read_vocabulary, vocabulary_path
from stratum.sources.io import read_table, shared_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Bytes of rows that a task hands to Python at once. Executors and their Python workers keep memory of that size from stage to stage.
BATCH_BYTES = "2m"


def in_small_batches(stage: Stage) -> Stage:
    """The stage, after setting the session to hand rows to Python in batches of ``BATCH_BYTES``.

    The setting stays, because a stage's result is computed when it is written.
    """

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return bounded


@in_small_batches
def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with ``labels`` naming good ones to compare with."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality", "toxic"]))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


@in_small_batches
def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent or more of its 5-word shingles."""
    return keep_one_of_each(docs, size=5, percent=80)


@in_small_batches
def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return mask_secrets(docs)


@in_small_batches
def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return pack_documents(docs, read_vocabulary(vocabulary_path()))


STAGES = [
    ("quality", quality),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; each stage's result is stored in the shared folder."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
