"""Quality rules: repetition counts and a hashed n-gram likelihood ratio.

Two multinomials over hashed character trigrams are estimated: one from
documents known to be good, one from the whole corpus. A document's score is
the mean log ratio of the two over its trigrams, so long and short texts
compare alike. Documents scoring below a fixed threshold go, whatever their
share of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.frames import keyed_texts, rows_to_batch, utf8
from stratum.sources.io import read_table

BUCKETS = 1 << 14
#: Ids of good documents that the trusted multinomial is estimated from, at most.
TRUSTED_SAMPLE = 20_000
#: Mean log ratio below which a text is unlike the trusted ones.
THRESHOLD = -0.6
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

COUNTS = pa.schema([("bucket", pa.int32()), ("corpus", pa.int64()), ("trusted", pa.int64())])
VERDICTS = pa.schema(
    [("doc_id", pa.int64())]
    + [(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("log_ratio", pa.float64())]
)


def trigram_buckets(text: bytes) -> np.ndarray:
    """Hash bucket of every run of three bytes."""
    b = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, dtype=np.uint32)
    mixed = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
    return mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    seen, covered = Counter(runs), bytearray(len(words))
    for i, run in enumerate(runs):
        if seen[run] > 1:
            covered[i : i + window] = b"\1" * window
    return sum(covered)


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def judge(text: bytes, log_ratios: np.ndarray, threshold: float) -> tuple:
    """The counts of a text, whether the plain rules reject it, whether it stays, and its score."""
    counts = text_counts(text)
    failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
    grams = trigram_buckets(text)
    score = float(log_ratios[grams].mean()) if len(grams) else 0.0
    return (*counts, failed, not failed and score >= threshold, score)


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_SAMPLE) -> DataFrame:
    """Ids labelled good and not toxic: at most ``limit``, chosen by hash, so the choice is stable."""
    good = labels.filter("quality = 1 AND coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long")).distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def fit_log_ratios(docs: DataFrame, labels: DataFrame, limit: int = TRUSTED_SAMPLE) -> np.ndarray:
    """Log of trusted over corpus probability for each hash bucket, with add-one smoothing.

    The corpus side counts every document. Without trusted documents every ratio is 0.
    """
    trusted = F.broadcast(trusted_ids(labels, limit).withColumn("trusted", F.lit(True)))  # at most ``limit`` ids

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for text, good in zip(utf8(batch), batch.column(1).to_pylist()):
                found = np.bincount(trigram_buckets(text), minlength=BUCKETS)
                sums[0] += found
                if good:
                    sums[1] += found
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(sums[0][used]), pa.array(sums[1][used])], schema=COUNTS
        )

    rows = (
        keyed_texts(docs).join(trusted, "doc_id", "left").select("text", "trusted")
        .mapInArrow(count, "bucket int, corpus long, trusted long")
        .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
        .collect()  # one row for each hash bucket at most
    )
    sums = np.zeros((2, BUCKETS))
    for bucket, corpus, good in rows:
        sums[:, bucket] = corpus, good
    if not sums[1].any():
        return np.zeros(BUCKETS)
    smooth = np.log(sums + 1) - np.log(sums.sum(axis=1, keepdims=True) + BUCKETS)
    return smooth[1] - smooth[0]


def quality_verdicts(docs: DataFrame, log_ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row of counts and verdicts for each document.

    Null texts count as empty and are rejected for want of words; rows with a
    null or repeated ``doc_id`` are judged on their own like any other; an
    empty table gives an empty result; other columns are ignored.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            yield rows_to_batch([(i, *judge(t, log_ratios, threshold)) for i, t in zip(ids, utf8(batch))], VERDICTS)

    kinds = {pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double"}
    return keyed_texts(docs).mapInArrow(rate, ", ".join(f"{f.name} {kinds[f.type]}" for f in VERDICTS))


def _keeper(log_ratios: np.ndarray, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([judge(t, log_ratios, threshold)[6] for t in utf8(batch)], type=pa.bool_()))

    return keep


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.mapInArrow(_keeper(fit_log_ratios(docs, labels), threshold), docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts for every document of the ``documents`` table, with ``labels`` naming the good ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    return quality_verdicts(docs, fit_log_ratios(docs, labels))
