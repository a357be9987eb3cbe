"""Streaming monitors of model scores: per model and UTC day, counts, flagged share, mean score, positive rate.

``run_score_monitor`` keeps running totals of every day in Spark's state: a
late row still lands in its day, and state grows with the number of days.

``run_bounded_score_monitor`` is for streams that never end. A day is finished
once scores from a day after its end have been seen. Only unfinished days are
carried from batch to batch; a finished one is written out and forgotten. Rows
that come later than that are written as a correction, and totals add up on
reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import nan_to_null
from ..sources.io import shared_dir
from .tables import add_batch, is_written, read_batches

DAY_SECONDS = 86400
#: A day is finished when scores so much younger than its end have been seen.
LATENESS_SECONDS = DAY_SECONDS
MEASURES = ["n_rows", "n_flagged", "mean_score", "pos_rate"]
RESULT_SCHEMA = "model string, day date, n_rows bigint, n_flagged bigint, mean_score double, pos_rate double"
SUMS = ["n_rows", "n_flagged", "n_scores", "sum_scores", "n_labels", "sum_labels"]
SUMS_SCHEMA = (
    "model string, day date, n_rows bigint, n_flagged bigint, n_scores bigint, sum_scores double, n_labels bigint, "
    "sum_labels double, seen_until bigint, is_open boolean"
)


def score_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the tables named ``risk_scores*.parquet``, each one file or a folder of part files."""
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/risk_scores.parquet").schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir.rstrip('/')}/risk_scores*.parquet")


def utc_day() -> Column:
    """UTC calendar day of ``scored_at``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col("scored_at")) / DAY_SECONDS).cast("int")).alias("day")


def day_totals(scores: DataFrame) -> DataFrame:
    score = nan_to_null("score")
    return scores.groupBy("model", utc_day()).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(score >= 0.5).alias("n_flagged"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col("y_true").cast("double")).alias("pos_rate"),
    )


def run_score_monitor(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Process all rows available now (resuming from ``state_dir``) and return the result table."""
    table_dir = f"{state_dir.rstrip('/')}/table"
    query = (
        day_totals(score_stream(spark, data_dir))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .foreachBatch(lambda batch, number: add_batch(batch, number, table_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    newest = F.max_by(F.struct(*MEASURES), "batch").alias("newest")
    return read_batches(spark, table_dir, RESULT_SCHEMA).groupBy("model", "day").agg(newest).select("model", "day", "newest.*")


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per model and day totals after the score stream has been consumed."""
    state = f"{shared_dir(spark)}/streams/score_monitor-{uuid.uuid4().hex[:10]}"
    return run_score_monitor(spark, data_dir, state)


def _finished(seen_until: Column) -> Column:
    """Whether a day's end lies the allowed lateness or more before the youngest score seen."""
    return (F.unix_date("day").cast("long") + 1) * DAY_SECONDS <= seen_until - LATENESS_SECONDS


def carry_open_days(batch: DataFrame, number: int, table_dir: str) -> None:
    """Add a batch's rows to the days still open, and write those that it finishes.

    What is written are sums: of open days as they stand now, and of finished
    days. Rows for a day that was finished earlier give it one more finished row.
    """
    spark = batch.sparkSession
    if is_written(spark, table_dir, number) or batch.isEmpty():
        return
    score, label = nan_to_null("score"), F.col("y_true").cast("double")
    new = batch.groupBy("model", utc_day()).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(score >= 0.5).alias("n_flagged"), F.count(score).alias("n_scores"),
        F.sum(score).alias("sum_scores"), F.count(label).alias("n_labels"), F.sum(label).alias("sum_labels"),
        F.max(F.unix_seconds("scored_at")).alias("seen_until"),
    )
    new = new.persist()  # a row for each model and day; read twice below
    earlier = read_batches(spark, table_dir, SUMS_SCHEMA)
    last = earlier.agg(F.max("batch")).first()[0]
    before = earlier.where(F.col("batch") == F.lit(last).cast("long")).drop("batch")
    latest = [rows.agg(F.max("seen_until")).first()[0] for rows in (new, before)]
    seen = F.lit(max((s for s in latest if s is not None), default=None)).cast("long")
    sums = new.select("model", "day", *SUMS).unionByName(before.where("is_open").select("model", "day", *SUMS))
    sums = sums.groupBy("model", "day").agg(*(F.sum(c).alias(c) for c in SUMS)).withColumn("seen_until", seen)
    add_batch(sums.withColumn("is_open", ~F.coalesce(_finished(seen), F.lit(False))), number, table_dir)
    new.unpersist()


def run_bounded_score_monitor(spark: SparkSession, data_dir: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Process all rows available now (resuming from ``state_dir``) with the totals of unfinished days as only state."""
    table_dir = f"{state_dir.rstrip('/')}/table"
    query = (
        score_stream(spark, data_dir, files_per_batch)
        .writeStream.option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .foreachBatch(lambda batch, number: carry_open_days(batch, number, table_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    sums = read_batches(spark, table_dir, SUMS_SCHEMA)
    newest = sums.agg(F.max("batch").alias("newest"), F.max("seen_until").alias("seen"))
    valid = sums.crossJoin(F.broadcast(newest)).where(~F.col("is_open") | (F.col("batch") == F.col("newest")))  # one row
    totals = valid.groupBy("model", "day", "seen").agg(*(F.sum(c).alias(c) for c in SUMS))
    return totals.select(
        "model", "day", "n_rows", "n_flagged",
        F.when(F.col("n_scores") > 0, F.col("sum_scores") / F.col("n_scores")).alias("mean_score"),
        F.when(F.col("n_labels") > 0, F.col("sum_labels") / F.col("n_labels")).alias("pos_rate"),
        F.coalesce(_finished(F.col("seen")), F.lit(False)).alias("is_final"),
    )


def stream_score_monitor_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and day totals with a mark for finished days, after the score stream has been consumed."""
    return run_bounded_score_monitor(spark, data_dir, f"{shared_dir(spark)}/streams/bounded_monitor-{uuid.uuid4().hex[:10]}")


STREAM_SCORE_MONITOR_SQL = """
SELECT model, DATE '1970-01-01' + CAST(floor(epoch(scored_at) / 86400) AS INTEGER) AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE score >= 0.5 AND NOT isnan(score)) AS n_flagged, avg(score) FILTER (WHERE NOT isnan(score)) AS mean_score,
  avg(y_true) AS pos_rate
FROM risk_scores GROUP BY 1, 2
"""

STREAM_SCORE_MONITOR_WATERMARKED_SQL = (
    "WITH days AS (" + STREAM_SCORE_MONITOR_SQL + """), seen AS (SELECT max(epoch(scored_at)) AS latest FROM risk_scores)
SELECT days.*, epoch(CAST(day AS TIMESTAMP)) + 86400 <= latest - 86400 AS is_final FROM days, seen
"""
)
