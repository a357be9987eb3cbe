"""Streaming ingest of panel wave rows: the earliest interview per participant and wave.

The three wave files are read as one stream (each standardised to shared
names, then unioned). A stateful aggregation keeps, per (participant,
wave), the row with the earliest interview start (``min`` of a struct led by
the start time), so late, repeated or out-of-order rows only replace a kept
row when they started earlier. Each micro-batch adds the changed pairs to the
result table, and reading takes the earliest row of each pair; the checkpoint
makes restarts resume without loss or repetition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import PANEL_MISSING_CODES, decode_codes
from ..plans.panel import WAVES
from ..sources.io import shared_dir
from .tables import add_batch, read_batches

RESULT_SCHEMA = (
    "participant_id bigint, wave string, interview_start timestamp, interview_year int, "
    "mental_health_score double, net_monthly_income double"
)
KEYS = ["participant_id", "wave"]


def wave_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of tables named ``<wave table>*.parquet`` (files or folders of part files) as they arrive, with shared names."""
    streams = []
    codes = list(PANEL_MISSING_CODES)
    for w in WAVES:
        p = w.prefix
        schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{w.table}.parquet").schema
        s = spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/{w.table}*.parquet")
        streams.append(
            s.select(
                F.col("pidp").cast("bigint").alias("participant_id"),
                F.lit(w.letter).alias("wave"),
                F.col(f"{p}istrtdat").alias("interview_start"),
                decode_codes(f"{p}intdaty_dv", codes).cast("int").alias("interview_year"),
                decode_codes(f"{p}scghq1_dv", codes).alias("mental_health_score"),
                decode_codes(f"{p}fimnnet_dv", codes).alias("net_monthly_income"),
            )
        )
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def earliest_per_key(rows: DataFrame) -> DataFrame:
    others = ["interview_year", "mental_health_score", "net_monthly_income"]
    best = F.min(F.struct("interview_start", *others)).alias("__b")
    return rows.groupBy(*KEYS).agg(best).select(
        *KEYS, "__b.interview_start", *[F.col(f"__b.{c}").alias(c) for c in others]
    )


def run_wave_ingest(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Process all wave rows available now (resuming from ``state_dir``) and return the deduplicated table."""
    table_dir = f"{state_dir.rstrip('/')}/table"
    query = (
        earliest_per_key(wave_stream(spark, data_dir))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .foreachBatch(lambda batch, number: add_batch(batch, number, table_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return earliest_per_key(read_batches(spark, table_dir, RESULT_SCHEMA))


def stream_wave_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per participant and wave: the earliest interview, after the whole stream has arrived."""
    state = f"{shared_dir(spark)}/streams/wave_ingest-{uuid.uuid4().hex[:10]}"
    return run_wave_ingest(spark, data_dir, state).select(
        "participant_id", "wave", "interview_start", "interview_year", "mental_health_score", "net_monthly_income"
    )


def _wave_sql(letter: str, table: str, p: str) -> str:
    dec = "CASE WHEN isnan({c}) OR {c} IN (-9, -8, -7, -2, -1) THEN NULL ELSE {c} END"
    return (
        f"SELECT CAST(pidp AS BIGINT) AS participant_id, '{letter}' AS wave, timezone('UTC', {p}istrtdat) AS interview_start, "
        f"CAST({dec.format(c=p + 'intdaty_dv')} AS INTEGER) AS interview_year, "
        f"{dec.format(c=p + 'scghq1_dv')} AS mental_health_score, "
        f"{dec.format(c=p + 'fimnnet_dv')} AS net_monthly_income "
        f"FROM {table} QUALIFY row_number() OVER (PARTITION BY pidp ORDER BY {p}istrtdat) = 1"
    )


STREAM_WAVE_INGEST_SQL = " UNION ALL ".join(_wave_sql(w.letter, w.table, w.prefix) for w in WAVES)
