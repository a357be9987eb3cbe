"""Triangulation of the three sources cell by cell on sex and age band.

Each microdata source is aggregated to its cells first (partial aggregates,
one exchange each), so the full outer join only meets one row per cell per
source. The published table is a handful of rows and is joined last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.harmonise import MISSING, parse_age_band
from ..sources.io import write_parquet
from .harmonised import harmonised_frame
from .published import published_participation

CELL = ["sex", "age_band"]
METRIC_NOTES = [
    ("hse_problem_rate", "HSE risk above median"),
    ("hse_ghq_mean", "HSE distress above median"),
    ("panel_ghq_mean", "panel distress above median"),
]


def _cells(h: DataFrame) -> DataFrame:
    return h.where((F.col("sex_harmonised") != MISSING) & (F.col("age_group_harmonised") != MISSING)).withColumns(
        {"sex": F.col("sex_harmonised"), "age_band": F.col("age_group_harmonised")}
    )


def published_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-year published participation by (sex, band) with an age-only fallback per band."""
    p = published_participation(spark, data_dir)
    latest = p.agg(F.max("survey_year").alias("__latest"))
    p = p.crossJoin(latest).where(F.col("survey_year") == F.col("__latest"))
    p = p.withColumn("age_band", parse_age_band("age_group"))
    sex_age = p.where(F.col("group_type") == "sex_age").groupBy("sex", "age_band").agg(
        F.avg("pct_all").alias("pub_sex_age"), F.lit(True).alias("__sex_age_row")
    )
    age = p.where(F.col("group_type") == "age").groupBy("age_band").agg(
        F.avg("pct_all").alias("pub_age"), F.lit(True).alias("__age_row")
    )
    return sex_age, age


def triangulate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (sex, age band) cell: cross-section counts and rates, panel counts and means, published share."""
    h = _cells(harmonised_frame(spark, data_dir, with_income=False))
    hse = h.where(F.col("dataset") == "HSE").groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("hse_n"),
        F.avg("problem_gambling").alias("hse_problem_rate"),
        F.avg("ghq12_score").alias("hse_ghq_mean"),
    )
    panel = h.where(F.col("dataset") == "UKHLS").groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("panel_n"), F.avg("outcome").alias("panel_ghq_mean")
    )
    cells = hse.join(panel, CELL, "full")
    sex_age, age = published_cells(spark, data_dir)
    cells = cells.join(sex_age, CELL, "left").join(age, ["age_band"], "left")
    has_sex_age = F.col("__sex_age_row").isNotNull()
    pub = F.when(has_sex_age, F.col("pub_sex_age")).otherwise(F.col("pub_age"))
    source = F.when(has_sex_age, F.lit("sex_age")).when(F.col("__age_row").isNotNull(), F.lit("age"))
    return cells.select(
        *CELL,
        F.coalesce(F.col("hse_n"), F.lit(0)).cast("bigint").alias("hse_n"),
        "hse_problem_rate",
        "hse_ghq_mean",
        F.coalesce(F.col("panel_n"), F.lit(0)).cast("bigint").alias("panel_n"),
        "panel_ghq_mean",
        pub.alias("pub_pct_all"),
        source.alias("pub_source"),
    )


def run_triangulation_job(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the triangulation table."""
    return write_parquet(triangulate_sources(spark, data_dir), f"{out_dir.rstrip('/')}/triangulation")


def above_median_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cell, the metrics strictly above their median over cells, as one note."""
    t = triangulate_sources(spark, data_dir)
    # One row per cell (at most 2 sexes x 7 bands), so a single exact median aggregate is bounded.
    medians = t.agg(*[F.median(m).alias(f"__med_{m}") for m, _ in METRIC_NOTES])
    d = t.crossJoin(medians)
    parts = [F.when(F.col(m) > F.col(f"__med_{m}"), F.lit(msg)) for m, msg in METRIC_NOTES]
    return d.select(*CELL, F.concat_ws(" • ", *parts).alias("notes"))


def coarsened_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangulation cells collapsed to age band: counts summed, cell values averaged without weights."""
    t = triangulate_sources(spark, data_dir)
    return t.groupBy("age_band").agg(
        F.sum("hse_n").alias("hse_n"),
        F.sum("panel_n").alias("panel_n"),
        F.avg("hse_problem_rate").alias("hse_problem_rate"),
        F.avg("hse_ghq_mean").alias("hse_ghq_mean"),
        F.avg("panel_ghq_mean").alias("panel_ghq_mean"),
        F.avg("pub_pct_all").alias("pub_pct_all"),
    )


def sample_composition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex by age composition of the cross-section beside the published unweighted bases."""
    h = _cells(harmonised_frame(spark, data_dir, with_income=False)).where(F.col("dataset") == "HSE")
    micro = h.groupBy(*CELL).agg(F.count(F.lit(1)).cast("double").alias("n")).withColumn("source", F.lit("HSE"))
    p = published_participation(spark, data_dir)
    latest = p.agg(F.max("survey_year").alias("__latest"))
    p = p.crossJoin(latest).where((F.col("survey_year") == F.col("__latest")) & (F.col("group_type") == "sex_age"))
    pub = (
        p.withColumn("age_band", parse_age_band("age_group"))
        .where(F.col("unweighted_n").isNotNull())
        .groupBy("sex", "age_band")
        .agg(F.sum("unweighted_n").alias("n"))
        .withColumn("source", F.lit("published"))
    )
    both = micro.unionByName(pub)
    totals = both.groupBy("source").agg(F.sum("n").alias("__total"))
    return both.join(totals, "source").select("source", *CELL, "n", (F.col("n") / F.col("__total")).alias("share"))
