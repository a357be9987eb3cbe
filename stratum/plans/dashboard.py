"""The table behind the dashboard: every filtered count, share and mean adds up from its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.io import write_parquet
from .harmonised import HARMONISED_SQL, harmonised_frame


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and sums for every combination of levels that occurs, for both microdata sources.

    Means are kept as sums and counts of known values, so any choice of rows can
    be added up. NULL and 'missing' are levels; columns of the other source are NULL.
    """
    hse = F.col("dataset") == "HSE"
    score = F.when(hse, F.col("ghq12_score")).otherwise(F.col("outcome"))
    distress = F.when(hse & (F.col("ghq12_score") >= 4), "yes").when(hse & F.col("ghq12_score").isNotNull(), "no")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0))

    return harmonised_frame(spark, data_dir).groupBy(
        "dataset",
        "wave",
        F.col("survey_year_harmonised").alias("survey_year"),
        F.col("sex_harmonised").alias("sex"),
        F.col("age_group_harmonised").alias("age_band"),
        F.col("income_quintile_harmonised").alias("income_quintile"),
        "age_group",
        "pgsi_category",
        distress.alias("distress"),
        "country",
        "region",
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(score).alias("n_score"),
        total(score).cast("double").alias("score_sum"),
        F.count("problem_gambling").alias("n_problem_known"),
        total("problem_gambling").cast("bigint").alias("n_problem"),
        F.count("anxiety_level").alias("n_anxiety"),
        total("anxiety_level").cast("double").alias("anxiety_sum"),
    )


def run_dashboard_job(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the table that the dashboard reads; an earlier one is replaced once the new one is complete."""
    return write_parquet(dashboard_cube(spark, data_dir), f"{out_dir.rstrip('/')}/dashboard_cube")


DASHBOARD_CUBE_SQL = (
    "WITH "
    + HARMONISED_SQL
    + """, r AS (
  SELECT h.dataset, h.wave, survey_year_harmonised AS survey_year, sex_harmonised AS sex, age_group_harmonised AS age_band,
    income_quintile_harmonised AS income_quintile, cs.age_group, cs.pgsi_category,
    CASE WHEN cs.ghq12_score >= 4 THEN 'yes' WHEN cs.ghq12_score IS NOT NULL THEN 'no' END AS distress, p.country, p.region,
    h.outcome AS score, h.problem_gambling AS problem, p.anxiety_level AS anxiety
  FROM h LEFT JOIN cs ON h.dataset = 'HSE' AND cs.participant_id = h.participant_id
  LEFT JOIN panel p ON h.dataset = 'UKHLS' AND p.participant_id = h.participant_id AND p.wave = h.wave)
SELECT dataset, wave, survey_year, sex, age_band, income_quintile, age_group, pgsi_category, distress, country, region,
  count(*) AS n, count(score) AS n_score, coalesce(sum(score), 0) AS score_sum, count(problem) AS n_problem_known,
  CAST(coalesce(sum(problem), 0) AS BIGINT) AS n_problem, count(anxiety) AS n_anxiety, coalesce(sum(anxiety), 0) AS anxiety_sum
FROM r GROUP BY ALL
"""
)
