"""Harmonisation job: shared demographics for cross-section and panel rows, pooled with a source tag.

Sex, age band, survey year and income quintile are derived per source with
the same level sets, then the sources are stacked by name. The panel's
income quintile edges are exact interpolated quantiles over all panel rows,
computed once by the ranking primitives and crossed in as a one-row
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.harmonise import (
    age_to_band,
    harmonise_sex,
    income_third_to_quintile,
    parse_age_band,
    quintile_from_edges,
)
from ..functions.text import is_missing_category
from ..operators.ranking import exact_quantiles
from ..sources.io import MissingColumnError, write_parquet
from .cross_section import CROSS_SECTION_SQL, decoded_cross_section
from .panel import PANEL_SQL, panel_frame

HARMONISED_COLUMNS = [
    "dataset",
    "participant_id",
    "wave",
    "global_id",
    "survey_year_harmonised",
    "sex_harmonised",
    "age_group_harmonised",
    "income_quintile_harmonised",
]

# The constructs every source must carry, by source: the column each one is derived from.
SOURCE_CONSTRUCTS = {
    "HSE": {"sex": "sex", "age": "age_group", "year": "survey_year", "income": "income_group"},
    "UKHLS": {"sex": "sex", "age": "age_years", "year": "interview_year", "income": "net_monthly_income"},
}


def _check_constructs(df: DataFrame, dataset: str) -> None:
    missing = [c for c in SOURCE_CONSTRUCTS[dataset].values() if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{dataset} lacks construct column(s): {', '.join(missing)}")


def harmonise_cross_section(cs: DataFrame) -> DataFrame:
    _check_constructs(cs, "HSE")
    return cs.select(
        F.lit("HSE").alias("dataset"),
        "participant_id",
        F.lit(None).cast("string").alias("wave"),
        F.concat(F.lit("HSE_"), F.col("participant_id").cast("string")).alias("global_id"),
        F.col("survey_year").cast("int").alias("survey_year_harmonised"),
        harmonise_sex("sex").alias("sex_harmonised"),
        parse_age_band("age_group").alias("age_group_harmonised"),
        income_third_to_quintile("income_group").alias("income_quintile_harmonised"),
        F.col("ghq12_score").alias("outcome"),
        "ghq12_score",
        "pgsi_score",
        "problem_gambling",
        "age_group",
        "pgsi_category",
        F.lit(None).cast("string").alias("employment"),
        F.lit(None).cast("double").alias("age_years"),
    )


def panel_income_edges(panel: DataFrame) -> DataFrame:
    """One row: the four interpolated quintile edges of panel income as an array."""
    q = exact_quantiles(panel, "net_monthly_income", [0.2, 0.4, 0.6, 0.8], names=["e1", "e2", "e3", "e4"])
    return q.select(F.array("e1", "e2", "e3", "e4").alias("__edges"))


def harmonise_panel(panel: DataFrame, with_income: bool = True) -> DataFrame:
    """Harmonised panel rows; ``with_income=False`` skips the quintile edges for jobs that do not use income."""
    _check_constructs(panel, "UKHLS")
    if with_income:
        with_edges = panel.crossJoin(panel_income_edges(panel))
        quintile = quintile_from_edges("net_monthly_income", F.col("__edges"))
    else:
        with_edges = panel
        quintile = F.lit(None).cast("string")
    return with_edges.select(
        F.lit("UKHLS").alias("dataset"),
        "participant_id",
        "wave",
        F.concat(F.lit("UKHLS_"), F.col("participant_id").cast("string")).alias("global_id"),
        F.col("interview_year").cast("int").alias("survey_year_harmonised"),
        harmonise_sex("sex").alias("sex_harmonised"),
        age_to_band("age_years").alias("age_group_harmonised"),
        quintile.alias("income_quintile_harmonised"),
        F.col("mental_health_score").alias("outcome"),
        F.lit(None).cast("double").alias("ghq12_score"),
        F.lit(None).cast("double").alias("pgsi_score"),
        F.lit(None).cast("int").alias("problem_gambling"),
        "anxiety_level",
        "country",
        "region",
        "employment",
        "age_years",
    )


def pool_sources(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def harmonised_frame(spark: SparkSession, data_dir: str, with_income: bool = True) -> DataFrame:
    """Pooled harmonised rows with the outcome and source-specific analysis columns kept."""
    hse = harmonise_cross_section(decoded_cross_section(spark, data_dir))
    ukhls = harmonise_panel(panel_frame(spark, data_dir), with_income=with_income)
    return pool_sources([hse, ukhls])


def build_harmonised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled table: one harmonised row per cross-section respondent and per panel participant-wave."""
    return harmonised_frame(spark, data_dir).select(*HARMONISED_COLUMNS)


def run_harmonised_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write one harmonised table per source, then the pooled table read back from them."""
    base = out_dir.rstrip("/")
    hse = harmonise_cross_section(decoded_cross_section(spark, data_dir)).select(*HARMONISED_COLUMNS)
    ukhls = harmonise_panel(panel_frame(spark, data_dir)).select(*HARMONISED_COLUMNS)
    paths = {
        "HSE": write_parquet(hse, f"{base}/harmonised/hse"),
        "UKHLS": write_parquet(ukhls, f"{base}/harmonised/ukhls"),
    }
    pooled = pool_sources([spark.read.parquet(p) for p in paths.values()])
    paths["pooled"] = write_parquet(pooled, f"{base}/harmonised/pooled")
    return paths


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-blank harmonised levels per source and variable with their row counts."""
    h = build_harmonised(spark, data_dir)
    variables = ["sex_harmonised", "age_group_harmonised", "income_quintile_harmonised"]
    long = h.select("dataset", *variables).unpivot(["dataset"], variables, "variable", "level")
    long = long.where(F.col("level").isNotNull() & (F.trim("level") != ""))
    return long.groupBy("dataset", "variable", "level").agg(F.count(F.lit(1)).alias("n"))


def zscore_within(df: DataFrame, x: str, by: list[str]) -> DataFrame:
    """Adds centred (x - group mean) and z ((x - mean) / sample sd; NULL when sd is 0 or undefined)."""
    stats = df.groupBy(*by).agg(F.avg(x).alias("__mean"), F.stddev_samp(x).alias("__sd"))
    d = df.join(F.broadcast(stats), on=by, how="left")  # rows stay where they are: a few groups would fill a few tasks
    centred = F.col(x) - F.col("__mean")
    z = F.when((F.col("__sd").isNotNull()) & (F.col("__sd") != 0), centred / F.col("__sd"))
    return d.withColumn("centred", centred).withColumn("z", z).drop("__mean", "__sd")


def distress_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distress standardised within each source of the pooled table."""
    h = harmonised_frame(spark, data_dir, with_income=False)
    return zscore_within(h, "outcome", ["dataset"]).select("global_id", "wave", "dataset", "centred", "z")


def drop_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled rows whose sex, age band and income quintile are all real categories."""
    h = build_harmonised(spark, data_dir)
    keep = ~(
        is_missing_category("sex_harmonised")
        | is_missing_category("age_group_harmonised")
        | is_missing_category("income_quintile_harmonised")
    )
    return h.where(keep).select(
        "global_id", "wave", "dataset", "sex_harmonised", "age_group_harmonised", "income_quintile_harmonised"
    )


# The pooled table in SQL (exact interpolated panel income edges), shared by reference queries.
HARMONISED_SQL = (
    CROSS_SECTION_SQL
    + ", "
    + PANEL_SQL
    + """,
edges AS (SELECT quantile_cont(net_monthly_income, 0.2) AS e1, quantile_cont(net_monthly_income, 0.4) AS e2,
                 quantile_cont(net_monthly_income, 0.6) AS e3, quantile_cont(net_monthly_income, 0.8) AS e4
          FROM panel),
h AS (
  SELECT 'HSE' AS dataset, participant_id, CAST(NULL AS VARCHAR) AS wave, 'HSE_' || participant_id AS global_id,
    survey_year AS survey_year_harmonised, coalesce(sex, 'missing') AS sex_harmonised,
    CASE WHEN regexp_extract(age_group, '(\\d+)', 1) = '' OR age_group IS NULL THEN 'missing'
         ELSE CASE WHEN CAST(regexp_extract(age_group, '(\\d+)', 1) AS INT) < 25 THEN '18–24'
                   WHEN CAST(regexp_extract(age_group, '(\\d+)', 1) AS INT) < 35 THEN '25–34'
                   WHEN CAST(regexp_extract(age_group, '(\\d+)', 1) AS INT) < 45 THEN '35–44'
                   WHEN CAST(regexp_extract(age_group, '(\\d+)', 1) AS INT) < 55 THEN '45–54'
                   WHEN CAST(regexp_extract(age_group, '(\\d+)', 1) AS INT) < 65 THEN '55–64'
                   WHEN CAST(regexp_extract(age_group, '(\\d+)', 1) AS INT) < 75 THEN '65–74'
                   ELSE '75+' END END AS age_group_harmonised,
    CASE income_group WHEN 'low' THEN '1' WHEN 'medium' THEN '3' WHEN 'high' THEN '5' ELSE 'missing' END
      AS income_quintile_harmonised,
    ghq12_score AS outcome, ghq12_score, pgsi_score, problem_gambling,
    CAST(NULL AS VARCHAR) AS employment, CAST(NULL AS DOUBLE) AS age_years
  FROM cs
  UNION ALL
  SELECT 'UKHLS', participant_id, wave, 'UKHLS_' || participant_id, interview_year,
    coalesce(sex, 'missing'),
    CASE WHEN age_years IS NULL OR floor(age_years) < 18 THEN 'missing' WHEN floor(age_years) < 25 THEN '18–24'
         WHEN floor(age_years) < 35 THEN '25–34' WHEN floor(age_years) < 45 THEN '35–44'
         WHEN floor(age_years) < 55 THEN '45–54' WHEN floor(age_years) < 65 THEN '55–64'
         WHEN floor(age_years) < 75 THEN '65–74' ELSE '75+' END,
    CASE WHEN net_monthly_income IS NULL THEN 'missing' WHEN net_monthly_income <= e1 THEN '1'
         WHEN net_monthly_income <= e2 THEN '2' WHEN net_monthly_income <= e3 THEN '3'
         WHEN net_monthly_income <= e4 THEN '4' ELSE '5' END,
    mental_health_score, NULL, NULL, NULL,
    CASE jbft_raw WHEN 1 THEN 'full_time' WHEN 2 THEN 'part_time' WHEN -8 THEN 'not_employed' END, age_years
  FROM panel, edges
)
"""
)

BUILD_HARMONISED_SQL = "WITH " + HARMONISED_SQL + "SELECT " + ", ".join(HARMONISED_COLUMNS) + " FROM h"

DISTINCT_LEVELS_SQL = (
    "WITH "
    + HARMONISED_SQL
    + """, long AS (
  SELECT dataset, 'sex_harmonised' AS variable, sex_harmonised AS level FROM h UNION ALL
  SELECT dataset, 'age_group_harmonised', age_group_harmonised FROM h UNION ALL
  SELECT dataset, 'income_quintile_harmonised', income_quintile_harmonised FROM h)
SELECT dataset, variable, level, count(*) AS n FROM long WHERE level IS NOT NULL AND trim(level) <> ''
GROUP BY 1, 2, 3
"""
)

DISTRESS_ZSCORES_SQL = (
    "WITH "
    + HARMONISED_SQL
    + """, s AS (SELECT dataset, avg(outcome) AS m, stddev_samp(outcome) AS sd FROM h GROUP BY 1)
SELECT global_id, wave, dataset, outcome - m AS centred, CASE WHEN sd <> 0 THEN (outcome - m) / sd END AS z
FROM h JOIN s USING (dataset)
"""
)

DROP_MISSING_CATEGORIES_SQL = (
    "WITH "
    + HARMONISED_SQL
    + """
SELECT global_id, wave, dataset, sex_harmonised, age_group_harmonised, income_quintile_harmonised FROM h
WHERE coalesce(lower(trim(sex_harmonised)), '') NOT IN ('', 'missing', 'nan', 'na', 'n/a')
  AND coalesce(lower(trim(age_group_harmonised)), '') NOT IN ('', 'missing', 'nan', 'na', 'n/a')
  AND coalesce(lower(trim(income_quintile_harmonised)), '') NOT IN ('', 'missing', 'nan', 'na', 'n/a')
"""
)

