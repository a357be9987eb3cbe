"""Tables over the decoded cross-section: profiles, cross-tabs, means and weighted estimates.

Each job reads the raw interview export, decodes it once (one row per
respondent) and aggregates. Reference SQL beside each job states the same
result over the raw table for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import PGSI_LEVELS, nan_to_null
from ..operators.tables import (
    box_summary as box_summary_table,
    describe,
    histogram_integer,
    mean_ci,
    prevalence,
    stacked_frequencies,
    weighted_mean,
)
from .cross_section import CROSS_SECTION_SQL, decoded_cross_section


def distress_mean_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distress with a normal 95% interval by three-level risk band and sex, per survey year."""
    cs = decoded_cross_section(spark, data_dir).where(
        F.col("pgsi_3cat").isNotNull() & F.col("sex").isNotNull()
    )
    return mean_ci(cs, "ghq12_score", ["survey_year", "pgsi_3cat", "sex"])


DISTRESS_MEAN_CI_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """
SELECT survey_year, pgsi_3cat, sex, count(*) AS n, avg(ghq12_score) AS mean,
  CASE WHEN count(*) > 1 THEN stddev_samp(ghq12_score) END AS sd,
  avg(ghq12_score) - 1.96 * CASE WHEN count(*) > 1 THEN stddev_samp(ghq12_score) END / sqrt(count(*)) AS ci_lower,
  avg(ghq12_score) + 1.96 * CASE WHEN count(*) > 1 THEN stddev_samp(ghq12_score) END / sqrt(count(*)) AS ci_upper
FROM cs WHERE ghq12_score IS NOT NULL AND pgsi_3cat IS NOT NULL AND sex IS NOT NULL
GROUP BY 1, 2, 3
"""
)

LEVEL_VARIABLES = ["sex", "age_group", "ethnicity", "income_group", "pgsi_category", "pgsi_3cat"]


def level_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage at each level of the main decoded variables; NULL is a level."""
    cs = decoded_cross_section(spark, data_dir)
    return stacked_frequencies(cs, LEVEL_VARIABLES).select("variable", "level", "n", "pct")


LEVEL_FREQUENCIES_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """,
long AS (
  SELECT 'sex' AS variable, sex AS level FROM cs UNION ALL
  SELECT 'age_group', age_group FROM cs UNION ALL
  SELECT 'ethnicity', ethnicity FROM cs UNION ALL
  SELECT 'income_group', income_group FROM cs UNION ALL
  SELECT 'pgsi_category', pgsi_category FROM cs UNION ALL
  SELECT 'pgsi_3cat', pgsi_3cat FROM cs
)
SELECT variable, level, count(*) AS n,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY variable) AS pct
FROM long GROUP BY 1, 2
"""
)

# Variables of the sample profile and the raw column whose code explains a NULL.
PROFILE_VARIABLES = {"sex": "Sex", "age_group": "age16g5", "income_group": "HHINC3", "pgsi_category": "PGSIsc"}

# Labels of profile rows for values that are missing, by the raw code behind them.
NO_DATA_LABELS = {-9.0: "No data (refused)", -8.0: "No data (dont_know)", -1.0: "No data (not_applicable)"}


def _profile_level(decoded: str, raw: str):
    rv = nan_to_null(raw)
    reason = F.when(rv.isNull(), F.lit("No data (missing)"))
    for code, label in NO_DATA_LABELS.items():
        reason = reason.when(rv == F.lit(code), F.lit(label))
    reason = reason.otherwise(F.lit("No data (invalid)"))
    return F.coalesce(F.col(decoded), reason)


def sample_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts over the full sample, with missing values split by the reason in the raw code."""
    cs = decoded_cross_section(spark, data_dir)
    exprs = {v: _profile_level(v, f"raw_{raw}") for v, raw in PROFILE_VARIABLES.items()}
    return stacked_frequencies(cs, list(PROFILE_VARIABLES), exprs).select("variable", "level", "n", "pct")


def _profile_sql_level(decoded: str, raw: str) -> str:
    return (
        f"coalesce({decoded}, CASE WHEN {raw} IS NULL THEN 'No data (missing)' "
        f"WHEN {raw} = -9 THEN 'No data (refused)' WHEN {raw} = -8 THEN 'No data (dont_know)' "
        f"WHEN {raw} = -1 THEN 'No data (not_applicable)' ELSE 'No data (invalid)' END)"
    )


SAMPLE_PROFILE_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """,
cs2 AS (SELECT *, CASE WHEN isnan(raw_sex) THEN NULL ELSE raw_sex END AS rs,
  CASE WHEN isnan(raw_age) THEN NULL ELSE raw_age END AS ra,
  CASE WHEN isnan(raw_income) THEN NULL ELSE raw_income END AS ri FROM cs),
long AS (
"""
    + "SELECT 'sex' AS variable, "
    + _profile_sql_level("sex", "rs")
    + " AS level FROM cs2 UNION ALL SELECT 'age_group', "
    + _profile_sql_level("age_group", "ra")
    + " FROM cs2 UNION ALL SELECT 'income_group', "
    + _profile_sql_level("income_group", "ri")
    + " FROM cs2 UNION ALL SELECT 'pgsi_category', "
    + _profile_sql_level("pgsi_category", "raw_pgsi")
    + """ FROM cs2
)
SELECT variable, level, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY variable) AS pct
FROM long GROUP BY 1, 2
"""
)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distress score 0-12 in integer bins, empty bins included."""
    cs = decoded_cross_section(spark, data_dir)
    return histogram_integer(cs, "ghq12_score", 0, 12)


SCORE_HISTOGRAM_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """
SELECT g.score, coalesce(c.n, 0) AS n, 100.0 * coalesce(c.n, 0) / t.total AS pct
FROM (SELECT CAST(range AS INTEGER) AS score FROM range(0, 13)) g
LEFT JOIN (SELECT CAST(ghq12_score AS INTEGER) AS score, count(*) AS n FROM cs
           WHERE ghq12_score IS NOT NULL GROUP BY 1) c USING (score)
CROSS JOIN (SELECT count(ghq12_score) AS total FROM cs) t
"""
)

INCOME_ROWS = ["low", "medium", "high", "missing"]


def risk_by_income_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk band by income group, all 16 cells zero-filled, with row totals and row percentages."""
    cs = decoded_cross_section(spark, data_dir).where(F.col("pgsi_category").isNotNull())
    counts = cs.groupBy(
        F.coalesce(F.col("income_group"), F.lit("missing")).alias("income_group"), "pgsi_category"
    ).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame(
        [(i, p) for i in INCOME_ROWS for p in PGSI_LEVELS], "income_group string, pgsi_category string"
    )
    full = grid.join(counts, ["income_group", "pgsi_category"], "left").fillna({"n": 0})
    totals = full.groupBy("income_group").agg(F.sum("n").alias("row_total"))
    out = full.join(totals, "income_group")
    return out.select(
        "income_group",
        "pgsi_category",
        "n",
        "row_total",
        F.when(F.col("row_total") > 0, F.lit(100.0) * F.col("n") / F.col("row_total")).alias("row_pct"),
    )


RISK_BY_INCOME_CROSSTAB_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """,
grid AS (SELECT i.income_group, p.pgsi_category FROM
  (VALUES ('low'), ('medium'), ('high'), ('missing')) i(income_group),
  (VALUES ('No risk'), ('Low risk'), ('Moderate risk'), ('Problem gambling')) p(pgsi_category)),
c AS (SELECT coalesce(income_group, 'missing') AS income_group, pgsi_category, count(*) AS n
      FROM cs WHERE pgsi_category IS NOT NULL GROUP BY 1, 2),
f AS (SELECT g.income_group, g.pgsi_category, coalesce(c.n, 0) AS n FROM grid g
      LEFT JOIN c ON g.income_group = c.income_group AND g.pgsi_category = c.pgsi_category)
SELECT income_group, pgsi_category, n, sum(n) OVER (PARTITION BY income_group) AS row_total,
  CASE WHEN sum(n) OVER (PARTITION BY income_group) > 0
       THEN 100.0 * n / sum(n) OVER (PARTITION BY income_group) END AS row_pct
FROM f
"""
)


def risk_band_by_sex_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide grid of counts: risk band rows by sex columns, empty cells zero."""
    cs = decoded_cross_section(spark, data_dir).where(
        F.col("pgsi_category").isNotNull() & F.col("sex").isNotNull()
    )
    wide = cs.groupBy("pgsi_category").pivot("sex", ["male", "female"]).agg(F.count(F.lit(1)))
    grid = spark.createDataFrame([(p,) for p in PGSI_LEVELS], "pgsi_category string")
    out = grid.join(wide, "pgsi_category", "left").fillna({"male": 0, "female": 0})
    return out.select("pgsi_category", F.col("male").cast("bigint"), F.col("female").cast("bigint"))


RISK_BAND_BY_SEX_GRID_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """
SELECT p.pgsi_category,
  count(*) FILTER (WHERE cs.sex = 'male') AS male,
  count(*) FILTER (WHERE cs.sex = 'female') AS female
FROM (VALUES ('No risk'), ('Low risk'), ('Moderate risk'), ('Problem gambling')) p(pgsi_category)
LEFT JOIN cs ON cs.pgsi_category = p.pgsi_category AND cs.sex IS NOT NULL
GROUP BY 1
"""
)

DESCRIBE_VARIABLES = ["ghq12_score", "pgsi_score", "bmi"]


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, min, exact quartiles and max of distress, severity and BMI by sex."""
    cs = decoded_cross_section(spark, data_dir)
    return describe(cs, DESCRIBE_VARIABLES, by=["sex"])


DESCRIBE_SCORES_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """,
long AS (
  SELECT sex, 'ghq12_score' AS variable, ghq12_score AS value FROM cs UNION ALL
  SELECT sex, 'pgsi_score', pgsi_score FROM cs UNION ALL
  SELECT sex, 'bmi', bmi FROM cs
)
SELECT sex, variable, count(value) AS n, avg(value) AS mean,
  CASE WHEN count(value) > 1 THEN stddev_samp(value) END AS sd, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY 1, 2
"""
)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of distress by four-level risk band."""
    cs = decoded_cross_section(spark, data_dir).where(
        F.col("ghq12_score").isNotNull() & F.col("pgsi_category").isNotNull()
    )
    # Distress is a 0-12 score, so per-band quantile state is bounded by the scale.
    return box_summary_table(cs, "ghq12_score", ["pgsi_category"], bounded_domain=True)


BOX_SUMMARY_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """,
d AS (SELECT pgsi_category, ghq12_score AS x FROM cs WHERE ghq12_score IS NOT NULL AND pgsi_category IS NOT NULL),
q AS (SELECT pgsi_category, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3 FROM d GROUP BY 1)
SELECT q.pgsi_category, q.n, q.q1, q.median, q.q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN d USING (pgsi_category)
GROUP BY q.pgsi_category, q.n, q.q1, q.median, q.q3
"""
)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondent counts per joint pattern of NULLs over four analysis variables."""
    cs = decoded_cross_section(spark, data_dir)
    return cs.groupBy(
        F.col("ghq12_score").isNull().alias("ghq12_missing"),
        F.col("pgsi_score").isNull().alias("pgsi_missing"),
        F.col("income_group").isNull().alias("income_missing"),
        F.col("bmi").isNull().alias("bmi_missing"),
    ).agg(F.count(F.lit(1)).alias("n"))


MISSING_PATTERNS_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """
SELECT ghq12_score IS NULL AS ghq12_missing, pgsi_score IS NULL AS pgsi_missing,
  income_group IS NULL AS income_missing, bmi IS NULL AS bmi_missing, count(*) AS n
FROM cs GROUP BY 1, 2, 3, 4
"""
)

KPI_DECODED = ["sex", "age_group", "ethnicity", "income_group", "ghq12_score", "pgsi_score", "bmi"]


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures: rows, respondents, prevalence, mean distress, missing rate, modal age band."""
    from ..sources.io import read_table

    raw = read_table(spark, data_dir, "hse_respondents", ["Seriala"])
    raw_counts = raw.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("Seriala").alias("n_participants")
    )
    cs = decoded_cross_section(spark, data_dir)
    null_cells = sum((F.col(c).isNull().cast("int") for c in KPI_DECODED), F.lit(0))
    figures = cs.agg(
        (F.lit(100.0) * F.avg(F.coalesce(F.col("problem_gambling"), F.lit(0)))).alias("problem_pct"),
        F.avg("ghq12_score").alias("ghq_mean"),
        (F.lit(100.0) * F.sum(null_cells) / (F.count(F.lit(1)) * F.lit(len(KPI_DECODED)))).alias("missing_cell_pct"),
        F.count("ghq12_score").alias("n_ghq_known"),
    )
    modal = (
        cs.where(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.min_by("age_group", F.struct(-F.col("c"), F.col("age_group"))).alias("modal_age_group"))
    )
    out = raw_counts.crossJoin(figures).crossJoin(modal)
    return out.select(
        "n_rows", "n_participants", "problem_pct", "ghq_mean", "missing_cell_pct", "modal_age_group", "n_ghq_known"
    )


HEADLINE_KPIS_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """
SELECT
  (SELECT count(*) FROM hse_respondents) AS n_rows,
  (SELECT count(DISTINCT Seriala) FROM hse_respondents) AS n_participants,
  (SELECT 100.0 * avg(coalesce(problem_gambling, 0)) FROM cs) AS problem_pct,
  (SELECT avg(ghq12_score) FROM cs) AS ghq_mean,
  (SELECT 100.0 * sum((sex IS NULL)::INT + (age_group IS NULL)::INT + (ethnicity IS NULL)::INT
        + (income_group IS NULL)::INT + (ghq12_score IS NULL)::INT + (pgsi_score IS NULL)::INT
        + (bmi IS NULL)::INT) / (count(*) * 7) FROM cs) AS missing_cell_pct,
  (SELECT age_group FROM cs WHERE age_group IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, age_group LIMIT 1)
     AS modal_age_group,
  (SELECT count(ghq12_score) FROM cs) AS n_ghq_known
"""
)


def weighted_risk_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem-gambling prevalence by sex and survey year, plain and weighted by the interview weight."""
    cs = decoded_cross_section(spark, data_dir)
    return prevalence(cs, "problem_gambling", ["sex", "survey_year"], w="weight").select(
        "sex", "survey_year", "n_known", "pct_unweighted", "pct_weighted"
    )


WEIGHTED_RISK_PREVALENCE_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """
SELECT sex, survey_year, count(problem_gambling) AS n_known, 100.0 * avg(problem_gambling) AS pct_unweighted,
  100.0 * sum(problem_gambling * weight) FILTER (WHERE problem_gambling IS NOT NULL AND weight > 0)
   / sum(weight) FILTER (WHERE problem_gambling IS NOT NULL AND weight > 0) AS pct_weighted
FROM cs GROUP BY 1, 2
"""
)

# Filter of the dashboard view: decoded label IN-lists; an empty list means no filter.
DASHBOARD_FILTER: dict[str, list] = {
    "survey_year": [2018, 2019, 2021],
    "ethnicity": [],
    "income_group": ["low", "medium", "high"],
}


def apply_filters(df: DataFrame, spec: dict[str, list]) -> DataFrame:
    """AND of IN-lists; an empty list or an absent column is ignored."""
    for column, values in spec.items():
        if values and column in df.columns:
            df = df.where(F.col(column).isin(*values))
    return df


def dashboard_group_estimate(spark: SparkSession, data_dir: str, spec: dict[str, list] | None = None) -> DataFrame:
    """Filtered weighted mean distress by risk band and sex, with unweighted bases."""
    cs = apply_filters(decoded_cross_section(spark, data_dir), DASHBOARD_FILTER if spec is None else spec)
    cs = cs.where(F.col("pgsi_category").isNotNull() & F.col("sex").isNotNull())
    return weighted_mean(cs, "ghq12_score", "weight", ["pgsi_category", "sex"]).select(
        "pgsi_category", "sex", "n_unweighted", "weight_sum", "n_bad_weight", "mean_weighted", "mean_unweighted"
    )


DASHBOARD_GROUP_ESTIMATE_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """
SELECT pgsi_category, sex, count(ghq12_score) AS n_unweighted,
  sum(weight) FILTER (WHERE ghq12_score IS NOT NULL AND weight > 0) AS weight_sum,
  count(*) FILTER (WHERE ghq12_score IS NOT NULL AND (weight IS NULL OR weight <= 0)) AS n_bad_weight,
  sum(ghq12_score * weight) FILTER (WHERE ghq12_score IS NOT NULL AND weight > 0)
    / sum(weight) FILTER (WHERE ghq12_score IS NOT NULL AND weight > 0) AS mean_weighted,
  avg(ghq12_score) AS mean_unweighted
FROM cs
WHERE survey_year IN (2018, 2019, 2021) AND income_group IN ('low', 'medium', 'high')
  AND pgsi_category IS NOT NULL AND sex IS NOT NULL
GROUP BY 1, 2
"""
)


def consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded problem-gambler flag should be set for the top severity band and no other."""
    cs = decoded_cross_section(spark, data_dir)
    checked = F.col("probgam_flag").isNotNull() & F.col("pgsi_category").isNotNull()
    violation = (F.col("probgam_flag") == 1) != (F.col("pgsi_category") == F.lit("Problem gambling"))
    return cs.agg(
        F.count(F.when(checked, F.lit(1))).alias("n_checked"),
        F.count(F.when(checked & violation, F.lit(1))).alias("n_violations"),
    ).select(F.lit("probgam_matches_top_band").alias("rule"), "n_checked", "n_violations")


CONSISTENCY_CHECK_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """
SELECT 'probgam_matches_top_band' AS rule,
  count(*) FILTER (WHERE probgam_flag IS NOT NULL AND pgsi_category IS NOT NULL) AS n_checked,
  count(*) FILTER (WHERE probgam_flag IS NOT NULL AND pgsi_category IS NOT NULL
                   AND ((probgam_flag = 1) <> (pgsi_category = 'Problem gambling'))) AS n_violations
FROM cs
"""
)


def column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of every analysis-ready column (numeric, categorical, label, percentage) from its name and type."""
    from ..operators.columns import column_kinds as kinds
    from .cross_section import build_cross_section

    return kinds(build_cross_section(spark, data_dir))

