"""Change over time: anxiety in the panel, who stays in the panel, and published figures year on year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.harmonise import MISSING, age_to_band, harmonise_sex
from .harmonised import HARMONISED_SQL, harmonise_panel
from .panel import panel_frame
from .published import PUBLISHED_TABLES

ANXIETY_YEARS = (2019, 2023)
Z_95 = 1.96
# Income quintiles as three categories.
INCOME_CATEGORIES = {"1": "Low income", "2": "Low income", "3": "Medium income", "4": "High income", "5": "High income", MISSING: "Missing"}
# The column that names the items of each published table.
PUBLISHED_ITEMS = {
    "published_participation": "group_clean",
    "published_activities": "activity",
    "published_reasons": "reason",
    "published_feelings": "feeling_score",
}


def panel_anxiety_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean anxiety with its 95% interval, overall and by sex, age band and income category.

    The last wave asks another question on another scale, so items are kept
    apart. One aggregation with grouping sets gives all breakdowns.
    """
    rows = harmonise_panel(panel_frame(spark, data_dir)).where(
        F.col("anxiety_level").isNotNull() & (F.col("age_group_harmonised") != MISSING) & F.col("survey_year_harmonised").between(*ANXIETY_YEARS)
    )
    categories = F.create_map(*(F.lit(x) for pair in INCOME_CATEGORIES.items() for x in pair))
    rows = rows.select(
        F.when(F.col("wave") == "N", "mhgad").otherwise("mhealthtyp1").alias("item"),
        F.col("survey_year_harmonised").alias("interview_year"),
        F.col("sex_harmonised").alias("sex"),
        F.col("age_group_harmonised").alias("age_group"),
        F.try_element_at(categories, F.col("income_quintile_harmonised")).alias("income_category"),
        "anxiety_level",
    )
    keys, breakdowns = ["item", "interview_year"], ["sex", "age_group", "income_category"]
    grouped = rows.groupingSets([keys, *([*keys, b] for b in breakdowns)], *keys, *breakdowns).agg(
        F.grouping_id().alias("__set"), F.count(F.lit(1)).alias("n"), F.avg("anxiety_level").alias("mean"), F.stddev_samp("anxiety_level").alias("sd")
    )
    # A set's number has a bit for each column that it leaves out, the last column's bit being the lowest.
    breakdown = F.lit("all")
    for bit, name in enumerate(reversed(breakdowns)):
        breakdown = F.when(F.col("__set").bitwiseAND(1 << bit) == 0, name).otherwise(breakdown)
    half = Z_95 * F.col("sd") / F.sqrt("n")
    return grouped.where(F.coalesce(F.col("sex"), F.lit("all")) != MISSING).select(
        *keys, breakdown.alias("breakdown"), F.coalesce(*breakdowns, F.lit("all")).alias("level"), "n", "mean", "sd",
        (F.col("mean") - half).alias("ci_lower"), (F.col("mean") + half).alias("ci_upper"),
    )


def panel_attrition_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who of the first wave is interviewed again, and the distress of those who stay and those who leave."""
    person = Window.partitionBy("participant_id")
    seen = {f"in_{letter.lower()}": F.max((F.col("wave") == letter).cast("int")).over(person) for letter in ("L", "N")}
    base = panel_frame(spark, data_dir, balanced=False).withColumns(seen).where(F.col("wave") == "K")
    levels = {"all": F.lit("all"), "sex": harmonise_sex("sex"), "age_group": age_to_band("age_years"), "region": F.coalesce("region", F.lit(MISSING))}
    pairs = F.array(*(F.struct(F.lit(a).alias("attribute"), level.alias("level")) for a, level in levels.items()))
    both, score = F.col("in_l") * F.col("in_n"), F.col("mental_health_score")
    return base.select(F.inline(pairs), "in_l", "in_n", "mental_health_score").groupBy("attribute", "level").agg(
        F.count(F.lit(1)).alias("n_base"),
        (100 * F.avg("in_l")).alias("pct_in_l"),
        (100 * F.avg("in_n")).alias("pct_in_n"),
        (100 * F.avg(both)).alias("pct_in_all"),
        F.avg(F.when(both == 1, score)).alias("mean_distress_stayed"),
        F.avg(F.when(both == 0, score)).alias("mean_distress_left"),
    )


def published_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """All published proportions in one long table of percentages, each with its change from the year before."""
    parts = []
    for name, (table, measures) in PUBLISHED_TABLES.items():
        rows = table(spark, data_dir).select("survey_year", F.col(PUBLISHED_ITEMS[name]).cast("string").alias("item"), *measures)
        long = rows.unpivot(["survey_year", "item"], measures, "measure", "share")
        parts.append(long.withColumn("topic", F.lit(name.removeprefix("published_"))))
    figures = reduce(DataFrame.unionByName, parts).select(
        "survey_year", "topic", "item", F.expr("substring(measure, length('pct_') + 1)").alias("measure"), (100 * F.col("share")).alias("pct")
    )
    keys = ["survey_year", "topic", "item", "measure"]
    before = figures.select((F.col("survey_year") + 1).alias("survey_year"), *keys[1:], F.col("pct").alias("before"))
    return figures.join(before, keys, "left").select(*keys, "pct", (F.col("pct") - F.col("before")).alias("change"))


PANEL_ANXIETY_TRENDS_SQL = (
    "WITH "
    + HARMONISED_SQL
    + """, r AS (
  SELECT CASE WHEN h.wave = 'N' THEN 'mhgad' ELSE 'mhealthtyp1' END AS item, interview_year, anxiety_level AS x,
    sex_harmonised AS sex, age_group_harmonised AS age_group,
    CASE WHEN income_quintile_harmonised IN ('1', '2') THEN 'Low income' WHEN income_quintile_harmonised = '3' THEN 'Medium income'
         WHEN income_quintile_harmonised IN ('4', '5') THEN 'High income' ELSE 'Missing' END AS income_category
  FROM h JOIN panel p ON h.dataset = 'UKHLS' AND h.participant_id = p.participant_id AND h.wave = p.wave
  WHERE anxiety_level IS NOT NULL AND age_group_harmonised <> 'missing' AND interview_year BETWEEN 2019 AND 2023),
long AS (
  SELECT item, interview_year, 'all' AS breakdown, 'all' AS level, x FROM r UNION ALL
  SELECT item, interview_year, 'sex', sex, x FROM r WHERE sex <> 'missing' UNION ALL
  SELECT item, interview_year, 'age_group', age_group, x FROM r UNION ALL
  SELECT item, interview_year, 'income_category', income_category, x FROM r)
SELECT item, interview_year, breakdown, level, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd,
  avg(x) - 1.96 * stddev_samp(x) / sqrt(count(*)) AS ci_lower, avg(x) + 1.96 * stddev_samp(x) / sqrt(count(*)) AS ci_upper
FROM long GROUP BY 1, 2, 3, 4
"""
)

PANEL_ATTRITION_BIAS_SQL = """
WITH k AS (SELECT * FROM k_indresp QUALIFY row_number() OVER (PARTITION BY pidp ORDER BY k_istrtdat) = 1),
b AS (
  SELECT pidp IN (SELECT pidp FROM l_indresp) AS in_l, pidp IN (SELECT pidp FROM n_indresp) AS in_n,
    CASE WHEN isnan(k_scghq1_dv) OR k_scghq1_dv IN (-9, -8, -7, -2, -1) THEN NULL ELSE k_scghq1_dv END AS score,
    CASE k_sex_dv WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE 'missing' END AS sex,
    CASE WHEN isnan(k_age_dv) OR k_age_dv IS NULL OR floor(k_age_dv) < 18 THEN 'missing' WHEN floor(k_age_dv) < 25 THEN '18–24'
         WHEN floor(k_age_dv) < 35 THEN '25–34' WHEN floor(k_age_dv) < 45 THEN '35–44' WHEN floor(k_age_dv) < 55 THEN '45–54'
         WHEN floor(k_age_dv) < 65 THEN '55–64' WHEN floor(k_age_dv) < 75 THEN '65–74' ELSE '75+' END AS age_group,
    coalesce((SELECT any_value(code_label) FROM codebook WHERE source = 'ukhls' AND variable = 'k_gor_dv' AND code = k_gor_dv AND code > 0), 'missing') AS region
  FROM k),
long AS (
  SELECT 'all' AS attribute, 'all' AS level, * FROM b UNION ALL SELECT 'sex', sex, * FROM b UNION ALL
  SELECT 'age_group', age_group, * FROM b UNION ALL SELECT 'region', region, * FROM b)
SELECT attribute, level, count(*) AS n_base, 100 * avg(in_l::INT) AS pct_in_l, 100 * avg(in_n::INT) AS pct_in_n,
  100 * avg((in_l AND in_n)::INT) AS pct_in_all, avg(score) FILTER (WHERE in_l AND in_n) AS mean_distress_stayed,
  avg(score) FILTER (WHERE NOT (in_l AND in_n)) AS mean_distress_left
FROM long GROUP BY 1, 2
"""
