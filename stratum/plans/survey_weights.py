"""Population figures from the cross-section: raked weights, and prevalences, odds and gaps whose errors respect its areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import PGSI_LEVELS
from ..functions.harmonise import AGE_BAND_LEVELS, MISSING, QUINTILE_LEVELS, SEX_LEVELS, harmonise_sex, income_third_to_quintile, parse_age_band
from ..operators.matching import matched_gaps
from ..operators.odds import odds_ratios
from ..operators.weighting import clustered_shares, rake
from ..sources.io import shared_dir, write_parquet
from .cross_section import CROSS_SECTION_SQL, decoded_cross_section
from .published import published_participation


def population_targets(published: DataFrame) -> dict[str, dict[str, float]]:
    """Weighted bases by sex and by age band, from the latest year of the published participation table."""
    rows = published.where(F.col("group_type").isin("sex", "age")).select(
        "survey_year", "group_type", F.when(F.col("group_type") == "sex", F.col("sex")).otherwise(parse_age_band("group_clean")).alias("level"), "weighted_n"
    )
    latest = published.agg(F.max("survey_year")).first()[0]
    bases = rows.where(F.col("survey_year") == latest).groupBy("group_type", "level").agg(F.sum("weighted_n").alias("n")).collect()
    return {column: {r.level: r.n for r in bases if r.group_type == kind} for column, kind in (("sex", "sex"), ("age_band", "age"))}


def raked_weights(respondents: DataFrame, targets: dict[str, dict[str, float]]) -> DataFrame:
    """Each decoded respondent's interview weight, and that weight raked to the targets by sex and age band.

    Respondents without a positive weight, a sex or an age band have no raked weight.
    """
    rows = respondents.select(
        "participant_id", harmonise_sex("sex").alias("sex"), parse_age_band("age_group").alias("age_band"), F.col("weight").alias("wt_int")
    )
    return rake(rows, "wt_int", targets)


def run_weighting_job(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the raked weights of all respondents; fails when the published shares are out of reach."""
    targets = population_targets(published_participation(spark, data_dir))
    return write_parquet(raked_weights(decoded_cross_section(spark, data_dir), targets), f"{out_dir.rstrip('/')}/interview_weights")


def rake_interview_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interview weights that match the published population by sex and by age band, written and read back."""
    return spark.read.parquet(run_weighting_job(spark, data_dir, f"{shared_dir(spark)}/weights"))


def design_based_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted prevalence of four risks per year and sex, with errors that respect the sample's areas."""
    rows = decoded_cross_section(spark, data_dir).where((F.col("weight") > 0) & ~F.isnan("weight"))
    flags = {
        "any_risk": F.col("pgsi_score") > 0,
        "problem_gambling": F.col("problem_gambling") == 1,
        "distress": F.col("ghq12_score") >= 4,
        "online_gambling": F.col("online_gambling") == 1,
    }
    return clustered_shares(rows, flags, ["survey_year", "sex"], "survey_year", "raw_psu", "weight")


# Each factor of the odds of any gambling risk: its base level and all its levels.
RISK_FACTORS = {
    "sex": ("female", SEX_LEVELS),
    "age": (AGE_BAND_LEVELS[0], AGE_BAND_LEVELS),
    "income": ("1", [*QUINTILE_LEVELS, MISSING]),
    "distress": ("no", ["no", "yes", MISSING]),
}
# What people have in common whose distress is compared.
BACKGROUND = ["survey_year", "sex", "age_group", "ethnicity", "income_group"]


def risk_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted odds ratios of any gambling risk by sex, age band, income quintile and distress.

    Respondents of unknown sex, age or severity, or without a positive weight, are left out.
    """
    score = F.col("ghq12_score")
    rows = decoded_cross_section(spark, data_dir).where((F.col("weight") > 0) & ~F.isnan("weight") & F.col("pgsi_score").isNotNull()).select(
        harmonise_sex("sex").alias("sex"),
        parse_age_band("age_group").alias("age"),
        income_third_to_quintile("income_group").alias("income"),
        F.when(score >= 4, "yes").when(score < 4, "no").otherwise(MISSING).alias("distress"),
        (F.col("pgsi_score") > 0).cast("int").alias("any_risk"), "raw_psu", "weight",
    )
    known = rows.where((F.col("sex") != MISSING) & (F.col("age") != MISSING))
    return odds_ratios(known, "any_risk", RISK_FACTORS, "raw_psu", "weight")


def matched_distress_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distress at each level of gambling risk above that of people without risk, overall and of the same background."""
    rows = decoded_cross_section(spark, data_dir).where("ghq12_score IS NOT NULL AND pgsi_category IS NOT NULL")
    return matched_gaps(rows, "pgsi_category", PGSI_LEVELS, "No risk", "ghq12_score", BACKGROUND, "raw_psu")


DESIGN_BASED_ESTIMATES_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """, areas AS (SELECT DISTINCT ON (Seriala) Seriala, psu FROM hse_respondents),
r AS (SELECT cs.*, psu FROM cs JOIN areas ON Seriala = participant_id WHERE weight > 0 AND NOT isnan(weight)),
m AS (SELECT survey_year, count(DISTINCT psu) AS m FROM r GROUP BY 1),
long AS (
  SELECT 'any_risk' AS indicator, survey_year, sex, psu, weight AS w, CAST(pgsi_score > 0 AS INT) AS y FROM r UNION ALL
  SELECT 'problem_gambling', survey_year, sex, psu, weight, problem_gambling FROM r UNION ALL
  SELECT 'distress', survey_year, sex, psu, weight, CAST(ghq12_score >= 4 AS INT) FROM r UNION ALL
  SELECT 'online_gambling', survey_year, sex, psu, weight, online_gambling FROM r),
g AS (SELECT indicator, survey_year, sex, count(*) AS n, sum(w * y) / sum(w) AS p, sum(w) AS sw, min(y) = max(y) AS equal
      FROM long WHERE y IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT l.indicator, l.survey_year, l.sex, l.psu, sum(w * (y - p)) / any_value(sw) AS t
      FROM long l JOIN g ON l.indicator = g.indicator AND l.survey_year = g.survey_year AND l.sex IS NOT DISTINCT FROM g.sex
      WHERE y IS NOT NULL GROUP BY 1, 2, 3, 4),
v AS (SELECT indicator, survey_year, sex, sum(t * t) AS t2 FROM t GROUP BY 1, 2, 3),
e AS (SELECT g.*, CASE WHEN m > 1 THEN CASE WHEN equal THEN 0 ELSE 100 * sqrt(m / (m - 1) * t2) END END AS se
      FROM g JOIN m USING (survey_year)
      JOIN v ON v.indicator = g.indicator AND v.survey_year = g.survey_year AND v.sex IS NOT DISTINCT FROM g.sex)
SELECT indicator, survey_year, sex, n, 100 * p AS pct, se, 100 * p - 1.96 * se AS ci_lower, 100 * p + 1.96 * se AS ci_upper,
  CASE WHEN NOT equal THEN se * se / (10000 * p * (1 - p) / n) END AS deff
FROM e
"""
)

# Matching is repeated for every area that is left out; area NULL leaves out none.
MATCHED_DISTRESS_GAP_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + """, areas AS (SELECT DISTINCT ON (Seriala) Seriala, psu FROM hse_respondents),
r AS (SELECT pgsi_category AS g, ghq12_score AS x, psu, concat_ws('|', coalesce(survey_year::VARCHAR, '?'), coalesce(sex, '?'), coalesce(age_group, '?'),
        coalesce(ethnicity, '?'), coalesce(income_group, '?')) AS b
      FROM cs JOIN areas ON Seriala = participant_id WHERE ghq12_score IS NOT NULL AND pgsi_category IS NOT NULL),
left_out AS (SELECT DISTINCT psu AS c FROM r UNION ALL SELECT NULL),
cells AS (SELECT c, b, g, count(*) AS n, sum(x) AS s FROM r JOIN left_out ON psu IS DISTINCT FROM c GROUP BY 1, 2, 3),
gaps AS (SELECT t.c, t.g, sum(t.n) AS n, sum(t.s - t.n * z.s / z.n) / sum(t.n) AS gap
         FROM cells t JOIN cells z ON t.c IS NOT DISTINCT FROM z.c AND t.b = z.b AND z.g = 'No risk' WHERE t.g <> 'No risk' GROUP BY 1, 2),
whole AS (SELECT g, count(*) AS n, avg(x) - (SELECT avg(x) FROM r WHERE g = 'No risk') AS gap_raw FROM r WHERE g <> 'No risk' GROUP BY 1),
m AS (SELECT count(DISTINCT psu) AS m FROM r),
e AS (SELECT w.g, w.n, gap_raw, coalesce(f.n, 0)::BIGINT AS n_matched, f.gap,
        (SELECT CASE WHEN count(*) = any_value(m) THEN sqrt((any_value(m) - 1) / any_value(m) * sum((o.gap - f.gap) ** 2)) END
         FROM gaps o, m WHERE o.g = w.g AND o.c IS NOT NULL) AS se
      FROM whole w LEFT JOIN gaps f ON f.g = w.g AND f.c IS NULL)
SELECT g AS pgsi_category, n, gap_raw, n_matched, gap, se, gap - 1.96 * se AS ci_lower, gap + 1.96 * se AS ci_upper FROM e
"""
)
