"""Cross-section job: coded interview export to one analysis-ready row per respondent.

The raw export is one row per interview with coded doubles. Repeated
interviews are identical copies, so one row per serial survives (a hash
aggregate with map-side combining, safe for hot keys). Codes become NULL,
each decoded variable gets its label, and the severity score is banded and
flagged. The model-ready layer keeps raw, decoded and reason columns side by
side; the analysis-ready layer keeps the decoded columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import (
    HSE_MISSING_CODES,
    PGSI_3CAT,
    PGSI_BANDS,
    band_score,
    collapse_levels,
    decode_codes,
    in_domain,
    missing_reason,
    nan_to_null,
    recode,
    threshold_flag,
    within,
)
from ..functions.harmonise import HSE_AGE_CODES
from ..sources.io import read_table, require_columns, write_parquet

RAW_TABLE = "hse_respondents"

RAW_COLUMNS = [
    "Seriala",
    "psu",
    "HSEYr",
    "Sex",
    "age16g5",
    "origin2",
    "HHINC3",
    "nssec8",
    "GHQ12Scr",
    "PGSIsc",
    "probgam",
    "onlinegam",
    "BMI",
    "wt_int",
]

# Value labels of the cross-section codes.
SEX_LABELS = {1: "male", 2: "female"}
ETHNICITY_LABELS = {1: "White", 2: "Mixed", 3: "Asian", 4: "Black", 5: "Other"}
INCOME_LABELS = {1: "low", 2: "medium", 3: "high"}

# Allowed code sets of the coded columns (missing codes are always allowed).
DOMAINS: dict[str, list[float]] = {
    "Sex": [1, 2],
    "age16g5": list(range(1, 16)),
    "origin2": list(range(1, 6)),
    "HHINC3": [1, 2, 3],
    "nssec8": [*range(1, 9), 99],
    "probgam": [0, 1],
    "onlinegam": [0, 1],
    "GHQ12Scr": list(range(0, 13)),
    "PGSIsc": list(range(0, 28)),
}

ANALYSIS_COLUMNS = [
    "participant_id",
    "survey_year",
    "sex",
    "age_group",
    "ethnicity",
    "income_group",
    "ghq12_score",
    "pgsi_score",
    "pgsi_category",
    "pgsi_3cat",
    "problem_gambling",
    "online_gambling",
    "bmi",
    "pgsi_reason",
    "ghq12_reason",
]


def one_row_per_serial(raw: DataFrame) -> DataFrame:
    """Repeated interviews are identical copies: keep one row per serial."""
    return raw.dropDuplicates(["Seriala"])


def decode_cross_section(raw: DataFrame) -> DataFrame:
    """Model-ready layer: raw columns (as ``raw_<name>``), decoded columns and missing reasons.

    Decoding runs in two projections: the first cleans each raw value once
    (NaN to NULL, codes and out-of-domain values to NULL), the second derives
    labels, bands and flags from those columns, so each cleaned value is
    computed once per row rather than inside every derived expression.
    """
    require_columns(raw, RAW_COLUMNS, source=RAW_TABLE)
    codes = list(HSE_MISSING_CODES)
    cleaned = one_row_per_serial(raw).select(
        *[F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS],
        within(decode_codes("GHQ12Scr", codes), 0, 12).alias("ghq12_score"),
        within(decode_codes("PGSIsc", codes), 0, 27).alias("pgsi_score"),
        nan_to_null("BMI").alias("__bmi"),
    )
    band = band_score("pgsi_score", PGSI_BANDS)
    return cleaned.select(
        *[f"raw_{c}" for c in RAW_COLUMNS],
        F.col("raw_Seriala").cast("bigint").alias("participant_id"),
        nan_to_null("raw_HSEYr").cast("int").alias("survey_year"),
        recode("raw_Sex", SEX_LABELS).alias("sex"),
        recode("raw_age16g5", HSE_AGE_CODES).alias("age_group"),
        recode("raw_origin2", ETHNICITY_LABELS).alias("ethnicity"),
        recode("raw_HHINC3", INCOME_LABELS).alias("income_group"),
        "ghq12_score",
        "pgsi_score",
        band.alias("pgsi_category"),
        collapse_levels(band, PGSI_3CAT).alias("pgsi_3cat"),
        threshold_flag("pgsi_score", 8).alias("problem_gambling"),
        in_domain("raw_onlinegam", [0, 1]).cast("int").alias("online_gambling"),
        F.when(F.col("__bmi") > 0, F.col("__bmi")).alias("bmi"),
        missing_reason("raw_PGSIsc", HSE_MISSING_CODES).alias("pgsi_reason"),
        missing_reason("raw_GHQ12Scr", HSE_MISSING_CODES).alias("ghq12_reason"),
        in_domain("raw_probgam", [0, 1]).alias("probgam_flag"),
        nan_to_null("raw_wt_int").alias("weight"),
    )


def analysis_ready(model_ready: DataFrame) -> DataFrame:
    return model_ready.select(*ANALYSIS_COLUMNS)


def decoded_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready cross-section read from ``data_dir``."""
    return decode_cross_section(read_table(spark, data_dir, RAW_TABLE))


def build_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis-ready cross-section: one decoded row per respondent."""
    return analysis_ready(decoded_cross_section(spark, data_dir))


def run_cross_section_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the model-ready and analysis-ready layers; each replaces earlier output only when complete."""
    model_ready = decoded_cross_section(spark, data_dir)
    base = out_dir.rstrip("/")
    model_path = write_parquet(model_ready, f"{base}/model_ready/cross_section")
    written = spark.read.parquet(model_path)
    analysis_path = write_parquet(analysis_ready(written), f"{base}/analysis_ready/cross_section")
    return {"model_ready": model_path, "analysis_ready": analysis_path}


# Decoding of the cross-section in SQL, shared by the reference queries below.
CROSS_SECTION_SQL = """
cs_raw AS (
  SELECT DISTINCT ON (Seriala) *,
    CASE WHEN isnan(GHQ12Scr) THEN NULL ELSE GHQ12Scr END AS g0,
    CASE WHEN isnan(PGSIsc) THEN NULL ELSE PGSIsc END AS p0
  FROM hse_respondents
),
cs AS (
  SELECT
    CAST(Seriala AS BIGINT) AS participant_id,
    CAST(CASE WHEN isnan(HSEYr) THEN NULL ELSE HSEYr END AS INTEGER) AS survey_year,
    CASE Sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex,
    CASE WHEN age16g5 = 1 THEN '16–19'
         WHEN age16g5 BETWEEN 2 AND 14 AND age16g5 = floor(age16g5)
           THEN CAST(CAST(15 + 5 * (age16g5 - 1) AS INTEGER) AS VARCHAR) || '–' ||
                CAST(CAST(19 + 5 * (age16g5 - 1) AS INTEGER) AS VARCHAR)
         WHEN age16g5 = 15 THEN '85+' END AS age_group,
    CASE origin2 WHEN 1 THEN 'White' WHEN 2 THEN 'Mixed' WHEN 3 THEN 'Asian'
                 WHEN 4 THEN 'Black' WHEN 5 THEN 'Other' END AS ethnicity,
    CASE HHINC3 WHEN 1 THEN 'low' WHEN 2 THEN 'medium' WHEN 3 THEN 'high' END AS income_group,
    CASE WHEN g0 BETWEEN 0 AND 12 THEN g0 END AS ghq12_score,
    CASE WHEN p0 BETWEEN 0 AND 27 THEN p0 END AS pgsi_score,
    CASE WHEN p0 = 0 THEN 'No risk' WHEN p0 BETWEEN 1 AND 2 THEN 'Low risk'
         WHEN p0 BETWEEN 3 AND 7 THEN 'Moderate risk' WHEN p0 BETWEEN 8 AND 27 THEN 'Problem gambling'
    END AS pgsi_category,
    CASE WHEN p0 = 0 THEN 'No risk' WHEN p0 BETWEEN 1 AND 2 THEN 'Low risk'
         WHEN p0 BETWEEN 3 AND 27 AND NOT (p0 > 7 AND p0 < 8) THEN 'At-risk gambling'
    END AS pgsi_3cat,
    CASE WHEN p0 BETWEEN 8 AND 27 THEN 1 WHEN p0 BETWEEN 0 AND 27 THEN 0 END AS problem_gambling,
    CASE WHEN onlinegam IN (0, 1) THEN CAST(onlinegam AS INTEGER) END AS online_gambling,
    CASE WHEN BMI > 0 AND NOT isnan(BMI) THEN BMI END AS bmi,
    CASE WHEN p0 IS NULL THEN 'missing' WHEN p0 = -9 THEN 'refused' WHEN p0 = -8 THEN 'dont_know'
         WHEN p0 = -1 THEN 'not_applicable' ELSE 'observed' END AS pgsi_reason,
    CASE WHEN g0 IS NULL THEN 'missing' WHEN g0 = -9 THEN 'refused' WHEN g0 = -8 THEN 'dont_know'
         WHEN g0 = -1 THEN 'not_applicable' ELSE 'observed' END AS ghq12_reason,
    CASE WHEN probgam IN (0, 1) THEN probgam END AS probgam_flag,
    CASE WHEN isnan(wt_int) THEN NULL ELSE wt_int END AS weight,
    Sex AS raw_sex, age16g5 AS raw_age, HHINC3 AS raw_income, p0 AS raw_pgsi
  FROM cs_raw
)
"""

BUILD_CROSS_SECTION_SQL = "WITH " + CROSS_SECTION_SQL + "SELECT " + ", ".join(ANALYSIS_COLUMNS) + " FROM cs"
