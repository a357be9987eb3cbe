"""Scoring the text item export: clean answers, sum scale items, fall back to stored scores.

The export holds one year's answers to the twelve distress items and nine
gambling severity items as text, with stray spaces, missing tokens and
negative codes. Column names are matched after trimming and lower-casing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import PGSI_BANDS, band_score, threshold_flag
from ..functions.harmonise import sex_or_null
from ..functions.text import clean_item, normalize_token
from ..operators.columns import standardize_columns
from ..sources.io import BROKEN_LINE, materialize, read_table, require_columns, scan_csv, write_parquet

ITEM_TABLE = "hse_item_export"

# The twelve distress (GHQ-12) items, each scored 0 or 1.
GHQ_ITEMS = [
    "ghqconc",
    "ghqsleep",
    "ghquse",
    "ghqdecis",
    "ghqstrai",
    "ghqover",
    "ghqenjoy",
    "ghqface",
    "ghqunhap",
    "ghqconfi",
    "ghqworth",
    "ghqhappy",
]

# The nine gambling severity (PGSI) items, each scored 0-3.
PGSI_ITEMS = [f"pgsi{i}" for i in range(1, 10)]

SCORED_COLUMNS = [
    "participant_id",
    "survey_year",
    "sex",
    "ghq12_score",
    "pgsi_score",
    "ghq12_distress",
    "problem_gambling",
    "pgsi_category",
]


# The export as delivered: two whole numbers, and answers as text.
EXPORT_TYPES = {"seriala": "bigint", "hseyr": "bigint"} | dict.fromkeys(
    ["sex", *GHQ_ITEMS, *PGSI_ITEMS, "ghq12scr", "pgsisc"], "string"
)


def run_item_import_job(spark: SparkSession, csv_path: str, out_dir: str) -> dict[str, str]:
    """Import the item export from CSV: a typed table with every answer as delivered, and the lines that don't parse.

    Fails when an expected column is absent. The typed table can be scored by ``score_items``.
    """
    lines = materialize(scan_csv(spark, csv_path, EXPORT_TYPES))
    broken = lines.where(F.col(BROKEN_LINE).isNotNull())
    base = out_dir.rstrip("/")
    return {
        "items": write_parquet(lines.where(F.col(BROKEN_LINE).isNull()).drop(BROKEN_LINE), f"{base}/{ITEM_TABLE}"),
        "broken": write_parquet(broken.select(BROKEN_LINE), f"{base}/{ITEM_TABLE}_broken_lines"),
    }


def scale_score(items: list[str], lo: float, hi: float, fallback: str, fallback_max: float) -> F.Column:
    """Sum of the answered items (whole numbers only); when none is answered, the stored score if within 0..fallback_max."""
    cleaned = [F.when(clean_item(c, lo, hi) % 1 == 0, clean_item(c, lo, hi)) for c in items]
    answered = sum((c.isNotNull().cast("int") for c in cleaned), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cleaned), F.lit(0.0))
    stored = clean_item(fallback, 0, fallback_max)
    return F.when(answered > 0, total).otherwise(stored)


def score_items(raw: DataFrame) -> DataFrame:
    df = standardize_columns(raw, style="lower")
    require_columns(df, ["seriala", "hseyr", "sex", *GHQ_ITEMS, *PGSI_ITEMS, "ghq12scr", "pgsisc"], source=ITEM_TABLE)
    ghq = scale_score(GHQ_ITEMS, 0, 1, "ghq12scr", 12)
    pgsi = scale_score(PGSI_ITEMS, 0, 3, "pgsisc", 27)
    sex = normalize_token("sex")
    scored = df.select(
        F.col("seriala").cast("bigint").alias("participant_id"),
        F.col("hseyr").cast("int").alias("survey_year"),
        sex_or_null(F.when(~sex.contains("."), sex)).alias("sex"),
        ghq.alias("ghq12_score"),
        pgsi.alias("pgsi_score"),
    )
    return scored.select(
        "participant_id",
        "survey_year",
        "sex",
        "ghq12_score",
        "pgsi_score",
        threshold_flag("ghq12_score", 4).alias("ghq12_distress"),
        threshold_flag("pgsi_score", 8).alias("problem_gambling"),
        band_score("pgsi_score", PGSI_BANDS).alias("pgsi_category"),
    )


def scale_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the items of each scale measure one thing: means, item-rest correlations and Cronbach's alpha.

    Respondents count for a scale if all its items are known. Every item keeps its
    row; what can't be computed is NULL.
    """
    df = standardize_columns(read_table(spark, data_dir, ITEM_TABLE), style="lower")
    scales = {"ghq12": (GHQ_ITEMS, 1), "pgsi": (PGSI_ITEMS, 3)}
    answers = []
    for scale, (items, most) in scales.items():
        known = [F.when(clean_item(c, 0, most) % 1 == 0, clean_item(c, 0, most)).alias(c) for c in items]
        long = F.inline(F.array(*[F.struct(F.lit(scale).alias("scale"), F.lit(c).alias("item"), F.col(c).alias("x"), F.col("total")) for c in items]))
        answers.append(df.select(*known).withColumn("total", sum(map(F.col, items))).where(F.col("total").isNotNull()).select(long))
    rest = F.col("total") - F.col("x")
    found = answers[0].unionByName(answers[1]).groupBy("scale", "item").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.corr("x", rest).alias("corr"),
        F.var_samp("x").alias("own"), F.var_samp(rest).alias("rest"), F.var_samp("total").alias("whole"),
    )
    every = spark.createDataFrame([(s, c, len(items)) for s, (items, _) in scales.items() for c in items], "scale string, item string, k int")
    items = F.sum("own").over(Window.partitionBy("scale"))  # one row for each item
    k, own = F.col("k"), F.col("own")
    return every.join(found, ["scale", "item"], "left").select(
        "scale", "item", F.coalesce("n", F.lit(0)).alias("n"), "mean",
        F.when((own > 0) & (F.col("rest") > 0), F.col("corr")).alias("item_rest_corr"),
        F.when(F.col("whole") > 0, k / (k - 1) * (1 - items / F.col("whole"))).alias("alpha"),
        F.when(F.col("rest") > 0, (k - 1) / (k - 2) * (1 - (items - own) / F.col("rest"))).alias("alpha_without"),
    )


def build_cross_section_from_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scored row per respondent of the text item export."""
    return score_items(read_table(spark, data_dir, ITEM_TABLE))


def run_item_scores_job(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_parquet(build_cross_section_from_items(spark, data_dir), out_path)


def _item_sql(c: str, lo: int, hi: int) -> str:
    t = f"lower(trim({c}))"
    num = f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST({t} AS DOUBLE) END"
    return f"CASE WHEN {num} BETWEEN {lo} AND {hi} THEN {num} END"


def _score_sql(items: list[str], lo: int, hi: int, fallback: str, fmax: int) -> str:
    cleaned = [_item_sql(c, lo, hi) for c in items]
    answered = " + ".join(f"(({c}) IS NOT NULL)::INT" for c in cleaned)
    total = " + ".join(f"coalesce({c}, 0)" for c in cleaned)
    return f"CASE WHEN ({answered}) > 0 THEN {total} ELSE {_item_sql(fallback, 0, fmax)} END"


BUILD_CROSS_SECTION_FROM_ITEMS_SQL = f"""
WITH s AS (SELECT CAST(Seriala AS BIGINT) AS participant_id, CAST(HSEYr AS INTEGER) AS survey_year,
  CASE WHEN lower(trim(Sex)) IN ('1', '1.0', 'm', 'male') THEN 'male'
       WHEN lower(trim(Sex)) IN ('2', '2.0', 'f', 'female') THEN 'female' END AS sex,
  {_score_sql([c.upper() for c in GHQ_ITEMS], 0, 1, 'GHQ12Scr', 12)} AS ghq12_score,
  {_score_sql([c.upper() for c in PGSI_ITEMS], 0, 3, 'PGSIsc', 27)} AS pgsi_score
  FROM hse_item_export)
SELECT *, CASE WHEN ghq12_score >= 4 THEN 1 WHEN ghq12_score IS NOT NULL THEN 0 END AS ghq12_distress,
  CASE WHEN pgsi_score >= 8 THEN 1 WHEN pgsi_score IS NOT NULL THEN 0 END AS problem_gambling,
  CASE WHEN pgsi_score = 0 THEN 'No risk' WHEN pgsi_score BETWEEN 1 AND 2 THEN 'Low risk'
       WHEN pgsi_score BETWEEN 3 AND 7 THEN 'Moderate risk' WHEN pgsi_score >= 8 THEN 'Problem gambling' END
    AS pgsi_category
FROM s
"""
