"""Published-table job: cells of summary sheets to clean tables.

The sheets arrive as one row per cell. Rows are rebuilt with one hash
aggregate per (sheet, row), labels are cleaned, non-data rows (bases,
notes, footnotes, blanks) are dropped, and text measures are parsed into
proportions. The input is a fixed, small set of sheets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import as_proportion, first_integer, is_data_label, squash_spaces, to_numeric
from ..sources.io import read_table, require_columns, write_parquet

CELLS_TABLE = "gsgb_sheet_cells"
MAX_COLUMNS = 5


def sheet_rows(spark: SparkSession, data_dir: str, sheet_prefix: str) -> DataFrame:
    """One row per sheet row of the sheets whose name starts with ``sheet_prefix``: c0..c4 text."""
    cells = read_table(spark, data_dir, CELLS_TABLE)
    require_columns(cells, ["sheet", "survey_year", "row_no", "col_no", "cell"], source=CELLS_TABLE)
    cells = cells.where(F.col("sheet").startswith(sheet_prefix) & (F.col("row_no") > 0))
    return cells.groupBy("sheet", "survey_year", "row_no").agg(
        *[F.max(F.when(F.col("col_no") == i, F.col("cell"))).alias(f"c{i}") for i in range(MAX_COLUMNS)]
    )


def _not_all_null(cols: list[Column]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | c.isNotNull()
    return cond


def data_rows(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Data rows only (labelled, not base/note/table/footnote, some measure present), with parsed measures."""
    parsed = rows.withColumns(measures)
    return parsed.where(is_data_label("c0") & _not_all_null([F.col(m) for m in measures]))


def published_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participation by sex and age group: proportions with and without lottery-only players, and bases."""
    rows = sheet_rows(spark, data_dir, "A.8 ")
    rows = data_rows(
        rows,
        {
            "pct_all": as_proportion("c1"),
            "pct_no_lottery": as_proportion("c2"),
            "unweighted_n": to_numeric("c3"),
            "weighted_n": to_numeric("c4"),
        },
    )
    label = squash_spaces("c0")
    group_type = (
        F.when(label.isin("All males", "All females"), F.lit("sex"))
        .when(label.startswith("Males ") | label.startswith("Females "), F.lit("sex_age"))
        .when(label.rlike(r"^[0-9]"), F.lit("age"))
        .otherwise(F.lit("all"))
    )
    sex = F.when(label.isin("All males") | label.startswith("Males "), F.lit("male")).when(
        label.isin("All females") | label.startswith("Females "), F.lit("female")
    )
    age = F.regexp_extract(label, r"([0-9]+ to [0-9]+|[0-9]+ plus)", 1)
    return rows.select(
        F.col("survey_year").cast("int").alias("survey_year"),
        label.alias("group_clean"),
        group_type.alias("group_type"),
        sex.alias("sex"),
        F.when(age != "", age).alias("age_group"),
        "pct_all",
        "pct_no_lottery",
        "unweighted_n",
        "weighted_n",
    )


def published_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participation by gambling activity for all, men and women; the sheets are in percent."""
    rows = sheet_rows(spark, data_dir, "A.11 ")
    rows = data_rows(
        rows,
        {
            "pct_all": to_numeric("c1") / F.lit(100.0),
            "pct_male": to_numeric("c2") / F.lit(100.0),
            "pct_female": to_numeric("c3") / F.lit(100.0),
        },
    )
    return rows.select(
        F.col("survey_year").cast("int").alias("survey_year"),
        squash_spaces("c0").alias("activity"),
        "pct_all",
        "pct_male",
        "pct_female",
    )


def published_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons for gambling with proportions for men and women."""
    rows = sheet_rows(spark, data_dir, "A.14 ")
    rows = data_rows(rows, {"pct_male": as_proportion("c1"), "pct_female": as_proportion("c2")})
    return rows.select(
        F.col("survey_year").cast("int").alias("survey_year"),
        squash_spaces("c0").alias("reason"),
        "pct_male",
        "pct_female",
    )


def published_feelings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How gambling made people feel: one row per 0-10 score with its label and two proportions."""
    rows = sheet_rows(spark, data_dir, "A.15 ")
    label = F.trim(F.col("c0"))
    rows = rows.where(label.rlike(r"^[0-9]"))
    return rows.select(
        F.col("survey_year").cast("int").alias("survey_year"),
        first_integer(label).alias("feeling_score"),
        F.regexp_extract(label, r"\(([^)]*)\)", 1).alias("feeling_label"),
        as_proportion("c1").alias("pct_all_gamblers"),
        as_proportion("c2").alias("pct_excl_lottery_only"),
    )


PUBLISHED_TABLES = {
    "published_participation": (published_participation, ["pct_all", "pct_no_lottery"]),
    "published_activities": (published_activities, ["pct_all", "pct_male", "pct_female"]),
    "published_reasons": (published_reasons, ["pct_male", "pct_female"]),
    "published_feelings": (published_feelings, ["pct_all_gamblers", "pct_excl_lottery_only"]),
}


def run_published_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write each clean published table."""
    base = out_dir.rstrip("/")
    return {name: write_parquet(fn(spark, data_dir), f"{base}/{name}") for name, (fn, _) in PUBLISHED_TABLES.items()}


def lottery_exclusion_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between participation including and excluding lottery-only players, absolute and relative."""
    p = published_participation(spark, data_dir)
    gap = F.col("pct_all") - F.col("pct_no_lottery")
    return p.select(
        "survey_year",
        "group_clean",
        gap.alias("gap"),
        F.when(F.col("pct_all") != 0, gap / F.col("pct_all")).alias("rel_gap"),
    )


def top_activities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most common activities per survey year by the mean of their available proportions."""
    a = published_activities(spark, data_dir)
    measures = [F.col("pct_all"), F.col("pct_male"), F.col("pct_female")]
    total = sum((F.coalesce(m, F.lit(0.0)) for m in measures), F.lit(0.0))
    present = sum((m.isNotNull().cast("int") for m in measures), F.lit(0))
    scored = a.withColumn("score", F.when(present > 0, total / present)).where(F.col("score").isNotNull())
    w = Window.partitionBy("survey_year").orderBy(F.col("score").desc(), F.col("activity").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("survey_year", F.col("rank").cast("int"), "activity", "score")


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean published table and proportion column: rows, NULLs, values outside 0-1, year range."""
    parts = []
    for name, (fn, cols) in PUBLISHED_TABLES.items():
        t = fn(spark, data_dir)
        for c in cols:
            v = F.col(c)
            parts.append(
                t.agg(
                    F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(v.isNull()).alias("n_null"),
                    F.count_if((v < 0) | (v > 1)).alias("n_out_of_range"),
                    F.min("survey_year").cast("int").alias("year_min"),
                    F.max("survey_year").cast("int").alias("year_max"),
                ).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sheet_rows_sql(prefix: str) -> str:
    return f"""rows AS (
  SELECT sheet, survey_year, row_no,
    max(CASE WHEN col_no = 0 THEN cell END) AS c0, max(CASE WHEN col_no = 1 THEN cell END) AS c1,
    max(CASE WHEN col_no = 2 THEN cell END) AS c2, max(CASE WHEN col_no = 3 THEN cell END) AS c3,
    max(CASE WHEN col_no = 4 THEN cell END) AS c4
  FROM gsgb_sheet_cells WHERE starts_with(sheet, '{prefix}') AND row_no > 0 GROUP BY 1, 2, 3
)"""


def _num_sql(c: str) -> str:
    s = f"regexp_replace({c}, '[%,\\s]', '', 'g')"
    return f"CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST({s} AS DOUBLE) END"


def _prop_sql(c: str) -> str:
    n = _num_sql(c)
    return f"CASE WHEN contains({c}, '%') OR {n} > 1.5 THEN {n} / 100.0 ELSE {n} END"


_DATA_LABEL_SQL = """trim(c0) IS NOT NULL AND trim(c0) <> '' AND NOT starts_with(trim(c0), 'Base')
  AND NOT starts_with(trim(c0), 'Note') AND NOT starts_with(trim(c0), 'Table')
  AND NOT regexp_matches(trim(c0), '^[ivx]+ ')"""

PUBLISHED_PARTICIPATION_SQL = (
    "WITH "
    + _sheet_rows_sql("A.8 ")
    + f""",
p AS (SELECT survey_year, trim(regexp_replace(c0, '\\s+', ' ', 'g')) AS lbl,
  {_prop_sql('c1')} AS pct_all, {_prop_sql('c2')} AS pct_no_lottery,
  {_num_sql('c3')} AS unweighted_n, {_num_sql('c4')} AS weighted_n, c0 FROM rows)
SELECT CAST(survey_year AS INTEGER) AS survey_year, lbl AS group_clean,
  CASE WHEN lbl IN ('All males', 'All females') THEN 'sex'
       WHEN starts_with(lbl, 'Males ') OR starts_with(lbl, 'Females ') THEN 'sex_age'
       WHEN regexp_matches(lbl, '^[0-9]') THEN 'age' ELSE 'all' END AS group_type,
  CASE WHEN lbl = 'All males' OR starts_with(lbl, 'Males ') THEN 'male'
       WHEN lbl = 'All females' OR starts_with(lbl, 'Females ') THEN 'female' END AS sex,
  nullif(regexp_extract(lbl, '([0-9]+ to [0-9]+|[0-9]+ plus)', 1), '') AS age_group,
  pct_all, pct_no_lottery, unweighted_n, weighted_n
FROM p WHERE {_DATA_LABEL_SQL}
  AND (pct_all IS NOT NULL OR pct_no_lottery IS NOT NULL OR unweighted_n IS NOT NULL OR weighted_n IS NOT NULL)
"""
)

PUBLISHED_FEELINGS_SQL = (
    "WITH "
    + _sheet_rows_sql("A.15 ")
    + f"""
SELECT CAST(survey_year AS INTEGER) AS survey_year,
  CAST(regexp_extract(trim(c0), '([0-9]+)', 1) AS INTEGER) AS feeling_score,
  regexp_extract(trim(c0), '\\(([^)]*)\\)', 1) AS feeling_label,
  {_prop_sql('c1')} AS pct_all_gamblers, {_prop_sql('c2')} AS pct_excl_lottery_only
FROM rows WHERE regexp_matches(trim(c0), '^[0-9]')
"""
)

PUBLISHED_ACTIVITIES_SQL = (
    "WITH "
    + _sheet_rows_sql("A.11 ")
    + f""",
p AS (SELECT survey_year, c0, {_num_sql('c1')} / 100.0 AS pct_all, {_num_sql('c2')} / 100.0 AS pct_male,
  {_num_sql('c3')} / 100.0 AS pct_female FROM rows)
SELECT CAST(survey_year AS INTEGER) AS survey_year, trim(regexp_replace(c0, '\\s+', ' ', 'g')) AS activity,
  pct_all, pct_male, pct_female
FROM p WHERE {_DATA_LABEL_SQL} AND (pct_all IS NOT NULL OR pct_male IS NOT NULL OR pct_female IS NOT NULL)
"""
)

PUBLISHED_REASONS_SQL = (
    "WITH "
    + _sheet_rows_sql("A.14 ")
    + f""",
p AS (SELECT survey_year, c0, {_prop_sql('c1')} AS pct_male, {_prop_sql('c2')} AS pct_female FROM rows)
SELECT CAST(survey_year AS INTEGER) AS survey_year, trim(regexp_replace(c0, '\\s+', ' ', 'g')) AS reason,
  pct_male, pct_female
FROM p WHERE {_DATA_LABEL_SQL} AND (pct_male IS NOT NULL OR pct_female IS NOT NULL)
"""
)

TOP_ACTIVITIES_SQL = (
    "WITH "
    + PUBLISHED_ACTIVITIES_SQL[len("WITH ") :].replace(
        "SELECT CAST(survey_year AS INTEGER) AS survey_year, trim(",
        ", a AS (SELECT CAST(survey_year AS INTEGER) AS survey_year, trim(",
        1,
    )
    + """), s AS (SELECT survey_year, activity,
   (coalesce(pct_all, 0) + coalesce(pct_male, 0) + coalesce(pct_female, 0)) /
   nullif((pct_all IS NOT NULL)::INT + (pct_male IS NOT NULL)::INT + (pct_female IS NOT NULL)::INT, 0) AS score FROM a),
r AS (SELECT *, row_number() OVER (PARTITION BY survey_year ORDER BY score DESC, activity) AS rank
      FROM s WHERE score IS NOT NULL)
SELECT survey_year, CAST(rank AS INTEGER) AS rank, activity, score FROM r WHERE rank <= 5
"""
)

LOTTERY_EXCLUSION_GAP_SQL = (
    "WITH "
    + PUBLISHED_PARTICIPATION_SQL[len("WITH ") :].replace(
        "SELECT CAST(survey_year AS INTEGER) AS survey_year, lbl AS group_clean,",
        ", pp AS (SELECT CAST(survey_year AS INTEGER) AS survey_year, lbl AS group_clean,",
        1,
    )
    + """)
SELECT survey_year, group_clean, pct_all - pct_no_lottery AS gap,
  CASE WHEN pct_all <> 0 THEN (pct_all - pct_no_lottery) / pct_all END AS rel_gap
FROM pp
"""
)
