"""Data-quality reports over the raw tables: missing cells, duplicates, domains, coverage, validation.

Each report is one aggregation per table (all per-column counts in a single
``agg``), unpivoted to a tidy table; duplicate counts use one ``distinct``
per table, which Spark runs as a partially aggregated hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions.codes import HSE_MISSING_CODES, PANEL_MISSING_CODES
from ..operators.columns import standardize_columns
from ..sources.io import read_table, require_columns
from .cross_section import DOMAINS, RAW_COLUMNS, RAW_TABLE
from .item_scores import EXPORT_TYPES
from .panel import WAVE_VARIABLES, WAVES


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def _null_cell(df: DataFrame, c: str):
    v = F.col(c)
    return v.isNull() | F.isnan(v) if _is_double(df, c) else v.isNull()


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw cross-section column: type, NULL (or NaN) count and percentage, ranked worst first."""
    raw = read_table(spark, data_dir, RAW_TABLE)
    cols = raw.columns
    counts = raw.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(_null_cell(raw, c)).alias(c) for c in cols])
    long = counts.unpivot(["__rows"], cols, "column_name", "n_null")
    types = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in raw.schema.fields], "column_name string, data_type string"
    )
    out = long.join(F.broadcast(types), "column_name")
    w = Window.orderBy(F.col("n_null").desc(), F.col("column_name"))
    return out.select(
        "column_name",
        "data_type",
        "n_null",
        (F.lit(100.0) * F.col("n_null") / F.col("__rows")).alias("pct_null"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def _rows_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n_rows, distinct whole rows (NULL equals NULL, NaN equals NaN), distinct keys and repeated keys."""
    whole = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__c"))
    key_stats = per_key.agg(
        F.sum("__c").alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("__c") > 1).alias("keys_repeated"),
    )
    return key_stats.crossJoin(whole)


# Raw tables checked for duplicates, with the key of each.
DUPLICATE_KEYS = {
    "hse_respondents": ["Seriala"],
    "hse_item_export": ["Seriala"],
    "k_indresp": ["pidp"],
    "l_indresp": ["pidp"],
    "n_indresp": ["pidp"],
    "risk_scores": ["model", "Seriala"],
}


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: surplus whole-row copies, surplus rows on the key, keys seen more than once."""
    parts = []
    for name, keys in DUPLICATE_KEYS.items():
        stats = _rows_keys(read_table(spark, data_dir, name), keys)
        parts.append(
            stats.select(
                F.lit(name).alias("table_name"),
                "n_rows",
                (F.col("n_rows") - F.col("distinct_rows")).alias("dup_rows"),
                (F.col("n_rows") - F.col("distinct_keys")).alias("dup_key_rows"),
                "keys_repeated",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coded raw cross-section column: values checked and values outside the allowed set."""
    raw = read_table(spark, data_dir, RAW_TABLE, list(DOMAINS))
    codes = [float(c) for c in HSE_MISSING_CODES]
    aggs = []
    for c, allowed in DOMAINS.items():
        v = F.col(c)
        checked = v.isNotNull() & ~F.isnan(v)
        ok = v.isin(*[float(a) for a in allowed], *codes)
        aggs += [F.count_if(checked).alias(f"{c}__n"), F.count_if(checked & ~ok).alias(f"{c}__v")]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n_checked"), F.col(f"{c}__v").alias("n_violations"))
            for c in DOMAINS
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def _codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    cb = read_table(spark, data_dir, "codebook")
    require_columns(cb, ["source", "wave", "variable", "var_label", "code", "construct"], source="codebook")
    return cb


RAW_SOURCES = [("hse_respondents", "hse", None)] + [(w.table, "ukhls", w.letter.lower()) for w in WAVES]


def variable_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw column with its codebook label, row count and non-NULL (non-NaN) cells, stacked across tables."""
    cb = _codebook(spark, data_dir)
    labels = cb.where(F.col("code").isNull() | F.isnan("code")).select("source", "wave", "variable", "var_label")
    labels = labels.groupBy("source", "wave", "variable").agg(F.min("var_label").alias("var_label"))
    parts = []
    for table, source, wave in RAW_SOURCES:
        raw = read_table(spark, data_dir, table)
        cols = raw.columns
        counts = raw.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(~_null_cell(raw, c)).alias(c) for c in cols])
        long = counts.unpivot(["n_rows"], cols, "variable", "n_non_null")
        parts.append(
            long.select(
                F.lit(table).alias("table_name"),
                "variable",
                F.lit(wave).cast("string").alias("wave"),
                F.lit(source).alias("source"),
                "n_rows",
                "n_non_null",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    cond = (
        (out["source"] == labels["source"])
        & out["wave"].eqNullSafe(labels["wave"])
        & (out["variable"] == labels["variable"])
    )
    joined = out.join(F.broadcast(labels), cond, "left")
    return joined.select(
        out["table_name"], out["variable"], out["wave"], labels["var_label"], out["n_rows"], out["n_non_null"]
    )


def variable_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which constructs each source carries, by which raw variables, with the share of usable cells."""
    cb = _codebook(spark, data_dir).where(F.col("construct").isNotNull())
    spec = cb.select("construct", "source", "variable").distinct().collect()
    constructs = sorted({r["construct"] for r in spec})
    by_source: dict[tuple[str, str], list[str]] = {}
    for r in spec:
        by_source.setdefault((r["construct"], r["source"]), []).append(r["variable"])
    code_sets = {"hse": list(HSE_MISSING_CODES), "ukhls": list(PANEL_MISSING_CODES)}
    source_tables = {"hse": ["hse_respondents"], "ukhls": [w.table for w in WAVES]}
    parts = []
    for source, tables in source_tables.items():
        for table in tables:
            raw = read_table(spark, data_dir, table)
            usable = []
            for construct in constructs:
                for v in by_source.get((construct, source), []):
                    if v in raw.columns:
                        bad = _null_cell(raw, v) | F.col(v).cast("double").isin(*[float(c) for c in code_sets[source]])
                        usable.append(F.struct(F.lit(construct).alias("construct"), F.count_if(~bad).alias("usable")))
            if usable:
                found = raw.agg(F.count(F.lit(1)).alias("cells"), F.array(*usable).alias("all"))  # one scan for all variables
                parts.append(found.select(F.lit(source).alias("source"), "cells", F.inline("all")))
    cov = reduce(DataFrame.unionByName, parts)
    cov = cov.groupBy("construct", "source").agg(F.sum("cells").alias("cells"), F.sum("usable").alias("usable"))
    grid_rows = []
    for construct in constructs:
        for source in source_tables:
            names = sorted(set(by_source.get((construct, source), [])))
            grid_rows.append((construct, source, ",".join(names)))
    grid = spark.createDataFrame(grid_rows, "construct string, source string, variables string")
    out = grid.join(cov, ["construct", "source"], "left")
    available = F.col("variables") != ""
    out = out.select(
        "construct",
        "source",
        "variables",
        available.alias("available"),
        F.when(available & (F.col("cells") > 0), F.lit(100.0) * F.col("usable") / F.col("cells")).alias("coverage_pct"),
    )
    both = Window.partitionBy("construct")
    return out.withColumn("all_sources", F.min(F.col("available").cast("int")).over(both) == 1)


# Key columns and year columns of each raw source for the validation report.
VALIDATION_SOURCES = {
    "hse_respondents": (["Seriala"], "HSEYr", True),
    "hse_item_export": (["Seriala"], "HSEYr", True),
    "k_indresp": (["pidp"], "k_intdaty_dv", False),
    "l_indresp": (["pidp"], "l_intdaty_dv", False),
    "n_indresp": (["pidp"], "n_intdaty_dv", False),
    "gsgb_sheet_cells": (["sheet", "row_no", "col_no"], "survey_year", True),
}

# Every column that some job reads, by source; names match in any case.
REQUIRED_COLUMNS = {
    "hse_respondents": RAW_COLUMNS,
    "hse_item_export": [*EXPORT_TYPES],
    **{w.table: ["pidp", *(f"{w.prefix}{v}" for v in [*WAVE_VARIABLES, w.anxiety])] for w in WAVES},
    "gsgb_sheet_cells": ["sheet", "survey_year", "row_no", "col_no", "cell"],
}


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw source: rows, columns, NULL cells, duplicate rows and keys, coded cells, year range.

    Fails when a source lacks a column that some job needs.
    """
    parts = []
    panel_codes = [float(c) for c in PANEL_MISSING_CODES]
    for name, (keys, year_col, plain_year) in VALIDATION_SOURCES.items():
        raw = read_table(spark, data_dir, name)
        require_columns(standardize_columns(raw, style="lower"), [c.lower() for c in REQUIRED_COLUMNS[name]], source=name)
        doubles = [c for c in raw.columns if _is_double(raw, c)]
        null_cells = sum((_null_cell(raw, c).cast("long") for c in raw.columns), F.lit(0))
        coded = sum(
            (F.coalesce((F.col(c) < 0).cast("long"), F.lit(0)) for c in doubles if not c.endswith("fimnnet_dv")),
            F.lit(0),
        )
        year = F.col(year_col).cast("double")
        if not plain_year:
            year = F.when(~year.isin(*panel_codes), year)
        year = F.when(~F.isnan(year), year)
        facts = raw.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(null_cells).alias("null_cells"),
            F.coalesce(F.sum(coded), F.lit(0)).alias("coded_cells"),
            F.min(year).cast("bigint").alias("year_min"),
            F.max(year).cast("bigint").alias("year_max"),
        )
        dups = _rows_keys(raw, keys)
        both = facts.crossJoin(dups)
        checks = F.array(
            *[
                F.struct(F.lit(k).alias("check"), v.cast("bigint").alias("value"))
                for k, v in [
                    ("rows", F.col("rows")),
                    ("columns", F.lit(len(raw.columns))),
                    ("null_cells", F.col("null_cells")),
                    ("duplicate_rows", F.col("n_rows") - F.col("distinct_rows")),
                    ("duplicate_keys", F.col("n_rows") - F.col("distinct_keys")),
                    ("coded_cells", F.col("coded_cells")),
                    ("year_min", F.col("year_min")),
                    ("year_max", F.col("year_max")),
                ]
            ]
        )
        parts.append(both.select(F.lit(name).alias("source"), F.explode(checks).alias("c")).select("source", "c.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MISSING_SUMMARY_SQL = """
WITH c AS (UNPIVOT (SELECT
  count(*) AS __rows,
  count(*) FILTER (WHERE Seriala IS NULL) AS Seriala, count(*) FILTER (WHERE psu IS NULL) AS psu,
  count(*) FILTER (WHERE HSEYr IS NULL OR isnan(HSEYr)) AS HSEYr, count(*) FILTER (WHERE Sex IS NULL OR isnan(Sex)) AS Sex,
  count(*) FILTER (WHERE age16g5 IS NULL OR isnan(age16g5)) AS age16g5,
  count(*) FILTER (WHERE origin2 IS NULL OR isnan(origin2)) AS origin2,
  count(*) FILTER (WHERE HHINC3 IS NULL OR isnan(HHINC3)) AS HHINC3,
  count(*) FILTER (WHERE nssec8 IS NULL OR isnan(nssec8)) AS nssec8,
  count(*) FILTER (WHERE GHQ12Scr IS NULL OR isnan(GHQ12Scr)) AS GHQ12Scr,
  count(*) FILTER (WHERE PGSIsc IS NULL OR isnan(PGSIsc)) AS PGSIsc,
  count(*) FILTER (WHERE probgam IS NULL OR isnan(probgam)) AS probgam,
  count(*) FILTER (WHERE onlinegam IS NULL OR isnan(onlinegam)) AS onlinegam,
  count(*) FILTER (WHERE BMI IS NULL OR isnan(BMI)) AS BMI,
  count(*) FILTER (WHERE wt_int IS NULL OR isnan(wt_int)) AS wt_int
  FROM hse_respondents) ON COLUMNS(* EXCLUDE (__rows)) INTO NAME column_name VALUE n_null)
SELECT column_name, CASE WHEN column_name IN ('Seriala', 'psu') THEN 'bigint' ELSE 'double' END AS data_type,
  n_null, 100.0 * n_null / __rows AS pct_null,
  CAST(row_number() OVER (ORDER BY n_null DESC, column_name) AS INTEGER) AS rank
FROM c
"""


def _domain_sql() -> str:
    parts = []
    codes = ", ".join(str(int(c)) for c in HSE_MISSING_CODES)
    for c, allowed in DOMAINS.items():
        vals = ", ".join(str(a) for a in allowed)
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS n_checked, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}) AND {c} NOT IN ({vals}, {codes})) AS n_violations "
            "FROM hse_respondents"
        )
    return " UNION ALL ".join(parts)


DOMAIN_VIOLATIONS_SQL = _domain_sql()


def _dup_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows, "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS dup_rows, "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {table})) AS dup_key_rows, "
        f"(SELECT count(*) FROM (SELECT {k} FROM {table} GROUP BY ALL HAVING count(*) > 1)) AS keys_repeated"
    )


DUPLICATE_REPORT_SQL = " UNION ALL ".join(_dup_sql(t, k) for t, k in DUPLICATE_KEYS.items())
