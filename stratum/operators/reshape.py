"""Reshaping, ordering and sample selection helpers for analysis tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import standardize_name


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long; variable names are cleaned (trimmed, lower-cased, separators to '_')."""
    long = df.select(*ids, *[F.col(v).cast("double").alias(v) for v in values]).unpivot(list(ids), list(values), variable, value)
    mapping = {v: standardize_name(v) for v in values}
    cleaned = F.try_element_at(F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]), F.col(variable))
    return long.withColumn(variable, cleaned)


def pivot_grid(df: DataFrame, row: str, col: str, value: str, levels: Sequence[str]) -> DataFrame:
    """Long to a matrix: one row per ``row`` value, one column per declared ``col`` level."""
    return df.groupBy(row).pivot(col, list(levels)).agg(F.first(value))


def sort_by_level(df: DataFrame, col: str, levels: Sequence[str] | None = None) -> DataFrame:
    """Order by a declared level list, or by the leading number of a label when none is given."""
    if levels is not None:
        pos = F.array_position(F.array(*[F.lit(x) for x in levels]), F.col(col))
        return df.orderBy(F.when(pos > 0, pos).otherwise(F.lit(len(levels) + 1)), F.col(col))
    lead = F.regexp_extract(F.col(col), r"^\s*(\d+)", 1)
    return df.orderBy(F.when(lead != "", lead.cast("int")), F.col(col))


def top_k(df: DataFrame, measures: Sequence[str], k: int, by: Sequence[str] = (), tiebreak: str | None = None) -> DataFrame:
    """The k rows with the highest NULL-skipping mean of ``measures`` per group, with rank 1..k."""
    total = sum((F.coalesce(F.col(m), F.lit(0.0)) for m in measures), F.lit(0.0))
    present = sum((F.col(m).isNotNull().cast("int") for m in measures), F.lit(0))
    scored = df.withColumn("score", F.when(present > 0, total / present)).where(F.col("score").isNotNull())
    order = [F.col("score").desc()] + ([F.col(tiebreak).asc()] if tiebreak else [])
    w = Window.partitionBy(*by).orderBy(*order)
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def rescale_percent(df: DataFrame, col: str, to: str = "proportion") -> DataFrame:
    """A column whose maximum is at most 1.5 is a proportion; convert to ``to`` ('proportion' or 'percent')."""
    mx = df.agg(F.max(col).alias("__max"))
    d = df.crossJoin(mx)
    is_prop = F.col("__max") <= 1.5
    if to == "percent":
        out = F.when(is_prop, F.col(col) * 100.0).otherwise(F.col(col))
    else:
        out = F.when(is_prop, F.col(col)).otherwise(F.col(col) / 100.0)
    return d.withColumn(col, out).drop("__max")


# Text answers read as yes (1) or no (0); other values pass through as numbers.
BINARY_WORDS = {"yes": 1, "y": 1, "true": 1, "distressed": 1, "no": 0, "n": 0, "false": 0, "not distressed": 0}


def coerce_binary(c: str | Column) -> Column:
    """yes/y/true/distressed give 1, their opposites 0; numeric text passes through."""
    col = F.col(c) if isinstance(c, str) else c
    v = F.lower(F.trim(col.cast("string")))
    looked = F.try_element_at(F.create_map(*[x for k, n in BINARY_WORDS.items() for x in (F.lit(k), F.lit(float(n)))]), v)
    return F.coalesce(looked, v.try_cast("double"))


def measure_gap(a: str | Column, b: str | Column) -> tuple[Column, Column]:
    """Absolute gap a - b and relative gap (a - b) / a (NULL when a is 0 or NULL)."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    gap = ca - cb
    return gap, F.when(ca != 0, gap / ca)


def analytic_sample(
    df: DataFrame,
    required: Sequence[str] = (),
    ranges: Mapping[str, tuple[float | None, float | None]] | None = None,
    exclude: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Complete cases on ``required``, values within ``ranges``, and rows outside ``exclude`` levels."""
    out = df
    for c in required:
        out = out.where(F.col(c).isNotNull())
    for c, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            out = out.where(F.col(c) >= lo)
        if hi is not None:
            out = out.where(F.col(c) <= hi)
    for c, levels in (exclude or {}).items():
        out = out.where(~F.coalesce(F.col(c).isin(*levels), F.lit(False)))
    return out
