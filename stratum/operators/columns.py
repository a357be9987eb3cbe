"""Projections driven by the schema: name clean-up, strict selection, column kinds, ordering.

These read only ``df.schema``; no rows are touched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions.text import standardize_name
from ..sources.io import MissingColumnError


def standardize_columns(df: DataFrame, style: str = "snake") -> DataFrame:
    """Trim and lower-case every column name ('snake' also maps '/', '-' and spaces to '_')."""
    return df.toDF(*[standardize_name(c, style) for c in df.columns])


def resolve_column(df: DataFrame, name: str, aliases: Sequence[str] = ()) -> str | None:
    """First of name and aliases present, matched exactly, then ignoring case."""
    candidates = [name, *aliases]
    for c in candidates:
        if c in df.columns:
            return c
    lowered = {c.lower(): c for c in df.columns}
    for c in candidates:
        if c.lower() in lowered:
            return lowered[c.lower()]
    return None


def select_columns(df: DataFrame, columns: Sequence[str], strict: bool = True) -> DataFrame:
    """Keep the named columns; a missing one raises when ``strict``, else it is skipped."""
    present = []
    for c in columns:
        found = resolve_column(df, c)
        if found is None:
            if strict:
                raise MissingColumnError(f"missing column: {c}")
            continue
        present.append(F.col(found).alias(c))
    return df.select(*present)


def column_kind(name: str, is_numeric: bool) -> str:
    """'label' for *_reason / *_label names, 'percentage' for pct/percent names, else numeric or categorical."""
    low = name.lower()
    if low.endswith("_reason") or low.endswith("_label"):
        return "label"
    if "pct" in low or "percent" in low:
        return "percentage"
    return "numeric" if is_numeric else "categorical"


def column_kinds(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type name and kind, in schema order."""
    rows = [
        (f.name, f.dataType.simpleString(), column_kind(f.name, isinstance(f.dataType, NumericType)))
        for f in df.schema.fields
    ]
    spark: SparkSession = df.sparkSession
    return spark.createDataFrame(rows, "column_name string, data_type string, kind string")


def select_by_kind(df: DataFrame, kind: str) -> DataFrame:
    keep = [
        f.name for f in df.schema.fields if column_kind(f.name, isinstance(f.dataType, NumericType)) == kind
    ]
    return df.select(*keep)


def rename_with_labels(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; a companion ``x_label`` column follows ``x``."""
    full = dict(mapping)
    for old, new in mapping.items():
        if f"{old}_label" in df.columns and f"{old}_label" not in full:
            full[f"{old}_label"] = f"{new}_label"
    return df.withColumnsRenamed({k: v for k, v in full.items() if k in df.columns})


def order_columns(df: DataFrame, first: Sequence[str]) -> DataFrame:
    """Preferred columns first, each ``x_label`` right after ``x``, the rest in schema order."""
    order: list[str] = []
    for c in [*first, *df.columns]:
        if c in df.columns and c not in order:
            order.append(c)
            if f"{c}_label" in df.columns and f"{c}_label" not in order:
                order.append(f"{c}_label")
    return df.select(*order)
