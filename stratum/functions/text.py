"""Text cleaning: missing tokens, numeric parsing and label parsing.

Exports of survey answers and published tables mix numbers with tokens such
as ``n/a``, percent signs, thousands separators and footnote markers. These
helpers turn such text into typed values with built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .codes import col_of

# Text tokens that mean "no answer" in item exports (compared trimmed and lower-cased).
MISSING_TOKENS = [
    "",
    "na",
    "n/a",
    "-",
    "--",
    "none",
    "null",
    "nan",
    "don't know",
    "dont know",
    "refused",
    "dk",
]

# Values that mean "no category" in categorical columns (trimmed, lower-cased).
MISSING_CATEGORY_TOKENS = ["", "missing", "nan", "na", "n/a"]

# Numeric text: optional sign, digits with an optional decimal part.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Footnote rows of published sheets start with a lower-case roman numeral and a space.
FOOTNOTE_PATTERN = r"^[ivx]+ "

# Row labels of published sheets that are not data rows.
NON_DATA_PREFIXES = ["Base", "Note", "Table"]


def normalize_token(c: str | Column) -> Column:
    """Trim and lower-case; missing tokens become NULL."""
    v = F.lower(F.trim(col_of(c).cast("string")))
    return F.when(v.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(v)


def parse_number(c: str | Column) -> Column:
    """Numeric text to double; anything else gives NULL."""
    v = F.trim(col_of(c).cast("string"))
    return F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double"))


def clean_item(c: str | Column, lo: float, hi: float) -> Column:
    """An answer to a scale item: parsed, and kept only within [lo, hi]."""
    v = parse_number(normalize_token(c))
    return F.when((v >= F.lit(lo)) & (v <= F.lit(hi)), v)


def strip_measure(c: str | Column) -> Column:
    """Remove '%', ',' and spaces from a published cell."""
    return F.regexp_replace(col_of(c).cast("string"), r"[%,\s]", "")


def to_numeric(c: str | Column) -> Column:
    """Published cell to double after stripping; '*', '-' and other text give NULL."""
    return parse_number(strip_measure(c))


def has_percent(c: str | Column) -> Column:
    return F.coalesce(col_of(c).cast("string").contains("%"), F.lit(False))


def as_proportion(c: str | Column) -> Column:
    """A published share as 0-1: values written with '%' or above 1.5 are percentages."""
    v = to_numeric(c)
    return F.when(has_percent(c) | (v > F.lit(1.5)), v / F.lit(100.0)).otherwise(v)


def squash_spaces(c: str | Column) -> Column:
    """Trim and collapse runs of whitespace to one space."""
    return F.trim(F.regexp_replace(col_of(c), r"\s+", " "))


def is_missing_category(c: str | Column) -> Column:
    v = F.lower(F.trim(col_of(c)))
    return v.isNull() | v.isin(*MISSING_CATEGORY_TOKENS)


def is_data_label(label: str | Column) -> Column:
    """A published row label that names data (not blank, base, note, table or footnote)."""
    lbl = F.trim(col_of(label))
    cond = lbl.isNotNull() & (lbl != F.lit(""))
    for prefix in NON_DATA_PREFIXES:
        cond = cond & ~lbl.startswith(prefix)
    return cond & ~lbl.rlike(FOOTNOTE_PATTERN)


def first_integer(c: str | Column) -> Column:
    v = F.regexp_extract(col_of(c), r"(\d+)", 1)
    return F.when(v != F.lit(""), v.try_cast("int"))


def standardize_name(name: str, style: str = "snake") -> str:
    """Column name clean-up: trim and lower-case; 'snake' also maps '/', '-' and spaces to '_'."""
    out = name.replace("\n", " ").strip().lower()
    if style == "snake":
        for ch in ["/", "-", " "]:
            out = out.replace(ch, "_")
    return out


def any_true(cols: Iterable[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out
