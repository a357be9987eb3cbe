"""Decoding coded survey values: missing codes, value labels, bands and flags.

Survey exports store answers as numbers in double columns. Negative values
are missing-value codes whose meaning depends on the survey, NaN and SQL NULL
both mean "no value", and out-of-domain values are errors. Every helper here
is a pure Column expression so Catalyst can fold and fuse it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value codes of the cross-section survey and their reasons.
HSE_MISSING_CODES: dict[float, str] = {-9.0: "refused", -8.0: "dont_know", -1.0: "not_applicable"}

# Missing-value codes of the panel survey and their reasons.
PANEL_MISSING_CODES: dict[float, str] = {
    -9.0: "missing",
    -8.0: "inapplicable",
    -7.0: "proxy/partial",
    -2.0: "refusal",
    -1.0: "don't know",
}

# Gambling severity (PGSI) bands: closed score ranges; None means no upper bound.
PGSI_BANDS: list[tuple[float, float | None, str]] = [
    (0, 0, "No risk"),
    (1, 2, "Low risk"),
    (3, 7, "Moderate risk"),
    (8, None, "Problem gambling"),
]
PGSI_LEVELS = [label for _, _, label in PGSI_BANDS]

# Three-level PGSI band: the two highest bands merge.
PGSI_3CAT: dict[str, str] = {
    "No risk": "No risk",
    "Low risk": "Low risk",
    "Moderate risk": "At-risk gambling",
    "Problem gambling": "At-risk gambling",
}
PGSI_3CAT_LEVELS = ["No risk", "Low risk", "At-risk gambling"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; other values pass through."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def decode_codes(c: str | Column, codes: Iterable[float]) -> Column:
    """Missing codes, NaN and NULL become NULL."""
    v = nan_to_null(c)
    return F.when(v.isin(*[float(x) for x in codes]), F.lit(None).cast("double")).otherwise(v)


def within(c: Column, lo: float | None, hi: float | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (c <= F.lit(float(hi)))
    return F.when(cond, c)


def missing_reason(
    c: str | Column,
    codes: Mapping[float, str],
    null_label: str = "missing",
    observed_label: str = "observed",
) -> Column:
    """Why a raw value is missing: the code's reason, ``null_label`` for NULL/NaN, else observed."""
    v = nan_to_null(c)
    expr = F.when(v.isNull(), F.lit(null_label))
    for code, reason in codes.items():
        expr = expr.when(v == F.lit(float(code)), F.lit(reason))
    return expr.otherwise(F.lit(observed_label))


def map_literal(mapping: Mapping) -> Column:
    items: list[Column] = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def recode(c: str | Column, mapping: Mapping[float, str], default: str | None = None) -> Column:
    """Code to label through a map literal; unmapped values give ``default``."""
    v = nan_to_null(c)
    keyed = {float(k): lbl for k, lbl in mapping.items()}
    looked = F.try_element_at(map_literal(keyed), v)
    return looked if default is None else F.coalesce(looked, F.lit(default))


def recode_text(c: str | Column, mapping: Mapping[str, str], default: str | None = None) -> Column:
    looked = F.try_element_at(map_literal(dict(mapping)), col_of(c))
    return looked if default is None else F.coalesce(looked, F.lit(default))


def band_score(c: str | Column, bands: Sequence[tuple[float, float | None, str]] = PGSI_BANDS) -> Column:
    """Label of the closed band holding the score; gaps, negatives and NULL give NULL."""
    v = col_of(c)
    expr = None
    for lo, hi, label in bands:
        cond = v >= F.lit(float(lo))
        if hi is not None:
            cond = cond & (v <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def threshold_flag(c: str | Column, cutoff: float, null_as: int | None = None) -> Column:
    """1 when the score reaches the cutoff, 0 below, NULL (or ``null_as``) when unknown."""
    v = col_of(c)
    flag = F.when(v.isNull(), F.lit(null_as).cast("int")).otherwise((v >= F.lit(float(cutoff))).cast("int"))
    return flag


def collapse_levels(c: str | Column, mapping: Mapping[str, str]) -> Column:
    return recode_text(c, mapping)


def ordered_level_code(c: str | Column, levels: Sequence[str]) -> Column:
    """0-based position in a declared level list; other values give NULL."""
    arr = F.array(*[F.lit(x) for x in levels])
    pos = F.array_position(arr, col_of(c))
    return F.when(pos > 0, pos - 1).cast("int")


def in_domain(c: str | Column, allowed: Iterable[float]) -> Column:
    """Keep a value only when it is one of the allowed codes."""
    v = nan_to_null(c)
    return F.when(v.isin(*[float(x) for x in allowed]), v)


def profile(columns: Iterable[str | Column]) -> Column:
    """The levels of several columns as one key; NULL is a level like any other."""
    return F.array(*(F.coalesce(col_of(c).cast("string"), F.lit("")) for c in columns))
