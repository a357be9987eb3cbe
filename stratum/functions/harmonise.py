"""Shared demographic coding across sources.

Each source codes sex, age and income its own way. The harmonised coding
uses string levels with an explicit 'missing' level so pooled tables keep
every row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .codes import col_of
from .text import first_integer

MISSING = "missing"

# Harmonised age bands (en dash, U+2013) with their lower age bounds.
AGE_BANDS: list[tuple[int, str]] = [
    (18, "18–24"),
    (25, "25–34"),
    (35, "35–44"),
    (45, "45–54"),
    (55, "55–64"),
    (65, "65–74"),
    (75, "75+"),
]
AGE_BAND_LEVELS = [label for _, label in AGE_BANDS]
SEX_LEVELS = ["male", "female"]
QUINTILE_LEVELS = ["1", "2", "3", "4", "5"]

# Cross-section income thirds placed on the quintile scale.
INCOME_THIRD_TO_QUINTILE = {"low": "1", "medium": "3", "high": "5"}

# Cross-section five-year age bands: code 1 is 16-19, codes 2-14 are five-year
# bands from 20 to 84, code 15 is 85 and over.
HSE_AGE_CODES: dict[float, str] = {1.0: "16–19"}
HSE_AGE_CODES.update({float(k): f"{15 + 5 * (k - 1)}–{19 + 5 * (k - 1)}" for k in range(2, 15)})
HSE_AGE_CODES[15.0] = "85+"


def harmonise_sex(c: str | Column) -> Column:
    """'1', 'm', 'male' give male; '2', 'f', 'female' give female; anything else 'missing'."""
    v = F.lower(F.trim(col_of(c).cast("string")))
    return (
        F.when(v.isin("1", "1.0", "m", "male"), F.lit("male"))
        .when(v.isin("2", "2.0", "f", "female"), F.lit("female"))
        .otherwise(F.lit(MISSING))
    )


def sex_or_null(c: str | Column) -> Column:
    h = harmonise_sex(c)
    return F.when(h != F.lit(MISSING), h)


def _band_of_age(age: Column, young_is_first: bool) -> Column:
    """Band by lower bounds; ages below 18 are 'missing' unless ``young_is_first``."""
    expr = F.when(age.isNull(), F.lit(MISSING))
    if not young_is_first:
        expr = expr.when(age < F.lit(AGE_BANDS[0][0]), F.lit(MISSING))
    for (_, label), (next_lo, _) in zip(AGE_BANDS[:-1], AGE_BANDS[1:]):
        expr = expr.when(age < F.lit(next_lo), F.lit(label))
    return expr.otherwise(F.lit(AGE_BANDS[-1][1]))


def age_to_band(c: str | Column) -> Column:
    """Age in years (truncated) to a harmonised band; under 18 or NULL is 'missing'."""
    age = F.floor(col_of(c).cast("double"))
    return _band_of_age(age, young_is_first=False)


def parse_age_band(c: str | Column) -> Column:
    """Age band label to a harmonised band by its first integer ('16–19' falls in '18–24')."""
    age = first_integer(c)
    return _band_of_age(age, young_is_first=True)


def income_third_to_quintile(c: str | Column) -> Column:
    v = F.lower(F.trim(col_of(c)))
    expr = F.when(v.isNull(), F.lit(MISSING))
    for k, q in INCOME_THIRD_TO_QUINTILE.items():
        expr = expr.when(v == F.lit(k), F.lit(q))
    return expr.otherwise(F.lit(MISSING))


def quintile_from_edges(c: str | Column, edges: Column) -> Column:
    """Quintile '1'-'5' from an array of four upper edges; an edge value takes the lower bin."""
    v = col_of(c)
    expr = F.when(v.isNull(), F.lit(MISSING))
    for i in range(4):
        expr = expr.when(v <= F.element_at(edges, i + 1), F.lit(str(i + 1)))
    return expr.otherwise(F.lit("5"))
