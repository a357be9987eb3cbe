"""Distributed ordering primitives: running totals, ranks and exact quantiles.

A window ordered over a whole group puts the group in one task. Here Spark
deals rows out by ranges of values instead; the totals of earlier ranges (a
row for each group and partition) are added to running sums within each range.
Callers first collapse rows to distinct values with counts, which shrinks
discrete scores to a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.io import materialize

# Rank error of approximate quantiles, as a share of the rows, is 1 / ACCURACY.
ACCURACY = 10000


def _join_small(df: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a per-group table on keys that may be NULL (NULL matches NULL)."""
    if not keys:
        return df.crossJoin(small)
    renamed = small.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *[c for c in small.columns if c not in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"__k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "inner").drop(*[f"__k_{k}" for k in keys])


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    sums: Sequence[str],
    ascending: bool = True,
    prefix: str = "cum_",
    total_name: str | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sums`` in the ``order`` of distinct values within ``by`` groups.

    Rows with NULL ``order`` are dropped. ``total_name`` adds the group total of
    the first sum column.
    """
    by = list(by)
    key = F.col(order) if ascending else F.desc(order)
    ranges = materialize(df.where(F.col(order).isNotNull()).repartitionByRange(*by, key).withColumn("__range", F.spark_partition_id()))
    totals = ranges.groupBy(*by, "__range").agg(*[F.sum(s).alias(f"__t_{s}") for s in sums])
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "__range",
        *[F.coalesce(F.sum(f"__t_{s}").over(before), F.lit(0)).alias(f"__o_{s}") for s in sums],
        *([F.sum(f"__t_{sums[0]}").over(Window.partitionBy(*by)).alias(total_name)] if total_name else []),
    )
    within = Window.partitionBy(*by, "__range").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = _join_small(ranges, offsets, [*by, "__range"])
    d = d.withColumns({f"{prefix}{s}": F.sum(s).over(within) + F.col(f"__o_{s}") for s in sums})
    return d.drop("__range", *[f"__o_{s}" for s in sums])


def value_counts(df: DataFrame, by: Sequence[str], value: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Distinct non-NULL values per group with their row count ``__n`` (and extra sums)."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(*aggs)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    bounded_domain: bool = False,
) -> DataFrame:
    """Exact quantiles with linear interpolation at position p (n - 1), per group.

    Returns ``by`` columns, ``n`` and one column per probability. NULL values
    are ignored; a group with no values is absent.

    ``bounded_domain`` declares that the value is a score on a fixed scale:
    Spark's exact ``percentile`` over distinct value counts then needs no more
    state than that scale has values, in one aggregation.
    """
    by = list(by)
    names = list(names) if names is not None else [f"q{int(round(p * 100)):02d}" for p in probs]
    vc = value_counts(df, by, value)
    if bounded_domain:
        out = vc.groupBy(*by).agg(
            F.sum("__n").alias("n"), F.percentile(F.col(value), list(probs), F.col("__n")).alias("__q")
        )
        return out.select(*by, "n", *[F.element_at("__q", i + 1).alias(n) for i, n in enumerate(names)])
    vc = running_totals(vc, by, value, ["__n"], total_name="__total")
    aggs = [F.first("__total").alias("n")]
    for p, name in zip(probs, names):
        pos = (F.col("__total") - 1) * F.lit(float(p))
        lo_rank = F.floor(pos)
        hi_rank = F.ceil(pos)
        aggs.append(F.min(F.when(F.col("cum___n") > lo_rank, F.col(value))).alias(f"__lo_{name}"))
        aggs.append(F.min(F.when(F.col("cum___n") > hi_rank, F.col(value))).alias(f"__hi_{name}"))
        aggs.append(F.first(pos - lo_rank).alias(f"__fr_{name}"))
    out = vc.groupBy(*by).agg(*aggs)
    out = out.withColumns(
        {
            name: F.col(f"__lo_{name}") + F.col(f"__fr_{name}") * (F.col(f"__hi_{name}") - F.col(f"__lo_{name}"))
            for name in names
        }
    )
    return out.select(*by, "n", *names)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Approximate quantiles: each result is an input value whose rank is within n / accuracy of the target."""
    names = list(names) if names is not None else [f"q{int(round(p * 100)):02d}" for p in probs]
    arr = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), arr.alias("__q"))
    return out.select(*by, "n", *[F.element_at("__q", i + 1).alias(n) for i, n in enumerate(names)])


def midranks(df: DataFrame, value: str, group: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct value: tie count ``t``, mid-rank, and (with ``group``) counts per group.

    Returns by, value, t, midrank and, when ``group`` is given, one row per
    (value, group) with ``n_g``.
    """
    by = list(by)
    keys = [*by, value] + ([group] if group else [])
    per = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_g"))
    ties = per.groupBy(*by, value).agg(F.sum("n_g").alias("t"))
    ties = running_totals(ties, by, value, ["t"])
    ties = ties.withColumn("midrank", F.col("cum_t") - F.col("t") + (F.col("t") + F.lit(1)) / F.lit(2.0))
    ties = ties.drop("cum_t")
    if not group:
        return ties
    return _join_small(per, ties, [*by, value])
