"""Weights that match known population shares, and estimates whose errors respect clustered samples."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z_95 = 1.96


class UnreachableTargetsError(ValueError):
    """No factors bring the weights to the target shares."""


def raking_factors(cells: np.ndarray, targets: list[np.ndarray], tolerance: float = 1e-12, rounds: int = 20_000) -> list[np.ndarray]:
    """A factor for each level of each margin, so that the margins of the scaled cells have the target shares.

    ``cells`` has an axis for each margin and positive sums along each level.
    One margin after the other is scaled to its target (iterative proportional
    fitting). The cells' total stays. Where empty cells put the targets out of
    reach, an ``UnreachableTargetsError`` is raised.
    """
    factors = [np.ones(n) for n in cells.shape]
    total = cells.sum()
    wanted = [t / t.sum() * total for t in targets]

    def margin(axis: int) -> np.ndarray:
        scaled = cells
        for k, f in enumerate(factors):
            scaled = scaled * f.reshape([-1 if k == j else 1 for j in range(cells.ndim)])
        return scaled.sum(axis=tuple(j for j in range(cells.ndim) if j != axis))

    for _ in range(rounds):
        for axis, want in enumerate(wanted):
            factors[axis] = factors[axis] * want / margin(axis)
        if max(f.max() for f in factors) > 1e100:  # some levels only grow
            break
        if max(np.abs(margin(axis) - want).max() for axis, want in enumerate(wanted)) <= tolerance * total:
            return factors
    raise UnreachableTargetsError("the weights can't be brought to the target shares: too many combinations of levels have no rows")


def rake(df: DataFrame, weight: str, targets: Mapping[str, Mapping[str, float]], name: str = "raked_weight") -> DataFrame:
    """Adds a weight whose shares by each target column equal the targets; its total is that of the old weights.

    Rows take part if their weight is positive and all their levels have a
    positive target; all others get NULL. Shares refer to the levels that such
    rows have. One aggregation gives the table of level combinations, which the
    declared targets bound; the factors return to the rows as expressions.
    """
    columns = list(targets)
    known = {c: {level: float(t) for level, t in targets[c].items() if t is not None and t > 0} for c in columns}
    takes_part = F.col(weight) > 0
    for c in columns:
        takes_part = takes_part & F.col(c).isin([*known[c]])
    takes_part = F.coalesce(takes_part & ~F.isnan(weight), F.lit(False))
    sums = df.where(takes_part).groupBy(*columns).agg(F.sum(weight).alias("w")).collect()
    if not sums:
        return df.withColumn(name, F.lit(None).cast("double"))
    levels = {c: sorted({r[c] for r in sums}) for c in columns}
    cells = np.zeros([len(levels[c]) for c in columns])
    for r in sums:
        cells[tuple(levels[c].index(r[c]) for c in columns)] = r["w"]
    factors = raking_factors(cells, [np.array([known[c][level] for level in levels[c]]) for c in columns])
    raked = F.col(weight)
    for c, found in zip(columns, factors):
        raked = raked * _level_value(F.col(c), dict(zip(levels[c], found.tolist())))
    return df.withColumn(name, F.when(takes_part, raked))


def _level_value(level: Column, values: Mapping[str, float]) -> Column:
    table = F.create_map(*(F.lit(x) for pair in values.items() for x in pair))
    return F.try_element_at(table, level)


def clustered_shares(df: DataFrame, flags: Mapping[str, Column], by: list[str], stratum: str, cluster: str, weight: str) -> DataFrame:
    """Weighted percentage of rows with each flag, with standard errors for samples drawn in clusters.

    One row for each flag (``indicator``) and group ``by`` with known flags;
    ``stratum`` is one of the group's columns. Errors follow from linearised
    totals per cluster: clusters of the stratum without rows of the group add
    nothing to the sum but count as drawn. All weights must be positive. Rows
    are summed per cluster and group first, so a large cluster is no hot key.
    ``se`` is 0 where all flags are equal, and NULL, like the interval, where the
    stratum has one cluster. ``deff`` compares with a simple random sample.
    """
    drawn = df.select(stratum, cluster).distinct().groupBy(stratum).agg(F.count("*").alias("__m"))
    sums = []
    for name, flag in flags.items():
        y, w = flag.cast("double"), F.col(weight)
        known = y.isNotNull()
        sums.append(
            F.struct(
                F.lit(name).alias("indicator"), F.count_if(known).alias("n"), F.count_if(y == 1).alias("n_yes"),
                F.sum(F.when(known, w)).alias("w"), F.sum(w * y).alias("wy"),
            )
        )
    cells = df.groupBy(*by, cluster).agg(F.array(*sums).alias("__all")).select(*by, F.inline("__all")).where("n > 0")
    keys = ["indicator", *by]
    totals = cells.groupBy(*keys).agg(*(F.sum(c).alias(f"__{c}") for c in ("n", "n_yes", "w", "wy")))
    totals = totals.withColumnsRenamed({k: f"__{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    p = F.col("__wy") / F.col("__w")
    spread = cells.join(totals, same).groupBy(*keys, "__n", "__n_yes", "__w", "__wy").agg(F.sum(F.pow((F.col("wy") - p * F.col("w")) / F.col("__w"), 2)).alias("__t2"))
    equal = (F.col("__n_yes") == 0) | (F.col("__n_yes") == F.col("__n"))
    m = F.col("__m")
    se = F.when(m > 1, F.when(equal, 0.0).otherwise(100 * F.sqrt(m / (m - 1) * F.col("__t2"))))
    pct = F.when(F.col("__n_yes") == F.col("__n"), 100.0).otherwise(100 * p)
    result = spread.join(drawn, stratum).select(*keys, F.col("__n").alias("n"), pct.alias("pct"), se.alias("se"), (~equal).alias("__mixed"))
    variance = F.col("pct") * (100 - F.col("pct")) / F.col("n")
    return result.select(
        *keys, "n", "pct", "se", (F.col("pct") - Z_95 * F.col("se")).alias("ci_lower"), (F.col("pct") + Z_95 * F.col("se")).alias("ci_upper"),
        F.when(F.col("__mixed"), F.col("se") * F.col("se") / variance).alias("deff"),
    )
