"""Weighted logistic regression on factors, with errors that respect clustered samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.io import materialize
from .inference import Z_975, sum_vectors

SCHEMA = "term string, coef double, odds_ratio double, se double, ci_lower double, ci_upper double"


def has_finite_maximum(x: np.ndarray, yes: np.ndarray, no: np.ndarray) -> bool:
    """Whether one set of finite coefficients maximises the likelihood.

    ``yes`` and ``no`` are the weights of either outcome for each row of ``x``.
    There is no such set if columns depend on each other, or if some direction
    separates the outcomes: it raises the odds of no row with a "no", lowers
    those of no row with a "yes", and changes some. Rows with both outcomes must
    stay as they are. Projecting in turn on the directions left and on changes
    in the right sense, from a change of 1 everywhere, shrinks below length 1
    only if no separating direction exists.
    """
    if np.linalg.matrix_rank(x) < x.shape[1]:
        return False
    mixed = (yes > 0) & (no > 0)
    _, sizes, directions = np.linalg.svd(x[mixed], full_matrices=True)
    free = directions[np.count_nonzero(sizes > 1e-9 * max(1, sizes.max(initial=0))) :]
    if not len(free):
        return True
    changes = np.where(yes > 0, 1.0, -1.0)[~mixed, None] * (x[~mixed] @ free.T)
    basis, _ = np.linalg.qr(changes)
    change = np.ones(len(changes))
    for _ in range(100_000):
        projected = basis @ (basis.T @ change)
        if np.linalg.norm(projected) < 0.999:
            return True
        if projected.min() > -1e-12:
            return False
        change = np.maximum(projected, 0)
    return False


def maximise(x: np.ndarray, yes: np.ndarray, no: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Coefficients of the highest likelihood, by Newton steps that are halved while they make it worse."""

    def fitness(b: np.ndarray) -> float:
        eta = x @ b
        return -float(yes @ np.logaddexp(0, -eta) + no @ np.logaddexp(0, eta))

    b = np.zeros(x.shape[1])
    best = fitness(b)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ b)))
        step = np.linalg.solve((x * ((yes + no) * p * (1 - p))[:, None]).T @ x, x.T @ (yes * (1 - p) - no * p))
        while (reached := fitness(b + step)) < best - 1e-12 * abs(best):
            step = step / 2
        b, best = b + step, reached
        if np.abs(step).max() < 1e-11:
            break
    return b


def odds_ratios(df: DataFrame, outcome: str, factors: Mapping[str, tuple[str, Sequence[str]]], cluster: str, weight: str) -> DataFrame:
    """Odds ratios of a 0/1 outcome for each level of each factor against the factor's base level.

    ``factors`` maps a column to its base and its levels in order; absent levels
    are left out, and rows must have one of the levels. Rows are summed per
    combination of levels and cluster. The combinations, which the declared
    levels bound, are fitted on the driver; the clusters' residuals are squared
    and summed on Spark. Without a single finite maximum all figures are NULL;
    with one cluster, the errors. No rows give no terms.
    """
    w, y = F.col(weight), F.col(outcome)
    cells = materialize(
        df.groupBy(*factors, F.col(cluster).alias("cluster")).agg(F.sum(F.when(y == 1, w).otherwise(0.0)).alias("yes"), F.sum(F.when(y == 1, 0.0).otherwise(w)).alias("no"))
    )
    patterns = cells.groupBy(*factors).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).orderBy(*factors).collect()
    spark = df.sparkSession
    if not patterns:
        return spark.createDataFrame([], SCHEMA)
    names, columns = ["Intercept"], [[1.0] * len(patterns)]
    for factor, (base, levels) in factors.items():
        for level in levels:
            column = [float(r[factor] == level) for r in patterns]
            if level != base and any(column):
                names.append(f"{factor}: {level}")
                columns.append(column)
    x = np.array(columns).T
    yes, no = (np.array([r[c] for r in patterns]) for c in ("yes", "no"))
    if not has_finite_maximum(x, yes, no):
        return spark.createDataFrame([(n, *[None] * 5) for n in names], SCHEMA)
    b = maximise(x, yes, no)
    p = 1 / (1 + np.exp(-(x @ b)))

    fitted = spark.createDataFrame(
        [(*(r[f] for f in factors), float(q), row.tolist()) for r, q, row in zip(patterns, p, x)],
        ", ".join(f"`{f}` string" for f in factors) + ", p double, x array<double>",
    )
    rest = F.col("yes") * (1 - F.col("p")) - F.col("no") * F.col("p")
    residuals = cells.join(F.broadcast(fitted), list(factors)).groupBy("cluster").agg(
        F.array(*(F.sum(rest * F.col("x")[i]) for i in range(len(names)))).alias("u")
    )
    squares = F.flatten(F.transform("u", lambda a: F.transform("u", lambda c: a * c)))
    sums = sum_vectors(residuals.select(F.concat(F.array(F.lit(1.0)), squares).alias("v")), F.col("v"))[None]
    m, meat = sums[0], sums[1:].reshape(len(names), -1)
    bread = np.linalg.inv((x * ((yes + no) * p * (1 - p))[:, None]).T @ x)
    errors = np.sqrt(m / (m - 1) * np.diag(bread @ meat @ bread)) if m > 1 else [None] * len(names)
    rows = []
    for name, coef, se in zip(names, b.tolist(), errors):
        low, high = (None, None) if se is None else (float(np.exp(coef - Z_975 * se)), float(np.exp(coef + Z_975 * se)))
        rows.append((name, coef, float(np.exp(coef)), None if se is None else float(se), low, high))
    return spark.createDataFrame(rows, SCHEMA)
