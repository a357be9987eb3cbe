"""Model explanation: linear attributions, and exact Shapley values and interactions of MLlib forests.

A tree is a sum over its leaves. Each feature on the way to a leaf either lets
a row pass or not; where the feature is absent, the share of training rows that
pass takes its place. A leaf's contribution is therefore a product over
features, whose Shapley value is an integral of a polynomial of low degree
(Owen's multilinear extension), and a few Gauss points give it exactly. All
leaves of all trees are worked on at once.

The forest's structure comes from the saved model's own node table: node covers
are the training weights reaching each node, and a leaf's value is its class-1
share, as in the forest's probability. Its size is that of the model, so it
goes to every task, while feature rows stay where Spark put them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForestLeaves:
    """Leaves by features on their way: the range that passes, and the share of training rows that does.

    Each leaf has ``value``, divided by the number of trees. The others have a
    column for each feature on the longest way; unused ones let everything pass.
    """

    value: np.ndarray
    feature: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    share: np.ndarray

    @property
    def expected(self) -> float:
        """The forest's output where all features are absent."""
        return float(self.value @ self.share.prod(axis=1))


def forest_leaves(spark: SparkSession, model_path: str) -> ForestLeaves:
    """Leaves of a saved random forest classifier with two classes and numeric features."""
    node = F.col("nodeData")
    rows = spark.read.parquet(f"{model_path.rstrip('/')}/data").select(
        "treeID", node.id.alias("id"), node.leftChild.alias("left"), node.rightChild.alias("right"),
        node.split.featureIndex.alias("feature"), node.split.leftCategoriesOrThreshold.alias("threshold"), node.impurityStats.alias("stats"),
    )
    nodes = {(r.treeID, r.id): r for r in rows.collect()}
    trees = {tree for tree, _ in nodes}
    values, ways = [], []
    stack = [(nodes[tree, 0], {}) for tree in sorted(trees)]
    while stack:
        at, way = stack.pop()
        if at.left < 0:
            values.append(at.stats[1] / sum(at.stats))
            ways.append(way)
            continue
        above, up_to, share = way.get(at.feature, (-np.inf, np.inf, 1.0))
        for child, low, high in ((at.left, above, min(up_to, at.threshold[0])), (at.right, max(above, at.threshold[0]), up_to)):
            child = nodes[at.treeID, child]
            stack.append((child, way | {at.feature: (low, high, share * sum(child.stats) / sum(at.stats))}))
    shape = (len(ways), max(1, *map(len, ways)))
    feature, above, up_to, share = np.zeros(shape, dtype=int), np.full(shape, -np.inf), np.full(shape, np.inf), np.ones(shape)
    for leaf, way in enumerate(ways):
        for k, (f, (low, high, passing)) in enumerate(way.items()):
            feature[leaf, k], above[leaf, k], up_to[leaf, k], share[leaf, k] = f, low, high, passing
    return ForestLeaves(np.array(values) / len(trees), feature, above, up_to, share)


def shapley_interactions(leaves: ForestLeaves, x: np.ndarray) -> np.ndarray:
    """Interaction values (features x features) of the forest's output for one row.

    Half of a pair's joint effect is at (a, b), half at (b, a); the diagonal holds
    what remains of each feature's Shapley value, so a row of the matrix adds up
    to that value, and all of it to the output less the expected one.
    """
    width = leaves.feature.shape[1]
    points, weights = np.polynomial.legendre.leggauss(width // 2 + 1)
    points, weights = (points + 1) / 2, weights / 2
    seen = x[leaves.feature]
    passes = ((seen > leaves.above) & (seen <= leaves.up_to)).astype(float)
    factors = passes[..., None] * points + leaves.share[..., None] * (1 - points)
    whole = leaves.value[:, None] * weights * factors.prod(axis=1)
    effects = (passes - leaves.share)[..., None] / factors
    single = np.einsum("lq,liq->li", whole, effects)
    joint = np.einsum("liq,ljq->lij", whole[:, None] * effects, effects) / 2
    m = len(x)
    pairs = leaves.feature[:, :, None] * m + leaves.feature[:, None, :]
    found = np.bincount(pairs.ravel(), joint.ravel(), m * m).reshape(m, m)
    np.fill_diagonal(found, 0.0)
    shap = np.bincount(leaves.feature.ravel(), single.ravel(), m)
    np.fill_diagonal(found, shap - found.sum(axis=1))
    return found


def forest_interactions(rows: DataFrame, features: Sequence[str], leaves: ForestLeaves) -> DataFrame:
    """Each row's other columns, with ``feature_a``, ``feature_b`` and ``interaction`` for every ordered pair of features.

    Summed over ``feature_b``, interactions give the Shapley value of ``feature_a``.
    """
    kept = [c for c in rows.columns if c not in features]
    first, second = np.repeat(features, len(features)), np.tile(features, len(features))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (_, row), x in zip(batch[kept].iterrows(), batch[list(features)].to_numpy(dtype=float)):
                found = shapley_interactions(leaves, x)
                yield pd.DataFrame(dict(row) | {"feature_a": first, "feature_b": second, "interaction": found.ravel()})

    types = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInPandas(explain, f"{types}, feature_a string, feature_b string, interaction double")


def linear_contributions(df: DataFrame, features: list[str], coefficients: list[float], means: dict[str, float]) -> DataFrame:
    """One row per input row and feature: value and coef x (value - training mean), in log-odds."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f).cast("double").alias("value"),
                (F.lit(float(c)) * (F.col(f) - F.lit(float(means[f])))).alias("shap"),
            )
            for f, c in zip(features, coefficients)
        ]
    )
    return df.select("*", F.explode(pairs).alias("__p")).select("*", "__p.*").drop("__p")
