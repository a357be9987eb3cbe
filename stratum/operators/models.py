"""Predictive modelling on Spark MLlib: labels, one-hot features, reproducible splits, class weights, fits.

Splits and folds are exact per class and independent of partitioning: each
row gets a seeded 64-bit hash of its id, rows are ranked by that hash
within their class (in cells of the hash's high bits, so no window holds a
whole class), and the first round(share x n_class) ranks are held out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import _join_small

# A hash is uniform, so its high bits cut any class into even cells.
HASH_CELL_BITS = 12

# Tree fits that draw rows draw them from this many blocks of equal rows, where there are more equal rows than that.
DRAWN_BLOCKS = 256

# Rows in a task of boosting, where each level of each tree is a short job: more tasks would cost more than they save.
BOOSTED_ROWS = 100_000


def one_hot_columns(levels: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """Indicators '<col>_<level>' for every level but the first (levels in sorted order)."""
    out = []
    for col, lv in levels.items():
        for level in sorted(lv)[1:]:
            out.append((f"{col}_{level}", (F.col(col) == F.lit(level)).cast("double")))
    return out


def with_features(df: DataFrame, columns: list[tuple[str, Column]], vector: str = "features") -> DataFrame:
    """Adds the indicator columns and their assembled vector; unseen levels give all zeros."""
    d = df.withColumns({name: expr for name, expr in columns})
    return VectorAssembler(inputCols=[n for n, _ in columns], outputCol=vector).transform(d)


def hash_rank(df: DataFrame, by: Sequence[str], id_col: str, seed: int) -> DataFrame:
    """1-based rank of each row within ``by`` by a seeded hash of its id (ties by id)."""
    hashed = F.xxhash64(F.lit(seed), F.col(id_col))
    d = df.withColumns({"__h": hashed, "__cell": F.shiftright(hashed, 64 - HASH_CELL_BITS)})
    earlier = Window.partitionBy(*by).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = d.groupBy(*by, "__cell").agg(F.count(F.lit(1)).alias("__n"))
    before = cells.select(*by, "__cell", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    ranked = d.withColumn("__rank", F.row_number().over(Window.partitionBy(*by, "__cell").orderBy("__h", id_col)))
    placed = _join_small(ranked, F.broadcast(before), [*by, "__cell"])  # a row for each class and cell at most
    return placed.withColumn("__rank", F.col("__rank") + F.col("__before")).drop("__before", "__cell")


def stratified_split(df: DataFrame, label: str, id_col: str, test_share: float, seed: int) -> DataFrame:
    """Adds split = 'test' for exactly round-half-up(share x n_c) rows of each class, else 'train'."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__nc"))
    ranked = _join_small(hash_rank(df, [label], id_col, seed), F.broadcast(counts), [label])
    n_test = F.floor(F.col("__nc") * F.lit(test_share) + F.lit(0.5))
    split = F.when(F.col("__rank") <= n_test, F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("__rank", "__nc", "__h")


def stratified_folds(df: DataFrame, label: str, id_col: str, k: int, seed: int) -> DataFrame:
    """Adds fold 1..k: each fold holds a rounded k-th of every class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__nc"))
    ranked = _join_small(hash_rank(df, [label], id_col, seed), F.broadcast(counts), [label])
    fold = F.floor((F.col("__rank") - 1) * F.lit(k) / F.col("__nc")).cast("int") + 1
    return ranked.withColumn("fold", fold).drop("__rank", "__nc", "__h")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: n, balanced weight total / (2 n) and negatives / positives for class 1 (1 for class 0)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(
        F.sum("n").alias("__total"),
        F.sum(F.when(F.col(label) == 0, F.col("n"))).alias("__neg"),
        F.sum(F.when(F.col(label) == 1, F.col("n"))).alias("__pos"),
    )
    out = counts.crossJoin(totals)
    ratio = F.when(F.col(label) == 1, F.col("__neg") / F.col("__pos")).otherwise(F.lit(1.0))
    return out.select(
        label,
        "n",
        (F.col("__total") / (F.lit(2.0) * F.col("n"))).alias("weight_balanced"),
        F.when(F.col("n") > 0, ratio).alias("weight_ratio"),
    )


def with_weight(df: DataFrame, label: str, mode: str, out: str = "weight") -> DataFrame:
    """Adds a per-row class weight ('balanced' or 'ratio') from the class counts of ``df``."""
    w = class_weights(df, label).select(label, F.col("weight_balanced" if mode == "balanced" else "weight_ratio").alias(out))
    return df.join(F.broadcast(w), label)


def weighted_blocks(df: DataFrame, features: list[str], label: str, blocks: int = 1) -> DataFrame:
    """Assembled ``features``, ``label`` and ``weight``, with equal rows dealt evenly into at most ``blocks`` rows of summed weight.

    A fit can't tell equal rows apart, so the trees are those of all rows, while
    the work follows the number of distinct rows. Where a fit draws rows, it
    draws blocks; up to ``blocks`` equal rows, these are the rows themselves. A node
    holds ``blocks`` rows or more exactly when it holds as many blocks, so smallest
    node sizes up to that number keep their meaning.
    """
    equal = df.groupBy(*features, label, "weight").agg(F.count(F.lit(1)).alias("__n"))
    dealt = equal.withColumn("__of", F.least("__n", F.lit(blocks))).withColumn("__block", F.explode(F.sequence(F.lit(1).cast("long"), "__of")))
    size = F.floor((F.col("__n") + F.col("__of") - F.col("__block")) / F.col("__of"))
    dealt = dealt.sortWithinPartitions(*features, label, "__block").withColumn("weight", F.col("weight") * size)
    return VectorAssembler(inputCols=features, outputCol="features").transform(dealt).select("features", label, "weight")


def collapse_patterns(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Identical (features, label) rows collapsed to one row weighted by its count."""
    return df.groupBy(*features, label).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_logistic(train: DataFrame, features: list[str], label: str, c: float = 1.0):
    """L2 logistic regression with penalty strength C: regParam = 1 / (C n), unstandardised, intercept unpenalised.

    The fit runs on collapsed (features, label) patterns with count weights,
    which leaves the weighted objective, and so the estimate, unchanged.
    """
    patterns = collapse_patterns(train, features, label)
    n = train.count()
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(patterns)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label,
        weightCol="weight",
        regParam=1.0 / (c * n),
        elasticNetParam=0.0,
        standardization=False,
        maxIter=100,
        tol=1e-7,
    )
    return lr.fit(assembled.persist())


def fit_random_forest(train: DataFrame, features: list[str], label: str, seed: int = 42):
    """300 trees, depth at most 8, at least 20 rows per leaf, classes weighted n / (2 n_class)."""
    blocks = weighted_blocks(with_weight(train, label, "balanced"), features, label, DRAWN_BLOCKS)
    d = blocks.repartition(train.sparkSession.sparkContext.defaultParallelism).persist()  # each row is work for every tree
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol=label,
        weightCol="weight",
        numTrees=300,
        maxDepth=8,
        minInstancesPerNode=20,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    model = rf.fit(d)
    d.unpersist()
    return model


# Boosting presets: trees, depth, learning rate, row and feature sampling.
BOOSTING_PRESETS = {
    "boosted_depth4": {"maxIter": 300, "maxDepth": 4, "stepSize": 0.05, "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"},
    "boosted_leaves31": {"maxIter": 400, "maxDepth": 4, "stepSize": 0.05, "subsamplingRate": 1.0, "featureSubsetStrategy": "all"},
}


def fit_boosted_trees(train: DataFrame, features: list[str], label: str, preset: str, seed: int = 42):
    """Gradient-boosted trees by preset, positives weighted by negatives / positives."""
    cfg = BOOSTING_PRESETS[preset]
    blocks = DRAWN_BLOCKS if cfg["subsamplingRate"] < 1 else 1
    d = weighted_blocks(with_weight(train, label, "ratio"), features, label, blocks)
    d = d.coalesce(d.count() // BOOSTED_ROWS + 1).persist()
    gbt = GBTClassifier(featuresCol="features", labelCol=label, weightCol="weight", seed=seed, **cfg)
    model = gbt.fit(d)
    d.unpersist()
    return model


def score(model, df: DataFrame, features: list[str], prob: str = "score") -> DataFrame:
    """Probability of class 1 and the predicted class at 0.5."""
    d = VectorAssembler(inputCols=features, outputCol="features").transform(df)
    out = model.transform(d)
    p1 = vector_to_array(F.col("probability")).getItem(1)
    return out.withColumn(prob, p1).withColumn("y_pred", (F.col(prob) >= 0.5).cast("int")).drop(
        "features", "rawPrediction", "probability", "prediction"
    )
