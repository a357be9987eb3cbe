"""Evaluation of scored rows: confusion counts, curves, areas, calibration and fairness.

Every operator takes a table with a 0/1 label and a score and groups by
arbitrary columns (typically the model). Curves are built from per-score
counts, so work scales with distinct scores; running counts in descending
score order come from the ranking primitives, never from a window
over a whole model's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.io import materialize
from .ranking import _join_small, exact_quantiles, running_totals


def scored_rows(df: DataFrame, label: str = "y_true", score: str = "score") -> DataFrame:
    """Rows with both a label and a score."""
    return df.where(F.col(label).isNotNull() & F.col(score).isNotNull())


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def confusion_counts(df: DataFrame, by: Sequence[str], label: str, score: str, threshold: float) -> DataFrame:
    pred = F.col(score) >= F.lit(threshold)
    y = F.col(label) == 1
    return df.groupBy(*by).agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(~pred & y).alias("fn"),
    )


def classification_report(df: DataFrame, by: Sequence[str], label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """Per class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    c = confusion_counts(df, by, label, score, threshold)
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ["tp", "fp", "tn", "fn"])
    n = tp + fp + tn + fn

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    p1 = F.coalesce(_safe_div(tp, tp + fp), F.lit(0.0))
    r1 = F.coalesce(_safe_div(tp, tp + fn), F.lit(0.0))
    p0 = F.coalesce(_safe_div(tn, tn + fn), F.lit(0.0))
    r0 = F.coalesce(_safe_div(tn, tn + fp), F.lit(0.0))
    s1 = tp + fn
    s0 = tn + fp
    acc = _safe_div(tp + tn, n)
    rows = F.array(
        F.struct(F.lit("No risk").alias("label"), p0.alias("precision"), r0.alias("recall"), f1(p0, r0).alias("f1"), s0.alias("support")),
        F.struct(F.lit("Risk").alias("label"), p1.alias("precision"), r1.alias("recall"), f1(p1, r1).alias("f1"), s1.alias("support")),
        F.struct(
            F.lit("accuracy").alias("label"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            acc.alias("f1"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("macro avg").alias("label"),
            ((p0 + p1) / 2).alias("precision"),
            ((r0 + r1) / 2).alias("recall"),
            ((f1(p0, r0) + f1(p1, r1)) / 2).alias("f1"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("label"),
            _safe_div(p0 * s0 + p1 * s1, n).alias("precision"),
            _safe_div(r0 * s0 + r1 * s1, n).alias("recall"),
            _safe_div(f1(p0, r0) * s0 + f1(p1, r1) * s1, n).alias("f1"),
            n.alias("support"),
        ),
    )
    out = c.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")
    return out.withColumn("support", F.col("support").cast("bigint"))


def score_counts(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score, with running counts at score >= s and class totals."""
    y = F.col(label).cast("long")
    per = df.groupBy(*by, score).agg(F.sum(y).alias("pos"), F.sum(F.lit(1) - y).alias("neg"))
    run = running_totals(per, by, score, ["pos", "neg"], ascending=False)
    totals = per.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return _join_small(run, totals, list(by))


def roc_curve(df: DataFrame, by: Sequence[str], label: str = "y_true", score: str = "score") -> DataFrame:
    sc = score_counts(df, by, label, score)
    return sc.select(
        *by,
        F.col(score).alias("threshold"),
        _safe_div(F.col("cum_neg").cast("double"), F.col("N")).alias("fpr"),
        _safe_div(F.col("cum_pos").cast("double"), F.col("P")).alias("tpr"),
    )


def roc_auc(df: DataFrame, by: Sequence[str], label: str = "y_true", score: str = "score") -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting one half."""
    sc = score_counts(df, by, label, score)
    above = F.col("cum_pos") - F.col("pos")
    pairs = F.col("neg").cast("double") * (above + F.col("pos") / F.lit(2.0))
    out = sc.groupBy(*by).agg(F.first("P").alias("n_pos"), F.first("N").alias("n_neg"), F.sum(pairs).alias("__pairs"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("__pairs") / (F.col("n_pos") * F.col("n_neg")))
    return out.select(*by, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"), auc.alias("auc"))


def pr_curve(df: DataFrame, by: Sequence[str], label: str = "y_true", score: str = "score") -> DataFrame:
    sc = score_counts(df, by, label, score)
    return sc.select(
        *by,
        F.col(score).alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        _safe_div(F.col("cum_pos").cast("double"), F.col("P")).alias("recall"),
    )


def average_precision(df: DataFrame, by: Sequence[str], label: str = "y_true", score: str = "score") -> DataFrame:
    """Sum over descending thresholds of recall increments times precision (no interpolation)."""
    sc = score_counts(df, by, label, score)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    step = F.try_divide(F.col("pos"), F.col("P"))
    out = sc.groupBy(*by).agg(F.first("P").alias("P"), F.sum(step * precision).alias("__ap"))
    return out.select(*by, F.when(F.col("P") > 0, F.col("__ap")).alias("average_precision"))


def threshold_sweep(
    df: DataFrame, by: Sequence[str], thresholds: Sequence[float], label: str = "y_true", score: str = "score"
) -> DataFrame:
    """Precision, recall, F1 and rows flagged at each threshold, from per-score counts."""
    y = F.col(label).cast("long")
    per = df.groupBy(*by, score).agg(F.sum(y).alias("pos"), F.count(F.lit(1)).alias("rows"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    crossed = per.crossJoin(F.broadcast(grid))
    flagged = F.col(score) >= F.col("threshold")
    agg = crossed.groupBy(*by, "threshold").agg(
        F.sum(F.when(flagged, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(flagged, F.col("rows")).otherwise(0)).alias("positives_flagged"),
        F.sum("pos").alias("P"),
    )
    p = F.coalesce(_safe_div(F.col("tp").cast("double"), F.col("positives_flagged")), F.lit(0.0))
    r = _safe_div(F.col("tp").cast("double"), F.col("P"))
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return agg.select(*by, "threshold", p.alias("precision"), r.alias("recall"), f1.alias("f1"), "positives_flagged")


def calibration_curve(
    df: DataFrame, by: Sequence[str], bins: int = 10, label: str = "y_true", score: str = "score"
) -> DataFrame:
    """Mean score and observed rate per quantile bin of the score (tied edges leave empty, omitted bins)."""
    probs = [i / bins for i in range(1, bins)]
    names = [f"e{i}" for i in range(1, bins)]
    edges = exact_quantiles(df, score, probs, by=by, names=names).drop("n")
    d = _join_small(df, edges, list(by))
    below = sum((F.when(F.col(n) < F.col(score), 1).otherwise(0) for n in names), F.lit(0))
    d = d.withColumn("bin", (F.lit(1) + below).cast("int"))
    return d.groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    )


def brier_score(df: DataFrame, by: Sequence[str], group: str, label: str = "y_true", score: str = "score") -> DataFrame:
    """Mean squared error of the score overall ('all') and per value of ``group``."""
    err = F.pow(F.col(score) - F.col(label), 2)
    keyed = df.select(*by, err.alias("__e"), F.explode(F.array(F.lit("all"), F.col(group))).alias("group_value"))
    return keyed.groupBy(*by, "group_value").agg(F.count(F.lit(1)).alias("n"), F.avg("__e").alias("brier"))


def by_attribute(df: DataFrame, attributes: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and attribute: (attribute, group_value) plus the kept columns."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("group_value")) for a in attributes])
    return df.select(*keep, F.explode(pairs).alias("__a")).select(*keep, "__a.attribute", "__a.group_value")


def subgroup_recall(
    df: DataFrame, by: Sequence[str], attributes: Sequence[str], thresholds: Sequence[float], label: str = "y_true", score: str = "score"
) -> DataFrame:
    """Recall at each threshold within each attribute group that has positives."""
    long = by_attribute(df.where(F.col(label) == 1), attributes, [*by, score])
    aggs = [F.count(F.lit(1)).alias("n_pos")]
    for t in thresholds:
        name = f"recall_{int(round(t * 100)):03d}"
        aggs.append(F.avg((F.col(score) >= F.lit(t)).cast("double")).alias(name))
    return long.groupBy(*by, "attribute", "group_value").agg(*aggs)


def fairness_metrics(
    df: DataFrame, by: Sequence[str], attributes: Sequence[str], threshold: float = 0.5, label: str = "y_true", score: str = "score"
) -> DataFrame:
    """Accuracy, precision, recall, selection rate and false positive rate per attribute group."""
    pred = (F.col(score) >= F.lit(threshold)).cast("int")
    long = by_attribute(df.withColumn("__pred", pred), attributes, [*by, label, "__pred"])
    y, p = F.col(label) == 1, F.col("__pred") == 1
    agg = long.groupBy(*by, "attribute", "group_value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(y & ~p).alias("fn"),
    )
    tp, fp, tn, fn, n = (F.col(x).cast("double") for x in ["tp", "fp", "tn", "fn", "n"])
    return agg.select(
        *by,
        "attribute",
        "group_value",
        "n",
        ((tp + tn) / n).alias("accuracy"),
        F.coalesce(_safe_div(tp, tp + fp), F.lit(0.0)).alias("precision"),
        _safe_div(tp, tp + fn).alias("recall"),
        ((tp + fp) / n).alias("selection_rate"),
        _safe_div(fp, fp + tn).alias("fpr"),
    )


FAIRNESS_METRICS = ["accuracy", "precision", "recall", "selection_rate", "fpr"]


def fairness_gaps(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Largest minus smallest group value of each metric per attribute."""
    long = metrics.unpivot([*by, "attribute", "group_value"], FAIRNESS_METRICS, "metric", "value")
    out = long.groupBy(*by, "attribute", "metric").agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return out.withColumn("gap", F.col("max_value") - F.col("min_value"))


def calibration_slope(df: DataFrame, by: str, label: str = "y_true", score: str = "score", limit: float = 0.001, rounds: int = 50) -> DataFrame:
    """Slope b of the logistic fit log-odds(y = 1) = a + b x log-odds(score), without penalty, for each ``by``.

    1 is well calibrated, less is too extreme. Scores are kept ``limit`` away from
    0 and 1. The slope is NULL where no finite fit exists: the classes must
    overlap, that is, each must have a score below the other's highest. Equal
    scores are collapsed first; each Newton step then sums a gradient and a
    curvature for all groups at once, and a step that makes a fit worse is halved.
    """
    s = F.least(F.greatest(F.col(score), F.lit(limit)), F.lit(1 - limit))
    x = F.log(s / (1 - s)).alias("x")
    points = materialize(df.groupBy(by, x).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).cast("double").alias("yes")))
    low, high = {}, {}
    for y, some in ((1, F.col("yes") > 0), (0, F.col("yes") < F.col("n"))):
        low[y], high[y] = F.min(F.when(some, F.col("x"))), F.max(F.when(some, F.col("x")))
    overlap = ((low[1] < high[0]) & (low[0] < high[1])).alias("overlap")
    groups = {r[by]: r.overlap for r in points.groupBy(by).agg(overlap).collect()}  # a row for each model
    fits = {g: np.zeros(2) for g, ok in groups.items() if ok}
    steps, fitness, open_ = dict.fromkeys(fits, np.zeros(2)), dict.fromkeys(fits, -np.inf), set(fits)
    spark, p = df.sparkSession, 1 / (1 + F.exp(-F.col("eta")))
    for _ in range(rounds if fits else 0):
        tried = spark.createDataFrame([(g, *map(float, fits[g] + steps[g])) for g in sorted(open_)], f"{by} string, a double, b double")
        rows = points.join(F.broadcast(tried), by).withColumn("eta", F.col("a") + F.col("b") * F.col("x"))
        rest, w = F.col("yes") - F.col("n") * p, F.col("n") * p * (1 - p)
        # log(1 + exp(eta)), written so that it doesn't overflow.
        softplus = F.greatest("eta", F.lit(0.0)) + F.log1p(F.exp(-F.abs("eta")))
        sums = rows.groupBy(by).agg(
            F.sum(F.col("yes") * F.col("eta") - F.col("n") * softplus).alias("fitness"), F.sum(rest).alias("ga"), F.sum(rest * F.col("x")).alias("gb"),
            F.sum(w).alias("aa"), F.sum(w * F.col("x")).alias("ab"), F.sum(w * F.col("x") * F.col("x")).alias("bb"),
        )
        for r in sums.collect():
            g = r[by]
            if r.fitness < fitness[g] - 1e-12 * abs(fitness[g]):
                steps[g] = steps[g] / 2
                continue
            fits[g], fitness[g] = fits[g] + steps[g], r.fitness
            steps[g] = np.linalg.solve([[r.aa, r.ab], [r.ab, r.bb]], [r.ga, r.gb])
            if np.abs(steps[g]).max() < 1e-10:
                open_.discard(g)
        if not open_:
            break
    return spark.createDataFrame([(g, float(fits[g][1]) if g in fits else None) for g in groups], f"{by} string, calibration_slope double")
