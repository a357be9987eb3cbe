"""Survey tables: frequencies, cross-tabulations, weighted means and descriptive statistics.

Every table is one aggregation (partial aggregates map-side, one exchange),
with group totals joined from a small per-group table rather than a global
window over raw rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import _join_small, exact_quantiles


def frequency(df: DataFrame, col: str, by: Sequence[str] = (), keep_null: bool = True) -> DataFrame:
    """Count and percentage of rows per level (NULL is a level unless ``keep_null`` is False)."""
    d = df if keep_null else df.where(F.col(col).isNotNull())
    counts = d.groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    return share_within(counts, list(by), "n", "pct", scale=100.0)


def share_within(df: DataFrame, group: Sequence[str], col: str, name: str = "share", scale: float = 1.0) -> DataFrame:
    """``col`` as a share of its group's total, via a per-group total joined back."""
    totals = df.groupBy(*group).agg(F.sum(col).alias("__group_total"))
    out = _join_small(df, totals, list(group))
    return out.withColumn(name, F.lit(scale) * F.col(col) / F.col("__group_total")).drop("__group_total")


def stacked_frequencies(df: DataFrame, variables: Sequence[str], level_exprs: dict[str, Column] | None = None) -> DataFrame:
    """Level counts of several variables in one pass: (variable, level) pairs exploded, then one groupBy."""
    level_exprs = level_exprs or {}
    pairs = F.array(
        *[
            F.struct(F.lit(v).alias("variable"), level_exprs.get(v, F.col(v)).cast("string").alias("level"))
            for v in variables
        ]
    )
    exploded = df.select(F.explode(pairs).alias("__p")).select("__p.variable", "__p.level")
    counts = exploded.groupBy("variable", "level").agg(F.count(F.lit(1)).alias("n"))
    return share_within(counts, ["variable"], "n", "pct", scale=100.0)


def complete_levels(df: DataFrame, grid: DataFrame, keys: Sequence[str], fill: dict[str, object]) -> DataFrame:
    """Right-join a declared level grid so empty cells appear with ``fill`` values."""
    out = grid.join(df, on=list(keys), how="left")
    return out.fillna(fill)


def weighted_mean(df: DataFrame, x: str, w: str, by: Sequence[str]) -> DataFrame:
    """Weighted and plain means with bases, in one aggregation.

    Usable rows have non-NULL x and w > 0. n_unweighted counts non-NULL x;
    n_bad_weight counts those whose weight is NULL or <= 0.
    """
    xv = F.col(x)
    wv = F.col(w)
    usable = xv.isNotNull() & wv.isNotNull() & (wv > 0)
    agg = df.groupBy(*by).agg(
        F.count(xv).alias("n_unweighted"),
        F.sum(F.when(usable, wv)).alias("weight_sum"),
        F.count(F.when(xv.isNotNull() & (wv.isNull() | (wv <= 0)), F.lit(1))).alias("n_bad_weight"),
        F.sum(F.when(usable, xv * wv)).alias("__xw"),
        F.avg(xv).alias("mean_unweighted"),
    )
    return agg.withColumn("mean_weighted", F.try_divide(F.col("__xw"), F.col("weight_sum"))).drop("__xw")


def prevalence(df: DataFrame, flag: str, by: Sequence[str], w: str | None = None) -> DataFrame:
    """Percentage with the flag set over rows where it is known, plain and (with ``w``) weighted."""
    fv = F.col(flag)
    aggs = [F.count(fv).alias("n_known"), (F.lit(100.0) * F.avg(fv)).alias("pct_unweighted")]
    if w is not None:
        wv = F.col(w)
        ok = fv.isNotNull() & wv.isNotNull() & (wv > 0)
        aggs.append(
            (F.lit(100.0) * F.try_divide(F.sum(F.when(ok, fv * wv)), F.sum(F.when(ok, wv)))).alias("pct_weighted")
        )
    return df.groupBy(*by).agg(*aggs)


def mean_ci(df: DataFrame, x: str, by: Sequence[str], z: float = 1.96) -> DataFrame:
    """n, mean, sample sd and mean -/+ z sd / sqrt(n); sd and interval NULL when n <= 1."""
    agg = df.where(F.col(x).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("__sd")
    )
    sd = F.when(F.col("n") > 1, F.col("__sd"))
    half = F.lit(z) * sd / F.sqrt(F.col("n"))
    return agg.select(
        *by,
        "n",
        "mean",
        sd.alias("sd"),
        (F.col("mean") - half).alias("ci_lower"),
        (F.col("mean") + half).alias("ci_upper"),
    )


def long_values(df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric variables to (by..., variable, value)."""
    return df.select(*by, *[F.col(v).cast("double").alias(v) for v in variables]).unpivot(
        list(by), list(variables), "variable", "value"
    )


def describe(df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """n, mean, sample sd, min, exact quartiles and max per group and variable (non-NULL values)."""
    long = long_values(df, variables, by)
    keys = [*by, "variable"]
    moments = long.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.when(F.count("value") > 1, F.stddev_samp("value")).alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=keys, names=["q25", "median", "q75"]).drop("n")
    out = _join_outer_null_safe(moments, quart, keys)
    return out.select(*keys, "n", "mean", "sd", "min", "q25", "median", "q75", "max")


def _join_outer_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"__r_{k}" for k in keys])


def histogram_integer(df: DataFrame, x: str, lo: int, hi: int) -> DataFrame:
    """Counts per integer value lo..hi, empty bins included; pct of non-NULL values."""
    spark = df.sparkSession
    grid = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("score"))
    whole = df.where(F.col(x) == F.floor(F.col(x)))
    counts = whole.groupBy(F.col(x).cast("int").alias("score")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = df.agg(F.count(F.col(x)).alias("__total"))
    out = grid.join(counts, "score", "left").fillna({"n": 0}).crossJoin(total)
    return out.select(
        "score", "n", (F.lit(100.0) * F.try_divide(F.col("n"), F.col("__total"))).alias("pct")
    ).orderBy("score")


def box_summary(df: DataFrame, x: str, by: Sequence[str], bounded_domain: bool = False) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR (most extreme values inside) and outlier counts."""
    d = df.where(F.col(x).isNotNull())
    q = exact_quantiles(d, x, [0.25, 0.5, 0.75], by=by, names=["q1", "median", "q3"], bounded_domain=bounded_domain)
    joined = _join_small(d.select(*by, x), q.drop("n"), list(by))
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - F.lit(1.5) * iqr
    hi = F.col("q3") + F.lit(1.5) * iqr
    xv = F.col(x)
    wh = joined.groupBy(*by).agg(
        F.min(F.when(xv >= lo, xv)).alias("whisker_low"),
        F.max(F.when(xv <= hi, xv)).alias("whisker_high"),
        F.count(F.when((xv < lo) | (xv > hi), F.lit(1))).alias("n_outliers"),
    )
    out = _join_small(q, wh, list(by))
    return out.select(*by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def equal_width_histogram(df: DataFrame, x: str, k: Column, lo: Column, hi: Column) -> DataFrame:
    """Bin index 1..k over [lo, hi], left-closed with the last bin closed (k, lo, hi per row)."""
    width = (hi - lo) / k
    idx = F.floor((F.col(x) - lo) / width).cast("int") + 1
    return df.withColumn("bin", F.least(F.greatest(idx, F.lit(1)), k.cast("int")))


def scott_bandwidth(sd: float, n: int) -> float:
    return sd * n ** (-1.0 / 5.0)


def gaussian_density(values: DataFrame, x: str, by: Sequence[str], grid: Sequence[float]) -> DataFrame:
    """Gaussian kernel density at fixed grid points with Scott's bandwidth, per group.

    Values collapse to distinct (group, value, count) first; the grid (fixed,
    small) is crossed with those distinct values, so work grows with distinct
    values, not rows.
    """
    d = values.where(F.col(x).isNotNull())
    stats = d.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), F.stddev_samp(x).alias("__sd"))
    stats = stats.withColumn("__h", F.col("__sd") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
    vc = d.groupBy(*by, x).agg(F.count(F.lit(1)).alias("__c"))
    vc = _join_small(vc, stats, list(by))
    spark = values.sparkSession
    grid_df = spark.createDataFrame([(float(g),) for g in grid], "x_grid double")
    crossed = vc.crossJoin(F.broadcast(grid_df))
    u = (F.col("x_grid") - F.col(x)) / F.col("__h")
    phi = F.exp(F.lit(-0.5) * u * u) / F.lit(math.sqrt(2.0 * math.pi))
    dens = crossed.groupBy(*by, "x_grid").agg(
        (F.sum(F.col("__c") * phi) / (F.first("__n") * F.first("__h"))).alias("density")
    )
    return dens.withColumnRenamed("x_grid", "x")


def pairwise_correlations(df: DataFrame, variables: Sequence[str], both_orders: bool = False) -> DataFrame:
    """Pearson r and n over pairwise-complete rows for every unordered pair, in one aggregation.

    r is NULL when n < 2 or a variable is constant over the pair's rows. It is
    formed from Spark's stable central-moment aggregates (covariance and
    variances), never from raw power sums.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count(xa).alias(f"n{i}"),
            F.covar_samp(xa, xb).alias(f"cov{i}"),
            F.var_samp(xa).alias(f"va{i}"),
            F.var_samp(xb).alias(f"vb{i}"),
            F.min(xa).alias(f"mina{i}"),
            F.max(xa).alias(f"maxa{i}"),
            F.min(xb).alias(f"minb{i}"),
            F.max(xb).alias(f"maxb{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        const = (F.col(f"mina{i}") == F.col(f"maxa{i}")) | (F.col(f"minb{i}") == F.col(f"maxb{i}"))
        r = F.when((F.col(f"n{i}") >= 2) & ~const, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(F.col(f"cov{i}"), F.sqrt(F.col(f"va{i}") * F.col(f"vb{i}"))))))
        if a == b:
            r = F.when((F.col(f"n{i}") >= 2) & ~const, F.lit(1.0))
        rows.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), r.alias("r"), F.col(f"n{i}").alias("n")))
        if both_orders and a != b:
            rows.append(F.struct(F.lit(b).alias("var_a"), F.lit(a).alias("var_b"), r.alias("r"), F.col(f"n{i}").alias("n")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
