"""Statistical inference: contingency and rank tests, least squares with robust errors, GEE.

Row-level work runs on Spark; only test statistics and p-by-p matrices (p =
design columns) reach the driver.

Least squares: identical design rows are first collapsed to (x, n, sum y,
sum y^2), which bounds the work by the number of distinct covariate
patterns. Partial cross-product matrices are then formed per partition with
numpy inside ``mapInPandas`` and summed on the driver (one p x p matrix per
partition). HC3 needs a second pass with (X'X)^-1 broadcast:
meat = sum over patterns of x x' (sum of e^2) / (1 - h)^2, exact because all
rows of a pattern share x and leverage h.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import chi2_sf, chi2_upper_p, f_sf, norm_two_sided, t_quantile, t_two_sided
from .ranking import midranks

Z_975 = 1.959964


# ---------------------------------------------------------------- contingency and rank tests


def chi_square(df: DataFrame, a: str, b: str, a_levels: Sequence[str], b_levels: Sequence[str]) -> DataFrame:
    """Pearson chi-square of independence over a declared grid (no continuity correction) and Cramér's V."""
    spark = df.sparkSession
    d = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    counts = d.groupBy(a, b).agg(F.count(F.lit(1)).alias("obs"))
    grid = spark.createDataFrame([(x, y) for x in a_levels for y in b_levels], f"{a} string, {b} string")
    full = grid.join(counts, [a, b], "left").fillna({"obs": 0})
    ra = full.groupBy(a).agg(F.sum("obs").alias("__ra"))
    rb = full.groupBy(b).agg(F.sum("obs").alias("__rb"))
    n = full.agg(F.sum("obs").alias("n"))
    cells = full.join(ra, a).join(rb, b).crossJoin(n)
    cells = cells.withColumn("__exp", F.col("__ra") * F.col("__rb") / F.col("n"))
    contrib = F.when(F.col("__exp") > 0, F.pow(F.col("obs") - F.col("__exp"), 2) / F.col("__exp")).otherwise(0.0)
    stat = cells.agg(
        F.first("n").alias("n"),
        F.sum(contrib).alias("chi2"),
        F.count_distinct(F.when(F.col("__ra") > 0, F.col(a))).alias("__r"),
        F.count_distinct(F.when(F.col("__rb") > 0, F.col(b))).alias("__c"),
    )
    dof = (F.col("__r") - 1) * (F.col("__c") - 1)
    k = F.least(F.col("__r"), F.col("__c")) - 1
    return stat.select(
        F.col("n").cast("bigint"),
        "chi2",
        dof.cast("int").alias("df"),
        chi2_upper_p(F.col("chi2"), dof).alias("pval"),
        F.when(k > 0, F.sqrt(F.col("chi2") / (F.col("n") * k))).alias("cramers_v"),
    )


def chi_square_by(df: DataFrame, by: str, a: str, b: str) -> DataFrame:
    """Pearson chi-square of ``a`` against ``b`` for each value of ``by``, over the levels that have rows.

    A two by two table gets Yates' continuity correction. With fewer than two
    levels on a side there is nothing to test: 0 degrees of freedom and no
    statistic. One aggregation counts all tables; the rest works on counts.
    """
    counts = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(by, a, b).agg(F.count(F.lit(1)).alias("obs"))
    rows = counts.groupBy(by, a).agg(F.sum("obs").alias("__ra"))
    columns = counts.groupBy(by, b).agg(F.sum("obs").alias("__rb"))
    table = rows.join(columns, by).join(counts, [by, a, b], "left")
    sizes = table.groupBy(by).agg(F.count_distinct(a).alias("__r"), F.count_distinct(b).alias("__c"), F.sum(F.coalesce("obs", F.lit(0))).alias("n"))
    cells = table.join(sizes, by)
    dof = (F.col("__r") - 1) * (F.col("__c") - 1)
    expected = F.col("__ra") * F.col("__rb") / F.col("n")
    gap = F.abs(F.coalesce("obs", F.lit(0)) - expected)
    gap = F.when(dof == 1, F.greatest(gap - 0.5, F.lit(0.0))).otherwise(gap)
    tested = cells.groupBy(by, "n", dof.cast("int").alias("df"), (F.least("__r", "__c") - 1).alias("__k")).agg(F.sum(gap * gap / expected).alias("__x"))
    chi2 = F.when(F.col("df") > 0, F.col("__x"))
    return tested.select(
        by, "n", chi2.alias("chi2"), "df", F.when(F.col("df") > 0, chi2_upper_p(F.col("__x"), F.col("df"))).alias("pval"),
        F.when(F.col("df") > 0, F.sqrt(F.col("__x") / (F.col("n") * F.col("__k")))).alias("cramers_v"),
    )


def mann_whitney(df: DataFrame, x: str, group: str) -> DataFrame:
    """U of group 1 (``group`` = 1) against group 2 (= 0): tie-corrected normal z with continuity correction."""
    from ..functions.stats import normal_two_sided_p

    ranks = midranks(df.where(F.col(group).isNotNull()), x, group=group)
    stats = ranks.agg(
        F.sum(F.when(F.col(group) == 1, F.col("n_g"))).alias("n1"),
        F.sum(F.when(F.col(group) == 0, F.col("n_g"))).alias("n2"),
        F.sum(F.when(F.col(group) == 1, F.col("n_g") * F.col("midrank"))).alias("r1"),
    )
    ties = ranks.select(x, "t").distinct().agg(F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("tie"))
    s = stats.crossJoin(ties)
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2
    mu = n1 * n2 / 2
    var = n1 * n2 / 12 * ((n + 1) - F.col("tie") / (n * (n - 1)))
    diff = u - mu
    z = F.when(var > 0, (diff - F.signum(diff) * F.lit(0.5)) / F.sqrt(var))
    return s.select(
        F.col("n1").cast("bigint"),
        F.col("n2").cast("bigint"),
        u.alias("u"),
        z.alias("z"),
        normal_two_sided_p(z).alias("pval"),
        (F.lit(1.0) - 2 * u / (n1 * n2)).alias("rank_biserial"),
    )


def kruskal_wallis(df: DataFrame, x: str, group: str, min_size: int = 11) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H over groups with at least ``min_size`` rows."""
    d = df.where(F.col(x).isNotNull() & F.col(group).isNotNull())
    sizes = d.groupBy(group).agg(F.count(F.lit(1)).alias("__size")).where(F.col("__size") >= min_size)
    kept = d.join(sizes.select(group), group, "left_semi")
    ranks = midranks(kept, x, group=group)
    per_group = ranks.groupBy(group).agg(F.sum("n_g").alias("ng"), F.sum(F.col("n_g") * F.col("midrank")).alias("rg"))
    g = per_group.agg(
        F.sum("ng").alias("n"),
        F.count(F.lit(1)).alias("k"),
        F.sum(F.pow(F.col("rg"), 2) / F.col("ng")).alias("__s"),
    )
    ties = ranks.select(x, "t").distinct().agg(F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("tie"))
    s = g.crossJoin(ties)
    n = F.col("n").cast("double")
    h_raw = F.lit(12.0) / (n * (n + 1)) * F.col("__s") - 3 * (n + 1)
    corr = F.lit(1.0) - F.col("tie") / (n * n * n - n)
    h = F.when(corr > 0, h_raw / corr)
    dof = F.col("k") - 1
    return s.select(
        F.col("n").cast("bigint"),
        F.col("k").cast("int").alias("n_groups"),
        h.alias("h"),
        dof.cast("int").alias("df"),
        chi2_upper_p(h, dof).alias("pval"),
    )


# ---------------------------------------------------------------- design matrices


@dataclass
class Term:
    """A model term: its name and its design columns (name, expression)."""

    name: str
    columns: list[tuple[str, Column]] = field(default_factory=list)


def treatment_columns(col: str, levels: Sequence[str], base: str, prefix: str) -> list[tuple[str, Column]]:
    """Indicator columns for every level but the base, named '<prefix>: <level>'."""
    return [
        (f"{prefix}: {lvl}", (F.col(col) == F.lit(lvl)).cast("double")) for lvl in levels if lvl != base
    ]


def interact(name: str, numeric: tuple[str, Column], cols: list[tuple[str, Column]]) -> Term:
    nname, nexpr = numeric
    return Term(name, [(f"{nname}:{c}", nexpr * e) for c, e in cols])


def interact_categorical(name: str, left: list[tuple[str, Column]], right: list[tuple[str, Column]]) -> Term:
    return Term(name, [(f"{ln}:{rn}", le * re) for ln, le in left for rn, re in right])


def present_levels(df: DataFrame, col: str, order: Sequence[str]) -> list[str]:
    """Declared levels that occur in the sample, in declared order (a bounded categorical domain)."""
    return present_levels_many(df, {col: order})[col]


def present_levels_many(df: DataFrame, orders: dict[str, Sequence[str]]) -> dict[str, list[str]]:
    """Levels present for several categorical columns in one aggregation (sets bounded by the declared levels)."""
    row = df.agg(*[F.collect_set(c).alias(c) for c in orders]).first()
    return {c: [lvl for lvl in order if lvl in set(row[c] or [])] for c, order in orders.items()}


# ---------------------------------------------------------------- least squares


def _partial_xtx(batches, p: int):
    for pdf in batches:
        if pdf.empty:
            continue
        x = np.vstack(pdf["x"].to_numpy())
        n = pdf["n"].to_numpy(dtype=float)
        sy = pdf["sy"].to_numpy(dtype=float)
        syy = pdf["syy"].to_numpy(dtype=float)
        xtx = (x * n[:, None]).T @ x
        xty = x.T @ sy
        yield pd.DataFrame(
            {
                "xtx": [xtx.ravel().tolist()],
                "xty": [xty.tolist()],
                "yy": [float(syy.sum())],
                "sy": [float(sy.sum())],
                "n": [float(n.sum())],
            }
        )


def _partial_meat(batches, b: np.ndarray, a_inv: np.ndarray):
    for pdf in batches:
        if pdf.empty:
            continue
        x = np.vstack(pdf["x"].to_numpy())
        n = pdf["n"].to_numpy(dtype=float)
        sy = pdf["sy"].to_numpy(dtype=float)
        syy = pdf["syy"].to_numpy(dtype=float)
        fit = x @ b
        see = syy - 2 * fit * sy + n * fit * fit
        h = np.einsum("ij,jk,ik->i", x, a_inv, x)
        if np.any(h >= 1 - 1e-10):
            raise ValueError("a design row has leverage 1; HC3 is undefined")
        w = see / (1 - h) ** 2
        meat = (x * w[:, None]).T @ x
        yield pd.DataFrame({"meat": [meat.ravel().tolist()], "ssr": [float(see.sum())]})


@dataclass
class LinearFit:
    names: list[str]
    term_columns: dict[str, list[int]]
    coef: np.ndarray
    xtx: np.ndarray
    xty: np.ndarray
    yy: float
    sy: float
    n: float
    rank: int
    ss_res: float
    cov_hc3: np.ndarray | None

    @property
    def df_res(self) -> float:
        return self.n - self.rank

    @property
    def cov_classical(self) -> np.ndarray:
        return self.ss_res / self.df_res * np.linalg.pinv(self.xtx)

    @property
    def r_squared(self) -> float:
        tss = self.yy - self.sy * self.sy / self.n
        return 1.0 - self.ss_res / tss

    @property
    def adj_r_squared(self) -> float:
        return 1.0 - (1.0 - self.r_squared) * (self.n - 1) / (self.n - self.rank)

    def ssr_of(self, cols: list[int]) -> float:
        """Residual sum of squares of the sub-model with only ``cols``, from the aggregated blocks."""
        if not cols:
            return self.yy
        a = self.xtx[np.ix_(cols, cols)]
        v = self.xty[cols]
        return float(self.yy - v @ np.linalg.pinv(a) @ v)


def grouped_design(df: DataFrame, y: str, terms: list[Term]) -> tuple[DataFrame, list[str], dict[str, list[int]]]:
    """Collapse rows to distinct design vectors with n, sum y and sum y^2."""
    names: list[str] = []
    exprs: list[Column] = []
    term_columns: dict[str, list[int]] = {}
    for t in terms:
        idx = []
        for cname, cexpr in t.columns:
            idx.append(len(names))
            names.append(cname)
            exprs.append(cexpr.cast("double"))
        term_columns[t.name] = idx
    yv = F.col(y).cast("double")
    grouped = df.select(F.array(*exprs).alias("x"), yv.alias("__y")).groupBy("x").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("__y").alias("sy"), F.sum(F.col("__y") * F.col("__y")).alias("syy")
    )
    return grouped, names, term_columns


def fit_least_squares(df: DataFrame, y: str, terms: list[Term], robust: bool = True) -> LinearFit:
    """Least squares on the aggregated cross-products; HC3 covariance when ``robust``."""
    grouped, names, term_columns = grouped_design(df, y, terms)
    grouped = grouped.persist()
    p = len(names)
    parts = grouped.mapInPandas(
        lambda it: _partial_xtx(it, p), "xtx array<double>, xty array<double>, yy double, sy double, n double"
    ).collect()
    if not parts:
        raise ValueError("the regression sample is empty")
    xtx = sum(np.array(r["xtx"]).reshape(p, p) for r in parts)
    xty = sum(np.array(r["xty"]) for r in parts)
    yy = float(sum(r["yy"] for r in parts))
    sy = float(sum(r["sy"] for r in parts))
    n = float(sum(r["n"] for r in parts))
    a_inv = np.linalg.pinv(xtx)
    b = a_inv @ xty
    rank = int(np.linalg.matrix_rank(xtx))
    cov = None
    ss_res = float(yy - 2 * b @ xty + b @ xtx @ b)
    if robust:
        meat_parts = grouped.mapInPandas(
            lambda it: _partial_meat(it, b, a_inv), "meat array<double>, ssr double"
        ).collect()
        meat = sum(np.array(r["meat"]).reshape(p, p) for r in meat_parts)
        ss_res = float(sum(r["ssr"] for r in meat_parts))
        cov = a_inv @ meat @ a_inv
    grouped.unpersist()
    return LinearFit(names, term_columns, b, xtx, xty, yy, sy, n, rank, ss_res, cov)


def coefficient_rows(fit: LinearFit, robust: bool) -> list[dict]:
    """Per coefficient: estimate, se, z or t, p-value and 95% interval."""
    cov = fit.cov_hc3 if robust else fit.cov_classical
    rows = []
    tq = None if robust else t_quantile(0.975, fit.df_res)
    for i, name in enumerate(fit.names):
        coef = float(fit.coef[i])
        se = math.sqrt(max(float(cov[i, i]), 0.0))
        stat = coef / se if se > 0 else float("nan")
        if robust:
            pval = norm_two_sided(stat) if se > 0 else float("nan")
            half = Z_975 * se
        else:
            pval = t_two_sided(stat, fit.df_res) if se > 0 else float("nan")
            half = tq * se
        rows.append(
            {"term": name, "coef": coef, "se": se, "stat": stat, "pval": pval, "ci_lower": coef - half, "ci_upper": coef + half}
        )
    return rows


def anova_type2(fit: LinearFit, term_order: list[str], contains: dict[str, set[str]]) -> list[dict]:
    """Type II sums of squares per term from sub-blocks of X'X (classical)."""
    rows = []
    ss_res = fit.ss_res
    df_res = fit.df_res
    all_terms = list(fit.term_columns)
    for term in term_order:
        others = [t for t in all_terms if t != term and term not in contains.get(t, set())]
        base = sorted(i for t in others for i in fit.term_columns[t])
        full = sorted(base + fit.term_columns[term])
        ss = fit.ssr_of(base) - fit.ssr_of(full)
        dfn = float(len(fit.term_columns[term]))
        f = (ss / dfn) / (ss_res / df_res)
        rows.append(
            {"term": term, "ss": ss, "df": dfn, "f": f, "pval": f_sf(f, dfn, df_res), "partial_eta_sq": ss / (ss + ss_res)}
        )
    rows.append({"term": "Residual", "ss": ss_res, "df": float(df_res), "f": None, "pval": None, "partial_eta_sq": None})
    return rows


def wald_terms(fit: LinearFit, term_order: list[str]) -> list[dict]:
    """Joint HC3 Wald chi-square per term."""
    rows = []
    for term in term_order:
        idx = fit.term_columns[term]
        bt = fit.coef[idx]
        v = fit.cov_hc3[np.ix_(idx, idx)]
        w = float(bt @ np.linalg.pinv(v) @ bt)
        rows.append({"term": term, "wald_chi2": w, "df": len(idx), "pval": chi2_sf(w, len(idx))})
    return rows


def rows_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]

    def clean(v):
        if isinstance(v, float) and math.isnan(v):
            return None
        if isinstance(v, np.floating):
            return float(v)
        return v

    return spark.createDataFrame([tuple(clean(r.get(c)) for c in cols) for r in rows], schema)


# ---------------------------------------------------------------- GEE (exchangeable, Gaussian, identity link)


def _unpack_clusters(pdf: pd.DataFrame, p: int):
    """Per-cluster arrays from the aggregated columns: m, s, ty, X'X, X'y, yy."""
    iu = np.triu_indices(p)
    m = pdf["m"].to_numpy(dtype=float)
    s = np.vstack(pdf["s"].to_numpy())
    ty = pdf["ty"].to_numpy(dtype=float)
    tri = np.vstack(pdf["xtx"].to_numpy())
    xtx = np.zeros((len(pdf), p, p))
    xtx[:, iu[0], iu[1]] = tri
    xtx[:, iu[1], iu[0]] = tri
    xty = np.vstack(pdf["xty"].to_numpy())
    yy = pdf["yy"].to_numpy(dtype=float)
    return m, s, ty, xtx, xty, yy


def _cluster_sums(batches, p: int):
    """Per partition: the sums every GEE iteration needs, per cluster size."""
    for pdf in batches:
        if pdf.empty:
            continue
        m, s, ty, xtx, xty, yy = _unpack_clusters(pdf, p)
        rows = []
        for size in np.unique(m):
            k = m == size
            rows.append(
                {
                    "m": int(size),
                    "xtx": xtx[k].sum(axis=0).ravel().tolist(),
                    "sst": (s[k].T @ s[k]).ravel().tolist(),
                    "xty": xty[k].sum(axis=0).tolist(),
                    "sty": (s[k] * ty[k][:, None]).sum(axis=0).tolist(),
                    "tyy": float((ty[k] ** 2).sum()),
                    "k": float(k.sum()),
                    "yy": float(yy[k].sum()),
                }
            )
        yield pd.DataFrame(rows)


def _cluster_meat(batches, b: np.ndarray, c_of: dict[int, float], p: int):
    for pdf in batches:
        if pdf.empty:
            continue
        m, s, ty, xtx, xty, yy = _unpack_clusters(pdf, p)
        xe = xty - np.einsum("cij,j->ci", xtx, b)
        se = ty - s @ b
        c = np.array([c_of[int(v)] for v in m])
        u = xe - (c * se)[:, None] * s
        yield pd.DataFrame({"meat": [(u.T @ u).ravel().tolist()]})


def sum_vectors(parts: DataFrame, vector: Column, by: str | None = None) -> dict[int | None, np.ndarray]:
    """Element-wise sums of an array column, one for each value of ``by``; Spark adds them up."""
    key = F.col(by) if by else F.lit(None).cast("int")
    cells = parts.select(key.alias("key"), F.posexplode(vector).alias("pos", "value"))
    found: dict[int | None, dict[int, float]] = {}
    for r in cells.groupBy("key", "pos").agg(F.sum("value").alias("total")).collect():
        found.setdefault(r["key"], {})[r["pos"]] = r["total"]
    return {k: np.array([v[i] for i in range(len(v))]) for k, v in found.items()}


@dataclass
class GeeFit:
    names: list[str]
    coef: np.ndarray
    cov: np.ndarray
    alpha: float


def fit_gee_exchangeable(df: DataFrame, y: str, cluster: str, terms: list[Term], max_iter: int = 100, tol: float = 1e-10) -> GeeFit:
    """Gaussian GEE with one exchangeable correlation, moment estimate from Pearson residuals, robust sandwich.

    For a cluster of size m with column sums s, X' R^-1 X is proportional to
    X'X - c s s' with c = a / (1 + (m - 1) a). One aggregation per cluster
    (partial aggregates, so a huge cluster collapses map-side) yields its
    cross-products; every iteration then uses sums per cluster size on the
    driver, and the sandwich's meat is one more pass over the cluster table.
    """
    names: list[str] = []
    exprs: list[Column] = []
    for t in terms:
        for cname, cexpr in t.columns:
            names.append(cname)
            exprs.append(cexpr.cast("double"))
    p = len(names)
    xs = [F.col(f"__x{i}") for i in range(p)]
    rows = df.select(
        F.col(cluster).alias("__c"), *[e.alias(f"__x{i}") for i, e in enumerate(exprs)], F.col(y).cast("double").alias("__y")
    )
    yv = F.col("__y")
    clusters = rows.groupBy("__c").agg(
        F.count(F.lit(1)).alias("m"),
        F.array(*[F.sum(x) for x in xs]).alias("s"),
        F.sum(yv).alias("ty"),
        F.array(*[F.sum(xs[i] * xs[j]) for i in range(p) for j in range(i, p)]).alias("xtx"),
        F.array(*[F.sum(x * yv) for x in xs]).alias("xty"),
        F.sum(yv * yv).alias("yy"),
    ).persist()
    parts = clusters.mapInPandas(
        lambda it: _cluster_sums(it, p),
        "m int, xtx array<double>, sst array<double>, xty array<double>, sty array<double>, tyy double, k double, yy double",
    )
    sums = sum_vectors(parts, F.concat("xtx", "sst", "xty", "sty", F.array("tyy", "k", "yy")), "m")
    cuts = np.cumsum([p * p, p * p, p, p])
    by_m: dict[int, dict] = {}
    for m, vector in sums.items():
        xtx, sst, xty, sty, (tyy, k, yy) = np.split(vector, cuts)
        by_m[int(m)] = {"xtx": xtx.reshape(p, p), "sst": sst.reshape(p, p), "xty": xty, "sty": sty, "tyy": tyy, "k": k, "yy": yy}
    n_obs = sum(m * a["k"] for m, a in by_m.items())
    n_pairs = sum(a["k"] * m * (m - 1) / 2 for m, a in by_m.items())
    xtx_all = sum(a["xtx"] for a in by_m.values())
    xty_all = sum(a["xty"] for a in by_m.values())
    yy_all = sum(a["yy"] for a in by_m.values())
    b = np.linalg.solve(xtx_all, xty_all)
    alpha = 0.0

    def c_of(a: float) -> dict[int, float]:
        return {m: a / (1 + (m - 1) * a) for m in by_m}

    for _ in range(max_iter):
        ssr = float(yy_all - 2 * b @ xty_all + b @ xtx_all @ b)
        scale = ssr / (n_obs - p)
        squared_sums = sum(a["tyy"] - 2 * b @ a["sty"] + b @ a["sst"] @ b for a in by_m.values())
        pair_sum = 0.5 * (squared_sums - ssr)
        new_alpha = (pair_sum / scale) / (n_pairs - p) if n_pairs > p else 0.0
        cs = c_of(new_alpha)
        lhs = sum(a["xtx"] - cs[m] * a["sst"] for m, a in by_m.items())
        rhs = sum(a["xty"] - cs[m] * a["sty"] for m, a in by_m.items())
        new_b = np.linalg.solve(lhs, rhs)
        done = np.max(np.abs(new_b - b)) < tol and abs(new_alpha - alpha) < tol
        b, alpha = new_b, new_alpha
        if done:
            break
    else:
        clusters.unpersist()
        raise ArithmeticError(f"the GEE fit did not converge in {max_iter} iterations")
    cs = c_of(alpha)
    bread = sum(a["xtx"] - cs[m] * a["sst"] for m, a in by_m.items())
    meat_parts = clusters.mapInPandas(lambda it: _cluster_meat(it, b, cs, p), "meat array<double>")
    meat = sum_vectors(meat_parts, F.col("meat"))[None].reshape(p, p)
    clusters.unpersist()
    bi = np.linalg.inv(bread)
    return GeeFit(names, b, bi @ meat @ bi, alpha)
