"""Inference and models against direct numpy formulas, exact counts and additivity laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratum.operators import models as md
from stratum.plans import distress_models as dm
from stratum.plans import risk_models as rm
from stratum.plans.cross_section import decoded_cross_section
from stratum.plans.harmonised import zscore_within


def _design(pdf: pd.DataFrame, names: list[str]) -> np.ndarray:
    cols = []
    for n in names:
        if n == "Intercept":
            cols.append(np.ones(len(pdf)))
        elif n == "pgsi_score":
            cols.append(pdf["pgsi_score"].to_numpy())
        else:
            inter = n.startswith("pgsi_score:")
            base = n[len("pgsi_score:") :] if inter else n
            var, level = base.split(": ", 1)
            col = {"sex": "sex_harmonised", "age": "age_group_harmonised", "income": "income_quintile_harmonised"}[var]
            ind = (pdf[col] == level).to_numpy(dtype=float)
            cols.append(ind * pdf["pgsi_score"].to_numpy() if inter else ind)
    return np.column_stack(cols)


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return dm.regression_sample(spark, data_dir).toPandas()


def test_hc3_regression_matches_numpy(spark, data_dir, sample):
    out = dm.distress_regression_hc3(spark, data_dir).toPandas()
    x = _design(sample, list(out["term"]))
    y = sample["ghq12_score"].to_numpy()
    xtx_inv = np.linalg.inv(x.T @ x)
    b = xtx_inv @ x.T @ y
    e = y - x @ b
    h = np.einsum("ij,jk,ik->i", x, xtx_inv, x)
    cov = xtx_inv @ (x.T * (e**2 / (1 - h) ** 2)) @ x @ xtx_inv
    np.testing.assert_allclose(out["coef"], b, rtol=1e-8, atol=1e-10)
    np.testing.assert_allclose(out["se"], np.sqrt(np.diag(cov)), rtol=1e-8)
    assert set(out["star"]) <= {"*", ""}
    assert "age: 25–34" in set(out["term"]) and "pgsi_score:sex: male" in set(out["term"])


def test_classical_fit_and_anova_match_numpy(spark, data_dir, sample):
    ols = dm.distress_ols_classical(spark, data_dir).toPandas()
    x = _design(sample, list(ols["term"]))
    y = sample["ghq12_score"].to_numpy()
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    ssr = float(((y - x @ b) ** 2).sum())
    s2 = ssr / (len(y) - x.shape[1])
    np.testing.assert_allclose(ols["se"], np.sqrt(np.diag(s2 * np.linalg.inv(x.T @ x))), rtol=1e-8)
    anova = dm.distress_anova_type2(spark, data_dir).toPandas().set_index("term")
    assert anova.loc["Residual", "ss"] == pytest.approx(ssr, rel=1e-8)
    terms = list(ols["term"])
    keep = [i for i, t in enumerate(terms) if not t.startswith("sex") and not t.startswith("pgsi_score:sex")]
    with_sex = [i for i, t in enumerate(terms) if not t.startswith("pgsi_score:sex")]

    def rss(idx):
        bb, *_ = np.linalg.lstsq(x[:, idx], y, rcond=None)
        return float(((y - x[:, idx] @ bb) ** 2).sum())

    assert anova.loc["sex", "ss"] == pytest.approx(rss(keep) - rss(with_sex), rel=1e-7)


def test_rank_tests_match_brute_force(spark, data_dir):
    cs = decoded_cross_section(spark, data_dir).select("ghq12_score", "pgsi_score", "pgsi_category").toPandas()
    d = cs.dropna(subset=["ghq12_score", "pgsi_score"])
    ranks = d["ghq12_score"].rank(method="average")
    g1 = d["pgsi_score"] > 0
    n1, n2 = int(g1.sum()), int((~g1).sum())
    u = ranks[g1].sum() - n1 * (n1 + 1) / 2
    mw = dm.mann_whitney_distress(spark, data_dir).first()
    assert (mw["n1"], mw["n2"]) == (n1, n2)
    assert mw["u"] == pytest.approx(u, rel=1e-12)
    assert mw["rank_biserial"] == pytest.approx(1 - 2 * u / (n1 * n2), rel=1e-12)
    k = cs.dropna(subset=["ghq12_score", "pgsi_category"])
    k = k[k.groupby("pgsi_category")["ghq12_score"].transform("size") > 10]
    r = k["ghq12_score"].rank(method="average")
    n = len(k)
    h = 12 / (n * (n + 1)) * sum(r[k["pgsi_category"] == g].sum() ** 2 / (k["pgsi_category"] == g).sum() for g in k["pgsi_category"].unique()) - 3 * (n + 1)
    ties = k["ghq12_score"].value_counts()
    h /= 1 - ((ties**3 - ties).sum()) / (n**3 - n)
    kw = dm.kruskal_wallis_distress(spark, data_dir).first()
    assert kw["h"] == pytest.approx(h, rel=1e-9)


def test_chi_square_matches_brute_force(spark, data_dir):
    cs = decoded_cross_section(spark, data_dir).select("pgsi_3cat", "sex").toPandas().dropna()
    obs = pd.crosstab(cs["pgsi_3cat"], cs["sex"]).to_numpy(dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    chi2 = float(((obs - exp) ** 2 / exp).sum())
    r = dm.chi_square_risk_sex(spark, data_dir).first()
    assert r["chi2"] == pytest.approx(chi2, rel=1e-10)
    assert r["df"] == 2
    assert r["cramers_v"] == pytest.approx(math.sqrt(chi2 / (obs.sum() * 1)), rel=1e-10)


def test_split_is_exact_and_stable(spark, data_dir):
    a = rm.stratified_holdout_split(spark, data_dir)
    counts = {(r[0], r[1]): r[2] for r in a.groupBy("any_risk", "split").count().collect()}
    for c in (0, 1):
        n = counts.get((c, "test"), 0) + counts.get((c, "train"), 0)
        assert counts[(c, "test")] == math.floor(0.3 * n + 0.5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rm.stratified_holdout_split(spark, data_dir)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_linear_attributions_add_up_to_logit(spark, data_dir):
    shap = rm.explain_risk_classifier(spark, data_dir)
    model, _ = rm.fitted(spark, data_dir, "logistic")
    p = rm.prepared(spark, data_dir)
    means = p.train.agg(*[F.avg(f).alias(f) for f in p.features]).first()
    offset = float(model.intercept) + sum(float(c) * means[f] for c, f in zip(model.coefficients.toArray(), p.features))
    total = shap.groupBy("participant_id").agg(F.sum("shap").alias("s"))
    scores = rm.train_risk_classifier(spark, data_dir)
    joined = total.join(scores, "participant_id").toPandas()
    logit = np.log(joined["score"] / (1 - joined["score"]))
    np.testing.assert_allclose(joined["s"] + offset, logit, atol=1e-8)


def test_tree_attributions_add_up_to_forest_score(spark, data_dir):
    shap = rm.tree_shap_values(spark, data_dir)
    total = shap.groupBy("participant_id").agg((F.sum("shap") + F.first("base_value")).alias("s"))
    joined = total.join(rm.train_random_forest(spark, data_dir), "participant_id").toPandas()
    assert len(joined) > 0
    np.testing.assert_allclose(joined["s"], joined["score"], atol=1e-6)


def test_scenarios_flip_consistently(spark, data_dir):
    s = rm.score_scenarios(spark, data_dir).toPandas()
    assert len(s) == 288
    flipped = s.assign(sex=s["sex"].map({"male": "female", "female": "male"}))
    merged = s.merge(flipped, on=["sex", "age_band", "income_quintile", "distress"], suffixes=("", "_f"))
    np.testing.assert_allclose(merged["score_flipped"], merged["score_f"], atol=1e-12)
    np.testing.assert_allclose(merged["diff"], -merged["diff_f"], atol=1e-12)


def test_gee_matches_direct_iteration(spark, data_dir):
    from stratum.plans.harmonised import harmonised_frame

    out = dm.panel_gee_distress(spark, data_dir).toPandas().set_index("term")
    h = harmonised_frame(spark, data_dir).where(F.col("dataset") == "UKHLS").toPandas()
    h = h[h["outcome"].notna() & h["age_years"].notna() & h["sex_harmonised"].isin(["male", "female"])]
    h = h[(h["income_quintile_harmonised"] != "missing") & h["employment"].notna()].copy()
    h["age_c"] = h["age_years"] - h["age_years"].mean()
    cols = [np.ones(len(h))]
    for t in out.index[1:]:
        if t == "age_c":
            cols.append(h["age_c"].to_numpy())
        else:
            var, level = t.split(": ", 1)
            col = {"income": "income_quintile_harmonised", "employment": "employment", "sex": "sex_harmonised"}[var]
            cols.append((h[col] == level).to_numpy(dtype=float))
    x = np.column_stack(cols)
    y = h["outcome"].to_numpy()
    groups = [np.flatnonzero(idx) for idx in (h["participant_id"].to_numpy()[:, None] == np.unique(h["participant_id"])[None, :]).T]
    p = x.shape[1]
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    alpha = 0.0
    for _ in range(100):
        e = y - x @ b
        scale = (e**2).sum() / (len(y) - p)
        pairs = sum(0.5 * (e[g].sum() ** 2 - (e[g] ** 2).sum()) for g in groups)
        npairs = sum(len(g) * (len(g) - 1) / 2 for g in groups)
        alpha = pairs / scale / (npairs - p)
        lhs, rhs = np.zeros((p, p)), np.zeros(p)
        for g in groups:
            m = len(g)
            rinv = np.linalg.inv((1 - alpha) * np.eye(m) + alpha * np.ones((m, m)))
            lhs += x[g].T @ rinv @ x[g]
            rhs += x[g].T @ rinv @ y[g]
        nb = np.linalg.solve(lhs, rhs)
        if np.max(np.abs(nb - b)) < 1e-12:
            b = nb
            break
        b = nb
    np.testing.assert_allclose(out["coef"].to_numpy(), b, rtol=1e-6, atol=1e-8)
    assert out["exch_corr"].iloc[0] == pytest.approx(alpha, rel=1e-5)


def test_tree_fits_work_on_blocks_of_equal_rows(spark):
    rows = spark.range(3000).select((F.col("id") % 3 == 0).cast("double").alias("a"), (F.col("id") < 5).cast("int").alias("y"), F.lit(2.0).alias("weight"))
    found = md.weighted_blocks(rows, ["a"], "y", 100).toPandas()
    found["a"] = [v[0] for v in found.pop("features")]
    sizes = found.groupby(["a", "y"])["weight"].agg(["size", "sum", "min", "max"])
    # Few equal rows stay rows of their own; many become 100 even blocks that weigh as much as all rows together.
    assert sizes.loc[(0.0, 1)].tolist() == [3, 6.0, 2.0, 2.0] and sizes.loc[(1.0, 1)].tolist() == [2, 4.0, 2.0, 2.0]
    assert sizes.loc[(0.0, 0)].tolist() == [100, 2 * 1997.0, 38.0, 40.0] and sizes.loc[(1.0, 0)].tolist() == [100, 2 * 998.0, 18.0, 20.0]


def test_small_tables_come_to_the_rows(spark):
    """With a few classes or sources, rows dealt out by them would fill a few tasks."""
    rows = spark.range(1000).select("id", (F.col("id") % 2).cast("int").alias("label"), F.rand(1).alias("x"))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for joined in (md.stratified_split(rows, "label", "id", 0.3, 1), md.stratified_folds(rows, "label", "id", 5, 1), zscore_within(rows, "x", ["label"])):
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
