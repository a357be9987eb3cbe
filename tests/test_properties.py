"""Properties of jobs without reference SQL, checked on the standard tables against pandas."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratum.plans import panel as pn
from stratum.plans import panel_tables as pt
from stratum.plans import quality as qa
from stratum.plans import risk_models as rm
from stratum.plans import triangulation as tr
from stratum.plans.cross_section_tables import column_kinds
from stratum.plans.harmonised import build_harmonised


@pytest.fixture(scope="module")
def panel(spark, data_dir):
    return pn.build_panel(spark, data_dir).toPandas()


def test_histogram_counts_sum_and_bin_rule(spark, data_dir, panel):
    income = panel["net_monthly_income"].dropna().to_numpy()
    out = pt.income_histogram_fd(spark, data_dir).orderBy("bin").toPandas()
    k = len(out)
    q75, q25 = np.quantile(income, [0.75, 0.25])
    width = 2 * (q75 - q25) / len(income) ** (1 / 3)
    expected_k = min(40, max(10, math.ceil((income.max() - income.min()) / width)))
    assert k == expected_k and out["n"].sum() == len(income)
    edges = np.linspace(income.min(), income.max(), k + 1)
    counts = np.histogram(income, bins=edges)[0]
    assert list(out["n"]) == list(counts)


def test_approximate_quartiles_within_rank_bounds(spark, data_dir, panel):
    out = pt.approx_describe_scores(spark, data_dir).toPandas()
    for r in out.itertuples():
        values = np.sort(panel.loc[panel["wave"] == r.wave, r.variable].dropna().to_numpy())
        n = len(values)
        assert r.n == n and r.mean == pytest.approx(values.mean())
        for p, v in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right") - 1
            assert lo - 0.01 * n <= p * (n - 1) <= hi + 0.01 * n


def test_density_integrates_to_about_one(spark, data_dir):
    out = pt.distress_density(spark, data_dir).toPandas()
    for _, g in out.groupby("wave"):
        g = g.sort_values("x")
        assert 0.9 < np.trapezoid(g["density"], g["x"]) < 1.05


def test_folds_hold_a_fifth_of_each_class(spark, data_dir):
    from stratum.operators.models import stratified_folds

    folds = stratified_folds(rm.model_frame(spark, data_dir), "any_risk", "participant_id", 5, 7).toPandas()
    for _, g in folds.groupby("any_risk"):
        sizes = g["fold"].value_counts()
        assert set(sizes.index) == {1, 2, 3, 4, 5}
        assert sizes.max() - sizes.min() <= 1


def test_equal_features_get_equal_scores(spark, data_dir):
    scores = rm.score_respondents(spark, data_dir)
    frame = rm.model_frame(spark, data_dir)
    joined = scores.join(frame, "participant_id")
    spread = joined.groupBy(*rm.CATEGORICAL).agg((F.max("score") - F.min("score")).alias("d"))
    assert spread.agg(F.max("d")).first()[0] < 1e-12


def test_class_weights_formula(spark, data_dir):
    out = {r["any_risk"]: r for r in rm.balanced_class_weights(spark, data_dir).collect()}
    n0, n1 = out[0]["n"], out[1]["n"]
    assert out[1]["weight_balanced"] == pytest.approx((n0 + n1) / (2 * n1))
    assert out[1]["weight_ratio"] == pytest.approx(n0 / n1) and out[0]["weight_ratio"] == 1.0


def test_triangulation_matches_pandas(spark, data_dir):
    h = build_harmonised(spark, data_dir).toPandas()
    cells = h[(h["sex_harmonised"] != "missing") & (h["age_group_harmonised"] != "missing")]
    out = tr.triangulate_sources(spark, data_dir).toPandas().set_index(["sex", "age_band"])
    hse = cells[cells["dataset"] == "HSE"].groupby(["sex_harmonised", "age_group_harmonised"]).size()
    ukhls = cells[cells["dataset"] == "UKHLS"].groupby(["sex_harmonised", "age_group_harmonised"]).size()
    for key, n in hse.items():
        assert out.loc[key, "hse_n"] == n
    for key, n in ukhls.items():
        assert out.loc[key, "panel_n"] == n
    assert set(out.index) == set(hse.index) | set(ukhls.index)


def test_validation_counts_match_pandas(spark, data_dir):
    out = {(r.source, r.check): r.value for r in qa.validation_report(spark, data_dir).collect()}
    raw = pd.read_parquet(os.path.join(data_dir, "hse_respondents.parquet"))
    assert out[("hse_respondents", "rows")] == len(raw)
    assert out[("hse_respondents", "columns")] == raw.shape[1]
    assert out[("hse_respondents", "null_cells")] == int(raw.isna().sum().sum())
    assert out[("hse_respondents", "duplicate_keys")] == len(raw) - raw["Seriala"].nunique()
    doubles = raw.select_dtypes("float64")
    assert out[("hse_respondents", "coded_cells")] == int((doubles < 0).sum().sum())


def test_column_kinds_follow_names_and_types(spark, data_dir):
    kinds = {r.column_name: (r.data_type, r.kind) for r in column_kinds(spark, data_dir).collect()}
    assert kinds["pgsi_reason"][1] == "label"
    assert kinds["participant_id"] == ("bigint", "numeric")
    assert kinds["sex"] == ("string", "categorical")
    assert kinds["survey_year"] == ("int", "numeric")
