"""Trends, attrition, independence tests and the model card: reference SQL, hand-made tables and direct fits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from stratum.functions.stats import chi2_sf
from stratum.operators.evaluate import calibration_slope
from stratum.operators.inference import chi_square_by
from stratum.plans import distress_models as dm
from stratum.plans import risk_evaluation as rk
from stratum.plans import trends
from stratum.plans.published import published_activities, published_feelings


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_panel_trends_match_sql(spark, folder, request):
    directory = request.getfixturevalue(folder)
    keys = ["item", "interview_year", "breakdown", "level"]
    assert_matches_sql(trends.panel_anxiety_trends(spark, directory), trends.PANEL_ANXIETY_TRENDS_SQL, directory, keys)
    assert_matches_sql(trends.panel_attrition_bias(spark, directory), trends.PANEL_ATTRITION_BIAS_SQL, directory, ["attribute", "level"])
    tests = dm.any_risk_chi_square(spark, directory)
    assert_matches_sql(tests.drop("pval"), dm.ANY_RISK_CHI_SQUARE_SQL, directory, ["variable"])
    assert all(r.pval == pytest.approx(chi2_sf(r.chi2, r.df)) for r in tests.collect())


def test_chi_square_of_small_tables(spark):
    rows = [("two", "x", "p")] * 8 + [("two", "x", "q")] * 2 + [("two", "y", "p")] * 1 + [("two", "y", "q")] * 5 + [("one", "x", "p")] * 3 + [("near", "x", "p"), ("near", "y", "q")]
    found = {r.t: r for r in chi_square_by(spark.createDataFrame(rows, "t string, a string, b string"), "t", "a", "b").collect()}
    n, cross = 16, 8 * 5 - 2 * 1
    assert found["two"].chi2 == pytest.approx(n * (cross - n / 2) ** 2 / (10 * 6 * 9 * 7))
    assert (found["one"].n, found["one"].df, found["one"].chi2, found["one"].pval, found["one"].cramers_v) == (3, 0, None, None, None)
    assert found["near"].chi2 == 0


def test_published_changes_lead_from_year_to_year(spark, data_dir):
    rows = {(r.survey_year, r.topic, r.item, r.measure): r for r in trends.published_trends(spark, data_dir).collect()}
    sizes = {name: sum(k[1] == name for k in rows) for name in ("activities", "feelings")}
    assert sizes == {"activities": 3 * published_activities(spark, data_dir).count(), "feelings": 2 * published_feelings(spark, data_dir).count()}
    assert any(r.pct is None for r in rows.values()) and any(r.change for r in rows.values())
    for (year, *rest), r in rows.items():
        before = rows.get((year - 1, *rest))
        known = r.pct is not None and before is not None and before.pct is not None
        assert (r.change == pytest.approx(r.pct - before.pct)) if known else r.change is None
        assert r.pct is None or 0 <= r.pct <= 100
    assert {k[2] for k in rows if k[1] == "feelings"} == {str(k) for k in range(11)}


def test_calibration_slope(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=3000) * 2
    y = (rng.random(3000) < 1 / (1 + np.exp(-(0.3 + 0.6 * x)))).astype(int)
    rows = [("fit", int(b), float(1 / (1 + math.exp(-a)))) for a, b in zip(x, y)]
    rows += [("apart", int(s > 0.5), s) for s in (0.1, 0.2, 0.7, 0.9)] + [("touching", 0, 0.2), ("touching", 0, 0.5), ("touching", 1, 0.5), ("touching", 1, 0.6)]
    rows += [("one class", 1, 0.2), ("one class", 1, 0.3), ("one score", 0, 0.5), ("one score", 1, 0.5)]
    found = {r.model: r.calibration_slope for r in calibration_slope(spark.createDataFrame(rows, "model string, y_true int, score double"), "model").collect()}
    beta, x = np.zeros(2), np.clip(x, math.log(0.001 / 0.999), math.log(0.999 / 0.001))
    design = np.column_stack([np.ones(3000), x])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        beta = beta + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design, design.T @ (y - p))
    assert found.pop("fit") == pytest.approx(beta[1], abs=1e-8) and set(found.values()) == {None} and len(found) == 4


def test_model_card_agrees_with_the_separate_reports(spark, data_dir):
    card = {r.model: r for r in rk.risk_model_card(spark, data_dir).collect()}
    for report, column in ((rk.roc_auc, "auc"), (rk.average_precision, "average_precision")):
        for r in report(spark, data_dir).collect():
            assert card[r["model"]][column] == pytest.approx(r[column], abs=1e-9)
    for r in rk.brier_score(spark, data_dir).where(F.col("group_value") == "all").collect():
        assert card[r["model"]]["brier"] == pytest.approx(r["brier"])
    assert len(card) == 4 and all(r.n > 0 and r.calibration_slope is not None for r in card.values())


def test_model_card_keeps_models_without_labels(spark, tmp_path):
    rows = [("a", None, 0.5), ("b", 1, 0.25), ("b", 1, float("nan"))]
    spark.createDataFrame(rows, "model string, y_true long, score double").write.parquet(str(tmp_path / "risk_scores.parquet"))
    found = sorted(map(tuple, rk.risk_model_card(spark, str(tmp_path)).collect()))
    assert found == [("a", 0, None, None, None, None), ("b", 1, None, 1.0, 0.5625, None)]
