"""Raked weights and design-based errors: laws, hand-computed rows and reference SQL."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from stratum.operators.weighting import UnreachableTargetsError, clustered_shares, rake, raking_factors
from stratum.plans import survey_weights as sw
from stratum.plans.published import published_participation


def test_raking_two_by_two():
    """With odds ratio 1 the raked table is the product of its target shares."""
    cells = np.array([[10.0, 20.0], [20.0, 40.0]])
    f, g = raking_factors(cells, [np.array([1.0, 1.0]), np.array([1.0, 3.0])])
    assert np.allclose(cells * f[:, None] * g, 90 * np.outer([0.5, 0.5], [0.25, 0.75]))


def test_targets_out_of_reach_fail(spark):
    with pytest.raises(UnreachableTargetsError):
        raking_factors(np.array([[5.0, 0.0], [0.0, 5.0]]), [np.array([1.0, 1.0]), np.array([1.0, 3.0])], rounds=50)
    rows = spark.createDataFrame([("m", "a", 1.0), ("f", "b", 1.0)], "sex string, age string, w double")
    with pytest.raises(UnreachableTargetsError):
        rake(rows, "w", {"sex": {"m": 1, "f": 1}, "age": {"a": 1, "b": 3}})


def test_who_takes_part_in_raking(spark):
    rows = [("m", 2.0), ("m", 4.0), ("f", 4.0), ("x", 5.0), (None, 5.0), ("m", 0.0), ("m", -1.0), ("f", None), ("f", float("nan")), ("z", 1.0)]
    out = rake(spark.createDataFrame(rows, "sex string, w double"), "w", {"sex": {"m": 3, "f": 7, "z": 0, "absent": 50}}).collect()
    assert [r.raked_weight for r in out] == [pytest.approx(1), pytest.approx(2), pytest.approx(7), *[None] * 7]
    none = rake(spark.createDataFrame([("m", None)], "sex string, w double"), "w", {"sex": {"m": 1}}).collect()
    assert none[0].raked_weight is None


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_interview_weights_match_the_population(spark, folder, request):
    directory = request.getfixturevalue(folder)
    out = sw.rake_interview_weights(spark, directory).toPandas()
    assert out["participant_id"].is_unique
    targets = sw.population_targets(published_participation(spark, directory))
    used = out[out["raked_weight"].notna()]
    usable = (out["wt_int"] > 0) & (out["sex"] != "missing") & (out["age_band"] != "missing")
    assert len(used) == usable.sum() > 0
    assert math.isclose(used["raked_weight"].sum(), used["wt_int"].sum(), rel_tol=1e-9)
    for column in ("sex", "age_band"):
        shares = used.groupby(column)["raked_weight"].sum() / used["raked_weight"].sum()
        total = sum(targets[column][level] for level in shares.index)
        assert all(abs(shares[level] - targets[column][level] / total) < 1e-9 for level in shares.index)
    factor = np.log(used["raked_weight"] / used["wt_int"]).groupby([used["sex"], used["age_band"]]).agg(["min", "max"])
    assert np.allclose(factor["min"], factor["max"])
    gap = factor["min"].unstack("sex")
    assert np.allclose((gap["male"] - gap["female"]).dropna(), (gap["male"] - gap["female"]).dropna().iloc[0])


def test_clustered_errors_by_hand(spark):
    """Two of three areas hold women; the third still counts as drawn."""
    rows = [(1, "f", 1, 1.0, 1), (1, "f", 1, 1.0, 0), (1, "f", 2, 2.0, 1), (1, "m", 3, 1.0, 1), (2, "f", 1, 1.0, 0), (2, None, 1, 1.0, None)]
    df = spark.createDataFrame(rows, "year int, sex string, area int, w double, y int")
    found = {(r.year, r.sex): r for r in clustered_shares(df, {"y": F.col("y")}, ["year", "sex"], "year", "area", "w").collect()}
    assert set(found) == {(1, "f"), (1, "m"), (2, "f")}
    women = found[1, "f"]
    se = 100 * math.sqrt(3 / 2 * (((1 - 0.75 * 2) / 4) ** 2 + ((2 - 0.75 * 2) / 4) ** 2))
    assert (women.n, women.pct) == (3, 75) and women.se == pytest.approx(se) and women.ci_upper == pytest.approx(75 + 1.96 * se)
    assert women.deff == pytest.approx(se**2 / (1e4 * 0.75 * 0.25 / 3))
    assert (found[1, "m"].se, found[1, "m"].deff) == (0, None) and found[2, "f"].se is None and found[2, "f"].ci_lower is None


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_design_based_estimates_match_sql(spark, folder, request):
    directory = request.getfixturevalue(folder)
    assert_matches_sql(sw.design_based_estimates(spark, directory), sw.DESIGN_BASED_ESTIMATES_SQL, directory, ["indicator", "survey_year", "sex"])
