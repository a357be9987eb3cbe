"""Shapley values and interactions of a forest against their definition, and summaries against respondents."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from stratum.operators import explain as ex
from stratum.plans import risk_models as rm


def subset_output(leaves, x, known):
    """The forest's output where only the known features are present."""
    total = 0.0
    for value, feature, above, up_to, share in zip(leaves.value, leaves.feature, leaves.above, leaves.up_to, leaves.share):
        for f, low, high, passing in zip(feature, above, up_to, share):
            value *= float(low < x[f] <= high) if f in known else passing
        total += value
    return total


@pytest.fixture(scope="module")
def forest(spark, tmp_path_factory):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.integers(0, 2, 400), rng.integers(0, 2, 400), rng.integers(0, 5, 400), rng.normal(size=400)]).astype(float)
    y = ((x[:, 0] * x[:, 2] + x[:, 3] * (x[:, 1] - 0.5)) > 1).astype(float)
    rows = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, c double, d double, label double")
    rows = VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="features").transform(rows)
    model = RandomForestClassifier(numTrees=4, maxDepth=4, seed=1).fit(rows)
    path = str(tmp_path_factory.mktemp("forest") / "model")
    model.save(path)
    return ex.forest_leaves(spark, path), x, model


def test_interactions_follow_their_definition(forest):
    leaves, x, model = forest
    m = 4
    for row in x[:6]:
        v = {s: subset_output(leaves, row, set(s)) for k in range(m + 1) for s in itertools.combinations(range(m), k)}
        assert v[0, 1, 2, 3] == pytest.approx(model.predictProbability(Vectors.dense(row))[1])
        assert v[()] == pytest.approx(leaves.expected)
        found = ex.shapley_interactions(leaves, row)
        for i in range(m):
            rest = [k for k in range(m) if k != i]
            shap = sum(
                math.factorial(len(s)) * math.factorial(m - 1 - len(s)) / math.factorial(m) * (v[tuple(sorted((*s, i)))] - v[s])
                for k in range(m) for s in itertools.combinations(rest, k)
            )
            assert found[i].sum() == pytest.approx(shap, abs=1e-12)
            for j in rest:
                others = [k for k in rest if k != j]
                joint = sum(
                    math.factorial(len(s)) * math.factorial(m - 2 - len(s)) / (2 * math.factorial(m - 1))
                    * (v[tuple(sorted((*s, i, j)))] - v[tuple(sorted((*s, i)))] - v[tuple(sorted((*s, j)))] + v[s])
                    for k in range(m - 1) for s in itertools.combinations(others, k)
                )
                assert found[i, j] == pytest.approx(joint, abs=1e-12)


def test_interactions_of_profiles_add_up(spark, data_dir):
    found = rm.shap_interactions(spark, data_dir).toPandas()
    keys = ["sex", "age_group", "income_quintile", "distress"]
    assert not found.duplicated([*keys, "feature_a", "feature_b"]).any()
    by_profile = found.groupby(keys)
    np.testing.assert_allclose(by_profile["interaction"].sum() + found["base_value"].iloc[0], by_profile["score"].first(), atol=1e-6)
    mirrored = found.merge(found, left_on=[*keys, "feature_a", "feature_b"], right_on=[*keys, "feature_b", "feature_a"])
    np.testing.assert_allclose(mirrored["interaction_x"], mirrored["interaction_y"], atol=1e-12)
    assert by_profile["n"].first().sum() == rm.prepared(spark, data_dir).test.count()


def test_summaries_equal_those_over_respondents(spark, data_dir):
    p = rm.prepared(spark, data_dir)
    values = rm.tree_shap_values(spark, data_dir).toPandas()
    people = p.test.select("participant_id", "sex_harmonised", "age_group_harmonised", *p.features).toPandas()
    assert len(values) == len(people) * len(p.features)
    long = values.merge(people, on="participant_id")
    long["value"] = [row[row["feature"]] for _, row in long.iterrows()]
    importance = rm.shap_importance(spark, data_dir).toPandas().set_index(["scope", "feature"])["mean_abs_shap"]
    for scope, rows in [("all", long), ("female", long[long["sex_harmonised"] == "female"])]:
        expected = rows["shap"].abs().groupby(rows["feature"]).mean()
        np.testing.assert_allclose(importance[scope][expected.index], expected)
    dependence = rm.shap_dependence(spark, data_dir).toPandas().set_index(["feature", "value", "sex"]).sort_index()
    expected = long.groupby(["feature", "value", "sex_harmonised"])["shap"].agg(["size", "mean"]).sort_index()
    assert [*dependence.index] == [*expected.index] and (dependence["n"].to_numpy() == expected["size"].to_numpy()).all()
    np.testing.assert_allclose(dependence["mean_shap"], expected["mean"], atol=1e-12)
    bands = rm.shap_by_group(spark, data_dir).toPandas().set_index("age_band")
    means = long.groupby(["age_group_harmonised", "feature"])["shap"].mean().abs().groupby(level=0).mean()
    np.testing.assert_allclose(bands["group_score"][means.index], means, atol=1e-12)
    assert bands["n"].sum() == len(people)
    top = rm.shap_top_drivers(spark, data_dir).where(F.col("rank") == 1).toPandas().set_index("participant_id")["shap"].abs()
    np.testing.assert_allclose(top.sort_index(), long["shap"].abs().groupby(long["participant_id"]).max().sort_index())
