"""Reshaping and selection helpers on small made-up tables."""

from __future__ import annotations

from stratum.operators.reshape import analytic_sample, coerce_binary, melt, pivot_grid, rescale_percent, sort_by_level, top_k


def test_melt_and_pivot_round_trip(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("b", 3.0, None)], "id string, `All (%)` double, Male double")
    long = melt(df, ["id"], ["All (%)", "Male"])
    assert {r.variable for r in long.collect()} == {"all_(%)", "male"}
    wide = pivot_grid(long, "id", "variable", "value", ["all_(%)", "male"]).orderBy("id").collect()
    assert wide[0]["male"] == 2.0 and wide[1]["male"] is None


def test_sort_by_declared_and_leading_number(spark):
    df = spark.createDataFrame([("10 (Very happy)",), ("2",), ("0 (Very unhappy)",)], "l string")
    assert [r.l for r in sort_by_level(df, "l").collect()] == ["0 (Very unhappy)", "2", "10 (Very happy)"]
    bands = spark.createDataFrame([("75+",), ("18–24",), ("missing",)], "b string")
    assert [r.b for r in sort_by_level(bands, "b", ["18–24", "75+"]).collect()] == ["18–24", "75+", "missing"]


def test_top_k_skips_null_rows_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [("x", 0.5, None), ("y", 0.2, 0.8), ("z", None, None), ("w", 0.5, 0.5)], "name string, a double, b double"
    )
    got = [(r.name, r["rank"]) for r in top_k(df, ["a", "b"], 2, tiebreak="name").orderBy("rank").collect()]
    assert got == [("w", 1), ("x", 2)]


def test_rescale_and_binary(spark):
    df = spark.createDataFrame([(41.0,), (12.0,)], "p double")
    assert [r.p for r in rescale_percent(df, "p").collect()] == [0.41, 0.12]
    words = spark.createDataFrame([("Yes",), (" no ",), ("distressed",), ("3",), ("maybe",)], "w string")
    assert [r[0] for r in words.select(coerce_binary("w")).collect()] == [1.0, 0.0, 1.0, 3.0, None]


def test_analytic_sample(spark):
    df = spark.createDataFrame([(2018, "a", 1.0), (2015, "a", 1.0), (2019, "missing", 2.0), (2019, None, None)], "y int, c string, v double")
    out = analytic_sample(df, required=["v"], ranges={"y": (2016, None)}, exclude={"c": ["missing"]})
    assert out.count() == 1
