"""Operators on small hand-built tables, checked against brute-force Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratum.functions.codes import PGSI_BANDS, band_score, decode_codes, missing_reason, HSE_MISSING_CODES
from stratum.functions.harmonise import age_to_band, parse_age_band, harmonise_sex
from stratum.functions.stats import chi2_sf, f_sf, t_two_sided, t_quantile, norm_two_sided
from stratum.functions.text import as_proportion, is_data_label, to_numeric
from stratum.operators import evaluate as ev
from stratum.operators.ranking import exact_quantiles, running_totals
from stratum.operators.tables import box_summary, pairwise_correlations


def test_band_edges_and_codes(spark):
    # Made-up severity scores covering band edges, a gap value, codes, NaN and NULL.
    values = [-9.0, -8.0, -1.0, 0.0, 1.0, 2.0, 2.5, 3.0, 7.0, 7.5, 8.0, 27.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    decoded = decode_codes("x", list(HSE_MISSING_CODES))
    out = df.select(
        "x", band_score(decoded, PGSI_BANDS).alias("band"), missing_reason("x", HSE_MISSING_CODES).alias("reason")
    ).collect()
    got = {(None if r.x is None or math.isnan(r.x) else r.x): (r.band, r.reason) for r in out}
    assert got[-9.0] == (None, "refused")
    assert got[-8.0] == (None, "dont_know")
    assert got[-1.0] == (None, "not_applicable")
    assert got[0.0][0] == "No risk"
    assert got[2.0][0] == "Low risk" and got[2.5][0] is None
    assert got[3.0][0] == "Moderate risk" and got[7.0][0] == "Moderate risk" and got[7.5][0] is None
    assert got[8.0][0] == "Problem gambling" and got[27.0][0] == "Problem gambling"
    assert got[None] == (None, "missing")


def test_age_bands_and_sex(spark):
    df = spark.createDataFrame([(17.0,), (18.0,), (24.9,), (25.0,), (75.0,), (None,)], "age double")
    got = [r[0] for r in df.select(age_to_band("age")).collect()]
    assert got == ["missing", "18–24", "18–24", "25–34", "75+", "missing"]
    labels = spark.createDataFrame([("16–19",), ("75+",), ("75 plus",), ("25 to 34",), (None,)], "l string")
    assert [r[0] for r in labels.select(parse_age_band("l")).collect()] == ["18–24", "75+", "75+", "25–34", "missing"]
    sexes = spark.createDataFrame([(" 1",), ("Male",), ("f",), ("2",), ("-9",), ("Refused",)], "s string")
    assert [r[0] for r in sexes.select(harmonise_sex("s")).collect()] == ["male", "male", "female", "female", "missing", "missing"]


def test_published_cell_parsing(spark):
    # Made-up published cells: percentages, proportions, separators and suppressed values.
    cells = spark.createDataFrame([("41%",), ("41",), ("0.41",), ("*",), ("1,234",), ("-",), (None,)], "c string")
    got = [r[0] for r in cells.select(as_proportion("c")).collect()]
    assert got[:3] == [0.41, 0.41, 0.41] and got[3] is None and got[5] is None and got[6] is None
    assert [r[0] for r in cells.select(to_numeric("c")).collect()][4] == 1234.0
    labels = spark.createDataFrame(
        [("i Excludes lottery",), ("Base: all",), ("Bingo i ",), ("  ",), ("ii,iii note",), ("Males 16 to 24",)], "l string"
    )
    assert [r[0] for r in labels.select(is_data_label("l")).collect()] == [False, False, True, False, True, True]


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 400)) + rng.random()) for g in ["a", "b", "c"] for _ in range(700)]
    rows += [("d", 5.0)] * 50 + [("e", 1.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    for bounded in (False, True):
        got = {r.g: r for r in exact_quantiles(df, "x", probs, by=["g"], bounded_domain=bounded).collect()}
        pdf = pd.DataFrame(rows, columns=["g", "x"])
        for g, sub in pdf.groupby("g"):
            for p in probs:
                name = f"q{int(round(p * 100)):02d}"
                assert got[g][name] == pytest.approx(float(np.quantile(sub["x"], p)), rel=1e-12, abs=1e-12)
            assert got[g]["n"] == len(sub)


def test_running_totals_match_cumsum(spark):
    rng = random.Random(5)
    rows = [(g, rng.randint(0, 50), rng.randint(1, 5)) for g in ["x", "y"] for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, w int").groupBy("g", "v").agg(F.sum("w").alias("w"))
    out = running_totals(df, ["g"], "v", ["w"], ascending=False).toPandas()
    pdf = df.toPandas().sort_values(["g", "v"], ascending=[True, False])
    pdf["expected"] = pdf.groupby("g")["w"].cumsum()
    merged = out.merge(pdf, on=["g", "v"])
    assert len(merged) == len(pdf)
    assert (merged["cum_w"] == merged["expected"]).all()


def test_roc_auc_matches_pair_count(spark):
    rng = random.Random(11)
    # Made-up scores with heavy ties.
    rows = [("m", rng.randint(0, 1), round(rng.random(), 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "model string, y_true int, score double")
    auc = ev.roc_auc(df, ["model"]).first()["auc"]
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert auc == pytest.approx(pairs / (len(pos) * len(neg)), rel=1e-12)
    ap = ev.average_precision(df, ["model"]).first()["average_precision"]
    thresholds = sorted({s for *_, s in rows}, reverse=True)
    prev_recall, expected = 0.0, 0.0
    for t in thresholds:
        tp = sum(1 for _, y, s in rows if y == 1 and s >= t)
        flagged = sum(1 for *_, s in rows if s >= t)
        recall = tp / len(pos)
        expected += (recall - prev_recall) * tp / flagged
        prev_recall = recall
    assert ap == pytest.approx(expected, rel=1e-12)


def test_empty_class_gives_null_auc(spark):
    df = spark.createDataFrame([("m", 0, 0.2), ("m", 0, 0.4)], "model string, y_true int, score double")
    assert ev.roc_auc(df, ["model"]).first()["auc"] is None
    assert ev.average_precision(df, ["model"]).first()["average_precision"] is None


def test_box_summary_whiskers(spark):
    values = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 30.0]
    df = spark.createDataFrame([("g", v) for v in values], "g string, x double")
    r = box_summary(df, "x", ["g"]).first()
    q1, q3 = np.quantile(values, 0.25), np.quantile(values, 0.75)
    iqr = q3 - q1
    assert r["q1"] == q1 and r["q3"] == q3
    assert r["whisker_high"] == max(v for v in values if v <= q3 + 1.5 * iqr)
    assert r["n_outliers"] == sum(1 for v in values if v < q1 - 1.5 * iqr or v > q3 + 1.5 * iqr)


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    rows = {(r.var_a, r.var_b): r for r in pairwise_correlations(df, ["a", "b"]).collect()}
    assert rows[("a", "b")].r is None and rows[("a", "b")].n == 2
    assert rows[("b", "b")].r == 1.0


def test_distribution_tails(spark):
    assert norm_two_sided(1.959964) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(5.991465, 2) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(11.070498, 5) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(12.591587, 6) == pytest.approx(0.05, abs=1e-6)
    assert t_two_sided(2.228139, 10) == pytest.approx(0.05, abs=1e-6)
    assert t_quantile(0.975, 10) == pytest.approx(2.228139, abs=1e-5)
    assert f_sf(3.325835, 5, 10) == pytest.approx(0.05, abs=1e-6)
