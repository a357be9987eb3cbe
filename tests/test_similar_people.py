"""Couples, matched gaps, odds ratios and filled answers: reference SQL, brute force and laws."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from stratum.operators.imputation import Gap, fill_from_similar
from stratum.operators.matching import matched_gaps
from stratum.operators.odds import has_finite_maximum, odds_ratios
from stratum.plans import couples, imputation
from stratum.plans import survey_weights as sw
from stratum.plans.cross_section import build_cross_section, decoded_cross_section


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_couples_and_gaps_match_sql(spark, folder, request):
    directory = request.getfixturevalue(folder)
    assert_matches_sql(couples.couple_distress(spark, directory), couples.COUPLE_DISTRESS_SQL, directory, ["wave", "couple_type"])
    assert_matches_sql(sw.matched_distress_gap(spark, directory), sw.MATCHED_DISTRESS_GAP_SQL, directory, ["pgsi_category"])


def test_who_is_a_couple(spark):
    """1 and 2 name each other, 3 names 1, 4 names itself, 5 someone absent, 6 nobody; 7 and 8 have equal scores."""
    people = [(1, 2, "male", 2.0), (2, 1, "female", 4.0), (3, 1, "male", 7.0), (4, 4, None, 1.0), (5, 99, "male", 1.0), (6, 0, "male", 1.0), (7, 8, None, 3.0), (8, 0, "male", 3.0)]
    rows = [("K", *p) for p in people] + [("L", 2, 3, "female", None), ("L", 3, -8, "female", 1.0), ("L", 1, None, "male", 1.0)]
    pairs = couples.couples(spark.createDataFrame(rows, "wave string, pidp long, ppid long, sex string, score double"))
    assert sorted((r.wave, r.pidp, r.ppid) for r in pairs.collect()) == [("K", 1, 2), ("K", 3, 1), ("K", 7, 8), ("L", 2, 3)]
    found = {(r.wave, r.couple_type): tuple(r)[2:] for r in couples.shared_distress(pairs).collect()}
    assert found == {
        ("K", "female-male"): (1, 1, 2.0, -1.0), ("K", "male-male"): (1, 1, 5.0, -1.0),
        ("K", "unknown"): (1, 1, 0.0, None), ("L", "female-female"): (1, 0, None, None),
    }


def test_gaps_without_people_to_compare(spark):
    rows = [("risk", "a", 1, 5.0), ("risk", "b", 2, 3.0), ("none", "a", 1, 1.0), ("none", "a", 2, 2.0), ("lone", None, 3, 4.0), ("lone", "b", 3, 4.0)]
    df = spark.createDataFrame(rows, "g string, b string, area int, x double")
    found = {r.g: tuple(r)[1:] for r in matched_gaps(df, "g", ["none", "risk", "lone", "absent"], "none", "x", ["b"], "area").collect()}
    assert found["risk"] == (2, 2.5, 1, 3.5, None, None, None)
    assert found["lone"] == (2, 2.5, 0, None, None, None, None) and len(found) == 2
    alone = matched_gaps(df.where("g = 'risk'"), "g", ["none", "risk"], "none", "x", ["b"], "area").collect()
    assert [tuple(r) for r in alone] == [("risk", 2, None, 0, None, None, None, None)]


def test_odds_of_two_by_two_table(spark):
    """The odds ratio of a two-by-two table is its cross ratio; errors follow from the areas' residuals."""
    cells = [("m", 1, 6.0), ("m", 0, 2.0), ("f", 1, 3.0), ("f", 0, 5.0)]
    rows = [(s, y, w / 2, area) for s, y, w in cells for area in (1, 2)] + [("f", 0, 1.0, 3)]
    df = spark.createDataFrame(rows, "sex string, y int, w double, area int")
    factors = {"sex": ("f", ["m", "f", "x"])}
    found = {r.term: r for r in odds_ratios(df, "y", factors, "area", "w").collect()}
    assert set(found) == {"Intercept", "sex: m"}
    assert found["Intercept"].odds_ratio == pytest.approx(3 / 6) and found["sex: m"].odds_ratio == pytest.approx(3 / (3 / 6))
    p = 3 / 9
    residual = np.array([3 / 2 - p * 4, 3 / 2 - p * 4, -p])
    se = np.sqrt(3 / 2 * np.sum(residual**2)) / (9 * p * (1 - p))
    assert found["Intercept"].se == pytest.approx(se) and found["Intercept"].ci_upper == pytest.approx(0.5 * np.exp(1.959964 * se))
    assert all(r.coef is not None and r.se is None and r.ci_lower is None for r in odds_ratios(df.where("area = 1"), "y", factors, "area", "w").collect())
    apart = odds_ratios(df.where("sex = 'f' OR y = 1"), "y", factors, "area", "w").collect()
    assert len(apart) == 2 and all(r[1:] == (None,) * 5 for r in apart)
    assert odds_ratios(df.where("area = 9"), "y", factors, "area", "w").collect() == []


def test_finite_maximum():
    """Against a search over many directions, on small tables with random outcomes."""
    rng = np.random.default_rng(5)
    x = np.array([[1, a, b, c] for a in (0, 1) for b, c in ((0, 0), (1, 0), (0, 1))], dtype=float)
    directions = np.array(np.meshgrid(*[np.arange(-3, 4)] * 4)).reshape(4, -1).T
    results = Counter()
    for _ in range(300):
        kind = rng.choice(3, size=len(x), p=[0.3, 0.35, 0.35])
        yes, no = (kind != 2).astype(float), (kind != 1).astype(float)
        change = x @ directions.T
        separates = ((change >= 0) | (yes == 0)[:, None]) & ((change <= 0) | (no == 0)[:, None])
        exists = bool(np.any(separates.all(axis=0) & np.any(change != 0, axis=0)))
        assert has_finite_maximum(x, yes, no) is not exists
        results[exists] += 1
    assert min(results.values()) > 20
    assert not has_finite_maximum(np.ones((3, 2)), np.ones(3), np.ones(3))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_risk_odds_solve_the_weighted_equations(spark, folder, request):
    """At the maximum, the fitted and the observed weighted number at risk agree for each level."""
    directory = request.getfixturevalue(folder)
    found = {r.term: r for r in sw.risk_odds_ratios(spark, directory).collect()}
    assert {"Intercept", "sex: male", "age: 75+", "distress: yes"} <= set(found)
    assert all(r.se > 0 and r.ci_lower < r.odds_ratio < r.ci_upper and r.odds_ratio == pytest.approx(np.exp(r.coef)) for r in found.values())
    gaps, total = Counter(), 0.0
    for r in decoded_cross_section(spark, directory).collect():
        if r.weight is None or r.weight <= 0 or None in (r.pgsi_score, r.sex, r.age_group):
            continue
        first = int(r.age_group[:2])
        age = next(band for low, band in ((75, "75+"), (65, "65–74"), (55, "55–64"), (45, "45–54"), (35, "35–44"), (25, "25–34"), (0, "18–24")) if first >= low)
        income = {"low": "1", "medium": "3", "high": "5"}.get(r.income_group, "missing")
        distress = "missing" if r.ghq12_score is None else "yes" if r.ghq12_score >= 4 else "no"
        terms = [t for t in ("Intercept", f"sex: {r.sex}", f"age: {age}", f"income: {income}", f"distress: {distress}") if t in found]
        fitted = 1 / (1 + np.exp(-sum(found[t].coef for t in terms)))
        gaps.update({t: r.weight * ((r.pgsi_score > 0) - fitted) for t in terms})
        total += r.weight
    assert set(gaps) == set(found) and all(abs(g) < 1e-8 * total for g in gaps.values())


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_filled_answers_keep_the_rules(spark, folder, request):
    directory = request.getfixturevalue(folder)
    rows = {r.participant_id: r.asDict() for r in build_cross_section(spark, directory).collect()}
    for r in rows.values():
        r["distress"] = None if r["ghq12_score"] is None else r["ghq12_score"] >= 4
    result = imputation.impute_missing_answers(spark, directory)
    filled = {r.participant_id: r for r in result.collect()}
    assert result.columns == ["participant_id", "income_group", "income_donor", "ghq12_score", "ghq12_donor", "pgsi_score", "pgsi_donor"]
    assert set(filled) == set(rows) and filled == {r.participant_id: r for r in imputation.impute_missing_answers(spark, directory).collect()}
    attributes = ["survey_year", "sex", "age_group", "pgsi_category", "distress", "income_group"]
    for answer, derived in (("income_group", "income_group"), ("ghq12_score", "distress"), ("pgsi_score", "pgsi_category")):
        like = [a for a in attributes if a != derived]
        donors, uses = defaultdict(set), defaultdict(Counter)
        for key, r in rows.items():
            if r[answer] is not None:
                for depth in range(len(like) + 1):
                    donors[tuple(r[a] for a in like[:depth])].add(key)
        for key, r in rows.items():
            value, donor = filled[key][answer], filled[key][f"{answer.split('_')[0]}_donor"]
            if r[answer] is not None or r.get(answer.replace("score", "reason")) == "not_applicable":
                assert (value, donor) == (r[answer], None)
                continue
            shared = next(p for depth in range(len(like), -1, -1) if (p := tuple(r[a] for a in like[:depth])) in donors)
            assert donor in donors[shared] and value == rows[donor][answer]
            uses[shared][donor] += 1
        assert uses
        for shared, counts in uses.items():
            least = min(counts.values()) if len(counts) == len(donors[shared]) else 0
            assert max(counts.values()) - least <= 1


def test_donors_are_drawn_evenly(spark):
    """One answer to fill and twenty donors in two profiles: over many seeds each donor has its turn."""
    rows = [(i, float(i), "a" if i < 15 else "b") for i in range(20)] + [(100, None, "c")]
    df = spark.createDataFrame(rows, "id long, x double, p string")
    drawn = [fill_from_similar(df, "id", {"x": Gap(["p"])}, seed).where("id = 100").first() for seed in range(6)]
    assert all(r.x == r.donor_x for r in drawn) and len({r.x for r in drawn}) > 2
    nobody = fill_from_similar(df.where(F.col("x").isNull()), "id", {"x": Gap(["p"])}).collect()
    assert [tuple(r) for r in nobody] == [(100, None, None)]
