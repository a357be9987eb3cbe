"""Jobs that write reports, the dashboard table, scale reliability and input validation."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from stratum.plans import dashboard, distress_models, item_scores, quality, triangulation
from stratum.sources.io import MissingColumnError


def test_dashboard_table_adds_up(spark, data_dir, tmp_path):
    keys = "dataset wave survey_year sex age_band income_quintile age_group pgsi_category distress country region".split()
    cube = spark.read.parquet(dashboard.run_dashboard_job(spark, data_dir, str(tmp_path)))
    assert_matches_sql(cube, dashboard.DASHBOARD_CUBE_SQL, data_dir, keys)


def test_triangulation_and_sensitivity_tables_are_written(spark, data_dir, tmp_path):
    written = spark.read.parquet(triangulation.run_triangulation_job(spark, data_dir, str(tmp_path)))
    assert written.count() == written.select("sex", "age_band").distinct().count() > 0
    paths = distress_models.run_sensitivity_export(spark, data_dir, str(tmp_path))
    terms = {fit: {r.term for r in spark.read.option("header", True).csv(path).collect()} for fit, path in paths.items()}
    gone = terms["incl_missing_income"] - terms["income_nonmissing"]
    assert len(terms) == 2 and gone and all("missing" in t for t in gone)


def test_scale_reliability_follows_its_formula(spark, tmp_path):
    """All answers are made up for the test; the last respondent leaves one gambling item out."""
    rng = np.random.default_rng(5)
    ghq, pgsi = (rng.random((40, 12)) < rng.random((40, 1))).astype(int), rng.integers(0, 4, (40, 9))
    rows = [(k, 2018, "1", *map(str, g), *map(str, p), "0", "0") for k, (g, p) in enumerate(zip(ghq.tolist(), pgsi.tolist()))]
    rows[-1] = (*rows[-1][:15], "Refused", *rows[-1][16:])
    names = [*item_scores.EXPORT_TYPES]
    spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in item_scores.EXPORT_TYPES.items())).write.parquet(str(tmp_path / "hse_item_export.parquet"))
    found = {(r.scale, r.item): r for r in item_scores.scale_reliability(spark, str(tmp_path)).collect()}
    assert len(found) == 21 and names[15] == "pgsi1"

    def alpha(x):
        k = x.shape[1]
        return k / (k - 1) * (1 - x.var(axis=0, ddof=1).sum() / x.sum(axis=1).var(ddof=1))

    for scale, items, x in (("ghq12", item_scores.GHQ_ITEMS, ghq), ("pgsi", item_scores.PGSI_ITEMS, pgsi[:-1])):
        for k, item in enumerate(items):
            r, rest = found[scale, item], np.delete(x, k, axis=1)
            assert (r.n, r.mean) == (len(x), pytest.approx(x[:, k].mean()))
            assert r.item_rest_corr == pytest.approx(np.corrcoef(x[:, k], rest.sum(axis=1))[0, 1])
            assert (r.alpha, r.alpha_without) == (pytest.approx(alpha(x)), pytest.approx(alpha(rest)))
    spark.read.parquet(str(tmp_path / "hse_item_export.parquet")).limit(0).write.parquet(str(tmp_path / "none" / "hse_item_export.parquet"))
    empty = item_scores.scale_reliability(spark, str(tmp_path / "none")).collect()
    assert len(empty) == 21 and all((r.n, r.mean, r.alpha, r.item_rest_corr) == (0, None, None, None) for r in empty)


def test_validation_fails_without_a_column_that_jobs_need(spark, data_dir, tmp_path):
    for name in quality.VALIDATION_SOURCES:
        if name != "hse_respondents":
            os.symlink(os.path.join(data_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    spark.read.parquet(os.path.join(data_dir, "hse_respondents.parquet")).drop("BMI").write.parquet(str(tmp_path / "hse_respondents.parquet"))
    with pytest.raises(MissingColumnError, match="bmi"):
        quality.validation_report(spark, str(tmp_path))
    assert quality.validation_report(spark, data_dir).count() == 8 * len(quality.VALIDATION_SOURCES)


def test_availability_counts_usable_cells(spark, data_dir):
    rows = {(r.construct, r.source): r for r in quality.variable_availability(spark, data_dir).collect()}
    raw = spark.read.parquet(os.path.join(data_dir, "hse_respondents.parquet"))
    usable = raw.where(F.col("Sex").isNotNull() & ~F.isnan("Sex") & ~F.col("Sex").isin(-9, -8, -1)).count()
    assert rows["sex", "hse"].coverage_pct == pytest.approx(100 * usable / raw.count())
