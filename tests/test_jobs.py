"""Job behaviour: staged writes, required columns, stream restarts, late rows and approximate bounds."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from stratum.plans import cross_section as cs
from stratum.plans import panel as pn
from stratum.plans import panel_tables as pt
from stratum.sources.io import MissingColumnError, write_parquet
from stratum.streaming import score_monitor as sm
from stratum.streaming import wave_ingest as wi
from stratum.streaming.tables import read_batches


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stratum-job-test-")


def test_write_replaces_only_after_complete_write(spark, scratch):
    target = os.path.join(scratch, "out")
    write_parquet(spark.range(3), target)
    write_parquet(spark.range(5), target)
    assert spark.read.parquet(target).count() == 5
    kept = [n for n in os.listdir(scratch) if n.startswith("out.previous-")]
    assert len(kept) == 1 and spark.read.parquet(os.path.join(scratch, kept[0])).count() == 3
    assert not [n for n in os.listdir(scratch) if ".staging-" in n]


def test_cross_section_job_writes_both_layers(spark, data_dir, scratch):
    paths = cs.run_cross_section_job(spark, data_dir, scratch)
    model_ready = spark.read.parquet(paths["model_ready"])
    assert {"raw_PGSIsc", "pgsi_score", "pgsi_reason"} <= set(model_ready.columns)
    assert spark.read.parquet(paths["analysis_ready"]).columns == cs.ANALYSIS_COLUMNS


def test_missing_required_column_fails(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "hse_respondents.parquet")).drop("PGSIsc")
    with pytest.raises(MissingColumnError):
        cs.decode_cross_section(raw)


def test_panel_job_partitions_by_wave(spark, data_dir, scratch):
    paths = pn.run_panel_job(spark, data_dir, scratch)
    assert sorted(n for n in os.listdir(paths["panel"]) if n.startswith("wave=")) == ["wave=K", "wave=L", "wave=N"]
    assert spark.read.parquet(paths["panel"]).count() == pn.build_panel(spark, data_dir).count()


def test_score_monitor_restart_does_not_double_count(spark, data_dir, scratch):
    first = sm.run_score_monitor(spark, data_dir, scratch).orderBy("model", "day").collect()
    again = sm.run_score_monitor(spark, data_dir, scratch).orderBy("model", "day").collect()
    assert first == again
    total = spark.read.parquet(os.path.join(data_dir, "risk_scores.parquet")).count()
    assert sum(r["n_rows"] for r in first) == total


def scores_in_parts(spark, data_dir, order):
    """A folder whose stream delivers the scores in parts by day, in the given order."""
    folder = tempfile.mkdtemp(prefix="stratum-scores-")
    rows = spark.read.parquet(os.path.join(data_dir, "risk_scores.parquet"))
    third = F.pmod(F.dayofyear("scored_at"), F.lit(3))
    for k, part in enumerate(order):
        staged = os.path.join(folder, f"staged-{k}")
        rows.where(third == part).coalesce(1).write.parquet(staged)
        name = next(n for n in os.listdir(staged) if n.endswith(".parquet"))
        target = os.path.join(folder, "risk_scores.parquet" if k == 0 else f"risk_scores-{k}.parquet")
        shutil.move(os.path.join(staged, name), target)
        os.utime(target, (1_000_000_000 + k, 1_000_000_000 + k))  # files are read oldest first
    return folder


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_bounded_monitor_corrects_finished_days(spark, data_dir, scratch, order):
    """Each part holds every third day, so most rows of later parts come after their day was finished."""
    source = scores_in_parts(spark, data_dir, order)
    result = sm.run_bounded_score_monitor(spark, source, scratch, files_per_batch=1)
    assert_matches_sql(result, sm.STREAM_SCORE_MONITOR_WATERMARKED_SQL, data_dir, ["model", "day"])
    batches = read_batches(spark, os.path.join(scratch, "table"), sm.SUMS_SCHEMA)
    assert batches.select("batch").distinct().count() == 3
    assert batches.where("is_open").groupBy("batch", "model").count().agg(F.max("count")).first()[0] <= 2
    again = sm.run_bounded_score_monitor(spark, source, scratch)
    assert sorted(again.collect()) == sorted(result.collect())


def test_bounded_monitor_after_a_restart_amid_a_batch(spark, data_dir, scratch):
    rows = spark.createDataFrame(
        [("m", "2024-01-01 10:00:00", 0.7, 1), ("m", "2024-01-03 00:00:00", float("nan"), None), ("m", "2024-01-01 23:59:59", None, 0)],
        "model string, scored_at string, score double, y_true long",
    ).withColumn("scored_at", F.to_timestamp("scored_at"))
    first, late = rows.limit(2), rows.where("score IS NULL")
    for number, batch in ((0, first), (0, first), (1, late), (1, late), (2, rows.limit(0))):
        sm.carry_open_days(batch, number, scratch)
    kept = sorted((r.batch, r.day.day, r.n_rows, r.is_open) for r in read_batches(spark, scratch, sm.SUMS_SCHEMA).collect())
    assert kept == [(0, 1, 1, False), (0, 3, 1, True), (1, 1, 1, False), (1, 3, 1, True)]


def test_wave_ingest_keeps_earliest_across_batches(spark, data_dir, scratch):
    # Feed wave K in two arrivals: a later re-send first, then the original rows.
    src = tempfile.mkdtemp(prefix="stratum-arrivals-")
    for name in ["l_indresp", "n_indresp"]:
        shutil.copy(os.path.join(data_dir, f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    k = spark.read.parquet(os.path.join(data_dir, "k_indresp.parquet"))
    resent = k.limit(50).withColumn("k_istrtdat", F.col("k_istrtdat") + F.expr("INTERVAL 30 DAYS"))
    staged = os.path.join(scratch, "k_resent")
    resent.coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(staged, part), os.path.join(src, "k_indresp.parquet"))
    state = os.path.join(scratch, "state")
    wi.run_wave_ingest(spark, src, state)
    staged_all = os.path.join(scratch, "k_all")
    k.coalesce(1).write.parquet(staged_all)
    part = [f for f in os.listdir(staged_all) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(staged_all, part), os.path.join(src, "k_indresp-later.parquet"))
    result = wi.run_wave_ingest(spark, src, state)
    expected = k.groupBy("pidp").agg(F.min("k_istrtdat").alias("t"))
    got = result.where(F.col("wave") == "K").select(F.col("participant_id").alias("pidp"), F.col("interview_start").alias("t"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_approximate_quintiles_within_rank_bounds(spark, data_dir):
    income = pn.build_panel(spark, data_dir).where(F.col("net_monthly_income").isNotNull()).select("net_monthly_income")
    values = sorted(r[0] for r in income.collect())
    n = len(values)
    out = {r["quintile"]: r for r in pt.approx_income_quintiles(spark, data_dir).collect()}
    assert sum(r["n"] for r in out.values()) == n
    assert out["5"]["upper_edge"] == values[-1]
    for q in range(1, 5):
        edge = out[str(q)]["upper_edge"]
        lo = sum(1 for v in values if v < edge)
        hi = sum(1 for v in values if v <= edge) - 1
        target = 0.2 * q * (n - 1)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approximate_distinct_within_two_percent(spark, data_dir):
    out = {r["scope"]: r["approx_distinct"] for r in pt.approx_distinct_participants(spark, data_dir).collect()}
    exact = {}
    for w in pn.WAVES:
        exact[w.letter] = spark.read.parquet(os.path.join(data_dir, f"{w.table}.parquet")).select("pidp").distinct().count()
    for letter, n in exact.items():
        assert abs(out[letter] - n) <= 0.02 * n


def test_income_codes_are_no_incomes(spark, data_dir):
    """A made-up interview: the income answer is the code for missing; other negative incomes are real losses."""
    wave = pn.WAVES[0]
    raw = spark.read.parquet(os.path.join(data_dir, f"{wave.table}.parquet")).limit(3)
    incomes = F.element_at(F.array(F.lit(-9.0), F.lit(-250.0), F.lit(-1.0)), F.row_number().over(Window.orderBy("pidp", "k_istrtdat")))
    found = pn.decode_wave(pn.standardize_wave(raw.withColumn("k_fimnnet_dv", incomes), wave)).select("fimnnet_dv").collect()
    assert sorted(r[0] is None for r in found) == [False, True, True] and -250.0 in [r[0] for r in found]


def test_panel_reads_each_wave_once(spark, data_dir):
    plan = pn.build_panel(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("k_istrtdat") and plan.count("Relation [pidp") == 3
