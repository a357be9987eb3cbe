"""Tables as folders of part files, data that changes within a session, and edge cases of the survey jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from stratum.operators import models as md
from stratum.operators.tables import histogram_integer
from stratum.plans import item_scores as it
from stratum.plans import risk_models as rm
from stratum.streaming import score_monitor as sm
from stratum.streaming import wave_ingest as wi


@pytest.fixture(scope="module")
def parted(spark, data_dir):
    """The stream tables as folders of three part files each."""
    folder = tempfile.mkdtemp(prefix="stratum-parted-")
    for name in ("risk_scores", "k_indresp", "l_indresp", "n_indresp"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [sm.stream_score_monitor, wi.stream_wave_ingest])
def test_streams_read_folders_of_part_files(spark, data_dir, parted, job):
    def rows(folder):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else str(v) for v in r) for r in job(spark, folder).collect())

    single = rows(data_dir)
    assert single and rows(parted) == single


def test_split_is_exact_whatever_the_shuffle_parallelism(spark):
    rows = spark.range(20_000).select(F.col("id"), (F.col("id") % 10 == 0).cast("int").alias("y"))
    splits = []
    for partitions in ("8", "300"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            held = md.stratified_split(rows, "y", "id", 0.3, 42).where("split = 'test'")
            splits.append({(r.id, r.y) for r in held.select("id", "y").collect()})
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    assert splits[0] == splits[1]
    assert sum(y for _, y in splits[0]) == 600 and len(splits[0]) == 6_000


def test_model_split_follows_changed_data(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="stratum-changed-")
    shutil.copy(os.path.join(data_dir, "hse_respondents.parquet"), folder)
    before = rm._key(spark, folder, "prepared")
    assert before == rm._key(spark, folder, "prepared")
    fewer = spark.read.parquet(os.path.join(data_dir, "hse_respondents.parquet")).limit(50)
    fewer.write.mode("overwrite").parquet(os.path.join(folder, "hse_respondents.parquet"))
    assert rm._key(spark, folder, "prepared") != before


def test_histogram_leaves_fractions_out(spark):
    rows = spark.createDataFrame([(2.0,), (2.5,), (None,), (3.0,), (2.0,)], "x double")
    assert {r.score: r.n for r in histogram_integer(rows, "x", 2, 3).collect()} == {2: 2, 3: 1}


def test_items_and_sex_must_be_whole_codes(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/hse_item_export.parquet").limit(1)
    ghq = {c: F.lit(None).cast("string") for c in raw.columns if c.startswith("GHQ")}
    row = raw.withColumns(ghq | {"GHQCONC": F.lit("0.5"), "GHQSLEEP": F.lit("1"), "Sex": F.lit("1.0")})
    scored = it.score_items(row).first()
    assert (scored.ghq12_score, scored.sex) == (1.0, None)
