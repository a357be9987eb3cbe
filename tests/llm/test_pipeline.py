"""The corpus pipeline from made-up documents to packed sequences."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline


def test_pipeline_keeps_one_of_each_text(spark, tmp_path):
    rng = random.Random(8)
    words = "river stone walks under quiet morning light and then the hills turn slowly while old trees stand near water".split()
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(30)]
    rows = [(k, t) for k, t in enumerate(texts)]
    rows += [(100, texts[0].capitalize()), (101, texts[1] + " again"), (102, "too short"), (103, None)]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert kept == {100, *range(1, 30)}
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (a, start, length), (b, following, _) in zip(places, places[1:]):
        assert following == (start + length if a == b else 0)


@pytest.mark.parametrize("name", ["quality", "near_copies", "secrets", "packing"])
def test_long_texts_reach_python_a_few_at_a_time(spark, tmp_path, name):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(0, "one short text", "en", "s", 14)], "doc_id long, text string, lang string, source string, n_chars long")
    try:
        dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
        long_texts = spark.range(0, 80, 1, 1).selectExpr("repeat('word ', 20000) AS text")  # 8 MB in one partition
        sizes = long_texts.mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict({"n": pa.array([b.num_rows], pa.int64())}) for b in batches), "n long"
        )
        found = [r.n for r in sizes.collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(found) == 80
    assert max(found) <= 25
