"""Exact and near duplicates against brute force, on small texts made up for the tests."""

from __future__ import annotations

import random
import tempfile
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratum.llm import exact_dedup as ex
from stratum.llm import near_dups as nd
from stratum.llm.components import connected_components

SCHEMA = "doc_id long, text string, digest string, file_path string"


def stored(spark, rows):
    """The rows as a table on disk, with extra columns whose names the operators use themselves."""
    folder = f"{tempfile.mkdtemp(prefix='stratum-docs-')}/documents.parquet"
    spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).write.parquet(folder)
    return spark.read.parquet(folder)


ODD = [(1, "Same Text"), (2, "same text"), (3, None), (4, ""), (5, "É"), (6, "é"), (None, "same TEXT"), (7, "long " * 30_000), (7, "long " * 30_000)]


def test_exact_copies(spark):
    groups = {(r.doc_id, r.keep_id, r.group_size) for r in ex.copy_groups(stored(spark, ODD)).collect()}
    assert groups == {(1, 2, 3), (2, 2, 3), (None, 2, 3), (3, 4, 2), (4, 4, 2), (5, 5, 1), (6, 6, 1), (7, 7, 2)}
    kept = ex.drop_copies(stored(spark, ODD))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 7]
    assert kept.columns == ["doc_id", "text", "digest", "file_path"]
    assert ex.copy_groups(stored(spark, [])).count() == 0


def test_equal_digests_are_settled_by_full_bytes(spark):
    def weak(text):
        return F.length(text).cast("string")

    rows = [(1, "aa"), (2, "bb"), (3, "AA"), (4, "ccc")]
    groups = {(r.doc_id, r.keep_id, r.group_size) for r in ex.copy_groups(stored(spark, rows), weak).collect()}
    assert groups == {(1, 3, 2), (3, 3, 2), (2, 2, 1), (4, 4, 1)}


def test_only_repeated_texts_are_compared(spark):
    """All copies are compared; of many single texts, hardly any."""
    docs = stored(spark, [(i, f"text {i}") for i in range(3000)] + [(i, f"TEXT {i % 50}") for i in range(3000, 3200)])
    repeated = spark.createDataFrame([(sha256(f"text {i}".encode()).hexdigest(),) for i in range(50)], "digest string")
    found = [r.text for r in ex.possible_copies(docs, repeated).collect()]
    assert all(found.count(f"text {i}") == 5 for i in range(50)) and len(found) < 250 + 30
    assert ex.possible_copies(docs, repeated.limit(0)).count() == 0


def test_state_goes_on_when_fingerprints_arrive_later(spark):
    base = tempfile.mkdtemp(prefix="stratum-state-")
    ex.fingerprints(stored(spark, [(1, "a"), (2, "b")])).write.parquet(f"{base}/log")
    assert ex.update_state(spark, f"{base}/log", f"{base}/state").count() == 2
    ex.fingerprints(stored(spark, [(9, "A")])).write.mode("append").parquet(f"{base}/log")
    state = {r.digest: (r.keeper.doc_id, r.group_size) for r in ex.update_state(spark, f"{base}/log", f"{base}/state").collect()}
    assert state == {sha256(b"a").hexdigest(): (9, 2), sha256(b"b").hexdigest(): (2, 1)}


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return {rows[i][0]: min(rows[j][0] for j in range(len(rows)) if label[j] == label[i]) for i in range(len(rows))}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    rng = random.Random(percent)
    rows = [(0, None), (1, ""), (2, "one two"), (3, "One two"), (4, " \n")]
    for length in (8, 12, 20, 45, 90, 300):
        for _ in range(3):
            words = [f"w{rng.randrange(5000)}" for _ in range(length)]
            for _ in range(12):
                copy = list(words)
                for _ in range(rng.randrange(1 + length // 25) if length > 20 else rng.randrange(2)):
                    copy[rng.randrange(length)] = f"x{rng.randrange(5000)}"
                rows.append((len(rows), " ".join(copy[: length - rng.randrange(3)])))
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_force(rows, size, percent)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t, size)) for i, t in rows}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "SKETCH_BLOCK", 8)
    monkeypatch.setattr(nd, "EXACT_BLOCK", 8)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(50)]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {r.component_id for r in found.collect()} == {0}
    assert [r.doc_id for r in nd.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()] == [0]


def test_sets_left_loose_by_their_block_meet_the_rest(spark, monkeypatch):
    """A chain of texts, each near the next ones only, in a group of many small blocks."""
    monkeypatch.setattr(nd, "SKETCH_BLOCK", 4)
    monkeypatch.setattr(nd, "EXACT_BLOCK", 4)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*(f"x{j}" for j in range(3 * i)), *words[3 * i :]])) for i in range(40)]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_force(rows, 4, 85) == {i: 0 for i in range(40)}


def test_near_duplicates_of_odd_rows(spark):
    found = nd.near_duplicates(stored(spark, ODD), 5, 80)
    assert sorted((r.doc_id or -1, r.component_id) for r in found.collect()) == [(-1, 1), (1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (7, 7)]
    assert nd.near_duplicates(stored(spark, []), 5, 80).count() == 0


def test_sketches_never_exceed_the_true_distance():
    rng = np.random.default_rng(3)
    for size in (5, 60, 900):
        a = nd.distinct(rng.integers(0, 2**63, size, dtype=np.uint64))
        b = nd.distinct(np.concatenate([a[size // 4 :], rng.integers(0, 2**63, size, dtype=np.uint64)]))
        bits = min(nd.sketch_bits(len(a)), nd.sketch_bits(len(b)))
        apart = np.bitwise_count(nd.folded(nd.parity_sketch(a), bits) ^ nd.folded(nd.parity_sketch(b), bits)).sum()
        assert apart <= len(np.setxor1d(a, b))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_entries_of_many_texts_are_handed_over_in_parts():
    rng = random.Random(3)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(600)) for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1000), "text": texts})
    sizes = [part.num_rows for part in nd.entries_of(iter([batch]), 5, 80)]
    one = sum(part.num_rows for part in nd.entries_of(iter([batch.slice(0, 1)]), 5, 80))
    assert sum(sizes) > 2 * nd.ENTRIES_TOGETHER and max(sizes) < nd.ENTRIES_TOGETHER + 2 * one


def test_entries_shared_by_sets_of_several_batches(spark):
    rng = random.Random(5)
    rows = [(rng.choice([-7, 300, 5 << 20]), rng.randrange(-40, 40)) for _ in range(200)] + [(99, 1), (98, 2), (98, 2)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 7)
    try:
        shared = nd.shared_entries(spark.createDataFrame(rows, "entry long, node long"))
        found = sorted(map(tuple, shared.collect()))
        dealt = shared._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression")
    finally:
        spark.conf.set(setting, before)
    firsts = {entry: min(n for e, n in rows if e == entry) for entry, _ in rows}
    assert found == sorted((e, e & nd.SCHEME_BITS, firsts[e], n) for e, n in rows if n > firsts[e])
    assert dealt == 1
