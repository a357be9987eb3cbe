"""Conversation trie, conversation repair and source mixing against brute force. All chat turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stratum.llm import prefix_trie, source_mix, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def conversations(spark, chats):
    rows = [(c, k, role, text, "x", 1) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_trie(chats):
    members = {}
    for c in sorted(chats):
        for depth in range(len(chats[c]) + 1):
            members.setdefault(tuple(chats[c][:depth]), []).append(c)
    found = set()
    for path, ids in members.items():
        under = [p for p in members if p[: len(path)] == path]
        ends = ",".join(str(c) for c in ids if len(chats[c]) == len(path))
        found.add((
            ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), sum(len(p) == len(path) + 1 for p in under),
            sum(not any(q[:-1] == p and q for q in members) for p in under),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p), sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("block", [3, 4096])
def test_trie_equals_all_prefixes(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_CONVERSATIONS", block)
    rng = random.Random(3)
    said = [("user", "hé"), ("user", "hello"), ("assistant", "hé"), ("", "")]
    chats = {c: [rng.choice(said[: 2 + c % 3]) for _ in range(rng.randrange(6))] for c in rng.sample(range(-5, 300), 60)}
    chats |= {c: [("user", "same start"), ("assistant", "same end")] for c in range(1000, 1040)}
    ids = spark.createDataFrame([(c,) for c in chats] * 2, "conv_id long")
    found = prefix_trie.trie_with_end_digests(conversations(spark, chats), ids)
    rows = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_trie(chats)


def test_trie_of_odd_rows(spark):
    rows = [(1, None, None, "b"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, "user", "lost"), (2, 5, "", "b"), (3, 1, "user", "long " * 50_000)]
    odd = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = {(r.conv_id, r.depth): r for r in prefix_trie.trie_with_end_digests(odd).collect()}
    assert sorted(found) == [(1, 0), (1, 1), (1, 2), (1, 3), (3, 1)]
    assert (found[1, 1].n_convs, found[1, 0].saved_tokens, found[1, 0].n_leaves) == (2, 1, 2)
    assert prefix_trie.trie_with_end_digests(odd.limit(0)).count() == 0


def plain_repair(turns):
    """Cheapest cost and first audit by search over (cost, audit) alone."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, said = heapq.heappop(queue)
        if at == len(turns) and (not said or said[-1] == "a"):
            return cost, audit
        if (at, said[-1:]) in done:
            continue
        done.add((at, said[-1:]))
        due = "a" if said[-1:] == "u" else "u"
        heapq.heappush(queue, (cost + 3, audit + "I", at, said + due))
        if at == len(turns):
            continue
        role, fault = turns[at]
        heapq.heappush(queue, (cost + 4, audit + "D", at + 1, said))
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            heapq.heappush(queue, (cost + 3 + extra, audit + "R", at + 1, said + due))
            if role == due or (role == "s" and not said):
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, said + role))


def test_auction_finds_the_first_cheapest_repair(monkeypatch):
    rng = random.Random(7)
    monkeypatch.setattr(turn_repair, "BLOCK", 5)
    for _ in range(600):
        turns = [(rng.choice(["s", "u", "a", "u", "a", ""]), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(14))]
        assert turn_repair.cheapest_repair(turns) == plain_repair(turns), turns


def test_long_conversations_take_linear_work():
    part = [("ua"[k % 2], "blank" if k % 7 == 3 else "") for k in range(14)]
    cost, audit = turn_repair.cheapest_repair(part * 2000)
    assert cost == 2000 * plain_repair(part)[0] and sum({"D": 4, "I": 3, "R": 3}.get(edit, 0) for edit in audit) == cost


def test_repairs_are_reported_and_applied(spark):
    chats = {
        1: [("user", "Hi."), ("assistant", "Yes?"), ("user", "Go on")],
        2: [("system", "Be kind."), ("assistant", "Hello!")],
        3: [("user", " \n"), ("user", "So.")],
        4: [("user", "A."), ("assistant", "B."), ("user", "A."), ("assistant", "C. \t")],
    }
    frame, ids = conversations(spark, chats), spark.createDataFrame([(9,), (1,), (None,)], "conv_id long")
    reports = {r.conv_id: r for r in turn_repair.repairs_with_digests(frame, ids).collect()}
    summary = {c: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in reports.items()}
    assert summary == {
        1: (0, 0, 1, 0, 4, "KKD"), 2: (0, 0, 0, 1, 3, "KIK"), 3: (1, 0, 0, 1, 7, "DKI"),
        4: (0, 1, 0, 0, 7, "KKDIK"), 9: (0, 0, 0, 0, 0, ""),
    }
    said = "system:Be kind.\nuser:\nassistant:Hello!"
    assert reports[2].repaired_sha256 == sha256(said.encode()).hexdigest()
    assert reports[9].repaired_sha256 == sha256(b"").hexdigest()
    turns = turn_repair.repair_conversations(frame, turn_repair.diagnose_conversations(frame)).collect()
    assert [(r.edit, r.role, r.text) for r in turns if r.conv_id == 4][2:] == [("I", "user", ""), ("K", "assistant", "C. \t")]


def test_repair_of_odd_rows(spark):
    rows = [(1, None, None, None), (1, 3, "user", "x."), (1, 3, "user", "x."), (None, 0, "user", "lost"), (2, 5, "assistant", "long. " * 50_000)]
    odd = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) for r in turn_repair.repairs_with_digests(odd).collect()}
    assert found == {1: (0, 1, 1, 2, 11, "DKDI"), 2: (0, 0, 0, 0, 3, "IK")}
    assert turn_repair.repairs_with_digests(odd.limit(0)).count() == 0


def test_targets_stop_at_full_sources():
    assert source_mix.share_out(150, [10, 40, 50], [3, 1, 2], 2) == pytest.approx([20, 130 / 3, 260 / 3])
    assert source_mix.share_out(0, [0, 0], [3, 1], 2) == [0, 0] and source_mix.share_out(0, [], [], 2) == []
    assert source_mix.by_code_point([None, "\U0001f600", "￿", ""]) == ["", "￿", "\U0001f600", None]


def test_flow_moves_shared_documents_before_it_repeats_any():
    supplies = {("a",): 10, ("a", "b"): 10, ("b", "c"): 10}
    flow = source_mix.route(supplies, {"a": 10, "b": 10, "c": 10}, 2)
    assert sum(flow.values()) == 30 and all(sum(n for (p, _), n in flow.items() if p == s) == 10 for s in supplies)
    flow = source_mix.route(supplies, {"a": 30, "b": 5, "c": 20}, 2)
    assert {s: sum(n for (_, t), n in flow.items() if t == s) for s in "abc"} == {"a": 30, "b": 5, "c": 20}
    assert source_mix.route(supplies, {"a": 99, "b": 0, "d": 5}, 2) == {(("a",), "a"): 20, (("a", "b"), "a"): 20}


def test_mix_meets_quotas_to_the_word(spark):
    rng = random.Random(2)
    sets = [["a"], ["b", "a"], ["c"], [None], [], None]
    rows = [(i, rng.choice([0, 3, 70, 900]), sets[i % 6], i) for i in range(400)] + [(7, 70, ["a", "b"], 1)] * 3 + [(None, None, ["a"], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>, taken int")
    quotas = {"a": 21_000, "b": 30_000, "c": 25_000, None: 100}
    mixed = source_mix.mix_sources(docs, quotas)
    rows_out = mixed.collect()
    assert len(rows_out) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in rows_out)
    got = dict.fromkeys(quotas, 0)
    for r in rows_out:
        assert r.taken == sum(s.words for s in r.shares) and {s.source for s in r.shares} <= set(r.sources)
        for s in r.shares:
            got[s.source] += s.words
    assert got == quotas
    again = source_mix.mix_sources(docs.repartition(5), quotas).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows_out))
    assert source_mix.mix_sources(docs, quotas, seed=1).filter("taken > 0").select(F.sum("doc_id")).first() != mixed.filter("taken > 0").select(F.sum("doc_id")).first()
    assert source_mix.mix_sources(docs.limit(0), quotas).count() == 0
