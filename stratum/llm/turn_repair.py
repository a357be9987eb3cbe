"""Broken conversations, repaired by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant in turn. Edits keep, re-role, delete or insert turns, so each repair
is a path through a lattice: how many turns are dealt with, by whose turn it is.

The shortest path is found by auction. Each lattice node has a price, its
distance to the end as known so far. A path grows from its last node by the
cheapest way on; where that costs more than the node's price, the price rises
and the path steps back. Prices then expose all cheapest repairs, because every
step of theirs costs just what the price falls. The first of them in
alphabetical order of edits is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.frames import digest_runs, keyed_turns, rows_to_batch, turn_digest
from stratum.sources.io import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Whose turn it is: nothing kept yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: What is still to be inserted once all turns are dealt with.
END_PRICES = (0, 2 * INSERT_COST, INSERT_COST, 0)
#: Turns whose prices converge together, from the last ones backwards, so that work grows with the length of a conversation.
BLOCK = 32
#: Solved conversations are remembered by their pattern of roles and faults; long ones hardly recur.
REMEMBERED, REMEMBERED_LENGTH = 100_000, 32

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORTS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])
TURNS = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def next_state(state: int) -> int:
    """Who speaks next: the assistant after a user, else a user."""
    return ASSISTANT if state == USER else USER


def ways_on(role: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that are possible at a turn: letter, cost, and how far on in the lattice they lead."""
    after = next_state(state)
    ways = [(DELETE, DELETE_COST, len(STATES)), (INSERT, INSERT_COST, after - state)]
    if fault in ("blank", "duplicate"):
        return ways
    extra = TRUNCATED_COST if fault == "truncated" else 0
    if role == "s" and state == START:
        ways.append((KEEP, extra, len(STATES) + SYSTEM - state))
    elif role == "ua"[after == ASSISTANT]:
        ways.append((KEEP, extra, len(STATES) + after - state))
    return [*ways, (REROLE, REROLE_COST + extra, len(STATES) + after - state)]


WAYS = {(r, f): [sorted(ways_on(r, f, s)) for s in STATES] for r in ("s", "u", "a", "") for f in ("", "blank", "duplicate", "truncated")}
LAST_WAYS = [[(INSERT, INSERT_COST, next_state(s) - s)] for s in STATES]


def converge(ways: list[list[tuple[str, int, int]]], prices: list[int], origin: int, end: int) -> None:
    """Raise prices until the origin's is its distance to the end; nodes from ``end`` on have theirs already."""
    path = [origin]
    while (node := path[-1]) < end:
        cost, on = min((cost + prices[node + step], node + step) for _, cost, step in ways[node])
        if prices[node] < cost:
            prices[node] = cost
            if node != origin:
                path.pop()
        else:
            path.append(on)


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of turns, each given by the first letter of its role and its fault."""
    ways = [w for turn in turns for w in WAYS[turn]] + LAST_WAYS
    prices = [0] * (len(STATES) * len(turns)) + [*END_PRICES]
    end = len(prices) - len(STATES)
    while end:
        start = max(0, end - BLOCK * len(STATES))
        # No node is nearer than the nearest one after the block, and prices that start equal are consistent.
        prices[start:end] = [min(prices[end : end + len(STATES)])] * (end - start)
        for state in STATES:
            converge(ways, prices, start + state, end)
        end = start
    # Along steps that cost what the price falls, a way may still lead nowhere; then the last step is taken back.
    path, audit, dead = [0], [], set()
    last = len(prices) - len(STATES)
    while path[-1] not in (last + START, last + ASSISTANT):
        node = path[-1]
        for letter, cost, step in ways[node]:
            if prices[node] == cost + prices[node + step] and node + step not in dead:
                path.append(node + step)
                audit.append(letter)
                break
        else:
            dead.add(path.pop())
            audit.pop()
    return prices[0], "".join(audit)


def _report(conv_id: int, turns: list[dict], solved: dict) -> tuple:
    seen, faults, roles = set(), [], [t["initial"] for t in turns]
    for t in turns:
        fault = "blank" if not t["last"] else "duplicate" if t["digest"] in seen else "" if t["last"] in ".!?" else "truncated"
        seen.add(t["digest"])
        faults.append(fault)
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))
    pattern = tuple((r if r in ("s", "u", "a") else "", f) for r, f in zip(roles, faults))
    if (repair := solved.get(pattern)) is None:
        repair = cheapest_repair([*pattern])
        if len(solved) < REMEMBERED and len(pattern) <= REMEMBERED_LENGTH:
            solved[pattern] = repair
    return (conv_id, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *repair)


def _diagnose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    solved: dict = {}
    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        yield rows_to_batch([_report(conv_id, turns, solved) for conv_id, turns in rows], REPORTS)


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation comes as a row with its edits, followed by its turns."""
    conv_id, edits, at, state = None, "", 0, START

    def inserted() -> Iterator[tuple]:
        nonlocal at, state
        while edits[at : at + 1] == INSERT:
            at, state = at + 1, next_state(state)
            yield conv_id, INSERT, "user" if state == USER else "assistant", ""

    for batch in batches:
        rows = []
        for key, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                rows += inserted()
                conv_id, edits, at, state = key, audit, 0, START
                continue
            rows += inserted()
            edit, at = edits[at], at + 1
            if edit != DELETE:
                state = SYSTEM if edit == KEEP and role[:1] == "s" else next_state(state)
                rows.append((conv_id, edit, role if edit == KEEP else "user" if state == USER else "assistant", text))
        yield rows_to_batch(rows, TURNS)
    yield rows_to_batch([*inserted()], TURNS)


def _last_character(text: Column) -> Column:
    """The last character that is not white space; empty if there is none."""
    return F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))


def diagnose_conversations(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation, and the cheapest edits that repair it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, null first and ties by role and text digest; a null role
    or text counts as empty; rows without a ``conv_id`` belong to no conversation.
    ``conv_ids`` may name conversations that have lost all turns: they have no
    faults and need no edits. An empty table gives an empty result.

    ``gaps`` counts turn numbers missing between the first and the last. A turn
    is ``blank`` without visible text, else ``duplicate`` if the same role said
    the same before, else ``truncated`` if it doesn't end with a full stop,
    exclamation or question mark. ``illegal`` counts neighbours whose roles can't
    follow each other. ``audit`` has a letter for each edit, in order: K keeps a
    turn, R gives it the role that is due, D deletes it, I inserts an empty one.
    ``cost`` is what they cost together. The turns of one conversation meet in
    one row, without texts.
    """
    digest, initial, last = turn_digest(), F.left("role", F.lit(1)), _last_character(F.col("text"))
    parts = F.struct("turn", "role", digest.alias("digest"), initial.alias("initial"), last.alias("last"))
    turns = keyed_turns(conversations).select("conv_id", parts.alias("turn"))
    if conv_ids is not None:
        turns = turns.unionByName(conv_ids.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    listed = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.mapInArrow(_diagnose, f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string")


def repair_conversations(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``edit``, ``role`` and ``text``.

    ``reports`` is the result of ``diagnose_conversations`` on the same table. A
    conversation's turns lie in one partition, next to each other and in order.
    They pass through as a stream, so texts are never held together.
    """
    turns = keyed_turns(conversations).filter("conv_id IS NOT NULL").withColumn("digest", turn_digest())
    edits = reports.select("conv_id", "audit")
    return (
        turns.unionByName(edits, allowMissingColumns=True)
        .repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
        .select("conv_id", "audit", "role", "text")
        .mapInArrow(_apply_edits, "conv_id long, edit string, role string, text string")
    )


def repairs_with_digests(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The reports of ``diagnose_conversations`` with ``repaired_sha256``, a digest of the repaired turns.

    Turns are written as ``role:text``, with line breaks between them.
    """
    reports = materialize(diagnose_conversations(conversations, conv_ids))
    said = F.concat("role", F.lit(":"), "text").alias("piece")
    digests = digest_runs(repair_conversations(conversations, reports).select("conv_id", said), "\n")
    return reports.join(digests, "conv_id", "left").select(
        *reports.columns, F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("repaired_sha256")
    )
