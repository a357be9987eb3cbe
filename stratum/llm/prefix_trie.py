"""The trie of all conversations by their leading turns.

Conversations often start with the same turns. The trie shows where they part,
and how much text is processed once instead of many times when a shared prefix
is kept. Turns travel as digests, never as texts.

Conversations are cut into blocks by their id. In each block a vertical bitmap
says which of its conversations have a given turn at a given position; going
down the trie, the members of a node and the bitmap of a next turn have the
members of a child in common. Spark then adds up the nodes of all blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.frames import digest_runs, keyed_turns, rows_to_batch, turn_digest
from stratum.sources.io import materialize

#: A block ends when it holds so many conversations or turns, which bounds its bitmaps.
BLOCK_CONVERSATIONS = 4096
BLOCK_TURNS = 50_000
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

NODES = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("chars", pa.int64())]
    + [("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.list_(pa.int64()))]
)
CARRIED = pa.schema([("node", pa.binary()), ("leaves", pa.int64()), ("saved", pa.int64())])
ROOT = b""


def below(node: bytes, turn: bytes) -> bytes:
    """Name of the child that a turn leads to: a digest of all turns from the root."""
    return blake2b(node + turn, digest_size=16).digest()


def lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def block_nodes(block: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """Rows of ``NODES`` for the trie of some conversations, given by ascending id with each turn's digest and length."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for k, (_, turns) in enumerate(block):
        ended[len(turns)] |= 1 << k
        for position, (turn, _) in enumerate(turns):
            postings[position, turn] |= 1 << k
    stack = [(ROOT, None, 0, 0, (1 << len(block)) - 1)]
    while stack:
        node, parent, depth, chars, members = stack.pop()
        ends = members & ended.get(depth, 0)
        rest, ids = members ^ ends, []
        while ends:
            ids.append(block[lowest_bit(ends)][0])
            ends &= ends - 1
        yield node, parent, depth, chars, block[lowest_bit(members)][0], members.bit_count(), ids
        while rest:
            turn, length = block[lowest_bit(rest)][1][depth]
            child = rest & postings[depth, turn]
            stack.append((below(node, turn), node, depth + 1, length, child))
            rest ^= child


def _conversations(batch: pa.RecordBatch) -> Iterator[tuple[int, list[tuple[bytes, int]]]]:
    for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        yield conv_id, [(t["digest"], t["chars"]) for t in turns]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, turns = [], 0
    for batch in batches:
        for conversation in _conversations(batch):
            block.append(conversation)
            turns += len(conversation[1])
            if len(block) >= BLOCK_CONVERSATIONS or turns >= BLOCK_TURNS:
                yield rows_to_batch([*block_nodes(block)], NODES)
                block, turns = [], 0
    if block:
        yield rows_to_batch([*block_nodes(block)], NODES)


def _carry_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A branch's leaves and savings for each node above it."""
    for batch in batches:
        rows = []
        sums = zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)))
        for (_, turns), (depth, leaves, saved) in zip(_conversations(batch), sums):
            node = ROOT
            for turn, _ in turns[:depth]:
                rows.append((node, leaves, saved))
                node = below(node, turn)
        yield rows_to_batch(rows, CARRIED)


def conversation_trie(conversations: DataFrame, conv_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and the conversations that end at each.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, null first and ties by their digest; a null role or text
    counts as empty; rows without a ``conv_id`` belong to no conversation.
    ``conv_ids`` may name further conversations, which have no turns. The turns
    of one conversation meet in one row, at some 50 bytes each.

    The first table has a row for each node: ``node``, ``conv_id`` (the smallest
    member; its first ``depth`` turns lead to the node), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (characters that members have in common, in the whole
    subtree). The second lists ending conversations: ``node`` and ``ends``, ids
    in ascending order, in one or more rows that don't overlap. Without
    conversations both are empty.
    """
    turns = keyed_turns(conversations).select(
        "conv_id", F.struct("turn", turn_digest().alias("digest"), F.char_length("text").cast("long").alias("chars")).alias("turn")
    )
    if conv_ids is not None:
        turns = turns.unionByName(conv_ids.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    listed = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    listed = materialize(listed)
    columns = "node binary, parent binary, depth long, chars long, conv_id long, n_convs long, ends array<long>"
    parts = materialize(listed.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(_index, columns))

    # What is the same in all parts of a node is part of the key, so that sums stay in place.
    nodes = materialize(
        parts.groupBy("node", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    )
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # From some depth on, a conversation is the smallest member of all nodes on its way: a branch. Sums run up each branch,
    # and its totals are then added to the nodes above it.
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    branches = materialize(
        nodes.join(children, "node", "left").join(parents, "parent", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("leaves", F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).over(upwards))
        .withColumn("saved", F.sum((F.col("n_convs") - 1) * F.col("chars")).over(upwards))
    )
    tops = branches.filter("parent_conv_id != conv_id").select("conv_id", "depth", "leaves", "saved")
    carried = (
        listed.join(tops, "conv_id").mapInArrow(_carry_up, "node binary, leaves long, saved long")
        .groupBy("node").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    )
    trie = branches.join(carried, "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
    )
    return trie, parts.filter(F.size("ends") > 0).select("node", "ends")


def trie_with_end_digests(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The nodes of ``conversation_trie`` with ``ends_sha256``, a digest of the ids ending there, comma-joined in order.

    The lists are read as a stream, so a node at which very many conversations end takes no more memory than another.
    """
    trie, ends = conversation_trie(conversations, conv_ids)
    pieces = (
        ends.repartition("node").sortWithinPartitions("node", F.col("ends")[0])
        .select("node", F.array_join(F.col("ends").cast("array<string>"), ",").alias("piece"))
    )
    found = trie.join(digest_runs(pieces, ","), "node", "left")
    return found.select(
        *(c for c in trie.columns if c != "node"), F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")
    )
