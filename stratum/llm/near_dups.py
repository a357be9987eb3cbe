"""Exact Jaccard join of word shingles by partitioning the universe of shingles.

Two sets that are similar enough differ in few shingles. Cut all possible
shingles into more segments than that, and some segment must hold the same
shingles in both sets (pigeonhole). So each set is filed under the contents of
its segments, and only sets that share an entry can be linked.

The cut depends on the size band of the pair. For each band the cheaper of two
allocations is taken: whole segments, or half as many that are also filed with
any one shingle left out and so tolerate a difference. Some segments are cut in
excess, so that empty or nearly empty ones, which many sets have in common,
need not be filed.

Sets filed together are compared by parity sketches, whose distance never
exceeds the true one. What passes is verified on the shingles themselves. No
step lists the pairs of a group: each block of a group is compared in itself
and reports only the links that connect it, and only sets that are still loose
then meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import count, groupby, islice
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.frames import free_name, keyed_texts, rows_to_batch, utf8
from stratum.sources.io import materialize, read_table

BAND_GROWTH = 1.2
#: Sets of one group that a block holds: sketches are small, shingles are not.
SKETCH_BLOCK, EXACT_BLOCK = 1024, 256
#: Entries that a task hands over together; a text has hundreds of them, so those of a whole batch of texts fill its memory.
ENTRIES_TOGETHER = 1 << 17
#: Sketches have two to four bits a shingle, up to this many.
MAX_SKETCH_BITS = 1 << 14
#: How many times the allowed difference a set may lie from the first of its entry to be grouped with it.
RADIUS = 3
SCHEME_BITS = 255

MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIERS[seed % 4]
    x = (x ^ (x >> np.uint64(29))) * MULTIPLIERS[(seed + 1) % 4]
    return x ^ (x >> np.uint64(32))


BYTE_WEIGHTS = mixed(np.arange(1, 257, dtype=np.uint64))
PLACE_WEIGHTS = mixed(np.arange(1, 4097, dtype=np.uint64), 1) | np.uint64(1)
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased, from its bytes and their places in the word."""
    chars = np.frombuffer(text.lower(), dtype=np.uint8)
    inside = ~WHITE[chars]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, dtype=np.uint64)
    lengths = edges[1::2] - edges[::2]
    starts = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    weights = PLACE_WEIGHTS if longest <= len(PLACE_WEIGHTS) else mixed(np.arange(1, longest + 1, dtype=np.uint64), 1) | np.uint64(1)
    return mixed(np.add.reduceat(BYTE_WEIGHTS[chars[inside]] * weights[places], starts))


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]]


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, A-Z lower-cased.

    A text of fewer words is one shingle; a text without words has none.
    """
    h = word_hashes(text)
    if not len(h):
        return h
    size = min(size, len(h))
    runs = np.full(len(h) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs *= MULTIPLIERS[0]
        runs += h[i : len(h) - size + 1 + i]
    return distinct(mixed(runs))


def allowed_difference(sizes: int, percent: int) -> int:
    """Most shingles that two linked sets of ``sizes`` shingles together can fail to share."""
    return sizes * (100 - percent) // (100 + percent)


@dataclass(frozen=True)
class Scheme:
    """How pairs are cut whose smaller set has ``low`` to ``high`` shingles."""

    number: int
    low: int
    high: int
    segments: int
    spare: int
    deletions: bool


def _tail(mean: float, limit: float = 1e-3) -> int:
    """Smallest count that a Poisson variable of this mean rarely exceeds."""
    term = exp(-mean)
    total, k = term, 0
    while 1 - total > limit:
        k += 1
        term *= mean / k
        total += term
    return k


def allocate(number: int, low: int, high: int, percent: int) -> Scheme:
    """The allocation that files a set of this band under the fewest entries."""
    allowed = allowed_difference(high + 100 * high // percent, percent)
    if allowed == 0:
        return Scheme(number, low, high, 0, 0, False)
    options = []
    for deletions, needed in ((False, allowed + 1), (True, allowed // 2 + 1)):
        spare = 0
        while (segments := needed + spare) <= max(1, low // 2):
            mean = low / segments
            weak = segments * exp(-mean) * (1 + mean * deletions) if segments > 1 else 0
            if _tail(weak) <= spare:
                options.append((segments + high * deletions, Scheme(number, low, high, segments, spare, deletions)))
                break
            spare += 1
    return min(options, key=lambda o: o[0])[1] if options else Scheme(number, low, high, allowed // 2 + 1, 0, True)


def bands() -> Iterator[tuple[int, int]]:
    """Smallest and largest size of each band."""
    low = 1
    while True:
        high = max(low, int(low * BAND_GROWTH))
        yield low, high
        low = high + 1


def schemes(size: int, percent: int) -> list[Scheme]:
    """The schemes in which a set of this size can have a partner."""
    found = []
    for number, (low, high) in zip(count(), bands()):
        if low > size:
            return [s for s in found if s.segments]
        if 100 * high >= percent * size:
            found.append(allocate(number, low, high, percent))


def signatures(shingles: np.ndarray, parts: np.ndarray, scheme: Scheme) -> np.ndarray:
    """The entries under which a set is filed; the low byte is the scheme's number.

    ``shingles`` are sorted hashes, so the segments are stretches of them.
    ``parts`` are second hashes of the same shingles, whose sum stands for a
    segment's contents.
    """
    segment = ((shingles >> np.uint64(32)) * np.uint64(scheme.segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
    sizes = np.diff(np.r_[starts, len(segment)])
    sums, numbers = np.add.reduceat(parts, starts), segment[starts]
    weak = scheme.segments - np.count_nonzero(sizes > scheme.deletions)
    contents, places = [sums], [numbers]
    if scheme.deletions:
        left = np.repeat(sums, sizes) - parts
        filed = np.repeat(sizes, sizes) > (weak <= scheme.spare)
        contents, places = [*contents, left[filed]], [*places, segment[filed]]
    if weak > scheme.spare:
        empty = np.setdiff1d(np.arange(scheme.segments, dtype=np.uint64), numbers)
        contents, places = [*contents, np.zeros(len(empty), np.uint64)], [*places, empty]
    offsets = (np.concatenate(places) + np.uint64((scheme.number + 1) << 32)) * MULTIPLIERS[2]
    entries = mixed(np.concatenate(contents) + offsets, 3)
    return (entries & ~np.uint64(SCHEME_BITS)) | np.uint64(scheme.number & SCHEME_BITS)


def sketch_bits(size: int) -> int:
    return min(MAX_SKETCH_BITS, max(64, 1 << (2 * size - 1).bit_length()))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each cell of the universe, whether the set has an odd number of shingles in it."""
    bits = sketch_bits(len(shingles))
    cells = shingles >> np.uint64(64 - bits.bit_length() + 1)
    odd = np.bincount(cells.astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(sketch: bytes, bits: int) -> np.ndarray:
    """The sketch at a coarser width: neighbouring cells merge, and so do their parities."""
    if len(sketch) * 8 == bits:
        return np.frombuffer(sketch, dtype=np.uint64)
    cells = np.unpackbits(np.frombuffer(sketch, dtype=np.uint8))
    return np.packbits(np.bitwise_xor.reduce(cells.reshape(bits, -1), axis=1)).view(np.uint64)


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def set_table(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, hash of the text, number of shingles, id of the set, and a sketch with a set's first row of a task."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        schema = pa.schema(
            [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n", pa.int64()), ("node", pa.int64()), ("sketch", pa.binary())]
        )
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), utf8(batch)):
                shingles = shingle_set(text, size)
                node = _set_id(shingles) if len(shingles) else None
                new = node is not None and node not in seen
                seen.add(node)
                rows.append((doc_id, text_hash, len(shingles), node, parity_sketch(shingles) if new else None))
            yield rows_to_batch(rows, schema)

    hashed = keyed_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    return hashed.mapInArrow(describe, "doc_id long, text_hash long, n long, node long, sketch binary")


def entries_of(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """``entry`` and ``node`` of the sets of some texts, a bounded number at a time; copies count once."""

    def filed() -> pa.RecordBatch:
        found = np.concatenate([np.zeros(0, np.uint64), *entries]).view(np.int64)
        owners = np.repeat(np.array(nodes, dtype=np.int64), np.array([*map(len, entries)], dtype=np.int64))
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(owners)], names=["entry", "node"])

    seen, known = set(), {}
    for batch in batches:
        entries, nodes, waiting = [], [], 0
        for text in utf8(batch):
            shingles = shingle_set(text, size)
            if not len(shingles) or (node := _set_id(shingles)) in seen:
                continue
            seen.add(node)
            parts = mixed(shingles, 2)
            if len(shingles) not in known:
                known[len(shingles)] = schemes(len(shingles), percent)
            for scheme in known[len(shingles)]:
                entries.append(signatures(shingles, parts, scheme))
                nodes.append(node)
                waiting += len(entries[-1])
            if waiting >= ENTRIES_TOGETHER:
                yield filed()
                entries, nodes, waiting = [], [], 0
        yield filed()


def entry_table(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``entry`` and ``node`` for every segment under which a set is filed; copies within a task count once."""
    return keyed_texts(docs).mapInArrow(lambda batches: entries_of(batches, size, percent), "entry long, node long")


EDGES = pa.schema([("grp", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])
#: Says for two lists of sets, each the row that describes it: which of the first are linked with which of the second.
Compare = Callable[[list[tuple], list[tuple]], np.ndarray]


def _connect(linked: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Each row's component, which is its first row, and a pair of the two for every other row, of a symmetric matrix."""
    component = np.full(len(linked), -1)
    found = []
    for start in range(len(linked)):
        if component[start] < 0:
            component[start] = start
            reached = [start]
            while reached:
                at = reached.pop()
                new = np.flatnonzero(linked[at] & (component < 0)).tolist()
                component[new] = start
                found += [(start, n) for n in new]
                reached += new
    return component, found


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of each cell (group, i, j) from batches that are sorted by it."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for cell, found in groupby(rows, key=lambda r: r[:3]):
        yield cell, list(found)


def _within_block(compare: Compare, first: int | None, rows: list[tuple]) -> Iterator[tuple[int, int | None]]:
    """Pairs that connect what is linked in a block; with null for ``b``, the sets not connected to the group's first one."""
    sets = sorted(r[4:] for r in rows)
    component, links = _connect(compare(sets, sets))
    yield from ((sets[i][0], sets[j][0]) for i, j in links)
    if first is not None:
        start = next(i for i, s in enumerate(sets) if s[0] == first)
        yield from ((sets[i][0], None) for i in np.flatnonzero(component != component[start]))


def _across_blocks(compare: Compare, _: int, rows: list[tuple]) -> Iterator[tuple[int, int]]:
    """Pairs that connect the loose sets of one block with the sets of another that they are linked with."""
    loose, others = [r[4:] for r in rows if r[3]], [r[4:] for r in rows if not r[3]]
    if loose and others:
        linked = np.zeros((len(rows), len(rows)), dtype=bool)
        linked[: len(loose), len(loose) :] = compare(loose, others)
        sets = loose + others
        yield from ((sets[i][0], sets[j][0]) for i, j in _connect(linked | linked.T)[1])


def links_within(groups: DataFrame, sets: DataFrame, compare: Compare, block: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect, in each group, the sets that ``compare`` links there, directly or through others.

    A large group is cut into blocks, and each is compared in itself together
    with the group's first set. That connects near copies of one text, so a
    group of them takes work in proportion to its size. Only sets that are not
    connected to the first one by then meet all the rest of their group.
    """
    sizes = groups.groupBy("grp").agg(F.ceil(F.count("*") / block).alias("blocks"), F.min("node").alias("first"))
    sized = groups.join(sizes.filter("blocks > 1"), "grp", "left")
    one, every = F.lit(0).cast("long"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own = F.coalesce(F.pmod(F.xxhash64("node"), "blocks"), one)
    dealt = sized.withColumn("i", F.explode(F.when(F.col("node") == F.col("first"), every).otherwise(F.array(own))))

    def compared(cells: DataFrame, j: str, loose: Column, how: Callable) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            edges: list[tuple] = []
            for (grp, _, number), found in _cells(batches):
                edges += [(grp, a, b) for a, b in how(compare, number, found)]
                if len(edges) > 100_000:
                    yield rows_to_batch(edges, EDGES)
                    edges = []
            yield rows_to_batch(edges, EDGES)

        rows = cells.withColumn("loose", loose).join(sets, "node").select("grp", "i", j, "loose", *sets.columns)
        rows = rows.repartition("grp", "i", j).sortWithinPartitions("grp", "i", j)
        return rows.mapInArrow(run, "grp long, a long, b long")

    inner = materialize(compared(dealt, "first", F.lit(False), _within_block))
    loose = inner.filter("b IS NULL").select("grp", F.col("a").alias("node")).distinct()
    rows_of = loose.groupBy("grp").agg(F.ceil(F.count("*") / block).alias("parts"))
    large = sized.filter("blocks > 1").join(rows_of, "grp").withColumns({"part": F.pmod(F.xxhash64("node"), "parts"), "own": own})
    apart = large.join(loose, ["grp", "node"], "left_semi").select(
        "grp", "node", F.col("part").alias("i"), F.explode(every).alias("j"), F.lit(True).alias("loose")
    )
    rest = large.select(
        "grp", "node", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("i"), F.col("own").alias("j"),
        F.lit(False).alias("loose"),
    )
    outer = compared(apart.unionByName(rest), "j", F.col("loose"), _across_blocks)
    return inner.filter("b IS NOT NULL").unionByName(outer).select("a", "b")


def sketch_links(groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs that connect the sets of a group whose links the sketches cannot rule out."""

    def compare(left: list[tuple], right: list[tuple]) -> np.ndarray:
        bits = min(len(sketch) for _, _, sketch in left + right) * 8
        a, b = (np.stack([folded(sketch, bits) for _, _, sketch in side]) for side in (left, right))
        sizes = np.add.outer([n for _, n, _ in left], [n for _, n, _ in right])
        apart = np.stack([np.bitwise_count(row ^ b).sum(axis=1, dtype=np.int64) for row in a])
        return apart <= sizes * (100 - percent) // (100 + percent)

    return links_within(groups, sketches.select("node", "n", "sketch"), compare, SKETCH_BLOCK)


def exact_links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that connect the sets of a group by verified links. ``sets``: ``node`` and its ``shingles``."""

    def compare(left: list[tuple], right: list[tuple]) -> np.ndarray:
        a, b = ([np.frombuffer(shingles, dtype=np.uint64) for _, shingles in side] for side in (left, right))
        common = intersections(a, b)
        return 100 * common >= percent * (np.add.outer([len(x) for x in a], [len(x) for x in b]) - common)

    return links_within(groups, sets.select("node", "shingles"), compare, EXACT_BLOCK)


def intersections(a: list[np.ndarray], b: list[np.ndarray], width: int = 8192) -> np.ndarray:
    """Number of shared shingles of each set of ``a`` with each of ``b``, over slices of the shingles they have in common."""
    common = np.intersect1d(np.concatenate(a), np.concatenate(b))
    counts = np.zeros((len(a), len(b)), dtype=np.int64)
    for start in range(0, len(common), width):
        part = common[start : start + width]
        ones = []
        for side in (a, b):
            matrix = np.zeros((len(side), len(part)), dtype=np.float32)
            for row, shingles in zip(matrix, side):
                inside = shingles[np.searchsorted(shingles, part[0]) : np.searchsorted(shingles, part[-1], "right")]
                at = np.searchsorted(part, inside)
                row[at[part[at] == inside]] = 1
            ones.append(matrix)
        counts += (ones[0] @ ones[1].T).astype(np.int64)
    return counts


def _distances(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """For each entry's first set and another one there: whether the two are near, and whether they are far apart.

    A difference between two sketches changes their distances to a third by no
    more than itself. So linked sets are either both near the first one, or
    both far from it; a set in between is both.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("first", pa.int64()), ("scheme", pa.int32()), ("node", pa.int64()), ("near", pa.bool_()), ("far", pa.bool_())]
        )
        sizes = [*islice(bands(), SCHEME_BITS)]
        for batch in batches:
            rows = []
            for first, scheme, node, sketch, other in zip(*(c.to_pylist() for c in batch.columns)):
                low, high = sizes[scheme]
                bits, allowed = sketch_bits(low), allowed_difference(high + 100 * high // percent, percent)
                apart = int(np.bitwise_count(folded(sketch, bits) ^ folded(other, bits)).sum())
                rows.append((first, scheme, node, apart <= (RADIUS + 1) * allowed, apart > RADIUS * allowed))
            yield rows_to_batch(rows, schema)

    others = sketches.select(F.col("node").alias("first"), F.col("sketch").alias("other"))
    joined = pairs.join(sketches, "node").join(others, "first").select("first", "scheme", "node", "sketch", "other")
    return joined.mapInArrow(measure, "first long, scheme int, node long, near boolean, far boolean")


def shared_entries(entries: DataFrame) -> DataFrame:
    """``entry``, ``scheme``, ``first`` and ``node`` for each set that is not the first one of its entry.

    Entries pass in order, so they are dealt out and sorted once, and a common one takes no more memory than a rare one.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            entry, node = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.r_[True, entry[1:] != entry[:-1]])
            firsts = node[starts]
            if entry[0] == last:
                firsts[0] = first
            last, first = entry[-1], firsts[-1]
            of_entry = np.repeat(firsts, np.diff(np.r_[starts, len(entry)]))
            more = node != of_entry
            found = [entry[more], (entry[more] & SCHEME_BITS).astype(np.int32), of_entry[more], node[more]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, found)], names=["entry", "scheme", "first", "node"])

    dealt = entries.select("entry", "node").repartition("entry").sortWithinPartitions("entry", "node")
    return dealt.mapInArrow(follow, "entry long, scheme int, first long, node long")


def comparison_groups(entries: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``grp`` and ``node``: groups in which every two sets that may be linked meet at least once.

    Sets near the first one of their entry are grouped under it, so sets that
    share many entries are compared a few times, not once for each. The others
    stay grouped by entry.
    """
    shared = materialize(shared_entries(entries))
    measured = materialize(_distances(shared.select("first", "scheme", "node").distinct(), sketches, percent))
    near = measured.filter("near").select(F.col("first").alias("grp"), "node").distinct()
    around = near.unionByName(near.select("grp", F.col("grp").alias("node")).distinct())
    far = measured.filter("far").select("first", "scheme", "node")
    left = shared.join(far, ["first", "scheme", "node"]).select(F.col("entry").alias("grp"), "node").distinct()
    return around.unionByName(left)


def shingles_of(docs: DataFrame, sets: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and ``shingles`` for the given sets, each from one document that has it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text, size).tobytes() for text in utf8(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["node", "shingles"])

    source = sets.join(nodes.select("node"), "node").groupBy("node").agg(F.max(F.struct("doc_id", "text_hash")).alias("s"))
    source = source.select("node", F.col("s.doc_id").alias("source_id"), F.col("s.text_hash").alias("source_hash"))
    hashed = keyed_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("source_id")) & (F.col("text_hash") == F.col("source_hash"))
    return hashed.join(source, same).select("node", "text").mapInArrow(read, "node long, shingles binary")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` of their union; ``component_id`` is the smallest id that
    links lead to. Texts that are null or have no words have no shingles and
    stay alone. Repeated rows give a row each and are linked; a null id never
    is a component's smallest unless it has no other. An empty table gives an
    empty result; other columns are ignored. Shingles and sets are told apart
    by 64-bit hashes.
    """
    sets = materialize(set_table(docs, size))
    sketches = materialize(sets.filter("sketch IS NOT NULL").select("node", "n", "sketch").dropDuplicates(["node"]))
    groups = materialize(comparison_groups(entry_table(docs, size, percent), sketches, percent))
    possible = connected_components(sketch_links(groups, sketches, percent)).withColumnRenamed("component", "grp")
    links = exact_links(possible, materialize(shingles_of(docs, sets, possible, size)), percent)
    labelled = sets.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.filter("node IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates, with all their columns: the smallest id of a component stays.

    Whole rows that are repeated stay or go together; remove exact copies first.
    """
    dropped = near_duplicates(docs, size, percent).filter("component_id <> doc_id OR doc_id IS NULL AND component_id IS NOT NULL")
    names = {c: free_name(docs, f"dropped_{c}") for c in ("doc_id", "text_hash")}
    dropped = dropped.select(*(F.col(c).alias(n) for c, n in names.items())).distinct()
    same = docs["doc_id"].eqNullSafe(F.col(names["doc_id"])) & (F.xxhash64(docs["text"]) == F.col(names["text_hash"]))
    return docs.join(dropped, same, "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by 85 percent or more."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return near_duplicates(docs, size=4, percent=85).drop("text_hash")
