"""Sampled subword segmentation that is reproducible and lossless.

All ways to cut a word into pieces form a lattice. A forward pass sums up the
weight of every way to reach each place; a backward pass then draws one way, in
proportion to its weight, from the end to the start. Pieces never reach across
a word's start, so the forward pass is done once for each different word. Both
passes take each step for all words of many documents at the same time. Each
draw is a hash of the document's id and the place of the word, so a document is
always cut the same way, whatever is read with it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratum.llm.frames import keyed_texts, texts
from stratum.llm.tokens import vocabulary_path
from stratum.sources.io import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Stands for a mark that the text itself contains; no text can hold it.
WRITTEN_SPACE_MARK = "\ud800"
#: Keeps words apart while they are searched for pieces; no text can hold it either.
APART = "\ud801"
#: How much a piece's place in the vocabulary counts; smaller values sample more evenly.
SHARPNESS = 0.0005
#: What each further piece costs, so that cuts into few pieces are likelier.
PIECE_COST = 4.0
#: Documents that are cut together.
TOGETHER = 1024
STEP_HASH = np.uint64(0x9E3779B97F4A7C15)


class PieceTrie:
    """Finds all pieces in a text, from every place at the same time."""

    def __init__(self, pieces: dict[str, int]):
        kinds = {char: k for k, char in enumerate(sorted(set().union(*pieces)), 1)}
        self.size = len(kinds) + 1
        self.kinds = np.zeros(0x110000, dtype=np.int64)  # 0: in no piece
        self.kinds[[*map(ord, kinds)]] = [*kinds.values()]
        steps: dict[int, int] = {}
        ends = {}
        for piece, number in pieces.items():
            node = 0
            for char in piece:
                node = steps.setdefault(node * self.size + kinds[char], len(steps) + 1)
            ends[node] = number
        keys = sorted(steps)
        self.keys, self.nodes = np.array([*keys, -1]), np.array([*map(steps.__getitem__, keys), 0])
        self.piece = np.full(len(steps) + 1, -1)
        self.piece[[*ends]] = [*ends.values()]

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The place where each piece ends, in order, and its number; the longest comes first."""
        kinds = self.kinds[np.frombuffer(text.encode("utf-32-le", "surrogatepass") + bytes(4), dtype=np.uint32)]
        last, node, found = np.arange(len(text)), np.zeros(len(text), dtype=np.int64), []
        while len(last):
            keys = node * self.size + kinds[last]
            step = np.searchsorted(self.keys[:-1], keys)
            going_on = self.keys[step] == keys
            last, node = last[going_on], self.nodes[step[going_on]]
            ends = np.flatnonzero(self.piece[node] >= 0)
            found.append((last[ends], self.piece[node[ends]]))
            last = last + 1
        counts = np.zeros(len(text), dtype=np.int64)
        for at, _ in found:
            counts[at] += 1
        free, numbers = np.cumsum(counts) - counts, np.zeros(counts.sum(), dtype=np.int64)
        for at, piece in reversed(found):
            numbers[free[at]] = piece
            free[at] += 1
        return np.repeat(np.arange(len(text)), counts), numbers


def spread(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceLattice(dict):
    """The lattices of all words met, as one table of steps; for each word, the place where it ends.

    Places are numbered through all words. A step ends at a place, and ``bounds``
    holds that place's number plus the share of its ways that end with this step
    or an earlier one, so a number drawn between a place and the next one belongs
    to the first step with a larger bound. ``first`` is each place's first step.
    ``back`` is where the step starts, or -1 at the start of the word. The table
    is emptied when it has ``limit`` places.
    """

    def __init__(self, model: bytes, limit: int = 2_000_000):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        processor = SentencePieceProcessor(model_proto=model)
        self.limit, self.vocabulary = limit, processor.get_piece_size()
        self.bytes: dict[int, int] = {}
        #: Numbers of characters that are spelt as bytes, and the ids of every number.
        self.spellings: dict[str, int] = {}
        self.ids: list[tuple[int, ...]] = [(i,) for i in range(self.vocabulary)]
        self.texts: dict[int, bytes] = {}
        self.lengths, self.weights = np.ones(self.vocabulary, dtype=np.int64), np.full(self.vocabulary, -PIECE_COST)
        self.pieces: dict[str, int] = {}
        for i in range(self.vocabulary):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece[3:5], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i)) and SPACE not in piece[1:]:
                self.pieces[piece] = i
                self.texts[i] = piece.replace(SPACE, " ").encode()
                self.lengths[i] = len(piece)
                self.weights[i] = max(SHARPNESS * processor.get_score(i), -20.0) - PIECE_COST
        self.trie = PieceTrie(self.pieces)
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.places = self.steps = 0
        self.bounds, self.back, self.piece, self.first = np.zeros(1024), *(np.zeros(1024, dtype=np.int32) for _ in range(3))

    def learn(self, words: Sequence[str]) -> None:
        """The forward pass: the weight of all ways to each place of new words, and the share of each last step."""
        if not words:
            return
        text = APART + APART.join(words)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts = np.repeat(ends - sizes, sizes + 1)  # of the word, for every place
        at, piece = self.trie.find(text)
        reached = np.zeros(len(text), dtype=bool)
        reached[at] = reached[ends - sizes] = True
        if not reached.all():
            spelt = np.flatnonzero(~reached)
            here = np.searchsorted(at, spelt)
            at, piece = np.insert(at, here, spelt), np.insert(piece, here, [self._spelling(text[k]) for k in spelt])
        known = np.minimum(piece, self.vocabulary)
        back = at - np.append(self.lengths, 1)[known]
        ways = np.append(self.weights, -PIECE_COST)[known]  # logarithms, as long words have tiny weights
        total = np.zeros(len(text))
        depth = at - starts[at]
        depth = depth.astype(np.min_scalar_type(depth.max()))  # small numbers are sorted faster
        order = np.argsort(depth, kind="stable")
        for some in np.split(order, np.cumsum(np.bincount(depth))[:-1]):
            ways[some] += total[back[some]]
            first = np.flatnonzero(np.diff(at[some], prepend=-1))
            most = np.maximum.reduceat(ways[some], first)
            spread_out = np.exp(ways[some] - np.repeat(most, np.diff(first, append=len(some))))
            total[at[some][first]] = most + np.log(np.add.reduceat(spread_out, first))
        shares = np.cumsum(np.exp(ways - total[at]))
        first = np.flatnonzero(np.diff(at, prepend=-1))
        before = np.concatenate([[0.0], shares])[first]
        bounds = self.places + at + np.minimum(shares - np.repeat(before, np.diff(first, append=len(at))), 1.0)
        bounds[np.append(first[1:], len(at)) - 1] = self.places + at[first] + 1
        firsts = self.steps + np.searchsorted(at, np.arange(len(text)))
        self.first = _appended(self.first, self.places, firsts)
        for name, new in (("bounds", bounds), ("back", np.where(back == starts[at], -1, self.places + back)), ("piece", piece)):
            setattr(self, name, _appended(getattr(self, name), self.steps, new))
        self.steps += len(at)
        self.update(zip(words, (self.places + ends).tolist()))
        self.places += len(text)

    def _spelling(self, char: str) -> int:
        """Number of a character that no piece ends with, which is written as its bytes."""
        char = SPACE if char == WRITTEN_SPACE_MARK else char
        if char not in self.spellings:
            self.spellings[char] = len(self.ids)
            self.ids.append(tuple(self.bytes[b] for b in char.encode()))
        return self.spellings[char]

    def sample(self, documents: Sequence[str], keys: Sequence[str]) -> list[np.ndarray]:
        """Piece ids of each text, one of its segmentations drawn by its weight and fixed by its key."""
        if self.places > self.limit:
            self.clear()
        words = [words_of(text.replace(SPACE, WRITTEN_SPACE_MARK)) for text in documents]
        self.learn([w for w in dict.fromkeys(chain.from_iterable(words)) if w not in self])
        counts = np.array([len(some) for some in words])
        at = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=counts.sum())
        seeds = np.array([int.from_bytes(blake2b(key.encode(), digest_size=8).digest()) for key in keys], dtype=np.uint64)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        state = spread(np.repeat(seeds, counts) + nth.astype(np.uint64) * STEP_HASH)
        active, rounds, taken = np.arange(len(at)), [], np.zeros(len(at), dtype=np.int64)
        while len(active):
            state = spread(state + STEP_HASH)
            step = self._step(at, at + (state >> np.uint64(11)) * 2.0**-53)
            rounds.append((active, self.piece[step]))
            taken[active] += 1
            back = self.back[step]
            going_on = np.flatnonzero(back >= 0)
            active, at, state = active[going_on], back[going_on], state[going_on]
        # Steps were taken from each word's end, so the last one comes first.
        ends = np.cumsum(taken)
        found = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
        for k, (some, pieces) in enumerate(rounds):
            found[ends[some] - 1 - k] = pieces
        cuts = np.concatenate([[0], ends])[np.cumsum(counts)]
        return [self._ids(part) for part in np.split(found, cuts[:-1])]

    def _step(self, at: np.ndarray, drawn: np.ndarray) -> np.ndarray:
        """The step that each drawn number belongs to."""
        step = self.first[at]
        beyond = np.flatnonzero(self.bounds[step] <= drawn)
        while len(beyond):
            step[beyond] += 1
            beyond = beyond[self.bounds[step[beyond]] <= drawn[beyond]]
        return step

    def _ids(self, pieces: np.ndarray) -> np.ndarray:
        if len(pieces) and pieces.max() >= self.vocabulary:  # a character is spelt as bytes
            return np.array([i for p in pieces.tolist() for i in self.ids[p]], dtype=np.int32)
        return pieces.astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode()


def _appended(table: np.ndarray, size: int, new: np.ndarray) -> np.ndarray:
    """The table with new values after its first ``size`` ones, and room for more."""
    end = size + len(new)
    if end > len(table):
        table = np.concatenate([table[:size], np.zeros(2 * end - size, dtype=table.dtype)])
    table[size:end] = new
    return table


def words_of(text: str) -> list[str]:
    """The text cut before each space, a word's own space written as a piece's start mark."""
    first, *rest = text.split(" ")
    return [first, *(SPACE + word for word in rest)] if first else [SPACE + word for word in rest]


def sample_pieces(docs: DataFrame, model: bytes, seed: int = 0) -> DataFrame:
    """``doc_id``, sampled piece ``ids``, ``n_pieces``, ``ids_crc32``, and whether decoding gives the text back.

    A null text counts as empty and has no pieces. A document without an id is
    seeded by its text; repeated rows are cut alike; an empty table gives an
    empty result; other columns are ignored.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(model)
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                documents = texts(part)
                keys = [i if i is not None else crc32(text.encode()) for i, text in zip(part.column(0).to_pylist(), documents)]
                found = lattice.sample(documents, [f"{seed}:{key}" for key in keys])
                sizes = [len(ids) for ids in found]
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                sums = [crc32(ids.astype("<u4").tobytes()) for ids in found]
                exact = [lattice.decode(ids) == text for ids, text in zip(found, documents)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found))), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(exact, pa.bool_())],
                    names=["doc_id", "ids", "n_pieces", "ids_crc32", "lossless"],
                )

    return keyed_texts(docs).mapInArrow(sample, "doc_id long, ids array<int>, n_pieces long, ids_crc32 long, lossless boolean")


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Sampled pieces of every text of ``documents``."""
    with open(model_file or vocabulary_path(name=MODEL), "rb") as file:
        model = file.read()
    return sample_pieces(read_table(spark, data_dir, "documents", ["doc_id", "text"]), model)
