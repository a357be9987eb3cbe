"""Secret scan: known credential patterns, and strings too random to be words.

Long unbroken strings are read with a sliding window. The window's character
counts are updated one character at a time, and with them its Shannon entropy.
A window counts as random if its entropy reaches the bar of its character
class: hexadecimal, digits with letters of one case, or with both. Strings on
an allow list, such as checksums of public files, are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import sha256
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratum.llm.frames import keyed_texts, replace_column, rows_to_batch, utf8
from stratum.sources.io import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_ASSIGN, MIN_ACCESS, MIN_HEX = 6, 20, 24
HEX_RUN = bytes(b"x"[0] if chr(c) in "0123456789abcdef" else 32 for c in range(256))

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
CANDIDATE_RUN = bytes(b"x"[0] if CANDIDATE.fullmatch(chr(c) * 20) else 32 for c in range(256))
WIDTH = 20
#: Bits a character that a window of each class must reach; the most that 20 characters can have is 4.32.
#: About 99 of 100 random strings of 20 letters and digits of one case reach theirs.
BARS = {"hex": 3.1, "upper": 3.4, "lower": 3.4, "mixed": 3.8}
#: Strings that look random but are public: checksums named as such, nil and example identifiers.
ALLOWED = (r"(?i)sha(1|256|384|512)[-_=]", r"(?i)example", r"^[0-9-]+$", r"^(.)\1+$")

SPANS = pa.schema(
    [("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS), ("base_sha256", pa.string()), ("spans", pa.string())]
)
Span = tuple[int, str, int]


def pattern_spans(text: str, raw: bytes) -> list[Span]:
    """Start, kind and end of every credential that a known pattern finds."""
    spans = []
    lower = raw.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGN]
    if b"AKIA" in raw:
        spans += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    if b"x" * MIN_HEX in raw.translate(HEX_RUN):
        spans += [(m.start(), "hex", m.end()) for m in HEX.finditer(text) if len(m[0]) >= MIN_HEX]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def char_class(c: str) -> str:
    if c.isdigit():
        return "digit"
    if c.islower():
        return "lower_hex" if c <= "f" else "lower"
    if c.isupper():
        return "upper_hex" if c <= "F" else "upper"
    return "sign"


def random_looking(word: str, width: int = WIDTH, bars: dict[str, float] = BARS) -> bool:
    """Whether some window of the word is as random as its character class demands.

    Entropy of a window of w characters is log2(w) minus the sum of n log2(n) / w
    over its character counts n, so each step changes two terms only. Signs join
    words into names, so with them only a mix of both cases counts.
    """
    weight = [n * log2(n) if n else 0.0 for n in range(width + 1)]
    chars: dict[str, int] = {}
    classes = dict.fromkeys(("digit", "lower_hex", "lower", "upper_hex", "upper", "sign"), 0)
    total = 0.0
    for i, c in enumerate(word):
        if i >= width:
            old = word[i - width]
            total += weight[chars[old] - 1] - weight[chars[old]]
            chars[old] -= 1
            classes[char_class(old)] -= 1
        n = chars.get(c, 0)
        chars[c] = n + 1
        total += weight[n + 1] - weight[n]
        classes[char_class(c)] += 1
        if i >= width - 1 and classes["digit"]:
            lower, upper = classes["lower_hex"] + classes["lower"], classes["upper_hex"] + classes["upper"]
            if not lower + upper:
                continue
            if not classes["lower"] + classes["upper"] + classes["sign"]:
                bar = bars["hex"]
            elif lower and upper:
                bar = bars["mixed"]
            elif classes["sign"]:
                continue
            else:
                bar = bars["lower" if lower else "upper"]
            if log2(width) - total / width >= bar:
                return True
    return False


def entropy_spans(text: str, raw: bytes, taken: Sequence[Span], allowed: Sequence[re.Pattern]) -> list[Span]:
    """Random-looking strings that the spans already found, in order of their starts, don't cover in full."""
    if b"x" * WIDTH not in raw.translate(CANDIDATE_RUN):
        return []
    spans, covered, i = [], 0, 0
    for m in CANDIDATE.finditer(text):
        word = m[0]
        while i < len(taken) and taken[i][0] <= max(covered, m.start()):
            covered = max(covered, taken[i][2])
            i += 1
        if covered < m.end() and any(map(str.isdigit, word)) and not any(a.search(word) for a in allowed) and random_looking(word):
            spans.append((m.start(), "entropy", m.end()))
    return spans


def scan(raw: bytes, allowed: Sequence[re.Pattern]) -> tuple[list[Span], list[Span]]:
    """Spans found by pattern, and spans added for their entropy, in characters of the text."""
    text = raw.decode("utf-8", "replace")
    known = pattern_spans(text, raw)
    return known, entropy_spans(text, raw, known, allowed)


def _joined(spans: Sequence[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, allow: Sequence[str] = ALLOWED) -> DataFrame:
    """One row for each document with the counts and places of its secrets.

    ``allow`` lists patterns of strings that entropy alone must not report. A
    null text counts as empty and has no spans; repeated rows and null ids give
    a row each; an empty table gives an empty result; other columns are ignored.
    """
    allowed = [re.compile(a) for a in allow]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, raw in zip(batch.column(0).to_pylist(), utf8(batch)):
                known, added = scan(raw, allowed)
                kinds = [k for _, k, _ in known]
                digest = sha256(_joined(known).encode()).hexdigest()
                rows.append((doc_id, *map(kinds.count, KINDS), digest, _joined(sorted(known + added, key=_place))))
            yield rows_to_batch(rows, SPANS)

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return keyed_texts(docs).mapInArrow(find, f"doc_id long, {counts}, base_sha256 string, spans string")


def _place(span: Span) -> tuple[int, int]:
    return span[0], (*KINDS, "entropy").index(span[1])


def mask(text: str, spans: Sequence[Span], sign: str = "[SECRET]") -> str:
    """The text with each span, or run of overlapping spans, replaced."""
    parts, at = [], 0
    for start, _, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], sign]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame, allow: Sequence[str] = ALLOWED) -> DataFrame:
    """The same documents with every secret masked; texts without one are unchanged, null stays null.

    ``n_chars``, where the table has it, follows the length of a changed text.
    """
    allowed = [re.compile(a) for a in allow]
    counted = "n_chars" in docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(batch.schema.get_field_index("text")).to_pylist()
            lengths = batch.column(batch.schema.get_field_index("n_chars")).to_pylist() if counted else []
            changed = False
            for i, raw in enumerate(utf8(batch)):
                known, added = scan(raw, allowed)
                if known or added:
                    values[i], changed = mask(values[i], known + added), True
                    if counted and lengths[i] is not None:
                        lengths[i] = len(values[i])
            if changed:
                batch = replace_column(batch, "text", values)
                batch = replace_column(batch, "n_chars", lengths) if counted else batch
            yield batch

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every text of the ``documents`` table."""
    return find_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
