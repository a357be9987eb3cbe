"""Small helpers on DataFrames and Arrow batches shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

DOC_COLUMNS = ("doc_id", "text")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, whatever else the table holds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def keyed_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` alone; a null role or text counts as empty."""
    words = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    return conversations.select(*(F.col(c).cast("long").alias(c) for c in ("conv_id", "turn")), *words)


def turn_digest() -> Column:
    """A digest of ``role`` and ``text``, which are not null."""
    return F.unhex(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256))


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table does not use yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A text column as UTF-8 bytes; null counts as empty."""
    values = batch.column(batch.schema.get_field_index(column))
    return [v or b"" for v in values.cast(pa.binary()).to_pylist()]


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A text column as strings; null counts as empty."""
    return [v or "" for v in batch.column(batch.schema.get_field_index(column)).to_pylist()]


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([] for _ in schema)
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def replace_column(batch: pa.RecordBatch, column: str, values: list) -> pa.RecordBatch:
    at = batch.schema.get_field_index(column)
    arrays = list(batch.columns)
    arrays[at] = pa.array(values, type=batch.schema.field(at).type)
    return pa.RecordBatch.from_arrays(arrays, schema=batch.schema)


def digest_runs(pieces: DataFrame, separator: str) -> DataFrame:
    """SHA-256 (``sha256``, lower-case hex) of each key's pieces, joined by a separator.

    The first column is the key, the second the piece. A key's rows must lie in
    one partition, next to each other and in order. They are read as a stream,
    so their number doesn't matter to memory.
    """
    key, piece = pieces.schema.fields
    schema = pa.schema([(key.name, to_arrow_type(key.dataType)), ("sha256", pa.string())])
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for name, part in zip(batch.column(0).to_pylist(), utf8(batch, piece.name)):
                if state is not None and name == current:
                    state.update(between + part)
                    continue
                if state is not None:
                    done.append((current, state.hexdigest()))
                current, state = name, sha256(part)
            yield rows_to_batch(done, schema)
        if state is not None:
            yield rows_to_batch([(current, state.hexdigest())], schema)

    return pieces.mapInArrow(digest, f"{key.name} {key.dataType.simpleString()}, sha256 string")
