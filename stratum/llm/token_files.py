"""Token ids of a corpus in binary files, one wavelet matrix for each shard.

Documents are dealt to partitions by ranges of their id, so file order is id
order. Each task writes shards of a bounded number of tokens to the shared
folder and lists them; only listed files are read, so what a lost or repeated
task left behind does no harm.

File format: length of the index (8 bytes, little-endian), the index (zlib:
rows of document id, id present, number of tokens, 8 bytes each), then the
wavelet matrix of all the shard's token ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.frames import keyed_texts, rows_to_batch, texts
from stratum.llm.tokens import WordTokens, read_vocabulary, vocabulary_path
from stratum.llm.wavelet import WaveletMatrix
from stratum.sources.io import materialize, read_table, shared_dir

END = 1
TOKEN_BITS = 16
SHARD_TOKENS = 1 << 22
LISTED = pa.schema([("file", pa.string()), ("part", pa.int32()), ("first", pa.int64()), ("tokens", pa.int64())])


def pack_shard(documents: list[tuple[int | None, bytes]], bits: int = TOKEN_BITS) -> bytes:
    """A shard file from document ids and their token ids (little-endian, 32 bits)."""
    index = np.array([(i or 0, i is not None, len(ids) // 4) for i, ids in documents], dtype="<i8")
    packed = zlib.compress(index.tobytes(), 1)
    tokens = np.frombuffer(b"".join(ids for _, ids in documents), dtype="<u4")
    if len(tokens) and int(tokens.max()) >> bits:
        raise ValueError(f"a token id needs more than {bits} bits")
    matrix = WaveletMatrix.build(tokens.astype(np.uint16 if bits <= 16 else np.uint32), bits)
    return len(packed).to_bytes(8, "little") + packed + matrix.to_bytes()


def open_shard(data: bytes) -> tuple[list[tuple[int | None, int]], WaveletMatrix]:
    """The documents of a shard file (id, number of tokens) and its wavelet matrix."""
    size = int.from_bytes(data[:8], "little")
    index = np.frombuffer(zlib.decompress(data[8 : 8 + size]), dtype="<i8").reshape(-1, 3)
    return [(i if known else None, n) for i, known, n in index.tolist()], WaveletMatrix.from_bytes(data[8 + size :])


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end: int = END, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write the shards to ``folder`` (a URI that all executors reach) and list them.

    One row for each file: its name, partition, first token within the
    partition, and number of tokens.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        context = TaskContext.get()
        part, attempt = context.partitionId(), context.taskAttemptId()
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        tokens, last = WordTokens(vocabulary), end.to_bytes(4, "little")
        waiting, size, listed, first = [], 0, [], 0

        def flush() -> None:
            nonlocal waiting, size, first
            name = f"part-{part:05d}-{len(listed):05d}-{attempt}.wvm"
            with files.open_output_stream(f"{path}/{name}") as out:
                out.write(pack_shard(waiting))
            listed.append((name, part, first, size))
            waiting, size, first = [], 0, first + size

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch)):
                ids = tokens.encode(text) + last
                waiting.append((doc_id, ids))
                size += len(ids) // 4
                if size >= shard_tokens:
                    flush()
        if waiting:
            flush()
        yield rows_to_batch(listed, LISTED)

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed_texts(docs).repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, "file string, part int, first long, tokens long"))


def read_token_files(spark: SparkSession, folder: str, listed: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the listed files.

    ``start`` counts the tokens of all documents before it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "n_tokens", "ids_crc32")])
        for batch in batches:
            for start, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                documents, matrix = open_shard(content.as_py())
                ids, at, rows = matrix.values().astype("<u4").tobytes(), 0, []
                for doc_id, n in documents:
                    rows.append((doc_id, start + at, n, zlib.crc32(ids[4 * at : 4 * (at + n)])))
                    at += n
                yield rows_to_batch(rows, schema)

    totals, before = {}, 0
    for part, tokens in sorted(listed.groupBy("part").agg(F.sum("tokens")).collect()):  # a row for each partition
        totals[part], before = before, before + tokens
    offsets = spark.createDataFrame(list(totals.items()) or [(0, 0)], "part int, before long")
    placed = listed.join(F.broadcast(offsets), "part").select("file", (F.col("before") + F.col("first")).alias("start"))
    files = spark.read.format("binaryFile").load(folder).withColumn("file", F.substring_index("path", "/", -1))
    return files.join(placed, "file").select("start", "content").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def store_tokens(docs: DataFrame, vocabulary: str, end: int = END) -> DataFrame:
    """Write the corpus to token files in the shared folder and return each document's place, as read from them.

    A null or empty text is its end id alone. Null ids come first; rows with
    equal ids lie side by side in either order. An empty table gives an empty
    result; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/tokens/{uuid.uuid4().hex}"
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    listed = write_token_files(docs, vocabulary, folder, end)
    if listed.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read_token_files(spark, folder, listed)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token places and checksums of all ``documents``, read back from their files."""
    vocabulary = read_vocabulary(vocabulary_file or vocabulary_path())
    return store_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]), vocabulary)
