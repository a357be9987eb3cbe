"""Result tables of streaming jobs: each micro-batch adds its rows as plain Parquet under its number.

A batch that runs again after a failure finds its folder complete and leaves
it, so nothing counts twice. Readers pick the rows that hold, for instance the
newest of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.io import _fs, write_parquet

#: Folders of complete batches; those still being written have longer names.
COMPLETE = "batch=" + "[0-9]" * 12


def batch_path(table_dir: str, number: int) -> str:
    return f"{table_dir.rstrip('/')}/batch={number:012d}"


def is_written(spark: SparkSession, table_dir: str, number: int) -> bool:
    fs, path = _fs(spark, batch_path(table_dir, number))
    return fs.exists(path)


def add_batch(rows: DataFrame, number: int, table_dir: str) -> None:
    if not is_written(rows.sparkSession, table_dir, number):
        write_parquet(rows, batch_path(table_dir, number))


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Rows of all complete batches, with their ``batch`` number."""
    fs, pattern = _fs(spark, f"{table_dir.rstrip('/')}/{COMPLETE}")
    if not fs.globStatus(pattern):
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.option("basePath", table_dir).schema(f"{schema}, batch long").parquet(pattern.toString())
