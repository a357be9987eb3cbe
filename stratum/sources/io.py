"""Scans and sinks.

Reads are projected so Catalyst prunes columns into the Parquet scan. Writes
go to a staging folder beside the target and are renamed into place only
after the write has completed, so readers never see half-written output.
An earlier output at the target is moved aside (never deleted) under a
``.previous-<run>`` name.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


class MissingColumnError(ValueError):
    """A required column is absent from a source table."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Projected Parquet read; a missing path or column raises."""
    df = spark.read.parquet(path)
    if columns is not None:
        require_columns(df, columns, source=path)
        df = df.select(*columns)
    return df


#: Stands for no value while CSV is parsed, so that an empty string stays one; no text file holds it.
NO_VALUE = "\x00"
BROKEN_LINE = "broken_line"


def scan_csv(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """The listed columns of header CSV files, under lower-case names, and ``broken_line``.

    Values are kept as they are: spaces, doubled quotes, backslashes and line
    breaks inside quotes. An empty field is NULL, a quoted empty one an empty
    string. Columns are found by name, in any case and order; an absent one
    raises. A line with too few or too many fields, or without a number where
    ``types`` asks for one, comes as ``broken_line`` with its text. Because values
    may hold line breaks, one task reads a whole file: deliver large exports in
    many files.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", NO_VALUE)
    header = reader.option("inferSchema", False).csv(path).columns
    names = {c.lower(): c for c in header}
    missing = [c for c in types if c.lower() not in names]
    if missing:
        raise MissingColumnError(f"{path} lacks required column(s): {', '.join(missing)}")
    kinds = {names[c.lower()]: kind for c, kind in types.items()}
    fields = ", ".join(f"`{c}` {kinds.get(c, 'string')}" for c in header)
    lines = (
        reader.option("columnNameOfCorruptRecord", BROKEN_LINE).option("enforceSchema", False)
        .schema(f"{fields}, {BROKEN_LINE} string").csv(path)
    )
    return lines.select(*(F.col(f"`{names[c.lower()]}`").alias(c.lower()) for c in types), BROKEN_LINE)


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One raw table by name from a folder of ``<name>.parquet`` files."""
    return scan_parquet(spark, table_path(data_dir, name), columns)


def require_columns(df: DataFrame, columns: Sequence[str], source: str = "table") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{source} lacks required column(s): {', '.join(missing)}")


def nan_as_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Floating columns: NaN becomes NULL (both mean 'no value' in survey exports)."""
    targets = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in targets})


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _publish(spark: SparkSession, staging: str, target: str, run_id: str) -> None:
    fs, tpath = _fs(spark, target)
    _, spath = _fs(spark, staging)
    previous = None
    if fs.exists(tpath):
        previous = spark._jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}.previous-{run_id}")
        if not fs.rename(tpath, previous):
            raise OSError(f"could not move earlier output aside: {target}")
    parent = tpath.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(spath, tpath):
        if previous is not None:
            fs.rename(previous, tpath)
        raise OSError(f"could not publish {staging} to {target}")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> str:
    """Write Parquet to a staging folder, then rename it over the target."""
    run_id = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{run_id}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    _publish(df.sparkSession, staging, path, run_id)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Header CSV, staged like ``write_parquet``; ``single_file`` is for small result tables."""
    run_id = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{run_id}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).csv(staging)
    _publish(df.sparkSession, staging, path, run_id)
    return path


def write_by_wave(df: DataFrame, path: str, wave_col: str = "wave") -> str:
    """One Parquet partition folder per wave, so wave filters prune files."""
    return write_parquet(df, path, partition_by=[wave_col])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    When the session has none, a folder of this application on the default
    Hadoop file system is used and set for the session, so that every executor
    reads what any other one wrote.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        fs, path = _fs(spark, f"/tmp/stratum/{spark.sparkContext.applicationId}")
        configured = fs.makeQualified(path).toString()
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write a derived table once to the shared folder and read it back.

    Used where a job reads the same derived table in several passes: the
    table is computed once, its lineage is cut, and the written copy
    survives executor loss.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
