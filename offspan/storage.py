"""Helpers for tables, small files and scratch space on the cluster's shared file system.

Paths are plain strings in any Hadoop-supported scheme. Lineage is only ever truncated by writing a table here,
so data lost with an executor can always be recomputed or reread.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCRATCH_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The library's folder under ``spark.checkpoint.dir``. Only a local session may leave that setting unset."""
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SCRATCH_SETTING} to a folder that every executor can reach"
        )
    return f"{(root or _get_local_root()).rstrip('/')}/offspan"


@cache
def _get_local_root() -> str:
    return "file://" + tempfile.mkdtemp(prefix="offspan-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch folder path."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch folder path and delete the folder on exit."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        remove_own(spark, folder)


@contextmanager
def journal_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique folder path under ``parent``. Delete it on success and keep it for recovery on failure."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    yield folder
    remove_own(spark, folder)


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only for paths the caller created in the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: Any
) -> DataFrame:
    """Write a new Parquet table and read it back from ``path``. Fails if the path already exists."""
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def read_table(
    spark: SparkSession, path: str, schema: StructType | str, format: str = "parquet"
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if exists(spark, path):
        return spark.read.schema(schema).format(format).load(path)
    return create_local_dataframe(spark, [], schema)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table so that later passes read the same data without recomputing it."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def temporary_table(
    rows: DataFrame, partition_by: Sequence[str] = (), **options: Any
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit.

    Prefer this to caching after a shuffle, as caching prevents Spark from adaptively sizing shuffle partitions.
    """
    with temporary_folder(rows.sparkSession, "staged") as folder:
        yield write_table(rows, folder, partition_by, **options)


def create_local_dataframe(
    spark: SparkSession,
    rows: Sequence[Sequence] | Mapping[str, Any],
    schema: StructType | str,
) -> DataFrame:
    """Create a small DataFrame from a list of tuples or a mapping of column names to values."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not isinstance(rows, Mapping):
        rows = {
            name: [row[index] for row in rows]
            for index, name in enumerate(schema.names)
        }
    return spark.createDataFrame(
        pa.table({name: rows[name] for name in schema.names}), schema
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for readers that do not know the cluster's default file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a hidden temporary path and rename it, so that readers do not see a partial write."""
    folder, _, name = path.rpartition("/")
    fs, temp_path = _resolve_hadoop_path(spark, f"{folder}/.{name}.partial")
    _, target_path = _resolve_hadoop_path(spark, path)
    # Not every file system can rename onto an existing file, so overwrite in place. This only happens on a rerun step.
    target_exists = fs.exists(target_path)
    stream = fs.create(target_path if target_exists else temp_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not target_exists and not fs.rename(temp_path, target_path):
        raise OSError(f"Could not publish {path}")


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize a model-sized table to Parquet, so ``write_bytes`` can store it without the latency of a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    return buffer.getvalue().to_pybytes()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
