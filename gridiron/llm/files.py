"""Shared storage for the operators: scratch tables, and binary files that
tasks write and read themselves.

Everything lies below the folder the session names in
``spark.checkpoint.dir``, which every executor can reach. Each call gets a
folder of its own, so reruns and retried tasks never meet.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from gridiron.session import work_path


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path nobody has used yet, as a URI or a plain path."""
    return work_path(spark, "llm", f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back. Cuts the lineage: lost
    executors cost no recomputation, and every reader sees the same rows."""
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain path, and the path within it."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri if "://" in uri else uri.replace("file:", "file://", 1))


def create(uri: str):
    """An output stream to a new file; missing folders are made."""
    system, path = filesystem(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


def open_random(uri: str):
    """A file to read by ranges."""
    system, path = filesystem(uri)
    return system.open_input_file(path)
