"""Commit records for attempt-unique output folders.

A job that may be retried writes each attempt to a new folder ``<key col>=<key>/attempt=<id>``
and never overwrites or deletes an earlier attempt. An attempt becomes visible only when a
commit row names it, and readers keep only committed attempts (a semi-join), so a crashed
attempt's files are never read and a retry never needs to remove them.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "key string, attempt string, committed_at timestamp"


def new_attempt() -> str:
    return "a" + uuid.uuid4().hex


def local_folder(path: str) -> str | None:
    """The local file-system path of ``path``, or None for other file systems."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path if path.startswith("/") else None


def ensure_folder(spark: SparkSession, path: str, schema) -> None:
    """Create ``path`` when missing: directly on a local file system, elsewhere with an
    empty append (which only writes a marker file)."""
    local = local_folder(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
        return
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def put_file(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Write a small file that readers see whole or not at all: it gets its name at the end."""
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    hidden, final = Path(f"{folder}/.{name}"), Path(f"{folder}/{name}")
    files = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(hidden)
    out.write(bytearray(content))
    out.close()
    if not files.rename(hidden, final):
        raise OSError(f"could not write {folder}/{name}")


class CommitLog:
    """Commit rows (key, attempt) kept as a small Parquet table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        ensure_folder(spark, self.path, COMMITS)

    def table(self) -> DataFrame:
        return self.spark.read.schema(COMMITS).parquet(self.path)

    def committed(self, key: str) -> str | None:
        row = self.table().where(F.col("key") == key).limit(1).collect()
        return row[0]["attempt"] if row else None

    def commit(self, key: str, attempt: str) -> None:
        row = [(key, attempt, datetime.now(timezone.utc))]
        self.spark.createDataFrame(row, COMMITS).coalesce(1).write.mode("append").parquet(self.path)

    def visible(self, df: DataFrame, key: F.Column, attempt_col: str = "attempt") -> DataFrame:
        """Rows of ``df`` whose (key, attempt) is committed."""
        commits = self.table().select(F.col("key").alias("_ck"), F.col("attempt").alias("_ca"))
        cond = (key == F.col("_ck")) & (F.col(attempt_col) == F.col("_ca"))
        return df.join(commits, cond, "left_semi")
