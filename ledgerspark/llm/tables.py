"""Reading inputs and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir
from ..sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder below the shared one and read again.

    Later steps may read it several times, and a lost executor costs no recomputation.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
