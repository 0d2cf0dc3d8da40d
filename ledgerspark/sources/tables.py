"""Readers of the input tables, always with their declared schemas.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of Parquet
files). Declared schemas keep types stable and let Catalyst prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

STORE_CONF = "ledgerspark.store"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw_logs(spark: SparkSession, root: str) -> DataFrame:
    """Logs landed as text (hash, topics and data as hex strings)."""
    return spark.read.schema(schemas.RAW_LOGS).parquet(table_path(root, "raw_logs"))


def read_raw_logs_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Logs landed by a client that returns bytes."""
    return spark.read.schema(schemas.RAW_LOGS_BYTES).parquet(table_path(root, "raw_logs_bytes"))


def read_earlier_transfers(spark: SparkSession, root: str) -> DataFrame:
    """The stored transfers that were there before any run of this library."""
    return spark.read.schema(schemas.TRANSFERS).parquet(table_path(root, "transfers"))


def read_transfers(spark: SparkSession, root: str) -> DataFrame:
    """All stored transfers: the earlier ones, and those in the store that the session
    setting ``ledgerspark.store`` names, where ingest jobs append."""
    earlier = read_earlier_transfers(spark, root)
    store = spark.conf.get(STORE_CONF, None)
    if not store:
        return earlier
    return earlier.unionByName(spark.read.schema(schemas.TRANSFERS).parquet(store).select(*schemas.TRANSFER_COLUMNS))


def read_fetch_attempts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.FETCH_ATTEMPTS).parquet(table_path(root, "fetch_attempts"))


def read_wallet_requests(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.WALLET_REQUESTS).parquet(table_path(root, "wallet_requests"))


def read_model_versions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.MODEL_VERSIONS).parquet(table_path(root, "model_versions"))


def read_retry_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Later attempts to fetch blocks whose every first attempt had failed."""
    return spark.read.schema(schemas.FETCH_ATTEMPTS).parquet(table_path(root, "retry_attempts"))


def read_refetched_logs(spark: SparkSession, root: str) -> DataFrame:
    """Logs that came back when blocks were fetched again."""
    return spark.read.schema(schemas.RAW_LOGS).parquet(table_path(root, "refetched_logs"))
