"""Landed log copies: rendering byte landings as text and keeping one copy per log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hexcodec import bytes_to_hex

LOG_COLUMNS = ["block_number", "log_index", "address", "transaction_hash", "topics", "data", "landed_at"]


def normalize_byte_logs(byte_logs: DataFrame) -> DataFrame:
    """Byte landing in the text landing's form: every byte field becomes ``0x`` + hex."""
    return byte_logs.select(
        "block_number",
        "log_index",
        "address",
        bytes_to_hex(F.col("transaction_hash")).alias("transaction_hash"),
        F.transform(F.col("topics"), bytes_to_hex).alias("topics"),
        bytes_to_hex(F.col("data")).alias("data"),
        "landed_at",
    )


def first_copy_per_log(logs: DataFrame, by_block: bool = True) -> DataFrame:
    """One row per (block_number, log_index): the copy that landed first.

    Copies with equal landing time are identical, so the choice among them does not matter;
    when a ``_src`` column is present (see ``union_landings``) the text landing wins a tie.

    With ``by_block`` the logs are hash-partitioned on block_number alone. That one shuffle
    also satisfies the later per-(block_number, transaction_hash) deduplication, so the
    decode chain shuffles the logs once. A block's logs are bounded by the chain's block
    size, so partitioning by block cannot concentrate an unbounded share of rows.
    """
    order = ["landed_at", "_src"] if "_src" in logs.columns else ["landed_at"]
    if by_block:
        logs = logs.repartition("block_number")
    w = Window.partitionBy("block_number", "log_index").orderBy(*order)
    out = logs.withColumn("_copy", F.row_number().over(w)).where("_copy = 1").drop("_copy")
    return out.drop("_src") if "_src" in logs.columns else out


def union_landings(text_logs: DataFrame, byte_logs: DataFrame) -> DataFrame:
    """Both landings in text form, tagged ``_src`` 0 (text) or 1 (bytes)."""
    return text_logs.select(*LOG_COLUMNS, F.lit(0).alias("_src")).unionByName(
        normalize_byte_logs(byte_logs).select(*LOG_COLUMNS, F.lit(1).alias("_src"))
    )


def merge_log_landings(text_logs: DataFrame, byte_logs: DataFrame) -> DataFrame:
    """One row per (block_number, log_index) over both landings.

    Fields come from the earliest-landed copy (a text copy wins a tie); ``copies`` counts every
    landed row of the log. Both come from one sort per log.
    """
    log = Window.partitionBy("block_number", "log_index").orderBy("landed_at", "_src")
    whole = log.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = union_landings(text_logs, byte_logs).select(
        "*", F.row_number().over(log).alias("_copy"), F.count(F.lit(1)).over(whole).alias("copies")
    )
    return numbered.where("_copy = 1").select(*LOG_COLUMNS, "copies")
