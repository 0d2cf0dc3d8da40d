"""Queries over the stored transfer table: whales, largest, time and block ranges."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LARGEST_DEFAULT_N, WHALE_DEFAULT_LIMIT, WHALE_MAX_LIMIT, WHALE_THRESHOLD_USD
from ..schemas import TRANSFER_COLUMNS, USD_SUM
from .ranking import top_rows

ALERT_COLUMNS = [
    "block_number",
    "transaction_hash",
    "sender_address",
    "receiver_address",
    "amount_usd",
    "ingested_at",
]


def _at_least(threshold: Decimal | str | float) -> F.Column:
    # Compared exactly in decimal: 49,999.999999 stays below 50,000.
    return F.col("adjusted_amount") >= F.lit(Decimal(str(threshold)))


def whale_transfers(stored: DataFrame, threshold: Decimal = WHALE_THRESHOLD_USD) -> DataFrame:
    """Every stored row at or above ``threshold`` USD, with the amount as a double."""
    return stored.where(_at_least(threshold)).select(
        "transfer_id",
        "block_number",
        "transaction_hash",
        "sender_address",
        "receiver_address",
        F.col("adjusted_amount").cast("double").alias("amount_usd"),
        "ingested_at",
    )


def alert_limit(limit: int) -> int:
    """Rows a whale-alert request returns: ``min(limit, 100)``; negative is an error."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    return min(limit, WHALE_MAX_LIMIT)


def whale_alerts(
    stored: DataFrame, limit: int = WHALE_DEFAULT_LIMIT, threshold: Decimal = WHALE_THRESHOLD_USD
) -> DataFrame:
    """The latest (not largest) whale transfers: block descending, then transfer_id.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each task keeps its own top n
    and only those reach the final merge, so no global sort happens.
    """
    n = alert_limit(limit)
    top = top_rows(stored.where(_at_least(threshold)), [F.desc("block_number"), F.desc("transfer_id")], n)
    return top.select(*ALERT_COLUMNS[:4], F.col("adjusted_amount").cast("double").alias("amount_usd"), "ingested_at")


def largest_transfers(stored: DataFrame, n: int = LARGEST_DEFAULT_N) -> DataFrame:
    """The ``n`` largest stored rows by USD amount; ties broken by transfer_id descending."""
    return top_rows(stored, [F.desc("amount_usd"), F.desc("transfer_id")], n).select(*TRANSFER_COLUMNS)


def transfers_in_time_range(stored: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Rows with start <= ingested_at < end, newest first (then transfer_id descending)."""
    return (
        stored.where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end)))
        .orderBy(F.desc("ingested_at"), F.desc("transfer_id"))
        .select(*TRANSFER_COLUMNS)
    )


def transfers_in_block_range(stored: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows with lo <= block_number <= hi. On an era-partitioned store use
    ``TransferStore.read_blocks`` so only the touched era folders are listed and read."""
    return stored.where(F.col("block_number").between(lo, hi)).select(*TRANSFER_COLUMNS)


def hourly_metrics(stored: DataFrame, threshold: Decimal = WHALE_THRESHOLD_USD) -> DataFrame:
    """Transfers, volume, whale activity and distinct senders per UTC hour of ingestion.

    The hour comes from the instant itself, so the session's time zone has no part in it.
    Rows are first combined per hour and sender: distinct senders are then a plain count.
    """
    seconds = F.unix_seconds("ingested_at")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    whale = _at_least(threshold)
    per_sender = (
        stored.where(F.col("ingested_at").isNotNull())
        .groupBy(hour.alias("hour"), "sender_address")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("adjusted_amount").alias("usd"),
            F.count_if(whale).alias("whales"),
            F.sum(F.when(whale, F.col("adjusted_amount"))).alias("whale_usd"),
        )
    )

    def total(column: str) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(USD_SUM)

    return per_sender.groupBy("hour").agg(
        F.sum("n").alias("transfers"),
        total("usd").alias("volume_usd"),
        F.sum("whales").alias("whale_transfers"),
        total("whale_usd").alias("whale_volume_usd"),
        F.count("sender_address").alias("active_senders"),
    )
