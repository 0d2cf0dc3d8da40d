"""Filtering, validation and decoding of landed Transfer event logs.

All rules are column expressions, so decoding is one narrow projection that fuses with the
Parquet scan in a single whole-stage-codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import TOKEN_CONTRACT, TRANSFER_TOPIC
from ..functions import hexcodec as hx


def _event_match(contract: str, topic: str) -> Column:
    # Null for null address or topics, which a filter drops; Catalyst then also infers
    # IsNotNull filters that reach the Parquet scan.
    return (F.lower(F.col("address")) == F.lit(contract.lower())) & (
        F.lower(F.get(F.col("topics"), 0)) == F.lit(topic.lower())
    )


def is_transfer_event(contract: str = TOKEN_CONTRACT, topic: str = TRANSFER_TOPIC) -> Column:
    """True when a log was emitted by ``contract`` and its first topic is ``topic``, both
    compared ignoring letter case; false (never null) for null or empty topics."""
    return F.coalesce(_event_match(contract, topic), F.lit(False))


def transfer_event_filter(
    logs: DataFrame, contract: str = TOKEN_CONTRACT, topic: str = TRANSFER_TOPIC
) -> DataFrame:
    """Keep logs emitted by ``contract`` whose first topic is ``topic``, ignoring letter case.

    Rows with null or empty topics are dropped; all columns pass through unchanged.
    """
    return logs.where(_event_match(contract, topic))


def _sender_topic() -> Column:
    return F.get(F.col("topics"), 1)


def _receiver_topic() -> Column:
    return F.get(F.col("topics"), 2)


def decode_addresses(events: DataFrame) -> DataFrame:
    """Sender and receiver addresses from topics 1 and 2 with the lenient rule (no checks)."""
    return events.select(
        "block_number",
        "log_index",
        hx.lenient_address(_sender_topic()).alias("sender_address"),
        hx.lenient_address(_receiver_topic()).alias("receiver_address"),
    )


def decode_raw_amounts(events: DataFrame) -> DataFrame:
    """Exact base-unit amount of each event's data with its status."""
    return events.select(
        "block_number",
        "log_index",
        hx.raw_amount(F.col("data")).alias("raw_amount"),
        hx.amount_status(F.col("data")).alias("amount_status"),
    )


def scale_amounts(amounts: DataFrame) -> DataFrame:
    """USD value (six decimals, exact) of the decoded amounts whose status is ``ok``."""
    return amounts.where(F.col("amount_status") == "ok").select(
        "block_number",
        "log_index",
        "raw_amount",
        hx.usd_amount(F.col("raw_amount")).alias("adjusted_amount"),
    )


def with_checks(events: DataFrame) -> DataFrame:
    """Add the validity flags of the stored table's constraints and the first reject reason.

    ``reject_reason`` is null for a valid log, else the first of ``bad_hash``,
    ``bad_topics``, ``bad_data`` and ``overflow`` that applies.
    """
    topics_len = F.coalesce(F.size(F.col("topics")), F.lit(0))
    status = hx.amount_status(F.col("data"))
    checked = events.select(
        "*",
        hx.hash_ok(F.col("transaction_hash")).alias("hash_ok"),
        ((topics_len >= 3) & hx.topic_address_ok(_sender_topic())).alias("sender_ok"),
        ((topics_len >= 3) & hx.topic_address_ok(_receiver_topic())).alias("receiver_ok"),
        status.alias("amount_status"),
    )
    return checked.withColumn(
        "reject_reason",
        F.when(~F.col("hash_ok"), F.lit("bad_hash"))
        .when(~(F.col("sender_ok") & F.col("receiver_ok")), F.lit("bad_topics"))
        .when(F.col("amount_status") != "ok", F.col("amount_status")),
    )


def enforce_transfer_schema(events: DataFrame) -> DataFrame:
    """Per event: hash, sender, receiver and amount checks and whether all pass."""
    checked = with_checks(events)
    amount_ok = F.col("amount_status") == "ok"
    return checked.select(
        "block_number",
        "log_index",
        "hash_ok",
        "sender_ok",
        "receiver_ok",
        amount_ok.alias("amount_ok"),
        (F.col("hash_ok") & F.col("sender_ok") & F.col("receiver_ok") & amount_ok).alias("valid"),
    )


def _decoded_columns() -> list[Column]:
    raw = hx.raw_amount(F.col("data"))
    usd = hx.usd_amount(raw)
    return [
        F.col("block_number"),
        F.col("log_index"),
        hx.hex_text(F.col("transaction_hash")).alias("transaction_hash"),
        hx.strict_address(_sender_topic()).alias("sender_address"),
        hx.strict_address(_receiver_topic()).alias("receiver_address"),
        raw.alias("raw_amount"),
        usd.alias("adjusted_amount"),
        usd.alias("amount_usd"),
    ]


def decode_valid(checked: DataFrame) -> DataFrame:
    """Transfer rows of the events of ``with_checks`` that pass every rule."""
    return checked.where(F.col("reject_reason").isNull()).select(*_decoded_columns())


def quarantine(checked: DataFrame) -> DataFrame:
    """Events of ``with_checks`` that fail a rule, as landed, with the reason."""
    return checked.where(F.col("reject_reason").isNotNull()).select(
        "block_number", "log_index", "transaction_hash", "topics", "data", "reject_reason"
    )


def decode_transfers(events: DataFrame) -> DataFrame:
    """Decode every valid Transfer event into a transfer row (hash, addresses, amounts)."""
    return decode_valid(with_checks(events))


def rejected_logs(events: DataFrame) -> DataFrame:
    """Transfer events that cannot be decoded, with the first failing rule."""
    return quarantine(with_checks(events))
