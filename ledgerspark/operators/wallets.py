"""Wallet requests, sender profiles and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import FEATURES, MIN_TRANSFERS_PER_PROFILE
from ..functions.wallets import wallet_is_valid, wallet_lookup_form
from ..schemas import TRANSFER_COLUMNS, USD_SUM
from .joins import broadcast_if_small
from .ranking import with_row_number


def wallet_net_flows(stored: DataFrame) -> DataFrame:
    """Money in, money out and net flow of every address that sent or received.

    Each transfer counts once for its sender and once for its receiver. Rows are first
    combined per pair of addresses, so a wallet in a large share of all transfers is spread
    over its counterparties before its own total is taken.
    """
    usd = F.coalesce(F.col("adjusted_amount"), F.lit(0).cast(USD_SUM))
    sides = F.array(
        F.struct(F.col("sender_address").alias("wallet"), F.col("receiver_address").alias("other"), F.lit(True).alias("out")),
        F.struct(F.col("receiver_address").alias("wallet"), F.col("sender_address").alias("other"), F.lit(False).alias("out")),
    )
    sided = stored.select(F.inline(sides), usd.alias("usd")).where(F.col("wallet").isNotNull())
    zero = F.lit(0).cast(USD_SUM)
    per_pair = sided.groupBy("wallet", "other").agg(
        F.count_if("out").alias("sent_count"),
        F.sum(F.when(F.col("out"), F.col("usd"))).alias("sent_usd"),
        F.count_if(~F.col("out")).alias("received_count"),
        F.sum(F.when(~F.col("out"), F.col("usd"))).alias("received_usd"),
    )
    return (
        per_pair.groupBy(F.col("wallet").alias("wallet_address"))
        .agg(
            F.sum("sent_count").alias("sent_count"),
            F.coalesce(F.sum("sent_usd"), zero).cast(USD_SUM).alias("sent_usd"),
            F.sum("received_count").alias("received_count"),
            F.coalesce(F.sum("received_usd"), zero).cast(USD_SUM).alias("received_usd"),
            F.count_if(F.col("other") != F.col("wallet")).alias("counterparties"),
        )
        .select(
            "wallet_address", "sent_count", "sent_usd", "received_count", "received_usd",
            (F.col("received_usd") - F.col("sent_usd")).cast("decimal(31,6)").alias("net_usd"),
            "counterparties",
        )
    )


def validate_wallets(requests: DataFrame) -> DataFrame:
    """Per request: the address as given, whether it is well formed, its lower-case form."""
    address = F.col("wallet_address")
    return requests.select(
        "request_id",
        "wallet_address",
        wallet_is_valid(address).alias("is_valid"),
        wallet_lookup_form(address).alias("wallet_lower"),
    )


def requested_wallets(requests: DataFrame) -> DataFrame:
    """Distinct lower-case forms of the valid requested addresses (column ``wallet``),
    marked for broadcast when their count is within the broadcast bound, so joins with
    the transfer table never shuffle it on a hot wallet."""
    wallets = (
        validate_wallets(requests)
        .where("is_valid")
        .select(F.col("wallet_lower").alias("wallet"))
        .distinct()
    )
    return broadcast_if_small(wallets)


def _profile_aggs() -> list[F.Column]:
    total = F.sum("adjusted_amount").cast(USD_SUM)
    return [
        F.count(F.lit(1)).alias("tx_count"),
        total.alias("total_volume_usd"),
    ]


def _with_avg(df: DataFrame) -> DataFrame:
    avg = F.col("total_volume_usd").cast("double") / F.col("tx_count").cast("double")
    return df.withColumn("avg_tx_size", avg)


def sender_profiles(stored: DataFrame, min_transfers: int = 1) -> DataFrame:
    """Count, exact sum and mean of outgoing amounts per sender with at least
    ``min_transfers`` stored rows. Partial aggregation runs before the shuffle, so a sender
    holding a large share of all rows costs one small partial row per map task."""
    profiles = stored.groupBy(F.col("sender_address").alias("wallet_address")).agg(*_profile_aggs())
    if min_transfers > 1:
        profiles = profiles.where(F.col("tx_count") >= min_transfers)
    return _with_avg(profiles)


def profiles_of_totals(totals: DataFrame, min_transfers: int = 1) -> DataFrame:
    """``sender_profiles`` from the number and sum of each sender's rows."""
    profiles = totals.where(F.col("tx_count") >= min_transfers).withColumnRenamed("sender_address", "wallet_address")
    return _with_avg(profiles)


def wallet_profiles(stored: DataFrame, min_transfers: int = MIN_TRANSFERS_PER_PROFILE) -> DataFrame:
    """Training profiles: senders with at least two stored rows."""
    return sender_profiles(stored, min_transfers)


def eligible_wallets(stored: DataFrame, min_transfers: int = MIN_TRANSFERS_PER_PROFILE) -> DataFrame:
    """Number of senders with at least ``min_transfers`` stored rows (one row)."""
    per_sender = stored.groupBy("sender_address").agg(F.count(F.lit(1)).alias("n"))
    return per_sender.agg(F.count_if(F.col("n") >= min_transfers).cast("long").alias("eligible_wallets"))


def total_records(stored: DataFrame) -> DataFrame:
    """Number of stored rows (one row)."""
    return stored.agg(F.count(F.lit(1)).alias("total_records"))


def profiles_by_activity(profiles: DataFrame) -> DataFrame:
    """Profiles ranked by tx_count descending, then wallet_address; ``rank`` is 1..n."""
    ranked = with_row_number(profiles, [F.desc("tx_count"), F.asc("wallet_address")])
    return ranked.select("rank", "wallet_address", "tx_count", "total_volume_usd", "avg_tx_size")


def feature_matrix(profiles: DataFrame) -> DataFrame:
    """The model's features as doubles in fixed order; nulls become 0."""
    return profiles.select(
        "wallet_address", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES]
    )


def sender_transfers(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored outgoing rows of every validly requested wallet, each row once."""
    wallets = requested_wallets(requests)
    return stored.join(
        wallets, stored["sender_address"] == wallets["wallet"], "left_semi"
    ).select(*TRANSFER_COLUMNS)


def _requested_sender_profiles(wallets: DataFrame, stored: DataFrame) -> DataFrame:
    """Profiles (no minimum) of the requested senders only: the semi-join runs before the
    aggregation, so unrequested senders are never aggregated."""
    outgoing = stored.join(wallets, stored["sender_address"] == wallets["wallet"], "left_semi")
    return sender_profiles(outgoing)


def request_profiles(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Outgoing profile of each distinct valid requested wallet; zeros when it never sent."""
    wallets = requested_wallets(requests)
    profiles = _requested_sender_profiles(wallets, stored)
    joined = wallets.join(profiles, wallets["wallet"] == profiles["wallet_address"], "left")
    return joined.select(
        F.col("wallet").alias("wallet_address"),
        F.coalesce("tx_count", F.lit(0).cast("long")).alias("tx_count"),
        F.coalesce("total_volume_usd", F.lit(0).cast(USD_SUM)).alias("total_volume_usd"),
        F.coalesce("avg_tx_size", F.lit(0.0)).alias("avg_tx_size"),
    )


def wallet_lookup(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Each request with its status (invalid_address, not_found, found) and profile."""
    checked = validate_wallets(requests)
    wallets = requested_wallets(requests)
    profiles = _requested_sender_profiles(wallets, stored)
    joined = checked.join(profiles, checked["wallet_lower"] == profiles["wallet_address"], "left")
    status = (
        F.when(~F.col("is_valid"), F.lit("invalid_address"))
        .when(profiles["wallet_address"].isNull(), F.lit("not_found"))
        .otherwise(F.lit("found"))
    )
    return joined.select(
        "request_id",
        checked["wallet_address"],
        status.alias("status"),
        "tx_count",
        "total_volume_usd",
        "avg_tx_size",
    )


def wallet_activity(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows where a requested wallet is sender or receiver, with direction
    (out, in, self) and counterparty. Two semi-joins on single keys (no OR join), so each
    side can be hash- or broadcast-joined."""
    wallets = requested_wallets(requests)
    out_side = stored.join(wallets, stored["sender_address"] == wallets["wallet"], "inner").select(
        F.col("wallet").alias("wallet_address"),
        "transfer_id",
        "block_number",
        F.when(F.col("receiver_address") == F.col("wallet"), F.lit("self")).otherwise(F.lit("out")).alias("direction"),
        F.col("receiver_address").alias("counterparty_address"),
        "adjusted_amount",
    )
    in_side = (
        stored.where(F.col("sender_address") != F.col("receiver_address"))
        .join(wallets, stored["receiver_address"] == wallets["wallet"], "inner")
        .select(
            F.col("wallet").alias("wallet_address"),
            "transfer_id",
            "block_number",
            F.lit("in").alias("direction"),
            F.col("sender_address").alias("counterparty_address"),
            "adjusted_amount",
        )
    )
    return out_side.unionByName(in_side)
