"""Jobs over wallet requests and sender profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import MIN_TRAINING_PROFILES
from ..model import scaler
from ..operators import history, wallets
from ..sources import tables


def validate_wallets_job(spark: SparkSession, root: str) -> DataFrame:
    return wallets.validate_wallets(tables.read_wallet_requests(spark, root))


def sender_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    return wallets.sender_transfers(tables.read_wallet_requests(spark, root), tables.read_transfers(spark, root))


def wallet_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return wallets.wallet_lookup(tables.read_wallet_requests(spark, root), tables.read_transfers(spark, root))


def request_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return wallets.request_profiles(tables.read_wallet_requests(spark, root), tables.read_transfers(spark, root))


def wallet_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return wallets.wallet_activity(tables.read_wallet_requests(spark, root), tables.read_transfers(spark, root))


def wallet_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return wallets.wallet_profiles(tables.read_transfers(spark, root))


def eligible_wallets_job(spark: SparkSession, root: str) -> DataFrame:
    return wallets.eligible_wallets(tables.read_transfers(spark, root))


def total_records_job(spark: SparkSession, root: str) -> DataFrame:
    return wallets.total_records(tables.read_transfers(spark, root))


def profiles_by_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return wallets.profiles_by_activity(wallets.wallet_profiles(tables.read_transfers(spark, root)))


def feature_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return wallets.feature_matrix(wallets.wallet_profiles(tables.read_transfers(spark, root)))


def feature_summary_job(spark: SparkSession, root: str) -> DataFrame:
    features = wallets.feature_matrix(wallets.wallet_profiles(tables.read_transfers(spark, root)))
    return scaler.feature_summary(features)


def training_guard(spark: SparkSession, root: str, minimum: int = MIN_TRAINING_PROFILES) -> DataFrame:
    """Whether there are at least ``minimum`` training profiles (one row)."""
    profiles = wallets.wallet_profiles(tables.read_transfers(spark, root))
    return profiles.agg(F.count(F.lit(1)).alias("profiles")).select(
        "profiles", (F.col("profiles") >= minimum).alias("enough")
    )


def wallet_net_flows_job(spark: SparkSession, root: str) -> DataFrame:
    return wallets.wallet_net_flows(tables.read_transfers(spark, root))


def wallet_velocity_job(spark: SparkSession, root: str, window: int = history.HOUR_OF_BLOCKS) -> DataFrame:
    return history.wallet_velocity(tables.read_transfers(spark, root), window)
