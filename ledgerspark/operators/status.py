"""Operational status: current model metadata, system stats and the retrain signal."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MIN_TRANSFERS_PER_PROFILE, RETRAIN_GROWTH


def model_metadata_read(model_versions: DataFrame | None, spark=None) -> DataFrame:
    """Version, training time and profile count of the newest model record (greatest
    model_version in text order), with ``unknown``/``unknown``/0 for anything missing.

    A global aggregate always yields exactly one row, also over an empty or absent table.
    """
    if model_versions is None:
        return spark.range(1).select(
            F.lit("unknown").alias("model_version"),
            F.lit("unknown").alias("trained_at"),
            F.lit(0).cast("long").alias("row_count"),
        )
    newest = model_versions.agg(
        F.max("model_version").alias("v"),
        F.max_by(F.struct("trained_at", "row_count"), F.col("model_version")).alias("m"),
    )
    return newest.select(
        F.coalesce(F.col("v"), F.lit("unknown")).alias("model_version"),
        F.coalesce(F.col("m.trained_at"), F.lit("unknown")).alias("trained_at"),
        F.coalesce(F.col("m.row_count"), F.lit(0).cast("long")).alias("row_count"),
    )


def _table_counts(stored: DataFrame, min_transfers: int) -> DataFrame:
    """One scan: per-sender counts, then total rows and eligible senders (one row)."""
    per_sender = stored.groupBy("sender_address").agg(F.count(F.lit(1)).alias("n"))
    return per_sender.agg(
        F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("total_records"),
        F.count_if(F.col("n") >= min_transfers).cast("long").alias("eligible_wallets"),
    )


def _one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two one-row frames with disjoint columns into one row, without a join."""
    cols_a, cols_b = a.columns, b.columns
    types = {f.name: f.dataType for f in list(a.schema.fields) + list(b.schema.fields)}
    padded_a = a.select(*cols_a, *[F.lit(None).cast(types[c]).alias(c) for c in cols_b])
    padded_b = b.select(*[F.lit(None).cast(types[c]).alias(c) for c in cols_a], *cols_b)
    return padded_a.unionByName(padded_b).agg(*[F.max(c).alias(c) for c in cols_a + cols_b])


def system_stats(
    stored: DataFrame,
    model_versions: DataFrame | None,
    clock: datetime,
    min_transfers: int = MIN_TRANSFERS_PER_PROFILE,
    spark=None,
) -> DataFrame:
    """One status row: stored rows, eligible wallets, current model and the clock."""
    meta = model_metadata_read(model_versions, spark=spark or stored.sparkSession)
    row = _one_row(_table_counts(stored, min_transfers), meta)
    return row.select(
        "total_records",
        "eligible_wallets",
        "model_version",
        F.col("trained_at").alias("model_trained_at"),
        F.col("row_count").alias("model_wallets_trained_on"),
        F.lit(clock).cast("timestamp").alias("timestamp"),
    )


def retrain_signal(
    stored: DataFrame,
    model_versions: DataFrame | None,
    growth_limit: float = RETRAIN_GROWTH,
    min_transfers: int = MIN_TRANSFERS_PER_PROFILE,
    spark=None,
) -> DataFrame:
    """Retrain when eligible wallets grew more than ``growth_limit`` over the count the
    current model was trained on, or when there is no model (trained_on 0)."""
    meta = model_metadata_read(model_versions, spark=spark or stored.sparkSession)
    counts = _table_counts(stored, min_transfers).select("eligible_wallets")
    row = _one_row(counts, meta.select(F.col("row_count").alias("trained_on")))
    growth = F.when(
        F.col("trained_on") != 0,
        (F.col("eligible_wallets") - F.col("trained_on")).cast("double") / F.col("trained_on").cast("double"),
    )
    return row.select(
        "eligible_wallets",
        "trained_on",
        growth.alias("growth"),
        (growth.isNull() | (growth > F.lit(growth_limit))).alias("retrain"),
    )
