"""Model jobs: profile features, scaler, forest, scores, threshold, labels, training,
persistence and bulk scoring."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CONTAMINATION, MIN_TRAINING_PROFILES, MIN_TRANSFERS_PER_PROFILE, RETRAIN_GROWTH
from ..model import forest as iforest
from ..model import scaler
from ..model.wallet_model import ModelUnavailable, WalletModel, metadata_frame, threshold_of, train
from ..operators import status, wallets
from ..schemas import MODEL_METADATA
from ..session import materialize, resolve_clock, run_dir
from ..sources import tables
from ..sources.commits import new_attempt
from ..sources.store import TransferStore, add_totals, totals_by_sender
from . import ingest


def training_features(spark: SparkSession, root: str, transfers: DataFrame | None = None) -> DataFrame:
    """Feature matrix of the training profiles, checkpointed (read several times)."""
    profiles = wallets.wallet_profiles(tables.read_transfers(spark, root) if transfers is None else transfers)
    return materialize(wallets.feature_matrix(profiles))


def robust_scaler_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return scaler.robust_scaler_fit(training_features(spark, root))


def approx_robust_scaler_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return scaler.robust_scaler_fit(training_features(spark, root), approx=True)


def robust_scale_job(spark: SparkSession, root: str) -> DataFrame:
    features = training_features(spark, root)
    return scaler.robust_scale(features, scaler.scaler_params(scaler.robust_scaler_fit(features)))


def _fit(spark: SparkSession, root: str, clock: datetime | None = None):
    return train(spark, training_features(spark, root), resolve_clock(spark, clock))


def isolation_forest_fit_job(spark: SparkSession, root: str) -> DataFrame:
    """The fitted forest as a node table (tree, node, is_leaf, feature, split, size)."""
    features = training_features(spark, root)
    params = scaler.scaler_params(scaler.robust_scaler_fit(features))
    nodes, _ = iforest.fit_forest(scaler.robust_scale(features, params))
    return nodes


def anomaly_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return _fit(spark, root).scores


def anomaly_threshold_job(spark: SparkSession, root: str, contamination: float = CONTAMINATION) -> DataFrame:
    return threshold_of(_fit(spark, root).scores, contamination)


def approx_anomaly_threshold_job(spark: SparkSession, root: str, contamination: float = CONTAMINATION) -> DataFrame:
    return threshold_of(_fit(spark, root).scores, contamination, approx=True)


def classify_wallets_job(spark: SparkSession, root: str) -> DataFrame:
    run = _fit(spark, root)
    return run.model.label(run.scores).select("wallet_address", "risk_score", "threat_alert", "ai_classification")


def model_metadata_job(spark: SparkSession, root: str, clock: datetime | None = None, model_root: str | None = None) -> DataFrame:
    """The metadata record of a training run over the stored table, written next to the
    models of ``model_root`` in a folder that is never taken for a model."""
    clock = resolve_clock(spark, clock)
    profiles = wallets.wallet_profiles(tables.read_transfers(spark, root)).count()
    meta = metadata_frame(spark, profiles, clock)
    path = f"{model_root or run_dir(spark, 'models')}/_records/{meta.first()['model_version']}-{uuid.uuid4().hex[:12]}"
    meta.coalesce(1).write.mode("errorifexists").json(path)
    return spark.read.schema(MODEL_METADATA).json(path)


def train_wallet_model(
    spark: SparkSession,
    root: str,
    model_root: str | None = None,
    clock: datetime | None = None,
    minimum: int = MIN_TRAINING_PROFILES,
    transfers: DataFrame | None = None,
) -> DataFrame:
    """Train on the sender profiles of ``transfers`` (default: the stored table) and save the
    model under one version.

    With fewer than ``minimum`` profiles nothing is written and no row is returned; an
    earlier model stays in place. Otherwise returns the metadata row.
    """
    clock = resolve_clock(spark, clock)
    model_root = model_root or run_dir(spark, "models")
    features = training_features(spark, root, transfers)
    n = features.count()
    if n < minimum:
        return spark.createDataFrame([], MODEL_METADATA)
    run = train(spark, features, clock, n=n)
    path = run.model.save(spark, model_root, run.stats, run.nodes, run.metadata)
    return spark.read.schema(MODEL_METADATA).json(f"{path}/metadata")


def model_save_load(spark: SparkSession, root: str, model_root: str | None = None, clock: datetime | None = None) -> DataFrame:
    """Train, save, reload and re-score: one row comparing the reloaded model with the
    fitted one (version, tree and node counts, threshold, and whether every training
    score is reproduced exactly)."""
    clock = resolve_clock(spark, clock)
    model_root = model_root or run_dir(spark, "models")
    run = train(spark, training_features(spark, root), clock)
    run.model.save(spark, model_root, run.stats, run.nodes, run.metadata)
    loaded = WalletModel.load(spark, model_root)
    rescored = loaded.score(spark, training_features(spark, root)).select(
        "wallet_address", F.col("risk_score").alias("reloaded")
    )
    compared = run.scores.join(rescored, "wallet_address", "full")
    return compared.agg(
        F.lit(loaded.version).alias("model_version"),
        F.lit(int(loaded.forest.feature.shape[0])).alias("trees"),
        F.lit(int(run.nodes.count())).cast("long").alias("nodes"),
        F.lit(float(loaded.threshold)).alias("threshold"),
        F.count(F.lit(1)).alias("profiles"),
        F.coalesce(F.bool_and(F.col("risk_score") == F.col("reloaded")), F.lit(False)).alias("scores_match"),
    )


def _require_model(spark: SparkSession, root: str, model_root: str | None, clock: datetime | None) -> WalletModel:
    """Load the model under ``model_root``; without one, train it on the same table."""
    if model_root is not None:
        return WalletModel.load(spark, model_root)
    model_root = run_dir(spark, "models")
    trained = train_wallet_model(spark, root, model_root=model_root, clock=clock)
    if trained.count() == 0:
        raise ModelUnavailable("too few wallet profiles to train a model; scoring is disabled")
    return WalletModel.load(spark, model_root)


def score_all_senders(
    spark: SparkSession,
    root: str,
    model_root: str | None = None,
    output: str | None = None,
    clock: datetime | None = None,
    transfers: DataFrame | None = None,
) -> DataFrame:
    """Score every sender of ``transfers`` (default: the stored table), with no minimum
    activity, and publish the risk table.

    Uses the model under ``model_root``, or trains one on the same table when no root is
    given. Fails with ModelUnavailable when there is no model.
    """
    clock = resolve_clock(spark, clock)
    model = _require_model(spark, root, model_root, clock)
    profiles = wallets.sender_profiles(tables.read_transfers(spark, root) if transfers is None else transfers)
    risk = model.label(model.score(spark, profiles)).select(
        "wallet_address",
        F.col("tx_count").alias("transaction_count"),
        F.col("total_volume_usd").cast("double").alias("total_volume_usd"),
        F.col("avg_tx_size").alias("average_transaction_size"),
        "ai_classification",
        "risk_score",
        "threat_alert",
        F.lit(clock).cast("timestamp").alias("evaluated_at"),
    )
    output = output or f"{run_dir(spark, 'risk')}/wallet_risk"
    risk.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def refresh_wallet_risk(
    spark: SparkSession,
    root: str,
    store_path: str | None = None,
    model_root: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Ingest everything that landed, then train on the updated table and score its senders.

    With too few profiles an earlier model under ``model_root`` scores. If there is none the
    job fails with ModelUnavailable, and the appended transfers stay.
    """
    clock = resolve_clock(spark, clock)
    store_path = store_path or f"{run_dir(spark, 'refresh')}/transfers"
    model_root = model_root or run_dir(spark, "models")
    ingest.backfill(spark, root, store_path, clock)
    updated = TransferStore(spark, store_path, base=tables.read_earlier_transfers(spark, root)).read()
    train_wallet_model(spark, root, model_root, clock, transfers=updated)
    return score_all_senders(spark, root, model_root, clock=clock, transfers=updated)


RESCORED = (
    "wallet_address string, transactions_before long, transactions_after long, volume_before_usd decimal(30,6), "
    "volume_after_usd decimal(30,6), risk_before double, risk_after double, threat_before boolean, threat_after boolean, alert string"
)


def rescore_active_wallets(
    spark: SparkSession, root: str, store_path: str | None = None, clock: datetime | None = None
) -> DataFrame:
    """Ingest everything that landed and report how the risk of each wallet that sent new
    transfers has changed, by a model of the table as it was before.

    Sender totals are published with the table. What they do not cover yet is what is new, so
    only new transfers are counted, and a run that died before it published is made up for by
    the next. The report is kept in ``_rescored`` with the table.
    """
    clock = resolve_clock(spark, clock)
    store_path = store_path or f"{run_dir(spark, 'rescore')}/transfers"
    store = TransferStore(spark, store_path, base=tables.read_earlier_transfers(spark, root))
    with store.writing():
        if store.published_totals() is None:
            store.publish_totals()
        known = store.published_totals()
        ingest.backfill(spark, root, store_path, clock)
        fresh, runs = store.unpublished_rows()
        if not runs:
            return spark.createDataFrame([], RESCORED)
        features = materialize(wallets.feature_matrix(wallets.profiles_of_totals(known, MIN_TRANSFERS_PER_PROFILE)))
        if features.count() < MIN_TRAINING_PROFILES:
            raise ModelUnavailable("too few wallet profiles to train a model; scoring is disabled")
        model = train(spark, features, clock).model

        def state(totals: DataFrame, when: str) -> DataFrame:
            return model.label(model.score(spark, wallets.profiles_of_totals(totals))).select(
                "wallet_address",
                F.col("tx_count").alias(f"transactions_{when}"),
                F.col("total_volume_usd").alias(f"volume_{when}_usd"),
                F.col("risk_score").alias(f"risk_{when}"),
                F.col("threat_alert").alias(f"threat_{when}"),
            )

        sent = materialize(totals_by_sender(fresh))
        before = known.join(sent, "sender_address", "left_semi")
        both = state(add_totals(before, sent), "after").join(state(before, "before"), "wallet_address", "left")
        was = F.coalesce("threat_before", F.lit(False))
        alert = F.when(F.col("threat_after") & ~was, "raised").when(~F.col("threat_after") & was, "cleared").otherwise("unchanged")
        columns = [c.split()[0] for c in RESCORED.split(", ")]
        report = f"{store.path}/_rescored/{new_attempt()}"
        both.withColumn("alert", alert).fillna(0, ["transactions_before"]).withColumn(
            "volume_before_usd", F.coalesce("volume_before_usd", F.lit(0)).cast("decimal(30,6)")
        ).select(*columns).write.parquet(report)
        store.publish_totals()
    return spark.read.schema(RESCORED).parquet(report)


def wallet_risk(
    spark: SparkSession,
    root: str,
    model_root: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Answer every wallet score request: validate, profile (one transfer suffices),
    score and label. Invalid or unknown wallets get a status and null scores."""
    clock = resolve_clock(spark, clock)
    model = _require_model(spark, root, model_root, clock)
    looked_up = wallets.wallet_lookup(tables.read_wallet_requests(spark, root), tables.read_transfers(spark, root))
    found = F.col("status") == "found"
    scored = model.label(model.score(spark, looked_up))
    return scored.select(
        "request_id",
        "wallet_address",
        F.when(found, F.lit("ok")).otherwise(F.col("status")).alias("status"),
        F.when(found, F.col("tx_count")).alias("transaction_count"),
        F.when(found, F.col("total_volume_usd").cast("double")).alias("total_volume_usd"),
        F.when(found, F.col("avg_tx_size")).alias("average_transaction_size"),
        F.when(found, F.col("ai_classification")).alias("ai_classification"),
        F.when(found, F.col("risk_score")).alias("risk_score"),
        F.when(found, F.col("threat_alert")).alias("threat_alert"),
        F.lit(clock).cast("timestamp").alias("evaluated_at"),
    )


def retrain_if_grown(
    spark: SparkSession,
    root: str,
    model_root: str | None = None,
    clock: datetime | None = None,
    growth_limit: float = RETRAIN_GROWTH,
) -> DataFrame:
    """Train a new model version only when the retrain signal fires: eligible wallets grew
    more than ``growth_limit`` beyond the newest version's profile count, or there is no
    version. Versions are those saved under ``model_root``, or, without a model root, the
    tables' ``model_versions`` record (the new version then goes to a new folder below the
    shared folder). Returns the new metadata row, or no row."""
    if model_root is not None:
        versions = WalletModel.versions(spark, model_root)
    else:
        versions = tables.read_model_versions(spark, root)
    signal = status.retrain_signal(tables.read_transfers(spark, root), versions, growth_limit, spark=spark).first()
    if not signal["retrain"]:
        return spark.createDataFrame([], MODEL_METADATA)
    return train_wallet_model(spark, root, model_root=model_root, clock=clock)
