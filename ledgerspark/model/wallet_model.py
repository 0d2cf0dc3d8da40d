"""The wallet model: fitted scaler statistics, forest and decision threshold, with
training, scoring, labelling and versioned persistence.

A saved model is one folder under a model root, named by its version and a random part::

    <root>/<save>/scaler/     three rows: feature, q25, median, q75, scale
    <root>/<save>/forest/     node table (tree, node, is_leaf, feature, split, size)
    <root>/<save>/decision/   one row: psi, threshold, profiles, flagged
    <root>/<save>/metadata/   one JSON record (see ``metadata_frame``)

The metadata is written last, so a save without metadata is incomplete and is ignored
when loading. Loading picks the greatest complete version.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from .. import schemas
from ..config import (
    CONTAMINATION,
    FEATURES,
    LABEL_ANOMALY,
    LABEL_STANDARD,
    MAX_SAMPLES,
    N_ESTIMATORS,
    RANDOM_STATE,
)
from ..session import materialize
from . import forest as iforest
from . import quantiles, scaler

DECISION = StructType(
    [
        StructField("psi", LongType()),
        StructField("threshold", DoubleType()),
        StructField("profiles", LongType()),
        StructField("flagged", LongType()),
    ]
)
SCALER = StructType(
    [
        StructField("feature", schemas.StringType()),
        StructField("q25", DoubleType()),
        StructField("median", DoubleType()),
        StructField("q75", DoubleType()),
        StructField("scale", DoubleType()),
    ]
)

KNOWN_LIMITATIONS = [
    "Features are outgoing activity only: transfer count, total and average USD volume.",
    "No time feature is used; the high-velocity label marks any outlier of these features.",
    "Wallets with a single transfer are scored but were not part of training.",
    "Scores are relative to the training population and drift as it changes.",
]


class ModelUnavailable(RuntimeError):
    """No complete trained model could be loaded; scoring is disabled."""


def model_version_for(clock: datetime) -> str:
    return "v" + clock.strftime("%Y%m%d_%H%M")


def metadata_frame(spark: SparkSession, profiles: int, clock: datetime, params: dict | None = None) -> DataFrame:
    """The metadata record of a training run (one row)."""
    p = {"contamination": CONTAMINATION, "n_estimators": N_ESTIMATORS, "random_state": RANDOM_STATE, **(params or {})}
    row = (
        clock.isoformat(),
        model_version_for(clock),
        int(profiles),
        list(FEATURES),
        ("IsolationForest", "RobustScaler", float(p["contamination"]), int(p["n_estimators"]), int(p["random_state"])),
        list(KNOWN_LIMITATIONS),
    )
    return spark.createDataFrame([row], schemas.MODEL_METADATA)


@dataclass
class WalletModel:
    params: dict[str, tuple[float, float]]
    forest: iforest.Forest
    threshold: float
    version: str
    profiles: int
    flagged: int

    # -- scoring -----------------------------------------------------------------------
    def scaled(self, features: DataFrame) -> DataFrame:
        return scaler.robust_scale(features, self.params)

    def score(self, spark: SparkSession, features: DataFrame) -> DataFrame:
        """Add ``risk_score`` to a frame holding the raw feature columns."""
        raw = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in FEATURES]
        scaled_cols = [(c - F.lit(self.params[f][0])) / F.lit(self.params[f][1]) for c, f in zip(raw, FEATURES)]
        tmp = features.select("*", *[c.alias(f"_s_{f}") for c, f in zip(scaled_cols, FEATURES)])
        if getattr(self, "_shared", None) is None:
            self._shared = spark.sparkContext.broadcast(self.forest)
        scored = tmp.withColumn(
            "risk_score", iforest.score_column(spark, self.forest, [f"_s_{f}" for f in FEATURES], shared=self._shared)
        )
        return scored.drop(*[f"_s_{f}" for f in FEATURES])

    def label(self, scored: DataFrame) -> DataFrame:
        """threat_alert when the score is strictly below the threshold, and the label."""
        alert = F.col("risk_score") < F.lit(self.threshold)
        return scored.withColumn("threat_alert", alert).withColumn(
            "ai_classification", F.when(alert, F.lit(LABEL_ANOMALY)).otherwise(F.lit(LABEL_STANDARD))
        )

    # -- persistence -------------------------------------------------------------------
    def save(self, spark: SparkSession, root: str, stats: DataFrame, nodes: DataFrame, metadata: DataFrame) -> str:
        """Write scaler, forest and decision, then the metadata that marks the save complete.

        Each save has a folder of its own, so one that broke off never blocks the next.
        Returns the folder.
        """
        path = f"{root.rstrip('/')}/{self.version}-{uuid.uuid4().hex[:12]}"
        stats.select(*SCALER.fieldNames()).coalesce(1).write.mode("errorifexists").parquet(f"{path}/scaler")
        nodes.coalesce(1).write.mode("errorifexists").parquet(f"{path}/forest")
        spark.createDataFrame(
            [(int(self.forest.psi), float(self.threshold), int(self.profiles), int(self.flagged))], DECISION
        ).coalesce(1).write.mode("errorifexists").parquet(f"{path}/decision")
        metadata.coalesce(1).write.mode("errorifexists").json(f"{path}/metadata")
        return path

    @staticmethod
    def versions(spark: SparkSession, root: str) -> DataFrame:
        """Metadata of every complete saved version under ``root``, in the column order of a
        model-versions table (empty when nothing is saved)."""
        meta_path = f"{root.rstrip('/')}/*/metadata"
        try:
            meta = spark.read.schema(schemas.MODEL_METADATA).json(meta_path)
        except AnalysisException:
            return spark.createDataFrame([], schemas.MODEL_VERSIONS)
        return meta.select(*schemas.MODEL_VERSIONS.fieldNames())

    @classmethod
    def load(cls, spark: SparkSession, root: str, version: str | None = None) -> "WalletModel":
        """Load the given version, or the greatest complete one. Raises ModelUnavailable."""
        root = root.rstrip("/")
        try:
            if version is None:
                version = cls.versions(spark, root).agg(F.max("model_version")).first()[0]
            # Saves of one version are alike; any complete one will do.
            saved = spark.read.schema(schemas.MODEL_METADATA).json(f"{root}/*/metadata")
            file = saved.where(F.col("model_version") == version).agg(F.max("_metadata.file_path")).first()[0]
            if file is None:
                raise ModelUnavailable(f"no trained model {version or ''} under {root}")
            path = file.rsplit("/metadata/", 1)[0]
            stats = spark.read.schema(SCALER).parquet(f"{path}/scaler").collect()
            decision = spark.read.schema(DECISION).parquet(f"{path}/decision").first()
            nodes = spark.read.schema(iforest.NODE_SCHEMA).parquet(f"{path}/forest").toPandas()
        except AnalysisException as exc:
            raise ModelUnavailable(f"model under {root} is missing or unreadable: {exc}") from exc
        if decision is None or nodes.empty or len(stats) != len(FEATURES):
            raise ModelUnavailable(f"model {version} under {root} is incomplete")
        params = {r["feature"]: (r["median"], r["scale"]) for r in stats}
        forest = iforest.Forest.from_nodes(nodes, int(decision["psi"]))
        return cls(params, forest, decision["threshold"], version, decision["profiles"], decision["flagged"])


@dataclass
class Training:
    """Everything one training run produced, for inspection and tests."""

    model: WalletModel
    stats: DataFrame
    scaled: DataFrame
    nodes: DataFrame
    scores: DataFrame
    metadata: DataFrame


def threshold_of(
    scores: DataFrame, contamination: float = CONTAMINATION, approx: bool = False, n: int | None = None
) -> DataFrame:
    """One row: the contamination quantile of the scores, profile count and flagged count.

    The exact quantile is computed in one task for small score tables and by distributed
    ranking for large ones (``model.quantiles``).
    """
    if approx:
        q = F.percentile_approx("risk_score", contamination, scaler.APPROX_ACCURACY)
        threshold = scores.agg(q.cast("double").alias("threshold")).first()["threshold"]
    else:
        threshold = quantiles.exact_quantiles(scores, ["risk_score"], [contamination], n=n)["risk_score"][0]
    return scores.agg(
        F.lit(threshold).cast("double").alias("threshold"),
        F.count(F.lit(1)).alias("profiles"),
        F.count_if(F.col("risk_score") < F.lit(threshold)).alias("flagged"),
    )


def train(
    spark: SparkSession,
    features: DataFrame,
    clock: datetime,
    contamination: float = CONTAMINATION,
    n_trees: int = N_ESTIMATORS,
    max_samples: int = MAX_SAMPLES,
    seed: int = RANDOM_STATE,
    n: int | None = None,
) -> Training:
    """Fit scaler, forest and threshold on a feature matrix (wallet_address + FEATURES).

    ``features`` should be checkpointed by the caller: it is read for the scaler, the
    sample and the training scores.
    """
    n = features.count() if n is None else n
    stats = scaler.robust_scaler_fit(features, n=n)
    params = scaler.scaler_params(stats)
    scaled = scaler.robust_scale(features, params)
    nodes_df, psi = iforest.fit_forest(scaled, n_trees, max_samples, seed, n=n)
    nodes_df = materialize(nodes_df)
    forest = iforest.Forest.from_nodes(nodes_df.toPandas(), psi)
    scores = materialize(scaled.select("wallet_address", iforest.score_column(spark, forest).alias("risk_score")))
    decision = threshold_of(scores, contamination, n=n).first()
    model = WalletModel(
        params, forest, decision["threshold"], model_version_for(clock), int(decision["profiles"]), int(decision["flagged"])
    )
    metadata = metadata_frame(
        spark, model.profiles, clock, {"contamination": contamination, "n_estimators": n_trees, "random_state": seed}
    )
    return Training(model, stats, scaled, nodes_df, scores, metadata)


__all__ = ["ModelUnavailable", "Training", "WalletModel", "metadata_frame", "threshold_of", "train"]
