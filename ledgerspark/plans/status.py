"""Operational status jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..operators import status
from ..session import resolve_clock
from ..sources import tables


def _model_versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return tables.read_model_versions(spark, root)
    except AnalysisException:
        return None


def model_metadata_read_job(spark: SparkSession, root: str) -> DataFrame:
    return status.model_metadata_read(_model_versions(spark, root), spark=spark)


def system_stats_job(spark: SparkSession, root: str, clock: datetime | None = None) -> DataFrame:
    return status.system_stats(
        tables.read_transfers(spark, root), _model_versions(spark, root), resolve_clock(spark, clock), spark=spark
    )


def retrain_signal_job(spark: SparkSession, root: str) -> DataFrame:
    return status.retrain_signal(tables.read_transfers(spark, root), _model_versions(spark, root), spark=spark)
