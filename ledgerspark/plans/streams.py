"""Streaming jobs run to completion over the landed text logs (``availableNow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir
from ..sources import tables
from ..sources.store import TransferStore
from ..streaming import ingest as streams


def landing_path(root: str) -> str:
    """The raw_logs table as a pattern: a stream reads a single file only by a pattern."""
    return tables.table_path(root, "raw_logs").removesuffix("t") + "[t]"


def stream_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the text landing into the stored table; returns the appended rows."""
    work = work or run_dir(spark, "stream")
    store = TransferStore(spark, f"{work}/transfers", base=tables.read_earlier_transfers(spark, root))
    q = streams.start_ingest_stream(
        spark, landing_path(root), store, f"{work}/checkpoint", f"{work}/out"
    )
    q.awaitTermination()
    return store.appended()


def stream_whale_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Whale alerts emitted while the text landing streams into the stored table."""
    work = work or run_dir(spark, "stream")
    store = TransferStore(spark, f"{work}/transfers", base=tables.read_earlier_transfers(spark, root))
    q = streams.start_ingest_stream(
        spark, landing_path(root), store, f"{work}/checkpoint", f"{work}/out"
    )
    q.awaitTermination()
    return streams.read_alerts(spark, f"{work}/out", store)


def stream_ingest_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-block log counts maintained by a stream over the text landing."""
    work = work or run_dir(spark, "stream_counts")
    q = streams.start_counts_stream(spark, landing_path(root), f"{work}/checkpoint", f"{work}/counts")
    q.awaitTermination()
    return streams.read_counts(spark, f"{work}/counts")
