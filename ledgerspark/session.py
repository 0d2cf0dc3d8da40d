"""Session settings, the shared work folder and the run clock."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution (coalescing small
# shuffle partitions, splitting skewed join partitions, and runtime broadcast decisions on
# measured sizes). On a cluster, also set spark.sql.shuffle.partitions high enough for the
# largest shuffle (adaptive execution coalesces the small ones).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

CLOCK_CONF = "ledgerspark.clock"


def build_session(master: str | None = None, app_name: str = "ledgerspark", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; the UI stays off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it, and ``DataFrame.checkpoint`` uses it
    to cut lineage. On a cluster the setting is required. In local mode, when it is unset, a
    fresh folder is created and set, which is what tests rely on.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ledgerspark-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/ledgerspark/{job}-{uuid.uuid4().hex[:12]}"


def resolve_clock(spark: SparkSession, clock: datetime | None = None) -> datetime:
    """The run's clock: the explicit value, else the ``ledgerspark.clock`` setting, else now.

    Pinning the clock (for example to a scheduler's logical run time) makes a replayed run
    produce identical ``ingested_at`` values.
    """
    if clock is None:
        pinned = spark.conf.get(CLOCK_CONF, None)
        if pinned:
            clock = datetime.fromisoformat(pinned.replace("Z", "+00:00"))
        else:
            clock = datetime.now(timezone.utc)
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=timezone.utc)
    return clock.astimezone(timezone.utc)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return it with lineage cut.

    The plan is persisted first, so writing the checkpoint reads the persisted blocks
    instead of computing the plan a second time; the persisted copy is released once the
    checkpoint files exist. The result keeps the plan's partitioning, and a lost executor
    re-reads checkpoint files instead of recomputing upstream stages.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
