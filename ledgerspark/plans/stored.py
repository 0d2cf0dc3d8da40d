"""Jobs over the stored transfer table."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..config import BLOCKS_PER_ERA, LARGEST_DEFAULT_N, WHALE_DEFAULT_LIMIT, WHALE_THRESHOLD_USD
from ..operators import dedup, history, transfers
from ..sources import tables
from ..session import run_dir
from ..sources.store import STORED, TransferStore, era_label

# Length of the default period of the time-range report: the most recent day of ingestion.
DEFAULT_WINDOW = timedelta(days=1)
# Default block range of the block-range report; it crosses the era 47 / era 48 boundary.
DEFAULT_BLOCK_RANGE = (47_990_000, 48_010_000)


def transfers_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored table with its declared schema (exact decimals, UTC timestamps)."""
    return tables.read_transfers(spark, root)


def whale_transfers_job(spark: SparkSession, root: str, threshold=WHALE_THRESHOLD_USD) -> DataFrame:
    return transfers.whale_transfers(tables.read_transfers(spark, root), threshold)


def whale_alerts_job(spark: SparkSession, root: str, limit: int = WHALE_DEFAULT_LIMIT) -> DataFrame:
    """The latest whale transfers; of a store (setting ``ledgerspark.store``) only the newest
    blocks are read."""
    path = spark.conf.get(tables.STORE_CONF, None)
    if path:
        return latest_whale_alerts(TransferStore(spark, path, base=tables.read_earlier_transfers(spark, root)), limit)
    return transfers.whale_alerts(tables.read_transfers(spark, root), limit)


def latest_whale_alerts(
    store: TransferStore, limit: int = WHALE_DEFAULT_LIMIT, threshold=WHALE_THRESHOLD_USD, blocks: int = BLOCKS_PER_ERA
) -> DataFrame:
    """The latest whale transfers of ``store``, looked for from the newest block downwards.

    First the newest ``blocks`` heights are read, then four times as many, until they hold
    ``limit`` whales, so older eras are read only if whales are rare.
    """
    wanted, newest = transfers.alert_limit(limit), store.high_block() or 0
    while True:
        recent = store.read_blocks(newest - blocks + 1, newest)
        if blocks > newest or transfers.whale_transfers(recent, threshold).limit(wanted).count() == wanted:
            return transfers.whale_alerts(recent, limit, threshold)
        blocks *= 4


def largest_transfers_job(spark: SparkSession, root: str, n: int = LARGEST_DEFAULT_N) -> DataFrame:
    return transfers.largest_transfers(tables.read_transfers(spark, root), n)


def transfers_in_time_range_job(
    spark: SparkSession,
    root: str,
    start: datetime | None = None,
    end: datetime | None = None,
    window: timedelta = DEFAULT_WINDOW,
) -> DataFrame:
    """Stored rows ingested in [start, end), newest first. Without a period, the report
    covers the most recent ``window`` of ingestion: it ends just after the newest
    ``ingested_at`` (one scalar aggregate) and starts ``window`` earlier."""
    stored = tables.read_transfers(spark, root)
    if start is None or end is None:
        newest = stored.agg(F.max("ingested_at")).first()[0]
        if newest is None:
            empty = datetime(1970, 1, 1, tzinfo=timezone.utc)
            return transfers.transfers_in_time_range(stored, empty, empty)
        end = newest + timedelta(microseconds=1)
        start = end - window
    return transfers.transfers_in_time_range(stored, start, end)


def transfers_in_block_range(
    spark: SparkSession, store_path: str, lo: int = DEFAULT_BLOCK_RANGE[0], hi: int = DEFAULT_BLOCK_RANGE[1]
) -> DataFrame:
    """Rows of the era-partitioned store at ``store_path`` with lo <= block_number <= hi,
    listing and reading only the era folders the range overlaps."""
    return TransferStore(spark, store_path).read_blocks(lo, hi)


def duplicate_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup.duplicate_audit(tables.read_transfers(spark, root))


def hourly_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return transfers.hourly_metrics(tables.read_transfers(spark, root))


def repair_stored_transfers(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes the stored table anew, with each key once, partitioned by million-block era.

    The new folder ``path`` gets ``copies=kept``, the repaired table, which is returned, and
    ``copies=removed``, the later copies of keys stored more than once. The old table is only
    read, so a run that dies leaves it whole.
    """
    path = path or f"{run_dir(spark, 'repair')}/transfers"
    (
        dedup.number_copies(tables.read_transfers(spark, root))
        .withColumn("copies", F.when(F.col("copy") == 1, "kept").otherwise("removed"))
        .withColumn("era", era_label(F.col("block_number"), growing=True))
        .drop("copy")
        .write.mode("errorifexists").partitionBy("copies", "era").parquet(path)
    )
    written = StructType([*STORED.fields, StructField("copies", StringType())])
    return spark.read.schema(written).parquet(path).where("copies = 'kept'").drop("copies")


def wallet_statements(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes all statements to the new folder ``path``, each wallet's entries together, and
    returns them. ``statement_of`` then looks up one wallet."""
    path = path or f"{run_dir(spark, 'statements')}/statements"
    entries = history.wallet_statements(tables.read_transfers(spark, root))
    entries.repartitionByRange("wallet_address", "entry").sortWithinPartitions("wallet_address", "entry").write.mode("errorifexists").parquet(path)
    return spark.read.schema(entries.schema).parquet(path)


def statement_of(spark: SparkSession, path: str, wallet: str) -> DataFrame:
    """One wallet's statement. Parquet's least and greatest addresses leave few files to read."""
    return spark.read.parquet(path).where(F.col("wallet_address") == wallet.lower()).orderBy("entry")
