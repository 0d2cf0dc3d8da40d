"""Keys of the stored table: first transfer per key, anti-join against stored keys, ids."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import TRANSFER_COLUMNS

KEY = ["block_number", "transaction_hash"]
# transfer_id packs (block_number, log_index) as block_number * 2^24 + log_index, which is
# unique and increasing in (block_number, log_index) for log indexes below 2^24.
LOG_INDEX_BITS = 24
# Key of a table that keeps every event of a transaction, not only the first.
EVENT_KEY = [*KEY, "log_index"]


def dedup_first_transfer(decoded: DataFrame) -> DataFrame:
    """One decoded transfer per (block_number, transaction_hash): the lowest log_index.

    log_index is unique within a block, so there are no ties. ``row_number() == 1`` plans
    as a WindowGroupLimit that keeps only each key's best row per map task before the shuffle.
    """
    w = Window.partitionBy(*KEY).orderBy("log_index")
    return decoded.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def block_bounds(df: DataFrame) -> tuple[int | None, int | None]:
    """Least and greatest block_number of ``df`` (one tiny aggregate)."""
    row = df.agg(F.min("block_number"), F.max("block_number")).first()
    return row[0], row[1]


def restrict_to_blocks(stored: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Stored rows within [lo, hi]; the filter reaches the Parquet scan and, on an
    era-partitioned table, prunes era folders (see ``sources.store``)."""
    if lo is None or hi is None:
        return stored.where(F.lit(False))
    return stored.where(F.col("block_number").between(lo, hi))


def new_transfers(batch: DataFrame, stored_keys: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Batch rows whose ``key`` is not stored yet.

    ``stored_keys`` should already be cut to the batch's block range; adaptive execution
    turns the anti-join into a broadcast join when that side is small at run time.
    """
    keys = stored_keys.select(*key)
    return batch.join(keys, on=key, how="left_anti").select(*batch.columns)


def packed_key() -> F.Column:
    guard = F.when(
        (F.col("log_index") < 0) | (F.col("log_index") >= F.lit(1 << LOG_INDEX_BITS)),
        F.raise_error(F.lit("log_index outside [0, 2^24) cannot be packed into transfer_id")),
    )
    return F.coalesce(
        guard.cast("long"),
        F.shiftleft(F.col("block_number"), LOG_INDEX_BITS) + F.col("log_index").cast("long"),
    )


def stamp_transfers(deduped: DataFrame, clock: datetime, offset: int = 0) -> DataFrame:
    """Add ``transfer_id`` (unique, increasing in (block_number, log_index)) and
    ``ingested_at`` (the run clock) and put columns in stored-table order."""
    stamped = deduped.select(
        "*",
        (packed_key() + F.lit(offset).cast("long")).alias("transfer_id"),
        F.lit(clock).cast("timestamp").alias("ingested_at"),
    )
    return stamped.select(*TRANSFER_COLUMNS)


def duplicate_audit(stored: DataFrame) -> DataFrame:
    """Keys stored more than once, with their copy count and id range."""
    return (
        stored.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("transfer_id").alias("first_transfer_id"),
            F.max("transfer_id").alias("last_transfer_id"),
        )
        .where("copies > 1")
    )


def number_copies(stored: DataFrame) -> DataFrame:
    """Stored rows with ``copy``: 1 for the lowest transfer_id of each key, 2 and up for
    the rows a unique key would have refused.

    Rows are dealt by ranges of blocks. That serves the window and leaves each task with
    neighbouring blocks, so a following write by era needs no second shuffle.
    """
    w = Window.partitionBy(*KEY).orderBy("transfer_id", "ingested_at", "log_index")
    return stored.repartitionByRange("block_number").withColumn("copy", F.row_number().over(w))
