"""Ingestion bookkeeping: checkpoint, chain tip, block batches, fetch failures, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BLOCKS_PER_RUN, FIRST_BLOCK, TOKEN_CONTRACT, TRANSFER_TOPIC
from ..functions.hexcodec import hex_text
from .decode import is_transfer_event, with_checks


def ingest_checkpoint(stored: DataFrame, first_block: int = FIRST_BLOCK) -> DataFrame:
    """Highest stored block; an empty table (or a maximum of 0) gives ``first_block - 1``."""
    top = F.max("block_number")
    return stored.agg(
        F.coalesce(F.nullif(top, F.lit(0).cast("long")), F.lit(first_block - 1).cast("long")).alias("checkpoint")
    )


def chain_tip(fetch_attempts: DataFrame) -> DataFrame:
    """Newest block any fetch attempt saw the node report. Fails when no tip is known."""
    tip = F.max("chain_tip")
    return fetch_attempts.agg(
        F.coalesce(tip, F.raise_error(F.lit("no chain tip known: the node was never reachable")).cast("long")).alias(
            "chain_tip"
        )
    )


def next_block_batch(checkpoint: int, tip: int, batch_size: int = BLOCKS_PER_RUN) -> tuple[int, int] | None:
    """Inclusive block range of the next run, or None when already at the tip."""
    if batch_size < 1:
        raise ValueError("batch size must be positive")
    start = checkpoint + 1
    if start > tip:
        return None
    return start, min(tip, checkpoint + batch_size)


def next_block_batch_frame(checkpoint_df: DataFrame, tip_df: DataFrame, batch_size: int = BLOCKS_PER_RUN) -> DataFrame:
    """``next_block_batch`` as a DataFrame of zero or one row (from_block, to_block, blocks).

    Both inputs are one-row aggregates; they are combined by union and re-aggregation, so
    no join is planned.
    """
    if batch_size < 1:
        raise ValueError("batch size must be positive")
    both = checkpoint_df.select(F.col("checkpoint"), F.lit(None).cast("long").alias("chain_tip")).unionByName(
        tip_df.select(F.lit(None).cast("long").alias("checkpoint"), F.col("chain_tip"))
    )
    row = both.agg(F.max("checkpoint").alias("cp"), F.max("chain_tip").alias("tip"))
    frm = F.col("cp") + 1
    to = F.least(F.col("tip"), F.col("cp") + F.lit(batch_size).cast("long"))
    return row.where(frm <= F.col("tip")).select(
        frm.alias("from_block"), to.alias("to_block"), (to - frm + 1).alias("blocks")
    )


def failed_blocks(fetch_attempts: DataFrame) -> DataFrame:
    """Blocks with no successful fetch attempt: attempts, first and last time, last error."""
    per_block = fetch_attempts.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.max_by("error", F.struct("attempted_at", "attempt_id")).alias("last_error"),
        F.count_if(F.col("status") == "ok").alias("_ok"),
    )
    return per_block.where("_ok = 0").drop("_ok")


def ingest_progress(fetch_attempts: DataFrame) -> DataFrame:
    """Per scheduled run: block range attempted, blocks fetched and missed, logs, times."""
    per_block = fetch_attempts.groupBy("run_id", "block_number").agg(
        F.max(F.col("status") == "ok").alias("ok"),
        F.sum(F.when(F.col("status") == "ok", F.col("logs_returned").cast("long"))).alias("logs"),
        F.min("attempted_at").alias("first_at"),
        F.max("attempted_at").alias("last_at"),
    )
    return per_block.groupBy("run_id").agg(
        F.min("block_number").alias("from_block"),
        F.max("block_number").alias("to_block"),
        F.count_if("ok").alias("blocks_ok"),
        F.count_if(~F.col("ok")).alias("blocks_failed"),
        F.coalesce(F.sum("logs"), F.lit(0).cast("long")).alias("logs_returned"),
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("finished_at"),
    )


def ingest_counts(
    merged_logs: DataFrame, contract: str = TOKEN_CONTRACT, topic: str = TRANSFER_TOPIC
) -> DataFrame:
    """Per landed block over one copy per log: logs seen, Transfer events, decoded, rejected."""
    flagged = with_checks(merged_logs.select("*", is_transfer_event(contract, topic).alias("_event")))
    return flagged.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("logs_seen"),
        F.count_if("_event").alias("transfer_events"),
        F.count_if(F.col("_event") & F.col("reject_reason").isNull()).alias("decoded"),
        F.count_if(F.col("_event") & F.col("reject_reason").isNotNull()).alias("rejected"),
    )



def audit_ingest(fetch_attempts: DataFrame, merged_logs: DataFrame, stored: DataFrame) -> DataFrame:
    """Per fetched block: what the node returned, what landed and what is stored.

    ``merged_logs`` has one copy per log. Landed and stored keys meet in one aggregation by
    (block, hash), so keys stored twice or landed often count once without a join.
    """
    ok = F.col("status") == "ok"
    attempts = fetch_attempts.groupBy("block_number").agg(
        F.coalesce(F.max_by(F.when(ok, F.col("logs_returned")), F.when(ok, F.struct("attempted_at", "attempt_id"))), F.lit(0))
        .cast("long").alias("logs_returned"),
        F.count_if(ok).alias("_ok"),
    )
    decoded = F.col("_event") & F.col("reject_reason").isNull()
    landed = with_checks(merged_logs.select("*", is_transfer_event().alias("_event"))).select(
        "block_number",
        F.when(decoded, hex_text(F.col("transaction_hash"))).alias("transaction_hash"),
        F.lit(1).alias("logs"),
        F.lit(False).alias("stored"),
    )
    held = stored.select("block_number", "transaction_hash", F.lit(0).alias("logs"), F.lit(True).alias("stored"))
    per_key = landed.unionByName(held).groupBy("block_number", "transaction_hash").agg(
        F.sum("logs").alias("logs"), F.max("stored").alias("stored")
    )
    is_key = (F.col("logs") > 0) & F.col("transaction_hash").isNotNull()
    per_block = per_key.groupBy("block_number").agg(
        F.sum("logs").alias("logs_landed"),
        F.count_if(is_key).alias("keys_landed"),
        F.count_if(is_key & ~F.col("stored")).alias("keys_missing"),
    )
    zero = F.lit(0).cast("long")
    return (
        attempts.where(F.col("block_number").isNotNull()).join(per_block, "block_number", "left")
        .withColumns({c: F.coalesce(F.col(c), zero) for c in ("logs_landed", "keys_landed", "keys_missing")})
        .select(
            "block_number", "logs_returned", "logs_landed", "keys_landed", "keys_missing",
            F.when(F.col("_ok") == 0, "failed")
            .when(F.col("logs_landed") < F.col("logs_returned"), "incomplete")
            .when(F.col("keys_missing") > 0, "unstored")
            .otherwise("complete").alias("status"),
        )
    )


def retried_blocks(fetch_attempts: DataFrame, retry_attempts: DataFrame, refetched_logs: DataFrame) -> DataFrame:
    """Blocks that were fetched again, with their status and last error.

    A block without a successful first fetch is ``recovered`` if a retry succeeded, else
    ``failed``. Any other block with refetched logs is ``late``: they landed after its
    height was scanned.
    """
    columns = ["block_number", "attempted_at", "attempt_id", "error", (F.col("status") == "ok").alias("ok")]
    none = [F.lit(None).cast(t).alias(c) for c, t in (("attempted_at", "timestamp"), ("attempt_id", "long"), ("error", "string"), ("ok", "boolean"))]
    seen = (
        fetch_attempts.select(*columns, F.lit(1).alias("source"))
        .unionByName(retry_attempts.select(*columns, F.lit(2).alias("source")))
        .unionByName(refetched_logs.select("block_number").distinct().select("block_number", *none, F.lit(0).alias("source")))
    )
    per_block = seen.where(F.col("block_number").isNotNull()).groupBy("block_number").agg(
        F.max("source").alias("_tried"),
        F.min("source").alias("_logs"),
        F.count_if(F.col("ok") & (F.col("source") == 1)).alias("_fetched"),
        F.count_if(F.col("ok") & (F.col("source") == 2)).alias("_recovered"),
        F.max_by("error", F.struct("source", "attempted_at", "attempt_id")).alias("_error"),
    )
    status = (
        F.when((F.col("_tried") == 0) | (F.col("_fetched") > 0), F.when(F.col("_logs") == 0, "late"))
        .when(F.col("_recovered") > 0, "recovered")
        .otherwise("failed")
    )
    return (
        per_block.withColumn("status", status).where(F.col("status").isNotNull())
        .select("block_number", "status", F.when(F.col("status") == "failed", F.col("_error")).alias("last_error"))
    )
