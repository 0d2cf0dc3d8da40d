"""Ingestion jobs: backfill, scheduled incremental runs, idempotent append, era layout and
the bookkeeping around them (checkpoint, chain tip, retries, progress, counts)."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import schemas
from ..config import BLOCKS_PER_RUN, CATCH_UP_HEIGHTS, FIRST_BLOCK, RUNS_AHEAD, TOKEN_CONTRACT, TRANSFER_TOPIC
from ..operators import decode, dedup, ingest_stats, landings
from ..session import materialize, resolve_clock, run_dir
from ..sources import node, tables
from ..sources.commits import new_attempt
from ..sources.store import STORED, StagedRun, TransferStore, run_number, write_era_partitioned

QUARANTINE_READ = StructType(
    list(schemas.QUARANTINE.fields) + [StructField("run_id", StringType()), StructField("attempt", StringType())]
)


def read_quarantine(spark: SparkSession, quarantine_path: str, store: TransferStore) -> DataFrame:
    """Quarantined logs of every recorded ingest run (run_id column added)."""
    rows = spark.read.schema(QUARANTINE_READ).parquet(quarantine_path)
    commits = store.progress().where(F.col("phase") == "staged").select(
        F.col("run_id").alias("_r"), F.col("quarantine").alias("_a")
    )
    joined = rows.join(commits, (F.col("run_id") == F.col("_r")) & (F.col("attempt") == F.col("_a")), "left_semi")
    return joined.drop("attempt")


@dataclass
class IngestResult:
    """Appended rows of one ingest run and its counts."""

    appended: DataFrame
    transfer_events: int
    decoded: int
    rejected: int
    inserted: int
    phases_before: set = field(default_factory=set)
    logs_seen: int = 0

    @property
    def duplicate(self) -> int:
        return self.decoded - self.inserted


def ingest_logs(
    store: TransferStore,
    logs: DataFrame,
    clock: datetime,
    quarantine_path: str,
    run_id: str | None = None,
    block_range: tuple[int, int] | None = None,
    contract: str = TOKEN_CONTRACT,
    topic: str = TRANSFER_TOPIC,
    remember_logs: bool = False,
) -> IngestResult:
    """Keep one copy per log (the earliest landed; a text copy wins a tie), keep the
    Transfer events, validate, quarantine, keep the first log per key and append the keys
    not stored yet.

    Copies are reduced before the event filter, so a log whose earliest copy is not a
    valid Transfer event is not taken from a later copy either. With ``remember_logs``
    (streaming), log keys taken by earlier runs are skipped and this run's keys are
    remembered, so the rule also holds when a log's copies land in different runs.

    Quarantined logs go to ``<quarantine_path>/run_id=<id>/attempt=<attempt>``; the run's
    ``staged`` progress row records the attempt, and ``read_quarantine`` shows only
    recorded attempts, so a retried run neither duplicates nor deletes quarantined logs.
    While another run writes to the store, StoreBusy is raised.
    ``logs`` is in text-landing form, optionally with a ``_src`` tie-break column. The
    validated events are checkpointed once, so the quarantine write and the append share
    one decode pass; the counts come from an observation on that checkpoint.
    """
    with store.writing():
        run_id = run_id or uuid.uuid4().hex
        state = store.run_state(run_id)
        staged = "staged" in state.phases
        first = landings.first_copy_per_log(logs)
        seen_attempt = None
        if remember_logs:
            bounds = Observation("bounds")
            first = materialize(first.observe(bounds, F.min("block_number").alias("lo"), F.max("block_number").alias("hi")))
            b = bounds.get
            if b["lo"] is not None:
                seen_before = store.seen_logs(b["lo"], b["hi"], exclude_run=run_id)
                first = first.join(seen_before, ["block_number", "log_index"], "left_anti")
            if not staged:
                seen_attempt = new_attempt()
                store.remember_logs(first.select("block_number", "log_index"), run_id, seen_attempt)
        landed = Observation("logs")
        first = first.observe(landed, F.count(F.lit(1)).alias("logs_seen"))
        events = decode.transfer_event_filter(first, contract, topic)
        seen = Observation("ingest")
        checked = materialize(
            decode.with_checks(events).observe(
                seen,
                F.count(F.lit(1)).alias("transfer_events"),
                F.count_if(F.col("reject_reason").isNull()).alias("decoded"),
                F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
                F.min("block_number").alias("lo"),
                F.max("block_number").alias("hi"),
            )
        )
        counts = seen.get
        attempt = None
        if not staged:
            attempt = new_attempt()
            rejected = decode.quarantine(checked)
            rejected.write.mode("errorifexists").parquet(f"{quarantine_path}/run_id={run_id}/attempt={attempt}")
        batch = decode.decode_valid(checked)
        if "log_index" not in store.key:
            batch = dedup.dedup_first_transfer(batch)
        appended = store.append(
            batch,
            clock,
            run_id=run_id,
            block_range=block_range,
            bounds=(counts["lo"], counts["hi"]),
            state=state,
            quarantine=attempt,
            seen_logs=seen_attempt,
        )
        return IngestResult(
            appended.rows,
            int(counts["transfer_events"]),
            int(counts["decoded"]),
            int(counts["rejected"]),
            appended.count,
            set(state.phases),
            int(landed.get["logs_seen"]),
        )


def _store_for(
    spark: SparkSession, root: str, store_path: str | None, work: str, key: list[str] = dedup.KEY
) -> TransferStore:
    """The stored table: appended rows under ``store_path`` on top of the given table."""
    return TransferStore(spark, store_path or f"{work}/transfers", base=tables.read_earlier_transfers(spark, root), key=key)


def backfill(
    spark: SparkSession,
    root: str,
    store_path: str | None = None,
    clock: datetime | None = None,
    key: list[str] = dedup.KEY,
) -> IngestResult:
    """Ingest every landed log of both landings into the stored table.

    Quarantined logs and a row of counts are kept with the table, in ``_quarantine`` and
    ``_reports``.
    """
    clock = resolve_clock(spark, clock)
    store = _store_for(spark, root, store_path, run_dir(spark, "backfill"), key)
    logs = landings.union_landings(tables.read_raw_logs(spark, root), tables.read_raw_logs_bytes(spark, root))
    result = ingest_logs(store, logs, clock, f"{store.path}/_quarantine")
    spark.createDataFrame(
        [(result.logs_seen, result.transfer_events, result.decoded, result.rejected, result.duplicate, result.inserted)],
        "logs_seen long, transfer_events long, decoded long, rejected long, duplicate long, inserted long",
    ).coalesce(1).write.mode("append").parquet(f"{store.path}/_reports")
    return result


def backfill_transfers(spark: SparkSession, root: str, store_path: str | None = None, clock: datetime | None = None) -> DataFrame:
    """Rows a full backfill of both landings appends to the stored table."""
    return backfill(spark, root, store_path, clock).appended


def ingest_every_event(spark: SparkSession, root: str, store_path: str | None = None, clock: datetime | None = None) -> DataFrame:
    """Rows appended when every Transfer event of a transaction is kept, not only its first.

    They go to a table of their own, which starts from the stored transfers: one that keeps
    first transfers only must not share its folder.
    """
    return backfill(spark, root, store_path, clock, key=dedup.EVENT_KEY).appended


def retry_failed_blocks(
    spark: SparkSession,
    root: str,
    store_path: str | None = None,
    clock: datetime | None = None,
    retry_list: str | None = None,
) -> DataFrame:
    """Store the logs of blocks that were fetched again, and report each block.

    Blocks that failed once more store nothing, even if some of their logs landed; they make
    up the next retry list, written to the new folder ``retry_list``.
    """
    clock = resolve_clock(spark, clock)
    work = run_dir(spark, "retry")
    store = _store_for(spark, root, store_path, work)
    logs = tables.read_refetched_logs(spark, root)
    blocks = materialize(
        ingest_stats.retried_blocks(tables.read_fetch_attempts(spark, root), tables.read_retry_attempts(spark, root), logs)
    )
    failed = blocks.where("status = 'failed'").select("block_number", "last_error")
    whole = logs.join(failed, "block_number", "left_anti").select(*logs.columns)
    appended = ingest_logs(store, whole, clock, f"{store.path}/_quarantine").appended
    failed.write.mode("errorifexists").parquet(retry_list or f"{work}/failed_blocks")
    stored = appended.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("inserted"), F.sum("adjusted_amount").alias("inserted_usd")
    )
    return blocks.join(stored, "block_number", "left").select(
        "block_number",
        "status",
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        F.coalesce("inserted_usd", F.lit(0)).cast(schemas.USD_SUM).alias("inserted_usd"),
        "last_error",
    )


def audit_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Compares, for each fetched block, the node's count with what landed and what is stored.

    Landed and stored rows are read only between the least and greatest fetched block.
    """
    attempts = tables.read_fetch_attempts(spark, root)
    bounds = dedup.block_bounds(attempts)
    text, raw, stored = (
        dedup.restrict_to_blocks(table, *bounds)
        for table in (tables.read_raw_logs(spark, root), tables.read_raw_logs_bytes(spark, root), tables.read_transfers(spark, root))
    )
    return ingest_stats.audit_ingest(attempts, landings.first_copy_per_log(landings.union_landings(text, raw)), stored)


def ingest_run_totals(spark: SparkSession, root: str, clock: datetime | None = None) -> DataFrame:
    """One row of totals of a full backfill run: landed rows, distinct logs, Transfer
    events, decoded, rejected, duplicate and inserted."""
    text, raw = tables.read_raw_logs(spark, root), tables.read_raw_logs_bytes(spark, root)
    result = backfill(spark, root, clock=clock)
    row = (
        text.count() + raw.count(), result.logs_seen, result.transfer_events, result.decoded, result.rejected,
        result.duplicate, result.inserted,
    )
    return spark.createDataFrame(
        [row],
        "landed_rows long, logs_seen long, transfer_events long, decoded long, rejected long, duplicate long, inserted long",
    )


def incremental_ingest(
    spark: SparkSession,
    root: str,
    batch_size: int = BLOCKS_PER_RUN,
    store_path: str | None = None,
    clock: datetime | None = None,
    first_block: int = FIRST_BLOCK,
) -> DataFrame:
    """One scheduled run: from the checkpoint, the next ``batch_size`` heights up to the
    chain tip. Returns the appended rows (none when already at the tip).

    The checkpoint is the highest stored block, or the end of the last recorded range when
    that is higher, so a run over empty heights still moves ingestion forward; it is read
    from the store's progress table rather than by scanning the table. The scanned
    range is recorded as progress even when it yields no rows, and per-block counts of the
    range are written next to the run's quarantine.
    """
    clock = resolve_clock(spark, clock)
    work = run_dir(spark, "incremental")
    store = _store_for(spark, root, store_path, work)
    with store.writing():
        high = store.high_block()
        checkpoint = high if high else first_block - 1
        tip = ingest_stats.chain_tip(tables.read_fetch_attempts(spark, root)).first()["chain_tip"]
        span = ingest_stats.next_block_batch(checkpoint, tip, batch_size)
        if span is None:
            return spark.createDataFrame([], STORED).drop("era")
        lo, hi = span
        result = ingest_heights(spark, root, store, lo, hi, clock)
    in_range = F.col("block_number").between(lo, hi)
    text, raw = tables.read_raw_logs(spark, root).where(in_range), tables.read_raw_logs_bytes(spark, root).where(in_range)
    ingest_stats.ingest_counts(landings.merge_log_landings(text, raw)).write.mode("errorifexists").parquet(f"{work}/block_counts")
    return result.appended


def _landed(spark: SparkSession, root: str, lo: int, hi: int) -> DataFrame:
    in_range = F.col("block_number").between(lo, hi)
    return landings.union_landings(tables.read_raw_logs(spark, root).where(in_range), tables.read_raw_logs_bytes(spark, root).where(in_range))


@dataclass
class PreparedRun:
    """A run whose logs are decoded and whose new rows are staged, and its counts."""

    staged: StagedRun
    quarantine: str
    logs_seen: int = 0
    transfer_events: int = 0
    rejected: int = 0


def ingest_heights(
    spark: SparkSession, root: str, store: TransferStore, lo: int, hi: int, clock: datetime, prepared: PreparedRun | None = None
) -> IngestResult:
    """Ingest what landed for the heights lo to hi, and record them as done."""
    run_id = f"{lo}-{hi}"
    if prepared is None:
        return ingest_logs(store, _landed(spark, root, lo, hi), clock, f"{store.path}/_quarantine", run_id=run_id, block_range=(lo, hi))
    appended = store.append_staged(run_id, lo, hi, prepared.staged, prepared.quarantine)
    events, rejected = prepared.transfer_events, prepared.rejected
    return IngestResult(appended.rows, events, events - rejected, rejected, appended.count, logs_seen=prepared.logs_seen)


def prepare_runs(
    spark: SparkSession, root: str, store: TransferStore, first: int, last: int, heights: int, clock: datetime
) -> dict[int, PreparedRun]:
    """Decode what landed for the heights first to last, for runs of ``heights`` each.

    All rules apply within a block, so the runs get the rows that they would get one by one.
    Nothing is stored yet: what is staged and quarantined here counts only once its run is
    recorded. The result is keyed by each run's first height. A first run that broke off
    while it was being stored is left out; it has staged rows of its own.
    """
    state = store.run_state(f"{first}-{min(first + heights - 1, last)}")
    nth = run_number(first, heights)
    logs = _landed(spark, root, first, last)
    seen = dict(logs.select(nth.alias("run"), "block_number", "log_index").distinct().groupBy("run").count().collect())
    # One shuffle by ranges of blocks serves both deduplications and keeps each run's rows together.
    copies = landings.first_copy_per_log(logs.repartitionByRange("block_number"), by_block=False)
    checked = materialize(decode.with_checks(decode.transfer_event_filter(copies)))
    events = {
        r["run"]: r for r in checked.groupBy(nth.alias("run"))
        .agg(F.count(F.lit(1)).alias("events"), F.count("reject_reason").alias("rejected")).collect()
    }
    attempt = new_attempt()
    lo = nth * heights + first
    run_id = F.concat_ws("-", lo, F.least(lo + heights - 1, F.lit(last)))
    decode.quarantine(checked).select("*", run_id.alias("run_id"), F.lit(attempt).alias("attempt")).write.mode("append").partitionBy(
        "run_id", "attempt"
    ).parquet(f"{store.path}/_quarantine")
    batch = dedup.dedup_first_transfer(decode.decode_valid(checked))
    staged = store.stage_runs(batch, clock, first, last, heights, state.max_transfer_id + 1)
    top, out = state.max_transfer_id, {}
    for n, start in enumerate(range(first, last + 1, heights)):
        run = staged.get(n) or StagedRun(f"{store.path}/_staging/{start}/{attempt}", 0, top)
        top = run.max_transfer_id
        counts = (events[n]["events"], events[n]["rejected"]) if n in events else (0, 0)
        out[start] = PreparedRun(run, attempt, seen.get(n, 0), *counts)
    if state.phases:
        del out[first]
    return out


def catch_up_ingest(
    spark: SparkSession,
    root: str,
    heights: int = CATCH_UP_HEIGHTS,
    store_path: str | None = None,
    clock: datetime | None = None,
    first_block: int = FIRST_BLOCK,
) -> DataFrame:
    """Ingest from the checkpoint to the chain tip, at most ``heights`` at a time.

    Each run is stored before the next begins, so a job that stopped goes on after the last
    run it recorded. Logs are decoded for many runs at once, as a run alone is mostly waiting. Returns one row per run. Blocks that never fetched do not stop a run;
    they are counted, and stay on the retry list of ``failed_blocks``.
    """
    if heights < 1:
        raise ValueError("heights must be at least 1")
    clock = resolve_clock(spark, clock)
    store = _store_for(spark, root, store_path, run_dir(spark, "catch-up"))
    attempts = tables.read_fetch_attempts(spark, root)
    report = []
    with store.writing():
        start = (store.high_block() or first_block - 1) + 1
        tip = ingest_stats.chain_tip(attempts).first()["chain_tip"]
        nth = run_number(start, heights)
        failed = dict(
            ingest_stats.failed_blocks(attempts).where(F.col("block_number").between(start, tip)).groupBy(nth).count().collect()
        ) if tip is not None else {}  # one number for each run
        for i, lo in enumerate(range(start, (tip or 0) + 1, heights)):
            hi = min(lo + heights - 1, tip)
            if i % RUNS_AHEAD == 0:
                prepared = prepare_runs(spark, root, store, lo, min(lo + RUNS_AHEAD * heights - 1, tip), heights, clock)
            run = ingest_heights(spark, root, store, lo, hi, clock, prepared.get(lo))
            report.append((lo, hi, run.logs_seen, run.transfer_events, run.rejected, run.duplicate, run.inserted, failed.get(i, 0)))
    return spark.createDataFrame(
        report,
        "from_block long, to_block long, logs_seen long, transfer_events long, rejected long, duplicate long, inserted long, blocks_failed long",
    )


def idempotent_append(spark: SparkSession, root: str, store_path: str | None = None, clock: datetime | None = None) -> DataFrame:
    """Append the text landing's decoded first transfers to the stored table and return the
    whole table afterwards. A replay of the same batch appends nothing."""
    clock = resolve_clock(spark, clock)
    work = run_dir(spark, "append")
    store = _store_for(spark, root, store_path, work)
    ingest_logs(store, tables.read_raw_logs(spark, root), clock, f"{store.path}/_quarantine")
    return store.read()


def era_partitioned_write(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the stored table partitioned by era; returns (transfer_id, block_number, era)
    as read back from the written folders."""
    path = path or f"{run_dir(spark, 'eras')}/transfers"
    write_era_partitioned(tables.read_transfers(spark, root), path, mode="errorifexists")
    return spark.read.schema(STORED).parquet(path).select("transfer_id", "block_number", "era")


def ingest_checkpoint_job(spark: SparkSession, root: str, first_block: int = FIRST_BLOCK) -> DataFrame:
    return ingest_stats.ingest_checkpoint(tables.read_transfers(spark, root), first_block)


def chain_tip_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_stats.chain_tip(tables.read_fetch_attempts(spark, root))


def next_block_batch_job(spark: SparkSession, root: str, batch_size: int = BLOCKS_PER_RUN, first_block: int = FIRST_BLOCK) -> DataFrame:
    return ingest_stats.next_block_batch_frame(
        ingest_checkpoint_job(spark, root, first_block), chain_tip_job(spark, root), batch_size
    )


def failed_blocks_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Blocks that never fetched, written as the retry list."""
    output = output or f"{run_dir(spark, 'retry')}/failed_blocks"
    ingest_stats.failed_blocks(tables.read_fetch_attempts(spark, root)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def ingest_progress_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Per-run progress of the fetcher, written as the progress table."""
    output = output or f"{run_dir(spark, 'progress')}/ingest_progress"
    ingest_stats.ingest_progress(tables.read_fetch_attempts(spark, root)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def ingest_counts_job(spark: SparkSession, root: str) -> DataFrame:
    merged = landings.merge_log_landings(tables.read_raw_logs(spark, root), tables.read_raw_logs_bytes(spark, root))
    return ingest_stats.ingest_counts(merged)


def incremental_ingest_from_node(
    spark: SparkSession,
    url: str,
    store: TransferStore,
    work: str,
    batch_size: int = BLOCKS_PER_RUN,
    clock: datetime | None = None,
    first_block: int = FIRST_BLOCK,
    source: type[node.EvmLogSource] = node.EvmLogSource,
    **options: str,
) -> DataFrame:
    """One scheduled run fetching logs from a live node.

    From the store's checkpoint, fetch the next ``batch_size`` blocks up to the node's tip
    (executors fetch block ranges in parallel), append their new transfers, and append
    blocks whose fetch failed to ``<work>/failed_fetches`` for retry: a failed block is
    dropped whole, the others land, and the scanned range is recorded either way. Returns
    the appended rows (none when already at the tip).
    """
    clock = resolve_clock(spark, clock)
    high = store.high_block()
    checkpoint = high if high else first_block - 1
    tip = source(dict(url=url, **options)).chain_tip()
    span = ingest_stats.next_block_batch(checkpoint, tip, batch_size)
    if span is None:
        return spark.createDataFrame([], schemas.TRANSFERS)
    lo, hi = span
    fetched = materialize(node.read_node_logs(spark, url, lo, hi, source=source, **options))
    logs, failed = node.split_fetch_errors(fetched)
    failed.withColumn("run_id", F.lit(f"{lo}-{hi}")).write.mode("append").parquet(f"{work}/failed_fetches")
    result = ingest_logs(store, logs, clock, f"{work}/quarantine", run_id=f"{lo}-{hi}", block_range=span)
    return result.appended
