"""The stored transfer table: Parquet partitioned by million-block era.

Layout::

    <path>/era=era_47m/part-*.parquet      one folder per era label
    <path>/_staging/<run>/                 rows of one append, materialised before the append
    <path>/_progress/                      one row per finished append (block range, rows)
    <path>/_profiles/<attempt>/            published sender totals, and the runs they cover
    <path>/_writers/                       a file for each run that is writing

Folders starting with ``_`` are ignored by Spark's Parquet reader, so they never show up
as data. A store may also have a read-only ``base``: stored rows that live elsewhere (for
example a table exported from an earlier system). Reads see base and appended rows alike,
and keys in the base are never appended again.
"""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from .. import schemas
from ..session import materialize
from .commits import ensure_folder, local_folder, new_attempt, put_file
from .writer import only_writer
from ..config import BLOCKS_PER_ERA, DEFAULT_ERA_LABEL, NAMED_ERAS
from ..operators.dedup import (
    KEY,
    LOG_INDEX_BITS,
    block_bounds,
    new_transfers,
    restrict_to_blocks,
    stamp_transfers,
)

STORED = StructType(list(schemas.TRANSFERS.fields) + [StructField("era", StringType())])
PROGRESS = StructType(
    [
        StructField("run_id", StringType()),
        StructField("phase", StringType()),
        StructField("from_block", LongType()),
        StructField("to_block", LongType()),
        StructField("rows_appended", LongType()),
        StructField("max_transfer_id", LongType()),
        StructField("detail", StringType()),
        StructField("quarantine", StringType()),
        StructField("seen_logs", StringType()),
        StructField("recorded_at", TimestampType()),
    ]
)
PROGRESS_FILE = pa.schema(
    [(f.name, {LongType: pa.int64(), StringType: pa.string(), TimestampType: pa.timestamp("us", "UTC")}[type(f.dataType)]) for f in PROGRESS]
)
SEEN_LOGS = "block_number long, log_index int, era string, run_id string, attempt string"
# Rows per output file of an append; bounds file size independently of the batch size.
ROWS_PER_FILE = 2_000_000


def era_number(block: Column) -> Column:
    return F.floor(block / F.lit(BLOCKS_PER_ERA)).cast("long")


def era_label(block: Column, growing: bool = False) -> Column:
    """``era_47m`` .. ``era_51m`` for the named million-block ranges, else ``default``.

    With ``growing`` every million-block range has a label of its own, however far the
    chain gets.
    """
    n = era_number(block)
    label = F.concat(F.lit("era_"), n.cast("string"), F.lit("m"))
    return label if growing else F.when(n.isin(*NAMED_ERAS), label).otherwise(F.lit(DEFAULT_ERA_LABEL))


def era_labels_for_range(lo: int, hi: int, growing: bool = False) -> list[str]:
    """Era labels whose blocks overlap [lo, hi]; used to prune era folders."""
    if lo > hi:
        return []
    first, last = lo // BLOCKS_PER_ERA, hi // BLOCKS_PER_ERA
    if growing:
        return [f"era_{n}m" for n in range(first, last + 1)]
    labels = {f"era_{n}m" for n in NAMED_ERAS if first <= n <= last}
    if first < min(NAMED_ERAS) or last > max(NAMED_ERAS):
        labels.add(DEFAULT_ERA_LABEL)
    return sorted(labels)


def write_era_partitioned(
    rows: DataFrame,
    path: str,
    mode: str = "append",
    rows_per_file: int | None = None,
    n_rows: int | None = None,
    growing_eras: bool = False,
) -> None:
    """Write transfer rows under ``path`` partitioned by era.

    Rows are range-partitioned on block_number into about ``rows_per_file`` rows per task
    (the row count is taken when not given) and sorted inside each task, so each task
    writes one contiguous block range (one or two era folders) and every file has tight
    block_number min/max statistics for row-group skipping. ``maxRecordsPerFile`` caps
    file size whatever the partitioning.
    """
    rows_per_file = rows_per_file or ROWS_PER_FILE
    with_era = rows.select(*schemas.TRANSFER_COLUMNS, era_label(F.col("block_number"), growing_eras).alias("era"))
    n = rows.count() if n_rows is None else n_rows
    files = max(1, -(-n // rows_per_file))
    # One file needs no range shuffle (and no sampling job to find range bounds).
    with_era = with_era.coalesce(1) if files == 1 else with_era.repartitionByRange(files, "block_number")
    (
        with_era.sortWithinPartitions("era", "block_number", "log_index")
        .write.mode(mode)
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("era")
        .parquet(path)
    )


SENDER_TOTALS = StructType(
    [StructField("sender_address", StringType()), StructField("tx_count", LongType()), StructField("total_volume_usd", schemas.USD_SUM)]
)


def totals_by_sender(rows: DataFrame) -> DataFrame:
    """Number and exact sum of each sender's rows. The totals of separate rows can be added."""
    return rows.groupBy("sender_address").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("adjusted_amount").cast(schemas.USD_SUM).alias("total_volume_usd")
    )


def add_totals(*parts: DataFrame) -> DataFrame:
    """The totals of all rows from those of its parts."""
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("sender_address").agg(
        F.sum("tx_count").alias("tx_count"), F.sum("total_volume_usd").cast(schemas.USD_SUM).alias("total_volume_usd")
    )


@dataclass
class RunState:
    """What the progress table says about one run and the store."""

    phases: dict
    max_transfer_id: int
    high_block: int | None


@dataclass
class Appended:
    """Rows of one append (as staged) and how many there are."""

    rows: DataFrame
    count: int


@dataclass
class StagedRun:
    """New rows of one run, written but not appended yet."""

    folder: str
    count: int
    max_transfer_id: int


def run_number(first: int, heights: int) -> Column:
    """Which run a block belongs to, when each covers ``heights`` blocks from ``first`` on."""
    return F.floor((F.col("block_number") - first) / heights)


class TransferStore:
    """An era-partitioned transfer table at ``path`` with an optional read-only base.

    ``key`` tells which rows are the same transfer: with ``EVENT_KEY`` the table keeps every
    event of a transaction, by default only the first. With ``growing_eras`` every million
    blocks get a folder of their own; a store keeps the choice it was made with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: DataFrame | None = None,
        key: list[str] = KEY,
        growing_eras: bool = False,
    ):
        self.spark = spark
        self.key = key
        self.growing_eras = growing_eras
        self.path = path.rstrip("/")
        self.base = base
        self._ensure_folders()

    def _ensure_folders(self) -> None:
        """Create the table and progress folders if missing, so readers never probe a
        missing path. Local folders are created directly; elsewhere an empty append
        (which only writes a marker file) creates them."""
        local = local_folder(self.path)
        if local is None:
            self.spark.createDataFrame([], STORED).write.mode("append").partitionBy("era").parquet(self.path)
        ensure_folder(self.spark, f"{self.path}/_progress", PROGRESS)

    def writing(self) -> AbstractContextManager[None]:
        """Keeps other runs from writing meanwhile; raises StoreBusy if one is at it."""
        return only_writer(self.spark, self.path)

    # -- reading -----------------------------------------------------------------------
    def _appended(self) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(self.path)

    def read(self) -> DataFrame:
        """Every stored row (base and appended), in stored-table columns."""
        parts = []
        if self.base is not None:
            parts.append(self.base.select(*schemas.TRANSFER_COLUMNS))
        parts.append(self._appended().select(*schemas.TRANSFER_COLUMNS))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_blocks(self, lo: int, hi: int) -> DataFrame:
        """Stored rows with lo <= block_number <= hi, reading only the era folders the range
        touches (partition pruning) and pushing the block filter into the Parquet scan."""
        parts = []
        between = F.col("block_number").between(lo, hi)
        if self.base is not None:
            parts.append(self.base.where(between).select(*schemas.TRANSFER_COLUMNS))
        # A range over very many eras is left to the block filter alone.
        in_eras = F.lit(True)
        if not self.growing_eras or hi - lo < 1000 * BLOCKS_PER_ERA:
            in_eras = F.col("era").isin(*era_labels_for_range(lo, hi, self.growing_eras))
        parts.append(self._appended().where(in_eras & between).select(*schemas.TRANSFER_COLUMNS))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def run_state(self, run_id: str | None = None) -> "RunState":
        """Recorded phases of ``run_id`` with the greatest stored id and block, in one
        aggregate over the small progress table.

        The read-only base's greatest block and id are computed once and recorded as a
        ``base`` row (a store's base never changes), so neither the ids nor the blocks of
        the table itself are ever scanned for this.
        """
        progress = self.progress()
        mine = F.when(F.col("run_id") == F.lit(run_id), F.struct(*PROGRESS.fieldNames()))
        row = progress.agg(
            F.max("max_transfer_id").alias("top_id"),
            F.max(F.when(F.col("phase").isin("appended", "base"), F.col("to_block"))).alias("top_block"),
            F.max(F.when(F.col("phase") == "base", F.lit(1))).alias("has_base"),
            F.collect_list(mine).alias("mine"),
        ).first()
        top_id = -1 if row["top_id"] is None else int(row["top_id"])
        top_block = row["top_block"]
        if self.base is not None and row["has_base"] is None:
            base = self.base.agg(F.max("block_number"), F.max("transfer_id")).first()
            base_block, base_id = base[0], (-1 if base[1] is None else int(base[1]))
            self.record_progress("base", "base", None, base_block, 0, base_id)
            top_id = max(top_id, base_id)
            if base_block is not None:
                top_block = base_block if top_block is None else max(top_block, base_block)
        phases = {r["phase"]: r for r in row["mine"]} if run_id is not None else {}
        return RunState(phases, top_id, top_block)

    def max_transfer_id(self) -> int:
        """Greatest transfer_id stored, -1 when empty (from the progress table)."""
        return self.run_state().max_transfer_id

    def high_block(self) -> int | None:
        """Greatest block stored or recorded as scanned (None for an empty store).

        Appended rows always lie inside a recorded range, so the progress table alone
        answers this without scanning the table. A range that was staged but not appended
        does not count: the next run takes it up again.
        """
        return self.run_state().high_block

    def progress(self) -> DataFrame:
        """Recorded appends: run id, block range, rows appended, greatest id, time."""
        return self.spark.read.schema(PROGRESS).parquet(f"{self.path}/_progress")

    # -- sender totals -----------------------------------------------------------------
    def _published(self) -> str | None:
        """Folder of the sender totals published last."""
        newest = self.progress().where("phase = 'profiles'").agg(F.max_by("detail", "recorded_at")).first()
        return newest[0]

    def published_totals(self) -> DataFrame | None:
        """Sender totals as published last, or None: sender_address, tx_count, total_volume_usd."""
        folder = self._published()
        return None if folder is None else self.spark.read.schema(SENDER_TOTALS).parquet(f"{folder}/totals")

    def unpublished_rows(self) -> tuple[DataFrame, list[str]]:
        """Rows of the runs that the published totals do not cover yet, and those runs.

        They are read from where the runs staged them, so no other stored row is.
        """
        runs = self.progress().where("phase = 'appended' and rows_appended > 0").select("run_id").distinct()
        folder = self._published()
        if folder is not None:
            runs = runs.join(self.spark.read.schema("run_id string").parquet(f"{folder}/runs"), "run_id", "left_anti")
        staged = self.progress().where("phase = 'staged'").join(runs, "run_id", "left_semi").select("run_id", "detail").collect()
        folders = [r["detail"] for r in staged]
        reader = self.spark.read.schema(schemas.TRANSFERS)
        return (reader.parquet(*folders) if folders else self.spark.createDataFrame([], schemas.TRANSFERS)), [r["run_id"] for r in staged]

    def sender_totals(self) -> DataFrame:
        """Number and sum of the rows each sender has stored, up to date.

        The published totals are added to those of later runs, so only new rows are counted.
        Until totals are published, the base is counted too.
        """
        known = self.published_totals()
        if known is None:
            known = totals_by_sender(self.base if self.base is not None else self.spark.createDataFrame([], schemas.TRANSFERS))
        return add_totals(known, totals_by_sender(self.unpublished_rows()[0]))

    def publish_totals(self) -> None:
        """Writes the current sender totals as a new table, which then replaces the last one."""
        with self.writing():
            folder = f"{self.path}/_profiles/{new_attempt()}"
            _, runs = self.unpublished_rows()
            self.sender_totals().write.parquet(f"{folder}/totals")
            covered = self.spark.createDataFrame([(r,) for r in runs], "run_id string")
            before = self._published()
            if before is not None:
                covered = covered.union(self.spark.read.schema("run_id string").parquet(f"{before}/runs"))
            covered.coalesce(1).write.parquet(f"{folder}/runs")
            self.record_progress("profiles", "profiles", None, None, 0, -1, detail=folder)

    # -- appending ---------------------------------------------------------------------
    def new_rows(
        self,
        batch: DataFrame,
        clock: datetime,
        lo: int | None = None,
        hi: int | None = None,
        next_free_id: int | None = None,
    ) -> DataFrame:
        """Stamped rows of ``batch`` (one decoded row per key) whose key is not stored.

        Stored keys are read only for the batch's block range [lo, hi] (computed when not
        given), so an incremental run touches a few row groups of one or two era folders.
        New ids start above every stored id: packed keys of the batch are at least
        ``lo * 2^24``, and the offset lifts them above the greatest stored id when needed.
        """
        if lo is None or hi is None:
            lo, hi = block_bounds(batch)
        if lo is None:
            return stamp_transfers(batch.where(F.lit(False)), clock)
        fresh = new_transfers(batch, restrict_to_blocks(self.read_blocks(lo, hi), lo, hi), self.key)
        floor = self.max_transfer_id() + 1 if next_free_id is None else next_free_id
        offset = max(0, floor - (lo << LOG_INDEX_BITS))
        return stamp_transfers(fresh, clock, offset)

    # -- log keys seen by streaming runs ------------------------------------------------
    def remember_logs(self, keys: DataFrame, run_id: str, attempt: str) -> None:
        """Write the (block_number, log_index) keys a run has taken its copy of, as one
        attempt folder per era; the run's ``staged`` record makes the attempt visible."""
        folder = f"{self.path}/_seen_logs"
        (
            keys.select("block_number", "log_index", era_label(F.col("block_number")).alias("era"))
            .withColumn("run_id", F.lit(run_id))
            .withColumn("attempt", F.lit(attempt))
            .write.mode("append")
            .partitionBy("era", "run_id", "attempt")
            .parquet(folder)
        )

    def seen_logs(self, lo: int, hi: int, exclude_run: str | None = None) -> DataFrame:
        """Log keys of blocks lo..hi taken by other committed streaming runs (era folders
        outside the range are pruned); ``exclude_run`` leaves out one run's own keys."""
        folder = f"{self.path}/_seen_logs"
        ensure_folder(self.spark, folder, SEEN_LOGS)
        keys = self.spark.read.schema(SEEN_LOGS).parquet(folder).where(
            F.col("era").isin(*era_labels_for_range(lo, hi)) & F.col("block_number").between(lo, hi)
        )
        staged = self.progress().where(F.col("phase") == "staged")
        if exclude_run is not None:
            staged = staged.where(F.col("run_id") != exclude_run)
        commits = staged.select(F.col("run_id").alias("_r"), F.col("seen_logs").alias("_a"))
        cond = (F.col("run_id") == F.col("_r")) & (F.col("attempt") == F.col("_a"))
        return keys.join(commits, cond, "left_semi").select("block_number", "log_index")

    def appended(self) -> DataFrame:
        """Rows appended under ``path`` (the base excluded)."""
        return self._appended().select(*schemas.TRANSFER_COLUMNS)

    def append(
        self,
        batch: DataFrame,
        clock: datetime,
        run_id: str | None = None,
        block_range: tuple[int, int] | None = None,
        bounds: tuple[int | None, int | None] | None = None,
        state: "RunState | None" = None,
        quarantine: str | None = None,
        seen_logs: str | None = None,
    ) -> "Appended":
        """Append the not-yet-stored keys of ``batch`` and return the rows of this run.

        Two recorded phases make a run safe to retry under the same ``run_id``:

        * ``staged``: the new rows (anti-joined against stored keys, ids and clock stamped)
          are written to ``_staging/<run_id>`` and read back, so the append and the returned
          rows are the same materialised data and lineage is cut;
        * ``appended``: the staged rows are written to the era folders.

        Each attempt stages into a new folder and the ``staged`` record names it, so a
        retry never overwrites or deletes an earlier attempt's files.

        A retry after ``staged`` reuses the staged rows (recomputing them would find them
        stored and return nothing) and writes only those still missing; a retry after
        ``appended`` only returns them. Progress is recorded only after the data it
        describes is written. ``bounds`` may give known block bounds of ``batch`` (any
        enclosing range works) to save a pass; ``block_range`` is the range recorded as
        scanned, when it differs from the data's. ``state`` may pass the run's state read
        just before (saving a read); ``quarantine`` names the attempt folder of the run's
        quarantined logs, recorded together with the staging folder.
        """
        run_id = run_id or uuid.uuid4().hex
        state = state or self.run_state(run_id)
        done = state.phases
        if "appended" in done:
            if "staged" not in done:
                return Appended(self.spark.createDataFrame([], schemas.TRANSFERS), 0)
            staging = done["staged"]["detail"]
            return Appended(self.spark.read.schema(schemas.TRANSFERS).parquet(staging), int(done["appended"]["rows_appended"]))
        resumed = "staged" in done
        if bounds == (None, None) and not resumed and seen_logs is None:
            # Nothing to store: the scanned range is all there is to record.
            self.record_progress(run_id, "appended", *(block_range or bounds), 0, state.max_transfer_id)
            return Appended(self.spark.createDataFrame([], schemas.TRANSFERS), 0)
        if resumed:
            rec = done["staged"]
            n, top, rec_lo, rec_hi = int(rec["rows_appended"]), rec["max_transfer_id"], rec["from_block"], rec["to_block"]
            staging = rec["detail"]
        else:
            # Each attempt stages into its own folder; only the recorded one is ever read.
            staging = f"{self.path}/_staging/{run_id}/{new_attempt()}"
            if bounds is None:
                batch = materialize(batch)
                bounds = block_bounds(batch)
            lo, hi = bounds
            floor = state.max_transfer_id + 1
            self.new_rows(batch, clock, lo, hi, next_free_id=floor).write.mode("errorifexists").parquet(staging)
            stats = self.spark.read.schema(schemas.TRANSFERS).parquet(staging).agg(
                F.count(F.lit(1)), F.max("transfer_id")
            ).first()
            n, top = int(stats[0]), max(stats[1] if stats[1] is not None else -1, floor - 1)
            rec_lo, rec_hi = block_range if block_range is not None else (lo, hi)
            self.record_progress(
                run_id, "staged", rec_lo, rec_hi, n, top, detail=staging, quarantine=quarantine, seen_logs=seen_logs
            )
        staged = self.spark.read.schema(schemas.TRANSFERS).parquet(staging)
        if n:
            to_write = staged
            if resumed:
                lo, hi = block_bounds(staged)
                to_write = new_transfers(staged, restrict_to_blocks(self.read_blocks(lo, hi), lo, hi), self.key)
            write_era_partitioned(to_write, self.path, mode="append", rows_per_file=ROWS_PER_FILE, n_rows=n, growing_eras=self.growing_eras)
        self.record_progress(run_id, "appended", rec_lo, rec_hi, n, top)
        return Appended(staged, n)

    def stage_runs(
        self, batch: DataFrame, clock: datetime, first: int, last: int, heights: int, next_free_id: int
    ) -> dict[int, StagedRun]:
        """Stage the new rows of many runs at once: run n covers ``heights`` blocks from
        ``first + n * heights``, none past ``last``. ``append_staged`` then appends run by run.

        ``batch`` should come in ranges of blocks, so that a run's rows lie in few files.
        Runs without new rows are left out.
        """
        stored = self.read_blocks(first, last)
        if not stored.isEmpty():
            batch = new_transfers(batch, stored, self.key).repartitionByRange("block_number")
        folder = f"{self.path}/_staging/{first}-{last}/{new_attempt()}"
        rows = stamp_transfers(batch, clock, max(0, next_free_id - (first << LOG_INDEX_BITS)))
        nth = run_number(first, heights)
        rows.withColumn("run", nth).write.mode("errorifexists").partitionBy("run").parquet(folder)
        staged = self.spark.read.schema(schemas.TRANSFERS).parquet(folder).groupBy(nth.alias("run"))
        found = staged.agg(F.count(F.lit(1)).alias("n"), F.max("transfer_id").alias("top")).collect()
        return {r["run"]: StagedRun(f"{folder}/run={r['run']}", r["n"], r["top"]) for r in found}

    def append_staged(self, run_id: str, lo: int, hi: int, run: StagedRun, quarantine: str | None = None) -> Appended:
        """Append a run of ``stage_runs``, recorded in the same two phases as by ``append``."""
        if not run.count:
            ensure_folder(self.spark, run.folder, schemas.TRANSFERS)
        self.record_progress(run_id, "staged", lo, hi, run.count, run.max_transfer_id, detail=run.folder, quarantine=quarantine)
        rows = self.spark.read.schema(schemas.TRANSFERS).parquet(run.folder)
        if run.count:
            write_era_partitioned(rows, self.path, n_rows=run.count, growing_eras=self.growing_eras)
        self.record_progress(run_id, "appended", lo, hi, run.count, run.max_transfer_id)
        return Appended(rows, run.count)

    def phases(self, run_id: str) -> dict:
        """Recorded phases of ``run_id``: {phase: progress row}."""
        return self.run_state(run_id).phases

    def record_progress(
        self,
        run_id: str,
        phase: str,
        lo: int | None,
        hi: int | None,
        rows: int,
        max_id: int,
        detail: str | None = None,
        quarantine: str | None = None,
        seen_logs: str | None = None,
    ) -> None:
        """Add one row to the progress table. It is written without a Spark job, as runs can be many."""
        row = (run_id, phase, lo, hi, int(rows), int(max_id), detail, quarantine, seen_logs, datetime.now(timezone.utc))
        out = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist([dict(zip(PROGRESS.fieldNames(), row))], PROGRESS_FILE), out)
        put_file(self.spark, f"{self.path}/_progress", f"part-{uuid.uuid4().hex}.parquet", out.getvalue().to_pybytes())


__all__ = ["KEY", "STORED", "Appended", "RunState", "TransferStore", "era_label", "era_labels_for_range", "write_era_partitioned"]
