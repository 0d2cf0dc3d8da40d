"""Continuous ingestion of the text landing, whale alerts from it, and per-block counts.

The landing is a folder of Parquet files read as a file stream. Progress lives in the
query's checkpoint folder (offsets and commits), so a stopped query resumes where it
stopped; Spark refuses to run two active queries on one checkpoint, which keeps a single
writer per store.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..config import TOKEN_CONTRACT, TRANSFER_TOPIC, WHALE_THRESHOLD_USD
from ..operators import decode, landings
from ..operators.transfers import ALERT_COLUMNS
from ..plans.ingest import ingest_logs
from ..session import materialize, resolve_clock
from ..sources import node
from ..sources.commits import CommitLog, ensure_folder, new_attempt
from ..sources.store import TransferStore, era_label, era_labels_for_range

ALERTS = "alerts"
QUARANTINE = "quarantine"
SEEN_COUNTED = (
    "block_number long, log_index int, landed_at timestamp, is_event int, is_decoded int, "
    "era string, batch_id long, attempt string"
)
ALERT_READ = (
    "block_number long, transaction_hash string, sender_address string, receiver_address string, "
    "amount_usd double, ingested_at timestamp, run_id string, attempt string"
)


def read_landing(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The text landing as a stream with the declared schema. ``landing`` is a folder, or a
    pattern that matches a folder or a single file."""
    reader = spark.readStream.schema(schemas.RAW_LOGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def stream_run_id(spark: SparkSession, batch_id: int) -> str:
    """The run id of the micro-batch at work; the same when the micro-batch is repeated."""
    return f"stream-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_ingest_stream(
    spark: SparkSession,
    landing: str,
    store: TransferStore,
    checkpoint: str,
    outputs: str,
    clock: Callable[[int], datetime] | None = None,
    threshold=WHALE_THRESHOLD_USD,
    available_now: bool = True,
    interval: str = "120 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest the landing into ``store``, one ``ingest_logs`` run per micro-batch.

    Each micro-batch is run ``stream-<query id>-<batch_id>`` in the store's progress table
    (the query id belongs to the checkpoint, so streams that share a store stay apart), so a
    micro-batch replayed after a failure reuses its staged rows: no key is appended twice
    and no alert is lost or repeated. Whale alerts of the rows a micro-batch appended are
    written to ``<outputs>/alerts/run_id=<run>/attempt=<attempt>`` and recorded as
    phase ``alerted``; quarantined logs go to ``<outputs>/quarantine``. Readers see only
    recorded attempts. ``clock(batch_id)`` gives the micro-batch's ingestion time (default:
    when the micro-batch runs).
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        run_id = stream_run_id(spark, batch_id)
        when = clock(batch_id) if clock else resolve_clock(spark)
        result = ingest_logs(store, batch, when, f"{outputs}/{QUARANTINE}", run_id=run_id, remember_logs=True)
        if "alerted" in result.phases_before:
            return
        whales = result.appended.where(F.col("adjusted_amount") >= F.lit(threshold)).select(
            *ALERT_COLUMNS[:4], F.col("adjusted_amount").cast("double").alias("amount_usd"), "ingested_at"
        )
        attempt = new_attempt()
        whales.write.mode("errorifexists").parquet(f"{outputs}/{ALERTS}/run_id={run_id}/attempt={attempt}")
        store.record_progress(run_id, "alerted", None, None, result.inserted, -1, detail=attempt)

    writer = (
        read_landing(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def start_node_ingest_stream(
    spark: SparkSession,
    url: str,
    from_block: int,
    store: TransferStore,
    checkpoint: str,
    outputs: str,
    source: type[node.EvmLogSource] = node.EvmLogSource,
    clock: Callable[[int], datetime] | None = None,
    available_now: bool = False,
    interval: str = "120 seconds",
    **options: str,
) -> StreamingQuery:
    """Ingest straight from a live node: each trigger offers the blocks up to the node's
    tip, executors fetch them by block range, failed blocks are dropped whole and appended
    to ``<outputs>/failed_fetches`` for retry, and the rest is ingested exactly as in
    ``start_ingest_stream`` (one run per micro-batch in the progress table)."""
    spark.dataSource.register(source)
    reader = spark.readStream.format(source.name()).option("url", url).option("from_block", str(from_block))
    for key, value in options.items():
        reader = reader.option(key, str(value))

    def run(batch: DataFrame, batch_id: int) -> None:
        run_id = stream_run_id(spark, batch_id)
        when = clock(batch_id) if clock else resolve_clock(spark)
        fetched = materialize(batch)
        logs, failed = node.split_fetch_errors(fetched)
        if "staged" not in store.phases(run_id):
            failed.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{outputs}/failed_fetches")
        ingest_logs(store, logs, when, f"{outputs}/{QUARANTINE}", run_id=run_id, remember_logs=True)

    writer = reader.load().writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_alerts(spark: SparkSession, outputs: str, store: TransferStore) -> DataFrame:
    """Every whale alert the stream emitted (recorded attempts only)."""
    ensure_folder(spark, f"{outputs}/{ALERTS}", ALERT_READ)
    rows = spark.read.schema(ALERT_READ).parquet(f"{outputs}/{ALERTS}")
    commits = store.progress().where(F.col("phase") == "alerted").select(
        F.col("run_id").alias("_r"), F.col("detail").alias("_a")
    )
    cond = (F.col("run_id") == F.col("_r")) & (F.col("attempt") == F.col("_a"))
    return rows.join(commits, cond, "left_semi").select(*ALERT_COLUMNS)


def start_counts_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    output: str,
    contract: str = TOKEN_CONTRACT,
    topic: str = TRANSFER_TOPIC,
    available_now: bool = True,
    interval: str = "120 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-block log counts current as the landing streams in.

    Every log counts once, as its earliest landed copy, whatever the arrival order. A
    ledger under ``<output>/_seen_logs`` holds, per counted log, the landing time and flags
    of the copy counted so far (read only for a micro-batch's block range). A micro-batch
    counts logs it sees first, and when it brings an earlier-landed copy of a counted log
    it emits the difference between the two copies' flags. Per-block deltas go to
    ``<output>/batch_id=<id>/attempt=<attempt>``; the micro-batch's commit row in
    ``<output>/_commits`` makes its ledger entries and deltas visible together, so a
    replayed micro-batch neither loses nor double-counts. ``read_counts`` sums the deltas.
    """
    commits = CommitLog(spark, f"{output}/_commits")
    ledger = f"{output}/_seen_logs"
    ensure_folder(spark, ledger, SEEN_COUNTED)
    keys = ["block_number", "log_index"]

    def run(batch: DataFrame, batch_id: int) -> None:
        key = str(batch_id)
        if commits.committed(key) is not None:
            return
        bounds = Observation("bounds")
        first = landings.first_copy_per_log(batch).observe(
            bounds, F.min("block_number").alias("lo"), F.max("block_number").alias("hi")
        )
        event = decode.is_transfer_event(contract, topic)
        flagged = materialize(
            decode.with_checks(first.withColumn("_event", event)).select(
                *keys,
                "landed_at",
                F.col("_event").cast("int").alias("is_event"),
                (F.col("_event") & F.col("reject_reason").isNull()).cast("int").alias("is_decoded"),
            )
        )
        b = bounds.get
        if b["lo"] is None:
            prior = spark.createDataFrame([], "block_number long, log_index int, p_landed timestamp, p_event int, p_decoded int")
        else:
            entries = commits.visible(
                spark.read.schema(SEEN_COUNTED).parquet(ledger).where(
                    F.col("era").isin(*era_labels_for_range(b["lo"], b["hi"]))
                    & F.col("block_number").between(b["lo"], b["hi"])
                ),
                F.col("batch_id").cast("string"),
            )
            best = F.min_by(F.struct("landed_at", "is_event", "is_decoded"), F.col("landed_at"))
            prior = entries.groupBy(*keys).agg(best.alias("p")).select(
                *keys,
                F.col("p.landed_at").alias("p_landed"),
                F.col("p.is_event").alias("p_event"),
                F.col("p.is_decoded").alias("p_decoded"),
            )
        joined = flagged.join(prior, keys, "left")
        new = F.col("p_landed").isNull()
        better = new | (F.col("landed_at") < F.col("p_landed"))
        changes = materialize(
            joined.where(better).select(
                *keys,
                "landed_at",
                "is_event",
                "is_decoded",
                F.when(new, F.lit(1)).otherwise(F.lit(0)).alias("d_seen"),
                (F.col("is_event") - F.coalesce(F.col("p_event"), F.lit(0))).alias("d_event"),
                (F.col("is_decoded") - F.coalesce(F.col("p_decoded"), F.lit(0))).alias("d_decoded"),
                (
                    (F.col("is_event") - F.col("is_decoded"))
                    - (F.coalesce(F.col("p_event"), F.lit(0)) - F.coalesce(F.col("p_decoded"), F.lit(0)))
                ).alias("d_rejected"),
            )
        )
        attempt = new_attempt()
        (
            changes.select(*keys, "landed_at", "is_event", "is_decoded", era_label(F.col("block_number")).alias("era"))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .withColumn("attempt", F.lit(attempt))
            .write.mode("append")
            .partitionBy("era", "batch_id", "attempt")
            .parquet(ledger)
        )
        deltas = changes.groupBy("block_number").agg(
            F.sum("d_seen").cast("long").alias("logs_seen"),
            F.sum("d_event").cast("long").alias("transfer_events"),
            F.sum("d_decoded").cast("long").alias("decoded"),
            F.sum("d_rejected").cast("long").alias("rejected"),
        )
        deltas.write.mode("errorifexists").parquet(f"{output}/batch_id={batch_id}/attempt={attempt}")
        commits.commit(key, attempt)

    writer = read_landing(spark, landing, max_files_per_trigger).writeStream.foreachBatch(run)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current per-block counts: the sum of the committed micro-batch deltas."""
    schema = "block_number long, logs_seen long, transfer_events long, decoded long, rejected long, batch_id long, attempt string"
    ensure_folder(spark, output, schema)
    deltas = CommitLog(spark, f"{output}/_commits").visible(
        spark.read.schema(schema).parquet(output), F.col("batch_id").cast("string")
    )
    return deltas.groupBy("block_number").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("logs_seen", "transfer_events", "decoded", "rejected")]
    )
