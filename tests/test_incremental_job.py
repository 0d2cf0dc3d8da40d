"""The scheduled ingest job over a tables folder built by the test."""

import glob
import os
import shutil
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from ledgerspark import schemas
from ledgerspark.config import TOKEN_CONTRACT, TRANSFER_TOPIC
from ledgerspark.model.wallet_model import WalletModel
from ledgerspark.plans.ingest import incremental_ingest, ingest_checkpoint_job
from ledgerspark.plans.model import model_metadata_job, train_wallet_model
from ledgerspark.plans.streams import stream_ingest, stream_ingest_counts
from ledgerspark.plans.wallets import total_records_job
from ledgerspark.sources.store import TransferStore
from ledgerspark.sources.tables import STORE_CONF
from ledgerspark.streaming.ingest import start_ingest_stream

T0 = datetime(2026, 6, 30, tzinfo=timezone.utc)
CLOCK = datetime(2026, 7, 1, tzinfo=timezone.utc)
WORD = "0x" + "0" * 24


def _tables(spark, folder):
    # Made-up landing for the test: blocks 100..112 with one or two logs each, except 104-105.
    logs = []
    for block in range(100, 113):
        if block in (104, 105):
            continue
        logs.append((block, 0, TOKEN_CONTRACT, "0x" + f"{block:064x}", [TRANSFER_TOPIC, WORD + "aa" * 20, WORD + "bb" * 20], hex(block * 10**6), T0))
        if block % 3 == 0:
            logs.append((block, 1, TOKEN_CONTRACT.lower(), "0x" + f"{block:064x}", [TRANSFER_TOPIC, WORD + "cc" * 20, WORD + "bb" * 20], "0x1", T0))
    spark.createDataFrame(logs, schemas.RAW_LOGS).write.parquet(f"{folder}/raw_logs.parquet")
    raw = [(111, 5, TOKEN_CONTRACT, bytes.fromhex("ab" * 32), [bytes.fromhex(TRANSFER_TOPIC[2:]), bytes(12) + bytes.fromhex("dd" * 20), bytes(12) + bytes.fromhex("bb" * 20)], (7).to_bytes(2, "big"), T0)]
    spark.createDataFrame(raw, schemas.RAW_LOGS_BYTES).write.parquet(f"{folder}/raw_logs_bytes.parquet")
    one = Decimal("0.000001")
    stored = [(1, 99, "0x" + "ee" * 32, "0x" + "aa" * 20, "0x" + "bb" * 20, Decimal(1), one, one, T0, 0)]
    spark.createDataFrame(stored, schemas.TRANSFERS).write.parquet(f"{folder}/transfers.parquet")
    attempts = [(1, 1, 99, T0, 112, "ok", 1, None)]
    spark.createDataFrame(attempts, schemas.FETCH_ATTEMPTS).write.parquet(f"{folder}/fetch_attempts.parquet")


def test_runs_continue_from_the_checkpoint(spark, scratch):
    _tables(spark, f"{scratch}/tables")
    store_path = f"{scratch}/store"
    first = incremental_ingest(spark, f"{scratch}/tables", store_path=store_path, clock=CLOCK, first_block=1)
    assert sorted(r["block_number"] for r in first.collect()) == [100, 101, 102, 103]
    second = incremental_ingest(spark, f"{scratch}/tables", store_path=store_path, clock=CLOCK, first_block=1)
    assert sorted(r["block_number"] for r in second.collect()) == [106, 107, 108, 109]  # 105 is empty
    third = incremental_ingest(spark, f"{scratch}/tables", store_path=store_path, clock=CLOCK, first_block=1, batch_size=100)
    got = sorted((r["block_number"], r["log_index"]) for r in third.collect())
    # Never past the tip (112). Block 111 has two transactions: one from each landing; its
    # text transaction also has a second log (index 1), of which only index 0 is kept.
    assert got == [(110, 0), (111, 0), (111, 5), (112, 0)]
    at_tip = incremental_ingest(spark, f"{scratch}/tables", store_path=store_path, clock=CLOCK, first_block=1)
    assert at_tip.count() == 0
    store = TransferStore(spark, store_path)
    rows = store.appended().collect()
    assert len({(r["block_number"], r["transaction_hash"]) for r in rows}) == len(rows)
    ids = [r["transfer_id"] for r in sorted(rows, key=lambda r: (r["block_number"], r["log_index"]))]
    assert ids == sorted(ids) and min(ids) > 1


def test_a_run_that_broke_off_is_taken_up_again(spark, scratch, monkeypatch):
    _tables(spark, f"{scratch}/tables")
    args = {"store_path": f"{scratch}/store", "clock": CLOCK, "first_block": 1}

    def broken(*_, **__):
        raise OSError("made up for the test: the era write fails")

    with monkeypatch.context() as patched:
        patched.setattr("ledgerspark.sources.store.write_era_partitioned", broken)
        with pytest.raises(OSError):
            incremental_ingest(spark, f"{scratch}/tables", **args)
    for _ in range(3):
        incremental_ingest(spark, f"{scratch}/tables", **args)
    blocks = {r["block_number"] for r in TransferStore(spark, f"{scratch}/store").appended().collect()}
    assert blocks == {*range(100, 104), *range(106, 113)}


def test_queries_see_ingested_transfers(spark, scratch):
    _tables(spark, f"{scratch}/tables")
    incremental_ingest(spark, f"{scratch}/tables", store_path=f"{scratch}/store", clock=CLOCK, first_block=1)
    spark.conf.set(STORE_CONF, f"{scratch}/store")
    try:
        assert total_records_job(spark, f"{scratch}/tables").first()[0] == 5
        assert ingest_checkpoint_job(spark, f"{scratch}/tables").first()[0] == 103
        # Ingestion itself goes on from the store.
        incremental_ingest(spark, f"{scratch}/tables", store_path=f"{scratch}/store", clock=CLOCK, first_block=1)
        assert total_records_job(spark, f"{scratch}/tables").first()[0] == 9
    finally:
        spark.conf.unset(STORE_CONF)


def test_two_streams_feed_one_store(spark, scratch):
    store = TransferStore(spark, f"{scratch}/store")
    for name, blocks in (("one", (200, 201)), ("two", (300, 301))):
        # Made-up logs for the test.
        logs = [(b, 0, TOKEN_CONTRACT, "0x" + f"{b:064x}", [TRANSFER_TOPIC, WORD + "aa" * 20, WORD + "bb" * 20], "0x5", T0) for b in blocks]
        spark.createDataFrame(logs, schemas.RAW_LOGS).write.parquet(f"{scratch}/{name}")
        start_ingest_stream(spark, f"{scratch}/{name}", store, f"{scratch}/checkpoint-{name}", f"{scratch}/out-{name}").awaitTermination()
    assert sorted(r["block_number"] for r in store.appended().collect()) == [200, 201, 300, 301]


def test_stream_jobs_read_a_file_and_a_folder_alike(spark, scratch):
    _tables(spark, f"{scratch}/folder")
    os.makedirs(f"{scratch}/file")
    for name in ("transfers", "raw_logs"):
        spark.read.parquet(f"{scratch}/folder/{name}.parquet").coalesce(1).write.parquet(f"{scratch}/{name}")
        (part,) = glob.glob(f"{scratch}/{name}/part-*")
        shutil.copy(part, f"{scratch}/file/{name}.parquet")
    for job, key in ((stream_ingest, "transaction_hash"), (stream_ingest_counts, "block_number")):
        folder, file = (sorted(r[key] for r in job(spark, f"{scratch}/{kind}").collect()) for kind in ("folder", "file"))
        assert folder == file and folder


def test_model_saves_can_be_repeated(spark, sf0001, scratch):
    root = f"{scratch}/models"
    for _ in range(2):
        assert train_wallet_model(spark, sf0001, model_root=root, clock=CLOCK).count() == 1
    later = datetime(2026, 8, 1, tzinfo=timezone.utc)
    assert model_metadata_job(spark, sf0001, clock=later, model_root=root).count() == 1
    assert WalletModel.load(spark, root).version == "v20260701_0000"
