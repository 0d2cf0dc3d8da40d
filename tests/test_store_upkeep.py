"""One writer at a time, catching up in runs, sender totals kept current, newest whales first."""

import os
import subprocess
import sys
import threading

import pytest
from pyspark.sql import functions as F

from frames import explain_text
from ledgerspark.operators import transfers
from ledgerspark.plans import ingest, model, stored
from ledgerspark.sources import store as store_module
from ledgerspark.sources import tables
from ledgerspark.sources.store import TransferStore, totals_by_sender
from ledgerspark.sources.writer import StoreBusy, only_writer
from test_ingest import CLOCK, frame, log


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_second_writer_is_refused(spark, scratch):
    store = TransferStore(spark, f"{scratch}/t")
    refused = []

    def second():
        try:
            ingest.ingest_logs(store, frame(spark, [log(50_000_001, 0, "ab", 7)]), CLOCK, f"{scratch}/q")
        except StoreBusy as error:
            refused.append(str(error))

    with store.writing():
        thread = threading.Thread(target=second)
        thread.start()
        thread.join()
        assert len(refused) == 1 and store.path in refused[0] and store.appended().count() == 0
    second()
    assert len(refused) == 1 and store.appended().count() == 1
    assert [f for f in os.listdir(f"{store.path}/_writers") if not f.startswith(".")] == []


def test_a_dead_writer_is_passed_over(spark, scratch):
    child = subprocess.run([sys.executable, "-c", "import os, socket; print(f'{socket.gethostname()}@{os.getpid()}')"], capture_output=True, text=True)
    os.makedirs(f"{scratch}/t/_writers")
    open(f"{scratch}/t/_writers/0@{child.stdout.strip()}", "w").close()
    with only_writer(spark, f"{scratch}/t"):
        pass
    open(f"{scratch}/t/_writers/1@elsewhere@1", "w").close()
    with pytest.raises(StoreBusy):
        with only_writer(spark, f"{scratch}/t"):
            pass
    with only_writer(spark, f"{scratch}/t", silence=0.0):
        pass


def test_catching_up_in_runs_stores_what_one_run_does(spark, sf0001, scratch):
    ids = ["transfer_id", "ingested_at"]
    whole = ingest.catch_up_ingest(spark, sf0001, 10**7, f"{scratch}/whole", CLOCK)
    assert whole.count() == 1
    parts = ingest.catch_up_ingest(spark, sf0001, 3_000, f"{scratch}/parts", CLOCK).orderBy("from_block").collect()
    total = whole.first()
    assert len(parts) > 1 and total.inserted > 0
    assert parts[0].from_block == total.from_block and parts[-1].to_block == total.to_block
    assert all(a.to_block + 1 == b.from_block for a, b in zip(parts, parts[1:]))
    for name in whole.columns[2:]:
        assert sum(r[name] for r in parts) == total[name]
    assert all(r.transfer_events == r.rejected + r.duplicate + r.inserted for r in parts)
    stores = [TransferStore(spark, f"{scratch}/{n}").appended().drop(*ids) for n in ("whole", "parts")]
    assert same(*stores)
    assert ingest.catch_up_ingest(spark, sf0001, 3_000, f"{scratch}/parts", CLOCK).count() == 0


def test_catching_up_goes_on_after_a_stop(spark, sf0001, scratch, monkeypatch):
    real, runs = ingest.ingest_heights, []

    def stops(*args):
        if len(runs) == 1:
            raise RuntimeError("stopped")
        runs.append(args)
        return real(*args)

    monkeypatch.setattr(ingest, "ingest_heights", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.catch_up_ingest(spark, sf0001, 4_000, f"{scratch}/t", CLOCK)
    monkeypatch.setattr(ingest, "ingest_heights", real)
    rest = ingest.catch_up_ingest(spark, sf0001, 4_000, f"{scratch}/t", CLOCK)
    assert rest.agg(F.min("from_block")).first()[0] == runs[0][4] + 1
    whole = ingest.catch_up_ingest(spark, sf0001, 10**7, f"{scratch}/whole", CLOCK)
    assert whole.first().inserted == TransferStore(spark, f"{scratch}/t").appended().count()


def test_catching_up_takes_few_jobs_for_each_run(spark, sf0001, scratch):
    spark.sparkContext.setJobGroup("many-runs", "catching up in many runs")
    try:
        runs = ingest.catch_up_ingest(spark, sf0001, 100, f"{scratch}/t", CLOCK).count()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert runs > 50
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("many-runs")) < 2 * runs


def test_catching_up_goes_on_after_a_run_broke_off(spark, sf0001, scratch, monkeypatch):
    real, writes = store_module.write_era_partitioned, []

    def breaks(*args, **options):
        writes.append(real(*args, **options))
        if len(writes) == 2:
            raise OSError("made up for the test: the run dies when its rows are written but not recorded")

    with monkeypatch.context() as patch:
        patch.setattr(store_module, "write_era_partitioned", breaks)
        with pytest.raises(OSError):
            ingest.catch_up_ingest(spark, sf0001, 200, f"{scratch}/t", CLOCK)
    rest = ingest.catch_up_ingest(spark, sf0001, 200, f"{scratch}/t", CLOCK).orderBy("from_block").collect()
    whole = ingest.catch_up_ingest(spark, sf0001, 200, f"{scratch}/whole", CLOCK).orderBy("from_block").collect()
    assert rest == whole[-len(rest):] and rest[0].inserted > 0
    stores = [TransferStore(spark, f"{scratch}/{n}") for n in ("t", "whole")]
    assert same(*(s.appended().drop("transfer_id") for s in stores))
    assert stores[0].appended().select("transfer_id").distinct().count() == stores[0].appended().count()
    quarantined = [ingest.read_quarantine(spark, f"{s.path}/_quarantine", s) for s in stores]
    assert same(*quarantined) and quarantined[0].count() == sum(r.rejected for r in whole)


def test_rescored_wallets_and_totals_survive_a_crash(spark, sf0001, scratch, monkeypatch):
    base = tables.read_earlier_transfers(spark, sf0001)
    with monkeypatch.context() as patch:
        # Made-up failure: the run dies when its transfers are stored but not yet scored.
        patch.setattr(model, "train", lambda *args, **options: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            model.rescore_active_wallets(spark, sf0001, f"{scratch}/t", CLOCK)
    store = TransferStore(spark, f"{scratch}/t", base=base)
    new = store.appended()
    assert new.count() > 0
    rows = model.rescore_active_wallets(spark, sf0001, f"{scratch}/t", CLOCK)
    assert {r[0] for r in rows.select("wallet_address").collect()} == {r[0] for r in new.select("sender_address").collect()}
    recount = totals_by_sender(store.read())
    assert same(store.sender_totals(), recount) and same(store.published_totals(), recount)
    checked = rows.join(recount, rows.wallet_address == recount.sender_address)
    assert checked.where("transactions_after != tx_count or volume_after_usd != total_volume_usd").count() == 0
    earlier = rows.join(totals_by_sender(base), rows.wallet_address == F.col("sender_address"), "left")
    assert earlier.where("transactions_before != coalesce(tx_count, 0) or (tx_count is null) != (risk_before is null)").count() == 0
    expected = "CASE WHEN threat_after AND NOT coalesce(threat_before, false) THEN 'raised' WHEN NOT threat_after AND threat_before THEN 'cleared' ELSE 'unchanged' END"
    assert rows.where(f"alert != {expected}").count() == 0
    assert model.rescore_active_wallets(spark, sf0001, f"{scratch}/t", CLOCK).count() == 0


def test_totals_count_new_rows_only(spark, scratch):
    store = TransferStore(spark, f"{scratch}/t")
    ingest.ingest_logs(store, frame(spark, [log(50_000_001, 0, "ab", 7)]), CLOCK, f"{scratch}/q")
    store.publish_totals()
    ingest.ingest_logs(store, frame(spark, [log(50_000_002, 0, "cd", 8), log(50_000_003, 0, "ef", 9)]), CLOCK, f"{scratch}/q")
    fresh, runs = store.unpublished_rows()
    assert len(runs) == 1 and fresh.count() == 2
    assert same(store.sender_totals(), totals_by_sender(store.read()))
    store.publish_totals()
    assert store.unpublished_rows()[1] == []


@pytest.mark.parametrize("limit", [1, 3, 5, 100])
def test_latest_whales_equal_the_full_scan(spark, scratch, limit):
    usd = 60_000 * 10**6
    rows = [log(block, i, f"0{i}", usd) for block in (47_100_000, 48_200_000, 49_999_999, 50_000_000, 50_000_007) for i in (0, 1)]
    store = TransferStore(spark, f"{scratch}/t", growing_eras=True)
    ingest.ingest_logs(store, frame(spark, rows), CLOCK, f"{scratch}/q")
    found = stored.latest_whale_alerts(store, limit)
    assert found.collect() == transfers.whale_alerts(store.read(), limit).collect()
    assert found.count() == min(limit, 10)


def test_latest_whales_read_no_old_eras(spark, scratch):
    usd = 60_000 * 10**6
    store = TransferStore(spark, f"{scratch}/t", growing_eras=True)
    ingest.ingest_logs(store, frame(spark, [log(b, 0, "ab", usd) for b in (47_100_000, 48_200_000, 50_900_000, 50_900_001)]), CLOCK, f"{scratch}/q")
    plan = explain_text(stored.latest_whale_alerts(store, 2))
    assert "era_50m" in plan and "era_48m" not in plan and "era_47m" not in plan


def test_statement_of_one_wallet(spark, sf0001, scratch):
    every = stored.wallet_statements(spark, sf0001, f"{scratch}/s")
    wallet = every.groupBy("wallet_address").count().orderBy(F.desc("count")).first()[0]
    own = stored.statement_of(spark, f"{scratch}/s", wallet.upper().replace("0X", "0x"))
    assert [r.entry for r in own.collect()] == list(range(1, own.count() + 1))
    assert "PushedFilters: [IsNotNull(wallet_address), EqualTo(wallet_address" in explain_text(own)
    last = every.groupBy("wallet_address").agg(F.max_by("balance_usd", "entry").alias("balance"))
    assert last.agg(F.sum("balance")).first()[0] == 0
