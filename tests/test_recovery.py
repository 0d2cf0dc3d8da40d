"""Refetched blocks, repaired tables and refreshed risk: what a second run does, and totals."""

from pyspark.sql import functions as F

from frames import explain_text
from ledgerspark.operators import dedup
from ledgerspark.plans import ingest, model, stored
from ledgerspark.sources import tables
from ledgerspark.sources.store import TransferStore
from test_ingest import CLOCK, empty_transfers, frame, log


def test_blocks_retried_twice_are_stored_once(spark, sf0001, scratch):
    first = ingest.retry_failed_blocks(spark, sf0001, f"{scratch}/t", CLOCK, f"{scratch}/list1").collect()
    assert {r["status"] for r in first} == {"recovered", "late", "failed"}
    assert all(r["inserted"] == 0 for r in first if r["status"] == "failed")
    table = TransferStore(spark, f"{scratch}/t", base=tables.read_earlier_transfers(spark, sf0001))
    assert table.appended().count() == sum(r["inserted"] for r in first) > 0
    again = ingest.retry_failed_blocks(spark, sf0001, f"{scratch}/t", CLOCK, f"{scratch}/list2").collect()
    assert sum(r["inserted"] for r in again) == 0
    still = {r["block_number"] for r in spark.read.parquet(f"{scratch}/list2").collect()}
    assert still == {r["block_number"] for r in first if r["status"] == "failed"}


def test_every_event_is_appended_once(spark, sf0001, scratch):
    events = ingest.ingest_every_event(spark, sf0001, f"{scratch}/events", CLOCK)
    key = dedup.EVENT_KEY
    assert events.count() == events.select(*key).distinct().count() == events.select("transfer_id").distinct().count()
    firsts = ingest.backfill_transfers(spark, sf0001, f"{scratch}/firsts", CLOCK)
    assert firsts.count() < events.count()
    assert firsts.drop("transfer_id").exceptAll(events.drop("transfer_id")).count() == 0
    assert ingest.ingest_every_event(spark, sf0001, f"{scratch}/events", CLOCK).count() == 0


def test_repair_keeps_every_row_somewhere(spark, data_root, scratch):
    root = f"{data_root}/odd"
    repaired = stored.repair_stored_transfers(spark, root, f"{scratch}/tables/transfers.parquet")
    assert dedup.duplicate_audit(repaired).count() == 0
    both = spark.read.parquet(f"{scratch}/tables/transfers.parquet").select(*tables.read_transfers(spark, root).columns)
    assert both.exceptAll(tables.read_transfers(spark, root)).count() == 0
    assert both.count() == tables.read_transfers(spark, root).count()
    # Repaired once more, nothing changes.
    repaired.drop("era").write.parquet(f"{scratch}/again/transfers.parquet")
    again = stored.repair_stored_transfers(spark, f"{scratch}/again")
    assert again.count() == repaired.count() and again.exceptAll(repaired).count() == 0


def test_repair_shuffles_once(spark, sf0001):
    plan = explain_text(dedup.number_copies(tables.read_transfers(spark, sf0001)))
    assert plan.count("Arguments: rangepartitioning") == 1 and "hashpartitioning" not in plan


def test_refreshed_risk_covers_new_transfers(spark, sf0001, scratch):
    before = tables.read_transfers(spark, sf0001).count()
    runs = [
        model.refresh_wallet_risk(spark, sf0001, f"{scratch}/t", f"{scratch}/models", CLOCK)
        .agg(F.sum("transaction_count"), F.count_if(F.col("risk_score").isNull())).first()
        for _ in range(2)
    ]
    appended = TransferStore(spark, f"{scratch}/t").appended().count()
    assert appended > 0
    assert runs[0] == runs[1] == (before + appended, 0)


def test_growing_eras_prune_to_one_folder(spark, scratch):
    store = TransferStore(spark, f"{scratch}/t", base=empty_transfers(spark), growing_eras=True)
    rows = [log(52_000_001, 1, "11", 1), log(53_000_001, 1, "22", 1), log(51_999_999, 1, "33", 1)]
    ingest.ingest_logs(store, frame(spark, rows), CLOCK, f"{scratch}/q")
    found = store.read_blocks(52_000_000, 52_999_999)
    assert [r["block_number"] for r in found.collect()] == [52_000_001]
    plan = explain_text(found)
    assert "era_52m" in plan and "era_51m" not in plan and "era_53m" not in plan
    assert store.read_blocks(0, 2**62).count() == 3
