"""Ingestion behaviour on small hand-built landings."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from frames import explain_text
from ledgerspark import schemas
from ledgerspark.config import TOKEN_CONTRACT, TRANSFER_TOPIC
from ledgerspark.operators import ingest_stats, landings
from ledgerspark.operators.ranking import with_row_number
from ledgerspark.plans.ingest import ingest_logs, read_quarantine
from ledgerspark.sources import store as store_module
from ledgerspark.sources.store import TransferStore, era_label, era_labels_for_range

CLOCK = datetime(2026, 7, 1, tzinfo=timezone.utc)
T0 = datetime(2026, 6, 30, tzinfo=timezone.utc)


def word(addr_hex: str) -> str:
    return "0x" + "0" * 24 + addr_hex


def log(block, idx, tx, amount, sender="aa" * 20, receiver="bb" * 20, landed=T0, address=TOKEN_CONTRACT, topic=TRANSFER_TOPIC):
    return (block, idx, address, "0x" + tx * 32, [topic, word(sender), word(receiver)], hex(amount), landed)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_LOGS)


def empty_transfers(spark):
    return spark.createDataFrame([], schemas.TRANSFERS)


def test_first_log_per_key_and_replay(spark, scratch):
    rows = [
        log(50_000_001, 7, "ab", 2_000_000),
        log(50_000_001, 3, "ab", 1_000_000),  # same transaction, lower log index wins
        log(50_000_001, 3, "ab", 1_000_000),  # exact repeat
        log(50_000_002, 1, "cd", 5 * 10**12),
        log(50_000_002, 2, "ef", 10, address="0x" + "12" * 20),  # another contract
    ]
    store = TransferStore(spark, f"{scratch}/t", base=empty_transfers(spark))
    first = ingest_logs(store, frame(spark, rows), CLOCK, f"{scratch}/q")
    got = {(r["block_number"], r["log_index"]): r for r in first.appended.collect()}
    assert set(got) == {(50_000_001, 3), (50_000_002, 1)}
    assert got[(50_000_001, 3)]["adjusted_amount"] == Decimal("1")
    assert got[(50_000_002, 1)]["amount_usd"] == Decimal("5000000")
    assert all(r["ingested_at"].replace(tzinfo=None) == CLOCK.replace(tzinfo=None) for r in got.values())
    assert got[(50_000_001, 3)]["transfer_id"] < got[(50_000_002, 1)]["transfer_id"]
    assert (first.transfer_events, first.decoded, first.inserted, first.duplicate) == (3, 3, 2, 1)
    before = sorted(map(tuple, store.read().collect()))
    again = ingest_logs(store, frame(spark, rows), CLOCK, f"{scratch}/q")
    assert again.inserted == 0
    assert sorted(map(tuple, store.read().collect())) == before


def test_stored_keys_are_never_appended(spark, scratch):
    base = spark.createDataFrame(
        [(5, 50_000_001, "0x" + "ab" * 32, "0x" + "aa" * 20, "0x" + "bb" * 20, Decimal(1), Decimal("0.000001"), Decimal("0.000001"), T0, 9)],
        schemas.TRANSFERS,
    )
    store = TransferStore(spark, f"{scratch}/t", base=base)
    res = ingest_logs(store, frame(spark, [log(50_000_001, 3, "AB", 7), log(50_000_009, 0, "cd", 8)]), CLOCK, f"{scratch}/q")
    rows = res.appended.collect()
    assert [(r["block_number"]) for r in rows] == [50_000_009]
    assert rows[0]["transfer_id"] > 5
    assert store.read().count() == 2


def test_ids_stay_above_stored_ids_for_old_blocks(spark, scratch):
    store = TransferStore(spark, f"{scratch}/t", base=empty_transfers(spark))
    high = ingest_logs(store, frame(spark, [log(60_000_000, 1, "11", 1)]), CLOCK, f"{scratch}/q").appended.first()
    low = ingest_logs(store, frame(spark, [log(40_000_000, 1, "22", 1)]), CLOCK, f"{scratch}/q").appended.first()
    assert low["transfer_id"] > high["transfer_id"]


def test_quarantine_reasons(spark, scratch):
    bad_hash = (50_000_003, 1, TOKEN_CONTRACT, "0x1234", [TRANSFER_TOPIC, word("aa" * 20), word("bb" * 20)], "0x1", T0)
    short = (50_000_003, 2, TOKEN_CONTRACT, "0x" + "cd" * 32, [TRANSFER_TOPIC, word("aa" * 20)], "0x1", T0)
    junk = (50_000_003, 3, TOKEN_CONTRACT, "0x" + "ef" * 32, [TRANSFER_TOPIC, word("aa" * 20), word("bb" * 20)], "0x12zz", T0)
    wide = (50_000_003, 4, TOKEN_CONTRACT, "0x" + "01" * 32, [TRANSFER_TOPIC, word("aa" * 20), word("bb" * 20)], "0x" + "f" * 64, T0)
    store = TransferStore(spark, f"{scratch}/t", base=empty_transfers(spark))
    res = ingest_logs(store, frame(spark, [bad_hash, short, junk, wide]), CLOCK, f"{scratch}/q", run_id="r1")
    assert res.inserted == 0 and res.rejected == 4
    reasons = {r["log_index"]: r["reject_reason"] for r in read_quarantine(spark, f"{scratch}/q", store).collect()}
    assert reasons == {1: "bad_hash", 2: "bad_topics", 3: "bad_data", 4: "overflow"}


def test_retried_run_reuses_staged_rows(spark, scratch):
    store = TransferStore(spark, f"{scratch}/t", base=empty_transfers(spark))
    rows = frame(spark, [log(50_000_010, 0, "99", 123), log(50_000_011, 0, "98", 1)[:5] + ("0x12zz", T0)])
    first = ingest_logs(store, rows, CLOCK, f"{scratch}/q", run_id="same").appended.collect()
    retry = ingest_logs(store, rows, CLOCK, f"{scratch}/q", run_id="same").appended.collect()
    assert first == retry and len(first) == 1
    assert store.read().count() == 1
    assert read_quarantine(spark, f"{scratch}/q", store).count() == 1


def test_crash_after_staging_is_completed_by_the_retry(spark, scratch):
    store = TransferStore(spark, f"{scratch}/t", base=empty_transfers(spark))
    rows = frame(spark, [log(50_000_020, 0, "97", 5), log(50_000_021, 0, "96", 6)])
    real_write = store_module.write_era_partitioned
    calls = []

    def crash(*args, **kwargs):
        calls.append(1)
        raise RuntimeError("executor lost while writing era folders")

    store_module.write_era_partitioned = crash
    try:
        with pytest.raises(RuntimeError):
            ingest_logs(store, rows, CLOCK, f"{scratch}/q", run_id="r")
    finally:
        store_module.write_era_partitioned = real_write
    assert calls and store.appended().count() == 0 and "staged" in store.phases("r")
    retry = ingest_logs(store, rows, CLOCK, f"{scratch}/q", run_id="r")
    assert retry.inserted == 2 and store.appended().count() == 2
    assert ingest_logs(store, rows, CLOCK, f"{scratch}/q", run_id="r").inserted == 2
    assert store.appended().count() == 2


def test_merge_prefers_earliest_and_text_on_ties(spark):
    text = frame(spark, [log(1, 0, "aa", 5, landed=T0), log(1, 0, "aa", 5, landed=CLOCK)])
    raw = spark.createDataFrame(
        [(1, 0, TOKEN_CONTRACT, bytes.fromhex("aa" * 32), [bytes.fromhex(TRANSFER_TOPIC[2:])], bytes([5]), T0)],
        schemas.RAW_LOGS_BYTES,
    )
    merged = landings.merge_log_landings(text, raw).collect()
    assert len(merged) == 1 and merged[0]["copies"] == 3
    assert merged[0]["data"] == "0x5"  # the text copy wins the tie on landed_at


def test_checkpoint_and_next_batch(spark):
    empty = empty_transfers(spark)
    assert ingest_stats.ingest_checkpoint(empty).first()["checkpoint"] == 47_025_285
    assert ingest_stats.next_block_batch(50_000_000, 50_000_000) is None
    assert ingest_stats.next_block_batch(50_000_000, 50_000_050) == (50_000_001, 50_000_005)
    assert ingest_stats.next_block_batch(50_000_000, 50_000_001) == (50_000_001, 50_000_001)
    assert ingest_stats.next_block_batch(47_025_286, 47_035_286) == (47_025_287, 47_025_291)
    with pytest.raises(ValueError):
        ingest_stats.next_block_batch(1, 2, 0)


def test_chain_tip_fails_without_any_tip(spark):
    attempts = spark.createDataFrame([(1, 1, 5, T0, None, "failed", None, "down")], schemas.FETCH_ATTEMPTS)
    with pytest.raises(Exception):
        ingest_stats.chain_tip(attempts).collect()


def test_era_labels(spark):
    df = spark.range(1).select(
        *[era_label(F.lit(b).cast("long")).alias(str(b)) for b in (46_999_999, 47_000_000, 47_999_999, 48_000_000, 51_999_999, 52_000_000)]
    )
    assert list(df.first()) == ["default", "era_47m", "era_47m", "era_48m", "era_51m", "default"]
    assert era_labels_for_range(47_999_990, 48_000_010) == ["era_47m", "era_48m"]
    assert era_labels_for_range(46_000_000, 47_000_001) == ["default", "era_47m"]
    assert era_labels_for_range(5, 4) == []


def test_block_range_reads_only_touched_eras(spark, scratch):
    store = TransferStore(spark, f"{scratch}/t")
    ingest_logs(store, frame(spark, [log(47_999_995, 0, "01", 1), log(48_000_005, 0, "02", 1), log(49_500_000, 0, "03", 1)]), CLOCK, f"{scratch}/q")
    got = store.read_blocks(47_999_990, 48_000_010)
    assert sorted(r["block_number"] for r in got.collect()) == [47_999_995, 48_000_005]
    plan = explain_text(got)
    assert "PartitionFilters: [era" in plan and "era_48m" in plan and "era_49m" not in plan


def test_global_row_number_matches_sorting(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 1013).alias("k"), F.col("id").alias("v")).repartition(7)
    ranked = with_row_number(df, [F.desc("k"), F.asc("v")]).collect()
    expected = sorted(((r["k"], r["v"]) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert [(r["k"], r["v"]) for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, 2001))


def test_earliest_copy_decides_even_when_a_later_copy_is_valid(spark, scratch):
    good = log(50_000_030, 4, "aa", 9, landed=CLOCK)
    # Made-up broken copy for the test: same log, landed earlier, without topics.
    broken = good[:4] + (None,) + good[5:6] + (T0,)
    store = TransferStore(spark, f"{scratch}/t", base=empty_transfers(spark))
    res = ingest_logs(store, frame(spark, [good, broken]), CLOCK, f"{scratch}/q")
    assert res.inserted == 0 and res.transfer_events == 0


def test_streaming_runs_remember_logs_taken_earlier(spark, scratch):
    good = log(50_000_040, 2, "bb", 11, landed=CLOCK)
    broken = good[:5] + ("0x12zz", T0)  # made-up earlier copy with junk data
    store = TransferStore(spark, f"{scratch}/t", base=empty_transfers(spark))
    first = ingest_logs(store, frame(spark, [broken]), CLOCK, f"{scratch}/q", run_id="s0", remember_logs=True)
    assert first.inserted == 0 and first.rejected == 1
    second = ingest_logs(store, frame(spark, [good]), CLOCK, f"{scratch}/q", run_id="s1", remember_logs=True)
    assert second.inserted == 0 and second.transfer_events == 0
    retry = ingest_logs(store, frame(spark, [broken]), CLOCK, f"{scratch}/q", run_id="s0", remember_logs=True)
    assert retry.rejected == 1  # a retried run still sees its own logs
