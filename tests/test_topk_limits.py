"""Limit rules of the top-k reports."""

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import transfers
from ledgerspark.sources import tables


def test_whale_alert_limits(spark, sf001):
    stored = tables.read_transfers(spark, sf001)
    assert transfers.alert_limit(25) == 25 and transfers.alert_limit(1000) == 100 and transfers.alert_limit(0) == 0
    with pytest.raises(ValueError):
        transfers.alert_limit(-1)
    assert transfers.whale_alerts(stored, limit=1000).count() == 100
    assert transfers.whale_alerts(stored, limit=0).count() == 0
    rows = transfers.whale_alerts(stored, limit=100).collect()
    assert all(r["amount_usd"] >= 50000 for r in rows)
    keys = [(r["block_number"],) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_largest_transfer_limits(spark, sf001):
    stored = tables.read_transfers(spark, sf001)
    assert transfers.largest_transfers(stored, 0).count() == 0
    with pytest.raises(ValueError):
        transfers.largest_transfers(stored, -3)
    everything = transfers.largest_transfers(stored, 10**9).collect()
    assert len(everything) == stored.count()
    keys = [(r["amount_usd"], r["transfer_id"]) for r in everything]
    assert keys == sorted(keys, reverse=True)  # large n is ranked by a distributed sort


def test_large_top_k_equals_small_top_k(spark, sf001):
    from ledgerspark.operators import ranking

    stored = tables.read_transfers(spark, sf001)
    order = [F.desc("amount_usd"), F.desc("transfer_id")]
    small = [r["transfer_id"] for r in stored.orderBy(*order).limit(500).collect()]
    saved = ranking.TOPK_IN_MEMORY
    ranking.TOPK_IN_MEMORY = 10
    try:
        large = [r["transfer_id"] for r in ranking.top_rows(stored, order, 500).collect()]
    finally:
        ranking.TOPK_IN_MEMORY = saved
    assert large == small


def test_empty_and_reversed_ranges(spark, sf001):
    stored = tables.read_transfers(spark, sf001)
    assert transfers.transfers_in_block_range(stored, 48_000_010, 47_999_990).count() == 0
    when = stored.agg({"ingested_at": "max"}).first()[0]
    assert transfers.transfers_in_time_range(stored, when, when).count() == 0
