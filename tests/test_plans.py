"""Physical plans have the intended shape: JVM-side decoding, pruning, top-k, partial aggregation."""

from frames import explain_text
from ledgerspark.plans import stored, wallets


def test_whale_alerts_are_a_top_k_not_a_sort(spark, sf0001):
    plan = explain_text(stored.whale_alerts_job(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()
    assert "PushedFilters: [IsNotNull(adjusted_amount), GreaterThanOrEqual(adjusted_amount,50000.000000)]" in plan


def test_profiles_aggregate_partially_and_prune_columns(spark, sf0001):
    plan = explain_text(wallets.wallet_profiles_job(spark, sf0001))
    assert "partial_count" in plan and "partial_sum" in plan
    assert "ReadSchema: struct<sender_address:string,adjusted_amount:decimal(20,6)>" in plan


def test_requested_wallets_are_broadcast(spark, sf0001):
    plan = explain_text(wallets.wallet_activity_job(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
