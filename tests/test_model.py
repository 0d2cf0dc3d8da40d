"""Wallet model: scaler statistics, forest properties, threshold, persistence."""

import math
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.model import forest as iforest
from ledgerspark.model import scaler
from ledgerspark.model.wallet_model import ModelUnavailable, WalletModel, train
from ledgerspark.plans import model as jobs

CLOCK = datetime(2026, 7, 1, 12, 30, tzinfo=timezone.utc)


def features(spark, rows):
    return spark.createDataFrame(rows, "wallet_address string, tx_count double, total_volume_usd double, avg_tx_size double")


def test_interpolated_quartiles(spark):
    df = features(spark, [(f"w{i}", float(v), float(v), 5.0) for i, v in enumerate([1, 2, 3, 4, 10, 100])])
    stats = {r["feature"]: r for r in scaler.robust_scaler_fit(df).collect()}
    assert stats["tx_count"]["median"] == 3.5 and stats["tx_count"]["scale"] == 6.25
    assert stats["tx_count"]["q25"] == 2.25 and stats["tx_count"]["q75"] == 8.5
    assert stats["avg_tx_size"]["scale"] == 1.0  # a constant feature is not erased
    summary = {r["feature"]: r for r in scaler.feature_summary(df).collect()}
    assert summary["tx_count"]["p25"] == 2.25 and summary["tx_count"]["count"] == 6
    one = scaler.feature_summary(df.limit(1)).collect()
    assert all(r["std"] is None for r in one)
    none = scaler.feature_summary(df.where("false")).collect()
    assert len(none) == 3 and all(r["count"] == 0 and r["mean"] is None for r in none)


def test_approx_quartiles_are_close(spark):
    df = spark.range(0, 5000).select(
        F.col("id").cast("string").alias("wallet_address"),
        ((F.col("id") * 7) % 5000).cast("double").alias("tx_count"),
        F.col("id").cast("double").alias("total_volume_usd"),
        F.lit(1.0).alias("avg_tx_size"),
    )
    exact = {r["feature"]: r for r in scaler.robust_scaler_fit(df).collect()}
    approx = {r["feature"]: r for r in scaler.robust_scaler_fit(df, approx=True).collect()}
    for f in ("tx_count", "total_volume_usd"):
        for q in ("q25", "median", "q75"):
            assert abs(exact[f][q] - approx[f][q]) <= 0.01 * 5000


def _brute_path(nodes, t, x, psi):
    k = 1
    while True:
        n = nodes[(t, k)]
        if n["is_leaf"]:
            return (k.bit_length() - 1) + float(iforest.average_path_length(n["size"]))
        k = 2 * k + (1 if x[n["feature"]] > n["split"] else 0)


def test_forest_shape_and_scores_match_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(f"w{i}", *map(float, rng.normal(size=3))) for i in range(400)]
    rows += [("outlier", 40.0, 40.0, 40.0)]
    df = features(spark, rows).checkpoint()
    run = train(spark, df, CLOCK, n_trees=25)
    psi = run.model.forest.psi
    assert psi == 256
    nodes = run.nodes.toPandas()
    assert nodes.groupby("tree").size().max() <= 2 * psi - 1
    assert set(nodes.tree) == set(range(25))
    root_sizes = nodes[nodes.node == 1]["size"]
    assert (root_sizes == psi).all()  # each tree drew exactly psi distinct rows
    depth = np.floor(np.log2(nodes.node.to_numpy()))
    assert depth.max() <= math.ceil(math.log2(psi))
    table = {(r.tree, r.node): r._asdict() for r in nodes.itertuples(index=False)}
    scores = {r["wallet_address"]: r["risk_score"] for r in run.scores.collect()}
    c = float(iforest.average_path_length(psi))
    scaled = {r["wallet_address"]: (r["tx_count"], r["total_volume_usd"], r["avg_tx_size"]) for r in run.scaled.collect()}
    for w, *_ in rows[:20] + rows[-1:]:
        mean = sum(_brute_path(table, t, scaled[w], psi) for t in range(25)) / 25
        assert abs(scores[w] - (-(2 ** (-mean / c)))) < 1e-12
    assert all(-1 <= s < 0 for s in scores.values())
    assert scores["outlier"] == min(scores.values())
    assert run.model.flagged >= 1


def test_equal_features_equal_scores(spark):
    rows = [(f"w{i}", float(i % 5), float(i % 7), 1.0) for i in range(120)]
    run = train(spark, features(spark, rows), CLOCK, n_trees=20)
    by_features = {}
    for r in run.scores.join(features(spark, rows), "wallet_address").collect():
        by_features.setdefault((r["tx_count"], r["total_volume_usd"]), set()).add(r["risk_score"])
    assert all(len(v) == 1 for v in by_features.values())


def test_threshold_flags_about_five_percent(spark, sf001):
    run = jobs._fit(spark, sf001, CLOCK)
    n, flagged = run.model.profiles, run.model.flagged
    assert math.floor(0.05 * (n - 1)) <= flagged <= math.floor(0.05 * (n - 1)) + 1
    top = run.scores.join(jobs.training_features(spark, sf001), "wallet_address").orderBy(F.desc("tx_count")).first()
    assert top["risk_score"] < run.model.threshold


def test_training_guard_and_save_load(spark, scratch):
    small = features(spark, [(f"w{i}", float(i), float(i), 1.0) for i in range(49)])
    assert small.count() < 50
    big = features(spark, [(f"w{i}", float(i), float(i * i), 1.0) for i in range(50)])
    run = train(spark, big, CLOCK, n_trees=10)
    path = run.model.save(spark, f"{scratch}/models", run.stats, run.nodes, run.metadata)
    assert "/v20260701_1230-" in path
    loaded = WalletModel.load(spark, f"{scratch}/models")
    again = {r["wallet_address"]: r["risk_score"] for r in loaded.score(spark, big).collect()}
    first = {r["wallet_address"]: r["risk_score"] for r in run.scores.collect()}
    assert again == first
    meta = run.metadata.first()
    assert meta["model_version"] == "v20260701_1230" and meta["row_count"] == 50
    assert meta["trained_at"].startswith("2026-07-01T12:30:00") and meta["trained_at"].endswith("+00:00")
    assert tuple(meta["hyperparams"]) == ("IsolationForest", "RobustScaler", 0.05, 10, 42)


def test_missing_model_disables_scoring(spark, scratch):
    with pytest.raises(ModelUnavailable):
        WalletModel.load(spark, f"{scratch}/nothing-here")


def test_training_job_skips_small_tables(spark, scratch, sf0001):
    out = jobs.train_wallet_model(spark, sf0001, model_root=f"{scratch}/m", clock=CLOCK, minimum=10**9)
    assert out.count() == 0
    with pytest.raises(ModelUnavailable):
        WalletModel.load(spark, f"{scratch}/m")


def test_wallet_risk_statuses(spark, sf001, scratch):
    model_root = f"{scratch}/m"
    jobs.train_wallet_model(spark, sf001, model_root=model_root, clock=CLOCK)
    risk = jobs.wallet_risk(spark, sf001, model_root=model_root, clock=CLOCK)
    rows = risk.collect()
    assert {r["status"] for r in rows} == {"ok", "invalid_address", "not_found"}
    for r in rows:
        if r["status"] == "ok":
            assert -1 <= r["risk_score"] < 0 and r["transaction_count"] >= 1
            assert r["threat_alert"] == (r["ai_classification"] == "SUSPICIOUS_HIGH_VELOCITY_ANOMALY")
        else:
            assert r["risk_score"] is None and r["transaction_count"] is None


def test_rank_quantiles_equal_in_task_quantiles(spark):
    from ledgerspark.model import quantiles

    df = spark.range(0, 3001).select(
        ((F.col("id") * 7919) % 1009).cast("double").alias("a"),
        F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") / 7).alias("b"),
        F.lit(2.5).alias("c"),
    ).repartition(5)
    qs = [0.05, 0.25, 0.5, 0.75, 0.999]
    by_rank = quantiles.quantiles_by_rank(df, ["a", "b", "c"], qs)
    in_task = quantiles.quantiles_in_task(df, ["a", "b", "c"], qs)
    for col in ("a", "b", "c"):
        assert by_rank[col] == pytest.approx(in_task[col], rel=1e-12, abs=1e-12)
    empty = quantiles.quantiles_by_rank(df.where("false"), ["a"], qs)
    assert empty["a"] == [None] * len(qs)


def test_scaler_by_rank_matches_small_path(spark):
    rows = [(f"w{i}", float(i % 17), float(i * i % 101), float(i % 5)) for i in range(500)]
    df = features(spark, rows)
    small = {r["feature"]: tuple(r)[1:] for r in scaler.robust_scaler_fit(df).collect()}
    ranked = {r["feature"]: tuple(r)[1:] for r in scaler.robust_scaler_fit(df, in_task_limit=0).collect()}
    assert small.keys() == ranked.keys()
    for k in small:
        assert small[k] == pytest.approx(ranked[k])


def test_bulk_scores_flag_the_busiest_sender(spark, sf001, scratch):
    model_root = f"{scratch}/m2"
    jobs.train_wallet_model(spark, sf001, model_root=model_root, clock=CLOCK)
    risk = jobs.score_all_senders(spark, sf001, model_root=model_root, output=f"{scratch}/risk", clock=CLOCK)
    busiest = risk.orderBy(F.desc("transaction_count"), "wallet_address").first()
    assert busiest["threat_alert"] and busiest["ai_classification"] == "SUSPICIOUS_HIGH_VELOCITY_ANOMALY"
    eligible = risk.where("transaction_count >= 2")
    share = eligible.where("threat_alert").count() / eligible.count()
    assert 0.03 <= share <= 0.08
    assert risk.count() == risk.select("wallet_address").distinct().count()
    assert risk.where((F.col("risk_score") < -1) | (F.col("risk_score") >= 0)).count() == 0


def test_retrain_only_when_grown(spark, sf001, scratch):
    root = f"{scratch}/models"
    first = jobs.retrain_if_grown(spark, sf001, root, clock=CLOCK)
    assert first.count() == 1  # no saved version yet
    versions = WalletModel.versions(spark, root).collect()
    assert [v["model_version"] for v in versions] == ["v20260701_1230"]
    later = datetime(2026, 7, 2, tzinfo=timezone.utc)
    assert jobs.retrain_if_grown(spark, sf001, root, clock=later).count() == 0  # no growth since
    assert WalletModel.versions(spark, f"{scratch}/none").count() == 0
