"""Hot keys and invariances: results equal brute force and do not depend on batching or
partitioning."""

from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.config import TOKEN_CONTRACT, TRANSFER_TOPIC
from ledgerspark.operators import decode, dedup, landings, wallets
from ledgerspark.plans.ingest import ingest_logs
from ledgerspark.sources.store import TransferStore

T0 = datetime(2026, 6, 1, tzinfo=timezone.utc)
HOT = "0x" + "11" * 20


def skewed_transfers(spark, n=3000):
    """One sender holds a third of all rows; the rest spread over 200 senders."""
    rows = []
    for i in range(n):
        sender = HOT if i % 3 == 0 else "0x" + f"{i % 200:040x}"
        receiver = HOT if i % 17 == 0 else "0x" + f"{(i * 7) % 300:040x}"
        amount = Decimal(i % 97) + Decimal("0.000001") * (i % 13)
        rows.append((i + 1, 48_000_000 + i, "0x" + f"{i:064x}", sender, receiver, amount * 1_000_000, amount, amount, T0, 0))
    return spark.createDataFrame(rows, schemas.TRANSFERS).repartition(6), rows


def test_hot_sender_profiles_match_brute_force(spark):
    df, rows = skewed_transfers(spark)
    counts, sums = defaultdict(int), defaultdict(Decimal)
    for r in rows:
        counts[r[3]] += 1
        sums[r[3]] += r[6]
    got = {r["wallet_address"]: r for r in wallets.wallet_profiles(df).collect()}
    expected = {w for w, c in counts.items() if c >= 2}
    assert set(got) == expected
    assert got[HOT]["tx_count"] == 1000 and got[HOT]["total_volume_usd"] == sums[HOT]
    for w in expected:
        assert got[w]["tx_count"] == counts[w] and got[w]["total_volume_usd"] == sums[w]
        assert abs(got[w]["avg_tx_size"] - float(sums[w]) / counts[w]) < 1e-9
    assert wallets.eligible_wallets(df).first()[0] == len(expected)
    ranked = wallets.profiles_by_activity(wallets.wallet_profiles(df)).collect()
    assert [r["wallet_address"] for r in sorted(ranked, key=lambda r: r["rank"])][0] == HOT
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(expected) + 1))


def test_hot_wallet_activity_matches_brute_force(spark):
    df, rows = skewed_transfers(spark)
    # Made-up request table for the test: the hot wallet (twice, in two cases) and one other.
    requests = spark.createDataFrame(
        [(1, HOT, T0, "public"), (2, HOT.upper().replace("0X", "0x"), T0, "public"), (3, "0x" + f"{5:040x}", T0, "public")],
        schemas.WALLET_REQUESTS,
    )
    got = sorted((r["wallet_address"], r["transfer_id"], r["direction"]) for r in wallets.wallet_activity(requests, df).collect())
    expected = []
    for w in (HOT, "0x" + f"{5:040x}"):
        for r in rows:
            s, rcv = r[3] == w, r[4] == w
            if s or rcv:
                expected.append((w, r[0], "self" if s and rcv else "out" if s else "in"))
    assert got == sorted(expected)


def _log(block, idx, tx, amount):
    word = "0x" + "0" * 24
    return (block, idx, TOKEN_CONTRACT, "0x" + f"{tx:064x}", [TRANSFER_TOPIC, word + "aa" * 20, word + "bb" * 20], hex(amount), T0)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 30), st.integers(0, 4), st.integers(0, 10**9)), min_size=1, max_size=40),
    st.integers(1, 4),
)
def test_any_split_by_block_gives_the_same_table(spark, tmp_path_factory, logs, parts):
    rows = [_log(50_000_000 + b, i, tx, a) for b, i, tx, a in logs]
    clock = datetime(2026, 7, 1, tzinfo=timezone.utc)
    whole = TransferStore(spark, str(tmp_path_factory.mktemp("whole")), base=spark.createDataFrame([], schemas.TRANSFERS))
    ingest_logs(whole, spark.createDataFrame(rows, schemas.RAW_LOGS), clock, str(tmp_path_factory.mktemp("q1")))
    split = TransferStore(spark, str(tmp_path_factory.mktemp("split")), base=spark.createDataFrame([], schemas.TRANSFERS))
    for p in range(parts):
        batch = [r for r in rows if (r[0] - 50_000_000) % parts == p]
        if batch:
            ingest_logs(split, spark.createDataFrame(batch, schemas.RAW_LOGS), clock, str(tmp_path_factory.mktemp("q2")))
    cols = ["block_number", "log_index", "transaction_hash", "raw_amount", "adjusted_amount"]
    a = sorted(map(tuple, whole.read().select(*cols).collect()))
    b = sorted(map(tuple, split.read().select(*cols).collect()))
    assert a == b


def test_decoding_does_not_depend_on_partitioning(spark, sf0001):
    raw = spark.read.schema(schemas.RAW_LOGS).parquet(f"{sf0001}/raw_logs.parquet")

    def run(df):
        events = landings.first_copy_per_log(decode.transfer_event_filter(df))
        return sorted(map(tuple, dedup.dedup_first_transfer(decode.decode_transfers(events)).collect()))

    assert run(raw.repartition(1)) == run(raw.repartition(7, F.rand(3)))
