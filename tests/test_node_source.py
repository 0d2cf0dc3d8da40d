"""The live-node data source, driven by an in-process fake node (no network)."""

import sys
from datetime import datetime, timezone
from decimal import Decimal

from pyspark import cloudpickle

from ledgerspark import schemas
from ledgerspark.config import TOKEN_CONTRACT, TRANSFER_TOPIC
from ledgerspark.plans.ingest import incremental_ingest_from_node
from ledgerspark.sources.node import EvmLogSource, read_node_logs, split_fetch_errors
from ledgerspark.sources.store import TransferStore

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLOCK = datetime(2026, 7, 1, tzinfo=timezone.utc)
WORD = "0x" + "0" * 24


def _log(block, index, tx, amount):
    # Made-up node reply for the test, shaped like eth_getLogs results.
    return {
        "blockNumber": hex(block),
        "logIndex": hex(index),
        "address": TOKEN_CONTRACT,
        "transactionHash": "0x" + f"{tx:064x}",
        "topics": [TRANSFER_TOPIC, WORD + "aa" * 20, WORD + "bb" * 20],
        "data": hex(amount),
    }


CHAIN = {
    50_000_001: [_log(50_000_001, 0, 1, 5 * 10**12), _log(50_000_001, 3, 1, 7)],
    50_000_002: [_log(50_000_002, 1, 2, 10**6)],
    50_000_003: [_log(50_000_003, 0, 3, 2)],
}
TIP = 50_000_050
BROKEN = {50_000_002}


class FakeNode(EvmLogSource):
    """Answers from CHAIN; blocks in BROKEN always fail."""

    @classmethod
    def name(cls):
        return "fake_evm_logs"

    def call(self, method, params):
        if method == "eth_blockNumber":
            return hex(TIP)
        block = int(params[0]["fromBlock"], 16)
        if block in BROKEN:
            raise ConnectionError("node timed out")
        return CHAIN.get(block, [])


def test_batch_read_returns_logs_and_error_rows(spark):
    fetched = read_node_logs(spark, "fake://node", 50_000_001, 50_000_004, source=FakeNode, blocks_per_partition=2)
    rows = fetched.collect()
    assert sorted((r["block_number"], r["log_index"]) for r in rows if r["fetch_error"] is None) == [
        (50_000_001, 0), (50_000_001, 3), (50_000_003, 0)
    ]
    errors = [r for r in rows if r["fetch_error"] is not None]
    assert [r["block_number"] for r in errors] == [50_000_002] and "timed out" in errors[0]["fetch_error"]
    logs, failed = split_fetch_errors(fetched)
    assert logs.where("block_number = 50000002").count() == 0 and failed.count() == 1


def test_scheduled_runs_from_the_node(spark, scratch):
    one = Decimal("0.000001")
    base = spark.createDataFrame(
        [(1, 50_000_000, "0x" + "ee" * 32, "0x" + "aa" * 20, "0x" + "bb" * 20, Decimal(1), one, one, CLOCK, 0)],
        schemas.TRANSFERS,
    )
    store = TransferStore(spark, f"{scratch}/store", base=base)
    first = incremental_ingest_from_node(spark, "fake://node", store, f"{scratch}/work", clock=CLOCK, source=FakeNode)
    got = sorted((r["block_number"], r["log_index"], str(r["adjusted_amount"])) for r in first.collect())
    assert got == [(50_000_001, 0, "5000000.000000"), (50_000_003, 0, "0.000002")]
    assert [r["block_number"] for r in spark.read.parquet(f"{scratch}/work/failed_fetches").collect()] == [50_000_002]
    second = incremental_ingest_from_node(spark, "fake://node", store, f"{scratch}/work", clock=CLOCK, source=FakeNode)
    assert second.count() == 0  # blocks 50,000,006..50,000,010 hold no logs
    assert store.high_block() == 50_000_010  # empty blocks still move the checkpoint


def test_stream_from_the_node(spark, scratch):
    from ledgerspark.streaming.ingest import start_node_ingest_stream

    store = TransferStore(spark, f"{scratch}/store", base=spark.createDataFrame([], schemas.TRANSFERS))
    query = start_node_ingest_stream(
        spark, "fake://node", 50_000_001, store, f"{scratch}/ckpt", f"{scratch}/out", source=FakeNode, blocks_per_partition=10
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r["block_number"], r["log_index"]) for r in store.appended().collect())
    assert got == [(50_000_001, 0), (50_000_003, 0)]
    assert [r["block_number"] for r in spark.read.parquet(f"{scratch}/out/failed_fetches").collect()] == [50_000_002]
