"""Reading Transfer logs straight from an EVM node over JSON-RPC, as a Spark data source.

``evm_logs`` is a Python data source. A batch read covers an inclusive block range and
splits it into partitions of ``blocks_per_partition`` blocks, so fetching runs in parallel
on executors with one ``eth_getLogs`` request per block (the node filters by contract and
first topic). A block whose fetch fails after the retries yields one row with
``fetch_error`` set and no log fields, so the caller can drop that block whole and keep it
for retry while the other blocks land. The streaming reader offers every block up to the
node's current tip, starting after ``from_block - 1``.

Options: ``url`` (required), ``address`` and ``topic`` (defaults: the token contract and
the Transfer topic), ``from_block`` and ``to_block`` (inclusive; ``to_block`` may be
``latest``), ``blocks_per_partition`` (default 100), ``retries`` (default 2) and
``timeout`` seconds (default 30).

The transport is the ``call`` method of the source class; a subclass can replace it (for
example to add authentication).
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from ..config import TOKEN_CONTRACT, TRANSFER_TOPIC

NODE_LOGS = (
    "block_number long, log_index int, address string, transaction_hash string, "
    "topics array<string>, data string, landed_at timestamp, fetch_error string"
)


def json_rpc(url: str, method: str, params: list, timeout: float = 30.0):
    """One JSON-RPC 2.0 call over HTTP; raises on transport or node errors."""
    body = json.dumps({"jsonrpc": "2.0", "id": 1, "method": method, "params": params}).encode()
    request = urllib.request.Request(url, data=body, headers={"Content-Type": "application/json"})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        reply = json.loads(response.read())
    if reply.get("error"):
        raise RuntimeError(f"{method} failed: {reply['error']}")
    return reply["result"]


class BlockRange(InputPartition):
    """Inclusive block range fetched by one task."""

    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


def _block_ranges(first: int, last: int, size: int) -> list[BlockRange]:
    return [BlockRange(b, min(last, b + size - 1)) for b in range(first, last + 1, size)]


class EvmLogSource(DataSource):
    """Transfer logs of one contract fetched from an EVM node (``format("evm_logs")``)."""

    @classmethod
    def name(cls) -> str:
        return "evm_logs"

    def schema(self) -> str:
        return NODE_LOGS

    # -- transport -----------------------------------------------------------------------
    def call(self, method: str, params: list):
        return json_rpc(self.options["url"], method, params, float(self.options.get("timeout", 30)))

    def chain_tip(self) -> int:
        return int(self.call("eth_blockNumber", []), 16)

    def fetch_block(self, block: int) -> Iterator[tuple]:
        """Rows of one block: its logs, or one error row when every attempt failed."""
        address = self.options.get("address", TOKEN_CONTRACT)
        topic = self.options.get("topic", TRANSFER_TOPIC)
        query = {"fromBlock": hex(block), "toBlock": hex(block), "address": address, "topics": [topic]}
        error = None
        for _ in range(int(self.options.get("retries", 2)) + 1):
            try:
                logs = self.call("eth_getLogs", [query])
                break
            except Exception as exc:  # the node's error becomes the block's fetch_error
                error = f"{type(exc).__name__}: {exc}"
        else:
            yield (block, None, None, None, None, None, datetime.now(timezone.utc), error)
            return
        landed = datetime.now(timezone.utc)
        for position, log in enumerate(logs):
            index = log.get("logIndex")
            yield (
                block,
                int(index, 16) if isinstance(index, str) else position,
                log.get("address"),
                log.get("transactionHash"),
                list(log.get("topics") or []),
                log.get("data"),
                landed,
                None,
            )

    # -- readers -------------------------------------------------------------------------
    def reader(self, schema) -> "EvmLogReader":
        return EvmLogReader(self)

    def streamReader(self, schema) -> "EvmLogStreamReader":
        return EvmLogStreamReader(self)


class EvmLogReader(DataSourceReader):
    def __init__(self, source: EvmLogSource):
        self.source = source
        opts = source.options
        self.first = int(opts["from_block"])
        last = opts.get("to_block", "latest")
        self.last = source.chain_tip() if str(last) == "latest" else int(last)
        self.size = int(opts.get("blocks_per_partition", 100))

    def partitions(self):
        return _block_ranges(self.first, self.last, self.size)

    def read(self, partition: BlockRange):
        for block in range(partition.first, partition.last + 1):
            yield from self.source.fetch_block(block)


class EvmLogStreamReader(DataSourceStreamReader):
    """Offsets are {"block": n}: every block up to n has been offered."""

    def __init__(self, source: EvmLogSource):
        self.source = source
        self.size = int(source.options.get("blocks_per_partition", 100))

    def initialOffset(self) -> dict:
        return {"block": int(self.source.options["from_block"]) - 1}

    def latestOffset(self) -> dict:
        return {"block": self.source.chain_tip()}

    def partitions(self, start: dict, end: dict):
        return _block_ranges(int(start["block"]) + 1, int(end["block"]), self.size)

    def read(self, partition: BlockRange):
        for block in range(partition.first, partition.last + 1):
            yield from self.source.fetch_block(block)

    def commit(self, end: dict) -> None:
        return None


def read_node_logs(
    spark: SparkSession,
    url: str,
    first: int,
    last: int | str = "latest",
    source: type[EvmLogSource] = EvmLogSource,
    **options: str,
) -> DataFrame:
    """Logs of blocks first..last fetched from the node at ``url`` (with error rows)."""
    spark.dataSource.register(source)
    reader = spark.read.format(source.name()).option("url", url).option("from_block", str(first))
    reader = reader.option("to_block", str(last))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def split_fetch_errors(fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(logs of blocks that fetched, one row per failed block with its error).

    A block with any error row is dropped whole from the logs (left anti-join on the
    block), matching a fetch that either returns the block's logs or nothing.
    """
    failed = fetched.where(F.col("fetch_error").isNotNull()).select(
        "block_number", F.col("landed_at").alias("attempted_at"), F.col("fetch_error").alias("error")
    )
    logs = fetched.where(F.col("fetch_error").isNull()).drop("fetch_error")
    logs = logs.join(failed.select("block_number").distinct(), "block_number", "left_anti").select(
        "block_number", "log_index", "address", "transaction_hash", "topics", "data", "landed_at"
    )
    return logs, failed
