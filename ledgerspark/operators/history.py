"""Wallets over the course of the chain: their busiest blocks and their running balances.

Both go through a wallet's rows in chain order. A wallet may hold a large share of all rows, so
its history is cut into pieces of the chain that separate tasks work on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import USD_SUM
from .dedup import KEY

HOUR_OF_BLOCKS = 1_800  # at two seconds a block
WINDOWS_PER_PIECE = 64
BLOCKS_PER_PIECE = 10_000


def wallet_velocity(stored: DataFrame, window: int = HOUR_OF_BLOCKS) -> DataFrame:
    """Each sender's busiest ``window`` blocks: how many rows it sent there, and their sum.

    A window starts at any block in which the wallet sent; of equally busy ones the first
    counts. ``transaction_count`` is the number of all rows the wallet sent.
    """
    if window < 1:
        raise ValueError("window must be at least one block")
    length = window * WINDOWS_PER_PIECE
    piece, inside = F.floor(F.col("block_number") / length), F.pmod("block_number", F.lit(length))
    usd = F.coalesce(F.sum("adjusted_amount"), F.lit(0)).cast(USD_SUM)
    per_block = stored.groupBy(F.col("sender_address").alias("wallet_address"), "block_number").agg(
        F.count(F.lit(1)).alias("n"), usd.alias("usd")
    )
    # The last windows of a piece reach into the next one, whose first blocks go to both.
    pieces = F.when(inside < window - 1, F.array(piece, piece - 1)).otherwise(F.array(piece))
    ahead = Window.partitionBy("wallet_address", "piece").orderBy("block_number").rangeBetween(0, window - 1)
    windows = per_block.withColumn("piece", F.explode(pieces)).select(
        "*", F.sum("n").over(ahead).alias("peak"), F.sum("usd").over(ahead).alias("peak_usd")
    )
    busiest = F.max(F.struct("peak", (-F.col("block_number")).alias("before"), "peak_usd"))
    return (
        windows.where(F.col("piece").eqNullSafe(piece))
        .groupBy("wallet_address")
        .agg(F.sum("n").alias("transaction_count"), busiest.alias("busiest"))
        .select(
            "wallet_address",
            "transaction_count",
            F.col("busiest.peak").alias("peak_transfers"),
            (-F.col("busiest.before")).alias("from_block"),
            F.col("busiest.peak_usd").cast(USD_SUM).alias("peak_usd"),
        )
    )


def wallet_statements(stored: DataFrame) -> DataFrame:
    """Every wallet's transfers in chain order, numbered from 1, with its balance after each.

    Balances start from 0. Of a key that is stored more than once, the row with the lowest
    transfer_id counts. A transfer to the wallet itself is one entry that changes nothing.
    """
    row = F.struct("transfer_id", "log_index", "sender_address", "receiver_address", "adjusted_amount")
    once = stored.groupBy(*KEY).agg(F.min(row).alias("t")).select("block_number", "t.*")
    amount = F.coalesce("adjusted_amount", F.lit(0)).cast("decimal(20,6)")

    def side(wallet: str, direction: str, other: str, change: F.Column) -> F.Column:
        return F.struct(
            F.col(wallet).alias("wallet_address"),
            F.lit(direction).alias("direction"),
            F.col(other).alias("counterparty_address"),
            change.cast("decimal(20,6)").alias("change_usd"),
        )

    sent = side("sender_address", "out", "receiver_address", -amount)
    received = side("receiver_address", "in", "sender_address", amount)
    itself = side("sender_address", "self", "receiver_address", F.lit(0))
    sides = F.when(F.col("sender_address") == F.col("receiver_address"), F.array(itself)).otherwise(F.array(sent, received))
    entries = once.select(
        "transfer_id", "block_number", "log_index", F.floor(F.col("block_number") / BLOCKS_PER_PIECE).alias("piece"), F.inline(sides)
    ).where("wallet_address is not null")
    piece = ["wallet_address", "piece"]
    so_far = Window.partitionBy(*piece).orderBy("block_number", "log_index", "transfer_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("wallet_address").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = entries.groupBy(*piece).agg(F.count(F.lit(1)).alias("n"), F.sum("change_usd").alias("usd"))
    opening = totals.select(
        *piece,
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("entries_before"),
        F.coalesce(F.sum("usd").over(earlier), F.lit(0)).alias("opening_usd"),
    )
    numbered = entries.select("*", F.count(F.lit(1)).over(so_far).alias("nth"), F.sum("change_usd").over(so_far).alias("moved_usd"))
    return numbered.join(opening, piece).select(
        "wallet_address",
        (F.col("entries_before") + F.col("nth")).alias("entry"),
        "transfer_id",
        "block_number",
        "direction",
        "counterparty_address",
        "change_usd",
        (F.col("opening_usd") + F.col("moved_usd")).cast(USD_SUM).alias("balance_usd"),
    )
