"""Distributed global row numbering (1..n) in a total order.

A window over the whole table would put every row in one task. Instead the data is sorted
with range partitioning, checkpointed so the partition layout is fixed, and each row gets
its partition's starting offset plus its position inside the partition. Only one count per
partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

_MONO_ID_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def with_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be total)."""
    ordered = materialize(df.orderBy(*order))
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = dict(tagged.groupBy("_pid").count().collect())  # one row per non-empty partition
    n_parts = max(sizes) + 1 if sizes else 0
    offsets, running = [], 0
    for pid in range(n_parts):
        offsets.append(running)
        running += sizes.get(pid, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets or [0]]), F.col("_pid") + 1)
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _MONO_ID_PARTITION_SHIFT)
    return tagged.select(
        (offset_of + position + F.lit(1)).alias(name), *[F.col(c) for c in df.columns]
    )


# Rows up to which a top-k keeps each task's best rows in memory (TakeOrderedAndProject).
TOPK_IN_MEMORY = 100_000


def top_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (which must be total), in that order.

    Small ``n`` plans as a top-k: each task keeps its best ``n`` rows and only those are
    merged. A large ``n`` would make every task hold ``n`` rows in memory, so beyond
    ``TOPK_IN_MEMORY`` the rows are numbered by a distributed sort instead and filtered.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    if n <= TOPK_IN_MEMORY:
        return df.orderBy(*order).limit(n)
    ranked = with_row_number(df, order, name="_top_rank")
    return ranked.where(F.col("_top_rank") <= n).orderBy("_top_rank").drop("_top_rank")
