"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000  # a key with more than this part of all rows is hot, so there are fewer hot keys


def join_counted(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with the row of ``table`` that has their key.

    ``table`` has each key once, and in column n how many of the ``total`` rows have it. Hot keys
    are joined by broadcast, which is bounded by their number, so they are never dealt to one
    task; all others are shuffled. Rows without a partner go. Column n is left out.
    """
    hot = F.broadcast(table.where(F.col("n") * SHARE > total).drop("n"))
    rest = table.where(F.col("n") * SHARE <= total).drop("n")
    cold = rows.join(hot.select(key), key, "left_anti").join(rest, key)
    return rows.join(hot, key).unionByName(cold)


def join_skewed(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``join_counted`` for a ``table`` that does not know how many rows have each key.

    ``rows`` is read several times and should be stored.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return join_counted(rows, table.join(counts, key), key, total)
