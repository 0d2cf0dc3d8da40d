"""Exact interpolated quantiles that stay distributed at any size.

Spark's ``percentile`` is exact but its final merge holds every distinct value of a column in
one task. Above ``IN_TASK_LIMIT`` values the quantiles are found by rank instead: the values
are sorted with range partitioning, numbered 1..n with per-partition offsets
(``operators.ranking``), and only the few rows at the needed ranks reach the driver. Both
ways give the value at position (n - 1) * q of the ascending values, interpolated linearly
between the two neighbouring ranks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import with_row_number

# Values per column up to which Spark's in-task ``percentile`` is used.
IN_TASK_LIMIT = 5_000_000


def _interpolate(lo_val: float, hi_val: float, pos: float) -> float:
    lower, higher = math.floor(pos), math.ceil(pos)
    if lower == higher:
        return lo_val
    return (higher - pos) * lo_val + (pos - lower) * hi_val


def quantiles_by_rank(df: DataFrame, cols: list[str], qs: list[float]) -> dict[str, list[float | None]]:
    """{column: [quantile per q]} computed by global ranking (nulls ignored)."""
    pairs = F.array(*[F.struct(F.lit(i).alias("f"), F.col(c).cast("double").alias("x")) for i, c in enumerate(cols)])
    long = df.select(F.inline(pairs)).where(F.col("x").isNotNull())
    counts = dict(long.groupBy("f").count().collect())  # one row per column
    offsets, running = {}, 0
    for i in range(len(cols)):
        offsets[i] = running
        running += counts.get(i, 0)
    wanted: dict[int, list[tuple[int, float]]] = {}
    ranks = set()
    for i in range(len(cols)):
        n = counts.get(i, 0)
        for q in qs:
            if n == 0:
                continue
            pos = (n - 1) * q
            for r in (math.floor(pos), math.ceil(pos)):
                ranks.add(offsets[i] + r + 1)
            wanted.setdefault(i, []).append((q, pos))
    values = {}
    if ranks:
        numbered = with_row_number(long, [F.asc("f"), F.asc("x")], name="_rank")
        values = {r["_rank"]: r["x"] for r in numbered.where(F.col("_rank").isin(sorted(ranks))).collect()}
    out: dict[str, list[float | None]] = {}
    for i, c in enumerate(cols):
        if i not in wanted:
            out[c] = [None] * len(qs)
            continue
        row = []
        for _, pos in wanted[i]:
            lo_rank = offsets[i] + math.floor(pos) + 1
            hi_rank = offsets[i] + math.ceil(pos) + 1
            row.append(_interpolate(values[lo_rank], values[hi_rank], pos))
        out[c] = row
    return out


def quantiles_in_task(df: DataFrame, cols: list[str], qs: list[float]) -> dict[str, list[float | None]]:
    """{column: [quantile per q]} with Spark's exact ``percentile`` (one aggregate)."""
    row = df.agg(*[F.percentile(F.col(c).cast("double"), F.lit(qs)).alias(c) for c in cols]).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(qs)) for c in cols}


def exact_quantiles(df: DataFrame, cols: list[str], qs: list[float], n: int | None = None, limit: int = IN_TASK_LIMIT) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles, in one task when ``n`` is small enough, else by rank."""
    if n is None:
        n = df.count()
    if n <= limit:
        return quantiles_in_task(df, cols, qs)
    return quantiles_by_rank(df, cols, qs)
