"""Approximate nearest neighbours by multi-index hashing of binary codes.

A vector's code holds the signs of its coordinates after learned rotations. Codes are cut into
bytes, and each byte has an index of its own. Two codes within a Hamming radius r agree to
within r // m bits in one of their m bytes at least, so probing every index for the bytes that
close retrieves every code within the radius. What it retrieves is ranked by the distance of
the original vectors.

The radius is learned too: within it lie 98 of 100 true neighbours in a sample. A query with
fewer codes inside than it asks for neighbours gets a wider radius. Vectors that are null,
zero, or hold null or non-finite components take no part, nor do those of another length than
most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from .chunks import ragged_take
from .tables import read_table, stored

CODE_BYTES = 32
SAMPLE_VECTORS = 4000  # most vectors that rotations and radius are learned from
INDEX_ROWS, QUERY_ROWS = 8_000, 20_000  # about so many vectors meet in a task
NEAR_BYTES = np.array([[bin(a ^ b).count("1") for b in range(256)] for a in range(256)], np.uint8)


def learn_rotation(centred: np.ndarray, rng: np.random.Generator, rounds: int = 20) -> np.ndarray:
    """A rotation that brings vectors close to the corners of a cube (iterative quantisation)."""
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
        rotation = left @ right
    return rotation


@dataclass(frozen=True)
class Codes:
    """What turns vectors into codes, and the radius to search."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int) -> Codes:
    rng = np.random.default_rng(7)
    centre = sample.mean(axis=0)
    size = sample.shape[1]
    turns = [learn_rotation(sample - centre, rng) for _ in range(-(-CODE_BYTES * 8 // size))]
    codes = Codes(centre, np.hstack(turns)[:, : CODE_BYTES * 8], 0)
    signs = codes.of(sample)
    asked = range(0, len(sample), max(1, len(sample) // 300))
    gaps = []
    for i in asked:
        distance = np.square(sample - sample[i]).sum(axis=1)
        distance[i] = np.inf
        near = np.argsort(distance)[: min(k, len(sample) - 1)]
        gaps.append(np.bitwise_count(signs[near] ^ signs[i]).sum(axis=1))
    gaps = np.concatenate(gaps)
    return Codes(centre, codes.rotation, int(np.quantile(gaps, 0.98)) if len(gaps) else 0)


class MultiIndex:
    """An index for each byte of the codes: the rows that have each value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable").T
        self.sizes = np.array([np.bincount(c, minlength=256) for c in codes.T])
        self.starts = np.cumsum(self.sizes, axis=1) - self.sizes

    def within(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """All rows within ``radius`` of ``code``; a wider one if they are fewer than ``least``."""
        bits = len(code) * 8
        while True:
            found = np.zeros(len(self.codes), bool)
            for i, value in enumerate(code):
                near = np.flatnonzero(NEAR_BYTES[value] <= radius // len(code))
                found[ragged_take(self.rows[i], self.starts[i, near], self.sizes[i, near])] = True
            rows = np.flatnonzero(found)
            rows = rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]
            if len(rows) >= min(least, len(self.codes)) or radius >= bits:
                return rows
            radius = min(bits, radius + 8)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, one of them not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` nearest rows of each query row by Euclidean distance, ties to the smaller id.

    ``vectors`` has the columns vec_id and embedding. Queries and index meet block by block,
    each block giving its ``k`` best, so no task holds more than a block of either.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long"), "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()), "vectors")
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return empty
    rows = rows.where(F.size("embedding") == length.n)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()
    codes = learn_codes(np.stack(sample.embedding).astype(float), k)
    queries = rows.where(is_query)
    n_index, n_query = -(-length["count"] // INDEX_ROWS), max(1, -(-queries.count() // QUERY_ROWS))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    index = rows.withColumn("i", block(n_index)).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(n_query - 1))))
    asked = queries.withColumn("q", block(n_query)).withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(n_index - 1))))

    def search(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(index):
            ids, points = index.vec_id.to_numpy(), np.stack(index.embedding).astype(float)
            tables = MultiIndex(codes.of(points))
            targets = np.stack(asked.embedding).astype(float)
            for query, target, code in zip(asked.vec_id, targets, codes.of(targets)):
                near = tables.within(code, codes.radius, k + 1)
                near = near[ids[near] != query]
                distance = np.sqrt(np.square(points[near] - target).sum(axis=1))
                best = np.lexsort((ids[near], distance))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": distance[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = asked.groupBy("i", "q").cogroup(index.groupBy("i", "q")).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, 10)
