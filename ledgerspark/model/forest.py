"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting:
  1. Every (profile, tree) pair gets a uniform number from a seeded hash. Pairs far above
     the expected sampling rate are dropped in the same map stage (the pairs are never
     materialised), and each tree keeps its ``psi`` lowest-ranked profiles: a uniform sample
     without replacement, independent per tree and reproducible for a seed.
  2. ``groupBy("tree").applyInPandas`` grows each tree from its at most ``psi`` rows. Nodes
     are numbered as a heap (root 1, children 2k and 2k + 1), so a tree is at most
     2^(depth+1) - 1 rows of a node table.

Scoring: the node table (at most n_trees * (2 * psi - 1) rows, a fixed bound) is collected
once and shipped to a vectorised pandas UDF that walks all trees level by level with NumPy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from ..config import FEATURES, MAX_SAMPLES, N_ESTIMATORS, RANDOM_STATE
from ..session import materialize

EULER_GAMMA = 0.5772156649015329
_U53 = float(1 << 53)

NODE_SCHEMA = StructType(
    [
        StructField("tree", IntegerType()),
        StructField("node", LongType()),
        StructField("is_leaf", IntegerType()),
        StructField("feature", IntegerType()),
        StructField("split", DoubleType()),
        StructField("size", LongType()),
    ]
)


def average_path_length(n):
    """c(n): expected path length of an unsuccessful search in a binary search tree."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    out = np.where(n == 2, 1.0, out)
    big = n > 2
    nb = np.where(big, n, 3.0)
    out = np.where(big, 2.0 * (np.log(nb - 1.0) + EULER_GAMMA) - 2.0 * (nb - 1.0) / nb, out)
    return out


def sample_size(n: int, max_samples: int = MAX_SAMPLES) -> int:
    return min(max_samples, n)


def max_depth(psi: int) -> int:
    return int(math.ceil(math.log2(max(psi, 2))))


def _uniform(seed: int, tree: F.Column, key: F.Column) -> F.Column:
    """Uniform number in [0, 1) from a seeded 64-bit hash of (tree, key)."""
    h = F.xxhash64(F.lit(seed), tree, key)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(_U53)


def tree_samples(
    scaled: DataFrame,
    n: int,
    n_trees: int = N_ESTIMATORS,
    max_samples: int = MAX_SAMPLES,
    seed: int = RANDOM_STATE,
    key: str = "wallet_address",
) -> DataFrame:
    """Rows (tree, key, features) with exactly ``psi`` distinct profiles per tree.

    A pair is kept when its uniform number is below ``rate``, chosen so each tree expects
    psi plus ten standard deviations of candidates; the per-tree top-psi then picks the
    lowest numbers. If any tree still has fewer than psi candidates, the sample is redrawn
    with every pair kept, so the result is exact in every case.
    """
    psi = sample_size(n, max_samples)
    expected = psi + 10.0 * math.sqrt(psi) + 20.0
    rate = min(1.0, expected / max(n, 1))
    tree = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree")

    def draw(r: float) -> DataFrame:
        pairs = scaled.select("*", tree).withColumn("_u", _uniform(seed, F.col("tree"), F.col(key)))
        if r < 1.0:
            pairs = pairs.where(F.col("_u") < F.lit(r))
        w = Window.partitionBy("tree").orderBy("_u", key)
        return pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi).drop("_r", "_u")

    sample = materialize(draw(rate))
    if rate < 1.0:
        per_tree = dict(sample.groupBy("tree").count().collect())  # at most n_trees rows
        if len(per_tree) < n_trees or min(per_tree.values()) < psi:
            sample = materialize(draw(1.0))
    return sample


def _grow(tree_id: int, X: np.ndarray, depth_cap: int, seed: int) -> list[tuple]:
    """Grow one isolation tree; returns node rows (tree, node, is_leaf, feature, split, size)."""
    rng = np.random.default_rng([seed, tree_id])
    rows: list[tuple] = []
    stack = [(1, np.arange(X.shape[0]), 0)]
    while stack:
        node, idx, depth = stack.pop()
        part = X[idx]
        if depth >= depth_cap or len(idx) <= 1:
            rows.append((tree_id, node, 1, -1, float("nan"), len(idx)))
            continue
        lo, hi = part.min(axis=0), part.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            rows.append((tree_id, node, 1, -1, float("nan"), len(idx)))
            continue
        f = int(candidates[rng.integers(candidates.size)])
        split = float(lo[f] + rng.random() * (hi[f] - lo[f]))
        left = part[:, f] <= split
        rows.append((tree_id, node, 0, f, split, len(idx)))
        stack.append((2 * node, idx[left], depth + 1))
        stack.append((2 * node + 1, idx[~left], depth + 1))
    return rows


def fit_forest(
    scaled: DataFrame,
    n_trees: int = N_ESTIMATORS,
    max_samples: int = MAX_SAMPLES,
    seed: int = RANDOM_STATE,
    feature_cols=FEATURES,
    key: str = "wallet_address",
    n: int | None = None,
) -> tuple[DataFrame, int]:
    """Fit the forest; returns the node table (a DataFrame) and psi."""
    n = scaled.count() if n is None else n
    if n < 2:
        raise ValueError("an isolation forest needs at least two rows")
    psi = sample_size(n, max_samples)
    depth_cap = max_depth(psi)
    sample = tree_samples(scaled.select(key, *feature_cols), n, n_trees, max_samples, seed, key)
    cols = list(feature_cols)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key)
        rows = _grow(int(pdf["tree"].iloc[0]), pdf[cols].to_numpy(dtype=np.float64), depth_cap, seed)
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

    nodes = sample.groupBy("tree").applyInPandas(grow, schema=NODE_SCHEMA)
    return nodes, psi


@dataclass
class Forest:
    """Dense arrays of a fitted forest, indexed [tree, heap node]."""

    feature: np.ndarray
    split: np.ndarray
    leaf: np.ndarray
    size: np.ndarray
    psi: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, psi: int) -> "Forest":
        n_trees = int(nodes["tree"].max()) + 1
        width = 1 << (max_depth(psi) + 1)
        feature = np.zeros((n_trees, width), dtype=np.int64)
        split = np.zeros((n_trees, width), dtype=np.float64)
        leaf = np.ones((n_trees, width), dtype=bool)
        size = np.zeros((n_trees, width), dtype=np.float64)
        t = nodes["tree"].to_numpy(dtype=np.int64)
        k = nodes["node"].to_numpy(dtype=np.int64)
        feature[t, k] = np.maximum(nodes["feature"].to_numpy(dtype=np.int64), 0)
        split[t, k] = np.nan_to_num(nodes["split"].to_numpy(dtype=np.float64))
        leaf[t, k] = nodes["is_leaf"].to_numpy(dtype=np.int64) == 1
        size[t, k] = nodes["size"].to_numpy(dtype=np.float64)
        return cls(feature, split, leaf, size, psi)

    def path_lengths(self, X: np.ndarray) -> np.ndarray:
        """Mean over trees of depth + c(leaf size) for each row of X."""
        n_rows = X.shape[0]
        rows = np.arange(n_rows)
        total = np.zeros(n_rows)
        depth_cap = max_depth(self.psi)
        for t in range(self.feature.shape[0]):
            node = np.ones(n_rows, dtype=np.int64)
            for _ in range(depth_cap):
                at_leaf = self.leaf[t, node]
                go_right = X[rows, self.feature[t, node]] > self.split[t, node]
                node = np.where(at_leaf, node, 2 * node + go_right)
            depth = np.floor(np.log2(node)).astype(np.float64)
            total += depth + average_path_length(self.size[t, node])
        return total / self.feature.shape[0]

    def scores(self, X: np.ndarray) -> np.ndarray:
        """-2^(-E[h(x)] / c(psi)): in [-1, 0), lower is more anomalous."""
        return -np.power(2.0, -self.path_lengths(X) / average_path_length(self.psi))


def score_column(spark, forest: Forest, feature_cols=FEATURES, shared=None) -> F.Column:
    """A vectorised (Arrow-batched) pandas UDF column computing each row's risk score.

    The forest arrays are broadcast once per executor rather than shipped with every task;
    pass ``shared`` to reuse an existing broadcast of ``forest``.
    """
    shared = shared if shared is not None else spark.sparkContext.broadcast(forest)

    @F.pandas_udf(DoubleType())
    def risk_score(*cols: pd.Series) -> pd.Series:
        model = shared.value
        X = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])
        return pd.Series(model.scores(X))

    return risk_score(*[F.col(c) for c in feature_cols])
