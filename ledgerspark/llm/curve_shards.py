"""Shards of a table along a Hilbert curve through several metadata columns.

Each column is cut into 64 ranges of about equal row counts. The ranges of a row are a cell of
a grid, and a Hilbert curve through the grid gives every row one number such that rows close
on the curve are close in every column. Sorted by it, the rows are cut into runs, each written
to a file of its own: a filter on any of the columns then skips most files by their minimum
and maximum values. Shards are consecutive runs whose row counts differ by one at most.

Null values come before all others. Rows of one cell are spread by a hash of the row's id, so
a frequent value is not bound to one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..operators.ranking import with_row_number
from ..session import run_dir
from .tables import read_table

BITS = 6  # of each column's range number
RUN_ROWS = 50_000  # most rows of a run


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (a column for each dimension)."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    # From the largest square to the smallest: undo the turns and flips of the curve.
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            upper = (x[i] & bit) > 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(upper, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[n - 1] & bit, bit - 1, 0)
    x ^= turn
    out = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            out = (out << 1) | ((x[i] >> b) & 1)
    return out


def as_number(df: DataFrame, name: str) -> Column:
    """A column as a number in the same order; of strings, the first seven bytes count."""
    if isinstance(df.schema[name].dataType, StringType):
        first = F.rpad(F.hex(F.substring(F.encode(name, "utf-8"), 1, 7)), 14, "0")
        return F.conv(first, 16, 10).cast("long")
    return F.col(name).cast("double").cast("long")


def curve_key(df: DataFrame, id_column: str, dimensions: list[str]) -> Column:
    """A sort key: the place on the curve, then a hash of the id."""
    numbers = [as_number(df, d) for d in dimensions]
    steps = F.lit([i / (1 << BITS) for i in range(1, 1 << BITS)])
    found = df.select(*[F.percentile_approx(n, steps, 10_000).alias(f"c{i}") for i, n in enumerate(numbers)]).first()
    cuts = [np.array(c or [], np.int64) for c in found]

    @F.arrow_udf("long")
    def place(*columns: pa.Array) -> pa.Array:
        cells = [
            np.where(c.is_null().to_numpy(zero_copy_only=False), 0, np.searchsorted(cut, c.fill_null(0).to_numpy(), side="right"))
            for c, cut in zip(columns, cuts)
        ]
        return pa.array(hilbert_index(np.array(cells).T))

    spread = 62 - BITS * len(dimensions)
    return F.shiftleft(place(*numbers), spread) + F.shiftrightunsigned(F.xxhash64(id_column), 64 - spread)


def write_shards(df: DataFrame, path: str, id_column: str, dimensions: list[str], shards: int) -> None:
    """Write ``df`` to the new folder ``path``, with the columns shard, run and slot added.

    ``slot`` counts the rows of a shard from 0 along the curve. Columns of these names that
    ``df`` already has are replaced.
    """
    spark = df.sparkSession
    key = curve_key(df, id_column, dimensions)
    total = df.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run_rows = max(1, min(RUN_ROWS, total // (2 * tasks)))
    ranked = with_row_number(df.select(key.alias("key")), [F.col("key")], "nth")
    # The first key of each run, and how many rows have a smaller one.
    starts = np.array(
        sorted(tuple(r) for r in ranked.groupBy("key").agg(F.min("nth").alias("nth"), F.max("nth").alias("last"))
               .where(F.floor((F.col("last") - 1) / run_rows) > F.floor((F.col("nth") - 2) / run_rows))
               .select("key", F.col("nth") - 1).collect()),
        np.int64,
    ).reshape(-1, 2)

    @F.arrow_udf("long")
    def run_start(keys: pa.Array) -> pa.Array:
        return pa.array(starts[np.searchsorted(starts[:, 0], keys.to_numpy(), side="right") - 1, 1])

    at = F.col("run") + F.row_number().over(Window.partitionBy("run").orderBy("_key")) - 1
    shard = F.floor(F.col("_at") * shards / F.lit(max(total, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    (
        df.drop("shard", "run", "slot").withColumn("_key", key).withColumn("run", run_start("_key"))
        .withColumn("_at", at).withColumn("shard", shard).withColumn("slot", F.col("_at") - first)
        .drop("_key", "_at").write.partitionBy("shard", "run").parquet(path)
    )


def shard_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """All documents in shards of equal row counts, and where each one stands in them."""
    path = run_dir(spark, "shards")
    documents = read_table(spark, root, "documents")
    write_shards(documents, path, "doc_id", ["source", "lang", "n_chars"], shards)
    text = F.coalesce(F.encode("text", "utf-8"), F.lit(b""))
    return spark.read.schema(documents.schema.add("slot", "long").add("shard", "integer")).parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
