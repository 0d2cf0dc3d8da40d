"""Streaming ingest: a stopped and restarted stream equals the batch result, with no repeats."""

import glob
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.operators import ingest_stats, landings
from ledgerspark.streaming import ingest as streams

KEY = ["block_number", "transaction_hash"]


def _split_landing(spark, sf_dir, folder, parts):
    """Split the text landing into ``parts`` folders of files, in landing order."""
    raw = spark.read.schema(schemas.RAW_LOGS).parquet(f"{sf_dir}/raw_logs.parquet")
    order = Window.orderBy("landed_at", "block_number", "log_index")
    raw.withColumn("_part", F.ntile(parts).over(order)).write.partitionBy("_part").parquet(f"{folder}/split")
    return sorted(glob.glob(f"{folder}/split/_part=*"), key=lambda p: int(p.split("=")[-1]))


def _land(landing, i, part):
    for j, f in enumerate(glob.glob(f"{part}/*.parquet")):
        shutil.copy(f, f"{landing}/part-{i:03d}-{j:03d}.parquet")


def test_stream_counts_match_batch_counts(spark, sf0001, scratch):
    parts = _split_landing(spark, sf0001, scratch, 3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, p in enumerate(parts):
        _land(landing, i, p)
    streams.start_counts_stream(spark, landing, f"{scratch}/ck", f"{scratch}/counts", max_files_per_trigger=1).awaitTermination()
    got = streams.read_counts(spark, f"{scratch}/counts")
    raw = spark.read.schema(schemas.RAW_LOGS).parquet(f"{sf0001}/raw_logs.parquet")
    expected = ingest_stats.ingest_counts(landings.first_copy_per_log(raw))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_stream_counts_use_the_earliest_copy_of_each_log(spark, data_root, scratch):
    # The odd tables hold copies of one log that disagree (an earlier copy with null data).
    odd = f"{data_root}/odd"
    parts = _split_landing(spark, odd, scratch, 3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, p in enumerate(parts):
        _land(landing, i, p)
    q = streams.start_counts_stream(spark, landing, f"{scratch}/ck", f"{scratch}/counts", max_files_per_trigger=1)
    q.awaitTermination()
    got = streams.read_counts(spark, f"{scratch}/counts")
    raw = spark.read.schema(schemas.RAW_LOGS).parquet(f"{odd}/raw_logs.parquet")
    expected = ingest_stats.ingest_counts(landings.first_copy_per_log(raw))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    # A restart with nothing new changes nothing.
    streams.start_counts_stream(spark, landing, f"{scratch}/ck", f"{scratch}/counts").awaitTermination()
    assert sorted(map(tuple, streams.read_counts(spark, f"{scratch}/counts").collect())) == sorted(
        map(tuple, expected.collect())
    )


def test_stream_counts_do_not_depend_on_arrival_order(spark, data_root, scratch):
    # Land the odd tables' text logs newest part first: later copies arrive before earlier ones.
    odd = f"{data_root}/odd"
    parts = _split_landing(spark, odd, scratch, 3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, p in enumerate(reversed(parts)):
        _land(landing, i, p)
    q = streams.start_counts_stream(spark, landing, f"{scratch}/ck", f"{scratch}/counts", max_files_per_trigger=1)
    q.awaitTermination()
    got = streams.read_counts(spark, f"{scratch}/counts")
    raw = spark.read.schema(schemas.RAW_LOGS).parquet(f"{odd}/raw_logs.parquet")
    expected = ingest_stats.ingest_counts(landings.first_copy_per_log(raw))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
