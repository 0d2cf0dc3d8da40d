"""Nearest neighbours, shards along a curve, and tool calls."""

import json

import numpy as np
from pyspark.sql import functions as F

from ledgerspark.llm import curve_shards, neighbours, tool_calls


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=1500)] + rng.normal(size=(1500, 16)) * 0.5
    points[700:720] = points[0]  # repeated vectors: ties go to the smaller id
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] + [1.0] * 15), (2400, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0, 10).collect()
    hits = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(np.square(points - points[query]).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [r for r, _ in own] == list(range(1, 11))
        hits += len({v for _, v in own} & set(best.tolist()))
    assert hits >= 0.9 * 150 and len(found) == 150
    assert [r.vec_id for r in sorted(found, key=lambda r: (r.query_id, r.rank))][:10] == list(range(700, 710))
    few = neighbours.nearest(table.where("vec_id < 4"), F.col("vec_id") == 0, 10)
    assert few.count() == 3
    assert neighbours.nearest(table.where("vec_id >= 2000 and vec_id < 2400"), F.lit(True), 10).count() == 0


def test_index_retrieves_every_code_within_the_radius():
    codes = np.random.default_rng(1).integers(256, size=(500, 4), dtype=np.uint8)
    index = neighbours.MultiIndex(codes)
    for radius in (0, 3, 9, 14):
        true = np.flatnonzero(np.bitwise_count(codes ^ codes[7]).sum(axis=1) <= radius)
        assert index.within(codes[7], radius, 1).tolist() == true.tolist()


def test_curve_steps_to_a_neighbouring_cell():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    place = curve_shards.hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1).tolist() == [1] * 511


def test_shards_have_equal_rows_and_narrow_files(spark, scratch):
    rows = [(i, None if i % 50 == 0 else "hot" if i % 3 else f"s{i % 7}", i * 37 % 1000, i) for i in range(1003)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size int, shard long")
    curve_shards.write_shards(table, f"{scratch}/shards", "doc_id", ["source", "size"], 8)
    found = spark.read.parquet(f"{scratch}/shards")
    slots = {r.shard: sorted(r.slots) for r in found.groupBy("shard").agg(F.collect_list("slot").alias("slots")).collect()}
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(s == list(range(len(s))) for s in slots.values())
    widths = found.groupBy("shard", "run").agg((F.max("size") - F.min("size")).alias("w")).agg(F.avg("w")).first()[0]
    assert widths < 600
    curve_shards.write_shards(table.limit(0), f"{scratch}/none", "doc_id", ["source", "size"], 8)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # The calls are made up for this test.
    calls = [
        (1, "a", 1, None, "add", '{"y": 2, "x": 1.5}'), (1, "b", 2, "a", "add", '{"x": "one"}'), (1, "c", 3, "b", "gone", "{}"),
        (1, "d", 4, "e", "now", "{}"), (1, "e", 5, "d", "now", "not json"), (1, "a", 9, None, "now", "{}"), (2, "a", 1, "zz", "now", None),
        (None, "a", 1, None, "now", "{}"),
        *((3, f"{i}", i, f"{i - 1}" if i else None, "now", "{}") for i in range(40)),
    ]
    tools = [("add", "x", "number", True), ("add", "y", "integer", True), ("now", None, None, None)]
    found = tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, after_id string, name string, arguments string"),
        spark.createDataFrame([(1, "a", 3, "3.5"), (1, "a", 4, "late")], "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame(tools, "name string, parameter string, type string, required boolean"),
    )
    rows = {(r.conv_id, r.call_id): r for r in found.collect()}
    assert rows[1, "a"].json == '{"arguments":{"x":1.5,"y":2},"id":"a","name":"add","result":"3.5"}'
    assert [rows[1, c].depth for c in "abcde"] == [0, 1, 2, None, None]
    assert rows[1, "a"].errors == [] and rows[1, "b"].errors == ["unexpected string x", "missing y"]
    assert rows[1, "c"].errors == ["unknown tool"] and rows[1, "e"].errors == ["arguments are no JSON object"]
    assert json.loads(rows[2, "a"].json) == {"arguments": None, "id": "a", "name": "now", "result": None}
    assert [rows[3, f"{i}"].depth for i in range(40)] == list(range(40)) and len(rows) == 46
