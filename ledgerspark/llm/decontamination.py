"""Finding benchmark passages in training texts by spaced seeds.

A mask such as 1101011 selects some words of a window and ignores the others, so a window
still matches when an ignored word was replaced. Hashes of all masked benchmark windows are
joined with those of the documents. Around each match the words of document and benchmark are
laid side by side, and the passage counts if enough of them are equal.

A document is contaminated if, over 20 words of a benchmark item (all of a shorter item), at
least 80 of 100 words stand in the document in the same order without gaps. Items of fewer
than five words are too short to tell and are left out, as are null texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import text_slices
from .tables import read_table, stored
from .words import window_hashes, word_hashes

MASKS = ("11111", "110111", "1101011", "10110011")
PASSAGE_WORDS, SIMILARITY = 20, 0.8
FILTER_BITS = 24  # the filter that spares most windows the join has 2^24 bits


def seeds(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every masked window that lies within one text."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    found = []
    for number, mask in enumerate(MASKS):
        hashes = window_hashes(words, [i for i, m in enumerate(mask) if m == "1"])
        places = np.flatnonzero(np.arange(len(hashes)) + len(mask) <= ends[: len(hashes)])
        found.append((hashes[places] + np.uint64(number), places))
    return np.concatenate([h for h, _ in found]), np.concatenate([p for _, p in found])


def slots(hashes: np.ndarray) -> list[np.ndarray]:
    """The three filter bits of each hash."""
    return [((hashes >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64) for shift in (40, 20, 0)]


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """A row for each masked window of the columns item_id and text: seed, place and filter bits."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, lengths = word_hashes(pa.array(batch.text, pa.large_string()))
            hashes, places = seeds(words, lengths)
            item = np.repeat(np.arange(len(batch)), lengths)[places]
            start = (np.cumsum(lengths) - lengths)[item]
            yield pd.DataFrame({
                "item_id": batch.item_id.to_numpy()[item], "seed": hashes.view(np.int64),
                "item_place": places - start, "slots": pd.Series(list(np.array(slots(hashes)).T), dtype=object),
            })

    return benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").mapInPandas(
        run, "item_id long, seed long, item_place int, slots array<long>"
    )


def filter_words(found: DataFrame) -> np.ndarray:
    """All filter bits set by the benchmark, as a bit vector of fixed size."""
    slot = F.col("slot")
    words = (
        found.select(F.explode("slots").alias("slot"))
        .groupBy(F.shiftright(slot, 3).alias("at")).agg(F.expr("bit_or(shiftleft(1, cast(slot & 7 as int)))").alias("bits"))
        .toPandas()
    )
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    out[words["at"]] = words["bits"]
    return out


def matching_regions(documents: DataFrame, filtered: np.ndarray) -> DataFrame:
    """Stretches of documents around windows that pass the filter, with their seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, at = batch.column(0), 0
            for part in text_slices(batch.column(1)):
                words, lengths = word_hashes(part)
                hashes, places = seeds(words, lengths)
                passed = np.ones(len(hashes), bool)
                for slot in slots(hashes):
                    passed[passed] = (filtered[slot[passed] >> 3] >> (slot[passed] & 7).astype(np.uint8)) & 1 > 0
                hashes, places = hashes[passed], places[passed]
                order = np.argsort(places, kind="stable")
                hashes, places = hashes[order], places[order]
                text = np.repeat(np.arange(len(lengths)), lengths)[places]
                cut = np.flatnonzero((np.diff(places) > PASSAGE_WORDS) | (np.diff(text) > 0)) + 1
                ends = np.cumsum(lengths)
                rows = []
                for seed, place, own in zip(np.split(hashes, cut), np.split(places, cut), np.split(text, cut)):
                    if len(seed):
                        first = ends[own[0]] - lengths[own[0]]
                        start = max(first, place[0] - PASSAGE_WORDS)
                        stop = min(ends[own[0]], place[-1] + 2 * PASSAGE_WORDS)
                        rows.append((
                            names[at + int(own[0])].as_py(), int(start - first), words[start:stop].view(np.int64),
                            seed.view(np.int64), (place - start).astype(np.int32),
                        ))
                at += len(part)
                if rows:
                    yield pa.RecordBatch.from_pandas(
                        pd.DataFrame(rows, columns=["doc_id", "start", "words", "seeds", "places"]), schema=schema, preserve_index=False
                    )

    longs = pa.list_(pa.int64())
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("words", longs), ("seeds", longs), ("places", pa.list_(pa.int32()))])
    return documents.select(F.col("doc_id").cast("long"), "text").where("text is not null").mapInArrow(
        run, "doc_id long, start int, words array<long>, seeds array<long>, places array<int>"
    )


def best_overlap(region: np.ndarray, item: np.ndarray, shift: int) -> tuple[float, int]:
    """Largest share of equal words over a passage of ``item``, and its place in ``region``."""
    size = min(len(item), PASSAGE_WORDS)
    at = np.arange(len(item)) + shift
    inside = (at >= 0) & (at < len(region))
    equal = np.zeros(len(item) + 1, np.int64)
    equal[1:][inside] = region[at[inside]] == item[inside]
    total = np.cumsum(equal)
    sums = total[size:] - total[:-size]
    best = int(sums.argmax())
    return sums[best] / size, best + shift


def overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item that share a passage.

    ``similarity`` is the share of equal words in the best passage, ``word`` its first word's
    number in the document.
    """
    keys = stored(benchmark_seeds(benchmark), "benchmark-seeds")
    regions = stored(
        matching_regions(documents, filter_words(keys)).withColumn("region", F.monotonically_increasing_id()), "regions"
    )

    def as_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, lengths = word_hashes(pa.array(batch.text, pa.large_string()))
            yield pd.DataFrame({"item_id": batch.item_id, "item": pd.Series(np.split(words.view(np.int64), np.cumsum(lengths)[:-1]), dtype=object)})

    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").mapInPandas(
        as_words, "item_id long, item array<long>"
    )
    hits = (
        regions.select("region", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
        .select("region", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
        .join(keys.select("item_id", "seed", "item_place"), "seed")
        .select("region", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    )

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [best_overlap(r, i, s) for r, i, s in zip(batch.words, batch.item, batch["shift"])]
            yield pd.DataFrame({
                "doc_id": batch.doc_id, "item_id": batch.item_id, "similarity": [f[0] for f in found],
                "word": batch.start + [f[1] for f in found],
            })

    return (
        hits.join(regions.select("region", "doc_id", "start", "words"), "region").join(items, "item_id")
        .mapInPandas(verify, "doc_id long, item_id long, similarity double, word int")
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.min_by("word", F.struct(-F.col("similarity"), "word")).alias("word"))
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item it comes from."""
    return overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
