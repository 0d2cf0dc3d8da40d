"""Similar texts by SimHash fingerprints that differ in a few bits.

Fingerprints of 64 bits are linked if at most three bits differ. Cut into two halves, one half
then differs in one bit at most. So each half is indexed 32 times, each time without one of its
bits (a wildcard), and linked fingerprints have at least one of these variants in common. An
equality join brings the variants together, and the whole fingerprints are compared.

Where more than ``CROWDED`` different fingerprints share a variant, they are not compared with
each other. The other half, in which they may still differ by three bits, is cut and indexed in
the same way, and then the quarter that is left. After that, only eleven bits are open, so no
more than 2,048 fingerprints can share a variant. Every link is found, and no task has to hold
more than ``CROWDED`` fingerprints of one variant.

Equal fingerprints count once until the end. Within a batch, links are reduced to those that
hold the same fingerprints together, as only the components are wanted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import text_slices
from .components import components, label_rows, spanning_links
from .tables import read_table, stored
from .word_runs import split_words

BITS = 64
DISTANCE = 3
SHINGLE = 3
SEED = 42
CROWDED = 2048


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits that over half of them have (0 for none)."""
    out = np.zeros(len(counts), np.uint64)
    some = counts > 0
    if some.any():
        starts = (np.cumsum(counts) - counts)[some]
        for bit in range(BITS):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), starts)
            out[some] |= (2 * ones > counts[some]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text: shingles of three words, letters A to Z in lower case."""
    words, lengths = split_words(pc.ascii_lower(texts))
    hashes, counts, at = [], np.where(lengths > 0, np.maximum(lengths - SHINGLE + 1, 1), 0), 0
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), words), " ")
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False) + 1
    for text, n in zip(joined.cast(pa.binary()).to_pylist(), lengths):
        if n:
            ends = np.cumsum(sizes[at : at + n])
            starts = ends - sizes[at : at + n]
            last = ends[min(n, SHINGLE) - 1 :] - 1
            hashes += [xxhash.xxh64_intdigest(text[i:j], SEED) for i, j in zip(starts.tolist(), last.tolist())]
        at += n
    return majority_bits(np.array(hashes, np.uint64), counts)


def text_fingerprints(documents: DataFrame) -> DataFrame:
    """Columns doc_id and fingerprint (a long); null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprints(part) for part in text_slices(batch.column("text"))]
            found = pa.array(np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def wildcard_variants(members: DataFrame) -> DataFrame:
    """All variants of the open bits of each fingerprint, cut into two halves.

    ``members`` has the fingerprint, the mask of the bits known to be shared, and the start and
    width of the part that is still open. In a variant, all bits of one half but one are added to
    the mask, and the other half stays open. ``wildcard`` is the bit left out, 0 for the first:
    fingerprints with an equal half meet in all its variants, and count in the first only.
    """
    half = "width div 2"
    return (
        members.withColumn("variant", F.expr("explode(sequence(0, cast(width - 1 as int)))"))
        .withColumn("side", F.expr(f"start + (variant div ({half})) * ({half})").cast("int"))
        .withColumn("bit", F.expr(f"shiftleft(1L, cast(side + variant % ({half}) as int))"))
        .select(
            "fingerprint",
            F.expr(f"mask | (shiftleft(shiftleft(1L, cast({half} as int)) - 1, side) & ~bit)").alias("mask"),
            F.expr(f"cast(2 * start + {half} - side as int)").alias("start"),
            F.expr(f"cast({half} as int)").alias("width"),
            F.expr(f"if(variant % ({half}) = 0, 0L, bit)").alias("wildcard"),
        )
        .withColumn("shared", F.expr("fingerprint & mask"))
    )


def close_pairs(keys: np.ndarray, values: np.ndarray, wildcards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values that differ by ``DISTANCE`` bits at most; equal keys stand together."""
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at, lag = np.arange(len(keys)), 1
    while len(at := at[at + lag < len(keys)]) and len(at := at[keys[at] == keys[at + lag]]):
        differ = values[at] ^ values[at + lag]
        close = (np.bitwise_count(differ) <= DISTANCE) & ((wildcards[at] == 0) | (differ & wildcards[at] != 0))
        first.append(at[close])
        second.append(at[close] + lag)
        lag += 1
    return np.concatenate(first), np.concatenate(second)


def compare_variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the fingerprints of each variant, which stand together in the input.

    Rows are links (a, b), or members of crowded variants, with their mask and open part.
    """
    columns = ["mask", "shared", "fingerprint", "start", "width", "wildcard"]
    rest, crowd = pd.DataFrame(), None
    batches = iter(batches)
    while True:
        batch = next(batches, None)
        rows = rest.reset_index(drop=True) if batch is None else pd.concat([rest, batch[columns]], ignore_index=True)
        if not len(rows):
            if batch is None:
                return
            continue
        key = np.cumsum(np.append(True, (np.diff(rows["mask"]) != 0) | (np.diff(rows["shared"]) != 0)))
        sizes = np.bincount(key)
        over = sizes > CROWDED
        over[1] |= crowd == (rows["mask"][0], rows["shared"][0])
        # The last variant may go on in the next batch, unless it is known to be crowded.
        whole = np.full(len(rows), True) if batch is None else (key < key[-1]) | over[key]
        crowded = over[key]
        crowd = (rows["mask"].iloc[-1], rows["shared"].iloc[-1]) if over[key[-1]] else None
        own = rows[whole & ~crowded]
        values = own["fingerprint"].to_numpy().view(np.uint64)
        i, j = close_pairs(key[own.index], values, own["wildcard"].to_numpy().view(np.uint64))
        a, b = spanning_links(values[i].view(np.int64), values[j].view(np.int64))
        yield pd.DataFrame({"a": a, "b": b, "mask": 0, "start": 0, "width": 0})
        if crowded.any():
            hot = rows[crowded]
            yield pd.DataFrame({"a": hot["fingerprint"], "b": hot["fingerprint"], "mask": hot["mask"], "start": hot["start"], "width": hot["width"]})
        rest = rows[~whole]
        if batch is None:
            return


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints that differ by ``DISTANCE`` bits at most."""
    members = distinct.select("fingerprint", F.lit(0).cast("long").alias("mask"), F.lit(0).alias("start"), F.lit(BITS).alias("width"))
    links = None
    while True:
        found = stored(
            wildcard_variants(members).repartition("mask", "shared").sortWithinPartitions("mask", "shared")
            .mapInPandas(compare_variants, "a long, b long, mask long, start int, width int"),
            "fingerprint-links",
        )
        new = found.where("width = 0").select("a", "b")
        links = new if links is None else links.union(new)
        members = found.where("width > 0").select(F.col("a").alias("fingerprint"), "mask", "start", "width")
        if members.isEmpty():
            return links


def fingerprint_components(documents: DataFrame) -> DataFrame:
    """Columns doc_id, fingerprint and component_id, the smallest doc_id that links reach.

    Rows that repeat a doc_id each have a result.
    """
    marked = stored(text_fingerprints(documents), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "distinct-fingerprints")
    return label_rows(marked, distinct, components(linked_fingerprints(distinct)), "fingerprint", "component_id").drop("class_size")


def components_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The component of every document, with its fingerprint as hexadecimal digits."""
    found = fingerprint_components(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
