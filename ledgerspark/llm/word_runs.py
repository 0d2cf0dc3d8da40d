"""Periodic runs of words, such as a phrase or a line that is repeated many times in a row.

A run is a stretch of words in which each word equals the one ``period`` places before it, that
no neighbouring word extends, and that holds its smallest period at least four times and at
least six words. Periods of up to ``SHORT`` words are found by comparing the words with
themselves at each lag. Longer ones are found at several scales. At scale w, every place has a
hash of the w words from there on, and the least hash of each w / 2 neighbouring places is
marked. Inside a run with a period of more than w / 2 and at most w words, the marks repeat
after exactly one period, so two neighbouring equal marks give a place and a period, from which
the run is extended word by word in both directions.

Words are what stands between white space of ASCII. A null text has no words. Every row has a
result of its own, also if a doc_id or a text occurs repeatedly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import text_slices
from .tables import read_table
from .words import PRIME, mix

SHORT = 8  # a power of two: the longest period that is looked for at its own lag
REPEATS = 4
LEAST_WORDS = 6

RUNS = "array<struct<start: long, length: long, period: long>>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    real = pc.not_equal(words, "")
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return words.filter(real), np.bincount(text[real.to_numpy(zero_copy_only=False)], minlength=len(texts))


def lag_runs(words: np.ndarray, lag: int) -> np.ndarray:
    """Rows (start, end, lag) of all stretches that repeat after ``lag`` words often enough."""
    equal = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
    starts, ends = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2).T
    long = ends - starts >= max(LEAST_WORDS, REPEATS * lag) - lag
    return np.column_stack([starts[long], ends[long] + lag, np.full(long.sum(), lag)])


def sliding(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """The least (or greatest) of each ``width`` neighbours; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = least(values[:-step], values[step:])
        step *= 2
    return values


def marked_pairs(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of window minima, and how far on the same minimum comes next, if within reach."""
    window = scale // 2
    minima = sliding(hashes, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    marks = np.flatnonzero(sliding(np.concatenate([edge, minima, edge]), window, np.maximum) == hashes)
    marks = marks[np.argsort(hashes[marks], kind="stable")]
    lags = np.diff(marks)
    near = (hashes[marks[1:]] == hashes[marks[:-1]]) & (lags > window) & (lags <= scale)
    return marks[:-1][near], lags[near]


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words the two sequences share at their start."""
    at, step = 0, 32
    end = min(len(a), len(b))
    while at < end:
        stop = min(end, at + step)
        differ = a[at:stop] != b[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, step = stop, step * 2
    return end


def extended_runs(words: np.ndarray, places: np.ndarray, lags: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs around places where the words repeat after a lag."""
    found, last, end = [], 0, 0
    for i in np.lexsort([places, lags]):
        place, lag = int(places[i]), int(lags[i])
        if lag == last and place + lag <= end:
            continue  # inside the run found before
        start = place - equal_words(words[:place][::-1], words[: place + lag][::-1])
        last, end = lag, place + lag + equal_words(words[place:], words[place + lag :])
        if end - start >= REPEATS * lag:
            found.append((start, end, lag))
    return found


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order.

    ``words`` holds a number for each word of all texts, equal for equal words.
    """
    # A number of its own after each text keeps runs inside their text.
    ends = np.cumsum(lengths)
    marked = np.insert(words.astype(np.int64), ends, -1 - np.arange(len(lengths)))
    firsts = ends - lengths + np.arange(len(lengths))
    found = [lag_runs(marked, lag) for lag in range(1, min(SHORT, len(marked) - 1) + 1)]
    scale = 2 * SHORT
    part, offsets, own = marked, firsts, lengths
    while len(own := own[(long := own >= REPEATS * (scale // 2 + 1))]):
        # Only texts that are long enough for the scale go on.
        offsets = offsets[long]
        part = np.concatenate([marked[o : o + n + 1] for o, n in zip(offsets, own)])
        inner = np.cumsum(own + 1) - own - 1
        hashes, width = mix(part.view(np.uint64) * PRIME), 1
        while width < scale:
            hashes = mix(hashes[:-width] * PRIME + hashes[width:])
            width *= 2
        runs = np.array(extended_runs(part, *marked_pairs(hashes, scale)), np.int64).reshape(-1, 3)
        text = np.searchsorted(inner, runs[:, 0], side="right") - 1
        runs[:, :2] += (offsets[text] - inner[text])[:, None]
        found.append(runs)
        scale *= 2
    runs = np.concatenate([*found, np.zeros((0, 3), np.int64)])
    # A multiple of a period repeats over the same words; the smallest one counts.
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    start, end, period = runs[new].T
    text = np.searchsorted(firsts, start, side="right") - 1
    order = np.lexsort([period, start])
    return np.column_stack([text, start - firsts[text], end - start, period])[order]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """The runs of every text, and the text with each run cut to its first period.

    Columns doc_id, n_words, runs (start, length and period in words, by start, then period) and
    collapsed, the words that stay, joined by single spaces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                words, lengths = split_words(texts)
                text, start, length, period = find_runs(words.dictionary_encode().indices.to_numpy(), lengths).T
                first = np.cumsum(lengths) - lengths
                dropped = np.zeros(len(words) + 1, np.int64)
                np.add.at(dropped, first[text] + start + period, 1)
                np.add.at(dropped, first[text] + start + length, -1)
                keep = np.cumsum(dropped)[:-1] == 0
                kept = np.concatenate([[0], np.cumsum(keep)])[np.append(first, len(words))]
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
                offsets = np.searchsorted(text, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(texts)),
                        pa.array(lengths, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                        pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()), words.filter(pa.array(keep))), " "),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )
                at += len(texts)

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string")


def longest_runs(documents: DataFrame) -> DataFrame:
    """For every document its number of runs, its longest run, and digests of all runs and of
    the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return collapse_runs(documents).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("best.length") / -F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"),
    )


def runs_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The periodic runs of the texts as they stand."""
    return longest_runs(read_table(spark, root, "documents"))
