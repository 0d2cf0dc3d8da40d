"""Phrases whose words stand together more often than apart.

Every place of a text is a suffix pointer, of which the first four words matter. The pointers are
routed by their leading words, so that all pointers with the same two words meet in one task.
There, a multikey quicksort splits them in three by the word at a place: less than a pivot, equal
to it, or greater. The pointers equal to the pivot share a phrase, and their number is its count;
they go on with the next word. Parts with fewer pointers than a phrase needs are given up.

A word that makes up more than 1 % of all words is common, so there are fewer than 100. Pointers
that start with common words only are routed by further words, until one is not common. Phrases
of common words alone are then spread over several tasks. They are counted apart: there are few
different ones, and each task adds up its own before they are sent.

Words are compared by a hash of 64 bits. Words that are frequent enough for a phrase are sent as
short numbers, if there are up to ``VOCABULARY`` of them; all other words then end a phrase. Of
more, the most frequent get numbers and the rest is sent as hashes, with the same results. Equal
pointers of a batch are sent once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .chunks import text_slices
from .hot_keys import join_skewed
from .tables import read_table, stored
from .word_runs import split_words
from .words import PRIME, mix

LONGEST = 4
LEAST = 30  # occurrences of a phrase
CONTAINED = 80  # percent of a phrase's occurrences in a longer one that make it redundant
TOP = 2000
COMMON_SHARE = 100
VOCABULARY = 1_000_000  # words that are sent to every task, 8 MB
POINTERS = 1_000_000  # words for each task that sorts
KIND = np.uint64(7)  # the low bits of a language's hash tell what its pointers count

PHRASES = "lang long, w1 long, w2 long, w3 long, w4 long, n long"


def short_codes(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places (from 1) in the sorted hashes ``known``; others are 0, or stay if it is full."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1) if len(known) else np.zeros(len(hashes), np.int64)
    found = np.append(known, np.uint64(0))[at] == hashes
    return np.where(found, (at + 1).astype(np.uint64), hashes if len(known) >= VOCABULARY else np.uint64(0))


def word_codes(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of every word, 0 where a phrase ends, and the number for each text."""
    marked = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), "[.,;:!?\n-\r]", " . ")
    words, lengths = split_words(pc.binary_join_element_wise(marked, " .", ""))
    coded = words.dictionary_encode()
    words = coded.dictionary.to_pylist()
    codes = short_codes(np.array([xxhash.xxh64_intdigest(w, 42) for w in words], np.uint64), known)
    return np.where(np.array(words, object) == ".", np.uint64(0), codes)[coded.indices.to_numpy()], lengths


def summed(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different rows in their order, with the sum of their counts."""
    order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)])
    return rows[new], np.add.reduceat(counts[order], new) if len(new) else counts[:0]


def pointers(codes: np.ndarray, groups: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pointers (group and four words) with two words at least, their number and route.

    A pointer's group is its language. For phrases of common words only, it also tells how many
    words they have.
    """
    rows = np.zeros((len(codes), LONGEST + 1), np.uint64)
    rows[:, 0], rows[:, 1] = groups, codes
    for i in range(1, LONGEST):
        rows[: len(codes) - i, i + 1] = codes[i:]
        rows[rows[:, i] == 0, i + 1] = 0
    rows, counts = summed(rows[rows[:, 2] != 0], np.ones(np.count_nonzero(rows[:, 2]), np.int64))
    route = mix(rows[:, 0] + mix(rows[:, 1] + mix(rows[:, 2]) * PRIME))
    own, shares = [rows], [counts]
    led = np.isin(rows[:, 1], common)
    for i in range(2, LONGEST + 1):
        led &= np.isin(rows[:, i], common)
        phrases = rows[led].copy()
        phrases[:, 0] |= np.uint64(i)
        phrases[:, i + 1 :] = 0
        phrases, n = summed(phrases, counts[led])
        own.append(phrases)
        shares.append(n)
        if i < LONGEST:
            route[led] = mix(route[led] + rows[led, i + 1] * PRIME)
    return np.concatenate(own), np.concatenate(shares), np.concatenate([route, *(mix(p.sum(axis=1)) for p in own[1:])])


def frequent_phrases(rows: np.ndarray, counts: np.ndarray, least: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of two words or more that ``least`` pointers start with, and their counts.

    A multikey quicksort that splits all open parts at once, in each round by a pivot of their own.
    """
    order, sizes, depth = np.arange(len(rows)), np.array([len(rows)]), np.zeros(1, np.int64)
    found, totals = [np.zeros((0, LONGEST + 1), np.uint64)], [np.zeros(0, np.int64)]
    random = np.random.default_rng(0)
    while len(order):
        starts = np.cumsum(sizes) - sizes
        part = np.repeat(np.arange(len(sizes)), sizes)
        word = rows[order, depth[part]]
        pivot = word[starts + (random.random(len(sizes)) * sizes).astype(np.int64)]
        side = (word >= pivot[part]).astype(np.int64) + (word > pivot[part])
        new = part * 3 + side
        new_sizes = np.bincount(new, minlength=3 * len(sizes))
        new_starts = np.cumsum(new_sizes) - new_sizes
        moved = np.empty_like(order)
        for s in range(3):
            own = np.flatnonzero(side == s)
            before = np.cumsum(new_sizes[s::3]) - new_sizes[s::3]
            moved[new_starts[new[own]] + np.arange(len(own)) - before[part[own]]] = order[own]
        weight = np.bincount(new, weights=counts[order], minlength=3 * len(sizes)).astype(np.int64)
        depth = np.repeat(depth, 3)
        equal = np.arange(len(depth)) % 3 == 1
        going_on = (weight >= least) & ~(equal & (np.repeat(pivot, 3) == 0))
        depth += equal
        phrase = np.flatnonzero(going_on & equal & (depth > 2))
        if len(phrase):
            words = rows[moved[new_starts[phrase]]]
            words[np.arange(LONGEST + 1) >= depth[phrase][:, None]] = 0
            found.append(words)
            totals.append(weight[phrase])
        going_on &= depth <= LONGEST
        order, sizes, depth = moved[np.repeat(going_on, new_sizes)], new_sizes[going_on], depth[going_on]
    found, totals = np.concatenate(found), np.concatenate(totals)
    # Phrases of common words count in groups of their own, each for one length.
    length, kind = np.count_nonzero(found[:, 1:], axis=1), (found[:, 0] & KIND).astype(np.int64)
    only_common = (np.isin(found[:, 1:], common) | (found[:, 1:] == 0)).all(axis=1)
    right = np.where(kind == 0, ~only_common, kind == length)
    found[:, 0] &= ~KIND
    return found[right], totals[right]


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word occurs in each language: columns lang, word and n."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.split(F.translate("text", upper, lower), r"[.,;:!?\x20\x09-\x0D]+")
    split = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(words).alias("word"))
    return split.where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n"))


def count_phrases(documents: DataFrame, known: np.ndarray, common: np.ndarray, buckets: int, least: int) -> DataFrame:
    """Counts of all phrases of two to four words that occur ``least`` times, by hashes.

    ``known`` and ``common`` are hashes of frequent words and of those that are common.
    """
    known = np.sort(known)
    common = short_codes(common, known)
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            at, groups = 0, batch.column("group").to_numpy().view(np.uint64)
            for texts in text_slices(batch.column("text"), 3_000_000):
                codes, lengths = word_codes(texts, shared.value)
                rows, counts, routes = pointers(codes, np.repeat(groups[at : at + len(texts)], lengths), common)
                bucket = (routes % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                own, starts = np.unique(bucket[order], return_index=True)
                table = np.column_stack([rows, counts.view(np.uint64)])[order]
                packed = [packer.compress(part.T.tobytes()) for part in np.split(table, starts[1:])] if len(own) else []
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(packed, pa.binary())], ["bucket", "pointers"])
                at += len(texts)

    def sort(group: pd.DataFrame) -> pd.DataFrame:
        unpacker = zstandard.ZstdDecompressor()
        parts = (np.frombuffer(unpacker.decompress(p), np.uint64).reshape(LONGEST + 2, -1).T for p in group["pointers"])
        table = np.concatenate(list(parts))
        phrases, counts = frequent_phrases(table[:, :-1], table[:, -1].view(np.int64), least, common)
        places = phrases[:, 1:] - np.uint64(1)
        numbered = places < len(shared.value)
        phrases[:, 1:][numbered] = shared.value[places[numbered]]
        return pd.DataFrame(np.column_stack([phrases.view(np.int64), counts]), columns=["lang", "w1", "w2", "w3", "w4", "n"])

    texts = documents.select(language_code(F.coalesce("lang", F.lit("und"))).alias("group"), "text")
    return texts.mapInArrow(route, "bucket long, pointers binary").groupBy("bucket").applyInPandas(sort, PHRASES)


def language_code(lang: F.Column) -> F.Column:
    return F.xxhash64(lang).bitwiseAND(F.lit(~int(KIND)))


def score_phrases(counts: DataFrame) -> DataFrame:
    """The weakest cut of each phrase: columns lang, words, a, l, r and score.

    ``counts`` has columns lang, words (an array of hashes) and n, single words included.
    """
    phrases = counts.where("size(words) > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    first, rest = F.slice("words", F.lit(1), F.col("k")), F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))
    halves = cuts.select("lang", "words", F.col("n").alias("a"), "k", F.posexplode(F.array(first, rest)).alias("side", "part"))
    halves = stored(halves.select("*", F.struct("lang", F.col("part").alias("words")).alias("key")), "phrase-halves")
    found = join_skewed(halves, counts.select(F.struct("lang", "words").alias("key"), F.col("n").alias("f")), "key")
    sides = found.groupBy("lang", "words", "a", "k").agg(*(F.max(F.when(F.col("side") == i, F.col("f"))).alias(c) for i, c in enumerate("lr")))
    # Decimals hold the product exactly.
    score = F.expr("cast(2000000 as decimal(18, 0)) * cast(a as decimal(19, 0)) div cast(l + r as decimal(20, 0))")
    weakest = sides.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def contained_phrases(counts: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the greatest count of those: lang, words and most."""
    parts = F.expr("""
        filter(flatten(transform(sequence(1, size(words) - 1), i -> transform(
            sequence(2, size(words) - 1), n -> if(i + n - 1 <= size(words), slice(words, i, n), null)))), p -> p is not null)
    """)
    longer = counts.where("size(words) > 2").select("lang", "n", F.explode(parts).alias("words"))
    return longer.groupBy("lang", "words").agg(F.max("n").alias("most"))


def collocations(documents: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language by score.

    The score of a phrase is 2,000,000 times its count a over the sum of the counts l and r of
    its two parts, for the weakest cut. A phrase goes if ``CONTAINED`` percent of its occurrences
    lie inside a longer one. Column n is the number of words in the language. Documents without
    language count as language ``und``, null texts as empty, and repeated rows each count.
    """
    words = stored(count_words(documents), "word-counts")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    hashed = words.select("lang", "word", F.xxhash64("word").alias("hash"), "n")
    frequent = hashed.where(F.col("n") >= least)
    known = frequent.groupBy("hash").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "hash").limit(VOCABULARY).toPandas()
    frequent_hashes = known["hash"].to_numpy(np.int64).view(np.uint64)
    common = frequent_hashes[(known["n"] * COMMON_SHARE > total).to_numpy(bool)]
    phrases = count_phrases(documents, frequent_hashes, common, max(1, -(-total // POINTERS)), least)
    languages = sizes.select("lang", language_code(F.col("lang")).alias("code"))
    hashes = F.filter(F.array("w1", "w2", "w3", "w4"), lambda w: w != 0)
    counts = stored(
        phrases.withColumnRenamed("lang", "code").join(languages, "code").select("lang", hashes.alias("words"), "n")
        .unionByName(frequent.select("lang", F.array("hash").alias("words"), "n")),
        "phrase-counts",
    )
    redundant = contained_phrases(counts).alias("longer")
    kept = (
        score_phrases(counts).join(redundant, ["lang", "words"], "left")
        .where(F.coalesce(F.col("most") * 100 < F.col("a") * CONTAINED, F.lit(True))).drop("most")
    )
    spelled = stored(kept.select("*", F.posexplode("words").alias("place", "hash")), "spelled-phrases")
    texts = join_skewed(spelled, frequent.select("hash", "word").distinct(), "hash").groupBy("lang", "words", "a", "l", "r", "score")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ")
    scored = texts.agg(phrase.alias("phrase"))
    # The best of each part of a language first, so that no task ranks them all.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for by in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language."""
    return collocations(read_table(spark, root, "documents"))
