"""Language identification from the probability of a text under each language.

A language is a distribution over a fixed public vocabulary of word pieces. The probability
of a word is the sum over all ways to cut it into pieces (the forward algorithm), so no
single segmentation has to be chosen. Piece probabilities are learned from labelled texts
by expectation maximisation: each round spreads the count of a word over its pieces in
proportion to the segmentations that use them.

Null texts and texts without letters get the label ``und`` with score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .chunks import ChunkCodes, kept, segment_sums, text_slices
from .pieces import SPACE, PieceTable, by_length, code_points, model_pieces
from .tables import read_table, stored, tokenizer_file

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
LONGEST_WORD = 32  # longer runs of letters are scored in parts of this many letters
SCALE = 12.0  # piece probabilities are multiplied by this for each letter, against underflow
RARE_LETTER = 1e-7  # probability of a letter that the vocabulary lacks


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case, led by the mark that pieces use for a word's start."""
    return [
        (SPACE if i == 0 else "") + run[i : i + LONGEST_WORD]
        for run in LETTERS.findall(text.lower())
        for i in range(0, len(run), LONGEST_WORD)
    ]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tuple[PieceTable, np.ndarray]:
    """Pieces made of letters and a word mark, and their lengths. Every piece counts once."""
    pieces = sorted({
        p.piece.lower() for p in model_pieces(path).pieces
        if p.type == p.NORMAL and re.fullmatch(rf"{SPACE}?[^\W\d_]*", p.piece)
    })
    return PieceTable(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: a row for each piece, a column for each language."""

    languages: tuple[str, ...]
    probabilities: np.ndarray
    vocabulary_path: str


def forward(codes: np.ndarray, table: PieceTable, weights: np.ndarray) -> np.ndarray:
    """Scaled probability of every prefix: [position, word, language]."""
    n = codes.shape[1]
    alpha = np.zeros((n + 1, len(codes), weights.shape[1]))
    alpha[0] = 1
    for start in range(n):
        alpha[start + 1] += alpha[start] * (RARE_LETTER * SCALE)
        for end, rows, pieces in table.starting_at(codes, start):
            alpha[end, rows] += alpha[start, rows] * weights[pieces]
    return alpha


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """Log probability of each word in each language, up to a constant for its length."""
    table, lengths = vocabulary(model.vocabulary_path)
    weights = model.probabilities * SCALE ** lengths[:, None]
    out = np.zeros((len(words), len(model.languages)))
    for n, group in by_length(words):
        for part in np.array_split(group, len(group) // 50_000 + 1):
            out[part] = np.log(forward(code_points([words[i] for i in part]), table, weights)[n])
    return out


def expected_counts(words: list[str], counts: np.ndarray, weights: np.ndarray, table: PieceTable) -> np.ndarray:
    """How often each piece is expected in the counted words of one language."""
    out = np.zeros(len(weights))
    for n, group in by_length(words):
        codes = code_points([words[i] for i in group])
        alpha = forward(codes, table, weights[:, None])[:, :, 0]
        beta = np.zeros_like(alpha)
        beta[n] = 1
        share = counts[group] / alpha[n]
        for start in range(n - 1, -1, -1):
            beta[start] += beta[start + 1] * (RARE_LETTER * SCALE)
            for end, rows, pieces in table.starting_at(codes, start):
                through = weights[pieces] * beta[end, rows]
                beta[start, rows] += through
                out += np.bincount(pieces, alpha[start, rows] * through * share[rows], len(out))
    return out


def train(
    labelled: DataFrame,
    vocabulary_path: str | None = None,
    documents_per_language: int = 400,
    rounds: int = 2,
) -> LanguageModel:
    """Learn piece probabilities from the columns doc_id, text and lang.

    At most ``documents_per_language`` whole texts of each language are used: those whose
    doc_id has the smallest hashes. Rows without text or lang are left out. What reaches the
    driver is bounded by the languages and the vocabulary.
    """
    path = vocabulary_path or tokenizer_file("piece_bpe_32k.model")
    spark = labelled.sparkSession
    usable = labelled.where("text is not null and lang is not null").select(
        "text", "lang", F.xxhash64(F.col("doc_id")).alias("h")
    )
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    limits = {
        r.lang: r.h for r in usable.select("lang", "h").withColumn("nth", nth)
        .where(F.col("nth") <= documents_per_language).groupBy("lang").agg(F.max("h").alias("h")).collect()
    }
    languages = tuple(sorted(limits))
    if not languages:
        return LanguageModel((), np.zeros((0, 0)), path)
    chosen = F.lit(False)
    for language in languages:
        chosen |= (F.col("lang") == language) & (F.col("h") <= limits[language])

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang").text:
                found = pd.Series([w for t in texts for w in words_of(t)], dtype=object).value_counts()
                yield pd.DataFrame({"lang": language, "word": found.index.astype(str), "n": found.values})

    words = stored(
        usable.where(chosen).select("lang", "text").mapInPandas(count_words, "lang string, word string, n long")
        .groupBy("lang", "word").agg(F.sum("n").alias("n"))
        .repartition(spark.sparkContext.defaultParallelism),
        "language-words",
    )
    table, lengths = vocabulary(path)
    # A start that prefers no piece by its length: each letter of it costs the same.
    chances = np.tile((1 / SCALE ** lengths)[:, None], (1, len(languages)))
    for _ in range(rounds):
        weights = chances * SCALE ** lengths[:, None]

        def expect(batches: Iterator[pd.DataFrame], weights=weights) -> Iterator[pd.DataFrame]:
            own, _ = vocabulary(path)
            for batch in batches:
                for language, rows in batch.groupby("lang"):
                    got = expected_counts(
                        rows.word.tolist(), rows.n.to_numpy(float), weights[:, languages.index(language)], own
                    )
                    used = np.flatnonzero(got)
                    yield pd.DataFrame({"lang": language, "piece": used, "n": got[used]})

        counted = (
            words.mapInPandas(expect, "lang string, piece int, n double")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        )
        chances = np.full((len(lengths), len(languages)), 0.1)
        chances[counted.piece, [languages.index(x) for x in counted.lang]] += counted.n
        chances /= chances.sum(axis=0)
    return LanguageModel(languages, chances, path)


def text_scores(texts: pa.Array, scorer: ChunkCodes, size: int) -> np.ndarray:
    """Summed word scores of each text, and in the last column its number of words."""
    codes, lengths = scorer(texts)
    return segment_sums(codes.reshape(-1, size + 1), lengths // (size + 1))


def chunk_scorer(model: LanguageModel) -> ChunkCodes:
    size = len(model.languages)

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [words_of(c) for c in chunks]
        per_chunk = np.fromiter(map(len, words), np.int64, len(words))
        flat = [w for own in words for w in own]
        distinct = {w: i for i, w in enumerate(dict.fromkeys(flat))}
        scores = word_scores(list(distinct), model)
        each = scores[np.fromiter(map(distinct.get, flat), np.int64, len(flat))].reshape(-1, size)
        total = segment_sums(np.hstack([each, np.ones((len(flat), 1))]), per_chunk)
        # Chunks without letters add nothing.
        return total[per_chunk > 0].ravel(), (per_chunk > 0) * (size + 1)

    return ChunkCodes(encode, dtype=np.float64)


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``: the likeliest language and its posterior
    probability, all languages being equally likely beforehand; ties go to the first name."""
    key = hash((model.languages, model.probabilities.tobytes()))

    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = kept(key, lambda: chunk_scorer(model))
        size = len(model.languages)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = pa.Array.from_pandas(batch, type=pa.large_string())
            logs = [text_scores(part, scorer, size) for part in text_slices(texts)]
            logs = np.concatenate(logs) if logs else np.zeros((0, size + 1))
            lettered = logs[:, -1] > 0
            logs = logs[:, :-1]
            best = logs.argmax(axis=1)
            chance = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({"lang_pred": names[np.where(lettered, best, size)], "score": np.where(lettered, chance, 0.0)})

    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    # So declared, it runs once for each row, however often the result is used.
    return run.asNondeterministic()(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents kept from training: one in ``folds``, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def predict_held_out(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out ones."""
    documents = read_table(spark, root, "documents")
    model = train(documents.where(~held_out(F.col("doc_id"))))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(F.col("text"), model).alias("p")
    ).select("doc_id", "held_out", "p.lang_pred", "p.score")
