"""Periodic runs of words against a brute-force search."""

import hashlib
import random

import numpy as np

from ledgerspark.llm.word_runs import collapse_runs, find_runs, longest_runs


def all_runs(words):
    """Every maximal stretch with a period, by trying each period from the smallest up."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(period, len(words) + 1):
            if i < len(words) and words[i] == words[i - period]:
                start = i - period if start is None else start
            elif start is not None:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i), period)
                start = None
    return sorted((s, e - s, p) for (s, e), p in found.items())


def periodic(rng):
    """Made-up words with several repeated stretches, some of them broken."""
    words = []
    for _ in range(rng.randint(0, 4)):
        words += [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randint(0, 30))]
        period = [rng.randrange(rng.choice([2, 4, 1000])) for _ in range(rng.choice([1, 2, 3, 8, 9, 16, 17, 31, 32, 33, 70]))]
        size = int(len(period) * rng.uniform(2, 7))
        words += (period * 8)[:size]
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = 7
    return words


def test_runs_equal_brute_force():
    rng = random.Random(3)
    texts = [periodic(rng) for _ in range(400)]
    lengths = np.array([len(t) for t in texts])
    found = [[] for _ in texts]
    for text, *run in find_runs(np.array([w for t in texts for w in t]), lengths):
        found[text].append(tuple(run))
    assert found == [all_runs(t) for t in texts]
    assert sum(map(len, found)) > 300


def test_no_words():
    assert find_runs(np.zeros(0, np.int64), np.zeros(3, np.int64)).shape == (0, 4)
    assert find_runs(np.zeros(0, np.int64), np.zeros(0, np.int64)).shape == (0, 4)


def test_texts_are_collapsed(spark):
    line = "made up line of eleven words that comes again and again"
    texts = [None, "", " \t\n", "no runs here", "ha " * 9, f"start {' '.join([line] * 5)} made up end", "a b " * 6, "ha " * 9, "x y " * 40_000]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [found[i].collapsed for i in range(9)] == ["", "", "", "no runs here", "ha", f"start {line} end", "a b", "ha", "x y"]
    assert [tuple(r) for r in found[5].runs] == [(1, 57, 11)]
    report = {r.doc_id: r for r in longest_runs(docs).collect()}
    assert (report[5].start, report[5].length, report[5].period, report[5].exponent_milli) == (1, 57, 11, 5181)
    assert report[5].runs_sha256 == hashlib.sha256(b"1,57,11\n").hexdigest()
    assert report[0].n_runs == 0 and report[0].start is None and report[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert report[8].length == 80_000
    assert longest_runs(docs.limit(0)).count() == 0
