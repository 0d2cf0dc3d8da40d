"""Phrase counts and scores against a brute-force version."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerspark.llm import collocations


def strongest_phrases(rows, least, top):
    """Counts, scores and ranks by plain Python."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for i in range(len(words)):
                for n in range(1, min(4, len(words) - i) + 1):
                    counts[lang][tuple(words[i : i + n])] += 1
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in phrases.items():
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in phrases.items())
            if not inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def made_up_rows(rng):
    words = ["A", "b", "C", "ö", "Öl", " x", "don't", "e\x1cf"] + [f"w{i}" for i in range(60)]
    phrases = [rng.choices(words, k=rng.randint(2, 6)) for _ in range(12)]
    rows = [(None, None), ("en", ""), ("en", " \t.\n"), ("en", "a b " * 3000), (None, "b b b b b b. b b")]
    for _ in range(300):
        text = []
        for _ in range(rng.randint(0, 12)):
            text += rng.choice(phrases) if rng.random() < 0.5 else rng.choices(words, k=3)
            text.append(rng.choice(["", "", ".", " ,", "\n", "\t"]))
        rows.append((rng.choice(["en", "en", "de", None]), " ".join(text)))
    return rows + rows[:40]


@pytest.mark.parametrize("least, top, pointers", [(5, 2000, 1000), (30, 7, 1000), (5, 2000, 10**6)])
def test_collocations_equal_brute_force(spark, monkeypatch, least, top, pointers):
    monkeypatch.setattr(collocations, "POINTERS", pointers)
    rows = made_up_rows(random.Random(8))
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, words string")
    found = sorted(tuple(r) for r in collocations.collocations(docs.repartition(5), least, top).collect())
    assert found == strongest_phrases(rows, least, top)
    assert len(found) >= 10


def test_words_beyond_the_vocabulary_keep_their_hash(monkeypatch):
    known, hashes = np.array([5, 900], np.uint64), np.array([900, 7, 5, 10**18], np.uint64)
    assert collocations.short_codes(hashes, known).tolist() == [2, 0, 1, 0]
    assert collocations.short_codes(hashes, known[:0]).tolist() == [0, 0, 0, 0]
    monkeypatch.setattr(collocations, "VOCABULARY", 2)
    assert collocations.short_codes(hashes, known).tolist() == [2, 7, 1, 10**18]


def test_sorting_counts_weighted_pointers():
    rng = np.random.default_rng(1)
    rows = rng.integers(1, 6, (4000, 5)).astype(np.uint64)
    rows[:, 0] = 8
    counts = rng.integers(1, 4, 4000)
    found, totals = collocations.frequent_phrases(rows, counts, 25, np.array([1], np.uint64))
    expected = Counter()
    for row, n in zip(rows.tolist(), counts.tolist()):
        for k in (2, 3, 4):
            expected[tuple(row[1 : k + 1])] += n
    expected = {p: n for p, n in expected.items() if n >= 25 and set(p) != {1}}
    assert {tuple(x for x in p[1:] if x): n for p, n in zip(found.tolist(), totals.tolist())} == expected


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
