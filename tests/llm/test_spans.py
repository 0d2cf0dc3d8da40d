"""Places of matches against Python's regular expressions."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.secret_scan import KNOWN, find_secrets
from ledgerspark.llm.spans import match_spans

KINDS = list(KNOWN)


def known_secrets(text):
    """Spans of the known kinds, by start and then kind."""
    found = []
    for kind, (pattern, group, least) in KNOWN.items():
        found += [(m.start(), KINDS.index(kind), m.end()) for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least]
    return [(KINDS[k], s, e) for s, k, e in sorted(found)]


def made_up_texts(rng):
    """Made-up credentials among other words."""
    parts = ["token=", "Password : ", "api_key='", "\U0001f600 ", "é", "AKIA", "abcdef0123456789", "0123456789abcdef0123", "XYZ987", "\n", " ", "secret", "=", "==", "\"", "-_"]
    return [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400))]


def test_known_secrets_equal_those_of_python(spark, scratch):
    texts = made_up_texts(random.Random(1))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for row in find_secrets(spark, scratch).collect():
        listed = [s.split(":") for s in row.spans.split(",") if s and not s.startswith("random")]
        expected = known_secrets(texts[row.doc_id])
        assert [(k, int(s), int(e)) for k, s, e in listed] == expected
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == kind for k, *_ in expected) for kind in KINDS]


@pytest.mark.parametrize("n", [1, 2, 7, 20_000])
def test_many_matches_in_one_text(spark, n):
    text = "é x12 " * n
    started = time.time()
    spans = spark.createDataFrame([(text,)], "text string").select(match_spans(F.col("text"), r"x(\d)", 1).alias("s")).first().s
    assert [tuple(s) for s in spans] == [(2 + 6 * i, 4 + 6 * i, "1") for i in range(n)]
    assert time.time() - started < 20
