"""SimHash fingerprints and their components against brute-force versions."""

import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash

from ledgerspark.llm import fingerprints
from ledgerspark.llm.components import spanning_links


def fingerprint_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(values):
    """For each value the smallest place that links of at most three bits reach."""
    label = list(range(len(values)))
    while True:
        new = [min(m for v, m in zip(values, label) if bin(u ^ v).count("1") <= 3) for u in values]
        if new == label:
            return label
        label = new


def near(rng, value, bits):
    for bit in rng.sample(range(64), bits):
        value ^= 1 << bit
    return value


TEXTS = [None, "", " \n", "One", "one two", "ONE  Two\x0bthree", "É a b c", "É a b c d", "a b c a b c a b c", "word " * 5000, "one"]


def test_fingerprints_follow_their_definition():
    found = fingerprints.fingerprints(pa.array(TEXTS))
    assert [int(f) for f in found] == [fingerprint_of(t) for t in TEXTS]


@pytest.mark.parametrize("crowded", [2048, 3])
def test_links_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(fingerprints, "CROWDED", crowded)  # counts in this process only
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(300):
        values.append(near(rng, rng.choice(values), rng.choice([1, 2, 3, 3, 4, 5])))
    values = sorted(set(values))
    members = pd.DataFrame({"fingerprint": np.array(values, np.uint64).view(np.int64), "mask": 0, "start": 0, "width": 64})
    pairs = []
    while len(members):
        variants = fingerprints.wildcard_variants(spark.createDataFrame(members, "fingerprint long, mask long, start int, width int"))
        rows = variants.toPandas().sort_values(["mask", "shared"])
        cuts = [rows.iloc[i : i + 97] for i in range(0, len(rows), 97)]
        found = pd.concat(fingerprints.compare_variants(cuts))
        pairs.append(found[found.width == 0])
        members = found[found.width > 0].rename(columns={"a": "fingerprint"})[["fingerprint", "mask", "start", "width"]]
        if crowded == 3 and len(members) and members.width.max() == 8:
            break  # with so low a limit the last variants stay crowded
    links = pd.concat(pairs)
    node, low = spanning_links(links.a.to_numpy(np.int64).view(np.uint64), links.b.to_numpy(np.int64).view(np.uint64))
    linked = dict(zip(node.tolist(), low.tolist()))
    expected = [values[i] for i in least_reachable(values)]
    if crowded == 2048:
        assert [linked.get(v, v) for v in values] == expected
    else:
        assert len(pairs) == 3 and {linked.get(v, v) for v in values} >= set(expected)


def test_components_of_documents(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(300)]
    base = rng.choices(words, k=400)
    texts = TEXTS + [" ".join(base)] * 3
    for _ in range(60):
        base = list(base)
        base[rng.randrange(400)] = rng.choice(words)
        texts.append(" ".join(base))
    rows = [(i * 7, t, 1, "x") for i, t in enumerate(texts)] + [(14, TEXTS[2], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, fingerprint string").repartition(5)
    found = fingerprints.fingerprint_components(docs).collect()
    assert len(found) == len(rows)
    expected = least_reachable([fingerprint_of(t) for t in texts])
    assert {r.doc_id: r.component_id for r in found} == {i * 7: c * 7 for i, c in enumerate(expected)}
    assert fingerprints.fingerprint_components(docs.limit(0)).count() == 0
