"""Finding secrets in texts: known forms, and strings that look randomly drawn.

Known forms are assignments to names such as ``token``, access key ids, and long hexadecimal
numbers. Any other string of 20 or more letters and digits goes through a battery of tests for
the encoding that it seems to have:

* chi-squared: are the characters of the alphabet equally frequent?
* serial correlation: is a character independent of the one before?
* runs: do characters above and below the mean take turns as often as by chance?
* writing: how much likelier is the string as a random draw than as writing? In writing, capitals,
  small letters and digits seldom take turns, some letters are rare, and a long row of digits
  mostly repeats a digit or counts up or down.

The first three are combined: their squared deviations have to sum up as in a random string,
which then stands out in the fourth. How far it has to stand out
is set for each class of lengths such that at most one in a hundred strings found there is
expected to be ordinary writing (Benjamini and Hochberg's rule on a grid of p-values), because
short strings are many and tell little.

A null text counts as empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import match_spans, replace_spans
from .tables import free_name, read_table, stored

# Kind: pattern, group to measure, and its least length. In this order kinds are listed.
KNOWN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
KINDS = [*KNOWN, "random"]
# The same matches as ``[0-9a-f]+`` of at least 24 characters, found without listing short ones.
QUICK = {"access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
CANDIDATE = r"[A-Za-z0-9+/]{20,}"
# Encoding: characters and alphabet size, smallest first.
ENCODINGS = [
    (r"^[0-9]+$", 10), (r"^([0-9a-f]+|[0-9A-F]+)$", 16), (r"^([a-z]+|[A-Z]+)$", 26), (r"^([a-z2-7]+|[A-Z2-7]+)$", 32),
    (r"^([a-z0-9]+|[A-Z0-9]+)$", 36), (r"^[A-Za-z]+$", 52), (r"^[A-Za-z0-9]+$", 62), (r"^", 64),
]
TURNS_IN_WRITING = 0.15  # share of neighbours of different kinds in names, paths and the like
NEAR_DIGITS = 0.7  # share of digits in long rows that differ from the one before by one at most
# Letters in a thousand of English writing; rare ones count more, as in other languages.
LETTERS = dict(zip("abcdefghijklmnopqrstuvwxyz", (
    80, 15, 27, 42, 124, 22, 20, 60, 68, 5, 8, 39, 24, 66, 73, 19, 5, 59, 62, 89, 27, 10, 23, 5, 20, 5,
)))
OUTLIER = 16.3  # sum of three squared deviations that one random string in a thousand exceeds
FALSE_SHARE = 0.01
MOST_BITS = 60


def kind_of(code: Column) -> Column:
    return F.when(code < 58, 0).when(code < 91, 1).otherwise(2)


def bits_in_writing(a: Column, b: Column) -> Column:
    """-log2 of the probability that ``b`` follows ``a`` in writing."""
    total = sum(LETTERS.values())
    rarity = F.array(*(F.lit(-math.log2(LETTERS.get(chr(c).lower(), total / 12) / total)) for c in range(128)))
    near = F.when(F.abs(a - b) <= 1, -math.log2(NEAR_DIGITS / 3)).otherwise(-math.log2((1 - NEAR_DIGITS) / 9))
    same = -math.log2(1 - TURNS_IN_WRITING) + F.when(kind_of(b) == 0, near).otherwise(F.get(rarity, b))
    return F.when(kind_of(a) == kind_of(b), same).otherwise(-math.log2(TURNS_IN_WRITING / 2) + F.get(rarity, b))


def surprise(text: Column) -> Column:
    """-log2 of the p-value of the string against writing; 0 if the other tests fail together.

    Writing exceeds a likelihood ratio of 2**bits with a probability of 2**-bits at most. As the
    encoding is chosen by the string, the ratio is shared among all encodings.
    """
    codes = F.transform(F.split(text, ""), F.ascii)
    n = F.length(text).cast("double")
    size = F.lit(64.0)
    for pattern, letters in reversed(ENCODINGS):
        size = F.when(text.rlike(pattern), float(letters)).otherwise(size)
    squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(codes, lambda x: x == c)), F.lit(2.0)))
    uniform = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1))
    mean = F.aggregate(codes, F.lit(0.0), lambda s, c: s + c) / n
    spread = F.aggregate(codes, F.lit(0.0), lambda s, c: s + (c - mean) * (c - mean))
    following = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes) - 1).alias("b"))
    product = F.aggregate(following, F.lit(0.0), lambda s, p: s + (p["a"] - mean) * (p["b"] - mean))
    serial = F.when(spread > 0, product / spread * F.sqrt(n)).otherwise(n)
    high = F.size(F.filter(codes, lambda c: c > mean)).cast("double")
    turns = F.size(F.filter(following, lambda p: (p["a"] > mean) != (p["b"] > mean)))
    mixed = 2 * high * (n - high)
    runs = F.when(mixed > n, (turns - mixed / n) / F.sqrt(mixed * (mixed - n) / (n * n * (n - 1)))).otherwise(n)
    deviation = F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2.0)) + serial * serial + runs * runs
    writing = F.aggregate(following, F.lit(0.0), lambda s, p: s + bits_in_writing(p["a"], p["b"]))
    bits = writing - (n - 1) * F.log2(size) - math.log2(len(ENCODINGS))
    return F.when((deviation < OUTLIER) & (bits > 0), bits).otherwise(0.0)


def length_class(length: Column) -> Column:
    return F.floor(F.log2(length.cast("double")) * 2).cast("int")


def scan(text: Column) -> Column:
    """All known secrets, and the candidates apart from them with the bits of their surprise.

    An array of start, rank of the kind in ``KINDS``, end and bits, sorted.
    """
    text = F.coalesce(text, F.lit(""))

    def ranked(spans: Column, rank: int, bits: Callable[[Column], Column]) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("kind"), s["end"].alias("end"), bits(s["text"]).alias("bits")
        ))

    def known(kind: str) -> Column:
        pattern, group, least = KNOWN[kind]
        spans = F.filter(match_spans(text, QUICK.get(kind, pattern), group), lambda s: F.length(s["text"]) >= least)
        return ranked(spans, KINDS.index(kind), lambda _: F.lit(None).cast("double"))

    found = [known(kind) for kind in KNOWN]
    other = ranked(match_spans(text, CANDIDATE), len(KNOWN), surprise)
    return F.array_sort(F.concat(*found, other))


def needed_bits(scanned: DataFrame, spans: str) -> dict[int, int]:
    """For each class of lengths, the surprise from which on a candidate counts as secret."""
    each = scanned.select(F.explode(spans).alias("s")).where("s.bits is not null")
    counts = each.groupBy(
        length_class(F.col("s.end") - F.col("s.start")).alias("size"), F.least(F.floor("s.bits"), F.lit(MOST_BITS)).cast("int").alias("bits")
    ).count().collect()  # at most MOST_BITS + 1 rows for each class
    out = {}
    for size in {r["size"] for r in counts}:
        own = {r["bits"]: r["count"] for r in counts if r["size"] == size}
        for bits in range(1, MOST_BITS + 1):
            above = sum(n for b, n in own.items() if b >= bits)
            if above and sum(own.values()) * 2.0**-bits <= FALSE_SHARE * above:
                out[size] = bits
                break
    return out


def secrets(spans: Column, needed: dict[int, int]) -> Column:
    """The spans that count: known forms, and candidates of enough surprise outside them."""
    known = F.filter(spans, lambda s: s["bits"].isNull())

    def counts(s: Column) -> Column:
        enough = F.lit(False)
        for size, bits in needed.items():
            enough |= (length_class(s["end"] - s["start"]) == size) & (s["bits"] >= bits)
        apart = ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return s["bits"].isNull() | (enough & apart)

    return F.filter(spans, counts)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def redact(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; null texts stay null."""
    spans = free_name(documents, "spans")
    scanned = stored(documents.withColumn(spans, scan(F.col("text"))), "scanned-texts")
    found = scanned.withColumn(spans, secrets(F.col(spans), needed_bits(scanned, spans)))
    return found.withColumn("text", replace_spans(F.col("text"), F.col(spans), mark)).drop(spans)


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts, a digest of the known forms, and all spans."""
    scanned = stored(read_table(spark, root, "documents").select("doc_id", scan(F.col("text")).alias("spans")), "scanned")
    found = scanned.select("doc_id", secrets(F.col("spans"), needed_bits(scanned, "spans")).alias("spans"))
    known = F.filter("spans", lambda s: s["bits"].isNull())

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
