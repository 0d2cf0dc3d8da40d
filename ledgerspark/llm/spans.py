"""Places of regular-expression matches in texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,text:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(values: Column) -> Column:
    """Sums of an array of integers up to each element.

    Each step of an aggregation copies what it has made so far. So the values are added up in
    groups of about sqrt(n) first, and then group by group.
    """
    none = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums"))

    def add(done: Column, value: Column) -> Column:
        total = done["total"] + value
        return F.struct(total.alias("total"), F.concat(done["sums"], F.array(total)).alias("sums"))

    def join(done: Column, group: Column) -> Column:
        sums = F.transform(group["sums"], lambda s: s + done["total"])
        return F.struct((done["total"] + group["total"]).alias("total"), F.concat(done["sums"], sums).alias("sums"))

    def grouped(v: Column, width: Column) -> Column:
        starts = F.when(width > 0, F.sequence(F.lit(1), F.size(v), width)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(F.transform(starts, lambda at: F.aggregate(F.slice(v, at, width), none, add)), none, join, lambda done: done["sums"])

    return bound(values, lambda v: bound(F.ceil(F.sqrt(F.size(v))).cast("int"), lambda width: grouped(v, width)))


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end (exclusive, in characters) and text of every match, from left to right.

    ``text`` is that of ``group``; the span is always the whole match. What lies between the
    matches gives their places: each starts where the last one ended, plus the gap.
    """
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    # The last gap has no match.
    steps = F.filter(F.zip_with(gaps, matches, lambda gap, n: gap + n), lambda n: n.isNotNull())
    spans = F.transform(
        F.arrays_zip(running_totals(steps).alias("end"), matches.alias("n"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("text")),
        lambda m: F.struct((m["end"] - m["n"]).alias("start"), m["end"].alias("end"), m["text"].alias("text")),
    )
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with each stretch covered by ``spans`` (sorted by start) replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(done: Column, span: Column) -> Column:
        free = span["start"] >= done["at"]
        kept = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(free, kept).otherwise(done["out"]).alias("out"))

    rest = F.aggregate(spans, start, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
