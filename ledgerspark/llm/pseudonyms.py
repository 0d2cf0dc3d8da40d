"""Pseudonyms for personal numbers, dates and addresses that keep their format.

Every value is replaced by another one of the same format through a keyed permutation (a
Feistel network), so equal values get equal pseudonyms in all documents and can still be
linked, while nobody without the key can tell the original.

* Card and account numbers of 13 to 19 digits keep their length, their separators, and whether
  their check digit is right.
* Telephone and social security numbers keep their country code and separators.
* IPv4 addresses become other IPv4 addresses.
* ISO dates from 1800 to 2199 become other dates of these 400 years.
* The name before the @ of an e-mail address keeps its length and its kinds of characters.

Null texts stay null.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

KEY_CONF = "ledgerspark.pseudonym.key"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# In the order in which they are tried at each place.
FORMATS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "date": r"(?<![\d-])(?:1[89]|2[01])\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "phone": r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?![.-]?\d)|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "number": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
ANY = "|".join(FORMATS.values())
HINT = "[0-9@]"  # most texts have none and are not searched further
# 400 years have 773 x 189 days.
FIRST_DAY, DAYS_HIGH, DAYS_LOW = "1800-01-01", 773, 189


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def keyed_hash(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def hash_number(digest: Column, bound: int) -> Column:
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % bound


def shifted(char: Column, by: Column) -> Column:
    """A digit or ASCII letter moved ``by`` places round its own alphabet; others stay."""
    code = F.ascii(char)
    out = char
    for first, size in ((48, 10), (65, 26), (97, 26)):
        out = F.when((code >= first) & (code < first + size), F.char(first + (code - first + by) % size)).otherwise(out)
    return out


def permuted(value: Column, key: str, rounds: int = 6) -> Column:
    """A permutation of the strings with the same kind of character at each place."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))

    def turn(halves: Column, number: Column) -> Column:
        digest = keyed_hash(key, number, F.length(halves["a"]), halves["b"])
        moved = bind(digest, lambda h: F.array_join(F.transform(
            F.filter(F.split(halves["a"], ""), lambda c: c != ""),
            lambda c, i: shifted(c, F.conv(F.substring(h, i % 16 * 4 + 1, F.lit(4)), 16, 10).cast("int")),
        ), ""))
        return F.struct(halves["b"].alias("a"), moved.alias("b"))

    # After an even number of rounds the halves are back in their places.
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, turn, lambda x: F.concat(x["a"], x["b"]))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits``, one after the other."""
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))

    def put(done: Column, char: Column) -> Column:
        is_digit = char.rlike(r"^\d$")
        return F.struct(
            (done["at"] + is_digit.cast("int")).alias("at"),
            F.concat(done["out"], F.when(is_digit, F.substring(digits, done["at"], F.lit(1))).otherwise(char)).alias("out"),
        )

    return F.aggregate(F.split(form, ""), start, put, lambda x: x["out"])


def luhn_sum(digits: Column) -> Column:
    """Luhn's checksum, 0 for a valid number."""
    def weight(char: Column, i: Column) -> Column:
        doubled = char.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weight), F.lit(0), lambda s, x: s + x) % 10


def new_number(value: Column, key: str) -> Column:
    def change(digits: Column) -> Column:
        body = permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
        return bind(body, lambda b: F.concat(b, (luhn_sum(digits) - luhn_sum(F.concat(b, F.lit("0"))) + 10) % 10))

    return refilled(value, bind(digits_of(value), change))


def new_phone(value: Column, key: str) -> Column:
    code = F.regexp_extract(value, r"^(\+\d{1,3}(?=\D))?", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, refilled(rest, permuted(digits_of(rest), key)))


def new_pair(high: Column, low: Column, sizes: tuple[int, int], key: str) -> Column:
    """A permutation of the pairs of numbers below ``sizes``."""
    def turn(pair: Column, number: Column) -> Column:
        a = (pair["a"] + hash_number(keyed_hash(key, number, pair["b"]), sizes[0])) % sizes[0]
        return bind(a, lambda a: F.struct(a.alias("a"), ((pair["b"] + hash_number(keyed_hash(key, -number, a), sizes[1])) % sizes[1]).alias("b")))

    start = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(3)), start, turn)


def new_date(value: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    moved = new_pair(F.floor(day / DAYS_LOW), day % DAYS_LOW, (DAYS_HIGH, DAYS_LOW), key)
    new = bind(moved, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * DAYS_LOW + p["b"]).cast("int")).cast("string"))
    return F.coalesce(new, value)  # the 30th of February is no date


def new_ip(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    high, low = (F.get(part, F.lit(i)) * 256 + F.get(part, F.lit(i + 1)) for i in (0, 2))
    moved = new_pair(high, low, (1 << 16, 1 << 16), key)
    return bind(moved, lambda p: F.concat_ws(".", *[x for n in ("a", "b") for x in (F.floor(p[n] / 256), p[n] % 256)]))


def new_email(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    return F.concat(permuted(name, key), F.substring(value, F.length(name) + 1, F.length(value)))


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with all personal values replaced."""
    new = {"email": new_email, "date": new_date, "ip": new_ip, "phone": new_phone, "number": new_number}

    def change(value: Column) -> Column:
        out = value
        for name in reversed(FORMATS):
            out = F.when(value.rlike(f"^(?:{FORMATS[name]})$"), new[name](value, f"{key}/{name}")).otherwise(out)
        return out

    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), change)
    gaps = F.split(text, ANY, -1)
    joined = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(values, i), F.lit("")))), "")
    return F.when(text.rlike(HINT), joined).otherwise(text)


def pseudonymise_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal values replaced, and how many there were.

    The key comes from the session setting ``ledgerspark.pseudonym.key``. Without it each run
    draws its own, so that pseudonyms link the documents of this run only.
    """
    key = spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)
    text = F.col("text")
    return read_table(spark, root, "documents").select(
        "doc_id", pseudonymised(text, key).alias("text"), F.when(text.rlike(HINT), F.regexp_count(text, F.lit(ANY))).otherwise(0).alias("n_values")
    )
