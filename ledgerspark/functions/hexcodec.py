"""Hex decoding of EVM log fields as Spark column expressions.

Everything here is built from ``pyspark.sql.functions`` so it runs inside whole-stage
codegen; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MAX_RAW_AMOUNT_EXCLUSIVE, TOKEN_DECIMALS

# Java regular expressions; \A and \z anchor the whole value (unlike $, which also matches
# before a trailing newline).
HEX_DIGITS = r"\A[0-9a-fA-F]*\z"
HASH_DIGITS = r"\A[0-9a-fA-F]{64}\z"
TOPIC_ADDRESS_DIGITS = r"\A[0-9a-fA-F]{40,64}\z"

# 10^20 needs 17 hex digits, so anything with more significant digits overflows; 17 digits
# are converted as two 9-digit limbs (36 bits each) combined exactly in decimal.
_MAX_SIGNIFICANT_DIGITS = 17
_LIMB_DIGITS = 9
_LIMB_BASE = Decimal(2**36)


def strip_hex_prefix(c: Column) -> Column:
    """Remove one leading ``0x`` or ``0X``."""
    return F.regexp_replace(c, r"\A0[xX]", "")


def hex_text(c: Column) -> Column:
    """Canonical text form of a hex value given as text: ``0x`` + lower-case digits."""
    return F.concat(F.lit("0x"), F.lower(strip_hex_prefix(c)))


def bytes_to_hex(c: Column) -> Column:
    """``0x`` + two lower-case hex digits per byte; empty bytes give ``0x``, null stays null."""
    return F.concat(F.lit("0x"), F.lower(F.hex(c)))


def lenient_address(topic: Column) -> Column:
    """Address from a topic word, leniently: drop every ``0x``/``0X``, keep the last 40
    characters, lower-case, prefix ``0x``. No validity check; null stays null."""
    return F.concat(F.lit("0x"), F.lower(F.right(F.regexp_replace(topic, "0[xX]", ""), F.lit(40))))


def topic_address_ok(topic: Column) -> Column:
    """True when the topic is 40 to 64 hex digits after one optional prefix (never null)."""
    return F.coalesce(strip_hex_prefix(topic).rlike(TOPIC_ADDRESS_DIGITS), F.lit(False))


def strict_address(topic: Column) -> Column:
    """``0x`` + the last 40 hex digits of a valid address topic, lower case."""
    return F.concat(F.lit("0x"), F.lower(F.right(strip_hex_prefix(topic), F.lit(40))))


def hash_ok(h: Column) -> Column:
    """True when the hash is 64 hex digits after one optional prefix (never null)."""
    return F.coalesce(strip_hex_prefix(h).rlike(HASH_DIGITS), F.lit(False))


def _hex_value(body: Column) -> Column:
    """Exact value of at most 17 significant hex digits, as decimal(38,0)."""
    significant = F.regexp_replace(body, r"\A0+", "")
    padded = F.lpad(significant, 2 * _LIMB_DIGITS, "0")
    hi = F.conv(F.substring(padded, 1, _LIMB_DIGITS), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(padded, _LIMB_DIGITS + 1, _LIMB_DIGITS), 16, 10).cast("decimal(20,0)")
    return (hi * F.lit(_LIMB_BASE).cast("decimal(20,0)") + lo).cast("decimal(38,0)")


def amount_status(data: Column) -> Column:
    """``ok``, ``bad_data`` (null or not hex) or ``overflow`` (10^20 base units or more)."""
    body = strip_hex_prefix(data)
    significant_len = F.length(F.regexp_replace(body, r"\A0+", ""))
    valid = F.coalesce(body.rlike(HEX_DIGITS), F.lit(False))
    too_wide = (significant_len > _MAX_SIGNIFICANT_DIGITS) | (
        _hex_value(body) >= F.lit(Decimal(MAX_RAW_AMOUNT_EXCLUSIVE))
    )
    return (
        F.when(~valid, F.lit("bad_data"))
        .when(too_wide, F.lit("overflow"))
        .otherwise(F.lit("ok"))
    )


def raw_amount(data: Column) -> Column:
    """Exact base-unit amount as decimal(30,0); null unless ``amount_status`` is ``ok``.

    The guard and the conversion sit in one ``when`` so Catalyst cannot evaluate the
    conversion on values the guard rejects.
    """
    body = strip_hex_prefix(data)
    return F.when(amount_status(data) == "ok", _hex_value(body).cast("decimal(30,0)"))


def usd_amount(raw: Column) -> Column:
    """Base units to USD, exact: raw * 10^-6 as decimal(20,6)."""
    scale = Decimal(1).scaleb(-TOKEN_DECIMALS)
    return (raw * F.lit(scale)).cast("decimal(20,6)")
