"""Wallet address checks as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# '0x' (lower-case x) and exactly 40 ASCII hex digits, anchored at both ends of the value.
WALLET_PATTERN = r"\A0x[0-9a-fA-F]{40}\z"


def wallet_is_valid(address: Column) -> Column:
    """Shape check of a requested address; null and empty are invalid, never null."""
    return F.coalesce(address.rlike(WALLET_PATTERN), F.lit(False))


def wallet_lookup_form(address: Column) -> Column:
    """Lower-case lookup form of a valid address, else null."""
    return F.when(wallet_is_valid(address), F.lower(address))
