"""Decoding vectors and properties of the hex column functions."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.functions import hexcodec as hx
from ledgerspark.functions.wallets import wallet_is_valid

ADDR = "833589fcd6edb6e08f4c7c32d4f71b54bda02913"


def _decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "data string")
    out = df.select("data", hx.amount_status(F.col("data")).alias("s"), hx.raw_amount(F.col("data")).alias("r"))
    out = out.select("data", "s", "r", hx.usd_amount(F.col("r")).alias("usd"))
    return {r["data"]: (r["s"], r["r"], r["usd"]) for r in out.collect()}


def test_amount_vectors(spark):
    got = _decode(
        spark,
        [
            "0x0", "0x1", "0xf4240", "0xe8d4a51000", "0x48c27395000", "", "0x", "0X", "0xba43b7400",
            "0xba43b73ff", "0x10000000000000000", "0x56bc75e2d630fffff", "0x56bc75e2d63100000",
            "0x" + "f" * 64, "0x12zz", "-0x1", "0x 1", "E8D4A51000", "0X00E8D4A51000", "0x" + "0" * 200 + "1",
        ],
    )
    assert got["0x0"] == ("ok", Decimal(0), Decimal("0.000000"))
    assert got["0x1"][2] == Decimal("0.000001")
    assert got["0xf4240"][2] == Decimal("1")
    assert got["0xe8d4a51000"][1] == Decimal(10**12)
    assert got["0x48c27395000"][2] == Decimal("5000000")
    for empty in ("", "0x", "0X"):
        assert got[empty] == ("ok", Decimal(0), Decimal("0.000000"))
    assert got["0xba43b7400"][2] == Decimal("50000")
    assert got["0xba43b73ff"][2] == Decimal("49999.999999")
    assert got["0x10000000000000000"][2] == Decimal("18446744073709.551616")
    assert got["0x56bc75e2d630fffff"] == ("ok", Decimal(10**20 - 1), Decimal("99999999999999.999999"))
    assert got["0x56bc75e2d63100000"][0] == "overflow"
    assert got["0x" + "f" * 64] == ("overflow", None, None)
    for junk in ("0x12zz", "-0x1", "0x 1"):
        assert got[junk] == ("bad_data", None, None)
    assert got["E8D4A51000"][1] == Decimal(10**12)
    assert got["0X00E8D4A51000"][1] == Decimal(10**12)
    assert got["0x" + "0" * 200 + "1"] == ("ok", Decimal(1), Decimal("0.000001"))


def test_null_data_is_bad(spark):
    df = spark.createDataFrame([(None,)], "data string")
    row = df.select(hx.amount_status(F.col("data")), hx.raw_amount(F.col("data"))).first()
    assert tuple(row) == ("bad_data", None)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**80), min_size=1, max_size=30), st.booleans())
def test_amounts_agree_with_python_integers(spark, values, upper):
    texts = [("0X" if upper else "0x") + (f"{v:X}" if upper else f"{v:x}") for v in values]
    got = _decode(spark, texts)
    for v, t in zip(values, texts):
        status, raw, usd = got[t]
        if v >= 10**20:
            assert status == "overflow"
        else:
            assert status == "ok" and raw == Decimal(v) and usd * Decimal(10**6) == Decimal(v)


def test_addresses(spark):
    topics = [
        "0x" + "00" * 12 + ADDR,
        "0x" + ("00" * 12 + ADDR).upper(),
        ADDR,
        "0x" + "00" * 32,
        "0xABCDEF",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in topics], "t string")
    rows = df.select(hx.lenient_address(F.col("t")).alias("a"), hx.topic_address_ok(F.col("t")).alias("ok")).collect()
    assert rows[0]["a"] == "0x" + ADDR and rows[1]["a"] == "0x" + ADDR and rows[2]["a"] == "0x" + ADDR
    assert len(rows[3]["a"]) == 42
    assert rows[4]["a"] == "0xabcdef" and not rows[4]["ok"]
    assert rows[5]["a"] is None and rows[5]["ok"] is False


def test_byte_rendering(spark):
    df = spark.createDataFrame([(bytes.fromhex("abcd" * 16),), (b"",), (None,)], "b binary")
    got = [r[0] for r in df.select(hx.bytes_to_hex(F.col("b"))).collect()]
    assert got == ["0x" + "abcd" * 16, "0x", None]


def test_wallet_shapes(spark):
    good = "0x" + "aB" * 20
    # Made-up request strings for the test: malformed lengths, prefixes and look-alike letters.
    bad = [
        "0x" + "a" * 39, "0x" + "a" * 41, "0X" + "a" * 40, "0x" + "g" * 40, " " + good, good + "\n",
        "a" * 42, "", "wallet.eth", "0x" + "a" * 39 + "а", None,
    ]
    df = spark.createDataFrame([(good,)] + [(b,) for b in bad], "w string")
    flags = [r[0] for r in df.select(wallet_is_valid(F.col("w"))).collect()]
    assert flags == [True] + [False] * len(bad)


def _lenient(topic):
    """The lenient address rule stated in plain Python."""
    if topic is None:
        return None
    body = topic.replace("0x", "").replace("0X", "")
    return "0x" + body[-40:].lower()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789abcdefABCDEFxXz ", max_size=80)), min_size=1, max_size=25))
def test_lenient_addresses_agree_with_python(spark, topics):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(topics)], "i int, t string")
    got = {r["i"]: r["a"] for r in df.select("i", hx.lenient_address(F.col("t")).alias("a")).collect()}
    assert got == {i: _lenient(t) for i, t in enumerate(topics)}
