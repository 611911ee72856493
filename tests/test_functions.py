"""Column functions on hand-built rows, including the awkward ones."""

import pytest
from pyspark.sql import functions as F

from kvflow.functions import (
    decode_utf8,
    hash_bucket,
    seeded_triple,
    split_lines,
    utf8_ok,
)
from tests import brute as B

# Made-up byte strings covering each kind of ill-formed UTF-8.
BYTES = [
    b"a\xffb", b"\xff\xfe", b"\xc3(", b"\xe0\x80\x80", b"\xed\xa0\x80", b"\xf0\x9f\x98", b"\xf0\x9f\x98\x80",
    b"\xc0\xaf", b"\xf4\x90\x80\x80", b"\xe2\x82\n", b"\x80", b"", None, b"\xef\xbb\xbfhi\r", b"\xf5\x80", b"e\xcc\x81",
]


def one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"c {typ}")


def test_decode_matches_recommended_practice(spark):
    rows = one_col(spark, BYTES, "binary").select("c", decode_utf8("c").alias("s"), utf8_ok("c").alias("ok")).collect()
    for r in rows:
        b = None if r.c is None else bytes(r.c)
        assert r.s == B.dec(b)
        assert r.ok == B.utf8_ok(b)
    assert B.dec(b"\xff\xfe") == "��" and B.dec(b"\xc3(") == "�("


# Inputs and the doubled text the map job must give ('invalid' when it must reject).
DOUBLING = [
    ("21", "42"), ("-4", "-8"), ("+5", "10"), ("007", "14"), ("-0", "0"),
    ("4611686018427387903", "9223372036854775806"), ("4611686018427387904", "-9223372036854775808"),
    ("9223372036854775807", "-2"), ("-9223372036854775808", "0"), ("9223372036854775808", None),
    ("1.5", None), ("1e3", None), ("(1,2,3)", None), ("٤٢", None), ("４２", None),
    (None, None), ("", None), (" 12", None), ("12 ", None), ("12\n", None), ("0x1F", None), ("NaN", None),
    ("−12", None), ("1,000", None), ("+", None), ("-", None),
]


def test_split_lines(spark):
    texts = ["a\n\nb\r\nc", "", "x", "x\n", "x\r\n", "\n", "\r\r\n", "a\rb", "a\n\n", None]
    got = [r[0] for r in one_col(spark, texts, "string").select(split_lines("c")).collect()]
    assert got == [None if t is None else B.split_lines(t) for t in texts]
    assert got[0] == ["a", "", "b", "c"]


def test_hash_draws(spark):
    df = spark.createDataFrame([("demo-kv", 0, 5), ("té", 3, 10**12)], "t string, p int, o bigint")
    got = df.select(hash_bucket(42, F.col("t"), F.col("p"), F.col("o")).alias("b")).collect()
    assert [r.b for r in got] == [B.bucket("demo-kv", 0, 5), B.bucket("té", 3, 10**12)]
    ids = spark.range(3).select(seeded_triple(F.col("id")).alias("v")).collect()
    assert [r.v for r in ids] == ["(917,2525,2)", "(88,4454,2)", "(486,6381,3)"]


def test_process_records_pandas_form(spark):
    import pandas as pd

    from kvflow.operators.records import process_records

    df = spark.createDataFrame([(1, "x,y"), (2, ""), (3, None)], "id int, value string")

    def explode(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = [(i, p) for i, v in zip(pdf.id, pdf.value) if v is not None for p in v.split(",")]
        return pd.DataFrame(rows, columns=["id", "value"])

    got = sorted(tuple(r) for r in process_records(df, explode, "id int, value string").collect())
    assert got == [(1, "x"), (1, "y"), (2, "")]


def test_floor_div_is_exact(spark):
    from kvflow.operators.util import floor_div

    vals = [0, 5, -1, -7, -8, 7, 2**62 + 7, 2**63 - 1, -(2**63), 2**53 + 1]
    df = spark.createDataFrame([(x,) for x in vals], "v bigint")
    for n in (7, 100, 1 << 20):
        assert [r.q for r in df.select(floor_div("v", n).alias("q")).collect()] == [v // n for v in vals]
