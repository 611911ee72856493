"""Landed files become records that the sampler takes, and its files become records again."""

import re
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kvflow.operators.files import compare_folders, sample_file_records
from kvflow.plans import file_reports, records, streams
from tests import brute as B
from tests.conftest import read_pandas


def test_landed_lines_reach_the_sampler(spark, odd_dir):
    found = records.feed_files_to_sampler(spark, odd_dir).toPandas()
    lines = records.ingest_text_files(spark, odd_dir).toPandas()
    assert sorted(zip(found.path, found.line_no, found.value)) == sorted(zip(lines.path, lines.line_no, lines.value))
    present = read_pandas(odd_dir, "topic_records")
    assert found.offset.min() > present[present.topic == "demo-kv"].offset.max()
    assert found.partition.between(0, 5).all() and found.partition.nunique() > 1
    for _, own in found.sort_values("offset").groupby("partition"):
        assert own.offset.is_unique
        full = len(own) // 100 * 100
        assert own.chunk_no.iloc[:full].tolist() == [i // 100 for i in range(full)] and own.chunk_no.iloc[full:].isna().all()
        assert own.groupby("path").line_no.apply(lambda x: x.is_monotonic_increasing).all()


def test_a_thousand_lines_give_ten_files(spark, tmp_path):
    text = "".join(f"line {i}\n" for i in range(1000)).encode()  # made-up file
    files = spark.createDataFrame([("file:/in/a.txt", bytearray(text))], "path string, content binary")
    files = files.withColumn("modificationTime", F.current_timestamp()).withColumn("length", F.lit(len(text)))
    files.write.parquet(f"{tmp_path}/landing_files.parquet")
    spark.createDataFrame([], "topic string, partition int, offset long").write.parquet(f"{tmp_path}/topic_records.parquet")
    found = records.feed_files_to_sampler(spark, str(tmp_path)).groupBy("partition", "chunk_no").count().collect()
    assert sorted(r["chunk_no"] for r in found) == list(range(10)) and {r["count"] for r in found} == {100}


def brute_records(text):
    """Records of a sample file, line by line."""
    out = []
    ended = text.endswith("\n")
    for line in text.removesuffix("\n").split("\n") if text else []:
        if "," in line:
            out.append(line.split(",", 1))
        elif out:
            out[-1][1] += "\n" + line
    null = lambda x: None if x == "null" else x
    return [(i + 1, null(k), null(v), ended or i + 1 < len(out)) for i, (k, v) in enumerate(out)]


def test_sample_files_read_back(spark, odd_dir):
    # Made-up file contents: continued values, a cut-off end, lines before the first record.
    texts = ["null,(1,2,3)\nk,null\n", "a,b", "skipped\n\na,b\n\nc\nd,\n\n", "", "\n", "no comma", ",\n,x\ny", "null\n,null\nz\n"]
    rows = [(f"file:/out/w_{i}_sample.csv", bytearray(t.encode())) for i, t in enumerate(texts)]
    rows += [("file:/out/_temporary/0/w_1_sample.csv", bytearray(b"a,b\n")), ("file:/out/.w_1_sample.csv", bytearray(b"a,b\n"))]
    found = defaultdict(list)
    for r in sample_file_records(spark.createDataFrame(rows, "path string, content binary")).collect():
        found[r["path"]].append(tuple(r)[1:])
    assert {p: sorted(x) for p, x in found.items()} == {
        f"file:/out/w_{i}_sample.csv": brute_records(t) for i, t in enumerate(texts) if brute_records(t)
    }
    assert file_reports.load_sample_files(spark, odd_dir).count() > 0


def test_folders_compared(spark):
    schema = "path string, content binary"  # made-up files
    first = spark.createDataFrame([("a/x", bytearray(b"1")), ("a/y", bytearray(b"2"))], schema)
    second = spark.createDataFrame([("b/x", bytearray(b"1")), ("b/z", bytearray(b"2"))], schema)
    assert {r["file_name"]: r["same"] for r in compare_folders(first, second).collect()} == {"x": True, "y": False, "z": False}


@pytest.fixture(scope="module")
def readings(odd_dir):
    rows = read_pandas(odd_dir, "topic_records")
    return B.records(rows[rows.topic == "demo-num"])


def test_hourly_key_totals(spark, odd_dir, readings):
    expected = defaultdict(lambda: [0, 0, None])
    for key, value, time in zip(readings.key, readings.value, readings.timestamp):
        own = expected[key, pd.Timestamp(time).floor("h").tz_localize(None)]
        valid = value is not None and re.fullmatch(rb"[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63
        own[0 if valid else 1] += 1
        if valid:
            own[2] = (own[2] or 0) + int(value)
    found = streams.hourly_key_totals(spark, odd_dir).withColumn("hour_start", F.date_format("hour_start", "yyyy-MM-dd HH:mm:ss"))
    found = {(r["key"] and bytes(r["key"]) if r["key"] != b"" else b"", r["hour_start"]): list(r)[2:] for r in found.collect()}
    assert found == {(k, str(h)): [a, b, None if s is None else Decimal(s)] for (k, h), (a, b, s) in expected.items()}


def test_latest_value_by_key(spark, odd_dir, readings):
    newest = {}
    for r in readings.sort_values("offset").itertuples():
        if r.key is not None:
            newest[r.partition, r.key] = (r.value, r.offset)
    found = streams.latest_value_by_key(spark, odd_dir).collect()
    assert {(r["partition"], bytes(r["key"])): (bytes(r["value"]), r["offset"]) for r in found} == {
        k: v for k, v in newest.items() if v[0] is not None
    }
    assert len(found) == len({(r["partition"], bytes(r["key"])) for r in found})
