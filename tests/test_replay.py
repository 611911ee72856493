"""Whole orders, histories, isolated failures, packed samples and widened ones, against plain Python."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kvflow.functions.headers import header, headers
from kvflow.operators.isolation import outcomes
from kvflow.operators.ordered import merge_partitions
from kvflow.operators.sampling import bucket_of
from kvflow.plans import records, sampling, streams
from kvflow.session import new_work_dir
from kvflow.sources import bucketed
from kvflow.sources.containers import pack_texts, read_packed
from kvflow.sources.topics import TopicLog, source_headers
from kvflow.streaming import history
from kvflow.streaming.runner import run_available
from tests import brute as B
from tests.conftest import read_pandas, rows_of


@pytest.fixture(scope="module")
def rows(odd_dir):
    return read_pandas(odd_dir, "topic_records")


def raw(b):
    return None if b is None else bytes(b)


def test_partitions_merge_into_one_order(spark, odd_dir, rows):
    recs = B.records(rows[rows.topic == "demo-kv"]).sort_values(["partition", "offset"])
    recs["merge_time"] = recs.groupby("partition").timestamp.cummax()
    recs = recs.sort_values(["merge_time", "partition", "offset"])
    want = [(i, p, o, raw(k), raw(v)) for i, (p, o, k, v) in enumerate(zip(recs.partition, recs.offset, recs.key, recs.value))]
    found = records.replay_in_one_order(spark, odd_dir)
    assert sorted(rows_of(found, ["new_offset", "partition", "offset", "key", "value"])) == want
    times = {r["new_offset"]: r["t"] for r in found.select("new_offset", F.unix_micros("merge_time").alias("t")).collect()}
    assert [times[i] for i in range(len(want))] == [t.value // 1000 for t in recs.merge_time]


def test_merge_of_ties_and_no_rows(spark):
    schema = "topic string, partition int, offset long, timestamp timestamp"
    table = spark.sql("SELECT 't' AS topic, int(id % 3) AS partition, id AS offset, timestamp'2026-01-01' AS timestamp FROM range(30)")
    found = {(r["partition"], r["offset"]): r["position"] for r in merge_partitions(table).collect()}
    assert [k for k, _ in sorted(found.items(), key=lambda i: i[1])] == sorted((o % 3, o) for o in range(30))
    assert merge_partitions(spark.createDataFrame([], schema)).count() == 0


def spells(recs):
    """(partition, key, value, from, to, n) of every run of equal values, from (partition, key, offset, value) rows."""
    by_key = defaultdict(list)
    for partition, key, offset, value in sorted(set(recs), key=lambda r: r[2]):
        if key is not None:
            by_key[partition, key].append((offset, value))
    out = []
    for (partition, key), own in by_key.items():
        runs = []
        for offset, value in own:
            if runs and runs[-1][0] == value:
                runs[-1][2] += 1
            else:
                runs.append([value, offset, 1])
        out += [(partition, key, v, at, nxt, n) for (v, at, n), nxt in zip(runs, [*[r[1] for r in runs[1:]], None]) if v is not None]
    return out


def test_value_history(spark, odd_dir, rows):
    num = rows[rows.topic == "demo-num"]
    want = spells([(p, raw(k), o, raw(v)) for p, k, o, v in zip(num.partition, num.key, num.offset, num.value)])
    assert sorted(rows_of(streams.value_history_by_key(spark, odd_dir)), key=repr) == sorted(want, key=repr)


def test_value_history_with_late_records(spark):
    folder = new_work_dir(spark, "test_history")
    # Made-up values: runs, an empty value, a tombstone; every third record comes late.
    values = [b"1", b"1", b"2", None, b"2", b"", b"", b"1", b"1"] * 3
    recs = [(0, b"a" if i % 2 else None if i == 4 else b"b", i, v) for i, v in enumerate(values)]
    for part in ([r for r in recs if r[2] % 3], [r for r in recs if not r[2] % 3], recs[:5]):
        spark.createDataFrame(part, history.VALUES_SCHEMA).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(history.VALUES_SCHEMA).parquet(f"{folder}/in")
        run_available(history.history_writer(stream, f"{folder}/values", f"{folder}/ck"))
    assert sorted(rows_of(history.value_history(spark, f"{folder}/values")), key=repr) == sorted(spells(recs), key=repr)


def test_value_history_reads_and_shuffles_its_rows_once(spark):
    folder = new_work_dir(spark, "test_history")
    # Made-up values of keys that lie in several blocks of offsets; parts repeat records.
    recs = [(i % 2, b"ab"[i % 3 : i % 3 + 1], i * 300_000, None if i % 7 == 0 else b"%d" % (i // 12)) for i in range(60)]
    for n, part in enumerate((recs[:40], recs[20:], recs[::5])):
        history._values(f"{folder}/values").add(spark.createDataFrame(part * 2, history.VALUES_SCHEMA), n)
    found = history.value_history(spark, f"{folder}/values")
    assert sorted(rows_of(found), key=repr) == sorted(spells(recs), key=repr)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = history.value_history(spark, f"{folder}/values")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 1  # all steps share the one shuffle of what it reads


def test_only_failing_records_are_set_aside(spark, odd_dir, rows):
    recs = B.records(rows[rows.topic == "demo-num"])
    want = {(p, o): B.doubled_text(B.dec(v)) for p, o, v in zip(recs.partition, recs.offset, recs.value)}
    found = records.isolate_failing_records(spark, odd_dir).collect()
    assert {(r["partition"], r["offset"]): r["result"] for r in found} == want and len(found) == len(want)
    assert all(r["failed"] == (r["result"] is None) == bool(r["error"]) for r in found)


def test_outcomes_isolate_each_failure():
    calls = []

    def invert(values):
        calls.append(len(values))
        return [1 / v for v in values]

    results, errors = outcomes(invert, [1, 0, 2, 4, 0, 0, 5])
    assert results == [1, None, 0.5, 0.25, None, None, 0.2] and [e is None for e in errors] == [True, False, True, True, False, False, True]
    assert outcomes(invert, []) == ([], [])
    assert outcomes(lambda v: v[:-1], [1, 2]) == ([None, None], ["0 results for 1 values"] * 2)
    assert outcomes(lambda v: [*map(str, v)], [1, None]) == (["1", "None"], [None, None])


def test_strict_doubling_of_long_digit_runs():
    assert records.double_all(["0" * 6000 + "7", "-00", "+5"]) == ["14", "0", "10"]
    for bad in ("9" * 6000, None, "", " 1", "٣"):
        with pytest.raises((ValueError, OverflowError)):
            records.double_all(["1", bad])


def test_samples_in_containers(spark, odd_dir, rows):
    chunks = B.chunk_rows(B.numbered(B.records(rows[rows.topic == "demo-kv"])), full_only=True)
    found = sampling.pack_sample_files(spark, odd_dir).collect()
    assert {(r["partition"], r["chunk_no"]): r["md5"] for r in found} == {(c["partition"], c["chunk_no"]): c["body_md5"] for c in chunks}
    assert len(found) == len(chunks) and len({r["container"] for r in found}) == 1


def test_containers_hold_texts_end_to_end(spark):
    folder = new_work_dir(spark, "test_containers")
    texts = [(i, "é" * i) for i in range(200)]
    index = pack_texts(spark.createDataFrame(texts, "n int, body string"), folder, ["n"], container_bytes=4000)
    found = read_packed(index.where("n % 7 = 3"), folder).collect()
    assert {r["n"]: bytes(r["content"]).decode() for r in found} == {i: t + "\n" for i, t in texts if i % 7 == 3}
    for name, size in index.groupBy("container").agg({"n_bytes": "sum"}).collect():
        assert os.path.getsize(f"{folder.removeprefix('file:')}/{name}") == size
    assert 5 < index.select("container").distinct().count() < 20
    assert pack_texts(spark.createDataFrame([], "n int, body string"), f"{folder}/none", ["n"]).count() == 0


def test_widened_sample(spark, odd_dir, rows):
    recs = B.records(rows)
    want = {}
    for t, p, o, k, v in zip(recs.topic, recs.partition, recs.offset, recs.key, recs.value):
        if B.bucket(t, p, o) < 10:
            want[t, p, o] = (raw(k), raw(v), 1 if B.bucket(t, p, o) < 1 else 10)
    found = rows_of(sampling.widen_sample(spark, odd_dir))
    assert {r[:3]: r[3:] for r in found} == want and len(found) == len(want)


def test_widening_adds_and_reads_only_missing_buckets(spark, odd_dir):
    folder = new_work_dir(spark, "test_widen")
    log, sample = f"{folder}/log", f"{folder}/sample"
    bucketed.store_by_bucket(spark.read.parquet(f"{odd_dir}/topic_records.parquet"), log)
    drawn = lambda: {f: os.stat(f).st_mtime_ns for f in bucketed.read_sample(spark, sample).inputFiles() for f in [f.removeprefix("file://")]}
    bucketed.widen_sample(spark, log, sample, 5)
    first = drawn()
    bucketed.widen_sample(spark, log, sample, 20)
    both = drawn()
    bucketed.widen_sample(spark, log, sample, 20)
    bucketed.widen_sample(spark, log, sample, 5)
    assert drawn() == both and first.items() < both.items()
    assert bucketed.drawn_percentages(sample) == [5, 20]
    plan = spark.read.parquet(log).where("bucket >= 5 AND bucket < 20")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan


def test_a_longer_log_is_stored_by_more_tasks_of_equal_size(spark):
    folder = new_work_dir(spark, "test_bucketed")
    rows = spark.range(40_000).selectExpr("'t' AS topic", "0 AS partition", "id % 20000 AS offset", "binary(repeat('x', 67)) AS value")
    bucketed.store_by_bucket(rows, folder, task_bytes=100_000)
    stored = spark.read.parquet(folder)
    sizes = stored.groupBy(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).count().toPandas()["count"]
    assert sizes.sum() == 20_000 and len(sizes) == 40 and sizes.max() < 650
    assert stored.where(F.col("bucket") != bucket_of()).isEmpty()


def test_copies_written_twice_are_read_once(spark):
    log = TopicLog(new_work_dir(spark, "test_read_once"))
    rows = [("k", "same", "a", 0, 1), ("k", "same", "a", 0, 2), (None, None, "a", 1, 1), (None, "", "a", 1, 2)]
    copies = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long")
    copies = copies.withColumn("headers", source_headers()).withColumn("topic", F.lit("b"))
    for writer in ("first", "again", "again"):
        log.write(copies, writer)
    assert log.read(spark, "b").count() == 8
    found = log.read_once(spark, "b").select("source_topic", "partition", "offset", F.col("value").cast("string"))
    assert sorted(map(tuple, found.collect())) == [("a", 0, 1, "same"), ("a", 0, 2, "same"), ("a", 1, 1, None), ("a", 1, 2, "")]


def test_headers(spark):
    row = spark.range(1).select(headers(a=F.lit("x"), n="id", none=F.lit(None)).alias("headers"))
    found = row.select(header("a"), header("n"), header("none"), header("absent")).first()
    assert tuple(found) == ("x", "0", None, None)
