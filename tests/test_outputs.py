"""Jobs that write: what lands on disk or in a topic, read back."""

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from kvflow.operators.records import distinct_records
from kvflow.plans import records, sampling
from kvflow.session import new_work_dir
from kvflow.sources import tables
from kvflow.sources.topics import TopicLog
from tests import brute as B
from tests.conftest import read_pandas, rows_of


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_sample_tap_both_parts(spark, odd_dir):
    recs = B.records(read_pandas(odd_dir, "topic_records"))
    kv = recs[recs.topic == "demo-kv"]
    got = {r[:2]: r[2:] for r in rows_of(sampling.sample_tap(spark, odd_dir))}
    exp = {(p, o): (B.dec(k), B.dec(v), B.bucket("demo-kv", p, o) < 10) for p, o, k, v in zip(kv.partition, kv.offset, kv.key, kv.value)}
    assert got == exp


def test_write_topic_round_trip(spark, odd_dir):
    rows = read_pandas(odd_dir, "topic_records")
    lines = rows[rows.topic == "demo-lines"]
    exp = Counter(
        (None if k is None else B.dec(k).encode(), None if v is None else B.dec(v).encode()) for k, v in zip(lines.key, lines.value)
    )
    assert Counter(rows_of(records.write_topic_records(spark, odd_dir))) == exp


def test_text_export_order(spark, odd_dir):
    folder = new_work_dir(spark, "test_export")
    rows = tables.load(spark, odd_dir, tables.TOPIC_RECORDS)
    got = records.export_topic_text(rows, folder)
    recs = B.records(read_pandas(odd_dir, "topic_records"))
    for topic, g in recs.groupby("topic"):
        g = g.sort_values(["partition", "offset"])
        expected = "".join(B.line(k, v, sep="\t") + "\n" for k, v in zip(g.key, g.value))
        parts = sorted(glob.glob(os.path.join(local(folder), f"topic={topic}", "part-*")))
        assert b"".join(open(p, "rb").read() for p in parts) == expected.encode("utf-8")
    assert got.count() == len(recs)


def test_ordered_records_take_one_shuffle(spark):
    # Made-up records: copies, null and empty values, and two that differ although they share a place.
    recs = [(t, p, o, None if o % 5 == 0 else b"" if o % 5 == 1 else b"%d" % o) for t in ("a", "b") for p in (None, 0, 1) for o in range(200)]
    recs.append(("a", 0, 7, b"other"))
    table = spark.createDataFrame(recs[::-1] + recs[::3], "topic string, partition int, offset long, value binary")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ordered = distinct_records(table, ordered=True)
        found = rows_of(ordered)
        plan = ordered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert Counter(found) == Counter(recs)
    places = [(t, -1 if p is None else p, o) for t, p, o, _ in found]
    assert places == sorted(places)
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_archive_columns(spark, odd_dir):
    recs = B.records(read_pandas(odd_dir, "topic_records"))
    got = {r[:3]: r[3:] for r in rows_of(records.archive_topic_to_folder(spark, odd_dir))}
    assert len(got) == len(recs)
    for t, p, o, k, v, tt in zip(recs.topic, recs.partition, recs.offset, recs.key, recs.value, recs.timestampType):
        _, ttype, kb, vb, kt, vt = got[(t, p, o)]
        assert (ttype, kb, vb, kt, vt) == (tt, None if k is None else bytes(k), None if v is None else bytes(v), B.dec(k), B.dec(v))


def test_unseeded_sample_files(spark, odd_dir):
    recs = B.records(read_pandas(odd_dir, "topic_records"))
    kv = recs[recs.topic == "demo-kv"]
    got = rows_of(sampling.sample_unseeded(spark, odd_dir))
    per_partition = Counter(p for p, *_ in got)
    for p, n in per_partition.items():
        total = (kv.partition == p).sum()
        assert n * 100 <= total  # full files only, from that partition's records
        assert sorted(c for q, c, *_ in got if q == p) == list(range(n))
    assert all(r[2] == 100 and r[5] == B.file_name(f"{B.RUN}-demo-kv-{r[0]}", r[1]) for r in got)
    # About 10 percent of 16,000 records: well inside binomial bounds.
    assert 8 <= len(got) <= 24


def test_kafka_options():
    log = TopicLog(kafka_servers="broker:9092", kafka_options={"kafka.security.protocol": "SSL"})
    opts = log.kafka_read_options(["demo-kv", "demo-num"], "latest", max_offsets_per_trigger=5000)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "demo-kv,demo-num",
        "startingOffsets": "latest",
        "kafka.security.protocol": "SSL",
        "maxOffsetsPerTrigger": "5000",
    }


def test_triple_feed_written_to_topic(spark, small_dir):
    feed = records.generate_triple_feed(spark, small_dir)
    assert feed.where(F.col("key").isNotNull()).count() == 0


def test_topic_log_replay_replaces_its_batch(spark):
    folder = new_work_dir(spark, "test_log_replay")
    log = TopicLog(folder)
    # Made-up records for the test.
    batch = spark.createDataFrame([(b"k", b"v1", "t1"), (None, b"v2", "t2")], "key binary, value binary, topic string")
    log.write(batch, "writer-000001")
    log.write(batch, "writer-000001")
    assert log.read(spark, ["t1", "t2"]).count() == 2
    log.write(batch, "writer-000002")
    assert log.read(spark, "t1").count() == 2
    assert {r.topic for r in log.read(spark).collect()} == {"t1", "t2"}


def test_trace_total(spark, odd_dir):
    folder = new_work_dir(spark, "test_trace_total")
    rows = tables.load(spark, odd_dir, tables.TOPIC_RECORDS).where(F.col("topic") == "demo-kv")
    assert records.write_trace(rows, "hashing", folder) == rows.count() == spark.read.parquet(folder).count()
