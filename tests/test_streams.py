"""Streaming jobs: results read back equal the batch rules, across restarts."""

import os
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from kvflow.plans import streams
from kvflow.session import materialize, new_work_dir
from kvflow.sources import tables
from kvflow.sources.topics import TopicLog
from kvflow.streaming.runner import run_available
from tests import brute as B
from tests.conftest import read_pandas, rows_of


@pytest.fixture(scope="module")
def rows(odd_dir):
    return read_pandas(odd_dir, "topic_records")


def land_in_parts(spark, odd_dir, topic, log, parts):
    """Land one topic's rows into `log` as `parts` offset-ordered writes."""
    df = tables.load(spark, odd_dir, tables.TOPIC_RECORDS).where(F.col("topic") == topic)
    w = Window.partitionBy("partition")
    seg = F.floor(F.lit(parts) * (F.col("offset") - F.min("offset").over(w)) / (F.max("offset").over(w) - F.min("offset").over(w) + 1))
    seg_df = materialize(df.withColumn("_seg", seg.cast("int")))
    for s in range(parts):
        yield lambda s=s: log.write(seg_df.where(F.col("_seg") == s).drop("_seg").repartition("partition"), f"part-{s}")


def test_pipe_and_double(spark, odd_dir, rows):
    kv = rows[rows.topic == "demo-kv"]
    exp = Counter((B.dec(k), B.dec(v)) for k, v in zip(kv.key, kv.value))
    assert Counter(rows_of(streams.pipe_topic(spark, odd_dir))) == exp
    num = rows[rows.topic == "demo-num"]
    exp = Counter((B.dec(k), B.doubled_text(B.dec(v))) for k, v in zip(num.key, num.value))
    assert Counter(rows_of(streams.double_values(spark, odd_dir))) == exp


def test_strict_doubling_fails(spark, odd_dir):
    with pytest.raises(StreamingQueryException, match="not a signed 64-bit decimal"):
        streams.double_values_strict(spark, odd_dir)


def test_read_and_route(spark, odd_dir, rows):
    exp = Counter((B.dec(k), B.dec(v), t, p, o) for k, v, t, p, o in zip(rows.key, rows.value, rows.topic, rows.partition, rows.offset))
    assert Counter(rows_of(streams.read_topic_records(spark, odd_dir))) == exp
    cat = read_pandas(odd_dir, "topic_catalog")
    routes = {t: o for t, o in zip(cat.topic, cat.output_topic) if o is not None}
    exp = Counter((routes[t], t, B.dec(k), B.dec(v)) for t, k, v in zip(rows.topic, rows.key, rows.value) if t in routes)
    assert Counter(rows_of(streams.multi_topic_pipe(spark, odd_dir))) == exp


def test_sampler_streams_equal_batch(spark, odd_dir, rows):
    kv = B.records(rows[rows.topic == "demo-kv"])
    full = [c for c in B.chunk_rows(B.numbered(kv), full_only=True)]
    got = by_chunk(rows_of(streams.sample_to_files(spark, odd_dir)))
    assert got == {
        (c["partition"], c["chunk_no"]): (100, c["first_offset"], c["last_offset"], B.file_name(f"{B.RUN}-demo-kv-{c['partition']}", c["chunk_no"]), c["body_md5"])
        for c in full
    }
    sampled = [c for c in B.chunk_rows(B.numbered(B.kept(kv)), full_only=True)]
    got = by_chunk(rows_of(streams.count_chunks_stream(spark, odd_dir)))
    assert got == {(c["partition"], c["chunk_no"]): (100, c["first_offset"], c["last_offset"]) for c in sampled}


def by_chunk(tuples):
    return {t[:2]: t[2:] for t in tuples}


def test_pipe_restarts_add_no_duplicates(spark, odd_dir, rows):
    folder = new_work_dir(spark, "test_pipe_restarts")
    src, out = TopicLog(f"{folder}/in"), TopicLog(f"{folder}/out")
    for land in land_in_parts(spark, odd_dir, "demo-kv", src, 3):
        land()
        streams.pipe_topic_into(src.read_stream(spark, "demo-kv", max_files_per_trigger=2), out, f"{folder}/ck")
    # A rerun with nothing new changes nothing.
    streams.pipe_topic_into(src.read_stream(spark, "demo-kv"), out, f"{folder}/ck")
    kv = rows[rows.topic == "demo-kv"]
    exp = Counter((B.dec(k), B.dec(v)) for k, v in zip(kv.key, kv.value))
    assert Counter(rows_of(streams.read_back_text(out, spark, "demo-kv-output"))) == exp


def test_tail_from_latest(spark, odd_dir):
    folder = new_work_dir(spark, "test_tail")
    log = TopicLog(f"{folder}/in")
    lands = list(land_in_parts(spark, odd_dir, "demo-kv", log, 2))
    lands[0]()
    q = (
        log.read_stream(spark, "demo-kv", starting="latest")
        .writeStream.format("memory").queryName("tail_test").start()
    )
    try:
        q.processAllAvailable()
        assert spark.table("tail_test").count() == 0
        lands[1]()
        q.processAllAvailable()
    finally:
        q.stop()
    first = log.read(spark, "demo-kv").count()
    assert spark.table("tail_test").count() > 0
    assert spark.table("tail_test").count() < first


def test_synthetic_feed_stream(spark):
    from kvflow.sources.synthetic import synthetic_triple_stream

    q = (
        synthetic_triple_stream(spark, 50)
        .writeStream.format("memory")
        .queryName("feed_test")
        .trigger(processingTime="200 milliseconds")
        .start()
    )
    try:
        deadline = time.time() + 60
        while spark.table("feed_test").count() < 100 and time.time() < deadline:
            time.sleep(0.2)
    finally:
        q.stop()
    got = {r.id: (r.key, r.value) for r in spark.table("feed_test").collect()}
    assert all(got[i] == (None, B.triple(i)) for i in range(100))


def test_text_line_stream(spark):
    import os

    from kvflow.sources.files import text_line_stream

    folder = new_work_dir(spark, "test_text_stream")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    with open(os.path.join(local, "f1.txt"), "wb") as f:
        f.write(b"a\n\nb\r\nc")  # made-up file with mixed line ends
    q = text_line_stream(spark, folder).writeStream.format("memory").queryName("lines_test").start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = [(r.key, r.value) for r in spark.table("lines_test").collect()]
    assert sorted(got, key=repr) == sorted([(None, "a"), (None, ""), (None, "b"), (None, "c")], key=repr)


def test_reader_starts_before_the_first_write(spark, odd_dir):
    folder = new_work_dir(spark, "test_empty_log")
    log = TopicLog(f"{folder}/log")
    q = log.read_stream(spark, "demo-kv").writeStream.format("memory").queryName("empty_log_test").start()
    try:
        q.processAllAvailable()
        assert spark.table("empty_log_test").count() == 0
        for land in land_in_parts(spark, odd_dir, "demo-kv", log, 1):
            land()
        q.processAllAvailable()
    finally:
        q.stop()
    assert spark.table("empty_log_test").count() == (read_pandas(odd_dir, "topic_records").topic == "demo-kv").sum()


def test_latest_start_ignores_file_times(spark):
    """Files that land after the start count, even if their storage dates them before it."""
    folder = new_work_dir(spark, "test_latest_times")
    log = TopicLog(f"{folder}/in")

    def land(number):
        log.write(spark.range(number, number + 3).selectExpr("null AS key", "binary(string(id)) AS value", "'t' AS topic", "0 AS partition", "id AS offset"), f"w{number}")

    def follow():
        stream = log.read_stream(spark, "t", starting="latest", start_file=f"{folder}/start")
        run_available(stream.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/ck"))
        return sorted(r["offset"] for r in spark.read.schema("offset long").parquet(f"{folder}/out").collect())

    land(0)
    assert follow() == []
    land(10)
    for path in Path(folder.removeprefix("file:")).rglob("batch=w10/*.parquet"):
        os.utime(path, (1, 1))
    assert follow() == [10, 11, 12]
    land(20)
    assert follow() == [10, 11, 12, 20, 21, 22]
