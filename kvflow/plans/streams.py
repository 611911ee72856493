"""Streaming jobs over the landed log, run until they have caught up.

Each job streams `topic_records`, writes through a checkpointed sink into a
new topic log or folder, and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions import decode_utf8, parse_long
from kvflow.functions.headers import header
from kvflow.operators.chunks import DEFAULT_SIZE
from kvflow.plans.topics import DEMO_KV, DEMO_KV_OUTPUT, DEMO_NUM, DEMO_NUM_DOUBLED, SHIPPED_PERCENTAGE, SAMPLE_PERCENTAGE
from kvflow.session import new_work_dir
from kvflow.sources import tables
from kvflow.sources.topics import RECORD_SCHEMA, TopicLog
from kvflow.streaming import history, jobs, latest
from kvflow.streaming.chunker import chunk_writer, full_chunks
from kvflow.streaming.runner import run_available
from kvflow.streaming.sampler import read_chunk_report, sample_files_writer, sampled_lines


def record_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """`topic_records` as a stream with the message-log schema, from the
    earliest record landed."""
    return tables.stream(spark, tables_dir, tables.TOPIC_RECORDS, max_files_per_trigger, schema=RECORD_SCHEMA)


def read_back_text(log: TopicLog, spark: SparkSession, topic: str) -> DataFrame:
    return log.read(spark, topic).select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


def read_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log from its earliest record into a parquet folder, keys and
    values decoded, identity kept, timestamps dropped."""
    folder = new_work_dir(spark, "read_topic_records")
    decoded = jobs.decoded(record_stream(spark, tables_dir))
    writer = decoded.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/checkpoint")
    run_available(writer)
    return spark.read.parquet(f"{folder}/out").select("key", "value", "topic", "partition", "offset")


def pipe_topic_into(records: DataFrame, log: TopicLog, checkpoint: str, name: str = "pipe") -> None:
    """Copy demo-kv to demo-kv-output through a checkpointed stream."""
    run_available(jobs.to_topic(jobs.pipe(records, DEMO_KV, DEMO_KV_OUTPUT), log, checkpoint, name))


def pipe_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-copy demo-kv to demo-kv-output, duplicates kept; read the output back."""
    folder = new_work_dir(spark, "pipe_topic")
    log = TopicLog(f"{folder}/log")
    pipe_topic_into(record_stream(spark, tables_dir), log, f"{folder}/checkpoint")
    return read_back_text(log, spark, DEMO_KV_OUTPUT)


def double_values_into(records: DataFrame, log: TopicLog, checkpoint: str, on_error: str = "null", name: str = "doubler") -> None:
    """Stream demo-num to demo-num-doubled with each value doubled."""
    out = jobs.double_values(records, DEMO_NUM, DEMO_NUM_DOUBLED, on_error)
    run_available(jobs.to_topic(out, log, checkpoint, name))


def double_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map job: demo-num to demo-num-doubled, bad values becoming null."""
    folder = new_work_dir(spark, "double_values")
    log = TopicLog(f"{folder}/log")
    double_values_into(record_stream(spark, tables_dir), log, f"{folder}/checkpoint")
    return read_back_text(log, spark, DEMO_NUM_DOUBLED)


def double_values_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map job as shipped: any value that is not a strict 64-bit decimal
    fails the whole stream, and the error reaches the caller."""
    folder = new_work_dir(spark, "double_values_strict")
    log = TopicLog(f"{folder}/log")
    double_values_into(record_stream(spark, tables_dir), log, f"{folder}/checkpoint", on_error="fail")
    return read_back_text(log, spark, DEMO_NUM_DOUBLED)


def multi_topic_pipe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every catalogued input topic to its output topic in one stream."""
    folder = new_work_dir(spark, "multi_topic_pipe")
    log = TopicLog(f"{folder}/log")
    catalog = tables.load(spark, tables_dir, tables.TOPIC_CATALOG)
    routed = jobs.route_by_catalog(record_stream(spark, tables_dir), catalog)
    run_available(jobs.to_topic(routed, log, f"{folder}/checkpoint", "multi-pipe", topic_col="out_topic"))
    return log.read(spark, headers=True).select(
        F.col("topic").alias("out_topic"), header("src_topic").alias("src_topic"), decode_utf8("key").alias("key"), decode_utf8("value").alias("value")
    )


def count_chunks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 percent demo-kv sample chunked as a stream; each full chunk comes
    once and unfinished chunks wait in the checkpoint."""
    checkpoint = new_work_dir(spark, "count_chunks_stream")
    stream = record_stream(spark, tables_dir).where(F.col("topic") == DEMO_KV)
    run_available(chunk_writer(sampled_lines(stream, SAMPLE_PERCENTAGE), checkpoint, DEFAULT_SIZE))
    return full_chunks(spark, checkpoint).select("partition", "chunk_no", "n_records", "first_offset", "last_offset")


def hourly_key_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """demo-num readings per key and UTC hour of their timestamp: valid and other
    readings and the valid ones' exact sum.

    The stream lands each reading, parsed, in a table; the totals are taken from
    it, so a reading counts in its hour however late it comes, and once however
    often it landed.
    """
    folder = new_work_dir(spark, "hourly_key_totals")
    readings = record_stream(spark, tables_dir).where(F.col("topic") == DEMO_NUM)
    parsed = readings.select("partition", "offset", "key", "timestamp", parse_long(decode_utf8("value")).alias("n"))
    writer = parsed.writeStream.format("parquet").option("path", f"{folder}/readings")
    run_available(writer.option("checkpointLocation", f"{folder}/checkpoint"))
    seconds = F.unix_seconds("timestamp")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour_start")
    landed = spark.read.schema(parsed.schema).parquet(f"{folder}/readings").distinct()
    return landed.groupBy("key", hour).agg(
        F.count("n").alias("n_valid"),
        F.count_if(F.col("n").isNull()).alias("n_invalid"),
        F.sum(F.col("n").cast("decimal(19,0)")).cast("decimal(38,0)").alias("total"),
    )


def latest_value_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current value of every demo-num key of a partition, kept in a table as
    records arrive; a null value removes its key."""
    folder = new_work_dir(spark, "latest_value_by_key")
    records = record_stream(spark, tables_dir).where(F.col("topic") == DEMO_NUM)
    run_available(latest.changes_writer(records, f"{folder}/changes", f"{folder}/checkpoint"))
    return latest.current_values(spark, f"{folder}/changes")


def value_history_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that each demo-num key of a partition had, and from which offset to
    which, kept in a table as records arrive."""
    folder = new_work_dir(spark, "value_history_by_key")
    records = record_stream(spark, tables_dir).where(F.col("topic") == DEMO_NUM)
    run_available(history.history_writer(records, f"{folder}/values", f"{folder}/checkpoint"))
    return history.value_history(spark, f"{folder}/values")


def run_sampler(records: DataFrame, folder: str, checkpoint: str, percentage: float, topic: str = DEMO_KV) -> None:
    """Run the sampler job over a record stream until it has caught up."""
    stream = records.where(F.col("topic") == topic)
    run_available(sample_files_writer(stream, folder, checkpoint, percentage))


def sample_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampler at its shipped 100 percent: demo-kv into files of exactly
    100 records per partition, the rest waiting in the checkpoint."""
    folder = new_work_dir(spark, "sample_to_files")
    run_sampler(record_stream(spark, tables_dir), f"{folder}/files", f"{folder}/checkpoint", SHIPPED_PERCENTAGE)
    return read_chunk_report(spark, f"{folder}/files", f"{folder}/checkpoint").select(
        "partition", "chunk_no", "n_records", "first_offset", "last_offset", "file_name", "body_md5"
    )


# Reference SQL (DuckDB) for what the copies hold when read back: one row per
# landed row. decode() raises on ill-formed UTF-8 rather than repairing it, so
# these state the result for topics whose bytes are well-formed.
PIPE_TOPIC_SQL = """
SELECT decode(key) AS key, decode(value) AS value FROM topic_records WHERE topic = 'demo-kv'
"""

DOUBLE_VALUES_SQL = """
WITH v AS (SELECT decode(key) AS key,
                  CASE WHEN regexp_full_match(hex(value), '(2B|2D)?(3[0-9])+') THEN try_cast(decode(value) AS BIGINT) END AS n
           FROM topic_records WHERE topic = 'demo-num'),
d AS (SELECT key, n::HUGEINT * 2 AS d2 FROM v)
SELECT key, CAST(CAST(CASE WHEN d2 > 9223372036854775807 THEN d2 - 18446744073709551616
                           WHEN d2 < -9223372036854775808 THEN d2 + 18446744073709551616 ELSE d2 END AS BIGINT) AS VARCHAR) AS value
FROM d
"""
