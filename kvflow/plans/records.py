"""Record transforms, value maps, validation, exports and generated feeds."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kvflow.functions import (
    decode_utf8,
    double_long,
    format_line,
    format_triple,
    is_strict_long,
    long_to_text,
    parse_long,
)
from kvflow.functions.headers import header
from kvflow.operators import records as rec
from kvflow.operators import validation
from kvflow.operators.archive import merge_new_identities
from kvflow.operators.isolation import isolate_failures
from kvflow.operators.ordered import merge_partitions
from kvflow.plans.log_reports import UTF8_HEX_GRAMMAR
from kvflow.plans.streams import run_sampler
from kvflow.plans.topics import DEMO_KV, DEMO_KV_MERGED, DEMO_LINES, DEMO_LINES_COPY, DEMO_NUM, SHIPPED_PERCENTAGE, TRACE_STAGE
from kvflow.session import new_work_dir
from kvflow.sources import tables
from kvflow.sources.synthetic import synthetic_triples as generate_triples
from kvflow.sources.synthetic import triple_feed
from kvflow.sources.topics import TopicLog, next_offset, source_headers
from kvflow.streaming.chunker import full_chunks
from kvflow.streaming.feed import write_lines
from kvflow.streaming.jobs import doubled_value

log = logging.getLogger(__name__)
KV = ["key", "value"]


def _records(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    rows = tables.load(spark, tables_dir, tables.TOPIC_RECORDS)
    return rows if topic is None else rows.where(F.col("topic") == F.lit(topic))


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's key and value as text, with well-formedness flags."""
    return rec.decode_records(_records(spark, tables_dir))


def drop_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only key and value bytes of every landed row."""
    return rec.drop_metadata(_records(spark, tables_dir))


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's decoded key and value encoded back to UTF-8 bytes."""
    return rec.encode_records(_records(spark, tables_dir))


def format_line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record as its sample-file line `key,value`."""
    recs = rec.distinct_records(_records(spark, tables_dir), KV)
    return recs.select("topic", "partition", "offset", format_line(decode_utf8("key"), decode_utf8("value")).alias("line"))


def map_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its value doubled (null when not an integer)."""
    recs = rec.distinct_records(_records(spark, tables_dir), KV)
    decoded = rec.decode_kv(recs)
    return rec.map_values(decoded, doubled_value).select("topic", "partition", "offset", "key", "value")


def process_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """demo-kv triples split into one record per field."""
    recs = rec.decode_kv(rec.distinct_records(_records(spark, tables_dir, DEMO_KV), KV))
    pieces = rec.process_records(recs.select("partition", "offset", "key", "value"), rec.triple_fields)
    return pieces.select("partition", "offset", "piece_no", "key", "value")


def write_trace(df: DataFrame, stage: str, folder: str) -> int:
    """Write the per-record audit trace and return how many records it holds."""
    seen = Observation(f"trace_{stage}")
    traced = rec.record_trace(df, stage).observe(seen, F.count(F.lit(1)).alias("n"))
    traced.write.mode("append").parquet(folder)
    n = int(seen.get["n"])
    log.info("traced %d records at stage %s", n, stage)
    return n


def record_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampler's per-record trace of demo-kv, as an audit table."""
    folder = new_work_dir(spark, "record_trace")
    write_trace(_records(spark, tables_dir, DEMO_KV), TRACE_STAGE, folder)
    return spark.read.parquet(folder)


def _demo_num(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = rec.distinct_records(_records(spark, tables_dir, DEMO_NUM), KV)
    return recs.select("partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("raw"))


def parse_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """demo-num values parsed strictly as 64-bit integers (null when invalid)."""
    return _demo_num(spark, tables_dir).select("partition", "offset", "raw", parse_long("raw").alias("n"))


def _valid_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    nums = _demo_num(spark, tables_dir)
    return nums.where(is_strict_long("raw")).select("partition", "offset", parse_long("raw").alias("n"))


def double_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid demo-num integers doubled with 64-bit wraparound."""
    return _valid_numbers(spark, tables_dir).withColumn("doubled", double_long("n"))


def long_to_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doubled demo-num integers as plain decimal text."""
    return _valid_numbers(spark, tables_dir).select("partition", "offset", long_to_text(double_long("n")).alias("text"))


def format_triple_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid demo-num integers reduced to the feed's ranges as '(a,b,c)'."""
    return _valid_numbers(spark, tables_dir).select("partition", "offset", format_triple("n").alias("value"))


def quarantine_bad_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route demo-num records in one pass: valid ones, doubled as the map job
    does, to `route=valid`; the rest to `route=quarantine` with a reason.
    Returns the quarantine."""
    recs = rec.distinct_records(_records(spark, tables_dir, DEMO_NUM), KV)
    checked = validation.quarantine_bad_numbers(recs)
    routed = checked.withColumn(
        "route", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    ).withColumn("doubled", F.when(F.col("reason").isNull(), doubled_value(F.col("value"))))
    folder = new_work_dir(spark, "quarantine_bad_numbers")
    routed.write.mode("append").partitionBy("route").parquet(folder)
    # With the schema given, a run without any bad (or any) record reads as empty.
    back = spark.read.schema(routed.schema).parquet(folder).where(F.col("route") == "quarantine")
    return back.select("partition", "offset", "key", "value", "reason")


def validate_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """demo-kv values checked against the (a,b,c) format and ranges, stored apart as
    valid records and a quarantine; returns both."""
    recs = rec.distinct_records(_records(spark, tables_dir, DEMO_KV), ["value"])
    checked = validation.validate_triples(recs)
    folder = new_work_dir(spark, "validated_triples")
    checked.write.mode("append").partitionBy("valid").parquet(folder)
    return spark.read.schema(checked.schema).parquet(folder).select(checked.columns)


def export_topic_text(records: DataFrame, folder: str) -> DataFrame:
    """Write every record as a `key<TAB>value` line (nulls as 'null', no
    quoting), UTF-8 text with one sub-folder per topic, each topic's lines in
    (partition, offset) order across its part files. Returns the lines.

    Sorting range-partitions the records, so a hot partition is split over
    several part files rather than sent to one task.
    """
    line = format_line(decode_utf8("key"), decode_utf8("value"), sep="\t")
    ordered = rec.distinct_records(records, KV, ordered=True)
    ordered.select("topic", line.alias("value")).write.mode("append").partitionBy("topic").text(folder)
    return rec.distinct_records(records, KV).select("topic", "partition", "offset", line.alias("line"))


def dump_topic_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every topic exported as `key<TAB>value` text lines."""
    return export_topic_text(_records(spark, tables_dir), new_work_dir(spark, "dump_topic_text"))


def synthetic_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One seeded (a,b,c) triple per id, as many as topic_records has rows."""
    n = _records(spark, tables_dir).count()
    return generate_triples(spark, n)


def generate_triple_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded stand-in for the demo feed: one triple per demo-kv identity,
    written to topic demo-kv of a new topic log and read back."""
    ids = _records(spark, tables_dir, DEMO_KV).select("partition", "offset").distinct()
    feed = triple_feed(ids)
    out = feed.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(DEMO_KV).alias("topic"), "partition", "offset",
    )
    log_ = TopicLog(new_work_dir(spark, "triple_feed_log"))
    log_.write(out, "generate-triple-feed")
    return rec.decode_kv(log_.read(spark, DEMO_KV)).select("partition", "offset", "key", "value")


def write_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """demo-lines records written to topic demo-lines-copy and read back."""
    log_ = TopicLog(new_work_dir(spark, "topic_log"))
    rows = _records(spark, tables_dir, DEMO_LINES)
    copy = rec.encode_kv(rec.decode_kv(rows)).select("key", "value", F.lit(DEMO_LINES_COPY).alias("topic"), "partition", "offset")
    log_.write(copy, "write-topic-records")
    return log_.read(spark, DEMO_LINES_COPY).select("key", "value")


def ingest_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed text files as null-key records, one per line, written to topic
    demo-kv of a new topic log, each with a partition and offset."""
    log_ = TopicLog(new_work_dir(spark, "ingest_log"))
    write_lines(tables.load(spark, tables_dir, tables.LANDING_FILES), log_, DEMO_KV, "ingest-text-files")
    return fed_lines(spark, log_).select("path", "line_no", "key", "value")


def replay_in_one_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partitions of demo-kv merged into a topic of one partition, for evaluations
    that must all replay the same sequence; read back with the place of each source record."""
    rows = rec.distinct_records(_records(spark, tables_dir, DEMO_KV), [*KV, "timestamp"])
    merged = merge_partitions(rows)
    log_ = TopicLog(new_work_dir(spark, "replay_in_one_order"))
    one = merged.select(
        *KV,
        F.lit(DEMO_KV_MERGED).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("position").alias("offset"),
        F.col("merge_time").alias("timestamp"),
        F.lit(1).alias("timestampType"),
        source_headers().alias("headers"),
    )
    log_.write(one, "merge")
    return log_.read(spark, DEMO_KV_MERGED, headers=True).select(
        F.col("offset").alias("new_offset"),
        header("source.partition").cast("int").alias("partition"),
        header("source.offset").cast("long").alias("offset"),
        F.col("timestamp").alias("merge_time"),
        *KV,
    )


def double_all(values: list[str | None]) -> list[str]:
    """The map job's function as plain Python over a list; one bad value fails the whole list."""
    if not all(re.fullmatch(r"[+-]?[0-9]+", v or "") for v in values):
        raise ValueError("not a signed decimal")
    numbers = [int((v.lstrip("+-").lstrip("0") or "0")[:20]) * (-1 if v[0] == "-" else 1) for v in values]  # more digits don't fit either
    if not all(-(2**63) <= n < 2**63 for n in numbers):
        raise OverflowError("beyond 64 bits")
    return [str((2 * n + 2**63) % 2**64 - 2**63) for n in numbers]


def isolate_failing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """demo-num through a function that fails as a whole on any bad value. Failing records
    go to a side table with their error, the others to the results; returns both."""
    rows = rec.decode_kv(rec.distinct_records(_records(spark, tables_dir, DEMO_NUM), KV))
    done = isolate_failures(rows, double_all).withColumn("failed", F.col("error").isNotNull())
    folder = new_work_dir(spark, "isolate_failing_records")
    done.write.mode("append").partitionBy("failed").parquet(folder)
    return spark.read.schema(done.schema).parquet(folder).select("partition", "offset", "failed", "result", "error")


def fed_lines(spark: SparkSession, log_: TopicLog) -> DataFrame:
    """The records of topic demo-kv that came from text files, with the line of each."""
    place = (header("path").alias("path"), header("line_no").cast("long").alias("line_no"))
    return rec.decode_kv(log_.read(spark, DEMO_KV, headers=True)).select(*place, "key", "value", "partition", "offset")


def with_chunks(lines: DataFrame, checkpoint: str) -> DataFrame:
    """`lines` with the chunk that the sampler with this `checkpoint` put each in, null while unfinished."""
    chunks = full_chunks(lines.sparkSession, checkpoint).select("partition", "chunk_no", F.explode("offsets").alias("offset"))
    return lines.join(chunks, ["partition", "offset"], "left").select(
        "path", "line_no", "key", "value", "partition", "offset", "chunk_no"
    )


def feed_files_to_sampler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed text files appended to topic demo-kv behind its present records,
    then sampled at 100 percent into 100-record files: each line with its place
    in the topic and its chunk, null while that chunk is unfinished."""
    folder = new_work_dir(spark, "feed_files_to_sampler")
    log_ = TopicLog(f"{folder}/log")
    first = next_offset(_records(spark, tables_dir, DEMO_KV))
    write_lines(tables.load(spark, tables_dir, tables.LANDING_FILES), log_, DEMO_KV, "landed-files", first)
    run_sampler(log_.read_stream(spark, DEMO_KV), f"{folder}/files", f"{folder}/checkpoint", SHIPPED_PERCENTAGE)
    return with_chunks(fed_lines(spark, log_), f"{folder}/checkpoint")


def archive_frame(rows: DataFrame) -> DataFrame:
    """Archive rows: identity, timestamps, raw bytes and decoded text."""
    return rows.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
        F.col("key").alias("key_bytes"),
        F.col("value").alias("value_bytes"),
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"),
    )


def archive_topic_to_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every landed record, once per identity, into a parquet folder
    partitioned by topic; a rerun adds only identities not yet archived."""
    folder = new_work_dir(spark, "archive")
    frame = archive_frame(_records(spark, tables_dir))
    merge_new_identities(spark, folder, frame)
    return spark.read.schema(frame.schema).parquet(folder).select(
        "topic", "partition", "offset", "timestamp", "timestampType", "key_bytes", "value_bytes", "key_text", "value_text"
    )


# Reference SQL (DuckDB). A value is a strict decimal when its bytes are an
# optional '+' (2B) or '-' (2D) then ASCII digits (30-39); only then is it
# decoded and cast. Doubling wraps through a 128-bit intermediate.
_VALID_NUMBERS = """
WITH r AS (SELECT DISTINCT "partition", "offset", value FROM topic_records WHERE topic = 'demo-num'),
v AS (SELECT "partition", "offset",
             CASE WHEN regexp_full_match(hex(value), '(2B|2D)?(3[0-9])+') THEN try_cast(decode(value) AS BIGINT) END AS n
      FROM r),
d AS (SELECT "partition", "offset", n, n::HUGEINT * 2 AS d2 FROM v WHERE n IS NOT NULL),
w AS (SELECT "partition", "offset", n,
             CAST(CASE WHEN d2 > 9223372036854775807 THEN d2 - 18446744073709551616
                       WHEN d2 < -9223372036854775808 THEN d2 + 18446744073709551616 ELSE d2 END AS BIGINT) AS doubled
      FROM d)
"""

DOUBLE_LONG_SQL = _VALID_NUMBERS + """SELECT "partition", "offset", n, doubled FROM w"""

LONG_TO_TEXT_SQL = _VALID_NUMBERS + """SELECT "partition", "offset", CAST(doubled AS VARCHAR) AS text FROM w"""

FORMAT_TRIPLE_SQL = (
    _VALID_NUMBERS
    + """SELECT "partition", "offset",
       printf('(%d,%d,%d)', ((n % 1000) + 1000) % 1000, ((n % 10000) + 10000) % 10000, ((n % 10) + 10) % 10 + 1) AS value
FROM w"""
)

# These decode text with DuckDB's decode(), which raises on ill-formed UTF-8
# rather than repairing it; they state the result for well-formed inputs.
PARSE_LONG_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", value FROM topic_records WHERE topic = 'demo-num')
SELECT "partition", "offset", decode(value) AS raw,
       CASE WHEN regexp_full_match(hex(value), '(2B|2D)?(3[0-9])+') THEN try_cast(decode(value) AS BIGINT) END AS n
FROM r
"""

PROCESS_RECORDS_SQL = r"""
WITH r AS (SELECT DISTINCT "partition", "offset", key, value FROM topic_records WHERE topic = 'demo-kv' AND value IS NOT NULL),
s AS (SELECT "partition", "offset", decode(key) AS key,
             string_split(regexp_replace(regexp_replace(decode(value), '^\(', ''), '\)$', ''), ',') AS pieces FROM r)
SELECT "partition", "offset", CAST(u.i AS INTEGER) AS piece_no, key, pieces[u.i] AS value
FROM s, unnest(range(1, len(pieces) + 1)) AS u(i)
"""

VALIDATE_TRIPLES_SQL = r"""
WITH r AS (SELECT DISTINCT "partition", "offset", decode(value) AS raw FROM topic_records WHERE topic = 'demo-kv'),
v AS (SELECT *, CASE WHEN regexp_full_match(raw, '\(([0-9]+),([0-9]+),([0-9]+)\)')
                     THEN string_split(substr(raw, 2, length(raw) - 2), ',') END AS f FROM r),
w AS (SELECT *, try_cast(f[1] AS BIGINT) AS a0, try_cast(f[2] AS BIGINT) AS b0, try_cast(f[3] AS BIGINT) AS c0 FROM v),
x AS (SELECT *, coalesce(a0 BETWEEN 0 AND 999 AND b0 BETWEEN 0 AND 9999 AND c0 BETWEEN 1 AND 10, false) AS valid FROM w)
SELECT "partition", "offset", valid, CASE WHEN valid THEN a0 END AS a, CASE WHEN valid THEN b0 END AS b,
       CASE WHEN valid THEN c0 END AS c, raw
FROM x
"""

RECORD_TRACE_SQL = """
SELECT 'hashing' AS stage, "partition", "offset", decode(key) AS key, decode(value) AS value
FROM topic_records WHERE topic = 'demo-kv'
"""

DROP_METADATA_SQL = """
SELECT key, value FROM topic_records
"""


def _triple_sql(identity: str) -> str:
    parts = {f: f"('0x' || substr(md5('42:{f}:' || {identity}), 1, 8))::BIGINT" for f in "abc"}
    return f"printf('(%d,%d,%d)', {parts['a']} % 1000, {parts['b']} % 10000, {parts['c']} % 10 + 1)"


SYNTHETIC_TRIPLES_SQL = f"""
SELECT id, {_triple_sql("id")} AS value
FROM range((SELECT count(*) FROM topic_records)) t(id)
"""

_FEED_IDENTITY = '"partition" || \':\' || "offset"'

GENERATE_TRIPLE_FEED_SQL = f"""
SELECT "partition", "offset", CAST(NULL AS VARCHAR) AS key, {_triple_sql(_FEED_IDENTITY)} AS value
FROM (SELECT DISTINCT "partition", "offset" FROM topic_records WHERE topic = 'demo-kv')
"""

# Unicode White_Space code points, as an RE2 class.
_WHITE_SPACE_CLASS = r"[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

QUARANTINE_BAD_NUMBERS_SQL = r"""
WITH r AS (SELECT DISTINCT "partition", "offset", key, value FROM topic_records WHERE topic = 'demo-num'),
c AS (SELECT *, CASE
        WHEN value IS NULL THEN 'null'
        WHEN octet_length(value) = 0 THEN 'empty'
        WHEN NOT regexp_full_match(regexp_replace(hex(value), '(..)', '\1 ', 'g'), '""" + UTF8_HEX_GRAMMAR + r"""') THEN 'not_utf8'
        WHEN regexp_full_match(hex(value), '(2B|2D)?(3[0-9])+') AND try_cast(decode(value) AS BIGINT) IS NOT NULL THEN NULL
        WHEN regexp_matches(decode(value), '""" + _WHITE_SPACE_CLASS + r"""') THEN 'whitespace'
        WHEN regexp_full_match(hex(value), '(2B|2D)?(3[0-9])+') THEN 'out_of_range'
        ELSE 'not_integer' END AS reason
      FROM r)
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value, reason FROM c WHERE reason IS NOT NULL
"""
