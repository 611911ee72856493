"""Reports on the landed message log and consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.operators import consumers, log_health, sketches
from kvflow.operators.records import distinct_records
from kvflow.plans.topics import DEMO_KV, DEMO_NUM, SAMPLER_GROUP
from kvflow.sources import tables
from kvflow.functions import decode_utf8


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.TOPIC_RECORDS)


def invalid_utf8_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records with ill-formed UTF-8 keys or values, and null ones."""
    return log_health.invalid_utf8_report(_records(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: replayed rows and producer re-sends."""
    return log_health.duplicate_deliveries(_records(spark, tables_dir))


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: counts, offset range and timestamp range."""
    return log_health.partition_offset_ranges(_records(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gap in each partition's landed offsets."""
    return log_health.offset_gaps(_records(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create-time records behind the newest timestamp at lower offsets."""
    return log_health.late_records(_records(spark, tables_dir))


def key_partition_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose records are spread over several partitions of a topic."""
    return log_health.key_partition_consistency(_records(spark, tables_dir))


def records_outside_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of uncatalogued topics or out-of-range partitions."""
    catalog = tables.load(spark, tables_dir, tables.TOPIC_CATALOG)
    return log_health.records_outside_catalog(_records(spark, tables_dir), catalog)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group position: how far the last commit trails the log."""
    commits = tables.load(spark, tables_dir, tables.CONSUMER_COMMITS)
    return consumers.consumer_lag(commits, _records(spark, tables_dir))


def commit_to_log_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commit: the last landed record it covers and the delay from that
    record's log time to the commit."""
    commits = tables.load(spark, tables_dir, tables.CONSUMER_COMMITS)
    return consumers.commit_to_log_latency(commits, _records(spark, tables_dir))


def commit_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that move a group's position backwards."""
    return consumers.commit_rewinds(tables.load(spark, tables_dir, tables.CONSUMER_COMMITS))


def resume_from_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the sampler's consumer group reads after a restart."""
    commits = tables.load(spark, tables_dir, tables.CONSUMER_COMMITS)
    return consumers.resume_from_commits(commits, _records(spark, tables_dir), SAMPLER_GROUP, DEMO_KV)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: estimated number of distinct non-null keys."""
    return sketches.approx_distinct_keys(_records(spark, tables_dir))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per demo-num partition: approximate median, p90 and p99 of valid values."""
    recs = distinct_records(_records(spark, tables_dir).where(F.col("topic") == DEMO_NUM), ["value"])
    values = recs.select("partition", decode_utf8("value").alias("value"))
    return sketches.approx_value_quantiles(values)


def topic_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and hour of log time: rows, records and bytes, to size
    micro-batch limits for the streaming jobs."""
    return log_health.hourly_volume(_records(spark, tables_dir))


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each topic's records spread over partitions and keys, to see when a
    partition needs salted sub-shards."""
    return sketches.partition_skew(_records(spark, tables_dir))


def heavy_hitter_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: the ten most frequent keys and their share of records."""
    return sketches.heavy_hitter_keys(_records(spark, tables_dir))


# Reference SQL (DuckDB). Well-formed UTF-8 is matched on the hex form of the
# bytes (one 'XX ' unit per byte), by the byte ranges of the Unicode standard's
# table of well-formed sequences.
UTF8_HEX_GRAMMAR = (
    "(?:[0-7][0-9A-F] |C[2-9A-F] [89AB][0-9A-F] |D[0-9A-F] [89AB][0-9A-F] "
    "|E0 [AB][0-9A-F] [89AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] [89AB][0-9A-F] "
    "|ED [89][0-9A-F] [89AB][0-9A-F] |F0 [9AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] "
    "|F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] )*"
)


def _bad_utf8(col: str) -> str:
    return f"""({col} IS NOT NULL AND NOT regexp_full_match(regexp_replace(hex({col}), '(..)', '\\1 ', 'g'), '{UTF8_HEX_GRAMMAR}'))"""


INVALID_UTF8_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_records)
SELECT topic, count(*) AS n_records, count(*) FILTER (WHERE {_bad_utf8('key')}) AS n_bad_keys,
       count(*) FILTER (WHERE {_bad_utf8('value')}) AS n_bad_values,
       count(*) FILTER (WHERE key IS NULL) AS n_null_keys, count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM r GROUP BY topic
"""

# decode() raises on ill-formed UTF-8 rather than repairing it, so this states
# the result when the topic's bytes are well-formed.
RESUME_FROM_COMMITS_SQL = """
WITH latest AS (
  SELECT "partition", "offset" AS resume_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY commit_time DESC, "offset" DESC) AS rn
    FROM consumer_commits WHERE group_id = 'sampler-eval' AND topic = 'demo-kv') WHERE rn = 1),
r AS (SELECT DISTINCT "partition", "offset", key, value FROM topic_records WHERE topic = 'demo-kv')
SELECT r."partition", r."offset", decode(r.key) AS key, decode(r.value) AS value, l.resume_offset
FROM r LEFT JOIN latest l ON r."partition" = l."partition"
WHERE l.resume_offset IS NULL OR r."offset" >= l.resume_offset
"""
