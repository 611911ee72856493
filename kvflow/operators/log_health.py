"""Health reports over a landed message log (rows of topic_records).

Landed rows can repeat: rows sharing (topic, partition, offset) are one
record landed more than once. Each report states whether it counts rows or
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.functions import utf8_ok
from kvflow.operators.numbering import DEFAULT_BLOCK
from kvflow.operators.ordered import previous_within, prior_max_within
from kvflow.operators.records import IDENTITY

SHARD = ["topic", "partition"]


def invalid_utf8_report(rows: DataFrame) -> DataFrame:
    """Per topic: records, ill-formed UTF-8 keys and values, null keys and values.

    The checks run on each landed row before anything is shuffled, so only
    identities and four flags move, never the bytes.
    """
    flags = rows.select(
        *IDENTITY,
        (F.col("key").isNotNull() & ~utf8_ok("key")).alias("bad_key"),
        (F.col("value").isNotNull() & ~utf8_ok("value")).alias("bad_value"),
        F.col("key").isNull().alias("null_key"),
        F.col("value").isNull().alias("null_value"),
    )
    recs = flags.distinct()
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if("bad_key").alias("n_bad_keys"),
        F.count_if("bad_value").alias("n_bad_values"),
        F.count_if("null_key").alias("n_null_keys"),
        F.count_if("null_value").alias("n_null_values"),
    )


DUPLICATE_DELIVERIES_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_records),
prev AS (
  SELECT topic, lag("offset") OVER w AS po, key IS NOT DISTINCT FROM lag(key) OVER w AS same_key,
         value IS NOT DISTINCT FROM lag(value) OVER w AS same_value
  FROM recs WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")),
resent AS (SELECT topic, count(*) FILTER (WHERE po IS NOT NULL AND same_key AND same_value) AS n_resent
           FROM prev GROUP BY topic),
landed AS (SELECT topic, count(*) AS n_rows, count(DISTINCT ("partition", "offset")) AS n_records
           FROM topic_records GROUP BY topic)
SELECT l.topic, l.n_rows, l.n_records, l.n_rows - l.n_records AS n_replayed, r.n_resent
FROM landed l JOIN resent r USING (topic)
"""


def duplicate_deliveries(rows: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per topic: rows, records, replayed rows and producer re-sends.

    A re-send is a record whose previous record in its partition (the next
    smaller offset, gaps allowed) has byte-equal key and value, null equal to
    null and unequal to empty. Keys and values are compared by SHA-256 digest
    (null for null), computed before the shuffle, so 32 bytes per side move
    instead of the payload.
    """
    digests = rows.select(
        *IDENTITY, F.sha2(F.col("key"), 256).alias("key"), F.sha2(F.col("value"), 256).alias("value")
    )
    prev = previous_within(digests, SHARD, "offset", ["key", "value"], block_size=block_size, copies_col="n_copies")
    resent = (
        F.col("prev_offset").isNotNull()
        & F.col("key").eqNullSafe(F.col("prev_key"))
        & F.col("value").eqNullSafe(F.col("prev_value"))
    )
    return prev.groupBy("topic").agg(
        F.sum("n_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        (F.sum("n_copies") - F.count(F.lit(1))).alias("n_replayed"),
        F.count_if(resent).alias("n_resent"),
    )


PARTITION_OFFSET_RANGES_SQL = """
SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM topic_records GROUP BY topic, "partition"
"""


def partition_offset_ranges(rows: DataFrame) -> DataFrame:
    """Per topic partition: rows, records, offset range and timestamp range."""
    return rows.groupBy(*SHARD).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("offset").alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
p AS (SELECT topic, "partition", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS after_offset,
             "offset" AS next_offset FROM o)
SELECT topic, "partition", after_offset, next_offset, next_offset - after_offset - 1 AS n_missing
FROM p WHERE next_offset - after_offset > 1
"""


def offset_gaps(rows: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Every gap between consecutive landed offsets of a partition."""
    prev = previous_within(rows.select(*SHARD, "offset"), SHARD, "offset", block_size=block_size, copies_col="n_copies")
    return prev.where(F.col("offset") - F.col("prev_offset") > 1).select(
        *SHARD,
        F.col("prev_offset").alias("after_offset"),
        F.col("offset").alias("next_offset"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("n_missing"),
    )


LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records WHERE timestampType = 0),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT topic, "partition", "offset", "timestamp", epoch_us(prior) - epoch_us("timestamp") AS lateness_us
FROM m WHERE "timestamp" < prior
"""


def late_records(rows: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Create-time records older than the newest timestamp at lower offsets."""
    recs = rows.where(F.col("timestampType") == 0).select(*IDENTITY, "timestamp")
    prior = prior_max_within(recs, SHARD, "offset", "timestamp", "_prior", block_size=block_size, copies_col="n_copies")
    lateness = F.unix_micros("_prior") - F.unix_micros("timestamp")
    return prior.where(F.col("timestamp") < F.col("_prior")).select(*IDENTITY, "timestamp", lateness.alias("lateness_us"))


KEY_PARTITION_CONSISTENCY_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records WHERE key IS NOT NULL)
SELECT topic, key, count(DISTINCT "partition") AS n_partitions, count(*) AS n_records
FROM r GROUP BY topic, key HAVING count(DISTINCT "partition") > 1
"""


def key_partition_consistency(rows: DataFrame) -> DataFrame:
    """Non-null keys whose records lie in more than one partition of a topic."""
    recs = rows.where(F.col("key").isNotNull()).select(*IDENTITY, "key").distinct()
    per_partition = recs.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_partition.groupBy("topic", "key")
        .agg(F.count(F.lit(1)).alias("n_partitions"), F.sum("n").alias("n_records"))
        .where(F.col("n_partitions") > 1)
    )


RECORDS_OUTSIDE_CATALOG_SQL = """
WITH r AS (SELECT topic, "partition", count(DISTINCT "offset") AS n FROM topic_records GROUP BY topic, "partition")
SELECT r.topic, r."partition", CASE WHEN c.topic IS NULL THEN 'unknown_topic' ELSE 'bad_partition' END AS reason,
       r.n AS n_records
FROM r LEFT JOIN topic_catalog c ON r.topic = c.topic
WHERE c.topic IS NULL OR r."partition" < 0 OR r."partition" >= c.partitions
"""


def records_outside_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per topic partition: records of unknown topics or partitions out of range.

    Records are counted per partition first, so the catalog is joined to one
    row per partition rather than to every record.
    """
    per_partition = rows.groupBy(*SHARD).agg(F.count_distinct("offset").alias("n_records"))
    cat = catalog.select(F.col("topic").alias("_cat_topic"), F.col("partitions").alias("_n_partitions"))
    joined = per_partition.join(cat, per_partition["topic"] == cat["_cat_topic"], "left")
    unknown = F.col("_cat_topic").isNull()
    bad = (F.col("partition") < 0) | (F.col("partition") >= F.col("_n_partitions"))
    return joined.where(unknown | bad).select(
        *SHARD,
        F.when(unknown, F.lit("unknown_topic")).otherwise(F.lit("bad_partition")).alias("reason"),
        "n_records",
    )


def utc_hour(ts: str):
    """Start of the UTC hour, whatever the session time zone."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))


def hourly_volume(rows: DataFrame) -> DataFrame:
    """Per topic and hour of log time: rows, records, key and value bytes.

    Bytes are summed over records (one per identity), nulls counting zero.
    Copies of a record are identical rows, so they fall in the same hour.
    """
    narrow = rows.select(
        *IDENTITY,
        utc_hour("timestamp").alias("hour"),
        F.coalesce(F.octet_length("key"), F.lit(0)).alias("_kb"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("_vb"),
    )
    recs = narrow.groupBy(*narrow.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return recs.groupBy("topic", "hour").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum("_kb").cast("long").alias("key_bytes"),
        F.sum("_vb").cast("long").alias("value_bytes"),
    )


TOPIC_HOURLY_VOLUME_SQL = """
WITH r AS (SELECT topic, "partition", "offset", date_trunc('hour', "timestamp") AS hour,
                  coalesce(octet_length(key), 0) AS kb, coalesce(octet_length(value), 0) AS vb, count(*) AS copies
           FROM topic_records GROUP BY ALL)
SELECT topic, hour, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_records,
       CAST(sum(kb) AS BIGINT) AS key_bytes, CAST(sum(vb) AS BIGINT) AS value_bytes
FROM r GROUP BY topic, hour
"""
