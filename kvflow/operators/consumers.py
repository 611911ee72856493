"""Consumer-group positions from offset commits, against the landed log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.functions import decode_utf8
from kvflow.operators.ordered import previous_within
from kvflow.operators.records import IDENTITY
from kvflow.operators.util import floor_div, with_keys_present

POSITION = ["group_id", "topic", "partition"]
LAG_BLOCK = 1 << 16  # offsets counted together


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the offset of the latest commit.

    Latest is by commit_time, the largest offset among equal times; a rewind
    counts, so the latest commit wins even when lower than earlier ones.
    Repeated rows change nothing.
    """
    last = F.max(F.struct("commit_time", "offset"))
    return commits.groupBy(*POSITION).agg(last.getField("offset").alias("committed"))


CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT group_id, topic, "partition", "offset" AS committed FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY commit_time DESC, "offset" DESC) AS rn FROM consumer_commits) WHERE rn = 1),
recs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY topic, "partition")
SELECT l.group_id, l.topic, l."partition", l.committed, e.end_offset, e.end_offset - l.committed AS lag,
       (SELECT count(*) FROM recs r WHERE r.topic = l.topic AND r."partition" = l."partition"
                                      AND r."offset" >= l.committed) AS n_behind
FROM latest l LEFT JOIN ends e ON l.topic = e.topic AND l."partition" = e."partition"
"""


def consumer_lag(commits: DataFrame, rows: DataFrame) -> DataFrame:
    """Per committed position: end of the log, lag, and records not yet read.

    Records are counted by blocks of offsets, and commits meet these counts; only
    the records of a commit's own block are compared with it one by one. So the
    log isn't multiplied by the number of groups, and no task gets a whole partition.
    """
    latest = with_keys_present(latest_commits(commits), POSITION)
    latest = latest.withColumn("own", floor_div("committed", LAG_BLOCK))
    offsets = rows.select(*IDENTITY, floor_div("offset", LAG_BLOCK).alias("block"))
    offsets = with_keys_present(offsets, [*IDENTITY, "block"]).distinct()
    counts = offsets.groupBy("topic", "partition", "block").agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("last"))
    later = F.when(F.col("block") > F.col("own"), F.col("n"))
    whole = latest.join(counts, ["topic", "partition"]).select(*POSITION, "last", later.alias("n"))
    own = latest.join(offsets, ["topic", "partition"]).where("block = own AND offset >= committed")
    own = own.groupBy(*POSITION).agg(F.max("offset").alias("last"), F.count(F.lit(1)).alias("n"))
    per_position = whole.unionByName(own).groupBy(*POSITION).agg(
        (F.max("last") + 1).alias("end_offset"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_behind")
    )
    return latest.join(per_position, POSITION, "left").select(
        *POSITION,
        "committed",
        "end_offset",
        (F.col("end_offset") - F.col("committed")).alias("lag"),
        F.coalesce("n_behind", F.lit(0)).cast("long").alias("n_behind"),
    )


COMMIT_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
p AS (SELECT group_id, topic, "partition", commit_time, "offset",
             lag("offset") OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time, "offset") AS previous_offset
      FROM c)
SELECT * FROM p WHERE "offset" < previous_offset
"""


COMMIT_TIME_BLOCK_US = 3_600_000_000  # one hour of commits per block


def commit_rewinds(commits: DataFrame, block_us: int = COMMIT_TIME_BLOCK_US) -> DataFrame:
    """Commits whose offset is below the one committed just before them.

    Order is (commit_time, offset) within (group, topic, partition). The
    look-behind is split into blocks of commit time, so one busy position is
    still spread over many tasks.
    """
    c = commits.distinct().select(*POSITION, "commit_time", "offset", F.unix_micros("commit_time").alias("_t"))
    prev = previous_within(c, POSITION, ["_t", "offset"], block_size=block_us)
    return prev.where(F.col("offset") < F.col("prev_offset")).select(
        *POSITION, "commit_time", "offset", F.col("prev_offset").alias("previous_offset")
    )


def resume_from_commits(commits: DataFrame, rows: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records a restarted consumer group reads: offset at or past its commit.

    A partition without a commit by the group starts from its first record
    (resume_offset null).
    """
    points = latest_commits(commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))).select(
        "partition", F.col("committed").alias("resume_offset")
    )
    # Filter against the per-partition resume points (a small table) first,
    # so only records still to be read are deduplicated and shuffled.
    joined = rows.where(F.col("topic") == topic).join(points, "partition", "left")
    keep = F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    recs = joined.where(keep).select(*IDENTITY, "key", "value", "resume_offset").distinct()
    return recs.select(
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "resume_offset",
    )


COMMIT_TO_LOG_LATENCY_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_time, "offset" FROM consumer_commits),
r AS (SELECT DISTINCT topic, "partition", "offset" AS covered_offset, "timestamp" AS covered_timestamp FROM topic_records)
SELECT c.group_id, c.topic, c."partition", c.commit_time, c."offset", r.covered_offset, r.covered_timestamp,
       epoch_us(c.commit_time) - epoch_us(r.covered_timestamp) AS latency_us
FROM c ASOF LEFT JOIN r ON c.topic = r.topic AND c."partition" = r."partition" AND c."offset" > r.covered_offset
"""


def commit_to_log_latency(commits: DataFrame, rows: DataFrame, block_size: int | None = None) -> DataFrame:
    """Per commit: the last landed record it covers and how long after that
    record's log time the commit was made.

    A commit of offset c covers the records below c; the one with the largest
    offset is found with an as-of merge: commits are placed in each partition's
    record order just before offset c (order key 2c - 1, records 2o) and take
    the running maximum of (offset, timestamp) over the records before them.
    The running maximum is block-split, so a hot partition is not one task.
    Commits covering no landed record get nulls.
    """
    from kvflow.operators.numbering import DEFAULT_BLOCK
    from kvflow.operators.ordered import prior_max_within

    recs = rows.select("topic", "partition", "offset", "timestamp").distinct()
    points = recs.select(
        "topic",
        "partition",
        (F.col("offset") * 2).alias("_k"),
        F.struct(F.col("offset").alias("o"), F.col("timestamp").alias("t")).alias("_rec"),
        F.lit(None).cast("string").alias("group_id"),
        F.lit(None).cast("timestamp").alias("commit_time"),
        F.lit(None).cast("long").alias("_c"),
    )
    marks = commits.select("group_id", "topic", "partition", "commit_time", "offset").distinct().select(
        "topic",
        "partition",
        (F.col("offset") * 2 - 1).alias("_k"),
        F.lit(None).cast("struct<o:bigint,t:timestamp>").alias("_rec"),
        "group_id",
        "commit_time",
        F.col("offset").alias("_c"),
    )
    merged = points.unionByName(marks)
    prior = prior_max_within(merged, ["topic", "partition"], "_k", "_rec", "_last", block_size=block_size or DEFAULT_BLOCK * 2)
    out = prior.where(F.col("_c").isNotNull())
    return out.select(
        "group_id",
        "topic",
        "partition",
        "commit_time",
        F.col("_c").alias("offset"),
        F.col("_last.o").alias("covered_offset"),
        F.col("_last.t").alias("covered_timestamp"),
        (F.unix_micros("commit_time") - F.unix_micros(F.col("_last.t"))).alias("latency_us"),
    )
