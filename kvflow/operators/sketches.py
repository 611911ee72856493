"""Approximate and top-k summaries of keys and values.

Each uses an aggregate that merges partial results, so a hot key or partition
is summarised on many tasks before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvflow.functions import decode_utf8, is_strict_long, parse_long
from kvflow.operators.records import IDENTITY

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_keys(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: HyperLogLog++ estimate of distinct non-null keys (as bytes).

    With rsd=0.01 the estimate is within 5% of the truth with overwhelming
    probability; repeated rows and null keys add nothing.
    """
    return rows.groupBy("topic").agg(F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys"))


def approx_value_quantiles(values: DataFrame, group_cols=("partition",), quantiles=QUANTILES, k: int = 2000) -> DataFrame:
    """Per group: approximate quantiles of valid integer values.

    `values` holds the records (already one per identity) with text `value`.
    A KLL sketch of 64-bit integers gives values of the data, exact to the last
    digit, with a rank error well under one percent at k=2000.
    """
    group_cols = list(group_cols)
    nums = values.where(is_strict_long("value")).select(*group_cols, parse_long("value").alias("_n"))
    sketches = nums.groupBy(*group_cols).agg(F.expr(f"kll_sketch_agg_bigint(_n, {int(k)})").alias("_sketch"))
    found = [
        F.struct(F.lit(float(q)).alias("q"), F.expr(f"kll_sketch_get_quantile_bigint(_sketch, {float(q)}D)").alias("value"))
        for q in quantiles
    ]
    return sketches.select(*group_cols, F.explode(F.array(*found)).alias("_p")).select(*group_cols, "_p.q", "_p.value")


def heavy_hitter_keys(rows: DataFrame, k: int = 10) -> DataFrame:
    """Per topic: the k keys with most records, and their share of the topic.

    Ties go to the smaller key bytes. The rank filter is planned as a partial
    top-k before the shuffle by topic, so each topic's final ranking sees at
    most k candidates per task.
    """
    recs = rows.select(*IDENTITY, "key").distinct()
    # Null keys form one group here, so the topic totals come from the same
    # aggregate; ranking puts that group last, leaving the other ranks as
    # they are, and the filter drops it.
    per_key = recs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n_records"))
    totals = per_key.groupBy("topic").agg(F.sum("n_records").alias("_topic_records"))
    w = Window.partitionBy("topic").orderBy(F.col("key").isNull(), F.desc("n_records"), F.asc("key"))
    ranked = per_key.withColumn("rank", F.row_number().over(w))
    top = ranked.where((F.col("rank") <= k) & F.col("key").isNotNull())
    return top.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int"),
        "key",
        decode_utf8("key").alias("key_text"),
        "n_records",
        (F.col("n_records") / F.col("_topic_records")).alias("share"),
    )


def partition_skew(rows: DataFrame) -> DataFrame:
    """Per (topic, partition, key): its records, and their share of the topic's,
    beside those of the whole partition.

    Null keys form a group of their own. Records are counted once each. Totals
    are sums of the counts per key, so no group's records meet in one task.
    """
    recs = rows.select(*IDENTITY, "key").distinct()
    per_key = recs.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n_records"))
    per_partition = per_key.groupBy("topic", "partition").agg(F.sum("n_records").alias("partition_records"))
    per_topic = per_partition.groupBy("topic").agg(F.sum("partition_records").alias("_total"))
    joined = per_key.join(per_partition.join(per_topic, "topic"), ["topic", "partition"])
    return joined.select(
        "topic",
        "partition",
        "key",
        "n_records",
        (F.col("n_records") / F.col("_total")).alias("share"),
        "partition_records",
        (F.col("partition_records") / F.col("_total")).alias("partition_share"),
    )
