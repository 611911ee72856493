"""Repeatable synthetic feeds in the demo feed's `(a,b,c)` format.

Values are drawn from MD5 of a seed and an id, so the output does not depend
on partitioning, retries or the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions import seeded_triple
from kvflow.functions.hashing import DEFAULT_SEED


def synthetic_triples(spark: SparkSession, n, seed=DEFAULT_SEED, num_partitions: int | None = None) -> DataFrame:
    """Ids 0..n-1, each with value '(a,b,c)' drawn from the seed and the id."""
    return spark.range(0, n, numPartitions=num_partitions).select(
        F.col("id"), seeded_triple(F.col("id"), seed=seed).alias("value")
    )


def triple_feed(identities: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    """Null-key records with a seeded triple per (partition, offset) identity."""
    return identities.select(
        "partition",
        "offset",
        F.lit(None).cast("string").alias("key"),
        seeded_triple(F.col("partition"), F.col("offset"), seed=seed).alias("value"),
    )


def synthetic_triple_stream(
    spark: SparkSession, rows_per_batch: int, seed=DEFAULT_SEED, num_partitions: int | None = None, topic_partitions: int = 6
) -> DataFrame:
    """An unbounded, repeatable demo feed: null-key records whose value is
    the seeded triple of a running id, `rows_per_batch` per micro-batch. Ids are
    dealt in turn to `topic_partitions`, each with gapless offsets from 0.

    Built on the `rate-micro-batch` source, so ids (and therefore values) do
    not depend on timing and a restart continues the same sequence.
    """
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
    if num_partitions:
        reader = reader.option("numPartitions", str(num_partitions))
    ids = reader.load().select(F.col("value").alias("id"))
    return ids.select(
        "id",
        (F.col("id") % topic_partitions).cast("int").alias("partition"),
        F.expr(f"id div {int(topic_partitions)}").alias("offset"),
        F.lit(None).cast("string").alias("key"),
        seeded_triple(F.col("id"), seed=seed).alias("value"),
    )
