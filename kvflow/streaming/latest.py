"""The current value of each key of a topic, as a table that a stream keeps up to date.

Each micro-batch adds only its own newest record of every key, and those of older
micro-batches are combined from time to time; readers take the newest of all. So
neither the order of arrival nor a repeated micro-batch changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kvflow.streaming.batches import BatchTable

CHANGES_SCHEMA = "partition int, key binary, newest struct<offset: long, value: binary, timestamp: timestamp>"


def _newest(changes: DataFrame) -> DataFrame:
    return changes.groupBy("partition", "key").agg(F.max_by("newest", "newest.offset").alias("newest"))


def _changes(folder: str) -> BatchTable:
    return BatchTable(folder, CHANGES_SCHEMA, _newest)


def changes_writer(records: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """Stream writer that adds the newest record of every key to the table in
    `folder`. Records without a key are skipped."""
    keyed = records.where(F.col("key").isNotNull()).select("partition", "key", F.struct("offset", "value", "timestamp").alias("newest"))

    return keyed.writeStream.foreachBatch(_changes(folder).add).option("checkpointLocation", checkpoint)


def current_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each key with a value: partition, key, value, and that record's offset and
    timestamp. A key whose newest value is null is removed."""
    newest = _changes(folder).read(spark)
    return newest.where("newest.value IS NOT NULL").select("partition", "key", "newest.value", "newest.offset", "newest.timestamp")
