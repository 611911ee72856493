"""Every value that each key of a topic ever had, as a table that a stream keeps up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kvflow.operators.numbering import BLOCK, in_blocks, number_within
from kvflow.operators.ordered import previous_within
from kvflow.operators.util import distinct_in_order
from kvflow.streaming.batches import BatchTable

VALUES_SCHEMA = "partition int, key binary, offset long, value binary"
KEY = ["partition", "key"]


def _values(folder: str, combine=lambda rows: rows.distinct()) -> BatchTable:
    return BatchTable(folder, VALUES_SCHEMA, combine)


def history_writer(records: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """Stream writer that adds each record's value to the table in `folder`. Records
    without a key are skipped, and copies are stored once."""
    keyed = records.where(F.col("key").isNotNull()).select(*KEY, "offset", "value")
    return keyed.writeStream.foreachBatch(_values(folder).add).option("checkpointLocation", checkpoint)


def value_history(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each run of records of a key with the same value: its first offset, that
    of the key's next record after it (null for the newest run), and its number of records.

    Records count in offset order, however late they came. A null value ends a run and
    has none itself. Keys with very many records are cut into blocks of offsets.
    """
    # One shuffle by key and block removes copies and serves all steps that follow.
    in_order = [*KEY, BLOCK, "offset", "value"]
    values = _values(folder, lambda rows: distinct_in_order(in_blocks(rows, KEY, "offset"), in_order)).read(spark)
    numbered = number_within(values, KEY, "offset", "seq", total_col="total", blocked=True)
    before = previous_within(numbered, KEY, "offset", ["value"], blocked=True)
    starts = before.where(F.col("prev_offset").isNull() | ~F.col("value").eqNullSafe(F.col("prev_value")))
    starts = starts.select(*KEY, BLOCK, "value", "offset", "seq", "total")
    runs = previous_within(starts, KEY, "offset", ["seq"], prefix="next_", blocked=True, backwards=True)
    return runs.where(F.col("value").isNotNull()).select(
        *KEY,
        "value",
        F.col("offset").alias("from_offset"),
        F.col("next_offset").alias("to_offset"),
        (F.coalesce("next_seq", "total") - F.col("seq")).alias("n_records"),
    )
