"""Count-based tumbling windows: roll a shard's records into files of N.

Records of each shard (by default a topic partition) are numbered in offset
order; record number s falls in chunk s div N. Only full chunks become files
by default; the rest waits for more input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.functions import line_md5
from kvflow.operators.numbering import DEFAULT_BLOCK, block_counts, number_within
from kvflow.operators.util import floor_div

SHARD = ("topic", "partition")
DEFAULT_SIZE = 100  # records per sample file
DEFAULT_RUN_ID = "run-2f6b1c0a"  # writer prefix of the sample files
FILE_SUFFIX = "_sample.csv"


def count_chunks(
    records: DataFrame,
    size: int = DEFAULT_SIZE,
    shard_cols=SHARD,
    order_col: str = "offset",
    block_size: int = DEFAULT_BLOCK,
    dedupe: bool = True,
) -> DataFrame:
    """Add `seq`, `chunk_no` and `full` (the chunk holds `size` records)."""
    numbered = number_within(records, shard_cols, order_col, "seq", block_size, dedupe=dedupe, total_col="_shard_total")
    chunk_no = floor_div("seq", size)
    full = chunk_no < floor_div("_shard_total", size)
    return numbered.withColumn("chunk_no", chunk_no).withColumn("full", full).drop("_shard_total")


def chunk_counts(
    records: DataFrame,
    size: int = DEFAULT_SIZE,
    shard_cols=SHARD,
    order_col: str = "offset",
    block_size: int = DEFAULT_BLOCK,
    include_partial: bool = True,
) -> DataFrame:
    """Records per chunk, computed from block counts alone.

    Every chunk but a shard's last holds `size` records, so chunk sizes follow
    from how many records each shard has; no record is numbered. Each chunk is
    generated from the block where it starts, so the work spreads over blocks
    even for one huge shard. `records` must be one row per (shard, order).
    """
    shard_cols = list(shard_cols)
    blocks = block_counts(records, shard_cols, order_col, block_size)
    bounds = blocks.withColumn("_first", F.col("base") + F.lit(size - 1)).withColumn("_last", F.col("base") + F.col("n") - 1)
    first, last = floor_div("_first", size), floor_div("_last", size)
    starts = bounds.where(first <= last).select(
        *shard_cols, "shard_total", F.explode(F.sequence(first, last)).alias("chunk_no")
    )
    n = F.least(F.lit(size).cast("long"), F.col("shard_total") - F.col("chunk_no") * size)
    out = starts.select(*shard_cols, "chunk_no", n.alias("n_records"))
    if not include_partial:
        out = out.where(F.col("n_records") == size)
    return out


def writer_name(run_id: str, *shard) -> Column:
    """Writer of a shard's files: the run id and shard values joined by '-'."""
    return F.concat_ws("-", F.lit(run_id), *[F.col(c).cast("string") if isinstance(c, str) else c for c in shard])


def chunk_file_name(writer: Column, chunk_no="chunk_no") -> Column:
    """'<writer>_<chunk_no>_sample.csv'."""
    n = F.col(chunk_no) if isinstance(chunk_no, str) else chunk_no
    return F.concat(writer, F.lit("_"), n.cast("string"), F.lit(FILE_SUFFIX))


def chunk_bodies(
    numbered: DataFrame,
    shard_cols=SHARD,
    line_col: str = "line",
    seq_col: str = "seq",
    order_col: str = "offset",
    chunk_col: str = "chunk_no",
) -> DataFrame:
    """Per chunk: n_records, first/last order value, body and body_md5.

    `body` is the chunk's lines in order joined by '\\n' (no final line end);
    `body_md5` is the MD5 of the file bytes, i.e. of every line ended by '\\n'.
    A chunk holds at most `size` rows, so each group is small.
    """
    shard_cols = list(shard_cols)
    parts = F.array_sort(F.collect_list(F.struct(F.col(seq_col).alias("s"), F.col(line_col).alias("l"))))
    grouped = numbered.groupBy(*shard_cols, chunk_col).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(order_col).alias("first_offset"),
        F.max(order_col).alias("last_offset"),
        parts.alias("_parts"),
    )
    lines = F.col("_parts.l")
    return grouped.select(
        *shard_cols,
        chunk_col,
        "n_records",
        "first_offset",
        "last_offset",
        F.array_join(lines, "\n").alias("body"),
        line_md5(lines).alias("body_md5"),
    )
