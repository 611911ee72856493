"""Exact sequential numbering within shards, without a single-task shard.

A sampler numbers the records of each shard (by default a topic partition) in
offset order to cut them into files of N records. A window partitioned by the
shard alone would send a whole shard to one task, and one partition may hold a
third of a topic. Instead, rows are cut into blocks of `block_size`
consecutive order values. Each block is numbered locally by a window over
(shard, block); a small per-block count table, prefix-summed per shard, gives
each block's starting position. The record rows are shuffled once, by
(shard, block); the count table has one row per block and is built from a
narrow read of the shard and order columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvflow.operators.util import floor_div, require_keys, with_keys_present
from kvflow.session import materialize

DEFAULT_BLOCK = 1 << 20  # order values per block; bounds a window partition

BLOCK = "_blk"


def _blocked(df: DataFrame, shard_cols, order_col: str, block_size: int) -> DataFrame:
    return df.withColumn(BLOCK, floor_div(order_col, block_size))


def in_blocks(df: DataFrame, shard_cols, order_col: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """`df` shuffled by shard and block, with the block's number in the column BLOCK.

    Operators called with `blocked=True` take rows laid out like this and keep the
    layout, so that several of them need one shuffle of the rows together. A null
    shard or order value is an error.
    """
    df = require_keys(df, [*shard_cols, order_col])
    keyed = with_keys_present(_blocked(df, shard_cols, order_col, block_size), [*shard_cols, BLOCK])
    return keyed.repartition(*shard_cols, BLOCK)


def block_counts(
    df: DataFrame,
    shard_cols=("topic", "partition"),
    order_col: str = "offset",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Per (shard, block): rows, rows before the block, and rows in the shard.

    `df` must hold one row per (shard, order value). The result is small: one
    row per block, with columns `*shard_cols, _blk, n, base, shard_total`.
    """
    shard_cols = list(shard_cols)
    counts = _blocked(df, shard_cols, order_col, block_size).groupBy(*shard_cols, BLOCK).agg(F.count(F.lit(1)).alias("n"))
    return _with_bases(counts, shard_cols)


def _with_bases(counts: DataFrame, shard_cols) -> DataFrame:
    by_shard = Window.partitionBy(*shard_cols)
    before = by_shard.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *shard_cols,
        BLOCK,
        "n",
        F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long").alias("base"),
        F.sum("n").over(by_shard).cast("long").alias("shard_total"),
    )


def number_within(
    df: DataFrame,
    shard_cols=("topic", "partition"),
    order_col: str = "offset",
    seq_col: str = "seq",
    block_size: int = DEFAULT_BLOCK,
    dedupe: bool = False,
    total_col: str | None = None,
    blocked: bool = False,
) -> DataFrame:
    """Add `seq_col`: the 0-based position of each row in its shard by `order_col`.

    `order_col` must be an integer column. With `dedupe=True`, identical rows
    are first reduced to one, inside the same shuffle (pass only the columns
    needed, as every column is compared); else (shard, order value) pairs must
    already be unique. With `total_col`, the shard's row count is
    added too. With `blocked`, `df` comes from `in_blocks` and stays in its
    blocks. A null shard or order value is an error.
    """
    shard_cols = list(shard_cols)
    keyed = df if blocked else in_blocks(df, shard_cols, order_col, block_size)
    if dedupe:
        # Rows sharing (shard, order) are identical copies; clustered by
        # (shard, block), this distinct needs no second exchange.
        keyed = keyed.distinct()
    # This branch needs only the shard and order columns, so its scan is
    # narrow and its counts are combined before they are shuffled.
    counts = keyed.groupBy(*shard_cols, BLOCK).agg(F.count(F.lit(1)).alias("n"))
    bases = _with_bases(counts, shard_cols).drop("n")
    if blocked:
        bases = bases.hint("shuffle_hash")  # unlike a merge join, keeps the rows' order
    local = F.row_number().over(Window.partitionBy(*shard_cols, BLOCK).orderBy(order_col)) - 1
    out = keyed.join(bases, on=[*shard_cols, BLOCK]).withColumn(seq_col, (F.col("base") + local).cast("long"))
    if total_col:
        out = out.withColumnRenamed("shard_total", total_col)
    else:
        out = out.drop("shard_total")
    return out.drop("base") if blocked else out.drop("base", BLOCK)


def number_in_order(
    df: DataFrame,
    group_col: str,
    order_col: str,
    seq_col: str = "seq",
    total_col: str | None = None,
    num_ranges: int | None = None,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add `seq_col`: the 0-based position of each row over the whole frame in
    (group_col, order_col) order, e.g. the lines of many files in path and
    line order.

    Rows are numbered within their group by `number_within` (block-split, so
    one huge group still spreads over many tasks). The per-group totals, one
    row per group, are range-partitioned by group and prefix-summed per range;
    the ranges' totals (one row per range, at most `num_ranges`) give each
    range its starting position. (group, order) pairs must be unique and
    `order_col` integral.
    """
    within = number_within(df, [group_col], order_col, "_local", block_size)
    starts = group_starts(df.groupBy(group_col).agg(F.count(F.lit(1)).alias("n")), group_col, num_ranges)
    out = within.join(starts, group_col).withColumn(seq_col, F.col("start") + F.col("_local")).drop("start", "_local")
    return out.withColumnRenamed("total", total_col) if total_col else out.drop("total")


def group_starts(counts: DataFrame, group_col: str, num_ranges: int | None = None) -> DataFrame:
    """For each row of `counts` (a group and its `n`): `start`, the sum of `n` over all
    groups before it, and `total`, the sum over all groups."""
    n_ranges = num_ranges or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: both uses below must see the same ranges.
    ranged = materialize(counts.repartitionByRange(n_ranges, group_col).withColumn("_range", F.spark_partition_id()))
    range_totals = ranged.groupBy("_range").agg(F.sum("n").alias("_rn"))
    # One row per range: a bounded table, so a window over all of it is cheap.
    over_ranges = Window.orderBy("_range")
    range_bases = range_totals.select(
        "_range",
        F.coalesce(F.sum("_rn").over(over_ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_rbase"),
        F.sum("_rn").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    before = Window.partitionBy("_range").orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)
    group_bases = ranged.select(group_col, "_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_gbase"))
    start, total = (F.col("_rbase") + F.col("_gbase")).cast("long"), F.col("_total").cast("long")
    return group_bases.join(range_bases, "_range").select(group_col, start.alias("start"), total.alias("total"))


def number_overall(rows: DataFrame, order_cols, seq_col: str = "seq") -> DataFrame:
    """Add `seq_col`: the 0-based position of each row over the whole frame, by `order_cols`.

    Rows are sorted into ranges of like size, whatever their keys, and stored; each
    range then starts where those before it end.
    """
    order_cols = list(order_cols)
    ranged = rows.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    ranged = materialize(ranged.withColumn("_serial", F.monotonically_increasing_id()))
    rows_before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranged.groupBy(F.shiftright("_serial", 33).alias("_range")).agg(F.count(F.lit(1)).alias("_n"))  # a row per range
    bases = bases.select("_range", F.coalesce(F.sum("_n").over(rows_before), F.lit(0)).alias("_base"))
    place = F.col("_base") + F.col("_serial").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ranged.withColumn("_range", F.shiftright("_serial", 33)).join(F.broadcast(bases), "_range")
    return numbered.withColumn(seq_col, place.cast("long")).drop("_range", "_base", "_serial")
