"""Look-behind within ordered shards, spread over offset blocks.

`previous_within` gives each row the values of the row just before it in its
shard; `prior_max_within` gives the maximum of a column over all earlier rows.
Both cut each shard into blocks of consecutive order values (as in
`numbering`), work inside each block with a window partitioned by (shard,
block), and bridge block boundaries with a small table of one row per block.
A shard that holds a third of the data is therefore still spread over many
tasks. A null shard or order value is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvflow.operators.numbering import BLOCK, DEFAULT_BLOCK, in_blocks, number_overall


def _keyed(df: DataFrame, shard_cols, order_col: str, block_size: int, copies_col: str | None) -> DataFrame:
    keyed = in_blocks(df, shard_cols, order_col, block_size)
    # Equal rows are in one task already, so that counting them needs no second exchange.
    return keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias(copies_col)) if copies_col else keyed


def previous_within(
    df: DataFrame,
    shard_cols,
    order_col,
    carry_cols=(),
    prefix: str = "prev_",
    block_size: int = DEFAULT_BLOCK,
    copies_col: str | None = None,
    blocked: bool = False,
    backwards: bool = False,
) -> DataFrame:
    """Add `prev_<o>` for each order column and `prev_<c>` for each carried one.

    They come from the row just before in the same shard by the order
    columns (gaps allowed), or are null for a shard's first row. `order_col`
    is a column name or a list of them; blocks are cut on the first, which
    must be integral. With `copies_col`, equal rows count as one, which gets
    their number in that column. With `blocked`, `df` comes from `in_blocks`
    and stays in its blocks. `backwards` reads shards from their end, so that the
    values come from the row just after.
    """
    shard_cols = list(shard_cols)
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    order_col = order_cols[0]
    carried = list(dict.fromkeys([*order_cols, *carry_cols]))
    keyed = df if blocked else _keyed(df, shard_cols, order_col, block_size, copies_col)
    neighbour, nearest = (F.lead, F.min_by) if backwards else (F.lag, F.max_by)
    local = Window.partitionBy(*shard_cols, BLOCK).orderBy(*order_cols)
    prev_local = neighbour(F.struct(*[F.col(c).alias(c) for c in carried])).over(local)
    # The whole row at the block's end: both branches then read the same columns
    # and share one scan and one exchange.
    whole = F.struct(*[F.col(c).alias(c) for c in keyed.columns])
    position = F.struct(*[F.col(c) for c in order_cols])
    lasts = keyed.groupBy(*shard_cols, BLOCK).agg(nearest(whole, position).alias("_last"))
    before = Window.partitionBy(*shard_cols).orderBy(BLOCK)
    last_carried = F.struct(*[F.col("_last").getField(c).alias(c) for c in carried])
    bridges = lasts.select(*shard_cols, BLOCK, neighbour(last_carried).over(before).alias("_bridge"))
    if blocked:
        bridges = bridges.hint("shuffle_hash")  # unlike a merge join, keeps the rows' order
    joined = keyed.withColumn("_prev", prev_local).join(bridges, on=[*shard_cols, BLOCK])
    prev = F.coalesce(F.col("_prev"), F.col("_bridge"))
    return joined.select(
        *[c for c in keyed.columns if blocked or c != BLOCK],
        *[prev.getField(c).alias(f"{prefix}{c}") for c in carried],
    )


def prior_max_within(
    df: DataFrame,
    shard_cols,
    order_col: str,
    value_col: str,
    out_col: str,
    block_size: int = DEFAULT_BLOCK,
    copies_col: str | None = None,
) -> DataFrame:
    """Add `out_col`: max of `value_col` over rows with smaller order values in
    the shard (null for the first row). `copies_col` is as in `previous_within`."""
    shard_cols = list(shard_cols)
    keyed = _keyed(df, shard_cols, order_col, block_size, copies_col)
    earlier = Window.partitionBy(*shard_cols, BLOCK).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    whole = F.struct(*[F.col(c).alias(c) for c in keyed.columns])
    block_max = keyed.groupBy(*shard_cols, BLOCK).agg(F.max_by(whole, F.col(value_col)).getField(value_col).alias("_bmax"))
    before = Window.partitionBy(*shard_cols).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    bridges = block_max.select(*shard_cols, BLOCK, F.max("_bmax").over(before).alias("_bridge"))
    joined = keyed.withColumn("_local", F.max(value_col).over(earlier)).join(bridges, on=[*shard_cols, BLOCK])
    return joined.select(*[c for c in keyed.columns if c != BLOCK], F.greatest("_local", "_bridge").alias(out_col))


def merge_partitions(records: DataFrame, shard_cols=("topic", "partition"), order_col: str = "offset", time_col: str = "timestamp") -> DataFrame:
    """One order for the records of all shards: adds `merge_time` and `position` (from 0).

    A record's merge time is the newest time in its shard up to it, so that late
    records keep their place there. Ties follow the shard and the order column,
    which together name a record.
    """
    shard_cols = list(shard_cols)
    times = prior_max_within(records, shard_cols, order_col, time_col, "_newest")
    merged = times.withColumn("merge_time", F.greatest(time_col, "_newest")).drop("_newest")
    return number_overall(merged, ["merge_time", *shard_cols, order_col], "position")
