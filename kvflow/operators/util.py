"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_keys_present(df: DataFrame, keys) -> DataFrame:
    """Drop rows with a null in any of `keys`.

    Use it on a frame that is later joined with an aggregate of itself on
    those keys: the inner join drops such rows anyway, and stating it up front
    gives both branches the same plan, so Spark reads and shuffles the input
    once instead of twice.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def require_keys(df: DataFrame, keys) -> DataFrame:
    """`df`, whose evaluation fails with the column's name where one of `keys` is null.

    Rows without a position can be neither ordered nor numbered; an error keeps
    them from vanishing unnoticed.
    """
    types = dict(df.dtypes)
    checked = {
        k: F.coalesce(F.col(k), F.raise_error(F.lit(f"null in column {k}, which must give every row its place")).cast(types[k]))
        for k in dict.fromkeys(keys)
    }
    return df.withColumns(checked)


def distinct_in_order(df: DataFrame, cols) -> DataFrame:
    """`df` without repeated rows, where equal rows are in one task already; `cols` are all
    its columns.

    Unlike `distinct`, which keeps hash tables of whole rows, this takes one sort by
    `cols` in each task, and later steps that need the rows in that order use it too.
    """
    copy = F.row_number().over(Window.partitionBy(*cols).orderBy(cols[-1]))
    return df.withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def floor_div(col: str, n: int):
    """Exact integer floor division of column `col` by a positive constant
    (also for negative values and beyond 2^53, where a double would round)."""
    if n <= 0:
        raise ValueError("divisor must be positive")
    n = int(n)
    # div truncates toward zero; step down when the remainder is negative.
    return F.expr(f"(`{col}` div {n}) - CASE WHEN `{col}` % {n} < 0 THEN 1 ELSE 0 END")
