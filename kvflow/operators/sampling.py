"""Repeatable Bernoulli sampling by a seeded hash of record identity.

A record is in the p-percent sample when its bucket is below p. The bucket
hashes a seed and the record's identity, never its key or value, so equal
contents are drawn independently, every run and every partitioning keeps the
same records, and a smaller sample is always a subset of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.functions import hash_bucket
from kvflow.functions.hashing import DEFAULT_SEED
from kvflow.operators.records import IDENTITY, distinct_records

SAMPLE_PERCENTAGES = (0, 1, 10, 50, 100)


def bucket_of(identity=IDENTITY, seed=DEFAULT_SEED, buckets: int = 100) -> Column:
    """The record's bucket in 0..buckets-1; names in `identity` are columns."""
    parts = [F.col(c) if isinstance(c, str) else c for c in identity]
    return hash_bucket(seed, *parts, buckets=buckets)


def with_bucket(df: DataFrame, identity=IDENTITY, seed=DEFAULT_SEED, name: str = "bucket") -> DataFrame:
    return df.withColumn(name, bucket_of(identity, seed))


def in_sample(percentage: float, identity=IDENTITY, seed=DEFAULT_SEED) -> Column:
    """Predicate for the percentage sample; constant at 0 and 100 percent."""
    if percentage <= 0:
        return F.lit(False)
    if percentage >= 100:
        return F.lit(True)
    return bucket_of(identity, seed) < F.lit(percentage)


def bernoulli_sample(df: DataFrame, percentage: float = 10, identity=IDENTITY, seed=DEFAULT_SEED) -> DataFrame:
    """Keep each record with probability percentage/100, repeatably.

    At 100 percent no filter is planned at all.
    """
    if percentage >= 100:
        return df
    return df.where(in_sample(percentage, identity, seed))


def unseeded_sample(df: DataFrame, percentage: float = 10) -> DataFrame:
    """The original sampler's own draw: a fresh uniform number per row.

    Not repeatable; a recomputed partition would draw again, so callers that
    act on the result more than once must materialise it first.
    """
    if percentage >= 100:
        return df
    return df.where(F.floor(F.rand() * 100) < F.lit(percentage))


def sample_tap(df: DataFrame, percentage: float = 10, identity=IDENTITY, seed=DEFAULT_SEED) -> DataFrame:
    """Every record, flagged `sampled` when it is in the sample."""
    return df.withColumn("sampled", in_sample(percentage, identity, seed))


def sample_sizes_by_percentage(
    records: DataFrame, percentages=SAMPLE_PERCENTAGES, group_cols=("topic",), identity=IDENTITY, seed=DEFAULT_SEED
) -> DataFrame:
    """Records kept per group at each percentage, in one pass over the data."""
    recs = distinct_records(records, list(group_cols), identity)
    b = bucket_of(identity, seed)
    aggs = [F.count_if(b < F.lit(p)).alias(f"p{p}") for p in percentages]
    wide = recs.groupBy(*group_cols).agg(*aggs)
    stack = ", ".join(f"{p}, p{p}" for p in percentages)
    return wide.select(*group_cols, F.expr(f"stack({len(percentages)}, {stack}) as (percentage, n_kept)")).select(
        *group_cols, F.col("percentage").cast("int"), F.col("n_kept").cast("long")
    )


def sample_estimated_totals(
    records: DataFrame, percentage: float = 10, group_cols=("topic",), identity=IDENTITY, seed=DEFAULT_SEED
) -> DataFrame:
    """Sampled records per group and the count they imply.

    The estimate is the Horvitz-Thompson total: sampled records divided by the
    inclusion probability. Only sampled identities are shuffled; the other
    records leave one row for each group and task.
    """
    sampled = F.when(in_sample(percentage, identity, seed), F.struct(*identity)).alias("sampled")
    recs = records.select(*group_cols, sampled).distinct()
    return recs.groupBy(*group_cols).agg(F.count("sampled").alias("n_sampled")).withColumn(
        "est_records", F.col("n_sampled").cast("double") * F.lit(100.0 / percentage)
    )


def field_balance(values: DataFrame, fields, sampled: str = "sampled") -> DataFrame:
    """Per numeric field: mean over all rows against mean over the sample.

    `values` has one row per record, the numeric `fields` and a boolean
    `sampled`. `z` is the sample mean's distance from the full mean in
    standard errors of a simple random sample of that size drawn without
    replacement; |z| beyond about 3 suggests the draw is not uniform.
    """
    aggs = []
    for f in fields:
        x = F.col(f).cast("double")
        aggs += [
            F.count(x).alias(f"{f}__n"),
            F.avg(x).alias(f"{f}__mean"),
            F.stddev_pop(x).alias(f"{f}__sd"),
            F.count(F.when(F.col(sampled), x)).alias(f"{f}__ns"),
            F.avg(F.when(F.col(sampled), x)).alias(f"{f}__ms"),
        ]
    wide = values.agg(*aggs)
    rows = []
    for f in fields:
        n, ns = F.col(f"{f}__n"), F.col(f"{f}__ns")
        se = F.col(f"{f}__sd") / F.sqrt(ns) * F.sqrt(F.greatest(F.lit(0.0), 1 - ns / n))
        rows.append(
            F.struct(
                F.lit(f).alias("field"),
                n.alias("n_all"),
                F.col(f"{f}__mean").alias("mean_all"),
                ns.alias("n_sampled"),
                F.col(f"{f}__ms").alias("mean_sampled"),
                F.when(se > 0, (F.col(f"{f}__ms") - F.col(f"{f}__mean")) / se).alias("z"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
