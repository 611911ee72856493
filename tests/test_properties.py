"""Laws of the chunker and the sampler, over many generated inputs."""

import random

import pytest
from pyspark.sql import functions as F

from kvflow.operators.sampling import bernoulli_sample


def random_splits(rng, shards, batches):
    """Per shard: offsets that rise over `batches` micro-batches cut at random, some
    empty. Landed copies come again in the same micro-batch or in a later one."""
    offsets, parts = {}, [[] for _ in range(batches)]
    for shard in range(shards):
        own = offsets[shard] = sorted(rng.sample(range(5000), rng.randrange(400)))
        cuts = [0, *sorted(rng.randrange(len(own) + 1) for _ in range(batches - 1)), len(own)]
        for i, part in enumerate(parts):
            part += [(shard, o) for o in own[cuts[i] : cuts[i + 1]]]
            part += [(shard, rng.choice(own[: cuts[i + 1]])) for _ in range(3) if cuts[i + 1]]
    return offsets, parts


def test_sampling_laws(spark):
    df = spark.range(0, 20000).select(
        F.lit("t").alias("topic"), (F.col("id") % 7).cast("int").alias("partition"), F.col("id").alias("offset")
    )
    def ids(p, d=df):
        return {tuple(r) for r in bernoulli_sample(d, p).collect()}

    assert ids(0) == set() and len(ids(100)) == 20000
    small, large = ids(10), ids(50)
    assert small <= large
    assert 20000 * 0.1 - 4 * (20000 * 0.09) ** 0.5 <= len(small) <= 20000 * 0.1 + 4 * (20000 * 0.09) ** 0.5
    shuffled = df.repartition(13, "offset")
    assert {tuple(r) for r in bernoulli_sample(shuffled, 10).collect()} == small
