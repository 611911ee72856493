"""Block-split numbering and look-behind equal a plain per-shard ordering."""

import random

import pytest
from pyspark.sql import functions as F

from kvflow.operators.chunks import chunk_counts, count_chunks
from kvflow.operators.numbering import BLOCK, in_blocks, number_in_order, number_within
from kvflow.operators.ordered import previous_within, prior_max_within


@pytest.fixture(scope="module")
def shards(spark):
    rnd = random.Random(7)
    rows = []
    # A hot shard with most rows, sparse offsets, a single-row shard and gaps.
    for shard, n in (("hot", 900), ("cold", 40), ("one", 1)):
        offs = sorted(rnd.sample(range(5000), n))
        rows += [(shard, o, rnd.randint(0, 10**6)) for o in offs]
    return rows, spark.createDataFrame(rows, "s string, o bigint, v bigint")


@pytest.mark.parametrize("block", [7, 64, 1 << 20])
def test_number_within(spark, shards, block):
    rows, df = shards
    got = {(r.s, r.o): r.seq for r in number_within(df, ["s"], "o", block_size=block).collect()}
    for shard in ("hot", "cold", "one"):
        offs = sorted(o for s, o, _ in rows if s == shard)
        assert [got[(shard, o)] for o in offs] == list(range(len(offs)))


def test_number_within_dedupes(spark, shards):
    rows, df = shards
    doubled = df.unionByName(df.where(F.col("o") % 3 == 0))
    got = number_within(doubled, ["s"], "o", block_size=50, dedupe=True, total_col="n").collect()
    assert len(got) == len(rows)
    assert {r.s: r.n for r in got} == {"hot": 900, "cold": 40, "one": 1}


@pytest.mark.parametrize("block", [5, 1 << 20])
def test_previous_and_prior_max(spark, shards, block):
    rows, df = shards
    prev = {(r.s, r.o): (r.prev_o, r.prev_v) for r in previous_within(df, ["s"], "o", ["v"], block_size=block).collect()}
    pmax = {(r.s, r.o): r.m for r in prior_max_within(df, ["s"], "o", "v", "m", block_size=block).collect()}
    for shard in ("hot", "cold", "one"):
        seq = sorted((o, v) for s, o, v in rows if s == shard)
        best = None
        for i, (o, v) in enumerate(seq):
            assert prev[(shard, o)] == (seq[i - 1] if i else (None, None))
            assert pmax[(shard, o)] == best
            best = v if best is None else max(best, v)


@pytest.mark.parametrize("block", [5, 1 << 20])
def test_steps_within_the_same_blocks(spark, shards, block):
    rows, df = shards
    numbered = number_within(in_blocks(df, ["s"], "o", block), ["s"], "o", total_col="n", blocked=True)
    before = previous_within(numbered, ["s"], "o", ["v"], blocked=True)
    both = previous_within(before, ["s"], "o", ["seq"], prefix="next_", blocked=True, backwards=True)
    assert BLOCK in both.columns
    found = {(r.s, r.o): (r.seq, r.n, r.prev_o, r.prev_v, r.next_o, r.next_seq) for r in both.collect()}
    for shard in ("hot", "cold", "one"):
        own = sorted((o, v) for s, o, v in rows if s == shard)
        for i, (o, _) in enumerate(own):
            after = (own[i + 1][0], i + 1) if i + 1 < len(own) else (None, None)
            assert found[shard, o] == (i, len(own), *(own[i - 1] if i else (None, None)), *after)


def test_chunk_counts_from_blocks(spark, shards):
    rows, df = shards
    for block in (3, 100, 1 << 20):
        got = {(r.s, r.chunk_no): r.n_records for r in chunk_counts(df, 100, ["s"], "o", block_size=block).collect()}
        assert got == {("hot", c): 100 for c in range(9)} | {("cold", 0): 40, ("one", 0): 1}
    full = count_chunks(df, 100, ["s"], "o", block_size=13).where("full").groupBy("s").count().collect()
    assert {r.s: r["count"] for r in full} == {"hot": 900}


def test_number_in_order(spark):
    rnd = random.Random(3)
    rows = [(f"f{rnd.randint(0, 60):03d}é", i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, o int")
    got = [(r.g, r.o, r.seq, r.n) for r in number_in_order(df, "g", "o", total_col="n", num_ranges=5, block_size=16).collect()]
    order = sorted(rows, key=lambda r: (r[0].encode(), r[1]))
    assert sorted(got, key=lambda r: r[2]) == [(g, o, i, 500) for i, (g, o) in enumerate(order)]
