"""Repeatable hash draws.

A draw hashes a seed and a record's identity, never its key or value, so the
same records are picked on every run, after any repartition and by any engine
that can compute MD5. Parts are joined with ':' and hashed as UTF-8 text;
numbers are written in plain decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kvflow.functions.util import lit_or_col

DEFAULT_SEED = 42


def _hash_text(*parts) -> Column:
    return F.concat_ws(":", *[lit_or_col(p).cast("string") for p in parts])


def md5_prefix_number(*parts) -> Column:
    """First 8 hex digits of md5('p1:p2:...') read as an unsigned 32-bit number."""
    return F.conv(F.substring(F.md5(_hash_text(*parts)), 1, 8), 16, 10).cast("long")


def hash_bucket(*parts, buckets: int = 100) -> Column:
    """Bucket in 0..buckets-1 from the MD5 prefix of the joined parts.

    `hash_bucket(42, "topic", "partition", "offset")` is the sampler's draw:
    a record is in a p-percent sample when its bucket is below p.
    """
    return (md5_prefix_number(*parts) % F.lit(buckets)).cast("int")


def seeded_triple(*identity, seed=DEFAULT_SEED) -> Column:
    """The demo feed's `(a,b,c)` text drawn from a seed and an identity.

    a = h('a') mod 1000, b = h('b') mod 10000, c = h('c') mod 10 + 1, with
    h(f) the MD5 prefix number of 'seed:f:<identity parts>'.
    """
    a = md5_prefix_number(seed, "a", *identity) % 1000
    b = md5_prefix_number(seed, "b", *identity) % 10000
    c = md5_prefix_number(seed, "c", *identity) % 10 + 1
    return F.format_string("(%d,%d,%d)", a, b, c)
