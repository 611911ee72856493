"""Benchmark decontamination by winnowing: find benchmark passages inside documents.

Winnowing keeps the smallest k-gram hash of every window of w consecutive
k-grams. Two texts that share a passage of k + w - 1 words keep a common hash
within it, so joining kept hashes finds every such pair. Each hit is then
extended over the words of both texts, which decides exactly.
"""

from __future__ import annotations

import hashlib
import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.llm.bit_filter import bit_filter, may_hold
from kvflow.llm.common import BATCH_CHARS, stored, text_groups, unused_names
from kvflow.llm.segments import byte_words, mix

WINDOW_WORDS = 13
GRAM_WORDS = 6  # k; w follows so that k + w - 1 is the window

_WORD_BYTES = np.zeros(256, dtype=bool)
_WORD_BYTES[ord("0") : ord("9") + 1] = _WORD_BYTES[ord("a") : ord("z") + 1] = _WORD_BYTES[128:] = True
# The same words, upper case included. Java looks up characters that are named one by one in a table, but tests ranges in turn.
WORD_PATTERN = rf"[{string.digits}{string.ascii_letters}\x{{80}}-\x{{10FFFF}}]+"
FOUND = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
_STEP = np.uint64(0xD6E8FEB86659FD93)


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of 0-9, a-z and non-ASCII characters, A-Z lower-cased)
    and where each text's words start."""
    return byte_words([t or "" for t in texts], _WORD_BYTES)


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of n consecutive words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:count].copy()
    for i in range(1, n):
        out *= _STEP
        out += words[i : i + count]
    return mix(out)


def winnowed(words: np.ndarray, window: int, k: int) -> np.ndarray:
    """Positions of the k-grams that winnowing keeps (the smallest hash of each
    window, the first of equals) for texts of `window` words or more."""
    hashes = grams(words, k)
    w = window - k + 1
    if len(hashes) < w:
        return np.zeros(0, dtype=np.int64)
    count = len(hashes) - w + 1
    least, at = hashes[:count].copy(), np.arange(count)
    for i in range(1, w):
        later = hashes[i : i + count]
        smaller = later < least
        np.copyto(least, later, where=smaller)
        at[smaller] = np.flatnonzero(smaller) + i
    return np.unique(at)


def fingerprints(words: np.ndarray, window: int, k: int, short: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the winnowed k-grams, and of every run of n words
    for each n in `short` (for items shorter than the window).

    Texts may lie end to end in `words`: windows across their borders only add
    fingerprints, which find no partner or fail the exact check.
    """
    at = winnowed(words, window, k)
    places, kept = [at], [grams(words, k)[at]]
    for n in short:
        found = grams(words, n) ^ np.uint64(n)
        places.append(np.arange(len(found)))
        kept.append(found)
    return np.concatenate(places), np.concatenate(kept)


def item_prints(benchmark: DataFrame, item: str, text: str, window: int, k: int) -> DataFrame:
    """The fingerprints of each item: `item_id, print, short`, where `short` is the
    number of words of an item shorter than the window, else 0."""

    def read(batches):
        import pyarrow as pa

        for batch in batches:
            words, offsets = words_of(batch.column(1).to_pylist())
            rows, prints, short = [], [], []
            for i, name in enumerate(batch.column(0).to_pylist()):
                own = words[offsets[i] : offsets[i + 1]]
                n = len(own) if len(own) < window else 0
                if not len(own):
                    continue
                found = (grams(own, n) ^ np.uint64(n)) if n else fingerprints(own, window, k, [])[1]
                rows += [name] * len(found)
                prints.append(found.view(np.int64))
                short += [n] * len(found)
            if rows:
                columns = [pa.array(rows, pa.string()), pa.array(np.concatenate(prints)), pa.array(short, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "print", "short"])

    items = benchmark.select(F.col(item).cast("string").alias("item_id"), F.col(text).alias("text"))
    items = items.where("item_id IS NOT NULL")
    return items.mapInArrow(read, "item_id string, print long, short int")


def covered(words: np.ndarray, items: list[tuple[str, np.ndarray]], window: int) -> tuple[int, list[str]]:
    """How many of `words` lie in an occurrence of some item's window, and which
    items occur. A window is `window` words of an item, or all of a shorter one."""
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    own: dict[int, np.ndarray] = {}
    found = []
    for name, item in items:
        n = min(window, len(item))
        if n not in own:
            own[n] = grams(words, n)
        hit = np.flatnonzero(np.isin(own[n], grams(item, n)))
        if len(hit):
            found.append(name)
            np.add.at(edges, hit, 1)
            np.add.at(edges, hit + n, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1]))), found


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    k: int = GRAM_WORDS,
    words_per_hit: int = 20,
) -> DataFrame:
    """Every document row with the columns FOUND: `n_words`, `n_hit` (words inside
    an occurrence of an item's window), `n_items` and `items_sha256` (items that
    occur: their number, and the digest of their comma-joined ids sorted as
    text) and `contaminated` (some hit, and at least one in `words_per_hit` words).

    Null and empty texts have no words and no hits; items without words or
    without an id never occur. Columns of docs with such names are replaced.
    """
    spark = docs.sparkSession
    prints = stored(item_prints(benchmark, item, item_text, window, k), "item-prints")
    short = [r["short"] for r in prints.where("short > 0").select("short").distinct().collect()]  # under `window` numbers
    shared = spark.sparkContext.broadcast(bit_filter(prints, "print"))

    def scan(batches):
        import pyarrow as pa

        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for start, stop in text_groups(texts, BATCH_CHARS):
                words, offsets = words_of(texts[start:stop])
                at, found = fingerprints(words, window, k, short)
                known = may_hold(shared.value, found)
                owner = np.searchsorted(offsets, at[known], side="right") - 1 + start
                columns = [keys.take(pa.array(owner)), pa.array(found[known].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "print"])

    def extend(batches):
        import pyarrow as pa

        for batch in batches:
            out = []
            for key, body, items in zip(*(batch.column(i).to_pylist() for i in range(3))):
                names = [x["item_id"] for x in items]
                words, offsets = words_of([body, *(x["text"] for x in items)])
                parts = [words[a:b] for a, b in zip(offsets, offsets[1:])]
                n_hit, found = covered(parts[0], list(zip(names, parts[1:])), window)
                hit = set(found)  # rows may repeat an item
                digest = hashlib.sha256(",".join(sorted(hit)).encode()).hexdigest()
                out.append((key, n_hit, len(hit), digest))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int64(), pa.int64(), pa.string()))] if out else []
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["key", "n_hit", "n_items", "items_sha256"])

    # Equal texts have equal hits, so a text's digest names it.
    texts = docs.select(F.md5(text).alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    hits = texts.mapInArrow(scan, "key string, print long").distinct()
    pairs = stored(hits.join(prints, "print").select("key", "item_id").distinct(), "hits")
    items = benchmark.select(F.col(item).cast("string").alias("item_id"), F.col(item_text).alias("text"))
    lists = pairs.join(items, "item_id").groupBy("key").agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    lists = stored(lists, "hit-items")
    schema = "key string, n_hit long, n_items long, items_sha256 string"
    checked = texts.join(lists, "key").select("key", "text", "items").mapInArrow(extend, schema)
    checked = stored(checked.dropDuplicates(["key"]), "checked")

    columns = [c for c in docs.columns if c.lower() not in FOUND]
    key, n_words, known = unused_names(columns, "key", "n_words", "known")
    rows = docs.select(
        *columns,
        F.md5(text).alias(key),
        F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias(n_words),
    )
    rows = rows.join(checked.select(F.col("key").alias(key), F.struct("*").alias(known)), key, "left")
    n_hit = F.coalesce(F.col(f"{known}.n_hit"), F.lit(0))
    return rows.select(
        *columns,
        F.col(n_words).alias("n_words"),
        n_hit.cast("long").alias("n_hit"),
        F.coalesce(f"{known}.n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce(f"{known}.items_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * words_per_hit >= F.col(n_words))).alias("contaminated"),
    )
