"""Near-duplicate documents by circulant MinHash.

One permutation scatters a document's shingles; a second one, shifted by 0, 1,
2, ... places, gives all coordinates of the signature. Bands of coordinates
bring similar documents together, and full shingle sets decide each link.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.llm.bit_filter import bit_filter, may_hold
from kvflow.llm.common import stored, text_groups
from kvflow.llm.components import connected_components
from kvflow.llm.segments import byte_words, mix

SHINGLE_WORDS = 5
# Misses a pair of similarity 0.8 once in 300,000. Texts that share a twentieth of
# their shingles meet in a bucket once in 400 million pairs: with fewer rows to a
# band, chance would chain the documents of a large corpus into one group.
BANDS, BAND_ROWS = 69, 8
BLOCK_DOCS, BLOCK_SHINGLES = 2000, 2_000_000  # one side of a comparison task
COLUMNS = 2048  # shingles compared at once

_WORD_BYTES = np.ones(256, dtype=bool)
_WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """Each text's set of hashed `n`-word shingles, sorted. Words are runs without
    ASCII white space, A-Z lower-cased; a text with fewer words is one shingle
    and one without words has none."""
    words, offsets = byte_words([t or "" for t in texts], _WORD_BYTES)
    count = max(len(words) - n + 1, 0)
    runs = words[:count].copy()
    for i in range(1, n):
        runs *= _STEP
        runs += words[i : i + count]
    runs = mix(runs)
    out = []
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        if b - a >= n:
            own = runs[a : b - n + 1].copy()
            own.sort()
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            # The whole text; its length keeps it apart from longer runs.
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = np.uint64((int(whole) * int(_STEP) + int(word)) & (2**64 - 1))
            out.append(mix(np.array([whole])))
        else:
            out.append(words[:0])
    return out


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def band_keys(sets: list[np.ndarray], bands: int = BANDS, rows: int = BAND_ROWS) -> np.ndarray:
    """The `bands` bucket keys of each (non-empty) set, from circulant MinHash coordinates."""
    keys = np.zeros((len(sets), bands), dtype=np.uint64)
    for first in range(0, len(sets), 400):  # arrays that fit the processor's cache
        part = sets[first : first + 400]
        starts = np.cumsum([0, *map(len, part[:-1])])
        places = (mix(np.concatenate(part)) >> np.uint64(32)).astype(np.uint32)
        for band in range(bands):
            key = np.full(len(part), np.uint64(band + 1))
            for row in range(rows):
                shifted = _permute(places - np.uint32(band * rows + row))
                key = mix(key * _STEP + np.minimum.reduceat(shifted, starts))
            keys[first : first + 400, band] = key
    return keys


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row: `id`, `text_key`, `n` (shingles), `set_key` (names the set) and `bands`."""

    def sign(batches):
        import pyarrow as pa

        for batch in batches:
            texts = batch.column(2).to_pylist()
            for start, stop in text_groups(texts):
                sets = shingle_sets(texts[start:stop], words)
                sizes = np.array([len(s) for s in sets])
                some = np.flatnonzero(sizes)
                names = np.array([int(s.sum()) ^ int(mix(s).sum()) << 64 for s in sets], dtype=object)
                keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
                if len(some):
                    keys[some] = band_keys([sets[i] for i in some])
                ends = np.arange(len(sets) + 1, dtype=np.int32) * BANDS
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, stop - start),
                        batch.column(1).slice(start, stop - start),
                        pa.array(sizes, pa.int64()),
                        pa.array([n.to_bytes(16, "big") for n in names.tolist()], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64))),
                    ],
                    ["id", "text_key", "n", "set_key", "bands"],
                )

    return docs.mapInArrow(sign, "id long, text_key long, n long, set_key binary, bands array<long>")


def linked(sets_a: list[np.ndarray], sets_b: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sets whose intersection is `percent` of their union or more.

    Counts all intersections at once, as products of 0/1 matrices over the
    shingles that several sets share.
    """
    sizes = [np.array([len(s) for s in side]) for side in (sets_a, sets_b)]
    rows = [np.repeat(np.arange(len(side)), n) for side, n in zip((sets_a, sets_b), sizes)]
    shingles, columns = np.unique(np.concatenate([*sets_a, *sets_b]), return_inverse=True)
    left, right = columns[: len(rows[0])], columns[len(rows[0]) :]
    shared = (np.bincount(left, minlength=len(shingles)) > 0) & (np.bincount(right, minlength=len(shingles)) > 0)
    place = np.where(shared, np.cumsum(shared) - 1, -1)
    both = np.zeros((len(sets_a), len(sets_b)), dtype=np.float32)
    sides = []
    for row, column in zip(rows, (place[left], place[right])):
        order = np.argsort(column, kind="stable")
        sides.append((row[order], column[order]))
    for first in range(0, int(shared.sum()), COLUMNS):
        matrices = []
        for (row, column), side in zip(sides, (sets_a, sets_b)):
            a, b = np.searchsorted(column, [first, first + COLUMNS])
            matrix = np.zeros((len(side), COLUMNS), dtype=np.float32)
            matrix[row[a:b], column[a:b] - first] = 1
            matrices.append(matrix)
        both += matrices[0] @ matrices[1].T
    union = sizes[0][:, None] + sizes[1][None, :] - both
    return np.nonzero(100 * both >= percent * union)


def forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each node's component, for nodes 0..size-1 and links (a, b)."""
    root = np.arange(size)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compare(percent: int):
    def compare(table):
        """Links within one comparison task, at most one for each member."""
        import pyarrow as pa

        table = table.combine_chunks().sort_by([("coarse", "ascending"), ("node", "ascending")])
        coarse, node, side = (table.column(c).to_numpy() for c in ("coarse", "node", "side"))
        lists = table.column("shingles").combine_chunks()
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        cuts = np.append(np.flatnonzero(np.diff(coarse, prepend=coarse[0] - 1)), len(coarse))
        found_a, found_b = [], []
        for start, stop in zip(cuts, cuts[1:]):
            sides = [start + np.flatnonzero(side[start:stop] == s) for s in (0, 1)]
            sets = [[values[ends[i] : ends[i + 1]] for i in own] for own in sides]
            if not sets[1]:  # a block with itself
                sides[1], sets[1] = sides[0], sets[0]
            if not sets[0]:
                continue
            a, b = linked(sets[0], sets[1], percent)
            root = forest(stop - start, sides[0][a] - start, sides[1][b] - start)
            moved = np.flatnonzero(root != np.arange(stop - start))
            found_a.append(node[start + moved])
            found_b.append(node[start + root[moved]])
        empty = np.zeros(0, dtype=np.int64)
        return pa.table({"a": np.concatenate([empty, *found_a]), "b": np.concatenate([empty, *found_b])})

    return compare


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, percent: int = 80
) -> DataFrame:
    """Per row: `key`, `n_shingles`, `component_id` and `kept`.

    Documents are linked when their `words`-word shingle sets overlap by
    `percent` of their union or more; `component_id` is the smallest key that
    links lead to, and that document is `kept`. Texts without words are linked
    with nothing. Rows that repeat a key count as one document. Rows without a
    key get a null component and are kept.

    Equal sets are merged first. Band keys then form coarse groups, and all
    members of a group are compared in tasks of two blocks of bounded size, so
    one huge group spreads over many tasks and its pairs are never listed.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    rows = stored(_signatures(source, words), "signatures")
    # One node for each distinct set, named by its smallest document.
    named = rows.where("n > 0 AND id IS NOT NULL")
    first = F.min(F.struct("id", "text_key", "n", "bands"))
    sets = stored(named.groupBy("set_key").agg(first.alias("first")).select("set_key", "first.*"), "sets")

    buckets = sets.select(F.col("id").alias("node"), F.explode("bands").alias("bucket"))
    least = buckets.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    stars = buckets.join(stored(least.select("bucket", "b"), "buckets"), "bucket").select(F.col("node").alias("a"), "b")
    coarse = stored(connected_components(stars).withColumnRenamed("root", "coarse"), "coarse-groups")

    members = coarse.join(sets.select(F.col("id").alias("node"), "text_key", "n"), "node")
    sizes = members.groupBy("coarse").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("docs") / BLOCK_DOCS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = stored(sizes.select("coarse", blocks.alias("blocks")), "group-sizes")
    members = stored(members.join(sizes, "coarse"), "members")
    links = stored(_links(source, members, words, percent), "links")

    roots = stored(connected_components(links), "components")
    named_roots = sets.join(roots, sets["id"] == roots["node"], "left").select(
        "set_key", F.coalesce("root", "id").alias("component")
    )
    named_roots = stored(named_roots, "set-components")
    out = rows.select("id", "n", "set_key").join(named_roots, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")))
    out = out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))


def _links(source: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the members of each coarse group, as a forest for each task."""

    shared = source.sparkSession.sparkContext.broadcast(bit_filter(members, "text_key"))

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            known = may_hold(shared.value, batch.column(1).to_numpy().view(np.uint64))
            batch = batch.filter(pa.array(known))
            texts = batch.column(2).to_pylist()
            for start, stop in text_groups(texts):
                sets = shingle_sets(texts[start:stop], words)
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
                columns = [batch.column(i).slice(start, stop - start) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*columns, lists], ["id", "key", "shingles"])

    wanted = members.select("node", "coarse", "blocks", "text_key")
    cut_sets = source.mapInArrow(cut, "id long, key long, shingles array<long>")
    cut_sets = cut_sets.join(wanted, (F.col("key") == F.col("text_key")) & (F.col("id") == F.col("node")))
    small = members.where("blocks = 1").agg(F.count(F.lit(1)), F.sum("n")).first()
    bundles = 1 + max(small[0] // BLOCK_DOCS, (small[1] or 0) // BLOCK_SHINGLES)  # of small groups, each for one task
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = (
        cut_sets.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            "coarse",
            "shingles",
            F.least("own", "other").alias("i"),
            F.greatest("own", "other").alias("j"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
            F.when(F.col("blocks") > 1, F.col("coarse"))
            .otherwise(-1 - F.pmod(F.xxhash64("coarse"), F.lit(bundles)))
            .alias("task"),
        )
    )
    return tasks.groupBy("task", "i", "j").applyInArrow(_compare(percent), "a long, b long")
