"""Nearest vectors by a forest of hash prefixes.

Each tree gives every vector a string of letters; a letter is the axis, with its
sign, that a randomly turned vector points to most. The strings of a tree lie in
a sorted array, where vectors that share a prefix with a query stand together.
A search starts from the longest matches in all trees and goes up by one letter
in all of them at once until it has enough candidates, then ranks these exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvflow.llm.common import stored

TREES = 56
LETTERS = 4
LETTER_BITS = 8  # room for 128 dimensions; more are hashed by their first 128 turned axes
CANDIDATES = 0.1  # of a block; a search goes up until its trees hold so many
BLOCK_ROWS = 16_000
DIGITS = 12  # of a cosine that rank it; what lies beyond is rounding error and would break ties


def letters(vectors: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """The string of each vector, as an integer, for one tree's turns (letter, dimension, axis)."""
    out = np.zeros(len(vectors), dtype=np.uint64)
    for turn in turns:
        turned = vectors @ turn
        axis = np.abs(turned).argmax(axis=1)
        sign = turned[np.arange(len(turned)), axis] > 0
        out = out << np.uint64(LETTER_BITS) | (2 * axis + sign).astype(np.uint64)
    return out


class PrefixForest:
    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 0):
        """`vectors` are rows of length 1."""
        self.vectors = vectors
        rng = np.random.default_rng(seed)
        width = vectors.shape[1]
        axes = min(width, 1 << (LETTER_BITS - 1))
        self.turns = [
            np.stack([np.linalg.qr(rng.normal(size=(width, width)))[0][:, :axes] for _ in range(LETTERS)]).astype(np.float32)
            for _ in range(trees)
        ]
        rows = vectors.astype(np.float32)
        self.order, self.strings = [], []
        for turns in self.turns:
            own = letters(rows, turns)
            order = np.argsort(own, kind="stable")
            self.order.append(order)
            self.strings.append(own[order])

    def candidates(self, queries: np.ndarray, least: int):
        """For each query, the rows that share the longest prefix with it for which
        all trees together hold `least` rows or more, besides one row that may be
        the query itself; all rows where these are fewer than `least` / TREES."""
        rows = queries.astype(np.float32)
        own = [letters(rows, turns) for turns in self.turns]
        ranges = np.zeros((len(self.turns), len(queries), 2), dtype=np.int64)
        open_ = np.ones(len(queries), dtype=bool)
        for depth in range(LETTERS, -1, -1):
            rest = np.uint64((1 << LETTER_BITS * (LETTERS - depth)) - 1)
            for tree, strings in enumerate(self.strings):
                wanted = own[tree][open_]
                ranges[tree, open_, 0] = np.searchsorted(strings, wanted & ~rest)
                ranges[tree, open_, 1] = np.searchsorted(strings, wanted | rest, side="right")
            open_ &= (ranges[:, :, 1] - ranges[:, :, 0]).sum(axis=0) < least + len(self.turns)
            if not open_.any():
                break
        for query in range(len(queries)):
            found = np.zeros(len(self.vectors), dtype=bool)
            for order, (start, stop) in zip(self.order, ranges[:, query]):
                found[order[start:stop]] = True
            rows = np.flatnonzero(found)
            yield rows if len(rows) > least / len(self.turns) else np.arange(len(found))


def _matrix(column) -> np.ndarray:
    """The vectors of an Arrow list column, all of one length, as rows. Each is scaled by
    a power of two, which changes no cosine and keeps squares of extreme values in range."""
    flat = column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return np.ldexp(flat, -np.frexp(np.abs(flat).max(axis=1))[1][:, None])


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The best `k` rows of a block for each query: query numbers, row ids and cosines."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Equal vectors are searched once.
    _, first, group = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
    members = np.argsort(group, kind="stable")
    starts = np.append(np.searchsorted(group[members], np.arange(len(first))), len(group))
    distinct = vectors[first]
    norms = np.sqrt((distinct * distinct).sum(axis=1))
    unit = distinct / norms[:, None]
    forest = PrefixForest(unit)
    query_norms = np.sqrt((queries * queries).sum(axis=1))
    out = []
    least = max((k + 1) * TREES, int(CANDIDATES * len(unit)))
    for number, found in enumerate(forest.candidates(queries / query_norms[:, None], least)):
        # So many vectors, and the smallest ids of each, hold the result besides the query's own rows.
        own_id = query_ids[number]
        most = k + int(np.searchsorted(ids, own_id, side="right") - np.searchsorted(ids, own_id))
        if len(found) > most:
            near = unit[found] @ queries[number] / query_norms[number]
            found = found[near >= np.partition(near, -most)[-most] - 2 * 10.0**-DIGITS]
        # The exact measure, summed alike in every block so that ties stay ties.
        score = (distinct[found] * queries[number]).sum(axis=1) / (norms[found] * query_norms[number])
        near = score.round(DIGITS)
        best = np.lexsort((ids[first[found]], -near))[:most]
        rows = [
            (-r, i, s)
            for r, s, own in zip(near[best].tolist(), score[best].tolist(), found[best].tolist())
            for i in ids[members[starts[own] : starts[own + 1]][:most]].tolist()
            if i != own_id
        ]
        out += [(int(own_id), i, s) for _, i, s in sorted(rows)[:k]]
    return out


def nearest(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """`query_id, rank, vec_id, score`: the `k` rows of `vectors` found nearest to
    each row of `queries` by cosine, without the query's own id. Cosines that agree
    to DIGITS decimals are ties, which go to the smaller id.

    Vectors that are null, empty, all zero, or hold null or non-finite values
    take no part, nor do rows without an id; only vectors of equal length are
    compared. Rows that repeat an id are candidates each; repeated queries are
    answered once. Rows are dealt to blocks at random; every block of rows
    meets every block of queries in one task.
    """

    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & whole & F.exists("vector", lambda x: x != 0))

    rows, asked = stored(usable(vectors), "vectors"), stored(usable(queries).dropDuplicates(["id"]), "queries")
    row_blocks, query_blocks = 1 + rows.count() // block_rows, 1 + asked.count() // block_rows

    def deal(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Both sides need the same key types, or equal keys land in different tasks.
        dealt = table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn("width", F.size("vector"))

    def search(index, wanted):
        import pyarrow as pa

        out = []
        if len(index) and len(wanted):
            sides = [(t.column("id").to_numpy(), _matrix(t.column("vector"))) for t in (index, wanted)]
            out = search_block(*sides[0], *sides[1], k)
        names, kinds = ("query_id", "vec_id", "score"), (pa.int64(), pa.int64(), pa.float64())
        columns = zip(*out) if out else ([], [], [])
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, kinds)})

    tasks = ["width", "i", "j"]
    index = deal(rows, "i", row_blocks, "j", query_blocks).groupBy(*tasks)
    wanted = deal(asked, "j", query_blocks, "i", row_blocks).groupBy(*tasks)
    found = index.cogroup(wanted).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
