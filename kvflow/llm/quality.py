"""Document quality by regularised quadratic discriminant analysis.

Counts over the whole text give each document a few statistics. Labelled
documents teach the mean and covariance of each class; a document's score
compares its Mahalanobis distances from both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.llm.common import text_groups
from kvflow.llm.segments import span_hashes

COUNTS = ("bytes", "words", "capitals", "digits", "marks", "symbols", "breaks", "short", "again", "distinct")
PART_CHARS = 400_000  # counted at once; small enough for the processor's cache
NEAR = 64  # words among which distinct ones are counted, so that long texts compare with short ones
POOLED, ROUND = 0.1, 0.02  # how far a class covariance moves to the common one, and to equal variances

_SPACE, _CAPITAL, _DIGIT, _MARK, _SYMBOL, _OTHER = range(6)
_KINDS = np.full(256, _OTHER, dtype=np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = _SPACE
_KINDS[65:91], _KINDS[48:58] = _CAPITAL, _DIGIT
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum()]] = _SYMBOL
_KINDS[[ord(c) for c in ".,;:'\"-()"]] = _MARK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _count_batch(texts: list[str]) -> np.ndarray:
    """A row of COUNTS for each text."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    sizes = np.array([len(b) for b in encoded])
    starts = np.cumsum(sizes + 1) - sizes - 1
    kinds = _KINDS[data]
    out = np.zeros((len(texts), len(COUNTS)))
    out[:, 0] = sizes
    for column, kind in ((2, _CAPITAL), (3, _DIGIT), (4, _MARK), (5, _SYMBOL)):
        out[:, column] = np.add.reduceat((kinds == kind).astype(np.int32), starts)
    out[:, 6] = np.add.reduceat((data == 10).astype(np.int32), starts) - 1
    edges = np.diff((kinds != _SPACE).astype(np.int8), prepend=0)
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(starts, first, side="right") - 1
    words = np.bincount(owner, minlength=len(texts))
    out[:, 1] = words
    out[:, 7] = np.bincount(owner, last - first <= 3, minlength=len(texts))
    names = span_hashes(_LOWER[data], first, last)
    same = np.append(False, (names[1:] == names[:-1]) & (owner[1:] == owner[:-1]))[: len(names)]
    out[:, 8] = np.bincount(owner, same, minlength=len(texts))
    place = np.arange(len(first)) - np.repeat(np.cumsum(words) - words, words)
    group = owner.astype(np.int64) * len(data) + place // NEAR
    order = np.lexsort((names, group))
    fresh = np.append(True, (names[order][1:] != names[order][:-1]) | (group[order][1:] != group[order][:-1]))[: len(names)]
    out[:, 9] = np.bincount(owner[order], fresh, minlength=len(texts))
    return out


def text_counts(texts: list[str | None]) -> np.ndarray:
    """A row of COUNTS for each text; a null has none of anything. Longer texts are
    counted in parts of PART_CHARS characters, which may cut a word in two."""
    parts = [(i, (t or "")[at : at + PART_CHARS]) for i, t in enumerate(texts) for at in range(0, max(len(t or ""), 1), PART_CHARS)]
    out = np.zeros((len(texts), len(COUNTS)))
    pieces = [part for _, part in parts]
    for start, stop in text_groups(pieces, PART_CHARS):
        np.add.at(out, [i for i, _ in parts[start:stop]], _count_batch(pieces[start:stop]))
    return out


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """`docs` with `text` replaced by its statistics: logarithms and square roots of
    shares, which are closer to normal than the shares."""
    others = [c for c in docs.columns if c not in (text, name)]

    def count(batches):
        import pyarrow as pa

        for batch in batches:
            rows = text_counts(batch.column(len(others)).to_pylist())
            columns = [*batch.columns[:-1], pa.array(rows.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*others, name])

    kept = docs.select(*[F.col(f"`{c}`") for c in others], text)
    schema = docs.select(*[F.col(f"`{c}`") for c in others], F.array(F.lit(0.0)).alias(name)).schema
    counted = kept.mapInArrow(count, schema)
    of = {c: F.col(name)[i] for i, c in enumerate(COUNTS)}

    def share(part: str, whole: str) -> Column:
        return F.sqrt(of[part] / F.greatest(of[whole], F.lit(1.0)))

    return counted.withColumn(
        name,
        F.array(
            F.log1p(of["words"]),
            F.log((of["bytes"] + 6) / (of["words"] + 1)),
            share("capitals", "bytes"),
            share("digits", "bytes"),
            share("marks", "bytes"),
            share("symbols", "bytes"),
            share("breaks", "words"),
            share("short", "words"),
            share("again", "words"),
            share("distinct", "words"),
        ),
    )


@dataclass
class Discriminant:
    """For each class its share of the documents, mean, and inverse Cholesky factor of the covariance."""

    shares: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """How likely each row is of the second class, from 0 to 1. The logarithm of the
        odds is divided by the number of statistics, as these depend on each other."""
        logs = []
        for share, mean, factor in zip(self.shares, self.means, self.factors):
            distance = (((statistics - mean) @ factor.T) ** 2).sum(axis=1)
            logs.append(np.log(share) + np.log(factor.diagonal()).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip((logs[0] - logs[1]) / statistics.shape[1], -700, 700)))


def train(rows: DataFrame, label: str, name: str = "statistics") -> Discriminant | None:
    """Learn from all `rows` whose `label` is 0 or 1; None unless there are some of both.

    Each class covariance is mixed with the common one and with equal variances, so
    that it can be inverted however few or alike the documents are.
    """
    first = rows.select(F.size(name)).first()
    if first is None:
        return None
    size = first[0]
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    x = [F.col(name)[i] for i in range(size)]
    sums = [F.sum(v).alias(f"s{i}") for i, v in enumerate(x)] + [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in pairs]
    found = rows.where(F.col(label).isin(0, 1)).groupBy(label).agg(F.count(F.lit(1)).alias("n"), *sums).collect()
    if len(found) < 2:
        return None
    counts, means, spreads = [], [], []
    for r in sorted(found, key=lambda r: r[label]):
        mean = np.array([r[f"s{i}"] for i in range(size)]) / r["n"]
        products = np.zeros((size, size))
        for i, j in pairs:
            products[i, j] = products[j, i] = r[f"p{i}_{j}"] / r["n"]
        counts.append(r["n"])
        means.append(mean)
        spreads.append(products - np.outer(mean, mean))
    shares = [n / sum(counts) for n in counts]
    common = sum(share * spread for share, spread in zip(shares, spreads))
    factors = []
    for spread in spreads:
        mixed = (1 - POOLED) * spread + POOLED * common
        level = max(np.trace(mixed) / size, 1e-6)
        factors.append(np.linalg.inv(np.linalg.cholesky((1 - ROUND) * mixed + ROUND * level * np.eye(size))))
    return Discriminant(shares, means, factors)


def with_scores(rows: DataFrame, model: Discriminant | None, name: str = "statistics") -> DataFrame:
    """`rows` with `score` and `predicted` (1 from a score of 0.5 on) instead of their
    statistics. Without a model every score is 0.5."""
    others = [F.col(f"`{c}`") for c in rows.columns if c not in (name, "score", "predicted")]
    if model is None:
        return rows.select(*others, F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            statistics = batch.column(batch.num_columns - 1)
            scores = shared.value.scores(statistics.flatten().to_numpy().reshape(len(batch), -1)) if len(batch) else np.zeros(0)
            columns = [*batch.columns[:-1], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "score", "predicted"])

    schema = rows.select(*others, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    return rows.select(*others, name).mapInArrow(score, schema)
