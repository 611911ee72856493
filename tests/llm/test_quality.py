"""The quality discriminant: its counts, its densities and what it learns."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from kvflow.llm import quality
from tests.llm.brute import documents

WORDS = ["ma", "lo", "tire", "suka", "vone", "renalo"]


def made_up_labels(n=400, seed=2):
    """Made-up documents of plain sentences (1), and shouted or repeating ones (0)."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randint(5, 80))
        if i % 4:
            rows.append((i, " ".join(words) + ".", 1))
        else:
            rows.append((i, " ".join(w.upper() + "!!" for w in words) if i % 8 else " ".join(words[:2] * 30), 0))
    return rows


def plain_counts(text):
    text = text or ""
    words = [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))]
    windows = [words[i : i + quality.NEAR] for i in range(0, len(words), quality.NEAR)]
    marks = ".,;:'\"-()"
    return [
        len(text.encode()),
        len(words),
        len(re.findall("[A-Z]", text)),
        len(re.findall("[0-9]", text)),
        sum(text.count(c) for c in marks),
        sum(33 <= ord(c) < 127 and not c.isalnum() and c not in marks for c in text),
        text.count("\n"),
        sum(len(w) <= 3 for w in words),
        sum(a == b for a, b in zip(words, words[1:])),
        sum(len(set(w)) for w in windows),
    ]


def test_counts_equal_plain_python():
    texts = [t for _, t in documents()]
    assert quality.text_counts(texts).tolist() == [plain_counts(t) for t in texts]


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "Ma lo 12, ti!\n" * 500
    whole = quality.text_counts([text, None])
    monkeypatch.setattr(quality, "PART_CHARS", 1400)
    parts = quality.text_counts([text, None])
    assert (parts[:, :9] == whole[:, :9]).all() and whole[1].sum() == 0


def test_learns_from_labels_and_scores_others(spark):
    rows = made_up_labels()
    docs = quality.with_statistics(spark.createDataFrame(rows, "id long, text string, label int"))
    model = quality.train(docs.where("id % 3 <> 1"), "label")
    found = quality.with_scores(docs.where("id % 3 = 1"), model).collect()
    assert len(found) == sum(i % 3 == 1 for i, _, _ in rows)
    assert sum(r["predicted"] == r["label"] for r in found) > 0.97 * len(found)
    assert all(0 <= r["score"] <= 1 and (r["score"] >= 0.5) == r["predicted"] for r in found)


def test_scores_are_gaussian_log_odds():
    rng = np.random.default_rng(0)
    means, spreads = rng.normal(size=(2, 3)), [np.diag([1.0, 2, 3]), np.eye(3) + 0.3]
    model = quality.Discriminant([0.25, 0.75], list(means), [np.linalg.inv(np.linalg.cholesky(s)) for s in spreads])
    x = rng.normal(size=(20, 3))
    logs = [
        np.log(p) - 0.5 * np.log(np.linalg.det(s)) - 0.5 * np.einsum("ij,jk,ik->i", x - m, np.linalg.inv(s), x - m)
        for p, m, s in zip([0.25, 0.75], means, spreads)
    ]
    assert np.allclose(model.scores(x), 1 / (1 + np.exp((logs[0] - logs[1]) / 3)))


def test_odd_rows(spark):
    """Null and empty texts get a score; other columns are kept; without labels of both classes every score is 0.5."""
    table = spark.createDataFrame([(1, None, 1, "a"), (2, "", 1, None), (None, "x" * 3000, 1, "c")], "id long, text string, label int, score string")
    docs = quality.with_statistics(table)
    assert quality.train(docs, "label") is None and quality.train(docs.limit(0), "label") is None
    assert {tuple(r) for r in quality.with_scores(docs, None).collect()} == {(1, 1, 0.5, 1), (2, 1, 0.5, 1), (None, 1, 0.5, 1)}
    taught = quality.train(docs.withColumn("label", F.coalesce("id", F.lit(0)).cast("int") % 2), "label")
    assert all(0 <= r["score"] <= 1 for r in quality.with_scores(docs, taught).collect())
