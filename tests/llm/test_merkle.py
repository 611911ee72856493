"""The Merkle manifest against a tree built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from kvflow.llm import merkle

SCHEMA = "id long, lang string, text string, root string"
COLUMNS = ("id", "lang", "text")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def tree(hashes):
    """The top node, and for each of `hashes` the siblings before and after on the way there."""
    nodes, under, proofs = list(hashes), [[i] for i in range(len(hashes))], [[] for _ in hashes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for k in under[i]:
                    proofs[k].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        under = [[k for i in run for k in under[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def expected(rows):
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0], leaf(r))) for g in langs]
    trees = [tree([leaf(r) for r in group]) for group in groups]
    root, upper = tree([top for top, _ in trees])
    return [
        (row[0], leaf(row), top, root, proof + rest)
        for group, (top, proofs), rest in zip(groups, trees, upper)
        for row, proof in zip(group, proofs)
    ]


def made_up(n, langs, seed=1):
    """Made-up rows with repeated and missing ids, nulls and a language of one row."""
    rng = random.Random(seed)
    rows = [(i if i % 9 else None, rng.choice(langs), rng.choice(["a", "Bé", "", None]), "kept apart") for i in range(1, n + 1)]
    return rows + rows[: n // 5] + [(5, "alone", "x", "")]


@pytest.mark.parametrize("rows", [made_up(150, ["en", "é", "zz", None]), made_up(600, ["en"]), made_up(0, []), made_up(30, list("abcdefghijkl"))])
def test_proofs_equal_plain_tree(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.row_digest(*COLUMNS))
    found = merkle.with_proofs(table, leaf="leaf", order="id", group="lang")
    assert found.columns == ["id", "lang", "text", "leaf", "subroot", "root", "proof"]
    got = found.withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r["folded"] == r["root"] for r in got)
    want = expected(rows)
    assert sorted(map(str, ((r["id"], r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["proof"]]) for r in got))) == sorted(map(str, want))


def test_changed_rows_do_not_lead_to_the_root(spark):
    table = spark.createDataFrame(made_up(40, ["en"]), SCHEMA).withColumn("leaf", merkle.row_digest(*COLUMNS))
    found = merkle.with_proofs(table, leaf="leaf", order="id", group="lang")
    changed = merkle.folded(merkle.row_digest("id", "lang", F.lit("changed")), F.col("proof"))
    assert found.where(changed == F.col("root")).count() == 0


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA).withColumn("leaf", merkle.row_digest(*COLUMNS))
    assert merkle.with_proofs(table, leaf="leaf", order="id", group="lang").count() == 0


def test_values_that_read_alike_differ(spark):
    row = spark.range(1).select(merkle.row_digest(F.lit("ab"), F.lit("c")).alias("x"), merkle.row_digest(F.lit("a"), F.lit("bc")).alias("y")).first()
    assert row["x"] != row["y"] and row["x"] == digest("2:ab", "1:c")
