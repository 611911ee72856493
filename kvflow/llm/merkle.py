"""A Merkle manifest of a table: one digest for each row and group, and one for everything.

The rows of a group are the leaves of a tree in which every `FANOUT` consecutive
nodes become one. The groups' top nodes are joined in the same way to the root.
Pointer jumping makes the proofs: each node holds the siblings on the way to an
ancestor, and every join of the nodes with themselves doubles that distance.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvflow.llm.common import stored

FANOUT = 8
TOP = 32  # levels from here on join the groups; no group's tree is as high
_PATH = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the texts one after the other, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: str | Column) -> Column:
    """The leaf of a row: each value is written as its UTF-8 length, ':' and the
    value, so that no two rows read alike; a null is '-'."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that `leaf` leads to with the siblings in `proof`."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in `proof`, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """`rows`, stored, with their `place` in the whole order from 0.

    Rows are sorted into ranges, so no key has to fit one task; the last of
    `order` should be unique, so that equal rows spread as well.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("serial", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("serial", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranged.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))  # a row for each range
    bases = bases.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    place = F.col("base") + F.col("serial").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.withColumn("part", part).join(F.broadcast(bases), "part").withColumn("place", place).drop("part", "base", "serial")


def _levels(nodes: DataFrame, most: int, level: int) -> list[DataFrame]:
    """The levels above `nodes` (`tree`, `place`, `n`, `node`, `hash`), the lowest first.

    `n` is the number of a tree's nodes on a level, `most` the largest of them, and
    `node` 64 times the first leaf's place plus the level. Trees that are down to
    one node end there.
    """
    out = []
    while most > 1:
        level, most = level + 1, -(-most // FANOUT)
        children = F.array_sort(F.collect_list(F.struct("place", "node", "hash")))
        runs = nodes.where("n > 1").groupBy("tree", F.expr(f"place div {FANOUT}").alias("place"))
        runs = runs.agg(F.ceil(F.first("n") / FANOUT).cast("long").alias("n"), children.alias("children"))
        first = F.expr("shiftright(children[0].node, 6)")
        nodes = stored(
            runs.select(
                "tree",
                "place",
                "n",
                (first * 64 + level).alias("node"),
                F.sha2(F.array_join("children.hash", ""), 256).alias("hash"),
                "children",
            ),
            "level",
        )
        out.append(nodes)
    return out


def _siblings(hashes: Column, at: Column) -> Column:
    """What a run's other nodes add before and after the one at `at`."""
    left, right = F.slice(hashes, F.lit(1), at), F.slice(hashes, at + 2, F.lit(FANOUT))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _links(levels: list[DataFrame], top: bool) -> DataFrame:
    """For each child in `levels`: `node`, the node `up` from it, its `subroot` where
    it is a group's top node, and the siblings in between as `path`."""
    runs = reduce(DataFrame.unionByName, levels)
    children = runs.select(F.col("node").alias("up"), F.col("children.hash").alias("hashes"), F.posexplode("children").alias("at", "child"))
    subroot = F.when(F.col("up") % 64 == TOP + 1, F.col("child.hash")) if top else F.lit(None).cast("string")
    return children.select("child.node", "up", subroot.alias("subroot"), F.array(_siblings(F.col("hashes"), F.col("at"))).alias("path"))


def _jump(links: DataFrame, height: int) -> DataFrame:
    """`links` whose `path` leads to the root, `height` levels up at most.

    In each round only nodes that lie far enough above others can be met. The
    fewer they are, the more links meet each of them, and the sooner Spark
    broadcasts them.
    """
    for turn in range(math.ceil(math.log2(max(height, 1)))):
        high = links.where((F.col("node") % 64 > 1 << turn) | F.col("subroot").isNotNull())
        high = stored(high.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("subroot").alias("on"), F.col("path").alias("more")), "ancestors")
        links = links.join(high, "up", "left").select(
            "node",
            F.coalesce("next", "up").alias("up"),
            F.coalesce("subroot", "on").alias("subroot"),
            F.concat("path", F.coalesce("more", F.array().cast(_PATH))).alias("path"),
        )
        links = stored(links, "paths")
    return links


def with_proofs(rows: DataFrame, leaf: str, order: str, group: str) -> DataFrame:
    """`rows` with their group's `subroot`, the `root` of all and the `proof` that leads there.

    `leaf` holds each row's digest. A group's leaves are ordered by `order`, then by
    `leaf`; nulls come first, and a null `group` is a group. Rows that are equal in
    all three have places of their own. `proof` lists, from the row to the root, the
    siblings before and after each node (`left`, `right`); see `folded`. Other
    columns are kept, but for any named subroot, root or proof. No rows give no rows.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("subroot", "root", "proof")])
    named = rows.select(
        F.col(group).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("hash"), F.monotonically_increasing_id().alias("row"), kept.alias("kept")
    )
    leaves = _numbered(named, F.col("tree").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("hash"), F.col("row")).drop("order", "row")
    groups = stored(leaves.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")), "groups")
    most, n_groups = groups.agg(F.max("n"), F.count(F.lit(1))).first()
    leaves = leaves.withColumnRenamed("tree", "name").join(groups, F.col("name").eqNullSafe(F.col("tree"))).select(
        F.col("first").alias("tree"), (F.col("place") - F.col("first")).alias("place"), "n", (F.col("place") * 64).alias("node"), "hash", "kept"
    )
    leaves = stored(leaves, "leaves")
    levels = _levels(leaves.drop("kept"), most or 0, 0)
    columns = ["tree", "node", "hash"]
    subroots = reduce(DataFrame.unionByName, [nodes.where("n = 1").select(columns) for nodes in [leaves, *levels]])
    tops = _numbered(subroots, F.col("tree")).select(F.lit(0).alias("tree"), "place", F.lit(n_groups).cast("long").alias("n"), "node", "hash")
    top_levels = _levels(tops, n_groups, TOP)
    root = (top_levels[-1] if top_levels else tops).select("hash").first()

    links = rows.sparkSession.createDataFrame([], f"node long, up long, subroot string, path {_PATH}")
    if levels[1:]:
        links = links.unionByName(_links(levels[1:], top=False))
    if top_levels:
        links = links.unionByName(_links(top_levels, top=True))
    links = _jump(stored(links, "links"), len(levels) + len(top_levels) - 1).drop("up")
    # A leaf takes its run's way to the root, and its own siblings before that. A group of one row is its own top node.
    runs = leaves.where("n = 1").select("node", F.lit(None).cast("array<string>").alias("hashes"))
    if levels:
        runs = runs.unionByName(levels[0].select("node", F.col("children.hash").alias("hashes")))
    runs = runs.join(links, "node", "left").withColumnRenamed("node", "run")
    at = (F.col("place") % FANOUT).cast("int")
    run = F.when(F.col("n") > 1, (F.col("tree") + F.col("place") - at) * 64 + 1).otherwise(F.col("node"))
    own = F.when(F.col("n") > 1, F.array(_siblings(F.col("hashes"), at))).otherwise(F.array().cast(_PATH))
    top = F.lit(root["hash"] if root else None).cast("string")
    return leaves.withColumn("run", run).join(runs, "run").select(
        "kept.*",
        F.coalesce("subroot", top).alias("subroot"),
        top.alias("root"),
        F.concat(own, F.coalesce("path", F.array().cast(_PATH))).alias("proof"),
    )
