"""Balanced label propagation: put linked documents into the same shard, shards even."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvflow.llm.common import stored
from kvflow.operators.numbering import number_within

ROUNDS = 6
SIZE_CLASSES, STEPS = 64, 64  # moves into a shard are admitted by size class, then in hash steps
LARGE = 64  # groups of a shard's quota / LARGE nodes or more settle before smaller ones
GROUP_BLOCK = 1 << 54  # of group hashes; bounds a task that numbers groups of one size


def _lookup(values: list[int], index: Column) -> Column:
    """values[index] for a short list of numbers, one for each shard."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), index + 1)


def _moves(nodes: DataFrame, quota: int, shards: int, turn: int, least: int) -> DataFrame | None:
    """The shard that the members of split groups of `least` nodes or more move to in
    this round, or None when no group moves.

    Split groups ask for the shard that holds most of their members among those
    with room for all; whole groups keep theirs. Each shard admits large groups
    first while they fit. Ties and the order of admission change with `turn`, so
    that a group refused once isn't refused every time.
    """
    counts = nodes.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n"))
    # One vote for each shard at most, whatever the group's size.
    votes = F.collect_list(F.struct("n", F.xxhash64("group", "label", F.lit(turn)).alias("tie"), "label"))
    groups = stored(counts.groupBy("group").agg(F.sum("n").alias("rows"), votes.alias("votes")), "votes")
    whole = groups.where(F.size("votes") == 1).groupBy(F.col("votes")[0]["label"].alias("label"))
    taken = {r["label"]: r["rows"] for r in whole.agg(F.sum("rows").alias("rows")).collect()}  # a row for each shard
    room = [quota - taken.get(s, 0) for s in range(shards)]
    fits = F.filter("votes", lambda v: _lookup(room, v["label"]) >= F.col("rows"))
    size_class = F.lit(SIZE_CLASSES) - F.floor(F.log2("rows")).cast("int")
    asking = groups.where((F.size("votes") > 1) & (F.col("rows") >= least)).select(
        "group",
        "rows",
        F.array_max(fits)["label"].alias("target"),
        (size_class * STEPS + F.pmod(F.xxhash64("group", F.lit(turn)), F.lit(STEPS))).alias("step"),
    )
    asking = asking.where(F.col("target").isNotNull())
    upto = Window.partitionBy("target").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    demand = asking.groupBy("target", "step").agg(F.sum("rows").alias("rows")).withColumn("upto", F.sum("rows").over(upto))
    # At most shards * SIZE_CLASSES * STEPS rows.
    admitted = demand.where(F.col("upto") <= _lookup(room, F.col("target"))).select("target", "step")
    moves = stored(asking.join(F.broadcast(admitted), ["target", "step"]).select("group", "target"), "moves")
    return None if moves.isEmpty() else moves


def _place(nodes: DataFrame, groups: DataFrame, room: list[int]) -> DataFrame:
    """`nodes` with all members of each of `groups` (`group`, `rows`) in one shard.

    From the largest to the smallest, each group goes to the fullest shard that
    has room for it. Members of a group that no shard has room for get no label.
    """
    # Fewer sizes than the square root of twice the nodes.
    sizes = {r["rows"]: r["count"] for r in groups.groupBy("rows").count().collect()}
    if not sizes:
        return nodes
    room, spans = list(room), []
    for size in sorted(sizes, reverse=True):
        start = 0
        for shard in sorted(range(len(room)), key=room.__getitem__):
            fitting = min(sizes[size] - start, room[shard] // size)
            if fitting > 0:
                spans.append((size, start, start + fitting, shard))
                start += fitting
                room[shard] -= fitting * size
    spans = nodes.sparkSession.createDataFrame(spans, "rows long, first long, stop long, target int")
    numbered = number_within(groups.select("group", "rows"), ["rows"], "group", "number", block_size=GROUP_BLOCK)
    inside = (F.col("number") >= F.col("first")) & (F.col("number") < F.col("stop"))
    placed = numbered.join(F.broadcast(spans.withColumnRenamed("rows", "size")), (F.col("rows") == F.col("size")) & inside, "left")
    placed = stored(placed.select("group", "target", F.lit(True).alias("moves")), "placed")
    label = F.when(F.col("moves"), F.col("target")).otherwise(F.col("label")).alias("label")
    return stored(nodes.join(placed, "group", "left").select("node", "group", label), "labels")


def _place_split(nodes: DataFrame, quota: int, shards: int) -> DataFrame:
    """`nodes` with groups that are still split moved to any shard with room, and
    no shard over its quota."""
    groups = nodes.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), F.min("label").alias("label"), F.max("label").alias("last"))
    groups = stored(groups, "groups")
    whole = F.col("label") == F.col("last")
    taken = {r["label"]: r["rows"] for r in groups.where(whole).groupBy("label").agg(F.sum("rows").alias("rows")).collect()}
    over = [s for s, rows in taken.items() if rows > quota]  # all their groups are placed anew
    room = [quota - (0 if s in over else taken.get(s, 0)) for s in range(shards)]
    return _place(nodes, groups.where(~whole | F.col("label").isin(over)), room)


def propagate_labels(nodes: DataFrame, shards: int, quota: int, rounds: int = ROUNDS) -> DataFrame:
    """`nodes` (`node`, `group`) with a `label` in 0..shards-1, at most `quota` of each.

    Nodes of one group are linked with each other. Labels start from a hash of the
    node; round by round, nodes move to the shard where most of their neighbours
    are, as far as the quota allows; large groups settle first. Groups that are
    split after that go to any shard with room. The label
    is null for members of a group that no shard has room for. The group stands
    for its links, so that no pair of members is ever formed. Groups near or
    beyond the quota are first cut by a hash into parts that fit.
    """
    most = max(1, quota * 9 // 10)
    sizes = nodes.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
    sizes = stored(sizes.select("group", F.ceil(F.col("n") / most).alias("parts")), "large-groups")
    part = F.pmod(F.xxhash64("node", F.lit("part")), F.coalesce("parts", F.lit(1)))
    start = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")
    nodes = nodes.join(sizes, "group", "left").select("node", F.xxhash64("group", part).alias("group"), start.alias("label"))
    nodes = stored(nodes, "labels")
    for least in (max(2, quota // LARGE), 2):  # small groups would soon leave large ones no room
        for turn in range(rounds):
            moves = _moves(nodes, quota, shards, turn, least)
            if moves is None:
                break
            label = F.coalesce("target", "label").alias("label")
            nodes = stored(nodes.join(moves, "group", "left").select("node", "group", label), "labels")
    return _place_split(nodes, quota, shards).select("node", "label")


def balanced_shards(docs: DataFrame, key: str, text: str, shards: int = 16, rounds: int = ROUNDS) -> DataFrame:
    """Every document's `shard` and gapless `slot`, with `key`, `size` and `text_crc32`.

    Shards differ by one document at most. Documents with equal texts are
    linked and share a shard wherever the quotas allow. A null text counts as
    empty for its size (UTF-8 bytes plus 1) and checksum. Null and repeated
    keys are kept, each row with a place of its own. Linked documents follow
    `propagate_labels`; the others then fill every shard up to its quota.
    """
    raw = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("node"),
            F.col(key).alias("key"),
            (F.length(raw) + 1).cast("long").alias("size"),
            F.crc32(raw).alias("text_crc32"),
            F.md5(raw).alias("group"),
        ),
        "shard-rows",
    )
    total = rows.count()
    copied = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group")
    linked = stored(rows.join(stored(copied, "copied"), "group", "left_semi").select("node", "group"), "linked")
    labels = propagate_labels(linked, shards, total // shards, rounds)
    # Documents without a label wait in a lane of their own behind the shards' lanes.
    lane = F.coalesce("label", F.lit(shards)).alias("lane")
    lanes = stored(rows.join(labels, "node", "left").select("node", "key", "size", "text_crc32", lane), "lanes")
    # A block is one partition of the input, as the running number has it.
    placed = number_within(lanes, ["lane"], "node", "place", block_size=1 << 33)
    counts = {r["lane"]: r["count"] for r in lanes.groupBy("lane").count().collect()}  # a row for each shard
    return _fill(placed, shards, total, counts)


def _fill(placed: DataFrame, shards: int, total: int, counts: dict[int, int]) -> DataFrame:
    """Turn (`lane`, `place`) into (`shard`, `slot`) with exact quotas.

    No shard's lane exceeds its quota. Rows of the last lane take the free slots
    of all shards in order.
    """
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    own = [counts.get(s, 0) for s in range(shards)]
    free_from = [sum(quotas[:s]) - sum(own[:s]) for s in range(shards)]
    lane, place = F.col("lane"), F.col("place")
    waits = lane == shards
    # The last shard whose free slots start at or before the waiting row's number.
    taker = sum(((F.lit(start) <= place).cast("int") for start in free_from[1:]), F.lit(0))
    shard = F.when(waits, taker).otherwise(lane).cast("int")
    slot = F.when(waits, _lookup(own, taker) + place - _lookup(free_from, taker)).otherwise(place)
    return placed.select("key", "size", "text_crc32", shard.alias("shard"), slot.cast("long").alias("slot"))
