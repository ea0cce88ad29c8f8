"""Sharding by balanced label propagation.

Every row starts in a shard picked by hash. In each round, linked rows that would
have more neighbours in another shard ask to move there; how many may go from one
shard to another is a quota made of the moves the other way (which even out) and
the room left in the target. A last exact pass moves surplus rows, unlinked ones
first, so that shard sizes differ by one row at most.

All of it is joins and grouped aggregations over ids; no text takes part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.common import cut, unused

BUCKET_ROWS = 5_000
BRANCHES = 64


def links_between_equals(nodes: DataFrame, *keys: str) -> DataFrame:
    """Links ``a``-``b`` that tie all ``node`` rows with equal ``keys`` together.

    A group is dealt to ``BRANCHES`` by hash. Each row is linked to the smallest node of
    its branch, and those are linked to the smallest of the group: n rows have n - 1
    links, and no node of a large group has more than a small share of them. Rows with a
    null key have no links.
    """
    branch = unused("branch", nodes)
    dealt = nodes.select("node", *keys, F.pmod(F.xxhash64("node"), F.lit(BRANCHES)).alias(branch))
    heads = dealt.groupBy(*keys, branch).agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n"))
    tops = heads.groupBy(*keys).agg(F.min("b").alias("top"), F.count(F.lit(1)).alias("heads")).where("heads > 1")
    within = dealt.join(heads.where("n > 1"), [*keys, branch]).where("node <> b").select(F.col("node").alias("a"), "b")
    between = heads.join(tops, list(keys)).where("b <> top").select(F.col("b").alias("a"), F.col("top").alias("b"))
    return within.unionByName(between)


def _start(shards: int) -> Column:
    return F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")


def propagate(nodes: DataFrame, links: DataFrame, shards: int, rounds: int = 6, slack: float = 0.5) -> DataFrame:
    """``node``, ``shard`` and ``linked`` for every row of ``nodes`` after ``rounds`` of propagation.

    ``slack`` is how far a shard may outgrow the mean while rows move; ``even_out`` then
    moves unlinked rows first. Two rounds of three listen to smaller neighbours only and
    the third to larger ones, so two linked rows never swap places for ever.
    """
    both = cut(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    ends = both.select(F.col("a").alias("node")).distinct()
    labels = cut(ends.withColumn("shard", _start(shards)))
    alone = nodes.select("node").join(ends, "node", "left_anti").withColumn("shard", _start(shards))
    alone_sizes = cut(alone.groupBy("shard").agg(F.count(F.lit(1)).alias("n")))
    room = nodes.count() / shards * (1 + slack)

    for turn in range(rounds):
        votes = (
            both.where("b > a" if turn % 3 == 2 else "b < a")
            .join(labels.select(F.col("node").alias("b"), F.col("shard").alias("to")), "b")
            .groupBy(F.col("a").alias("node"), "to").agg(F.count(F.lit(1)).alias("n"))
        )
        wishes = (
            votes.join(labels, "node").groupBy("node", "shard")
            .agg(
                F.max(F.struct("n", -F.col("to"))).alias("best"),
                F.max(F.when(F.col("to") == F.col("shard"), F.col("n")).otherwise(0)).alias("here"),
            )
            .where(F.col("best.n") > F.col("here"))
            .select("node", "shard", (-F.col("best.col2")).cast("int").alias("to"))
        )
        wishes = cut(wishes)
        sizes = (
            alone_sizes.unionByName(labels.groupBy("shard").agg(F.count(F.lit(1)).alias("n")))
            .groupBy(F.col("shard").alias("to")).agg(F.sum("n").alias("size"))
        )
        moves = wishes.groupBy("shard", "to").agg(F.count(F.lit(1)).alias("m"))
        back = moves.select(F.col("to").alias("shard"), F.col("shard").alias("to"), F.col("m").alias("m_back"))
        even = F.least("m", F.coalesce("m_back", F.lit(0)))
        into = Window.partitionBy("to")
        free = F.greatest(F.lit(0.0), F.lit(room) - F.coalesce("size", F.lit(0)))
        quotas = (
            moves.join(back, ["shard", "to"], "left").join(sizes, "to", "left")
            .withColumn("more", F.col("m") - even)
            .withColumn("open", F.least(F.lit(1.0), free / F.greatest(F.sum("more").over(into), F.lit(1))))
            .select("shard", "to", ((even + F.col("more") * F.col("open")) / F.col("m")).alias("share"))
        )
        draw = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        # At most shards x shards quotas, so this side always fits a broadcast.
        moved = wishes.join(F.broadcast(quotas), ["shard", "to"]).where(draw < F.col("share")).select("node", "to")
        labels = cut(
            labels.join(moved, "node", "left").select("node", F.coalesce("to", "shard").alias("shard"))
        )
    return labels.withColumn("linked", F.lit(True)).unionByName(alone.withColumn("linked", F.lit(False)))


def even_out(placed: DataFrame, shards: int) -> DataFrame:
    """Final ``shard`` and ``slot`` of every ``node``: sizes at most one row apart, slots gapless from 0.

    Rows keep their shard up to its exact size, linked rows first; the surplus fills
    the other shards' free slots in order. Ranks come from row numbers in small hash
    buckets plus running bucket totals, so no task sorts a whole shard.
    """
    total = placed.count()
    buckets = max(1, -(-total // (shards * BUCKET_ROWS)))
    keys = ["shard", "alone", "bucket"]
    rows = placed.select(
        "node", "shard", (~F.col("linked")).alias("alone"),
        F.pmod(F.xxhash64("node", F.lit("bucket")), F.lit(buckets)).alias("bucket"),
    )
    before = Window.partitionBy("shard").orderBy("alone", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    )
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("node")) - 1)
    ranked = ranked.join(starts, keys).select("node", "shard", (F.col("first") + F.col("rank")).alias("rank"))

    have = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = [total // shards + (s < total % shards) for s in range(shards)]
    over, free, taken = [], [], [0, 0]
    for s in range(shards):
        over.append(taken[0])
        free.append(taken[1])
        taken[0] += max(0, have.get(s, 0) - wanted[s])
        taken[1] += max(0, wanted[s] - have.get(s, 0))

    def lookup(values: list[int], at: Column) -> Column:
        return F.get(F.lit(values), at)

    spare = ranked.withColumn("size", lookup(wanted, F.col("shard")))
    stays = spare.where("rank < size").select("node", "shard", F.col("rank").cast("bigint").alias("slot"))
    nth = lookup(over, F.col("shard")) + F.col("rank") - F.col("size")
    target = F.size(F.filter(F.lit(free), lambda start: start <= F.col("nth"))) - 1
    goes = (
        spare.where("rank >= size").select("node", nth.alias("nth")).withColumn("shard", target)
        .select(
            "node", "shard",
            (lookup([have.get(s, 0) for s in range(shards)], F.col("shard")) + F.col("nth")
             - lookup(free, F.col("shard"))).cast("bigint").alias("slot"),
        )
    )
    return stays.unionByName(goes)
