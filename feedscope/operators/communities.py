"""Communities of a follow graph by modularity.

Accounts move to the neighbouring community that raises modularity most, until
few still move. Each community then becomes one node of a smaller graph, whose
nodes move in the same way, as long as modularity rises.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import saved
from .graph import undirected_pairs
from .ranking import numbered

# Turns of a level after which the nodes that rest are the same again.
TURNS = 64


def _rests(turn: int) -> Column:
    """Whether a node keeps its community in this turn, as half of them do."""
    return F.shiftright("rests", turn % TURNS).bitwiseAND(1) == 1


def _moved(links: DataFrame, state: DataFrame, total: int, turn: int) -> DataFrame:
    """``state`` after half of the nodes, chosen by a hash, took their best community.

    ``links`` join different nodes; ``state`` has ``(node, community, degree, rests)``. Neighbours count by community
    before they meet a node's options, so an account followed from everywhere
    has one row for each community near it.
    """
    sized = state.join(state.groupBy("community").agg(F.sum("degree").alias("size")), "community")
    near = (links.where(~_rests(turn)).select("node", "other", "weight")
            .join(sized.select(F.col("node").alias("other"), "community", "size"), "other")
            .select("node", "community", "size", "weight"))
    options = (near.unionAll(sized.where(~_rests(turn)).select("node", "community", "size", F.lit(0).cast("bigint")))
               .groupBy("node", "community").agg(F.max("size").alias("size"), F.sum("weight").alias("weight")))
    own = F.col("community") == F.col("old")
    others = F.col("size") - F.when(own, F.col("degree")).otherwise(0)
    gain = F.col("weight") - F.col("degree") * (others / F.lit(float(total)))
    best = (options.join(state.select("node", F.col("community").alias("old"), "degree"), "node")
            .groupBy("node").agg(F.max_by("community", F.struct(gain, own, "community")).alias("best")))
    return (state.join(best, "node", "left")
            .select("node", F.coalesce("best", "community").alias("community"), "degree", "rests",
                    (F.col("best") != F.col("community")).alias("moved")))


def _shares(links: DataFrame, total: int) -> DataFrame:
    """``(node, modularity)``: what each node of a graph of communities adds to modularity."""
    inside = F.sum(F.when(F.col("node") == F.col("other"), F.col("weight")).otherwise(0))
    return links.groupBy("node").agg((inside / total - F.pow(F.sum("weight") / total, F.lit(2.0))).alias("modularity"))


def follow_communities(edges: DataFrame, least_gain: float = 1e-4) -> DataFrame:
    """``(id, community, members, modularity)`` for every account of the follow graph.

    Direction is ignored, and accounts that only follow themselves are left out.
    ``community`` is the smallest id in it and ``modularity`` the community's
    share: the shares of all communities add up to the modularity of the whole
    division. A level ends when two turns in a row move under one node in a
    hundred or bring no new low in the number of moves, and the search when a
    level adds less than ``least_gain``.
    The same edges always give the same communities.
    """
    edges = saved(edges.where("id IS NOT NULL AND friend IS NOT NULL AND id != friend").select("id", "friend"), "communities")
    # Numbers in the order of the ids stand for the accounts, as links go through a shuffle in every turn.
    hashes = F.transform(F.sequence(F.lit(0), F.lit(TURNS - 1)), lambda t: F.call_function("shiftleft", F.pmod(F.xxhash64("id", t), F.lit(2)), t))
    accounts = saved(numbered(edges.select("id").union(edges.select("friend")).distinct(), "id")
                     .withColumn("rests", F.aggregate(hashes, F.lit(0).cast("bigint"), lambda bits, bit: bits.bitwiseOR(bit))), "communities")
    rests = accounts.select(F.col("number").alias("node"), "rests")
    pairs = undirected_pairs(edges.join(accounts.select("id", F.col("number").alias("one")), "id")
                             .join(accounts.select(F.col("id").alias("friend"), F.col("number").alias("two")), "friend")
                             .select(F.col("one").alias("id"), F.col("two").alias("friend")))
    both = pairs.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("other")),
                                          F.struct(F.col("v").alias("node"), F.col("u").alias("other")))).alias("l"))
    links = saved(both.select("l.*", F.lit(1).cast("bigint").alias("weight")).join(rests, "node"), "communities")
    members = rests.select(F.col("node").alias("id"), F.col("node").alias("community"))
    total = links.count()
    reached = _shares(links, total).agg(F.sum("modularity")).first()[0] if total else None
    while total:
        state = links.groupBy("node").agg(F.sum("weight").alias("degree"), F.max("rests").alias("rests"))
        state = state.select("node", F.col("node").alias("community"), "degree", "rests")
        # Kept by neighbour, so that a turn shuffles the options and not the links too.
        parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        near = links.where("node != other").repartition(parts, "other").persist(StorageLevel.MEMORY_AND_DISK)
        fewest, idle, turn = None, 0, 0
        while idle < 2:
            step = saved(_moved(near, state, total, turn), "communities")
            nodes, moves = step.agg(F.count(F.lit(1)), F.count_if("moved")).first()
            idle = 0 if 100 * moves >= nodes and (fewest is None or moves < fewest) else idle + 1
            fewest = fewest if idle else moves
            state, turn = step.drop("moved"), turn + 1
        near.unpersist()
        names = state.select("node", "community")
        merged = saved(links.join(names, "node").select(F.col("community").alias("into"), F.col("other").alias("node"), "weight")
                       .join(names, "node").groupBy(F.col("into").alias("node"), F.col("community").alias("other"))
                       .agg(F.sum("weight").alias("weight")).join(rests, "node"), "communities")
        now = _shares(merged, total).agg(F.sum("modularity")).first()[0]
        if now < reached + least_gain:
            break
        members = saved(members.withColumnRenamed("community", "node").join(names, "node").select("id", "community"), "communities")
        links, reached = merged, now
    named = (members.groupBy("community").agg(F.min("id").alias("number"), F.count(F.lit(1)).alias("members"))
             .join(accounts.select("number", F.col("id").alias("name")), "number").drop("number"))
    return (members.withColumnRenamed("id", "number").join(accounts.select("number", "id"), "number").join(named, "community")
            .join(_shares(links, total or 1).withColumnRenamed("node", "community"), "community")
            .select("id", F.col("name").alias("community"), "members", "modularity"))
