"""Iterative graph algorithms as repeated DataFrame joins.

Each step's state is written as a reliable checkpoint to the shared
checkpoint folder and then read for its convergence statistic, which keeps
the plan one step deep and makes every step restartable. Edges are
hash-partitioned by source once and cached, so each step shuffles only the
partially aggregated messages.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint, saved
from .ranking import numbered

# Steps chained lazily between two reliable checkpoints. Each step reads the
# previous state once, so the plan grows linearly within a block.
STEPS_PER_CHECKPOINT = 5


class _Steps:
    """Write state as a reliable checkpoint.

    The checkpoint replaces the plan with the written files, which keeps
    plans short and means a lost executor never recomputes earlier blocks.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        return reliable_checkpoint(df)


def _weighted_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(src, dst, w, onward)``: edges between numbered nodes, weighted 1/out-degree, by ``src``.

    ``onward`` tells whether ``dst`` has edges out of it.
    """
    numbers = nodes.select("id", "number")
    e = (edges.join(numbers.withColumnRenamed("number", "src"), "id")
         .join(numbers.select(F.col("id").alias("friend"), F.col("number").alias("dst")), "friend").select("src", "dst"))
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    return saved(e.join(outdeg, "src").join(outdeg.select(F.col("src").alias("dst"), F.lit(True).alias("onward")), "dst", "left")
                 .select("src", "dst", (1.0 / F.col("deg")).alias("w"), F.coalesce("onward", F.lit(False)).alias("onward")), "ranks")


def _products_of_changes(ys: list[str]) -> list[Column]:
    """Sums over all nodes of the products of each two steps' changes, relative to the node's largest value."""
    most = F.greatest(*[F.abs(y) for y in ys], F.lit(1e-300))
    changes = [(F.col(b) - F.col(a)) / most for a, b in pairwise(ys)]
    return [F.sum(one * other) for one, other in combinations_with_replacement(changes, 2)]


def _shares(products: list[float]) -> list[float]:
    """Shares of a block's vectors, adding to 1, whose mix changes least in a step (reduced rank extrapolation).

    It comes much closer to the limit than the last vector does.
    """
    gram = np.zeros((STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT))
    gram[np.triu_indices(STEPS_PER_CHECKPOINT)] = products
    gram += np.triu(gram, 1).T
    shares = np.linalg.solve(gram + np.eye(len(gram)) * 1e-14 * np.trace(gram), np.ones(len(gram)))
    return (shares / shares.sum()).tolist()


def _rank_walk(edges: DataFrame, teleport: DataFrame | None, damping: float,
               tol: float) -> DataFrame:
    """Stationary vector of the damped random walk on ``edges``.

    With probability ``damping`` the walk follows a uniform out-edge; otherwise,
    and always from a node without out-edges, it jumps to the teleport set
    (all nodes when ``teleport`` is None). The walk's vector is proportional
    to the solution of y = (1 - d) v + d P^T y, whose iteration needs no
    per-step dangling-mass scalar; the result is normalised to sum to 1.
    """
    edges = saved(edges.where(F.col("id") != F.col("friend")).select("id", "friend"), "ranks")
    nodes = edges.select("id").union(edges.select("friend"))
    if teleport is not None:
        # Target ids are walk states even without edges: the jump lands there.
        targets = teleport.select("id").distinct()
        nodes = nodes.union(targets)
    nodes = saved(numbered(nodes.distinct(), "id"), "ranks")
    jumps = nodes.count() if teleport is None else targets.count()
    if not jumps:
        return nodes.select("id", F.lit(0.0).alias("rank")).limit(0)
    start = F.lit((1.0 - damping) / jumps)
    base = nodes.select("number", start.alias("b")) if teleport is None else (
        nodes.join(targets.withColumn("b", start), "id", "left").select("number", F.coalesce("b", F.lit(0.0)).alias("b")))
    base = saved(base, "ranks")
    weighted = _weighted_edges(edges, nodes)
    # As many partitions as any shuffle has, so that no step shuffles the edges.
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    onward = weighted.where("onward").select("src", "dst", "w").repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)

    def step(own: DataFrame, along: DataFrame, state: DataFrame, kept: tuple = ()) -> DataFrame:
        """Every vector of ``state`` one step further, as y1, y2, ..., beside the ``kept`` columns of ``own``.

        Each step reads the previous state once (for the messages) and ``own`` for every node's own term.
        """
        ys = state.columns[1:]
        messages = (along.join(state.withColumnRenamed("number", "src"), "src").groupBy(F.col("dst").alias("number"))
                    .agg(*[F.sum(F.col(y) * F.col("w")).alias(f"m{i}") for i, y in enumerate(ys, 1)]))
        return own.join(messages, "number", "left").select(
            "number", *kept, *[(F.col("b") + damping * F.coalesce(f"m{i}", F.lit(0.0))).alias(f"y{i}") for i in range(1, len(ys) + 1)])

    steps = _Steps()
    last = f"y{STEPS_PER_CHECKPOINT}"
    own = saved(base.join(weighted.select(F.col("src").alias("number")).distinct(), "number", "left_semi")
                .withColumn("y0", F.col("b")), "ranks")
    least = 2.0
    # The damped walk converges from any start; a node k hops away is reached in step k.
    while True:
        # The vectors of all steps so far move on together, so that a node ends with its own value in each of them.
        block = own.select("number", "y0")
        for _ in range(STEPS_PER_CHECKPOINT - 1):
            block = step(own, onward, block, ("y0",))
        block = steps.keep(step(own, onward, block, ("b", "y0")))
        change, *products = block.agg(F.max(F.abs(F.col(last) - F.col("y0")) / F.greatest(last, F.lit(1e-300))),
                                      *_products_of_changes(block.columns[2:])).first()
        if change is None or change < tol * STEPS_PER_CHECKPOINT:
            break
        # Only a change halved since the last mix allows another, so plain steps finish the walk where mixing doesn't help.
        start = F.col(last)
        if change < least / 2:
            least = change
            start = sum(F.col(f"y{i}") * F.lit(share) for i, share in enumerate(_shares(products), 1))
        own = block.select("number", "b", start.alias("y0"))
    y = block.select("number", last)
    # Nodes without out-edges pass nothing on, so one last step gives them their part.
    y = saved(step(base, weighted, y), "ranks")
    total = y.agg(F.sum("y1")).first()[0] or 1.0
    onward.unpersist()
    return nodes.join(y.where(F.col("y1") > 0), "number").select("id", (F.col("y1") / F.lit(total)).alias("rank"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-5) -> DataFrame:
    """``(id, rank)`` for every node of the follow graph (self edges dropped)."""
    return _rank_walk(edges, None, damping, tol)


def personalized_pagerank(edges: DataFrame, sources: DataFrame, damping: float = 0.85,
                          tol: float = 1e-5) -> DataFrame:
    """``(id, score)`` of the walk that restarts at the ``sources`` ids."""
    return _rank_walk(edges, sources, damping, tol).withColumnRenamed("rank", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)``: weakly connected components, labelled by their smallest id.

    Alternates two steps until the links form stars around the smallest ids:
    every node links its greater neighbours to its smallest neighbour, then its
    smaller neighbours to the smallest of them. Paths shorten by a constant
    factor in each round, so a long chain takes a logarithmic number of rounds.
    A hub costs one partially aggregated minimum and a join that adaptive
    execution can split. Links with a null end are ignored.
    """
    edges = edges.select("id", "friend").where(F.col("id").isNotNull() & F.col("friend").isNotNull())
    nodes = edges.select("id").union(edges.select(F.col("friend").alias("id"))).distinct()
    links = saved(edges.where(F.col("id") != F.col("friend"))
                  .select(F.greatest("id", "friend").alias("u"), F.least("id", "friend").alias("v"))
                  .distinct(), "components")
    state = None
    while True:
        now = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == state or not now[0]:
            break
        state = now
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        links = saved(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "components")
    return (nodes.join(links.select(F.col("u").alias("id"), "v"), "id", "left")
            .select("id", F.coalesce("v", "id").alias("component")))


def follow_distance(edges: DataFrame, sources: DataFrame, max_steps: int | None = None) -> DataFrame:
    """``(id, hops)``: least number of directed follow edges from any source id.

    Runs until no new account is reached; an explicit ``max_steps`` that is
    hit raises instead of returning a partial answer.
    """
    e = edges.select(F.col("id").alias("src"), F.col("friend").alias("dst")).repartition("src") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    steps = _Steps()
    frontier = steps.keep(sources.select("id").distinct())
    levels = [frontier.select("id", F.lit(0).alias("hops"))]
    visited = frontier
    hop = 0
    while True:
        hop += 1
        if max_steps is not None and hop > max_steps:
            raise RuntimeError(f"accounts still being reached after {max_steps} steps")
        reached = (e.join(frontier.select(F.col("id").alias("src")), "src")
                   .select(F.col("dst").alias("id")).distinct()
                   .join(visited, "id", "left_anti"))
        reached = steps.keep(reached)
        if reached.isEmpty():
            break
        levels.append(reached.select("id", F.lit(hop).alias("hops")))
        visited = steps.keep(visited.union(reached))
        frontier = reached
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    e.unpersist()
    return out.select("id", F.col("hops").cast("int").alias("hops"))
