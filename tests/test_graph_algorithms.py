"""Iterative and join-based graph algorithms against brute force on built graphs."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from feedscope.operators import graph as G
from feedscope.operators import iterative as I


def random_edges(seed=3, n=40, m=160):
    rng = random.Random(seed)
    ids = [f"u{i:02d}" for i in range(n)]
    edges = {(rng.choice(ids), rng.choice(ids)) for _ in range(m)}
    # A hub followed from many nodes, a self edge, and an isolated pair.
    edges |= {(i, "u00") for i in ids[5:30]} | {("u07", "u07"), ("x1", "x2")}
    return sorted(edges)


@pytest.fixture()
def edges(spark):
    return spark.createDataFrame(random_edges(), "id string, friend string")


def brute_pagerank(edges, teleport=None, d=0.85, steps=400):
    es = [(a, b) for a, b in edges if a != b]
    nodes = sorted({x for e in es for x in e} | set(teleport or ()))
    out = collections.defaultdict(list)
    for a, b in es:
        out[a].append(b)
    tel = {v: 1 / len(nodes) for v in nodes} if teleport is None else \
        {v: (1 / len(teleport) if v in teleport else 0.0) for v in nodes}
    r = dict(tel)
    for _ in range(steps):
        dang = sum(r[v] for v in nodes if not out[v])
        nr = {v: (1 - d) * tel[v] + d * dang * tel[v] for v in nodes}
        for v in nodes:
            for w in out[v]:
                nr[w] += d * r[v] / len(out[v])
        r = nr
    return r


def test_pagerank_matches_power_iteration(spark, edges):
    got = {r.id: r.rank for r in I.pagerank(edges).collect()}
    want = brute_pagerank(random_edges())
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-3


def test_pagerank_settles_in_few_steps(spark, edges, monkeypatch):
    keep, blocks = I.reliable_checkpoint, []
    monkeypatch.setattr(I, "reliable_checkpoint", lambda df: blocks.append(df) or keep(df))
    got = {r.id: r.rank for r in I.pagerank(edges).collect()}
    want = brute_pagerank(random_edges())
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-4
    # Plain power iteration takes about twice as many steps.
    assert len(blocks) <= 7


def test_personalized_pagerank(spark, edges):
    src = spark.createDataFrame([("u01",), ("u02",)], "id string")
    got = {r.id: r.score for r in I.personalized_pagerank(edges, src).collect()}
    want = {k: v for k, v in brute_pagerank(random_edges(), {"u01", "u02"}).items() if v > 0}
    assert set(got) == set(want)
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-3


def test_components(spark, edges):
    got = {r.id: r.component for r in I.connected_components(edges).collect()}
    assert got["x1"] == "x1" and got["x2"] == "x1"
    assert got["u07"] == got["u00"] == "u00"


def test_distance(spark, edges):
    src = spark.createDataFrame([("u01",)], "id string")
    got = {r.id: r.hops for r in I.follow_distance(edges, src).collect()}
    adj = collections.defaultdict(set)
    for a, b in random_edges():
        adj[a].add(b)
    dist, frontier = {"u01": 0}, ["u01"]
    while frontier:
        nxt = []
        for v in frontier:
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    nxt.append(w)
        frontier = nxt
    assert got == dist


def test_triangles(spark, edges):
    adj = collections.defaultdict(set)
    for a, b in random_edges():
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    want = collections.Counter()
    for u in adj:
        for v in adj[u]:
            for w in adj[u] & adj[v]:
                if u < v < w:
                    want.update([u, v, w])
    got = {r.id: r.triangles for r in G.triangle_counts(edges).collect()}
    assert got == dict(want)


def test_mutual_follows(spark):
    e = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "c"), ("c", "d")], "id string, friend string")
    assert [(r.a, r.b) for r in G.mutual_follows(e).collect()] == [("a", "b")]


def test_personalized_rank_keeps_isolated_targets(spark, edges):
    src = spark.createDataFrame([("u01",), ("lonely",)], "id string")
    got = {r.id: r.score for r in I.personalized_pagerank(edges, src).collect()}
    want = {k: v for k, v in brute_pagerank(random_edges() + [("lonely", "lonely")], {"u01", "lonely"}).items()
            if v > 0}
    assert set(got) == set(want)
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-3


def test_rank_reaches_a_far_account(spark):
    edges = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(45)], "id string, friend string")
    rank = I.personalized_pagerank(edges, spark.createDataFrame([("000",)], "id string"))
    assert rank.count() == 46


def test_rank_reads_the_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(friend):
        seen.add(1)
        return friend

    rows = random_edges()
    edges = spark.createDataFrame(rows, "id string, friend string").withColumn("friend", F.udf(count, "string")("friend"))
    assert I.pagerank(edges.where("friend IS NOT NULL")).count() == len({x for e in rows if e[0] != e[1] for x in e})
    # The filters may each call the function again for a row, but no step reads the edges anew.
    assert seen.value <= 2 * len(rows)


def best_matches(edges, k=5):
    """For each user the others who share most friends, from all pairs."""
    follows = collections.defaultdict(set)
    for u, f in edges:
        follows[u].add(f)
    rows = set()
    for u in follows:
        shared = sorted((-len(follows[u] & follows[v]), v) for v in follows if v != u and follows[u] & follows[v])
        rows |= {(u, v, -n, rank + 1) for rank, (n, v) in enumerate(shared[:k])}
    return rows


def test_recommendations_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(G, "BLOCK_USERS", 4)
    rng = random.Random(8)
    # Made-up users: most friends are among a few popular accounts, some among hundreds of others.
    edges = {(f"u{u:03}", f"p{min(89, int(rng.expovariate(0.08)))}") for u in range(300) for _ in range(rng.randint(0, 25))}
    edges |= {(f"u{u:03}", f"r{rng.randrange(400)}") for u in range(300) for _ in range(rng.randint(0, 12))} | {("alone", "x")}
    got = G.shared_friend_recommendations(spark.createDataFrame(sorted(edges), "id string, friend string")).collect()
    assert len(got) == len({(r.id, r["rank"]) for r in got})
    assert {tuple(r) for r in got} == best_matches(edges)


def test_recommendations_where_all_follow_the_same_accounts(spark):
    # Made-up users who follow three of eight accounts: 30,000 of them make 400 million pairs, far more than fit on a disk with their lists.
    edges = spark.range(30000).selectExpr("format_string('%05d', id) AS id", "explode(array(id % 8, (id + 1) % 8, (id + 3) % 8)) AS friend")
    got = G.shared_friend_recommendations(edges.selectExpr("id", "CAST(friend AS string) AS friend"))
    assert {tuple(r) for r in got.where("id = '00009'").collect()} == {
        ("00009", f"{1 + 8 * n:05}", 3, place + 1) for place, n in enumerate([0, 2, 3, 4, 5])}
