"""Conversation graph: mention edges resolved through profiles, and its PageRank."""

import collections

from feedscope.plans import archive as A


def test_mention_rank_matches_power_iteration(spark, tiny_dir):
    edges = [(r.id, r.friend) for r in A.mention_edges(spark, tiny_dir).collect()]
    assert edges and all(a != b for a, b in edges)
    got = {r.id: r.rank for r in A.mention_rank(spark, tiny_dir).collect()}
    nodes = sorted({x for e in edges for x in e})
    out = collections.defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    rank = {v: 1 / len(nodes) for v in nodes}
    for _ in range(300):
        dangling = sum(rank[v] for v in nodes if not out[v])
        nxt = {v: 0.15 / len(nodes) + 0.85 * dangling / len(nodes) for v in nodes}
        for v in nodes:
            for w in out[v]:
                nxt[w] += 0.85 * rank[v] / len(out[v])
        rank = nxt
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - rank[v]) / rank[v] for v in nodes) < 1e-3
