"""Communities of built graphs, and the modularity reported for them."""

import random
from collections import Counter

from feedscope.operators import communities
from feedscope.operators.communities import follow_communities


def modularity(edges, group):
    """Modularity by its definition, over all pairs of accounts."""
    links = {frozenset(e) for e in edges if e[0] != e[1]}
    degree = Counter(x for link in links for x in link)
    m = len(links)
    return sum((frozenset((a, b)) in links) - degree[a] * degree[b] / (2 * m)
               for a in degree for b in degree if group[a] == group[b]) / (2 * m)


def test_planted_communities(spark):
    rng = random.Random(9)
    # Made-up accounts: five circles of 24 who mostly follow each other, and one account that half of all follow.
    ids = [f"{c}{i:02}" for c in "abcde" for i in range(24)]
    edges = {(u, rng.choice([v for v in ids if v[0] == u[0]]) if rng.random() < 0.85 else rng.choice(ids)) for u in ids for _ in range(9)}
    edges |= {(u, "hub") for u in ids[::2]} | {("alone", "alone")}
    frame = spark.createDataFrame(sorted(edges), "id string, friend string")
    rows = follow_communities(frame).collect()
    group = {r.id: r.community for r in rows}
    assert set(group) == {*ids, "hub"} and len(rows) == len(group)
    for circle in "abcde":
        most = Counter(group[i] for i in ids if i[0] == circle).most_common(1)[0]
        assert most[1] >= 22 and most[0] == min(i for i, g in group.items() if g == most[0])
    assert len(set(group.values())) == 5
    sizes = Counter(group.values())
    assert all(r.members == sizes[r.community] for r in rows)
    assert abs(sum({r.community: r.modularity for r in rows}.values()) - modularity(edges, group)) < 1e-9
    assert {r.id: r.community for r in follow_communities(frame.repartition(5)).collect()} == group


def test_no_links(spark):
    rows = [("a", "a"), (None, "b"), ("c", None)]
    assert follow_communities(spark.createDataFrame(rows, "id string, friend string")).count() == 0


def test_turns_move_numbers_and_not_ids(spark, monkeypatch):
    turns = []

    def saved(df, job, keep=communities.saved):
        if "moved" in df.columns:
            turns.append((dict(df.dtypes), df._jdf.queryExecution().optimizedPlan().toString()))
        return keep(df, job)

    monkeypatch.setattr(communities, "saved", saved)
    edges = [(f"{c}{i}", f"{c}{j}") for c in "ab" for i in range(5) for j in range(i)] + [("a0", "b0")]
    assert follow_communities(spark.createDataFrame(edges, "id string, friend string")).count() == 10
    # Links stay where they are kept: a turn reads them from there.
    assert turns and all("string" not in types.values() and "InMemoryRelation" in plan for types, plan in turns)
