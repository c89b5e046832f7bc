"""Near-duplicate grouping and learned recommendations."""

import random

from pyspark.sql import functions as F

from feedscope.operators.similarity import als_recommendations, dense_index, near_duplicate_groups

# Made-up posts: two templates with small edits, and unrelated texts.
TEMPLATE_A = "big sale today on all garden tools and outdoor furniture visit our shop now"
TEMPLATE_B = "the council meeting about the new bridge was moved to next thursday evening"


def test_near_copies_group_together(spark):
    rows = [(f"a{i}", TEMPLATE_A.replace("today", f"today {i}%") + f" https://x.example/{i}") for i in range(6)]
    rows += [(f"b{i}", TEMPLATE_B + (" please share" if i % 2 else "")) for i in range(4)]
    rows += [(f"c{i}", " ".join(random.Random(i).sample(TEMPLATE_A.split() + TEMPLATE_B.split(), 10)))
             for i in range(5)]
    rows += [("d0", None), ("d1", "")]
    df = spark.createDataFrame(rows, "id string, text string")
    groups = {r.id: r.group_id for r in near_duplicate_groups(df).collect()}
    assert {groups.get(f"a{i}") for i in range(6)} == {"a0"}
    assert {groups.get(f"b{i}") for i in range(4)} == {"b0"}
    assert not any(k.startswith("d") for k in groups)


def test_dense_index_is_a_bijection(spark):
    ids = spark.createDataFrame([(f"u{i % 50}",) for i in range(300)], "id string").repartition(7)
    idx = sorted(r.idx for r in dense_index(ids).collect())
    assert idx == list(range(50))


def test_als_beats_random_on_held_out_follows(spark):
    rng = random.Random(5)
    # Made-up graph with two communities: users follow mostly inside their own.
    edges = set()
    for u in range(60):
        side = u % 2
        for _ in range(12):
            v = rng.randrange(0, 40) * 2 + (side if rng.random() < 0.9 else 1 - side)
            edges.add((f"u{u}", f"a{v}"))
    edges = sorted(edges)
    rng.shuffle(edges)
    held = edges[: len(edges) // 5]
    train = spark.createDataFrame(edges[len(edges) // 5:], "id string, friend string")
    recs = als_recommendations(train, train.select("id"), k=10).collect()
    got = {(r.id, r.candidate) for r in recs}
    assert not got & set(edges[len(edges) // 5:])
    assert max(r.rank for r in recs) == 10
    hits = sum(1 for e in held if e in got)
    # Expected hits of ten random picks among each user's unfollowed accounts.
    catalogue = {f for _, f in edges}
    train_deg = {}
    for u, _ in edges[len(edges) // 5:]:
        train_deg[u] = train_deg.get(u, 0) + 1
    held_by_user = {}
    for u, _ in held:
        held_by_user[u] = held_by_user.get(u, 0) + 1
    chance = sum(10 * h / (len(catalogue) - train_deg.get(u, 0)) for u, h in held_by_user.items())
    assert hits > 1.5 * chance


def test_similar_friend_sets_against_brute_force(spark):
    import itertools

    from feedscope.operators.similarity import similar_friend_sets
    rng = random.Random(11)
    accounts = [f"f{i}" for i in range(300)]
    sets = {}
    # Made-up users: clusters of near copies of a base set, exact copies,
    # random users, and users below the five-friend minimum.
    for c in range(6):
        base = set(rng.sample(accounts, 20))
        for m in range(5):
            s = set(base)
            for _ in range(m):
                s.discard(rng.choice(sorted(s)))
                s.add(rng.choice(accounts))
            sets[f"c{c}m{m}"] = s
    sets["dup1"] = set(sets["c0m0"])
    sets["dup2"] = set(sets["c0m0"])
    for r in range(30):
        sets[f"r{r}"] = set(rng.sample(accounts, rng.randint(5, 40)))
    sets["tiny"] = {"f1", "f2", "f3"}
    edges = spark.createDataFrame([(u, f) for u, fs in sets.items() for f in sorted(fs)], "id string, friend string")
    got = {(r.a, r.b): r.estimate for r in similar_friend_sets(edges).collect()}
    truth = {}
    for a, b in itertools.combinations(sorted(u for u in sets if len(sets[u]) >= 5), 2):
        truth[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    high = [p for p, j in truth.items() if j >= 0.6]
    assert high
    assert sum(p in got for p in high) >= 0.9 * len(high)
    for p, est in got.items():
        assert truth[p] >= 0.4
        assert abs(est - truth[p]) <= 0.1
    assert got[("dup1", "dup2")] == 1.0
    assert not any("tiny" in p for p in got)


def test_only_similar_texts_group(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    # Made-up posts: windows that move on by five words, and a family in which each text adds words to the one before.
    rows = [(f"w{i}", " ".join(words[5 * i:5 * i + 20])) for i in range(12)]
    rows += [(f"x{i:02}", " ".join(words[1000:1030 + 3 * i])) for i in range(30)]
    for f in range(20):
        base = words[1500 + 60 * f:1560 + 60 * f]
        rows += [(f"y{f:02}{m}", " ".join(base[:-1] + [rng.choice(words)])) for m in range(8)]
    got = {r.id: (r.group_id, r.group_size) for r in near_duplicate_groups(spark.createDataFrame(rows, "id string, text string")).collect()}

    shingles = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    group = {i: i for i, _ in rows}
    for a in shingles:
        for b in shingles:
            if a < b and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    sizes = [*group.values()]
    assert got == {i: (g, sizes.count(g)) for i, g in group.items() if sizes.count(g) > 1}
    assert got["x29"] == ("x00", 30) and "w0" not in got


def test_als_reads_the_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(friend):
        seen.add(1)
        return friend

    # Made-up graph: each user follows seven of thirty accounts.
    rows = [(f"u{u}", f"a{(u * u + 3 * n) % 30}") for u in range(40) for n in range(7)]
    edges = spark.createDataFrame(rows, "id string, friend string").withColumn("friend", F.udf(count, "string")("friend"))
    recs = als_recommendations(edges, spark.createDataFrame([("u1",)], "id string"), k=3)
    assert recs.count() == 3
    # The filter may call the function again for a row, but no step reads the edges anew.
    assert seen.value <= 2 * len(rows)
