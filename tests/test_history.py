"""Profile versions and follower counts over dated exports."""

import datetime as dt
import random

from feedscope.operators import graph as G
from feedscope.operators import history as H

HEADER = "id,screenName,tags,followersCount,friendsCount,lang,lastSeen,tweetId,friends"
LINES = "file_name string, line_no int, value string"


def export(day, *users, part=0):
    """Lines of a made-up export file; a user is (id, screen name, language, followers)."""
    name = f"users-2026-03-{day:02}-{part:03}.csv"
    rows = [HEADER] + [f'{i},{screen},[],{followers},1,{lang},0,1,[ "9" ]' for i, screen, lang, followers in users] + [""]
    return [(name, n, line) for n, line in enumerate(rows, 1)]


EXPORTS = [
    export(1, ("1", "Ann", "en", 10), ("2", "bob", "en", "1.2K"), ("3", "", "", 5)),
    export(2, ("1", "Ann", "en", 20), ("1", "Anna", "en", 30), ("2", "Bob", "en", 7)),
    export(3, ("1", "Anna", "en", 40), ("3", "", "", 6)) + export(3, ("1", "Ann", "en", 50), part=1),
    export(5, ("2", "Bob", "", 0), ("4", "new", "de", 1)),
]
DAY = {n: dt.date(2026, 3, n) for n in range(1, 8)}
WANT = {("1", "Ann", "en", DAY[1], DAY[2]), ("1", "Anna", "en", DAY[2], DAY[3]), ("1", "Ann", "en", DAY[3], None),
        ("2", "bob", "en", DAY[1], DAY[2]), ("2", "Bob", "en", DAY[2], DAY[5]), ("2", "Bob", None, DAY[5], None),
        ("3", None, None, DAY[1], None), ("4", "new", "de", DAY[5], None)}


def test_exports_one_by_one_equal_all_at_once(spark, work):
    everything = [row for rows in EXPORTS for row in rows]
    for k, steps in enumerate(([everything], EXPORTS, [everything[:10], everything, everything])):
        for rows in steps:
            H.add_exports(spark.createDataFrame(rows, LINES), f"{work}/{k}")
        got = [tuple(r) for r in H.read_history(spark, f"{work}/{k}").collect()]
        assert len(got) == len(WANT) and set(got) == WANT


def test_history_of_nothing(spark, work):
    H.add_exports(spark.createDataFrame([], LINES), work)
    assert H.read_history(spark, f"{work}/none").count() == 0


def test_followers_when_posted(spark):
    posts = [("a", "1", 1, 100), ("b", "1", 2, 60), ("b", "1", 3, 90), ("c", "1", 7, 50), ("d", "2", 1, 5), ("e", "2", 6, 5),
             ("f", "3", 4, None), ("g", None, 4, 1), ("h", "1", None, 1), ("i", "4", 4, 1)]
    table = spark.createDataFrame([(i, a, d and dt.datetime(2026, 3, d, 23, 59), n) for i, a, d, n in posts],
                                  "id string, author_id string, created_at timestamp, like_count bigint")
    want = {"a": (10, 10.0), "b": (30, 3.0), "c": (50, 1.0), "d": (None, None), "e": (0, None), "f": (6, None),
            "g": (None, None), "h": (None, None), "i": (None, None)}
    for through in (3, 4):
        lines = spark.createDataFrame([row for rows in EXPORTS[:through] for row in rows], LINES)
        got = {r.id: (r.followers_count, r.likes_per_follower) for r in H.engagement_rates(table, lines).collect()}
        # The last export changes only the post made after it.
        assert got == want | ({"e": (7, 5 / 7)} if through == 3 else {})


def test_links_passed_on_along_follows(spark):
    shares = spark.createDataFrame([("u", "x", 1), ("v", "x", 2), ("w", "x", 2), ("u", "y", 5), ("v", "y", 5), ("w", "y", 9)],
                                   "author_id string, url string, at int")
    edges = spark.createDataFrame([("v", "u"), ("w", "u"), ("w", "v"), ("u", "v"), ("u", "u"), ("z", "u")], "id string, friend string")
    got = [tuple(r) for r in G.link_influence(shares, edges).collect()]
    assert got == [("u", 3, 2, 2), ("v", 1, 1, 1)]


def test_pairs_with_few_friends_in_common(spark):
    friends = {"a": "pqrs", "b": "qrst", "c": "rs", "d": "pqrst", "e": "xyz", "f": "xy"}
    edges = spark.createDataFrame([(i, f) for i, fs in friends.items() for f in fs], "id string, friend string")
    for least in (1, 2, 3, 4):
        want = {(a, b, n) for a in friends for b in friends if a < b and (n := len({*friends[a]} & {*friends[b]})) >= least}
        assert {tuple(r) for r in G.shared_friend_pairs(edges, least).collect()} == want


def test_pairs_follow_popular_and_other_accounts(spark):
    rng = random.Random(8)
    friends = {f"u{i}": {f"f{int(90 * rng.random() ** 2)}" for _ in range(rng.randrange(1, 40))} for i in range(70)}
    edges = spark.createDataFrame([(i, f) for i, fs in friends.items() for f in fs], "id string, friend string")
    want = {(a, b, n) for a in friends for b in friends if a < b and (n := len(friends[a] & friends[b])) >= 6}
    for popular in (0, 10, 70):
        pairs = G.shared_friend_pairs(edges, 6, popular)
        assert sorted(map(tuple, pairs.collect())) == sorted(want)
    # A pair is written where it was found: the plan joins users once and sums up no pairs.
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "Aggregate" not in plan


def test_best_matches_of_every_user(spark):
    rng = random.Random(5)
    for users, accounts, k in ((60, 12, 5), (40, 300, 3), (80, 40, 1)):
        # A few accounts are followed by nearly everyone.
        friends = {f"u{i}": {f"f{int(accounts * rng.random() ** 3)}" for _ in range(rng.randrange(1, 40))} for i in range(users)}
        edges = spark.createDataFrame([(i, f) for i, fs in friends.items() for f in fs], "id string, friend string")
        want = set()
        for a in friends:
            order = sorted((-len(friends[a] & friends[b]), b) for b in friends if a != b and friends[a] & friends[b])
            want |= {(a, b, -n, rank) for rank, (n, b) in enumerate(order[:k], 1)}
        assert {tuple(r) for r in G.shared_friend_recommendations(edges, k).collect()} == want
