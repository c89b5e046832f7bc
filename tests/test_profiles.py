"""Profile-line parsing and the shared-friend recommender on hand-built exports."""

import os

import pytest

from feedscope.operators import graph as G
from feedscope.plans import graph as PG
from feedscope.sources import profiles as SP

from .conftest import duck, rows_of, sql_rows

HEADER = "id,screenName,tags,followersCount,friendsCount,lang,lastSeen,tweetId,friends"
# Made-up profile exports: quoted ids, commas inside tags, repeated and self
# friends, an empty list, a missing screen name, CRLF ends and a short line.
LINES = [
    ("users-2026-03-02-000.csv", 1, HEADER),
    ("users-2026-03-02-000.csv", 2, '1,ana,[],10,3,en,1611000000000,t1,[ "2", "10", "11" ]'),
    ("users-2026-03-02-000.csv", 3, '2,bo,[],20,3,en,1611000000000,t2,[ "10", "11", "12" ]'),
    ("users-2026-03-02-000.csv", 4, '3,cy,[],5,2,es,1611000000000,t3,[ "11", "11" ]'),
    ("users-2026-03-02-000.csv", 5, '4,di,[],0,1,en,1611000000000,t4,[ "99" ]'),
    ("users-2026-03-02-000.csv", 6, '5,ed,[],0,0,en,1611000000000,t5,[]'),
    ("users-2026-03-02-000.csv", 7, '6,,[],1,1,en,1611000000000,t6,[ "10" ]'),
    ("users-2026-03-02-000.csv", 8, '7,fay,[ "#a", "#b" ],7,1.2K,en,1611000000000,t7,[ "10" ]'),
    ("users-2026-03-02-000.csv", 9, ''),
    ("users-2026-03-05-000.csv", 1, HEADER + "\r"),
    ("users-2026-03-05-000.csv", 2, ' "8",gus,[],n/a,2,,,,[8,10]\r'),
    ("users-2026-03-05-000.csv", 3, '1,ana,[],11,4,en,1611000000001,t1,["2","10","11","13"]\r'),
    ("users-2026-03-05-000.csv", 4, '9,short,[ "x" ]'),
    ("users-2026-03-05-000.csv", 5, '\r'),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, value string")


def test_latest_names_are_those_of_the_latest_profiles(lines):
    names = {(r.id, r.screen_name) for r in SP.latest_names(lines).collect()}
    assert names == {(r.id, r.screen_name) for r in SP.latest_profiles(lines).collect()}
    assert {("1", "ana"), ("6", None), ("8", "gus"), ("9", None)} <= names


def test_edges_take_friends_from_last_group(spark, lines):
    edges = {(r.id, r.friend) for r in SP.follow_edges(lines).collect()}
    assert ("7", "10") in edges and ("7", "t7") not in edges
    assert ("8", "8") in edges and ("8", "10") in edges
    assert ("1", "13") in edges
    assert len([e for e in edges if e[0] == "3"]) == 1


def test_parse_profiles_fields(spark, lines):
    rows = {(r.file_name, r.line_no): r for r in SP.parse_profiles(lines).collect()}
    assert len(rows) == 10
    fay = rows[("users-2026-03-02-000.csv", 8)]
    assert fay.tags == ["#a", "#b"] and fay.friends == ["10"] and fay.friends_count is None
    gus = rows[("users-2026-03-05-000.csv", 2)]
    assert gus.id == "8" and gus.followers_count is None and gus.lang is None and gus.friends == ["8", "10"]
    short = rows[("users-2026-03-05-000.csv", 4)]
    assert short.id == "9" and short.screen_name is None and short.friends is None
    assert rows[("users-2026-03-02-000.csv", 7)].screen_name is None


def test_latest_profiles_take_latest_export(spark, lines):
    got = {r.id: r for r in SP.latest_profiles(lines).collect()}
    assert got["1"].followers_count == 11 and got["1"].friend_ids == 4
    assert got["1"].file_name == "users-2026-03-05-000.csv"


def test_recommender_scores_distinct_real_overlap(spark, lines):
    got = {r.id: r.n for r in G.recommend_by_shared_friends(SP.line_friends(lines), "ana").collect()}
    assert got == {"2": 2, "3": 1, "7": 1, "8": 1}


def test_recommender_requires_target(spark, lines):
    with pytest.raises(ValueError):
        G.recommend_by_shared_friends(SP.line_friends(lines), "")


def test_unknown_target_gives_no_rows(spark, lines):
    assert G.recommend_by_shared_friends(SP.line_friends(lines), "nobody").count() == 0


def test_profile_file_health(spark, lines):
    from feedscope.operators.profiles import profile_file_health
    got = {r.file_name: r for r in profile_file_health(lines).collect()}
    second = got["users-2026-03-05-000.csv"]
    assert (second.lines, second.headers, second.blank, second.data) == (5, 1, 1, 3)
    assert second.quoted_ids == 1 and second.bad_followers == 1 and second.crlf == 4


def test_follow_changes(spark, lines):
    from feedscope.operators.profiles import follow_changes
    got = {(r.id, r.friend, r.change, r.export_date) for r in follow_changes(lines).collect()}
    assert got == {("1", "13", "added", "2026-03-05")}


GRAPH_SQL = ["read_follow_edges", "follower_recommender", "mutual_follows", "top_followed_accounts",
             "friends_of_friends", "follow_degree_distribution", "jaccard_similar_users", "triangle_counts",
             "read_user_profiles", "latest_profiles", "profile_file_health", "follower_count_audit",
             "follow_changes", "follow_components", "profile_history", "shared_friend_pairs",
             "all_user_recommendations"]


@pytest.mark.parametrize("name", GRAPH_SQL)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_graph_jobs_match_reference_sql(spark, data_root, name, sf):
    d = os.path.join(data_root, sf)
    got = rows_of(getattr(PG, name)(spark, d))
    assert got == sql_rows(duck(d), getattr(PG, name.upper() + "_SQL"))
    assert got


# Made-up lines with missing, unclosed and nested brackets.
ODD_SHAPES = ["a,b,[x],1,2,c,3,t,[y, z]", "a,b,c", "a,[x,y", "a,b,[x]", "a,[x],[y],[z]", "[",
              "a,b,[x],1,2,c,3,t,[y", "a,b,[x[y],1,2,c,3,t,[z]w", "", "a,b,]x[,1,[2]"]


def test_string_cuts_equal_regex_cuts(spark):
    from pyspark.sql import functions as F

    from feedscope.functions import profile as P
    df = spark.createDataFrame([(s,) for s in ODD_SHAPES], "line string")
    line = F.col("line")
    two = F.regexp_replace(line, P._TWO_GROUPS, f"$1{P._TAGS_MARK}$2{P._FRIENDS_MARK}$3")
    one = F.regexp_replace(line, P._ONE_GROUP, f"$1{P._TAGS_MARK}")
    ref = F.split(F.when(line.rlike(P._TWO_GROUPS), two).otherwise(one), ",", -1)
    rows = df.select((P.masked_fields(line) == ref).alias("m"),
                     (P.last_group_body(line) == F.regexp_extract(line, P._LAST_GROUP_ITEMS, 1)).alias("b"),
                     (P.first_group_body(line) == F.regexp_extract(line, P._FIRST_GROUP_ITEMS, 1)).alias("f")
                     ).collect()
    assert all(r.m and r.b and r.f for r in rows)
