"""Batch jobs over the raw profile exports (``profile_lines``): parsed
profiles, the follow graph and recommendations built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.similarity import als_recommendations, similar_friend_sets
from ..operators import communities as C
from ..operators import graph as G
from ..operators import history as H
from ..operators import iterative as I
from ..operators import profiles as PR
from ..sources import profiles as SP
from ..session import work_dir
from ..sources.tables import read_table, with_parallelism

DEFAULT_TARGET = "Harbor_Daily"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_parallelism(read_table(spark, data_dir, "profile_lines"))


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.follow_edges(_lines(spark, data_dir))


def _targets(spark: SparkSession, data_dir: str, screen_name: str) -> DataFrame:
    return G.target_ids(SP.line_friends(_lines(spark, data_dir)), screen_name)


def read_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed profile row per data line, with tags and friends as lists."""
    return SP.parse_profiles(_lines(spark, data_dir))


def read_follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed follow edges ``(id, friend)``."""
    return edges(spark, data_dir)


def latest_profiles(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current row per user from its latest export line, written as a table by id.

    The table goes to ``table_dir`` or a fresh work folder; a rerun on the same
    exports overwrites it with the same rows.
    """
    out = table_dir or work_dir(spark, "latest-profiles")
    (SP.latest_profiles(_lines(spark, data_dir)).repartition("id").sortWithinPartitions("id")
     .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


def follower_recommender(spark: SparkSession, data_dir: str, screen_name: str = DEFAULT_TARGET) -> DataFrame:
    """Top 20 users sharing the most followed accounts with ``screen_name``."""
    raw = read_table(spark, data_dir, "profile_lines")
    return G.recommend_by_shared_friends(SP.line_friends(with_parallelism(raw)), screen_name,
                                         target_lines=SP.line_friends(raw))


def friends_of_friends(spark: SparkSession, data_dir: str, screen_name: str = DEFAULT_TARGET) -> DataFrame:
    """Top 20 accounts followed by the target's friends, not yet followed."""
    return G.friends_of_friends(edges(spark, data_dir), _targets(spark, data_dir, screen_name))


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts that follow each other."""
    return G.mutual_follows(edges(spark, data_dir))


def top_followed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 accounts with the most distinct followers."""
    return G.top_followed_accounts(edges(spark, data_dir))


def follow_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users per out-degree."""
    lines = SP.line_friends(_lines(spark, data_dir))
    users = lines.where(F.col("id").isNotNull()).select("id").distinct()
    return G.out_degree_distribution(users, SP.follow_edges(_lines(spark, data_dir)))


def follower_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared follower and friend counts against those found in the graph."""
    return PR.follower_count_audit(_lines(spark, data_dir), edges(spark, data_dir))


def jaccard_similar_users(spark: SparkSession, data_dir: str, screen_name: str = DEFAULT_TARGET) -> DataFrame:
    """Top 20 users by Jaccard similarity of friend sets with the target."""
    return G.jaccard_similar_users(edges(spark, data_dir), _targets(spark, data_dir, screen_name))


def profile_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header, blank, data, repeated and malformed line counts per export file."""
    return PR.profile_file_health(_lines(spark, data_dir))


def follow_changes(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Follows added and dropped between consecutive exports, per user, as a change table.

    The table goes to ``table_dir`` or a fresh work folder, partitioned by
    export date; a rerun replaces only the dates it computes.
    """
    out = table_dir or work_dir(spark, "follow-changes")
    changes = PR.follow_changes(_lines(spark, data_dir))
    (changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("export_date").parquet(out))
    return spark.read.schema(changes.schema).parquet(out).select(*changes.columns)


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected follow triangles per account."""
    return G.triangle_counts(edges(spark, data_dir))


def follow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every account in the follow graph."""
    return I.pagerank(edges(spark, data_dir))


def personalized_follow_rank(spark: SparkSession, data_dir: str, screen_name: str = DEFAULT_TARGET) -> DataFrame:
    """Personalised PageRank restarting at the target's ids."""
    return I.personalized_pagerank(edges(spark, data_dir), _targets(spark, data_dir, screen_name))


def follow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components labelled by their smallest id."""
    return I.connected_components(edges(spark, data_dir))


def follow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that follow each other more than the rest, with their share of modularity."""
    return C.follow_communities(edges(spark, data_dir))


def follow_distance(spark: SparkSession, data_dir: str, screen_name: str = DEFAULT_TARGET) -> DataFrame:
    """Follow-hop distance from the target to every account it reaches."""
    return I.follow_distance(edges(spark, data_dir), _targets(spark, data_dir, screen_name))


def minhash_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users (at least five friends) with very similar friend sets, by MinHash LSH."""
    return similar_friend_sets(edges(spark, data_dir))


# ------------------------------------------------------ DuckDB reference SQL

def profile_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Versions of every account's screen name and language, kept as a table.

    Exports that the table in ``table_dir`` (or a fresh work folder) does not have yet are added to it.
    """
    out = table_dir or work_dir(spark, "profile-history")
    H.add_exports(_lines(spark, data_dir), out)
    return H.read_history(spark, out)


def shared_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of users who follow at least ten of the same accounts."""
    return G.shared_friend_pairs(edges(spark, data_dir))


def all_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the five others who follow most of the same accounts."""
    return G.shared_friend_recommendations(edges(spark, data_dir))


EDGES_CTE = r"""
WITH data_lines AS (
  SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS line FROM profile_lines),
parsed AS (
  SELECT file_name, line_no, line,
         nullif(regexp_replace(trim(split_part(line, ',', 1)), '^"(.*)"$', '\1'), '') AS id,
         nullif(trim(split_part(line, ',', 2)), '') AS screen_name,
         regexp_extract(line, '^.*\[([^\]]*)\]', 1) AS body
  FROM data_lines
  WHERE NOT starts_with(line, 'id,screenName') AND trim(line) <> ''),
line_friends AS (
  SELECT file_name, line_no, id, screen_name, f AS friend FROM (
    SELECT *, regexp_replace(trim(unnest(string_split(body, ','))), '^"(.*)"$', '\1') AS f FROM parsed)
  WHERE f <> ''),
edges AS (SELECT DISTINCT id, friend FROM line_friends WHERE id IS NOT NULL)
"""

READ_FOLLOW_EDGES_SQL = EDGES_CTE + "SELECT id, friend FROM edges"
FOLLOWER_RECOMMENDER_SQL = EDGES_CTE + """
, tf AS (SELECT DISTINCT friend FROM line_friends WHERE screen_name = 'Harbor_Daily')
SELECT id, count(DISTINCT friend) AS n FROM line_friends
WHERE screen_name IS NOT NULL AND screen_name <> 'Harbor_Daily' AND id IS NOT NULL
  AND friend IN (SELECT friend FROM tf)
GROUP BY id ORDER BY n DESC, id LIMIT 20"""
MUTUAL_FOLLOWS_SQL = EDGES_CTE + """
SELECT a.id AS a, a.friend AS b FROM edges a JOIN edges b ON a.id = b.friend AND a.friend = b.id
WHERE a.id < a.friend"""
TOP_FOLLOWED_ACCOUNTS_SQL = EDGES_CTE + """
SELECT friend AS id, count(*) AS followers FROM edges WHERE id <> friend
GROUP BY 1 ORDER BY followers DESC, id LIMIT 20"""
FRIENDS_OF_FRIENDS_SQL = EDGES_CTE + """
, targets AS (SELECT DISTINCT id FROM parsed WHERE screen_name = 'Harbor_Daily' AND id IS NOT NULL),
t AS (SELECT DISTINCT friend AS id FROM edges WHERE id IN (SELECT id FROM targets))
SELECT friend AS id, count(*) AS n FROM edges
WHERE id IN (SELECT id FROM t) AND friend NOT IN (SELECT id FROM t) AND friend NOT IN (SELECT id FROM targets)
GROUP BY 1 ORDER BY n DESC, id LIMIT 20"""
FOLLOW_DEGREE_DISTRIBUTION_SQL = EDGES_CTE + """
, users AS (SELECT DISTINCT id FROM parsed WHERE id IS NOT NULL),
deg AS (SELECT id, count(*) AS d FROM edges GROUP BY 1)
SELECT coalesce(d, 0) AS out_degree, count(*) AS users FROM users LEFT JOIN deg USING (id)
GROUP BY 1 ORDER BY 1"""


def als_follow_recommendations(spark: SparkSession, data_dir: str, screen_name: str = DEFAULT_TARGET) -> DataFrame:
    """Ten learned follow recommendations for ``screen_name`` from an implicit ALS model."""
    return als_recommendations(edges(spark, data_dir), _targets(spark, data_dir, screen_name))


JACCARD_SIMILAR_USERS_SQL = EDGES_CTE + """
, targets AS (SELECT DISTINCT id FROM parsed WHERE screen_name = 'Harbor_Daily' AND id IS NOT NULL),
tf AS (SELECT DISTINCT friend FROM edges WHERE id IN (SELECT id FROM targets)),
others AS (SELECT * FROM edges WHERE id NOT IN (SELECT id FROM targets)),
deg AS (SELECT id, count(*) AS d FROM others GROUP BY 1),
sh AS (SELECT id, count(*) AS shared FROM others WHERE friend IN (SELECT friend FROM tf) GROUP BY 1)
SELECT id, shared, shared / ((SELECT count(*) FROM tf) + d - shared) AS jaccard
FROM sh JOIN deg USING (id) ORDER BY jaccard DESC, id LIMIT 20"""
TRIANGLE_COUNTS_SQL = EDGES_CTE + """
, und AS (SELECT DISTINCT least(id, friend) AS u, greatest(id, friend) AS v FROM edges WHERE id <> friend),
tri AS (SELECT a.u AS x, a.v AS y, b.v AS z FROM und a JOIN und b ON a.u = b.u AND a.v < b.v
        JOIN und c ON c.u = a.v AND c.v = b.v)
SELECT id, count(*) AS triangles FROM (
  SELECT x AS id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri) GROUP BY 1"""
PROFILES_CTE = r"""
WITH data_lines AS (
  SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS line FROM profile_lines),
kept AS (
  SELECT * FROM data_lines
  WHERE NOT starts_with(line, 'id,screenName') AND NOT regexp_matches(line, '^[ \t\n\x0B\f\r]*$')),
cut AS (
  SELECT file_name, line_no, line,
         string_split(CASE WHEN regexp_matches(line, '^([^\[]*)\[[^\]]*\](.*)\[[^\]]*\](.*)$')
                           THEN regexp_replace(line, '^([^\[]*)\[[^\]]*\](.*)\[[^\]]*\](.*)$', '\1' || chr(1) || '\2' || chr(2) || '\3')
                           ELSE regexp_replace(line, '^([^\[]*)\[[^\]]*\]', '\1' || chr(1)) END, ',') AS f,
         regexp_extract(line, '^[^\[]*\[([^\]]*)\]', 1) AS tags_body,
         regexp_extract(line, '^.*\[([^\]]*)\]', 1) AS friends_body
  FROM kept),
profiles AS (
  SELECT file_name, line_no,
         nullif(regexp_replace(regexp_replace(split_part(line, ',', 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                               '^"(.*)"$', '\1'), '') AS id,
         CASE WHEN len(f) = 9 THEN nullif(trim(f[2]), '') END AS screen_name,
         CASE WHEN len(f) = 9 THEN list_filter(list_transform(string_split(tags_body, ','),
              lambda x: regexp_replace(trim(x), '^"(.*)"$', '\1')), lambda x: x <> '') END AS tags,
         CASE WHEN len(f) = 9 AND regexp_full_match(trim(f[4]), '-?[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS followers_count,
         CASE WHEN len(f) = 9 AND regexp_full_match(trim(f[5]), '-?[0-9]+') THEN TRY_CAST(trim(f[5]) AS INTEGER) END AS friends_count,
         CASE WHEN len(f) = 9 THEN nullif(trim(f[6]), '') END AS lang,
         CASE WHEN len(f) = 9 AND regexp_full_match(trim(f[7]), '-?[0-9]+') THEN TRY_CAST(trim(f[7]) AS BIGINT) END AS last_seen,
         CASE WHEN len(f) = 9 THEN nullif(trim(f[8]), '') END AS tweet_id,
         CASE WHEN len(f) = 9 THEN list_filter(list_transform(string_split(friends_body, ','),
              lambda x: regexp_replace(trim(x), '^"(.*)"$', '\1')), lambda x: x <> '') END AS friends,
         friends_body
  FROM cut)
"""
READ_USER_PROFILES_SQL = PROFILES_CTE + """
SELECT file_name, line_no, id, screen_name, tags, followers_count, friends_count, lang, last_seen, tweet_id, friends
FROM profiles"""
LATEST_PROFILES_SQL = PROFILES_CTE + """
SELECT id, file_name, line_no, screen_name, followers_count, friends_count, lang, last_seen,
       len(list_distinct(list_filter(list_transform(string_split(friends_body, ','),
           lambda x: regexp_replace(trim(x), '^"(.*)"$', '\\1')), lambda x: x <> '')))::BIGINT AS friend_ids
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) DESC,
                                   line_no DESC, file_name DESC) AS rn
      FROM profiles WHERE id IS NOT NULL) WHERE rn = 1"""
PROFILE_FILE_HEALTH_SQL = r"""
WITH l AS (
  SELECT file_name, regexp_replace(value, '\r$', '') AS line, ends_with(value, chr(13)) AS crlf FROM profile_lines),
k AS (
  SELECT *, CASE WHEN starts_with(line, 'id,screenName') THEN 'header'
                 WHEN regexp_matches(line, '^[ \t\n\x0B\f\r]*$') THEN 'blank' ELSE 'data' END AS kind,
         string_split(CASE WHEN regexp_matches(line, '^([^\[]*)\[[^\]]*\](.*)\[[^\]]*\](.*)$')
                           THEN regexp_replace(line, '^([^\[]*)\[[^\]]*\](.*)\[[^\]]*\](.*)$', '\1' || chr(1) || '\2' || chr(2) || '\3')
                           ELSE regexp_replace(line, '^([^\[]*)\[[^\]]*\]', '\1' || chr(1)) END, ',') AS f
  FROM l)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'blank') AS blank, count(*) FILTER (WHERE kind = 'data') AS data,
       count(*) FILTER (WHERE kind = 'data') - count(DISTINCT line) FILTER (WHERE kind = 'data') AS repeated,
       count(*) FILTER (WHERE kind = 'data' AND starts_with(trim(split_part(line, ',', 1)), '"')) AS quoted_ids,
       count(*) FILTER (WHERE kind = 'data' AND len(f) >= 4 AND trim(f[4]) <> ''
                        AND NOT regexp_full_match(trim(f[4]), '[0-9]+')) AS bad_followers,
       count(*) FILTER (WHERE crlf) AS crlf
FROM k GROUP BY file_name"""
FOLLOWER_COUNT_AUDIT_SQL = PROFILES_CTE + """
, raw AS (
  SELECT p.id, c.file_name, c.line_no, c.f, p.friends_body FROM cut c JOIN profiles p USING (file_name, line_no)
  WHERE p.id IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
         regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) DESC, line_no DESC, file_name DESC) AS rn
         FROM raw) WHERE rn = 1),
edges AS (
  SELECT DISTINCT id, friend FROM (
    SELECT id, unnest(list_filter(list_transform(string_split(friends_body, ','),
           lambda x: regexp_replace(trim(x), '^"(.*)"$', '\\1')), lambda x: x <> '')) AS friend FROM raw)),
followers AS (SELECT friend AS id, count(*) AS n FROM edges WHERE id <> friend GROUP BY 1)
SELECT l.id,
       CASE WHEN len(f) >= 4 AND regexp_full_match(trim(f[4]), '[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS declared_followers,
       CASE WHEN len(f) >= 5 AND regexp_full_match(trim(f[5]), '[0-9]+') THEN TRY_CAST(trim(f[5]) AS INTEGER) END AS declared_friends,
       coalesce(fo.n, 0) AS found_followers,
       len(list_distinct(list_filter(list_transform(string_split(friends_body, ','),
           lambda x: regexp_replace(trim(x), '^"(.*)"$', '\\1')), lambda x: x <> '')))::BIGINT AS found_friends
FROM latest l LEFT JOIN followers fo USING (id)"""
FOLLOW_CHANGES_SQL = PROFILES_CTE + """
, raw AS (
  SELECT id, regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS d, friends_body
  FROM profiles WHERE id IS NOT NULL),
exports AS (SELECT DISTINCT id, d FROM raw),
pairs AS (SELECT id, d, lag(d) OVER (PARTITION BY id ORDER BY d) AS prev FROM exports),
sets AS (
  SELECT DISTINCT id, d, friend FROM (
    SELECT id, d, unnest(list_filter(list_transform(string_split(friends_body, ','),
           lambda x: regexp_replace(trim(x), '^"(.*)"$', '\\1')), lambda x: x <> '')) AS friend FROM raw))
SELECT s.id, s.friend, 'added' AS change, s.d AS export_date FROM sets s JOIN pairs p ON s.id = p.id AND s.d = p.d
WHERE p.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM sets o WHERE o.id = s.id AND o.d = p.prev AND o.friend = s.friend)
UNION ALL
SELECT s.id, s.friend, 'removed', p.d FROM sets s JOIN pairs p ON s.id = p.id AND s.d = p.prev
WHERE NOT EXISTS (SELECT 1 FROM sets o WHERE o.id = s.id AND o.d = p.d AND o.friend = s.friend)"""
FOLLOW_COMPONENTS_SQL = EDGES_CTE.replace("WITH data_lines", "WITH RECURSIVE data_lines") + """
, und AS (SELECT id AS a, friend AS b FROM edges UNION SELECT friend, id FROM edges),
nodes AS (SELECT a AS id FROM und UNION SELECT b FROM und),
reach(id, label) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT u.b, r.label FROM reach r JOIN und u ON u.a = r.id)
SELECT id, min(label) AS component FROM reach GROUP BY id"""
EXPORTED_CTE = PROFILES_CTE + """
, exported AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, exported_on ORDER BY file_name DESC, line_no DESC) AS back
    FROM (SELECT *, TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS exported_on FROM profiles)
    WHERE id IS NOT NULL) WHERE back = 1)
"""
PROFILE_HISTORY_SQL = EXPORTED_CTE + """
, before AS (
  SELECT *, lag(screen_name) OVER w AS old_name, lag(lang) OVER w AS old_lang, row_number() OVER w AS place
  FROM exported WINDOW w AS (PARTITION BY id ORDER BY exported_on))
SELECT id, screen_name, lang, exported_on AS valid_from, lead(exported_on) OVER (PARTITION BY id ORDER BY exported_on) AS valid_to
FROM before WHERE place = 1 OR screen_name IS DISTINCT FROM old_name OR lang IS DISTINCT FROM old_lang"""
ALL_USER_RECOMMENDATIONS_SQL = EDGES_CTE + """
, shared AS (SELECT a.id, b.id AS candidate, count(*) AS shared FROM edges a JOIN edges b ON a.friend = b.friend AND a.id <> b.id GROUP BY ALL)
SELECT id, candidate, shared, row_number() OVER (PARTITION BY id ORDER BY shared DESC, candidate)::INT AS rank
FROM shared QUALIFY rank <= 5"""
SHARED_FRIEND_PAIRS_SQL = EDGES_CTE + """
SELECT a.id AS a, b.id AS b, count(*) AS shared FROM edges a JOIN edges b ON a.friend = b.friend AND a.id < b.id
GROUP BY ALL HAVING count(*) >= 10"""
