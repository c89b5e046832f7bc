"""Batch jobs over the post archive (``post_archive``) and the lexicon.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame; the caller chooses the action or sink. Where the result can be
stated in SQL, a DuckDB statement over the same tables sits beside the job as
an independent check (``*_SQL``); tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.similarity import near_duplicate_groups
from ..operators import engagement as E
from ..operators import graph as G
from ..operators import history as H
from ..operators import sketches as S
from ..operators import text as T
from ..operators.iterative import pagerank
from ..sources.archive import archive_posts, archive_row_kinds
from ..sources.lexicon import clean_lexicon as clean_lexicon_rows
from ..sources.lexicon import folded_lexicon_words, lexicon_words
from ..sources.profiles import declared_followers, latest_names, latest_profiles
from ..sources.tables import read_table
from .graph import EDGES_CTE, EXPORTED_CTE, PROFILES_CTE, edges


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_posts(read_table(spark, data_dir, "post_archive"))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexicon_words(read_table(spark, data_dir, "negative_words"))


# ---------------------------------------------------------------- token counts

def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence of every archived text: ``(id, token)``."""
    return T.token_relation(posts(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag with its occurrences, most frequent first."""
    return T.hashtag_counts(posts(spark, data_dir))


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent hashtags, ties by hashtag."""
    return T.top_hashtags(posts(spark, data_dir), k)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token."""
    return T.token_counts(posts(spark, data_dir))


def most_mentioned_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every URL token with its occurrences, most mentioned first.

    The number of distinct URLs is ``distinct_url_count`` over the same rows.
    """
    return T.url_counts(posts(spark, data_dir))


def distinct_url_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of distinct URL tokens in the archive."""
    return T.distinct_count(T.count_by(T.url_occurrences(posts(spark, data_dir)), "url"), "urls")


def top_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most-mentioned URL token."""
    return T.top_url(posts(spark, data_dir))


def url_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL occurrences per host name."""
    return T.url_host_counts(posts(spark, data_dir))


def normalized_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL counts with wrapping punctuation removed and scheme and host folded."""
    return T.normalized_url_counts(posts(spark, data_dir))


def url_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last posting time and occurrences of each URL."""
    return T.url_first_last_seen(posts(spark, data_dir))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """@-mentions per account name."""
    return T.mention_counts(posts(spark, data_dir))


def retweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweets per account, from ``RT @name`` prefixes."""
    return T.retweet_counts(posts(spark, data_dir))


def hashtag_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per hashtag."""
    return T.hashtag_post_counts(posts(spark, data_dir))


def normalized_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag counts with case and attached punctuation folded."""
    return T.normalized_hashtag_counts(posts(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying each pair of different hashtags."""
    return T.hashtag_pairs(posts(spark, data_dir))


def hashtag_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences per UTC hour of posting time."""
    return T.hashtag_counts_by_hour(posts(spark, data_dir))


def rising_hashtags(spark: SparkSession, data_dir: str, day: str = "2026-03-06") -> DataFrame:
    """Hashtags that grew most on ``day`` against the day before."""
    return T.rising_hashtags(posts(spark, data_dir), day)


# ------------------------------------------------------------- lexicon matches

def clean_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable negative words: one row per distinct stored word."""
    return clean_lexicon_rows(read_table(spark, data_dir, "negative_words"))


def lexicon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of each lexicon word among archive tokens."""
    return T.lexicon_counts(posts(spark, data_dir), lexicon(spark, data_dir))


def flagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with negative language and their number of hits."""
    return T.flagged_posts(posts(spark, data_dir), lexicon(spark, data_dir))


def folded_lexicon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon hits ignoring case and attached punctuation."""
    words = folded_lexicon_words(read_table(spark, data_dir, "negative_words"))
    return T.folded_lexicon_counts(posts(spark, data_dir), words)


def author_negativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: rows, rows with negative language, hits and the flagged share."""
    return T.author_negativity(posts(spark, data_dir), lexicon(spark, data_dir))


def negative_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the share of flagged posts among those of the accounts it follows."""
    return T.negative_exposure(posts(spark, data_dir), lexicon(spark, data_dir), edges(spark, data_dir))


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 words missing from the lexicon that are most typical of flagged posts."""
    return T.lexicon_candidates(posts(spark, data_dir), folded_lexicon_words(read_table(spark, data_dir, "negative_words")))


def hashtag_negativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag: rows holding it, those with lexicon hits, and the share."""
    return T.hashtag_negativity(posts(spark, data_dir), lexicon(spark, data_dir))


def negative_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows with negative language per UTC hour."""
    return T.negative_share_by_hour(posts(spark, data_dir), lexicon(spark, data_dir))


# ------------------------------------------------------------------ engagement

def top_liked_posts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most-liked posts, each at its greatest like count."""
    return E.top_liked_posts(posts(spark, data_dir), k)


def author_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct posts and likes per author."""
    return E.author_post_counts(posts(spark, data_dir))


def top_liked_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most-liked posts of every hashtag."""
    return E.top_liked_per_hashtag(posts(spark, data_dir))


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts, total and average likes per hashtag."""
    return E.hashtag_engagement(posts(spark, data_dir))


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors per hashtag and their summed declared followers."""
    followers = declared_followers(read_table(spark, data_dir, "profile_lines"))
    return E.hashtag_reach(posts(spark, data_dir), followers)


def duplicate_text_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts posted under at least three distinct post ids."""
    return E.duplicate_text_posts(posts(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct posts per declared language."""
    return E.language_counts(posts(spark, data_dir))


def burst_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with at least 30 rows in one aligned ten-minute window."""
    return E.burst_authors(posts(spark, data_dir))


def archive_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per kind (post, error, unreadable) and repeated post rows."""
    return E.archive_quality(archive_row_kinds(read_table(spark, data_dir, "post_archive")))


# ----------------------------------------------------------------- sketches

def approx_distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct hashtags."""
    return S.approx_distinct_hashtags(posts(spark, data_dir))


def approx_distinct_authors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct authors per UTC hour."""
    return S.approx_distinct_authors_by_hour(posts(spark, data_dir))


def approx_like_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate like-count quantiles over distinct posts."""
    return S.approx_like_quantiles(posts(spark, data_dir))


# ------------------------------------------------------ DuckDB reference SQL
# Views are registered under the table names; ``posts`` and ``tokens`` are
# spelled out as common table expressions so each statement stands alone.

def engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes of each post relative to its author's followers when it was posted."""
    return H.engagement_rates(posts(spark, data_dir), read_table(spark, data_dir, "profile_lines"))


def link_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors by how often followers shared a link after them."""
    return G.link_influence(T.first_url_shares(posts(spark, data_dir)), edges(spark, data_dir))


POSTS_CTE = r"""
WITH posts AS (
  SELECT data.id AS id, data.text AS text, data.author_id AS author_id,
         data.created_at AS created_at, data.lang AS lang,
         data.public_metrics.like_count AS like_count
  FROM post_archive WHERE data IS NOT NULL),
tokens AS (
  SELECT * FROM (
    SELECT id, author_id, created_at, like_count,
           unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS token
    FROM posts) WHERE token <> ''),
lexicon AS (
  SELECT DISTINCT word FROM negative_words WHERE word IS NOT NULL AND word <> '')
"""

POST_TOKENS_SQL = POSTS_CTE + "SELECT id, token FROM tokens"
HASHTAG_COUNTS_SQL = POSTS_CTE + """
SELECT token AS hashtag, count(*) AS n FROM tokens WHERE starts_with(token, '#')
GROUP BY 1 ORDER BY n DESC, hashtag"""
TOP_HASHTAGS_SQL = HASHTAG_COUNTS_SQL + " LIMIT 20"
TOKEN_COUNTS_SQL = POSTS_CTE + "SELECT token, count(*) AS n FROM tokens GROUP BY 1"
MOST_MENTIONED_URLS_SQL = POSTS_CTE + """
SELECT token AS url, count(*) AS n FROM tokens WHERE contains(token, 'http')
GROUP BY 1 ORDER BY n DESC, url"""
TOP_URL_SQL = MOST_MENTIONED_URLS_SQL + " LIMIT 1"
URL_HOST_COUNTS_SQL = POSTS_CTE + r"""
SELECT host, count(*) AS n FROM (
  SELECT lower(regexp_extract(token, '://([A-Za-z0-9.\-]*)', 1)) AS host
  FROM tokens WHERE contains(token, 'http') AND contains(token, '://'))
WHERE host <> '' GROUP BY 1 ORDER BY n DESC, host"""
URL_FIRST_LAST_SEEN_SQL = POSTS_CTE + """
SELECT token AS url, min(created_at) AS first_seen, max(created_at) AS last_seen, count(*) AS n
FROM tokens WHERE contains(token, 'http') AND created_at IS NOT NULL GROUP BY 1"""
MENTION_COUNTS_SQL = POSTS_CTE + """
SELECT name, count(*) AS n FROM (
  SELECT regexp_extract(token, '^@([A-Za-z0-9_]*)', 1) AS name FROM tokens WHERE starts_with(token, '@'))
WHERE name <> '' GROUP BY 1 ORDER BY n DESC, name"""
RETWEET_COUNTS_SQL = POSTS_CTE + """
SELECT name, count(*) AS retweets FROM (
  SELECT regexp_extract(text, '^RT @([A-Za-z0-9_]*)', 1) AS name FROM posts WHERE starts_with(text, 'RT @'))
WHERE name <> '' GROUP BY 1 ORDER BY retweets DESC, name"""
HASHTAG_POST_COUNTS_SQL = POSTS_CTE + """
SELECT token AS hashtag, count(DISTINCT id) AS posts FROM tokens
WHERE starts_with(token, '#') AND id IS NOT NULL GROUP BY 1 ORDER BY posts DESC, hashtag"""
NORMALIZED_HASHTAG_COUNTS_SQL = POSTS_CTE + r"""
SELECT tag, count(*) AS n FROM (
  SELECT lower(regexp_extract(token, '^#([\p{L}\p{N}_]*)', 1)) AS tag FROM tokens WHERE starts_with(token, '#'))
WHERE tag <> '' GROUP BY 1 ORDER BY n DESC, tag"""
HASHTAG_COUNTS_BY_HOUR_SQL = POSTS_CTE + """
SELECT date_trunc('hour', created_at) AS hour, token AS hashtag, count(*) AS n
FROM tokens WHERE starts_with(token, '#') AND created_at IS NOT NULL GROUP BY 1, 2"""
CLEAN_LEXICON_SQL = """
SELECT word, min(id) AS id, count(*) AS entries FROM negative_words
WHERE word IS NOT NULL AND word <> '' GROUP BY word"""
LEXICON_COUNTS_SQL = POSTS_CTE + """
SELECT word, count(*) AS n FROM tokens JOIN lexicon ON token = word GROUP BY 1 ORDER BY n DESC, word"""
FLAGGED_POSTS_SQL = POSTS_CTE + """
SELECT id, count(*) AS n FROM tokens JOIN lexicon ON token = word WHERE id IS NOT NULL GROUP BY 1"""
TOP_LIKED_POSTS_SQL = POSTS_CTE + """
SELECT id, max(like_count) AS like_count FROM posts
WHERE id IS NOT NULL AND like_count IS NOT NULL GROUP BY id ORDER BY like_count DESC, id LIMIT 20"""
AUTHOR_POST_COUNTS_SQL = POSTS_CTE + """
SELECT author_id, sum(r)::BIGINT AS rows, count(*) AS posts, sum(l)::BIGINT AS likes FROM (
  SELECT author_id, id, count(*) AS r, coalesce(max(like_count), 0) AS l FROM posts
  WHERE author_id IS NOT NULL AND id IS NOT NULL GROUP BY 1, 2)
GROUP BY 1 ORDER BY posts DESC, author_id"""
DUPLICATE_TEXT_POSTS_SQL = POSTS_CTE + """
SELECT text, count(DISTINCT id) AS posts, count(DISTINCT author_id) AS authors FROM posts
WHERE id IS NOT NULL AND text IS NOT NULL AND text <> '' GROUP BY 1 HAVING count(DISTINCT id) >= 3"""
LANGUAGE_COUNTS_SQL = POSTS_CTE + """
SELECT lang, count(*) AS rows, count(DISTINCT id) AS posts FROM posts GROUP BY 1"""
BURST_AUTHORS_SQL = POSTS_CTE + """
SELECT author_id, time_bucket(INTERVAL 10 MINUTE, created_at) AS window_start, count(*) AS rows
FROM posts WHERE author_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 30"""
ARCHIVE_QUALITY_SQL = """
SELECT kind, count(*) AS rows FROM (
  SELECT CASE WHEN data IS NOT NULL THEN 'post' WHEN errors IS NOT NULL THEN 'error'
              ELSE 'unreadable' END AS kind FROM post_archive) GROUP BY 1
UNION ALL
SELECT 'repeat', count(*) - count(DISTINCT data.id) FROM post_archive
WHERE data IS NOT NULL AND data.id IS NOT NULL
HAVING count(*) - count(DISTINCT data.id) > 0"""
HASHTAG_ENGAGEMENT_SQL = POSTS_CTE + """
, per_post AS (SELECT id, coalesce(max(like_count), 0) AS likes FROM posts WHERE id IS NOT NULL GROUP BY 1),
tags AS (SELECT DISTINCT id, token AS hashtag FROM tokens WHERE id IS NOT NULL AND starts_with(token, '#'))
SELECT hashtag, count(*) AS posts, sum(likes)::BIGINT AS likes, sum(likes) / count(*) AS avg_likes
FROM tags JOIN per_post USING (id) GROUP BY 1"""
HASHTAG_PAIRS_SQL = POSTS_CTE + """
, row_tags AS (
  SELECT rid, token AS tag FROM (
    SELECT rid, unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS token
    FROM (SELECT row_number() OVER () AS rid, text FROM posts))
  WHERE starts_with(token, '#') GROUP BY 1, 2)
SELECT x.tag AS a, y.tag AS b, count(*) AS n FROM row_tags x JOIN row_tags y
ON x.rid = y.rid AND x.tag < y.tag GROUP BY 1, 2"""


def near_duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of archived posts whose texts are near copies (templates, light edits)."""
    return near_duplicate_groups(posts(spark, data_dir))
NORMALIZED_URL_COUNTS_SQL = POSTS_CTE + r"""
, found AS (
  SELECT regexp_replace(regexp_extract(token, '(?i)(https?://.*)$', 1), '[.,;:!?)\]}''"]+$', '') AS url
  FROM tokens WHERE regexp_matches(lower(token), 'https?://')),
split AS (SELECT url, regexp_extract(url, '^([^/?#]*//[^/?#]*)', 1) AS head FROM found WHERE url <> '')
SELECT lower(head) || substr(url, length(head) + 1) AS url, count(*) AS n FROM split
GROUP BY 1 ORDER BY n DESC, url"""
FOLDED_LEXICON_COUNTS_SQL = POSTS_CTE + r"""
, folded_lex AS (
  SELECT DISTINCT regexp_replace(lower(trim(word, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))),
                                 '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') AS word
  FROM negative_words WHERE word IS NOT NULL),
lex AS (SELECT word FROM folded_lex WHERE word <> '' AND NOT regexp_matches(word, '[\s\p{Z}]'))
SELECT word, count(*) AS n FROM (
  SELECT regexp_replace(lower(token), '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') AS f FROM tokens) t
JOIN lex ON f = word GROUP BY 1 ORDER BY n DESC, word"""
ROW_HITS_CTE = """
, rows_ AS (SELECT row_number() OVER () AS rid, * FROM posts),
row_hits AS (
  SELECT r.rid, count(l.word) AS hits FROM rows_ r
  LEFT JOIN (SELECT rid, unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS token FROM rows_) t USING (rid)
  LEFT JOIN lexicon l ON t.token = l.word GROUP BY r.rid)
"""
AUTHOR_NEGATIVITY_SQL = POSTS_CTE + ROW_HITS_CTE + """
SELECT author_id, count(*) AS rows, count(*) FILTER (WHERE hits > 0) AS flagged_rows, sum(hits)::BIGINT AS hits,
       count(*) FILTER (WHERE hits > 0) / count(*) AS flagged_share
FROM rows_ JOIN row_hits USING (rid) WHERE author_id IS NOT NULL GROUP BY 1"""
NEGATIVE_EXPOSURE_SQL = POSTS_CTE + ROW_HITS_CTE + ", " + EDGES_CTE.strip().removeprefix("WITH ") + """
, authors AS (
  SELECT author_id, count(*) AS rows, count(*) FILTER (WHERE hits > 0) AS flagged
  FROM rows_ JOIN row_hits USING (rid) WHERE author_id IS NOT NULL GROUP BY 1)
SELECT id, count(*) AS authors, sum(rows)::BIGINT AS rows, sum(flagged)::BIGINT AS flagged_rows,
       sum(flagged) / sum(rows) AS flagged_share
FROM edges JOIN authors ON friend = author_id WHERE id <> friend GROUP BY 1"""
NEGATIVE_SHARE_BY_HOUR_SQL = POSTS_CTE + ROW_HITS_CTE + """
SELECT date_trunc('hour', created_at) AS hour, count(*) AS rows, count(*) FILTER (WHERE hits > 0) AS flagged,
       count(*) FILTER (WHERE hits > 0) / count(*) AS share
FROM rows_ JOIN row_hits USING (rid) WHERE created_at IS NOT NULL GROUP BY 1"""
HASHTAG_NEGATIVITY_SQL = POSTS_CTE + ROW_HITS_CTE + """
, row_tags AS (
  SELECT DISTINCT rid, token AS hashtag FROM (
    SELECT rid, unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS token FROM rows_)
  WHERE starts_with(token, '#'))
SELECT hashtag, count(*) AS rows, count(*) FILTER (WHERE hits > 0) AS flagged,
       count(*) FILTER (WHERE hits > 0) / count(*) AS share
FROM row_tags JOIN row_hits USING (rid) GROUP BY 1"""
HASHTAG_REACH_SQL = POSTS_CTE + ", " + PROFILES_CTE.strip()[len("WITH "):] + """
, latest AS (
  SELECT * FROM (SELECT c.*, p.id, row_number() OVER (PARTITION BY p.id ORDER BY
         regexp_extract(c.file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) DESC, c.line_no DESC, c.file_name DESC) AS rn
         FROM cut c JOIN profiles p USING (file_name, line_no) WHERE p.id IS NOT NULL) WHERE rn = 1),
followers AS (
  SELECT id, CASE WHEN len(f) >= 4 AND regexp_full_match(trim(f[4]), '[0-9]+')
                  THEN TRY_CAST(trim(f[4]) AS BIGINT) ELSE 0 END AS followers FROM latest),
pairs AS (SELECT DISTINCT author_id, token AS hashtag FROM tokens
          WHERE starts_with(token, '#') AND author_id IS NOT NULL)
SELECT hashtag, count(*) AS authors, coalesce(sum(coalesce(followers, 0)), 0)::BIGINT AS reach
FROM pairs LEFT JOIN followers ON followers.id = pairs.author_id GROUP BY 1"""


def url_host_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mentions per linked host with growth over the day before."""
    return T.url_host_trends(posts(spark, data_dir))


def author_hashtag_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags each author uses at least twice as often as the archive overall."""
    return T.author_hashtag_affinity(posts(spark, data_dir))


URL_HOST_TRENDS_SQL = POSTS_CTE + r"""
, daily AS (
  SELECT CAST(time_bucket(INTERVAL 1 DAY, created_at) AS DATE) AS day,
         lower(regexp_extract(token, '://([A-Za-z0-9.\-]*)', 1)) AS host, count(*) AS n
  FROM tokens WHERE contains(token, 'http') AND contains(token, '://') AND created_at IS NOT NULL
  GROUP BY 1, 2 HAVING host <> '')
SELECT d.day, d.host, d.n, coalesce(p.n, 0) AS n_prev, (d.n + 1) / (coalesce(p.n, 0) + 1) AS growth
FROM daily d LEFT JOIN daily p ON p.host = d.host AND p.day = d.day - 1"""
AUTHOR_HASHTAG_AFFINITY_SQL = POSTS_CTE + """
, pair AS (SELECT author_id, token AS hashtag, count(*) AS uses FROM tokens
           WHERE starts_with(token, '#') AND author_id IS NOT NULL GROUP BY 1, 2),
pa AS (SELECT author_id, sum(uses) AS author_total FROM pair GROUP BY 1),
pt AS (SELECT hashtag, sum(uses) AS tag_total FROM pair GROUP BY 1),
tot AS (SELECT sum(uses) AS total FROM pair)
SELECT author_id, hashtag, uses, uses / author_total AS share, tag_total / total AS archive_share,
       (uses / author_total) / (tag_total / total) AS lift
FROM pair JOIN pa USING (author_id) JOIN pt USING (hashtag), tot
WHERE (uses / author_total) / (tag_total / total) >= 2.0"""
DISTINCT_URL_COUNT_SQL = POSTS_CTE + """
SELECT count(DISTINCT token) AS urls FROM tokens WHERE contains(token, 'http')"""
TOP_LIKED_PER_HASHTAG_SQL = POSTS_CTE + """
, pp AS (SELECT id, max(like_count) AS like_count FROM posts
         WHERE id IS NOT NULL AND like_count IS NOT NULL GROUP BY 1),
tags AS (SELECT DISTINCT t.id, token AS hashtag FROM tokens t JOIN pp USING (id) WHERE starts_with(token, '#'))
SELECT hashtag, rn::INTEGER AS rank, id, like_count FROM (
  SELECT hashtag, id, like_count, row_number() OVER (PARTITION BY hashtag ORDER BY like_count DESC, id) AS rn
  FROM tags JOIN pp USING (id)) WHERE rn <= 3"""
RISING_HASHTAGS_SQL = POSTS_CTE + """
SELECT hashtag, n_day, n_prev, (n_day + 1) / (n_prev + 1) AS growth FROM (
  SELECT token AS hashtag,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-03-06 00:00:00+00'
                            AND created_at < TIMESTAMPTZ '2026-03-07 00:00:00+00') AS n_day,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-03-05 00:00:00+00'
                            AND created_at < TIMESTAMPTZ '2026-03-06 00:00:00+00') AS n_prev
  FROM tokens WHERE starts_with(token, '#') GROUP BY 1)
WHERE n_day >= 5 ORDER BY growth DESC, n_day DESC, hashtag LIMIT 20"""


def author_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per author and mentioned account: the conversation graph's edges."""
    return T.author_mentions(posts(spark, data_dir))


AUTHOR_MENTIONS_SQL = POSTS_CTE + """
SELECT author_id, name, count(*) AS n FROM (
  SELECT author_id, regexp_extract(token, '^@([A-Za-z0-9_]*)', 1) AS name FROM tokens
  WHERE starts_with(token, '@') AND author_id IS NOT NULL)
WHERE name <> '' GROUP BY 1, 2"""


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed edges author -> mentioned account id.

    Mentioned names are resolved through the latest profile lines, matching
    screen names exactly; a name used by several accounts links to each.
    """
    names = (latest_names(read_table(spark, data_dir, "profile_lines"))
             .where(F.col("screen_name").isNotNull())
             .select(F.col("id").alias("friend"), F.col("screen_name").alias("name")))
    mentions = T.author_mentions(posts(spark, data_dir)).select(F.col("author_id").alias("id"), "name")
    return mentions.join(names, "name").select("id", "friend").where(F.col("id") != F.col("friend")).distinct()


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over who mentions whom: influence in conversation rather than follows."""
    return pagerank(mention_edges(spark, data_dir))
ENGAGEMENT_RATES_SQL = EXPORTED_CTE + """
, once AS (
  SELECT data.id AS id, min(data.author_id) AS author_id, max(data.public_metrics.like_count) AS like_count,
         CAST(min(data.created_at) AS DATE) AS day
  FROM post_archive WHERE data.id IS NOT NULL GROUP BY 1),
known AS (
  SELECT o.id, max_by({'n': e.followers_count}, e.exported_on).n AS followers_count
  FROM once o JOIN exported e ON e.id = o.author_id AND e.exported_on <= o.day GROUP BY 1)
SELECT id, author_id, like_count, followers_count, CASE WHEN followers_count >= 1 THEN like_count / followers_count END
FROM once LEFT JOIN known USING (id)"""
LINK_INFLUENCE_SQL = EDGES_CTE + """
, shares AS (
  SELECT author_id, url, min(created_at) AS at FROM (
    SELECT data.author_id AS author_id, data.created_at AS created_at,
           unnest(regexp_split_to_array(data.text, '[ \\t\\n\\x0B\\f\\r]+')) AS url
    FROM post_archive WHERE data.author_id IS NOT NULL AND data.created_at IS NOT NULL)
  WHERE contains(url, 'http') GROUP BY ALL)
SELECT u.author_id, count(*) AS passed_on, count(DISTINCT v.author_id) AS followers, count(DISTINCT u.url) AS urls
FROM shares u JOIN shares v ON u.url = v.url AND u.at < v.at JOIN edges e ON e.id = v.author_id AND e.friend = u.author_id
GROUP BY 1 ORDER BY passed_on DESC, author_id"""
