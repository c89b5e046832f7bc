"""Archive jobs against their DuckDB reference SQL, on the small tables and the odd ones."""

import os

import pytest

from feedscope.plans import archive as A

from .conftest import duck, rows_of, sql_rows

CHECKED = [
    ("post_tokens", A.POST_TOKENS_SQL), ("hashtag_counts", A.HASHTAG_COUNTS_SQL),
    ("top_hashtags", A.TOP_HASHTAGS_SQL), ("token_counts", A.TOKEN_COUNTS_SQL),
    ("most_mentioned_urls", A.MOST_MENTIONED_URLS_SQL), ("top_url", A.TOP_URL_SQL),
    ("url_host_counts", A.URL_HOST_COUNTS_SQL), ("url_first_last_seen", A.URL_FIRST_LAST_SEEN_SQL),
    ("mention_counts", A.MENTION_COUNTS_SQL), ("retweet_counts", A.RETWEET_COUNTS_SQL),
    ("hashtag_post_counts", A.HASHTAG_POST_COUNTS_SQL),
    ("normalized_hashtag_counts", A.NORMALIZED_HASHTAG_COUNTS_SQL),
    ("hashtag_pairs", A.HASHTAG_PAIRS_SQL), ("hashtag_counts_by_hour", A.HASHTAG_COUNTS_BY_HOUR_SQL),
    ("clean_lexicon", A.CLEAN_LEXICON_SQL), ("lexicon_counts", A.LEXICON_COUNTS_SQL),
    ("flagged_posts", A.FLAGGED_POSTS_SQL), ("top_liked_posts", A.TOP_LIKED_POSTS_SQL),
    ("author_post_counts", A.AUTHOR_POST_COUNTS_SQL), ("hashtag_engagement", A.HASHTAG_ENGAGEMENT_SQL),
    ("duplicate_text_posts", A.DUPLICATE_TEXT_POSTS_SQL), ("language_counts", A.LANGUAGE_COUNTS_SQL),
    ("burst_authors", A.BURST_AUTHORS_SQL), ("archive_quality", A.ARCHIVE_QUALITY_SQL),
    ("normalized_url_counts", A.NORMALIZED_URL_COUNTS_SQL), ("folded_lexicon_counts", A.FOLDED_LEXICON_COUNTS_SQL),
    ("author_negativity", A.AUTHOR_NEGATIVITY_SQL), ("negative_share_by_hour", A.NEGATIVE_SHARE_BY_HOUR_SQL),
    ("hashtag_negativity", A.HASHTAG_NEGATIVITY_SQL),
    ("hashtag_reach", A.HASHTAG_REACH_SQL), ("url_host_trends", A.URL_HOST_TRENDS_SQL),
    ("author_hashtag_affinity", A.AUTHOR_HASHTAG_AFFINITY_SQL),
    ("distinct_url_count", A.DISTINCT_URL_COUNT_SQL), ("top_liked_per_hashtag", A.TOP_LIKED_PER_HASHTAG_SQL),
    ("rising_hashtags", A.RISING_HASHTAGS_SQL), ("negative_exposure", A.NEGATIVE_EXPOSURE_SQL), ("author_mentions", A.AUTHOR_MENTIONS_SQL),
    ("engagement_rates", A.ENGAGEMENT_RATES_SQL), ("link_influence", A.LINK_INFLUENCE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, duck(d)


@pytest.mark.parametrize("name,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_reference_sql(spark, tables, name, sql):
    data_dir, con = tables
    got = rows_of(getattr(A, name)(spark, data_dir))
    want = sql_rows(con, sql)
    assert got == want
    if name not in ("archive_quality",):
        assert len(got) > 0


def test_ordered_results_keep_their_order(spark, tables):
    data_dir, con = tables
    got = [tuple(r) for r in A.hashtag_counts(spark, data_dir).collect()]
    assert got == [tuple(r) for r in con.execute(A.HASHTAG_COUNTS_SQL).fetchall()]


def test_sketches_within_bounds(spark, tables):
    data_dir, con = tables
    exact = con.execute(A.POSTS_CTE + "SELECT count(DISTINCT token) FROM tokens WHERE starts_with(token, '#')").fetchone()[0]
    est = A.approx_distinct_hashtags(spark, data_dir).first()[0]
    assert est == exact if exact < 1000 else abs(est - exact) <= 0.02 * exact
    by_hour = {r.hour.replace(tzinfo=None): r.authors_est for r in A.approx_distinct_authors_by_hour(spark, data_dir).collect()}
    want = con.execute(A.POSTS_CTE + """SELECT date_trunc('hour', created_at) AS h, count(DISTINCT author_id)
        FROM posts WHERE author_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1""").fetchall()
    for h, n in want:
        e = by_hour[h.replace(tzinfo=None)]
        assert e == n if n < 100 else abs(e - n) <= 0.05 * n
    likes = sorted(r[0] for r in con.execute(A.POSTS_CTE + """SELECT max(like_count) FROM posts
        WHERE id IS NOT NULL AND like_count IS NOT NULL GROUP BY id""").fetchall())
    n = len(likes)
    for r in A.approx_like_quantiles(spark, data_dir).collect():
        lo = sum(1 for v in likes if v < r.like_count)
        hi = sum(1 for v in likes if v <= r.like_count)
        target = r.quantile * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


