"""Likes, authors and volume over the ``posts`` relation.

A post id stored in several rows (re-delivered with a fresher like count)
counts once, with its greatest ``like_count``. That per-id step is one
aggregation keyed by post id; later steps group the much smaller per-post
result, with partial aggregation absorbing hot authors and hashtags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from .ranking import ranked, top_k_per_group


def post_likes(posts: DataFrame) -> DataFrame:
    """``(id, like_count)``: each post id with a like count, at its greatest."""
    return (posts.where(F.col("id").isNotNull() & F.col("like_count").isNotNull())
            .groupBy("id").agg(F.max("like_count").alias("like_count")))


def top_liked_posts(posts: DataFrame, k: int = 20) -> DataFrame:
    return ranked(post_likes(posts), "like_count", "id", k)


def author_post_counts(posts: DataFrame) -> DataFrame:
    """Per author: rows (repeats included), distinct posts and their summed likes."""
    per_post = (posts.where(F.col("author_id").isNotNull() & F.col("id").isNotNull())
                .groupBy("author_id", "id")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.coalesce(F.max("like_count"), F.lit(0)).alias("likes")))
    per_author = per_post.groupBy("author_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("likes").cast("bigint").alias("likes"))
    return per_author.orderBy(F.col("posts").desc(), F.col("author_id"))


def _posts_with_hashtags(posts: DataFrame) -> DataFrame:
    """Per post id: greatest like_count (null when all null) and the union of
    the hashtags of all its rows."""
    return (posts.where(F.col("id").isNotNull())
            .select("id", "like_count", F.array_distinct(X.hashtag_tokens("text")).alias("tags"))
            .groupBy("id")
            .agg(F.max("like_count").alias("like_count"),
                 F.array_distinct(F.flatten(F.collect_list("tags"))).alias("tags")))


def top_liked_per_hashtag(posts: DataFrame, k: int = 3) -> DataFrame:
    """For each hashtag its ``k`` most-liked posts: hashtag, rank, id, like_count."""
    per_post = _posts_with_hashtags(posts.where(F.col("like_count").isNotNull()))
    occ = per_post.select("id", "like_count", F.explode("tags").alias("hashtag"))
    top = top_k_per_group(occ, "hashtag", [F.col("like_count").desc(), F.col("id")], k)
    return top.select("hashtag", F.col("rank").cast("int"), "id", "like_count")


def hashtag_engagement(posts: DataFrame) -> DataFrame:
    """Per hashtag: distinct posts, their summed likes (null as 0) and the average."""
    per_post = _posts_with_hashtags(posts)
    occ = per_post.select(F.coalesce("like_count", F.lit(0)).alias("likes"),
                          F.explode("tags").alias("hashtag"))
    return (occ.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"),
                                       F.sum("likes").cast("bigint").alias("likes"))
            .withColumn("avg_likes", F.col("likes") / F.col("posts")))


def hashtag_reach(posts: DataFrame, followers: DataFrame) -> DataFrame:
    """Per hashtag: distinct authors and the sum of their declared followers.

    ``followers`` is ``(id, followers)`` for users with a profile; authors
    without one count 0. The join is on author id against one row per user.
    """
    pairs = (posts.where(F.col("author_id").isNotNull() & F.col("text").contains("#"))
             .select("author_id", F.explode(X.hashtag_tokens("text")).alias("hashtag"))
             .distinct())
    joined = pairs.join(followers.withColumnRenamed("id", "author_id"), "author_id", "left")
    return joined.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("authors"),
        F.coalesce(F.sum("followers"), F.lit(0)).cast("bigint").alias("reach"))


def duplicate_text_posts(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """Texts posted under at least ``min_posts`` distinct ids, with their authors.

    Distinct counting is planned as an aggregation on (text, id) first, so a
    template repeated in a third of all rows is still spread over many tasks.
    """
    rows = posts.where(F.col("id").isNotNull() & F.col("text").isNotNull() & (F.col("text") != ""))
    return (rows.groupBy("text").agg(F.count_distinct("id").alias("posts"),
                                     F.count_distinct("author_id").alias("authors"))
            .where(F.col("posts") >= min_posts))


def language_counts(posts: DataFrame) -> DataFrame:
    return posts.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("id").alias("posts"))


def burst_authors(posts: DataFrame, min_rows: int = 30, minutes: int = 10) -> DataFrame:
    """Author and aligned ten-minute window with at least ``min_rows`` rows."""
    rows = posts.where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
    w = F.window("created_at", f"{minutes} minutes")
    return (rows.groupBy("author_id", w.alias("w")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= min_rows)
            .select("author_id", F.col("w.start").alias("window_start"), "rows"))


def archive_quality(kinds: DataFrame) -> DataFrame:
    """Rows per kind (post, error, unreadable) plus ``repeat``: post rows beyond
    the first of each post id. ``kinds`` is ``(kind, id)`` per archive row."""
    per_kind = kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))
    with_id = kinds.where((F.col("kind") == "post") & F.col("id").isNotNull())
    repeats = with_id.agg((F.count(F.lit(1)) - F.count_distinct("id")).alias("rows")) \
        .select(F.lit("repeat").alias("kind"), "rows").where(F.col("rows") > 0)
    return per_kind.unionByName(repeats)
