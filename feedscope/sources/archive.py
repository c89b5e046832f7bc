"""The post archive: one nested ``data`` struct per row, as a JSON reader returns it.

:func:`archive_posts` flattens it into the canonical ``posts`` relation. Only
the fields a query selects are read, through Parquet nested-column pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POST_COLUMNS = ("id", "text", "author_id", "created_at", "lang",
                "like_count", "retweet_count", "reply_count", "quote_count")


def archive_posts(post_archive: DataFrame) -> DataFrame:
    """Rows with a non-null ``data`` struct, flattened; repeats are kept."""
    d = F.col("data")
    m = d.getField("public_metrics")
    return post_archive.where(d.isNotNull()).select(
        d.getField("id").alias("id"),
        d.getField("text").alias("text"),
        d.getField("author_id").alias("author_id"),
        d.getField("created_at").alias("created_at"),
        d.getField("lang").alias("lang"),
        m.getField("like_count").alias("like_count"),
        m.getField("retweet_count").alias("retweet_count"),
        m.getField("reply_count").alias("reply_count"),
        m.getField("quote_count").alias("quote_count"),
    )


def archive_row_kinds(post_archive: DataFrame) -> DataFrame:
    """Each archive row with ``kind``: post, error or unreadable, and its post id."""
    d, e = F.col("data"), F.col("errors")
    kind = (F.when(d.isNotNull(), "post")
            .when(e.isNotNull(), "error")
            .otherwise("unreadable"))
    return post_archive.select(kind.alias("kind"), d.getField("id").alias("id"))
