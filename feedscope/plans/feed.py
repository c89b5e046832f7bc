"""Batch jobs over the landed feed lines (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as X

from ..session import work_dir
from ..sources import feed as FD
from ..sources.archive import archive_posts
from ..sources.tables import read_table

ARCHIVE_COLUMNS = ("id", "text", "author_id", "created_at", "lang",
                   "like_count", "retweet_count", "reply_count", "quote_count")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def read_feed_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed posts of the landed feed; other lines go to a quarantine.

    The lines are parsed once and written partitioned by kind under
    ``out_dir`` (a fresh work folder by default): ``kind=post`` holds the
    posts, the other partitions the rejected lines with file name, line
    number and reason. Returns the posts.
    """
    out = out_dir or f"{work_dir(spark, 'feed-posts')}/parsed"
    FD.split_feed(_lines(spark, data_dir), out)
    return (spark.read.parquet(out).where(F.col("kind") == "post")
            .select(*FD.POST_COLUMNS))


def feed_quarantine(spark: SparkSession, parsed_dir: str) -> DataFrame:
    """Rejected lines of a parse written by :func:`read_feed_posts`."""
    return (spark.read.parquet(parsed_dir).where(F.col("kind") != "post")
            .select("file_name", "line_no", F.col("kind").alias("reason"), F.col("rejected").alias("value")))


def feed_volume_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines and bytes landed per UTC hour."""
    lines = _lines(spark, data_dir)
    return (lines.groupBy(X.utc_hour("landed_at").alias("hour"))
            .agg(F.count_distinct("file_name").alias("files"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum(F.octet_length("value") + 1).cast("bigint").alias("bytes")))


def merge_observations(observations: DataFrame) -> DataFrame:
    """One row per post id: the observation with the greatest like count
    (null below every number), ties broken deterministically by the row."""
    others = [c for c in ARCHIVE_COLUMNS if c not in ("id", "like_count")]
    best = F.max(F.struct(F.col("like_count").isNotNull().alias("_has"),
                          F.col("like_count"), *[F.col(c) for c in others])).alias("_m")
    return (observations.groupBy("id").agg(best)
            .select("id", *[F.col("_m").getField(c).alias(c) for c in ARCHIVE_COLUMNS if c != "id"])
            .select(*ARCHIVE_COLUMNS))


def compact_feed_archive(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The archive merged with the feed: one row per post id with its freshest like count.

    Upserts into the archive table under ``table_dir`` (a fresh work folder by
    default) and returns its new version.
    """
    return spark.read.parquet(upsert_archive(spark, data_dir, table_dir or work_dir(spark, "archive")))


def upsert_archive(spark: SparkSession, data_dir: str, table_dir: str) -> str:
    """Merge the feed into a versioned archive table under ``table_dir``.

    Version v+1 is the merge of version v (or the source archive) with the
    feed, written by id with overwrite; a rerun on the same inputs writes the
    same rows. Non-post lines go to ``table_dir/quarantine``. Returns the path
    of the new version.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(root):
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                versions.append(int(name[2:]))
    lines = _lines(spark, data_dir)
    classified = FD.classify_feed_lines(lines)
    FD.quarantine_rows(classified).write.mode("overwrite").parquet(f"{table_dir}/quarantine")
    if versions:
        base = spark.read.parquet(f"{table_dir}/v={max(versions)}")
    else:
        base = archive_posts(read_table(spark, data_dir, "post_archive")).where(F.col("id").isNotNull())
    feed = classified.where((F.col("kind") == "post") & F.col("id").isNotNull())
    merged = merge_observations(base.select(*ARCHIVE_COLUMNS).unionByName(feed.select(*ARCHIVE_COLUMNS)))
    nxt = f"{table_dir}/v={max(versions) + 1 if versions else 1}"
    merged.repartition("id").sortWithinPartitions("id").write.mode("overwrite").parquet(nxt)
    return nxt


# ------------------------------------------------------ DuckDB reference SQL
# A line is a post when it is a JSON object whose ``data`` is an object.

FEED_POSTS_CTE = r"""
WITH parsed AS (
  SELECT file_name, line_no, landed_at, value,
         CASE WHEN json_valid(value) THEN json_type(value) END AS top_type,
         CASE WHEN json_valid(value) THEN json_type(value, '$.data') END AS data_type,
         CASE WHEN json_valid(value) THEN json_type(value, '$.errors') END AS errors_type
  FROM feed_lines),
feed_posts AS (
  SELECT file_name, line_no, landed_at,
         json_extract_string(value, '$.data.id') AS id,
         json_extract_string(value, '$.data.text') AS text,
         json_extract_string(value, '$.data.author_id') AS author_id,
         TRY_CAST(json_extract_string(value, '$.data.created_at') AS TIMESTAMPTZ) AS created_at,
         json_extract_string(value, '$.data.lang') AS lang,
         TRY_CAST(json_extract(value, '$.data.public_metrics.like_count') AS BIGINT) AS like_count
  FROM parsed WHERE top_type = 'OBJECT' AND data_type = 'OBJECT'),
feed_tokens AS (
  SELECT * FROM (
    SELECT file_name, line_no, landed_at, id, created_at,
           unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS token
    FROM feed_posts) WHERE token <> ''),
lexicon AS (
  SELECT DISTINCT word FROM negative_words WHERE word IS NOT NULL AND word <> '')
"""

READ_FEED_POSTS_SQL = FEED_POSTS_CTE + """
SELECT file_name, line_no, id, text, author_id, created_at, lang, like_count FROM feed_posts"""
FEED_VOLUME_PER_HOUR_SQL = """
SELECT date_trunc('hour', landed_at) AS hour, count(DISTINCT file_name) AS files, count(*) AS lines,
       sum(octet_length(encode(value)) + 1)::BIGINT AS bytes
FROM feed_lines GROUP BY 1"""
