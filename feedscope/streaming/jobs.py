"""Streaming analyses of the live feed.

Each function takes a streaming DataFrame of feed lines (``file_name,
line_no, landed_at, value``; see :mod:`feedscope.streaming.sources`) and a
work folder, runs the query with a checkpoint until its input is exhausted
or ``timeout`` seconds pass, and returns the result as a batch DataFrame read
from the query's sink. Rerunning with the same work folder resumes from the
checkpoint: lines already processed are not counted again.

Event-time lateness is judged per landed file, however many files a
micro-batch has: a post is late when its ``created_at`` is more than the
allowed delay before the greatest ``created_at`` landed earlier
(:class:`Lateness`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as X
from ..operators.ranking import ranked
from ..operators.text import lexicon_hits
from ..sources.feed import classify_feed_lines, feed_posts
from . import runner
from .sinks import KeyedTable, batch_writer, latest_snapshot, previous_batch


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _hashtags(posts: DataFrame, keep=()) -> DataFrame:
    return posts.select(*keep, F.explode(X.hashtag_tokens("text")).alias("hashtag"))


# ------------------------------------------------------------ leaderboards

def hashtag_leaderboard(lines: DataFrame, k: int = 20) -> DataFrame:
    """Running hashtag counts, top ``k``; a complete-mode stream."""
    counts = _hashtags(feed_posts(lines)).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    return ranked(counts, "n", "hashtag", k)


def trending_hashtags(lines: DataFrame, work: str, k: int = 20, timeout: float | None = None,
                      available_now: bool = True) -> DataFrame:
    """Publish the top ``k`` hashtags after every micro-batch; return the last board."""
    spark = _spark(lines)
    out = f"{work}/boards"
    runner.run(hashtag_leaderboard(lines, k), f"{work}/checkpoint", timeout, output_mode="complete",
               foreach_batch=batch_writer(out), available_now=available_now)
    schema = "hashtag string, n bigint"
    if not _exists(spark, out):
        return _empty(spark, schema)
    return ranked(latest_snapshot(spark, out, schema), "n", "hashtag", k)


def negative_words(lines: DataFrame, lexicon: DataFrame, work: str, timeout: float | None = None,
                   available_now: bool = True) -> DataFrame:
    """Running hits per lexicon word, the whole table published after every batch.

    The lexicon is read once per run and joined to the tokens as a static table.
    """
    spark = _spark(lines)
    lexicon = lexicon.persist()
    counts = (lexicon_hits(feed_posts(lines), lexicon)
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    board = counts.orderBy(F.col("n").desc(), F.col("word"))
    out = f"{work}/boards"
    runner.run(board, f"{work}/checkpoint", timeout, output_mode="complete",
               foreach_batch=batch_writer(out), available_now=available_now)
    schema = "word string, n bigint"
    if not _exists(spark, out):
        return _empty(spark, schema)
    return ranked(latest_snapshot(spark, out, schema), "n", "word")


def top_liked_posts(lines: DataFrame, work: str, k: int = 20, timeout: float | None = None) -> DataFrame:
    """Top ``k`` posts by their greatest like count seen so far.

    A post's greatest like count only grows, so the ``k``-th best value never
    falls and a post outside the board can only enter it in a batch that
    raises its own count. Each batch therefore merges its per-post maxima
    into the previous board alone: the state is ``k`` rows, not every post.
    """
    spark = _spark(lines)
    out = f"{work}/boards"
    schema = "id string, like_count bigint"

    def merge(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy("id").agg(F.max("like_count").alias("like_count"))
        prev = previous_batch(spark, out, batch_id, schema)
        if prev is not None:
            best = best.unionByName(prev)
        board = ranked(best.groupBy("id").agg(F.max("like_count").alias("like_count")), "like_count", "id", k)
        board.coalesce(1).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    posts = feed_posts(lines).where(F.col("id").isNotNull() & F.col("like_count").isNotNull())
    runner.run(posts.select("id", "like_count"), f"{work}/checkpoint", timeout, output_mode="append",
               foreach_batch=merge)
    if not _exists(spark, out):
        return _empty(spark, schema)
    return ranked(latest_snapshot(spark, out, schema), "like_count", "id", k)


# ------------------------------------------------------------- upsert tables

def _upserted_counts(counts: DataFrame, key: str, work: str, timeout: float | None) -> DataFrame:
    table = KeyedTable(_spark(counts), f"{work}/table", key, f"{key} string, n bigint")
    runner.run(counts, f"{work}/checkpoint", timeout, output_mode="update", foreach_batch=table.write)
    return table.read()


def url_counts(lines: DataFrame, work: str, timeout: float | None = None) -> DataFrame:
    """Running URL counts; each batch emits only changed counts (update mode)."""
    occ = feed_posts(lines).select(F.explode(X.url_tokens("text")).alias("url"))
    counts = occ.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    return ranked(_upserted_counts(counts, "url", work, timeout), "n", "url")


def hashtag_upsert(lines: DataFrame, work: str, timeout: float | None = None) -> DataFrame:
    """All-time hashtag counts kept current by upserting changed counts per batch."""
    counts = _hashtags(feed_posts(lines)).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    return _upserted_counts(counts, "hashtag", work, timeout)


# ------------------------------------------------------------------- alerts

def _append_to_files(stream: DataFrame, work: str, schema: str, timeout: float | None) -> DataFrame:
    """Append rows to a Parquet file sink (exactly once through its commit log)."""
    spark = _spark(stream)
    out = f"{work}/table"
    runner.run(stream, f"{work}/checkpoint", timeout, output_mode="append", fmt="parquet", path=out)
    if not _exists(spark, out):
        return _empty(spark, schema)
    return spark.read.schema(schema).parquet(out)


def _table_of_batches(stream: DataFrame, work: str, schema: str, timeout: float | None, write) -> DataFrame:
    """Run a stream whose batches each write a folder of ``table``; read all of them back."""
    spark, out = _spark(stream), f"{work}/table"
    runner.run(stream, f"{work}/checkpoint", timeout, output_mode="append", foreach_batch=write)
    if not _exists(spark, out):
        return _empty(spark, schema)
    return spark.read.schema(schema + ", batch_id bigint").parquet(out).drop("batch_id")


def flagged_posts(lines: DataFrame, lexicon: DataFrame, work: str, timeout: float | None = None) -> DataFrame:
    """One alert per arriving post line with lexicon hits: file_name, line_no, id, n."""
    def alerts(batch: DataFrame) -> DataFrame:
        return (lexicon_hits(batch, lexicon, ("file_name", "line_no", "id"))
                .groupBy("file_name", "line_no", "id").agg(F.count(F.lit(1)).alias("n")))

    posts = feed_posts(lines).select("file_name", "line_no", "id", "text")
    return _table_of_batches(posts, work, "file_name string, line_no int, id string, n bigint", timeout,
                             batch_writer(f"{work}/table", alerts))


ENRICHED_SCHEMA = ("file_name string, line_no int, id string, author_id string, created_at timestamp, like_count bigint, "
                   "screen_name string, followers_count int, hashtags array<string>, urls array<string>, "
                   "negative_words array<string>")


def enriched_posts(lines: DataFrame, profiles: DataFrame, lexicon: DataFrame, work: str,
                   timeout: float | None = None) -> DataFrame:
    """Every arriving post line with its author's profile and the hashtags, links and negative words of its text.

    ``profiles`` has one row per user id. The lists keep the order and the
    repeats of the text and are empty, not null, without a match. Only tokens
    that are in the lexicon are shuffled, with their places.
    """
    columns = [c.split()[0] for c in ENRICHED_SCHEMA.split(", ")]
    known = profiles.select(F.col("id").alias("author_id"), "screen_name", "followers_count")
    line = ["file_name", "line_no"]

    def enrich(batch: DataFrame) -> DataFrame:
        tokens = batch.select(*line, F.posexplode(X.split_tokens("text")).alias("at", "word"))
        hits = (tokens.join(lexicon, "word").groupBy(*line)
                .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).getField("word").alias("negative_words")))
        none = F.array().cast("array<string>")
        return (batch.withColumns({"hashtags": F.coalesce(X.hashtag_tokens("text"), none), "urls": F.coalesce(X.url_tokens("text"), none)})
                .join(known, "author_id", "left").join(hits, line, "left")
                .withColumn("negative_words", F.coalesce("negative_words", none)).select(*columns))

    posts = feed_posts(lines).drop("lang")
    return _table_of_batches(posts, work, ENRICHED_SCHEMA, timeout, batch_writer(f"{work}/table", enrich))


def late_posts(lines: DataFrame, work: str, max_delay_seconds: int = 3600,
               timeout: float | None = None) -> DataFrame:
    """Posts landing more than ``max_delay_seconds`` after their creation time."""
    posts = feed_posts(lines, with_landed_at=True).where(F.col("created_at").isNotNull())
    delay_us = F.unix_micros("landed_at") - F.unix_micros("created_at")
    alerts = (posts.where(delay_us > F.lit(max_delay_seconds * 1_000_000))
              .select("file_name", "line_no", "id", "created_at", "landed_at",
                      F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))
    schema = ("file_name string, line_no int, id string, created_at timestamp, "
              "landed_at timestamp, delay_seconds bigint")
    return _append_to_files(alerts, work, schema, timeout)


def file_health(lines: DataFrame, work: str, timeout: float | None = None) -> DataFrame:
    """One row per landed file: lines, posts, errors, blank and unreadable counts.

    A landed file is never split across micro-batches, so each batch's
    per-file counts are final; no state is kept between batches.
    """
    spark = _spark(lines)
    kinds = classify_feed_lines(lines).select("file_name", "landed_at", "kind")

    def per_file(batch: DataFrame) -> DataFrame:
        k = F.col("kind")
        return batch.groupBy("file_name").agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(k == "post", 1)).alias("posts"),
            F.count(F.when(k == "error", 1)).alias("errors"),
            F.count(F.when(k == "blank", 1)).alias("blank"),
            F.count(F.when(k == "unreadable", 1)).alias("unreadable"))

    out = f"{work}/table"
    runner.run(kinds, f"{work}/checkpoint", timeout, output_mode="append",
               foreach_batch=batch_writer(out, per_file))
    schema = ("file_name string, landed_at timestamp, lines bigint, posts bigint, errors bigint, "
              "blank bigint, unreadable bigint")
    if not _exists(spark, out):
        return _empty(spark, schema)
    return spark.read.schema(schema + ", batch_id bigint").parquet(out).drop("batch_id")


# ------------------------------------------------------------ deduplication

FIRST_SEEN_SCHEMA = ("id string, file_name string, line_no int, author_id string, "
                     "created_at timestamp, like_count bigint")


def dedupe_posts(lines: DataFrame, work: str, timeout: float | None = None) -> DataFrame:
    """Keep the first delivery of each post id, in landing, file and line order.

    Each batch picks the earliest line of every id and drops the ids that an
    earlier batch has written. A replayed batch reads the same earlier folders
    and replaces its own.
    """
    spark, out = _spark(lines), f"{work}/table"
    columns = [c.split()[0] for c in FIRST_SEEN_SCHEMA.split(", ")]

    def write(batch: DataFrame, batch_id: int) -> None:
        first = (batch.groupBy("id").agg(F.min_by(F.struct(*columns), F.struct("landed_at", "file_name", "line_no")).alias("p"))
                 .select("p.*"))
        if previous_batch(spark, out, batch_id, FIRST_SEEN_SCHEMA) is not None:
            seen = (spark.read.schema("id string, batch_id bigint").parquet(out)
                    .where(F.col("batch_id") < batch_id).select("id"))
            first = first.join(seen, "id", "left_anti")
        first.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    posts = feed_posts(lines, with_landed_at=True).where(F.col("id").isNotNull())
    return _table_of_batches(posts, work, FIRST_SEEN_SCHEMA, timeout, write)


# --------------------------------------------------------------- event time

class Lateness:
    """Drop posts created more than ``delay_us`` before the greatest
    ``created_at`` of posts landed earlier.

    The rule holds per landed file, however many files a micro-batch has: the
    greatest creation time of each landing time is one row, their running
    maximum gives what each file is judged by, and the greatest of all earlier
    batches is kept in a one-row table under ``path``. A replayed batch reads
    the same previous row and rewrites its own, so replays change nothing.
    """

    def __init__(self, spark: SparkSession, path: str, delay_us: int):
        self.spark, self.path, self.delay_us = spark, path, delay_us

    def previous_max(self, batch_id: int):
        """The greatest creation time (microseconds) of batches before ``batch_id``."""
        prev = previous_batch(self.spark, self.path, batch_id, "max_us bigint")
        return None if prev is None else prev.agg(F.max("max_us")).first()[0]

    def on_time(self, batch: DataFrame, batch_id: int) -> DataFrame:
        prev = self.previous_max(batch_id)
        posts = batch.where(F.col("created_at").isNotNull())
        landed = posts.groupBy("landed_at").agg(F.max(F.unix_micros("created_at")).alias("max_us"))
        now = landed.agg(F.max("max_us")).first()[0]
        running = max((v for v in (prev, now) if v is not None), default=None)
        (self.spark.createDataFrame([(running,)], "max_us bigint")
         .write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}"))
        # One row per landing time, so one task can order them.
        earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
        before = landed.select("landed_at", F.greatest(F.max("max_us").over(earlier),
                                                       F.lit(prev).cast("bigint")).alias("_before"))
        return (posts.join(before, "landed_at")
                .where(F.col("_before").isNull() | (F.unix_micros("created_at") >= F.col("_before") - self.delay_us))
                .drop("_before"))


def _windowed_counts(lines: DataFrame, work: str, window: F.Column, timeout: float | None,
                     delay_us: int = 2 * 3600 * 1_000_000) -> DataFrame:
    """On-time hashtag counts per event-time window, with bounded state.

    Each batch adds its counts to the open windows of the previous batch.
    A window whose end is at or before the watermark (greatest creation time
    so far minus the delay) can receive no more on-time posts: it is appended
    once, final, to ``closed`` and dropped from the open state, so the state
    only holds windows inside the watermark horizon. Both tables are written
    per batch with overwrite, so a replayed batch changes nothing.
    """
    spark = _spark(lines)
    late = Lateness(spark, f"{work}/watermark", delay_us)
    state_path, closed_path = f"{work}/open", f"{work}/closed"
    schema = "window_start timestamp, window_end timestamp, hashtag string, n bigint"
    key = ["window_start", "window_end", "hashtag"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        occ = _hashtags(late.on_time(batch, batch_id), ("created_at",)).select(window.alias("w"), "hashtag")
        counts = (occ.groupBy("w", "hashtag").agg(F.count(F.lit(1)).alias("n"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "hashtag", "n"))
        prev = previous_batch(spark, state_path, batch_id, schema)
        if prev is not None:
            counts = counts.unionByName(prev)
        merged = counts.groupBy(*key).agg(F.sum("n").cast("bigint").alias("n")).persist()
        mark = late.previous_max(batch_id + 1)
        watermark = F.lit(mark - delay_us).cast("bigint") if mark is not None else F.lit(None).cast("bigint")
        is_closed = F.coalesce(F.unix_micros("window_end") <= watermark, F.lit(False))
        merged.where(is_closed).write.mode("overwrite").parquet(f"{closed_path}/batch_id={batch_id}")
        merged.where(~is_closed).write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}")
        merged.unpersist()
        batch.unpersist()

    posts = feed_posts(lines, with_landed_at=True).select("landed_at", "created_at", "text")
    runner.run(posts, f"{work}/checkpoint", timeout, output_mode="append", foreach_batch=per_batch)
    if not _exists(spark, state_path):
        return _empty(spark, schema)
    closed = spark.read.schema(schema + ", batch_id bigint").parquet(closed_path).drop("batch_id")
    still_open = latest_snapshot(spark, state_path, schema)
    return closed.unionByName(still_open)


def hashtag_windows(lines: DataFrame, work: str, timeout: float | None = None) -> DataFrame:
    """On-time hashtag occurrences per UTC hour of posting time."""
    return _windowed_counts(lines, work, F.window("created_at", "1 hour"), timeout)


def hashtag_sliding_windows(lines: DataFrame, work: str, timeout: float | None = None) -> DataFrame:
    """On-time hashtag occurrences over one-hour windows sliding every 15 minutes."""
    return _windowed_counts(lines, work, F.window("created_at", "1 hour", "15 minutes"), timeout)


SESSION_SCHEMA = "author_id string, session_start timestamp, last timestamp, posts bigint"


def merge_sessions(parts: DataFrame, gap_us: int) -> DataFrame:
    """Merge session pieces ``(author_id, session_start, last, posts)`` of each
    author: a piece starting at most ``gap_us`` after the latest end so far
    continues that session. Work per author is bounded by its open sessions
    and the posts of one batch."""
    w = Window.partitionBy("author_id").orderBy("session_start", "last")
    reach = F.max(F.unix_micros("last")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reach.isNull() | (F.unix_micros("session_start") - reach > gap_us), 1).otherwise(0)
    numbered = (parts.withColumn("_new", starts)
                .withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.groupBy("author_id", "_sid").agg(
        F.min("session_start").alias("session_start"), F.max("last").alias("last"),
        F.sum("posts").cast("bigint").alias("posts")).drop("_sid")


def author_sessions(lines: DataFrame, work: str, gap_minutes: int = 30,
                    timeout: float | None = None, delay_us: int = 2 * 3600 * 1_000_000) -> DataFrame:
    """Activity sessions per author over on-time posts, with bounded state.

    A post at most ``gap_minutes`` after the previous one continues the
    session; ``session_end`` is the last post plus the gap. Open sessions are
    kept per batch; one whose last post plus the gap lies before the
    watermark can never grow again, so it is appended once to ``closed`` and
    leaves the state.
    """
    spark = _spark(lines)
    late = Lateness(spark, f"{work}/watermark", delay_us)
    state_path, closed_path = f"{work}/open", f"{work}/closed"
    gap_us = gap_minutes * 60 * 1_000_000

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        posts = late.on_time(batch, batch_id).where(F.col("author_id").isNotNull()).select(
            "author_id", F.col("created_at").alias("session_start"), F.col("created_at").alias("last"),
            F.lit(1).cast("bigint").alias("posts"))
        prev = previous_batch(spark, state_path, batch_id, SESSION_SCHEMA)
        if prev is not None:
            posts = posts.unionByName(prev)
        merged = merge_sessions(posts, gap_us).persist()
        mark = late.previous_max(batch_id + 1)
        closed = (F.unix_micros("last") + gap_us < F.lit(mark - delay_us)) if mark is not None else F.lit(False)
        merged.where(closed).write.mode("overwrite").parquet(f"{closed_path}/batch_id={batch_id}")
        merged.where(~closed).write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}")
        merged.unpersist()
        batch.unpersist()

    stream = feed_posts(lines, with_landed_at=True).select("landed_at", "author_id", "created_at")
    runner.run(stream, f"{work}/checkpoint", timeout, output_mode="append", foreach_batch=per_batch)
    schema = "author_id string, session_start timestamp, session_end timestamp, posts bigint"
    if not _exists(spark, state_path):
        return _empty(spark, schema)
    done = spark.read.schema(SESSION_SCHEMA + ", batch_id bigint").parquet(closed_path).drop("batch_id")
    sessions = done.unionByName(latest_snapshot(spark, state_path, SESSION_SCHEMA))
    return sessions.select("author_id", "session_start",
                           (F.col("last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                           "posts")


# ------------------------------------------------------------ heavy hitters

def _summary_schema() -> str:
    return "hashtag string, c bigint, total bigint"


def heavy_hashtags(lines: DataFrame, work: str, counters: int = 2000, share: float = 0.005,
                   timeout: float | None = None) -> DataFrame:
    """Hashtags with at least ``share`` of all hashtag occurrences, in bounded memory.

    A Misra-Gries summary of at most ``counters`` entries is merged with each
    micro-batch's exact counts and cut back by its (counters+1)-th largest
    count, which keeps every estimate at most N/(counters+1) below the truth.
    Each batch writes its summary to its own folder, so a replayed batch
    rebuilds the same summary from the previous one.
    """
    spark = _spark(lines)
    out = f"{work}/summaries"

    def merge(batch: DataFrame, batch_id: int) -> None:
        occ = _hashtags(batch).groupBy("hashtag").agg(F.count(F.lit(1)).alias("c"))
        batch_total = occ.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
        prev_counts, prev_total = None, 0
        prev = previous_batch(spark, out, batch_id, _summary_schema())
        if prev is not None:
            prev_total = prev.agg(F.max("total")).first()[0] or 0
            prev_counts = prev.where(F.col("hashtag").isNotNull()).select("hashtag", "c")
        merged = occ if prev_counts is None else occ.unionByName(prev_counts)
        merged = merged.groupBy("hashtag").agg(F.sum("c").cast("bigint").alias("c"))
        cut_rows = merged.orderBy(F.col("c").desc()).limit(counters + 1).select("c").collect()
        cut = cut_rows[-1][0] if len(cut_rows) > counters else 0
        total = prev_total + batch_total
        kept = (merged.where(F.col("c") > cut).select("hashtag", (F.col("c") - cut).alias("c"))
                .withColumn("total", F.lit(total).cast("bigint")))
        marker = spark.createDataFrame([(None, 0, total)], _summary_schema())
        kept.unionByName(marker).coalesce(1).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    runner.run(feed_posts(lines).select("text"), f"{work}/checkpoint", timeout,
               output_mode="append", foreach_batch=merge)
    schema = "hashtag string, n_est bigint"
    if not _exists(spark, out):
        return _empty(spark, schema)
    summary = latest_snapshot(spark, out, _summary_schema())
    total = summary.agg(F.max("total")).first()[0] or 0
    threshold = share * total - total / (counters + 1)
    return (summary.where(F.col("hashtag").isNotNull() & (F.col("c") >= F.lit(threshold)))
            .select("hashtag", F.col("c").alias("n_est")))


# ------------------------------------------------------------------ landing

def land_lines(lines: DataFrame, folder: str, checkpoint: str, max_lines: int = 1000,
               timeout: float | None = None) -> None:
    """Land a stream of raw lines as text files of at most ``max_lines`` lines.

    The file sink commits each micro-batch's files in its metadata log, so
    Spark readers never see a partly written file and a restart lands no
    line twice; the last, partial batch is landed like any other.
    """
    spark = _spark(lines)
    previous = spark.conf.get("spark.sql.files.maxRecordsPerFile")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", str(max_lines))
    try:
        runner.run(lines.select("value"), checkpoint, timeout, output_mode="append", fmt="text",
                   path=folder)
    finally:
        spark.conf.set("spark.sql.files.maxRecordsPerFile", previous)


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines read back, split on newlines only so a lone CR is kept."""
    return spark.read.option("lineSep", "\n").text(folder)
