"""Feed-line classification and parsing with a declared schema."""

import datetime as dt

from pyspark.sql import functions as F

from feedscope.sources.feed import classify_feed_lines, feed_posts

T0 = dt.datetime(2026, 3, 6, 12, 0, 0)
# Made-up feed lines: a post, a repeat with more likes, an error envelope,
# keep-alives, a cut-off line, a post without metrics, an escaped text and
# JSON that is not a post.
LINES = [
    ("f-1", 1, T0, '{"data":{"id":"1","text":"#a bad","author_id":"9","created_at":"2026-03-06T11:00:00.000Z","public_metrics":{"like_count":1}}}'),
    ("f-1", 2, T0, '{"data":{"id":"1","text":"#a bad","author_id":"9","created_at":"2026-03-06T11:00:00.000Z","public_metrics":{"like_count":5}}}'),
    ("f-1", 3, T0, '{"errors":[{"title":"rate-limit","detail":"x"}]}'),
    ("f-1", 4, T0, ""),
    ("f-1", 5, T0, "\r"),
    ("f-1", 6, T0, '{"data":{"id":"2","te'),
    ("f-1", 7, T0, '{"data":{"id":"3","text":"caf\\u00e9 #b","created_at":"not a time"}}'),
    ("f-1", 8, T0, '{"data":5}'),
    ("f-1", 9, T0, '{"other":1}'),
]


def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, landed_at timestamp, value string")


def test_line_kinds(spark):
    kinds = {r.line_no: r.kind for r in classify_feed_lines(lines(spark)).collect()}
    assert kinds == {1: "post", 2: "post", 3: "error", 4: "blank", 5: "blank", 6: "unreadable",
                     7: "post", 8: "unreadable", 9: "unreadable"}


def test_posts_are_typed(spark):
    posts = {r.line_no: r for r in feed_posts(lines(spark)).collect()}
    assert set(posts) == {1, 2, 7}
    assert posts[2].like_count == 5 and posts[1].created_at == dt.datetime(2026, 3, 6, 11, 0)
    assert posts[7].text == "café #b" and posts[7].created_at is None and posts[7].like_count is None


def test_bytes_count_utf8_plus_line_end(spark):
    row = classify_feed_lines(lines(spark)).where(F.col("line_no") == 5).first()
    assert row.bytes == 2


def test_quarantine_holds_every_rejected_line(spark, tiny_dir, work):
    from feedscope.plans import feed as FP
    from feedscope.sources.tables import read_table
    posts = FP.read_feed_posts(spark, tiny_dir, f"{work}/parsed")
    rejected = FP.feed_quarantine(spark, f"{work}/parsed")
    total = read_table(spark, tiny_dir, "feed_lines").count()
    assert posts.count() + rejected.count() == total
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"blank", "error", "unreadable"}
    assert rejected.where("file_name is null or line_no is null").count() == 0
