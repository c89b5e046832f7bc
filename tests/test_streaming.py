"""Streaming jobs: stream equals batch, restarts count nothing twice."""

import datetime as dt

from feedscope.streaming import jobs as J
from feedscope.streaming.sinks import KeyedTable
from feedscope.streaming.sources import land_line_records, line_record_stream


def make_lines(spark, files):
    rows = []
    for name, landed, texts in files:
        for i, (created, text) in enumerate(texts, start=1):
            value = ('{"data":{"id":"%s-%d","text":"%s","author_id":"a","created_at":"%s",'
                     '"public_metrics":{"like_count":%d}}}') % (name, i, text, created, i)
            rows.append((name, i, landed, value))
    return spark.createDataFrame(rows, "file_name string, line_no int, landed_at timestamp, value string")


def h(x):
    return dt.datetime(2026, 3, 6, x, 0, 0)


# Made-up landed files. The third file carries one post created more than two
# hours before the greatest earlier creation time, which must be dropped.
FILES = [
    ("f1", h(10), [("2026-03-06T09:10:00.000Z", "#a #b"), ("2026-03-06T09:50:00.000Z", "#a")]),
    ("f2", h(12), [("2026-03-06T11:30:00.000Z", "#a")]),
    ("f3", h(13), [("2026-03-06T09:20:00.000Z", "#late"), ("2026-03-06T09:31:00.000Z", "#b")]),
]


def test_restart_counts_nothing_twice(spark, work):
    landed = f"{work}/landed"
    land_line_records(spark, make_lines(spark, FILES[:2]), landed)
    first = J.hashtag_upsert(line_record_stream(spark, landed), work)
    assert {r.hashtag: r.n for r in first.collect()} == {"#a": 3, "#b": 1}
    land_line_records(spark, make_lines(spark, FILES[2:]), f"{landed}-more")
    # Move the new file into the watched folder as a landing spooler would.
    import shutil
    import os
    for d in os.listdir(f"{landed}-more"):
        if d.startswith("file_name="):
            shutil.copytree(f"{landed}-more/{d}", f"{landed}/{d}")
    again = J.hashtag_upsert(line_record_stream(spark, landed), work)
    assert {r.hashtag: r.n for r in again.collect()} == {"#a": 3, "#b": 2, "#late": 1}


def test_windows_drop_late_posts(spark, work):
    landed = f"{work}/landed"
    land_line_records(spark, make_lines(spark, FILES), landed)
    got = {(r.window_start, r.hashtag): r.n for r in J.hashtag_windows(line_record_stream(spark, landed), work).collect()}
    assert got == {(h(9), "#a"): 2, (h(9), "#b"): 2, (h(11), "#a"): 1}


def test_sessions_and_dedupe(spark, work):
    landed = f"{work}/landed"
    land_line_records(spark, make_lines(spark, FILES), landed)
    sessions = J.author_sessions(line_record_stream(spark, landed), f"{work}/s").collect()
    assert sorted((r.session_start, r.posts) for r in sessions) == [
        (dt.datetime(2026, 3, 6, 9, 10), 3), (dt.datetime(2026, 3, 6, 11, 30), 1)]
    firsts = J.dedupe_posts(line_record_stream(spark, landed), f"{work}/d").collect()
    assert len(firsts) == 5


def one_by_one(spark, files, landed):
    """A stream that takes one landed file per micro-batch, in landing order."""
    land_line_records(spark, make_lines(spark, files), landed, stamp=True)
    return line_record_stream(spark, landed, 1)


def test_closed_windows_leave_the_state(spark, work):
    files = FILES + [("f4", h(15), [("2026-03-06T14:00:00.000Z", "#z")])]
    result = {(r.window_start, r.hashtag): r.n for r in
              J.hashtag_windows(one_by_one(spark, files, f"{work}/landed"), f"{work}/w").collect()}
    assert result == {(h(9), "#a"): 2, (h(9), "#b"): 2, (h(11), "#a"): 1, (h(14), "#z"): 1}
    last_open = spark.read.parquet(f"{work}/w/open").where("batch_id = 3").collect()
    assert {(r.window_start, r.hashtag) for r in last_open} == {(h(14), "#z")}
    closed = spark.read.parquet(f"{work}/w/closed").collect()
    assert sorted((r.window_start, r.hashtag, r.n) for r in closed) == [
        (h(9), "#a", 2), (h(9), "#b", 2), (h(11), "#a", 1)]


def _land_more(spark, files, landed, tag):
    import os
    import shutil
    land_line_records(spark, make_lines(spark, files), f"{landed}-{tag}")
    for d in os.listdir(f"{landed}-{tag}"):
        if d.startswith("file_name="):
            shutil.copytree(f"{landed}-{tag}/{d}", f"{landed}/{d}")


def test_windows_and_sessions_survive_a_restart(spark, work):
    files = FILES + [("f4", h(15), [("2026-03-06T14:00:00.000Z", "#z"), ("2026-03-06T14:20:00.000Z", "#a")])]
    once = f"{work}/once"
    land_line_records(spark, make_lines(spark, files), once)
    want_w = sorted(map(tuple, J.hashtag_windows(line_record_stream(spark, once), f"{work}/w1").collect()))
    want_s = sorted(map(tuple, J.author_sessions(line_record_stream(spark, once), f"{work}/s1").collect()))
    parts = f"{work}/parts"
    land_line_records(spark, make_lines(spark, files[:2]), parts)
    J.hashtag_windows(line_record_stream(spark, parts), f"{work}/w2").collect()
    J.author_sessions(line_record_stream(spark, parts), f"{work}/s2").collect()
    _land_more(spark, files[2:], parts, "more")
    got_w = sorted(map(tuple, J.hashtag_windows(line_record_stream(spark, parts), f"{work}/w2").collect()))
    got_s = sorted(map(tuple, J.author_sessions(line_record_stream(spark, parts), f"{work}/s2").collect()))
    assert got_w == want_w
    assert got_s == want_s


def test_capture_window_stops_and_boards_are_published_per_batch(spark, work):
    import os
    import time
    lines = one_by_one(spark, FILES, f"{work}/landed")
    start = time.time()
    board = J.trending_hashtags(lines, f"{work}/t", timeout=12,
                                available_now=False)
    assert time.time() - start < 60
    assert {r.hashtag: r.n for r in board.collect()} == {"#a": 3, "#b": 2, "#late": 1}
    batches = [d for d in os.listdir(f"{work}/t/boards") if d.startswith("batch_id=")]
    assert len(batches) >= len(FILES)
    for d in batches:
        assert spark.read.parquet(f"{work}/t/boards/{d}").count() <= 20


def test_any_number_of_files_per_batch_gives_the_same_rows(spark, work):
    # The last file has no hashtags, so its batch adds no window.
    files = FILES + [("f+4", h(15), [("2026-03-06T14:00:00.000Z", "#z")]), ("f5", h(21), [("2026-03-06T20:00:00.000Z", "plain")])]
    land_line_records(spark, make_lines(spark, files), f"{work}/landed", stamp=True)
    jobs = (J.hashtag_windows, J.hashtag_sliding_windows, J.author_sessions, J.dedupe_posts)
    for k, job in enumerate(jobs):
        results = [sorted(map(tuple, job(line_record_stream(spark, f"{work}/landed", n), f"{work}/{k}-{n}").collect()))
                   for n in (1, 2, None)]
        assert results[0] == results[1] == results[2] and results[0], job.__name__
        assert len(set(results[0])) == len(results[0])


def test_keyed_table_keeps_one_row_per_key(spark, work):
    import os
    schema = "word string, n bigint"
    table = KeyedTable(spark, f"{work}/table", "word", schema, every=4)
    want = {}

    def write(b):
        changed = {w: b * 10 for w in ("always", f"new{b}", f"third{b % 3}")}
        want.update(changed)
        table.write(spark.createDataFrame(list(changed.items()), schema), b)

    for b in range(11):
        write(b)
        if b in (3, 7):  # just compacted
            on_disk = spark.read.parquet(*[f"{work}/table/{d}" for d in os.listdir(f"{work}/table")])
            assert on_disk.count() == len(want)
            write(b)  # a batch replayed after its compaction
        assert {r.word: r.n for r in table.read().collect()} == want


def test_enriched_posts_keep_order_and_survive_a_restart(spark, work):
    # Made-up posts; "bad" stands twice in one of them and the lexicon was read with a repeated row.
    text = "bad #a http://x.example/1 awful bad #b #a"
    files = [("f1", h(10), [("2026-03-06T09:10:00.000Z", text)]), ("f2", h(11), [("2026-03-06T10:10:00.000Z", "fine")])]
    profiles = spark.createDataFrame([("nobody", "x", 1)], "id string, screen_name string, followers_count int")
    lexicon = spark.createDataFrame([("bad",), ("awful",)], "word string")
    landed = f"{work}/landed"
    land_line_records(spark, make_lines(spark, files[:1]), landed)

    def run():
        return {r.file_name: r for r in J.enriched_posts(line_record_stream(spark, landed), profiles, lexicon, f"{work}/e").collect()}

    first = run()["f1"]
    assert (first.hashtags, first.urls, first.negative_words) == (["#a", "#b", "#a"], ["http://x.example/1"], ["bad", "awful", "bad"])
    assert first.screen_name is None
    _land_more(spark, files[1:], landed, "more")
    both = run()
    assert both["f1"] == first and len(both) == 2 and both["f2"].hashtags == both["f2"].negative_words == []
