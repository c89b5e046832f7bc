"""Words typical of flagged texts, on rows made up for the test."""

from math import log

import pytest

from feedscope.operators.text import lexicon_candidates


def test_score_by_hand(spark):
    texts = ["bad queue", "Bad, queue!", "bad queue", "nice day", "day trip", "queue day", "#queue @bad http://bad", "", None]
    posts = spark.createDataFrame([(t,) for t in texts], "text string")
    got = lexicon_candidates(posts, spark.createDataFrame([("bad",)], "word string")).collect()
    # Seven distinct texts, two of them flagged; "queue" stands in three texts, both flagged ones among them.
    n, cells = 7, [(2, 3, 2), (1, 3, 5), (0, 4, 2), (4, 4, 5)]
    want = 2 * sum(o * log(o * n / (row * column)) for o, row, column in cells if o)
    assert [tuple(r)[:3] for r in got] == [("queue", 3, 2)]
    assert got[0].score == pytest.approx(want)


def test_no_posts(spark):
    empty = spark.createDataFrame([], "text string")
    assert lexicon_candidates(empty, spark.createDataFrame([("bad",)], "word string")).count() == 0
