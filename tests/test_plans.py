"""Physical plans: pruned scans, pushed filters, top-k without a global sort,
bounded-side matching, partial aggregation and no Python evaluation."""

import pytest

from feedscope.plans import archive as A
from feedscope.plans import graph as G


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [(A, "top_hashtags"), (A, "lexicon_counts"), (A, "flagged_posts"), (A, "top_liked_posts"),
        (A, "author_negativity"), (A, "hashtag_engagement"), (A, "top_liked_per_hashtag"),
        (G, "follower_recommender"), (G, "read_follow_edges"), (G, "mutual_follows")]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_evaluation(spark, small_dir, module, name):
    p = plan(getattr(module, name)(spark, small_dir))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_top_k_has_no_global_sort(spark, small_dir):
    p = plan(A.top_hashtags(spark, small_dir))
    assert "TakeOrderedAndProject" in p
    assert "rangepartitioning" not in p


def test_counts_are_partial_before_the_shuffle(spark, small_dir):
    p = plan(A.hashtag_counts(spark, small_dir))
    assert "partial_count" in p


def test_lexicon_is_matched_without_a_shuffle_join(spark, small_dir):
    p = plan(A.lexicon_counts(spark, small_dir))
    assert "SortMergeJoin" not in p and "ShuffledHashJoin" not in p
    assert "inset" in p.lower() or "BroadcastHashJoin" in p


def test_archive_scan_reads_only_needed_fields(spark, small_dir):
    p = A.top_liked_posts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in p.splitlines() if "FileScan" in line][0]
    assert "text" not in scan.split("ReadSchema")[-1]


def test_range_filter_reaches_the_scan(spark, small_dir):
    df = A.rising_hashtags(spark, small_dir)
    scan = [line for line in plan(df).splitlines() if "FileScan" in line][0]
    assert "created_at" in scan and "DataFilters" in scan


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    p = plan(A.top_liked_per_hashtag(spark, small_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_target_friends_are_not_shuffle_joined(spark, small_dir):
    p = plan(G.follower_recommender(spark, small_dir))
    assert "SortMergeJoin" not in p
