"""Jobs that keep a table: a second run on the same input finds the same rows."""

import os

import pytest

from feedscope.plans import feed, graph


@pytest.mark.parametrize("job", [feed.compact_feed_archive, graph.latest_profiles, graph.follow_changes])
def test_second_run_changes_nothing(spark, tiny_dir, work, job):
    table = os.path.join(work, "table")
    first = sorted(map(repr, job(spark, tiny_dir, table).collect()))
    assert first and sorted(map(repr, job(spark, tiny_dir, table).collect())) == first
