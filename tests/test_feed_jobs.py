"""Feed batch jobs against reference SQL; archive compaction."""

import os

import pytest

from feedscope.plans import feed as FP

from .conftest import duck, rows_of, sql_rows


@pytest.mark.parametrize("name", ["read_feed_posts", "feed_volume_per_hour"])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_feed_batch_jobs(spark, data_root, name, sf):
    d = os.path.join(data_root, sf)
    got = rows_of(getattr(FP, name)(spark, d))
    assert got == sql_rows(duck(d), getattr(FP, name.upper() + "_SQL"))


def test_compaction_keeps_freshest_like_count(spark, tiny_dir):
    got = {r.id: r.like_count for r in FP.compact_feed_archive(spark, tiny_dir).collect()}
    con = duck(tiny_dir)
    want = dict(con.execute(FP.FEED_POSTS_CTE + """
        SELECT id, max(like_count) FROM (
          SELECT data.id AS id, data.public_metrics.like_count AS like_count FROM post_archive
          WHERE data.id IS NOT NULL
          UNION ALL SELECT id, like_count FROM feed_posts WHERE id IS NOT NULL) GROUP BY id""").fetchall())
    assert got == want


def test_upsert_archive_rerun_is_stable(spark, tiny_dir, work):
    first = FP.upsert_archive(spark, tiny_dir, f"{work}/archive")
    second = FP.upsert_archive(spark, tiny_dir, f"{work}/archive")
    assert rows_of(spark.read.parquet(first)) == rows_of(spark.read.parquet(second))
