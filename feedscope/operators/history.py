"""Profiles over time: what each export said of a user, and when it changed.

Profile exports are dated snapshots. The history table keeps a version of a
user's screen name and language from the export that first shows it to the one
that shows another. New exports are merged into the open versions alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.profiles import export_date, parse_profiles
from ..streaming.sinks import previous_batch

TRACKED = ["screen_name", "lang"]
HISTORY_SCHEMA = "id string, screen_name string, lang string, valid_from date, valid_to date"


def exported_profiles(profile_lines: DataFrame, *columns: str) -> DataFrame:
    """``(id, exported_on, <columns>)``: one row per user and export, from the user's last line there.

    All files of one date are one export. Lines without an id and files without a date are left out.
    """
    day = export_date("file_name").try_cast("date").alias("exported_on")
    last = F.max_by(F.struct(*columns), F.struct("file_name", "line_no")).alias("last")
    return (parse_profiles(profile_lines).select("id", day, "file_name", "line_no", *columns)
            .where("id IS NOT NULL AND exported_on IS NOT NULL").groupBy("id", "exported_on").agg(last)
            .select("id", "exported_on", "last.*"))


def profile_versions(exported: DataFrame) -> DataFrame:
    """Versions from ``exported_profiles`` with the tracked columns: a row where any of them changed.

    A version is valid until the user's next one; the current one has a null ``valid_to``.
    """
    own = Window.partitionBy("id").orderBy("exported_on")
    now = F.struct(*TRACKED)
    starts = exported.withColumn("changed", ~now.eqNullSafe(F.lag(now).over(own))).where("changed")
    return starts.select("id", *TRACKED, F.col("exported_on").alias("valid_from"), F.lead("exported_on").over(own).alias("valid_to"))


def add_exports(profile_lines: DataFrame, table_dir: str) -> None:
    """Add the exports among ``profile_lines`` that are newer than the history table in ``table_dir``.

    Exports are added in the order of their dates; those up to the last one
    included are skipped, so a rerun changes nothing. All files of an export are
    added together. Each call that finds new
    exports writes the history anew beside the old one, which readers use until
    the new one is complete. It is small beside an export, which lists all friends.
    """
    spark = profile_lines.sparkSession
    history = previous_batch(spark, table_dir, 1 << 62, f"{HISTORY_SCHEMA}, through date")
    through = None if history is None else history.agg(F.max("through")).first()[0]
    if through is not None:
        profile_lines = profile_lines.where(export_date("file_name").try_cast("date") > F.lit(through))
    seen = exported_profiles(profile_lines, *TRACKED)
    newest = profile_lines.agg(F.max(export_date("file_name").try_cast("date"))).first()[0]
    if newest is None:
        return
    if history is None:
        versions = profile_versions(seen)
    else:
        current = history.where("valid_to IS NULL").select("id", F.col("valid_from").alias("exported_on"), *TRACKED)
        versions = profile_versions(current.unionByName(seen)).unionByName(history.where("valid_to IS NOT NULL").drop("through"))
    (versions.withColumn("through", F.lit(newest)).write.mode("overwrite")
     .parquet(f"{table_dir}/batch_id={newest:%Y%m%d}"))


def read_history(spark, table_dir: str) -> DataFrame:
    """All versions in the history table: id, screen_name, lang, valid_from, valid_to."""
    history = previous_batch(spark, table_dir, 1 << 62, HISTORY_SCHEMA)
    return spark.createDataFrame([], HISTORY_SCHEMA) if history is None else history


def as_of(days: DataFrame, exported: DataFrame) -> DataFrame:
    """``(id, day, known)``: for each distinct ``(id, day)``, the user's row in the latest export up to that day.

    ``known`` is a struct of the columns of ``exported`` beside id and date, null if no export is early enough.
    """
    columns = [c for c in exported.columns if c not in ("id", "exported_on")]
    rows = exported.select("id", F.col("exported_on").alias("day"), F.struct(*columns).alias("known"), F.lit(False).alias("asked"))
    asked = days.distinct().select("id", "day", F.lit(None).cast(rows.schema["known"].dataType).alias("known"), F.lit(True).alias("asked"))
    # A user has one row per export and day, however often it posts.
    until = Window.partitionBy("id").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.unionByName(asked).withColumn("known", F.last("known", ignorenulls=True).over(until))
            .where("asked").drop("asked"))


def engagement_rates(posts: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Likes of each post relative to the followers its author had when it was posted.

    A post id in several rows counts once, with its greatest like count, earliest
    time and smallest author id. The follower count is that of the latest export
    on or before the UTC day of the post, so later exports never change a row.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    once = (posts.where("id IS NOT NULL").groupBy("id")
            .agg(F.min("author_id").alias("author_id"), F.max("like_count").alias("like_count"), F.min("created_at").alias("created_at"))
            .withColumn("day", day))
    asked = once.where("author_id IS NOT NULL AND day IS NOT NULL").select(F.col("author_id").alias("id"), "day")
    known = as_of(asked, exported_profiles(profile_lines, "followers_count")).select(
        F.col("id").alias("author_id"), "day", "known.followers_count")
    rate = F.when(F.col("followers_count") >= 1, F.col("like_count") / F.col("followers_count"))
    return (once.join(known, ["author_id", "day"], "left")
            .select("id", "author_id", "like_count", "followers_count", rate.alias("likes_per_follower")))
