"""Checks and change feeds over the raw profile exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import profile as P
from ..sources.profiles import data_lines, export_date, latest_lines


def profile_file_health(profile_lines: DataFrame) -> DataFrame:
    """Per export file: lines, headers, blank, data, repeated, quoted_ids,
    bad_followers and crlf counts, to check an export before loading it."""
    v = F.col("value")
    line = P.strip_cr(v)
    kind = (F.when(P.is_header(line), "header").when(P.is_blank(line), "blank").otherwise("data"))
    followers = P.trim_space(F.get(P.masked_fields(line), 3))
    rows = profile_lines.select(
        "file_name", line.alias("line"), kind.alias("kind"), v.endswith("\r").alias("crlf"),
        P.trim_space(F.substring_index(line, ",", 1)).startswith('"').alias("quoted"),
        ((followers != "") & ~followers.rlike(r"^[0-9]+$")).alias("bad_followers"))
    is_data = F.col("kind") == "data"
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "header", 1)).alias("headers"),
        F.count(F.when(F.col("kind") == "blank", 1)).alias("blank"),
        F.count(F.when(is_data, 1)).alias("data"),
        (F.count(F.when(is_data, 1)) - F.count_distinct(F.when(is_data, F.col("line")))).alias("repeated"),
        F.count(F.when(is_data & F.col("quoted"), 1)).alias("quoted_ids"),
        F.count(F.when(is_data & F.col("bad_followers"), 1)).alias("bad_followers"),
        F.count(F.when(F.col("crlf"), 1)).alias("crlf"))


def follow_changes(profile_lines: DataFrame) -> DataFrame:
    """Follows added and removed between each user's consecutive exports.

    An export is all files of one date. Output: id, friend, change ('added'
    or 'removed') and export_date, the later export of the pair.
    """
    line = F.col("line")
    per_line = data_lines(profile_lines).select(
        P.user_id(line).alias("id"), export_date("file_name").alias("export_date"),
        P.last_group_items(line).alias("friends")).where(F.col("id").isNotNull())
    exports = per_line.select("id", "export_date").distinct()
    w = Window.partitionBy("id").orderBy("export_date")
    pairs = (exports.withColumn("prev", F.lag("export_date").over(w))
             .where(F.col("prev").isNotNull()))
    sets = per_line.select("id", "export_date", F.explode("friends").alias("friend")).distinct()
    later = sets.join(pairs, ["id", "export_date"])
    added = (later.join(sets.withColumnRenamed("export_date", "prev"), ["id", "prev", "friend"], "left_anti")
             .select("id", "friend", F.lit("added").alias("change"), "export_date"))
    earlier = sets.withColumnRenamed("export_date", "prev").join(pairs, ["id", "prev"])
    removed = (earlier.join(sets, ["id", "export_date", "friend"], "left_anti")
               .select("id", "friend", F.lit("removed").alias("change"), "export_date"))
    return added.unionByName(removed)


def follower_count_audit(profile_lines: DataFrame, edges: DataFrame) -> DataFrame:
    """Declared follower and friend counts next to those found in the graph."""
    line = F.col("line")
    fields = P.masked_fields(line)
    lines = data_lines(profile_lines).select(
        P.user_id(line).alias("id"), "file_name", "line_no",
        P.int_or_null(P.trim_space(F.get(fields, 3)), "int", signed=False).alias("declared_followers"),
        P.int_or_null(P.trim_space(F.get(fields, 4)), "int", signed=False).alias("declared_friends"),
        F.size(F.array_distinct(P.last_group_items(line))).cast("bigint").alias("found_friends"))
    latest = latest_lines(lines).drop("file_name", "line_no")
    followers = (edges.where(F.col("id") != F.col("friend"))
                 .groupBy(F.col("friend").alias("id")).agg(F.count(F.lit(1)).alias("found_followers")))
    return (latest.join(followers, "id", "left")
            .select("id", "declared_followers", "declared_friends",
                    F.coalesce("found_followers", F.lit(0)).alias("found_followers"), "found_friends"))
