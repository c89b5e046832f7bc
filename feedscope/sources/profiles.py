"""User-profile exports: raw CSV lines to profiles, the follow graph and current rows.

Input is a DataFrame of raw lines ``(file_name, line_no, value)``, as
:func:`read_profile_text` returns for export files or as an archived line
table holds them. Each export starts with a header line; ``tags`` and
``friends`` are bracketed lists whose commas defeat a CSV reader, so lines are
parsed with the expressions of :mod:`feedscope.functions.profile`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import profile as P


def read_profile_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of profile export files with file name and line number.

    Each file is read whole (exports are bounded, one task per file) so line
    numbers are exact; lines are split on newlines only, keeping any ``\\r``.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.split("value", "\n", -1).alias("parts"))
    return raw.select("file_name", F.posexplode(drop_final_empty("parts")).alias("pos", "value")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def drop_final_empty(parts) -> F.Column:
    """Drop the empty element a final newline leaves after the last line."""
    arr = F.col(parts) if isinstance(parts, str) else parts
    return F.when((F.size(arr) > 0) & (F.element_at(arr, -1) == ""),
                  F.slice(arr, 1, F.size(arr) - 1)).otherwise(arr)


def data_lines(profile_lines: DataFrame) -> DataFrame:
    """Data lines only (header and blank lines dropped), with one trailing CR removed."""
    return (profile_lines
            .select("file_name", "line_no", P.strip_cr("value").alias("line"))
            .where(P.is_data_line(F.col("line"))))


def parse_profiles(profile_lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """One typed row per data line; repeated lines stay separate rows.

    Columns: file_name, line_no, id, screen_name, tags, followers_count,
    friends_count, lang, last_seen, tweet_id, friends. A line without nine
    fields keeps only file_name, line_no and id.
    """
    line = F.col("line")
    f = F.col("_f")
    ok = F.size(f) == 9

    def field(i: int):
        return F.when(ok, P.empty_to_null(P.trim_space(f.getItem(i))))

    return (data_lines(profile_lines)
            .withColumn("_f", P.masked_fields(line))
            .select(
                "file_name", "line_no",
                P.user_id(line).alias("id"),
                field(1).alias("screen_name"),
                F.when(ok, P.first_group_items(line)).alias("tags"),
                P.int_or_null(field(3), "int").alias("followers_count"),
                P.int_or_null(field(4), "int").alias("friends_count"),
                field(5).alias("lang"),
                P.int_or_null(field(6), "bigint").alias("last_seen"),
                field(7).alias("tweet_id"),
                F.when(ok, P.last_group_items(line)).alias("friends"),
                *([line] if keep_line else []),
            ))


def line_friends(profile_lines: DataFrame) -> DataFrame:
    """Per data line: file_name, line_no, id, screen_name and its friend ids array.

    Friends come from the last bracketed group, so a line whose tags hold
    commas, or that lacks some fields, still keeps every friend.
    """
    line = F.col("line")
    return data_lines(profile_lines).select(
        "file_name", "line_no",
        P.user_id(line).alias("id"),
        P.screen_name_field(line).alias("screen_name"),
        P.last_group_items(line).alias("friends"))


def follow_edges(profile_lines: DataFrame) -> DataFrame:
    """Distinct directed edges ``(id, friend)`` over all data lines of all exports.

    Self edges and friends without a profile line are kept. The distinct
    hashes on both columns, so accounts followed from everywhere do not skew it.
    ``explode_outer`` keeps the optimizer from inferring a filter on the
    parsed list, which would parse every line twice.
    """
    return (line_friends(profile_lines)
            .where(F.col("id").isNotNull())
            .select("id", F.explode_outer("friends").alias("friend"))
            .where(F.col("friend").isNotNull()).distinct())


def export_date(file_name) -> F.Column:
    """The export date in a file name such as ``users-2026-03-02-000.csv``."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(col, r"(\d{4}-\d{2}-\d{2})", 1)


def latest_lines(lines: DataFrame) -> DataFrame:
    """Keep each id's latest data line: latest export date, then highest line_no.

    ``lines`` needs file_name, line_no and id. One aggregation keyed by id
    picks the greatest ordering struct; nothing is collected per user.
    """
    payload = [c for c in lines.columns if c != "id"]
    order = F.struct(export_date("file_name").alias("_d"), F.col("line_no").alias("_l"),
                     F.col("file_name").alias("_fn"), *[F.col(c) for c in payload])
    return (lines.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.max(order).alias("_m"))
            .select("id", *[F.col("_m").getField(c).alias(c) for c in payload]))


def latest_profiles(profile_lines: DataFrame) -> DataFrame:
    """One current row per user id from its latest export line.

    Columns: id, file_name, line_no, screen_name, followers_count,
    friends_count, lang, last_seen and friend_ids, the number of distinct
    non-empty friend ids on that line.
    """
    parsed = parse_profiles(profile_lines, keep_line=True).select(
        "id", "file_name", "line_no", "screen_name", "followers_count", "friends_count",
        "lang", "last_seen",
        F.size(F.array_distinct(P.last_group_items(F.col("line")))).cast("bigint").alias("friend_ids"))
    return latest_lines(parsed)


def latest_names(profile_lines: DataFrame) -> DataFrame:
    """``(id, screen_name)`` of :func:`latest_profiles`, without parsing the friend lists."""
    line, fields = F.col("line"), F.col("fields")
    name = F.when(F.size(fields) == 9, P.empty_to_null(P.trim_space(fields.getItem(1))))
    lines = (data_lines(profile_lines).withColumn("fields", P.masked_fields(line))
             .select(P.user_id(line).alias("id"), "file_name", "line_no", name.alias("screen_name")))
    return latest_lines(lines).select("id", "screen_name")


def declared_followers(profile_lines: DataFrame) -> DataFrame:
    """Per user id, the follower count declared on its latest line: the fourth
    masked field, trimmed, when it is all digits; otherwise 0."""
    line = F.col("line")
    fields = P.masked_fields(line)
    raw = P.trim_space(F.get(fields, 3))
    followers = F.coalesce(P.int_or_null(raw, "bigint", signed=False), F.lit(0))
    lines = data_lines(profile_lines).select(
        P.user_id(line).alias("id"), "file_name", "line_no", followers.alias("followers"))
    return latest_lines(lines).select("id", "followers")
