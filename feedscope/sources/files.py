"""File readers for the raw formats the feed arrives in.

Every reader declares its schema: nothing is inferred unless asked for
(:func:`feedscope.sources.feed.infer_feed_schema`), so a scan is one pass and
a malformed line becomes nulls or a corrupt-record value, never a failed job.
Paths may be any URI Spark can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .feed import ENVELOPE_SCHEMA

# Nine declared profile columns for well-formed CSV exports (lists without commas).
PROFILE_CSV_SCHEMA = ("id string, screenName string, tags string, followersCount int, friendsCount int, "
                      "lang string, lastSeen bigint, tweetId string, friends string")

# The archive's envelope with a real timestamp for ``created_at``.
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("public_metrics", T.StructType([
            T.StructField("retweet_count", T.LongType()),
            T.StructField("reply_count", T.LongType()),
            T.StructField("like_count", T.LongType()),
            T.StructField("quote_count", T.LongType()),
        ])),
    ])),
    T.StructField("errors", ENVELOPE_SCHEMA["errors"].dataType),
])


# Times are written and read with microseconds, so a round trip is exact.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_posts_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines post envelopes as the archive's ``(data, errors)`` rows.

    Lines that do not parse give a row with both columns null, like the
    archive's unreadable rows.
    """
    return (spark.read.schema(ARCHIVE_SCHEMA).options(mode="PERMISSIVE", timestampFormat=TIMESTAMP_FORMAT)
            .json(path))


def write_posts_json(archive: DataFrame, path: str) -> None:
    """Write archive rows as JSON lines that :func:`read_posts_json` reads back unchanged."""
    archive.write.mode("errorifexists").option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def posts_json_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """New JSON-lines files in ``folder`` as a stream of ``(data, errors)`` rows."""
    return (spark.readStream.schema(ARCHIVE_SCHEMA).options(mode="PERMISSIVE", timestampFormat=TIMESTAMP_FORMAT)
            .option("maxFilesPerTrigger", max_files_per_trigger).json(folder))


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Well-formed profile exports through the CSV reader (header line skipped).

    Only for files whose lists hold no commas; ragged exports need the line
    parser of :mod:`feedscope.sources.profiles`, because a CSV reader keeps
    just the first friend of a list.
    """
    return spark.read.csv(path, schema=PROFILE_CSV_SCHEMA, header=True, mode="PERMISSIVE")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files, split on newlines only (a lone CR is kept)."""
    return spark.read.option("lineSep", "\n").text(path)

