"""The live feed: landed text files of JSON post envelopes, one per line.

Lines are parsed as JSON and read field by field with declared types (nothing
is inferred), so a cut-off or non-JSON line becomes null instead of stopping
the job. :func:`classify_feed_lines` tags every line as post, error,
blank or unreadable; posts get typed columns and the rest can be written to a
quarantine with file name, line number and reason.

The functions take a DataFrame of lines with ``file_name``, ``line_no``,
``landed_at`` and ``value`` and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# The envelope a feed line carries; ``created_at`` stays a string here and is
# converted with try_cast, so an unreadable time nulls the field, not the post.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("public_metrics", T.StructType([
            T.StructField("retweet_count", T.LongType()),
            T.StructField("reply_count", T.LongType()),
            T.StructField("like_count", T.LongType()),
            T.StructField("quote_count", T.LongType()),
        ])),
    ])),
    T.StructField("errors", T.ArrayType(T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]))),
    T.StructField(CORRUPT, T.StringType()),
])

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# Line schema of a feed as landed: file, 1-based line number, landing time, text.
LINE_SCHEMA = "file_name string, line_no int, landed_at timestamp, value string"


def _envelope(value: F.Column) -> F.Column:
    """The single JSON object of a line as a variant; null for anything else.

    The parser stops after the first value, so the line is read as the first of
    two items of an array. The second is a hash of the line, which no text after
    the object can put in its place.
    """
    mark = F.xxhash64(value).cast("string")
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), mark, F.lit('"]'))), "$", "array<variant>")
    whole = (F.size(items) == 2) & F.try_variant_get(F.get(items, F.lit(1)), "$", "string").eqNullSafe(mark)
    only = F.when(whole, F.get(items, F.lit(0)))
    return F.when(_is_object(only), only)


def _is_object(value: F.Column) -> F.Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``kind`` and, for posts, the typed post columns.

    A line is a post if it is one JSON object whose ``data`` is an object. It is
    an error if it is an object with ``errors`` and no such data, blank if it has
    only white space, and unreadable otherwise. A field of another type than
    declared is null or cast; it never costs the post.

    Output: file_name, line_no, landed_at, kind, id, text, author_id,
    created_at (timestamp), lang, like_count, retweet_count, reply_count,
    quote_count, ``bytes`` (UTF-8 length of the line plus its line end) and
    ``rejected``, the line itself unless it is a post.
    """
    cols = [c for c in ("file_name", "line_no", "landed_at") if c in lines.columns]
    parsed = lines.select(*cols, "value", _envelope(F.col("value")).alias("_line"))
    parsed = parsed.select("*", F.try_variant_get("_line", "$.data", "variant").alias("_data"))
    kind = (F.when(F.col("value").rlike(r"^\s*$"), "blank")
            .when(_is_object(F.col("_data")), "post")
            .when(F.try_variant_get("_line", "$.errors", "variant").isNotNull(), "error")
            .otherwise("unreadable"))
    parsed = parsed.select("*", kind.alias("kind"))
    is_post = F.col("kind") == "post"

    def field(path: str, kind: str) -> F.Column:
        return F.when(is_post, F.try_variant_get("_data", f"$.{path}", kind)).alias(path.rpartition(".")[2])

    return parsed.select(
        *cols, "kind", field("id", "string"), field("text", "string"), field("author_id", "string"),
        field("created_at", "string").try_cast("timestamp").alias("created_at"), field("lang", "string"),
        *[field(f"public_metrics.{m}", "bigint") for m in ("like_count", "retweet_count", "reply_count", "quote_count")],
        (F.octet_length("value") + 1).cast("bigint").alias("bytes"), F.when(~is_post, F.col("value")).alias("rejected"))


POST_COLUMNS = ("file_name", "line_no", "id", "text", "author_id", "created_at", "lang", "like_count")


def feed_posts(lines: DataFrame, with_landed_at: bool = False) -> DataFrame:
    """The lines that are posts, one row per line; repeated deliveries stay."""
    cols = list(POST_COLUMNS) + (["landed_at"] if with_landed_at else [])
    return classify_feed_lines(lines).where(F.col("kind") == "post").select(*cols)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Lines that are not posts, with file name, line number and the reason."""
    return (classified.where(F.col("kind") != "post")
            .select("file_name", "line_no", F.col("kind").alias("reason"), F.col("rejected").alias("value")))


def split_feed(lines: DataFrame, out_dir: str) -> None:
    """Parse once and write posts and rejected lines side by side.

    One pass writes ``out_dir`` partitioned by kind: ``kind=post`` holds the
    posts, ``kind=blank``, ``kind=error`` and ``kind=unreadable`` the
    quarantined lines with their file name, line number and text. Rerunning
    overwrites with the same rows.
    """
    classified = classify_feed_lines(lines)
    (classified.select(*POST_COLUMNS, "rejected", "kind")
     .write.mode("overwrite").partitionBy("kind").parquet(out_dir))


def infer_feed_schema(spark: SparkSession, sample_path: str) -> T.StructType:
    """Infer the JSON schema of a sample of landed feed lines (e.g. one file).

    Only bootstraps a stream whose schema has not been declared yet; lines
    that are not JSON objects land in the corrupt-record column and are ignored.
    """
    return spark.read.options(**JSON_OPTIONS).json(sample_path).schema


def schema_fields(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Flatten a schema into (dotted field path, type) pairs, structs expanded."""
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        out.append((path, f.dataType.simpleString()))
        dt = f.dataType
        while isinstance(dt, T.ArrayType):
            dt = dt.elementType
        if isinstance(dt, T.StructType):
            out.extend(schema_fields(dt, path + "."))
    return out
