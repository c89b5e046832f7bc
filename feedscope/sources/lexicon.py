"""The negative-word lexicon, read as ``(id int, word string)`` from a header-less CSV.

The raw rows are dirty (header row, repeats, blanks, case variants); these
functions turn them into the word sets the matchers use. The lexicon is a
small fixed list, so matchers broadcast it after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import fold_word

LEXICON_SCHEMA = "id int, word string"


def read_lexicon_csv(spark: SparkSession, path: str, null_value: str | None = None,
                     header: bool = False) -> DataFrame:
    """Read a lexicon CSV. By default there is no header, so a header line
    stays a row, as written; ``header=True`` skips the first line instead.

    ``null_value`` marks missing fields when the writer used a marker; by
    default an empty field is missing.
    """
    reader = spark.read.options(sep=",", header=header)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path, schema=LEXICON_SCHEMA)


def write_lexicon_csv(raw: DataFrame, path: str, null_value: str = "\\N") -> None:
    """Write lexicon rows as a header-less CSV, keeping white space around words;
    missing fields are written as ``null_value`` so empty words stay empty."""
    (raw.select("id", "word").write.mode("errorifexists")
     .options(header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
              nullValue=null_value)
     .csv(path))


def clean_lexicon(raw: DataFrame) -> DataFrame:
    """One row per distinct non-null, non-empty word, compared exactly as stored:
    ``word``, the smallest non-null ``id`` and ``entries``, its row count."""
    return (raw.where(F.col("word").isNotNull() & (F.col("word") != ""))
            .groupBy("word")
            .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("entries")))


def lexicon_words(raw: DataFrame) -> DataFrame:
    """The distinct usable words, exactly as stored, as a one-column relation."""
    return (raw.where(F.col("word").isNotNull() & (F.col("word") != ""))
            .select("word").distinct())


def folded_lexicon_words(raw: DataFrame) -> DataFrame:
    """Distinct folded words (case and edge punctuation removed) without inner space."""
    folded = fold_word("word")
    return (raw.select(folded.alias("word"))
            .where(F.col("word").isNotNull() & (F.col("word") != "")
                   & ~F.col("word").rlike(r"[\s\p{Z}]"))
            .distinct())
