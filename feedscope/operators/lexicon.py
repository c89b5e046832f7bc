"""Counting the lexicon words in each row's text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X


def with_hit_counts(rows: DataFrame, words: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` plus ``hits``: the number of tokens of ``text`` equal to a lexicon word.

    Rows meet their hits by a hash of the text, so no text is shuffled. Tokens
    meet the lexicon first; the hits of all rows with one text are then divided
    by the number of those rows.
    """
    key = F.xxhash64(text).alias("_text")
    tokens = rows.select(key, F.explode(X.split_tokens(text)).alias("token"))
    found = tokens.join(words.select(F.col("word").alias("token")), "token").select("_text", F.lit(0).alias("row"), F.lit(1).alias("hit"))
    hits = (rows.select(key, F.lit(1).alias("row"), F.lit(0).alias("hit")).unionAll(found)
            .groupBy("_text").agg((F.sum("hit") / F.sum("row")).cast("bigint").alias("hits")).where("hits > 0"))
    return (rows.withColumn("_text", key).join(hits, "_text", "left").drop("_text")
            .withColumn("hits", F.coalesce("hits", F.lit(0)).cast("bigint")))
