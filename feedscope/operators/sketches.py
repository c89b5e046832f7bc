"""Approximate aggregates with fixed, small memory per group.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``), which
stay exact while a sketch is in its sparse list/set mode (small
cardinalities) and switch to a fixed-size register array beyond it.
Quantiles use ``percentile_approx`` with an explicit accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from .engagement import post_likes
from .text import hashtag_occurrences

# log2 of the number of HLL registers: 2^16 gives ~0.4% standard error for the
# archive-wide count; 2^14 (~0.8%) per hour of authors.
GLOBAL_LG_K = 16
GROUP_LG_K = 14


def approx_distinct_hashtags(posts: DataFrame, lg_k: int = GLOBAL_LG_K) -> DataFrame:
    """One row: ``distinct_hashtags``, an HLL estimate of distinct exact hashtags."""
    occ = hashtag_occurrences(posts)
    return occ.agg(F.hll_sketch_estimate(F.hll_sketch_agg("hashtag", lg_k))
                   .cast("bigint").alias("distinct_hashtags"))


def approx_distinct_authors_by_hour(posts: DataFrame, lg_k: int = GROUP_LG_K) -> DataFrame:
    rows = posts.where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
    return (rows.groupBy(X.utc_hour("created_at").alias("hour"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_k))
                 .cast("bigint").alias("authors_est")))


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_like_quantiles(posts: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """One row per quantile q of per-post like counts (each post at its greatest).

    ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    qs = list(quantiles)
    values = post_likes(posts).agg(F.percentile_approx("like_count", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("like_count"))
    return (values.select(F.explode(pairs).alias("p"))
            .select(F.col("p.quantile").alias("quantile"),
                    F.col("p.like_count").cast("bigint").alias("like_count")))
