"""Deterministic ordering and top-k.

Ties are always broken by the key ascending, so a cut at rank k is stable.
``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
its own k best rows and only those reach the final merge, with no global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved


def ranked(df: DataFrame, by: str, key: str | list[str], k: int | None = None) -> DataFrame:
    """Order by ``by`` descending then ``key`` ascending; keep the first ``k`` if given."""
    keys = [key] if isinstance(key, str) else list(key)
    out = df.orderBy(F.col(by).desc(), *[F.col(c).asc() for c in keys])
    return out.limit(k) if k is not None else out


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    Written as ``row_number() <= k`` so the optimizer adds a partial
    group limit before the shuffle: each task forwards at most ``k`` rows per
    group, which keeps a hot group from landing whole in one task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place from 0 in the given order as an int ``number``.

    Spark sorts the rows over the cluster; one row for each partition then says
    how many rows come before it. The same rows always get the same numbers if no two are equal in ``order``.
    """
    placed = saved(rows.orderBy(*order).withColumn("number", F.monotonically_increasing_id()), "numbers")
    part, inside = F.shiftright("number", 33), F.col("number").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return (placed.join(F.broadcast(before), part == F.col("part"))
            .select(*rows.columns, (F.col("before") + inside).cast("int").alias("number")))
