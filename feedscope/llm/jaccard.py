"""Near-duplicate documents by the similarity of their word-shingle sets.

Documents are linked if their shingle sets have a Jaccard similarity of at
least ``percent``; links join them into groups. Every distinct set keeps a
bottom-k sketch, the smallest of its shingles' hashes. Similar sets have most
sketch values in common, and somewhere three in a row, so they meet in the
inverted list of such a run. Runs stay rare however common single shingles
become in a growing corpus. Pairs from the lists are judged by the sketch of
their union first, and those that may be similar by their whole sets.

A family of thousands of near copies fills its lists with pairs. So each list
first compares its members with its most typical one only, which links most of
a family. What can still change the groups are pairs across them. Short lists
compare these directly. Sets from long lists meet once more in lists of their
rarest shingles, where a set that is not similar to the others stands apart;
each first tries the partner that it shares most of these with.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..operators.iterative import connected_components
from ..session import saved
from ..sources.tables import read_table
from .rows import row_key
from .words import NO_SPACE, Words, runs, shingles

SHINGLE_WORDS = 2
PERCENT = 80
SKETCH = 64
# Sketch values in a row that make a key. At 80 percent, similar sets of any size differ in too few shingles to
# break up all such runs; if only the sketches are known, all are broken up in one of 10 billion cases.
RUN = 3
LEAST_PERCENT = 80
# Similar sets share fewer sketch values than asked for in one of so many cases.
MISSED = 1e-9
# Lists of up to so many sets compare them pair by pair.
SHORT_LIST = 64


def least_shared(percent: int, sketch: int = SKETCH) -> int:
    """Values of their union's sketch that two similar sets have in common, but for one pair in 1 / MISSED."""
    p, below, t = percent / 100, 0.0, 0
    while True:
        below += comb(sketch, t) * p**t * (1 - p)**(sketch - t)
        if below > MISSED:
            return t
        t += 1


def shingle_sets(texts, shingle_words: int = SHINGLE_WORDS):
    """The sorted distinct shingle hashes of each text.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text
    with fewer words is one shingle; one without words has none.
    """
    for run in runs(texts):
        words = Words(run, NO_SPACE)
        hashes = words.hashes()
        every = shingles(hashes, shingle_words)
        for a, b in zip(words.bounds.tolist(), words.bounds[1:].tolist(), strict=False):
            own = every[a:b - shingle_words + 1] if b - a >= shingle_words else shingles(hashes[a:b], b - a)[:b - a]
            yield np.unique(own.view(np.int64))


def _sketched(text: Column, shingle_words: int, sketch: int) -> Column:
    """``struct<n, set, values>``: size of a text's set, a hash of all of it, and its sketch."""
    @arrow_udf("n long, set long, values array<long>")
    def make(texts: pa.Array) -> pa.Array:
        n, key, values = [], [], []
        for own in shingle_sets((t.as_py() for t in texts), shingle_words):
            n.append(len(own))
            key.append(xxhash.xxh64_intdigest(own.tobytes()) - (1 << 63))
            values.append(own[:sketch].copy())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(key, pa.int64()),
                                           pa.array(values, pa.list_(pa.int64()))], ["n", "set", "values"])
    return make(text)


def _all_values(text: Column, shingle_words: int) -> Column:
    @arrow_udf("array<long>")
    def make(texts: pa.Array) -> pa.Array:
        return pa.array(list(shingle_sets((t.as_py() for t in texts), shingle_words)), pa.list_(pa.int64()))
    return make(text)


def _similar(left: Column, right: Column, shingle_words: int, percent: int) -> Column:
    """Whether two texts' whole sets are similar enough."""
    @arrow_udf("boolean")
    def judge(left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, b = [], None, None
        for x, y in zip(left, right, strict=True):
            y = y.as_py()
            if y != last:  # a typical text comes many times in a row
                last, b = y, next(shingle_sets([y], shingle_words))
            a = next(shingle_sets([x.as_py()], shingle_words))
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())
    return judge(left, right)


def _share(n: Column, percent: int) -> Column:
    """The least number of a set's ``n`` members that a similar set has."""
    return F.ceil(n * percent / F.lit(100))


def _runs(values: Column) -> Column:
    """Hashes of all runs of three sketch values; sets of four or five, which one shingle can split, add runs of two."""
    def of(length: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(values) - length),
                           lambda i: F.xxhash64(*[F.get(values, i + k) for k in range(length)]))
    none = F.array().cast("array<long>")
    return F.concat(F.when(F.size(values) >= RUN, of(RUN)).otherwise(none),
                    F.when(F.size(values).between(4, 5), of(2)).otherwise(none))


def _run_lists(sets: DataFrame) -> DataFrame:
    """``(value, set, n, at, typical)``: the inverted lists of runs that several sets have.

    Sets are more ``typical`` the more sets share their runs. ``at`` is 1.
    """
    values = sets.select("set", "n", F.explode(F.array_distinct(_runs(F.col("values")))).alias("value"))
    counts = saved(values.groupBy("value").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "run-counts")
    typical = F.sum("sets").over(Window.partitionBy("set"))
    return values.join(counts, "value").select("value", "set", "n", F.lit(1).alias("at"), typical.alias("typical"))


def _rare_lists(values: DataFrame, percent: int) -> DataFrame:
    """``(value, set, n, at)``: the inverted lists of each set's rarest shingles.

    ``values`` has a row ``(set, n, value)`` for each of the ``n`` shingles of a
    set. Similar sets share so many that they share one of the first few in any
    order common to all sets; here the rarest come first. ``at`` is the place
    in that order, from 1.
    """
    counts = saved(values.groupBy("value").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "value-counts")
    own = Window.partitionBy("set")
    alone = F.col("n") - F.count(F.lit(1)).over(own)
    return (values.join(counts, "value")
            .withColumn("at", alone + F.row_number().over(own.orderBy("sets", "value")))
            .where(F.col("at") <= F.col("n") - _share(F.col("n"), percent) + 1).select("value", "set", "n", "at"))


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _central_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Each list's members paired with its most typical one."""
    best = F.max(F.struct("typical", "set", "n")).alias("best")
    centres = lists.groupBy("value").agg(best).select("value", F.col("best.set").alias("centre"), F.col("best.n").alias("size"))
    close = F.least("n", "size") * 100 >= F.greatest("n", "size") * percent
    return lists.join(centres, "value").where((F.col("set") != F.col("centre")) & close).select(*_pair("set", "centre")).distinct()


def _pairs_across(lists: DataFrame, percent: int) -> DataFrame:
    """``(set, other, shared)``: pairs of a list's members from different groups that may still be similar.

    Members of the list's largest group are only compared with the others.
    ``shared`` is the number of lists that bring the pair together.
    """
    sizes = lists.groupBy("value", "component").agg(F.count(F.lit(1)).alias("members"))
    largest = sizes.groupBy("value").agg(F.max_by("component", F.struct("members", "component")).alias("largest"))
    others = lists.join(largest, "value").where("component != largest").select(
        "value", F.col("set").alias("other"), F.col("n").alias("m"), F.col("at").alias("place"), F.col("component").alias("apart"))
    # Sharing its first value at these places, a pair can share no more than what follows in both.
    least = F.ceil((F.col("n") + F.col("m")) * percent / F.lit(100 + percent))
    room = (F.col("n") - F.col("at") + 1 >= least) & (F.col("m") - F.col("place") + 1 >= least)
    close = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    return (lists.join(others, "value").where((F.col("component") != F.col("apart")) & close & room)
            .groupBy("set", "other").agg(F.count(F.lit(1)).alias("shared")))


class _Sets:
    """The distinct shingle sets of a corpus, with a text for each."""

    def __init__(self, docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int, sketch: int):
        self.docs, self.sets = docs, sets
        self.shingle_words, self.percent, self.sketch = shingle_words, percent, sketch

    def texts(self, sets: DataFrame) -> DataFrame:
        """``(set, text)`` of the given sets."""
        rows = saved(self.sets.select("set", "row").join(sets, "set", "left_semi"), "set-rows")
        # The sets asked for grow with the documents, so they are merged in, never broadcast.
        return saved(self.docs.join(rows.hint("merge"), "row").select("set", "text"), "set-texts")

    def links(self, pairs: DataFrame) -> DataFrame:
        """The ``(a, b)`` pairs of similar sets."""
        def side(name: str) -> DataFrame:
            return self.sets.select(F.col("set").alias(name), F.col("values").alias(f"values_{name}"))

        union = F.slice(F.array_sort(F.array_union("values_a", "values_b")), 1, self.sketch)
        shared = F.size(F.array_intersect(F.array_intersect("values_a", "values_b"), union))
        least = F.when(F.size(union) < self.sketch, _share(F.size(union), self.percent)).otherwise(
            least_shared(self.percent, self.sketch))
        likely = saved(pairs.join(side("a"), "a").join(side("b"), "b").where(shared >= least).select("a", "b"), "likely-pairs")
        texts = self.texts(likely.select(F.explode(F.array("a", "b")).alias("set")).distinct())
        both = (likely.join(texts.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b"))
        same = _similar(F.col("text_a"), F.col("text_b"), self.shingle_words, self.percent)
        return saved(both.where(same).select("a", "b"), "similar-pairs")


def _components(links: DataFrame) -> DataFrame:
    return saved(connected_components(links.select(F.col("a").alias("id"), F.col("b").alias("friend")))
                 .withColumnRenamed("id", "set"), "set-groups")


def similar_set_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, sketch: int = SKETCH,
                       short_list: int = SHORT_LIST) -> DataFrame:
    """``(<id_col>, row, n_shingles, component, group_id)``: every document with the smallest id of its group.

    One row per input row, repeated ids included; ``row`` is its ``row_key``.
    ``component`` tells groups apart, which ``group_id`` cannot where ids repeat
    or are null; it is null for documents without words, null and empty texts
    included, which are linked with nothing and have their own id as
    ``group_id``. Null ids sort after all others. ``percent`` is 80 or more.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"similar sets are only sure to meet at {LEAST_PERCENT} percent or more")
    texts = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    found = saved(texts.select("id", "row", _sketched(F.col("text"), shingle_words, sketch).alias("s")).select("id", "row", "s.*"), "sketches")
    sets = saved(found.where("n > 0").groupBy("set").agg(F.min("row").alias("row"), F.any_value("n").alias("n"),
                                                         F.any_value("values").alias("values")), "sets")
    known = _Sets(texts.select("row", "text"), sets, shingle_words, percent, sketch)

    def grouped(lists: DataFrame, links: DataFrame) -> DataFrame:
        return (lists.drop("component").join(_components(links), "set", "left")
                .withColumn("component", F.coalesce("component", "set")))

    lists = saved(_run_lists(sets), "lists")
    central = saved(_central_pairs(lists, percent), "central-pairs")
    links = known.links(central)
    lists = saved(grouped(lists, links), "grouped-lists")
    mixed = saved(lists.groupBy("value").agg(F.count(F.lit(1)).alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low != high").select("value", "members"), "mixed-lists")
    short = lists.join(mixed.where(F.col("members") <= short_list), "value", "left_semi")
    crowded = lists.join(mixed.where(F.col("members") > short_list), "value", "left_semi").select("set").distinct()
    whole = (known.texts(crowded).join(sets.select("set", "n"), "set")
             .select("set", "n", F.explode(_all_values(F.col("text"), shingle_words)).alias("value")))
    rare = saved(grouped(_rare_lists(whole, percent), links), "rare-lists")
    links = links.union(known.links(_pairs_across(short, percent).select(*_pair("set", "other")).distinct().subtract(central)))
    across = saved(_pairs_across(rare, percent), "pairs-across")
    likeliest = across.groupBy("other").agg(F.max_by("set", F.struct("shared", "set")).alias("set"))
    links = links.union(known.links(likeliest.select(*_pair("set", "other")).distinct()))
    # Only pairs whose groups are still apart can change anything.
    rare = saved(grouped(rare, links), "rare-lists")
    links = links.union(known.links(_pairs_across(rare, percent).select(*_pair("set", "other")).distinct()))
    groups = _components(links)

    of = found.select("id", "row", "n", F.when(F.col("n") > 0, F.col("set")).alias("set")).join(groups, "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    of = saved(of, "documents-by-group")
    smallest = saved(of.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("group_id")), "smallest-ids")
    return (of.join(smallest, "component", "left")
            .select(F.col("id").alias(id_col), "row", F.col("n").alias("n_shingles"), "component",
                    F.when(F.col("n") > 0, F.col("group_id")).otherwise(F.col("id")).alias("group_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and near-duplicate group of every document, and whether it is the one to keep."""
    groups = similar_set_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", F.col("group_id").alias("component_id"),
                         F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))
