"""Near-duplicate texts, similar friend sets and learned follow recommendations.

Sets (the word shingles of a text, the friends of a user) are hashed into
MinHash buckets inside the row, and sets that share a bucket are compared in
full. Near copies only meet a few texts of each bucket at a time, so a template
that a third of all posts follow never produces all its pairs.

Recommendations: implicit-feedback ALS from Spark ML on the follow edges,
with ids mapped to dense integers by a distributed, partition-offset numbering.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint, saved
from .iterative import connected_components

SHINGLE_WORDS = 5


def normalized_text(text: F.Column) -> F.Column:
    """Lower-cased text with links, mentions and digit runs replaced by
    placeholders and white space collapsed to single spaces."""
    t = F.lower(text)
    t = F.regexp_replace(t, r"https?://\S+|www\.\S+", "<url>")
    t = F.regexp_replace(t, r"@\w+", "<at>")
    t = F.regexp_replace(t, r"\d+", "0")
    return F.trim(F.regexp_replace(t, r"[\s\p{Z}]+", " "))


def word_shingles(text: F.Column) -> F.Column:
    """Distinct hashes of all runs of five words; a shorter text is one shingle."""
    def runs(words: F.Column) -> F.Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
    # As the item of an array, a text is split once and not again for every run.
    return F.array_distinct(F.get(F.transform(F.array(F.split(text, " ")), runs), F.lit(0)))


def minhash_buckets(items: F.Column, bands: int, rows: int) -> F.Column:
    """One bucket per band of ``rows`` MinHash values of an array.

    Two sets with Jaccard similarity J share a bucket with probability
    1 - (1 - J^rows)^bands.
    """
    def least(salt: int) -> F.Column:
        return F.array_min(F.transform(items, lambda x: F.xxhash64(x, F.lit(salt))))
    return F.array(*[F.xxhash64(F.lit(band), *[least(band * rows + row) for row in range(rows)]) for band in range(bands)])


def similar_text_links(texts: DataFrame, similarity: float = 0.8, bands: int = 16, rows: int = 4, leaders: int = 4) -> DataFrame:
    """``(id, friend)``: links that join all similar texts of ``(v, shingles)`` into connected groups.

    In each round the first few texts of a bucket, its leaders, are compared
    with the others in it and leave. Texts that already belong to one group need
    no comparison, and a bucket with one group left is done. Leaders grow
    fourfold, so rounds are few however large a bucket is, and no pair of texts
    that share a bucket and are in different groups stays uncompared.
    """
    members = saved(texts.select(F.explode(minhash_buckets(F.col("shingles"), bands, rows)).alias("bucket"), "v",
                                 F.col("v").alias("group")), "near-copies")
    links = None
    while True:
        unsettled = members.groupBy("bucket").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b")
        members = saved(members.join(unsettled, "bucket", "left_semi"), "near-copies")
        if links is not None and members.isEmpty():
            return links
        place = F.row_number().over(Window.partitionBy("bucket").orderBy("v"))
        first = members.withColumn("place", place).where(F.col("place") <= leaders).drop("place")
        pairs = (members.join(first.select("bucket", F.col("v").alias("leader"), F.col("group").alias("other")), "bucket")
                 .where(F.col("group") != F.col("other"))
                 .select(F.least("v", "leader").alias("id"), F.greatest("v", "leader").alias("friend")).distinct())
        shared = F.size(F.array_intersect("one", "two"))
        found = (pairs.join(texts.select(F.col("v").alias("id"), F.col("shingles").alias("one")), "id")
                 .join(texts.select(F.col("v").alias("friend"), F.col("shingles").alias("two")), "friend")
                 .where(shared >= similarity * (F.size("one") + F.size("two") - shared)).select("id", "friend"))
        links = saved(found if links is None else links.union(found), "near-copies")
        groups = connected_components(links).select(F.col("id").alias("v"), "component")
        members = (members.join(first, ["bucket", "v"], "left_anti").join(groups, "v", "left")
                   .select("bucket", "v", F.coalesce("component", "group").alias("group")))
        leaders *= 4


def near_duplicate_groups(posts: DataFrame, similarity: float = 0.8, min_size: int = 2) -> DataFrame:
    """``(id, group_id, group_size)`` for posts whose texts are near copies.

    Texts that are equal once links, mentions and numbers are set aside are
    copies. Others are linked if they share at least ``similarity`` of their
    five-word shingles; such a pair goes unseen with a probability of 0.0002 at
    most. Groups are connected through links and carry their smallest post id.
    A post stored with several texts counts with one of them.
    """
    norm = (posts.where(F.col("id").isNotNull() & F.col("text").isNotNull())
            .select("id", normalized_text(F.col("text")).alias("t")).where(F.col("t") != "").withColumn("v", F.xxhash64("t")))
    texts = saved(norm.select("v", "t").dropDuplicates(["v"]).select("v", word_shingles(F.col("t")).alias("shingles")), "near-copies")
    groups = connected_components(similar_text_links(texts.where(F.size("shingles") > 1), similarity))
    members = (norm.groupBy("id").agg(F.min("v").alias("v")).join(groups.withColumnRenamed("id", "v"), "v", "left")
               .select("id", F.coalesce("component", "v").alias("component")))
    sizes = members.groupBy("component").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return (members.join(sizes.where(F.col("group_size") >= min_size), "component").select("id", "group_id", "group_size"))


def dense_index(ids: DataFrame, column: str = "id") -> DataFrame:
    """Number distinct values 0..n-1 without gathering them in one task.

    Each partition numbers its own rows; partition sizes (one row per
    partition) give the offsets.
    """
    distinct = ids.select(column).distinct().withColumn("_p", F.spark_partition_id())
    numbered = distinct.withColumn("_r", F.row_number().over(Window.partitionBy("_p").orderBy(column)))
    sizes = numbered.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_o", F.sum("_n").over(Window.orderBy("_p")) - F.col("_n"))
    return (numbered.join(F.broadcast(offsets.select("_p", "_o")), "_p")
            .select(column, (F.col("_o") + F.col("_r") - 1).cast("int").alias("idx")))


def als_recommendations(edges: DataFrame, targets: DataFrame, k: int = 10, rank: int = 16, max_iter: int = 10,
                        reg: float = 0.05, alpha: float = 10.0, seed: int = 7) -> DataFrame:
    """Top ``k`` accounts, not yet followed, for the ``targets`` ids, from an implicit ALS model.

    Columns: id, candidate, score, rank. The model learns from the whole graph
    and scores the accounts for the targets alone. It is asked for ``k`` plus
    their largest out-degree, which always leaves ``k`` unfollowed candidates
    when there are as many.
    """
    # Written once, as five steps read the edges.
    e = saved(edges.where(F.col("id") != F.col("friend")).select("id", "friend"), "follow-model")
    users = reliable_checkpoint(dense_index(e.select("id")))
    items = reliable_checkpoint(dense_index(e.select(F.col("friend").alias("id"))))
    train = (e.join(users.withColumnRenamed("idx", "u"), "id")
             .join(items.withColumnRenamed("id", "friend").withColumnRenamed("idx", "i"), "friend")
             .select("u", "i", F.lit(1.0).alias("r")))
    wanted = users.join(targets.select("id").distinct(), "id", "left_semi")
    max_degree = e.join(wanted, "id", "left_semi").groupBy("id").count().agg(F.max("count")).first()[0] or 0
    model = ALS(userCol="u", itemCol="i", ratingCol="r", implicitPrefs=True, rank=rank, maxIter=max_iter,
                regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop",
                checkpointInterval=5).fit(train)
    recs = (model.recommendForUserSubset(wanted.select(F.col("idx").alias("u")), k + max_degree)
            .select("u", F.explode("recommendations").alias("rec"))
            .select("u", F.col("rec.i").alias("i"), F.col("rec.rating").alias("score")))
    named = (recs.join(users.withColumnRenamed("idx", "u"), "u")
             .join(items.withColumnRenamed("id", "candidate").withColumnRenamed("idx", "i"), "i")
             .select("id", "candidate", "score"))
    fresh = named.join(e.select("id", F.col("friend").alias("candidate")), ["id", "candidate"], "left_anti")
    w = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("candidate"))
    return (fresh.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("id", "candidate", "score", F.col("rank").cast("int")))


def similar_friend_sets(edges: DataFrame, min_friends: int = 5, threshold: float = 0.5,
                        bands: int = 20, rows: int = 4) -> DataFrame:
    """Pairs ``a < b`` of users whose friend sets have Jaccard similarity of at
    least ``threshold``, found without comparing all pairs.

    Users with identical friend sets are first collapsed into one
    representative: the pairs among them have similarity 1 and belong to the
    answer. Distinct sets are hashed into ``bands`` LSH bands of ``rows``
    MinHash values; two sets with similarity J share a band with probability
    1 - (1 - J^rows)^bands (0.94 at J = 0.6 for 20 x 4, 0.03 at J = 0.2).
    Every candidate pair is then checked exactly, so ``estimate`` is the
    exact similarity of the reported pair.
    """
    per_user = (edges.groupBy("id").agg(F.array_sort(F.collect_set("friend")).alias("friends"))
                .where(F.size("friends") >= min_friends))
    keyed = per_user.withColumn("set_key", F.xxhash64("friends"))
    sets = reliable_checkpoint(keyed.groupBy("set_key", "friends").agg(F.min("id").alias("rep")))
    members = reliable_checkpoint(keyed.join(sets, ["set_key", "friends"]).select("rep", "id"))
    # Pairs inside a group of identical sets: similarity 1.
    same = (members.withColumnRenamed("id", "a").join(members.withColumnRenamed("id", "b"), "rep")
            .where(F.col("a") < F.col("b"))
            .select("a", "b", F.lit(1.0).alias("estimate")))
    buckets = sets.select("rep", F.explode(minhash_buckets(F.col("friends"), bands, rows)).alias("bucket"))
    left = buckets.select(F.col("rep").alias("x"), "bucket")
    right = buckets.select(F.col("rep").alias("y"), "bucket")
    candidates = (left.join(right, "bucket").where(F.col("x") < F.col("y"))
                  .select("x", "y").distinct())
    fx = sets.select(F.col("rep").alias("x"), F.col("friends").alias("fx"))
    fy = sets.select(F.col("rep").alias("y"), F.col("friends").alias("fy"))
    checked = (candidates.join(fx, "x").join(fy, "y")
               .withColumn("estimate", F.size(F.array_intersect("fx", "fy")) / F.size(F.array_union("fx", "fy")))
               .where(F.col("estimate") >= threshold).select("x", "y", "estimate"))
    expanded = (checked.join(members.select(F.col("rep").alias("x"), F.col("id").alias("p")), "x")
                .join(members.select(F.col("rep").alias("y"), F.col("id").alias("q")), "y")
                .select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"), "estimate"))
    return expanded.unionByName(same)
