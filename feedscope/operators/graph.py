"""Follow-graph analyses over distinct directed edges ``(id, friend)``.

Scoring one target is linear in the edges: they are joined to the target's
friend set, which Spark broadcasts when it is small. Accounts followed from everywhere make friend keys very
skewed; aggregations are partial before their shuffle, and adaptive
execution splits skewed join partitions.

Iterative algorithms (PageRank, components, breadth-first search) keep one
DataFrame per step, persist it, and write a reliable checkpoint every few
steps to the shared checkpoint folder, so lineage stays short and a lost
executor only recomputes from the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved
from .ranking import numbered, ranked

# Users in a block when all users of one block are compared with those of another.
BLOCK_USERS = 4096


def target_ids(line_friends: DataFrame, screen_name: str) -> DataFrame:
    """Distinct ids of data lines whose screen name equals ``screen_name`` exactly."""
    if not screen_name:
        raise ValueError("a target screen name is required")
    return (line_friends.where(F.col("screen_name") == F.lit(screen_name))
            .where(F.col("id").isNotNull()).select("id").distinct())


def recommend_by_shared_friends(line_friends: DataFrame, screen_name: str, k: int = 20,
                                target_lines: DataFrame | None = None) -> DataFrame:
    """Users ranked by how many of the target's friends they also follow.

    ``line_friends`` has one row per profile line: id, screen_name, friends.
    Target friends are all friends on lines naming the target; candidates are
    ids on lines with another, non-empty screen name, scored by the distinct
    target friends they list there. Accounts the target follows may appear.
    ``target_lines`` (the same lines, however partitioned) may serve the
    small target lookup, which filters on the screen name before parsing.
    """
    if not screen_name:
        raise ValueError("a target screen name is required")
    target = F.lit(screen_name)
    target_friends = ((target_lines if target_lines is not None else line_friends)
                      .where(F.col("screen_name") == target)
                      .select(F.explode_outer("friends").alias("friend"))
                      .where(F.col("friend").isNotNull()).distinct())
    candidate_edges = (line_friends
                       .where(F.col("screen_name").isNotNull() & (F.col("screen_name") != target)
                              & F.col("id").isNotNull())
                       .select("id", F.explode_outer("friends").alias("friend"))
                       .where(F.col("friend").isNotNull()))
    shared = candidate_edges.join(target_friends, "friend", "left_semi")
    counts = shared.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return ranked(counts, "n", "id", k)


def friends_of_friends(edges: DataFrame, targets: DataFrame, k: int = 20) -> DataFrame:
    """Accounts followed by the target's friends, by how many of them follow it.

    Accounts the target follows and the target itself are excluded.
    """
    t = edges.join(targets, "id", "left_semi").select(F.col("friend").alias("id")).distinct()
    second = edges.join(t, "id", "left_semi")
    cands = (second.join(t.withColumnRenamed("id", "friend"), "friend", "left_anti")
             .join(targets.withColumnRenamed("id", "friend"), "friend", "left_anti"))
    return ranked(cands.groupBy(F.col("friend").alias("id")).agg(F.count(F.lit(1)).alias("n")),
                  "n", "id", k)


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` that follow each other; self edges never pair."""
    fwd = edges.where(F.col("id") < F.col("friend")).select(F.col("id").alias("a"), F.col("friend").alias("b"))
    back = edges.where(F.col("id") > F.col("friend")).select(F.col("friend").alias("a"), F.col("id").alias("b"))
    return fwd.join(back, ["a", "b"], "left_semi")


def top_followed_accounts(edges: DataFrame, k: int = 20) -> DataFrame:
    counts = (edges.where(F.col("id") != F.col("friend"))
              .groupBy(F.col("friend").alias("id")).agg(F.count(F.lit(1)).alias("followers")))
    return ranked(counts, "followers", "id", k)


def out_degree_distribution(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Users per out-degree; ``users`` is the distinct ids of data lines."""
    deg = edges.groupBy("id").agg(F.count(F.lit(1)).alias("out_degree"))
    per_user = users.join(deg, "id", "left").select(F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"))
    return per_user.groupBy("out_degree").agg(F.count(F.lit(1)).alias("users")).orderBy("out_degree")


def jaccard_similar_users(edges: DataFrame, targets: DataFrame, k: int = 20) -> DataFrame:
    """Other users ranked by Jaccard similarity of friend sets with the target's."""
    tf = edges.join(targets, "id", "left_semi").select("friend").distinct()
    size_t = tf.agg(F.count(F.lit(1))).scalar()
    others = edges.join(targets, "id", "left_anti")
    deg = others.groupBy("id").agg(F.count(F.lit(1)).alias("deg"))
    shared = others.join(tf, "friend", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("shared"))
    scored = (shared.join(deg, "id")
              .withColumn("jaccard", F.col("shared") / (size_t + F.col("deg") - F.col("shared"))))
    return (scored.orderBy(F.col("jaccard").desc(), F.col("id")).limit(k)
            .select("id", "shared", "jaccard"))


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``(u, v)`` with ``u < v`` joined by an edge either way."""
    return (edges.where(F.col("id") != F.col("friend"))
            .select(F.least("id", "friend").alias("u"), F.greatest("id", "friend").alias("v"))
            .distinct())


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles each account takes part in, edge direction ignored.

    Edges are oriented from the endpoint of lower degree to the higher (ties
    by id), which bounds every out-neighbourhood by the square root of twice
    the edge count. Each triangle is then found once, as two edges out of its
    lowest account whose other ends are joined too.
    """
    pairs = undirected_pairs(edges)
    deg = (pairs.select(F.col("u").alias("n")).unionAll(pairs.select(F.col("v").alias("n")))
           .groupBy("n").agg(F.count(F.lit(1)).alias("d")))
    du = deg.select(F.col("n").alias("u"), F.col("d").alias("du"))
    dv = deg.select(F.col("n").alias("v"), F.col("d").alias("dv"))
    lower_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    oriented = (pairs.join(du, "u").join(dv, "v")
                .select(F.when(lower_first, F.col("u")).otherwise(F.col("v")).alias("src"),
                        F.when(lower_first, F.col("v")).otherwise(F.col("u")).alias("dst")))
    one = oriented.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    other = oriented.select(F.col("src").alias("a"), F.col("dst").alias("c"))
    closing = pairs.select(F.col("u").alias("b"), F.col("v").alias("c"))
    tri = one.join(other, "a").where(F.col("b") < F.col("c")).join(closing, ["b", "c"], "left_semi")
    members = tri.select(F.explode(F.array("a", "b", "c")).alias("id"))
    return members.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))


def link_influence(shares: DataFrame, edges: DataFrame) -> DataFrame:
    """Per author, how often followers shared a link after the author had.

    ``shares`` has ``(author_id, url, at)``, one row per author and URL. Sharers
    of a URL never meet each other: each share goes out along the edges to the
    accounts that its author follows, and meets their own share of the URL.
    """
    sharers = shares.select(F.col("author_id").alias("friend")).distinct()
    followed = edges.where("id != friend").join(sharers, "friend", "left_semi")
    later = (shares.select(F.col("author_id").alias("id"), "url", F.col("at").alias("later"))
             .join(followed, "id").select(F.col("friend").alias("author_id"), "url", "id", "later"))
    passed = later.join(shares, ["author_id", "url"]).where("at < later")
    return ranked(passed.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("passed_on"), F.count_distinct("id").alias("followers"), F.count_distinct("url").alias("urls")),
        "passed_on", "author_id")


def _friend_sets(edges: DataFrame, popular: int) -> DataFrame:
    """``(id, bits_0, bits_1, ..., rest)``: what each user follows, small enough to travel with the user.

    Accounts are numbered from the least to the most followed. The ``popular``
    last ones are bits, 64 to a column; ``rest`` has the numbers of the others, ascending.
    """
    accounts = saved(numbered(edges.groupBy("friend").agg(F.count(F.lit(1)).alias("followers")), "followers", "friend")
                     .select("friend", "number"), "friend-sets")
    first = accounts.count() - popular
    place = F.col("number") - first
    bits = [F.bit_or(F.when(F.floor(place / 64) == w, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)).cast("int")))
                     .otherwise(0)).alias(f"bits_{w}") for w in range(-(-popular // 64))]
    rest = F.array_sort(F.collect_list(F.when(place < 0, F.col("number"))))
    return saved(edges.join(accounts, "friend").groupBy("id").agg(*bits, rest.alias("rest")), "friend-sets")


def _popular(sets: DataFrame, one: str = "", other: str = "") -> Column:
    """How many popular accounts a user follows, or both users ``one`` and ``other`` do."""
    words = [c for c in sets.columns if c.startswith("bits_")]
    return sum((F.bit_count(F.col(f"{one}{c}").bitwiseAND(F.col(f"{other}{c}"))) for c in words), F.lit(0))


def shared_friend_pairs(edges: DataFrame, least: int = 10, popular: int = 256) -> DataFrame:
    """``(a, b, shared)``: all pairs of users ``a < b`` who follow at least ``least`` of the same accounts.

    Users carry what they follow, so that a pair is judged where it meets and
    never shuffled. Pairs with ``least`` of the ``popular`` most followed accounts in common are found
    by comparing all users who follow that many, block by block. The others share an
    account outside these. They meet at the least followed one that they share,
    which has ``least - 1`` others behind it in both lists.
    """
    sets = _friend_sets(edges, popular)
    both, common = _popular(sets, "x.", "y."), F.array(F.array_intersect("x.rest", "y.rest"))
    # Read through lambdas, the long code of array_intersect stays out of the loop over pairs, which the JVM would not compile with it.
    shared = (both + F.transform(common, F.size)[0]).cast("bigint").alias("shared")
    heads = sets.withColumn("friend", F.explode(F.slice("rest", F.lit(1), F.greatest(F.lit(0), F.size("rest") + _popular(sets) - (least - 1)))))
    met = (heads.alias("x").join(heads.alias("y"), "friend")
           .where((F.col("x.id") < F.col("y.id")) & (both < least)
                  & F.exists(common, lambda c: (both + F.size(c) >= least) & (F.array_min(c) == F.col("friend"))))
           .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), shared))

    fans = sets.where(_popular(sets) >= least)
    blocks = 1 + fans.count() // BLOCK_USERS
    cells = (fans.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .groupBy(F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j")))
    compared = cells.applyInArrow(lambda cell, users: _pairs_of_blocks(least, cell, users), "a string, b string, shared bigint")
    return met.unionAll(compared)


def _pairs_of_blocks(least: int, cell: tuple, users: pa.Table) -> pa.Table:
    """Pairs of a user of each block with ``least`` popular accounts in common, and all that they share."""
    left, right = (users.filter(pc.equal(users["block"], block)) for block in cell)

    def popular(users: pa.Table) -> np.ndarray:
        words = np.stack([users[c].to_numpy() for c in users.column_names if c.startswith("bits_")], axis=1)
        return np.unpackbits(words.view(np.uint8), axis=1).astype(np.float32)

    def rest(users: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        lists = users["rest"].combine_chunks()
        return lists.flatten().to_numpy(), np.repeat(np.arange(len(users)), lists.value_lengths().to_numpy())

    shared = popular(left) @ popular(right).T
    one, other = np.nonzero(shared >= least)
    (accounts, followers), (wanted, users) = rest(left), rest(right)
    order = np.argsort(accounts, kind="stable")
    start, end = (np.searchsorted(accounts[order], wanted, side) for side in ("left", "right"))
    times = end - start
    place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - start, times)
    np.add.at(shared, (followers[order][place], np.repeat(users, times)), 1)
    ids = pa.concat_arrays([left["id"].combine_chunks(), right["id"].combine_chunks()])
    rank = np.empty(len(ids), np.int64)
    rank[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
    right_way = rank[one] < rank[other + len(left)]
    if cell[0] == cell[1]:  # both blocks are the same users
        one, other, right_way = one[one != other], other[one != other], right_way[one != other]
        one, other, right_way = one[right_way], other[right_way], right_way[right_way]
    a, b = np.where(right_way, one, other + len(left)), np.where(right_way, other + len(left), one)
    return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b)), "shared": shared[one, other].astype(np.int64)})


def _keys(shared: Column, candidate: Column) -> Column:
    """One number for each match that is greater the better it is: by shared accounts, then by the smaller candidate."""
    return F.call_function("shiftleft", shared.cast("bigint"), F.lit(32)) - candidate


def _best_in_front(k: int, users: np.ndarray, numbers: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pattern of popular accounts with the keys of its ``k`` best matches among a few users."""
    for batch in batches:
        wanted, found = batch["bits_0"].to_numpy(), np.zeros((len(batch), k), np.int64)
        for at in range(0, len(wanted), 64):
            keys = (np.bitwise_count(wanted[at:at + 64, None].view(np.uint64) & users).astype(np.int64) << 32) - numbers
            best = np.partition(keys, max(0, len(users) - k), axis=1)[:, -k:]
            found[at:at + 64, :best.shape[1]] = np.maximum(best, 0)
        yield pa.record_batch({"bits_0": batch["bits_0"], "keys": pa.array(list(found), pa.list_(pa.int64()))})


def _better_in_block(k: int, patterns: pa.Table, users: pa.Table) -> pa.Table:
    """``(bits_0, key)``: up to ``k`` matches of each pattern that are better than its ``bound``."""
    bits, numbers = users["bits_0"].to_numpy().view(np.uint64), users["number"].to_numpy().astype(np.int64)
    order = np.argsort(-np.bitwise_count(bits).astype(np.int64), kind="stable")
    bits, numbers = bits[order], numbers[order]
    follows = -np.bitwise_count(bits).astype(np.int64)
    patterns = patterns.sort_by("bound")
    wanted, bounds = patterns["bits_0"].to_numpy(), patterns["bound"].to_numpy()
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for at in range(0, len(wanted), 64):
        bound = bounds[at:at + 64]
        least = (bound >> 32) + 1
        near = np.searchsorted(follows, -least[0], "right")  # the others follow too few
        shared = np.bitwise_count(wanted[at:at + 64, None].view(np.uint64) & bits[:near])
        one, other = np.nonzero(shared >= least[:, None].astype(np.uint8))
        keys = (shared[one, other].astype(np.int64) << 32) - numbers[other]
        one, keys = one[keys > bound[one]], keys[keys > bound[one]]
        order = np.lexsort((-keys, one))
        one, keys = one[order], keys[order]
        first = np.arange(len(one)) - np.searchsorted(one, one) < k
        found.append((wanted[at:at + 64][one[first]], keys[first]))
    return pa.table({"bits_0": np.concatenate([f[0] for f in found]), "key": np.concatenate([f[1] for f in found])})


def _popular_matches(users: DataFrame, k: int) -> DataFrame:
    """``(bits_0, best)``: for each pattern of popular accounts the keys of the ``k`` users who follow most of them, best first.

    A few users, the first ones and those who follow most, already hold good
    matches for nearly every pattern. Other users are then compared, block by
    block, only where they can be better than these.
    """
    same = Window.partitionBy("bits_0")
    followers = saved(users.where("bits_0 != 0").select("bits_0", "number", F.row_number().over(same.orderBy("number")).alias("n"))
                      .where(F.col("n") <= k), "shared-friends")
    many = F.bit_count("bits_0")
    front = {r.number: r.bits_0 for order in ([F.col("number")], [many.desc(), F.col("number")])
             for r in followers.orderBy(*order).limit(BLOCK_USERS).collect()}
    bits, numbers = np.array([*front.values()], np.int64).view(np.uint64), np.array([*front], np.int64)
    found = saved(followers.where("n = 1").select("bits_0").mapInArrow(
        lambda batches: _best_in_front(k, bits, numbers, batches), "bits_0 bigint, keys array<bigint>"), "shared-friends")
    size = 16 * BLOCK_USERS
    last = followers.agg(F.max("number")).first()[0] or 0
    blocks = F.sequence(F.lit(0), F.lit(last // size))
    unsettled = found.select("bits_0", F.array_min("keys").alias("bound"))
    cells = unsettled.withColumn("j", F.explode(blocks)).where(_keys(many, F.col("j") * size) > F.col("bound"))
    parts = 1 + unsettled.count() // (4 * BLOCK_USERS)
    cells = cells.withColumn("i", F.pmod(F.xxhash64("bits_0"), F.lit(parts)))
    others = (followers.select("bits_0", "number", F.floor(F.col("number") / size).cast("int").alias("j"))
              .withColumn("i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))))
    better = cells.groupBy("i", "j").cogroup(others.groupBy("i", "j")).applyInArrow(
        lambda patterns, users: _better_in_block(k, patterns, users), "bits_0 bigint, key bigint")
    every = found.select("bits_0", F.explode("keys").alias("key")).where("key > 0").union(better).distinct()
    return (every.withColumn("n", F.row_number().over(same.orderBy(F.desc("key")))).where(F.col("n") <= k)
            .groupBy("bits_0").agg(F.sort_array(F.collect_list("key"), asc=False).alias("best")))


def shared_friend_recommendations(edges: DataFrame, k: int = 5) -> DataFrame:
    """``(id, candidate, shared, rank)``: for each user the ``k`` others who follow most of the same accounts.

    Equal counts go by the smaller candidate. The 64 most followed accounts are
    bits of one number, and users who follow the same of them look for others
    together. Someone who shares none but these accounts is found in this way.
    All others share a less followed account. They meet there with the rest of
    their lists, and only pairs that are better than the ``k`` matches found
    before leave the place where they meet.
    """
    edges = saved(edges.where("id IS NOT NULL AND friend IS NOT NULL").select("id", "friend"), "shared-friends")
    users = saved(numbered(_friend_sets(edges, 64), "id"), "shared-friends")
    others = F.slice(F.filter(F.coalesce("best", F.array().cast("array<bigint>")), lambda m: F.pmod(-m, F.lit(1 << 32)) != F.col("number")), 1, k)
    # One more than k, as a user may be among them.
    users = saved(users.join(_popular_matches(users, k + 1), "bits_0", "left").withColumn("best", others)
                  .withColumn("bound", F.when(F.size("best") == k, F.element_at("best", -1)).otherwise(0)), "shared-friends")
    heads = (users.select("number", "bits_0", "bound", "rest", F.posexplode("rest").alias("place", "friend"))
             .select("number", "bits_0", "bound", "friend", F.slice("rest", F.col("place") + 1, F.size("rest")).alias("rest"))
             .where(_keys(F.size("rest") + F.bit_count("bits_0"), F.lit(0)) > F.col("bound")))
    both, common = _popular(heads, "x.", "y."), F.array(F.array_intersect("x.rest", "y.rest"))

    def better(shared: Column) -> Column:
        return (_keys(shared, F.col("y.number")) > F.col("x.bound")) | (_keys(shared, F.col("x.number")) > F.col("y.bound"))

    # Read through lambdas, the long code of array_intersect stays out of the loop over pairs, as in shared_friend_pairs.
    met = (heads.alias("x").join(heads.alias("y"), "friend")
           .where((F.col("x.number") < F.col("y.number")) & better(both + F.least(F.size("x.rest"), F.size("y.rest")))
                  & F.exists(common, lambda c: better(both + F.size(c))))
           .select(F.col("x.number").alias("a"), F.col("y.number").alias("b"), F.col("x.bound").alias("bound_a"), F.col("y.bound").alias("bound_b"),
                   (both + F.transform(common, F.size)[0]).alias("shared")))
    ways = F.array(*[F.struct(F.col(u).alias("number"), _keys(F.col("shared"), F.col(v)).alias("key"), F.col(f"bound_{u}").alias("bound")) for u, v in ("ab", "ba")])
    found = (met.select(F.explode(ways).alias("m")).where("m.key > m.bound").select("m.number", "m.key")
             .union(users.select("number", F.explode("best").alias("key"))))
    # Two users meet at each account that they share; only the first time, all of these are counted.
    shared, candidate = F.ceil(F.col("key") / (1 << 32)), F.pmod(-F.col("key"), F.lit(1 << 32)).cast("int")
    pairs = found.select("number", candidate.alias("other"), shared.alias("shared")).groupBy("number", "other").agg(F.max("shared").alias("shared"))
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("shared"), "other"))
    names = users.select("number", "id")
    return (pairs.withColumn("rank", place).where(F.col("rank") <= k).join(names, "number")
            .join(names.select(F.col("number").alias("other"), F.col("id").alias("candidate")), "other")
            .select("id", "candidate", "shared", F.col("rank").cast("int").alias("rank")))
