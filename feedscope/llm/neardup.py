"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints that differ in at most ``max_bits`` bits are linked, and linked
documents form groups. The 64 bits are cut into ``max_bits + 2`` blocks; two
linked fingerprints agree on at least two whole blocks, so they meet in one of
the buckets keyed by a pair of blocks, where their distance is verified.

Only distinct fingerprints enter the buckets, so exact copies cost nothing
there. Large families of near copies can still crowd a bucket. Members of such
a bucket are not compared pair by pair: each announces itself at every value
within half the distance, and those that meet at a value are linked to one of
them. That finds the same groups with work linear in the members.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..operators.iterative import connected_components
from ..session import saved
from ..sources.tables import read_table
from .rows import row_key

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Buckets with more distinct fingerprints than this are linked through midpoints.
CROWDED = 8
_CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text; 0 for null and for texts without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A bit
    is set if it is set in over half of the hashes of the word shingles,
    repeats included; a text with fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    ends = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK], strict=True)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def simhash_column(text, shingle_words: int = SHINGLE_WORDS):
    """The SimHash of a text column as a bigint column."""
    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        # Texts leave Arrow one by one, so that no batch is held as strings too.
        return pa.array((simhash(t.as_py(), shingle_words) for t in texts), pa.int64())
    return fingerprint(text)


def _buckets(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(table, key, fp)``: each fingerprint under every pair of its blocks."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(masks)])
    return prints.select("fp", F.explode(keys).alias("k")).select("k.table", "k.key", "fp")


def _midpoint_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links among crowded fingerprints through the values between them.

    Two values at most d bits apart have a value within ceil(d/2) bits of one
    and floor(d/2) bits of the other. All that reach a value are linked to the
    smallest of those within floor(d/2) bits. The number that can reach one
    value is bounded by the number of values within ceil(d/2) bits of it.
    """
    far, near = (max_bits + 1) // 2, max_bits // 2
    bits = [int(np.uint64(1 << i).astype(np.int64)) for i in range(64)]
    flips = [(0, 0)]
    for k in range(1, far + 1):
        for c in combinations(bits, k):
            flip = 0
            for b in c:
                flip ^= b
            flips.append((flip, k))
    flips = F.array(*[F.struct(F.lit(f).alias("flip"), F.lit(k).alias("k")) for f, k in flips])
    met = (crowded.select("fp", F.inline(flips))
           .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("at"))
           .agg(F.min(F.when(F.col("k") <= near, F.col("fp"))).alias("a"), F.collect_set("fp").alias("fps"))
           .where(F.col("a").isNotNull() & (F.size("fps") > 1)))
    return met.select("a", F.explode("fps").alias("b")).where("a != b").distinct()


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """``(a, b)`` pairs of fingerprints at most ``max_bits`` bits apart.

    ``prints`` has distinct ``fp`` values. The pairs connect exactly the values
    that are connected by all such pairs; in crowded buckets not every pair is
    listed.
    """
    keyed = _buckets(prints, max_bits)
    sizes = saved(keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    members = saved(keyed.join(sizes, ["table", "key"]), "buckets")
    few = members.where(F.col("n") <= crowded).drop("n")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = (few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), ["table", "key"])
             .where((F.col("a") < F.col("b")) & close).select("a", "b").distinct())
    many = members.where(F.col("n") > crowded).select("fp").distinct()
    return pairs.union(_midpoint_links(many, max_bits))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(<id_col>, row, fp, component, group_id)``: every document with the smallest id of its group.

    One row per input row, repeated ids included; ``row`` is its ``row_key``. ``component`` is a fingerprint
    of the group and tells groups apart, which ``group_id`` cannot where ids repeat or are null. Null ids sort
    after all others: a group of rows without ids has a null ``group_id``. Texts without
    words, null and empty ones included, share fingerprint 0 and are linked
    like any other.
    """
    prints = saved(docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"),
                               simhash_column(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min("id").alias("first"))
    links = fingerprint_links(firsts.select("fp"), max_bits)
    parts = connected_components(links.select(F.col("a").alias("id"), F.col("b").alias("friend")))
    # Only linked fingerprints have a component; the others are their own.
    of = (firsts.join(parts.withColumnRenamed("id", "fp"), "fp", "left")
          .withColumn("component", F.coalesce("component", "fp")))
    smallest = of.groupBy("component").agg(F.min("first").alias("group_id"))
    groups = saved(of.join(smallest, "component").select("fp", "component", "group_id"), "groups")
    return (prints.join(groups, "fp")
            .select(F.col("id").alias(id_col), "row", "fp", "component", "group_id"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id, with its own columns."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    first = F.min_by("row", F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("row")))
    stay = groups.groupBy("component").agg(first.alias("row")).select("row")
    # The merge join leaves equal rows side by side, so one of them is picked without another shuffle.
    pick = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    return (docs.select(F.struct(*docs.columns).alias("doc"), row_key(id_col, text_col).alias("row"))
            .join(stay.hint("merge"), "row", "left_semi")
            .withColumn("copy", pick).where("copy = 1").select("doc.*"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         F.col("group_id").alias("component_id"))
