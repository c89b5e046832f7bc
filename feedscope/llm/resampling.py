"""Documents drawn so that their words are spread like those of a target corpus.

Every document gets an importance weight: the mean, over its words and word
pairs, of how much more frequent their hash bucket is in the target than in the
corpus. Noise added to the weights turns picking the highest scores into
drawing without replacement in proportion to the importance.

The scores are ranked by a radix sort over the cluster. A pass deals with one
16-bit digit of the key, least digit first: blocks of rows count their digits,
the running total of all counts tells each block where its rows of a digit go,
and the rows move there in the order they stood in. A block has a bounded
number of rows whatever their keys, so equal scores crowd no task.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import saved
from ..sources.tables import read_table
from .words import Words, runs

BUCKETS = 10_000
SCALE = 1000
SEED = 7
MIN_WORDS = 20
PERCENT = 25
DIGIT_BITS = 16
BLOCK_ROWS = 1 << 20
# Letters of a word whose checksums are taken for many words at once; the rest follow word by word.
_TOGETHER = 48


def _byte_checksums() -> np.ndarray:
    """The CRC-32 step of every byte value."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_STEP = _byte_checksums()


def _continued(before: np.ndarray, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 values ``before``, each continued over its span of ``letters``."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    starts, sizes, sums = starts[order], sizes[order], ~before[order]
    for i in range(min(_TOGETHER, int(sizes[0]) if len(sizes) else 0)):
        live = int(np.searchsorted(-sizes, -i))
        now = sums[:live]
        sums[:live] = _STEP[(now ^ letters[starts[:live] + i]) & 255] ^ (now >> 8)
    sums = ~sums
    for i in range(int(np.searchsorted(-sizes, -_TOGETHER))):
        sums[i] = zlib.crc32(letters[starts[i] + _TOGETHER:starts[i] + sizes[i]].tobytes(), int(sums[i]))
    out = np.empty_like(sums)
    out[order] = sums
    return out


def feature_buckets(texts: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, pairs, bounds)``: buckets of all words, and of each word with the next one.

    ``bounds[i]:bounds[i + 1]`` are the words of text i; the pair at the last
    word of a text is -1.
    """
    words = Words(texts)
    single = _continued(np.zeros(len(words.starts), np.uint32), words.letters, words.starts, words.ends)
    space = ~single[:-1]
    space = ~(_STEP[(space ^ 32) & 255] ^ (space >> 8))
    double = np.full(len(single), -1, np.int64)
    double[:-1] = _continued(space, words.letters, words.starts[1:], words.ends[1:]) % buckets
    last = words.bounds[1:][words.bounds[1:] > words.bounds[:-1]] - 1
    double[last] = -1
    return (single % buckets).astype(np.int64), double, words.bounds


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words and word pairs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for run in runs(t.as_py() for t in batch.column(0)):
                words, pairs, _ = feature_buckets(run, buckets)
                total += np.bincount(words, minlength=buckets) + np.bincount(pairs[pairs >= 0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled log ratio of each bucket's smoothed share of the target and of the source."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(SCALE * math.log(float((t + 1) * (s_all + n)) / float((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def importance(text: Column, gains: np.ndarray) -> Column:
    """``struct<n_words, n_features, weight>``: the floored mean gain of a text's words and word pairs, 0 without any."""
    @arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        sizes, weights = [], []
        for run in runs(t.as_py() for t in texts):
            words, pairs, bounds = feature_buckets(run, len(gains))
            each = gains[words] + np.where(pairs >= 0, gains[pairs], 0)
            total = np.concatenate(([0], np.cumsum(each)))[bounds]
            n = np.diff(bounds)
            sizes.append(n)
            weights.append(np.diff(total) // np.maximum(2 * n - 1, 1))
        n = np.concatenate([np.zeros(0, np.int64), *sizes])
        weight = np.concatenate([np.zeros(0, np.int64), *weights])
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (n, np.maximum(2 * n - 1, 0), weight)],
                                          ["n_words", "n_features", "weight"])
    return weigh(text)


def noise(id_col: Column, seed: int = SEED) -> Column:
    """Scaled Gumbel noise of a document, fixed by its id and the seed; a null id counts as an empty one."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-SCALE * F.log(-F.log((h + 0.5) / 4294967296.0)))


def radix_rank(rows: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` plus ``rank``: 1, 2, 3... in ascending order of the bigint columns ``keys``, the first one leading.

    No key may be null. Rows with equal keys get different ranks. ``rows`` may
    not have columns named rank, block or digit.
    """
    # Flipping the sign bit makes the order of the bits the order of the numbers.
    digits = [F.shiftrightunsigned(F.col(k).bitwiseXOR(F.lit(-1 << 63)), shift).bitwiseAND((1 << DIGIT_BITS) - 1)
              for k in reversed(keys) for shift in range(0, 64, DIGIT_BITS)]
    at = F.monotonically_increasing_id()
    rows = saved(rows.withColumn("rank", at).withColumn("block", F.shiftright("rank", 33)), "radix")
    ends = rows.agg(*[f(d).alias(f"{n}{i}") for i, d in enumerate(digits) for n, f in (("a", F.min), ("z", F.max))]).first()
    # A digit that all rows share needs no pass, unless it is the only one.
    passes = [d for i, d in enumerate(digits) if ends[f"a{i}"] != ends[f"z{i}"]] or digits[:1]
    for digit in passes:
        rows = rows.withColumn("digit", digit)
        counts = saved(rows.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n")), "radix-counts")
        # One row for each of the 65,536 digits at most, so one task can add them up.
        before = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        starts = (counts.groupBy("digit").agg(F.sum("n").alias("n"))
                  .select("digit", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
        earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = (counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(starts, "digit")
                   .select("digit", "block", (F.col("start") + F.col("earlier")).alias("offset")))
        own = F.row_number().over(Window.partitionBy("digit", "block").orderBy("rank"))
        rows = (rows.withColumn("own", own).join(offsets, ["digit", "block"])
                .withColumn("rank", F.col("offset") + F.col("own")).drop("own", "offset", "digit")
                .withColumn("block", F.floor(F.col("rank") / block_rows)))
        rows = saved(rows, "radix")
    return rows.drop("block")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", buckets: int = BUCKETS, min_words: int = MIN_WORDS,
             percent: int = PERCENT, seed: int = SEED, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(<id_col>, n_features, weight, score, rank)``: every row of ``docs``, with a rank if it is drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    rounded down. Ids are whole numbers; equal scores go by id, null ids last.
    Rows with the same id are documents of their own. Null and empty texts have
    no features, weight 0 and are never drawn; an empty target is spread evenly.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_text_col, buckets))
    found = docs.select(F.col(id_col).cast("long").alias("id"), importance(F.col(text_col), gains).alias("found"))
    scored = saved(found.select("id", "found.*", (F.col("found.weight") + noise(F.col("id"), seed)).alias("score")), "scores")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    keys = {"down": -F.col("score"), "last": F.col("id").isNull().cast("long"), "tie": F.coalesce("id", F.lit(0))}
    ranked = radix_rank(scored.where(enough).withColumns(keys), list(keys), block_rows)
    parts = (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))),
             scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return reduce(DataFrame.union, [p.select(*columns) for p in parts])


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
