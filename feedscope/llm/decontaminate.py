"""Benchmark passages in documents, found by SimHash windows of the items' sizes.

Each benchmark item has a SimHash of its words. Documents are read in windows
as long as the items. Window and item fingerprints meet in Hamming blocks, and
a weighted comparison of their five-word shingles decides. Items enter the
index under every block value a few bits away, which guarantees that every
window within the radius is met.

In a short window, one changed word can move the fingerprint beyond the radius.
Windows of fewer than 64 words therefore also meet items through shingles: a few
more of them than a similar item can lack. So does a document shorter than an
item, which is one window of its whole length. An item of fewer than five words
is one shingle, found where exactly its words stand.

A window is similar enough only if nearly all its shingles occur in items of
its own length. A bitmap of fixed size tells which windows can be, and only
those get a fingerprint. A fuller bitmap lets more windows through and loses
none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from ..session import saved
from ..sources.tables import read_table
from .rows import row_key
from .words import Words, mixed, runs, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Four blocks of 16 bits, each searched up to 2 bits away: meets every
# fingerprint within 4 * (2 + 1) - 1 = 11 bits.
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
FILTER_BITS = 27
SHORT_WINDOW = 64


def _of_length(hashes: np.ndarray, length: int) -> np.ndarray:
    """Shingle hashes marked with the length of the item they stand in."""
    return mixed(hashes + np.uint64(length))


def _position(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _simhashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the words in each window; a bit is set if over half of them have it."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    ones = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
    votes = 2 * (ones[starts + length] - ones[starts]) > length
    return np.packbits(votes, axis=1).view(">i8").ravel().astype(np.int64)


def _items(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``(item_id, words, length, fp, marks, shingles)`` of items with at least one word."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                words = Words([text or ""])
                hashes = words.hashes()
                n = len(hashes)
                if n:
                    own = shingles(hashes, min(n, SHINGLE_WORDS))
                    marks = _position(np.concatenate((own, _of_length(own, n))))
                    rows.append((item, words.text(0, n), n, int(_simhashes(hashes, np.array([0]), n)[0]), marks,
                                 np.unique(own).view(np.int64)))
            yield pd.DataFrame(rows, columns=["item_id", "words", "length", "fp", "marks", "shingles"])
    source = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).dropDuplicates()
    kind = source.schema["item_id"].dataType.simpleString()
    return source.mapInPandas(read, f"item_id {kind}, words string, length int, fp long, marks array<long>, shingles array<long>")


def _filter_bits(items: DataFrame) -> np.ndarray:
    """Bitmap of the items' shingles; its size does not depend on their number."""
    # Spark's bitmaps count both positions and buckets from 1.
    marks = items.select(F.explode("marks").alias("at")).select((F.col("at") + 1).alias("at"))
    parts = (marks.groupBy((F.bitmap_bucket_number("at") - 1).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect())
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for r in parts:
        bits = np.frombuffer(bytes(r.bits), np.uint8)
        out[r.part * len(bits):(r.part + 1) * len(bits)] = bits
    return out


def _windows(docs: DataFrame, text_col: str, lengths: list[int], bitmap: np.ndarray, similarity: float) -> DataFrame:
    """``(row, start, length, n_words, fp, words, keys)``: windows that can be similar to an item of ``length`` words.

    ``keys`` are shingles of a window that is short or shorter than the item; every similar item has one of them.
    """
    sent = docs.sparkSession.sparkContext.broadcast(bitmap)

    def least(a: int, b: int) -> int:
        """Shingles that similar bags of ``a`` and ``b`` share: with similarity s at least s(a + b) / (1 + s)."""
        return ceil(similarity * (a + b) / (1 + similarity) - 1e-9)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bitmap = sent.value

        def held(hashes: np.ndarray) -> np.ndarray:
            at = _position(hashes)
            return bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1

        def phrases(words: Words, hashes: np.ndarray, n: int) -> Iterator[tuple]:
            """The first place in each document of every phrase that may be an item of ``n`` words."""
            every = shingles(hashes, n)
            starts = np.flatnonzero(held(_of_length(every, n)))
            docs = np.searchsorted(words.bounds, starts, side="right") - 1
            inside = starts + n <= words.bounds[docs + 1]
            starts, docs = starts[inside], docs[inside]
            _, first = np.unique(np.stack((docs, every[starts].view(np.int64))), axis=1, return_index=True)
            for s, doc in zip(starts[first].tolist(), docs[first].tolist(), strict=True):
                yield doc, s - int(words.bounds[doc]), n, n, 0, words.text(s, s + n), every[s:s + 1].view(np.int64)

        for batch in batches:
            found, first = [], 0
            for run in runs(batch["text"]):
                words = Words(run)
                hashes = words.hashes()
                for n in lengths:
                    if n < SHINGLE_WORDS:
                        found += [(batch["row"].iloc[first + doc], *rest) for doc, *rest in phrases(words, hashes, n)]
                all_shingles = shingles(hashes, SHINGLE_WORDS)
                hits = np.flatnonzero(held(all_shingles))
                for doc in np.unique(np.searchsorted(words.bounds, hits, side="right") - 1).tolist():
                    a, b = int(words.bounds[doc]), int(words.bounds[doc + 1])
                    for n in (n for n in lengths if n >= SHINGLE_WORDS):
                        width = min(n, b - a)
                        size = width - SHINGLE_WORDS + 1
                        shared = least(size, n - SHINGLE_WORDS + 1)
                        if size < max(1, shared):
                            break
                        of_doc = all_shingles[a:b - SHINGLE_WORDS + 1]
                        count = np.concatenate(([0], np.cumsum(held(_of_length(of_doc, n)), dtype=np.int64)))
                        starts = np.flatnonzero(count[size:] - count[:-size] >= shared)
                        if len(starts):
                            prints = _simhashes(hashes[a:b], starts, width)
                            keyed = width < max(n, SHORT_WINDOW)
                            found += [(batch["row"].iloc[first + doc], s, n, width, p, words.text(a + s, a + s + width),
                                       np.unique(of_doc[s:s + size - shared + 1]).view(np.int64) if keyed else [])
                                      for s, p in zip(starts.tolist(), prints.tolist(), strict=True)]
                first += len(run)
            yield pd.DataFrame(found, columns=["row", "start", "length", "n_words", "fp", "words", "keys"])
    return (docs.select("row", F.col(text_col).alias("text"))
            .mapInPandas(read, "row long, start long, length int, n_words long, fp long, words string, keys array<long>"))


def _block(fp, i: int):
    return F.shiftrightunsigned(fp, BLOCK_BITS * i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


@pandas_udf(DoubleType())
def shingle_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of word shingles, each weighted by its occurrences."""
    def bag(text: str) -> Counter:
        words = text.split(" ")
        return Counter(zip(*(words[i:] for i in range(min(len(words), SHINGLE_WORDS))), strict=False))

    def one(a: str, b: str) -> float:
        a, b = bag(a), bag(b)
        return (a & b).total() / max(1, (a | b).total())
    return pd.Series([one(a, b) for a, b in zip(left, right, strict=True)], dtype="float64")


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  similarity: float = SIMILARITY) -> DataFrame:
    """``(row, item_id, similarity, first_word, n_words)``: items that stand in documents.

    ``row`` is the ``row_key`` of the document. For each item the most similar
    place counts, the first of several. Items without words, null ones included,
    are never found, and documents without words hold none.
    """
    items = saved(_items(benchmark, item_col, item_text_col), "benchmark-items")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    docs = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias(text_col))
    windows = saved(_windows(docs, text_col, lengths, _filter_bits(items), similarity)
                    .withColumn("passage", F.xxhash64("words", "length")), "benchmark-windows")
    # A passage that many documents share is looked up once.
    passages = windows.select("passage", "length", "fp", "words", "keys").distinct()
    flips = [sum(1 << b for b in c) for k in range(BLOCK_RADIUS + 1) for c in combinations(range(BLOCK_BITS), k)]
    index = (items.select("item_id", "length", "fp", "words", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
             .select("item_id", "length", F.col("fp").alias("item_fp"), F.col("words").alias("item_words"),
                     F.posexplode(F.array(*[_block(F.col("fp"), i).bitwiseXOR(F.col("flip")) for i in range(BLOCKS)]))
                     .alias("block", "value")))
    probes = passages.where(F.col("length") >= SHINGLE_WORDS).select("*", F.posexplode(F.array(*[_block(F.col("fp"), i) for i in range(BLOCKS)]))
                             .alias("block", "value"))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS
    columns = ["passage", "item_id", "words", "item_words"]
    short = (passages.select("passage", "length", "words", F.explode("keys").alias("shingle"))
             .join(items.select("item_id", "length", F.col("words").alias("item_words"), F.explode("shingles").alias("shingle")),
                   ["length", "shingle"]))
    pairs = (probes.join(index, ["length", "block", "value"]).where(near).select(columns)
             .union(short.select(columns)).distinct()
             .select("passage", "item_id", shingle_similarity("words", "item_words").alias("similarity"))
             .where(F.col("similarity") >= similarity))
    best = F.max_by(F.struct("start", "n_words"), F.struct("similarity", -F.col("start"))).alias("at")
    return (windows.select("row", "start", "n_words", "passage").join(pairs, "passage")
            .groupBy("row", "item_id").agg(F.max("similarity").alias("similarity"), best)
            .select("row", "item_id", "similarity", F.col("at.start").alias("first_word"),
                    "at.n_words"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark item stands, with their own columns."""
    found = find_passages(docs, benchmark, id_col, text_col).select("row").distinct()
    return (docs.select(F.struct(*docs.columns).alias("doc"), row_key(id_col, text_col).alias("row"))
            .join(found, "row", "left_anti").select("doc.*"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and the similarity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return (docs.select("doc_id", row_key("doc_id", "text").alias("row")).distinct().join(found, "row")
            .select("doc_id", "item_id", "similarity", "first_word", "n_words"))
