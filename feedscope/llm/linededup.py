"""Lines that repeat across documents, dropped everywhere.

The document frequency of every line is kept in levelled sorted runs: small
Parquet tables of line hashes with document counts. A new batch of documents
skips the lines that a run already shows to be frequent, counts the others and
adds them as a run of the lowest level; a level that is full is merged into
one run of the next. So each count is rewritten once a level, however many
batches arrive, and the text itself is read only to hash its lines and to drop
the frequent ones.

Everything is built from Spark's own functions. Lines are compared by 64-bit
hashes of their keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import saved
from ..sources.tables import read_table
from .rows import row_key

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_DOCS = 10
MIN_CHARS = 1
FANOUT = 2
BATCHES = 4


def line_hashes(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """One hash per line; null for lines whose key is shorter than ``min_chars``.

    The key is the line without ASCII white space at its ends, A-Z lower-cased.
    """
    def key_hash(line: Column) -> Column:
        key = F.btrim(line, F.lit(WHITE_SPACE))
        # lower() also folds letters beyond ASCII, so it serves pure ASCII only.
        folded = F.when(F.length(key) == F.octet_length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))
        return F.when(F.length(key) >= min_chars, F.xxhash64(folded))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), key_hash)


class LineRuns:
    """Document counts of line hashes in levelled sorted runs."""

    def __init__(self, min_docs: int = MIN_DOCS, fanout: int = FANOUT):
        self.min_docs = min_docs
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def _runs(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def _put(self, counts: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(saved(counts.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(reduce(DataFrame.union, full).groupBy("line").agg(F.sum("docs").alias("docs")), level + 1)

    def add(self, hashes: DataFrame) -> None:
        """Count a batch: ``hashes`` has one row per document with the array ``lines``."""
        counts = (hashes.select(F.explode(F.array_distinct("lines")).alias("line")).where("line IS NOT NULL")
                  .groupBy("line").agg(F.count(F.lit(1)).alias("docs")))
        runs = self._runs()
        if runs is not None:
            # A line that is frequent within one run needs no further counting.
            counts = counts.join(runs.where(F.col("docs") >= self.min_docs).select("line"), "line", "left_anti")
        self._put(counts, 0)

    def frequent(self) -> DataFrame:
        """``(line)``: hashes found in at least ``min_docs`` documents of all batches."""
        return (self._runs().groupBy("line").agg(F.sum("docs").alias("docs"))
                .where(F.col("docs") >= self.min_docs).select("line"))


def drop_frequent_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """``(doc, kept, n_lines, n_dropped)``: each input row with its remaining text.

    ``doc`` holds the row's own columns, so none of them can clash. Documents
    are counted in ``batches`` batches, dealt by a hash of the row; the number
    of batches does not change the result. Each row counts as a
    document, rows with equal or null ids included. A null or empty text is
    one empty line and stays as it is, except that null becomes empty.
    """
    row = row_key(id_col, text_col).alias("row")
    batch = F.pmod(row_key(id_col, text_col), F.lit(batches))
    hashes = saved(docs.select(batch.cast("int").alias("batch"), row,
                               line_hashes(F.col(text_col), min_chars).alias("lines")),
                   "line-hashes", partition_by=["batch"])
    runs = LineRuns(min_docs)
    for b in range(batches):
        runs.add(hashes.where(F.col("batch") == b))
    frequent = saved(runs.frequent(), "frequent-lines")
    drops = (hashes.select("row", F.posexplode("lines").alias("at", "line"))
             .join(frequent, "line", "left_semi")
             .groupBy("row").agg(F.collect_set("at").alias("drop")))
    drops = saved(drops, "dropped-lines")

    # The dropped lines grow with the documents, so they are merged in, never broadcast.
    text = F.coalesce(F.col(f"doc.{text_col}"), F.lit(""))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1

    def rest(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("drop"))
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    # The outer one-element array binds the split lines, so they are split once.
    kept = F.when(F.col("drop").isNull(), text).otherwise(
        F.get(F.transform(F.array(F.split(text, "\n", -1)), rest), 0))
    return (docs.select(F.struct(*docs.columns).alias("doc"), row)
            .join(drops.hint("merge"), "row", "left")
            .select("doc", kept.alias("kept"), n_lines.cast("long").alias("n_lines"),
                    F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped")))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after dropping those found in ten or more documents."""
    out = drop_frequent_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
