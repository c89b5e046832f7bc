"""From raw documents to token ids, in five stages over whole tables.

Every stage takes (spark, documents, folder of the tables) and returns the
documents that stay, with the columns they came with; the last returns token
ids. ``run`` writes the result of each stage and reads it as the next one's
input, so the loss of an executor never reaches back beyond the stage at work.
A run that fails as a whole starts again from the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm import bpe, decontaminate, langid, linededup, neardup
from feedscope.session import saved
from feedscope.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; give unlabelled ones their predicted language.

    If there are no labels to learn from, unlabelled documents stay so.
    """
    found = langid.predict(F.col("text"), spark, langid.train_on_documents(docs))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found"))
    kept = rows.where(F.col("doc.text").rlike(r"\p{L}"))
    predicted = F.nullif("found.lang", F.lit(langid.UNDETERMINED))
    return kept.select(F.col("doc").withField("lang", F.coalesce("doc.lang", predicted)).alias("doc")).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; every document stays."""
    out = linededup.drop_frequent_lines(docs)
    doc = F.col("doc").withField("text", F.col("kept")).withField("n_chars", F.length("kept").cast("long"))
    return out.select(doc.alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return neardup.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    out = bpe.encode_documents(docs, path)
    return out.select("doc.doc_id", "doc.lang", "doc.source", F.size("ids").cast("long").alias("n_tokens"),
                      "ids", "decoded")


STAGES = [
    ("language", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
