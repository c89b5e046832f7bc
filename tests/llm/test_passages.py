"""Repeated passages against a plain search for every string."""

import hashlib
import random

import pytest

from feedscope.llm import passages


def plain(docs, length):
    """(kept, n_bytes, n_removed, n_spans) of each text, in order."""
    seen, out = set(), []
    for text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            s = data[i:i + length]
            if s in seen:
                gone[i:i + length] = [True] * length
            seen.add(s)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    return out


@pytest.mark.parametrize("length,partitions", [(9, 1), (12, 7), (20, 3)])
def test_matches_plain_search(spark, length, partitions):
    rng = random.Random(length)
    phrases = ["".join(rng.choices("abcé ", k=rng.randrange(5, 60))) for _ in range(12)]
    texts = ["".join(rng.choice(phrases) if rng.random() < 0.5 else "".join(rng.choices("abcdefghij", k=rng.randrange(20)))
                     for _ in range(rng.randrange(8))) for _ in range(150)]
    texts += ["a" * 200, "ab" * 100, None, "", "é" * 50, texts[3], texts[3]]
    # Extra columns carry the operator's own names.
    docs = spark.createDataFrame([(i * 3 - 50, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, kept string")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r.doc.row: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
               for r in passages.remove_repeats(docs, length=length).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == dict(enumerate(plain(texts, length)))


def test_repeated_rows_and_missing_ids(spark):
    text = "a passage that is long enough to count"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "x")], "doc_id long, text string")
    got = sorted((str(r.doc.doc_id), r.n_removed) for r in passages.remove_repeats(docs, length=10).collect())
    assert got == [("1", len(text)), ("1", len(text)), ("2", 0), ("None", 0)]
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_whole_table(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").orderBy("doc_id").collect()
    want = {r.doc_id: (n, g, s, hashlib.sha256(kept).hexdigest())
            for r, (kept, n, g, s) in zip(docs, plain([r.text for r in docs], 100), strict=True)}
    got = {r.doc_id: tuple(r)[1:] for r in passages.repeated_passages(spark, tiny_dir).collect()}
    assert got == want
