"""Importance resampling against a plain version in Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from feedscope.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain(docs, target, buckets=10000, min_words=20, percent=25, seed=7):
    def bucket(f):
        return zlib.crc32(f.encode()) % buckets

    docs = [(i, *features(t)) for i, t in docs]
    s = Counter(bucket(f) for _, _, fs in docs for f in fs)
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    s_all, t_all = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets)))) for b in range(buckets)]
    out = []
    for i, n, fs in docs:
        weight = sum(gain[bucket(f)] for f in fs) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in out if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, r in enumerate(able[:len(able) * percent // 100], 1):
        r[4] = rank
    return sorted((repr(tuple(r[:5])) for r in out))


ODD = [None, "", " .,;", "one", "Two WORDS", "É école ÉCOLE naïve", "x" * 300 + " y " + "z" * 100, "a " * 3000, "\x00nul\x00byte"]


def test_matches_plain_version(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice(["Sun", "moon", "star", "sky", "9th", "ñu"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    ids = [None, 2**62, -5, 7, 7, *range(100, 95 + len(texts))]
    docs = list(zip(ids, texts, strict=True))
    target = ["moon sky moon", None, "the 9th sun"]
    # The extra columns carry names that the operator uses itself.
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, rank int, id string")
    got = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), block_rows=16)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(repr(tuple(r)) for r in got.collect()) == plain(docs, target)


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_radix_rank_sorts_any_numbers(spark, block_rows):
    rng = random.Random(block_rows)
    rows = [(rng.choice([-2**63, -1, 0, 1, 2**63 - 1, rng.randrange(-10**6, 10**6)]), rng.randrange(-3, 3)) for _ in range(200)]
    got = resampling.radix_rank(spark.createDataFrame(rows, "a long, b long").repartition(5), ["a", "b"], block_rows).collect()
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r["rank"])] == sorted(rows)
    assert sorted(r["rank"] for r in got) == list(range(1, 201))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
    docs = spark.createDataFrame([(1, "word " * 30), (2, "other " * 30), (3, "word " * 30), (4, None)], "doc_id long, text string")
    assert [r["rank"] for r in resampling.resample(docs, empty, percent=100).orderBy("doc_id").collect()].count(None) == 1


def test_whole_table(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    assert sorted(repr(tuple(r)) for r in resampling.resample_documents(spark, small_dir).collect()) == plain(docs, target)
