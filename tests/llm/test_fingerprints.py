"""Threshold-scaled sketches against exact shingle sets."""

import random

import pytest

from feedscope.llm import fingerprints as fp


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def text_of(rng, n):
    return " ".join(f"w{rng.randrange(50000)}" for _ in range(n))


@pytest.mark.parametrize("long,short,shared", [(300, 300, 200), (20000, 3000, 2500), (9000, 9000, 6000), (40, 30, 20)])
def test_containment_estimate(long, short, shared):
    rng = random.Random(long)
    common = text_of(rng, shared)
    a, b = common + " " + text_of(rng, short - shared), text_of(rng, long - shared) + " " + common
    exact = len(shingle_set(a) & shingle_set(b)) / len(shingle_set(a))
    got = fp.sketch_containment(*fp.sketches([a, b]))
    assert abs(got - exact) < 0.2


@pytest.mark.parametrize("shingles,unknown", [(10, 0.35), (40, 0.03), (60, 0.01)])
def test_short_text_inside_a_long_one(shingles, unknown):
    rng = random.Random(shingles)
    long = text_of(rng, 20000).split()
    starts = [rng.randrange(len(long) - 100) for _ in range(400)]
    whole, *parts = fp.sketches([" ".join(long), *(" ".join(long[s:s + shingles + 4]) for s in starts)])
    got = [fp.sketch_containment(part, whole) for part in parts]
    assert set(got) <= {1.0, None} and got.count(None) <= unknown * len(got)


def test_merged_is_the_sketch_of_both():
    rng = random.Random(1)
    a, b = text_of(rng, 3000), text_of(rng, 100)
    # The shingles across the seam are the only difference, so parts that end a text are joined by shingle sets.
    one, two = fp.sketches([a, b])
    merged = fp.merge_sketches(one, two)
    assert fp.sketch_containment(one, merged) == 1.0 and fp.merge_sketches(merged, one) == merged
    assert fp.merge_sketches(two, one) == merged


def test_odd_texts():
    texts = [None, "", " !", "one", "One!", "one two", "a b c d e", "x " * 100000]
    prints = list(fp.sketches(texts))
    assert prints[:3] == [""] * 3 and prints[3] == prints[4] and all(prints[3:]) and len(prints[-1]) == 16
    assert fp.sketch_containment("", "") == 1.0 and fp.sketch_containment("", prints[3]) == 0.0
    assert fp.sketch_containment(prints[3], prints[5]) == 0.0


def test_columns(spark):
    docs = spark.createDataFrame([(1, "one two three", "x"), (1, "one two three", "x"), (2, None, "y")],
                                 "doc_id long, text string, fingerprint string")
    rows = docs.select(fp.fingerprint("text").alias("f")).select("f", fp.containment("f", "f").alias("c"),
                                                                fp.merged("f", "f").alias("m")).collect()
    assert rows[0] == rows[1] and all(r.c == 1.0 and r.m == r.f for r in rows)
    assert docs.limit(0).select(fp.fingerprint("text")).count() == 0
    # One hash above the threshold, and a long document that keeps none there.
    pair = spark.createDataFrame([("f" * 16, "".join(f"{i:016x}" for i in range(100)))], "a string, b string")
    assert pair.select(fp.containment("a", "b").alias("c")).first().c is None
