"""Vector codes against a plain search over all entries."""

import math
import random

import numpy as np
import pytest

from feedscope.llm import vectorcodes


def plain_nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))


def plain(rows, parts=4, entries=256, rounds=4):
    """Codes and errors by id, and the codebooks, with Python integers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(parts)]) for i, v in kept]
    first = sorted(cut, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:entries]
    books = [[v[p] for _, v in first] for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            near = {}
            for _, v in cut:
                near.setdefault(plain_nearest(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(near[i]) for c in zip(*near[i])] if i in near else e for i, e in enumerate(books[p])]
    out = []
    for i, v in cut:
        found = [plain_nearest(v[p], books[p]) for p in range(parts)]
        out.append((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found)))
    return out, books


@pytest.mark.parametrize("width", [1, 3, 4, 16, 21])
def test_nearest_is_the_first_of_the_closest_entries(width):
    rng = np.random.default_rng(width)
    # Few different values make many ties.
    for high in (2, 2000):
        parts, book = rng.integers(-high, high, (1500, width)), rng.integers(-high, high, (40, width))
        distances = ((parts[:, None] - book) ** 2).sum(axis=2)
        found, errors = vectorcodes.nearest(parts, book)
        assert (found == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()


def test_transform_keeps_distances_and_orders_sign_changes():
    matrix = vectorcodes.walsh_hadamard(8)
    assert (matrix @ matrix.T == 8 * np.eye(8, dtype=int)).all()
    assert (np.diff(matrix, axis=1) != 0).sum(axis=1).tolist() == list(range(8))


def test_matches_plain_version_with_odd_rows(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(50), [rng.randrange(-9, 9) / 7 for _ in range(12)]) for _ in range(60)]
    rows += [(None, [0.5] * 12), (-4, None), (5, [0.1] * 11 + [None]), (6, [float("nan")] * 12), (7, [float("-inf")] * 12)]
    rows += rows[:5]
    # The extra columns carry names that the operator uses itself.
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, error int, vector string")
    books = vectorcodes.learn_codebooks(table.repartition(3), entries=10, rounds=3)
    want, want_books = plain(rows, entries=10, rounds=3)
    assert [b.tolist() for b in books] == want_books
    got = vectorcodes.encode_vectors(table, books).collect()
    assert sorted(repr((r["row"].vec_id, r.code, r.error)) for r in got) == sorted(map(repr, want))


def test_short_vectors_and_empty_table(spark):
    schema = "vec_id long, embedding array<float>, label int"
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0, 5.0], 1), (2, [1.0], 1), (3, [], None)], schema)
    books = vectorcodes.learn_codebooks(table)
    assert [b.shape for b in books] == [(3, 2)] * 4
    assert [r.error for r in vectorcodes.encode_vectors(table, books).collect()] == [0, 0, 0]
    empty = spark.createDataFrame([], schema)
    assert vectorcodes.encode_vectors(empty, vectorcodes.learn_codebooks(empty)).count() == 0


def test_whole_table(spark, tiny_dir):
    table = spark.read.parquet(f"{tiny_dir}/embeddings.parquet").collect()
    want, books = plain([(r.vec_id, r.embedding) for r in table], rounds=4)
    labels = {r.vec_id: r.label for r in table}
    total = {}
    for i, _, e in want:
        total[labels[i]] = total.get(labels[i], 0) + e
    digest = vectorcodes.codebooks_digest([np.array(b) for b in books])
    got = vectorcodes.compress_vectors(spark, tiny_dir).collect()
    assert sorted(map(tuple, got)) == sorted((i, c, e, total[labels[i]], digest) for i, c, e in want)
