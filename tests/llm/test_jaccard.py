"""Near duplicates by set similarity against a comparison of all pairs."""

import random

import pytest

from feedscope.llm import jaccard


def plain_set(text, size=2):
    words = (text or "").encode().lower().split()
    return frozenset(b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain_groups(rows, percent=80):
    """``(id, set size, smallest id of the group)`` of every row, from all pairs."""
    sets = [plain_set(t) for _, t in rows]
    distinct = sorted(set(sets), key=len)
    root = {s: s for s in distinct}

    def find(s):
        while root[s] != s:
            s = root[s]
        return s

    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            if len(a) * 100 < percent * len(b):
                break
            both = len(a & b)
            if a and 100 * both >= percent * (len(a) + len(b) - both):
                root[find(a)] = find(b)
    low = {}
    for (i, _), s in zip(rows, sets):
        low.setdefault(find(s), []).append(i)
    return sorted(repr((i, len(s), min((x for x in low[find(s)] if x is not None), default=None) if s else i))
                  for (i, _), s in zip(rows, sets))


def groups(docs, **settings):
    return sorted(repr((r.doc_id, r.n_shingles, r.group_id)) for r in jaccard.similar_set_groups(docs, **settings).collect())


def test_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(100))
    texts = [base, base.upper(), base + " tail", None, "", " \t\n", "one", "ONE ", "two", "É a b c d", "é a b c d", "a b a b a b", "b a b a",
             "x\x00y z", "x y z", "n m " * 4000, base.replace("w50", "other"), "alone without id", "also without id"]
    ids = [9, 4, 7, 3, 2, 2, 11, 10, 12, *range(20, 28), None, None]
    rows = list(zip(ids, texts, strict=True)) + [(4, base.upper())]
    # The extra columns carry names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, set int, row string")
    assert groups(docs) == plain_groups(rows)


@pytest.mark.parametrize("words,short_list", [(40, 3), (150, 3), (150, 64)])
def test_families_of_edited_copies(spark, words, short_list):
    rng = random.Random(words + short_list)
    bases = [[rng.choice("abcdefghij") + str(rng.randrange(60)) for _ in range(words)] for _ in range(3)]
    texts = []
    for base in bases:
        for _ in range(50):
            share = rng.random() * 0.15
            texts.append(" ".join(f"new{rng.randrange(500)}" if rng.random() < share else w for w in base))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert groups(docs, short_list=short_list) == plain_groups(rows)


def test_empty_table(spark):
    assert groups(spark.createDataFrame([], "doc_id long, text string")) == []


def test_whole_table(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = jaccard.similar_documents(spark, small_dir).collect()
    assert sorted(repr((r.doc_id, r.n_shingles, r.component_id)) for r in got) == plain_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and not all(r.kept for r in got)
