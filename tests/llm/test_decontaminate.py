"""Benchmark passages in documents against a comparison of every window with every item."""

import random
import re
from collections import Counter

import numpy as np

from feedscope.llm import decontaminate
from feedscope.llm.words import Words, shingles


def words_of(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def bag(words):
    n = min(5, len(words))
    return Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if n else Counter()


def plain(docs, items):
    """Best similarity of each (document, item) over all windows as long as the item, or the whole of a shorter document."""
    out = {}
    for d, text in docs:
        words = words_of(text)
        for i, item in items:
            own = words_of(item)
            if not own or len(words) < min(5, len(own)):
                continue
            want = bag(own)
            for s in range(max(1, len(words) - len(own) + 1)):
                have = bag(words[s:s + len(own)])
                sim = (have & want).total() / (have | want).total()
                if sim >= 0.8 and round(sim, 9) > out.get((d, i), (0, 0))[0]:
                    out[d, i] = (round(sim, 9), s)
    return out


def test_words_and_shingles():
    texts = ["", "A b-c", "Été  a B c", "x", "\x00 a b c"]
    words = Words(texts)
    hashes = words.hashes()
    assert [words.text(a, b).split() for a, b in zip(words.bounds, words.bounds[1:])] == [words_of(t) for t in texts]
    assert hashes[0] == hashes[4] and len(set(hashes.tolist())) == len({w for t in texts for w in words_of(t)})
    assert shingles(hashes[:2], 3).size == 0


def test_finds_exact_and_edited_passages(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    filler = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, filler(rng.choice([5, 6, 15, 23, 40, 41, 90]))) for i in range(40)]
    items += [(100, "too short"), (101, None), (102, ""), (103, items[7][1])]
    docs = []
    for d in range(80):
        passage = rng.choice(items)[1] or ""
        if d % 3 == 1 and len(passage.split()) > 50:  # one word changed
            passage = passage.replace(passage.split()[30], "changed", 1)
        if d % 3 == 2:
            passage = passage.upper().replace(" ", ",\n ")
        docs.append((d, f"{filler(rng.randrange(60))} {passage} {filler(rng.randrange(60))}"))
    docs += [(200, None), (201, ""), (202, items[3][1]), (202, items[3][1]), (None, items[4][1])]
    frame = spark.createDataFrame([(*r, "x", 0) for r in docs], "doc_id long, text string, words string, row int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(frame, bench)
    keys = frame.select("doc_id", decontaminate.row_key("doc_id", "text").alias("row")).distinct()
    got = {(r.doc_id, r.item_id): (round(r.similarity, 9), r.first_word) for r in keys.join(found, "row").collect()}
    assert got == plain(docs, items)
    assert len(got) > 70


def test_finds_documents_shorter_than_the_item(spark):
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices([f"w{i}" for i in range(400)], k=n))) for i, n in enumerate([5, 6, 9, 15, 15, 23, 40, 59, 59, 90] * 4)]
    docs = []
    for i, item in items:
        words = item.split()
        docs += [(10 * i + k, " ".join(words[:len(words) - cut])) for k, cut in enumerate((1, 2, len(words) // 7, len(words) // 4))]
    docs += [(1000, "w1 w2 w3"), (1001, "w1")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontaminate.find_passages(frame, spark.createDataFrame(items, "item_id long, text string"))
    keys = frame.select("doc_id", decontaminate.row_key("doc_id", "text").alias("row"))
    rows = keys.join(found, "row").collect()
    want = plain(docs, items)
    assert {(r.doc_id, r.item_id): (round(r.similarity, 9), r.first_word) for r in rows} == want and len(want) > 80
    assert all(r.n_words == len(dict(docs)[r.doc_id].split()) for r in rows)


def test_finds_short_items_with_a_changed_word(spark):
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices([f"w{i}" for i in range(4000)], k=rng.choice([13, 14, 15, 30])))) for i in range(1500)]
    docs = [(i, f"some words before {text.rsplit(' ', 1)[0]} changed and some after") for i, text in items]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontaminate.find_passages(frame, spark.createDataFrame(items, "item_id long, text string"))
    keys = frame.select("doc_id", decontaminate.row_key("doc_id", "text").alias("row"))
    assert keys.join(found, "row").where("doc_id = item_id").count() == len(items)


def test_finds_items_of_few_words_where_exactly_they_stand(spark):
    items = [(1, "Blue whale"), (2, "forty-two"), (3, "Paris"), (4, "a b c d"), (5, "blue"), (6, "!")]
    docs = [(1, "The blue whale, a blue whale"), (2, "whale blue"), (3, "blue"), (4, "paris"), (5, "x a b c d e"), (6, "forty"), (7, "two a b c"), (8, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontaminate.find_passages(frame, spark.createDataFrame(items, "item_id long, text string"))
    keys = frame.select("doc_id", decontaminate.row_key("doc_id", "text").alias("row"))
    got = {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in keys.join(found, "row").collect()}
    assert got == plain(docs, items) and len(got) == 6


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontaminate.find_passages(docs, bench).count() == 1
    assert decontaminate.find_passages(docs.limit(0), bench).count() == 0
    assert decontaminate.find_passages(docs, bench.limit(0)).count() == 0
