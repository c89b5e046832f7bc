"""SimHash near-duplicates against a brute-force comparison of all pairs."""

import random

import pytest
import xxhash

from feedscope.llm import neardup


def plain_simhash(text, k):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(prints, max_bits):
    """Group number by position: union of all pairs close enough."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if bin((a ^ prints[j]) & (1 << 64) - 1).count("1") <= max_bits:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(prints))]


ODD = [None, "", "  \t\n", "one", "one two", "One  TWO", "É one two three", "é one two three", "a b c d", "x " * 5000]


@pytest.mark.parametrize("text", ODD + ["the cat sat on the mat " * 40])
def test_fingerprint_matches_plain_version(text):
    assert neardup.simhash(text, 3) == plain_simhash(text, 3)


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_groups_match_all_pairs(spark, max_bits):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(6)]
    # Crowded families around some centres, lone values and repeated ones.
    values = [c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres[:3] for _ in range(60)]
    values += centres + centres + [rng.getrandbits(64) for _ in range(40)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    links = neardup.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits).collect()
    at = {v: i for i, v in enumerate(values)}
    assert all(bin((a ^ b) & (1 << 64) - 1).count("1") <= max_bits for a, b in links)
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        x, y = find(at[a]), find(at[b])
        root[max(x, y)] = min(x, y)
    assert [find(i) for i in range(len(values))] == plain_groups(values, max_bits)


def test_documents_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(7, base, "x"), (3, base + " tail", "x"), (9, base, None), (9, base, None), (None, "alone here now", "y"),
            (5, None, "y"), (6, "", "y"), (8, "something else entirely different", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = neardup.near_duplicate_groups(docs).collect()
    texts = {(r[0], plain_simhash(r[1], 3)) for r in rows}
    assert len(got) == len(rows) and {(r.doc_id, r.fp) for r in got} == texts
    prints = [plain_simhash(r[1], 3) for r in rows]
    groups = plain_groups(prints, 2)
    want = sorted((str(r[0]), str(min((x[0] for x, g in zip(rows, groups) if g == mine and x[0] is not None), default=None)))
                  for r, mine in zip(rows, groups))
    assert sorted((str(r.doc_id), str(r.group_id)) for r in got) == want


def test_unlike_texts_with_null_or_equal_ids_all_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("river", "stone", "cloud", "field", "house", "light")]
    rows = [(None, t) for t in texts[:3]] + [(4, t) for t in texts[3:]] + [(None, texts[0]), (4, texts[3]), (5, texts[4])]
    kept = neardup.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert neardup.near_duplicate_groups(docs).count() == 0
