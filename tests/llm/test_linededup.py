"""Line dedup against a plain count over all documents."""

import hashlib
from collections import Counter

import pytest

from feedscope.llm import linededup

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plain(texts, min_docs, min_chars=1):
    docs = [(t or "").split("\n") for t in texts]
    seen = Counter(k for lines in docs for k in {key(x) for x in lines} if len(k) >= min_chars)
    out = []
    for lines in docs:
        kept = [x for x in lines if seen[key(x)] < min_docs]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


TEXTS = ["Menu\nHome\nstory one", "menu \n\n\nstory two\n", " MENU\t\nHome", "École\nmenu", "école\nx", None, "", "\n\n",
         "Home\nHome\nHome", "Home\nHome\nHome", " home", "home\r\nlast", "K\nk\nK", "long line " * 20000]


@pytest.mark.parametrize("min_docs,min_chars,batches", [(3, 1, 4), (2, 5, 1), (2, 1, 7)])
def test_matches_plain_count(spark, min_docs, min_chars, batches):
    # Ids repeat and one is missing; extra columns carry the operator's own names.
    ids = [3, 1, 2, 4, 5, 6, 7, 8, 9, 9, None, 11, 12, 13]
    rows = [(i, t, n, "x") for n, (i, t) in enumerate(zip(ids, TEXTS, strict=True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, drop string")
    got = linededup.drop_frequent_lines(docs, min_docs=min_docs, min_chars=min_chars, batches=batches).collect()
    got = {r.doc.n_lines: (r.kept, r.n_lines, r.n_dropped) for r in got}
    assert got == dict(enumerate(plain(TEXTS, min_docs, min_chars)))


def test_ids_of_any_size_are_counted(spark):
    ids = [0, -2**63, 2**63 - 1, *range(2**60, 2**60 + 9)]
    docs = spark.createDataFrame([(i, f"shared line\nown {i}") for i in ids], "doc_id long, text string")
    got = linededup.drop_frequent_lines(docs).collect()
    assert sorted(r.kept for r in got) == sorted(f"own {i}" for i in ids)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert linededup.drop_frequent_lines(docs).count() == 0


def test_whole_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id: (n, d, hashlib.sha256(kept.encode()).hexdigest())
            for r, (kept, n, d) in zip(docs, plain([r.text for r in docs], 10), strict=True)}
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in linededup.line_dedup(spark, small_dir).collect()}
    assert got == want and sum(d for _, d, _ in want.values()) > 0
