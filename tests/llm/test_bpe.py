"""Byte-pair encoding against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedscope.llm import bpe

ODD = ["", " ", "Hello  WORLD's we'll don't", "aaaa aaaaaaa", "x<|endoftext|>y <|startoftext|>", "<|ENDOFTEXT|>", "ΣΑΣ ΟΔΟΣ",
       "İstanbul ǅ ß ﬁ", "été café", "12345 ½ ² Ⅷ ٣", "日本語テキスト 😀👍🏽 !!!???", "a\x00b\x1c\x85 c d",
       "word" * 3000, "\n\n\t#tag @x http://a.b/c?d=e&f", "''s 'S 'RE'", "ﷺ Ω K"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_same_ids_and_text(path, library):
    rng = random.Random(5)
    letters = "abcdeé ßñ'Σİ0 9.,!-_\n<|>" + "the ing and"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(800)]
    own = bpe.BytePairs(open(path, encoding="utf-8").read())
    ids, lengths = own.encode(texts, bpe._Known())
    for text, ids in zip(texts, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, repr(text)
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False), repr(text)


def test_odd_rows(spark, path, library):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (None, "Hello there", 6), (2, "", 7)],
                                 "doc_id long, text string, ids int")
    got = sorted((r.doc.ids, r.ids, r.decoded) for r in bpe.encode_documents(docs, path).collect())
    ids = library.encode("Hello there", add_special_tokens=False).ids
    assert got == [(5, [], ""), (5, [], ""), (6, ids, library.decode(ids)), (7, [], "")]
    assert bpe.encode_documents(docs.limit(0), path).count() == 0


def test_whole_table(spark, small_dir, library):
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id] = (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    got = {r.doc_id: tuple(r)[1:] for r in bpe.bpe_round_trip(spark, small_dir).collect()}
    assert got == want
