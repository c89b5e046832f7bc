"""Language identification: exact sums over segmentations, and held-out accuracy."""

import math
import os

import numpy as np
import pytest

from feedscope.llm import langid


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], langid.VOCABULARY)


def all_cuts(word):
    if not word:
        yield []
    for k in range(1, len(word) + 1):
        for rest in all_cuts(word[k:]):
            yield [word[:k], *rest]


def model(rng):
    pieces = ["▁", "▁t", "t", "h", "th", "the", "e", "he", "▁the", "en"]
    table = rng.random((len(pieces) + 2, 2)) / 10
    table[-2:] = [[0, 0], [1e-4, 1e-4]]
    return pieces, langid.LanguageModel(["a", "b"], langid.PieceIndex(pieces), table)


def test_scores_and_expectations_sum_all_segmentations():
    pieces, m = model(np.random.default_rng(1))
    words, language, counts = ["the", "then", "zt", "thethen", "t"], np.array([0, 1, 0, 1, 1]), np.arange(1.0, 6.0)
    scores, uses = m.score_words(words), np.zeros_like(m.table)

    def number(piece):
        return pieces.index(piece) if piece in pieces else len(pieces) + (len(piece) == 1)

    for i, word in enumerate(words):
        cuts = [[number(p) for p in cut] for cut in all_cuts("▁" + word)]
        weights = np.array([np.prod(m.table[cut], axis=0) for cut in cuts])
        assert np.allclose(scores[i], np.log(weights.sum(axis=0)))
        own = weights[:, language[i]] / weights[:, language[i]].sum()
        for cut, w in zip(cuts, own, strict=True):
            for p in cut:
                uses[p, language[i]] += w * counts[i]
    assert np.allclose(m.expected_pieces(words, language, counts), uses)


def test_very_long_word_has_a_finite_score():
    _, m = model(np.random.default_rng(2))
    assert all(math.isfinite(x) for x in m.score_words(["the" * 20000])[0])


def test_odd_rows(spark, path):
    rows = [(1, "the house and the garden", "en", 0), (2, "das haus und der garten", "de", 0), (3, None, "de", 0),
            (4, "", None, 0), (5, "12 34 !!", "en", 0), (5, "12 34 !!", "en", 0), (None, "the and", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    trained = langid.train(docs, path)
    assert trained.languages == ["de", "en"]
    got = docs.select("text", langid.predict(docs.text, spark, trained).alias("p")).collect()
    assert [r.p.lang for r in got] == ["en", "de", "und", "und", "und", "und", "en"]
    assert all(0 <= r.p.score <= 1 for r in got)
    numerals = spark.createDataFrame([("½ ² ① Ⅷ 12",), ("½ the house",)], "text string")
    assert [r.p.lang for r in numerals.select(langid.predict(numerals.text, spark, trained).alias("p")).collect()] == ["und", "en"]
    untrained = langid.train(docs.limit(0), path)
    assert {r.p.lang for r in docs.select(langid.predict(docs.text, spark, untrained).alias("p")).collect()} == {"und"}


def test_held_out_accuracy(spark, small_dir):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = langid.identify_languages(spark, small_dir).collect()
    assert len(rows) == len(labels)
    unseen = [r for r in rows if r.held_out]
    assert len(unseen) > 100 and sum(r.lang_pred == labels[r.doc_id] for r in unseen) / len(unseen) > 0.99
