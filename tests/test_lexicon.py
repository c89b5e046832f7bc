"""Lexicon cleaning and matching on a small dirty lexicon."""

from feedscope.operators import text as T
from feedscope.operators.lexicon import with_hit_counts
from feedscope.sources.lexicon import clean_lexicon, folded_lexicon_words, lexicon_words

from .test_text_functions import posts

# A made-up lexicon with a header row, a repeat, an empty word and a two-word entry.
LEXICON = [(None, "word"), (1, "bad"), (2, "awful"), (3, "awful"), (4, ""), (5, "two words"),
           (6, "unused"), (7, None), (8, " Awful! ")]


def lexicon(spark):
    return spark.createDataFrame(LEXICON, "id int, word string")


def test_clean_lexicon_keeps_exact_words(spark):
    got = {r.word: (r.id, r.entries) for r in clean_lexicon(lexicon(spark)).collect()}
    assert got["awful"] == (2, 2)
    assert got["word"] == (None, 1)
    assert "" not in got and None not in got


def test_repeated_word_counts_once_per_hit(spark):
    got = {r.word: r.n for r in T.lexicon_counts(posts(spark), lexicon_words(lexicon(spark))).collect()}
    assert got == {"bad": 3, "awful": 1}


def test_flagged_posts_per_id(spark):
    got = {r.id: r.n for r in T.flagged_posts(posts(spark), lexicon_words(lexicon(spark))).collect()}
    assert got == {"2": 2, "1": 1, "3": 1}


def test_hit_counts_per_row(spark):
    rows = with_hit_counts(posts(spark), lexicon_words(lexicon(spark))).collect()
    got = {r.id: r.hits for r in rows}
    assert got["2"] == 2 and got["5"] == 0 and got["6"] == 0


def test_folded_lexicon(spark):
    words = sorted(r.word for r in folded_lexicon_words(lexicon(spark)).collect())
    assert words == ["awful", "bad", "unused", "word"]
    got = {r.word: r.n for r in T.folded_lexicon_counts(posts(spark), folded_lexicon_words(lexicon(spark))).collect()}
    assert got == {"bad": 5, "awful": 1}


def test_hits_per_row(spark):
    got = {r.id: r.hits for r in with_hit_counts(posts(spark), lexicon_words(lexicon(spark))).collect()}
    assert got["2"] == 2 and got["5"] == 0 and got["6"] == 0


def test_lexicon_csv_header_option(spark, tmp_path):
    from feedscope.sources.lexicon import read_lexicon_csv
    path = tmp_path / "lexicon.csv"
    # A made-up lexicon file with a header line.
    path.write_text("id,word\n1,bad\n2,awful\n")
    as_rows = {(r.id, r.word) for r in read_lexicon_csv(spark, str(path)).collect()}
    assert as_rows == {(None, "word"), (1, "bad"), (2, "awful")}
    skipped = {(r.id, r.word) for r in read_lexicon_csv(spark, str(path), header=True).collect()}
    assert skipped == {(1, "bad"), (2, "awful")}


def test_hits_of_repeated_texts(spark):
    # Made-up posts that repeat texts, also by several authors.
    rows = [(f"a{i % 3}", t) for i, t in enumerate(["bad bad awful", "bad bad awful", "fine", "bad", None, "", "bad bad awful", "bad"])]
    df = spark.createDataFrame(rows, "author_id string, text string")
    counted = with_hit_counts(df, lexicon_words(lexicon(spark)))
    assert sorted((r.text or "", r.hits) for r in counted.collect()) == sorted(
        (t or "", (t or "").split().count("bad") + (t or "").split().count("awful")) for _, t in rows)
