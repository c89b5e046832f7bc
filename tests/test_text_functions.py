"""Tokeniser and token-class expressions on hand-built rows, odd ones included."""

import random

from pyspark.sql import functions as F

from feedscope.functions import text as X
from feedscope.operators import text as T

# Made-up posts for the test, covering case, punctuation, non-ASCII spaces,
# empty and null texts.
POSTS = [
    ("1", "#spark is bad #spark http://a.example/x"),
    ("2", "  #Spark  #spark, bad bad\thttp://a.example/x"),
    ("3", "# a#b Bad bad! awful\nhttps://b.example/y."),
    ("4", "httpd HTTP://C.EXAMPLE (http://a.example/x)"),
    ("5", ""),
    ("6", None),
    ("7", "#a　#b"),
    (None, "#orphan\x0b#vt\x0c#ff\r#cr"),
]


def posts(spark):
    return spark.createDataFrame(POSTS, "id string, text string")


def as_dict(df, key, val="n"):
    return {r[key]: r[val] for r in df.collect()}


def test_tokens_split_on_ascii_space_only(spark):
    toks = [r.token for r in T.token_relation(posts(spark)).collect()]
    assert "#a　#b" in toks
    assert "" not in toks
    assert {"#orphan", "#vt", "#ff", "#cr"} <= set(toks)


def test_hashtag_counts_keep_case_and_punctuation(spark):
    got = as_dict(T.hashtag_counts(posts(spark)), "hashtag")
    assert got["#spark"] == 2
    assert got["#Spark"] == 1 and got["#spark,"] == 1 and got["#"] == 1
    assert got["#a　#b"] == 1
    assert "a#b" not in got


def test_url_counts_match_lower_case_http_anywhere(spark):
    got = as_dict(T.url_counts(posts(spark)), "url")
    assert got == {"http://a.example/x": 2, "(http://a.example/x)": 1, "httpd": 1,
                   "https://b.example/y.": 1}


def test_top_url_breaks_ties_by_url(spark):
    df = spark.createDataFrame([("1", "http://b http://a")], "id string, text string")
    assert [tuple(r) for r in T.top_url(df).collect()] == [("http://a", 1)]


def test_regex_extractors_equal_token_filters(spark):
    rng = random.Random(7)
    alphabet = ["#", "h", "t", "p", "http", " ", "\t", "\n", "\x0b", "\x0c", "\r", "a", "#x",
                " ", "　", ",", "(", "@"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    toks = F.filter(X.split_tokens("text"), lambda t: t.startswith("#"))
    urls = F.filter(X.split_tokens("text"), lambda t: t.contains("http"))
    out = df.select(X.hashtag_tokens("text").alias("a"), toks.alias("b"),
                    X.url_tokens("text").alias("c"), urls.alias("d")).collect()
    for r in out:
        assert r.a == r.b
        assert r.c == r.d


def test_normalized_forms(spark):
    df = spark.createDataFrame([("#Spark!",), ("#über_x,",), ("(HTTPS://A.Example/Path?Q=1).",),
                                ("Awful!",), ("@ana:",), ("#",)], "t string")
    out = df.select(X.normalized_tag("t").alias("tag"), X.normalized_url("t").alias("url"),
                    X.fold_word("t").alias("fold"), X.mention_name("t").alias("m")).collect()
    assert out[0].tag == "spark" and out[1].tag == "über_x"
    assert out[2].url == "https://a.example/Path?Q=1"
    assert out[3].fold == "awful"
    assert out[4].m == "ana"
    assert out[5].tag is None


def test_url_host(spark):
    df = spark.createDataFrame([("(https://A.example/x).",), ("httpd",), ("http://",)], "u string")
    assert [r.h for r in df.select(X.url_host("u").alias("h")).collect()] == ["a.example", None, None]


def test_hashtag_pairs_count_each_row_once(spark):
    df = spark.createDataFrame([("1", "#b #a #b"), ("2", "#a #b #c"), ("3", "#a")], "id string, text string")
    got = {(r.a, r.b): r.n for r in T.hashtag_pairs(df).collect()}
    assert got == {("#a", "#b"): 2, ("#a", "#c"): 1, ("#b", "#c"): 1}
