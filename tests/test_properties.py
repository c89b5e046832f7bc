"""Properties: the tokeniser agrees with a plain Python split, counts add up to
the matching tokens, and results do not depend on how rows are partitioned."""

import random
import re

from feedscope.functions import text as X
from feedscope.operators import text as T
from feedscope.sources.lexicon import lexicon_words

ASCII_SPACE = re.compile(r"[ \t\n\x0b\x0c\r]+")
PIECES = ["#", "#a", "#B,", "http", "://x", "a", "bad", "Bad", "bad!", "@ana", "RT", " ", "  ", "\t", "\n",
          "\x0b", "\x0c", "\r", " ", "　", "é", "😀", ",", "(", ")"]


def random_texts(n=500, seed=3):
    rng = random.Random(seed)
    return [("".join(rng.choice(PIECES) for _ in range(rng.randint(0, 25))),) for _ in range(n)]


def python_tokens(text):
    return [t for t in ASCII_SPACE.split(text) if t]


def test_tokeniser_matches_python_split(spark):
    texts = random_texts()
    df = spark.createDataFrame(texts, "text string")
    got = [r.t for r in df.select(X.split_tokens("text").alias("t")).collect()]
    assert got == [python_tokens(t) for (t,) in texts]


def test_counts_sum_to_matching_tokens(spark):
    texts = random_texts(seed=5)
    posts = spark.createDataFrame([(str(i), t) for i, (t,) in enumerate(texts)], "id string, text string")
    tokens = [tok for (t,) in texts for tok in python_tokens(t)]
    assert sum(r.n for r in T.hashtag_counts(posts).collect()) == sum(tok.startswith("#") for tok in tokens)
    assert sum(r.n for r in T.url_counts(posts).collect()) == sum("http" in tok for tok in tokens)
    assert sum(r.n for r in T.token_counts(posts).collect()) == len(tokens)


def test_results_do_not_depend_on_partitioning(spark):
    texts = random_texts(seed=9)
    base = spark.createDataFrame([(str(i), t) for i, (t,) in enumerate(texts)], "id string, text string")
    words = lexicon_words(spark.createDataFrame([(1, "bad"), (2, "Bad"), (3, "#a")], "id int, word string"))

    def run(posts):
        return (sorted(map(tuple, T.token_counts(posts).collect())),
                sorted(map(tuple, T.hashtag_pairs(posts).collect())),
                sorted(map(tuple, T.lexicon_counts(posts, words).collect())),
                sorted(map(tuple, T.flagged_posts(posts, words).collect())))

    assert run(base.coalesce(1)) == run(base.repartition(7)) == run(base.repartition(3, "text"))
