"""Text analyses over a ``posts`` relation (``id``, ``text`` and friends).

Counts are occurrences of exact tokens (case and punctuation kept) unless a
function says it folds them. Each function is a lazy DataFrame transform that
works on batch and streaming inputs alike; aggregations are partial before
the shuffle, so hot tokens are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from .lexicon import with_hit_counts
from .ranking import ranked


def token_relation(posts: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per white-space token of every text: ``keep`` columns and ``token``."""
    return posts.select(*keep, F.explode(X.split_tokens("text")).alias("token"))


def hashtag_occurrences(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per hashtag token occurrence: ``keep`` columns and ``hashtag``."""
    return (posts.where(F.col("text").contains("#"))
            .select(*keep, F.explode(X.hashtag_tokens("text")).alias("hashtag")))


def url_occurrences(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per URL token occurrence (token containing ``http``)."""
    return (posts.where(F.col("text").contains("http"))
            .select(*keep, F.explode(X.url_tokens("text")).alias("url")))


def count_by(df: DataFrame, key: str | list[str], name: str = "n") -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """``(hashtag, n)``: occurrences of every hashtag, most frequent first."""
    return ranked(count_by(hashtag_occurrences(posts), "hashtag"), "n", "hashtag")


def top_hashtags(posts: DataFrame, k: int = 20) -> DataFrame:
    return ranked(count_by(hashtag_occurrences(posts), "hashtag"), "n", "hashtag", k)


def url_counts(posts: DataFrame) -> DataFrame:
    """``(url, n)``: occurrences of every URL token, most mentioned first."""
    return ranked(count_by(url_occurrences(posts), "url"), "n", "url")


def top_url(posts: DataFrame) -> DataFrame:
    return ranked(count_by(url_occurrences(posts), "url"), "n", "url", 1)


def distinct_count(df: DataFrame, name: str = "n") -> DataFrame:
    """Number of rows of ``df`` as a one-row DataFrame, without a driver action."""
    return df.agg(F.count(F.lit(1)).alias(name))


def token_counts(posts: DataFrame) -> DataFrame:
    """``(token, n)`` for every distinct token: the largest text aggregation."""
    return count_by(token_relation(posts, ()), "token")


def lexicon_hits(posts: DataFrame, words: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token equal to a lexicon word: ``keep`` columns and ``word``.

    The tokens are joined to the words; Spark broadcasts them when they are few.
    """
    tokens = token_relation(posts, keep)
    return tokens.join(words, tokens["token"] == words["word"]).select(*keep, "word")


def lexicon_counts(posts: DataFrame, words: DataFrame) -> DataFrame:
    """``(word, n)``: tokens exactly equal to a lexicon word; words with no hit absent."""
    return ranked(count_by(lexicon_hits(posts, words), "word"), "n", "word")


def flagged_posts(posts: DataFrame, words: DataFrame) -> DataFrame:
    """``(id, n)``: posts with at least one lexicon hit, hits summed over their rows."""
    hits = lexicon_hits(posts.where(F.col("id").isNotNull()), words, ("id",))
    return count_by(hits.select("id"), "id")


def folded_lexicon_counts(posts: DataFrame, folded_words: DataFrame) -> DataFrame:
    """Lexicon counts ignoring case and edge punctuation: ``(word, n)``."""
    tokens = token_relation(posts, ()).select(X.fold_word("token").alias("folded"))
    hits = tokens.join(folded_words, F.col("folded") == F.col("word"))
    return ranked(count_by(hits.select("word"), "word"), "n", "word")


def url_host_counts(posts: DataFrame) -> DataFrame:
    hosts = url_occurrences(posts).select(X.url_host("url").alias("host")).where(F.col("host").isNotNull())
    return ranked(count_by(hosts, "host"), "n", "host")


def normalized_url_counts(posts: DataFrame) -> DataFrame:
    urls = (token_relation(posts.where(F.lower("text").contains("http")), ())
            .select(X.normalized_url("token").alias("url"))
            .where(F.col("url").isNotNull()))
    return ranked(count_by(urls, "url"), "n", "url")


MENTION = rf"{X.TOKEN_START}@([A-Za-z0-9_]+)"


def mention_counts(posts: DataFrame) -> DataFrame:
    """``(name, n)``: @-mentions at the start of a token, retweet prefixes included."""
    names = (posts.where(F.col("text").contains("@"))
             .select(F.explode(F.regexp_extract_all("text", F.lit(MENTION), 1)).alias("name")))
    return ranked(count_by(names, "name"), "n", "name")


def retweet_counts(posts: DataFrame) -> DataFrame:
    """``(name, retweets)``: accounts named by a leading ``RT @`` prefix."""
    names = posts.select(X.retweet_account("text").alias("name")).where(F.col("name").isNotNull())
    return ranked(count_by(names, "name", "retweets"), "retweets", "name")


def normalized_hashtag_counts(posts: DataFrame) -> DataFrame:
    tags = (hashtag_occurrences(posts).select(X.normalized_tag("hashtag").alias("tag"))
            .where(F.col("tag").isNotNull()))
    return ranked(count_by(tags, "tag"), "n", "tag")


def hashtag_post_counts(posts: DataFrame) -> DataFrame:
    """``(hashtag, posts)``: distinct post ids whose text holds the hashtag."""
    pairs = hashtag_occurrences(posts.where(F.col("id").isNotNull()), ("id",)).distinct()
    return ranked(count_by(pairs, "hashtag", "posts"), "posts", "hashtag")


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """``(a, b, n)``: rows holding both of two different hashtags, a < b.

    Pairs are formed inside one row's own distinct hashtags, so the work per
    row is bounded by that text; counting is partial before the shuffle.
    """
    tags = posts.select(F.array_sort(F.array_distinct(X.hashtag_tokens("text"))).alias("t"))
    tags = tags.where(F.size("t") >= 2)
    # posexplode materialises the sorted tags once per row; each tag is then
    # paired with the tags after it, so pairs come out with a < b.
    firsts = tags.select("t", F.posexplode("t").alias("pos", "a"))
    pairs = firsts.select("a", F.explode(F.slice("t", F.col("pos") + 2, F.size("t"))).alias("b"))
    return count_by(pairs, ["a", "b"])


def hashtag_counts_by_hour(posts: DataFrame) -> DataFrame:
    occ = hashtag_occurrences(posts.where(F.col("created_at").isNotNull()), ("created_at",))
    return count_by(occ.select(X.utc_hour("created_at").alias("hour"), "hashtag"),
                    ["hour", "hashtag"])


def url_first_last_seen(posts: DataFrame) -> DataFrame:
    occ = url_occurrences(posts.where(F.col("created_at").isNotNull()), ("created_at",))
    return occ.groupBy("url").agg(F.min("created_at").alias("first_seen"),
                                  F.max("created_at").alias("last_seen"),
                                  F.count(F.lit(1)).alias("n"))


def rising_hashtags(posts: DataFrame, day: str = "2026-03-06", k: int = 20, min_count: int = 5) -> DataFrame:
    """Hashtags whose use grew most on ``day`` (UTC) against the day before.

    Only the two days are scanned (the range filter reaches the Parquet
    reader); growth = (n_day + 1) / (n_prev + 1) among tags with n_day >= 5.
    """
    start = X.utc_day_start(day)
    prev = start - F.expr("INTERVAL 1 DAY")
    end = start + F.expr("INTERVAL 1 DAY")
    two_days = posts.where((F.col("created_at") >= prev) & (F.col("created_at") < end))
    occ = hashtag_occurrences(two_days, ("created_at",))
    on_day = F.col("created_at") >= start
    counts = occ.groupBy("hashtag").agg(
        F.count(F.when(on_day, 1)).alias("n_day"),
        F.count(F.when(~on_day, 1)).alias("n_prev"))
    scored = (counts.where(F.col("n_day") >= min_count)
              .withColumn("growth", (F.col("n_day") + 1) / (F.col("n_prev") + 1)))
    return (scored.orderBy(F.col("growth").desc(), F.col("n_day").desc(), F.col("hashtag"))
            .limit(k).select("hashtag", "n_day", "n_prev", "growth"))


def author_negativity(posts: DataFrame, words: DataFrame) -> DataFrame:
    rows = with_hit_counts(posts.where(F.col("author_id").isNotNull()), words)
    return (rows.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("hits") > 0, 1)).alias("flagged_rows"),
        F.sum("hits").cast("bigint").alias("hits"))
        .withColumn("flagged_share", F.col("flagged_rows") / F.col("rows")))


def negative_exposure(posts: DataFrame, words: DataFrame, edges: DataFrame) -> DataFrame:
    """Per user, the rows and flagged rows of the authors it follows.

    Rows are summed per author before the join, so a busy author that many
    follow costs one row per follower.
    """
    authors = author_negativity(posts, words).withColumnRenamed("author_id", "friend")
    seen = edges.where(F.col("id") != F.col("friend")).join(authors, "friend")
    return (seen.groupBy("id").agg(F.count(F.lit(1)).alias("authors"), F.sum("rows").alias("rows"),
                                   F.sum("flagged_rows").alias("flagged_rows"))
            .withColumn("flagged_share", F.col("flagged_rows") / F.col("rows")))


def lexicon_candidates(posts: DataFrame, folded_words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words outside the lexicon that are most typical of flagged texts.

    Each distinct text counts once. Hashtags, mentions and links are no words.
    The score is the log-likelihood ratio of a word being held and a text
    being flagged; only words more frequent in flagged texts qualify.
    """
    texts = posts.where(F.col("text").isNotNull()).select("text").distinct()
    tokens = texts.select(F.xxhash64("text").alias("t"), F.explode(X.split_tokens("text")).alias("token"))
    tokens = tokens.where(~F.col("token").rlike("^[#@]|(?i:http)"))
    words = tokens.select("t", X.fold_word("token").alias("word")).where(F.col("word") != "").distinct()
    flagged = words.join(folded_words, "word", "left_semi").select("t").distinct()
    held = (words.join(folded_words, "word", "left_anti").join(flagged.withColumn("flag", F.lit(1)), "t", "left")
            .groupBy("word").agg(F.count(F.lit(1)).alias("texts"), F.count("flag").alias("flagged_texts")))
    counts = held.select("*", texts.agg(F.count(F.lit(1))).scalar().alias("n"),
                         flagged.agg(F.count(F.lit(1))).scalar().alias("f"))

    def cell(seen: str, row: str, column: str) -> F.Column:
        seen, row, column = F.expr(seen), F.expr(row), F.expr(column)
        return F.when(seen > 0, seen * F.log(seen * F.col("n") / (row.cast("double") * column))).otherwise(0.0)
    score = 2 * (cell("flagged_texts", "texts", "f") + cell("texts - flagged_texts", "texts", "n - f")
                 + cell("f - flagged_texts", "n - texts", "f")
                 + cell("n - f - texts + flagged_texts", "n - texts", "n - f"))
    more = F.col("flagged_texts") / F.col("texts") > F.col("f") / F.col("n")
    return (counts.where(more).select("word", "texts", "flagged_texts", score.alias("score"))
            .orderBy(F.col("score").desc(), "word").limit(k))


def negative_share_by_hour(posts: DataFrame, words: DataFrame) -> DataFrame:
    rows = with_hit_counts(posts.where(F.col("created_at").isNotNull()), words)
    return (rows.groupBy(X.utc_hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("hits") > 0, 1)).alias("flagged"))
        .withColumn("share", F.col("flagged") / F.col("rows")))


def hashtag_negativity(posts: DataFrame, words: DataFrame) -> DataFrame:
    tagged = posts.where(F.col("text").contains("#")).select("text", F.array_distinct(X.hashtag_tokens("text")).alias("tags"))
    occ = with_hit_counts(tagged, words).select((F.col("hits") > 0).alias("flag"), F.explode("tags").alias("hashtag"))
    return (occ.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("flag"), 1)).alias("flagged"))
        .withColumn("share", F.col("flagged") / F.col("rows")))


def utc_date(ts) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def url_host_trends(posts: DataFrame) -> DataFrame:
    """Per UTC day and linked host: URL occurrences ``n``, those of the day
    before ``n_prev`` and ``growth = (n + 1) / (n_prev + 1)``.

    The day before is matched by a join on (host, day - 1) over the daily
    counts, which hold one row per host and day however hot the host.
    """
    occ = url_occurrences(posts.where(F.col("created_at").isNotNull()), ("created_at",))
    daily = (occ.select(utc_date(F.col("created_at")).alias("day"), X.url_host("url").alias("host"))
             .where(F.col("host").isNotNull())
             .groupBy("day", "host").agg(F.count(F.lit(1)).alias("n")))
    before = daily.select(F.date_add("day", 1).alias("day"), "host", F.col("n").alias("n_prev"))
    return (daily.join(before, ["day", "host"], "left")
            .select("day", "host", "n", F.coalesce("n_prev", F.lit(0)).alias("n_prev"))
            .withColumn("growth", (F.col("n") + 1) / (F.col("n_prev") + 1)))


def author_hashtag_affinity(posts: DataFrame, min_lift: float = 2.0) -> DataFrame:
    """Hashtags an author uses far more than the archive does.

    For each author and hashtag the author uses:
    ``share`` of the author's hashtag occurrences, the hashtag's share of all
    occurrences, and ``lift``, their ratio; rows with lift of at least
    ``min_lift``. Counts are partial aggregations, so an account writing a
    large part of the archive adds one row per hashtag and task.
    """
    occ = hashtag_occurrences(posts.where(F.col("author_id").isNotNull()), ("author_id",))
    pair = occ.groupBy("author_id", "hashtag").agg(F.count(F.lit(1)).alias("uses"))
    per_author = pair.groupBy("author_id").agg(F.sum("uses").alias("author_total"))
    per_tag = pair.groupBy("hashtag").agg(F.sum("uses").alias("tag_total"))
    total = per_tag.agg(F.sum("tag_total")).first()[0] or 0
    scored = (pair.join(per_author, "author_id").join(per_tag, "hashtag")
              .select("author_id", "hashtag", "uses",
                      (F.col("uses") / F.col("author_total")).alias("share"),
                      (F.col("tag_total") / F.lit(total)).alias("archive_share")))
    return (scored.withColumn("lift", F.col("share") / F.col("archive_share"))
            .where(F.col("lift") >= min_lift))


def author_mentions(posts: DataFrame) -> DataFrame:
    """``(author_id, name, n)``: how often each author @-mentions each account
    name, the edge list of the conversation graph. Counted partially per
    task, so an account writing much of the archive stays spread out."""
    rows = posts.where(F.col("author_id").isNotNull() & F.col("text").contains("@"))
    names = rows.select("author_id", F.explode(F.regexp_extract_all("text", F.lit(MENTION), 1)).alias("name"))
    return count_by(names, ["author_id", "name"])


def first_url_shares(posts: DataFrame) -> DataFrame:
    """``(author_id, url, at)``: when each author first posted each URL token."""
    return (posts.where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
            .select("author_id", "created_at", F.explode(X.url_tokens("text")).alias("url"))
            .groupBy("author_id", "url").agg(F.min("created_at").alias("at")))
