"""Column expressions for post text.

Every function here returns a Spark ``Column`` built from built-in
expressions, so the work stays in the JVM and inside whole-stage codegen.
Java regular expressions treat ``\\s`` as ASCII white space only, which is
the tokeniser's definition: U+00A0 and U+3000 never split a token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate tokens:
# space, tab, newline, vertical tab, form feed, carriage return.
SPACE_CLASS = r"[ \t\n\x0B\f\r]"
NON_SPACE_CLASS = r"[^ \t\n\x0B\f\r]"
# A token starts where no non-space character precedes it.
TOKEN_START = rf"(?<!{NON_SPACE_CLASS})"

HASHTAG_TOKEN = rf"{TOKEN_START}#{NON_SPACE_CLASS}*"
URL_TOKEN = rf"{TOKEN_START}{NON_SPACE_CLASS}*http{NON_SPACE_CLASS}*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str) -> Column:
    """Array of the non-empty white-space separated tokens of ``text``.

    Null text gives a null array, which ``explode`` turns into no rows.
    """
    parts = F.split(_col(text), rf"{SPACE_CLASS}+")
    return F.filter(parts, lambda t: t != F.lit(""))


def hashtag_tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` that start with ``#``, in text order.

    Equal to filtering :func:`split_tokens` on ``startswith('#')`` but found
    with one regex pass, so non-hashtag tokens are never materialised.
    """
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG_TOKEN), 0)


def url_tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` containing lower-case ``http``."""
    return F.regexp_extract_all(_col(text), F.lit(URL_TOKEN), 0)


def is_hashtag(token: Column | str) -> Column:
    return _col(token).startswith("#")


def is_url(token: Column | str) -> Column:
    return _col(token).contains("http")


def url_host(url: Column | str) -> Column:
    """Host of a URL token: the run of ASCII letters, digits, dots and hyphens
    right after the first ``://``, lower-cased; null when there is none."""
    host = F.regexp_extract(_col(url), r"(?s)^.*?://([A-Za-z0-9.\-]*)", 1)
    return F.when(host != "", F.lower(host))


def mention_name(token: Column | str) -> Column:
    """For a token starting with ``@``, the ASCII word run after it; else null."""
    t = _col(token)
    name = F.regexp_extract(t, r"^@([A-Za-z0-9_]*)", 1)
    return F.when(t.startswith("@") & (name != ""), name)


def retweet_account(text: Column | str) -> Column:
    """Account named by a leading ``RT @`` prefix, or null."""
    t = _col(text)
    name = F.regexp_extract(t, r"^RT @([A-Za-z0-9_]*)", 1)
    return F.when(t.startswith("RT @") & (name != ""), name)


def normalized_tag(token: Column | str) -> Column:
    """Hashtag folded for case and punctuation: the run of Unicode letters,
    digits and underscores after ``#``, lower-cased; null when empty."""
    t = _col(token)
    tag = F.regexp_extract(t, r"^#([\p{L}\p{N}_]*)", 1)
    return F.when(t.startswith("#") & (tag != ""), F.lower(tag))


def fold_word(word: Column | str) -> Column:
    """Trim, lower-case, then strip leading and trailing characters that are
    not Unicode letters or digits."""
    w = F.lower(F.regexp_replace(_col(word), r"^\s+|\s+$", ""))
    return F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


# Characters removed from the end of a URL when normalising it.
URL_TRAILING = r"""[.,;:!?)\]}'"]+$"""


def normalized_url(token: Column | str) -> Column:
    """URL found in a token, cleaned for counting.

    The URL starts at the first ``http://`` or ``https://`` in any case; trailing
    punctuation is stripped, and scheme and host are lower-cased while path,
    query and fragment keep their case. Null when the token holds no URL.
    """
    t = _col(token)
    url = F.regexp_extract(t, r"(?is)(https?://.*)$", 1)
    url = F.regexp_replace(url, URL_TRAILING, "")
    head = F.regexp_extract(url, r"^([^/?#]*//[^/?#]*)", 1)
    rest = F.substr(url, F.length(head) + 1)
    return F.when(url != "", F.concat(F.lower(head), rest))


def utc_hour(ts: Column | str) -> Column:
    """``ts`` truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_day_start(day: str) -> Column:
    """Midnight UTC of a ``yyyy-MM-dd`` day as a timestamp."""
    return F.lit(f"{day}T00:00:00Z").cast("timestamp")
