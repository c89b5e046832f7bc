"""Column expressions for raw user-profile CSV lines.

A profile line has nine comma-separated fields, but its ``tags`` and
``friends`` fields are bracketed lists that contain commas themselves, so a
plain CSV reader shifts fields and drops friends. These expressions parse a
line with regular expressions instead: the first and last bracketed groups
are masked before splitting on commas, and the list items are read from the
groups directly. Everything stays a JVM expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_PREFIX = "id,screenName"
FIELD_NAMES = ("id", "screen_name", "tags", "followers_count", "friends_count",
               "lang", "last_seen", "tweet_id", "friends")

# The first bracketed group, a greedy middle, the last bracketed group, the rest.
_TWO_GROUPS = r"(?s)^([^\[]*)\[[^\]]*\](.*)\[[^\]]*\](.*)$"
_ONE_GROUP = r"(?s)^([^\[]*)\[[^\]]*\]"
_FIRST_GROUP_ITEMS = r"(?s)^[^\[]*\[([^\]]*)\]"
_LAST_GROUP_ITEMS = r"(?s)^.*\[([^\]]*)\]"
# Placeholders that stand for the masked groups; neither holds a comma.
_TAGS_MARK = "\u0001"
_FRIENDS_MARK = "\u0002"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(value: Column | str) -> Column:
    """Remove one trailing carriage return (CRLF exports)."""
    v = _col(value)
    return F.when(v.endswith("\r"), F.substr(v, F.lit(1), F.length(v) - 1)).otherwise(v)


def trim_space(c: Column) -> Column:
    """Trim ASCII white space on both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def unquote(c: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    return F.regexp_replace(c, r'(?s)^"(.*)"$', "$1")


def is_header(line: Column) -> Column:
    return line.startswith(HEADER_PREFIX)


def is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def is_data_line(line: Column) -> Column:
    """Neither the header line nor blank."""
    return ~is_header(line) & ~is_blank(line)


def user_id(line: Column) -> Column:
    """Text before the first comma, trimmed and unquoted; null when empty."""
    uid = unquote(trim_space(F.substring_index(line, ",", 1)))
    return F.when(uid != "", uid)


def screen_name_field(line: Column) -> Column:
    """Text between the first and second comma, trimmed; null when empty."""
    name = F.when(line.contains(","),
                  trim_space(F.substring_index(F.substring_index(line, ",", 2), ",", -1)))
    return F.when(name != "", name)


def clean_list_body(content: Column) -> Column:
    """A list body with every item trimmed and unquoted in place.

    White space next to a comma or an end is removed, then one pair of double
    quotes enclosing a whole item; the same result as trimming and unquoting
    each item, done in two passes over the line instead of two per item.
    """
    tight = F.regexp_replace(content, r"\s*,\s*|^\s+|\s+$", ",")
    tight = F.regexp_replace(tight, r"^,|,$", "")
    return F.regexp_replace(tight, r'(^|,)"([^,]*)"(?=,|$)', "$1$2")


def list_items(content: Column) -> Column:
    """Items of a bracketed list body: split on commas, trimmed, unquoted,
    empties dropped; order and repeats kept."""
    return F.filter(F.split(clean_list_body(content), ","), lambda x: x != "")


def last_group_body(line: Column) -> Column:
    """Text inside the line's last ``[...]`` group; empty when there is none.

    String functions find the last ``[`` and the ``]`` after it without a
    backtracking scan of the line; only a line whose last ``[`` is never
    closed falls back to the regular expression.
    """
    tail = F.substring_index(line, "[", -1)
    closed = line.contains("[") & tail.contains("]")
    return F.when(closed, F.substring_index(tail, "]", 1)).otherwise(
        F.regexp_extract(line, _LAST_GROUP_ITEMS, 1))


def last_group_items(line: Column) -> Column:
    """Items of the line's last ``[...]`` group (the friend ids); empty when none."""
    return list_items(last_group_body(line))


def first_group_body(line: Column) -> Column:
    """Text inside the line's first ``[...]`` group; empty when there is none."""
    after = F.substr(line, F.instr(line, "[") + 1)
    closed = line.contains("[") & after.contains("]")
    return F.when(closed, F.substring_index(after, "]", 1)).otherwise(F.lit(""))


def first_group_items(line: Column) -> Column:
    return list_items(first_group_body(line))


def masked_fields(line: Column) -> Column:
    """Comma fields of the line once the first and last bracketed groups are masked.

    The usual line (a closed first group, then a closed last group) is cut
    by positions; other shapes use the equivalent regular expressions.
    """
    first_open = F.instr(line, "[")
    first_close_rel = F.instr(F.substr(line, first_open + 1), "]")
    first_close = first_open + first_close_rel
    last_open = F.length(line) - F.instr(F.reverse(line), "[") + 1
    last_close_rel = F.instr(F.substr(line, last_open + 1), "]")
    last_close = last_open + last_close_rel
    usual = ((first_open > 0) & (first_close_rel > 0) & (last_open > first_close)
             & (last_close_rel > 0))
    cut = F.concat(F.substr(line, F.lit(1), first_open - 1), F.lit(_TAGS_MARK),
                   F.substr(line, first_close + 1, last_open - first_close - 1), F.lit(_FRIENDS_MARK),
                   F.substr(line, last_close + 1))
    two = F.regexp_replace(line, _TWO_GROUPS, f"$1{_TAGS_MARK}$2{_FRIENDS_MARK}$3")
    one = F.regexp_replace(line, _ONE_GROUP, f"$1{_TAGS_MARK}")
    masked = F.when(usual, cut).when(line.rlike(_TWO_GROUPS), two).otherwise(one)
    return F.split(masked, ",", -1)


def int_or_null(c: Column, kind: str = "int", signed: bool = True) -> Column:
    """The value if it is (an optional minus and) digits that fit ``kind``, else null."""
    pattern = r"^-?[0-9]+$" if signed else r"^[0-9]+$"
    return F.when(c.rlike(pattern), c.try_cast(kind))


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)
