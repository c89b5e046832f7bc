"""Main text of web pages by boosted trees over DOM nodes.

Every block-level node gets the log odds of being part of the article, from its
tag and attribute words, depth, siblings, and the density of text and links
below it. Decoding then labels the whole tree at once: a page part is a mixed
wrapper, article or boilerplate; below boilerplate there is only boilerplate,
and below an article part no wrapper. So an ancestor and its descendants never
contradict each other.
"""

from __future__ import annotations

import html
import math
import random
import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ..sources.tables import read_table
from .trees import BoostedTrees, fit

# A quote opens a value only after an equals sign; any other is a stray character.
_ATTRIBUTES = r"""(?>=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
_IN_HEAD = "|".join(rf"<{tag}\b{_ATTRIBUTES}>.*?(?:</{tag}\s*>|\Z)" for tag in ("script", "style", "template", "noscript", "noframes", "title"))
# A head ends before the first thing that cannot stand in one, also without an end tag.
_HEAD = (rf"<head\b(?!-){_ATTRIBUTES}>(?>\s+|<!--.*?(?:-->|\Z)|{_IN_HEAD}"
         rf"|</?(?:base|basefont|bgsound|link|meta)\b{_ATTRIBUTES}>)*+(?:</head\s*>)?")
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|{_HEAD}|<svg\b{_ATTRIBUTES}(?<=/)>"
    rf"|<(script|style|template|noscript|svg|iframe|title|textarea|select)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var".split())
BREAKS = {"br", "wbr"}
VOID = set("area base col embed hr img input link meta param source track".split())
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
IN_PARAGRAPH = {"p"}

# Words of attributes and tags by the part of a page they speak of.
PARTS = {
    "article": "article content main post entry story body text prose blog hentry",
    "menu": "nav navigation menu menubar breadcrumb breadcrumbs tabs toolbar links",
    "header": "header masthead banner logo branding top topbar",
    "footer": "footer foot copyright legal colophon bottom",
    "sidebar": "aside sidebar side rail widget related recommended trending popular more tags",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay paywall message warning",
    "advert": "ad ads advert advertisement adsbygoogle sponsor sponsored promo promotion outbrain taboola",
    "form": "form search newsletter subscribe signup login register input button fieldset contact",
    "comments": "comment comments reply replies respond disqus discussion reviews thread",
}
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption dl dd dt table td th tr tbody".split())
LISTS = {"ul", "ol", "li"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass
class Node:
    """A block-level element; ``runs`` numbers the text blocks right below it."""

    tag: str
    parent: int
    depth: int
    marks: list[str] = field(default_factory=list)
    runs: list[int] = field(default_factory=list)
    children: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    stops: int = 0
    elements: int = 1


def parse(page: str) -> tuple[list[Node], list[str]]:
    """The block-level nodes of a page, parents first, and its text blocks in order.

    White space in a block is one space. Scripts, styles, comments and the head
    are skipped; missing end tags are made up for as browsers do.
    """
    nodes, blocks = [Node("html", -1, 0)], []
    at, links, parts, linked = 0, 0, [], 0

    def close_block() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            node = nodes[at]
            node.runs.append(len(blocks))
            node.chars += len(text)
            node.linked += min(linked, len(text))
            node.stops += sum(map(text.count, ".,!?"))
            blocks.append(text)
        parts, linked = [], 0

    def leave(tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element of these tags, unless ``within`` stands between."""
        nonlocal at
        up = at
        while up >= 0 and nodes[up].tag not in tags:
            if nodes[up].tag in within:
                return
            up = nodes[up].parent
        if up > 0:
            at = nodes[up].parent

    done = 0
    for m in _MARKUP.finditer(page):
        if m.start() > done:
            text = page[done:m.start()]
            parts.append(text)
            linked += len(text) if links else 0
        done = m.end()
        tag = (m["tag"] or "").lower()
        if tag in BREAKS:
            parts.append(" ")
        elif tag in INLINE:
            nodes[at].elements += not m["end"]
            if tag == "a":
                links = 0 if m["end"] else 1
        elif tag:
            close_block()
            links = 0
            if m["end"]:
                leave({tag})
            elif tag in VOID:
                nodes[at].elements += 1
            elif tag not in ("html", "body"):
                leave(IN_PARAGRAPH, {"td", "th", "button"})
                if tag in ENDS:
                    leave(ENDS[tag], {"ul", "ol", "dl", "table"})
                marks = [w.lower() for a in _MARKS.findall(m["attributes"]) for w in _NAME.findall(a)]
                nodes.append(Node(tag, at, nodes[at].depth + 1, marks))
                nodes[at].children.append(len(nodes) - 1)
                at = len(nodes) - 1
    parts.append(page[done:])
    close_block()
    return nodes, blocks


_PART_OF = {w: i for i, words in enumerate(PARTS.values()) for w in words.split()}


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row of numbers per node."""
    below = [[n.chars, n.linked, n.stops, n.elements] for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        up = below[nodes[i].parent]
        for k, v in enumerate(below[i]):
            up[k] += v
    whole = below[0][0] + 1
    rows, heritage, after = [], [], {}
    for n in nodes:
        after.update(zip(n.children, n.children[1:]))
    for i, n in enumerate(nodes):
        own = [0] * len(PARTS)
        for w in (n.tag, *n.marks):
            if w in _PART_OF:
                own[_PART_OF[w]] = 1
        above = heritage[n.parent] if i else [0] * len(PARTS)
        heritage.append([max(a, b) for a, b in zip(own, above, strict=True)])
        chars, linked, stops, elements = below[i]
        siblings = nodes[n.parent].children if i else [0]
        beside, beside_linked, beside_stops = below[n.parent][:3] if i else (whole, 0, 0)
        next_chars, next_linked = below[after[i]][:2] if i in after else (0, 0)
        rows.append([n.depth, len(n.children), len(siblings), math.log1p(chars), math.log1p(n.chars), linked / (chars + 1),
                     chars / elements, stops / (chars + 1), chars / whole, chars / (beside + 1), elements,
                     n.tag in PROSE, n.tag in LISTS, n.tag in HEADINGS, n.tag == "h1", beside_linked / (beside + 1), beside_stops / (beside + 1), math.log1p(beside),
                     math.log1p(next_chars), next_linked / (next_chars + 1), *own, *above])
    return np.array(rows, float)


def choose(nodes: list[Node], odds: np.ndarray, change: float = 3.0) -> list[bool]:
    """Which nodes are article parts, by the best consistent labels of the whole tree.

    ``change`` is the price of boilerplate inside an article part.
    """
    mixed, article, other = range(3)
    yes, no = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    best = [[math.log(0.5), float(a), float(b)] for a, b in zip(yes, no, strict=True)]
    for i in range(len(nodes) - 1, 0, -1):
        up, own = best[nodes[i].parent], best[i]
        up[mixed] += max(own)
        up[article] += max(own[article], own[other] - change)
        up[other] += own[other]
    labels = [max(range(3), key=best[0].__getitem__)]
    for i, n in enumerate(nodes[1:], 1):
        above, own = labels[n.parent], best[i]
        if above == mixed:
            labels.append(max(range(3), key=own.__getitem__))
        else:
            labels.append(article if above == article and own[article] >= own[other] - change else other)
    return [x == article for x in labels]


def training_pages(n: int = 1500, seed: int = 11) -> list[tuple[str, list[str]]]:
    """Invented pages and the text blocks of their articles.

    Headings, lists, tables and links stand in articles as well as around them.
    Layouts vary in tags, attribute words and order; some parts carry no telling
    name, so that text and link density have to decide.
    """
    rng = random.Random(seed)
    tags = {"menu": ["nav", "ul", "div", "table"], "header": ["header", "div"], "footer": ["footer", "div"], "sidebar": ["aside", "div"],
            "notice": ["div", "section"], "advert": ["div", "aside"], "form": ["form", "div"], "comments": ["section", "div"]}

    def sentence(low: int, high: int) -> str:
        words = ["".join(rng.choices("abcdefghijklmnoprstuvwé", k=rng.randrange(1, 11))) for _ in range(rng.randrange(low, high))]
        return " ".join(w + rng.choice(["", "", "", "", "", ",", "."]) for w in words).capitalize() + "."

    def label() -> str:
        return sentence(1, 4)[:-1]

    def link(text: str) -> str:
        return f'<a href="/{rng.randrange(999)}">{text}</a>'

    def heading(levels: str = "2234") -> str:
        level = rng.choice(levels)
        return f"<h{level}>{label()}</h{level}>"

    def mark(part: str, named: float = 0.85) -> str:
        if rng.random() > named:
            return ""
        return f' {rng.choice(["class", "id"])}="{rng.choice(PARTS[part].split())}{rng.choice(["", "-box", " wide", "_1", "-area"])}"'

    def links(tag: str = "ul") -> str:
        items = [link(label()) for _ in range(rng.randrange(2, 9))]
        if tag == "table":
            return "".join(f"<tr><td>{x}</td></tr>" for x in items)
        return rng.choice([" | ", " ", "<br>"]).join(items) if rng.random() < 0.25 else "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"

    def extra(part: str) -> str:
        tag = rng.choice(tags[part])
        if part == "menu" or part in ("sidebar", "footer") and rng.random() < 0.7:
            inner = links(tag)
            if tag == "ul":
                inner = "".join(f"<li>{link(label())}</li>" for _ in range(rng.randrange(2, 9)))
            elif part != "menu":
                inner = "".join(f"<div{mark(part, 0.5)}>{heading() if rng.random() < 0.7 else ''}{links()}</div>" for _ in range(rng.randrange(1, 4)))
        elif part == "header":
            title = rng.choice([link(label()), label()])
            inner = rng.choice(["<h1>{}</h1>", "<h2>{}</h2>", "<p>{}</p>", "<div>{}</div>", "{}"]).format(title) + rng.choice(["", f"<p>{sentence(2, 8)}</p>"])
        elif part == "comments":
            item = rng.choice(["div", "li"])
            posts = "".join(f"<{item}{mark(part, 0.6)}>{rng.choice(['', f'<div>{label()}</div>', f'<h4>{label()}</h4>'])}<p>{sentence(3, 40)}</p>"
                            f"{rng.choice(['', link(label())])}</{item}>" for _ in range(rng.randrange(1, 6)))
            inner = rng.choice(["", heading()]) + (f"<ol>{posts}</ol>" if item == "li" else posts)
        elif part == "form":
            inner = rng.choice(["", heading()]) + f"<label>{sentence(1, 4)}</label><input name=q><button>{sentence(1, 2)}</button>"
        else:
            inner = rng.choice(["{}", "<p>{}</p>", "<span>{}</span>"]).format(sentence(2, 25))
        # Prose beside an article is only known by its name; lists of links and forms also by what they hold.
        prose = part in ("header", "notice", "advert", "comments")
        named = tag in ("nav", "header", "footer", "aside", "form") and part not in ("notice", "advert", "comments")
        return f"<{tag}{mark(part, 1 if prose else 0.85) if not named or rng.random() < 0.6 else ''}>{inner}</{tag}>"

    def piece(plain: bool, within: str) -> str:
        # Outside any element of its own, an article's list of links is a menu to every reader.
        kinds = ["p"] * 6 + ["heading", "list", "quote", "code", "table", "figure"] + ["links"] * bool(within)
        kind = "p" if plain else rng.choice(kinds)
        few = range(rng.randrange(1, 7))
        if kind == "heading":
            return heading()
        if kind in ("list", "links"):
            tag = rng.choice(["ul", "ol"])
            return f"<{tag}>" + "".join(f"<li>{link(sentence(1, 9)) if kind == 'links' else sentence(1, 20)}</li>" for _ in few) + f"</{tag}>"
        if kind == "table":
            return "<table>" + "".join(f"<tr><td>{label()}</td><td>{label()}</td></tr>" for _ in few) + "</table>"
        if kind == "p":
            text = sentence(1, rng.choice([3, 20, 200]))
            return "<p>" + rng.choice(["{}", "{}", "<b>{}</b>", "<b>{}<br>", link("{}")]).format(text) + rng.choice(["</p>", "</p>", ""])
        return {"quote": "<blockquote><p>{}</p></blockquote>", "code": "<pre><code>{}</code></pre>",
                "figure": "<figure><img src=i><figcaption>{}</figcaption></figure>"}[kind].format(sentence(2, 20))

    pages = []
    for _ in range(n):
        plain = rng.random() < 0.4
        tag = rng.choice(["article", "article", "main", "div", "section", ""])
        title = f"<h1>{sentence(2, 12)}</h1>"
        pieces = [rng.choice([title, title, f"<header{mark('article', 0.5)}>{title}</header>"])] + [
            piece(plain, tag) for _ in range(rng.randrange(tag != "article", 12))]
        blocks = [b for p in pieces for b in parse(p)[1]]
        if not plain and len(pieces) > 1 and rng.random() < 0.4:
            pieces[1:] = [f"<div{mark('article', 0.7)}>{''.join(pieces[1:])}</div>"]
        for _ in range(rng.choice([0, 0, 0, 1])):
            pieces.insert(rng.randrange(1, len(pieces) + 1), extra(rng.choice(["advert", "form", "sidebar", "notice"])))
        main = "".join(pieces)
        if tag:
            main = f"<{tag}{mark('article') if tag != 'article' or rng.random() < 0.3 else ''}>{main}</{tag}>"
        before = [extra(p) for p in ("notice", "header", "menu", "advert") if rng.random() < 0.6]
        after = [extra(p) for p in ("sidebar", "comments", "form", "advert", "footer") if rng.random() < 0.5]
        if rng.random() < 0.05:
            before, after = [], []
        layout = rng.random()
        if layout < 0.1:
            cells = "".join(f"<td>{x}</td>" for x in (links(), main, rng.choice(["", links()])) if x)
            inner = "".join([*before[:2], f"<table><tr>{cells}</tr></table>", *after[-1:]])
        elif layout < 0.35:
            cut = rng.randrange(len(after) + 1)
            inner = "".join([*before, f"<div{mark('article', 0.7)}>", main, *after[:cut], "</div>", *after[cut:]])
        else:
            inner = "".join([*before, main, *after])
        pages.append((f"<html><body>{f'<div class=page>{inner}</div>' if rng.random() < 0.4 else inner}</body></html>", blocks))
    return pages


@lru_cache(maxsize=1)
def train(pages: int = 1500) -> BoostedTrees:
    """Fit the trees on invented pages; takes about ten seconds."""
    rows, labels = [], []
    for page, article in training_pages(pages):
        nodes, blocks = parse(page)
        wanted = {" ".join(b.split()) for b in article}
        # Text blocks of the article and others below each node.
        inside = [[0, 0] for _ in nodes]
        for i in range(len(nodes) - 1, -1, -1):
            for r in nodes[i].runs:
                inside[i][blocks[r] not in wanted] += 1
            if i:
                for k in (0, 1):
                    inside[nodes[i].parent][k] += inside[i][k]
        names = [{_PART_OF.get(w) for w in (n.tag, *n.marks)} for n in nodes]
        for x, (own, other), name in zip(node_features(nodes), inside, names, strict=True):
            # A wrapper of both teaches nothing, unless it is the article around an inset.
            if own + other and (not own or not other or 0 in name):
                rows.append(x)
                labels.append(own > 0)
    return fit(np.array(rows), np.array(labels, float), trees=60, depth=5)


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Article text of each page, one line per block; empty if there is none or the page is null."""
    parsed = [parse(p or "") for p in pages]
    if not parsed:
        return []
    odds = model.log_odds(np.concatenate([node_features(nodes) for nodes, _ in parsed]))
    out, done = [], 0
    for nodes, blocks in parsed:
        chosen = choose(nodes, odds[done:done + len(nodes)])
        done += len(nodes)
        out.append("\n".join(blocks[r] for r in sorted(r for n, yes in zip(nodes, chosen, strict=True) if yes for r in n.runs)))
    return out


def main_text(page: Column, model: BoostedTrees) -> Column:
    """Article text of a column of pages."""
    @pandas_udf(StringType())
    def extract(pages: pd.Series) -> pd.Series:
        out: list[str] = []
        for at in range(0, len(pages), 200):
            out += main_texts(pages.iloc[at:at + 200].tolist(), model)
        return pd.Series(out, dtype="object")
    return extract(page)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", main_text(F.col("html"), train()).alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
