"""Main text extraction: parsing, consistent labels, and exact text of unseen pages."""

from itertools import product

import numpy as np

from feedscope.llm import html, trees


def test_parse_blocks():
    page = ("<!DOCTYPE html><html><head><title>t</title></head><body><!-- x <p>no</p> --><p>A&amp;B <b>c\n d<br>e<p>F &lt;i&gt; g</p>"
            "<script>var t='</p>';</script>tail<ul><li>one<li>two</ul><p title='a>b'>last &copy")
    assert html.parse(page)[1] == ["A&B c d e", "F <i> g", "tail", "one", "two", "last ©"]


def test_head_without_end_tag_and_empty_svg():
    head = "<head><meta charset=utf-8><title>no</title> <!-- no --><script>no</script><link href=x>"
    for page in (f"<html>{head}<body><p>one<p>two", f"{head}<p>one</p><p>two</p>", f"{head}</head><body><p>one<p>two",
                 f"{head}<div>one</div></head><p>two", '<p>one<svg class="i"/></p><p>two</p><svg><text>no</text></svg>'):
        assert html.parse(page)[1] == ["one", "two"]


def test_labels_are_the_best_consistent_ones():
    rng = np.random.default_rng(1)
    for _ in range(30):
        nodes = [html.Node("html", -1, 0)]
        for i in range(1, 7):
            nodes.append(html.Node("div", int(rng.integers(0, i)), 1))
        odds = rng.normal(size=7) * 4

        def value(labels, nodes=nodes, odds=odds):
            total = 0.0
            for i, x in enumerate(labels):
                total += (np.log(0.5), -np.logaddexp(0, -odds[i]), -np.logaddexp(0, odds[i]))[x]
                above = labels[nodes[i].parent] if i else 0
                if above == 2 and x != 2 or above == 1 and x == 0:
                    return -np.inf
                total -= 3.0 * (above == 1 and x == 2)
            return total
        best = max(product(range(3), repeat=7), key=value)
        assert html.choose(nodes, odds) == [x == 1 for x in best]


def test_trees_learn_a_rule():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(2000, 5))
    y = (x[:, 1] > 0.3) ^ (x[:, 3] > 0)
    model = trees.fit(x[:1500], y[:1500].astype(float))
    assert ((model.log_odds(x[1500:]) > 0) == y[1500:]).mean() > 0.95


def test_unseen_layouts():
    pages = html.training_pages(400, seed=77)
    got = html.main_texts([p for p, _ in pages], html.train())
    assert np.mean([g == "\n".join(" ".join(b.split()) for b in blocks) for g, (_, blocks) in zip(got, pages, strict=True)]) > 0.97


def test_pages_table(spark, small_dir):
    import re
    from html import unescape

    pages = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    want = {}
    for r in pages:
        article = re.search("<article>(.*?)(</article>|$)", r.html, re.DOTALL)[1]
        blocks = (" ".join(unescape(re.sub("</?b>", "", b.replace("<br>", " "))).split()) for b in re.split("</?(?:p|h1)>", article))
        want[r.page_id] = "\n".join(b for b in blocks if b)
    rows = html.extract_pages(spark, small_dir).collect()
    assert {r.page_id: r.text for r in rows} == want and all(r.n_chars == len(r.text) for r in rows)


def test_odd_pages(spark):
    rows = [(None, 1), ("", 1), ("plain words", 2), ("<p", 3), ("</div></p><<>>", 4), ("<div>" * 5000, 5), ("<p title=\"" + "x'" * 50000, 6)]
    pages = spark.createDataFrame(rows + rows[:1], "html string, text int")
    got = pages.select(html.main_text(pages.html, html.train()).alias("t")).collect()
    assert len(got) == 8 and all(r.t is not None for r in got) and got[0].t == got[1].t == ""
    assert pages.limit(0).select(html.main_text(pages.html, html.train())).count() == 0
