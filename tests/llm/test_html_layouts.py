"""Article text of pages written by hand in common layouts. All names and texts on them are made up."""

import pytest

from feedscope.llm import html

ONE = "The old bridge over the river closes on Monday, and repairs will take until the end of autumn."
TWO = "Drivers can use the northern road instead. Buses stop at the market, as the council said on Friday."
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'

PAGES = {
    "blog theme": (
        f"""<body class="home blog"><div id="page" class="site"><header id="masthead" class="site-header"><div class="site-branding">
        <h1 class="site-title"><a href="/">River Notes</a></h1><p class="site-description">Life by the water</p></div>
        <nav id="site-navigation" class="main-navigation">{MENU}</nav></header><div id="content" class="site-content">
        <div id="primary" class="content-area"><main id="main" class="site-main"><article id="post-7" class="post hentry">
        <header class="entry-header"><h1 class="entry-title">Bridge closes</h1></header><div class="entry-content"><p>{ONE}</p>
        <ul><li>Take the northern road.</li><li>Leave early.</li></ul><p>{TWO}</p></div></article>
        <div id="comments" class="comments-area"><h2 class="comments-title">2 thoughts on this</h2><ol class="comment-list">
        <li class="comment"><p>Thanks, I did not know that it would take so long.</p></li></ol></div></main></div>
        <aside id="secondary" class="widget-area"><section class="widget"><h2 class="widget-title">Recent Posts</h2>{MENU}</section></aside>
        </div><footer id="colophon" class="site-footer"><div class="site-info">Proudly run by volunteers</div></footer></div></body>""",
        ["Bridge closes", ONE, "Take the northern road.", "Leave early.", TWO]),
    "table layout": (
        f"<body><table><tr><td>{MENU}</td><td><h1>Bridge closes</h1>{BODY}</td></tr></table></body>", ["Bridge closes", ONE, TWO]),
    "no names": (
        f"<body><div>{MENU}</div><div><h1>Bridge closes</h1>{BODY}</div><div>{MENU}</div></body>", ["Bridge closes", ONE, TWO]),
    "list of links": (
        f"""<body><nav>{MENU}</nav><article><h1>Further reading</h1><ul><li><a href="/1">How the bridge was built in 1907</a></li>
        <li><a href="/2">A history of the ferry</a></li></ul></article><footer>Contact</footer></body>""",
        ["Further reading", "How the bridge was built in 1907", "A history of the ferry"]),
    "sidebar with headings": (
        f"""<body><main><h1>Bridge closes</h1>{BODY}</main><aside><h3>Popular</h3>{MENU}<h3>Tags</h3>{MENU}</aside></body>""",
        ["Bridge closes", ONE, TWO]),
    "comments with headings": (
        f"""<body><article><h1>Bridge closes</h1>{BODY}</article><section class="comments"><h2>Comments</h2><div class="comment"><h4>Ann</h4>
        <p>I have waited for this for years. The bridge was not safe any more.</p></div></section></body>""", ["Bridge closes", ONE, TWO]),
    "code and table": (
        f"""<body><nav>{MENU}</nav><article><h1>Count the cars</h1><p>{ONE}</p><pre><code>cars = count(road)</code></pre><h2>Figures</h2>
        <table><tr><th>Day</th><th>Cars</th></tr><tr><td>Monday</td><td>900</td></tr></table><p>{TWO}</p></article></body>""",
        ["Count the cars", ONE, "cars = count(road)", "Figures", "Day", "Cars", "Monday", "900", TWO]),
    "stray quotes": (
        f"""<body><article><h1>Bridge closes</h1><p class="a"">{ONE}</p><p title=5">{TWO}</p><p><a href=/it's>It's here</a></p>
        <p title="a>b">The end of it.</p></article></body>""", ["Bridge closes", ONE, TWO, "It's here", "The end of it."]),
    "advert and form inside": (
        f"""<body><article><h1>Bridge closes</h1><p>{ONE}</p><div class="advert">Buy two boats and pay for one.</div><p>{TWO}</p>
        <form class="newsletter"><label>Your address</label><button>Join</button></form></article></body>""", ["Bridge closes", ONE, TWO]),
    "cookie notice and footer columns": (
        f"""<body><div class="cookie-notice"><p>We use cookies to make this site work. You can read more about it.</p></div><div class="content">
        <h1>Bridge closes</h1>{BODY}</div><footer><div><h4>Company</h4>{MENU}</div><div><h4>Help</h4>{MENU}</div><p>All rights reserved.</p></footer>
        </body>""", ["Bridge closes", ONE, TWO]),
    "nested sections": (
        f"""<body><header><h2><a href="/">River Notes</a></h2></header><main><section><h1>Bridge closes</h1><p>{ONE}</p></section><section>
        <h2>Other ways</h2><blockquote><p>Take the ferry.</p></blockquote><p>{TWO}</p></section></main></body>""",
        ["Bridge closes", ONE, "Other ways", "Take the ferry.", TWO]),
    "text alone": (f"<h1>Bridge closes</h1>{BODY}", ["Bridge closes", ONE, TWO]),
    "encyclopedia": (
        f"""<body><div id="content"><h1 id="firstHeading">Old bridge</h1>{BODY}<h2>History</h2>{BODY}<ul><li>Boats, since 1900</li></ul></div>
        <div id="navigation">{MENU}</div><div id="footer">{MENU}</div>""", ["Old bridge", ONE, TWO, "History", ONE, TWO, "Boats, since 1900"]),
    "related links inside": (
        f"""<body><article><h1>Bridge closes</h1>{BODY}<div class="related"><h3>You may also like</h3>{MENU}</div></article>
        <footer><p>© 2020 River Notes</p></footer>""", ["Bridge closes", ONE, TWO]),
}


@pytest.mark.parametrize("layout", PAGES)
def test_layout(layout):
    page, article = PAGES[layout]
    assert html.main_texts([page], html.train()) == ["\n".join(article)]
