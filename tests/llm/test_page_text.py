"""Main text of pages: held-out layouts, broken markup, exact inference.  All pages are made up."""

from __future__ import annotations

import itertools

import pytest

from emporium.llm.page_text import ContentModel, PageTree, default_model, main_text
from emporium.llm.sample_pages import labelled_pages

PAGES = {
    "broken markup and references": (
        '<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">Home</a></li></ul></nav>'
        '<div class="ad">Buy now.</div><article><h1>Fish &amp; chips</h1><p><b>Lead  text<br>goes\n on<p>A&nbsp;b.</p><p>Ok</p></article>'
        "<footer>&copy; us &middot; all</footer></body></html>",
        "Fish & chips\nLead text goes on\nA b.\nOk",
    ),
    "comments and notices inside": (
        '<body><div class="cookie-notice"><p>We use cookies on this site to serve you.</p></div><main><h1>One title</h1><p>The first paragraph of it.</p>'
        '<aside>Read more: <a href="#">That</a></aside><p>The second paragraph.</p><section class="comments"><p>Great article, thank you so much!</p></section></main></body>',
        "One title\nThe first paragraph of it.\nThe second paragraph.",
    ),
    "cut off in a tag": ("<body><nav><a href='#'>x</a></nav><article><h1>Title</h1><p>Some text here.</p><p cla", "Title\nSome text here."),
    "cut off in a comment": ("<body><article><p>Some text here.</p><!-- ad <b>x</b>", "Some text here."),
    "article directly in the body": (
        "<body><nav><ul><li><a href='/a'>Home</a></li></ul></nav><h1>A title of it</h1><p>The first paragraph of it.</p><div class='ad'>Buy now.</div>"
        "<p>The second paragraph.</p><footer>All rights reserved</footer></body>",
        "A title of it\nThe first paragraph of it.\nThe second paragraph.",
    ),
    "linked sources in the article": (
        "<body><div class='menu'><a href='/a'>Home</a> <a href='/b'>News</a></div><article><h1>Title</h1><p>Some text here.</p><h2>Sources</h2>"
        "<ul><li><a href='#'>A report on rivers</a></li><li><a href='#'>The year in numbers</a></li></ul></article></body>",
        "Title\nSome text here.\nSources\nA report on rivers\nThe year in numbers",
    ),
    "comment mark in a script": ("<head><script>var t = '<!--';</script></head><body><article><h1>Title</h1><p>Some text here.</p></article></body>", "Title\nSome text here."),
    "comment mark in an attribute": ("<body><article><h1 title='<!--'>Title</h1><p>Some text here.</p></article></body>", "Title\nSome text here."),
    "comment with another end": ("<body><article><h1>Title</h1><!-- ad --!><p>Some text here.</p></article></body>", "Title\nSome text here."),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_the_article(name):
    html, text = PAGES[name]
    assert default_model().text(html) == text


def test_held_out_pages_are_mostly_exact():
    model, right = default_model(), 0
    pages = list(labelled_pages(200, seed=99))
    for html in pages:
        tree = PageTree(html)
        right += model.text(html) == "\n".join(t for t, y in zip(tree.text, model.labels(tree)) if t and y == model.MAIN)
    assert right >= 0.9 * len(pages)


def test_marginals_equal_enumeration():
    model = ContentModel(labelled_pages(30))
    tree = PageTree('<div class="post"><p>One text.</p><ul><li>b</li></ul></div>')
    n, sums, total = len(tree.parent), [0.0] * len(tree.parent), 0.0
    own = [model.local(f) for f in tree.features]
    for labels in itertools.product(model.STATES, repeat=n - 1):
        labels, weight = (0, *labels), 1.0
        for k in range(1, n):
            weight *= model.ties[tree.kind[k]][labels[tree.parent[k]]][labels[k]] * own[k][labels[k]]
        total += weight
        sums = [s + weight * (y == model.MAIN) for s, y in zip(sums, labels)]
    assert model.marginals(tree) == pytest.approx([s / total for s in sums])


def test_one_row_per_page(spark):
    df = spark.createDataFrame([(1, "u", PAGES["cut off in a tag"][0], "x"), (1, None, None, "x"), (None, "u", "", "x")], "page_id long, url string, html string, text string")
    assert sorted(r["n_chars"] for r in main_text(df).collect()) == [0, 0, 21]
    assert main_text(df.limit(0)).collect() == []
