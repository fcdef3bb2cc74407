"""Labelled web pages to train the page model on, composed from common layouts.

Their words are made up.  ``data-main`` on an element says whether it and what
it holds belong to the main text.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

PAGES = 1200
# Wrappers of an article, and the parts around and within it, as sites commonly name them.
ARTICLES = [
    "article", "main", 'div class="content"', 'div id="content"', 'div class="post-content"', 'div class="entry-content"', 'div class="article-body"',
    'section class="story"', 'div class="post"', 'div class="text"', 'div role="main"', 'article class="post"', 'main id="main"', 'div class="page"',
]
MENUS = ["nav", 'div class="menu"', 'ul class="nav"', 'div id="navigation"', 'div class="breadcrumbs"', 'div class="navbar"', 'nav class="toc"', 'div class="pagination"']
HEADERS = ["header", 'div id="header"', 'div class="site-header"', 'div class="masthead"', 'div class="banner"', 'div class="top-bar"']
FOOTERS = ["footer", 'div id="footer"', 'div class="site-footer"', 'div class="copyright"', 'div class="legal"']
SIDES = ["aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"', 'div class="related"', 'section class="recommended"', 'div class="trending"', 'aside class="author-bio"']
NOTICES = ['div class="cookie-notice"', 'div class="cookie-banner"', 'div id="consent"', 'div class="notice"', 'div class="alert"', 'div class="popup"', 'div class="modal"', 'div role="dialog"', 'div class="disclaimer"', 'div class="gdpr"']
ADVERTS = ['div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="sponsored"', 'div class="promo"', 'div id="ad-slot"', 'section class="sponsor"']
FORMS = ["form", 'div class="newsletter"', 'form class="search"', 'div class="subscribe"', 'form id="login"', 'div class="signup"']
COMMENTS = ['div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div class="comment"', 'section class="responses"', 'div class="discussion"', 'div id="disqus"', 'div class="reader-comments"', 'section class="comments"']
SHARES = ['div class="share"', 'div class="social"', 'ul class="tags"', 'div class="share-buttons"']


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize()


def _element(opening: str, inner: str, main: int | None = None) -> str:
    mark = "" if main is None else f' data-main="{main}"'
    return f"<{opening}{mark}>{inner}</{opening.split()[0]}>"


def _links(rng: random.Random) -> str:
    links = [f'<a href="#">{_words(rng, 1, 3)}</a>' for _ in range(rng.randint(1, 8))]
    return "<ul>" + "".join(f"<li>{a}</li>" for a in links) + "</ul>" if rng.random() < 0.6 else " ".join(links)


def _prose(rng: random.Random, paragraphs: int) -> str:
    parts = []
    for _ in range(paragraphs):
        text = " ".join(_words(rng, 1, rng.choice([3, 12, 40])) + rng.choice(["...", ".", ".", "!", ""]) for _ in range(rng.choice([1, 1, 2, 5])))
        if rng.random() < 0.15:
            text += f' <a href="#">{_words(rng, 1, 4)}</a>.'
        parts.append(f"<p>{text}</p>" if rng.random() < 0.9 else text)
    return "".join(parts)


def _boilerplate(rng: random.Random, kinds: list[str], linked: float) -> str:
    inner = _links(rng) if rng.random() < linked else _prose(rng, rng.randint(1, 3)) if rng.random() < 0.6 else _words(rng, 2, 25) + "."
    return _element(rng.choice(kinds), inner, 0)


def _sources(rng: random.Random) -> str:
    """What an article refers to: links that belong to it."""
    kind = rng.choice(["ul", "ol"])
    items = "".join(f'<li><a href="#">{_words(rng, 2, 12)}</a></li>' for _ in range(rng.randint(1, 8)))
    return f"<h2>{_words(rng, 1, 3)}</h2><{kind}>{items}</{kind}>"


def _bare_article(rng: random.Random) -> str:
    """An article without an element of its own: its blocks stand beside the other parts of the page."""
    parts = [_element("h1", _words(rng, 2, 10), 1)]
    for _ in range(rng.randint(2, 12)):
        text = " ".join(_words(rng, 3, 40) + "." for _ in range(rng.choice([1, 2, 5])))
        parts.append(_element("p", text, 1) if rng.random() < 0.85 else _element("h2", _words(rng, 1, 6), 1))
        if rng.random() < 0.08:
            parts.append(_boilerplate(rng, rng.choice([ADVERTS, SIDES, SHARES, FORMS, NOTICES]), 0.4))
    return "".join(parts)


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, 2, 10)}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.randint(1, 5)):
        parts.append(_prose(rng, rng.randint(1, 5)))
        extra = rng.random()
        if extra < 0.12:
            parts.append(f"<h2>{_words(rng, 1, 6)}</h2>")
        elif extra < 0.2:
            parts.append(_element(rng.choice(["ul", "ol"]), "".join(f"<li>{_words(rng, 1, 15)}</li>" for _ in range(rng.randint(2, 6)))))
        elif extra < 0.26:
            parts.append(f"<blockquote>{_prose(rng, 1)}</blockquote>")
        elif extra < 0.3:
            parts.append("<table>" + "".join(f"<tr><td>{_words(rng, 1, 3)}</td><td>{rng.randint(1, 999)}</td></tr>" for _ in range(3)) + "</table>")
        elif extra < 0.33:
            parts.append(f"<pre>{_words(rng, 3, 12)}</pre>")
        elif extra < 0.37:
            parts.append(f"<figure><img><figcaption>{_words(rng, 3, 12)}</figcaption></figure>")
        elif extra < 0.42:
            parts.append(f"<div>{_prose(rng, 2)}</div>")
        elif extra < 0.47:
            parts.append(f"<section>{_prose(rng, 2)}</section>")
        elif extra < 0.6:
            parts.append(_boilerplate(rng, rng.choice([ADVERTS, SIDES, SHARES, FORMS, NOTICES]), 0.4))
    if rng.random() < 0.15:
        parts.append(_sources(rng))
    if rng.random() < 0.25:
        parts.append(_boilerplate(rng, COMMENTS, 0.05))
    return _element(rng.choice(ARTICLES), "".join(parts), 1)


def labelled_pages(n: int = PAGES, seed: int = 11) -> Iterator[str]:
    """Yield ``n`` pages; the same ones for the same seed."""
    rng = random.Random(seed)
    for _ in range(n):
        before = [_boilerplate(rng, kinds, linked) for kinds, linked in ((HEADERS, 0.4), (MENUS, 0.95), (NOTICES, 0.1), (ADVERTS, 0.2), (SIDES, 0.6)) if rng.random() < 0.5]
        after = [_boilerplate(rng, kinds, linked) for kinds, linked in ((COMMENTS, 0.05), (SIDES, 0.6), (FORMS, 0.1), (ADVERTS, 0.2), (NOTICES, 0.1), (FOOTERS, 0.4)) if rng.random() < 0.5]
        body = "".join([*before, _bare_article(rng) if rng.random() < 0.15 else _article(rng), *after])
        if rng.random() < 0.4:
            body = _element(rng.choice(["div", 'div class="wrapper"', 'div id="page"', 'div class="container"']), body)
        yield f"<html><head><title>{_words(rng, 2, 8)}</title></head><body>{body}</body></html>"
