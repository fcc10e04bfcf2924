"""Labelled training pages: known article texts and known other texts, laid out in many ways.

Stored pages tend to share one layout, and a model trained on it alone learns that layout. Here the
blocks of an article are put into other pages with menus, comments, notices and more around and between
them. Whether a block is main text is known from where it came from, not from its markup.
"""

from __future__ import annotations

import re
from html import escape

import numpy as np

# Elements around an article. Half of them say nothing about what they hold.
ARTICLE_PLACES = ("<article>", "<main>", "<main><article>", '<div class="post-content">', '<div id="story">', "<div>", "<section>",
                  '<div class="wrap"><div>', "<table><tr><td>", '<div class="row"><section>')
# Elements around anything else, and how it is written there.
OTHER_PLACES = (
    ("<nav><ul>", "link"), ("<header>", "link"), ("<header>", "text"), ('<div class="breadcrumbs">', "link"), ('<div class="menu">', "link"),
    ("<footer>", "text"), ("<footer>", "link"), ("<aside>", "text"), ('<div class="sidebar">', "text"), ('<div id="sidebar"><section>', "text"),
    ('<div class="comments">', "text"), ('<section id="comments"><article>', "text"), ('<ol class="comment-list"><li>', "text"),
    ('<div class="cookieBanner">', "text"), ('<div class="site-notice">', "text"), ('<div role="dialog">', "text"),
    ('<div class="ad">', "text"), ('<div class="promo">', "link"), ('<div class="related-posts">', "link"), ("<form>", "text"), ("<div>", "link"))


def closing(opened: str) -> str:
    return "".join(f"</{tag}>" for tag in re.findall(r"<(\w+)", opened)[::-1])


def lay_out(article: list[tuple[str, str]], rng: np.random.Generator) -> tuple[str, list[bool]]:
    """A page around ``article``, its blocks as (tag, text), and for each block of the page whether it is main text.
    Other parts borrow the article's texts, whole or their first words, so that wording alone tells nothing."""
    page, labels = [], []
    plain = "div" if rng.random() < 0.3 else "p"  # some pages have no paragraph elements

    def other() -> None:
        opened, written = OTHER_PLACES[rng.integers(len(OTHER_PLACES))]
        page.append(opened)
        for _ in range(rng.integers(1, 5)):
            text = article[rng.integers(len(article))][1]
            if written == "link":
                text = " ".join(text.split()[:rng.integers(1, 4)])
                page.append(f'<li><a href="/">{escape(text)}</a></li>')
            else:
                tag = "h3" if rng.random() < 0.2 else plain
                page.append(f"<{tag}>{escape(text)}</{tag}>")
            labels.append(False)
        page.append(closing(opened))

    for _ in range(rng.integers(0, 4)):
        other()
    opened = ARTICLE_PLACES[rng.integers(len(ARTICLE_PLACES))]
    page.append(opened)
    for tag, text in article:
        tag = plain if tag == "p" else tag
        page.append(f"<{tag}>{escape(text)}</{tag}>")
        labels.append(True)
        if rng.random() < 0.15:
            other()
    page.append(closing(opened))
    for _ in range(rng.integers(0, 4)):
        other()
    return "<html><body>" + "".join(page) + "</body></html>", labels
