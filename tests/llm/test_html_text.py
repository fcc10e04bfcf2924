"""Stored pages give exactly their article; made-up pages cover other parts and broken markup."""

from __future__ import annotations

import html
import re
from itertools import pairwise, product

import numpy as np

from marquee.llm import html_text


def article_of(page):
    """A second way for the stored pages, whose articles hold headings and paragraphs only."""
    inner = re.search(r"(?s)<article>(.*?)(</article>|$)", page or "")
    parts = re.split(r"</?(?:p|h1)>", re.sub(r"<br>|<b>", " ", inner[1])) if inner else []
    return "\n".join(t for t in (" ".join(html.unescape(p).split()) for p in parts) if t)


def test_stored_pages(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = html_text.page_texts(spark, sf001).collect()
    assert len(rows) == len(pages)
    wrong = [r.page_id for r in rows if r.text != article_of(pages[r.page_id])]
    assert not wrong, (len(wrong), wrong[:5])
    assert all(r.n_chars == len(r.text) for r in rows)


def test_other_page_parts_and_broken_markup(spark, sf001):
    story = "The river rose again in spring, and the town moved its market up the hill for good."
    page = f"""<html><head><title>T</title><body><header>Site name</header><div class="cookie-notice">We use cookies on this site, as all do.</div>
      <div id=content><h1>Market&nbsp;moves &amp; stays</h1><p>{story}<p>{story[::-1]}.<div class="sidebar"><p>{story}</div></div>
      <form><label>Mail</label><button>Send</button></form><section class=comments><p>{story} I liked it.</p></section>
      <aside>{story}</aside><script>if (a < b) "</p>"</script><footer>&copy; 2020"""  # made up for this test
    field = html_text.train_on_pages(spark.read.parquet(f"{sf001}/pages.parquet"))
    rows = [(1, page), (2, None), (3, ""), (4, "<p"), (5, "<p>a</p>" * 3), (6, "<div>" * 3000 + story), (7, "<script>" + story),
            (8, f'<body class="with-sidebar"><main><p>{story}</p><div class="comments"><p>{story}</p></div></main><div class="cookieBanner"><p>{story}'),
            (9, f'<div class="menu"><a>Home</a></div><div><h2>Title</h2><p>{story}</p><p>{story}</p></div><section id="comments"><article><p>{story}')]
    got = dict(spark.createDataFrame(rows, "page_id long, html string").select("page_id", html_text.main_text("html", field)).collect())
    assert got[1].split("\n") == ["Market moves & stays", story, story[::-1] + "."]
    assert got[2] == got[3] == got[7] == "" and story in got[6]
    assert got[8] == story and got[9] == f"Title\n{story}\n{story}"


def test_decoding_and_training_against_all_labellings():
    """On short pages every labelling can be listed: the decoded one scores highest, and the fit raises the chance of the given ones."""
    rng = np.random.default_rng(5)
    guess = html_text.train([])

    def score(field, x, labels):
        return sum((x[i] @ field.weights) * y for i, y in enumerate(labels)) + sum(field.links[a, b] for a, b in pairwise(labels))
    pages = []
    for _ in range(40):
        x = np.column_stack([np.ones(5), rng.integers(0, 2, (5, len(html_text.NAMES) - 1))]).astype(float)
        every = list(product((0, 1), repeat=5))
        assert tuple(html_text.decode(guess, x).astype(int)) == max(every, key=lambda y: score(guess, x, y))
        pages.append((x, (x[:, 4] > 0).astype(int)))  # a made-up rule: only the fourth hint counts

    def likelihood(field):
        return sum(score(field, x, y) - np.logaddexp.reduce([score(field, x, z) for z in every]) for x, y in pages)
    assert likelihood(html_text.train(pages)) > likelihood(guess) / 10
