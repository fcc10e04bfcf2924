"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a sequence of leaf blocks: runs of text between block-level tags, in page order. The field
labels each block as main text or not, from what its ancestors' tags and class names say, from its
text, and from its neighbour's label. It is trained on the articles of stored pages, laid out anew in
many ways, so that each block's label is known from its origin. The weights stay near stated first guesses.
Pages are read and decoded in the tasks that hold them; the model is a few dozen numbers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.page_layouts import lay_out

TRAINING_PAGES = 400
LAYOUTS = 2  # of each training article

# Elements that start a new block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav noscript ol option p pre
    section select summary table tbody td template textarea tfoot th thead title tr ul video""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements without text to read.
HIDDEN_TAGS = frozenset("script style template noscript head title iframe textarea select option svg math object".split())
# Elements that end where the next one of the same group starts.
SIBLINGS = {t: g for g in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in g}
ASIDE_TAGS = frozenset("nav header footer aside form button menu dialog".split())
ARTICLE_TAGS = frozenset(("article", "main"))
# Words in class names, ids and roles that mark a part as not the article, or as the article.
ASIDE_WORDS = frozenset("""ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disclaimer discussion footer form header login masthead menu modal nav navbar navigation newsletter
    notice notices pager pagination popup promo promoted recommended related replies reply respond search share sharing sidebar
    signup social sponsor sponsored subscribe tags toolbar widget widgets""".split())
ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")  # also those of cookieBanner

# Features of a block and first guesses of their weights for main text.
FEATURES = {
    "always": -0.5, "in_article": 3.0, "in_aside": -6.0, "paragraph": 1.0, "heading": 0.5, "list_item": -0.5, "cell": -0.5,
    "many_links": -2.0, "short": -0.5, "long": 1.0, "ends_sentence": 0.5,
}
NAMES = list(FEATURES)


@dataclass
class Field:
    """Weights of the features, and of a label after another one: ``links[before, label]``."""
    weights: np.ndarray
    links: np.ndarray


class BlockReader(HTMLParser):
    """Collect the leaf blocks of one page as (text, features)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Per open element: tag, hidden, in article, in aside.
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
        self.counts: dict[str, int] = {}
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[str, list[float]]] = []

    def end_block(self) -> None:
        if not self.parts:
            return
        text, linked = " ".join("".join(self.parts).split()), self.linked
        self.parts, self.linked = [], 0
        if not text:
            return
        _, _, article, aside = self.open[-1]
        inside = lambda *tags: any(self.counts.get(t) for t in tags)
        self.blocks.append((text, [
            1, article, aside, inside("p", "blockquote", "pre"), inside("h1", "h2", "h3", "h4", "h5", "h6"), inside("li"),
            inside("td", "th"), 2 * linked > len(text), len(text) < 25, len(text) > 80, text[-1] in ".!?…。"]))

    def close_to(self, depth: int) -> None:
        for tag, *_ in self.open[depth:]:
            self.counts[tag] -= 1
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        if tag == "body":  # also where a head was never closed
            self.close_to(1)
        group = SIBLINGS.get(tag, ("p",) if tag in BLOCK_TAGS else ())
        if any(self.counts.get(t) for t in group):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in group:
                    self.close_to(depth)
                    break
                if self.open[depth][0] in BLOCK_TAGS:
                    break
        _, hidden, article, aside = self.open[-1]
        # What the whole page is called says nothing about its parts.
        words = {w.lower() for k, v in attrs if k in ("class", "id", "role") and v and tag not in ("html", "body") for w in NAME_WORD.findall(v)}
        self.open.append((tag, hidden or tag in HIDDEN_TAGS, article or tag in ARTICLE_TAGS or not words.isdisjoint(ARTICLE_WORDS),
                          aside or tag in ASIDE_TAGS or not words.isdisjoint(ASIDE_WORDS)))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.counts.get(tag):
            self.close_to(next(d for d in range(len(self.open) - 1, 0, -1) if self.open[d][0] == tag))

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)
            if self.counts.get("a"):
                self.linked += len(data)


def read_blocks(html: str) -> list[tuple[str, list[float]]]:
    """The blocks of a whole page; broken markup is read as far as it goes."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def decode(field: Field, features: np.ndarray) -> np.ndarray:
    """The most likely labels of one page's blocks, by Viterbi's algorithm."""
    main, links, back = features @ field.weights, field.links.tolist(), []
    best = (0.0, float(main[0]))
    for score in main[1:].tolist():
        pairs = [(best[0] + links[0][k], best[1] + links[1][k]) for k in (0, 1)]
        back.append([b > a for a, b in pairs])
        best = (max(pairs[0]), max(pairs[1]) + score)
    labels = [best[1] > best[0]]
    for step in reversed(back):
        labels.append(step[labels[-1]])
    return np.array(labels[::-1], bool)


def train(pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 200, rate: float = 0.05, hold: float = 0.002) -> Field:
    """Fit the field to ``(features, labels)`` of pages by gradient ascent on the likelihood, with a
    pull of strength ``hold`` to the first guesses. Without pages these are the result."""
    guess = np.array([*FEATURES.values(), 1.0, 0.0, 0.0, 1.0])
    if not pages:
        return Field(guess[:-4], guess[-4:].reshape(2, 2))
    size, longest = len(pages), max(len(y) for _, y in pages)
    x, y, real = np.zeros((size, longest, len(NAMES))), np.zeros((size, longest), int), np.zeros((size, longest), bool)
    for i, (features, labels) in enumerate(pages):
        x[i, :len(labels)], y[i, :len(labels)], real[i, :len(labels)] = features, labels, True
    both = real[:, 1:, None, None]
    seen = np.concatenate([np.einsum("nt,ntf->f", y * real, x),
                           (np.eye(2)[y[:, :-1], :, None] * np.eye(2)[y[:, 1:], None, :] * both).sum((0, 1)).ravel()])
    params, mean, square = guess.copy(), np.zeros_like(guess), np.zeros_like(guess)
    for n in range(1, rounds + 1):
        links = params[-4:].reshape(2, 2)
        node = np.stack([np.zeros((size, longest)), x @ params[:-4]], -1)
        ahead, behind = node.copy(), np.zeros_like(node)
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + links, 1) + node[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(links + (node[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], -1)
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) * real
        pair = np.exp(ahead[:, :-1, :, None] + links + (node + behind)[:, 1:, None, :] - total[:, None, None, None]) * both
        slope = (seen - np.concatenate([np.einsum("nt,ntf->f", chance, x), pair.sum((0, 1)).ravel()])) / size - hold * (params - guess)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params += rate * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    return Field(params[:-4], params[-4:].reshape(2, 2))


def labelled_layouts(html: str, layouts: int = LAYOUTS) -> list[tuple[list[list[float]], list[bool]]]:
    """``(features, labels)`` of new pages around the article of a stored one; none if it has no article."""
    article, aside, heading = (NAMES.index(n) for n in ("in_article", "in_aside", "heading"))
    story = [("h2" if f[heading] else "p", text) for text, f in read_blocks(html) if f[article] and not f[aside]]
    rng, out = np.random.default_rng(crc32(html.encode("utf-8", "surrogatepass"))), []
    for _ in range(layouts if story else 0):
        page, labels = lay_out(story, rng)
        out.append(([f for _, f in read_blocks(page)], labels))
    return out


def train_on_pages(pages: DataFrame, html: str = "html", key: str = "page_id", limit: int = TRAINING_PAGES) -> Field:
    """Train on the articles of ``limit`` pages with an article element, in the order of a hash of their ids."""
    def features_of(batches):
        for batch in batches:
            for page in batch.column(0):
                for features, labels in labelled_layouts(page.as_py()):
                    yield pa.RecordBatch.from_pydict({"features": [np.array(features, float).ravel()], "labels": [labels]})
    named = pages.where(F.col(html).rlike("(?i)<(article|main)[ >]")).select(key).distinct()
    chosen = named.orderBy(F.xxhash64(key), key).limit(limit)
    sample = pages.join(F.broadcast(chosen), key).select(html)  # a stated number of ids
    rows = sample.mapInArrow(features_of, "features array<double>, labels array<boolean>").toArrow()
    found = [(np.array(f.values).reshape(-1, len(NAMES)), np.array(y.as_py(), int)) for f, y in zip(*rows.columns, strict=True)]
    return train(sorted(found, key=lambda p: (p[0].tobytes(), p[1].tobytes())))  # the same fit on every run


def main_text(html: Column | str, field: Field) -> Column:
    """Column with the main text of whole pages: the blocks labelled as such, one per line. NULL and
    pages without any give an empty text."""
    def texts_of(pages: pa.Array) -> pa.Array:
        out = []
        for page in pages:
            blocks = read_blocks(page.as_py() or "")
            keep = decode(field, np.array([f for _, f in blocks], float)) if blocks else []
            out.append("\n".join(text for (text, _), k in zip(blocks, keep, strict=True) if k))
        return pa.array(out, pa.string())
    return F.arrow_udf(texts_of, T.StringType())(html)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return (pages.select("page_id", "url", main_text("html", train_on_pages(pages)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
