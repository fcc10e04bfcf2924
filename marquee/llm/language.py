"""Language identification with character n-gram models.

Each language gets an interpolated Kneser-Ney model of character 4-grams over its lower-cased
letters, with any other run of characters read as one space. A model is a set of sorted arrays of
n-gram hashes with their probability mass and back-off weight, searched by bisection. A text belongs
to the language whose model needs the fewest bits per character for the whole of it. A limit per
language, the highest of these costs but for a small share of training texts held back from the
counts, tells texts that are in none of the languages.

Training reads a stated number of documents per language, so models have a bounded size and can be
sent to every task. Scoring looks up each distinct n-gram of a slice of texts once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.batches import text_slices

ORDER = 4
SPACE = 32
TRAINING_DOCS = 600  # per language
CALIBRATION_SHARE = 5  # one of so many training documents sets the limit instead of the counts
REJECTED_SHARE = 0.01
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def symbols(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each behind ``ORDER - 1`` spaces, and how many each text has."""
    pad = " " * (ORDER - 1)
    lowered = [pad + (t or "").lower() for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    first = np.concatenate([[0], np.cumsum([len(t) for t in lowered])[:-1]]).astype(np.int64)
    points = np.where(letters()[points], points, SPACE)
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] != SPACE) | (points[:-1] != SPACE)
    for k in range(ORDER - 1):
        keep[first + k] = True
    return points[keep], np.bincount(owner[keep], minlength=len(texts))


def hashes(grams: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of code points."""
    h = np.full(len(grams), grams.shape[1], np.uint64)
    for k in range(grams.shape[1]):
        h = (h ^ grams[:, k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def windows(points: np.ndarray) -> np.ndarray:
    """All n-grams as rows; there is none in fewer than ``ORDER`` characters."""
    if len(points) < ORDER:
        return np.empty((0, ORDER), points.dtype)
    return np.lib.stride_tricks.sliding_window_view(points, ORDER)


@dataclass
class Level:
    """N-grams of one length: sorted hashes with the discounted probability of the last character,
    and sorted hashes of their beginnings with the weight that goes to the shorter n-grams."""
    grams: np.ndarray
    mass: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def train(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels from the shortest to the longest; shorter n-grams count the different characters seen
    before them instead of their occurrences."""
    levels = []
    while grams.shape[1]:
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
        keys, contexts = hashes(grams), hashes(grams[:, :-1])
        heads, which = np.unique(contexts, return_inverse=True)
        total = np.bincount(which, counts)
        order = np.argsort(keys)
        levels.append(Level(keys[order], ((counts - discount) / total[which])[order], heads, discount * np.bincount(which) / total))
        grams, counts = np.unique(grams[:, 1:], axis=0, return_counts=True)
    return levels[::-1]


def bits(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Cost in bits of the last character of each n-gram."""
    p = np.full(len(grams), 1 / 5000)  # any letter at all
    for n, level in enumerate(levels, 1):
        tail = grams[:, ORDER - n:]
        p = look_up(level.grams, level.mass, hashes(tail), 0.0) + look_up(level.contexts, level.backoff, hashes(tail[:, :-1]), 1.0) * p
    return -np.log2(p)


def costs(texts: pa.Array, models: list[list[Level]]) -> pa.Array:
    """Bits per character of each whole text under each model; NULL for a text without a letter."""
    out = []
    for batch in text_slices(texts):
        points, sizes = symbols(batch)
        grams = windows(points)
        code, distinct = pd.factorize(hashes(grams))
        first = np.empty(len(distinct), np.int64)
        first[code[::-1]] = np.arange(len(code) - 1, -1, -1)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        scored = sizes - (ORDER - 1)
        has_letter = np.add.reduceat(points != SPACE, starts) > 0
        rows = np.full((len(batch), len(models)), np.nan)
        for k, model in enumerate(models):
            each = np.append(bits(model, grams[first])[code], np.zeros(ORDER))
            sums = np.add.reduceat(each, np.stack([starts, starts + np.maximum(scored, 0)], 1).ravel())[::2]
            rows[:, k] = np.where(has_letter, sums / np.maximum(scored, 1), np.nan)
        out.extend(r.tolist() if ok else None for r, ok in zip(rows, has_letter, strict=True))
    return pa.array(out, pa.list_(pa.float64()))


def count_grams(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """``(lang, gram, n)`` with the n-grams of all texts, added up in each task first."""
    def count(batches):
        for batch in batches:
            for name in batch.column(lang).unique().to_pylist():
                own = batch.filter(pc.equal(batch.column(lang), name))
                for texts in text_slices(own.column(text)):
                    grams, n = np.unique(windows(symbols(texts)[0]), axis=0, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [name] * len(n), "gram": grams.tolist(), "n": n})
    return (docs.select(text, lang).mapInArrow(count, "lang string, gram array<long>, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def train_models(docs: DataFrame, per_language: int = TRAINING_DOCS) -> tuple[list[str], list[list[Level]], list[float]]:
    """Languages, models and limits from ``docs(doc_id, text, lang)``. Documents without text or
    language are left out; of the others, ``per_language`` of each language are read, in the order of
    a hash of their ids."""
    usable = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang").distinct().withColumn("rank", rank).where(F.col("rank") <= per_language)
    sample = usable.join(F.broadcast(chosen), ["doc_id", "lang"])  # a stated number of ids per language
    held_back = F.col("rank") % CALIBRATION_SHARE == 0
    counts = count_grams(sample.where(~held_back), "text", "lang").toArrow().to_pandas()
    names, models = [], []
    for name, own in counts.groupby("lang", sort=True):
        names.append(name)
        models.append(train(np.array(own.gram.tolist(), np.uint32), own.n.to_numpy(np.float64)))
    own_cost = F.element_at("costs", F.array_position(F.array(*map(F.lit, names)), F.col("lang")).cast("int")) if names else F.lit(None)
    limits = {r.lang: r.limit for r in sample.where(held_back & F.col("lang").isin(names))
              .select("lang", language_costs("text", models).alias("costs"))
              .groupBy("lang").agg(F.percentile(own_cost, F.lit(1 - REJECTED_SHARE)).alias("limit")).collect()}
    return names, models, [limits.get(n) or float("inf") for n in names]


def language_costs(text: Column | str, models: list[list[Level]]) -> Column:
    """Column with the bits per character of a text under each model."""
    def costs_of(texts: pa.Array) -> pa.Array:
        return costs(texts, models)
    return F.arrow_udf(costs_of, T.ArrayType(T.DoubleType()))(text)


def identify(docs: DataFrame, names: list[str], models: list[list[Level]], limits: list[float]) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id``, ``lang_pred``, ``score`` and ``accepted``.

    ``score`` is the share of the language among all in a comparison of what ten characters cost.
    ``accepted`` is false where even the best language costs more than its limit. A text that is NULL
    or has no letter is ``und`` with score 0, and not accepted; so is every text without a model."""
    if not names:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    best = F.array_min("costs")
    at = F.array_position("costs", best).cast("int")
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), at)
    weight = F.aggregate("costs", F.lit(0.0), lambda acc, c: acc + F.pow(F.lit(2.0), (best - c) * 10))
    return (docs.select("doc_id", language_costs("text", models).alias("costs"))
            .select("doc_id", F.when(F.col("costs").isNull(), UNKNOWN).otherwise(pick(names)).alias("lang_pred"),
                    F.when(F.col("costs").isNull(), 0.0).otherwise(1 / weight).alias("score"),
                    F.when(F.col("costs").isNull(), False).otherwise(best <= pick(limits)).alias("accepted")))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document. A fixed quarter of the documents, by a checksum of
    the id, is held out from training, so that accuracy can be measured on it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs, *train_models(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
