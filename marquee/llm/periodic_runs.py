"""Periodic runs: stretches of a text in which the same words come round three times or more.

The words of many texts are laid end to end, with a mark of its own after each text, so that no run
reaches across. The sequence is then compressed over and over: first every block of equal symbols
becomes one symbol, then every pair whose first symbol lies in one random half of the alphabet and whose
second lies in the other. Equal stretches are cut alike but for their edges, so two places are compared by
climbing from level to level while they agree and going down again at the first difference: the
levels together are a grammar that answers how far two places agree, in steps that grow with the
logarithm of the text.

A run with period ``p`` contains some multiple of a fixed step, whose words equal those ``p`` further on.
So for each period only the multiples of its step are tried; the steps grow with the period, which gives a
harmonic sum. The grammar extends each match to both sides, exactly.

A task works on slices of its own texts; a longer text is a slice of its own.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import text_slices
from marquee.llm.words import WORD

MIN_WORDS = 24
MIN_TURNS = 3  # a run holds its period at least so often
PROBE = 4  # words compared before the grammar is asked
RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Level(NamedTuple):
    """Symbols, and where those that make up each symbol of the next level begin (and the last ends)."""
    symbols: np.ndarray
    bounds: np.ndarray
    blocks: bool


def named(first: np.ndarray, second: np.ndarray, joined: np.ndarray, free: int) -> tuple[np.ndarray, int]:
    """``first`` with a new symbol, from ``free`` on, for each distinct couple where ``joined``."""
    code, distinct = pd.factorize(first[joined] * (max(free, int(second.max(initial=0))) + 1) + second[joined])
    out = first.copy()
    out[joined] = free + code
    return out, free + len(distinct)


def compress(symbols: np.ndarray) -> list[Level]:
    """The levels above ``symbols``, up to a single symbol."""
    levels, free, rng = [], int(symbols.max(initial=0)) + 1, np.random.default_rng(1)
    while len(symbols) > 1:
        bounds = np.concatenate([[0], np.flatnonzero(symbols[1:] != symbols[:-1]) + 1, [len(symbols)]])
        if len(bounds) <= len(symbols):
            levels.append(Level(symbols, bounds, True))
            size = np.diff(bounds)
            symbols, free = named(symbols[bounds[:-1]], size, size > 1, free)
        # A random half of the alphabet; the order of the halves that joins more pairs is taken.
        half = (symbols.astype(np.uint64) * rng.integers(2**63, dtype=np.uint64) >> np.uint64(40)) & np.uint64(1) > 0
        up, down = half[1:] & ~half[:-1], half[:-1] & ~half[1:]
        joined = up if np.count_nonzero(up) >= np.count_nonzero(down) else down
        if joined.any():
            heads = np.flatnonzero(np.concatenate([[True], ~joined]))
            levels.append(Level(symbols, np.append(heads, len(symbols)), False))
            follower = np.append(symbols[1:], 0)
            symbols, free = named(symbols[heads], follower[heads], np.append(joined, False)[heads], free)
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The levels of the reversed sequence."""
    return [Level(s[::-1], len(s) - b[::-1], blocks) for s, b, blocks in levels]


def agreement(levels: list[Level], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many symbols from ``left`` and from ``right`` on are equal, for each couple of different
    places. The sequence must end with a symbol that it holds only once."""
    x, y, depth = left.copy(), right.copy(), np.zeros(len(left), np.int64)
    open_ = np.arange(len(left))
    for level, (symbols, bounds, _) in enumerate(levels):
        if not len(open_):
            break
        a, b = x[open_], y[open_]
        over_a, over_b = np.searchsorted(bounds, a, "right") - 1, np.searchsorted(bounds, b, "right") - 1
        rest_a, rest_b = bounds[over_a + 1] - a, bounds[over_b + 1] - b
        inside = (bounds[over_a] != a) | (bounds[over_b] != b)
        same = symbols[a] == symbols[b]
        step = np.where(inside & same, np.minimum(rest_a, rest_b), 0)
        ends = ~same | (inside & (rest_a != rest_b))
        x[open_], y[open_] = np.where(ends, a + step, over_a + inside), np.where(ends, b + step, over_b + inside)
        depth[open_[ends]] = level
        open_ = open_[~ends]
    for level in range(int(depth.max(initial=0)), 0, -1):
        symbols, bounds, blocks = levels[level - 1]
        own = np.flatnonzero(depth >= level)
        a, b = bounds[x[own]], bounds[y[own]]
        step = np.minimum(bounds[x[own] + 1] - a, bounds[y[own] + 1] - b) if blocks else 1
        step = np.where(symbols[a] == symbols[b], step, 0)
        x[own], y[own] = a + step, b + step
    return x - left


def places(n: int, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each period the multiples of its step, one of which lies in every run, with the period."""
    step = np.maximum(MIN_WORDS - periods, (MIN_TURNS - 1) * periods) - PROBE + 1
    count = np.maximum(n - PROBE - periods, -1) // step + 1
    period = np.repeat(periods, count)
    return (np.arange(len(period)) - np.repeat(np.cumsum(count) - count, count)) * np.repeat(step, count), period


def known(runs: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether two periods from ``at`` on lie in a run whose own period divides ``period``: then the
    match only finds that run again."""
    if not len(runs):
        return np.zeros(len(at), bool)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    longest = np.maximum.accumulate(runs[:, 1] * len(runs) + np.arange(len(runs))) % len(runs)  # the one that ends last so far
    before = np.searchsorted(runs[:, 0], at, "right") - 1
    run = runs[longest[np.maximum(before, 0)]]
    return (before >= 0) & (run[:, 1] >= at + 2 * period) & (period % run[:, 2] == 0)


def periodic_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``(start, end, period)`` of all runs in a sequence whose first and last symbol occur only
    once in it, sorted by start and period. No run has more than ``longest`` symbols."""
    n, runs, levels = len(symbols), np.empty((0, 3), np.int64), None
    probes = symbols.astype(np.uint64)
    for _ in range(PROBE - 1):  # a hash of the next words; the grammar has the last word
        probes = probes[:-1] * np.uint64(0x9E3779B97F4A7C15) + symbols[len(symbols) - len(probes) + 1:].astype(np.uint64)
    low = 1
    while low * MIN_TURNS <= longest:
        at, period = places(n, np.arange(low, min(2 * low, longest // MIN_TURNS + 1)))
        low *= 2
        hit = probes[at] == probes[at + period]
        at, period = at[hit], period[hit]
        new = ~known(runs, at, period)
        at, period = at[new], period[new]
        if not len(at):
            continue
        if levels is None:
            levels = compress(symbols)
            back = mirrored(levels)
        end = at + period + agreement(levels, at, at + period)
        start = at - agreement(back, n - at - period, n - at)
        fits = end - start >= np.maximum(MIN_WORDS, MIN_TURNS * period)
        found = np.concatenate([runs, np.stack([start, end, period], 1)[fits]])
        found = found[np.lexsort(found.T[::-1])]
        again = np.zeros(len(found), bool)  # with a multiple of the shortest period
        again[1:] = (found[1:, :2] == found[:-1, :2]).all(1)
        runs = found[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_in_texts(texts: pa.Array) -> pa.Array:
    """For each text its ``runs`` and ``collapsed``, its words without the repeats."""
    find, out = re.compile(WORD).findall, []
    for batch in text_slices(texts):
        split = [find(t) if t else [] for t in batch]
        sizes = np.array([len(w) for w in split])
        codes = pa.array([w for own in split for w in own], pa.string()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
        first = np.cumsum(sizes + 1) - sizes  # behind the mark in front of each text
        symbols = np.arange(len(codes), len(codes) + len(split) + len(codes) + 1)
        owner = np.repeat(np.arange(len(split)), sizes)
        symbols[np.arange(len(codes)) + owner + 1] = codes
        runs = periodic_runs(symbols, int(sizes.max(initial=0)))
        edge = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 1], -1)
        repeated, ends = np.cumsum(edge) > 0, np.searchsorted(runs[:, 0], first + sizes)
        begin = 0
        for words, start, end in zip(split, first.tolist(), ends.tolist(), strict=True):
            own, begin = runs[begin:end], end
            if len(own):
                words = [w for w, gone in zip(words, repeated[start:].tolist(), strict=False) if not gone]
            out.append({"runs": [{"start": s - start, "length": e - s, "period": p} for s, e, p in own.tolist()],
                        "collapsed": " ".join(words)})
    return pa.array(out, pa.struct([("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                                    ("collapsed", pa.string())]))


def find_runs(text: Column | str) -> Column:
    """``struct(runs, collapsed)`` of a text column. ``runs`` holds every maximal stretch of at least
    ``MIN_WORDS`` words that repeats its shortest period ``MIN_TURNS`` times or more: ``start`` (a word
    number from 0), ``length`` and ``period`` in words, by start and then period. ``collapsed`` is the text
    with only the first period of each run, its words joined by single spaces. A NULL text reads as an
    empty one, which has no runs."""
    return F.arrow_udf(runs_in_texts, f"runs {RUNS_TYPE}, collapsed string")(text)


def run_report(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` -> per row its number of runs, the run with the most turns (ties: the
    earliest, then the shortest period; NULLs without a run) and checksums of all runs and of the
    collapsed text. Other columns are ignored; repeated rows give repeated results."""
    found = docs.select("doc_id", find_runs("text").alias("found")).select("doc_id", "found.*")
    # Quotients of whole numbers below 2**26 that differ stay different as doubles.
    ranked = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("turns"), (-r.start).alias("s"), (-r.period).alias("p"), r.length.alias("n")))
    lines = F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", F.array_max(ranked)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-best.s).alias("start"), best.n.alias("length"), (-best.p).alias("period"),
        F.expr("(1000 * best.n) div (-best.p)").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
