"""Word-pair language model over a whole corpus, and the probability that it gives to each text.

Texts are cut into slices, each a table of its distinct words and the tokens as numbers in it. Slices ask
for what they lack: how often each of their words, and each of their distinct word pairs, occurs in the training
texts. Questions go to shards by the hash of the word, or of the pair's first word, and every shard answers for
its part of the model. So the model is spread over the cluster at any size, a pair travels once per slice and not
once per occurrence, and no task holds more than a slice or a shard. A word so frequent that its pairs would
outgrow a shard has them spread by their second word.

A shard keeps its pairs as a trie of flat arrays: sorted first words, the place where the successors of each
begin (an Elias-Fano sequence), sorted successors, and counts. A pair is found by bisection among the
successors of its first word only. All slices' questions to a shard are looked up together.

The probability of a word ``w`` after ``u`` is ``(n(u, w) + PRIOR * p(w)) / (n(u) + PRIOR)``, where ``n`` counts
training tokens and ``p(w) = (n(w) + 1) / (tokens + words + 1)``. A text ends in an end mark, which also
stands before its first word. Probabilities after ``u`` add up to 1, with one more word for all unknown ones. Their
logarithms are rounded to 1 / ``STEPS``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import text_slices
from marquee.llm.shingles import mix, word_hashes
from marquee.sources.sinks import materialize

END = np.uint64(0)  # the end mark, among the hashes of words
PRIOR = 200.0  # occurrences that the probability without context counts for
STEPS = 2048  # of a logarithm, per power of ten
SLICE_BYTES = 4_000_000
SHARD_TOKENS = 2_000_000
LOOK_UP = 1 << 16  # first words looked up at once
ANSWER_TYPE = "slice long, shard int, answer binary"


class Monotone:
    """A rising sequence of whole numbers as Elias and Fano store it: the low bits of each as they are, the
    high bits as a row of ones, each behind as many zeros as its number has grown by."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1])
        self.width = max(0, (top // n).bit_length() - 1)
        places = np.arange(self.width)
        self.low = np.packbits((values[:, None] >> places & 1).astype(np.uint8).ravel(), bitorder="little")
        bits = np.zeros(-(-(n + (top >> self.width) + 1) // 64) * 64, np.uint8)
        bits[(values >> self.width) + np.arange(n)] = 1
        self.high = np.packbits(bits, bitorder="little").reshape(-1, 8)
        self.before = np.cumsum(bits.reshape(-1, 64).sum(1)) - bits.reshape(-1, 64).sum(1)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, at, "right") - 1
        bits = np.unpackbits(self.high[word], axis=1, bitorder="little")
        ones = np.cumsum(bits, axis=1, dtype=np.uint8)
        place = word * 64 + (ones == (at - self.before[word] + 1)[:, None]).argmax(1)
        value = place - at
        for k in range(self.width):
            bit = at * self.width + self.width - 1 - k
            value = value * 2 + (self.low[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
        return value


@dataclass
class Trie:
    """Word pairs: sorted first words, where the successors of each begin, successors, counts."""
    firsts: np.ndarray
    begins: Monotone
    successors: np.ndarray
    counts: np.ndarray

    def look_up(self, first: np.ndarray, sizes: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 if the trie lacks it. ``first`` stands for ``sizes`` pairs each."""
        if not len(self.successors):
            return np.zeros(len(successor), np.int32)
        own = np.searchsorted(self.firsts, first)
        low, end = np.repeat(self.begins[own], sizes), np.repeat(self.begins[own + 1], sizes)
        high = end
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            less = (middle < high) & (self.successors[np.minimum(middle, len(self.successors) - 1)] < successor)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        at = np.minimum(low, len(self.successors) - 1)
        return np.where((low < end) & (self.successors[at] == successor), self.counts[at], 0)


def packed(probability: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log10(probability) * STEPS), 65535).astype(np.uint16)


def unpacked(score: np.ndarray) -> np.ndarray:
    """Logarithms to base 10."""
    return score / -float(STEPS)


def shard_of(h: np.ndarray, shards: int) -> np.ndarray:
    """Even ranges of 64-bit hashes."""
    return ((h >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def numbers(column: pa.ChunkedArray | pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(b.as_buffer(), kind) for b in column]


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all rows of a binary column, one row after another."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose rows are ``values`` between one of ``ends`` and the next."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def slices_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their ids -> slices: ids, tokens per text, whether it teaches, words, tokens."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column("text"), SLICE_BYTES):
            own = batch.slice(at, len(texts))
            at += len(texts)
            found = [np.append(word_hashes(t or ""), END) for t in texts]
            words, tokens = np.unique(np.concatenate(found), return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "slice": [uuid.uuid4().int >> 65], "ids": [own.column("doc_id").to_pylist()],
                "sizes": [np.array([len(f) for f in found], np.int32).tobytes()],
                "teaches": [np.array(own.column("teaches").fill_null(False)).tobytes()],
                "words": [words.tobytes()], "tokens": [tokens.astype(np.int32).tobytes()]})


def word_questions(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """How often each word of a slice occurs there in texts that teach, by shard."""
    for batch in batches:
        columns = [numbers(batch.column(c), k) for c, k in (("words", np.uint64), ("tokens", np.int32), ("sizes", np.int32), ("teaches", bool))]
        for name, words, tokens, sizes, teaches in zip(batch.column("slice").to_pylist(), *columns, strict=True):
            counts = np.bincount(tokens[np.repeat(teaches, sizes)], minlength=len(words)).astype(np.int32)
            ends = np.searchsorted(shard_of(words, shards), np.arange(shards + 1))
            own = np.flatnonzero(np.diff(ends))
            ends = np.append(ends[own], ends[-1])
            yield pa.RecordBatch.from_pydict({"slice": np.full(len(own), name), "shard": own.astype(np.int32),
                                              "words": cut(words, ends), "counts": cut(counts, ends)})


def answers(table: pa.Table, found: np.ndarray, column: str, width: int) -> pa.Table:
    """One answer per question, with a number for each ``width`` bytes of ``column``."""
    ends = np.cumsum(pc.binary_length(table.column(column)).to_numpy(), dtype=np.int64) // width
    return pa.table({"slice": table.column("slice"), "shard": table.column("shard"), "answer": cut(found, np.append(0, ends))})


def count_words(table: pa.Table, most: float) -> pa.Table:
    """Answer with the counts over all slices. The first answer also has the shard's own totals, and its words that
    occur more than ``most`` times."""
    distinct, which = np.unique(joined(table.column("words"), np.uint64), return_inverse=True)
    total = np.bincount(which, joined(table.column("counts"), np.int32), minlength=len(distinct)).astype(np.int64)
    rest = [None] * (len(table) - 1)
    own = {"known": int(np.count_nonzero(total)), "tokens": int(total.sum()), "frequent": distinct[total > most].tobytes()}
    out = answers(table, total[which], "words", 8)
    for name, kind in (("known", pa.int64()), ("tokens", pa.int64()), ("frequent", pa.binary())):
        out = out.append_column(name, pa.array([own[name], *rest], kind))
    return out


@dataclass
class Pairs:
    """The distinct word pairs of a slice in the order of their shards, and which one each token ends."""
    first: np.ndarray
    second: np.ndarray
    ends: np.ndarray
    of_token: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, shards: int, frequent: np.ndarray) -> Pairs:
        before = np.roll(tokens, 1)
        before[np.cumsum(sizes) - sizes] = np.searchsorted(words, END)
        distinct, of_token = np.unique(before.astype(np.int64) * len(words) + tokens, return_inverse=True)
        first, second = np.divmod(distinct, len(words))
        key = words[first]
        spread = np.isin(words, frequent)[first]
        key[spread] = mix(key[spread] ^ mix(words[second[spread]]))
        shard = shard_of(key, shards)
        order = np.argsort(shard, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return cls(first[order], second[order], np.searchsorted(shard[order], np.arange(shards + 1)), place[of_token])


def slice_rows(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    kinds = {"words": np.uint64, "tokens": np.int32, "sizes": np.int32, "teaches": bool}
    return zip(*(numbers(table.column(c), k) for c, k in kinds.items()), strict=True)


def pair_questions(batches: Iterator[pa.RecordBatch], shards: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of a slice by shard: first words with their numbers of pairs; of each pair, half of the
    second word's hash, and how often texts that teach have it."""
    for batch in batches:
        for name, (words, tokens, sizes, teaches) in zip(batch.column("slice").to_pylist(), slice_rows(batch), strict=True):
            pairs = Pairs.of(words, tokens, sizes, shards, frequent)
            taught = np.bincount(pairs.of_token[np.repeat(teaches, sizes)], minlength=len(pairs.first)).astype(np.int32)
            own = np.flatnonzero(np.diff(pairs.ends))
            ends = np.append(pairs.ends[own], pairs.ends[-1])
            begins = np.append(True, pairs.first[1:] != pairs.first[:-1])
            begins[ends[:-1]] = True
            heads = np.flatnonzero(begins)
            head_ends = np.searchsorted(heads, ends)
            yield pa.RecordBatch.from_pydict({
                "slice": np.full(len(own), name), "shard": own.astype(np.int32), "firsts": cut(words[pairs.first[heads]], head_ends),
                "sizes": cut(np.diff(np.append(heads, len(begins))).astype(np.int32), head_ends),
                "seconds": cut(words[pairs.second].astype(np.uint32), ends), "taught": cut(taught, ends)})


def count_pairs(table: pa.Table) -> pa.Table:
    """Build the shard's trie from the pairs that the slices have seen in training texts, and answer with the
    count of every pair."""
    firsts, sizes, seconds, taught = (joined(table.column(c), k) for c, k in (
        ("firsts", np.uint64), ("sizes", np.int32), ("seconds", np.uint32), ("taught", np.int32)))
    heads, rank = np.unique(firsts, return_inverse=True)
    seen = taught > 0
    pair, which = np.unique((np.repeat(rank, sizes) << 32 | seconds)[seen], return_inverse=True)
    counts = np.bincount(which, taught[seen], minlength=len(pair)).astype(np.int32)
    trie = Trie(heads, Monotone(np.searchsorted(pair, np.arange(len(heads) + 1) << 32)), pair.astype(np.uint32), counts)
    del rank, seen, pair, which, taught
    ends, found = np.append(0, np.cumsum(sizes)), np.empty(len(seconds), np.int32)
    for at in range(0, len(firsts), LOOK_UP):
        own = slice(ends[at], ends[min(at + LOOK_UP, len(firsts))])
        found[own] = trie.look_up(firsts[at:at + LOOK_UP], sizes[at:at + LOOK_UP], seconds[own])
    return answers(table, found, "seconds", 4)


def text_sums(own: pa.Table, told: pa.Table, shards: int, frequent: np.ndarray, total: int, known: int) -> pa.Table:
    """Score each text of a slice by the answers: counts of words, then counts of pairs."""
    told = told.sort_by("shard")
    of_words = pc.less(told.column("shard"), shards)
    counts = joined(told.filter(of_words).column("answer"), np.int64)
    together = joined(told.filter(pc.invert(of_words)).column("answer"), np.int32)
    (words, tokens, sizes, _), = slice_rows(own)
    pairs = Pairs.of(words, tokens, sizes, shards, frequent)
    alone, before = packed((counts + 1) / (total + known + 1)), counts[pairs.first] + PRIOR
    unseen = np.minimum(packed(PRIOR / before).astype(np.int64) + alone[pairs.second], 65535)
    scores = np.where(together > 0, packed((together + PRIOR * (10 ** unpacked(alone))[pairs.second]) / before), unseen)
    starts = np.cumsum(sizes) - sizes
    add = lambda values: np.add.reduceat(values, starts)
    return pa.table({"doc_id": own.column("ids").combine_chunks().flatten(), "n_tokens": sizes.astype(np.int64),
                     "n_known": add((counts > 0).astype(np.int64)[tokens]), "log_counts": add(np.log10(counts + 1.0)[tokens]),
                     "score": add(unpacked(scores)[pairs.of_token])})


def score_texts(docs: DataFrame, teaches: Column) -> DataFrame:
    """``docs(doc_id, text)`` -> per row ``doc_id``, ``n_tokens`` (words and the end mark), ``n_known`` (those that
    occur in training texts), ``train_tokens``, ``base_score`` (log10 probability from word counts alone) and
    ``score`` (from word pairs). Rows where ``teaches`` holds are the training texts.

    A NULL text reads as an empty one; a NULL ``teaches`` counts as false. Repeated rows teach and are returned
    as often as they occur. An empty table gives no rows. Other columns are ignored."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    slices = f"slice long, ids array<{kind}>, sizes binary, teaches binary, words binary, tokens binary"
    homes = materialize(docs.select("doc_id", "text", teaches.alias("teaches")).mapInArrow(slices_of, slices))
    n_tokens = (homes.agg(F.sum(F.octet_length("tokens"))).first()[0] or 0) // 4
    shards = 1 + n_tokens // SHARD_TOKENS
    counted = materialize(homes.mapInArrow(lambda b: word_questions(b, shards), "slice long, shard int, words binary, counts binary")
                          .groupBy("shard").applyInArrow(lambda t: count_words(t, n_tokens / shards), f"{ANSWER_TYPE}, known long, tokens long, frequent binary"))
    known, total = (n or 0 for n in counted.agg(F.sum("known"), F.sum("tokens")).first())
    # Words that fill more than an even share of the shards: fewer than there are shards.
    frequent = np.frombuffer(b"".join(r[0] for r in counted.select("frequent").where(F.octet_length("frequent") > 0).collect()), np.uint64)
    paired = materialize(homes.mapInArrow(lambda b: pair_questions(b, shards, frequent), (
        "slice long, shard int, firsts binary, sizes binary, seconds binary, taught binary"))
        .groupBy("shard").applyInArrow(count_pairs, ANSWER_TYPE))
    told = counted.select("slice", "shard", "answer").union(paired.select("slice", F.col("shard") + shards, "answer"))
    result = f"doc_id {kind}, n_tokens long, n_known long, log_counts double, score double"
    sums = homes.groupBy("slice").cogroup(told.groupBy("slice")).applyInArrow(
        lambda own, told: text_sums(own, told, shards, frequent, total, known), result)
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(total + known + 1)))).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The score of every document. A fixed seventh of them, by a checksum of the id, is held out from
    training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
