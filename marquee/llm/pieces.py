"""Encode texts with a SentencePiece model, and decode them, encoding each distinct word of a few slices once.

A text is marked (a mark replaces each space and starts the text) and cut where no piece of the
model can reach across, in front of the marks. The distinct marked words of some slices of texts are
sorted, which lays them out as a trie: neighbours share their common prefix. Every prefix has one
forward state, worked out once for all words that begin with it. Words of usual length are walked
together, one character further at a time; the few longer ones one after another, depth-first.

For a unigram model a state holds the best score of the prefix and its last piece, as in Viterbi's
algorithm. A BPE model applies merges by rank instead of adding up scores. The encoding of a prefix
still ends in exactly one piece that may follow the encoding of what is before it: two pieces may
stand side by side if merging their joint text gives these two again. So one state per prefix is
enough there too, and the result equals the merges' own.

Each task works on its own texts; only the piece table is sent to the tasks, and its size is the
model's. Characters without a piece become byte pieces, or the unknown piece if there are none.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.batches import text_slices

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 1_000_000
SLICES = 8  # whose distinct words are encoded at once; a task holds no more of them, however large its batches are
TOGETHER = 50_000  # words that are walked at once
USUAL = 32  # characters; longer words are encoded one by one
KEPT = 1_000_000  # intermediate results that a task keeps for its next slice; it starts anew beyond them


class Joints:
    """Which pieces may stand side by side in a BPE model, for many couples at once.

    While a piece is merged from its characters, the part at its edge grows in a few steps. Two neighbours
    stay apart unless, at some moment, the parts at their common edge form a piece that is merged before
    anything else in both. ``right`` and ``left`` hold the parts at either edge of each symbol (a piece, or a
    character of one) with three scores: the lowest merge up to its creation, the lowest up to its
    replacement, and the lowest between the two."""

    def __init__(self, scores: dict[str, float]):
        self.symbols = {s: i for i, s in enumerate(dict.fromkeys(chain(scores, *scores)))}
        self.size = len(self.symbols)
        self.whole, rights, lefts = np.ones(self.size, bool), [], []
        for i, s in enumerate(self.symbols):
            parts, low, logs = list(s), np.inf, ([], [])
            edges = [[parts[-1], low, np.inf], [parts[0], low, np.inf]]  # part, lowest before it, lowest since
            while (at := best_merge(parts, scores)) >= 0:
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                score = scores[parts[at]]
                low = min(low, score)
                for edge, log, now in zip(edges, logs, (parts[-1], parts[0]), strict=True):
                    edge[2] = min(edge[2], score)
                    if now != edge[0]:
                        log.append((self.symbols[edge[0]], edge[1], low, edge[2]))
                        edge[:] = now, low, np.inf
            self.whole[i] = len(parts) == 1
            for edge, log, out in zip(edges, logs, (rights, lefts), strict=True):
                out.append([*log, (self.symbols[edge[0]], edge[1], -np.inf, -np.inf)])
        self.right, self.left = self.flat(rights), self.flat(lefts)
        couples = sorted((self.symbols[p[:k]] * self.size + self.symbols[p[k:]], score) for p, score in scores.items()
                         for k in range(1, len(p)) if p[:k] in self.symbols and p[k:] in self.symbols)
        self.couples, self.merged = np.array([c for c, _ in couples] or [-1]), np.array([s for _, s in couples] or [0.0])

    @staticmethod
    def flat(logs: list[list[tuple]]) -> tuple[np.ndarray, ...]:
        """Where each symbol's parts begin, then the parts and their three scores."""
        begin = np.cumsum([0, *map(len, logs)])[:-1]
        return begin, *(np.array(c) for c in zip(*chain.from_iterable(logs), strict=True))

    def fit(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each ``second`` may follow its ``first``. Numbers from ``size`` on stand for the start of a
        word and for characters that are in no piece."""
        out = np.ones(len(first), bool)
        known = second < self.size
        out[known] = self.whole[second[known]]
        at = np.flatnonzero(known & out & (first < self.size))
        (begin_x, part_x, made_x, gone_x, low_x), (begin_y, part_y, made_y, gone_y, low_y) = self.right, self.left
        x, y = begin_x[first[at]], begin_y[second[at]]
        while len(at):
            couple = part_x[x] * self.size + part_y[y]
            place = np.minimum(np.searchsorted(self.couples, couple), len(self.couples) - 1)
            score = self.merged[place]
            # Of equal merges the leftmost comes first: one in x, then the one across, then one in y.
            joined = (self.couples[place] == couple) & (score > low_x[x]) & (score >= low_y[y])
            out[at[joined]] = False
            on = ~joined & ((gone_x[x] > -np.inf) | (gone_y[y] > -np.inf))
            at, x, y = at[on], x[on], y[on]
            x_first = gone_x[x] >= gone_y[y]
            x, y = x + x_first, y + ~x_first
        return out


@dataclass
class PieceTable:
    """What encoding needs of a model: ids and scores of the pieces, and of the byte pieces."""
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown: int
    merges: bool
    texts: list[bytes]
    fits: dict[str, dict[str, bool]] = field(default_factory=dict)
    steps: dict[str, tuple] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.starts = {p[:k] for p in self.ids for k in range(1, len(p) + 1)}
        self.worst = min(self.scores.values(), default=0.0) - 10

        self.joints = Joints(self.scores) if self.merges else None
        self.walk = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"fits": {}, "steps": {}, "walk": None}

    def ids_of(self, piece: str) -> tuple[int, ...]:
        """The id of a piece; of its bytes, or of the unknown piece, for a character without one."""
        found = self.ids.get(piece)
        if found is not None:
            return (found,)
        return tuple(self.byte_ids[b] for b in piece.encode("utf-8", "replace")) if self.byte_ids else (self.unknown,)


def read_model(path: str) -> PieceTable:
    """Read a BPE or unigram model that adds a leading mark and leaves the text as it is otherwise."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    norm = model.normalizer_spec
    if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
        raise ValueError("only models with identity normalization and a leading mark are supported")
    if model.trainer_spec.model_type not in (1, 2):
        raise ValueError("only unigram (1) and BPE (2) models are supported")
    kinds = type(model.pieces[0])
    plain = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
    byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
    texts = [bytes([int(p.piece[3:-1], 16)]) if p.type == kinds.BYTE else
             b"" if p.type == kinds.CONTROL else p.piece.encode() for p in model.pieces]
    return PieceTable(plain, {p: model.pieces[i].score for p, i in plain.items()}, byte_ids,
                      next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN),
                      model.trainer_spec.model_type == 2, texts)


def word_pattern(table: PieceTable) -> re.Pattern:
    """Words that no piece reaches across: marks and what follows them; line ends stand alone."""
    if any(MARK in p.lstrip(MARK) for p in table.ids):
        return re.compile("(?s).+")
    line_end = "" if any("\n" in p and len(p) > 1 for p in table.ids) else "\n"
    return re.compile(f"{MARK}*[^{MARK}{line_end}]+|{MARK}+" + (f"|{line_end}" if line_end else ""))


def best_merge(parts: list[str], scores: dict[str, float]) -> int:
    """The first of the neighbours whose joint piece has the best score; -1 if none is a piece."""
    best, at = None, -1
    for i in range(len(parts) - 1):
        score = scores.get(parts[i] + parts[i + 1])
        if score is not None and (best is None or score > best):
            best, at = score, i
    return at


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """Merge the neighbours with the best score, leftmost first, until none is a piece."""
    parts = list(text)
    while (at := best_merge(parts, scores)) >= 0:
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


def step(table: PieceTable, seen: str) -> tuple[str, list[tuple[str, int, float, dict[str, bool]]]]:
    """``seen`` is the part of the text that a piece could still grow from, and the next character.
    Returns what a piece can grow from now, and the pieces that end here, longest first, each with
    its length, score and a memory of the pieces it fits behind. A character that is no piece counts
    as one with the worst score."""
    char = seen[-1]
    while seen and seen not in table.starts:
        seen = seen[1:]
    ends = [p for p in (seen[k:] for k in range(len(seen))) if p in table.scores]
    if char not in table.scores:
        ends.append(char)
    return seen, [(p, len(p), table.scores.get(p, table.worst), table.fits.setdefault(p, {})) for p in ends]


def encode_words(table: PieceTable, words: list[str]) -> dict[str, tuple[int, ...]]:
    """Encode sorted distinct words depth-first. The stacks hold, for each prefix, its last piece,
    what a piece can grow from, and (unigram models only) its best score."""
    steps, scores, out = table.steps, table.scores, {}
    lasts, grown, totals = [""], [""], [0.0]
    before = ""
    for word in words:
        shared = min(len(before), len(word))
        while before[:shared] != word[:shared]:
            shared -= 1
        del lasts[shared + 1:], grown[shared + 1:], totals[shared + 1:]
        for char in word[shared:]:
            seen = grown[-1] + char
            found = steps.get(seen)
            if found is None:
                found = steps[seen] = step(table, seen)
            grown.append(found[0])
            if table.merges:
                for piece, size, _, fits in found[1]:
                    last = lasts[-size]
                    fit = fits.get(last)
                    if fit is None:
                        fit = fits[last] = merged(last + piece, scores) == ([last, piece] if last else [piece])
                    if fit:
                        lasts.append(piece)
                        break
            else:
                total, piece = max((totals[-size] + score, piece) for piece, size, score, _ in found[1])
                totals.append(total)
                lasts.append(piece)
        path, end = [], len(word)
        while end:
            path.append(lasts[end])
            end -= len(lasts[end])
        path.reverse()
        out[word] = tuple(chain.from_iterable([table.ids_of(p) for p in path]))
        before = word
    return out


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Walk:
    """What one more character leads to, numbered, for all steps that a task has seen so far. A step is a state
    (what a piece can still grow from) and a character; it gives the next state and the pieces that end
    there, longest first."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.numbers = dict(table.joints.symbols) if table.merges else {p: i for i, p in enumerate(table.scores)}
        self.start = len(self.numbers)  # stands for the beginning of a word
        self.names = [*self.numbers, ""]
        self.states, self.grown, self.rows = {"": 0}, [""], {}
        self.columns = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        self.fresh = [], [], []  # of the steps that are not in the columns yet: next state, end of the pieces, pieces
        self.end = 0

    def add(self, code: int) -> int:
        seen, found = step(self.table, self.grown[code >> 21] + chr(code & 0x1FFFFF))
        if seen not in self.states:
            self.states[seen] = len(self.grown)
            self.grown.append(seen)
        for piece, size, score, _ in found:
            if piece not in self.numbers:
                self.numbers[piece] = len(self.names)
                self.names.append(piece)
            self.fresh[2].append((self.numbers[piece], size, score))
        self.end += len(found)
        self.fresh[0].append(self.states[seen])
        self.fresh[1].append(self.end)
        self.rows[code] = len(self.rows)
        return self.rows[code]

    def take(self, state: np.ndarray, char: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """The next state of each, and where its pieces begin and end in the columns that follow."""
        codes, which = np.unique(state << 21 | char, return_inverse=True)
        known = self.rows.get
        rows = np.array([self.add(c) if (row := known(c)) is None else row for c in codes.tolist()])[which]
        if self.fresh[0]:
            new = *self.fresh[:2], *zip(*self.fresh[2], strict=True)
            self.columns = [np.append(c, np.array(x, c.dtype)) for c, x in zip(self.columns, new, strict=True)]
            self.fresh = [], [], []
        after, end, *pieces = self.columns
        return after[rows], np.where(rows > 0, end[rows - 1], 0), end[rows], pieces


def encode_together(table: PieceTable, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of sorted distinct words of up to ``USUAL`` characters, one after another, and how many each has."""
    if table.walk is None or len(table.walk.rows) > KEPT:
        table.walk = Walk(table)
    walk, n, sizes = table.walk, len(words), np.fromiter(map(len, words), np.int64, len(words))
    chars = np.array(words, f"U{USUAL}").view(np.uint32).reshape(n, USUAL)
    shared = np.zeros(n, np.int64)  # characters that a word has in common with the one before it
    same = chars[1:] == chars[:-1]
    shared[1:] = np.minimum(np.where(same.all(1), USUAL, same.argmin(1)), np.minimum(sizes[1:], sizes[:-1]))
    state, every, longest = np.zeros(n, np.int64), np.arange(n), int(sizes.max())
    lasts, totals = np.full((longest + 1, n), walk.start, np.int32), np.zeros((1 if table.merges else longest + 1, n))
    for depth in range(1, longest + 1):
        new = np.flatnonzero((shared < depth) & (sizes >= depth))
        after, at, end, (pieces, lengths, scores) = walk.take(state[new], chars[new, depth - 1])
        last, total, own = lasts[depth], totals[0 if table.merges else depth], new
        total[new] = 0 if table.merges else -np.inf
        while len(own):
            piece, before = pieces[at], depth - lengths[at]
            if table.merges:
                good = table.joints.fit(lasts[before, own], piece)
            else:
                reached = totals[before, own] + scores[at]
                good = reached > total[own]
                total[own[good]] = reached[good]
            last[own[good]] = piece[good]
            on = at + 1 < end
            if table.merges:
                on &= ~good
            own, at, end = own[on], at[on] + 1, end[on]
        owner = np.maximum.accumulate(np.where(shared < depth, every, 0))  # the first word with this prefix
        lasts[depth] = last[owner]
        if not table.merges:
            totals[depth] = total[owner]
        state[new] = after
        state = state[owner]
    length = np.fromiter(map(len, walk.names), np.int64, len(walk.names))
    paths, at, left = [], every, sizes.copy()
    while len(at := at[left[at] > 0]):
        paths.append((at, lasts[left[at], at]))
        left[at] -= length[paths[-1][1]]
    count = np.bincount(np.concatenate([a for a, _ in paths]), minlength=n)
    path, end = np.empty(count.sum(), np.int64), np.cumsum(count) - 1
    for back, (at, piece) in enumerate(paths):
        path[end[at] - back] = piece
    out = [table.ids_of(name) for name in walk.names]
    width = np.fromiter(map(len, out), np.int64, len(out))
    flat = np.fromiter(chain.from_iterable(out), np.int32, width.sum())
    return (flat[ragged((np.cumsum(width) - width)[path], width[path])],
            np.bincount(np.repeat(every, count), width[path], minlength=n).astype(np.int64))


def encode_distinct(table: PieceTable, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of distinct words, and where those of each word begin and how many they are."""
    order = pc.array_sort_indices(words)
    is_long = pc.greater(pc.utf8_length(words.take(order)), USUAL)
    usual, long = order.filter(pc.invert(is_long)), order.filter(is_long)
    parts, counts = [np.empty(0, np.int32)], np.zeros(len(words), np.int64)
    for at in range(0, len(usual), TOGETHER):
        own = usual[at:at + TOGETHER]
        ids, counts[own] = encode_together(table, words.take(own).to_numpy(zero_copy_only=False).tolist())
        parts.append(ids)
    if len(long):
        if sum(map(len, table.fits.values())) > KEPT:
            table.fits, table.steps = {}, {}
        found = [*encode_words(table, words.take(long).to_pylist()).values()]
        counts[long] = [*map(len, found)]
        parts.append(np.fromiter(chain.from_iterable(found), np.int32))
    order = np.concatenate([usual, long])
    starts = np.zeros(len(words), np.int64)
    starts[order] = np.cumsum(counts[order]) - counts[order]
    return np.concatenate(parts), starts, counts


def encoded_slices(texts: pa.Array, table: PieceTable) -> Iterator[pa.Array]:
    """Ids of each text, in slices; NULL stays NULL, an empty text has none."""
    find = word_pattern(table).findall
    slices, at = text_slices(texts, SLICE_BYTES), 0
    while at < len(texts):
        words, tokens = [pa.array([], pa.large_string())], []
        for batch in islice(slices, SLICES):
            split = [find(MARK + t.replace(" ", MARK)) if t else () for t in batch]
            own = pa.array([*chain.from_iterable(split)], pa.large_string()).dictionary_encode()
            tokens.append((sum(map(len, words)), own.indices.to_numpy(zero_copy_only=False), np.cumsum([0, *map(len, split)])))
            words.append(own.dictionary)
        distinct = pa.concat_arrays(words).dictionary_encode()  # those of all these slices, which have many in common
        number = distinct.indices.to_numpy(zero_copy_only=False)
        flat, starts, counts = encode_distinct(table, distinct.dictionary)
        for first, own, ends in tokens:
            which = number[first + own]
            offsets = np.append(0, np.cumsum(counts[which]))[ends]
            own = texts.slice(at, len(offsets) - 1)
            at += len(own)
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat[ragged(starts[which], counts[which])]), mask=own.is_null())


def decode_ids(ids: pa.Array, table: PieceTable) -> pa.Array:
    """The text of each list of ids, without the leading mark. Broken byte sequences become the
    replacement character; a NULL id inside a list is skipped."""
    mark, texts, out = MARK.encode(), table.texts, []
    for row in ids:
        if not row.is_valid:
            out.append(None)
            continue
        raw = b"".join([texts[i] for i in row.values.drop_null().to_numpy(zero_copy_only=False).tolist()])
        out.append(raw.replace(mark, b" ").removeprefix(b" ").decode("utf-8", "replace"))
    return pa.array(out, pa.string())


def encode(text: Column | str, table: PieceTable) -> Column:
    """Column of piece ids for a text column."""
    def pieces_of(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded_slices(texts, table)])
    return F.arrow_udf(pieces_of, T.ArrayType(T.IntegerType()))(text)


def decode(ids: Column | str, table: PieceTable) -> Column:
    """Column of texts for a column of piece ids."""
    def text_of(rows: pa.Array) -> pa.Array:
        return decode_ids(rows, table)
    return F.arrow_udf(text_of, T.StringType())(ids)


def tokenize_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id``, ``tokens``, ``n_tokens`` and ``restored``, whether the
    decoded tokens give the text back. A NULL text has NULL in all three. ``model`` is a file on the
    machine that plans the job, by default in the folder that TOKENIZER_DIR names."""
    table = read_model(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for tokens in encoded_slices(batch.column("text"), table):  # results leave the task slice by slice
                own = batch.slice(at, len(tokens))
                at += len(tokens)
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), tokens, pc.list_value_length(tokens),
                                                  pc.equal(decode_ids(tokens, table), own.column("text").cast(pa.string()))],
                                                 ["doc_id", "tokens", "n_tokens", "restored"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {kind}, tokens array<int>, n_tokens int, restored boolean")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return tokenize_documents(spark.read.parquet(f"{tables}/documents.parquet"))
