"""Remove byte strings that occur earlier in the corpus, as a suffix array would find them.

Two places hold the same string of ``length`` bytes if their suffixes are neighbours, and agree that
far, in the sorted order of all suffixes. Sorting them all would move many times the input, so only a
cover of sampled names is sorted. The name of a string is the smallest hash among its parts of 32
bytes. Equal strings have equal names wherever they are, and neighbouring strings mostly share one.

A run of neighbouring strings with one name is a context. Names are brought together across the
corpus, and contexts are compared under each name. Copies of a context, other than the first, are
repeats as a whole. Only where one name has several contexts, at the ends of repeated passages, are
single strings compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.shingles import mix, powers
from marquee.llm.words import free_name
from marquee.sources.sinks import discard, materialize

LENGTH = 100
NAME_BYTES = 32
NAMES = LENGTH - NAME_BYTES + 1  # in a string
LANE_CONTEXTS = 20_000  # contexts of one name that a task compares by itself
BASE = 0xD1342543DE82EF95
NUMBERS = np.random.default_rng(2).integers(0, 2**63, 256, np.uint64)


class Hashes:
    """Hashes of any part of a text, from running sums of its bytes' numbers."""
    up, down = powers(BASE, 1 << 16), powers(pow(BASE, -1, 2**64), 1 << 16)

    def __init__(self, raw: np.ndarray) -> None:
        if len(raw) > len(Hashes.up):
            Hashes.up, Hashes.down = powers(BASE, 2 * len(raw)), powers(pow(BASE, -1, 2**64), 2 * len(raw))
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(NUMBERS[raw] * self.up[:len(raw)], dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - width + span], values[width - span:])


def contexts(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names, context hashes, and the first and last string (by its start) of each context. A run whose
    name comes from several places may repeat itself, so each of its strings is a context."""
    hashes, at = Hashes(raw), np.arange(len(raw) - NAME_BYTES + 1)
    parts = hashes.of(at, at + NAME_BYTES)
    names = lowest(parts, NAMES)
    low = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    high = np.append(low[1:], len(names)) - 1
    inside = np.lib.stride_tricks.sliding_window_view(parts, NAMES)
    several = low + inside[low].argmin(1) != high + NAMES - 1 - inside[high, ::-1].argmin(1)
    single = np.flatnonzero(np.repeat(several, high - low + 1))
    low, high = np.concatenate([low[~several], single]), np.concatenate([high[~several], single])
    return names[low], hashes.of(low, high + LENGTH), low, high


def joined(owner: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans with those that touch in one text made one."""
    order = np.lexsort((low, owner))
    owner, low, high = owner[order], low[order], high[order]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (low[1:] != high[:-1] + 1)])[:len(low)])
    return owner[new], low[new], high[np.append(new[1:], len(low))[:len(new)] - 1]


def named_contexts(docs: DataFrame) -> DataFrame:
    """``(name, context, doc_id, low, high, again)``. Within a batch of rows, only the first copy of a
    context goes by its name; the others are known as repeats, joined, and get names of their own, which
    spreads a passage that very many documents share."""
    def name(batches):
        for batch in batches:
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                if len(raw) >= LENGTH:
                    names, marks, low, high = contexts(raw)
                    found.append((names, marks, np.full(len(names), doc), low, high))
            if found:
                names, marks, owner, low, high = (np.concatenate(c) for c in zip(*found, strict=True))
                order = np.lexsort((low, owner, marks))
                names, marks, owner, low, high = (c[order] for c in (names, marks, owner, low, high))
                head = np.maximum.accumulate(np.where(np.concatenate([[True], marks[1:] != marks[:-1]]), np.arange(len(marks)), 0))
                again = (owner != owner[head]) | (low != low[head])
                known = joined(owner[again], low[again], high[again])
                names, marks, owner, low, high = (c[~again] for c in (names, marks, owner, low, high))
                own = mix(known[0].astype(np.uint64) * np.uint64(BASE) + known[1].astype(np.uint64))
                names, marks = np.concatenate([names, own]), np.concatenate([marks, own])
                owner, low, high = (np.concatenate(c) for c in zip((owner, low, high), known, strict=True))
                # Neighbours in a text side by side: ids and places then take little room in the shuffle.
                again = np.arange(len(names)) >= len(names) - len(own)
                order = np.lexsort((low, owner))
                names, marks, owner, low, high, again = (c[order] for c in (names, marks, owner, low, high, again))
                yield pa.RecordBatch.from_pydict({
                    "name": names.view(np.int64), "context": marks.view(np.int64), "doc_id": owner, "low": low.astype(np.int32),
                    "high": high.astype(np.int32), "again": again})
    return docs.select("doc_id", "text").mapInArrow(name, "name long, context long, doc_id long, low int, high int, again boolean")


def compare_strings(texts: DataFrame) -> DataFrame:
    """``(doc_id, low, high)`` of the strings that an earlier context of the same name holds too.
    ``texts(doc_id, text, spans)`` lists the contexts to compare. The contexts of a name stream past the
    strings seen so far; under a common name, strings are dealt to several lanes by their hash."""
    def cut_out(batches):
        for batch in batches:
            for doc, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                raw = text.as_py().encode()
                yield pa.RecordBatch.from_pydict({
                    "name": [s["name"] for s in spans], "lanes": [s["lanes"] for s in spans], "doc_id": [doc] * len(spans),
                    "low": [s["low"] for s in spans], "part": [raw[s["low"]:s["high"] + LENGTH] for s in spans]})

    def compare(batches):
        at, seen = None, set()
        for batch in batches:
            found = []
            for name, lane, lanes, doc, low, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != (name, lane):
                    at, seen = (name, lane), set()
                starts = np.arange(len(part) - LENGTH + 1)
                strings = Hashes(np.frombuffer(part, np.uint8)).of(starts, starts + LENGTH)
                if lanes > 1:
                    starts = starts[strings % np.uint64(lanes) == lane]
                    strings = strings[starts]
                for start, string in zip(starts.tolist(), strings.tolist(), strict=True):
                    if string in seen:
                        found.append((doc, low + start))
                    seen.add(string)
            if found:
                doc, low = np.array(found).T
                yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "low", "high"), joined(doc, low, low), strict=True)))
    parts = texts.select("doc_id", "text", "spans").mapInArrow(cut_out, "name long, lanes long, doc_id long, low long, part binary")
    return (parts.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1))).repartition("name", "lane")
            .sortWithinPartitions("name", "lane", "doc_id", "low").select("name", "lane", "lanes", "doc_id", "low", "part")
            .mapInArrow(compare, "doc_id long, low long, high long"))


def find_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` with the starts, from ``low`` to ``high``, of all strings that also start
    earlier: in a document with a smaller id, or before in the same one. They are stored, so that nothing
    that the search shuffled is left on disk when the texts are cut."""
    place = F.struct("doc_id", "low")
    by_name, by_context = Window.partitionBy("name"), Window.partitionBy("name", "context")
    marked = materialize(
        named_contexts(docs).withColumn("first", F.min(place).over(by_context))
        .withColumn("several", F.min("context").over(by_name) != F.max("context").over(by_name))
        .withColumn("lanes", F.floor(F.count(F.lit(1)).over(by_name) / LANE_CONTEXTS) + 1)
        .withColumn("again", F.col("again") | (place != F.col("first"))).where("again OR several")
        .select("name", "lanes", "doc_id", "low", "high", "again"))
    open_ = marked.where("NOT again").groupBy("doc_id").agg(F.collect_list(F.struct("name", "lanes", "low", "high")).alias("spans"))
    single = compare_strings(docs.where("doc_id IS NOT NULL").select("doc_id", "text").join(open_, "doc_id"))
    found = materialize(
        marked.where("again").select("doc_id", "low", "high").union(single)
        .groupBy("doc_id").agg(F.collect_list(F.struct(F.col("low").cast("int"), F.col("high").cast("int"))).alias("spans")))
    discard(marked)
    return found


def cut_repeats(docs: DataFrame, name: str, readable: bool = False) -> DataFrame:
    """Add the struct column ``name`` to ``docs(doc_id, text)``: ``kept``, the bytes that no repeated
    string covers, ``n_removed`` bytes and ``n_spans``, the number of gaps. What repeats is judged on
    the texts as they come in. A NULL text has no bytes. Rows repeated with one id are one document; rows without an id stay whole.
    With ``readable``, ``kept`` leaves out what is left of a character that a cut went through."""
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans, strict=True):
            if not found.is_valid:
                out.append((None, 0, 0))
                continue
            raw = (text.as_py() or "").encode()
            edges = np.zeros(len(raw) + 1, np.int64)
            low, high = (np.asarray(found.values.field(k)) for k in (0, 1))
            np.add.at(edges, low, 1)
            np.add.at(edges, high + LENGTH, -1)
            gone = np.cumsum(edges)[:-1] > 0
            spots = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            out.append((kept.decode("utf-8", "ignore").encode() if readable else kept, int(gone.sum()), spots))
        return pa.StructArray.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate((pa.binary(), pa.int64(), pa.int64()))],
                                          ["kept", "n_removed", "n_spans"])
    kind = "struct<kept:binary,n_removed:bigint,n_spans:bigint>"
    found = find_repeats(docs.select("doc_id", "text")).select("doc_id", F.col("spans").alias(name))
    whole = F.struct(F.coalesce("text", F.lit("")).cast("binary").alias("kept"), F.lit(0).cast("long").alias("n_removed"),
                     F.lit(0).cast("long").alias("n_spans"))
    # One join for texts with and without repeats, so that Spark moves them once. Only those with repeats go to Python.
    joined, repeated = docs.where("doc_id IS NOT NULL").join(found, "doc_id", "left"), F.col(name).isNotNull()
    # Filters on the result would otherwise run the function once more, in a Python process of its own.
    once = F.arrow_udf(cut, kind).asNondeterministic()
    done = joined.withColumn(name, F.when(repeated, once(F.when(repeated, F.col("text")), name)).otherwise(whole.cast(kind)))
    return done.unionByName(docs.where("doc_id IS NULL").withColumn(name, whole.cast(kind)))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated strings cut out of ``text``; what is left of a character that a cut
    went through is dropped as well. Documents that were repeats as a whole go."""
    name = free_name(docs, "cut")
    kept, removed = F.col(name)["kept"], F.col(name)["n_removed"]
    left = cut_repeats(docs, name, readable=True).where((removed == 0) | (removed < F.octet_length("text")))
    return (left.withColumn("text", F.when(removed > 0, kept.cast("string")).otherwise(F.col("text")))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


def repeat_report(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that occur earlier."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return cut_repeats(docs, "cut").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"))
