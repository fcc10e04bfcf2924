"""Exact Jaccard join of documents on their word shingles, with a token-group matrix.

Two documents link when the shared part of their shingle sets is large enough. No link is lost:

1. Copies collapse. From here on a node is a distinct shingle set, named by its hash.
2. Similar sets are gathered. For sets of one size class there is a bound on how many shingles a
   linked pair may differ in. The range of hashes is cut into a quarter more parts than that, so a
   linked pair agrees in many whole parts. A set that shares fewer parts with all other sets together
   has no link and leaves here, which spares most texts that only have a passage in common. The sets
   left are grouped by the smallest set that shares a part with them.
3. Groups go through the matrix. A group is dealt out in blocks, and a block stores which of its members
   hold a token. A set's overlap with the union of a block's tokens bounds its overlap with any member;
   only blocks where that suffices are opened, and then all members are counted at once.
4. This happens twice. First each set joins one group, that of most of its parts, and meets one block of it,
   which ties most near copies together at a cost that grows with their number only. Then the sets that share
   a part and are still apart meet in all blocks.

A task streams sets past one set or one block, so memory does not grow with a group. Links become
components, so copies and their pairs are never listed.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.shingles import mix, shingle_sets
from marquee.llm.words import free_name
from marquee.operators.graph import linked_components
from marquee.sources.sinks import discard, materialize

BLOCK_TOKENS = 1 << 16
BLOCKS_PER_TASK = 16
WORDS, PERCENT = 5, 80


def parts_per_class(percent: int, largest: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Lower bounds of the size classes up to ``largest``, and (parts, allowed difference) of each.
    A set's partners are in its own class or a neighbouring one."""
    lows, share = [1], Fraction(percent, 100)
    while lows[-1] <= largest:
        lows.append(max(lows[-1] + 1, -(-lows[-1] * share.denominator // share.numerator)))
    differ = [int((1 - share) * 2 * (high - 1) / (1 + share)) for high in lows[1:]]
    return np.array(lows), [(d + d // 4 + 1, d) for d in differ]


def part_keys(tokens: np.ndarray, lows: np.ndarray, parts: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of a sorted set, for its own size class and for the next larger one, and
    beside each how many of its class any partner shares at least. Empty parts count only where there
    are so many that they could be all that a linked pair agrees in; a partner may leave them out."""
    own = int(np.searchsorted(lows, len(tokens), "right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)])
    keys, needs = [], []
    for c in (own, own + 1):
        n, differ = parts[c]
        cuts = np.searchsorted(tokens, (np.arange(1, n, dtype=np.float64) * (2.0**64 / n)).astype(np.uint64))
        at = np.concatenate([[0], cuts, [len(tokens)]])
        filled = at[1:] > at[:-1]
        need = filled.sum() - differ
        use = filled if need > 0 else np.ones(n, bool)
        names = np.arange(n, dtype=np.uint64) + np.uint64(c << 32)
        keys.append(mix((sums[at[1:]] - sums[at[:-1]]) ^ mix(names))[use])
        needs.append(np.full(len(keys[-1]), max(need, 1), np.int32))
    return np.concatenate(keys), np.concatenate(needs)


def set_name(tokens: np.ndarray) -> int:
    return int(mix(np.array([np.sum(mix(tokens), dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0])


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, n_shingles, node)`` of each document."""
    def measure(texts: pa.Array) -> pa.Array:
        found = [(len(s), set_name(s)) for s in shingle_sets(texts, words)]
        return pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["n", "node"])
    return (docs.select("doc_id", F.arrow_udf(measure, "struct<n:bigint,node:bigint>")("text").alias("s"))
            .select("doc_id", F.col("s.n").alias("n_shingles"), "s.node"))


def keyed_sets(docs: DataFrame, words: int, percent: int, largest: int) -> DataFrame:
    """``(key, need, node)`` of all sets; copies within a batch of rows appear once."""
    def keys_of(batches):
        lows, parts = parts_per_class(percent, largest * 100 // percent + 2)
        for batch in batches:
            keys, needs, nodes, seen = [], [], [], set()
            for tokens in shingle_sets(batch.column(0), words):
                if len(tokens) and (node := set_name(tokens)) not in seen:
                    seen.add(node)
                    key, need = part_keys(tokens, lows, parts)
                    keys.append(key)
                    needs.append(need)
                    nodes.append(np.full(len(keys[-1]), node))
            if keys:
                yield pa.RecordBatch.from_pydict({
                    "key": np.concatenate(keys).view(np.int64), "need": np.concatenate(needs), "node": np.concatenate(nodes)})
    return docs.select("text").mapInArrow(keys_of, "key long, need int, node long")


def with_partners(keyed: DataFrame) -> DataFrame:
    """Rows of ``keyed(key, need, node)`` whose key several nodes have, once each, with the smallest of them as ``hub``."""
    same_key = Window.partitionBy("key")
    return (keyed.withColumn("hub", F.min("node").over(same_key)).withColumn("top", F.max("node").over(same_key))
            .where("hub <> top").select("key", "need", "node", "hub").distinct())


def token_arrays(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``(node, tokens, n)``, ``n`` being the number of tokens, for ``wanted(doc_id, node)``."""
    def tokens_of(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(texts, words)], pa.list_(pa.int64()))
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").dropDuplicates(["node"])
    return texts.select("node", F.arrow_udf(tokens_of, "array<bigint>")("text").alias("tokens")).withColumn("n", F.size("tokens"))


def in_blocks(members: DataFrame, arrays: DataFrame) -> DataFrame:
    """``members(grp, node, component)`` with ``blocks``, how many blocks of about ``BLOCK_TOKENS`` tokens the group fills."""
    sizes = (members.join(arrays.select("node", "n"), "node").groupBy("grp")
             .agg(F.least(F.ceil(F.sum("n") / BLOCK_TOKENS), F.count("n")).alias("blocks")))
    return members.join(sizes, "grp")


def spread(over: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), over)


def first_meeting(members: DataFrame) -> DataFrame:
    """Every member meets one block of its group: that of the smallest set. The block is repeated for large groups, so
    that several tasks share the members."""
    lanes = F.ceil(F.col("blocks") / BLOCKS_PER_TASK)
    stored = (spread("blocks") == 0) | (F.col("node") == F.col("grp"))
    lane = F.pmod(F.xxhash64("node", F.lit("lane")), lanes)
    at = F.when(stored, F.sequence(F.lit(0).cast("long"), lanes - 1)).otherwise(F.array(lane))
    return members.select("grp", F.explode(at).alias("block"), stored.alias("stored"), "node", "component")


def all_meetings(members: DataFrame) -> DataFrame:
    """Every member meets its own block and the later ones of its group."""
    own = spread("blocks")
    return (members.select("grp", own.alias("own"), F.explode(F.sequence(own, F.col("blocks") - 1)).alias("block"), "node", "component")
            .select("grp", "block", (F.col("own") == F.col("block")).alias("stored"), "node", "component"))


class TokenMatrix:
    """Which sets of a block hold each token."""

    def __init__(self, sets: list[tuple[int, np.ndarray]], percent: int) -> None:
        self.percent, self.sizes = percent, np.array([len(t) for _, t in sets])
        flat, owner = np.concatenate([t for _, t in sets]), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(flat, kind="stable")
        self.union, first = np.unique(flat[order], return_index=True)
        self.first, self.owner = np.append(first, len(flat)), owner[order]
        self.joined = np.array([c for c, _ in sets])  # one component's name for all that are tied so far

    def ties(self, component: int, tokens: np.ndarray) -> list[int]:
        """Components in the block that a set links to, less those that follow from earlier answers."""
        spot = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        spot = spot[self.union[spot] == tokens]
        if 100 * len(spot) < self.percent * len(tokens):
            return []  # not even with the union of all members
        spans = self.first[spot + 1] - self.first[spot]
        places = np.repeat(self.first[spot] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        shared = np.bincount(self.owner[places], minlength=len(self.sizes))
        linked = 100 * shared >= self.percent * (len(tokens) + self.sizes - shared)
        met = np.unique(self.joined[linked])
        if len(met) > 1:
            self.joined[np.isin(self.joined, met)] = met[0]
        return [other for other in met.tolist() if other != component]


def compare_in_blocks(meetings: DataFrame, arrays: DataFrame, percent: int) -> DataFrame:
    """The links found in ``meetings(grp, block, stored, node, component)``, as pairs of components ``(a, b)``. The sets
    stored in a block meet each other and all that are sent to it."""
    def stream(batches):
        at, held, matrix, found = None, [], None, set()

        def open_block():
            block = TokenMatrix(held, percent)
            found.update((c, other) for c, tokens in held for other in block.ties(c, tokens))
            return block
        for batch in batches:
            for grp, block, stored, comp, tokens in zip(*(batch.column(c).to_pylist() for c in range(4)), batch.column(4), strict=True):
                tokens = np.array(tokens.values)  # a copy, so that the batch can go
                if (grp, block) != at:
                    if held and matrix is None:
                        open_block()
                    at, held, matrix = (grp, block), [], None
                if stored:
                    held.append((comp, tokens))
                    continue
                matrix = matrix or (open_block() if held else None)
                if matrix:
                    found.update((comp, other) for other in matrix.ties(comp, tokens))
            yield as_links(found)
            found.clear()
        if held and matrix is None:
            open_block()
        yield as_links(found)
    return (meetings.join(arrays, "node").repartition("grp", "block").sortWithinPartitions("grp", "block", F.desc("stored"))
            .select("grp", "block", "stored", "component", "tokens").mapInArrow(stream, "a long, b long"))


def as_links(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    ends = list(pairs)
    return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in ends], pa.int64()), "b": pa.array([b for _, b in ends], pa.int64())})


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links lead to. Documents link when ``100 * |A and B| >= percent * |A or B|``.

    Words are compared with A to Z in lower case. A text with fewer than ``words`` words is one
    shingle; without any, or NULL, it is empty and links with nothing. Rows repeated with one id get a
    row each."""
    sets = materialize(document_sets(docs, words))
    largest = sets.agg(F.coalesce(F.max("n_shingles"), F.lit(0))).first()[0]
    common = materialize(with_partners(keyed_sets(docs, words, percent, largest)))
    enough = F.count(F.lit(1)).over(Window.partitionBy("node", "need")) >= F.col("need")
    shared = materialize(with_partners(common.withColumn("enough", enough).where("enough")))
    discard(common)
    hubs = shared.where("node <> hub").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("n"))
    pairs = materialize(hubs.groupBy("node").agg(F.max(F.struct("n", "hub")).alias("best")).select("node", F.col("best.hub").alias("hub")))
    # One document stands for each set that has to be compared.
    wanted = (shared.select("node").distinct()
              .join(sets.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "node"))
    arrays = materialize(token_arrays(docs, wanted, words))
    nearest = pairs.select(F.col("hub").alias("grp"), "node").union(pairs.select("hub", "hub").distinct())
    first = first_meeting(in_blocks(nearest.withColumn("component", F.col("node")), arrays))
    links = materialize(compare_in_blocks(first, arrays, percent))
    found = materialize(linked_components(links))

    # Parts shared by sets that are still apart, unless the two of them have been compared.
    known = (shared.join(found.withColumnRenamed("item", "node"), "node", "left")
             .join(pairs.select("node", F.col("hub").alias("met")), "node", "left")
             .select("key", "node", F.col("hub").alias("grp"), F.coalesce("component", "node").alias("component"),
                     F.coalesce(F.col("hub") == F.col("met"), F.lit(False)).alias("compared")))
    apart = (known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.count(F.lit(1)).alias("n"), F.max("compared").alias("compared"))
             .where("low <> high AND NOT (n = 2 AND compared)").select("key"))
    members = materialize(known.join(apart, "key").select("grp", "node", "component").distinct())
    more = materialize(compare_in_blocks(all_meetings(in_blocks(members, arrays)), arrays, percent))
    for staged in (shared, pairs, arrays, links, members):
        discard(staged)
    merged = materialize(linked_components(more)).select(F.col("item").alias("component"), F.col("component").alias("merged"))
    every = (found.withColumnRenamed("item", "node").join(merged, "component", "full")
             .select(F.coalesce("node", "component").alias("node"), F.coalesce("merged", "component").alias("component")))

    labelled = sets.join(every, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (labelled.join(smallest, "component")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without those that link to a kept one; of each component the smallest id stays.

    Rows that share an id are told apart by their texts. Rows without an id, and texts without words, all stay."""
    key, size, single = (free_name(docs, n) for n in ("key", "size", "single"))
    named = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text")))
    found = near_duplicates(named.where("doc_id IS NOT NULL").select(F.col(key).alias("doc_id"), "text"), words, percent)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias(key), F.col("n_shingles").alias(size)).distinct()
    # Copies of a kept row are one group; a row that links with nothing is a group of its own.
    group = F.when(F.col(size) > 0, F.lit(-1).cast("long")).otherwise(F.monotonically_increasing_id())
    return (named.join(kept, key, "left").where(F.col(size).isNotNull() | F.col("doc_id").isNull())
            .withColumn(single, group).dropDuplicates([key, single]).select(*(F.col(f"`{c}`") for c in docs.columns)))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of all documents that share nine in ten of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), words=3, percent=90)
