"""Exact search for the largest inner products.

Vectors are packed into blocks by descending length. Each block of queries first meets the longest
vectors, which gives every query a score that its results must reach, and then the other blocks in
order. A block is left out when even its longest vector is too short for any query. In an opened
block, vectors are rotated onto the singular vectors of the whole table, so that a few leading
coordinates hold most of each inner product; the rest is at most the product of the two remaining
lengths (Cauchy-Schwarz). Only pairs whose bound reaches the query's score are computed in full, in
whole numbers, so results are exact.

Queries and vectors meet block by block; a task holds one block of each and a query's best rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.sinks import materialize

BLOCK_ROWS = 2048
QUERY_ROWS = 1024
LANE_BLOCKS = 64  # blocks that one task takes for a block of queries
LEADING = 4  # one in so many coordinates is summed up before the bound is checked
BLOCK_TYPE = "norm double, ids array<long>, flat array<double>"


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``(id, v, norm)`` with components ``floor(scale * x)``. Rows whose vector is NULL or holds a
    NULL or non-finite component are left out; an empty vector is one of length 0."""
    x = F.transform(vector, lambda c: c.cast("double"))
    odd = F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull())
            .select(F.col(key).cast("long").alias("id"), x.alias("x")).where(~odd)
            .select("id", F.transform("x", lambda c: F.floor(c * scale).cast("double")).alias("v"))
            .withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, c: acc + c * c))))


def matrix(flat: list[pa.Array], width: int) -> np.ndarray:
    """Vectors of any length as rows, filled up with zeros."""
    out = np.zeros((len(flat), width))
    for i, v in enumerate(flat):
        out[i, :len(v)] = np.asarray(v)
    return out


def rotation(whole: DataFrame, width: int) -> np.ndarray:
    """Singular vectors of the table, the strongest first. Each task adds up its rows' products, so
    ``width`` squared numbers come from each."""
    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            m = matrix([v.values for v in batch.column(0)], width)
            total += m.T @ m
        yield pa.RecordBatch.from_pydict({"at": np.arange(width * width), "value": total.ravel()})
    sums = whole.select("v").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    gram = np.zeros(width * width)
    gram[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def packed(whole: DataFrame, width: int, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors, numbered by descending length: ``no`` and ``BLOCK_TYPE``."""
    def pack(batches):
        ids, vectors, norm = [], [], None
        for batch in batches:
            for i, v, n in zip(batch.column("id").to_pylist(), batch.column("v"), batch.column("norm").to_pylist(), strict=True):
                norm = n if norm is None else norm
                ids.append(i)
                vectors.append(v.values)
                if len(ids) == rows:
                    yield block(norm, ids, vectors)
                    ids, vectors, norm = [], [], None
        if ids:
            yield block(norm, ids, vectors)

    def block(norm, ids, vectors):
        return pa.RecordBatch.from_pydict({"norm": [norm], "ids": [ids], "flat": [matrix(vectors, width).ravel()]})
    ordered = whole.repartitionByRange(F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id")
    blocks = materialize(ordered.mapInArrow(pack, BLOCK_TYPE))
    order = blocks.select("norm", F.col("ids")[0].alias("first")).withColumn(  # a row per block, without its vectors
        "no", F.row_number().over(Window.orderBy(F.desc("norm"), "first")))
    return blocks.withColumn("first", F.col("ids")[0]).join(order, ["norm", "first"]).drop("first")


def best_in_blocks(batches, axes: np.ndarray, k: int):
    """For each group (a block of queries, then vectors by descending length) every query's best."""
    width, lead = len(axes), max(1, len(axes) // LEADING)
    queries, best = None, None

    def split(m):
        turned = m @ axes
        return turned[:, :lead], np.sqrt((turned[:, lead:] ** 2).sum(1))

    def result():
        at = [(q, i, s) for q, found in zip(queries[0], best, strict=True) for s, i in ((s, -i) for s, i in found)]
        return pa.RecordBatch.from_pydict({"query_id": [a[0] for a in at], "vec_id": [a[1] for a in at], "score": [int(a[2]) for a in at]},
                                          schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))
    for batch in batches:
        for kind, norm, ids, flat in zip(*(batch.column(c) for c in ("kind", "norm", "ids", "flat")), strict=True):
            ids, m = np.asarray(ids.values), np.asarray(flat.values).reshape(len(ids.values), width)
            if kind.as_py() == 0:
                if queries:
                    yield result()
                queries, best = (ids.tolist(), ids, m, np.sqrt((m**2).sum(1)), *split(m)), [[] for _ in ids]
                continue
            _, own, q, lengths, q_lead, q_rest = queries
            reach = np.array([b[-1][0] if len(b) == k else -np.inf for b in best])
            slack = 1e-6 * (1 + lengths * norm.as_py())
            if (lengths * norm.as_py() + slack < reach).all():
                continue
            v_lead, v_rest = split(m)
            bound = q_lead @ v_lead.T + q_rest[:, None] * v_rest + slack[:, None]
            open_ = (bound >= reach[:, None]) & (own[:, None] != ids)
            for row in np.flatnonzero(open_.any(1)):
                near = np.flatnonzero(open_[row])
                scores = m[near] @ q[row]
                if len(near) > k:
                    good = scores >= np.partition(scores, -k)[-k]
                    near, scores = near[good], scores[good]
                best[row] = sorted([*best[row], *zip(scores.tolist(), (-ids[near]).tolist(), strict=True)], reverse=True)[:k]
    if queries:
        yield result()


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``is_query`` holds, the ``k`` other rows
    with the largest inner product of ``floor(scale * x)``; ties go to the smaller id. All of them if
    there are fewer. Shorter vectors count as filled up with zeros. A row whose id is the query's own
    is never a result, also where ids repeat; rows repeated as a whole count once."""
    whole = materialize(whole_vectors(vectors, key, vector, scale).distinct())
    width = max(1, whole.agg(F.max(F.size("v"))).first()[0] or 0)
    axes = rotation(whole, width)
    asked = whole.join(vectors.where(is_query).select(F.col(key).cast("long").alias("id")).distinct(), "id", "left_semi")
    questions, blocks = packed(asked, width, QUERY_ROWS), packed(whole, width, BLOCK_ROWS)
    n_questions, n_blocks = questions.count(), blocks.count()
    lanes = -(-max(1, n_blocks) // LANE_BLOCKS)
    # The longest vectors go to every lane, so that each starts with a good score to reach.
    lane = F.explode(F.when(F.col("no") == 1, F.sequence(F.lit(0), F.lit(lanes - 1))).otherwise(F.array(F.col("no") % lanes)))
    one = questions.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).select(
        F.col("no").alias("question"), "lane", F.lit(0).alias("kind"), "norm", "ids", "flat")
    two = blocks.withColumn("lane", lane).withColumn("question", F.explode(F.sequence(F.lit(1), F.lit(max(1, n_questions))))).select(
        "question", "lane", F.lit(1).alias("kind"), "norm", "ids", "flat")
    met = (one.union(two).repartition(max(1, n_questions * lanes), "question", "lane")
           .sortWithinPartitions("question", "lane", "kind", F.desc("norm"))
           .mapInArrow(lambda batches: best_in_blocks(batches, axes, k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return top_products(vectors, F.col("vec_id") % 100 == 0)
