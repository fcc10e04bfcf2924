"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual finish time is the
number of tokens its source has sent once it is through, divided by the source's target. Sent in the
order of these times until the total budget is used up, the sources advance side by side and each
comes within about a document of its target. A source whose target exceeds its size goes through its
queue again, up to ``passes`` times; the tokens it could not use are shared among the others.

No step needs a source or the whole order in one place. Running totals come from buckets of the
shuffle order: small tables hold a total per source and bucket, and only the rows of one bucket are
summed one after another. The cut through the global order is found in a histogram of finish times,
of which only the rows of the bucket at the cut are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.words import free_name, word_count
from marquee.sources.sinks import materialize

BUCKET_ROWS = 20_000  # rows wanted in a bucket; results barely depend on it, memory does


def source_targets(sized: DataFrame, weights: Sequence[int], passes: int) -> DataFrame:
    """``sized(source, size)`` -> ``(source, source_size, target)``.

    Sources in code point order, NULL last, get ``weights`` in turn and share the total size. With
    sources sorted by the weight level at which they reach ``passes`` times their size, the level
    shared by the others is the largest one found when those before a source are taken as full.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())  # these windows hold a row per source
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.col("position") % len(weights))
    per = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
           .withColumn("position", F.row_number().over(ordered) - 1).withColumn("weight", weight))
    most = passes * F.col("source_size")
    by_level = Window.orderBy(most / F.col("weight"), "position")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(most).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (per.withColumn("level", (F.sum("source_size").over(everything) - full) / left)
            .withColumn("target", F.least(most.cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, size: str, name: str, source: str = "source", key: str = "doc_id",
                weights: Sequence[int] = (5, 2, 1), passes: int = 3, seed: int = 11) -> DataFrame:
    """Add the struct column ``name`` with the document's ``size``, its ``source_size`` and
    ``target``, and ``copies``, the number of times (0 to ``passes``) the mix takes it. ``size`` names
    the column of token counts.

    The order depends on ``seed``, ids and sizes alone, so reruns agree. Repeated rows are documents
    of their own. A NULL source is a source like any other, a NULL size counts as 0. An empty table
    stays empty.
    """
    slim = materialize(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                                   F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size")))
    rows, budget = slim.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    bits = (rows // BUCKET_ROWS).bit_length()

    def queue(key: Column, source: Column, size: Column) -> Column:
        place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, size), 1)
        return F.struct(source.alias("source"), size.alias("size"), place.alias("place"),
                        F.shiftright(place, 63 - bits).alias("bucket"))

    mine = F.col(name)
    slim = slim.withColumn(name, queue(F.col("key"), F.col("source"), F.col("size")))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slim.groupBy("source", mine["bucket"].alias("bucket")).agg(F.sum("size").alias("sum"))
               .withColumn("offset", F.coalesce(F.sum("sum").over(before), F.lit(0))))
    targets = source_targets(slim, weights, passes).withColumnRenamed("source", "of")
    offsets = materialize(offsets.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of", "sum"))

    def timed(frame: DataFrame) -> DataFrame:
        """Replace the place in the queue by ``times``, one (time, tie) pair per pass."""
        known = free_name(frame, "known")
        at = F.col(known)
        own = Window.partitionBy(mine["source"], mine["bucket"]).orderBy(mine["place"], mine["size"])
        sent = at["offset"] + F.sum(mine["size"]).over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        # Measured at the document's middle: the source then ends within half a document of its target.
        middle = lambda p: F.coalesce(F.try_divide(p * at["source_size"] + sent - mine["size"] / 2, at["target"]), F.lit(0.0))
        times = F.array(*(F.struct(middle(p).alias("time"), F.xxhash64(F.lit(p), mine["source"], mine["place"]).alias("tie"))
                          for p in range(passes)))
        match = mine["source"].eqNullSafe(at["source"]) & (mine["bucket"] == at["bucket"])
        return (frame.join(offsets.select(F.struct("*").alias(known)), match)
                .withColumn(name, F.struct(mine["size"].alias("size"), at["source_size"].alias("source_size"),
                                           at["target"].alias("target"), times.alias("times"))).drop(known))

    cut = _cut(materialize(timed(slim).select(F.explode(mine["times"]).alias("at"), "size")), budget, 1 << bits)
    placed = timed(docs.withColumn(name, queue(F.col(key), F.col(source), F.coalesce(F.col(size), F.lit(0)).cast("long"))))
    copies = F.size(F.filter(mine["times"], lambda t: t <= F.struct(F.lit(cut[0]).alias("time"), F.lit(cut[1]).alias("tie"))))
    return placed.withColumn(name, F.struct(mine["size"].alias("size"), mine["source_size"].alias("source_size"),
                                            mine["target"].alias("target"), copies.alias("copies")))


def _cut(entries: DataFrame, budget: int, slots: int) -> tuple[float, int]:
    """The last (time, tie) in the order of ``entries(at, size)`` up to which the sizes add up to the
    budget at most. Times around 1 matter, where all targets are met; the histogram ends at 4."""
    slot = F.least(F.floor(F.col("at.time") * slots), F.lit(4 * slots))
    upto = F.sum("sum").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    over = (entries.groupBy(slot.alias("slot")).agg(F.sum("size").alias("sum"))
            .withColumn("upto", upto).where(F.col("upto") > budget).orderBy("slot").first())
    if over is None:
        return float("inf"), 0
    running = F.sum("size").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = (entries.where(slot == over.slot).withColumn("running", running)
            .where(F.col("running") <= budget - (over.upto - over.sum)).agg(F.max("at").alias("at")).first().at)
    return (last.time, last.tie) if last else (over.slot / slots, -(1 << 63))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs(doc_id, text, source)`` as many times as it is taken."""
    size, mix = free_name(docs, "size"), free_name(docs, "mix")
    mixed = mix_sources(docs.withColumn(size, word_count(F.col("text"))), size, mix, **options)
    return (mixed.where(F.col(mix)["copies"] > 0)
            .withColumn(mix, F.explode(F.array_repeat(F.lit(1), F.col(mix)["copies"])))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


def mix_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the number of words that a mix of all sources takes from it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sized, "size", "mix").select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"))
