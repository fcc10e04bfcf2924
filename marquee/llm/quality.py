"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

A document first has to pass two fixed rules on its length and on repeated phrases. Then its score is
held against the cutoff of its stratum (its language). The score is fixed beforehand: each measure is
divided by a usual limit for it, and the largest of these ratios counts, so a text that is far off in
one measure scores high whatever the others say.

The cutoffs are learned from labelled documents: among the ``n`` good ones of a stratum, sorted by
score, the cutoff is the value of the ``(x + 1)``-th largest, so at most ``x`` of them lie above it. The
share of all good documents above that value exceeds ``a`` with probability ``P(Bin(n, a) <= x)`` at
most, whatever the scores' distribution; ``x`` is the largest number that keeps this within the risk.
That risk is split over the strata, so all guarantees hold together. One score instead of a cutoff per
measure leaves the whole share to it, so a stratum needs few labels: about 220 good ones if there are
four strata. A stratum with too few to guarantee anything gets no cutoff and loses no document.

Everything here is DataFrame functions. Each text is read once; its word windows are hashed, sorted
and compared inside its own row, so no shuffle carries words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.words import WORD, free_name
from marquee.sources.sinks import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The score's measures, each with its usual limit: for symbols and repeated lines that of published web
# text filters, for the others a round guess. The limits only weigh the measures against each other.
LIMITS = {
    "symbols_per_word": (lambda m: m["n_symbols"] / m["n_words"], 0.1),
    "marks_per_word": (lambda m: m["n_marks"] / m["n_words"], 1.0),
    "capital_share": (lambda m: m["n_capitals"] / m["word_chars"], 0.3),
    "dup_line_share": (lambda m: m["n_dup_lines"] / m["n_lines"], 0.3),
    "repeat_share": (lambda m: m["n_repeat_words"] / m["n_words"], MAX_REPEAT_PERCENT / 100),
}


def with_measures(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Add the struct column ``name`` with the counts of each whole text; NULL counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_marks``
    (all but letters, digits and white space), ``n_capitals``, ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier line) and ``n_repeat_words`` (words inside a three-word
    window that the text holds twice or more, the first one included).
    """
    kept = [F.col(f"`{c}`") for c in docs.columns]
    body, words, spots, whole = (free_name(docs, n) for n in ("body", "words", "spots", "whole"))
    out = docs.withColumn(body, F.coalesce(F.col(text), F.lit("")))
    out = out.withColumn(words, F.regexp_extract_all(body, F.lit(WORD), F.lit(0)))
    n = F.size(words)
    windows = F.greatest(n - 2, F.lit(0))
    # Equal windows have equal hashes, which sorting brings together. Plain numbers sort fastest, so each
    # hash is first moved left to make room for its position. That costs it some bits, so the windows
    # that seem to repeat are then compared by their whole hashes.
    room = F.length(F.bin(n.cast("long")))
    zipped = F.arrays_zip(*(F.slice(words, k, windows).alias(f"w{k}") for k in (1, 2, 3)))
    packed = F.transform(zipped, lambda w, i: F.call_function(
        "shiftleft", F.xxhash64(w["w1"], w["w2"], w["w3"]), room).bitwiseOR(i.cast("long")))
    out = out.withColumn(spots, F.sort_array(packed))

    def repeated(found: str, key: Callable[[Column], Column], start: Callable[[Column], Column]) -> Column:
        """Starts of the windows in the sorted column ``found`` whose neighbour has the same key."""
        pairs = F.greatest(F.size(found) - 1, F.lit(0))
        pairs = F.arrays_zip(F.slice(found, 1, pairs).alias("a"), F.slice(found, 2, pairs).alias("b"))
        twice = F.filter(pairs, lambda p: key(p["a"]) == key(p["b"]))
        return F.flatten(F.transform(twice, lambda p: F.array(start(p["a"]), start(p["b"]))))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), room) - 1
    seeming = F.array_distinct(repeated(spots, lambda v: F.call_function("shiftright", v, room), lambda v: v.bitwiseAND(mask)))
    word = lambda i: F.get(F.col(words), i.cast("int"))
    out = out.withColumn(whole, F.sort_array(F.transform(seeming, lambda i: F.struct(
        F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("hash"), i.alias("start")))))
    starts = F.sort_array(repeated(whole, lambda v: v["hash"], lambda v: v["start"]))
    # Each start adds the words of its window that the window before it did not cover.
    covered = F.aggregate(
        starts, F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("sum")),
        lambda acc, s: F.struct(s.alias("last"), (acc["sum"] + F.least(s - acc["last"], F.lit(3))).alias("sum")),
        lambda acc: acc["sum"])
    lines = F.filter(F.split(F.col(body), "\n"), lambda line: line.rlike(WORD))
    count = lambda pattern: F.regexp_count(F.col(body), F.lit(pattern)).cast("long")
    return out.select(*kept, F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"[^\p{L}\p{N}\x20\x09-\x0D]").alias("n_marks"),
        count(r"\p{Lu}").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words")).alias(name))


def base_failed(m: Column) -> Column:
    """The fixed rules: too few words, or too many of them in repeated phrases."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def score(m: Column) -> Column:
    """How far the worst measure goes, as a multiple of its usual limit. For texts that pass the fixed rules."""
    return F.greatest(*(measure(m) / limit for measure, limit in LIMITS.values()))


def guaranteed_rank(n: Column, share: float, risk: float) -> Column:
    """How many ``x`` from 0 on keep ``P(Bin(n, share) <= x)`` within ``risk``. The distribution is added
    up only around its mean; what lies further out is below 1e-30."""
    mean = n * share
    reach = 12 * F.sqrt(mean) + 40
    low = F.greatest(F.lit(0).cast("long"), F.floor(mean - reach))
    near = F.sequence(low, F.least(n, F.ceil(mean + reach)))

    def add_up(limit: Column, result: str) -> Column:
        # Neighbouring probabilities by their ratio, as multiples of the first one.
        start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"), low.alias("rank"))
        return F.aggregate(near, start, lambda acc, x: F.struct(
            (acc["p"] * (n - x) / (x + 1) * (share / (1 - share))).alias("p"), (acc["sum"] + acc["p"]).alias("sum"),
            (acc["rank"] + (acc["sum"] + acc["p"] <= limit).cast("long")).alias("rank")), lambda acc: acc[result])
    return add_up(risk * add_up(F.lit(0.0), "sum"), "rank")


def learn_cutoffs(measured: DataFrame, labels: DataFrame, measures: str, stratum: str = "lang",
                  max_false_rejection: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """``(stratum, cutoff)`` for each stratum where something can be guaranteed.

    ``labels(doc_id, quality)`` marks good documents with 1. All good ones that pass the fixed rules
    are used. With the given confidence, no stratum loses more than ``max_false_rejection`` of its good
    documents to the learned cutoff. Rows without a label, label rows without a document and NULL
    labels are ignored; without any usable label the result is empty.
    """
    m = F.col(measures)
    good = (measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
            .where(~base_failed(m)).select(F.col(stratum).alias("stratum"), score(m).alias("score")))
    # Equal scores become one row, and sorted ranges of them are dealt out. Counts per range tell which
    # one holds the wanted rank, so only that one is ranked row by row.
    dealt = materialize(good.groupBy("stratum", "score").agg(F.count(F.lit(1)).alias("n"))
                        .repartitionByRange("stratum", "score").withColumn("part", F.spark_partition_id()))
    strata = max(dealt.select("stratum").distinct().count(), 1)
    group = Window.partitionBy("stratum")
    rank = guaranteed_rank(F.sum("held").over(group), max_false_rejection, (1 - confidence) / strata)
    higher = F.sum("held").over(group.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = (dealt.groupBy("stratum", "part").agg(F.sum("n").alias("held"))
             .select(F.col("stratum").alias("of"), F.col("part").alias("at"),
                     (higher - F.col("held")).alias("above"), "held", rank.alias("rank"))
             .where("above < rank AND rank <= above + held"))
    same = F.col("stratum").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))
    reached = F.col("above") + F.sum("n").over(group.orderBy(F.desc("score")))
    found = dealt.join(parts, same).withColumn("reached", reached).where("reached >= rank")
    return found.groupBy("stratum").agg(F.max("score").alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, measures: str, kept: str, stratum: str = "lang") -> DataFrame:
    """Add the boolean column ``kept``: false if a fixed rule fails or the score lies above the
    stratum's cutoff. A stratum without a cutoff, NULL among them, keeps what the fixed rules keep.
    ``cutoffs`` has a row per stratum, so it is far smaller than the documents."""
    m = F.col(measures)
    of, cutoff = (free_name(measured, n) for n in ("cut_stratum", "cutoff"))
    cuts = cutoffs.select(F.col("stratum").alias(of), F.col("cutoff").alias(cutoff))
    verdict = F.when(base_failed(m), F.lit(False)).otherwise(~F.coalesce(score(m) > F.col(cutoff), F.lit(False)))
    return (measured.join(cuts, F.col(stratum).eqNullSafe(F.col(of)), "left")
            .withColumn(kept, verdict).drop(of, cutoff))


def rate_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs(doc_id, text, lang)``; repeated rows stay."""
    measured = materialize(with_measures(docs.select("doc_id", "text", "lang"), "m").drop("text"))
    cutoffs = materialize(learn_cutoffs(measured, labels, "m"))
    return judge(measured, cutoffs, "m", "kept").select(
        "doc_id", "m.*", base_failed(F.col("m")).alias("base_failed"), "kept")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns."""
    measures, kept = free_name(docs, "measures"), free_name(docs, "kept")
    measured = materialize(with_measures(docs, measures))
    cutoffs = materialize(learn_cutoffs(measured, labels, measures))
    return judge(measured, cutoffs, measures, kept).where(F.col(kept)).select(*(F.col(f"`{c}`") for c in docs.columns))


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs learned from ``labels``."""
    return rate_documents(spark.read.parquet(f"{tables}/documents.parquet"),
                          spark.read.parquet(f"{tables}/labels.parquet"))
