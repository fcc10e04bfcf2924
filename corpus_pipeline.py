"""From raw documents to training tokens: the text operators in the order a corpus build runs them.

Each stage takes the documents that the stage before it left and returns documents again, with the
same columns; the last one returns tokens. Every stage's result is stored before the next one reads
it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import mixing, near_duplicates, pieces, quality, repeats
from marquee.sources.sinks import discard, materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    return quality.keep_good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut out passages that an earlier document, or the same one, already has."""
    return repeats.drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Bring the sources to their target shares, which drops or repeats documents."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode what is left."""
    return pieces.tokenize_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next one reads it and deleted once that one is stored."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES[:-1]:
        left = materialize(stage(spark, docs, tables))
        discard(docs)
        docs = left
    return STAGES[-1][1](spark, docs, tables)
