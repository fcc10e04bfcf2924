"""Distributed fetching of one document per key, and write-once landing of raw documents.

``fetch(key) -> (status, body)`` is supplied by the caller (an HTTP client in production, a
fake in tests). Task retries repeat calls, so ``fetch`` must be idempotent; the number of
partitions bounds the number of concurrent calls.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.incremental import new_keys_only

FETCHED = "key long, status int, body string, attempts int"


@dataclass(frozen=True)
class Retries:
    """Which answers to ask for again: those with a status of ``statuses`` (0 is a call that raised), up to
    ``attempts`` calls in all, after ``wait`` seconds that double each time. A status that says how things
    are, such as 404, is final."""
    attempts: int = 4
    wait: float = 1.0
    statuses: frozenset[int] = frozenset({0, 408, 429, 500, 502, 503, 504})


def fetch_by_key(keys: DataFrame, fetch: Callable[[int], tuple[int, str | None]],
                 key: str = "movie_id", partitions: int | None = None, retries: Retries = Retries(attempts=1)) -> DataFrame:
    """One response per distinct key: ``key``, ``status``, ``body`` and ``attempts``, the calls it took. A
    failing call is recorded with its last status and does not stop the others; one that raises has status 0
    and the error as its body. Calls are spread over ``partitions`` tasks, by default one per core of the cluster."""
    distinct = keys.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
    distinct = distinct.repartition(partitions or keys.sparkSession.sparkContext.defaultParallelism)

    def ask(k: int) -> tuple[int, str | None]:
        try:
            return fetch(k)
        except Exception as error:
            return 0, repr(error)

    def answer(k: int) -> tuple[int, int, str | None, int]:
        for attempt in range(1, retries.attempts + 1):
            status, body = ask(k)
            if status not in retries.statuses or attempt == retries.attempts:
                break
            time.sleep(retries.wait * 2 ** (attempt - 1))
        return k, status, body, attempt

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [answer(int(k)) for k in batch["key"]]
            yield pd.DataFrame(out, columns=["key", "status", "body", "attempts"])
    return distinct.mapInPandas(call, FETCHED)


def successful(responses: DataFrame) -> DataFrame:
    """Responses with status 200 and a body."""
    return responses.where((F.col("status") == 200) & F.col("body").isNotNull())


def land_raw(docs: DataFrame, landed: DataFrame, key: str, landed_key: str | None = None) -> DataFrame:
    """Documents whose key is not landed yet; a landed key is never replaced."""
    return new_keys_only(docs, landed, [key], seen_keys=[landed_key or key])
