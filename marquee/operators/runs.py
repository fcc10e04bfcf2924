"""Listed days, loaded days and continuous runs in the listing (gaps and islands).

A film's runs are maximal sequences of its listed days that are consecutive among the *loaded*
days: a day on which nothing at all was loaded neither breaks nor extends a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def film_days(listing: DataFrame) -> DataFrame:
    """Distinct (movie_id, date) pairs, both non-NULL."""
    return listing.where(F.col("movie_id").isNotNull() & F.col("date").isNotNull()).select("movie_id", "date").distinct()


def loaded_days(listing: DataFrame) -> DataFrame:
    """Distinct non-NULL dates numbered 1, 2, ... in date order (``day_no``). One row per day,
    so the single ordered window here handles a calendar's worth of rows."""
    days = listing.where(F.col("date").isNotNull()).select("date").distinct()
    return days.withColumn("day_no", F.row_number().over(Window.orderBy("date")))


def numbered_film_days(listing: DataFrame) -> DataFrame:
    """Film days with the ``day_no`` of their date."""
    return film_days(listing).join(loaded_days(listing), "date")


def listing_runs(listing: DataFrame) -> DataFrame:
    """One row per run: ``movie_id``, ``run_no`` (1-based), ``run_start``, ``run_end``, ``days``.

    A film's days fall into the same run exactly when ``day_no - row_number`` is equal. The
    windows and the grouping all partition by ``movie_id`` over deduplicated film days, so one
    shuffle serves them all and no group exceeds the number of loaded days.
    """
    fd = numbered_film_days(listing)
    island = F.col("day_no") - F.row_number().over(Window.partitionBy("movie_id").orderBy("day_no"))
    runs = (fd.withColumn("island", island).groupBy("movie_id", "island")
            .agg(F.min("date").alias("run_start"), F.max("date").alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("days")))
    run_no = F.row_number().over(Window.partitionBy("movie_id").orderBy("island"))
    return runs.select("movie_id", run_no.cast("int").alias("run_no"), "run_start", "run_end", "days")
