"""The daily run: every stage for the newest listing day, in order, from raw pages to Bronze,
Silver and the three dimensions. Each stage is one of the jobs of this package, so a failed run
can simply be started again: every write is either an insert of missing keys, an append of
missing days or a full rebuild."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import details as DT
from marquee.plans import dimensions as DM
from marquee.plans import ingest as IG
from marquee.plans import listing as LS
from marquee.schemas import BRONZE_DETAILS, DETAIL_DOCS, LISTING_PAGES
from marquee.sources.tables import read_or_empty, read_table


@dataclass(frozen=True)
class Tables:
    """Where each table of the run lives. The Bronze listing and the Silver listing are
    partitioned by ``date``; the other tables are plain Parquet folders."""
    listing_pages: str
    listing_snapshots: str
    listing_history: str
    silver_listing: str
    detail_docs: str
    detail_history: str
    detail_rejects: str
    silver_details: str
    id_ledger: str
    country_codes: str
    language_codes: str
    dim_countries: str
    dim_languages: str
    genre_names: str

    @staticmethod
    def in_folder(root: str) -> "Tables":
        """Every table as ``<root>/<name>.parquet``."""
        root = root.rstrip("/")
        return Tables(*[f"{root}/{name}.parquet" for name in Tables.__dataclass_fields__])


def daily_refresh_run(spark: SparkSession, t: Tables,
                      fetch: Callable[[int], tuple[int, str | None]] | None = None) -> DataFrame:
    """Run all stages for the newest listing day and return one row per stage with the number
    of rows it wrote. Without ``fetch``, detail documents are expected to be landed by another
    process and the fetch stage reports the size of the worklist only."""
    stats: list[tuple[str, int]] = []
    newest = read_table(spark, t.listing_pages, LISTING_PAGES).agg(F.max("date")).first()[0]
    stats.append(("land_listing_snapshot", IG.write_listing_snapshots(spark, t.listing_pages, t.listing_snapshots).count()))
    loaded = IG.write_backfill(spark, t.listing_pages, t.listing_history, only_dates=[newest] if newest else [])
    stats.append(("load_bronze_listing", loaded.appended_rows))
    stats.append(("failed_listing_days", loaded.failed_days.count()))
    stats.append(("build_silver_listing", LS.write_silver_listing(spark, t.listing_history, t.silver_listing)))
    if fetch is not None:
        responses = IG.fetch_detail_documents(spark, t.listing_pages, t.detail_history, t.detail_docs, fetch)
        stats.append(("fetch_detail_documents", responses.where("status = 200").count()))
    else:
        work = IG.detail_worklist_ids(read_table(spark, t.listing_pages, LISTING_PAGES),
                                      read_or_empty(spark, t.detail_history, BRONZE_DETAILS),
                                      read_or_empty(spark, t.detail_docs, DETAIL_DOCS))
        stats.append(("detail_worklist", work.count()))
    stats.append(("load_bronze_details", IG.write_bronze_details(spark, t.detail_docs, t.detail_history, t.detail_rejects).count()))
    stats.append(("build_silver_details", DT.write_silver_details(spark, t.detail_history, t.silver_details, t.id_ledger).count()))
    dims = DM.write_dimensions(spark, t.detail_history, t.id_ledger, t.country_codes, t.language_codes,
                               t.dim_countries, t.dim_languages, t.genre_names)
    stats += [(f"refresh_{name}", df.count()) for name, df in dims.items()]
    return spark.createDataFrame([(newest, s, n) for s, n in stats], "date string, stage string, rows bigint")
