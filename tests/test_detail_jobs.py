"""Detail documents -> Bronze -> Silver -> dimensions, over two batches and a rerun."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions import json as J
from marquee.plans import details as DT
from marquee.plans import dimensions as DM
from marquee.plans import ingest as IG
from marquee.schemas import (BRONZE_DETAILS, COUNTRY_CODES, DETAIL_DOCS, DETAIL_REJECTS, DIM_COUNTRIES,
                             DIM_GENRES, DIM_LANGUAGES, ID_LEDGER, LANGUAGE_CODES, SILVER_DETAILS)

# Made-up landed files; some are deliberately broken.
DOCS = {
    "movie_1.json": '{"id":1,"title":"A","runtime":100,"budget":5000000000,"genres":[{"id":28,"name":"Action"},{"id":18,"name":"Drama"}],"imdb_id":"tt1","homepage":"https://NETFLIX.example/a","origin_country":["US","GB"],"original_language":"en","production_companies":[{"id":9,"name":"P"}],"release_date":"2024-01-05"}',
    "movie_2.json": '{"id":2,"genres":"oops","imdb_id":"","homepage":"","origin_country":[],"release_date":""}',
    "movie_3.json": '{"id":3,"title":"C","genres":[{"id":18,"name":"Drama"}],"homepage":"https://neighbors.example","origin_country":["US"],"original_language":"xx"}',
    "movie_8.json": '{"id":8,"genres":[{',
    "movie_9.json": '[1,2]',
    "bad.json": '{"id":7}',
    "notes.txt": "ignored",
}
LATE = {"movie_4.json": '{"id":4,"title":"D","genres":[{"id":18,"name":"Renamed"},{"id":35,"name":"Comedy"}],"homepage":"https://tv-apple.example","origin_country":["US","FR"],"original_language":"en","release_date":"2024-02-30"}'}


def docs_df(spark, files):
    return spark.createDataFrame([(k, v, dt.datetime(2024, 1, 1)) for k, v in files.items()], DETAIL_DOCS)


def _write(spark, df, path, schema):
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(path)


def test_two_batches_then_rerun(spark, scratch):
    p = {k: f"{scratch}/{k}" for k in ("docs", "bronze", "quarantine", "silver", "ledger", "countries",
                                      "languages", "dim_c", "dim_l", "dim_g")}
    _write(spark, spark.createDataFrame([("US", "United States", None), ("GB", "United Kingdom", None), ("FR", "France", None),
                                         ("NA", "Namibia", None), ("CI", "Côte d'Ivoire", None)], COUNTRY_CODES), p["countries"], COUNTRY_CODES)
    _write(spark, spark.createDataFrame([("en", "English"), ("fr", "French")], LANGUAGE_CODES), p["languages"], LANGUAGE_CODES)

    def run(files):
        _write(spark, docs_df(spark, files), p["docs"], DETAIL_DOCS)
        inserted = IG.write_bronze_details(spark, p["docs"], p["bronze"], p["quarantine"])
        silver = DT.write_silver_details(spark, p["bronze"], p["silver"], p["ledger"])
        dims = DM.write_dimensions(spark, p["bronze"], p["ledger"], p["countries"], p["languages"],
                                   p["dim_c"], p["dim_l"], p["dim_g"])
        return inserted, silver, dims

    inserted, silver, dims = run(DOCS)
    assert sorted(r.movie_id for r in inserted.collect()) == [1, 2, 3]
    rej = {(r.file_name, r.reason) for r in spark.read.schema(DETAIL_REJECTS).parquet(p["quarantine"]).collect()}
    assert rej == {("movie_8.json", "not_json"), ("movie_9.json", "not_object"), ("bad.json", "no_id")}
    s = {r.movie_id: r for r in spark.read.schema(SILVER_DETAILS).parquet(p["silver"]).collect()}
    assert (s[1].homepage, s[1].available_on_platform, s[1].genre_ids, s[1].origin_countries) == \
        ("https://NETFLIX.example/a", True, [28, 18], "['US' 'GB']")
    assert (s[2].title, s[2].runtime, s[2].imdb_id, s[2].homepage, s[2].original_language, s[2].release_date,
            s[2].genre_ids, s[2].origin_countries, s[2].available_on_platform) == \
        ("Sin título", 0, "", "unknown", "unknown", None, [], "[]", False)
    assert (s[3].imdb_id, s[3].release_date, s[3].available_on_platform) == ("unknown", dt.datetime(1900, 1, 1), True)
    assert {(r.movie_id, r.origin_countries, r.country_common) for r in dims["dim_countries"].collect()} == \
        {(1, "US", "United States"), (1, "GB", "United Kingdom"), (2, None, None), (3, "US", "United States")}
    assert {(r.movie_id, r.original_language, r.Language) for r in dims["dim_languages"].collect()} == \
        {(1, "en", "English"), (2, None, None), (3, "xx", None)}
    assert {(r.genre_id, r.genre_name) for r in dims["dim_genres"].collect()} == {(28, "Action"), (18, "Drama")}

    inserted, silver, dims = run({**DOCS, **LATE})
    assert [r.movie_id for r in inserted.collect()] == [4]
    s4 = spark.read.schema(SILVER_DETAILS).parquet(p["silver"]).where("movie_id = 4").first()
    assert (s4.release_date, s4.genre_ids, s4.origin_countries, s4.available_on_platform) == (None, [18, 35], "['US' 'FR']", True)
    assert {(r.movie_id, r.origin_countries) for r in dims["dim_countries"].collect()} == {(4, "FR")}
    assert dims["dim_languages"].count() == 0
    assert {(r.genre_id, r.genre_name) for r in dims["dim_genres"].collect()} == {(35, "Comedy")}
    assert sorted(r.movie_id for r in spark.read.schema(ID_LEDGER).parquet(p["ledger"]).collect()) == [1, 2, 3, 4]

    inserted, silver, dims = run({**DOCS, **LATE})
    assert inserted.count() == 0 and silver.count() == 0
    assert all(d.count() == 0 for d in dims.values())
    assert spark.read.schema(DIM_COUNTRIES).parquet(p["dim_c"]).count() == 5
    assert spark.read.schema(DIM_LANGUAGES).parquet(p["dim_l"]).count() == 3
    assert spark.read.schema(DIM_GENRES).parquet(p["dim_g"]).count() == 3


def test_heal_ledger_is_idempotent(spark, scratch):
    silver = spark.createDataFrame([(i,) for i in (1, 2, 3)], ID_LEDGER)
    _write(spark, silver, f"{scratch}/silver", ID_LEDGER)
    _write(spark, spark.createDataFrame([(1,)], ID_LEDGER), f"{scratch}/ledger", ID_LEDGER)
    for _ in range(2):
        DT.write_healed_ledger(spark, f"{scratch}/silver", f"{scratch}/ledger")
        assert sorted(r.movie_id for r in spark.read.parquet(f"{scratch}/ledger").collect()) == [1, 2, 3]


def test_country_bridge_merge_is_keyed_on_film_and_code(spark, scratch):
    details = spark.createDataFrame(
        [(1, "A", None, None, [], None, None, ["US", "GB", None], None, [], None),
         (2, "B", None, None, [], None, None, ["US"], None, [], None),
         (3, "C", None, None, [], None, None, [], None, [], None)], BRONZE_DETAILS)
    _write(spark, details, f"{scratch}/bronze", BRONZE_DETAILS)
    _write(spark, spark.createDataFrame([("US", "United States", None), ("US", "America", None)], COUNTRY_CODES),
           f"{scratch}/countries", COUNTRY_CODES)
    first = DM.write_movie_country_bridge(spark, f"{scratch}/bronze", f"{scratch}/countries", f"{scratch}/bridge")
    assert {(r.movie_id, r.country_code, r.country_common) for r in first.collect()} == \
        {(1, "US", "America"), (1, "GB", None), (2, "US", "America")}
    assert DM.write_movie_country_bridge(spark, f"{scratch}/bronze", f"{scratch}/countries", f"{scratch}/bridge").count() == 0


def test_only_exactly_one_json_value_is_accepted(spark):
    bad = ['{"id":1} trailing', '{"id":2}{"id":3}', '{"id":4},{"id":5}', '{"id":6}]', '{"id":7}],[1', "", " ", None]
    good = ['{"id":1}', ' {"id":1}\n', "[1, 2]", "null", "7"]
    rows = spark.createDataFrame([(t,) for t in bad + good], "body string").select("body", J.parse(F.col("body")).isNull().alias("refused"))
    assert [r.refused for r in rows.collect()] == [True] * len(bad) + [False] * len(good)


def test_rerun_after_a_stop_between_silver_and_ledger_completes_the_ledger(spark, scratch):
    docs, bronze, silver, ledger = (f"{scratch}/{n}" for n in ("docs", "bronze", "silver", "ledger"))
    docs_df(spark, DOCS).write.parquet(docs)
    IG.write_bronze_details(spark, docs, bronze, f"{scratch}/rejects")
    DT.write_silver_details(spark, bronze, silver, ledger)
    # The ledger as it was before the run whose second write never happened.
    spark.createDataFrame([(1,)], ID_LEDGER).write.mode("overwrite").parquet(ledger)
    assert DT.write_silver_details(spark, bronze, silver, ledger).count() == 0
    assert sorted(r.movie_id for r in spark.read.parquet(ledger).collect()) == [1, 2, 3]
    assert spark.read.parquet(silver).count() == 3
