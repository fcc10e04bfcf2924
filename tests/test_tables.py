"""Readers and writers of stored tables, and the small profiling operators."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from marquee.operators import quality as Q
from marquee.schemas import COUNTRY_CODES, ID_LEDGER
from marquee.sources import sinks
from marquee.sources.sinks import overwrite_table, write_csv
from marquee.sources.tables import read_csv, read_or_empty, read_parquet_dir, read_table


def test_latin1_lookup_keeps_na_as_a_code(spark, scratch):
    path = os.path.join(scratch, "countries.csv")
    with open(path, "wb") as f:
        f.write("iso2,country_common,region_name\r\nNA,Namibia,South\r\nCI,Côte d'Ivoire,\r\n".encode("latin-1"))
    rows = {r.iso2: r for r in read_csv(spark, path, COUNTRY_CODES).collect()}
    assert rows["NA"].country_common == "Namibia"
    assert rows["CI"].country_common == "Côte d'Ivoire" and rows["CI"].region_name is None


def test_ledger_csv_round_trip(spark, scratch):
    ids = spark.createDataFrame([(3,), (1,), (2,)], ID_LEDGER)
    write_csv(ids, os.path.join(scratch, "ledger"))
    write_csv(ids.where("movie_id > 1"), os.path.join(scratch, "ledger"))
    back = read_csv(spark, os.path.join(scratch, "ledger"), ID_LEDGER, encoding="UTF-8")
    assert sorted(r.movie_id for r in back.collect()) == [2, 3]


def test_missing_table_reads_as_empty_but_other_errors_raise(spark, scratch):
    assert read_or_empty(spark, os.path.join(scratch, "nothing"), ID_LEDGER).count() == 0
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.parquet"), "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        read_or_empty(spark, bad, ID_LEDGER).count()
    with pytest.raises(AnalysisException):
        read_table(spark, os.path.join(scratch, "nothing"), ID_LEDGER)


def test_overwrite_replaces_all_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    schema = "movie_id bigint, date string"
    overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], schema), path,
                    spark.createDataFrame([], schema).schema, partition_by=["date"])
    overwrite_table(spark.createDataFrame([(3, "c")], schema), path,
                    spark.createDataFrame([], schema).schema, partition_by=["date"])
    assert [(r.movie_id, str(r.date)) for r in read_parquet_dir(spark, path).collect()] == [(3, "c")]


def test_value_counts_and_ranges(spark):
    df = spark.createDataFrame([("2024-01-02",), ("2024-01-01",), (None,), ("2024-01-02",)], "date string")
    assert sorted((r.date, r["count"]) for r in Q.value_counts(df, "date").collect()) == [("2024-01-01", 1), ("2024-01-02", 2)]
    r = Q.column_range(df, "date").first()
    assert (r.min_date, r.max_date, r.days) == ("2024-01-01", "2024-01-02", 2)
    empty = Q.column_range(spark.createDataFrame([], "date string"), "date").first()
    assert (empty.min_date, empty.max_date, empty.days) == (None, None, 0)


def test_duplicate_counts_treat_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (None, None), (None, None), (2, 1.0)], "a long, b double")
    r = Q.duplicate_count(df).first()
    assert (r.total_rows, r.distinct_rows, r.duplicate_rows) == (5, 3, 2)


def test_duplicate_count_deals_more_rows_to_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "TASK_ROWS", 100)
    dealt, write = [], DataFrameWriter.parquet
    settings = ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum")
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (dealt.append([spark.conf.get(s, None) for s in settings]), write(*a, **k))[1])
    before = [spark.conf.get(s, None) for s in settings]
    assert tuple(Q.duplicate_count(spark.range(5000).select(F.col("id") % 4000)).first()) == (5000, 4000, 1000)
    assert dealt == [["51", "51"]] and [spark.conf.get(s, None) for s in settings] == before
