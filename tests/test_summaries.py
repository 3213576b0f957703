"""Stored summaries: equal to a full run, and recomputed only where a file changed."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.edge_archive import write_raw_archive
from wxarchive.operators import observations as obs
from wxarchive.sources.archive import open_archive
from wxarchive.sources.daily import load_daily
from wxarchive.sources.summaries import archive_summary, count_stations, refresh_summaries, summarise


@pytest.fixture(scope="module")
def summarised(spark, tables_root, tmp_path_factory):
    arc = open_archive(spark, f"{tables_root}/odd")
    store = str(tmp_path_factory.mktemp("summaries"))
    refresh_summaries(arc, store)
    assert refresh_summaries(arc, store) == []
    return load_daily(arc).where("file_year is not null"), store


def test_means_equal_a_full_run(spark, summarised):
    daily, store = summarised
    means = summarise(spark, store, "obs_date", "element").select("obs_date", "element", "mean_value")
    assert_same_rows(means.collect(), obs.daily_mean(daily).select("obs_date", "element", "mean_value").collect(), "daily means")
    rain = summarise(spark, store, "country_code", F.year("obs_date").alias("year"), where="element = 'PRCP' and obs_date is not null")
    assert_same_rows(rain.select("country_code", "year", "mean_value").collect(), obs.rainfall_by_country_year(daily).collect(), "rainfall")
    counts = summarise(spark, store, "element").select("element", "num_observations")
    assert_same_rows(counts.collect(), daily.groupBy("element").count().collect(), "element counts")


def test_station_counts_for_any_years(spark, summarised):
    daily, store = summarised
    for years in (None, [1999], [2001, 2003, 2010], []):
        rows = daily if years is None else daily.where(F.col("file_year").isin(years))
        expected = rows.where("id is not null").groupBy("element").agg(F.countDistinct("id"))
        assert_same_rows(count_stations(spark, store, "element", years=years).collect(), expected.collect(), f"stations of {years}")


def test_new_delivery_recomputes_its_part_only(spark, tmp_path):
    root, store = write_raw_archive(str(tmp_path / "raw")), str(tmp_path / "store")
    assert refresh_summaries(open_archive(spark, root, fmt="text"), store) == [2016, 2017]
    with gzip.open(f"{root}/daily/2016.csv.gz", "wt") as f:
        f.write("NZM00000001,20160101,TMAX,225,,,S,\nNZM00000009,20160101,TMAX,,,,S,\n")
    with gzip.open(f"{root}/daily/2018.csv.gz", "wt") as f:
        f.write("NZM00000009,20180101,TMAX,235,,,S,\n")
    assert refresh_summaries(open_archive(spark, root, fmt="text"), store) == [2016, 2018]
    parts = spark.read.parquet(f"{store}/days").groupBy("file_year").agg(F.countDistinct("load").alias("loads"))
    assert {r["file_year"]: r["loads"] for r in parts.collect()} == {2016: 2, 2017: 1, 2018: 1}
    found = {(r["country_code"], r["element"]): tuple(r)[2:] for r in archive_summary(spark, store).collect()}
    assert found["NZ", "TMAX"] == (3, 2, 230.0, 2)
    assert found["NZ", "TMIN"] == (2, 2, 100.0, 1)
    assert ("CA", "TMIN") not in found
