"""Streaming jobs over a landing folder the tests fill year by year, with stops and restarts."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wxarchive.operators import observations as obs
from wxarchive.sources.archive import open_archive
from wxarchive.sources.daily import load_daily
from wxarchive.streaming import jobs

YEARS = list(range(1995, 2025))


def land(raw, landing: str, years) -> None:
    for year in years:
        raw.where(F.col("file_year") == year).write.mode("append").partitionBy("file_year").parquet(landing)


@pytest.fixture(scope="module")
def arc(spark, tables_root):
    return open_archive(spark, f"{tables_root}/sf0.001")


def test_ingest_resumes_without_gaps_or_copies(spark, arc, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    land(arc.daily, landing, YEARS[:10])
    first = jobs.ingest_daily(spark, landing, table, ckpt, files_per_trigger=2)
    assert first.count() == load_daily(arc, years=YEARS[:10]).count()
    # Restart with nothing new: nothing is written twice.
    assert jobs.ingest_daily(spark, landing, table, ckpt).count() == first.count()
    land(arc.daily, landing, YEARS[10:])
    final = jobs.ingest_daily(spark, landing, table, ckpt, files_per_trigger=3)
    assert_same_rows(final.collect(), load_daily(arc).collect(), "ingest")


def test_many_small_files_make_one_batch(spark, arc, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(arc.daily, landing, YEARS[:12])
    jobs.stream_station_activity(spark, landing, out, ckpt)
    assert jobs.commits(spark, f"{out}/log").count() == 1


def test_rainfall_stream_equals_batch(spark, arc, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(arc.daily, landing, YEARS[:15])
    jobs.stream_rainfall_by_country_year(spark, landing, out, ckpt)
    land(arc.daily, landing, YEARS[15:])
    got = jobs.stream_rainfall_by_country_year(spark, landing, out, ckpt)
    assert_same_rows(got.collect(), obs.rainfall_by_country_year(load_daily(arc)).collect(), "rainfall stream")


def test_means_keep_no_state(spark, arc, tmp_path):
    land(arc.daily, str(tmp_path / "in"), YEARS[:2])
    jobs.stream_rainfall_by_country_year(spark, str(tmp_path / "in"), str(tmp_path / "rain"), str(tmp_path / "c1"))
    jobs.stream_country_daily_mean(spark, *(str(tmp_path / p) for p in ("in", "means", "dropped", "c2")))
    assert (tmp_path / "c1" / "commits").exists() and (tmp_path / "c2" / "means" / "commits").exists()
    assert not list(tmp_path.rglob("state"))


def test_unpaired_stream_drops_days_paired_later(spark, tmp_path):
    # Made-up rows: day 1 gets its TMAX one file later, day 2 never does.
    raw = spark.createDataFrame(
        [
            ("ST1", "20000101", "TMIN", 1.0, None, None, "S", None, 2000),
            ("ST1", "20000102", "TMIN", None, None, None, "S", None, 2000),
            ("ST1", "20000102", "TMIN", None, None, None, "S", None, 2000),
            ("ST1", "2000013", "TMIN", 1.0, None, None, "S", None, 2000),
            ("ST1", "20000101", "TMAX", 9.0, None, None, "S", None, 2001),
            ("ST2", "20010101", "TMAX", 9.0, None, None, "S", None, 2001),
        ],
        "id string, obs_date string, element string, value double, measurement_flag string, quality_flag string, "
        "source_flag string, observation_time string, file_year int",
    )
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(raw, landing, [2000])
    before = {(r["id"], r["obs_date"]) for r in jobs.stream_unpaired_days(spark, landing, out, ckpt).collect()}
    assert before == {("ST1", datetime.date(2000, 1, 1)), ("ST1", datetime.date(2000, 1, 2)), ("ST1", None)}
    land(raw, landing, [2001])
    after = {(r["id"], r["obs_date"]) for r in jobs.stream_unpaired_days(spark, landing, out, ckpt).collect()}
    assert after == {("ST1", datetime.date(2000, 1, 2)), ("ST1", None)}


def test_country_mean_with_lateness(spark, arc, tmp_path):
    landing, out, dropped, ckpt = (str(tmp_path / p) for p in ("in", "out", "dropped", "ckpt"))
    land(arc.daily, landing, YEARS[:12])
    jobs.stream_country_daily_mean(spark, landing, out, dropped, ckpt, code="US")
    land(arc.daily, landing, YEARS[12:])
    means, late = jobs.stream_country_daily_mean(spark, landing, out, dropped, ckpt, code="US")
    daily = obs.country_series(load_daily(arc), "US")
    accepted = daily.where(jobs.accepted_within(1))
    assert_same_rows(means.collect(), obs.daily_mean(accepted).collect(), "lateness means")
    assert late.count() == daily.count() - accepted.count()


def test_station_activity(spark, arc, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(arc.daily, landing, YEARS)
    got = {r["id"]: r for r in jobs.stream_station_activity(spark, landing, out, ckpt).collect()}
    exact = (
        load_daily(arc)
        .where(F.col("obs_date").isNotNull())
        .groupBy("id")
        .agg(F.min("obs_date").alias("a"), F.max("obs_date").alias("b"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    newest = max(r["b"] for r in exact)
    for r in exact:
        g = got[r["id"]]
        assert (g["first_seen"], g["last_seen"], g["num_rows"]) == (r["a"], r["b"], r["n"])
        assert g["silent"] == ((newest - r["b"]).days > 365)


def test_station_goes_silent_and_returns(spark, tmp_path):
    # Made-up rows: ST2 stops after 2000, then reports again in a 2003 file.
    schema = (
        "id string, obs_date string, element string, value double, measurement_flag string, quality_flag string, "
        "source_flag string, observation_time string, file_year int"
    )
    rows = [("ST1", f"{y}0601", "PRCP", 1.0, None, None, "S", None, y) for y in (2000, 2001, 2002, 2003)]
    rows += [("ST2", "20000601", "PRCP", 1.0, None, None, "S", None, 2000)]
    raw = spark.createDataFrame(rows + [("ST2", "20030101", "PRCP", 1.0, None, None, "S", None, 2003)], schema)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(raw, landing, [2000, 2001, 2002])
    mid = {r["id"]: r["silent"] for r in jobs.stream_station_activity(spark, landing, out, ckpt).collect()}
    assert mid == {"ST1": False, "ST2": True}
    land(raw, landing, [2003])
    end = {r["id"]: (r["silent"], r["num_rows"]) for r in jobs.stream_station_activity(spark, landing, out, ckpt).collect()}
    assert end == {"ST1": (False, 4), "ST2": (False, 2)}


def test_nothing_landed_yet(spark, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    assert jobs.ingest_daily(spark, str(landing), str(tmp_path / "t"), str(tmp_path / "c1")).count() == 0
    assert jobs.stream_rainfall_by_country_year(spark, str(landing), str(tmp_path / "o"), str(tmp_path / "c2")).count() == 0


def test_replayed_batch_is_written_once(spark, tmp_path):
    # Made-up rows standing for one micro-batch that Spark runs again after a restart.
    batch = spark.createDataFrame([("NZ", 2000, 1.5), ("US", 2000, 2.5)], jobs.RAINFALL_SCHEMA)
    sink = jobs._versioned_sink(str(tmp_path / "out"))
    sink(batch, 0)
    sink(batch, 0)
    sink(batch.where("country_code = 'NZ'").selectExpr("country_code", "year", "mean_rainfall + 1 AS mean_rainfall"), 1)
    got = {(r["country_code"], r["mean_rainfall"]) for r in jobs.latest_versions(spark, str(tmp_path / "out"), ["country_code", "year"], jobs.RAINFALL_SCHEMA).collect()}
    assert got == {("NZ", 2.5), ("US", 2.5)}


def test_interrupted_batch_is_written_in_full(spark, tmp_path):
    # Made-up rows. The first attempt stored its rows but stopped before it was complete.
    batch = spark.createDataFrame([("NZ", 2000, 1.5), ("US", 2000, 2.5)], jobs.RAINFALL_SCHEMA)
    out = tmp_path / "out"
    batch.limit(1).write.parquet(str(out / "data" / "attempt=broken"))
    (out / "data" / "attempt=empty" / "_temporary").mkdir(parents=True)
    jobs._versioned_sink(str(out))(batch, 0)
    got = jobs.latest_versions(spark, str(out), ["country_code", "year"], jobs.RAINFALL_SCHEMA)
    assert_same_rows(got.collect(), batch.collect(), "interrupted batch")


def test_future_date_costs_no_other_row(spark, tmp_path):
    # Made-up rows: the 2000 file holds one date far in the future.
    rows = [("NZ1", d, "TMAX", v, None, None, "S", None, y) for d, v, y in (("20000101", 1.0, 2000), ("20990101", 5.0, 2000), ("20010101", 3.0, 2001))]
    raw = spark.createDataFrame(
        rows,
        "id string, obs_date string, element string, value double, measurement_flag string, quality_flag string, "
        "source_flag string, observation_time string, file_year int",
    )
    landing, out, dropped, ckpt = (str(tmp_path / p) for p in ("in", "out", "dropped", "ckpt"))
    for year in (2000, 2001):
        land(raw, landing, [year])
        means, late = jobs.stream_country_daily_mean(spark, landing, out, dropped, ckpt)
    assert sorted((r["obs_date"].year, r["mean_value"]) for r in means.collect()) == [(2000, 1.0), (2001, 3.0), (2099, 5.0)]
    assert late.count() == 0


def test_rain_alerts_follow_late_rows_and_restarts(spark, tmp_path):
    # Made-up rain across the turn of a year; the middle day arrives a file later, and one row is repeated.
    def rain(day, value, year, flag=None):
        return ("ST1", day, "PRCP", value, None, flag, "S", None, year)

    raw = spark.createDataFrame(
        [
            rain("20001230", 200.0, 2000),
            rain("20001230", 200.0, 2000),
            rain("20010101", 250.0, 2001),
            rain("20010105", 900.0, 2001, "X"),
            rain("20010109", 500.0, 2001),
            rain("20001231", 60.0, 2002),
        ],
        "id string, obs_date string, element string, value double, measurement_flag string, quality_flag string, "
        "source_flag string, observation_time string, file_year int",
    )
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(raw, landing, [2000, 2001])
    alone = (datetime.date(2001, 1, 9), 500.0, 1)
    assert [tuple(r)[1:] for r in jobs.stream_heavy_rain(spark, landing, out, ckpt, files_per_trigger=1).collect()] == [alone]
    land(raw, landing, [2002])
    for _ in range(2):
        found = sorted(tuple(r)[1:] for r in jobs.stream_heavy_rain(spark, landing, out, ckpt).collect())
        assert found == [(datetime.date(2001, 1, 1), 510.0, 3), alone]
