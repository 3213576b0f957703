"""Observation operators on small made-up rows checked by hand."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from wxarchive.operators import observations as obs

D = datetime.date


def test_station_element_gaps(spark):
    # Made-up readings: a leap year with a long break, a repeat, a NULL value and a single-day year.
    rows = [
        ("A", D(2016, 1, 1), "PRCP", 1.0),
        ("A", D(2016, 1, 5), "PRCP", 2.0),
        ("A", D(2016, 1, 5), "PRCP", 2.0),
        ("A", D(2016, 3, 1), "PRCP", None),
        ("A", D(2016, 12, 31), "PRCP", 0.0),
        ("A", D(2017, 7, 1), "PRCP", 0.0),
        ("A", None, "PRCP", 3.0),
        ("B", D(2017, 1, 1), "TMAX", None),
    ]
    daily = spark.createDataFrame(rows, "id string, obs_date date, element string, value double")
    got = {(r["id"], r["year"]): (r["days_observed"], r["longest_gap_days"]) for r in obs.station_element_gaps(daily).collect()}
    # 2016: 3 days inside Jan 1..5, 360 days between Jan 5 and Dec 31. 2017: 181 days before Jul 1, 183 after.
    assert got == {("A", 2016): (3, 360), ("A", 2017): (1, 183)}


def test_station_record_highs(spark):
    # Made-up readings: a record equalled in a later year keeps the first year; the sentinel never counts.
    rows = [
        ("A", D(2001, 7, 4), "TMAX", 300.0),
        ("A", D(2005, 7, 4), "TMAX", 310.0),
        ("A", D(2009, 7, 4), "TMAX", 310.0),
        ("A", D(2010, 7, 4), "TMAX", None),
        ("A", D(2011, 7, 4), "TMIN", 400.0),
        ("A", D(2004, 2, 29), "TMAX", -9999.0),
        ("A", D(2008, 2, 29), "TMAX", 10.0),
    ]
    daily = spark.createDataFrame(rows, "id string, obs_date date, element string, value double").withColumn("quality_flag", F.lit(None).cast("string"))
    got = {(r["month"], r["day"]): (r["record_tmax"], r["record_year"], r["num_values"]) for r in obs.station_record_highs(daily).collect()}
    assert got == {(7, 4): (310.0, 2005, 3), (2, 29): (10.0, 2008, 1)}


def test_station_climate_normals(spark):
    # Made-up readings: ten Januaries with 24 days of TMAX 100 and PRCP 2, one thin January, a sentinel,
    # a second source on one day, and a year outside the window.
    rows = []
    for year in range(2001, 2011):
        for day in range(1, 25):
            rows += [("A", D(year, 1, day), "TMAX", 100.0), ("A", D(year, 1, day), "PRCP", 2.0)]
    rows += [("A", D(2011, 1, d), "TMAX", 500.0) for d in range(1, 10)]
    rows += [("A", D(2001, 1, 25), "TMAX", -9999.0), ("A", D(2001, 1, 1), "TMAX", 120.0)]
    rows += [("A", D(1980, 1, d), "TMAX", 900.0) for d in range(1, 31)]
    daily = spark.createDataFrame(rows, "id string, obs_date date, element string, value double").withColumn("quality_flag", F.lit(None).cast("string"))
    got = {(r["element"], r["month"]): (round(r["normal_value"], 6), r["num_years"]) for r in obs.station_climate_normals(daily).collect()}
    # 2001's January mean is (23 * 100 + 110) / 24; the other nine are 100. PRCP totals are 48 each year.
    jan_2001 = (23 * 100 + 110) / 24
    assert got == {("TMAX", 1): (round((jan_2001 + 9 * 100) / 10, 6), 10), ("PRCP", 1): (48.0, 10)}


def test_station_snow_seasons(spark):
    # Made-up stations: N in the north with a winter across New Year, S in the south, U unknown.
    catalog = spark.createDataFrame([("N", 45.0), ("S", -40.0), ("U", None)], "id string, latitude double")
    rows = [
        ("N", D(2000, 11, 20), "SNWD", 30.0),
        ("N", D(2001, 3, 2), "SNWD", 10.0),
        ("N", D(2001, 3, 2), "SNWD", 12.0),
        ("N", D(2001, 4, 1), "SNWD", 0.0),
        ("N", D(2001, 5, 1), "SNWD", -9999.0),
        ("N", D(2001, 12, 5), "SNOW", 40.0),
        ("S", D(2001, 6, 10), "SNWD", 5.0),
        ("S", D(2001, 8, 20), "SNWD", 5.0),
        ("U", D(2001, 1, 1), "SNWD", 5.0),
    ]
    daily = spark.createDataFrame(rows, "id string, obs_date date, element string, value double")
    got = {(r["id"], r["season"]): (r["first_snow"], r["last_snow"], r["snow_days"], r["season_days"]) for r in obs.station_snow_seasons(daily, catalog).collect()}
    assert got == {
        ("N", 2000): (D(2000, 11, 20), D(2001, 3, 2), 2, 103),
        ("S", 2001): (D(2001, 6, 10), D(2001, 8, 20), 2, 72),
    }


def test_silent_years_and_sentinels_are_gaps(spark):
    # Made-up readings: 2001 has only -9999, 2002 nothing at all, 2003 one value again.
    rows = [("S", datetime.date(2000, 1, 1), 5.0), ("S", datetime.date(2001, 7, 1), -9999.0), ("S", datetime.date(2003, 12, 31), 6.0)]
    daily = spark.createDataFrame([(i, d, "PRCP", v) for i, d, v in rows], "id string, obs_date date, element string, value double")
    found = {r["year"]: (r["days_observed"], r["longest_gap_days"]) for r in obs.station_element_gaps(daily).collect()}
    assert found == {2000: (1, 365), 2001: (0, 365), 2002: (0, 365), 2003: (1, 364)}


def test_flagged_values_set_no_record(spark):
    # Made-up readings: the highest one failed its quality check.
    rows = [("S", datetime.date(2000, 1, 1), "TMAX", 5.0, None), ("S", datetime.date(2001, 1, 1), "TMAX", 99.0, "X")]
    daily = spark.createDataFrame(rows, "id string, obs_date date, element string, value double, quality_flag string")
    assert [(r["record_tmax"], r["record_year"]) for r in obs.station_record_highs(daily).collect()] == [(5.0, 2000)]
