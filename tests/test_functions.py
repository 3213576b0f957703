"""Column expressions: date parsing and great-circle distances."""

from __future__ import annotations

import datetime
import math
import re

import pytest
from pyspark.sql import functions as F

from wxarchive.functions.columns import days_in_year, parse_obs_date
from wxarchive.operators.observations import late_arriving_rows
from wxarchive.schemas import DAILY_RAW_SCHEMA
from wxarchive.sources.daily import type_daily

# (text, expected date) including impossible days, wrong lengths, dashes, signs and spaces.
DATE_CASES = [
    ("20170101", datetime.date(2017, 1, 1)),
    ("20160229", datetime.date(2016, 2, 29)),
    ("20000229", datetime.date(2000, 2, 29)),
    ("19000229", None),
    ("20150229", None),
    ("20170230", None),
    ("20190431", None),
    ("19991332", None),
    ("20150000", None),
    ("20171200", None),
    ("2021013", None),
    ("201701011", None),
    ("2010-06-01", None),
    ("+2017010", None),
    (" 2017010", None),
    ("2017010 ", None),
    ("2017 101", None),
    ("2017.101", None),
    ("2017010a", None),
    ("", None),
    (None, None),
]


def test_parse_obs_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "obs_date string")
    got = [r["d"] for r in df.select(parse_obs_date("obs_date").alias("d")).collect()]
    assert got == [d for _, d in DATE_CASES]


def test_parse_obs_date_takes_eight_digits_only(spark):
    texts = ["101.0000", "2017011 ", " 2017011", "201701T1", "2017011T", "+2017011", "2017 1 1", "2017-1-1", "201701\t1", "２０１７0101"]
    df = spark.createDataFrame([(t,) for t in texts], "obs_date string")
    assert df.where(parse_obs_date("obs_date").isNotNull()).count() == 0


def test_code_that_filters_and_groups_by_dates_is_compiled(spark, tmp_path, capsys):
    """The JVM interprets methods of more than 8000 bytes, which makes each row many times dearer."""
    spark.createDataFrame([("XX1", "20010101", "TMAX", 1.0, None, None, None, None, 2002)], DAILY_RAW_SCHEMA).write.parquet(f"{tmp_path}/daily")
    daily = type_daily(spark.read.parquet(f"{tmp_path}/daily"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        late_arriving_rows(daily).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_parse_obs_date_agrees_with_pattern(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "obs_date string")
    pattern = F.when(F.length("obs_date") == 8, F.try_to_date("obs_date", "yyyyMMdd"))
    assert df.where(~parse_obs_date("obs_date").eqNullSafe(pattern)).count() == 0


def test_days_in_year(spark):
    df = spark.createDataFrame([(1900,), (2000,), (2016,), (2017,)], "y int")
    assert [r[0] for r in df.select(days_in_year("y")).collect()] == [365, 366, 366, 365]


# (lat1, lon1, lat2, lon2, km) with radius 6373.0, to 0.001 km.
DISTANCE_CASES = [
    (-89.92, 0.0, -89.92, 0.0, 0.0),
    (0.0, 0.0, 0.0, 1.0, 111.230),
    (0.0, 179.5, 0.0, -179.5, 111.230),
    (0.0, 0.0, 90.0, 0.0, 10010.685),
    (0.0, 0.0, 0.0, 180.0, 20021.370),
]
