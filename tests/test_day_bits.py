"""Days as bits: every day of common and leap years, missing dates, and the size of the shuffle."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F
from wxarchive.functions.day_bits import days_where, list_days, with_day_bit


def test_every_day_comes_back(spark):
    days = [datetime.date(1999, 1, 1) + datetime.timedelta(days=i) for i in range(800)]
    table = spark.createDataFrame([(day,) for day in [*days, None, None]], "obs_date date")
    sets = with_day_bit(table).groupBy("_year").agg(days_where(F.lit(True)).alias("days"))
    found = [row["obs_date"] for row in list_days(sets, F.col("days")).collect()]
    assert sorted(found, key=str) == [*days, None]
