"""Physical plan shapes: pushed filters, single scans, broadcasts, and no Python per row."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tests.test_skew import conf
from wxarchive.operators import catalog as cat
from wxarchive.operators import climate
from wxarchive.operators import observations as obs
from wxarchive.operators.joins import broadcast_if_small, fits
from wxarchive.plans import queries
from wxarchive.sources.archive import open_archive
from wxarchive.sources.daily import load_daily


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def arc(spark, tables_root):
    return open_archive(spark, f"{tables_root}/sf0.001")


def test_filters_reach_the_scan(arc):
    text = plan(obs.rainfall_by_country_year(load_daily(arc)))
    assert "PushedFilters: [IsNotNull(element), EqualTo(element,PRCP)]" in text
    assert "ReadSchema: struct<id:string,obs_date:string,element:string,value:double>" in text
    series = plan(obs.country_series(load_daily(arc), "NZ"))
    assert "StringStartsWith(id,NZ)" in series


def test_inventory_summary_one_scan_one_shuffle(arc):
    text = plan(cat.inventory_summary(arc.inventory), "simple")
    assert text.count("FileScan parquet") == 1
    assert text.count("Exchange hashpartitioning") == 1


def test_lookups_are_broadcast(arc):
    text = plan(arc.catalog(), "simple")
    assert text.count("BroadcastHashJoin") >= 2
    assert "BroadcastExchange" in text


@pytest.mark.parametrize("job", [obs.station_year_completeness, climate.daily_weather])
def test_readings_are_shuffled_once(arc, job):
    text = plan(job(load_daily(arc)), "simple")
    assert text.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("job", [climate.daily_weather])
def test_values_are_compared_by_hash_aggregates(arc, job):
    """Sets of values would be kept as objects, which soon fall back to sorting."""
    text = plan(job(load_daily(arc)), "simple")
    assert "ObjectHashAggregate" not in text and "SortAggregate" not in text


def test_broadcasts_are_bounded_by_bytes(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("id"), F.repeat(F.lit("x"), F.lit(100)).alias("name"))
    daily = rows.select("id")
    for limit, strategy in ((1000 * 130, "BroadcastHashJoin"), (1000 * 100, "SortMergeJoin")):
        assert fits(rows, max_bytes=limit) == (strategy == "BroadcastHashJoin")
        known = broadcast_if_small(rows, max_bytes=limit).withColumnRenamed("id", "other")
        with conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            assert strategy in plan(daily.join(known, F.col("id") == F.col("other")), "simple")
