"""Approximate and sampled estimates against exact answers; the regression against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxarchive.operators import estimates
from wxarchive.operators import observations as obs
from wxarchive.sources.archive import open_archive
from wxarchive.sources.daily import load_daily


@pytest.fixture(scope="module")
def arc(spark, tables_root):
    return open_archive(spark, f"{tables_root}/sf0.01")


def test_approx_distinct_within_five_percent(arc):
    daily = load_daily(arc)
    approx = estimates.approx_distinct_stations_by_country_year(daily)
    exact = obs.country_year_reporting_stations(daily)
    joined = exact.join(approx, ["country_code", "year"], "full_outer").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert abs(r["approx_stations"] - r["num_stations"]) <= 0.05 * r["num_stations"]


def test_approx_median_rank_error(arc):
    daily = load_daily(arc)
    got = estimates.approx_temperature_medians_by_country(daily).collect()
    values = (
        daily.where(F.col("element").isin("TMAX", "TMIN") & F.col("value").isNotNull() & (F.col("value") != -9999))
        .select(F.substring("id", 1, 2).alias("c"), "element", "value")
        .toPandas()
    )
    for r in got:
        v = np.sort(values[(values.c == r["country_code"]) & (values.element == r["element"])]["value"].to_numpy())
        assert len(v) == r["num_values"]
        lo, hi = np.searchsorted(v, r["approx_median"], "left"), np.searchsorted(v, r["approx_median"], "right")
        target = len(v) / 2
        assert lo - 0.01 * len(v) <= target <= hi + 0.01 * len(v)


def test_sampled_rainfall_bounds(arc):
    daily = load_daily(arc)
    sampled = estimates.sampled_rainfall_by_country_year(daily, fraction=0.5, seed=11)
    exact = obs.rainfall_by_country_year(daily)
    rows = sampled.join(exact, ["country_code", "year"]).collect()
    assert rows
    inside = sum(1 for r in rows if r["std_error"] is not None and r["ci_low"] - 3 * r["std_error"] <= r["mean_rainfall"] <= r["ci_high"] + 3 * r["std_error"])
    assert inside >= 0.9 * sum(1 for r in rows if r["std_error"] is not None)


def test_regression_matches_numpy(arc):
    daily = load_daily(arc)
    examples = estimates.regression_examples(daily, arc.catalog()).toPandas()
    fit = {r["term"]: r for r in estimates.temperature_geography_regression(daily, arc.catalog()).collect()}
    x = np.column_stack([np.ones(len(examples)), examples.abs_latitude, examples.elevation_m])
    beta, *_ = np.linalg.lstsq(x, examples.mean_tmax.to_numpy(), rcond=None)
    resid = examples.mean_tmax.to_numpy() - x @ beta
    r2 = 1 - (resid ** 2).sum() / ((examples.mean_tmax - examples.mean_tmax.mean()) ** 2).sum()
    for term, value in zip(["intercept", "abs_latitude", "elevation_m"], beta):
        assert fit[term]["value"] == pytest.approx(value, rel=1e-6, abs=1e-9)
    assert fit["r_squared"]["value"] == pytest.approx(r2, rel=1e-6)
    assert all(r["num_examples"] == len(examples) for r in fit.values())


def test_regression_examples_rules(spark):
    # Made-up stations: A qualifies; B has an unknown elevation; C too few rows; D two locations.
    catalog = spark.createDataFrame(
        [("A", 10.0, 100.0), ("B", 20.0, -999.9), ("C", 30.0, 5.0), ("D", 40.0, 1.0), ("D", 41.0, 1.0)],
        "id string, latitude double, elevation double",
    )
    rows = [(i, "TMAX", 100.0) for i in ("A", "B", "D") for _ in range(365)] + [("C", "TMAX", 1.0)] * 364
    rows += [("A", "TMAX", -9999.0), ("A", "TMAX", None), ("A", "TMIN", 5.0)]
    daily = spark.createDataFrame(rows, "id string, element string, value double")
    got = estimates.regression_examples(daily, catalog).collect()
    assert [(r["id"], r["mean_tmax"]) for r in got] == [("A", 100.0)]
