"""The readers and operators on a hand-checked raw archive (yearly gzip CSV and fixed-width text)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.edge_archive import write_raw_archive
from wxarchive.operators import catalog as cat
from wxarchive.operators import census
from wxarchive.operators import observations as obs
from wxarchive.sources.archive import open_archive
from wxarchive.sources.daily import MissingYearError, check_years_present, load_daily


def n(i: int) -> str:
    """The station id ending in number i."""
    return {
        1: "NZM00000001", 2: "NZM00000002", 3: "NZM00000003", 4: "USC00000004",
        5: "USW00000005", 6: "CA000000006", 7: "XX000000007", 99: "USC00000099",
    }[i]


@pytest.fixture(scope="module")
def arc(spark, tmp_path_factory):
    root = write_raw_archive(str(tmp_path_factory.mktemp("raw")))
    return open_archive(spark, root, fmt="text")


@pytest.fixture(scope="module")
def catalog(arc):
    return arc.catalog().cache()


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_daily_files_by_year(arc):
    assert load_daily(arc, years=[2016]).count() == 4
    assert load_daily(arc, years=[2017]).count() == 8
    assert load_daily(arc).count() == 12
    assert load_daily(arc, years=[2016], raw=True).schema["obs_date"].dataType.simpleString() == "string"


def test_missing_year_is_an_error(arc):
    with pytest.raises(MissingYearError):
        check_years_present(arc.daily, [2016, 2015])
    with pytest.raises(Exception):
        load_daily(arc, years=[2015]).count()


def test_station_fields(arc):
    rows = {r["id"]: r for r in arc.stations.collect()}
    assert rows[n(1)]["wmo_id"] == "09301" and rows[n(1)]["gsn_flag"] == "GSN"
    assert rows[n(2)]["gsn_flag"] is None and rows[n(2)]["wmo_id"] is None
    assert rows[n(3)]["elevation"] is None and rows[n(3)]["name"] == "OUTER ISLE, EAST"
    assert rows[n(3)]["longitude"] == -176.5
    assert rows[n(4)]["state"] == "CA" and rows[n(4)]["hcn_crn_flag"] == "HCN"
    assert rows[n(5)]["hcn_crn_flag"] == "CRN" and rows[n(5)]["gsn_flag"] is None


def test_catalog_filters(catalog):
    assert ids(census.without_wmo_id(catalog)) == sorted(n(i) for i in (2, 3, 5, 6, 7))
    assert ids(census.having_all_core(catalog)) == [n(1)]
    assert ids(census.precipitation_only_stations(catalog)) == sorted([n(2), n(5)])
    assert ids(census.having_other_elements(catalog)) == sorted([n(1), n(3)])
    assert ids(census.active_since(catalog, 2017)) == sorted([n(1), n(4), n(5)])
    assert ids(census.in_network(catalog, "GSN")) == sorted([n(1), n(4)])
    assert ids(census.in_network(catalog, "HCN")) == [n(4)]
    assert ids(census.in_network(catalog, "CRN")) == [n(5)]
    assert ids(census.in_multiple_networks(catalog)) == [n(4)]
    assert ids(census.in_any_network(catalog)) == sorted([n(1), n(4), n(5)])
    assert ids(census.southern_hemisphere(catalog)) == sorted([n(1), n(2), n(3)])


def test_catalog_rows(catalog):
    rows = {r["id"]: r for r in catalog.collect()}
    assert len(rows) == 7 and len(catalog.columns) == 18
    assert rows[n(7)]["country_name"] is None and rows[n(7)]["num_elements"] is None
    assert rows[n(3)]["num_core_elements"] == 0 and rows[n(3)]["num_other_elements"] == 1
    assert rows[n(3)]["has_prcp"] is False
    states = {i: rows[i]["state_name"] for i in rows}
    assert states[n(4)] == states[n(5)] == "CALIFORNIA"
    assert all(states[i] is None for i in rows if i not in (n(4), n(5)))


def test_counts_per_country_and_state(arc):
    per_country = {r["code"]: r["num_stations"] for r in census.stations_per_country(arc.countries, arc.stations).collect()}
    assert per_country == {"CA": 1, "FR": 0, "NZ": 3, "US": 2}
    per_state = {r["code"]: r["num_stations"] for r in census.stations_per_state(arc.states, arc.stations).collect()}
    assert per_state == {"CA": 2, "TX": 0}


def test_country_series_and_years(arc):
    series = obs.country_series(load_daily(arc), "NZ")
    assert series.count() == 4
    assert obs.years_covered(series).first()["num_years"] == 2


def test_element_counts(arc):
    counts = {r["element"]: r["num_observations"] for r in obs.element_counts(load_daily(arc)).collect()}
    assert counts == {"PRCP": 5, "TMAX": 2, "TMIN": 5}


def test_daily_means(arc):
    import datetime

    day = datetime.date(2017, 1, 1)
    overall = obs.daily_mean(load_daily(arc)).where((F.col("obs_date") == day) & (F.col("element") == "TMIN")).first()
    nz = obs.country_daily_mean(load_daily(arc), "NZ").where((F.col("obs_date") == day) & (F.col("element") == "TMIN")).first()
    assert overall["mean_value"] == 70.0 and nz["mean_value"] == 100.0


def test_rainfall(arc):
    rows = {(r["country_code"], r["year"]): r["mean_rainfall"] for r in obs.rainfall_by_country_year(load_daily(arc)).collect()}
    assert rows == {("NZ", 2016): 10.0, ("NZ", 2017): 15.0, ("US", 2017): 8.0}


def test_observations_keep_every_row(arc, catalog):
    joined = cat.attach_station(load_daily(arc), catalog)
    assert joined.count() == 12
    assert joined.where(F.col("id") == n(99)).first()["country_name"] is None
