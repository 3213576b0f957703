"""Climate classes and published-layout jobs on small made-up rows checked by hand."""

from __future__ import annotations

import datetime

from tests.edge_archive import write_raw_archive
from wxarchive.operators import climate, indices
from wxarchive.plans import queries
from wxarchive.sources.archive import open_archive

DAILY = "id string, obs_date date, element string, value double, quality_flag string"


def _year(station: str, temperatures: list[float], rain: list[float]):
    """One reading per month: °C and mm a day, stored in tenths, with TMAX and TMIN 4 degrees apart."""
    for month, (t, p) in enumerate(zip(temperatures, rain, strict=True), 1):
        day = datetime.date(2001, month, 15)
        yield from ((station, day, "TMAX", (t + 2) * 10, None), (station, day, "TMIN", (t - 2) * 10, None), (station, day, "PRCP", p * 10, None))


def test_climate_classes(spark):
    # Made-up stations, one per kind of climate.
    north = [-2, 0, 4, 9, 14, 18, 20, 19, 15, 9, 4, 0]
    mild = [9, 10, 12, 14, 18, 22, 25, 25, 22, 18, 13, 10]
    rows = [
        *_year("rainforest", [26] * 12, [8] * 12),
        *_year("savanna", [26] * 12, [0, 0, 0, 1, 6, 8, 8, 8, 6, 2, 0, 0]),
        *_year("desert", [24] * 12, [0.1] * 12),
        *_year("steppe", mild, [0.9] * 12),
        *_year("mediterranean", mild, [4, 4, 3, 2, 1, 0.2, 0.1, 0.2, 1, 3, 4, 4]),
        *_year("southern", mild[6:] + mild[:6], [0.1, 0.2, 1, 3, 4, 4, 4, 4, 3, 2, 1, 0.2]),
        *_year("continental", north, [2] * 12),
        *_year("tundra", [-20] * 8 + [1, 5, 5, 1], [1] * 12),
        *_year("ice", [-30] * 12, [0.1] * 12),
        *list(_year("eleven", [10] * 12, [2] * 12))[3:],
    ]
    stations = spark.createDataFrame([("ice", -80.0), ("ice", -79.0), (None, 1.0)], "id string, latitude double")
    found = {r["id"]: r for r in climate.climate_classes(spark.createDataFrame([(i, d, e, float(v), q) for i, d, e, v, q in rows], DAILY), stations).collect()}
    assert {i: r["climate_class"] for i, r in found.items()} == {
        "rainforest": "Af",
        "savanna": "Aw",
        "desert": "BWh",
        "steppe": "BSk",
        "mediterranean": "Csa",
        "southern": "Csa",
        "continental": "Dfb",
        "tundra": "ET",
        "ice": "EF",
    }
    assert found["ice"]["latitude"] == -80.0 and found["desert"]["latitude"] is None
    assert abs(found["rainforest"]["annual_rainfall"] - 8 * 365.25) < 1e-6 and abs(found["rainforest"]["mean_temperature"] - 26) < 1e-9


def test_seasons_cross_the_turn_of_the_year(spark):
    # Made-up readings: December to February in ten winters, each a little wetter; the last lacks January.
    rows = [("S", datetime.date(y + (m < 12), m, 1), "PRCP", float(y - 1990), None) for y in range(1990, 2001) for m in (12, 1, 2) if (y, m) != (2000, 1)]
    found = sorted(climate.rainfall_deficiency(spark.createDataFrame(rows, DAILY)).collect(), key=lambda r: r["year"])
    assert [(r["year"], r["month"], r["rainfall_3m"], r["percentile"], r["deficient"]) for r in found] == [
        (1991 + k, 2, float(k), (k + 1) / 10, k == 0) for k in range(10)
    ]


def test_named_jobs_run_on_the_published_layout(spark, tmp_path):
    root = write_raw_archive(str(tmp_path / "raw"))
    arc = open_archive(spark, root, fmt="text")
    assert queries.station_catalog(spark, arc).count() == 7
    assert queries.rainfall_by_country_year(spark, arc).count() == 3
    assert {r["dataset"]: r["num_files"] for r in queries.dataset_size_profile(spark, arc).collect()}["daily"] == 2
    assert queries.load_daily_observations(spark, arc, years=[2017]).count() == 8
    assert queries.weather_archive_batch(spark, arc).count() == 7


def test_plain_csv_years_and_text_fields(spark, tmp_path):
    # Made-up rows: leading zeros, an unreadable number, a quoted comma and a doubled quote survive as text.
    daily = tmp_path / "daily"
    daily.mkdir()
    (daily / "2001.csv").write_text('00A,20010101,PRCP,007,,,S,0700\nB,2001xx01,PRCP,much,"a,b","say ""x""",,\n')
    arc = open_archive(spark, str(tmp_path), fmt="text")
    rows = sorted(tuple(r) for r in arc.daily_text([2001]).collect())
    assert rows == [
        ("00A", "20010101", "PRCP", "007", None, None, "S", "0700", 2001),
        ("B", "2001xx01", "PRCP", "much", "a,b", 'say "x"', None, None, 2001),
    ]


def test_trend_of_warming_and_level_stations(spark):
    # Made-up: one reading a month for twelve years; W warms by 3 tenths a year, L stays level, S is too short.
    rows = []
    for station, slope, years in (("W", 3.0, 12), ("L", 0.0, 12), ("S", 3.0, 9)):
        for year in range(2000, 2000 + years):
            for month in range(1, 13):
                value = 100.0 + slope * (year - 2000)
                rows += [(station, datetime.date(year, month, 5), e, value + d, None) for e, d in (("TMAX", 20.0), ("TMIN", -20.0))]
    # A year that lacks a month does not count.
    rows += [("W", datetime.date(2012, 1, 5), e, 9000.0, None) for e in ("TMAX", "TMIN")]
    found = {r["id"]: tuple(r)[1:] for r in indices.temperature_trends(spark.createDataFrame(rows, DAILY)).collect()}
    assert set(found) == {"W", "L"}
    assert found["W"][:3] == (12, 2000, 2011) and abs(found["W"][3] - 30.0) < 1e-9 and found["W"][4]
    assert found["L"] == (12, 2000, 2011, 0.0, False)


def test_growing_season_in_both_hemispheres(spark):
    # Made-up frosts; the southern season crosses the turn of the year, and G has no frost in 2002.
    frosts = {"N": ["2001-04-10", "2001-04-20", "2001-10-05"], "S": ["2001-06-01", "2001-09-10", "2002-05-20"], "G": ["2001-08-01", "2003-06-01"]}
    mild = {"N": ["2001-06-01", "2001-06-01", "2001-10-04", "2001-12-01"], "S": ["2002-01-01"]}
    rows = [(i, datetime.date.fromisoformat(d), "TMIN", v, None) for part, v in ((frosts, -5.0), (mild, 50.0)) for i, dates in part.items() for d in dates]
    stations = spark.createDataFrame([("N", 40.0), ("S", -40.0), ("G", -40.0)], "id string, latitude double")
    found = {r["id"]: tuple(r)[1:] for r in indices.growing_seasons(spark.createDataFrame(rows, DAILY), stations).collect()}
    assert found == {
        "N": (2001, datetime.date(2001, 4, 20), datetime.date(2001, 10, 5), 167, 2),
        "S": (2001, datetime.date(2001, 9, 10), datetime.date(2002, 5, 20), 251, 1),
    }
