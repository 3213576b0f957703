"""The archive batch: one run that turns a raw archive into its seven outputs.

1. the station catalog, written once as headerless CSV and reloaded, so later steps read the
   stored catalog instead of rebuilding it;
2. station counts per country and 3. per state, with headers;
4. every ordered pair of one country's stations with distances, headerless;
5. one country's temperature series and 6. the daily means per element, both in date order;
7. rainfall per country and year, as one file with a header.

It returns one row per output: its name, path and the number of rows stored there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.operators import census
from wxarchive.operators import geo
from wxarchive.operators import observations as obs
from wxarchive.session import run_dir
from wxarchive.sources import exports
from wxarchive.sources.archive import open_archive
from wxarchive.sources.daily import load_daily


def run_archive_batch(
    spark: SparkSession, root: str, output: str | None = None, country: str = "New Zealand", code: str = "NZ", fmt: str = "parquet"
) -> DataFrame:
    out = output or run_dir(spark, "weather_archive_batch")
    arc = open_archive(spark, root, fmt)
    daily = load_daily(arc)
    paths = {}

    paths["catalog"] = exports.write_csv(
        arc.catalog(), f"{out}/catalog"
    )
    catalog = exports.read_catalog(spark, paths["catalog"])

    paths["country_counts"] = exports.write_csv(
        census.stations_per_country(arc.countries, arc.stations), f"{out}/country_counts", header=True
    )
    paths["state_counts"] = exports.write_csv(
        census.stations_per_state(arc.states, arc.stations), f"{out}/state_counts", header=True
    )
    paths["pair_distances"] = exports.write_csv(geo.country_pairs(catalog, country), f"{out}/pair_distances")
    series_order = [F.col(k).asc_nulls_last() for k in obs.SERIES_ORDER]
    paths["temperature_series"] = exports.write_csv(
        obs.country_series(daily, code), f"{out}/temperature_series", order_by=series_order
    )
    paths["daily_means"] = exports.write_csv(
        obs.daily_mean(daily), f"{out}/daily_means", order_by=[F.col("obs_date").asc_nulls_last(), "element"]
    )
    paths["rainfall"] = exports.write_csv(
        obs.rainfall_by_country_year(daily), f"{out}/rainfall", header=True, single_file=True
    )

    headers = {"country_counts", "state_counts", "rainfall"}
    parts = [
        exports.export_row_count(spark, path, header=name in headers).select(
            F.lit(name).alias("output"), F.lit(path).alias("path"), F.col("num_rows")
        )
        for name, path in paths.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
