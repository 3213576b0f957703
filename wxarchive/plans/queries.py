"""Named jobs over an archive folder: each takes `(spark, root)` and returns a DataFrame.

`root` is the folder of the archive's Parquet tables, or an opened archive: any job runs on the
published layout when given `open_archive(spark, folder, fmt="text")`. Jobs that export a result write it
under a fresh folder in the session's shared folder (see `wxarchive.session`) and return the export
loaded back, so the caller reads the stored result instead of recomputing the whole plan. Where a new
result replaces the earlier one, a catalog table named like the job shows the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxarchive.operators import catalog as cat
from wxarchive.operators import census
from wxarchive.operators import climate
from wxarchive.operators import observations as obs
from wxarchive.operators import estimates
from wxarchive.operators import indices
from wxarchive.plans.batch import run_archive_batch
from wxarchive.schemas import CORE_ELEMENTS, DAILY_COLUMNS, DAILY_SCHEMA, PAIR_SCHEMA
from wxarchive.session import materialise, run_dir
from wxarchive.sources import exports
from wxarchive.sources.archive import LINE_TABLES, open_archive
from wxarchive.sources.daily import load_daily, type_daily
from wxarchive.sources.files import list_files
from wxarchive.sources.incremental import incremental_load

RAINFALL_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("mean_rainfall", T.DoubleType(), True),
    ]
)
DAILY_MEAN_SCHEMA = T.StructType(
    [
        T.StructField("obs_date", T.DateType(), True),
        T.StructField("element", T.StringType(), True),
        T.StructField("mean_value", T.DoubleType(), True),
    ]
)
CODE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("num_stations", T.LongType(), True),
    ]
)


def _daily(spark: SparkSession, root: str, years=None) -> DataFrame:
    return load_daily(open_archive(spark, root), years=years)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return open_archive(spark, root).catalog()


# Readers -------------------------------------------------------------------------------------


def parse_stations(spark: SparkSession, root: str) -> DataFrame:
    return open_archive(spark, root).stations


def parse_inventory(spark: SparkSession, root: str) -> DataFrame:
    return open_archive(spark, root).inventory


def parse_countries(spark: SparkSession, root: str) -> DataFrame:
    return open_archive(spark, root).countries


def parse_states(spark: SparkSession, root: str) -> DataFrame:
    return open_archive(spark, root).states


def load_daily_observations(spark: SparkSession, root: str, years=None) -> DataFrame:
    return _daily(spark, root, years)


def preview_daily(spark: SparkSession, root: str, year: int = 2017, n: int = 1000) -> DataFrame:
    return obs.preview_daily(_daily(spark, root), year, n)


def select_element_observations(spark: SparkSession, root: str, elements=CORE_ELEMENTS) -> DataFrame:
    return obs.select_elements(_daily(spark, root), elements)


# Catalog and joins ---------------------------------------------------------------------------


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    return cat.inventory_summary(open_archive(spark, root).inventory)


def stations_with_country(spark: SparkSession, root: str) -> DataFrame:
    arc = open_archive(spark, root)
    return cat.attach_country(cat.distinct_stations(arc.stations), arc.countries, arc.lookups_small)


def stations_with_state(spark: SparkSession, root: str) -> DataFrame:
    arc = open_archive(spark, root)
    return cat.attach_state(cat.distinct_stations(arc.stations), arc.states, arc.lookups_small)


def station_catalog(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Build the catalog, store it once as headerless CSV (failing if the path exists) and reload it."""
    path = output or run_dir(spark, "station_catalog")
    exports.write_csv(_catalog(spark, root), path, header=False, mode="errorifexists")
    return exports.read_catalog(spark, path)


def observations_with_station(spark: SparkSession, root: str) -> DataFrame:
    arc = open_archive(spark, root)
    return cat.attach_station(load_daily(arc), arc.catalog(), small=arc.stations_small)


def stations_per_country(spark: SparkSession, root: str, output: str | None = None, table: str | None = "stations_per_country") -> DataFrame:
    arc = open_archive(spark, root)
    counts = census.stations_per_country(arc.countries, arc.stations)
    path = output or run_dir(spark, "stations_per_country")
    exports.publish_csv(counts, path, header=True, table=table)
    return exports.read_published_csv(spark, path, CODE_COUNT_SCHEMA, header=True)


def stations_per_state(spark: SparkSession, root: str, output: str | None = None, table: str | None = "stations_per_state") -> DataFrame:
    arc = open_archive(spark, root)
    counts = census.stations_per_state(arc.states, arc.stations)
    path = output or run_dir(spark, "stations_per_state")
    exports.publish_csv(counts, path, header=True, table=table)
    return exports.read_published_csv(spark, path, CODE_COUNT_SCHEMA, header=True)


# Census ---------------------------------------------------------------------------------------


def station_census(spark: SparkSession, root: str, year: int = 2017, country: str = "United States") -> DataFrame:
    return census.station_census(_catalog(spark, root), year, country)


def stations_without_wmo_id(spark: SparkSession, root: str) -> DataFrame:
    return census.without_wmo_id(_catalog(spark, root))


def stations_with_all_core_elements(spark: SparkSession, root: str) -> DataFrame:
    return census.having_all_core(_catalog(spark, root))


def precipitation_only_stations(spark: SparkSession, root: str) -> DataFrame:
    return census.precipitation_only_stations(_catalog(spark, root))


def stations_with_other_elements(spark: SparkSession, root: str) -> DataFrame:
    return census.having_other_elements(_catalog(spark, root))


def stations_active_since(spark: SparkSession, root: str, year: int = 2017) -> DataFrame:
    return census.active_since(_catalog(spark, root), year)


def network_stations(spark: SparkSession, root: str, network: str = "GSN") -> DataFrame:
    return census.in_network(_catalog(spark, root), network)


def multi_network_stations(spark: SparkSession, root: str) -> DataFrame:
    return census.in_multiple_networks(_catalog(spark, root))


def any_network_stations(spark: SparkSession, root: str) -> DataFrame:
    return census.in_any_network(_catalog(spark, root))


def southern_hemisphere_stations(spark: SparkSession, root: str) -> DataFrame:
    return census.southern_hemisphere(_catalog(spark, root))


def stations_in_country(spark: SparkSession, root: str, country: str = "New Zealand") -> DataFrame:
    return census.in_country(_catalog(spark, root), country)


def network_coverage_by_country(spark: SparkSession, root: str) -> DataFrame:
    arc = open_archive(spark, root)
    return census.network_coverage_by_country(arc.countries, arc.catalog())


def distinct_station_count(spark: SparkSession, root: str) -> DataFrame:
    arc = open_archive(spark, root)
    parts = [("daily", arc.daily), ("stations", arc.stations), ("inventory", arc.inventory)]
    counts = [census.station_count(df).select(F.lit(name).alias("source"), "num_stations") for name, df in parts]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


# Observations ---------------------------------------------------------------------------------


def rainfall_by_country_year(spark: SparkSession, root: str, output: str | None = None, table: str | None = "rainfall_by_country_year") -> DataFrame:
    """Mean PRCP per country and year, exported as one delimited file with a header.

    Each run publishes a new version of the export at `output`, and the catalog table named `table` shows it.
    """
    result = obs.rainfall_by_country_year(_daily(spark, root))
    path = output or run_dir(spark, "rainfall_by_country_year")
    # One file: the result has one row per country and year, a size bounded by its keys.
    exports.publish_csv(result, path, header=True, single_file=True, table=table)
    return exports.read_published_csv(spark, path, RAINFALL_SCHEMA, header=True)


def core_element_counts(spark: SparkSession, root: str) -> DataFrame:
    return obs.element_counts(_daily(spark, root), CORE_ELEMENTS)


def country_temperature_series(spark: SparkSession, root: str, code: str = "NZ", output: str | None = None) -> DataFrame:
    """One country's TMAX and TMIN rows, exported in (id, obs_date, element) order."""
    series = obs.country_series(_daily(spark, root), code)
    path = output or run_dir(spark, "country_temperature_series")
    exports.write_csv(series, path, header=False, mode="errorifexists", order_by=[F.col(k).asc_nulls_last() for k in obs.SERIES_ORDER])
    return exports.read_csv(spark, path, DAILY_SCHEMA)


def daily_mean_by_element(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    means = obs.daily_mean(_daily(spark, root))
    path = output or run_dir(spark, "daily_mean_by_element")
    exports.write_csv(means, path, header=False, mode="errorifexists", order_by=[F.col("obs_date").asc_nulls_last(), "element"])
    return exports.read_csv(spark, path, DAILY_MEAN_SCHEMA)


def country_daily_mean(spark: SparkSession, root: str, code: str = "NZ", output: str | None = None) -> DataFrame:
    means = obs.country_daily_mean(_daily(spark, root), code)
    path = output or run_dir(spark, "country_daily_mean")
    exports.write_csv(means, path, header=False, mode="errorifexists", order_by=[F.col("obs_date").asc_nulls_last(), "element"])
    return exports.read_csv(spark, path, DAILY_MEAN_SCHEMA)


def years_covered(spark: SparkSession, root: str, code: str = "NZ") -> DataFrame:
    return obs.years_covered(obs.country_series(_daily(spark, root), code))


def storage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and rows of each stored file of the daily table."""
    from wxarchive.sources.archive import storage_profile as profile

    return profile(open_archive(spark, root).daily)


def dataset_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, files and bytes of each of the archive's five datasets, with its share of all bytes."""
    arc = open_archive(spark, root)
    sizes = None
    for name in ("daily", *LINE_TABLES):
        rows = (arc.daily if name == "daily" else arc.lines(name)).agg(F.count(F.lit(1)).alias("num_rows"))
        stored = list_files(spark, arc.data_path(name)).agg(F.count("file_path").alias("num_files"), F.coalesce(F.sum("num_bytes"), F.lit(0)).alias("num_bytes"))
        one = stored.select(F.lit(name).alias("dataset"), rows.scalar().alias("num_rows"), "num_files", "num_bytes")
        sizes = one if sizes is None else sizes.unionByName(one)
    total = sizes.select(F.sum("num_bytes")).scalar()
    return sizes.withColumn("share_of_bytes", F.col("num_bytes") / total)


def archive_profile(spark: SparkSession, root: str) -> DataFrame:
    return obs.archive_profile(open_archive(spark, root).daily)


def daily_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return obs.daily_row_counts(open_archive(spark, root).daily)


def element_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return obs.element_counts_by_year(open_archive(spark, root).daily)


def country_element_counts(spark: SparkSession, root: str) -> DataFrame:
    return obs.country_element_counts(open_archive(spark, root).daily)


def country_year_reporting_stations(spark: SparkSession, root: str) -> DataFrame:
    return obs.country_year_reporting_stations(_daily(spark, root))


def quality_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    return obs.quality_flag_summary(open_archive(spark, root).daily)


def late_arriving_rows(spark: SparkSession, root: str) -> DataFrame:
    return obs.late_arriving_rows(_daily(spark, root))


def top_reporting_stations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return obs.top_reporting_stations(open_archive(spark, root).daily, k)


def station_year_completeness(spark: SparkSession, root: str) -> DataFrame:
    return obs.station_year_completeness(_daily(spark, root))


def station_element_gaps(spark: SparkSession, root: str) -> DataFrame:
    return obs.station_element_gaps(_daily(spark, root))


def station_record_highs(spark: SparkSession, root: str) -> DataFrame:
    return obs.station_record_highs(_daily(spark, root))


def station_climate_normals(spark: SparkSession, root: str, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    return obs.station_climate_normals(_daily(spark, root), first_year, last_year)


def station_snow_season(spark: SparkSession, root: str) -> DataFrame:
    arc = open_archive(spark, root)
    return obs.station_snow_seasons(load_daily(arc), arc.catalog())


def tmin_above_tmax_days(spark: SparkSession, root: str) -> DataFrame:
    return obs.tmin_above_tmax_days(_daily(spark, root))


def country_year_temperature_extremes(spark: SparkSession, root: str) -> DataFrame:
    return obs.country_year_temperature_extremes(_daily(spark, root))


def station_monthly_temperature_means(spark: SparkSession, root: str) -> DataFrame:
    return obs.station_monthly_temperature_means(_daily(spark, root))


# Climate --------------------------------------------------------------------------------------


def daily_weather_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the analysis-ready table of one row per station and day, and return it."""
    return materialise(climate.daily_weather(_daily(spark, root)), "daily_weather_table")


def station_frost_days(spark: SparkSession, root: str) -> DataFrame:
    arc = open_archive(spark, root)
    return climate.frost_days(load_daily(arc), arc.stations)


def source_agreement(spark: SparkSession, root: str) -> DataFrame:
    return climate.source_agreement(_daily(spark, root))


def station_heat_waves(spark: SparkSession, root: str) -> DataFrame:
    return climate.heat_waves(_daily(spark, root))


def global_temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    arc = open_archive(spark, root)
    return climate.temperature_anomalies(load_daily(arc), arc.stations)


def rainfall_deficiency(spark: SparkSession, root: str, min_years: int = 10) -> DataFrame:
    return climate.rainfall_deficiency(_daily(spark, root), min_years)


def rainfall_return_levels(spark: SparkSession, root: str, min_years: int = 10) -> DataFrame:
    return climate.rainfall_return_levels(_daily(spark, root), min_years=min_years)


def station_climate_classes(spark: SparkSession, root: str) -> DataFrame:
    arc = open_archive(spark, root)
    return climate.climate_classes(load_daily(arc), arc.stations)


def station_growing_season(spark: SparkSession, root: str) -> DataFrame:
    arc = open_archive(spark, root)
    return indices.growing_seasons(load_daily(arc), arc.stations)


def climate_extreme_indices(spark: SparkSession, root: str) -> DataFrame:
    return indices.extreme_indices(_daily(spark, root))


def state_degree_days(spark: SparkSession, root: str, base: float = 183.0) -> DataFrame:
    arc = open_archive(spark, root)
    return indices.degree_days(load_daily(arc), arc.stations, arc.states, base)


def station_temperature_trends(spark: SparkSession, root: str, min_years: int = 10) -> DataFrame:
    return indices.temperature_trends(_daily(spark, root), min_years)


# Quality --------------------------------------------------------------------------------------


def export_reconciliation(spark: SparkSession, root: str, code: str = "NZ", output: str | None = None) -> DataFrame:
    """Export a country's temperature series, count the export where it lies and compare with the source."""
    series = obs.country_series(_daily(spark, root), code)
    path = output or run_dir(spark, "export_reconciliation")
    exports.write_csv(series, path, header=False, mode="errorifexists")
    source = census.row_count(series).withColumnRenamed("num_rows", "source_rows")
    exported = exports.export_row_count(spark, path).withColumnRenamed("num_rows", "export_rows")
    both = source.select(F.col("source_rows"), exported.select("export_rows").scalar().alias("export_rows"))
    return both.withColumn("matches", F.col("source_rows") == F.col("export_rows"))


def incremental_daily_load(spark: SparkSession, root: str, years=None, output: str | None = None, table: str | None = "incremental_daily_load") -> DataFrame:
    """Load the archive year by year into a table split by file year, and return the table.

    A further run on the same `output` takes only new and changed files. The catalog table named `table` shows the result.
    """
    path = output or run_dir(spark, "incremental_daily_load")
    return incremental_load(open_archive(spark, root), f"{path}/table", f"{path}/progress", years=years, name=table)


def weather_archive_batch(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return run_archive_batch(spark, root, output)


# Geography ------------------------------------------------------------------------------------


# Estimates ------------------------------------------------------------------------------------


def approx_distinct_stations_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_distinct_stations_by_country_year(_daily(spark, root))


def approx_temperature_medians_by_country(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_temperature_medians_by_country(_daily(spark, root))


def approx_rainfall_by_country_year_sampled(spark: SparkSession, root: str, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    return estimates.sampled_rainfall_by_country_year(_daily(spark, root), fraction, seed)


def temperature_geography_regression(spark: SparkSession, root: str) -> DataFrame:
    arc = open_archive(spark, root)
    return estimates.temperature_geography_regression(load_daily(arc), arc.catalog())


__all__ = [name for name in dir() if not name.startswith("_")]
