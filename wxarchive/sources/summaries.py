"""Summaries of the archive that are kept per yearly file, so that a new delivery recomputes only its part.

A refresh lists the yearly files, reads those that are new or changed, and stores for each of them

- the number of rows, of values and their sum per day, element and country (`days`), and
- which stations report each element, as bitmaps over numbered stations (`stations`).

Counts, means and exact numbers of distinct stations over any set of years come from these parts. The
summary of a year is the newest recorded one; what an interrupted refresh left behind is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wxarchive.functions.columns import country_code
from wxarchive.schemas import DAILY_COLUMNS
from wxarchive.sources.commits import fresh_name
from wxarchive.sources.daily import type_daily
from wxarchive.sources.files import changed_years, file_states
from wxarchive.sources.incremental import record_load, recorded_loads

DAYS_SCHEMA = "obs_date date, element string, country_code string, num_observations long, num_values long, total double, file_year int, load string"
STATIONS_SCHEMA = "element string, country_code string, bucket long, members binary, file_year int, load string"
NUMBERS_SCHEMA = "id string, number long"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def refresh_summaries(archive, store: str) -> list[int]:
    """Bring the summaries in folder `store` up to date; returns the years that were recomputed.

    One refresh of a store runs at a time.
    """
    spark = archive.spark
    present = file_states(archive)
    known = {year: (load["num_bytes"], load["modified_at"]) for year, load in recorded_loads(spark, f"{store}/log").items()}
    todo = changed_years(present, known)
    if not todo:
        return []
    rows = type_daily(archive.daily_files(todo).select(*DAILY_COLUMNS)).withColumn("country_code", country_code("id"))
    load = fresh_name()
    _number_stations(rows, f"{store}/numbers")
    days = rows.groupBy("file_year", "obs_date", "element", "country_code").agg(
        F.count(F.lit(1)).alias("num_observations"), F.count("value").alias("num_values"), F.sum("value").alias("total")
    )
    # The distinct pairs are few beside the rows, so the numbers join after them.
    reporting = rows.where("id is not null").select("file_year", "element", "country_code", "id").distinct()
    numbered = reporting.join(_read(spark, f"{store}/numbers", NUMBERS_SCHEMA), "id")
    stations = numbered.groupBy("file_year", "element", "country_code", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members")
    )
    for name, part in (("days", days), ("stations", stations)):
        part.withColumn("load", F.lit(load)).write.mode("append").partitionBy("file_year", "load").parquet(f"{store}/{name}")
    for year in todo:
        record_load(spark, f"{store}/log", year, load, present[year])
    return todo


def _number_stations(rows: DataFrame, path: str) -> None:
    """Give a number to every station that has none; numbers never change.

    Neighbours in the order of ids get successive numbers, so a country's stations share few bitmaps.
    """
    spark = rows.sparkSession
    numbers = _read(spark, path, NUMBERS_SCHEMA)
    new = rows.where("id is not null").select("id").distinct().join(numbers, "id", "left_anti").orderBy("id")
    first = (numbers.agg(F.max("number")).first()[0] or 0) + 1
    new.select("id", (F.monotonically_increasing_id() + first).alias("number")).write.mode("append").parquet(path)


def _current(spark: SparkSession, store: str, name: str, schema: str, years) -> DataFrame:
    """The stored parts of `years` (all by default), each year's newest ones only."""
    loads = recorded_loads(spark, f"{store}/log")
    chosen = [(year, loads[year]["load"]) for year in (loads if years is None else years) if year in loads]
    newest = spark.createDataFrame(chosen, "file_year int, load string")
    return _read(spark, f"{store}/{name}", schema).join(F.broadcast(newest), ["file_year", "load"], "left_semi")


def summarise(spark: SparkSession, store: str, *keys, where=None, years=None) -> DataFrame:
    """Counts and means per `keys`: `*keys, num_observations, num_values, mean_value`.

    Keys and the condition `where` may use `obs_date`, `element`, `country_code` and `file_year`. Values are averaged
    per observation; without any, the mean is NULL.
    """
    parts = _current(spark, store, "days", DAYS_SCHEMA, years)
    total = F.when(F.sum("num_values") > 0, F.sum("total") / F.sum("num_values"))
    return (parts if where is None else parts.where(where)).groupBy(*keys).agg(
        F.sum("num_observations").alias("num_observations"), F.sum("num_values").alias("num_values"), total.alias("mean_value")
    )


def count_stations(spark: SparkSession, store: str, *keys, where=None, years=None) -> DataFrame:
    """Exact number of distinct stations per `keys`, of `element`, `country_code` and `file_year`: `*keys, num_stations`."""
    parts = _current(spark, store, "stations", STATIONS_SCHEMA, years)
    merged = (parts if where is None else parts.where(where)).groupBy(*keys, "bucket").agg(F.bitmap_or_agg("members").alias("members"))
    return merged.groupBy(*keys).agg(F.sum(F.bitmap_count("members")).alias("num_stations"))


def archive_summary(spark: SparkSession, store: str, years=None) -> DataFrame:
    """Observations, values, their mean and distinct stations per country code and element."""
    keys = ("country_code", "element")
    both = summarise(spark, store, *keys, years=years).unionByName(count_stations(spark, store, *keys, years=years), allowMissingColumns=True)
    values = ("num_observations", "num_values", "mean_value")
    return both.groupBy(*keys).agg(*(F.max(c).alias(c) for c in values), F.coalesce(F.max("num_stations"), F.lit(0)).alias("num_stations"))
