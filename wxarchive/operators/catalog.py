"""The enriched station catalog and the joins that build it.

Countries and states are small fixed-size lookups (two-letter codes) and are broadcast behind a
size check. The inventory summary is one aggregate over one scan of the inventory. The station
list and the summary are joined on `id` without a hint: adaptive execution broadcasts the
summary when it is measured small and otherwise keeps the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.functions.columns import country_code
from wxarchive.operators.joins import BROADCAST_MAX_BYTES, broadcast_if_small, fits
from wxarchive.schemas import CATALOG_COLUMNS, CORE_ELEMENTS, DAILY_COLUMNS


def distinct_stations(stations: DataFrame) -> DataFrame:
    """Distinct parsed station rows with an id. An id listed with differing fields keeps each variant."""
    return stations.where(F.col("id").isNotNull()).distinct()


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Per station: earliest first year, latest last year and counts of distinct, core and other elements.

    Rows are first narrowed to distinct (id, element) with their year range, then rolled up per id.
    Repartitioning by `id` first lets both aggregates run after a single shuffle, as hash
    partitioning on `id` already groups every (id, element). A station lists a few dozen
    elements at most, so no group is large.
    """
    per_element = (
        inventory.where(F.col("id").isNotNull())
        .select("id", "element", "first_year", "last_year")
        .repartition("id")
        .groupBy("id", "element")
        .agg(F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))
    )
    elem = F.col("element")
    summary = per_element.groupBy("id").agg(
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.count(elem).cast("int").alias("num_elements"),
        F.count(F.when(elem.isin(*CORE_ELEMENTS), elem)).cast("int").alias("num_core_elements"),
        F.coalesce(F.bool_or(elem == "PRCP"), F.lit(False)).alias("has_prcp"),
    )
    return summary.withColumn(
        "num_other_elements", (F.col("num_elements") - F.col("num_core_elements")).cast("int")
    )


def station_lifespan(inventory: DataFrame) -> DataFrame:
    """Per station: earliest first year, latest last year and the number of distinct elements."""
    return inventory_summary(inventory).select("id", "first_year", "last_year", "num_elements")


def _lookup(codes: DataFrame, name_col: str, small: bool | None) -> DataFrame:
    """A code-to-name lookup, broadcast when it is known (`small`) or checked to be small."""
    lookup = codes.select(F.col("code").alias("_code"), F.col("name").alias(name_col))
    if small is None:
        return broadcast_if_small(lookup)
    return F.broadcast(lookup) if small else lookup


def attach_country(stations: DataFrame, countries: DataFrame, small: bool | None = None) -> DataFrame:
    """Add `country_code` (first two characters of id) and `country_name` (NULL for an unknown code).

    `small` says whether the countries table is known to fit a broadcast; when None it is checked.
    """
    df = stations.withColumn("country_code", country_code("id"))
    lookup = _lookup(countries, "country_name", small)
    return df.join(lookup, df["country_code"] == lookup["_code"], "left").drop("_code")


def attach_state(stations: DataFrame, states: DataFrame, small: bool | None = None) -> DataFrame:
    """Add `state_name` by the station's own state field, never by its country prefix."""
    lookup = _lookup(states, "state_name", small)
    return stations.join(lookup, stations["state"] == lookup["_code"], "left").drop("_code")


def station_catalog(
    stations: DataFrame, countries: DataFrame, states: DataFrame, inventory: DataFrame, lookups_small: bool | None = None
) -> DataFrame:
    """The 18-column catalog: one row per distinct station row, with names and inventory coverage.

    A station without inventory keeps NULL summary fields; otherwise absent counts are 0.
    `lookups_small` says whether countries and states are known to fit a broadcast (checked when None).
    """
    if lookups_small is None:
        lookups_small = fits(countries, states)
    base = attach_state(attach_country(distinct_stations(stations), countries, lookups_small), states, lookups_small)
    summary = inventory_summary(inventory).withColumnRenamed("id", "_sid")
    joined = base.join(summary, base["id"] == summary["_sid"], "left")
    return joined.select(*CATALOG_COLUMNS)


def attach_station(
    daily: DataFrame, catalog: DataFrame, broadcast_max_bytes: int = BROADCAST_MAX_BYTES, small: bool | None = None
) -> DataFrame:
    """Left-join station attributes onto each observation; an unknown id keeps NULL attributes.

    The observation side is the big one. The catalog side is broadcast when its size is
    within a bound (`small`, when the caller has already proved it, or else measured in bytes);
    beyond it the join shuffles on `id` and adaptive execution splits the partitions of very busy
    stations (one station may deliver a large share of all rows).
    """
    attrs = catalog.select(
        F.col("id").alias("_sid"),
        "country_code",
        "country_name",
        "latitude",
        "longitude",
        "elevation",
        "state",
        "name",
        "gsn_flag",
        "hcn_crn_flag",
    )
    if small is None:
        attrs = broadcast_if_small(attrs, broadcast_max_bytes)
    elif small:
        attrs = F.broadcast(attrs)
    joined = daily.join(attrs, daily["id"] == attrs["_sid"], "left").drop("_sid")
    return joined.select(*DAILY_COLUMNS, *[c for c in attrs.columns if c != "_sid"])
