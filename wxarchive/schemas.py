"""Schemas, fixed-width layouts and domain constants of the weather archive.

Every field is nullable. Fixed-width starts are 1-based character positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The five core elements: precipitation, snowfall, snow depth, maximum and minimum temperature.
CORE_ELEMENTS = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")

# Climate networks: GSN sits in the first flag, HCN and CRN share the second.
NETWORKS = ("GSN", "HCN", "CRN")

# Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6373.0

# Value used by the archive for a missing reading; it is kept raw in averages.
MISSING_SENTINEL = -9999.0

# Elevation used by the station list for an unknown height; kept as it is.
UNKNOWN_ELEVATION = -999.9

DATE_PATTERN = "yyyyMMdd"


@dataclass(frozen=True)
class Field:
    """One fixed-width field: name, 1-based start, length and Spark type."""

    name: str
    start: int
    length: int
    dtype: T.DataType = T.StringType()


# Station list: 85-character records.
STATION_LAYOUT = (
    Field("id", 1, 11),
    Field("latitude", 13, 8, T.DoubleType()),
    Field("longitude", 22, 9, T.DoubleType()),
    Field("elevation", 32, 6, T.DoubleType()),
    Field("state", 39, 2),
    Field("name", 42, 30),
    Field("gsn_flag", 73, 3),
    Field("hcn_crn_flag", 77, 3),
    Field("wmo_id", 81, 5),
)

# Inventory: 45-character records, one per station and element.
INVENTORY_LAYOUT = (
    Field("id", 1, 11),
    Field("latitude", 13, 8, T.DoubleType()),
    Field("longitude", 22, 9, T.DoubleType()),
    Field("element", 32, 4),
    Field("first_year", 37, 4, T.IntegerType()),
    Field("last_year", 42, 4, T.IntegerType()),
)

# Countries and states share one layout: a 2-letter code and a name.
CODE_NAME_LAYOUT = (
    Field("code", 1, 2),
    Field("name", 4, 47),
)


def layout_schema(layout) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dtype, True) for f in layout])


STATION_SCHEMA = layout_schema(STATION_LAYOUT)
INVENTORY_SCHEMA = layout_schema(INVENTORY_LAYOUT)
CODE_NAME_SCHEMA = layout_schema(CODE_NAME_LAYOUT)

# Daily observations as the yearly files deliver them (eight CSV fields).
DAILY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("obs_date", T.StringType(), True),
        T.StructField("element", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("measurement_flag", T.StringType(), True),
        T.StructField("quality_flag", T.StringType(), True),
        T.StructField("source_flag", T.StringType(), True),
        T.StructField("observation_time", T.StringType(), True),
    ]
)

# The same eight fields, all kept as text.
DAILY_FILE_RAW_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType(), True) for f in DAILY_FILE_SCHEMA.fields]
)

# Daily rows with the year of the file that delivered them, obs_date still text.
DAILY_RAW_SCHEMA = T.StructType(
    DAILY_FILE_SCHEMA.fields + [T.StructField("file_year", T.IntegerType(), True)]
)

# Typed daily rows: obs_date parsed to a calendar date.
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("obs_date", T.DateType(), True),
        T.StructField("element", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("measurement_flag", T.StringType(), True),
        T.StructField("quality_flag", T.StringType(), True),
        T.StructField("source_flag", T.StringType(), True),
        T.StructField("observation_time", T.StringType(), True),
        T.StructField("file_year", T.IntegerType(), True),
    ]
)
DAILY_COLUMNS = tuple(f.name for f in DAILY_SCHEMA.fields)

CATALOG_SUMMARY_FIELDS = (
    T.StructField("first_year", T.IntegerType(), True),
    T.StructField("last_year", T.IntegerType(), True),
    T.StructField("num_elements", T.IntegerType(), True),
    T.StructField("num_core_elements", T.IntegerType(), True),
    T.StructField("has_prcp", T.BooleanType(), True),
    T.StructField("num_other_elements", T.IntegerType(), True),
)

# The enriched station catalog, 18 columns in storage order.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("country_code", T.StringType(), True),
    ]
    + [f for f in STATION_SCHEMA.fields if f.name != "id"]
    + [
        T.StructField("country_name", T.StringType(), True),
        T.StructField("state_name", T.StringType(), True),
    ]
    + list(CATALOG_SUMMARY_FIELDS)
)
CATALOG_COLUMNS = tuple(f.name for f in CATALOG_SCHEMA.fields)

INVENTORY_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType(), True)] + list(CATALOG_SUMMARY_FIELDS)
)

# Station pairs with their great-circle distance.
PAIR_SCHEMA = T.StructType(
    [
        T.StructField("id1", T.StringType(), True),
        T.StructField("name1", T.StringType(), True),
        T.StructField("latitude1", T.DoubleType(), True),
        T.StructField("longitude1", T.DoubleType(), True),
        T.StructField("id2", T.StringType(), True),
        T.StructField("name2", T.StringType(), True),
        T.StructField("latitude2", T.DoubleType(), True),
        T.StructField("longitude2", T.DoubleType(), True),
        T.StructField("distance_km", T.DoubleType(), True),
    ]
)
