"""Station censuses: catalog filters and station counts.

Every filter is a plain predicate that Catalyst pushes down to the catalog scan. A NULL field
fails every test. Counts are distinct station ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.functions.columns import country_code
from wxarchive.operators.joins import broadcast_if_small
from wxarchive.schemas import NETWORKS


def _true(cond):
    """A predicate where NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


# Catalog predicates, each a Column over the 18 catalog columns.
def no_wmo_id():
    return F.col("wmo_id").isNull()


def all_core():
    return _true(F.col("num_core_elements") == 5)


def precipitation_only():
    return _true((F.col("num_elements") == 1) & F.col("has_prcp"))


def other_elements():
    return _true(F.col("num_other_elements") >= 1)


def active_since_pred(year: int):
    return _true(F.col("last_year") >= F.lit(int(year)))


def network_pred(network: str):
    if network not in NETWORKS:
        raise ValueError(f"network must be one of {NETWORKS}")
    flag = "gsn_flag" if network == "GSN" else "hcn_crn_flag"
    return _true(F.col(flag) == F.lit(network))


def two_networks():
    return F.col("gsn_flag").isNotNull() & F.col("hcn_crn_flag").isNotNull()


def any_network():
    return F.col("gsn_flag").isNotNull() | F.col("hcn_crn_flag").isNotNull()


def southern():
    return _true(F.col("latitude") < 0)


def country_name_is(name: str):
    return _true(F.col("country_name") == F.lit(name))


def without_wmo_id(catalog: DataFrame) -> DataFrame:
    return catalog.where(no_wmo_id())


def having_all_core(catalog: DataFrame) -> DataFrame:
    return catalog.where(all_core())


def precipitation_only_stations(catalog: DataFrame) -> DataFrame:
    return catalog.where(precipitation_only())


def having_other_elements(catalog: DataFrame) -> DataFrame:
    return catalog.where(other_elements())


def active_since(catalog: DataFrame, year: int = 2017) -> DataFrame:
    return catalog.where(active_since_pred(year))


def in_network(catalog: DataFrame, network: str) -> DataFrame:
    return catalog.where(network_pred(network))


def in_multiple_networks(catalog: DataFrame) -> DataFrame:
    return catalog.where(two_networks())


def in_any_network(catalog: DataFrame) -> DataFrame:
    return catalog.where(any_network())


def southern_hemisphere(catalog: DataFrame) -> DataFrame:
    return catalog.where(southern())


def in_country(catalog: DataFrame, name: str = "New Zealand") -> DataFrame:
    return catalog.where(country_name_is(name))


def row_count(df: DataFrame) -> DataFrame:
    """One row, `num_rows`."""
    return df.agg(F.count(F.lit(1)).alias("num_rows"))


def station_count(df: DataFrame) -> DataFrame:
    """One row, `num_stations`: distinct ids, a NULL id counting as one value."""
    return df.select("id").distinct().agg(F.count(F.lit(1)).alias("num_stations"))


def count_stations_by(catalog: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL station ids per value of `key` (such as country_name or state); NULL is its own group."""
    return catalog.groupBy(key).agg(F.count_distinct("id").alias("num_stations"))


def station_census(catalog: DataFrame, year: int = 2017, country: str = "United States") -> DataFrame:
    """Distinct station ids per census measure, all measures from one aggregate over one scan."""
    measures = [
        ("all", F.lit(True)),
        ("no_wmo_id", no_wmo_id()),
        ("all_core", all_core()),
        ("precipitation_only", precipitation_only()),
        ("other_elements", other_elements()),
        ("active_since", active_since_pred(year)),
        ("gsn", network_pred("GSN")),
        ("hcn", network_pred("HCN")),
        ("crn", network_pred("CRN")),
        ("two_networks", two_networks()),
        ("any_network", any_network()),
        ("southern", southern()),
        ("in_country", country_name_is(country)),
    ]
    # One row per station id with a flag per measure (an id with several listings meets a
    # measure when any listing does), then a count of each flag.
    flags = catalog.where(F.col("id").isNotNull()).groupBy("id").agg(
        *[F.bool_or(cond).alias(name) for name, cond in measures]
    )
    counts = flags.agg(*[F.count_if(F.col(name)).alias(name) for name, _ in measures])
    stack = ", ".join(f"'{name}', {name}" for name, _ in measures)
    return counts.selectExpr(f"stack({len(measures)}, {stack}) as (measure, num_stations)").select(
        "measure", F.col("num_stations").cast("bigint")
    )


def _counts_per_code(codes: DataFrame, counts: DataFrame, count_cols) -> DataFrame:
    """Every code row with its counts, 0 where a code has none."""
    joined = codes.join(broadcast_if_small(counts), codes["code"] == counts["_key"], "left")
    return joined.select(
        "code", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in count_cols]
    )


def stations_per_country(countries: DataFrame, stations: DataFrame) -> DataFrame:
    """`code, name, num_stations` for every listed country, 0 when none."""
    ids = stations.where(F.col("id").isNotNull()).select("id").distinct()
    counts = ids.groupBy(country_code("id").alias("_key")).agg(F.count(F.lit(1)).alias("num_stations"))
    return _counts_per_code(countries, counts, ["num_stations"])


def stations_per_state(states: DataFrame, stations: DataFrame) -> DataFrame:
    """`code, name, num_stations` for every listed state; stations without a state count nowhere."""
    ids = stations.where(F.col("id").isNotNull() & F.col("state").isNotNull()).select("id", "state").distinct()
    counts = ids.groupBy(F.col("state").alias("_key")).agg(F.countDistinct("id").alias("num_stations"))
    return _counts_per_code(states, counts, ["num_stations"])


def network_coverage_by_country(countries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per listed country, distinct stations in GSN, HCN, CRN and in any network."""
    cols = ["gsn_stations", "hcn_stations", "crn_stations", "any_network_stations"]
    flags = (
        catalog.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.first("country_code").alias("_key"),
            F.bool_or(network_pred("GSN")).alias("gsn"),
            F.bool_or(network_pred("HCN")).alias("hcn"),
            F.bool_or(network_pred("CRN")).alias("crn"),
            F.bool_or(any_network()).alias("anynet"),
        )
    )
    counts = flags.groupBy("_key").agg(
        F.count_if("gsn").alias(cols[0]),
        F.count_if("hcn").alias(cols[1]),
        F.count_if("crn").alias(cols[2]),
        F.count_if("anynet").alias(cols[3]),
    )
    return _counts_per_code(countries, counts, cols)
