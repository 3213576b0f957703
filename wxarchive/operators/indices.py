"""Yearly climate indices of every station, from usable readings (see `climate.usable_readings`).

Readings are reduced to one row per station and day, or month, before anything is ordered or joined, so
the windows see a few hundred rows per station and year however busy the station is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.columns import obs_year
from wxarchive.operators.climate import usable_readings


def _of(element: str) -> Column:
    return F.when(F.col("element") == element, F.col("value"))


def growing_seasons(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Frost-free days between the last spring frost and the first autumn frost after it.

    North of the equator both lie in one year, on either side of 1 July; in the south the season crosses the turn
    of the year. `year` is that of the spring frost. Stations without a latitude, or with listings
    on both sides of the equator, have no seasons. `days_observed` counts the dates between with a reading.
    """
    rows = usable_readings(daily).where(F.col("element") == "TMIN")
    days = rows.groupBy("id", "obs_date").agg((F.min("value") < 0).alias("frost"))
    # The distance between two dates' numbers tells how many observed dates lie between them.
    numbered = days.withColumn("nth", F.row_number().over(Window.partitionBy("id").orderBy("obs_date"))).where("frost")
    sides = stations.where("id is not null and latitude is not null").groupBy("id").agg(F.min("latitude").alias("least"), F.max("latitude").alias("most"))
    placed = numbered.join(sides.where("least >= 0 or most < 0"), "id").withColumn("north", F.col("least") >= 0)
    frost = F.struct("obs_date", "nth")
    early = F.month("obs_date") < 7
    years = placed.groupBy("id", "north", obs_year("obs_date").cast("int").alias("year")).agg(
        F.max(F.when(early | ~F.col("north"), frost)).alias("spring"), F.min(F.when(~early | ~F.col("north"), frost)).alias("autumn")
    )
    after = F.lead(F.struct("year", "autumn")).over(Window.partitionBy("id").orderBy("year"))
    next_autumn = F.when(after["year"] == F.col("year") + 1, after["autumn"])
    seasons = years.select("id", "year", "spring", F.when(F.col("north"), F.col("autumn")).otherwise(next_autumn).alias("autumn"))
    return seasons.where("spring is not null and autumn is not null").select(
        "id",
        "year",
        F.col("spring.obs_date").alias("last_spring_frost"),
        F.col("autumn.obs_date").alias("first_autumn_frost"),
        (F.date_diff("autumn.obs_date", "spring.obs_date") - 1).alias("frost_free_days"),
        (F.col("autumn.nth") - F.col("spring.nth") - 1).cast("long").alias("days_observed"),
    )


def extreme_indices(daily: DataFrame) -> DataFrame:
    """Counts of hot, cold and wet days per station and year, its longest dry and wet spells and wettest five days.

    Limits are in tenths: summer days above 25 °C, icing days below 0 °C, tropical nights above 20 °C, heavy rain from 10 mm
    and wet days from 1 mm. A date without a rain reading ends a spell. An index is NULL when the year has
    no reading of its element.
    """
    rows = usable_readings(daily).where(F.col("element").isin("TMAX", "TMIN", "PRCP"))
    days = rows.groupBy("id", "obs_date").agg(F.max(_of("TMAX")).alias("high"), F.min(_of("TMIN")).alias("low"), F.max(_of("PRCP")).alias("rain"))
    days = days.withColumn("year", obs_year("obs_date").cast("int")).withColumn("wet", F.col("rain") >= 10)
    alike = Window.partitionBy("id", "year", "wet")
    day = F.unix_date("obs_date")
    last_five = Window.partitionBy("id", "year").orderBy(day).rangeBetween(-4, 0)
    # Successive dates of one kind keep the same distance to their rank, which so names their spell.
    days = days.withColumn("spell", day - F.row_number().over(alike.orderBy("obs_date")))
    days = days.withColumn("length", F.count("rain").over(Window.partitionBy("id", "year", "wet", "spell")))
    days = days.withColumn("five", F.when(F.count("rain").over(last_five) == 5, F.sum("rain").over(last_five)))

    def counted(column: str, condition: Column) -> Column:
        return F.when(F.count(column) > 0, F.count_if(condition))

    def longest(wet: bool) -> Column:
        return F.when(F.count("rain") > 0, F.coalesce(F.max(F.when(F.col("wet") == wet, F.col("length"))), F.lit(0)))

    return days.groupBy("id", "year").agg(
        counted("high", F.col("high") > 250).alias("summer_days"),
        counted("high", F.col("high") < 0).alias("icing_days"),
        counted("low", F.col("low") > 200).alias("tropical_nights"),
        counted("rain", F.col("rain") >= 100).alias("heavy_rain_days"),
        longest(False).alias("longest_dry_spell"),
        longest(True).alias("longest_wet_spell"),
        F.max("five").alias("wettest_5_days"),
    )


def degree_days(daily: DataFrame, stations: DataFrame, states: DataFrame, base: float = 183.0) -> DataFrame:
    """Heating and cooling degree days per state and month, in degrees.

    A station-day's temperature lies midway between its greatest TMAX and least TMIN; what it lacks to `base`
    (tenths of a degree) is heating, what it exceeds it by is cooling. The mean over all station-days
    times the month's length makes gaps in the records harmless. A station counts in every state its listings name.
    """
    rows = usable_readings(daily).where(F.col("element").isin("TMAX", "TMIN"))
    days = rows.groupBy("id", "obs_date").agg(((F.max(_of("TMAX")) + F.min(_of("TMIN"))) / 2).alias("temperature")).where("temperature is not null")
    missing = F.lit(base) - F.col("temperature")
    months = days.groupBy("id", F.trunc("obs_date", "month").alias("month")).agg(
        F.count("temperature").alias("days"), F.sum(F.greatest(missing, F.lit(0.0))).alias("heating"), F.sum(F.greatest(-missing, F.lit(0.0))).alias("cooling")
    )
    listed = stations.where("id is not null and state is not null").select("id", "state").distinct()
    total = months.join(listed, "id").groupBy("state", "month").agg(*(F.sum(c).alias(c) for c in ("days", "heating", "cooling")))
    names = states.select(F.col("code").alias("state"), F.col("name").alias("state_name"))
    length = F.dayofmonth(F.last_day("month"))
    return total.join(names, "state", "left").select(
        "state",
        "state_name",
        obs_year("month").cast("int").alias("year"),
        F.month("month").alias("month"),
        F.col("days").alias("num_station_days"),
        *((F.col(c) / F.col("days") * length / 10).alias(f"{c}_degree_days") for c in ("heating", "cooling")),
    )


def temperature_trends(daily: DataFrame, min_years: int = 10) -> DataFrame:
    """Warming or cooling of each station per decade, in tenths of a degree, and whether it is more than chance.

    A year counts when all its months have both temperatures. The trend is the median slope between any two
    years (Theil-Sen), and the Mann-Kendall test at 5 % tells whether rising and falling pairs differ
    enough. A station has a few hundred years at most, so its pairs stay within one row.
    """
    rows = usable_readings(daily).where(F.col("element").isin("TMAX", "TMIN"))
    months = rows.groupBy("id", F.trunc("obs_date", "month").alias("month")).agg(((F.avg(_of("TMAX")) + F.avg(_of("TMIN"))) / 2).alias("t"))
    years = months.groupBy("id", obs_year("month").cast("int").alias("year")).agg(F.avg("t").alias("t"), F.count("t").alias("months")).where("months = 12")
    series = years.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("year", "t"))).alias("y")).where(F.size("y") >= min_years)

    def with_later(a: Column, i: Column) -> Column:
        later = F.slice("y", i + 2, F.size("y"))
        return F.transform(later, lambda b: F.struct((b["t"] - a["t"]).alias("rise"), (b["year"] - a["year"]).alias("span")))

    pairs = series.select("id", "y", F.flatten(F.transform("y", with_later)).alias("p"))
    slopes = F.array_sort(F.transform("p", lambda p: p["rise"] / p["span"]))
    signs = F.transform("p", lambda p: F.when(p["rise"] >= 1e-6, 1).when(p["rise"] <= -1e-6, -1).otherwise(0))
    found = pairs.select("id", "y", slopes.alias("slopes"), F.aggregate(signs, F.lit(0), lambda s, x: s + x).alias("s"), F.size("y").cast("double").alias("n"))
    count = F.size("slopes")
    middle = [F.element_at("slopes", F.floor((count + k) / 2).cast("int")) for k in (1, 2)]
    chance = F.sqrt(F.col("n") * (F.col("n") - 1) * (2 * F.col("n") + 5) / 18)
    return found.select(
        "id",
        F.col("n").cast("long").alias("num_years"),
        F.element_at("y", 1)["year"].alias("first_year"),
        F.element_at("y", -1)["year"].alias("last_year"),
        ((middle[0] + middle[1]) * 5).alias("trend_per_decade"),
        (F.abs("s") - 1 > 1.96 * chance).alias("significant"),
    )
