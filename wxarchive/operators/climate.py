"""Climate summaries of usable readings: those with a real value that failed no quality check."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.columns import obs_year
from wxarchive.operators.groups import deal
from wxarchive.schemas import CORE_ELEMENTS, MISSING_SENTINEL

EULER_GAMMA = 0.5772156649


def usable_readings(daily: DataFrame) -> DataFrame:
    """Rows with a valid date, a value neither NULL nor -9999, and no quality flag."""
    value = F.col("value")
    return daily.where(F.col("obs_date").isNotNull() & value.isNotNull() & (value != MISSING_SENTINEL) & F.col("quality_flag").isNull())


def daily_weather(daily: DataFrame) -> DataFrame:
    """One row per station and day with the core elements side by side, ready for analysis.

    An element with several different values on a day gets the mean of the distinct ones and counts
    in `conflicting_elements`; one without a value is NULL. Rows are dealt by station and day once, and
    both aggregates run where they lie.
    """
    day, names = ["id", "obs_date"], sorted(CORE_ELEMENTS)
    rows = usable_readings(daily).where(F.col("element").isin(*names)).select(*day, "element", (F.col("value") + 0.0).alias("value"))
    values = rows.repartition(*day).distinct()
    own = [F.when(F.col("element") == e, F.col("value")) for e in names]
    conflicts = sum(((F.count(value) > 1).cast("int") for value in own), F.lit(0))
    return values.groupBy(*day).agg(*(F.avg(value).alias(e.lower()) for e, value in zip(names, own)), conflicts.alias("conflicting_elements"))


def frost_days(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and year: days with a TMIN reading, days below zero, last spring and first autumn frost.

    North of the equator midsummer is 1 July, so spring frost comes before it and autumn frost from
    it on; in the south the year itself runs from autumn to spring. Stations whose listings name no
    latitude or lie on both sides have no frost dates.
    """
    rows = usable_readings(daily).where(F.col("element") == "TMIN")
    days = rows.groupBy("id", "obs_date").agg((F.min("value") < 0).alias("frost"))
    frost = F.when(F.col("frost"), F.col("obs_date"))
    early = F.month("obs_date") < 7
    years = days.groupBy("id", obs_year("obs_date").cast("int").alias("year")).agg(
        F.count("frost").alias("days_observed"),
        F.count_if("frost").alias("frost_days"),
        F.max(F.when(early, frost)).alias("_last_early"),
        F.min(F.when(~early, frost)).alias("_first_late"),
        F.max(frost).alias("_last"),
        F.min(frost).alias("_first"),
    )
    sides = stations.where("id is not null and latitude is not null").groupBy("id").agg(F.min("latitude").alias("_least"), F.max("latitude").alias("_most"))
    north, south = F.col("_least") >= 0, F.col("_most") < 0
    return years.join(sides, "id", "left").select(
        "id",
        "year",
        "days_observed",
        "frost_days",
        F.when(north, F.col("_last_early")).when(south, F.col("_last")).alias("last_spring_frost"),
        F.when(north, F.col("_first_late")).when(south, F.col("_first")).alias("first_autumn_frost"),
    )


def source_agreement(daily: DataFrame) -> DataFrame:
    """How often, and how closely, two sources agree on the same station, day and element.

    A source that gives several different values for one of these has no reading there. Source flags
    are single characters, so the pairs within one station, day and element are few. Rows are dealt by these
    three once, and both aggregates run where they lie.
    """
    key = ["id", "obs_date", "element"]
    usable = usable_readings(daily).where(F.col("source_flag").isNotNull())
    rows = deal(usable.select(*key, "source_flag", "value"), *key, table=daily)
    single = rows.groupBy(*key, "source_flag").agg(F.min("value").alias("value"), F.max("value").alias("_most")).where("value = _most")
    readings = single.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("source_flag", "value"))).alias("r")).where(F.size("r") > 1)

    def later(a, i):
        return F.transform(F.slice("r", i + 2, F.size("r")), lambda b: F.struct(a.alias("a"), b.alias("b")))

    pairs = readings.select("element", F.explode(F.flatten(F.transform("r", later))).alias("p"))
    gap = F.col("p.b.value") - F.col("p.a.value")
    return pairs.groupBy("element", F.col("p.a.source_flag").alias("source_a"), F.col("p.b.source_flag").alias("source_b")).agg(
        F.count("p").alias("shared_readings"),
        F.count_if(gap == 0).alias("equal_readings"),
        F.avg(gap).alias("mean_difference"),
        F.avg(F.abs(gap)).alias("mean_abs_difference"),
    )


def heat_waves(daily: DataFrame, excess: float = 50.0, min_days: int = 3) -> DataFrame:
    """Runs of at least `min_days` consecutive days whose maximum exceeds the month's normal by more than `excess`.

    A station's normal is the mean of its daily maxima in that calendar month over all years; a day
    without a reading ends a run. Copies of readings are merged before the windows, which then see
    one row per day of a station at most.
    """
    rows = usable_readings(daily).where(F.col("element") == "TMAX")
    days = rows.groupBy("id", "obs_date").agg(F.max("value").alias("most"))
    normal = F.avg("most").over(Window.partitionBy("id", F.month("obs_date")))
    hot = days.withColumn("above", F.col("most") - normal).where(F.col("above") > excess)
    # Consecutive dates keep the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy("id").orderBy("obs_date"))
    runs = hot.withColumn("run", F.date_sub("obs_date", rank)).groupBy("id", "run").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count("most").cast("int").alias("num_days"),
        F.max("most").alias("peak_tmax"),
        F.avg("above").alias("mean_excess"),
    )
    return runs.where(F.col("num_days") >= min_days).drop("run")


def _monthly(rows: DataFrame, *aggregates) -> DataFrame:
    return rows.groupBy("id", obs_year("obs_date").cast("int").alias("year"), F.month("obs_date").alias("month")).agg(*aggregates)


def _grid_cells(stations: DataFrame, degrees: int) -> DataFrame:
    """Per station id, the distinct grid cells of its listings (`row`, `column`); impossible coordinates have none."""
    row = F.least(F.floor(F.col("latitude") / degrees), F.lit(90 // degrees - 1))
    column = F.when(F.col("longitude") == 180, -180 // degrees).otherwise(F.floor(F.col("longitude") / degrees))
    placed = stations.where("id is not null and latitude between -90 and 90 and longitude between -180 and 180")
    return placed.groupBy("id").agg(F.collect_set(F.struct(row.alias("row"), column.alias("column"))).alias("cells"))


def temperature_anomalies(daily: DataFrame, stations: DataFrame, first_year: int = 1991, last_year: int = 2020, min_years: int = 10, degrees: int = 5) -> DataFrame:
    """Worldwide departure of each month's temperature from the stations' own normals, in tenths of a degree.

    A station's month temperature lies midway between its mean TMAX and mean TMIN; its normal is the
    mean over `first_year` to `last_year`, where at least `min_years` of them have one. Anomalies are
    averaged per grid cell and then over cells, weighted by the cosine of a cell's middle latitude, so
    that regions with many stations do not dominate. Daily rows are reduced to months before any join.
    """
    high, low = (F.avg(F.when(F.col("element") == e, F.col("value"))) for e in ("TMAX", "TMIN"))
    months = _monthly(usable_readings(daily).where(F.col("element").isin("TMAX", "TMIN")), ((high + low) / 2).alias("temperature"))
    base = F.when(F.col("year").between(first_year, last_year), F.col("temperature"))
    own = Window.partitionBy("id", "month")
    normals = months.where("temperature is not null").select("*", F.avg(base).over(own).alias("normal"), F.count(base).over(own).alias("years"))
    anomalies = normals.where(F.col("years") >= min_years).withColumn("anomaly", F.col("temperature") - F.col("normal"))
    # A station in several cells counts once among the stations: in the first of them.
    placed = anomalies.join(_grid_cells(stations, degrees), "id").select("year", "month", "anomaly", F.posexplode("cells").alias("nth", "cell"))
    cells = placed.groupBy("year", "month", "cell").agg(F.avg("anomaly").alias("anomaly"), F.count_if(F.col("nth") == 0).alias("stations"))
    weight = F.cos(F.radians((F.col("cell.row") + 0.5) * degrees))
    return cells.groupBy("year", "month").agg(
        (F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly"), F.sum("stations").alias("num_stations"), F.count("cell").alias("num_cells")
    )


def rainfall_deficiency(daily: DataFrame, min_years: int = 10, serious: float = 0.1) -> DataFrame:
    """Rank every station's rainfall over three months among the same three months of its other years.

    A season is named by the month it ends in and needs readings in all three months. `rainfall_3m`
    is the mean per reading; `percentile` is the share of the compared seasons with at most as much,
    and seasons at or below `serious` are `deficient`.
    """
    months = _monthly(usable_readings(daily).where(F.col("element") == "PRCP"), F.sum("value").alias("total"), F.count("value").alias("readings"))
    recent = Window.partitionBy("id").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-2, 0)
    seasons = months.select(
        "id", "year", "month", (F.sum("total").over(recent) / F.sum("readings").over(recent)).alias("rainfall_3m"), F.count("total").over(recent).alias("months")
    ).where("months = 3")
    alike = Window.partitionBy("id", "month")
    ranked = seasons.select(
        "id", "year", "month", "rainfall_3m", F.count("year").over(alike).alias("num_years"), F.cume_dist().over(alike.orderBy("rainfall_3m")).alias("percentile")
    )
    return ranked.where(F.col("num_years") >= min_years).withColumn("deficient", F.col("percentile") <= serious)


def rainfall_return_levels(daily: DataFrame, periods=(10, 50, 100), min_years: int = 10) -> DataFrame:
    """Daily rainfall that each station must expect once in so many years, in tenths of a millimetre.

    A Gumbel distribution is fitted by moments to the yearly maxima of stations with at least
    `min_years` of them.
    """
    rows = usable_readings(daily).where(F.col("element") == "PRCP")
    yearly = rows.groupBy("id", obs_year("obs_date").alias("year")).agg(F.max("value").alias("most"))
    fitted = yearly.groupBy("id").agg(F.count("most").alias("num_years"), F.avg("most").alias("mean"), F.stddev_samp("most").alias("deviation"))
    scale = F.col("deviation") * math.sqrt(6) / math.pi
    # The standard Gumbel value that is exceeded once in T years.
    levels = F.array(*(F.struct(F.lit(t).alias("period"), F.lit(-math.log(-math.log(1 - 1 / t))).alias("factor")) for t in periods))
    each = fitted.where(F.col("num_years") >= min_years).select("id", "num_years", "mean", scale.alias("scale"), F.explode(levels).alias("level"))
    return each.select(
        "id", F.col("level.period").alias("return_period"), "num_years", (F.col("mean") + F.col("scale") * (F.col("level.factor") - EULER_GAMMA)).alias("return_level")
    )


def _koppen_class(warm_half: Column) -> Column:
    """Köppen class from `t` and `p`, the twelve months' temperatures (°C) and rainfall (mm); `warm_half` tells whether April to September is summer."""
    total = F.aggregate("p", F.lit(0.0), lambda s, x: s + x)
    mean = F.aggregate("t", F.lit(0.0), lambda s, x: s + x) / 12
    hot, cold, driest = F.array_max("t"), F.array_min("t"), F.array_min("p")
    april_on = F.slice("p", 4, 6)
    october_on = F.concat(F.slice("p", 10, 3), F.slice("p", 1, 3))
    summer, winter = F.when(warm_half, april_on).otherwise(october_on), F.when(warm_half, october_on).otherwise(april_on)
    in_summer = F.aggregate(summer, F.lit(0.0), lambda s, x: s + x)
    # Rainfall below this is arid: more is needed where it falls in the warm season.
    arid = 20 * mean + F.when(in_summer >= 0.7 * total, 280).when(in_summer <= 0.3 * total, 0).otherwise(140)
    dry_summer = (F.array_min(summer) < 40) & (F.array_min(summer) < F.array_max(winter) / 3) & (in_summer <= total / 2)
    dry_winter = (F.array_min(winter) < F.array_max(summer) / 10) & (in_summer > total / 2)
    season = F.when(dry_summer, "s").when(dry_winter, "w").otherwise("f")
    warm_months = F.size(F.filter("t", lambda x: x >= 10))
    heat = F.when(hot >= 22, "a").when(warm_months >= 4, "b").when(cold < -38, "d").otherwise("c")
    return (
        F.when(hot < 10, F.when(hot > 0, "ET").otherwise("EF"))
        .when(total < arid, F.concat(F.when(total < arid / 2, "BW").otherwise("BS"), F.when(mean >= 18, "h").otherwise("k")))
        .when(cold >= 18, F.when(driest >= 60, "Af").when(driest >= 100 - total / 25, "Am").otherwise("Aw"))
        .otherwise(F.concat(F.when(cold > 0, "C").otherwise("D"), season, heat))
    )


def climate_classes(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Köppen climate class of every station with temperatures and rainfall in all twelve calendar months.

    A month's temperature lies midway between its mean TMAX and mean TMIN over all years, in °C; its
    rainfall is the mean daily PRCP times the month's days, in mm, so gaps in the record do not make a
    place look dry. Summer is the warmer half year of April to September and October to March. Polar
    climates are settled first, then arid ones. `latitude` is that of the station's southernmost
    listing, NULL without one.
    """
    mean = {e: F.avg(F.when(F.col("element") == e, F.col("value"))) / 10 for e in ("TMAX", "TMIN", "PRCP")}
    days = F.element_at(F.array(*(F.lit(d) for d in (31, 28.25, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31))), F.col("month"))
    rows = usable_readings(daily).where(F.col("element").isin(*mean)).withColumn("month", F.month("obs_date"))
    months = rows.groupBy("id", "month").agg(((mean["TMAX"] + mean["TMIN"]) / 2).alias("t"), mean["PRCP"].alias("rain")).where("t is not null and rain is not null")
    years = months.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("month", "t", (F.col("rain") * days).alias("p")))).alias("m")).where(F.size("m") == 12)
    series = years.select("id", F.col("m.t").alias("t"), F.col("m.p").alias("p"))
    april_on = F.aggregate(F.slice("t", 4, 6), F.lit(0.0), lambda s, x: s + x)
    whole = F.aggregate("t", F.lit(0.0), lambda s, x: s + x)
    classes = series.select(
        "id", _koppen_class(april_on * 2 >= whole).alias("climate_class"), (whole / 12).alias("mean_temperature"), F.aggregate("p", F.lit(0.0), lambda s, x: s + x).alias("annual_rainfall")
    )
    listed = stations.where("id is not null").groupBy("id").agg(F.min("latitude").alias("latitude"))
    return classes.join(listed, "id", "left")
