"""Operators over the daily observations: selections, counts, means and series.

Every aggregate here is a hash aggregate with a map-side partial step, so one very busy station
(a composite that may deliver a large share of the archive) is reduced inside each scan task
before anything is shuffled. Filters are on plain columns and reach the Parquet scan.
Values stay raw: no unit scaling, and the -9999 sentinel is averaged like any number unless an
operator says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.columns import country_code, days_in_year, obs_year
from wxarchive.operators.groups import deal
from wxarchive.schemas import CORE_ELEMENTS, DAILY_COLUMNS, MISSING_SENTINEL, TEMPERATURE_ELEMENTS

SERIES_ORDER = ("id", "obs_date", "element")


def select_elements(daily: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    """Daily rows whose element is one of `elements` (exact, case-sensitive)."""
    if isinstance(elements, str):
        elements = [elements]
    return daily.where(F.col("element").isin(*elements))


def with_country_code(df: DataFrame) -> DataFrame:
    return df.withColumn("country_code", country_code("id"))


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", obs_year("obs_date"))


def total_rows(df: DataFrame):
    """The row count of `df` as a scalar subquery column, computed by Spark without the driver."""
    return df.select(F.count(F.lit(1))).scalar()


def rainfall_by_country_year(daily: DataFrame) -> DataFrame:
    """Mean PRCP value per observation, per country code and year of obs_date.

    Not an annual total and not a mean of station means. Rows with a NULL date are left out.
    """
    prcp = select_elements(daily, ["PRCP"]).where(F.col("obs_date").isNotNull())
    return prcp.groupBy(country_code("id").alias("country_code"), obs_year("obs_date").alias("year")).agg(
        F.avg("value").alias("mean_rainfall")
    )


def country_series(daily: DataFrame, code: str = "NZ", elements=TEMPERATURE_ELEMENTS) -> DataFrame:
    """One country's observations of `elements`, chosen by id prefix (no station table needed).

    `startswith` is pushed to the Parquet scan as a string-prefix filter.
    """
    return daily.where(F.col("id").startswith(code) & F.col("element").isin(*elements))


def sort_series(df: DataFrame, keys=SERIES_ORDER) -> DataFrame:
    """Ascending global order, NULL last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def daily_mean(daily: DataFrame) -> DataFrame:
    """Mean value per (obs_date, element) over all stations; NULL values ignored, a NULL date is one group."""
    return daily.groupBy("obs_date", "element").agg(F.avg("value").alias("mean_value"))


def country_daily_mean(daily: DataFrame, code: str = "NZ") -> DataFrame:
    return daily_mean(country_series(daily, code))


def years_covered(series: DataFrame) -> DataFrame:
    """One row, `num_years`: distinct calendar years of non-NULL dates (0 when none)."""
    return series.agg(F.count_distinct(obs_year("obs_date")).alias("num_years"))


def element_counts(daily: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    """`element, num_observations` for the chosen elements, NULL values included."""
    return select_elements(daily, elements).groupBy("element").agg(F.count(F.lit(1)).alias("num_observations"))


def element_counts_by_year(daily: DataFrame) -> DataFrame:
    """Rows per delivering file year and element."""
    return daily.groupBy("file_year", "element").agg(F.count(F.lit(1)).alias("num_observations"))


def country_element_counts(daily: DataFrame) -> DataFrame:
    """Rows and distinct reporting ids per country code and element."""
    return daily.groupBy(country_code("id").alias("country_code"), "element").agg(
        F.count(F.lit(1)).alias("num_observations"), F.count_distinct("id").alias("num_stations")
    )


def country_year_reporting_stations(daily: DataFrame) -> DataFrame:
    """Distinct ids with at least one row per country code and year of obs_date."""
    dated = daily.where(F.col("obs_date").isNotNull())
    return dated.groupBy(country_code("id").alias("country_code"), obs_year("obs_date").alias("year")).agg(
        F.count_distinct("id").alias("num_stations")
    )


def archive_profile(daily: DataFrame) -> DataFrame:
    """Rows per yearly file and their share of all rows (the shares add up to 1)."""
    per_file = daily.groupBy("file_year").agg(F.count(F.lit(1)).alias("num_rows"))
    return per_file.withColumn("share_of_rows", F.col("num_rows") / total_rows(daily))


def daily_row_counts(daily: DataFrame, file_sets=None) -> DataFrame:
    """Rows of the whole archive, of its core elements and of chosen sets of yearly files, in one scan."""
    if file_sets is None:
        file_sets = {"files_2010_2017": [2010, 2017], "files_2010_to_2015": list(range(2010, 2016))}
    measures = [("all", F.lit(True)), ("core", F.col("element").isin(*CORE_ELEMENTS))]
    measures += [(name, F.col("file_year").isin(*years)) for name, years in file_sets.items()]
    counts = daily.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in measures])
    stack = ", ".join(f"'{n}', `{n}`" for n, _ in measures)
    return counts.selectExpr(f"stack({len(measures)}, {stack}) as (measure, num_rows)")


def quality_flag_summary(daily: DataFrame) -> DataFrame:
    """Rows per element and quality flag (NULL is its own group) and their share of the element's rows."""
    per_flag = daily.groupBy("element", "quality_flag").agg(F.count(F.lit(1)).alias("num_observations"))
    per_element = F.sum("num_observations").over(Window.partitionBy("element"))
    return per_flag.withColumn("share_of_element", F.col("num_observations") / per_element)


def late_arriving_rows(daily: DataFrame) -> DataFrame:
    """Rows delivered in a file of another year than the one they observe, per (file_year, obs_year)."""
    dated = daily.where(F.col("obs_date").isNotNull()).withColumn("obs_year", obs_year("obs_date"))
    late = dated.where(F.col("obs_year") != F.col("file_year"))
    return late.groupBy("file_year", "obs_year").agg(F.count(F.lit(1)).alias("num_rows")).select(
        "file_year", "obs_year", (F.col("file_year") - F.col("obs_year")).alias("delay_years"), "num_rows"
    )


def top_reporting_stations(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k ids with the most rows (ties to the smaller id), with their share of all rows.

    The per-id counts are reduced map-side; the top k is taken per partition and merged, so no
    task ever holds more than k candidates from each partition.
    """
    per_id = daily.groupBy("id").agg(F.count(F.lit(1)).alias("num_rows"))
    top = per_id.orderBy(F.col("num_rows").desc(), F.col("id").asc_nulls_last()).limit(int(k))
    rank = F.row_number().over(Window.orderBy(F.col("num_rows").desc(), F.col("id").asc_nulls_last()))
    return top.select(
        rank.cast("int").alias("rank"), "id", "num_rows", (F.col("num_rows") / total_rows(daily)).alias("share_of_rows")
    )


def preview(df: DataFrame, n: int = 1000, order_by=None) -> DataFrame:
    """The first `n` rows; which rows is fixed only when `order_by` gives a total order."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(int(n))


def preview_daily(daily: DataFrame, year: int = 2017, n: int = 1000) -> DataFrame:
    """The first `n` rows of one yearly file in a total order (all columns, NULL first)."""
    order = ["id", "obs_date", "element", "value", "source_flag", "measurement_flag", "quality_flag", "observation_time"]
    rows = daily.where(F.col("file_year") == int(year))
    return preview(rows, n, [F.col(c).asc_nulls_first() for c in order]).select(*DAILY_COLUMNS)


def station_year_completeness(daily: DataFrame) -> DataFrame:
    """Share of the days of each year on which a station reported a non-NULL value for an element.

    Observed days are bits of six masks of 62 days each, combined within every scan task. So one
    row per station, year and element is shuffled, once.
    """
    day = F.dayofyear("obs_date") - 1
    bit = F.when(F.col("value").isNotNull(), F.expr("shiftleft(1L, (dayofyear(obs_date) - 1) % 62)"))
    masks = [F.bit_or(F.when(F.floor(day / 62) == k, bit)).alias(f"_m{k}") for k in range(6)]
    per_year = (
        daily.where(F.col("obs_date").isNotNull())
        .groupBy("id", obs_year("obs_date").alias("year"), "element")
        .agg(*masks)
        .withColumn("days_observed", sum((F.coalesce(F.bit_count(f"_m{k}"), F.lit(0)) for k in range(6)), F.lit(0)).cast("long"))
    )
    return per_year.select(
        "id",
        "year",
        "element",
        "days_observed",
        days_in_year("year").alias("days_in_year"),
        (F.col("days_observed") / days_in_year("year")).alias("completeness"),
    )


def tmin_above_tmax_days(daily: DataFrame) -> DataFrame:
    """Station-days whose greatest TMIN exceeds their least TMAX (raw values, -9999 included)."""
    rows = daily.where(
        F.col("obs_date").isNotNull() & F.col("value").isNotNull() & F.col("element").isin("TMAX", "TMIN")
    )
    per_day = rows.groupBy("id", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMIN", F.col("value"))).alias("max_tmin"),
        F.min(F.when(F.col("element") == "TMAX", F.col("value"))).alias("min_tmax"),
    )
    return per_day.where(F.col("max_tmin") > F.col("min_tmax"))


def country_year_temperature_extremes(daily: DataFrame) -> DataFrame:
    """Highest TMAX and lowest TMIN per country and year; NULL values and the sentinel left out."""
    rows = daily.where(
        F.col("obs_date").isNotNull()
        & F.col("value").isNotNull()
        & (F.col("value") != MISSING_SENTINEL)
        & F.col("element").isin(*TEMPERATURE_ELEMENTS)
    )
    return rows.groupBy(country_code("id").alias("country_code"), obs_year("obs_date").alias("year")).agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("max_tmax"),
        F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("min_tmin"),
    )


def station_monthly_temperature_means(daily: DataFrame) -> DataFrame:
    """Mean TMAX and TMIN per station, year and calendar month; raw values."""
    rows = daily.where(F.col("obs_date").isNotNull() & F.col("element").isin(*TEMPERATURE_ELEMENTS))
    return rows.groupBy(
        "id", obs_year("obs_date").alias("year"), F.month("obs_date").alias("month"), "element"
    ).agg(F.count("value").alias("num_values"), F.avg("value").alias("mean_value"))


def station_element_gaps(daily: DataFrame) -> DataFrame:
    """Per station, element and year: days with a value and the longest run of days without one.

    NULL and -9999 are no values. Every year between an element's first and last year with a value
    has a row; one without any has 0 days and a gap as long as the year, so a broken instrument
    shows. Gaps count the days before the first observed day, between observed days and after the
    last one, within the calendar year. Observed days are first reduced to distinct (id, element,
    date) with a map-side combine; the window then sees at most 366 days per group.
    """
    days = (
        daily.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull() & (F.col("value") != MISSING_SENTINEL))
        .select("id", "element", "obs_date")
        .distinct()
        .withColumn("year", obs_year("obs_date"))
    )
    year_start = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    previous = F.lag("obs_date").over(Window.partitionBy("id", "element", "year").orderBy("obs_date"))
    gap_before = F.coalesce(F.datediff("obs_date", previous) - 1, F.datediff("obs_date", year_start))
    per_year = days.withColumn("_gap", gap_before).groupBy("id", "element", "year").agg(
        F.count(F.lit(1)).alias("days_observed"),
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        F.max("_gap").alias("_inner"),
    )
    year_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    longest = F.greatest(F.col("_inner"), F.datediff(year_end, F.col("last_day"))).cast("int")
    # A row also stands for the silent years up to the next year with a value.
    following = F.lead("year").over(Window.partitionBy("id", "element").orderBy("year"))
    years = per_year.withColumn("_of", F.col("year")).withColumn("_next", F.coalesce(following, F.col("year") + 1))
    each = years.withColumn("year", F.explode(F.sequence(F.col("_of"), F.col("_next") - 1)))
    heard = F.col("year") == F.col("_of")
    return each.select(
        "id",
        "element",
        "year",
        F.when(heard, F.col("days_observed")).otherwise(F.lit(0)).cast("long").alias("days_observed"),
        F.when(heard, F.col("first_day")).alias("first_day"),
        F.when(heard, F.col("last_day")).alias("last_day"),
        F.when(heard, longest).otherwise(days_in_year("year")).cast("int").alias("longest_gap_days"),
    )


def station_record_highs(daily: DataFrame) -> DataFrame:
    """Per station and calendar day (month, day): the highest TMAX value and the year it was set.

    NULL, -9999 and values that failed a quality check are left out; a record equalled later keeps its first
    year. Keyed by calendar day, a busy station spreads over up to 366 groups, and the maximum
    is a partial aggregate, so no group gathers its rows in one place.
    """
    rows = daily.where(
        (F.col("element") == "TMAX")
        & F.col("obs_date").isNotNull()
        & F.col("value").isNotNull()
        & (F.col("value") != MISSING_SENTINEL)
        & F.col("quality_flag").isNull()
    )
    best = rows.groupBy("id", F.month("obs_date").alias("month"), F.dayofmonth("obs_date").alias("day")).agg(
        F.max(F.struct(F.col("value"), (-obs_year("obs_date")).alias("_neg_year"))).alias("_best"),
        F.count(F.lit(1)).alias("num_values"),
    )
    return best.select(
        "id",
        "month",
        "day",
        F.col("_best.value").alias("record_tmax"),
        (-F.col("_best._neg_year")).alias("record_year"),
        "num_values",
    )


def station_climate_normals(
    daily: DataFrame, first_year: int = 1991, last_year: int = 2020, min_days: int = 24, min_years: int = 10
) -> DataFrame:
    """Per station, element (TMAX, TMIN, PRCP) and calendar month: the month's normal over a window of years.

    Each day first gets one value, the mean of its usable readings (no NULL, no -9999, no quality flag), so
    overlapping sources count once. A month of a year counts when it has at least `min_days`
    such days; its value is the mean of the days for temperatures and their sum for
    precipitation. The normal is the mean of the counting months over `first_year` to
    `last_year`, reported when at least `min_years` months count. Rows are dealt by station, element and
    calendar month once, and all three aggregates run where they lie.
    """
    rows = daily.where(
        F.col("element").isin("TMAX", "TMIN", "PRCP")
        & F.col("obs_date").isNotNull()
        & F.col("value").isNotNull()
        & (F.col("value") != MISSING_SENTINEL)
        & F.col("quality_flag").isNull()
    )
    rows = rows.where(obs_year("obs_date").between(int(first_year), int(last_year)))
    dated = rows.select("id", "element", "obs_date", F.month("obs_date").alias("month"), "value")
    days = deal(dated, "id", "element", "month", table=daily).groupBy("id", "element", "month", "obs_date").agg(F.avg("value").alias("day_value"))
    months = days.groupBy("id", "element", "month", obs_year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("num_days"),
        F.avg("day_value").alias("_mean"),
        F.sum("day_value").alias("_total"),
    )
    month_value = F.when(F.col("element") == "PRCP", F.col("_total")).otherwise(F.col("_mean"))
    counted = months.where(F.col("num_days") >= int(min_days)).withColumn("month_value", month_value)
    normals = counted.groupBy("id", "element", "month").agg(
        F.avg("month_value").alias("normal_value"), F.count(F.lit(1)).alias("num_years")
    )
    return normals.where(F.col("num_years") >= int(min_years))


def station_snow_seasons(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per station and snow season: first and last day with snow on the ground, and their span.

    A day counts when it has a snow depth (SNWD) above zero (NULL and -9999 left out). Seasons run
    from July to June for stations in the northern hemisphere (named by the year they start) and
    follow the calendar year for stations whose every catalog row lies south of the equator.
    Stations without a known latitude are left out. The day list is reduced to distinct
    (id, date) map-side before the station join, which is size-checked like the catalog joins.
    """
    from wxarchive.operators.joins import broadcast_if_small

    snow = daily.where(
        (F.col("element") == "SNWD")
        & F.col("obs_date").isNotNull()
        & F.col("value").isNotNull()
        & (F.col("value") != MISSING_SENTINEL)
        & (F.col("value") > 0)
    ).select("id", "obs_date").distinct()
    sides = (
        catalog.where(F.col("id").isNotNull() & F.col("latitude").isNotNull())
        .groupBy(F.col("id").alias("_sid"))
        .agg((F.max("latitude") < 0).alias("_south"))
    )
    sides = broadcast_if_small(sides)
    joined = snow.join(sides, snow["id"] == sides["_sid"])
    year = obs_year("obs_date")
    season = F.when(F.col("_south"), year).when(F.month("obs_date") >= 7, year).otherwise(year - 1)
    per_season = joined.groupBy("id", season.alias("season")).agg(
        F.min("obs_date").alias("first_snow"), F.max("obs_date").alias("last_snow"), F.count(F.lit(1)).alias("snow_days")
    )
    return per_season.withColumn("season_days", (F.datediff("last_snow", "first_snow") + 1).cast("int"))
