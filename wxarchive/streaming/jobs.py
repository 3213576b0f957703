"""Structured Streaming jobs that follow a landing folder of yearly daily files.

The landing folder receives the raw daily rows of each yearly file as Parquet, split by
`file_year=<year>` sub-folders, one year after another. Every job keeps its progress in its own
checkpoint folder, so a stopped job resumes at the first unprocessed file.

* Ingest appends typed rows through the file sink, whose commit log writes each input row once.
* The other jobs hand each micro-batch's part of the result to `foreachBatch`, which writes it to a
  fresh folder and logs it when complete. A batch replayed after a restart adds nothing if it was
  logged and is written in full if it was not. Reading merges the parts, so these jobs keep no state.
* Station activity keeps its groups in the state store and stores each micro-batch's changed ones. Its
  current result is the latest version of each group (`latest_versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from wxarchive.functions.columns import country_code, obs_year
from wxarchive.operators.climate import usable_readings
from wxarchive.schemas import DAILY_COLUMNS, DAILY_RAW_SCHEMA, DAILY_SCHEMA, TEMPERATURE_ELEMENTS
from wxarchive.sources.commits import commit, commits, fresh_name
from wxarchive.sources.daily import type_daily


# A micro-batch takes files up to this size in all. Each batch has a fixed cost, however few rows it holds.
BATCH_BYTES = 1 << 30


def read_landing_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw daily rows as a stream, oldest files first; `file_year` comes from the folder name.

    Micro-batches hold `files_per_trigger` files if given, else files of `BATCH_BYTES`, be they few or many.
    """
    limit = ("maxFilesPerTrigger", int(files_per_trigger)) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.schema(DAILY_RAW_SCHEMA)
        .option(*limit)
        .option("latestFirst", "false")
        .parquet(landing)
        .select(*DAILY_COLUMNS)
    )


def run_available(writer, checkpoint: str):
    """Start `writer`, process everything that has landed, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _versioned_sink(path: str, reduce=None):
    """Write each micro-batch, after `reduce`, to a folder of its own under `path`, and log it when complete.

    A batch that Spark replays after a restart is skipped when the log has it. Otherwise it is
    written in full; rows of an interrupted attempt are never read.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not commits(spark, f"{path}/log").where(F.col("batch_id") == int(batch_id)).isEmpty():
            return
        name = fresh_name()
        (reduce(batch) if reduce else batch).write.parquet(f"{path}/data/attempt={name}")
        commit(spark, f"{path}/log", name, int(batch_id))

    return write_batch


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at `path`, or an empty table when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def committed_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of all completed micro-batches written under `path`, with their `batch_id`."""
    rows = _read_or_empty(spark, f"{path}/data", T.StructType([*schema.fields, T.StructField("attempt", T.StringType())]))
    done = commits(spark, f"{path}/log").select(F.col("name").alias("attempt"), "batch_id")
    return rows.join(done, "attempt").drop("attempt")


def latest_versions(spark: SparkSession, path: str, keys, schema: T.StructType) -> DataFrame:
    """The newest version of each group written by an aggregating job."""
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("batch_id").desc()))
    return committed_rows(spark, path, schema).withColumn("_v", newest).where(F.col("_v") == 1).drop("_v", "batch_id")


def _sums(*keys):
    """Reduces a micro-batch to the sum and number of its values per group."""
    return lambda batch: batch.groupBy(*keys).agg(F.sum("value").alias("total"), F.count("value").alias("num_values"))


def _merged_means(spark: SparkSession, path: str, keys, schema: T.StructType) -> DataFrame:
    """Means over all completed micro-batches that `_sums` reduced; the last field of `schema` is the mean."""
    sums = T.StructType([*(schema[k] for k in keys), T.StructField("total", T.DoubleType()), T.StructField("num_values", T.LongType())])
    mean = F.when(F.sum("num_values") > 0, F.sum("total") / F.sum("num_values"))
    return committed_rows(spark, path, sums).groupBy(*keys).agg(mean.alias(schema.fieldNames()[-1]))


# Ingest ---------------------------------------------------------------------------------------


def ingest_daily(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Append every landed row, typed, to `table` exactly once; returns the table."""
    typed = type_daily(read_landing_stream(spark, landing, files_per_trigger))
    run_available(typed.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return _read_or_empty(spark, table, DAILY_SCHEMA)


# Rainfall -------------------------------------------------------------------------------------

RAINFALL_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("mean_rainfall", T.DoubleType()),
    ]
)


def stream_rainfall_by_country_year(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Mean PRCP per country and year, kept current as files land; late rows join their own year.

    Each micro-batch stores its sums and numbers of values, and reading merges them.
    """
    rows = type_daily(read_landing_stream(spark, landing, files_per_trigger))
    prcp = rows.where((F.col("element") == "PRCP") & F.col("obs_date").isNotNull())
    rows = prcp.select(country_code("id").alias("country_code"), obs_year("obs_date").alias("year"), "value")
    keys = ["country_code", "year"]
    run_available(rows.writeStream.outputMode("append").foreachBatch(_versioned_sink(out, _sums(*keys))), checkpoint)
    return _merged_means(spark, out, keys, RAINFALL_SCHEMA)


# Unpaired temperature days --------------------------------------------------------------------

UNPAIRED_FLAGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("has_first", T.BooleanType()),
        T.StructField("has_second", T.BooleanType()),
    ]
)


def stream_unpaired_days(
    spark: SparkSession, landing: str, out: str, checkpoint: str, has: str = "TMIN", lacks: str = "TMAX", files_per_trigger: int | None = None
) -> DataFrame:
    """Station-days with a `has` row and no `lacks` row so far; a later `lacks` row removes the day.

    Each micro-batch stores which of the two elements its rows are, and reading merges
    these flags. So the stream keeps no state, and a row counts however many files later it
    arrives. Days with an unreadable date form one group per station.
    """
    rows = type_daily(read_landing_stream(spark, landing, files_per_trigger)).where(F.col("element").isin(has, lacks))
    flags = rows.select("id", "obs_date", (F.col("element") == has).alias("has_first"), (F.col("element") == lacks).alias("has_second"))
    run_available(flags.writeStream.outputMode("append").foreachBatch(_versioned_sink(out)), checkpoint)
    merged = committed_rows(spark, out, UNPAIRED_FLAGS_SCHEMA).groupBy("id", "obs_date").agg(F.bool_or("has_first").alias("first"), F.bool_or("has_second").alias("second"))
    return merged.where(F.col("first") & ~F.col("second")).select("id", "obs_date")


# Heavy rain -----------------------------------------------------------------------------------

DAILY_RAIN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("rain", T.DoubleType()),
    ]
)


def stream_heavy_rain(
    spark: SparkSession, landing: str, out: str, checkpoint: str, threshold: float = 500.0, files_per_trigger: int | None = None
) -> DataFrame:
    """Station-days on which the rain of three days, that day the last, reaches `threshold` tenths of a millimetre.

    Each micro-batch stores its readings, and reading keeps the greatest of a station-day. So a row
    counts however many files later it arrives, and may correct or add alerts of neighbouring days; neither the
    order of arrival nor a repeated batch changes them. `days_observed` counts the days with a reading.
    """
    rows = usable_readings(type_daily(read_landing_stream(spark, landing, files_per_trigger))).where(F.col("element") == "PRCP")
    readings = rows.select("id", "obs_date", F.col("value").alias("rain"))
    run_available(readings.writeStream.outputMode("append").foreachBatch(_versioned_sink(out)), checkpoint)
    days = committed_rows(spark, out, DAILY_RAIN_SCHEMA).groupBy("id", "obs_date").agg(F.max("rain").alias("rain"))
    # A station has one row a day, so the two rows before hold all that can count.
    order = Window.partitionBy("id").orderBy("obs_date")
    earlier = days.select("*", *(F.lag(F.struct("obs_date", "rain"), k).over(order).alias(f"before_{k}") for k in (1, 2)))
    counts = [F.coalesce(F.datediff("obs_date", f"before_{k}.obs_date") <= 2, F.lit(False)) for k in (1, 2)]
    second, first = (F.when(near, F.col(f"before_{k}.rain")).otherwise(0.0) for k, near in zip((1, 2), counts, strict=True))
    observed = sum((near.cast("int") for near in counts), F.lit(1))
    totals = earlier.select("id", "obs_date", (first + second + F.col("rain")).alias("rain_3d"), observed.alias("days_observed"))
    return totals.where(F.col("rain_3d") >= threshold)


# Country daily mean with a lateness limit -------------------------------------------------------

DAILY_MEAN_SCHEMA = T.StructType(
    [
        T.StructField("obs_date", T.DateType()),
        T.StructField("element", T.StringType()),
        T.StructField("mean_value", T.DoubleType()),
    ]
)


def accepted_within(max_delay_years: int = 1):
    """A row is accepted when its date is known and its file is at most `max_delay_years` later."""
    return F.col("obs_date").isNotNull() & (F.col("file_year") <= obs_year("obs_date") + F.lit(int(max_delay_years)))


def stream_country_daily_mean(
    spark: SparkSession,
    landing: str,
    out: str,
    dropped: str,
    checkpoint: str,
    code: str = "NZ",
    max_delay_years: int = 1,
    files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One country's daily TMAX/TMIN means over accepted rows, and the dropped late rows.

    Acceptance is decided per row from its file year, so the result does not depend on how files
    are grouped into micro-batches or on the dates of other rows. Each micro-batch stores its sums and
    numbers of values per day and element, and reading merges them.
    """
    rows = type_daily(read_landing_stream(spark, landing, files_per_trigger)).where(
        F.col("id").startswith(code) & F.col("element").isin(*TEMPERATURE_ELEMENTS)
    )
    ok = accepted_within(max_delay_years)
    accepted, keys = rows.where(ok).select("obs_date", "element", "value"), ["obs_date", "element"]
    run_available(accepted.writeStream.outputMode("append").foreachBatch(_versioned_sink(out, _sums(*keys))), f"{checkpoint}/means")
    late = rows.where(~F.coalesce(ok, F.lit(False)))
    run_available(late.writeStream.format("parquet").option("path", dropped).outputMode("append"), f"{checkpoint}/dropped")
    result = _merged_means(spark, out, keys, DAILY_MEAN_SCHEMA)
    return result, _read_or_empty(spark, dropped, DAILY_SCHEMA)


# Station activity --------------------------------------------------------------------------------

ACTIVITY_STATE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("first_seen", T.DateType()),
        T.StructField("last_seen", T.DateType()),
        T.StructField("num_rows", T.LongType()),
    ]
)


def stream_station_activity(
    spark: SparkSession, landing: str, out: str, checkpoint: str, silent_after_days: int = 365, files_per_trigger: int | None = None
) -> DataFrame:
    """Per station: first and last observed day, rows seen, and whether it has gone silent.

    The state per station (first day, last day, row count) is a streaming aggregation, so each
    micro-batch is reduced map-side before it reaches the state store and a very busy station
    costs one state row like any other. A station is silent when its last day lies more than
    `silent_after_days` before the newest day seen in the whole archive so far; a later row
    makes it active again. Rows with an unreadable date are not placed in time and not counted.
    """
    rows = type_daily(read_landing_stream(spark, landing, files_per_trigger)).where(F.col("obs_date").isNotNull())
    state = rows.groupBy("id").agg(
        F.min("obs_date").alias("first_seen"), F.max("obs_date").alias("last_seen"), F.count(F.lit(1)).alias("num_rows")
    )
    run_available(state.writeStream.outputMode("update").foreachBatch(_versioned_sink(out)), checkpoint)
    current = latest_versions(spark, out, ["id"], ACTIVITY_STATE_SCHEMA)
    newest = current.select(F.max("last_seen")).scalar()
    silent = F.datediff(newest, F.col("last_seen")) > F.lit(int(silent_after_days))
    return current.withColumn("silent", silent)
