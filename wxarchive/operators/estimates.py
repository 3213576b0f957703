"""Approximate aggregates, a sampled estimate and a regression over the archive.

The sketches used here (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are mergeable partial aggregates: each scan task builds its own and only the small
sketches are shuffled, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxarchive.functions.columns import country_code, obs_year
from wxarchive.schemas import MISSING_SENTINEL, TEMPERATURE_ELEMENTS, UNKNOWN_ELEVATION
from wxarchive.session import materialise


def approx_distinct_stations_by_country_year(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting ids per country code and year, relative standard deviation `rsd`."""
    dated = daily.where(F.col("obs_date").isNotNull())
    return dated.groupBy(country_code("id").alias("country_code"), obs_year("obs_date").alias("year")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_stations")
    )


def approx_temperature_medians_by_country(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median of TMAX and TMIN per country (rank error about 1/accuracy)."""
    rows = daily.where(
        F.col("element").isin(*TEMPERATURE_ELEMENTS) & F.col("value").isNotNull() & (F.col("value") != MISSING_SENTINEL)
    )
    return rows.groupBy(country_code("id").alias("country_code"), "element").agg(
        F.count(F.lit(1)).alias("num_values"),
        F.percentile_approx("value", 0.5, int(accuracy)).alias("approx_median"),
    )


def sampled_rainfall_by_country_year(daily: DataFrame, fraction: float = 0.05, seed: int = 7, z: float = 1.96) -> DataFrame:
    """Mean PRCP per country and year estimated from a Bernoulli sample of rows, with error bars.

    `std_error` is the sample standard deviation over the square root of the sampled count, and
    the interval is mean +/- z standard errors (z = 1.96 for about 95 %). Groups with a single
    sampled value get no error bar.
    """
    prcp = daily.where((F.col("element") == "PRCP") & F.col("obs_date").isNotNull()).select("id", "obs_date", "value")
    sample = prcp.sample(withReplacement=False, fraction=float(fraction), seed=int(seed))
    stats = sample.groupBy(country_code("id").alias("country_code"), obs_year("obs_date").alias("year")).agg(
        F.count("value").alias("sample_values"),
        F.avg("value").alias("mean_rainfall"),
        F.stddev_samp("value").alias("_sd"),
    )
    se = F.col("_sd") / F.sqrt(F.col("sample_values"))
    return stats.select(
        "country_code",
        "year",
        "sample_values",
        "mean_rainfall",
        se.alias("std_error"),
        (F.col("mean_rainfall") - F.lit(z) * se).alias("ci_low"),
        (F.col("mean_rainfall") + F.lit(z) * se).alias("ci_high"),
        F.lit(float(fraction)).alias("fraction"),
    )


REGRESSION_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("num_examples", T.LongType(), True),
    ]
)


def regression_examples(daily: DataFrame, catalog: DataFrame, min_rows: int = 365) -> DataFrame:
    """One example per station id: |latitude|, elevation and the mean of its usable TMAX values.

    A station qualifies with exactly one distinct (latitude, elevation), both known, and at least
    `min_rows` TMAX rows with a value other than the -9999 sentinel.
    """
    labels = (
        daily.where((F.col("element") == "TMAX") & F.col("value").isNotNull() & (F.col("value") != MISSING_SENTINEL))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("value").alias("mean_tmax"))
        .where(F.col("_n") >= int(min_rows))
    )
    places = (
        catalog.where(F.col("id").isNotNull())
        .select("id", "latitude", "elevation")
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_k"), F.first("latitude").alias("latitude"), F.first("elevation").alias("elevation"))
        .where(
            (F.col("_k") == 1)
            & F.col("latitude").isNotNull()
            & F.col("elevation").isNotNull()
            & (F.col("elevation") != UNKNOWN_ELEVATION)
        )
    )
    return places.join(labels, "id").select(
        "id", F.abs("latitude").alias("abs_latitude"), F.col("elevation").alias("elevation_m"), "mean_tmax"
    )


def fit_least_squares(examples: DataFrame, features=("abs_latitude", "elevation_m"), label: str = "mean_tmax") -> DataFrame:
    """Ordinary least squares with an intercept, from sufficient statistics gathered in one aggregate.

    Spark sums the cross products of the features over all examples; only the resulting
    (p + 1) x (p + 1) system reaches the driver, where it is solved. A second aggregate
    measures the residual sum of squares for the coefficient of determination.
    """
    import numpy as np

    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    p = len(xs)
    sums = [F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(p) for j in range(i, p)]
    sums += [F.sum(xs[i] * y).alias(f"xy_{i}") for i in range(p)]
    sums += [F.count(F.lit(1)).alias("n"), F.avg(y).alias("ybar")]
    row = examples.agg(*sums).first()
    n = int(row["n"])
    names = ["intercept", *features, "r_squared"]
    spark = examples.sparkSession
    if n < p:
        return spark.createDataFrame([(t, None, n) for t in names], REGRESSION_SCHEMA)
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(p)])
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    fitted = sum(F.lit(float(b)) * x for b, x in zip(beta, xs))
    errs = examples.agg(
        F.sum(F.pow(y - fitted, 2)).alias("sse"), F.sum(F.pow(y - F.lit(float(row["ybar"])), 2)).alias("sst")
    ).first()
    r2 = 1.0 - errs["sse"] / errs["sst"] if errs["sst"] else None
    values = [float(b) for b in beta] + [r2]
    return spark.createDataFrame([(t, v, n) for t, v in zip(names, values)], REGRESSION_SCHEMA)


def temperature_geography_regression(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """mean_tmax = b0 + b1 |latitude| + b2 elevation: one row per term plus r_squared."""
    return fit_least_squares(materialise(regression_examples(daily, catalog), "regression"))
