"""Days of a year as bits: six longs, one for every two months, with one bit per day.

A set of days then takes 48 bytes however many they are, sets merge with a bitwise OR while rows are
aggregated, and one set is subtracted from another without comparing days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 6


def with_day_bit(df: DataFrame, date: str = "obs_date") -> DataFrame:
    """Add each date's `_year`, its `_word` and the `_bit` in it; a missing date counts as 1 January of no year."""
    month, day = F.coalesce(F.month(date), F.lit(1)), F.coalesce(F.dayofmonth(date), F.lit(1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), ((month - 1) % 2 * 31 + day - 1).cast("int"))
    return df.withColumns({"_year": F.year(date), "_word": F.shiftright(month - 1, 1), "_bit": bit})


def days_where(condition: Column) -> Column:
    """Aggregate over rows of one `_year`: the days on which some row meets `condition`, as an array of longs."""
    return F.array(*(F.coalesce(F.bit_or(F.when((F.col("_word") == word) & condition, F.col("_bit"))), F.lit(0).cast("long")) for word in range(WORDS)))


def subtract_days(days: Column, others: Column) -> Column:
    """The days of the first set that the second lacks."""
    return F.zip_with(days, others, lambda a, b: a.bitwiseAND(F.bitwise_not(b)))


def list_days(df: DataFrame, days: Column, *others: str) -> DataFrame:
    """One row per date in the set `days` of each row of `df`: `*others, obs_date`. Without a `_year`, the date is missing."""
    held = df.select(*others, "_year", days.alias("_days")).where(F.col("_days") != F.array(*[F.lit(0).cast("long")] * WORDS))
    # All places of the six words, filtered by their bits: plain rows run in generated code, unlike array functions.
    places = held.select("*", F.explode(F.sequence(F.lit(0), F.lit(WORDS * 62 - 1))).alias("_at"))
    word = F.element_at("_days", F.expr("_at div 62 + 1").cast("int"))
    date = F.make_date(F.col("_year"), F.expr("_at div 31 + 1").cast("int"), F.expr("_at % 31 + 1"))
    return places.where(F.getbit(word, F.col("_at") % 62) == 1).select(*others, date.alias("obs_date"))
