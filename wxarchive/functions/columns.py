"""Column expressions shared by the readers and operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trim spaces and turn an empty string into NULL."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


def is_leap_year(y: Column) -> Column:
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def parse_obs_date(c="obs_date") -> Column:
    """Read a `yyyyMMdd` string as a date; NULL for anything that is not eight digits of a real day.

    The text is cut into year, month and day and cast as `yyyy-MM-dd`, which checks the calendar too. A
    cast ignores a space or a `T` after the day, so the last character must be a digit. The
    expression is short on purpose: Catalyst copies it into filters and keys, and code that grows
    too long is interpreted instead of compiled, at many times the cost per row.
    """
    s = col_(c)
    last = F.substring(s, 8, 1)
    day = F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2), F.lit("-"), F.substring(s, 7, 2)).try_cast("date")
    return F.when((F.length(s) == 8) & (last >= "0") & (last <= "9"), day)


def country_code(c="id") -> Column:
    """The country code of a station: the first two characters of its id."""
    return F.substring(col_(c), 1, 2)


def obs_year(c="obs_date") -> Column:
    return F.year(col_(c))


def days_in_year(year_col) -> Column:
    """366 for a leap year, 365 otherwise."""
    return F.when(is_leap_year(col_(year_col)), F.lit(366)).otherwise(F.lit(365)).cast("int")
