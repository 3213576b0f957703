"""Typed daily observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.functions.columns import parse_obs_date
from wxarchive.schemas import DAILY_COLUMNS


class MissingYearError(ValueError):
    """A requested yearly file holds no rows."""


def type_daily(raw: DataFrame) -> DataFrame:
    """Parse obs_date as a `yyyyMMdd` date (NULL when invalid); every other column unchanged.

    No row is dropped: repeats, NULL values and the -9999 sentinel stay.
    """
    cols = [parse_obs_date("obs_date").alias("obs_date") if c == "obs_date" else F.col(c) for c in DAILY_COLUMNS]
    return raw.select(*cols)


def check_years_present(raw: DataFrame, years) -> None:
    """Fail when one of `years` has no rows. Only the small set of present years reaches the driver."""
    wanted = sorted({int(y) for y in years})
    present = {
        r["file_year"]
        for r in raw.where(F.col("file_year").isin(wanted)).groupBy("file_year").count().select("file_year").collect()
    }
    missing = [y for y in wanted if y not in present]
    if missing:
        raise MissingYearError(f"no daily rows for file years {missing}")


def load_daily(archive, years=None, raw: bool = False, check: bool = True) -> DataFrame:
    """Daily rows of the chosen yearly files (all by default) under the declared schema.

    With `raw=True` all eight fields stay text. A requested year without rows is an error; in the
    published layout, where each year is a file, one without a file.
    """
    df = archive.daily_text(years) if raw else archive.daily if years is None else archive.daily_files(years)
    if years is not None and check and archive.fmt == "parquet":
        check_years_present(df, years)
    df = df.select(*DAILY_COLUMNS)
    return df if raw else type_daily(df)
