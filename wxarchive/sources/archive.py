"""Access to the tables of a weather archive.

An archive is read either from Parquet tables (`daily.parquet`, and one text line per row in
`stations.parquet`, `inventory.parquet`, `countries.parquet`, `states.parquet`, column `line`),
or from the raw layout the archive is published in: a folder of headerless yearly CSV files
(gzip or plain) and four fixed-width text files. Both give the same DataFrames, so every
operator works on either.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.schemas import CATALOG_COLUMNS, CODE_NAME_LAYOUT, DAILY_FILE_RAW_SCHEMA, DAILY_FILE_SCHEMA
from wxarchive.sources import fixed_width

LINE_TABLES = ("stations", "inventory", "countries", "states")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as one string column `line`, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_daily_csv(spark: SparkSession, paths, raw: bool = False) -> DataFrame:
    """Headerless yearly CSV files under the declared eight-field schema, plus `file_year`.

    No schema inference and the permissive parse mode: an unreadable number becomes NULL and the
    row stays. The year comes from the four digits of the file name. Gzip files are not
    splittable, so each yearly file is read by one task; recompressing the archive with a
    splittable codec (or into Parquet) is what lets a scan use more tasks than there are files.
    """
    schema = DAILY_FILE_RAW_SCHEMA if raw else DAILY_FILE_SCHEMA
    df = spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE").option("escape", '"').csv(paths)
    year = F.regexp_extract(F.col("_metadata.file_name"), r"([0-9]{4})", 1)
    return df.withColumn("file_year", F.nullif(year, F.lit("")).cast("int"))


def storage_profile(df: DataFrame, by: str = "file") -> DataFrame:
    """Files, bytes and rows of the files behind a file-based DataFrame, with each one's share of bytes.

    `by="file"` gives one row per file; `by="dataset"` one row for the whole table. Only the
    file metadata column and a row count are read.
    """
    per_file = df.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    ).groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("num_rows"))
    if by == "dataset":
        return per_file.agg(
            F.count(F.lit(1)).alias("num_files"),
            F.sum("file_size").alias("num_bytes"),
            F.sum("num_rows").alias("num_rows"),
        )
    total = per_file.select(F.sum("file_size")).scalar()
    return per_file.select(
        "file_path",
        F.col("file_size").alias("num_bytes"),
        "num_rows",
        (F.col("file_size") / total).alias("share_of_bytes"),
    )


@dataclass
class Archive:
    """The five raw tables of one archive. Every property is a lazy DataFrame."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def _path(self, name: str) -> str:
        if self.fmt == "parquet":
            return f"{self.root}/{name}.parquet"
        return f"{self.root}/{name}.txt"

    def data_path(self, name: str) -> str:
        """Where the files of one of the five tables lie."""
        return f"{self.root}/daily" if self.fmt == "text" and name == "daily" else self._path(name)

    @cached_property
    def daily(self) -> DataFrame:
        """Daily rows as delivered: obs_date is still the `yyyyMMdd` text, value a double."""
        if self.fmt == "parquet":
            return self.spark.read.parquet(self._path("daily"))
        return read_daily_csv(self.spark, f"{self.root}/daily")

    def daily_files(self, years) -> DataFrame:
        """Raw daily rows of the chosen yearly files. In the published layout a year without a file is an error."""
        years = [int(y) for y in years]
        if self.fmt == "parquet":
            return self.daily.where(F.col("file_year").isin(years))
        return read_daily_csv(self.spark, self._year_paths(years))

    def _year_paths(self, years) -> list[str]:
        """One pattern a year, gzip or plain."""
        return [f"{self.root}/daily/{int(y)}.csv*" for y in years]

    def daily_text(self, years=None) -> DataFrame:
        """Daily rows with all eight fields as text, and `file_year`; nothing is typed, repaired or dropped."""
        if self.fmt == "text":
            return read_daily_csv(self.spark, f"{self.root}/daily" if years is None else self._year_paths(years), raw=True)
        rows = self.daily if years is None else self.daily_files(years)
        return rows.select(*(F.col(f.name).cast("string") for f in DAILY_FILE_RAW_SCHEMA.fields), "file_year")

    def lines(self, name: str) -> DataFrame:
        if name not in LINE_TABLES:
            raise ValueError(f"unknown text table {name!r}")
        if self.fmt == "parquet":
            return self.spark.read.parquet(self._path(name)).select("line")
        return read_lines(self.spark, self._path(name))

    @cached_property
    def stations(self) -> DataFrame:
        return fixed_width.parse_stations(self.lines("stations"))

    @cached_property
    def inventory(self) -> DataFrame:
        return fixed_width.parse_inventory(self.lines("inventory"))

    @cached_property
    def countries(self) -> DataFrame:
        return fixed_width.parse_countries(self.lines("countries"))

    @cached_property
    def states(self) -> DataFrame:
        return fixed_width.parse_states(self.lines("states"))

    @cached_property
    def lookups_small(self) -> bool:
        """Whether countries and states fit a broadcast, measured once."""
        from wxarchive.operators.joins import fits

        return fits(self.countries, self.states)

    @cached_property
    def stations_small(self) -> bool:
        """Whether station-level tables fit a broadcast, measured once.

        A table with one row per station listing (catalog, station ids) holds the texts of the station
        file's lines, and per row at most the two looked-up names and the catalog's other columns.
        """
        from wxarchive.operators.joins import fits

        names = sum(2 * field.length for field in CODE_NAME_LAYOUT if field.name == "name")
        return fits(self.lines("stations"), widening=2 * names + 8 * len(CATALOG_COLUMNS))

    def catalog(self) -> DataFrame:
        """The enriched station catalog built from this archive's tables."""
        from wxarchive.operators.catalog import station_catalog

        return station_catalog(self.stations, self.countries, self.states, self.inventory, self.lookups_small)


def open_archive(spark: SparkSession, root: str | Archive, fmt: str = "parquet") -> Archive:
    """Open the archive at `root`; an archive that is already open is returned as it is."""
    if isinstance(root, Archive):
        return root
    if fmt not in ("parquet", "text"):
        raise ValueError("fmt must be 'parquet' or 'text'")
    return Archive(spark, root.rstrip("/"), fmt)
