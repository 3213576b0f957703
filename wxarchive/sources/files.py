"""Listings of an archive's data files: which there are, how large they are and when they last changed.

A listing reads names and sizes only, never the files' content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Every data file at or below `path`: `file_path, num_bytes, modified_at`. Marker and hidden files are left out."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("path").alias("file_path"), F.col("length").alias("num_bytes"), F.col("modificationTime").alias("modified_at"))


def yearly_files(archive) -> DataFrame:
    """Size and time of what stores each file year: `file_year, num_files, num_bytes, modified_at`.

    Years come from the names of yearly files, or of folders `file_year=<year>`. Only a Parquet table that
    keeps its years in a plain column needs that column read; a file with several years counts for each.
    """
    files = list_files(archive.spark, archive.data_path("daily"))
    pattern = r"([0-9]{4})\.csv[^/]*$" if archive.fmt == "text" else r"/file_year=([0-9]+)/"
    named = files.withColumn("file_year", F.regexp_extract("file_path", pattern, 1).try_cast("int")).where("file_year is not null")
    if archive.fmt == "parquet" and named.isEmpty():
        stored = archive.daily.where("file_year is not null")
        named = stored.groupBy("file_year", "_metadata.file_path").agg(
            F.max("_metadata.file_size").alias("num_bytes"), F.max("_metadata.file_modification_time").alias("modified_at")
        )
    return named.groupBy("file_year").agg(
        F.count("file_path").alias("num_files"), F.sum("num_bytes").alias("num_bytes"), F.max("modified_at").alias("modified_at")
    )


def file_states(archive) -> dict:
    """(bytes, time) of every year's files; a few hundred entries at most."""
    return {row["file_year"]: (row["num_bytes"], row["modified_at"]) for row in yearly_files(archive).collect()}


def changed_years(present: dict, known: dict) -> list[int]:
    """Years of `present` whose files are new or differ from `known`; an unknown size or time counts as unchanged."""
    return sorted(year for year, state in present.items() if year not in known or (None not in known[year] and known[year] != state))
