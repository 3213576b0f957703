"""Load an archive into a table one yearly file at a time.

The table is Parquet split by `file_year`. Every load of a year writes a new folder
`file_year=<year>/load=<version>`, and a small progress table records each committed load. The
table's rows are, for every year, those of its newest recorded load: reloading a year replaces
its rows and never adds copies, other years stay as they are, and nothing already written is
deleted. A load stopped half way leaves an unrecorded folder that readers ignore; a resumed load
takes only the years that are not recorded yet, or whose files changed since. A catalog table can show
the result: each of its partitions lies where the year's newest load does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from wxarchive.schemas import DAILY_COLUMNS, DAILY_SCHEMA
from wxarchive.sources.commits import fresh_name
from wxarchive.sources.daily import MissingYearError, load_daily
from wxarchive.sources.files import changed_years, file_states
from wxarchive.sources.tables import show_partitions

# One row per completed load of a year, with the size and time of the files it read.
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("file_year", T.IntegerType()),
        T.StructField("load", T.StringType()),
        T.StructField("num_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)


def file_years(archive) -> list[int]:
    """The yearly files present in the archive."""
    return sorted(file_states(archive))


def _progress(spark: SparkSession, progress: str) -> DataFrame:
    try:
        return spark.read.schema(PROGRESS_SCHEMA).parquet(progress)
    except AnalysisException:
        return spark.createDataFrame([], PROGRESS_SCHEMA)


def recorded_loads(spark: SparkSession, progress: str) -> dict:
    """The newest recorded load of each year, one small row per year."""
    rows = _progress(spark, progress).groupBy("file_year").agg(F.max_by(F.struct("load", "num_bytes", "modified_at"), "load").alias("newest"))
    return {r["file_year"]: r["newest"] for r in rows.collect()}


def loaded_years(spark: SparkSession, progress: str) -> set[int]:
    return set(recorded_loads(spark, progress))


def load_year(archive, table: str, year: int) -> str:
    """Write that yearly file's typed rows as a new load of `year`; returns the load's version.

    Each write task sorts its rows by station, date and element (no shuffle), so every row group
    covers a narrow range of ids: Parquet statistics then let station and country-prefix filters
    skip most of a year's row groups.
    """
    version = fresh_name()
    rows = load_daily(archive, years=[year], check=False).sortWithinPartitions("id", "obs_date", "element")
    rows.drop("file_year").write.mode("errorifexists").parquet(f"{table}/file_year={int(year)}/load={version}")
    return version


def record_load(spark: SparkSession, progress: str, year: int, version: str, source: tuple = (None, None)) -> None:
    """Note a completed load and the (bytes, time) of the files it read."""
    spark.createDataFrame([(int(year), version, *source)], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(progress)


def incremental_load(archive, table: str, progress: str, years=None, reload: bool = False, name: str | None = None) -> DataFrame:
    """Load `years` (all by default) one at a time and return the table.

    Years that are recorded and whose files have not changed are skipped, unless `reload`. With `name`, the catalog
    table of that name shows the newest load of every year.
    """
    spark = archive.spark
    present = file_states(archive)
    if years is not None:
        missing = sorted({int(y) for y in years} - set(present))
        if missing:
            raise MissingYearError(f"no daily rows for file years {missing}")
        present = {int(y): present[int(y)] for y in years}
    known = {} if reload else {year: (load["num_bytes"], load["modified_at"]) for year, load in recorded_loads(spark, progress).items()}
    todo = changed_years(present, known)
    for year in todo:
        record_load(spark, progress, year, load_year(archive, table, year), present[year])
    if name:
        show_partitions(spark, name, table, DAILY_SCHEMA, "file_year", _load_paths(spark, table, progress), todo)
    return read_loaded(spark, table, progress)


def _load_paths(spark: SparkSession, table: str, progress: str) -> dict[int, str]:
    return {year: f"{table}/file_year={year}/load={load['load']}" for year, load in recorded_loads(spark, progress).items()}


def read_loaded(spark: SparkSession, table: str, progress: str) -> DataFrame:
    """The loaded table with the typed daily schema: each year's newest recorded load."""
    paths = _load_paths(spark, table, progress)
    if not paths:
        return spark.createDataFrame([], DAILY_SCHEMA)
    schema = T.StructType(list(DAILY_SCHEMA.fields) + [T.StructField("load", T.StringType())])
    return spark.read.schema(schema).option("basePath", table).parquet(*(path for _, path in sorted(paths.items()))).select(*DAILY_COLUMNS)
