"""Writers for the archive's delimited exports, and readers that load them back.

Every value reads back as it was: a missing one is an empty field and an empty text is `""`, quotes are
doubled, and spaces and line breaks inside texts stay. (Only a table of a single column loses rows: a
missing value is an empty line there, which readers skip.) Since a text may span lines, one task reads
a part file, as one task wrote it.

Executors write the part files in parallel. Only `single_file=True` funnels rows into one task,
and it is meant for results whose size is bounded by their keys (countries times years).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.schemas import CATALOG_SCHEMA, DATE_PATTERN
from wxarchive.sources.commits import commit, commits, fresh_name
from wxarchive.sources.tables import show_version

_SHARED = {"escape": '"', "lineSep": "\n", "dateFormat": DATE_PATTERN, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_WRITE = {**_SHARED, "nullValue": "", "emptyValue": '""'}
# The reader turns empty fields into its null marker and that into NULL, so the marker must be no real text.
_READ = {**_SHARED, "nullValue": "\u0001null\u0001", "emptyValue": "", "multiLine": "true", "mode": "PERMISSIVE"}


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = False,
    mode: str = "errorifexists",
    order_by=None,
    single_file: bool = False,
    sep: str = ",",
) -> str:
    """Write `df` as CSV part files.

    `mode="errorifexists"` (the default) fails on an existing path; a caller may pass
    `mode="overwrite"` to replace it. The library's own jobs never overwrite: they publish new
    versions with `publish_csv`.
    `order_by` writes in global order: Spark range-partitions the rows, so part files follow one
    another in key order and no single task sorts everything. Dates are written as `yyyyMMdd`.
    """
    if single_file:
        df = df.repartition(1)
        if order_by:
            df = df.sortWithinPartitions(*order_by)
    elif order_by:
        df = df.orderBy(*order_by)
    df.write.mode(mode).options(**_WRITE, header=header, sep=sep).csv(path)
    return path


def publish_csv(
    df: DataFrame, root: str, header: bool = True, single_file: bool = False, sep: str = ",", order_by=None, table: str | None = None
) -> str:
    """Write `df` as the newest version of the export at `root`, replacing earlier ones for readers.

    Each call writes a fresh folder under `root` and logs it when complete; nothing is removed. With
    `table`, the catalog table of that name then shows this version: `spark.table(table)` is the plain way
    to read the export. Others are `read_published_csv` and, for the folder, `published_path`.
    """
    name = fresh_name()
    path = write_csv(df, f"{root.rstrip('/')}/{name}", header=header, single_file=single_file, sep=sep, order_by=order_by)
    commit(df.sparkSession, f"{root.rstrip('/')}/_log", name)
    if table:
        show_version(df.sparkSession, table, path, df.schema, "csv", {**_READ, "header": str(header).lower(), "sep": sep})
    return path


def published_path(spark: SparkSession, root: str) -> str:
    """Folder of the newest completed version of an export; it holds that version's files only."""
    newest = commits(spark, f"{root.rstrip('/')}/_log").orderBy(F.col("committed_at").desc()).first()
    if newest is None:
        raise FileNotFoundError(f"nothing has been published at {root}")
    return f"{root.rstrip('/')}/{newest['name']}"


def read_published_csv(spark: SparkSession, root: str, schema, header: bool = True, sep: str = ",") -> DataFrame:
    """The newest version of an export written by `publish_csv`, also when it has no rows."""
    return read_csv(spark, published_path(spark, root), schema, header=header, sep=sep)


def read_csv(spark: SparkSession, path: str, schema, header: bool = False, sep: str = ",") -> DataFrame:
    """Load an export by position under a declared schema."""
    return spark.read.schema(schema).options(**_READ, header=header, sep=sep).csv(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Reload a stored 18-column catalog by position."""
    return read_csv(spark, path, CATALOG_SCHEMA)


def export_row_count(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Count the data rows of a CSV export where it lies: `num_rows`."""
    return spark.read.options(**_READ, header=header).csv(path).agg(F.count(F.lit(1)).alias("num_rows"))
