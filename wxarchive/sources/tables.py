"""Catalog tables that show the newest version of stored results.

Every version of a result lies in a folder of its own, and nothing is overwritten. A table's
location moves to a new version once that is complete. So whoever reads the table by name, with SQL
or any tool that knows the catalog, sees one whole version, and running queries finish on the
version that they started with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

# Marks the tables made here; others of the same name are never changed.
MARK = "wxarchive.published"


def _text(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ensure_table(spark: SparkSession, name: str, schema: T.StructType, source: str, path: str, options: dict, partition: str | None) -> bool:
    """Create the table unless it exists; tells whether it is new."""
    if not spark.catalog.tableExists(name):
        settings = ", ".join(f"{_text(key)} = {_text(value)}" for key, value in options.items())
        spark.sql(
            f"create table {name} ({schema.toDDL()}) using {source} "
            + (f"options ({settings}) " if settings else "")
            + (f"partitioned by ({partition}) " if partition else "")
            + f"location {_text(path)} tblproperties ({_text(MARK)} = 'true')"
        )
        return True
    if not spark.sql(f"show tblproperties {name}").where(f"key = {_text(MARK)}").count():
        raise ValueError(f"table {name} exists and is not a published result; choose another name")
    if [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in schema]:
        raise ValueError(f"table {name} has other columns than the new result")
    return False


def show_version(spark: SparkSession, name: str, path: str, schema: T.StructType, source: str = "parquet", options: dict | None = None) -> None:
    """Let table `name` show the files in folder `path`, and only these."""
    if not _ensure_table(spark, name, schema, source, path, options or {}, None):
        spark.sql(f"alter table {name} set location {_text(path)}")


def show_partitions(spark: SparkSession, name: str, root: str, schema: T.StructType, key: str, paths: dict, changed) -> None:
    """Let table `name`, split by `key`, show for every value the files in its folder of `paths`.

    Only partitions that are new or listed in `changed` are touched; the others stay as they are.
    """
    _ensure_table(spark, name, schema, "parquet", root, {}, key)
    if paths:
        parts = " ".join(f"partition ({key} = {value}) location {_text(path)}" for value, path in sorted(paths.items()))
        spark.sql(f"alter table {name} add if not exists {parts}")
    for value in sorted(set(changed) & set(paths)):
        spark.sql(f"alter table {name} partition ({key} = {value}) set location {_text(paths[value])}")
