"""A log of completed writes.

A folder that a job was still writing when it stopped looks like a finished one. So a write goes to
a fresh folder, and only when it is complete does its name enter the log, as one small file that
appears at once. Readers follow the log; what an interrupted write left behind is never read, and
nothing has to be removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "name string, batch_id long, committed_at long"


def fresh_name() -> str:
    """A folder name that no other write uses; later names sort behind earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, log: str, name: str, batch_id: int = 0) -> None:
    """Record that the write called `name` is complete."""
    spark.createDataFrame([(name, batch_id, time.time_ns())], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def commits(spark: SparkSession, log: str) -> DataFrame:
    """All completed writes; none when the log does not exist yet."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(log)
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)
