"""Session settings and the shared folder where jobs store intermediate and exported tables.

Jobs never write to a machine-local temporary folder: they use the folder the cluster names in
`spark.checkpoint.dir`, which every executor can reach. Only when that setting is absent (a
laptop or a test) does the library fall back to Spark's own warehouse folder; on a cluster a
missing setting is an error, because each executor would write to its own disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job on a large cluster relies on. Adaptive execution re-plans joins and shuffle
# sizes from measured statistics, splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state lives on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "wxarchive", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext, or None for a session without one (such as a Spark Connect client)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Read from `spark.checkpoint.dir` (or a checkpoint folder already set on the context). When
    neither is set, Spark's warehouse folder is used and registered as the checkpoint folder.
    """
    sc = _context(spark)
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc is not None:
        path = sc.getCheckpointDir()
    if not path:
        if sc is not None and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_wxarchive"
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job; nothing else writes there."""
    return f"{shared_dir(spark)}/wxarchive/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, name: str = "table") -> DataFrame:
    """Write `df` once as Parquet to a fresh folder in the shared folder and read it back.

    This cuts the lineage: later steps read the stored rows, and a lost executor costs no
    recomputation of what came before. An eager `checkpoint()` would compute the rows twice.
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
