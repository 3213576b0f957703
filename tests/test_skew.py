"""A station that delivers most rows: the shuffle join splits its partitions and loses no row."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from wxarchive.operators import catalog as cat

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "8",
}


@contextlib.contextmanager
def conf(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_station_join_is_split(spark):
    # Made-up archive: station HOT delivers 40,000 rows, twenty others 200 each, and one id is unknown.
    hot = spark.range(40000).select(F.lit("HOT00000001").alias("id"), F.col("id").cast("double").alias("value"))
    cold = spark.range(4000).select(F.format_string("CLD%08d", F.col("id") % 20).alias("id"), F.col("id").cast("double").alias("value"))
    unknown = spark.range(10).select(F.lit("UNK00000001").alias("id"), F.col("id").cast("double").alias("value"))
    daily = hot.unionByName(cold).unionByName(unknown).select(
        "id",
        F.lit(None).cast("date").alias("obs_date"),
        F.lit("PRCP").alias("element"),
        "value",
        *[F.lit(None).cast("string").alias(c) for c in ("measurement_flag", "quality_flag", "source_flag", "observation_time")],
        F.lit(2000).alias("file_year"),
    )
    ids = ["HOT00000001"] + [f"CLD{i:08d}" for i in range(20)]
    catalog = spark.createDataFrame([(i, i[:2], f"NAME {i}") for i in ids], "id string, country_code string, name string")
    for c in ("country_name", "state", "gsn_flag", "hcn_crn_flag"):
        catalog = catalog.withColumn(c, F.lit(None).cast("string"))
    for c in ("latitude", "longitude", "elevation"):
        catalog = catalog.withColumn(c, F.lit(0.0))
    with conf(spark, SKEW_CONF):
        joined = cat.attach_station(daily, catalog, broadcast_max_bytes=0)
        rows = joined.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.first("name", ignorenulls=True).alias("name"))
        got = {r["id"]: (r["n"], r["name"]) for r in rows.collect()}
        assert len(joined.collect()) == 44010
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
    assert got["HOT00000001"] == (40000, "NAME HOT00000001")
    assert got["UNK00000001"] == (10, None)
    assert sum(n for n, _ in got.values()) == 44010
    text = out.getvalue()
    assert "isFinalPlan=true" in text and "skew=true" in text
