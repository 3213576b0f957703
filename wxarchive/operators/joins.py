"""Join helpers.

A broadcast is only safe for a side whose size is known. `broadcast_if_small` measures the side's bytes in
one pass (only lookup tables and station lists are ever offered) and leaves a larger one to a shuffle join,
where adaptive execution can still pick a broadcast from measured sizes and split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every executor holds a broadcast table in memory, as a hash table of a few times this size.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row: eight per column, plus the content of texts."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    return sum(texts, F.lit(8 * len(df.columns)).cast("long"))


def fits(*frames: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, widening: int = 0) -> bool:
    """True when each frame takes at most `max_bytes`, measured in one job; `widening` bytes are added per row."""
    sizes = [df.agg(F.coalesce(F.sum(_row_bytes(df) + widening), F.lit(0)).alias("size")) for df in frames]
    union = sizes[0]
    for size in sizes[1:]:
        union = union.unionByName(size)
    return union.agg(F.max("size")).first()[0] <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark `df` for broadcast when its measured size is within `max_bytes`; leave it unmarked otherwise."""
    return F.broadcast(df) if fits(df, max_bytes=max_bytes) else df
