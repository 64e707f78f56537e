"""Ordering helpers that stay distributed, and a size-checked broadcast.

``global_positions`` numbers the rows of a frame 1..n in a total order
without funnelling them through one task: the frame is range-partitioned by
the sort, each row gets its ordinal within its partition, and a small table
of per-partition offsets (one row per partition) is broadcast back.

``bounded_broadcast`` broadcasts a join side only after counting it; above
the bound the plan keeps Spark's shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.session import checkpoint_root

# Rows under which a join side is broadcast once its size has been counted.
DEFAULT_BROADCAST_ROWS = 2_000_000

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Cache ``df``, count it, and mark it for broadcast only if it holds at
    most ``max_rows`` rows. Larger sides are returned as they are, so the
    join falls back to a shuffle join (and AQE may still convert it)."""
    cached = df.cache()
    if cached.count() <= max_rows:
        return F.broadcast(cached)
    return cached


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based, gap-free position in ``order`` (which must be total).

    The sorted frame is checkpointed so that the offsets and the rows come
    from one materialisation of the sort.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
                 .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)))
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    out = sorted_df.join(F.broadcast(offsets), "_part")
    out = out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int"))
    return out.drop("_mid", "_part", "_local", "_offset")


def small_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """1-based position for frames whose size is bounded by the domain (for
    example one row per team and season, or a top-k result): a single window
    over the whole frame is cheaper there than the distributed path."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
