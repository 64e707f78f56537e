"""Balanced contiguous shards of an ordered table.

The table is ordered by range partitions. Each partition reports its rows and
bytes; the prefix sums of these totals place every row at its exact byte
position in the whole table, which is cut at equal distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron.llm.files import stored


def balanced_shards(df: DataFrame, order: str, size: str, n_shards: int) -> DataFrame:
    """``df`` with ``shard`` (0 to n_shards-1), contiguous in ``order`` and
    near equal in total ``size``, and ``slot``, the row's place in its shard
    from 0 without gaps.

    A row belongs to the shard in which its middle byte lies, so a shard
    misses the equal share by at most one row. Columns of ``df`` named shard
    or slot are replaced. Null order keys come first, rows with equal keys in
    any order; a null or negative size counts as 0. If all sizes are 0, all
    rows are in shard 0. An empty table gives no rows.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    rows = df.select(F.struct(*kept).alias("row"), F.col(order).alias("key"),
                     F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)).alias("bytes"))
    schema = T.StructType([rows.schema["row"], *(
        T.StructField(n, T.LongType()) for n in ("bytes", "part", "local_row", "local_start"))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = batch.column("bytes")
            ends = np.cumsum(sizes.to_numpy()) + start
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), sizes, pa.array(np.full(len(ends), part)),
                 pa.array(np.arange(n, n + len(ends))),
                 pc.subtract(pa.array(ends), sizes)], schema.names)
            n, start = n + len(ends), int(ends[-1]) if len(ends) else start

    placed = stored(rows.repartitionByRange("key").sortWithinPartitions("key")
                    .select("row", "bytes").mapInArrow(measure, schema), "placed")
    # One row per partition from here on.
    totals = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("row_0"),
                            F.coalesce(F.sum("b").over(before), F.lit(0)).alias("byte_0"),
                            F.sum("b").over(Window.partitionBy()).alias("total"))
    middle = F.col("byte_0") + F.col("local_start") + F.col("bytes") / 2
    numbered = placed.join(F.broadcast(offsets), "part").select(
        "row", (F.col("row_0") + F.col("local_row")).alias("at"),
        F.least(F.floor(middle * n_shards / F.greatest("total", F.lit(1))),
                F.lit(n_shards - 1)).cast("int").alias("shard"))
    first = numbered.groupBy("shard").agg(F.min("at").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        *[F.col("row")[c].alias(c) for c in kept], "shard", (F.col("at") - F.col("first")).alias("slot"))
