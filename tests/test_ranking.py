"""The distributed ordinal equals a single-window row number, and the
size-checked broadcast falls back to a shuffle join above its bound."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridiron.functions.ranking import bounded_broadcast, global_positions


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_global_positions_equal_row_number(spark):
    # Made-up rows with many ties in the score, spread over several partitions.
    df = spark.range(0, 5000, numPartitions=7).select(
        F.col("id").alias("key"), (F.col("id") * 7919 % 101).cast("double").alias("score"))
    order = [F.desc("score"), F.asc("key")]
    got = {r["key"]: r["position"] for r in global_positions(df, order).collect()}
    want = {r["key"]: r["p"] for r in
            df.select("key", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 5001))


def test_global_positions_of_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("key"))
    assert global_positions(df, [F.asc("key")]).count() == 0


def test_bounded_broadcast_respects_its_bound(spark):
    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 50).withColumnRenamed("id", "k")
    broadcast_plan = _plan(big.join(bounded_broadcast(small, max_rows=100), "k"))
    assert "BroadcastHashJoin" in broadcast_plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fallback_plan = _plan(big.join(bounded_broadcast(small, max_rows=10), "k"))
        assert "BroadcastHashJoin" not in fallback_plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
