"""Mixing sources to target weights by repeating or leaving out documents.

Every source gets a share of the whole by its weight, up to ``ceiling`` times
its own size; what is cut off goes to the other sources by weight. A document
of a source with target / size = 2.3 is taken two times for certain and a
third time with probability 0.3.

These fractions are rounded by the pivotal method, so that each source meets
its target instead of only expecting to. Two documents meet; random transfer
of words between their fractions goes on until one of them is 0 or 1, and the
other one meets the next document. Blocks of documents do this side by side.
The one document that stays open in each block meets those of other blocks of
its source in the next level of the tree, until one document per source is
left, which is rounded by chance. What that leaves a source too much or too
little is made up by reversing decisions of documents that fit into it, in
random order, whatever the source's size. Documents larger than that are never
reversed for it, so theirs is the exact probability; that of small documents
moves by little. Randomness comes from hashes of the documents, so reruns agree
whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions.ranking import global_positions
from gridiron.llm.expressions import let
from gridiron.llm.files import stored

_BLOCK = 256  # documents that meet within one task
_BUCKETS = 4096  # parts of a source whose sizes are added up side by side


def source_targets(items: DataFrame, cycle: Sequence[float] = (1, 2, 3),
                   ceiling: float = 3.0) -> DataFrame:
    """``source``, ``source_size``, its ``units`` and its ``target`` from
    items with ``source``, ``size`` and ``rows``. Sources by code point, null
    last, weigh as ``cycle`` says, over and over. Targets add up to all sizes;
    none exceeds ``ceiling`` times its source's size."""
    totals = items.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                         F.count(F.lit(1)).alias("units"))
    ranked = global_positions(totals, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (F.col("place") - 1) % len(cycle) + 1)
    ranked = stored(ranked.withColumn("weight", weight), "sources")
    most = ceiling * F.col("source_size")
    level, closed = 0.0, -1
    while True:
        # Sources at their ceiling leave the rest to the others, whose level
        # rises, which may bring more sources to their ceiling.
        full = most <= level * F.col("weight")
        total, capped, weights, n = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, most).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count_if(full)).first()
        if not weights or n == closed:
            break
        level, closed = (total - capped) / weights, n
    return ranked.select("source", "source_size", "units",
                         F.least(most, level * F.col("weight")).alias("target"))


def _meet(state: Column, other: Column, seed: int) -> Column:
    """The open document of ``state`` meets another one: one is decided."""
    one = state["open"]
    p, q, ratio = one["p"], other["p"], other["weight"] / one["weight"]
    up, down = F.least(1 - p, q * ratio), F.least(p, (1 - q) * ratio)
    chance = F.pmod(F.xxhash64(F.lit(seed), one["order"], other["order"]), F.lit(1 << 40)) / float(1 << 40)

    def decide(rises: Column) -> Column:
        def settle(first: Column) -> Column:
            left = (F.when(rises & first, q - (1 - p) / ratio).when(rises, p + q * ratio)
                    .when(first, q + p / ratio).otherwise(p - (1 - q) * ratio))
            def pick(name: str, of_first: bool) -> Column:
                a, b = (one[name], other[name]) if of_first else (other[name], one[name])
                return F.when(first, a).otherwise(b)
            return F.struct(
                F.struct(pick("weight", False).alias("weight"), pick("order", False).alias("order"),
                         pick("item", False).alias("item"),
                         F.greatest(F.lit(0.0), F.least(F.lit(1.0), left)).alias("p")).alias("open"),
                F.concat(state["done"], F.array(F.struct(
                    pick("item", True).alias("item"),
                    (rises == first).cast("int").alias("extra")))).alias("done"))
        first = (rises & (1 - p <= q * ratio)) | (~rises & (p <= (1 - q) * ratio))
        return let(first, settle)

    return let(chance * (up + down) < down, decide)


def _start(ones: Column) -> Column:
    """The first document is open, none is decided."""
    nobody = F.transform(F.slice(ones, 1, 0), lambda x: F.struct(x["item"].alias("item"), F.lit(0).alias("extra")))
    return F.struct(ones[0].alias("open"), nobody.alias("done"))


def _settle(state: Column, seed: int) -> Column:
    """All decisions of a source's last block; its open document is rounded
    by chance."""
    one = state["open"]
    chance = F.pmod(F.xxhash64(F.lit(seed), one["order"]), F.lit(1 << 40)) / float(1 << 40)
    return F.concat(state["done"], F.array(F.struct(
        one["item"].alias("item"), (chance < one["p"]).cast("int").alias("extra"))))


def _corrected(decided: DataFrame, seed: int) -> DataFrame:
    """``decided`` with each source brought as near to its target as its
    documents allow: decisions are reversed in hash order as long as their
    sizes fit into what is left to make up, then the one that fits best."""
    size = F.col("item.item.size") * F.col("item.rows")
    docs = stored(decided.select(
        "item", "extra", F.col("item.item.source").alias("source"), size.alias("size"),
        F.xxhash64(F.lit(seed), "item.item").alias("order")), "decided")
    off = docs.groupBy("source").agg((F.sum(F.col("size") * (F.col("item.whole") + F.col("extra")))
                                      - F.max("item.target")).alias("excess")).withColumnRenamed("source", "_source")
    divided = F.col("item.whole") * F.col("item.source_size") < F.col("item.target")
    fits = divided & (F.col("size") > 0) & (F.col("extra") == (F.col("excess") > 0).cast("int"))
    docs = (docs.join(off, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("missing", F.abs("excess")).withColumn("fits", fits)
            .withColumn("step", F.when(F.col("fits") & (F.col("size") <= F.col("missing")), F.col("size")).otherwise(0))
            .withColumn("bucket", F.pmod("order", F.lit(_BUCKETS))))
    sums = docs.groupBy("source", "bucket").agg(F.sum("step").alias("sum"))
    sums = sums.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), (F.sum("sum").over(
        Window.partitionBy("source").orderBy("bucket")) - F.col("sum")).alias("before"))
    upto = F.col("before") + F.sum("step").over(Window.partitionBy("source", "bucket").orderBy("order", "item")
                                                .rowsBetween(Window.unboundedPreceding, 0))
    docs = (docs.join(sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
            .withColumn("upto", upto).withColumn("reversed", (F.col("step") > 0) & (F.col("upto") <= F.col("missing"))))
    docs = stored(docs.select("item", "extra", "source", "size", "order", "missing", "fits", "reversed"), "reversed")
    left = docs.groupBy("source").agg((F.max("missing") - F.sum(F.when(F.col("reversed"), F.col("size")).otherwise(0)))
                                      .alias("left")).withColumnRenamed("source", "_source")
    distance = F.abs(F.col("left") - F.col("size"))
    last = (docs.where("fits and not reversed").join(left, F.col("source").eqNullSafe(F.col("_source")))
            .where(distance < F.col("left")).groupBy("source").agg(F.min(F.struct(distance, "order")).alias("best"))
            .select(F.col("source").alias("_source"), F.col("best.order").alias("_order")))
    reverse = F.col("reversed") | F.coalesce(F.col("order") == F.col("_order"), F.lit(False))
    return docs.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "item", F.when(reverse, 1 - F.col("extra")).otherwise(F.col("extra")).alias("extra"))


def mix(items: DataFrame, key: Sequence[str], cycle: Sequence[float] = (1, 2, 3),
        ceiling: float = 3.0, seed: int = 17) -> DataFrame:
    """How often to take each document. ``items`` has the columns ``key``,
    which tell documents apart, ``source`` and ``size`` (null: 0).

    One row per distinct document: ``item`` (a struct of key, source and
    size), ``rows``, how many equal rows it had, which share one decision,
    ``copies``, and its source's ``source_size`` and ``target``. Null keys and
    null sources are values like others. Empty documents are taken too.
    An empty table gives no rows.
    """
    columns = [*dict.fromkeys([*key, "source"]), "size"]
    units = (items.withColumn("size", F.coalesce(F.col("size").cast("long"), F.lit(0)))
             .groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")))
    units = stored(units, "units")
    targets = source_targets(units, cycle, ceiling)
    same = units["source"].eqNullSafe(targets["source"])
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    ready = units.join(targets, same).select(
        F.struct(*[units[c] for c in columns]).alias("item"), "rows", "source_size", "target",
        F.floor(share).cast("int").alias("whole"), (share - F.floor(share)).alias("p"), "units")
    open_ones = ready.select(
        F.col("item.source").alias("source"), F.ceil(F.col("units") / _BLOCK).alias("blocks"),
        F.struct(F.greatest(F.col("item.size") * F.col("rows"), F.lit(1)).cast("double").alias("weight"),
                 F.xxhash64(F.lit(seed), "item").alias("order"),
                 F.struct("item", "rows", "whole", "source_size", "target").alias("item"),
                 "p").alias("one"))
    decided = None
    while True:
        ones = F.sort_array(F.collect_list("one"), asc=False)
        fold = let(F.col("ones"), lambda all_: F.aggregate(
            F.slice(all_, 2, F.greatest(F.size(all_), F.lit(1))), _start(all_),
            lambda state, other: _meet(state, other, seed)))
        level = (open_ones.groupBy("source", "blocks", F.pmod(F.col("one.order"), F.col("blocks")).alias("block"))
                 .agg(ones.alias("ones")).select("source", "blocks", fold.alias("state")))
        level = stored(level, "mixed")
        last = not level.where("blocks > 1").limit(1).count()
        done = level.select(F.explode(_settle(F.col("state"), seed) if last else "state.done").alias("x"))
        done = done.select("x.item", "x.extra")
        decided = done if decided is None else decided.unionByName(done)
        if last:
            break
        open_ones = level.select(
            "source", F.ceil(F.col("blocks") / _BLOCK).alias("blocks"),
            F.col("state.open").alias("one")).withColumn("one", F.col("one").withField(
                "order", F.xxhash64(F.lit(seed), "one.order")))
    decided = _corrected(decided, seed)
    return decided.select("item.item", "item.rows", (F.col("item.whole") + F.col("extra")).alias("copies"),
                          "item.source_size", "item.target")
