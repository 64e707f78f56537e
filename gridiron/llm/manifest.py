"""A hash tree over a table, with a proof for every row.

The rows of each group form a tree: ``fan`` consecutive digests at a time are
hashed into one node, until one is left. The groups' last nodes form another
tree above them, whose last node, the root, stands for the whole table.

Proofs come from pointer jumping. Every node starts with a pointer to its
parent and the digests beside it there. Joining the nodes with themselves moves
each pointer from its target to the target's target and appends the target's
segment, so the distance doubles each time. The rows below one node share its
segment and add only their own neighbours to it, which keeps proofs small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions.ranking import global_positions
from gridiron.llm.files import stored

_BROADCAST_ROWS = 100_000
_ROW_BITS = 33  # monotonically_increasing_id counts a partition's rows in so many bits


def record_digest(values: Sequence[Column]) -> Column:
    """The SHA-256 of a record: each value as text after its length in bytes
    and a colon; a null is a dash."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the row's level to the root's."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _small(df: DataFrame) -> DataFrame:
    """A stored table, to be broadcast if it is short enough."""
    return F.broadcast(df) if df.count() <= _BROADCAST_ROWS else df


def _beside(digests: Column, i: Column) -> Column:
    """The digests before and after place ``i``."""
    return F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
                    F.array_join(F.slice(digests, i + 2, F.size(digests)), "").alias("after"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows (family, key, leaf, row) with their ``tree``, a number that ascends
    with the family, their place ``at`` in it, and its ``size``."""
    order = [F.col("family").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf")]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("id", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("id", _ROW_BITS)
    # One row per partition and family in it.
    pieces = placed.groupBy(part.alias("part"), "family").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    family = Window.partitionBy("family")
    pieces = stored(pieces.select(
        "part", F.col("family").alias("_family"), F.min("first").over(family).alias("tree"),
        F.sum("n").over(family).alias("size"),
        (F.sum("n").over(family.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")), "pieces")
    same = (part == F.col("part")) & F.col("family").eqNullSafe(F.col("_family"))
    return placed.join(_small(pieces), same).select(
        "tree", (F.col("id") + F.col("shift")).alias("at"), "size", "leaf", "row")


def _grown(nodes: DataFrame, level: int, fan: int) -> tuple[DataFrame | None, DataFrame, int]:
    """The trees above ``nodes`` (tree, at, size, digest, node, height):
    pointers from each node to its parent, the last node of each tree, and the
    first level that is free."""
    links, tops = None, nodes.where("size = 1")
    while nodes.where("size > 1").limit(1).count():
        level += 1
        met = stored(nodes.where("size > 1").groupBy("tree", "size", F.expr(f"at div {fan}").alias("up")).agg(
            F.sort_array(F.collect_list(F.struct("at", "digest", "node", "height"))).alias("below")), "level")
        parent = F.struct("tree", F.lit(level).alias("level"), F.col("up").alias("at"))
        new = met.select(parent.alias("up"), "below", F.posexplode("below").alias("i", "one")).select(
            "one.node", "one.height", "up", F.array(_beside(F.col("below.digest"), F.col("i"))).alias("steps"))
        links = new if links is None else links.unionByName(new)
        nodes = met.select("tree", F.col("up").alias("at"), F.ceil(F.col("size") / fan).alias("size"),
                           F.sha2(F.array_join("below.digest", ""), 256).alias("digest"), parent.alias("node"),
                           (F.array_max("below.height") + 1).alias("height"))
        tops = tops.unionByName(nodes.where("size = 1"))
    return links, stored(tops, "tops"), level + 1


def _jumped(links: DataFrame) -> DataFrame:
    """``links`` followed up to the root."""
    links, distance = stored(links, "links"), 1
    while True:
        # A target is at least ``distance`` above the lowest nodes.
        further = links.where(F.col("height") >= distance).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        if not further.limit(1).count():
            return links
        links = stored(links.join(_small(further), "up", "left").select(
            "node", "height", F.coalesce("next", "up").alias("up"),
            F.when(F.col("next").isNull(), F.col("steps")).otherwise(F.concat("steps", "more")).alias("steps")),
            "links")
        distance *= 2


def with_proofs(rows: DataFrame, family: str, key: str, leaf: str, fan: int = 16) -> DataFrame:
    """``row``, a struct of the columns of ``rows``, with its ``leaf``, the
    ``subroot`` of its family, the ``root`` of all and its ``proof``: for each
    level, the digests ``before`` and ``after`` the one that leads to the row.

    ``leaf`` names the column with each row's digest. Within its family, rows
    ascend by ``key``, nulls first, rows with equal keys by digest. Families
    ascend as well, null first. A family of one row has that row's digest as
    its subroot. Equal rows are leaves of their own. An empty table gives no
    rows.
    """
    kept = stored(rows.select(F.col(family).alias("family"), F.col(key).alias("key"), F.col(leaf).alias("leaf"),
                              F.struct(*rows.columns).alias("row")), "leaves")
    lowest = stored(_numbered(kept).groupBy("tree", "size", F.expr(f"at div {fan}").alias("at")).agg(
        F.sort_array(F.collect_list(F.struct("at", "leaf"))).alias("leaves"),
        F.map_from_entries(F.collect_list(F.struct("at", "row"))).alias("rows")), "lowest")
    node = F.struct("tree", F.lit(0).alias("level"), "at")
    digest = F.when(F.col("size") == 1, F.col("leaves")[0]["leaf"]).otherwise(
        F.sha2(F.array_join("leaves.leaf", ""), 256))
    links, tops, level = _grown(lowest.select(
        "tree", "at", F.ceil(F.col("size") / fan).alias("size"), digest.alias("digest"), node.alias("node"),
        F.lit(0).alias("height")), 0, fan)
    families = global_positions(tops, [F.col("tree")]).select(
        F.lit(-1).cast("long").alias("tree"), (F.col("position") - 1).cast("long").alias("at"),
        F.lit(tops.count()).cast("long").alias("size"), "digest", "node", "height")
    above, last, _ = _grown(families, level, fan)
    root = last.select("digest").first()
    every = [x for x in (links, above) if x is not None]
    out = lowest.withColumn("node", node).join(
        _small(tops.select("tree", F.col("digest").alias("subroot"))), "tree")
    if every:
        paths = _jumped(every[0] if len(every) == 1 else every[0].unionByName(every[1]))
        out = out.join(paths.where("node.level = 0").select("node", "steps"), "node", "left")
    else:
        out = out.withColumn("steps", F.array().cast("array<struct<before:string,after:string>>"))
    steps = F.coalesce("steps", F.array().cast("array<struct<before:string,after:string>>"))
    own = F.when(F.col("size") > 1, F.array(_beside(F.col("leaves.leaf"), F.col("i")))).otherwise(
        F.array().cast("array<struct<before:string,after:string>>"))
    return out.select("*", F.posexplode("leaves").alias("i", "one")).select(
        F.element_at("rows", F.col("one.at")).alias("row"), "one.leaf", "subroot",
        F.lit(root[0] if root else None).alias("root"), F.concat(own, steps).alias("proof"))
