"""Connected components of very large graphs, as DataFrames.

Edges are pairs of bigint nodes. In turns, every node's larger neighbours and
every node's smaller neighbours are linked to the smallest node it knows of,
until each component is a star around its smallest node. No task ever holds
a component: each step is a keyed minimum, which combines before its shuffle,
and a join that Spark can split where a node has very many edges.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.files import stored


def _relink(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the least of the node and its
    neighbours: the larger neighbours, or the node and its smaller ones."""
    if larger:
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = edges  # v is the smaller end
    least = near.groupBy("u").agg(F.min("v").alias("least"))
    least = least.select("u", F.least("u", "least").alias("least"))
    out = near.join(least, "u")
    if larger:
        out = out.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        out = (out.select(F.col("v").alias("u"), F.col("least").alias("v"))
               .unionByName(least.select("u", F.col("least").alias("v"))))
    return out.where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for each node that
    has an edge in ``edges`` (bigint columns u and v, in any direction and
    with any repeats). Loops and rows with a null end are no edges; without
    edges there are no rows. The roots themselves are included."""
    current = stored(edges.where("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    mark = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % (1 << 32))).first()
        if seen == mark or not seen[0]:
            break
        mark = seen
        current = stored(_relink(_relink(current, larger=True), larger=False), "edges")
    return (current.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))


def labels(n: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of the nodes 0 to n-1 of a graph
    that one task holds, by the edges (u, v)."""
    label = np.arange(n)
    while True:
        a, b = label[u], label[v]
        open_edges = a != b
        if not open_edges.any():
            return label
        u, v, a, b = u[open_edges], v[open_edges], a[open_edges], b[open_edges]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != (shorter := label[label])).any():
            label = shorter
