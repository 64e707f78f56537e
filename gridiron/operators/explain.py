"""Explaining fitted trees: feature importances and the split rules.

A tree's structure comes from its public text description; each node's
rule (the conjunction of splits on its path) is turned back into a Spark
condition, and all node row counts come from one aggregation over the
training table, so no row reaches the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SPLIT = re.compile(r"^(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")
_LEAF = re.compile(r"^Predict: (\S+)$")


@dataclass
class TreeNode:
    node_id: int
    depth: int
    path: list[tuple[int, str, float]]  # (feature index, operator, threshold)
    is_leaf: bool
    prediction: float | None


def feature_importance(spark: SparkSession, tree_model, names: list[str]) -> DataFrame:
    """Impurity-based importance per feature, largest first."""
    values = tree_model.featureImportances.toArray()
    rows = [(names[k], float(values[k])) for k in range(len(names))]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def parse_tree(description: str) -> list[TreeNode]:
    """Nodes of a tree's text description in pre-order with their paths.

    Indentation gives the depth: a split line at level L opens a node at
    depth L + 1 whose path is the first L conditions of the previous path
    plus its own; a ``Predict`` line marks the latest node as a leaf. Only
    continuous splits (``<=`` / ``>``) occur for the numeric features.
    """
    body = [ln for ln in description.splitlines()[1:] if ln.strip()]
    nodes = [TreeNode(0, 0, [], False, None)]
    path: list[tuple[int, str, float]] = []
    base = min(len(ln) - len(ln.lstrip()) for ln in body)
    for ln in body:
        level = len(ln) - len(ln.lstrip()) - base
        text = ln.strip()
        split = _SPLIT.match(text)
        if split:
            _, feature, op, threshold = split.groups()
            path = path[:level] + [(int(feature), op, float(threshold))]
            nodes.append(TreeNode(len(nodes), level + 1, list(path), False, None))
            continue
        leaf = _LEAF.match(text)
        if not leaf:
            raise ValueError(f"unsupported tree line: {text}")
        nodes[-1].is_leaf = True
        nodes[-1].prediction = float(leaf.group(1))
    return nodes


def _condition(path: list[tuple[int, str, float]]) -> Column:
    x = vector_to_array(F.col("features"))
    cond = F.lit(True)
    for k, op, t in path:
        term = x[k] <= F.lit(t) if op == "<=" else x[k] > F.lit(t)
        cond = cond & term
    return cond


def _rule_text(path: list[tuple[int, str, float]], names: list[str]) -> str:
    if not path:
        return "all rows"
    return " and ".join(f"{names[k]} {op} {t:.6g}" for k, op, t in path)


def tree_rules(spark: SparkSession, tree_model, training: DataFrame, names: list[str]) -> DataFrame:
    """One row per node: id, depth, rule with feature names, whether it is a
    leaf, rows and side-A wins among the training rows reaching it, and its
    class (the leaf's prediction, or the majority class inside)."""
    nodes = parse_tree(tree_model.toDebugString)
    aggs = []
    for n in nodes:
        cond = _condition(n.path)
        aggs += [F.count_if(cond).alias(f"n{n.node_id}"),
                 F.count_if(cond & (F.col("label") == 1)).alias(f"w{n.node_id}")]
    counts = training.agg(*aggs).collect()[0]
    rows = []
    for n in nodes:
        total, won = int(counts[f"n{n.node_id}"]), int(counts[f"w{n.node_id}"])
        klass = n.prediction if n.is_leaf else (1.0 if won * 2 > total else 0.0)
        rows.append((n.node_id, n.depth, _rule_text(n.path, names), n.is_leaf, total, won, klass))
    return spark.createDataFrame(
        rows, "node_id int, depth int, rule string, is_leaf boolean, n_rows bigint, "
              "n_won bigint, predicted_class double")
