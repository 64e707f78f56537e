"""The hash tree against one that is built in a list. The rows are made up for
the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from gridiron.llm import manifest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _up(nodes, fan):
    """The last node, and the digests beside each node's ancestors."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[k:k + fan] for k in range(0, len(nodes), fan)]
        for k, run in enumerate(runs):
            for j in range(len(run)):
                for i in members[k * fan + j]:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1:])))
        members = [sum(members[k:k + fan], []) for k in range(0, len(members), fan)]
        nodes = [_hash("".join(run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 40, None: 1, "é": 9, "b": 3, "B": 28}, {k: 1 for k in "abcdefghij"}])
def test_tree_and_proofs(spark, sizes):
    rows = [(i % 37 if i else None, s, "x", {"y": i}) for s, n in sizes.items() for i in range(n)]
    rows += rows[:1] if len(rows) > 1 else []  # a repeated row
    docs = spark.createDataFrame(rows, "key int, family string, leaf string, row map<string,int>").repartition(5)
    leaves = docs.withColumn("leaf", manifest.record_digest([F.col("key"), F.col("family")]))
    proven = manifest.with_proofs(leaves, "family", "key", "leaf", fan=3).collect()

    def leaf(key, family):
        return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, family)))
    families = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_up(sorted_leaves, 3) for sorted_leaves in (
        [leaf(k, s) for k in sorted((r[0] for r in rows if r[1] == s), key=lambda k: (k is not None, k))]
        for s in families)]
    root, tops = _up([t[0] for t in trees], 3)
    expected = []
    for s, (subroot, paths), top in zip(families, trees, tops):
        keys = sorted((r[0] for r in rows if r[1] == s), key=lambda k: (k is not None, k))
        expected += [(k, s, leaf(k, s), subroot, root, path + top) for k, path in zip(keys, paths)]
    found = [(r.row.key, r.row.family, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in proven]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_changed_rows_are_found(spark):
    rows = spark.range(50).select("id", (F.col("id") % 3).cast("string").alias("family"))
    leaves = rows.withColumn("leaf", manifest.record_digest([F.col("id")]))
    proven = manifest.with_proofs(leaves, "family", "id", "leaf")
    now = F.when(F.col("row.id") == 7, manifest.record_digest([F.lit(8)])).otherwise(F.col("leaf"))
    wrong = proven.where(manifest.folded(now, F.col("proof")) != F.col("root")).select("row.id").collect()
    assert [r.id for r in wrong] == [7]


def test_empty_table(spark):
    none = spark.createDataFrame([], "key int, family string, leaf string")
    assert manifest.with_proofs(none, "family", "key", "leaf").count() == 0
