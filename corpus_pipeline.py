"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept. Its result is written as Parquet
and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import line_dedup, mixing, packing, queries, simhash
from gridiron.llm.expressions import words
from gridiron.llm.files import stored
from gridiron.llm.tokens import default_vocabulary
from gridiron.sources.tables import table_path


def _document() -> F.Column:
    """What tells documents apart, also if ids are null or repeated."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that neither the fixed nor the learned rules reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    judged = queries.quality_statistics(docs.withColumn("_doc", _document()), labels, ["doc_id", "_doc"])
    rejected = judged.where("base_failed or rule is not null").select("_doc").distinct()
    return docs.withColumn("_doc", _document()).join(rejected, "_doc", "left_anti").drop("_doc")


def line_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that documents share stay in the first one only; documents
    that consist of such passages leave."""
    cleaned = line_dedup.without_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & (F.size(words(F.col("text"))) == 0)
    return cleaned.where(~emptied).select(docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id,
    null ids last. Rows that repeat as a whole are such a group too."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), _document().alias("doc"))
    keyed, own = docs.withColumn("_doc", key), docs.columns
    found = simhash.near_duplicates(keyed, "_doc", shingle=3, radius=3)
    first = stored(found.where("_doc = component_id").groupBy("_doc").agg(F.count(F.lit(1)).alias("_rows")),
                   "first")
    once = keyed.join(first.where("_rows = 1"), "_doc", "left_semi").select(own)
    repeated = first.where("_rows > 1")
    if repeated.isEmpty():
        return once
    return once.unionByName(keyed.join(repeated, "_doc", "left_semi").dropDuplicates(["_doc"]).select(own))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out or repeated so that sources meet their targets."""
    items = docs.select(_document().alias("_doc"), "source",
                        F.size(words(F.col("text"))).cast("long").alias("size"))
    taken = (mixing.mix(items, ["_doc"]).where("copies > 0")
             .select(F.struct("item._doc", "item.source").alias("_item"), "copies"))
    return (docs.withColumn("_item", F.struct(_document().alias("_doc"), "source")).join(taken, "_item")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all training sequences of 1024 tokens, with their ids."""
    return packing.packed(docs, default_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup_stage),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
