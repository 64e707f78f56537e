"""The operators applied to the stored tables: one function of
(spark, data_dir) per job, with the parameters that production uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import (line_dedup, main_text, mixing, packing, quality, sharding, simhash, surrogates,
                          token_store, vector_links, web_archive)
from gridiron.llm.expressions import words
from gridiron.llm.files import stored
from gridiron.llm.tokens import default_vocabulary
from gridiron.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: where each piece
    lies, with a checksum of its ids."""
    pieces = packing.packed(_read(spark, data_dir, "documents"), default_vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of three and more lines or 50 and
    more words that an earlier document, or an earlier place of the same one,
    has already."""
    return line_dedup.without_repeated_lines(_read(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded into shard files and read back by key: each
    document's place among all ids, with a checksum of its ids."""
    docs = _read(spark, data_dir, "documents")
    shards = token_store.write_shards(docs, default_vocabulary("word_bpe_49k.json"), end_id=2)
    return token_store.read_documents(docs.select("doc_id"), shards).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def private_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return surrogates.with_surrogates(_read(spark, data_dir, "documents"), key="corpus")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written into packaged archives and read back by ranges."""
    pages = web_archive.with_references(_read(spark, data_dir, "pages"))
    records = web_archive.read_packages(web_archive.write_packages(pages))
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to_page").cast(kind).alias("refers_to"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links of every vector at a cosine of 0.95 and more."""
    return vector_links.near_duplicates(_read(spark, data_dir, "embeddings"), least=0.95)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    items = _read(spark, data_dir, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    mixed = mixing.mix(items, ["doc_id"])
    return mixed.select(
        F.explode(F.array_repeat("item", F.col("rows").cast("int"))).alias("item"), "copies", "source_size",
        "target").select("item.doc_id", "item.size", "source_size", "target",
                         (F.col("item.size") * F.col("copies")).alias("taken"), "item.source")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 contiguous shards of near equal size: the text's
    bytes and 16 for each document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = _read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.balanced_shards(sized, "doc_id", "size", 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_statistics(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the text statistics of each document, ``base_failed`` and
    the number of the learned ``rule`` that rejects it, if any."""
    counted = stored(quality.with_statistics(docs, keep), "statistics")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    rates = quality.rates()
    known = (counted.where("not base_failed").join(labels.select("doc_id", "quality"), "doc_id")
             .select("doc_id", "quality", *[c.alias(n) for n, c in rates.items()]))
    rules = quality.learn(known, list(rates), key="doc_id", label="quality")
    judged = counted.select("*", *[c.alias(n) for n, c in rates.items()])
    return judged.withColumn("rule", quality.verdict(rules)).drop(*rates)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the fixed and the learned quality rules keep."""
    judged = quality_statistics(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"), ["doc_id"])
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text.with_main_text(_read(spark, data_dir, "pages"), ["page_id", "url"])
    return pages.withColumn("n_chars", F.length("text").cast("long"))
