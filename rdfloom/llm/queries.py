"""Jobs over the tables for training text, each a function of ``(spark, base)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm import (
    balanced_shards, lexical_search, license_scan, license_texts, main_text, metric_tree, mixing, near_duplicates,
    packing, prefix_forest, quality, repeated_passages, whitening,
)
from rdfloom.sources.tables import read_table


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents for quality; a fifth of the labels stays unseen for evaluation."""
    documents, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(documents, labels.where(~held_out))
    return (documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             quality.quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.GOOD_SCORE).cast("int")))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into windows of 512, 1024 and 2048 tokens; one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(read_table(spark, base, "documents"), tokenizer)
    return pieces.withColumn("ids_crc32", packing.ids_checksum(F.col("input_ids"))).drop("input_ids")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Mix the sources of all documents at weights 5, 2 and 1, repeating none over three times."""
    mixed = mixing.mix(read_table(spark, base, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group all documents that share at least 85% of their three-word shingles."""
    found = near_duplicates.groups(read_table(spark, base, "documents"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Find about the 20 nearest embeddings of every twentieth one."""
    return prefix_forest.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def top_embedding_products(spark: SparkSession, base: str) -> DataFrame:
    """Find exactly the five highest quantised products of every fiftieth embedding."""
    return metric_tree.top_products(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """List the licence notices of every document, with coverage and word places."""
    found = license_scan.licenses(F.col("text"), license_texts.NOTICES)
    return read_table(spark, base, "documents").select("doc_id", found.alias("licenses"))


def unrepeated_texts(spark: SparkSession, base: str) -> DataFrame:
    """Remove every passage of 35 words or more that occurs more than once; digests of what is left."""
    rest = repeated_passages.remove(read_table(spark, base, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = main_text.extract(read_table(spark, base, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Deal all documents into 24 shards of nearly equal bytes; each one's shard and place in it."""
    documents = read_table(spark, base, "documents")
    dealt = balanced_shards.deal(documents.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")))))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """Rank all documents for every benchmark item; the 20 best of each."""
    return lexical_search.rank(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), 20)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Whiten all embeddings; one row for each of the eight strongest components."""
    found = whitening.whiten(read_table(spark, base, "embeddings"))
    return found.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                        "explained", "identity_error")
