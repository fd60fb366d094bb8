"""Runnable jobs: each reads its whole table from a folder of Parquet tables
(``<folder>/<table>.parquet``), applies one operator with production settings
and returns the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm import (fingerprints, languages, near_duplicates, packing, passages, quality_rules, subwords,
                          toxicity, training_order, vector_search, web_archive, whitening)
from wardstat.llm.labelled import held_out
from wardstat.llm.vectors import whole_vectors
from wardstat.session import scratch_dir
from wardstat.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdicts of every document."""
    rows = quality_rules.ledger(_table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(F.col("fail_bits"), "base-1")).alias("base_failed"),
        quality_rules.passes(F.col("fail_bits"), "standard-1").alias("kept"), "fail_bits")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter is held out from learning."""
    documents = _table(spark, folder, "documents")
    model = languages.fit_languages(documents.where(~held_out(F.col("doc_id"))))
    return languages.identify_languages(documents.select("doc_id", "text"), model) \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a quarter is held out from learning."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens, packed into sequences of 1024."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer or vocabulary("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, then look all of them up again through the capture index."""
    pages, archive = _table(spark, folder, "pages"), scratch_dir(spark, "archive")
    web_archive.write_archive(pages, archive)
    return web_archive.look_up(spark, archive, pages) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def sampled_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """A sampled segmentation of every document and whether it decodes to the same text."""
    sampler = subwords.SubwordSampler(model or vocabulary("piece_bpe_32k.model"))
    return subwords.segment_documents(_table(spark, folder, "documents"), sampler) \
        .select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "lossless")


def training_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None, key: int = 1) -> DataFrame:
    """Write all documents as token shards in training order, then read the shards back in that order."""
    shards = scratch_dir(spark, "training-order")
    training_order.write_training_order(_table(spark, folder, "documents"),
                                        tokenizer or vocabulary("byte_bpe_50k.json"), shards, key)
    return training_order.read_training_order(spark, shards) \
        .select("slot", "shard", "position", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when passages found earlier are removed."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return passages.remove_repeated_passages(documents) \
        .select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document whose three-word shingles are 90 % the same."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"), percent=90, width=3)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of those within three bits."""
    return fingerprints.group_by_fingerprint(_table(spark, folder, "documents"), radius=3, width=3)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first 32 principal components, each scaled to variance 1.

    ``deviation`` is null where it exceeds 64 bits.
    """
    vectors = whole_vectors(_table(spark, folder, "embeddings"), scale=64, offset=1_000_000)
    return whitening.whiten(vectors, 32).withColumnRenamed("id", "vec_id") \
        .withColumn("deviation", F.expr("try_cast(deviation AS long)"))
