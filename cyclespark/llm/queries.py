"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, crc32, sha2, size

from cyclespark.llm import (
    context_tree,
    decontamination,
    embedding_dedup,
    licenses,
    minhash,
    packing,
    quality,
    toxicity,
    unigram,
    url_filter,
)
from cyclespark.llm.expressions import concat_distinct
from cyclespark.llm.signatures import MinHash

URL_RULES = [
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, which may be on any Spark-supported file system."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id cast to a string."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out one fifth for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(documents.filter(~held_out), labels.filter(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    ).withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content, metadata and combined quality scores."""
    return quality.score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ).drop("text_hash")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    documents = read_table(spark, data_dir, "documents")
    return minhash.find_near_duplicates(
        documents, MinHash(shingle_words=2, threshold=0.8)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least 0.9."""
    return embedding_dedup.find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), 0.9
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under context-tree weighting and a unigram baseline.

    The baseline is ``base_score``. One seventh of the documents is held out from both models.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    unigram_df = unigram.unigram_scores(documents, ~held_out).dropDuplicates(
        ["document"]
    )
    joined_df = context_tree.compute_code_lengths(documents, ~held_out).join(
        unigram_df, "document"
    )
    return joined_df.withColumn("doc_id", col("document.doc_id")).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        (-math.log10(2) * col("code_bits")).alias("score"),
        "bits_per_byte",
    )


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each piece's position in 2,048-token sequences, with a checksum replacing its ids."""
    pieces_df = packing.tokenize_pieces(documents)
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing layout of all documents."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of MIT, Apache and GPL mentions."""
    pinned = F.filter("detections", lambda detection: detection.pinned)
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(pinned).cast("long").alias("n_base"),
        array_min(pinned.start).alias("first_word"),
        array_max(pinned.start).alias("last_word"),
        concat_distinct(pinned.label).alias("base_labels"),
        concat_distinct(col("detections.label")).alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matched items."""
    contamination_df = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page against ``URL_RULES``. Pages that match no rule are allowed."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)
