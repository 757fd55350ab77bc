"""The corpus operators applied to a folder of tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import (
    decontaminate, language, near_duplicates, packing, personal_data, quality, run_index, secrets, set_tries, suffix_trees, vector_search)

QUALITY_CUT = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    samples = language.labelled_samples(docs.filter(~held_out(4, 2)))
    return language.with_language(docs.select("doc_id", "text"), samples).select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in the training sequence that holds it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, data_dir, "documents"), path)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of a test item, and the items concerned."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_contamination(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "leak.n_words", "leak.n_hit", F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("leak.n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    weights = quality.fit(docs, table(spark, data_dir, "labels").filter(~held_out(5, 0)))
    return docs.select("doc_id", held_out(5, 0).alias("held_out"), quality.quality_of(F.col("text"), weights).alias("score")) \
        .withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its 200-byte strings that stand anywhere else."""
    kept = run_index.without_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its 35-word sequences that stand anywhere else."""
    kept = suffix_trees.without_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates by four-word shingles, and whether it is the one to keep."""
    found = near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of texts with nearly the same three-word shingles."""
    return set_tries.similar_documents(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector id."""
    return vector_search.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def personal_data_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data.personal_data_of(F.col("text"), personal_data.fit_field(docs)).alias("p"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")
    count = lambda kind: F.size(F.filter("p.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(F.col("p.base")).cast("binary"), 256).alias("base_sha256"), listed(F.col("p.spans")).alias("spans"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in the documents with its probability of being a secret, learned from the certain ones in half of them."""
    docs = table(spark, data_dir, "documents")
    found = secrets.candidates(docs, secrets.common_words(docs))
    forest = secrets.train(secrets.certain_labels(found.filter(held_out(2, 0))))
    return secrets.score(found, forest).withColumn("is_secret", F.col("score") >= 0.5)
