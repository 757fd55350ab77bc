"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of (spark, docs, sf_dir) and returns the documents
it keeps, or in the end their packed pieces. run() applies all stages to the
documents of a folder and writes each result, so a restart loses one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import decontaminate, language, near_duplicates, packing, personal_data
from clinlake.session import new_run_dir


def spare_name(docs: DataFrame) -> str:
    """A column name that docs doesn't have."""
    return "found" + "_" * max(map(len, docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the labelled languages; texts without a letter go."""
    name = spare_name(docs)
    found = language.with_language(docs, language.labelled_samples(docs), into=name)
    return found.filter(F.col(f"{name}.lang") != language.UNKNOWN).drop(name)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id; of rows that repeat an id, one."""
    groups, path = near_duplicates.near_duplicate_groups(docs), new_run_dir(spark, "duplicates")
    groups.filter("doc_id <> component_id").select("doc_id").write.parquet(path)
    # Read back, the ids have a known size, so Spark leaves the texts in place where the ids are few.
    kept = docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    name = spare_name(docs)
    return decontaminate.with_contamination(docs, benchmark, into=name).filter(f"{name}.n_hit = 0").drop(name)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    name = spare_name(docs)
    found = docs.withColumn(name, personal_data.personal_data_of(F.col("text"), personal_data.fit_field(docs)))
    return found.withColumns({"text": F.col(f"{name}.redacted"), "n_chars": F.length(f"{name}.redacted").cast("long")}).drop(name)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document in its training sequence."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the folder's documents."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{i}")
        docs = spark.read.parquet(path)
    return docs
