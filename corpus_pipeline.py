"""Raw documents to a training mix, in five stages.

Each stage gets the documents that the one before kept, and its result is written
as Parquet before the next one reads it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import contamination, languages, mixing, near_duplicates, repeated_passages
from ledgerflow.llm.recovery import checkpointed, shared_folder, sized_for_join


def _name() -> Column:
    """Tells rows with one id but different texts apart, so that a good one doesn't go with a bad one."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(_name().alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those that ``rejected`` names."""
    names = checkpointed(rejected.select(F.col("doc_id").alias("name")).distinct())
    return docs.join(sized_for_join(names), _name() == names["name"], "left_anti")


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language; those that are null or have no letters go."""
    learned = languages.prototypes(docs.where(~languages.held_out()), F.col("text"), F.col("lang"))
    # Without any labelled text there is nothing to tell languages by: all letters are of one language.
    found = languages.identified(_named(docs), learned or {"any": np.ones(languages.DIMENSIONS)})
    return _without(docs, found.where(F.col("lang_pred") == languages.UNKNOWN))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id; repeated ids count once."""
    found = checkpointed(near_duplicates.near_duplicates(docs).select("doc_id", "component_id"))
    later = checkpointed(found.where("doc_id <> component_id").select("doc_id").distinct())
    kept = docs.join(sized_for_join(later), "doc_id", "left_anti").select(docs.columns)
    if found.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their texts without passages that occur more than once."""
    found = repeated_passages.without_repeated_passages(docs)
    changed = found.select("row.*", F.col("kept_text").alias("text"), "n_removed")
    return changed.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(
        docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is text of the benchmark."""
    found = contamination.contamination(_named(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix of all sources takes, with how often and how many words that gives."""
    taken = checkpointed(mixing.mixed(docs).where("repeats > 0").drop("source").dropDuplicates(["doc_id", "size"])
                         .withColumnRenamed("doc_id", "of").withColumnRenamed("size", "words"))
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    return sized.join(sized_for_join(taken), F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("size") == F.col("words"))).drop("of", "words")


STAGES = [
    ("language identification", in_a_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_text),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in a table folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
