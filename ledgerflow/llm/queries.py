"""The training-text operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (addresses, collocations, contamination, fill_in_middle, languages, licenses, main_text, mixing, near_duplicates,
                            neighbours, repeated_lines, repeated_passages, web_archives)
from ledgerflow.llm.recovery import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    return languages.identified_by_own_labels(_table(spark, sf_dir, "documents"))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Article text of every page, without the page's furniture."""
    return main_text.main_texts(_table(spark, sf_dir, "pages"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to their target weights takes."""
    return mixing.mixed(_table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that are a known licence text or hold a licence notice."""
    return licenses.license_scan(_table(spark, sf_dir, "documents"))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items."""
    return contamination.contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def address_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or else by the trained trees."""
    return addresses.judged_addresses(_table(spark, sf_dir, "pages"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"))


def document_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    return repeated_passages.without_repeated_passages(
        _table(spark, sf_dir, "documents").select("doc_id", "text")).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def page_archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives, with copies as revisits, and read back from them."""
    path = shared_folder(spark, "archives")
    web_archives.write_archives(_table(spark, sf_dir, "pages"), path)
    return web_archives.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_infilling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    found = fill_in_middle.fill_in_middle(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations.collocations(_table(spark, sf_dir, "documents"))


def document_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without lines that an earlier one holds."""
    return repeated_lines.without_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_lines", "n_dropped", "kept_sha256")
