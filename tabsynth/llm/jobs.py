"""Jobs over a folder of Parquet tables, one for each corpus operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsynth.llm.decontaminate import find_leaks
from tabsynth.llm.language_id import fit_language_model, identify_languages
from tabsynth.llm.length_buckets import bucket_by_length
from tabsynth.llm.license_scan import scan_licenses
from tabsynth.llm.line_dedup import remove_repeated_lines
from tabsynth.llm.packing import pack_documents
from tabsynth.llm.set_join import join_similar_documents
from tabsynth.llm.substring_dedup import remove_repeated_passages
from tabsynth.llm.vector_dedup import near_duplicate_vectors
from tabsynth.llm.warc_archive import read_archive, write_archive
from tabsynth.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 50 words seen in earlier documents are gone."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents")).drop("ids")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds, and how many lines went."""
    kept = remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"), count_col="n_lines_removed")
    return kept.select("doc_id", "n_lines_removed", "text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a web archive and list the records that are read back from it."""
    archive = scratch_path(spark, "web-archive")
    write_archive(table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and the one of each group to keep."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that a document contains to four fifths or more."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a network that has seen labels of three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in the documents, with the words that differ from their usual wording."""
    return scan_licenses(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return join_similar_documents(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def length_bucketed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into sequences of 1 to 1024 tokens whose lengths are powers of two."""
    return bucket_by_length(table(spark, folder, "documents")).drop("ids")
