"""A training corpus from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it
keeps, with their columns; the last returns the places of all their tokens in
training sequences.  ``sf_dir`` is the folder of the input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsynth.llm.decontaminate import find_leaks
from tabsynth.llm.language_id import UNDETERMINED, fit_language_model, holds_letter, identify_languages
from tabsynth.llm.line_dedup import remove_repeated_lines
from tabsynth.llm.packing import pack_documents
from tabsynth.llm.set_join import join_similar_documents
from tabsynth.llm.stored import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and fill in missing labels.

    A low score alone drops nothing: short texts in a known language have one, too.
    Where no document has a label, there is nothing to learn from and labels stay null.
    """
    told = identify_languages(docs, fit_language_model(docs), lang_name="_language", score_name="_score")
    kept = told.where(holds_letter("text"))
    return kept.withColumn("lang", F.coalesce("lang", F.nullif("_language", F.lit(UNDETERMINED)))).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that an earlier document holds, and documents of which nothing is left."""
    kept = remove_repeated_lines(docs).where(F.trim(F.regexp_replace("text", r"\s+", " ")) != "")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are alike to four fifths of their five-word shingles, keep that with the smallest id.

    Of rows with the same id and text, one stays.
    """
    joined = join_similar_documents(docs, width=5, percent=80, size_name="_size", component_name="_component")
    kept = joined.where(F.col("doc_id").eqNullSafe(F.col("_component"))).select(docs.columns)
    return kept.dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaking-documents"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 4096 tokens."""
    return pack_documents(docs).drop("ids")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
