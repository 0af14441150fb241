"""Brand ingest: validate the raw export and write clean and quarantined rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabsynth.session import scratch_path
from tabsynth.sources.brand_export import clean_brands, quarantined_rows
from tabsynth.sources.tables import BRAND_PROFILES_SCHEMA, read_table


def brand_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean and the quarantined brands to the work folder; return the clean ones: one row per consistent brand_id with a company."""
    paths = run_brand_ingest(spark, root, scratch_path(spark, "brand-ingest"))
    return spark.read.schema(BRAND_PROFILES_SCHEMA).parquet(paths["clean"])


def run_brand_ingest(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Read the export with its declared schema; write clean and quarantined tables.

    Returns the written paths.  The quarantine keeps every input row of a
    rejected id with its reason ('conflicting id' or 'null company').
    """
    raw = read_table(spark, root, "brand_profiles")
    paths = {"clean": os.path.join(out_dir, "clean_brands"), "quarantine": os.path.join(out_dir, "quarantined_brands")}
    clean_brands(raw).write.mode("overwrite").parquet(paths["clean"])
    quarantined_rows(raw).write.mode("overwrite").parquet(paths["quarantine"])
    return paths
