"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps a job's types stable when a file is
missing a column or a writer changes a type, and lets Spark skip schema
inference.  Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabsynth import spec


def _brand_schema() -> T.StructType:
    fields = []
    for name in spec.BRAND_COLUMNS:
        if name == spec.ID_COL:
            dtype = T.LongType()
        elif name in spec.DOUBLE_COLS:
            dtype = T.DoubleType()
        elif name in spec.FLAG_COLS:
            dtype = T.IntegerType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


BRAND_PROFILES_SCHEMA = _brand_schema()

BRAND_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("member", T.StringType()),
        T.StructField("member_order", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in spec.SAMPLE_STRING_COLS]
    + [T.StructField(c, T.DoubleType()) for c in spec.SAMPLE_DOUBLE_COLS]
    + [T.StructField(c, T.IntegerType()) for c in spec.SAMPLE_FLAG_COLS]
)

NAME_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("industry_name", T.StringType()),
        T.StructField("n_names", T.IntegerType()),
    ]
)

NAME_CANDIDATES_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("source_model", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("raw_text", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("generated_at", T.TimestampNTZType()),
    ]
)

TUNING_TRIALS_SCHEMA = T.StructType(
    [
        T.StructField("trial_id", T.LongType()),
        T.StructField("study", T.StringType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("state", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("ks_pass_rate", T.DoubleType()),
        T.StructField("correlation_diff", T.DoubleType()),
        T.StructField("training_seconds", T.DoubleType()),
        T.StructField("error", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("completed_at", T.TimestampNTZType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

BRAND_SEGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("brand_id", T.LongType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
    ]
)

MEMBER_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("member", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("member_order", T.IntegerType()),
    ]
)

OUTLIER_CASES_SCHEMA = T.StructType(
    [
        T.StructField("pattern", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("min_cluster_size", T.IntegerType()),
    ]
)

SCHEMAS = {
    "brand_profiles": BRAND_PROFILES_SCHEMA,
    "brand_samples": BRAND_SAMPLES_SCHEMA,
    "name_requests": NAME_REQUESTS_SCHEMA,
    "name_candidates": NAME_CANDIDATES_SCHEMA,
    "tuning_trials": TUNING_TRIALS_SCHEMA,
    "brand_segments": BRAND_SEGMENTS_SCHEMA,
    "member_weights": MEMBER_WEIGHTS_SCHEMA,
    "outlier_cases": OUTLIER_CASES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
