"""Training table: clean, impute, encode and split the brands for model fitting."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabsynth import spec
from tabsynth.operators import prepare
from tabsynth.session import scratch_path
from tabsynth.sources.brand_export import load_brand_features

CODED_COLS = [spec.GROUP_COL] + spec.CATEGORICAL_COLS


def build(clean: DataFrame, test_size: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Return (training table, code dictionary).

    The training table has brand_id, split, the codes of company_name and
    the categoricals, the imputed doubles and the flags unchanged.
    """
    feats = clean.drop(*spec.TEXT_COLS)
    feats = prepare.impute_median(feats, spec.DOUBLE_COLS)
    feats = prepare.impute_mode(feats, spec.CATEGORICAL_COLS)
    dictionary = prepare.code_dictionary(feats, CODED_COLS)
    coded = prepare.encode(feats, dictionary, CODED_COLS)
    coded = coded.withColumnRenamed(f"{spec.GROUP_COL}_code", "company_code")
    split = prepare.stratified_split(coded, spec.ID_COL, spec.GROUP_COL, test_size, seed)
    table = split.select(
        spec.ID_COL,
        "split",
        "company_code",
        *[f"{c}_code" for c in spec.CATEGORICAL_COLS],
        *spec.DOUBLE_COLS,
        *spec.FLAG_COLS,
    )
    return table, dictionary


def prepare_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the training tables to the work folder and return the rows of both, told apart by ``split``."""
    paths = run_prepare_training_table(spark, root, scratch_path(spark, "training-table"))
    return spark.read.parquet(paths["rows"]).select(
        spec.ID_COL, "split", "company_code", *[f"{c}_code" for c in spec.CATEGORICAL_COLS], *spec.DOUBLE_COLS
    )


def run_prepare_training_table(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the code dictionary and, in one pass, the train and validation tables."""
    table, dictionary = build(load_brand_features(spark, root))
    rows = os.path.join(out_dir, "rows")
    paths = {
        "dictionary": os.path.join(out_dir, "code_dictionary"),
        "rows": rows,
        "train": os.path.join(rows, "split=train"),
        "validation": os.path.join(rows, "split=validation"),
    }
    dictionary.write.mode("overwrite").parquet(paths["dictionary"])
    table.write.mode("overwrite").partitionBy("split").parquet(rows)
    return paths
