"""Validation of the raw brand export into one clean row per brand.

Rules: NaN in a double column becomes null; exact repeated rows count once;
a ``brand_id`` seen with two or more differing rows is quarantined with all
its rows, and so is a row without a company.  Nothing else is altered.

The check runs as a single aggregation keyed by ``brand_id``: the smallest
and largest row (as structs) of each id are equal exactly when all its rows
are equal.  ``min`` and ``max`` combine map-side, so an id repeated millions
of times costs one buffer per task, not one row per copy in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabsynth import spec
from tabsynth.session import scratch_path
from tabsynth.sources.files import listing
from tabsynth.sources.tables import BRAND_PROFILES_SCHEMA as BRAND_SCHEMA
from tabsynth.sources.tables import read_table, table_path

REASON_CONFLICT = "conflicting id"
REASON_NULL_GROUP = "null company"


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN with null in the given (default: all double) columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in cols})


def _row_struct(df: DataFrame, id_col: str) -> Column:
    return F.struct(*[F.col(c) for c in df.columns if c != id_col])


def validate(raw: DataFrame, id_col: str = spec.ID_COL, group_col: str = spec.GROUP_COL) -> DataFrame:
    """Per id: the single row when it is consistent, and a rejection reason.

    Returns ``(id, row struct, reason)`` with reason null for accepted ids.
    """
    df = nan_to_null(raw)
    per_id = df.groupBy(id_col).agg(
        F.min(_row_struct(df, id_col)).alias("_lo"),
        F.max(_row_struct(df, id_col)).alias("_hi"),
    )
    reason = (
        F.when(~F.col("_lo").eqNullSafe(F.col("_hi")), F.lit(REASON_CONFLICT))
        .when(F.col(f"_lo.{group_col}").isNull(), F.lit(REASON_NULL_GROUP))
    )
    return per_id.select(id_col, F.col("_lo").alias("_row"), reason.alias("reason"))


def clean_brands(raw: DataFrame, id_col: str = spec.ID_COL, group_col: str = spec.GROUP_COL) -> DataFrame:
    """One clean row per accepted id, with the input's columns and types.

    Only rows of repeated ids are compared with each other.  All others, nearly the whole of
    an export, are moved once, so their long texts are not held twice while they are sorted.
    """
    spark = raw.sparkSession
    counts = raw.groupBy(F.col(id_col).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    path = scratch_path(spark, "repeated_ids")  # read back, so that Spark knows how few they are
    counts.where("_n > 1").select("_id").write.parquet(path)
    repeated, same = spark.read.parquet(path), F.col(id_col).eqNullSafe(F.col("_id"))
    alone = nan_to_null(raw).join(repeated, same, "left_anti").where(F.col(group_col).isNotNull())
    checked = validate(raw.join(repeated, same, "left_semi"), id_col, group_col).where(F.col("reason").isNull())
    others = [F.col(f"_row.{c}").alias(c) for c in raw.columns if c != id_col]
    rows = alone.unionByName(checked.select(id_col, *others))
    return rows.select(*raw.columns).repartition(id_col).sortWithinPartitions(id_col)


def quarantined_rows(raw: DataFrame, id_col: str = spec.ID_COL, group_col: str = spec.GROUP_COL) -> DataFrame:
    """Every input row of a rejected id, with the reason (a left-semi style join)."""
    reasons = validate(raw, id_col, group_col).where(F.col("reason").isNotNull()).select(id_col, "reason")
    return raw.join(reasons, on=id_col, how="inner")


_MATERIALIZED: dict[tuple, str] = {}


def load_clean_brands(spark, root: str, without: tuple[str, ...] = ()) -> DataFrame:
    """The clean brands of ``root``, validated once and read back as a table without some of its columns.

    Downstream jobs use the clean table many times; validating once and
    writing it to the session's shared work folder keeps their plans short
    and reads the raw export only once per input version, told apart by the
    names, sizes and modification times of its files.
    """
    src = table_path(root, "brand_profiles")
    key = (spark.sparkContext.applicationId, src, tuple(listing(spark, src)), tuple(without))
    path = _MATERIALIZED.get(key)
    if path is None:
        path = scratch_path(spark, "clean_brands")
        clean_brands(read_table(spark, root, "brand_profiles")).drop(*without).write.parquet(path)
        _MATERIALIZED[key] = path
    return spark.read.schema(StructType([f for f in BRAND_SCHEMA if f.name not in without])).parquet(path)


def load_brand_features(spark, root: str) -> DataFrame:
    """The clean brands without their long texts, which hold most of an export's bytes."""
    return load_clean_brands(spark, root, tuple(spec.LONG_TEXT_COLS))


def _clean_brands_sql() -> str:
    cols = []
    for c in spec.BRAND_COLUMNS:
        if c in spec.DOUBLE_COLS:
            cols.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    select = ",\n        ".join(cols)
    return f"""
    SELECT d.* FROM (
      SELECT DISTINCT
        {select}
      FROM brand_profiles
    ) d
    JOIN (
      SELECT brand_id FROM (SELECT DISTINCT * FROM (SELECT {", ".join(
        f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in spec.DOUBLE_COLS else c
        for c in spec.BRAND_COLUMNS)} FROM brand_profiles))
      GROUP BY brand_id HAVING count(*) = 1
    ) ok USING (brand_id)
    WHERE d.company_name IS NOT NULL
    """


# Reference SQL (DuckDB) for the clean brands: distinct rows, NaN as null,
# ids with one distinct row and a non-null company.
CLEAN_BRANDS_SQL = _clean_brands_sql()
