"""Profiling of a wide table: shape, nulls, frequent values, numeric summary, roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsynth.functions.quantiles import quantile_wide
from tabsynth.functions.ranking import numbered


def _is_null(df: DataFrame, c: str):
    dtype = df.schema[c].dataType.typeName()
    col = F.col(c)
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def table_overview(df: DataFrame, group_col: str, category_col: str) -> DataFrame:
    """One row: rows, columns, distinct groups and distinct categories."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.count_distinct(group_col).alias("n_companies"),
        F.count_distinct(category_col).alias("n_industries"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count, non-null count and null percent per column (NaN counts as null)."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(_is_null(df, c)).alias(f"_nc{i}") for i, c in enumerate(cols)],
    )
    stack = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nc{i}").alias("null_count")) for i, c in enumerate(cols)])
    )
    long = counts.select("_n", stack)
    return long.select(
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        (F.col("_n") - F.col("null_count")).cast("long").alias("non_null_count"),
        F.try_divide(F.lit(100.0) * F.col("null_count"), F.col("_n")).alias("null_pct"),
    )


def value_counts(df: DataFrame, cols: list[str], k: int = 10) -> DataFrame:
    """The k most frequent non-null values per column; ties by value ascending."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column_name", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", F.col("count").cast("long"))


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column."""
    clean = df.select(*[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) for c in cols])
    moments = clean.unpivot([], cols, "column_name", "value").groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = quantile_wide(clean, cols, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    out = moments.join(q.drop("n"), on="column_name", how="left")
    return out.select(
        "column_name",
        F.col("count").cast("long"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def column_roles(
    df: DataFrame,
    id_cols: list[str],
    text_cols: list[str],
    group_cols: list[str],
    categorical_cols: list[str],
) -> DataFrame:
    """Role of every column: declared roles first, then binary or numeric by content.

    A numeric column is binary when it has no nulls and only the values 0 and 1;
    one aggregate pass decides it for every column at once.
    """
    declared = {}
    for role, cols in (("id", id_cols), ("text", text_cols), ("group", group_cols), ("categorical", categorical_cols)):
        for c in cols:
            declared[c] = role
    numeric = [
        f.name
        for f in df.schema.fields
        if f.name not in declared
        and f.dataType.typeName() in ("integer", "long", "short", "byte", "double", "float", "decimal")
    ]
    others = [c for c in df.columns if c not in declared and c not in numeric]
    rows = [(c, declared[c]) for c in df.columns if c in declared] + [(c, "other") for c in others]
    spark = df.sparkSession
    declared_df = spark.createDataFrame(rows, "column_name string, role string")
    if not numeric:
        return declared_df
    flags = df.agg(
        *[F.coalesce(F.bool_and(F.col(c).isNotNull() & F.col(c).isin(0, 1)), F.lit(False)).alias(c) for c in numeric]
    )
    stack = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_bin")) for c in numeric])
    )
    content = flags.select(stack).select(
        "column_name", F.when(F.col("_bin"), F.lit("binary")).otherwise(F.lit("numeric")).alias("role")
    )
    return declared_df.unionByName(content)


def group_sizes(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_rows"))


def groups_by_size(df: DataFrame, group_col: str, k: int = 3) -> DataFrame:
    """Groups with at least k rows, ranked largest first (ties by name)."""
    sizes = group_sizes(df, group_col).where(F.col("n_rows") >= k)
    ranked = numbered(sizes, [F.desc("n_rows"), F.asc(group_col)], name="rank")
    return ranked.select(group_col, F.col("n_rows").alias("n_brands"), F.col("rank").cast("int"))


def group_size_bands(df: DataFrame, group_col: str) -> DataFrame:
    sizes = group_sizes(df, group_col)
    return sizes.agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.count_if(F.col("n_rows") == 1).alias("single"),
        F.count_if(F.col("n_rows") >= 20).alias("at_least_20"),
        F.count_if(F.col("n_rows") >= 50).alias("at_least_50"),
        F.avg("n_rows").alias("mean_size"),
    )
