"""Profiling jobs over the brand export and its clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsynth import spec
from tabsynth.operators import profile
from tabsynth.sources.brand_export import CLEAN_BRANDS_SQL, load_brand_features, load_clean_brands
from tabsynth.sources.tables import read_table

CLEAN = f"WITH clean AS ({CLEAN_BRANDS_SQL})"


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, distinct companies and industries of the raw export."""
    raw = read_table(spark, root, "brand_profiles")
    return profile.table_overview(raw, spec.GROUP_COL, "industry_name")


TABLE_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS n_rows, 55::INTEGER AS n_columns,
       count(DISTINCT company_name)::BIGINT AS n_companies,
       count(DISTINCT industry_name)::BIGINT AS n_industries
FROM brand_profiles
"""


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count, non-null count and null percent of every export column."""
    return profile.null_profile(read_table(spark, root, "brand_profiles"))


def _null_profile_sql() -> str:
    parts = []
    for c in spec.BRAND_COLUMNS:
        cond = f"{c} IS NULL OR isnan({c})" if c in spec.DOUBLE_COLS else f"{c} IS NULL"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond})::BIGINT AS null_count, "
            f"count(*) FILTER (WHERE NOT ({cond}))::BIGINT AS non_null_count, "
            f"100.0 * count(*) FILTER (WHERE {cond}) / count(*) AS null_pct FROM brand_profiles"
        )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent values of each categorical column and of company_name."""
    clean = load_brand_features(spark, root)
    return profile.value_counts(clean, spec.CATEGORICAL_COLS + [spec.GROUP_COL], k=10)


def _value_counts_sql() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS cnt FROM clean WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in spec.CATEGORICAL_COLS + [spec.GROUP_COL]
    ]
    body = "\nUNION ALL\n".join(parts)
    return f"""{CLEAN}, counts AS ({body})
    SELECT column_name, rank::INTEGER AS rank, value, cnt::BIGINT AS count FROM (
      SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value COLLATE "C" ASC) AS rank
      FROM counts) WHERE rank <= 10"""


VALUE_COUNTS_SQL = _value_counts_sql()


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the double columns."""
    return profile.describe_numeric(load_brand_features(spark, root), spec.DOUBLE_COLS)


def _describe_numeric_sql() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
        f"min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
        f"quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM clean"
        for c in spec.DOUBLE_COLS
    ]
    return CLEAN + "\n" + "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_numeric_sql()


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role of every column of the clean brands."""
    clean = load_clean_brands(spark, root)
    return profile.column_roles(clean, [spec.ID_COL], spec.TEXT_COLS, [spec.GROUP_COL], spec.CATEGORICAL_COLS)


def _column_roles_sql() -> str:
    parts = [f"SELECT 'brand_id' AS column_name, 'id' AS role"]
    parts += [f"SELECT '{c}', 'text'" for c in spec.TEXT_COLS]
    parts += ["SELECT 'company_name', 'group'"]
    parts += [f"SELECT '{c}', 'categorical'" for c in spec.CATEGORICAL_COLS]
    parts += [
        f"SELECT '{c}', CASE WHEN bool_and({c} IS NOT NULL AND {c} IN (0, 1)) THEN 'binary' ELSE 'numeric' END FROM clean"
        for c in spec.DOUBLE_COLS + spec.FLAG_COLS
    ]
    return CLEAN + "\n" + "\nUNION ALL\n".join(parts)


COLUMN_ROLES_SQL = _column_roles_sql()


def group_rows(spark: SparkSession, root: str, company: str = "Quellmar Holdings") -> DataFrame:
    """All clean rows of one company (exact match)."""
    clean = load_brand_features(spark, root)
    return clean.where(F.col(spec.GROUP_COL) == F.lit(company)).select("brand_id", "brand_name", "industry_name", "revenues")


GROUP_ROWS_SQL = f"""{CLEAN}
SELECT brand_id, brand_name, industry_name, revenues FROM clean WHERE company_name = 'Quellmar Holdings'
"""


def groups_by_size(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Companies with at least k clean rows, largest first."""
    return profile.groups_by_size(load_brand_features(spark, root), spec.GROUP_COL, k)


GROUPS_BY_SIZE_SQL = f"""{CLEAN}
SELECT company_name, n_brands, (row_number() OVER (ORDER BY n_brands DESC, company_name COLLATE "C"))::INTEGER AS rank
FROM (SELECT company_name, count(*)::BIGINT AS n_brands FROM clean GROUP BY company_name HAVING count(*) >= 3)
"""


def group_size_bands(spark: SparkSession, root: str) -> DataFrame:
    """How many companies have one, twenty or more and fifty or more clean rows."""
    return profile.group_size_bands(load_brand_features(spark, root), spec.GROUP_COL)


GROUP_SIZE_BANDS_SQL = f"""{CLEAN}
SELECT count(*)::BIGINT AS n_companies, count(*) FILTER (WHERE n = 1)::BIGINT AS single,
       count(*) FILTER (WHERE n >= 20)::BIGINT AS at_least_20, count(*) FILTER (WHERE n >= 50)::BIGINT AS at_least_50,
       avg(n) AS mean_size
FROM (SELECT company_name, count(*) AS n FROM clean GROUP BY company_name)
"""
