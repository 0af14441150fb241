"""Cleaning, encoding, splitting and feature jobs over the clean brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsynth import spec
from tabsynth.operators import prepare
from tabsynth.sources.brand_export import CLEAN_BRANDS_SQL, load_brand_features
from tabsynth.sources.tables import read_table

CLEAN = f"WITH clean AS ({CLEAN_BRANDS_SQL})"
FEATURE_COLS = [spec.ID_COL, spec.GROUP_COL] + spec.CATEGORICAL_COLS + spec.DOUBLE_COLS


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The modelling columns of each clean brand; text and flags dropped."""
    return prepare.select_features(load_brand_features(spark, root), FEATURE_COLS)


SELECT_FEATURES_SQL = f"{CLEAN} SELECT {', '.join(FEATURE_COLS)} FROM clean"


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Double columns with nulls filled by the column median."""
    clean = load_brand_features(spark, root).select(spec.ID_COL, *spec.DOUBLE_COLS)
    return prepare.impute_median(clean, spec.DOUBLE_COLS)


IMPUTE_MEDIAN_SQL = f"""{CLEAN}, med AS (SELECT {', '.join(f'median({c}) AS m_{c}' for c in spec.DOUBLE_COLS)} FROM clean)
SELECT brand_id, {', '.join(f'coalesce({c}, m_{c}) AS {c}' for c in spec.DOUBLE_COLS)} FROM clean, med"""


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """Categorical columns with nulls filled by the most frequent value."""
    clean = load_brand_features(spark, root).select(spec.ID_COL, *spec.CATEGORICAL_COLS)
    return prepare.impute_mode(clean, spec.CATEGORICAL_COLS)


def _mode_sql(c: str) -> str:
    return (
        f"(SELECT {c} FROM clean WHERE {c} IS NOT NULL GROUP BY {c} "
        f'ORDER BY count(*) DESC, {c} COLLATE "C" ASC LIMIT 1)'
    )


IMPUTE_MODE_SQL = f"""{CLEAN}
SELECT brand_id, {', '.join(f"coalesce({c}, {_mode_sql(c)}, 'Unknown') AS {c}" for c in spec.CATEGORICAL_COLS)} FROM clean"""


def _filled_categoricals(spark: SparkSession, root: str) -> DataFrame:
    clean = load_brand_features(spark, root)
    return prepare.impute_mode(clean, spec.CATEGORICAL_COLS)


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Code dictionary of the categorical columns and company_name."""
    filled = _filled_categoricals(spark, root)
    return prepare.code_dictionary(filled, spec.CATEGORICAL_COLS + [spec.GROUP_COL])


LABEL_ENCODE_SQL = f"""{CLEAN}, filled AS (
  SELECT company_name, {', '.join(f"coalesce({c}, {_mode_sql(c)}, 'Unknown') AS {c}" for c in spec.CATEGORICAL_COLS)} FROM clean),
vals AS ({' UNION ALL '.join(f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM filled WHERE {c} IS NOT NULL" for c in spec.CATEGORICAL_COLS + [spec.GROUP_COL])})
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1)::INTEGER AS code FROM vals"""


def label_decode(spark: SparkSession, root: str) -> DataFrame:
    """Industry labels for codes derived from sampled rows (loyalty index / 10)."""
    dictionary = label_encode(spark, root).where(F.col("column_name") == "industry_name")
    samples = read_table(spark, root, "brand_samples").select(
        "sample_id", "member", (F.col("customer_loyalty_index") / F.lit(10.0)).alias("code_in")
    )
    return prepare.decode(samples, "code_in", dictionary, "industry_name", "industry_label").select(
        "sample_id", "member", "code_in", "industry_label"
    )


LABEL_DECODE_SQL = f"""{CLEAN}, filled AS (
  SELECT coalesce(industry_name, {_mode_sql('industry_name')}, 'Unknown') AS industry_name FROM clean),
d AS (SELECT industry_name AS value, (row_number() OVER (ORDER BY industry_name COLLATE "C") - 1)::INTEGER AS code
      FROM (SELECT DISTINCT industry_name FROM filled)),
k AS (SELECT max(code) AS kmax FROM d),
s AS (SELECT sample_id, member, customer_loyalty_index / 10.0 AS code_in FROM brand_samples)
SELECT s.sample_id, s.member, s.code_in, d.value AS industry_label
FROM s, k LEFT JOIN d ON s.code_in IS NOT NULL
  AND d.code = CAST(round_even(least(greatest(s.code_in, 0.0), k.kmax::DOUBLE), 0) AS INTEGER)"""


def stratified_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Train and validation split of clean brands, proportional per company."""
    clean = load_brand_features(spark, root).select(spec.ID_COL, spec.GROUP_COL)
    return prepare.stratified_split(clean, spec.ID_COL, spec.GROUP_COL, test_size, seed).select(
        spec.ID_COL, spec.GROUP_COL, "split"
    )


def seeded_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible sample of exactly n clean brands without replacement."""
    clean = load_brand_features(spark, root).select(spec.ID_COL, spec.GROUP_COL)
    return prepare.seeded_sample(clean, n, seed, spec.ID_COL)


def binary_cast(spark: SparkSession, root: str) -> DataFrame:
    """Flags to booleans and back, with the count of round-trip mismatches."""
    samples = read_table(spark, root, "brand_samples")
    flags = spec.SAMPLE_FLAG_COLS
    # forward to boolean and back to 0/1 as two projections over the same rows
    forward = prepare.to_bool(samples.select("sample_id", "member", *flags).withColumns({f"_b_{c}": F.col(c) for c in flags}),
                              [f"_b_{c}" for c in flags])
    both = prepare.to_binary(forward, [f"_b_{c}" for c in flags])
    mismatch = sum(
        (
            F.when(
                F.col(c).isin(0, 1) & ~F.col(c).eqNullSafe(F.col(f"_b_{c}")),
                1,
            ).otherwise(0)
            for c in flags
        ),
        F.lit(0),
    )
    return both.select(
        "sample_id",
        "member",
        (F.col("deforestation_risk") != 0).alias("deforestation_flag"),
        mismatch.cast("int").alias("roundtrip_mismatches"),
    )


BINARY_CAST_SQL = """SELECT sample_id, member, deforestation_risk <> 0 AS deforestation_flag, 0::INTEGER AS roundtrip_mismatches
FROM brand_samples"""


def drop_placeholder_columns(spark: SparkSession, root: str) -> DataFrame:
    """String columns of the sampled rows that carry placeholder ids."""
    return prepare.placeholder_columns(read_table(spark, root, "brand_samples"))


DROP_PLACEHOLDER_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(bool_or(starts_with({c}, 'sdv-id-')), false) AS dropped FROM brand_samples"
    for c in ["member"] + spec.SAMPLE_STRING_COLS
)


def impute_by_name_rule(spark: SparkSession, root: str) -> DataFrame:
    """Zero for percent, ratio and index columns, the median for the rest."""
    clean = load_brand_features(spark, root).select(spec.ID_COL, *spec.DOUBLE_COLS)
    return prepare.name_rule_fill(clean, spec.DOUBLE_COLS)


def _rule_fill(c: str) -> str:
    if any(w in c.lower() for w in ("percent", "ratio", "index")):
        return f"coalesce({c}, 0.0) AS {c}"
    return f"coalesce({c}, (SELECT median({c}) FROM clean)) AS {c}"


IMPUTE_BY_NAME_RULE_SQL = f"{CLEAN} SELECT brand_id, {', '.join(_rule_fill(c) for c in spec.DOUBLE_COLS)} FROM clean"


def composite_features(spark: SparkSession, root: str) -> DataFrame:
    """Environmental risk, market positioning and risk concentration per brand."""
    clean = load_brand_features(spark, root)
    return prepare.composite_features(clean).select(
        spec.ID_COL, "environmental_risk_score", "market_positioning", "env_risk_concentration"
    )


COMPOSITE_FEATURES_SQL = f"""{CLEAN}
SELECT brand_id,
  least(1.0, greatest(0.0, coalesce(supply_chain_greenwashing_risk, 0)::DOUBLE)) + coalesce(deforestation_risk, 0)
    + coalesce(chemical_pollution_risk, 0) + coalesce(labor_exploitation_risk, 0) AS environmental_risk_score,
  CASE WHEN market_cap_billion_usd > -1 AND customer_loyalty_index IS NOT NULL AND positive_innovation_risk IS NOT NULL
       THEN 0.5 * ln(1 + market_cap_billion_usd) + 0.3 * customer_loyalty_index + 0.2 * positive_innovation_risk END
    AS market_positioning,
  (coalesce(deforestation_risk, 0) + coalesce(chemical_pollution_risk, 0) + coalesce(labor_exploitation_risk, 0))::DOUBLE
    / nullif((deforestation_risk IS NOT NULL)::INT + (chemical_pollution_risk IS NOT NULL)::INT
             + (labor_exploitation_risk IS NOT NULL)::INT, 0) AS env_risk_concentration
FROM clean"""


def binarize_by_mean(spark: SparkSession, root: str) -> DataFrame:
    """Sampled loyalty and board-share values as 0/1 against the real means."""
    cols = ["customer_loyalty_index", "women_board_percent"]
    clean = load_brand_features(spark, root)
    samples = read_table(spark, root, "brand_samples").select("sample_id", "member", *cols)
    return prepare.binarize_by_mean(samples, clean, cols)


BINARIZE_BY_MEAN_SQL = f"""{CLEAN}, m AS (SELECT avg(customer_loyalty_index) AS a, avg(women_board_percent) AS b FROM clean)
SELECT sample_id, member,
  CASE WHEN customer_loyalty_index >= m.a THEN 1 ELSE 0 END::INTEGER AS customer_loyalty_index,
  CASE WHEN women_board_percent >= m.b THEN 1 ELSE 0 END::INTEGER AS women_board_percent
FROM brand_samples, m"""
