"""Ensemble jobs: combine the members' sampled rows and augment the real table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsynth import spec
from tabsynth.jobs.fidelity import _weights, ensemble_rows
from tabsynth.operators import ensemble
from tabsynth.session import scratch_path
from tabsynth.sources.brand_export import CLEAN_BRANDS_SQL, load_brand_features
from tabsynth.sources.tables import read_table

CLEAN = f"WITH clean AS ({CLEAN_BRANDS_SQL})"
DOUBLES = spec.SAMPLE_DOUBLE_COLS
FLAGS = spec.SAMPLE_FLAG_COLS
STRINGS = spec.SAMPLE_STRING_COLS

WEIGHTS_SQL = """w AS (SELECT mw.member, mw.weight / sum(mw.weight) OVER () AS weight FROM member_weights mw
       WHERE mw.kind = 'rows' AND mw.enabled AND mw.member IN (SELECT member FROM brand_samples))"""


def _combined(spark: SparkSession, root: str) -> DataFrame:
    samples = read_table(spark, root, "brand_samples")
    return ensemble.combine(samples, _weights(spark, root, samples), DOUBLES, FLAGS, STRINGS)


def ensemble_average(spark: SparkSession, root: str) -> DataFrame:
    """Weighted average of each double per sampled position (null counts as 0)."""
    return _combined(spark, root).select("sample_id", *DOUBLES)


ENSEMBLE_AVERAGE_SQL = f"""WITH {WEIGHTS_SQL}
SELECT sample_id, {', '.join(f'sum(coalesce(w.weight, 0) * coalesce({c}, 0)) AS {c}' for c in DOUBLES)}
FROM brand_samples s LEFT JOIN w USING (member) GROUP BY sample_id"""


def ensemble_vote(spark: SparkSession, root: str) -> DataFrame:
    """Majority vote of each string per sampled position; ties to the earliest member."""
    return _combined(spark, root).select("sample_id", *STRINGS)


def _vote_sql(c: str) -> str:
    return (
        f"(SELECT v FROM (SELECT {c} AS v, count(*) AS n, min(member_order) AS o FROM brand_samples b "
        f"WHERE b.sample_id = ids.sample_id AND {c} IS NOT NULL GROUP BY {c}) ORDER BY n DESC, o ASC LIMIT 1) AS {c}"
    )


ENSEMBLE_VOTE_SQL = f"""SELECT sample_id, {', '.join(_vote_sql(c) for c in STRINGS)}
FROM (SELECT DISTINCT sample_id FROM brand_samples) ids"""


def ensemble_binary(spark: SparkSession, root: str) -> DataFrame:
    """Rounded weighted average of each flag per sampled position."""
    return _combined(spark, root).select("sample_id", *FLAGS)


ENSEMBLE_BINARY_SQL = f"""WITH {WEIGHTS_SQL}
SELECT sample_id, {', '.join(f'round_even(sum(coalesce(w.weight, 0) * coalesce({c}, 0)), 0)::INTEGER AS {c}' for c in FLAGS)}
FROM brand_samples s LEFT JOIN w USING (member) GROUP BY sample_id"""


def ensemble_combine(spark: SparkSession, root: str) -> DataFrame:
    """One combined row per sampled position; a lone member passes through."""
    return ensemble_rows(spark, root).select(
        "sample_id", "company_name", "industry_name", "revenues", "customer_loyalty_index", "deforestation_risk", "n_members"
    )


def augment(spark: SparkSession, root: str) -> DataFrame:
    """Clean brands and combined synthetic rows in one table tagged by source, written to the work folder."""
    real = load_brand_features(spark, root)
    synth = ensemble_rows(spark, root)
    cols = ["brand_id", "sample_id", "source", "company_name", "industry_name", "revenues", "customer_loyalty_index", "deforestation_risk"]
    both = ensemble.augment(real, synth, cols).select(F.col("brand_id").cast("long"), F.col("sample_id").cast("long"), *cols[2:])
    path = scratch_path(spark, "augmented-table")
    both.write.parquet(path)
    return spark.read.parquet(path)


def augmentation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Real, synthetic and total row counts after augmentation."""
    real = load_brand_features(spark, root).select(F.lit(1).alias("_one"), F.lit(1).alias("_real"), F.lit(None).cast("long").alias("sample_id"))
    synth = read_table(spark, root, "brand_samples").select(F.lit(1).alias("_one"), F.lit(0).alias("_real"), "sample_id")
    counts = real.unionByName(synth).agg(
        F.sum("_real").cast("long").alias("real_rows"), F.count_distinct("sample_id").alias("synthetic_rows")
    )
    return counts.select(
        "real_rows", "synthetic_rows", (F.col("real_rows") + F.col("synthetic_rows")).alias("total_rows"),
        F.when(F.col("real_rows") > 0, F.lit(100.0) * F.col("synthetic_rows") / F.col("real_rows")).alias("synthetic_pct"),
    )


AUGMENTATION_SUMMARY_SQL = f"""{CLEAN}
SELECT r::BIGINT AS real_rows, s::BIGINT AS synthetic_rows, (r + s)::BIGINT AS total_rows,
  CASE WHEN r > 0 THEN 100.0 * s / r END AS synthetic_pct
FROM (SELECT count(*) AS r FROM clean), (SELECT count(DISTINCT sample_id) AS s FROM brand_samples)"""
