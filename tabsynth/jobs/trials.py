"""Tuning trial log jobs and generation quotas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsynth import spec
from tabsynth.operators import targets, trials
from tabsynth.session import scratch_path
from tabsynth.sources.brand_export import CLEAN_BRANDS_SQL, load_brand_features
from tabsynth.sources.tables import read_table
from tabsynth.streaming.trial_log import ingest_trial_log

CLEAN = f"WITH clean AS ({CLEAN_BRANDS_SQL})"


def trial_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The five completed trials of least score per study."""
    return trials.leaderboard(read_table(spark, root, "tuning_trials"), 5)


TRIAL_LEADERBOARD_SQL = """
SELECT study, rk::INTEGER AS rank, trial, trial_id, score, training_seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY study ORDER BY score, trial) AS rk
  FROM (SELECT DISTINCT * FROM tuning_trials) WHERE state = 'COMPLETE' AND score IS NOT NULL) WHERE rk <= 5"""


def trial_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the trial log into a current-record table, one row per trial."""
    work = scratch_path(spark, "trial_log")
    return ingest_trial_log(spark, root, os.path.join(work, "table"), os.path.join(work, "checkpoint"))


def targets_min_fill(spark: SparkSession, root: str) -> DataFrame:
    """Rows to generate per company so that small companies reach 100 rows."""
    return targets.min_fill(load_brand_features(spark, root), spec.GROUP_COL, 100)


TARGETS_MIN_FILL_SQL = f"""{CLEAN}
SELECT company_name, count(*)::BIGINT AS n_rows,
  (CASE WHEN count(*) < 100 THEN 100 - count(*) ELSE greatest(10, floor(0.1 * count(*))) END)::BIGINT AS quota
FROM clean GROUP BY company_name"""


def targets_proportional(spark: SparkSession, root: str) -> DataFrame:
    """Rows to generate per company in proportion to its size, up to twice the table."""
    return targets.proportional(load_brand_features(spark, root), spec.GROUP_COL, factor=2.0)


TARGETS_PROPORTIONAL_SQL = f"""{CLEAN}, c AS (SELECT company_name, count(*) AS n FROM clean GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT company_name, n::BIGINT AS n_rows, floor((2 * total - total) * n / total)::BIGINT AS quota FROM c, t
WHERE 2 * total > total"""


def generation_failures(spark: SparkSession, root: str) -> DataFrame:
    """Companies with a positive quota that the sampled members never produced."""
    quotas = targets.min_fill(load_brand_features(spark, root), spec.GROUP_COL, 100)
    known = read_table(spark, root, "brand_samples").select(spec.GROUP_COL)
    return targets.failures(quotas, known, spec.GROUP_COL)


GENERATION_FAILURES_SQL = f"""{CLEAN}, q AS (
  SELECT company_name, (CASE WHEN count(*) < 100 THEN 100 - count(*) ELSE greatest(10, floor(0.1 * count(*))) END)::BIGINT AS quota
  FROM clean GROUP BY company_name)
SELECT company_name, quota, 'unknown company' AS reason FROM q
WHERE quota > 0 AND company_name NOT IN (SELECT company_name FROM brand_samples)"""
