"""Fidelity jobs: sampled member rows scored against the clean brands."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsynth import spec
from tabsynth.operators import ensemble, fidelity
from tabsynth.session import scratch_path
from tabsynth.sources.brand_export import CLEAN_BRANDS_SQL, load_brand_features
from tabsynth.sources.tables import read_table

CLEAN = f"WITH clean AS ({CLEAN_BRANDS_SQL})"
DOUBLES = spec.SAMPLE_DOUBLE_COLS
FLAGS = spec.SAMPLE_FLAG_COLS
STRINGS = spec.SAMPLE_STRING_COLS


def _inputs(spark: SparkSession, root: str):
    real = load_brand_features(spark, root)
    samples = read_table(spark, root, "brand_samples")
    return real, samples


def ks_test(spark: SparkSession, root: str) -> DataFrame:
    """KS statistic and p-value of each shared double, real against each member."""
    real, samples = _inputs(spark, root)
    return fidelity.ks_test(real, samples, DOUBLES)


def _long_sql(source: str, keys: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT {keys}'{c}' AS column_name, {c}::DOUBLE AS value FROM {source} WHERE {c} IS NOT NULL" for c in cols
    )


KS_TEST_SQL = f"""{CLEAN},
r AS ({_long_sql('clean', '', DOUBLES)}),
s AS ({_long_sql('brand_samples', 'member, ', DOUBLES)}),
members AS (SELECT DISTINCT member FROM brand_samples),
nr AS (SELECT column_name, count(*) AS n FROM r GROUP BY 1),
ns AS (SELECT member, column_name, count(*) AS m FROM s GROUP BY 1, 2),
pts AS (SELECT member, column_name, value FROM members, r UNION SELECT member, column_name, value FROM s),
ecdf AS (
  SELECT p.member, p.column_name, p.value,
    (SELECT count(*) FROM r WHERE r.column_name = p.column_name AND r.value <= p.value)::DOUBLE / nr.n AS fr,
    (SELECT count(*) FROM s WHERE s.member = p.member AND s.column_name = p.column_name AND s.value <= p.value)::DOUBLE / ns.m AS fs,
    nr.n, ns.m
  FROM pts p JOIN nr USING (column_name) JOIN ns USING (member, column_name)),
d AS (SELECT member, column_name, max(n) AS n, max(m) AS m, max(abs(fr - fs)) AS d FROM ecdf GROUP BY 1, 2),
z AS (SELECT *, d * sqrt(n * m / (n + m)) AS z FROM d),
p AS (SELECT member, column_name, n, m, d, z,
        CASE WHEN z < 0.2 THEN 1.0 ELSE least(1.0, greatest(0.0,
          2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * z * z)) FROM range(1, 31) t(k)))) END AS p_value
      FROM z)
SELECT member, column_name, n::BIGINT AS n_real, m::BIGINT AS n_synth, d, p_value, p_value > 0.05 AS passes FROM p"""


def ks_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pass count and rate, mean D and p, best and worst four features per member."""
    return fidelity.ks_summary(ks_test(spark, root))


def corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrices of the shared doubles, real and per member."""
    real, samples = _inputs(spark, root)
    return fidelity.sides_corr(real, samples, DOUBLES)


def _corr_sql() -> str:
    parts = []
    for a in DOUBLES:
        for b in DOUBLES:
            parts.append(
                f"SELECT side, '{a}' AS feature_a, '{b}' AS feature_b, "
                f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
                f"AND stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
                f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) * stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL)) END AS corr "
                f"FROM sides GROUP BY side"
            )
    cols = ", ".join(DOUBLES)
    return f"""{CLEAN}, sides AS (SELECT 'real' AS side, {cols} FROM clean UNION ALL SELECT member, {cols} FROM brand_samples)
{' UNION ALL '.join(parts)}"""


CORR_MATRIX_SQL = _corr_sql()


def corr_diff(spark: SparkSession, root: str) -> DataFrame:
    """Mean and max absolute difference, MSE and RMSE of each member's correlations."""
    return fidelity.corr_diff(corr_matrix(spark, root))


CORR_DIFF_SQL = f"""WITH cm AS ({_corr_sql()}),
cells AS (SELECT m.side AS member, m.feature_a, m.feature_b, m.corr - r.corr AS diff
          FROM cm m JOIN cm r ON r.side = 'real' AND m.feature_a = r.feature_a AND m.feature_b = r.feature_b WHERE m.side <> 'real'),
rows AS (SELECT member, feature_a, avg(abs(diff)) AS rm FROM cells GROUP BY 1, 2)
SELECT c.member, (SELECT avg(rm) FROM rows WHERE rows.member = c.member) AS mean_abs_diff, max(abs(diff)) AS max_abs_diff,
  avg(diff * diff) AS mse, CASE WHEN count(*) FILTER (WHERE diff IS NULL) = 0 THEN sqrt(avg(diff * diff)) END AS rmse
FROM cells c GROUP BY c.member"""


def moment_compare(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread and range of each shared double, real against each member."""
    real, samples = _inputs(spark, root)
    return fidelity.moment_compare(real, samples, DOUBLES)


MOMENT_COMPARE_SQL = f"""{CLEAN},
r AS (SELECT column_name, avg(value) AS real_mean, stddev_samp(value) AS real_std, min(value) AS real_min, max(value) AS real_max
      FROM ({_long_sql('clean', '', DOUBLES)}) GROUP BY 1),
s AS (SELECT member, column_name, avg(value) AS synth_mean, stddev_samp(value) AS synth_std, min(value) AS synth_min, max(value) AS synth_max
      FROM ({_long_sql('brand_samples', 'member, ', DOUBLES)}) GROUP BY 1, 2),
j AS (SELECT s.member, s.column_name, real_mean, synth_mean, real_std, synth_std, real_min, real_max, synth_min, synth_max,
        abs(synth_mean - real_mean) AS mean_gap,
        100 * abs(synth_mean - real_mean) / (abs(real_mean) + 1e-10) AS mean_gap_pct,
        100 * abs(synth_std - real_std) / (abs(real_std) + 1e-10) AS std_gap_pct
      FROM s JOIN r USING (column_name))
SELECT *, CASE WHEN mean_gap_pct < 20 THEN 'good' WHEN mean_gap_pct < 50 THEN 'fair' ELSE 'poor' END AS band FROM j"""


def binary_rates(spark: SparkSession, root: str) -> DataFrame:
    """Percent of ones of each flag, real against each member."""
    real, samples = _inputs(spark, root)
    return fidelity.binary_rates(real, samples, FLAGS)


BINARY_RATES_SQL = f"""{CLEAN},
r AS (SELECT column_name, 100 * avg(value) AS real_pct FROM ({_long_sql('clean', '', FLAGS)}) GROUP BY 1),
s AS (SELECT member, column_name, 100 * avg(value) AS synth_pct FROM ({_long_sql('brand_samples', 'member, ', FLAGS)}) GROUP BY 1, 2)
SELECT member, column_name, real_pct, synth_pct, abs(synth_pct - real_pct) AS gap_points FROM s LEFT JOIN r USING (column_name)"""


def histogram_compare(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-bin density histograms per side and shared double."""
    real, samples = _inputs(spark, root)
    return fidelity.histogram(fidelity.tagged_sides(real, samples, DOUBLES), DOUBLES, 30)


def kde_compare(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density curves per side and shared double on 1,000 points."""
    real, samples = _inputs(spark, root)
    return fidelity.kde(fidelity.tagged_sides(real, samples, DOUBLES), DOUBLES, 1000)


def qq_table(spark: SparkSession, root: str) -> DataFrame:
    """Paired real and synthetic quantiles per member and shared double."""
    real, samples = _inputs(spark, root)
    return fidelity.qq_table(real, samples, DOUBLES, 100)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Column-shape and pair-trend quality score per member."""
    real, samples = _inputs(spark, root)
    return fidelity.quality_report(real, samples, DOUBLES, ["industry_name", "country_of_origin", "demographics_gender"])


def _weights(spark: SparkSession, root: str, samples: DataFrame) -> DataFrame:
    return ensemble.member_weights(read_table(spark, root, "member_weights"), samples, "rows")


def ensemble_rows(spark: SparkSession, root: str) -> DataFrame:
    samples = read_table(spark, root, "brand_samples")
    return ensemble.combine_or_pass(samples, _weights(spark, root, samples), DOUBLES, FLAGS, STRINGS)


def model_compare(spark: SparkSession, root: str) -> DataFrame:
    """Fidelity of each member and of the combined ensemble."""
    real, samples = _inputs(spark, root)
    combined = ensemble_rows(spark, root).withColumn("member", F.lit("ensemble"))
    candidates = samples.select("member", *DOUBLES).unionByName(combined.select("member", *DOUBLES))
    return fidelity.model_compare(real, candidates, DOUBLES)


def optimize_weights(spark: SparkSession, root: str) -> DataFrame:
    """Member weights proportional to inverse fidelity loss."""
    real, samples = _inputs(spark, root)
    compare = fidelity.model_compare(real, samples.select("member", *DOUBLES), DOUBLES)
    weights = read_table(spark, root, "member_weights").where(F.col("kind") == "rows").select("member", "weight")
    return fidelity.optimize_weights(compare, weights)


def scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Five 0-100 fidelity scores, overall score and grade per member."""
    real, samples = _inputs(spark, root)
    ks = fidelity.ks_test(real, samples, DOUBLES)
    cd = fidelity.corr_diff(fidelity.sides_corr(real, samples, DOUBLES))
    mc = fidelity.moment_compare(real, samples, DOUBLES)
    return fidelity.scorecard(ks, cd, mc)


def score_pass_corr(spark: SparkSession, root: str, per_member: int = 500) -> DataFrame:
    """Grid-search score from KS pass rate and correlation gap on the first 500 rows per member."""
    real, samples = _inputs(spark, root)
    w = Window.partitionBy("member").orderBy("sample_id")
    first = samples.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_member).drop("_r")
    ks = fidelity.ks_test(real, first, DOUBLES)
    cd = fidelity.corr_diff(fidelity.sides_corr(real, first, DOUBLES))
    return fidelity.score_pass_corr(ks, cd)


def score_fidelity_loss(spark: SparkSession, root: str) -> DataFrame:
    """Tuning loss per member: KS, correlation, mean and spread errors."""
    real, samples = _inputs(spark, root)
    return fidelity.score_fidelity_loss(real, samples, DOUBLES)


def evaluate_report(real: DataFrame, samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-feature KS table, report rows ``(member, metric, value)``)."""
    ks = fidelity.ks_test(real, samples, DOUBLES)
    cd = fidelity.corr_diff(fidelity.sides_corr(real, samples, DOUBLES))
    mc = fidelity.moment_compare(real, samples, DOUBLES)
    card = fidelity.scorecard(ks, cd, mc)
    k = ks.groupBy("member").agg(F.avg(F.col("passes").cast("double")).alias("ks_pass_rate"), F.avg("d").alias("ks_mean"))
    m = mc.groupBy("member").agg(F.avg("mean_gap_pct").alias("mean_gap_pct"), F.avg("std_gap_pct").alias("std_gap_pct"))
    n_real = real.count()
    n_synth = samples.groupBy("member").agg(F.count(F.lit(1)).cast("double").alias("synthetic_rows"))
    grade_num = F.when(F.col("grade") == "A", 1.0).when(F.col("grade") == "B", 2.0).when(F.col("grade") == "C", 3.0).when(F.col("grade") == "D", 4.0)
    wide = (
        n_synth.join(k, "member", "left").join(cd.select("member", F.col("mean_abs_diff").alias("corr_mean_abs_diff")), "member", "left")
        .join(m, "member", "left").join(card.select("member", F.col("overall").alias("overall_score"), grade_num.alias("grade")), "member", "left")
        .withColumn("real_rows", F.lit(float(n_real)))
    )
    metrics = ["ks_pass_rate", "ks_mean", "corr_mean_abs_diff", "mean_gap_pct", "std_gap_pct", "real_rows", "synthetic_rows", "overall_score", "grade"]
    report = wide.select("member", *[F.col(c).cast("double") for c in metrics]).unpivot(["member"], metrics, "metric", "value")
    return ks, report


def evaluate_synthetic(spark: SparkSession, root: str) -> DataFrame:
    """Write the KS table and the evaluation report to the work folder and return the report rows."""
    paths = run_evaluate_synthetic(spark, root, scratch_path(spark, "evaluation"))
    return spark.read.parquet(paths["report"])


def run_evaluate_synthetic(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the KS result of each feature and the report rows ``(member, metric, value)``."""
    paths = {"ks": os.path.join(out_dir, "ks_by_feature"), "report": os.path.join(out_dir, "report")}
    for table, path in zip(evaluate_report(*_inputs(spark, root)), paths.values()):
        table.write.mode("overwrite").parquet(path)
    return paths


def side_by_side(spark: SparkSession, root: str, companies=("Quellmar Holdings", "Osterlyn Foods"), k: int = 5) -> DataFrame:
    """First five real and synthetic rows of chosen companies, with totals."""
    real = load_brand_features(spark, root).where(F.col(spec.GROUP_COL).isin(*companies))
    synth = ensemble_rows(spark, root).where(F.col(spec.GROUP_COL).isin(*companies))
    r = real.select(spec.GROUP_COL, F.lit("real").alias("source"), F.col("brand_id").alias("row_key"), "revenues", "customer_loyalty_index")
    s = synth.select(spec.GROUP_COL, F.lit("synthetic").alias("source"), F.col("sample_id").alias("row_key"), "revenues", "customer_loyalty_index")
    both = r.unionByName(s)
    shown = F.row_number().over(Window.partitionBy(spec.GROUP_COL, "source").orderBy("row_key"))
    first = both.withColumn("_r", shown).where(F.col("_r") <= k)  # a task passes on its own first rows only
    totals = both.groupBy(spec.GROUP_COL, "source").agg(F.count(F.lit(1)).alias("total"))
    return first.join(totals, [spec.GROUP_COL, "source"]).select(spec.GROUP_COL, "source", "row_key", "revenues", "customer_loyalty_index", "total")
