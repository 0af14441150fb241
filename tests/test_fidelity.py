import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsynth.jobs import combine, fidelity as fjobs
from tabsynth.operators import fidelity
from tests.oracle import assert_matches

CASES = [
    (fjobs.ks_test, fjobs.KS_TEST_SQL),
    (fjobs.corr_matrix, fjobs.CORR_MATRIX_SQL),
    (fjobs.corr_diff, fjobs.CORR_DIFF_SQL),
    (fjobs.moment_compare, fjobs.MOMENT_COMPARE_SQL),
    (fjobs.binary_rates, fjobs.BINARY_RATES_SQL),
    (combine.ensemble_average, combine.ENSEMBLE_AVERAGE_SQL),
    (combine.ensemble_vote, combine.ENSEMBLE_VOTE_SQL),
    (combine.ensemble_binary, combine.ENSEMBLE_BINARY_SQL),
    (combine.augmentation_summary, combine.AUGMENTATION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fidelity_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def test_ks_golden(spark):
    real = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "x double")
    synth = spark.createDataFrame([("m", float(v)) for v in (3, 4, 5, 6)], "member string, x double")
    row = fidelity.ks_test(real, synth, ["x"]).first()
    assert row["d"] == pytest.approx(0.5)
    assert row["p_value"] == pytest.approx(0.699374, abs=1e-5)


def test_scorecard_golden(spark):
    ks = spark.createDataFrame([("m", "x", 0.2, True), ("m", "y", 0.2, False)], "member string, column_name string, d double, passes boolean")
    cd = spark.createDataFrame([("m", 0.1)], "member string, mean_abs_diff double")
    mc = spark.createDataFrame([("m", 10.0, 20.0)], "member string, mean_gap_pct double, std_gap_pct double")
    row = fidelity.scorecard(ks, cd, mc).first()
    assert row["overall"] == pytest.approx(73.0) and row["grade"] == "A"


def test_kde_matches_numpy(spark):
    vals = [0.0, 1.0, 1.0, 2.5, 7.0]
    df = spark.createDataFrame([("real", v) for v in vals], "side string, x double")
    got = fidelity.kde(df, ["x"], points=50).orderBy("point").collect()
    v = np.array(vals)
    h = v.std(ddof=1) * len(v) ** -0.2
    grid = np.linspace(v.min() - 0.5 * np.ptp(v), v.max() + 0.5 * np.ptp(v), 50)
    dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
    assert np.allclose([r["density"] for r in got], dens)
    assert np.allclose([r["x"] for r in got], grid)


def test_histogram_matches_numpy(spark):
    vals = [0.0, 0.1, 0.5, 0.5, 2.9, 3.0]
    df = spark.createDataFrame([("real", v) for v in vals], "side string, x double")
    got = fidelity.histogram(df, ["x"], 30).orderBy("bin").collect()
    counts, edges = np.histogram(vals, bins=30)
    assert [r["count"] for r in got] == list(counts)
    assert np.allclose([r["lower"] for r in got], edges[:-1])


def test_qq_matches_numpy(spark, sf001):
    got = fjobs.qq_table(spark, sf001).where((F.col("member") == "tvae") & (F.col("column_name") == "revenues")).orderBy("step").collect()
    assert len(got) == 100
    assert got[0]["prob"] == 0.0 and got[-1]["prob"] == 1.0
    assert all(a["real_q"] <= b["real_q"] and a["synth_q"] <= b["synth_q"] for a, b in zip(got, got[1:]))


def test_ks_counts_real_values_once_for_all_members(spark):
    # Made-up values with many ties; the plain way compares both shares after each value.
    r = np.random.default_rng(3)
    real, drawn = r.integers(0, 40, 300) / 4.0, {m: r.integers(low, low + 20, 15 * low + 5) / 4.0 for m, low in (("a", 1), ("b", 9), ("c", 35))}
    synth = spark.createDataFrame([(m, float(x)) for m, xs in drawn.items() for x in xs], "member string, x double")
    found = fidelity.ks_test(spark.createDataFrame([(float(x),) for x in real], "x double"), synth, ["x"], list(drawn))
    share = lambda xs, at: (xs[None, :] <= at[:, None]).mean(axis=1)
    for row in found.collect():
        xs = drawn[row["member"]]
        at = np.union1d(real, xs)
        assert row["d"] == pytest.approx(np.abs(share(real, at) - share(xs, at)).max(), abs=1e-12)
        assert (row["n_real"], row["n_synth"]) == (300, len(xs))
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
