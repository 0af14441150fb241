import numpy as np
import pytest
from tabsynth.operators import outliers


def test_outlier_golden(spark):
    rows = [(i, f"g{i}", float(i)) for i in range(1, 9)] + [(9, "big", 1000.0)]
    df = spark.createDataFrame(rows, "id long, g string, x double")
    row = outliers.iqr_outliers(df, ["x"]).first()
    assert (row["lower"], row["upper"], row["n_outliers"]) == (-37.0, 47.0, 1)


def _yj(x, lam):
    x = np.asarray(x, float)
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
    return out
