"""Rows that all members draw together, and their combination."""

import numpy as np
import pytest

from tabsynth import spec
from tabsynth.plans import twin
from tabsynth.session import scratch_path
from tabsynth.sources.brand_export import load_clean_brands

WEIGHTS = {"ctgan": 0.40, "tvae": 0.35, "gaussian_copula": 0.25}


def check_combined(rows, draws, keys, weights):
    """Compare combined rows with a plain loop over the members' draws of the same number."""
    total = sum(weights.values())
    by_key = {k: d.set_index("member") for k, d in draws.groupby(keys)}
    assert len(rows) == len(by_key)
    for row in rows.to_dict("records"):
        drawn = by_key[tuple(row[k] for k in keys)]
        assert set(drawn.index) == set(weights)
        for c in ("revenues", "employees", "customer_loyalty_index", "deforestation_risk", "online_sales"):
            mean = sum(w / total * np.nan_to_num(float(drawn[c][m])) for m, w in weights.items())
            assert row[c] == (pytest.approx(mean, rel=1e-9) if drawn[c].dtype == float else round(round(mean, 12)))
        for c in ("industry_name", "country_of_origin"):
            votes = [drawn[c][m] for m in weights]  # in member order
            assert row[c] == max(votes, key=lambda v: (votes.count(v), -votes.index(v)))


def test_twin_combines_aligned_draws(spark, sf0001):
    paths = twin.run_twin(spark, sf0001, scratch_path(spark, "twin-test"))
    real = load_clean_brands(spark, sf0001).toPandas()
    draws, rows = spark.read.parquet(paths["draws"]).toPandas(), spark.read.parquet(paths["synthetic"]).toPandas()
    for table in (rows, *(d for _, d in draws.groupby("member"))):
        assert sorted(table["sample_no"]) == list(range(1, len(real) + 1))
        assert table["company_name"].value_counts().to_dict() == real["company_name"].value_counts().to_dict()
        for c in spec.MODEL_CATEGORICAL_COLS:
            assert set(table[c]) <= set(real[c].dropna())
        assert set(table["online_sales"]) <= {0, 1}
    check_combined(rows, draws, ["sample_no", "company_name"], WEIGHTS)
    assert spark.read.parquet(paths["failed_members"]).isEmpty()


def test_stratified_rows_fill_exact_quotas(spark, sf0001):
    paths = twin.run_stratified(spark, sf0001, scratch_path(spark, "stratified-test"))
    rows = spark.read.parquet(paths["synthetic"]).toPandas()
    real = load_clean_brands(spark, sf0001).toPandas()
    sizes = real["company_name"].value_counts()
    quota = sizes.map(lambda c: 100 - c if c < 100 else max(10, int(0.1 * c)))
    got = rows.groupby("company_name")["sample_no"].apply(sorted).to_dict()
    assert got == {company: list(range(1, n + 1)) for company, n in quota.items()}
    assert set(rows["industry_name"]) <= set(real["industry_name"].dropna()) and set(rows["online_sales"]) <= {0, 1}
    assert rows["revenues"].min() >= 0 and rows["revenues"].notna().all()
    assert spark.read.parquet(paths["failures"]).isEmpty()
