import json

import pytest

from tabsynth.jobs import checks
from tabsynth.plans import twin
from tabsynth.session import scratch_path
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(checks.validate_synthetic, checks.VALIDATE_SYNTHETIC_SQL), (checks.resolve_companies, checks.RESOLVE_COMPANIES_SQL)])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def test_problems_of_made_up_rows(spark):
    real = spark.createDataFrame([(0.0, "Acme", 1, None), (900.0, "Zed", 0, None)], "employees double, company_name string, flag int, none double")
    rows = [(1, -5.0, "acme", 0, None), (2, 900.0, "Acme", 1, float("nan")), (3, None, None, None, 1.0), (4, float("inf"), "Zed", 2, None)]
    samples = spark.createDataFrame(rows, "id int, employees double, company_name string, flag int, none double")
    got = {r.id: r.problems for r in checks.with_problems(samples, real, ["employees", "none"], ["flag"], ["company_name"]).collect()}
    assert got == {1: "company_name,employees", 2: None, 3: "none", 4: "employees,flag"}


def test_spellings_of_made_up_companies(spark):
    brands = spark.createDataFrame([(c,) for c in ("Acme Co", "Acme Co", "ACME CO", "Acme Co ", " b\t b", "B B", "Ä", "A")], "company_name string")
    got = {tuple(r) for r in checks.company_spellings(brands).collect()}
    assert got == {("Acme Co", "Acme Co", 2, 4), ("ACME CO", "Acme Co", 1, 4), ("Acme Co ", "Acme Co", 1, 4), (" b\t b", "B B", 1, 2), ("B B", "B B", 1, 2), ("Ä", "Ä", 1, 1), ("A", "A", 1, 1)}


def test_renamed_brands_resolve_to_themselves(spark, sf0001):
    paths = checks.run_resolve_companies(spark, sf0001, scratch_path(spark, "companies-test"))
    again = checks.company_spellings(spark.read.parquet(paths["brands"]))
    assert again.where("company_name != canonical_name").isEmpty()
    assert spark.read.parquet(paths["brands"]).count() == spark.read.parquet(paths["spellings"]).agg({"n_rows": "sum"}).first()[0]


def test_utility_is_measured_on_the_same_held_out_brands(spark, sf001):
    paths = checks.run_utility_check(spark, sf001, scratch_path(spark, "utility-test"))
    rows, training = spark.read.parquet(paths["predictions"]).toPandas(), spark.read.parquet(paths["training"]).toPandas()
    real = training[training["part"] != "synthetic"]
    tested = {name: set(r["brand_id"]) for name, r in rows.groupby("training_set")}
    assert tested["real"] == tested["augmented"] == set(real[real["part"] == "test"]["brand_id"]) and len(tested["real"]) == -(-len(real) // 5)
    assert set(rows["predicted"]) <= set(training[training["part"] == "real"]["industry_name"])
    accuracy = {r.training_set: r.accuracy for r in spark.read.parquet(paths["accuracy"]).collect()}
    held = rows[rows["training_set"] == "real"]
    assert accuracy["real"] == pytest.approx((held["actual"] == held["predicted"]).mean())
    assert accuracy["real"] >= held["actual"].value_counts(normalize=True).iloc[0] - 0.02
    one = held["actual"].value_counts().index[0]
    measured = spark.read.parquet(paths["by_industry"]).where(f"training_set = 'real' and industry_name = '{one}'").first()
    assert measured.recall == pytest.approx((held[held["actual"] == one]["predicted"] == one).mean())


# Trials made up for this test: state, score and parameters.
TRIALS = [
    (1, 1, "COMPLETE", 0.5, {"weight_ctgan": "0.4", "weight_tvae": "0.35", "ctgan_epochs": "200", "batch_size": "10.5"}),
    (2, 2, "COMPLETE", 0.1, {"weight_ctgan": "0.7", "weight_tvae": "0.2"}),
    (3, 3, "COMPLETE", float("inf"), {"weight_ctgan": "0.4", "weight_tvae": "0.3"}),
    (4, 4, "PRUNED", 0.0, {"weight_ctgan": "0.4", "weight_tvae": "0.3"}),
    (5, 5, "COMPLETE", 0.5, {"weight_ctgan": "0.3", "weight_tvae": "0.3"}),
    (6, 6, "COMPLETE", 0.2, {"weight_ctgan": "much", "weight_tvae": "0.3"}),
    (7, 7, "COMPLETE", 0.2, {"weight_ctgan": "0.6", "weight_tvae": "0.6"}),
]


def test_tuned_weights_shape_the_twin(spark, sf0001):
    weights = spark.createDataFrame([("gaussian_copula", 1.0, 3)], "member string, weight double, member_order int")
    paths = twin.run_twin(spark, sf0001, scratch_path(spark, "tuned-twin"), weights=weights)
    assert [r.member for r in spark.read.parquet(paths["draws"]).select("member").distinct().collect()] == ["gaussian_copula"]
