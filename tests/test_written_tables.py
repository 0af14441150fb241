"""Jobs that write their results: what they leave is read back."""

from tabsynth.jobs import fidelity
from tabsynth.plans import ingest, training_table
from tabsynth.session import scratch_path
from tabsynth.sources.files import listing


def test_ingest_writes_clean_and_quarantined_brands(spark, odd):
    paths = ingest.run_brand_ingest(spark, odd, scratch_path(spark, "ingest-test"))
    clean, bad = spark.read.parquet(paths["clean"]), spark.read.parquet(paths["quarantine"])
    every = spark.read.parquet(f"{odd}/brand_profiles.parquet").select("brand_id").distinct().count()
    assert clean.count() + bad.select("brand_id").distinct().count() == every
    assert clean.join(bad, "brand_id").isEmpty()
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"conflicting id", "null company"}


def test_training_tables_hold_every_clean_brand_once(spark, sf0001):
    paths = training_table.run_prepare_training_table(spark, sf0001, scratch_path(spark, "training-test"))
    train, validation = spark.read.parquet(paths["train"]), spark.read.parquet(paths["validation"])
    assert train.count() + validation.count() == ingest.brand_ingest(spark, sf0001).count()
    assert train.join(validation, "brand_id").isEmpty()
    codes = spark.read.parquet(paths["dictionary"]).where("column_name = 'company_name'")
    assert train.select("company_code").union(validation.select("company_code")).distinct().count() == codes.count()


def test_evaluation_writes_both_tables(spark, sf0001):
    paths = fidelity.run_evaluate_synthetic(spark, sf0001, scratch_path(spark, "evaluation-test"))
    ks, report = spark.read.parquet(paths["ks"]), spark.read.parquet(paths["report"])
    rates = {r.member: r.rate for r in ks.selectExpr("member", "double(passes) as p").groupBy("member").agg({"p": "avg"}).toDF("member", "rate").collect()}
    told = {r.member: r.value for r in report.where("metric = 'ks_pass_rate'").collect()}
    assert told.keys() == rates.keys() and all(abs(told[m] - rates[m]) < 1e-12 for m in rates)


def test_listing_takes_addresses_and_missing_paths(spark, sf0001):
    (name, size, _), = listing(spark, f"file://{sf0001}/brand_profiles.parquet")
    assert name == "brand_profiles.parquet" and size > 0
    assert listing(spark, f"{sf0001}/none") == []
