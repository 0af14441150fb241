"""Clean brands: which rows are accepted, and what is moved for them."""

from tabsynth import spec
from tabsynth.sources.brand_export import clean_brands, load_brand_features, load_clean_brands

# Made-up rows: brand 2 comes twice, brand 3 contradicts itself, brand 4 has no company.
ROWS = [(1, "A", float("nan"), "long"), (2, "B", 1.0, "text"), (2, "B", 1.0, "text"), (3, "C", 1.0, "x"), (3, "C", 1.0, "y"), (4, None, 2.0, "z"), (None, "D", 3.0, "w")]


def test_only_repeated_ids_are_compared(spark):
    clean = clean_brands(spark.createDataFrame(ROWS, "brand_id long, company_name string, revenues double, esg_summary string"))
    assert {tuple(r) for r in clean.collect()} == {(1, "A", None, "long"), (2, "B", 1.0, "text"), (None, "D", 3.0, "w")}
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and plan.index("LeftAnti") < plan.index("Aggregate") < plan.index("LeftSemi")


def test_features_are_the_clean_brands_without_long_texts(spark, odd):
    features, clean = load_brand_features(spark, odd), load_clean_brands(spark, odd)
    assert features.columns == [c for c in clean.columns if c not in spec.LONG_TEXT_COLS]
    assert features.collect() == clean.select(features.columns).collect()
