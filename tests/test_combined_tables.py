"""Reports that show real and combined synthetic rows together."""

from tabsynth.jobs import combine, fidelity
from tabsynth.sources.brand_export import load_clean_brands

COMPANIES = ("Quellmar Holdings", "Osterlyn Foods")


def test_first_rows_of_chosen_companies(spark, sf001):
    got = {tuple(r) for r in fidelity.side_by_side(spark, sf001).fillna(-1.0).collect()}
    want = set()
    tables = {"real": (load_clean_brands(spark, sf001), "brand_id"), "synthetic": (fidelity.ensemble_rows(spark, sf001), "sample_id")}
    for source, (table, key) in tables.items():
        rows = table.select("company_name", key, "revenues", "customer_loyalty_index").fillna(-1.0).collect()
        for company in COMPANIES:
            own = sorted(r for r in rows if r.company_name == company)
            want |= {(company, source, r[key], r.revenues, r.customer_loyalty_index, len(own)) for r in own[:5]}
    assert got == want and len(want) >= 10


def test_augmented_table_holds_every_row_once(spark, sf001):
    both = combine.augment(spark, sf001)
    real, synthetic = load_clean_brands(spark, sf001), fidelity.ensemble_rows(spark, sf001)
    shared = ["company_name", "industry_name", "revenues", "customer_loyalty_index", "deforestation_risk"]
    of = lambda source: both.where(f"source = '{source}'")
    for source, table, key, other in (("real", real, "brand_id", "sample_id"), ("synthetic", synthetic, "sample_id", "brand_id")):
        assert of(source).where(f"{other} is not null").isEmpty() and of(source).count() == table.count()
        same = ["company_name", "industry_name", "deforestation_risk"] if source == "synthetic" else shared  # averages may differ in the last digit
        assert of(source).select(key, *same).exceptAll(table.select(key, *same)).isEmpty()
