import pytest
from pyspark.sql import functions as F

from tabsynth.jobs import cleaning
from tabsynth.operators import prepare
from tests.oracle import assert_matches

CASES = [
    (cleaning.select_features, cleaning.SELECT_FEATURES_SQL),
    (cleaning.impute_median, cleaning.IMPUTE_MEDIAN_SQL),
    (cleaning.impute_mode, cleaning.IMPUTE_MODE_SQL),
    (cleaning.label_encode, cleaning.LABEL_ENCODE_SQL),
    (cleaning.label_decode, cleaning.LABEL_DECODE_SQL),
    (cleaning.binary_cast, cleaning.BINARY_CAST_SQL),
    (cleaning.drop_placeholder_columns, cleaning.DROP_PLACEHOLDER_COLUMNS_SQL),
    (cleaning.impute_by_name_rule, cleaning.IMPUTE_BY_NAME_RULE_SQL),
    (cleaning.composite_features, cleaning.COMPOSITE_FEATURES_SQL),
    (cleaning.binarize_by_mean, cleaning.BINARIZE_BY_MEAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cleaning_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def test_median_and_mode_golden(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "b", None), (2, 2.0, "a", None), (3, 3.0, "b", None), (4, 10.0, "a", None), (5, None, None, None)],
        "id int, x double, c string, e string",
    )
    got = prepare.impute_mode(prepare.impute_median(df, ["x"]), ["c", "e"]).where("id = 5").first()
    assert got["x"] == 2.5 and got["c"] == "a" and got["e"] == "Unknown"


def test_decode_golden(spark):
    d = spark.createDataFrame([("k", "a", 0), ("k", "b", 1), ("k", "c", 2)], "column_name string, value string, code int")
    codes = spark.createDataFrame([(1, -1.0), (2, 0.5), (3, 1.5), (4, 9.0), (5, None)], "id int, x double")
    got = {r["id"]: r["label"] for r in prepare.decode(codes, "x", d, "k", "label").collect()}
    assert got == {1: "a", 2: "a", 3: "c", 4: "c", 5: None}


def test_split_laws(spark, sf001):
    split = cleaning.stratified_split(spark, sf001)
    per = split.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("split") == "validation").alias("v")
    ).collect()
    big = [r for r in per if r["c"] >= 2]
    total_n = sum(r["c"] for r in big)
    assert sum(r["v"] for r in per) == -(-total_n // 5)
    for r in per:
        if r["c"] == 1:
            assert r["v"] == 0
        else:
            assert r["v"] in (r["c"] // 5, r["c"] // 5 + 1)
    again = cleaning.stratified_split(spark, sf001)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_split_golden(spark):
    rows = [(i, "one") for i in range(1)] + [(10 + i, "five") for i in range(5)] + [(100 + i, "ten") for i in range(10)]
    df = spark.createDataFrame(rows, "id long, g string")
    got = {r["g"]: r["v"] for r in prepare.stratified_split(df, "id", "g").groupBy("g").agg(
        F.count_if(F.col("split") == "validation").alias("v")).collect()}
    assert got == {"one": 0, "five": 1, "ten": 2}


def test_seeded_sample(spark, sf001):
    a = cleaning.seeded_sample(spark, sf001, n=1000, seed=42).collect()
    b = cleaning.seeded_sample(spark, sf001, n=1000, seed=42).collect()
    c = cleaning.seeded_sample(spark, sf001, n=1000, seed=7).collect()
    assert len(a) == 1000 and len({r["brand_id"] for r in a}) == 1000
    assert {r["brand_id"] for r in a} == {r["brand_id"] for r in b}
    assert {r["brand_id"] for r in a} != {r["brand_id"] for r in c}
