"""Checks of the real and the sampled rows before and after augmentation."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsynth import spec
from tabsynth.functions import rng
from tabsynth.functions.ranking import numbered
from tabsynth.jobs.fidelity import ensemble_rows
from tabsynth.session import scratch_path
from tabsynth.sources.brand_export import CLEAN_BRANDS_SQL, load_brand_features
from tabsynth.sources.tables import read_table

CLEAN = f"WITH clean AS ({CLEAN_BRANDS_SQL})"
DOUBLES, FLAGS, STRINGS = spec.SAMPLE_DOUBLE_COLS, spec.SAMPLE_FLAG_COLS, spec.SAMPLE_STRING_COLS


def with_problems(samples: DataFrame, real: DataFrame, doubles: list[str], flags: list[str], strings: list[str]) -> DataFrame:
    """``samples`` with ``problems``: the columns whose value no real row could have, in ascending order, null if none.

    A double must lie within the real range of its column, a string must occur among the real
    values, and a flag must be 0 or 1.  Null and NaN are never a problem.
    """
    ends = real.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in doubles for f in (F.min, F.max)]).first()
    wrong = {c: ~F.col(c).isin(0, 1) for c in flags}
    for c in doubles:
        low, high = ends[f"min_{c}"], ends[f"max_{c}"]
        wrong[c] = ~F.isnan(c) & (F.lit(True) if low is None else ~F.col(c).between(low, high))
    out = samples
    for c in strings:
        known = real.select(F.col(c).alias(f"_known_{c}")).distinct()
        out = out.join(known, F.col(c) == F.col(f"_known_{c}"), "left")
        wrong[c] = F.col(f"_known_{c}").isNull()
    found = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & wrong[c], F.lit(c)) for c in sorted(wrong)]))
    return out.select(*samples.columns, F.nullif(F.array_join(found, ","), F.lit("")).alias("problems"))


def run_validate_synthetic(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the ``accepted`` rows with all their columns, and the ``rejected`` ones with their problems."""
    paths = {name: os.path.join(out_dir, name) for name in ("accepted", "rejected")}
    checked = with_problems(read_table(spark, root, "brand_samples"), load_brand_features(spark, root), DOUBLES, FLAGS, STRINGS)
    checked.where("problems is null").drop("problems").write.parquet(paths["accepted"])
    checked.where("problems is not null").write.parquet(paths["rejected"])
    return paths


def validate_synthetic(spark: SparkSession, root: str) -> DataFrame:
    """Which sampled rows are plausible beside the real brands, and what is wrong with the others."""
    paths = run_validate_synthetic(spark, root, scratch_path(spark, "validation"))
    accepted = spark.read.parquet(paths["accepted"]).select("sample_id", "member", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("problems"))
    return accepted.union(spark.read.parquet(paths["rejected"]).select("sample_id", "member", F.lit(False), "problems"))


def _problem_sql(c: str) -> str:
    if c in FLAGS:
        return f"CASE WHEN {c} NOT IN (0, 1) THEN '{c}' END"
    if c in STRINGS:
        return f"CASE WHEN {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM clean WHERE {c} IS NOT NULL) THEN '{c}' END"
    return f"CASE WHEN NOT isnan({c}) AND {c} NOT BETWEEN (SELECT min({c}) FROM clean) AND (SELECT max({c}) FROM clean) THEN '{c}' END"


VALIDATE_SYNTHETIC_SQL = f"""{CLEAN}
SELECT sample_id, member, problems IS NULL AS accepted, problems
FROM (SELECT sample_id, member, nullif(concat_ws(',', {', '.join(_problem_sql(c) for c in sorted([*DOUBLES, *FLAGS, *STRINGS]))}), '') AS problems
      FROM brand_samples)"""


def company_spellings(brands: DataFrame, group_col: str = spec.GROUP_COL) -> DataFrame:
    """Each spelling of a company with its ``canonical_name``, ``n_rows`` and the ``company_rows`` of all spellings.

    Spellings are one company if they are equal in lower case with white space tidied.  The
    tidy spelling of most rows is canonical, of equally frequent ones the first in binary order.
    """
    tidy = F.trim(F.regexp_replace(group_col, r"[ \t\r\n]+", " "))
    spellings = brands.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_tidy", tidy)
    forms = spellings.groupBy(F.lower("_tidy").alias("_company"), "_tidy").agg(F.sum("n_rows").alias("_n"))
    best = F.min(F.struct(-F.col("_n"), "_tidy"))["_tidy"]
    companies = forms.groupBy("_company").agg(best.alias("canonical_name"), F.sum("_n").alias("company_rows"))
    return spellings.join(companies, F.lower("_tidy") == F.col("_company")).select(group_col, "canonical_name", "n_rows", "company_rows")


def run_resolve_companies(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the ``spellings`` of all companies, and the clean ``brands`` under canonical names."""
    paths = {name: os.path.join(out_dir, name) for name in ("spellings", "brands")}
    clean = load_brand_features(spark, root)
    company_spellings(clean).write.parquet(paths["spellings"])
    names = spark.read.parquet(paths["spellings"]).select(spec.GROUP_COL, "canonical_name")
    renamed = clean.join(names, spec.GROUP_COL).withColumn(spec.GROUP_COL, F.col("canonical_name"))
    renamed.select(clean.columns).write.parquet(paths["brands"])
    return paths


def resolve_companies(spark: SparkSession, root: str) -> DataFrame:
    """The spellings of each company and the name that stands for all of them."""
    return spark.read.parquet(run_resolve_companies(spark, root, scratch_path(spark, "companies"))["spellings"])


RESOLVE_COMPANIES_SQL = f"""{CLEAN}, s AS (SELECT company_name, trim(regexp_replace(company_name, '[ \\t\\r\\n]+', ' ', 'g')) AS tidy, count(*) AS n_rows FROM clean GROUP BY 1),
f AS (SELECT tidy, sum(n_rows) AS n FROM s GROUP BY 1)
SELECT company_name, (SELECT f.tidy FROM f WHERE lower(f.tidy) = lower(s.tidy) ORDER BY n DESC, f.tidy LIMIT 1) AS canonical_name,
  n_rows, (SELECT sum(n)::BIGINT FROM f WHERE lower(f.tidy) = lower(s.tidy)) AS company_rows
FROM s"""


def predict_industry(train: DataFrame, test: DataFrame, label: str, categories: list[str], numbers: list[str]) -> DataFrame:
    """``test`` with ``predicted``: the ``label`` that a logistic regression trained on ``train`` gives.

    Categories are hashed into indicator features; numbers become signed logarithms, scaled by
    their spread in ``train``, with nulls as 0.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher, IndexToString, StandardScaler, StringIndexer, VectorAssembler

    def prepared(df: DataFrame) -> DataFrame:
        value = lambda c: F.coalesce(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")), F.lit(0.0))
        log = {c: F.signum(value(c)) * F.log1p(F.abs(value(c))) for c in numbers}
        return df.withColumns(log | {c: F.coalesce(c, F.lit("")) for c in categories})

    indexer = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="frequencyDesc").fit(train)
    steps = [
        indexer,
        FeatureHasher(inputCols=categories, outputCol="_hashed", numFeatures=4096),
        VectorAssembler(inputCols=numbers, outputCol="_numbers"),
        StandardScaler(inputCol="_numbers", outputCol="_scaled", withMean=True),
        VectorAssembler(inputCols=["_hashed", "_scaled"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_guess", regParam=0.01, maxIter=30),
        IndexToString(inputCol="_guess", outputCol="predicted", labels=indexer.labels),
    ]
    model = Pipeline(stages=steps).fit(prepared(train))
    without_indexer = model.stages[1:]
    return reduce(lambda df, stage: stage.transform(df), without_indexer, prepared(test)).select(*test.columns, "predicted")


def run_utility_check(spark: SparkSession, root: str, out_dir: str, share: float = 0.2, seed: int = 42) -> dict[str, str]:
    """Train an industry classifier on real and on augmented brands and test both on the same held-out brands.

    Writes the ``predictions``, the ``accuracy`` per training set, and precision and recall per
    training set and industry (``by_industry``; null where nothing was predicted or held out).
    """
    paths = {name: os.path.join(out_dir, name) for name in ("training", "predictions", "accuracy", "by_industry")}
    label, categories = "industry_name", [c for c in STRINGS if c != "industry_name"]
    columns = [label, *categories, *DOUBLES, *FLAGS]
    brands = load_brand_features(spark, root).where(F.col(label).isNotNull()).select(spec.ID_COL, *columns)
    order = numbered(brands.select(spec.ID_COL), [rng.sort_key(seed, spec.ID_COL), F.col(spec.ID_COL)])
    held_out = F.col("position") <= -(-brands.count() * round(share * 100) // 100)
    synthetic = ensemble_rows(spark, root).where(F.col(label).isNotNull()).select(F.lit(None).cast("long").alias(spec.ID_COL), *columns, F.lit("synthetic").alias("part"))
    brands.join(order, spec.ID_COL).withColumn("part", F.when(held_out, "test").otherwise("real")).drop("position").union(synthetic).write.parquet(paths["training"])
    rows = spark.read.parquet(paths["training"])
    test = rows.where("part = 'test'").select(spec.ID_COL, *columns)
    sets = {"real": rows.where("part = 'real'"), "augmented": rows.where("part != 'test'")}
    told = [predict_industry(train, test, label, categories, [*DOUBLES, *FLAGS]).select(F.lit(name).alias("training_set"), spec.ID_COL, F.col(label).alias("actual"), "predicted") for name, train in sets.items()]
    reduce(DataFrame.union, told).write.parquet(paths["predictions"])
    table = spark.read.parquet(paths["predictions"])
    right = F.count_if(F.col("actual") == F.col("predicted"))
    table.groupBy("training_set").agg((right / F.count(F.lit(1))).alias("accuracy"), F.count(F.lit(1)).alias("n_brands")).write.parquet(paths["accuracy"])
    side = lambda name: F.struct(F.lit(name).alias("side"), F.col(name).alias(label))
    hit = F.col("actual") == F.col("predicted")
    sides = table.select("training_set", hit.alias("hit"), F.explode(F.array(side("actual"), side("predicted"))).alias("s"))
    ratio = lambda name: F.try_divide(F.count_if((F.col("s.side") == name) & F.col("hit")), F.count_if(F.col("s.side") == name))
    sides.groupBy("training_set", f"s.{label}").agg(ratio("predicted").alias("precision"), ratio("actual").alias("recall")).write.parquet(paths["by_industry"])
    return paths


def utility_check(spark: SparkSession, root: str) -> DataFrame:
    """Industry of held-out real brands as told by classifiers trained on real and on augmented brands."""
    return spark.read.parquet(run_utility_check(spark, root, scratch_path(spark, "utility"))["predictions"])
