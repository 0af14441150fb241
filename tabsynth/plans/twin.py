"""Synthetic rows that all fitted members draw together.

Every member draws the same numbered rows, each for the same company.  The draws
of one number are then combined: doubles and flags by weighted average, strings by
vote.  Draws are hashes of company and number, so they don't depend on the order of
companies, on partitions or on lost tasks.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsynth import spec
from tabsynth.jobs import synthesis
from tabsynth.operators import ensemble, targets
from tabsynth.operators.marginals import group_intervals
from tabsynth.operators.synth import SAMPLE_NO, request_rows
from tabsynth.session import scratch_path
from tabsynth.sources.brand_export import load_brand_features

ENSEMBLE = "ensemble"
REPORTED = ["industry_name", "country_of_origin", "revenues", "employees", "customer_loyalty_index", "deforestation_risk", "online_sales"]


@dataclass
class FittedMembers:
    """Fitted generators by member, their weights (``member``, ``weight`` scaled to sum 1, ``member_order``), and why others failed."""

    models: dict
    weights: DataFrame
    failed: DataFrame

    def known_groups(self) -> DataFrame:
        """Companies that every member can draw; all learn from the same table."""
        known = [m.known_groups() for m in self.models.values()]
        return reduce(lambda a, b: a.join(b.hint("merge"), spec.GROUP_COL, "left_semi"), known)

    def draw(self, requests: DataFrame, columns: list[str]) -> DataFrame:
        """One row per member and request: ``member``, ``member_order``, the request's keys and ``columns``."""
        keys = [c for c in requests.columns if c not in columns]
        drawn = [m.sample(requests, columns=columns).select(F.lit(name).alias("member"), *keys, *columns) for name, m in self.models.items()]
        order = F.broadcast(self.weights.select("member", "member_order"))
        return reduce(DataFrame.unionByName, drawn).join(order, "member")

    def combine(self, draws: DataFrame, keys: list[str]) -> DataFrame:
        """One row per request from the members' draws; a lone member's rows stay as they are."""
        of_type = lambda *types: [f.name for f in draws.schema if f.dataType.typeName() in types and f.name not in (*keys, "member", "member_order")]
        columns = of_type("double"), of_type("integer"), of_type("string")
        if len(self.models) == 1:
            return draws.select(*keys, *columns[2], *columns[0], *columns[1])
        return ensemble.combine(draws, self.weights, *columns, *keys).drop("n_members")


def fit_members(clean: DataFrame, members: DataFrame, model_dir: str, seed: int = 42) -> FittedMembers:
    """Fit the generator of every row of ``members`` (``member``, ``weight``, ``member_order``) on the clean brands.

    A member that these rows or its settings don't allow is left out, with its reason
    in ``failed``; if none is left, that is an error.
    """
    models, failed, rows = {}, [], []
    for r in members.orderBy("member_order").collect():
        try:
            if r.member not in synthesis.MEMBER_GENERATORS:
                raise ValueError("no generator has this name")
            models[r.member] = synthesis.fit_member(r.member, clean, os.path.join(model_dir, f"fit-{r.member}"), seed=seed)
            rows.append(r)
        except (ValueError, AnalysisException, IllegalArgumentException) as err:
            failed.append((r.member, str(err)))
    if not models:
        raise RuntimeError(f"no member could be fitted: {failed}")
    total = sum(r.weight for r in rows)
    spark = clean.sparkSession
    weights = [(r.member, r.weight / total if total else 1 / len(rows), r.member_order) for r in rows]
    return FittedMembers(
        models,
        spark.createDataFrame(weights, "member string, weight double, member_order int"),
        spark.createDataFrame(failed, "member string, reason string"),
    )


def run_twin(spark: SparkSession, root: str, out_dir: str, seed: int = 42, weights: DataFrame | None = None) -> dict[str, str]:
    """Write a synthetic table of as many rows as there are clean brands, with as many per company.

    ``weights`` replaces the members and weights of the weight table, for example by tuned ones.
    Returns the paths of the combined rows (``synthetic``), of each member's
    ``draws`` and of the ``failed_members``.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("synthetic", "draws", "failed_members")}
    clean = load_brand_features(spark, root)
    members = fit_members(clean, synthesis.enabled_row_members(spark, root) if weights is None else weights, out_dir, seed)
    members.failed.write.parquet(paths["failed_members"])
    sizes = group_intervals(clean, spec.GROUP_COL)
    before = sizes.withColumn("before", F.round(F.col("lo") * clean.count()))
    columns = [*spec.MODEL_CATEGORICAL_COLS, *spec.MODEL_NUMERIC_COLS, *spec.MODEL_FLAG_COLS]
    members.draw(request_rows(before, spec.GROUP_COL, "n", before_col="before"), columns).write.parquet(paths["draws"])
    members.combine(spark.read.parquet(paths["draws"]), [SAMPLE_NO, spec.GROUP_COL]).write.parquet(paths["synthetic"])
    return paths


def ensemble_generate(spark: SparkSession, root: str) -> DataFrame:
    """A synthetic twin of the brand table: every member's draws and, as source ``ensemble``, their combination."""
    paths = run_twin(spark, root, scratch_path(spark, "twin"))
    columns = [SAMPLE_NO, spec.GROUP_COL, *REPORTED]
    draws = spark.read.parquet(paths["draws"]).select(F.col("member").alias("source"), *columns)
    return draws.union(spark.read.parquet(paths["synthetic"]).select(F.lit(ENSEMBLE).alias("source"), *columns))


def run_stratified(spark: SparkSession, root: str, out_dir: str, seed: int = 42, weights: DataFrame | None = None) -> dict[str, str]:
    """Write each company's quota of combined rows, so that small companies reach 100 brands.

    ``weights`` is as in ``run_twin``.  Returns the paths of the ``synthetic`` rows, of the companies that could not be
    generated (``failures``: company, quota and reason) and of the ``failed_members``.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("synthetic", "failures", "failed_members")}
    clean = load_brand_features(spark, root)
    members = fit_members(clean, synthesis.enabled_row_members(spark, root) if weights is None else weights, out_dir, seed)
    members.failed.write.parquet(paths["failed_members"])
    quotas, known = targets.min_fill(clean, spec.GROUP_COL), members.known_groups()
    targets.failures(quotas, known, spec.GROUP_COL).write.parquet(paths["failures"])
    requests = request_rows(quotas.join(known.hint("merge"), spec.GROUP_COL, "left_semi"), spec.GROUP_COL)
    draws = members.draw(requests, REPORTED)
    members.combine(draws, [spec.GROUP_COL, SAMPLE_NO]).write.parquet(paths["synthetic"])
    return paths


def generate_stratified(spark: SparkSession, root: str) -> DataFrame:
    """Each company's quota of synthetic rows, combined from all fitted members."""
    paths = run_stratified(spark, root, scratch_path(spark, "stratified"))
    return spark.read.parquet(paths["synthetic"]).select(spec.GROUP_COL, SAMPLE_NO, *REPORTED)
