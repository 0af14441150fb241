"""The tuning trial log: de-duplication, current records and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_records(trials: DataFrame) -> DataFrame:
    """Identical records once; map columns compare as sorted JSON text."""
    keys = {f.name: F.to_json(F.map_from_entries(F.array_sort(F.map_entries(f.name))))
            for f in trials.schema.fields if f.dataType.typeName() == "map"}
    with_keys = trials.withColumns({f"_k_{k}": v for k, v in keys.items()})
    dedup_cols = [c for c in trials.columns if c not in keys] + [f"_k_{k}" for k in keys]
    return with_keys.dropDuplicates(dedup_cols).drop(*[f"_k_{k}" for k in keys])


def leaderboard(trials: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` completed trials of least score per study (Infinity last), ties by trial."""
    done = distinct_records(trials).where((F.col("state") == "COMPLETE") & F.col("score").isNotNull())
    w = Window.partitionBy("study").orderBy(F.col("score").asc(), F.col("trial").asc())
    ranked = done.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("study", F.col("rank").cast("int").alias("rank"), "trial", "trial_id", "score", "training_seconds")


def params_json(params) -> F.Column:
    """A map of parameters as JSON text with keys in sorted order."""
    entries = F.array_sort(F.map_entries(params))
    return F.to_json(F.map_from_entries(entries))


def current_records(trials: DataFrame) -> DataFrame:
    """One current record per trial id: greatest ``logged_at``, then greatest ``completed_at``.

    ``max_by`` over a struct key combines map-side, so an id logged many
    times costs one buffer per task.
    """
    key = F.struct(F.col("logged_at"), F.coalesce(F.col("completed_at"), F.lit(None).cast("timestamp_ntz")))
    row = F.struct(
        "study", "trial", "state", "score", "error", "started_at", "completed_at", "logged_at", "params"
    )
    best = trials.groupBy("trial_id").agg(F.max_by(row, key).alias("_r"))
    return best.select(
        "trial_id",
        "_r.study",
        "_r.trial",
        "_r.state",
        "_r.score",
        F.regexp_replace(F.col("_r.error"), r"(?U)^\s+|\s+$", "").alias("error"),
        "_r.started_at",
        "_r.completed_at",
        "_r.logged_at",
        params_json(F.col("_r.params")).alias("params_json"),
    )


def merge_current(previous: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert current records by ``trial_id``: the later record (``logged_at``, then ``completed_at``) wins."""
    cols = [c for c in fresh.columns if c != "trial_id"]
    both = previous.select(*fresh.columns).unionByName(fresh)
    best = both.groupBy("trial_id").agg(
        F.max_by(F.struct(*cols), F.struct("logged_at", "completed_at")).alias("_r")
    )
    return best.select("trial_id", *[F.col(f"_r.{c}").alias(c) for c in cols])
