"""Segment analysis: sizes, labels, profiles and cross-tabulations of clusters.

Every function takes the labelled rows (a table of rows with ``run_name`` and
``cluster`` columns, one row per labelled brand) and returns a tidy
DataFrame.  All of them are grouped aggregates and ranking windows keyed by
``(run_name, cluster)``; per-group quantiles use the exact distributed
quantile helper, so a cluster holding a third of the rows is never gathered
into one buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsynth.functions.quantiles import quantile_wide

RUN = "run_name"
CLUSTER = "cluster"
NOISE = -1


def _run_share(df: DataFrame, keys: list[str], count_col: str = "n_rows") -> Column:
    """``count_col`` divided by the total of its run (a window over a small table)."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Rows per run and cluster with their share of the run."""
    sizes = labelled.groupBy(RUN, CLUSTER).agg(F.count(F.lit(1)).alias("n_rows"))
    return sizes.select(RUN, CLUSTER, "n_rows", _run_share(sizes, [RUN]).alias("share"))


def segment_labels(labelled: DataFrame) -> DataFrame:
    """Readable labels ``CL-01``, ``CL-02``... (``NOISE`` for -1) with size and share."""
    sizes = cluster_sizes(labelled)
    label = F.when(F.col(CLUSTER) == NOISE, F.lit("NOISE")).otherwise(
        F.format_string("CL-%02d", F.col(CLUSTER) + 1)
    )
    return sizes.select(RUN, CLUSTER, label.alias("label"), "n_rows", "share")


def segment_profile(labelled: DataFrame, features: list[str], flags: list[str], flag_share: float = 0.3) -> DataFrame:
    """Size, share, mean, median, sample std per feature and the count of common flags.

    ``n_flags_over_30`` counts flags whose mean over the cluster's non-null
    values exceeds ``flag_share``.
    """
    keys = [RUN, CLUSTER]
    base = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(F.col(f).cast("double")).alias(f"_m_{f}") for f in flags],
    )
    n_flags = sum(
        (F.when(F.col(f"_m_{f}") > F.lit(flag_share), F.lit(1)).otherwise(F.lit(0)) for f in flags), F.lit(0)
    )
    base = base.select(*keys, "n_rows", _run_share(base, [RUN]).alias("share"), n_flags.cast("int").alias("n_flags_over_30"))
    stats = (
        labelled.select(*keys, *[F.col(f).cast("double").alias(f) for f in features])
        .unpivot(keys, features, "column_name", "value")
        .groupBy(*keys, "column_name")
        .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    )
    medians = quantile_wide(labelled, features, {"median": 0.5}, keys).select(*keys, "column_name", "median")
    names = labelled.sparkSession.createDataFrame([(f,) for f in features], "column_name string")
    grid = base.crossJoin(F.broadcast(names))
    out = grid.join(stats, on=[*keys, "column_name"], how="left").join(medians, on=[*keys, "column_name"], how="left")
    return out.select(*keys, "column_name", "n_rows", "share", "mean", "median", "std", "n_flags_over_30")


def top_values(df: DataFrame, keys: list[str], value_col: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values per key, ties by value: ``(keys, rank, value, count)``."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*keys).orderBy(F.col("count").desc(), F.col(value_col).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*keys, F.col("rank").cast("int").alias("rank"), F.col(value_col).alias("value"), "count")
    )


def noise_vs_core(labelled: DataFrame, run_name: str, category: str, k: int = 5) -> DataFrame:
    """Density-noise rows against clustered rows of one run, with the top categories."""
    run = labelled.where(F.col(RUN) == F.lit(run_name)).withColumn(
        "grp", F.when(F.col(CLUSTER) == NOISE, F.lit("noise")).otherwise(F.lit("core"))
    )
    stats = run.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("revenues").alias("mean_revenues"),
        F.avg("customer_loyalty_index").alias("mean_loyalty"),
    )
    stats = stats.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy()))
    tops = top_values(run, ["grp"], category, k).groupBy("grp").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "value"))), lambda s: s["value"]), "; ").alias(
            "top_industries"
        )
    )
    return stats.join(tops, "grp", "left").select("grp", "n_rows", "share", "mean_revenues", "mean_loyalty", "top_industries")


def binned_crosstab(labelled: DataFrame, value_col: str, bins: int = 10) -> DataFrame:
    """Percent of each cluster's rows in equal right-closed bins from 0 to the maximum.

    Bin 1 also holds 0.  The maximum is one global aggregate joined back as a
    one-row table.
    """
    keys = [RUN, CLUSTER]
    rows = labelled.where(F.col(value_col).isNotNull() & (F.col(value_col) >= 0))
    top = rows.agg(F.max(value_col).alias("_max"))
    width = F.col("_max") / F.lit(bins)
    b = F.when(F.col("_max") <= 0, F.lit(1)).otherwise(
        F.least(F.greatest(F.ceil(F.col(value_col) / width), F.lit(1)), F.lit(bins))
    ).cast("int")
    binned = rows.crossJoin(F.broadcast(top)).withColumn("bin", b)
    counts = binned.groupBy(*keys, "bin", "_max").agg(F.count(F.lit(1)).alias("n_rows"))
    pct = F.lit(100.0) * F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*keys))
    lower = (F.col("bin") - 1) * F.col("_max") / F.lit(bins)
    upper = F.col("bin") * F.col("_max") / F.lit(bins)
    return counts.select(*keys, "bin", lower.alias("lower"), upper.alias("upper"), "n_rows", pct.alias("pct"))


def risk_bands(labelled: DataFrame, score_col: str, high: float = 0.7, low: float = 0.3) -> DataFrame:
    """Percent of high, medium and low scores per cluster and the score statistics."""
    s = F.col(score_col)
    band = F.when(s > high, "high").when(s >= low, "medium").otherwise("low")

    def pct(name: str) -> Column:
        return F.lit(100.0) * F.count_if(band == name) / F.count(F.lit(1))

    return labelled.groupBy(RUN, CLUSTER).agg(
        pct("high").alias("pct_high"),
        pct("medium").alias("pct_medium"),
        pct("low").alias("pct_low"),
        F.avg(s).alias("mean"),
        F.stddev_samp(s).alias("std"),
        F.min(s).alias("min"),
        F.max(s).alias("max"),
    )


def top_values_per_segment(labelled: DataFrame, cols: list[str], k: int = 3) -> DataFrame:
    """The ``k`` most frequent values of each column per cluster, with their share."""
    keys = [RUN, CLUSTER]
    sizes = labelled.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    parts = None
    for c in cols:
        t = top_values(labelled, keys, c, k).withColumn("column_name", F.lit(c))
        parts = t if parts is None else parts.unionByName(t)
    out = parts.join(sizes, on=keys, how="inner")
    return out.select(*keys, "column_name", "rank", "value", "count", (F.col("count") / F.col("_n")).alias("share"))


def top_rows_per_segment(labelled: DataFrame, metric: str, id_col: str, extra: list[str], k: int = 5) -> DataFrame:
    """The ``k`` rows of highest ``metric`` per cluster, ties by id."""
    w = Window.partitionBy(RUN, CLUSTER).orderBy(F.col(metric).desc(), F.col(id_col).asc())
    return (
        labelled.where(F.col(metric).isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(RUN, CLUSTER, F.col("rank").cast("int").alias("rank"), id_col, *extra, metric)
    )


def category_spread(labelled: DataFrame, category: str, k: int = 5) -> DataFrame:
    """How the ``k`` largest categories of each run divide among its clusters."""
    top = top_values(labelled, [RUN], category, k).select(RUN, F.col("value").alias(category))
    rows = labelled.join(F.broadcast(top), on=[RUN, category], how="left_semi")
    counts = rows.groupBy(RUN, category, CLUSTER).agg(F.count(F.lit(1)).alias("n_rows"))
    pct = F.lit(100.0) * F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(RUN, category))
    return counts.select(RUN, category, CLUSTER, "n_rows", pct.alias("pct"))


def extreme_rows(df: DataFrame, score_col: str, id_col: str, extra: list[str], k: int = 10) -> DataFrame:
    """The ``k`` highest and ``k`` lowest rows by a score (nulls excluded), ties by id."""
    scored = df.where(F.col(score_col).isNotNull())
    cols = [id_col, *extra, F.col(score_col).alias("score")]
    top = scored.orderBy(F.col(score_col).desc(), F.col(id_col)).limit(k).select(*cols)
    bottom = scored.orderBy(F.col(score_col).asc(), F.col(id_col)).limit(k).select(*cols)
    wt = Window.orderBy(F.col("score").desc(), F.col(id_col))
    wb = Window.orderBy(F.col("score").asc(), F.col(id_col))
    return top.select(F.lit("top").alias("end"), F.row_number().over(wt).cast("int").alias("rank"), id_col, *extra, "score").unionByName(
        bottom.select(F.lit("bottom").alias("end"), F.row_number().over(wb).cast("int").alias("rank"), id_col, *extra, "score")
    )
