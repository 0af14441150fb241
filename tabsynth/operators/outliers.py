"""Extreme-value detection by interquartile ranges, per column and per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsynth.functions.quantiles import long_values, quantile_wide


def quartile_bounds(df: DataFrame, cols: list[str], t: float) -> DataFrame:
    """Per column: q1, median, q3, iqr and the bounds q1 - t iqr and q3 + t iqr."""
    q = quantile_wide(df, cols, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    return q.withColumns(
        {"lower": F.col("q1") - F.lit(float(t)) * F.col("iqr"), "upper": F.col("q3") + F.lit(float(t)) * F.col("iqr")}
    )


def iqr_outliers(df: DataFrame, cols: list[str], t: float = 10.0) -> DataFrame:
    """Columns with values strictly beyond t IQRs: count, bounds, iqr, max and median."""
    bounds = quartile_bounds(df, cols, t)
    long = long_values(df, cols)
    flagged = long.join(F.broadcast(bounds), "column_name").groupBy("column_name").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("n_outliers"),
        F.max("value").alias("max_value"),
    )
    out = bounds.join(flagged, "column_name").where(F.col("n_outliers") > 0)
    return out.select("column_name", F.col("n_outliers").cast("long"), "lower", "upper", "iqr", "max_value", "median")


def outlier_groups(
    df: DataFrame, cols: list[str], id_col: str, group_col: str, t: float = 10.0, min_features: int = 2, top: int = 10
) -> DataFrame:
    """Groups with outliers in at least ``min_features`` columns, the ``top`` with the most.

    ``first_value`` is the value of the group's row with the smallest id;
    ``severity`` measures it against the upper bound, ``worst_severity``
    the group's most extreme outlier.  Both are null when the IQR is 0.
    """
    bounds = quartile_bounds(df, cols, t)
    long = df.select(id_col, group_col, *[F.col(c).cast("double") for c in cols]).unpivot(
        [id_col, group_col], cols, "column_name", "value"
    )
    with_b = long.where(F.col(group_col).isNotNull()).join(F.broadcast(bounds.select("column_name", "upper", "lower", "iqr")), "column_name")
    is_out = F.col("value").isNotNull() & ((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
    sev = F.when(F.col("iqr") != 0, (F.col("value") - F.col("upper")) / F.col("iqr"))
    per = with_b.groupBy(group_col, "column_name").agg(
        F.bool_or(is_out).alias("_flag"),
        F.min_by("value", id_col).alias("first_value"),
        F.max(F.when(is_out, sev)).alias("worst_severity"),
        F.first("upper").alias("upper"),
        F.first("iqr").alias("iqr"),
    ).where("_flag")
    counts = per.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_features")).where(F.col("n_features") >= min_features)
    keep = counts.orderBy(F.desc("n_features"), F.asc(group_col)).limit(top)
    out = per.join(keep, group_col)
    severity = F.when((F.col("iqr") != 0) & F.col("first_value").isNotNull(), (F.col("first_value") - F.col("upper")) / F.col("iqr"))
    return out.select(
        group_col, "column_name", F.col("n_features").cast("int"), "first_value", severity.alias("severity"),
        F.when(F.col("iqr") != 0, F.col("worst_severity")).alias("worst_severity"),
    )


def box_stats(df: DataFrame, cols: list[str], whisker: float = 1.5, threshold: float = 10.0) -> DataFrame:
    """Quartiles, whiskers at ``whisker`` IQRs, the outlier threshold and the count beyond the whiskers."""
    bounds = quartile_bounds(df, cols, whisker)
    long = long_values(df, cols).join(F.broadcast(bounds), "column_name")
    inside = (F.col("value") >= F.col("lower")) & (F.col("value") <= F.col("upper"))
    agg = long.groupBy("column_name").agg(
        F.min(F.when(F.col("value") >= F.col("lower"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("upper"), F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).alias("n_beyond_whiskers"),
    )
    out = bounds.join(agg, "column_name")
    return out.select(
        "column_name", "q1", "median", "q3", "whisker_low", "whisker_high",
        (F.col("q3") + F.lit(float(threshold)) * F.col("iqr")).alias("threshold"),
        F.col("n_beyond_whiskers").cast("long"),
    )


def extreme_groups(df: DataFrame, cases: DataFrame, id_col: str, group_col: str, prob: float = 0.95) -> DataFrame:
    """Per case: groups whose name holds the pattern and own a row above the metric's p95.

    ``cases`` is a small parameter table ``(pattern, metric, min_cluster_size)``;
    it is joined to the groups by a broadcast substring match.
    """
    metrics = sorted({r["metric"] for r in cases.select("metric").distinct().collect()})
    p95 = quantile_wide(df, metrics, {"p95": prob}).select(F.col("column_name").alias("metric"), "p95")
    long = df.select(id_col, group_col, *[F.col(c).cast("double") for c in metrics]).unpivot(
        [id_col, group_col], metrics, "metric", "value"
    )
    per_group = long.groupBy(group_col, "metric").agg(
        F.max("value").alias("_max"), F.min_by("value", id_col).alias("first_value"), F.min(id_col).alias("first_brand_id")
    )
    c = cases.join(F.broadcast(p95), "metric")
    matched = per_group.join(
        F.broadcast(c),
        (per_group["metric"] == c["metric"]) & F.lower(per_group[group_col]).contains(F.lower(c["pattern"])),
    ).where(F.col("_max") > F.col("p95"))
    return matched.select(
        "pattern", group_col, F.col("first_brand_id").cast("long"), "first_value", "p95",
        F.col("min_cluster_size").cast("int").alias("expected_cluster_size"),
    )


def validate_outlier_clusters(df: DataFrame, cases: DataFrame, segments: DataFrame, id_col: str, group_col: str, mates: int = 10) -> DataFrame:
    """Cluster of each case's first matching row, its size and a pass/warn/fail status."""
    firsts = (
        df.select(id_col, group_col)
        .join(F.broadcast(cases), F.lower(F.col(group_col)).contains(F.lower(F.col("pattern"))))
        .groupBy("pattern").agg(F.min_by(F.struct(id_col, group_col), id_col).alias("_f"))
        .select("pattern", F.col(f"_f.{id_col}").alias(id_col), F.col(f"_f.{group_col}").alias("_group"))
    )
    labelled = df.select(id_col, group_col).join(segments, id_col)
    sizes = labelled.groupBy("run_name", "cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"),
    )
    base = cases.select("pattern", "min_cluster_size").join(firsts, "pattern", "left").join(
        segments.select(id_col, "run_name", "cluster"), id_col, "left"
    ).join(sizes, ["run_name", "cluster"], "left")
    # mates: the first few other company names of the same cluster
    cand = labelled.select("run_name", "cluster", F.col(group_col).alias("_mate")).where(F.col("_mate").isNotNull()).distinct()
    keyed = base.select("pattern", "run_name", "cluster", "_group").join(cand, ["run_name", "cluster"]).where(
        ~F.col("_mate").eqNullSafe(F.col("_group"))
    )
    w = Window.partitionBy("pattern").orderBy("_mate")
    top = keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= mates)
    mate_list = top.groupBy("pattern").agg(F.array_join(F.sort_array(F.collect_list("_mate")), "; ").alias("_mates"))
    out = base.join(mate_list, "pattern", "left")
    status = (
        F.when(F.col(id_col).isNull(), "no_match")
        .when(F.col("cluster").isNull(), "unlabeled")
        .when(F.col("cluster_size") == 1, "fail")
        .when(F.col("cluster_size") < F.col("min_cluster_size"), "warn")
        .otherwise("pass")
    )
    out = out.withColumn("status", status)
    return out.select(
        "pattern", F.col(id_col).cast("long"), "run_name", F.col("cluster").cast("int"), F.col("cluster_size").cast("long"), "status",
        F.when(F.col("status") == "pass", F.col("_mates")).alias("mates"),
    )
