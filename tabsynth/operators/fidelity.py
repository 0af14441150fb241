"""Fidelity of synthetic rows against real rows, one tidy table per metric.

Inputs are a ``real`` DataFrame and a ``synth`` DataFrame with a ``member``
column (one generator per value).  Every metric is a distributed aggregate
over the rows; the per-member result tables are small.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsynth.functions.quantiles import quantiles
from tabsynth.functions.running import running_totals

KS_ALPHA = 0.05
KS_TERMS = 30


def member_names(synth: DataFrame, member_col: str = "member") -> list[str]:
    """Distinct members of the sampled rows (a handful of generators)."""
    return sorted(r[0] for r in synth.select(member_col).distinct().collect() if r[0] is not None)


def _long(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    casted = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot(keys, cols, "column_name", "value").where(F.col("value").isNotNull())


def ks_pvalue(d, n, m):
    """Asymptotic two-sample KS p-value as a column expression."""
    z = d * F.sqrt(n * m / (n + m))
    series = sum(
        (F.lit(float((-1) ** (k - 1))) * F.exp(F.lit(-2.0 * k * k) * z * z) for k in range(1, KS_TERMS + 1)),
        F.lit(0.0),
    )
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * series))
    return F.when(z < 0.2, F.lit(1.0)).otherwise(p)


def ks_test(real: DataFrame, synth: DataFrame, cols: list[str], members: list[str] | None = None) -> DataFrame:
    """Two-sample KS statistic and asymptotic p-value per member and column.

    Between two sampled values only the real CDF moves, and in one direction.  So the largest
    gap D lies right before or at a sampled value, and the real values are
    counted and summed up once for all members.
    """
    members = members if members is not None else member_names(synth)
    sampled = _long(synth.where(F.col("member").isin(members)), cols, ["member"]).groupBy("member", "column_name", "value").agg(F.count(F.lit(1)).alias("cnt_s"))
    side = lambda df, n: df.select("column_name", "value", F.lit(n).alias("cnt_r"), F.lit(1 - n).alias("asked"))
    values = side(_long(real, cols, []), 1).union(side(sampled, 0)).groupBy("column_name", "value").agg(
        F.sum("cnt_r").alias("cnt_r"), F.max("asked").alias("asked")
    )
    reached = running_totals(values, ["column_name"], "value", ["cnt_r"]).where("asked = 1").select("column_name", "value", "cum_cnt_r", "prev_cnt_r")
    ranked = running_totals(sampled, ["member", "column_name"], "value", ["cnt_s"]).join(reached, ["column_name", "value"])
    n_real = values.groupBy("column_name").agg(F.sum("cnt_r").alias("n_real")).where("n_real > 0")
    n_synth = sampled.groupBy("member", "column_name").agg(F.sum("cnt_s").alias("n_synth"))
    sizes = n_synth.join(F.broadcast(n_real), "column_name")
    gap = lambda at: F.abs(F.col(f"{at}_cnt_r") / F.col("n_real") - F.col(f"{at}_cnt_s") / F.col("n_synth"))
    stats = ranked.join(F.broadcast(sizes), ["member", "column_name"]).groupBy("member", "column_name").agg(
        F.max("n_real").alias("n_real"), F.max("n_synth").alias("n_synth"), F.max(F.greatest(gap("prev"), gap("cum"))).alias("d")
    )
    p = ks_pvalue(F.col("d"), F.col("n_real").cast("double"), F.col("n_synth").cast("double"))
    return stats.select(
        "member",
        "column_name",
        F.col("n_real").cast("long"),
        F.col("n_synth").cast("long"),
        "d",
        p.alias("p_value"),
    ).withColumn("passes", F.col("p_value") > KS_ALPHA)


def ks_summary(ks: DataFrame, k: int = 4) -> DataFrame:
    """Pass count and rate, mean D and p, and the k best and worst columns per member."""
    best_w = Window.partitionBy("member").orderBy(F.asc("d"), F.asc("column_name"))
    worst_w = Window.partitionBy("member").orderBy(F.desc("d"), F.asc("column_name"))
    ranked = ks.withColumns({"_b": F.row_number().over(best_w), "_w": F.row_number().over(worst_w)})
    def joined(rank_col):
        picked = F.sort_array(F.collect_list(F.when(F.col(rank_col) <= k, F.struct(F.col(rank_col), F.col("column_name")))))
        return F.array_join(F.transform(picked, lambda s: s["column_name"]), ", ")
    return ranked.groupBy("member").agg(
        F.count(F.lit(1)).cast("int").alias("n_features"),
        F.count_if("passes").cast("int").alias("pass_count"),
        (F.count_if("passes") / F.count(F.lit(1))).alias("pass_rate"),
        F.avg("d").alias("mean_d"),
        F.avg("p_value").alias("mean_p"),
        joined("_b").alias("best_features"),
        joined("_w").alias("worst_features"),
    )


def corr_matrix(df: DataFrame, cols: list[str], side_col: str) -> DataFrame:
    """Pearson matrix per side on pairwise-complete rows; null if undefined.

    One grouped aggregate computes every pair: for pair (a, b) each column is
    masked to the rows where both are present, so counts, covariance and
    deviations all refer to the same rows.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            am = F.when(both, F.col(a).cast("double"))
            bm = F.when(both, F.col(b).cast("double"))
            tag = f"{i}_{j}"
            aggs += [
                F.count_if(both).alias(f"n_{tag}"),
                F.covar_samp(am, bm).alias(f"c_{tag}"),
                F.stddev_samp(am).alias(f"sa_{tag}"),
                F.stddev_samp(bm).alias(f"sb_{tag}"),
            ]
            pairs.append((a, b, tag))
    stats = df.groupBy(side_col).agg(*aggs)
    cells = []
    for a, b, tag in pairs:
        ok = (F.col(f"n_{tag}") >= 2) & (F.col(f"sa_{tag}") > 0) & (F.col(f"sb_{tag}") > 0)
        r = F.when(ok, F.col(f"c_{tag}") / (F.col(f"sa_{tag}") * F.col(f"sb_{tag}")))
        cells.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), r.alias("corr")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("feature_a"), F.lit(a).alias("feature_b"), r.alias("corr")))
    return stats.select(F.col(side_col).alias("side"), F.inline(F.array(*cells)))


def sides_corr(real: DataFrame, synth: DataFrame, cols: list[str]) -> DataFrame:
    """Correlation matrices of 'real' and of each member, in one aggregate."""
    tagged = real.select(F.lit("real").alias("side"), *cols).unionByName(synth.select(F.col("member").alias("side"), *cols))
    return corr_matrix(tagged, cols, "side")


def corr_diff(corr: DataFrame) -> DataFrame:
    """Mean of per-row mean |diff|, max |diff|, MSE over defined cells, RMSE over all cells."""
    real = corr.where(F.col("side") == "real").select("feature_a", "feature_b", F.col("corr").alias("_r"))
    mem = corr.where(F.col("side") != "real").select(F.col("side").alias("member"), "feature_a", "feature_b", "corr")
    cells = mem.join(F.broadcast(real), ["feature_a", "feature_b"], "left").withColumn("diff", F.col("corr") - F.col("_r"))
    rows = cells.groupBy("member", "feature_a").agg(F.avg(F.abs("diff")).alias("_row_mean"))
    row_means = rows.groupBy("member").agg(F.avg("_row_mean").alias("mean_abs_diff"))
    rest = cells.groupBy("member").agg(
        F.max(F.abs("diff")).alias("max_abs_diff"),
        F.avg(F.col("diff") * F.col("diff")).alias("mse"),
        F.when(F.count_if(F.col("diff").isNull()) == 0, F.sqrt(F.avg(F.col("diff") * F.col("diff")))).alias("rmse"),
    )
    return row_means.join(rest, "member").select("member", "mean_abs_diff", "max_abs_diff", "mse", "rmse")


def corr_mse_zero_filled(corr: DataFrame, n_cols: int) -> DataFrame:
    """Tuning form: undefined cells set to 0 in both matrices, mean over all cells; 1 below 2 columns."""
    real = corr.where(F.col("side") == "real").select("feature_a", "feature_b", F.coalesce("corr", F.lit(0.0)).alias("_r"))
    mem = corr.where(F.col("side") != "real").select(
        F.col("side").alias("member"), "feature_a", "feature_b", F.coalesce("corr", F.lit(0.0)).alias("_s")
    )
    d = F.col("_s") - F.col("_r")
    out = mem.join(F.broadcast(real), ["feature_a", "feature_b"]).groupBy("member").agg(F.avg(d * d).alias("corr_mse"))
    if n_cols < 2:
        out = out.withColumn("corr_mse", F.lit(1.0))
    return out


def moments(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """Count, mean, sample std, min and max per key and column."""
    return _long(df, cols, keys).groupBy(*keys, "column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def moment_compare(real: DataFrame, synth: DataFrame, cols: list[str]) -> DataFrame:
    r = moments(real, cols, []).select(
        "column_name", *[F.col(c).alias(f"real_{c}") for c in ("mean", "std", "min", "max")]
    )
    s = moments(synth, cols, ["member"]).select(
        "member", "column_name", *[F.col(c).alias(f"synth_{c}") for c in ("mean", "std", "min", "max")]
    )
    out = s.join(F.broadcast(r), "column_name")
    gap = F.abs(F.col("synth_mean") - F.col("real_mean"))
    gap_pct = F.lit(100.0) * gap / (F.abs(F.col("real_mean")) + F.lit(1e-10))
    std_pct = F.lit(100.0) * F.abs(F.col("synth_std") - F.col("real_std")) / (F.abs(F.col("real_std")) + F.lit(1e-10))
    out = out.withColumns({"mean_gap": gap, "mean_gap_pct": gap_pct, "std_gap_pct": std_pct})
    band = F.when(F.col("mean_gap_pct") < 20, "good").when(F.col("mean_gap_pct") < 50, "fair").otherwise("poor")
    return out.select(
        "member", "column_name", "real_mean", "synth_mean", "real_std", "synth_std", "real_min", "real_max",
        "synth_min", "synth_max", "mean_gap", "mean_gap_pct", "std_gap_pct", band.alias("band"),
    )


def binary_rates(real: DataFrame, synth: DataFrame, flags: list[str]) -> DataFrame:
    r = _long(real, flags, []).groupBy("column_name").agg((F.lit(100.0) * F.avg("value")).alias("real_pct"))
    s = _long(synth, flags, ["member"]).groupBy("member", "column_name").agg((F.lit(100.0) * F.avg("value")).alias("synth_pct"))
    out = s.join(F.broadcast(r), "column_name", "left")
    return out.select("member", "column_name", "real_pct", "synth_pct", F.abs(F.col("synth_pct") - F.col("real_pct")).alias("gap_points"))


def tagged_sides(real: DataFrame, synth: DataFrame, cols: list[str]) -> DataFrame:
    return real.select(F.lit("real").alias("side"), *cols).unionByName(synth.select(F.col("member").alias("side"), *cols))


def histogram(sides: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width density histograms per side and column over the side's own range.

    Bins follow the usual convention: closed on the left, the last also on the
    right; a constant column spans value - 0.5 to value + 0.5.
    """
    long = _long(sides, cols, ["side"])
    rng = long.groupBy("side", "column_name").agg(F.count("value").alias("n"), F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    rng = rng.withColumns(
        {
            "_lo": F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")),
            "_hi": F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")),
        }
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    def edge(i):
        return F.when(i >= bins, F.col("_hi")).otherwise(F.col("_lo") + i.cast("double") * F.col("_step"))

    idx0 = F.least(F.lit(bins - 1), F.floor((F.col("value") - F.col("_lo")) * F.lit(float(bins)) / (F.col("_hi") - F.col("_lo"))).cast("int"))
    v = long.join(F.broadcast(rng), ["side", "column_name"]).withColumn("_i", idx0)
    v = v.withColumn("_i", F.when(F.col("value") < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i")))
    v = v.withColumn(
        "_i",
        F.when((F.col("value") >= edge(F.col("_i") + 1)) & (F.col("_i") != bins - 1), F.col("_i") + 1).otherwise(F.col("_i")),
    )
    counts = v.groupBy("side", "column_name", "_i").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts.withColumnRenamed("_i", "bin"), ["side", "column_name", "bin"], "left")
    out = out.withColumns(
        {
            "count": F.coalesce(F.col("count"), F.lit(0)).cast("long"),
            "lower": edge(F.col("bin")),
            "upper": edge(F.col("bin") + 1),
        }
    )
    return out.select(
        "side", "column_name", F.col("bin").cast("int"), "lower", "upper", "count",
        (F.col("count") / (F.col("n") * F.col("_step"))).alias("density"),
    )


def kde(sides: DataFrame, cols: list[str], points: int = 1000) -> DataFrame:
    """Gaussian kernel density on a fixed grid per side and column (Scott's bandwidth).

    Values are counted per distinct value; each task adds its values'
    kernels onto the small grid with NumPy, and the partial grids are summed
    by a grouped aggregate.  Work is linear in the rows times the grid.
    """
    long = _long(sides, cols, ["side"])
    stats = long.groupBy("side", "column_name").agg(
        F.count("value").alias("n"), F.stddev_samp("value").alias("s"), F.min("value").alias("mn"), F.max("value").alias("mx")
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumns(
        {
            "h": F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)),
            "x0": F.col("mn") - F.lit(0.5) * (F.col("mx") - F.col("mn")),
            "x1": F.col("mx") + F.lit(0.5) * (F.col("mx") - F.col("mn")),
        }
    )
    params = {(r["side"], r["column_name"]): (r["n"], r["h"], r["x0"], r["x1"]) for r in stats.collect()}
    counts = long.groupBy("side", "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    schema = T.StructType(
        [
            T.StructField("side", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("point", T.IntegerType()),
            T.StructField("partial", T.DoubleType()),
        ]
    )

    def add_kernels(batches):
        acc: dict = {}
        for pdf in batches:
            for (side, col), g in pdf.groupby(["side", "column_name"], sort=False):
                p = params.get((side, col))
                if p is None:
                    continue
                n, h, x0, x1 = p
                grid = np.linspace(x0, x1, points)
                vals = g["value"].to_numpy()
                w = g["cnt"].to_numpy().astype(float)
                total = acc.setdefault((side, col), np.zeros(points))
                for start in range(0, len(vals), 2048):
                    u = (grid[None, :] - vals[start:start + 2048, None]) / h
                    total += (w[start:start + 2048, None] * np.exp(-0.5 * u * u)).sum(axis=0)
        for (side, col), total in acc.items():
            yield pd.DataFrame({"side": side, "column_name": col, "point": np.arange(points, dtype=np.int32), "partial": total})

    partial = counts.mapInPandas(add_kernels, schema)
    summed = partial.groupBy("side", "column_name", "point").agg(F.sum("partial").alias("_k"))
    out = summed.join(F.broadcast(stats), ["side", "column_name"])
    step = (F.col("x1") - F.col("x0")) / F.lit(float(points - 1))
    x = F.when(F.col("point") == points - 1, F.col("x1")).otherwise(F.col("x0") + F.col("point").cast("double") * step)
    density = F.col("_k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi)))
    return out.select("side", "column_name", "point", x.alias("x"), density.alias("density"))


def qq_table(real: DataFrame, synth: DataFrame, cols: list[str], max_steps: int = 100) -> DataFrame:
    """Paired quantiles at k = min(n, m, max_steps) even probabilities per member and column."""
    r_long = _long(real, cols, [])
    s_long = _long(synth, cols, ["member"])
    n_r = r_long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    n_s = s_long.groupBy("member", "column_name").agg(F.count(F.lit(1)).alias("m"))
    steps = n_s.join(F.broadcast(n_r), "column_name").withColumn("k", F.least(F.col("n"), F.col("m"), F.lit(max_steps)))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(0), (F.col("k") - 1).cast("int"))))
    prob = F.when(F.col("k") == 1, F.lit(0.0)).otherwise(F.col("step") / (F.col("k") - 1))
    steps = steps.withColumn("prob", prob).select("member", "column_name", "step", "prob")
    real_probs = steps.select("column_name", "prob").distinct()
    rq = quantiles(r_long, ["column_name"], real_probs).select("column_name", "prob", F.col("q").alias("real_q"))
    sq = quantiles(s_long, ["member", "column_name"], steps.select("member", "column_name", "prob")).select(
        "member", "column_name", "prob", F.col("q").alias("synth_q")
    )
    out = steps.join(rq, ["column_name", "prob"]).join(sq, ["member", "column_name", "prob"])
    return out.select("member", "column_name", F.col("step").cast("int"), "prob", "real_q", "synth_q")


def scorecard(ks: DataFrame, cdiff: DataFrame, moments_cmp: DataFrame) -> DataFrame:
    """Five 0-100 scores, the weighted overall score and a letter grade per member."""
    k = ks.groupBy("member").agg(F.avg("d").alias("_ks"), F.avg(F.col("passes").cast("double")).alias("_pass"))
    m = moments_cmp.groupBy("member").agg(F.avg("mean_gap_pct").alias("_mg"), F.avg("std_gap_pct").alias("_sg"))
    c = cdiff.select("member", F.col("mean_abs_diff").alias("_cd"))
    out = k.join(m, "member", "left").join(c, "member", "left")
    def floor0(e):
        return F.greatest(F.lit(0.0), e)

    out = out.select(
        "member",
        floor0(F.lit(100.0) - F.lit(200.0) * F.col("_ks")).alias("distribution"),
        floor0(F.lit(100.0) - F.lit(200.0) * F.col("_cd")).alias("correlation"),
        floor0(F.lit(100.0) - F.col("_mg")).alias("mean"),
        floor0(F.lit(100.0) - F.col("_sg")).alias("variance"),
        floor0(F.lit(100.0) * F.col("_pass")).alias("ks_pass"),
    )
    overall = (
        F.lit(0.3) * F.col("distribution") + F.lit(0.2) * F.col("correlation") + F.lit(0.2) * F.col("mean")
        + F.lit(0.2) * F.col("variance") + F.lit(0.1) * F.col("ks_pass")
    )
    out = out.withColumn("overall", overall)
    grade = F.when(F.col("overall") >= 70, "A").when(F.col("overall") >= 50, "B").when(F.col("overall") >= 30, "C").otherwise("D")
    verdict = F.when(F.col("overall") >= 70, "Excellent").when(F.col("overall") >= 50, "Good").when(F.col("overall") >= 30, "Fair").otherwise("Poor")
    return out.withColumns({"grade": grade, "verdict": verdict})


def _tvd_per_member(real_freq: DataFrame, synth_freq: DataFrame, keys: list[str]) -> DataFrame:
    """Total variation distance between frequency tables, per member and key.

    ``real_freq`` is ``(keys..., cell, p_r)``; ``synth_freq`` is
    ``(member, keys..., cell, p_s)``.  Real cells are repeated for each
    member through the member list of the synthetic side.
    """
    members = member_names(synth_freq)
    real_m = real_freq.withColumn("member", F.explode(F.array(*[F.lit(m) for m in members])))
    joined = real_m.join(synth_freq, ["member", *keys, "cell"], "full_outer")
    diff = F.abs(F.coalesce(F.col("p_r"), F.lit(0.0)) - F.coalesce(F.col("p_s"), F.lit(0.0)))
    return joined.groupBy("member", *keys).agg((F.lit(0.5) * F.sum(diff)).alias("tvd"))


def _freq(df: DataFrame, keys: list[str], cell_cols: list[str], by: list[str]) -> DataFrame:
    cell = F.to_json(F.array(*[F.col(c).cast("string") for c in cell_cols]))
    counts = df.groupBy(*by, *keys, cell.alias("cell")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by, *keys)
    return counts.withColumn("_p", F.col("_c") / F.sum("_c").over(w)).drop("_c")


def quality_report(
    real: DataFrame,
    synth: DataFrame,
    doubles: list[str],
    categoricals: list[str],
    ks: DataFrame | None = None,
    corr: DataFrame | None = None,
    bins: int = 10,
) -> DataFrame:
    """Column shapes and pair trends per member, and their mean.

    Shapes: 1 - KS D for doubles, 1 - TVD of value frequencies for
    categoricals (null is its own value).  Trends: 1 - |r_real - r_synth| / 2
    for two doubles, else 1 - TVD of joint frequencies with doubles cut into
    ``bins`` equal-width bins over the real range (outside values clipped).
    """
    ks = ks if ks is not None else ks_test(real, synth, doubles)
    corr = corr if corr is not None else sides_corr(real, synth, doubles)
    shapes_num = ks.select("member", "column_name", (F.lit(1.0) - F.col("d")).alias("score"))
    # categorical shapes
    cat_real = real.select(*[F.col(c).cast("string").alias(c) for c in categoricals]).unpivot([], categoricals, "column_name", "cell")
    cat_synth = synth.select("member", *[F.col(c).cast("string").alias(c) for c in categoricals]).unpivot(["member"], categoricals, "column_name", "cell")
    rf = _freq(cat_real.withColumn("cell", F.to_json(F.array("cell"))), ["column_name"], ["cell"], []).withColumnRenamed("_p", "p_r")
    sf = _freq(cat_synth.withColumn("cell", F.to_json(F.array("cell"))), ["column_name"], ["cell"], ["member"]).withColumnRenamed("_p", "p_s")
    shapes_cat = _tvd_per_member(rf, sf, ["column_name"]).select("member", "column_name", (F.lit(1.0) - F.col("tvd")).alias("score"))
    shapes = shapes_num.unionByName(shapes_cat)
    # pair trends: numeric pairs from the correlation matrices
    real_c = corr.where(F.col("side") == "real").select("feature_a", "feature_b", F.col("corr").alias("_r"))
    mem_c = corr.where(F.col("side") != "real").select(F.col("side").alias("member"), "feature_a", "feature_b", "corr")
    order = {c: i for i, c in enumerate(doubles)}
    upper_pairs = [(a, b) for a in doubles for b in doubles if order[a] < order[b]]
    pair_filter = F.lit(False)
    for a, b in upper_pairs:
        pair_filter = pair_filter | ((F.col("feature_a") == a) & (F.col("feature_b") == b))
    num_trends = (
        mem_c.where(pair_filter).join(F.broadcast(real_c), ["feature_a", "feature_b"])
        .where(F.col("corr").isNotNull() & F.col("_r").isNotNull())
        .select("member", F.concat_ws("|", "feature_a", "feature_b").alias("pair"),
                (F.lit(1.0) - F.abs(F.col("corr") - F.col("_r")) / F.lit(2.0)).alias("score"))
    )
    # mixed and categorical pairs: binned contingency tables
    rng = real.agg(*[F.min(c).alias(f"mn_{c}") for c in doubles], *[F.max(c).alias(f"mx_{c}") for c in doubles]).first()

    def binned(c):
        mn, mx = rng[f"mn_{c}"], rng[f"mx_{c}"]
        x = F.col(c).cast("double")
        if mn is None:
            return F.lit(None).cast("string")
        if mx == mn:
            return F.when(x.isNotNull(), F.lit("0"))
        b = F.floor((x - F.lit(mn)) * F.lit(float(bins)) / F.lit(mx - mn)).cast("int")
        return F.when(x.isNotNull(), F.least(F.lit(bins - 1), F.greatest(F.lit(0), b)).cast("string"))

    cols_all = doubles + categoricals
    mixed_pairs = [
        (a, b) for i, a in enumerate(cols_all) for b in cols_all[i + 1:] if not (a in doubles and b in doubles)
    ]
    def cells(df, keys):
        view = df.select(*keys, *[binned(c).alias(c) if c in doubles else F.col(c).cast("string").alias(c) for c in cols_all])
        structs = [
            F.struct(F.lit(f"{a}|{b}").alias("pair"), F.to_json(F.array(F.col(a), F.col(b))).alias("cell"))
            for a, b in mixed_pairs
        ]
        return view.select(*keys, F.inline(F.array(*structs)))

    if mixed_pairs:
        rc = _freq(cells(real, []), ["pair"], ["cell"], []).withColumnRenamed("_p", "p_r")
        sc = _freq(cells(synth, ["member"]), ["pair"], ["cell"], ["member"]).withColumnRenamed("_p", "p_s")
        mixed = _tvd_per_member(rc, sc, ["pair"]).select("member", "pair", (F.lit(1.0) - F.col("tvd")).alias("score"))
        trends = num_trends.unionByName(mixed)
    else:
        trends = num_trends
    s = shapes.groupBy("member").agg(F.avg("score").alias("column_shapes"))
    t = trends.groupBy("member").agg(F.avg("score").alias("pair_trends"))
    out = s.join(t, "member", "full_outer")
    return out.select("member", "column_shapes", "pair_trends", ((F.col("column_shapes") + F.col("pair_trends")) / 2).alias("score"))


def model_compare(real: DataFrame, candidates: DataFrame, cols: list[str], candidate_col: str = "member") -> DataFrame:
    """Mean KS D, pass rate, correlation MSE and mean relative error of means per candidate."""
    synth = candidates.withColumnRenamed(candidate_col, "member") if candidate_col != "member" else candidates
    names = member_names(synth)
    ks = ks_test(real, synth, cols, names)
    k = ks.groupBy("member").agg(F.avg("d").alias("mean_ks"), F.avg(F.col("passes").cast("double")).alias("pass_rate"))
    cd = corr_diff(sides_corr(real, synth, cols)).select("member", F.col("mse").alias("corr_mse"))
    mc = moment_compare(real, synth, cols)
    rel = mc.where(F.col("real_mean") != 0).groupBy("member").agg(
        F.avg(F.abs(F.col("synth_mean") - F.col("real_mean")) / F.abs(F.col("real_mean"))).alias("mean_rel_error")
    )
    spark = real.sparkSession
    base = spark.createDataFrame([(m,) for m in names], "member string")
    out = base.join(k, "member", "left").join(cd, "member", "left").join(rel, "member", "left")
    return out.select(
        F.col("member").alias("candidate"),
        F.coalesce("mean_ks", F.lit(1.0)).alias("mean_ks"),
        "pass_rate",
        "corr_mse",
        F.coalesce("mean_rel_error", F.lit(1.0)).alias("mean_rel_error"),
    )


def optimize_weights(compare: DataFrame, weights: DataFrame) -> DataFrame:
    """Weights proportional to 1 / (mean_ks + corr_mse + 0.01); members without rows get 0.

    ``weights`` is ``(member, weight)`` of the members to reweight; if none
    of them has sampled rows, the given weights come back unchanged.
    """
    raw = weights.join(
        compare.select(F.col("candidate").alias("member"), "mean_ks", "corr_mse"), "member", "left"
    ).withColumn(
        "_raw",
        F.when(F.col("mean_ks").isNotNull(), F.lit(1.0) / (F.col("mean_ks") + F.coalesce("corr_mse", F.lit(0.0)) + F.lit(0.01))).otherwise(F.lit(0.0)),
    )
    total = raw.agg(F.sum("_raw")).first()[0] or 0.0
    if total <= 0:
        return weights.select("member", "weight")
    return raw.select("member", (F.col("_raw") / F.lit(total)).alias("weight"))


def score_pass_corr(ks: DataFrame, cdiff: DataFrame) -> DataFrame:
    """0.6 KS pass rate + 0.4 (1 - min(mean |corr diff|, 1)); higher is better."""
    k = ks.groupBy("member").agg(F.avg(F.col("passes").cast("double")).alias("pass_rate"))
    out = k.join(cdiff.select("member", "mean_abs_diff"), "member", "left")
    mad = F.coalesce(F.col("mean_abs_diff"), F.lit(1.0))
    return out.select(
        "member", "pass_rate", "mean_abs_diff",
        (F.lit(0.6) * F.col("pass_rate") + F.lit(0.4) * (F.lit(1.0) - F.least(mad, F.lit(1.0)))).alias("score"),
    )


def score_fidelity_loss(real: DataFrame, synth: DataFrame, cols: list[str], members: list[str] | None = None) -> DataFrame:
    """0.40 mean KS D + 0.30 zero-filled corr MSE + 0.15 mean error + 0.15 std error; lower is better."""
    members = members if members is not None else member_names(synth)
    spark = real.sparkSession
    base = spark.createDataFrame([(m,) for m in members], "member string")
    ks = ks_test(real, synth, cols, members).groupBy("member").agg(F.avg("d").alias("ks_term"))
    cm = corr_mse_zero_filled(sides_corr(real, synth, cols), len(cols))
    mc = moment_compare(real, synth, cols)
    def rel_err(a, b):
        return F.avg(F.when(F.abs(F.col(b)) > 1e-10, F.least(F.lit(2.0), F.abs(F.col(a) - F.col(b)) / F.abs(F.col(b)))))
    errs = mc.groupBy("member").agg(
        rel_err("synth_mean", "real_mean").alias("mean_err"), rel_err("synth_std", "real_std").alias("std_err")
    )
    out = base.join(ks, "member", "left").join(cm, "member", "left").join(errs, "member", "left")
    out = out.select("member", *[F.coalesce(c, F.lit(1.0)).alias(c) for c in ("ks_term", "corr_mse", "mean_err", "std_err")])
    loss = F.lit(0.40) * F.col("ks_term") + F.lit(0.30) * F.col("corr_mse") + F.lit(0.15) * F.col("mean_err") + F.lit(0.15) * F.col("std_err")
    return out.withColumn("loss", loss)
