"""Cleaning, imputation, encoding, splitting and sampling of the brand table.

Fitted values (medians, modes, means) are small per-column results: they are
computed by one distributed aggregate and applied as literals, so applying
them is a plain projection that stays inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsynth.functions import rng
from tabsynth.functions.quantiles import quantile_wide
from tabsynth.functions.ranking import numbered

UNKNOWN = "Unknown"
PLACEHOLDER_PREFIX = "sdv-id-"


def select_features(df: DataFrame, keep: list[str]) -> DataFrame:
    """Keep the listed columns that exist, in the given order."""
    return df.select(*[c for c in keep if c in df.columns])


def column_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count)."""
    if not cols:
        return {}
    rows = quantile_wide(df, cols, {"median": 0.5}).collect()
    found = {r["column_name"]: r["median"] for r in rows}
    return {c: found.get(c) for c in cols}


def fill_values(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls of each column with its value (a null value leaves it null)."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items() if v is not None}
    )


def impute_median(df: DataFrame, cols: list[str]) -> DataFrame:
    return fill_values(df, column_medians(df, cols))


def column_modes(df: DataFrame, cols: list[str], default: str = UNKNOWN) -> dict[str, str]:
    """Most frequent non-null value per column, the smallest on ties."""
    if not cols:
        return {}
    long = df.select(*[F.col(c).cast("string") for c in cols]).unpivot([], cols, "column_name", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(F.min(F.struct(-F.col("n"), F.col("value"))).alias("b"))
    found = {r["column_name"]: r["b"]["value"] for r in best.collect()}
    return {c: found.get(c, default) for c in cols}


def impute_mode(df: DataFrame, cols: list[str], default: str = UNKNOWN) -> DataFrame:
    return fill_values(df, column_modes(df, cols, default))


def name_rule_fill(df: DataFrame, cols: list[str], zero_words=("percent", "ratio", "index")) -> DataFrame:
    """Zero for columns whose name holds one of ``zero_words``, the median otherwise."""
    zero = [c for c in cols if any(w in c.lower() for w in zero_words)]
    rest = [c for c in cols if c not in zero]
    values = {c: 0.0 for c in zero}
    values.update(column_medians(df, rest))
    return fill_values(df, values)


def code_dictionary(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value, code)``: distinct values coded 0..K-1 in binary string order."""
    long = df.select(*[F.col(c).cast("string") for c in cols]).unpivot([], cols, "column_name", "value")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    places = numbered(distinct, [F.col("value")], by=("column_name",))
    return places.select("column_name", "value", (F.col("position") - 1).cast("int").alias("code"))


def encode(df: DataFrame, dictionary: DataFrame, cols: list[str], suffix: str = "_code") -> DataFrame:
    """Add ``<col><suffix>`` codes by joining each column to its dictionary slice.

    Each slice has one row per distinct value; it is broadcast when Spark's
    size estimate says it is small, otherwise the join shuffles.
    """
    out = df
    for c in cols:
        d = dictionary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}{suffix}")
        )
        out = out.join(d, out[c].cast("string") == d[f"_v_{c}"], "left").drop(f"_v_{c}")
    return out


def decode(codes: DataFrame, code_col: str, dictionary: DataFrame, column: str, out_col: str) -> DataFrame:
    """Clip a numeric code to [0, K-1], round half to even, and look up its label."""
    d = dictionary.where(F.col("column_name") == column).select(F.col("code").alias("_code"), F.col("value").alias(out_col))
    k = d.agg(F.max("_code").alias("_kmax"))
    x = F.col(code_col)
    kmax = k.first()["_kmax"]
    clipped = F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(0.0)), F.lit(float(kmax if kmax is not None else 0))))
    coded = codes.withColumn("_code", F.when(F.lit(kmax).isNotNull(), F.bround(clipped, 0).cast("int")))
    return coded.join(d, on="_code", how="left").drop("_code")


def stratified_split(
    df: DataFrame,
    id_col: str,
    group_col: str,
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add ``split``: 'train' or 'validation', proportional per group.

    Groups of one row stay in train.  Over the other N rows, validation gets
    ``ceil(test_size * N)`` rows: each group ``floor(test_size * c)``, and
    the remainder one each to the groups of largest fractional part, ties
    by a seeded hash.  Within a group the rows of smallest seeded hash go
    to validation.  Arithmetic is decimal, so 0.2 * 5 is exactly 1.
    """
    p = F.lit(Decimal(str(test_size))).cast("decimal(20,10)")
    sizes = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_c"))
    eligible = sizes.where(F.col("_c") >= 2)
    share = F.col("_c").cast("decimal(30,10)") * p
    eligible = eligible.withColumns({"_base": F.floor(share).cast("long"), "_frac": share - F.floor(share)})
    totals = eligible.agg(
        F.ceil(F.sum(F.col("_c").cast("decimal(30,10)")) * p).cast("long").alias("_target"),
        F.sum("_base").alias("_based"),
    )
    ranked = numbered(eligible, [F.desc("_frac"), rng.sort_key(seed, group_col), F.col(group_col)])
    t = totals.first()
    remainder = (t["_target"] or 0) - (t["_based"] or 0)
    quota = ranked.select(group_col, (F.col("_base") + F.when(F.col("position") <= remainder, 1).otherwise(0)).alias("_quota"))
    rows = numbered(df.select(id_col, group_col), [rng.sort_key(seed, id_col), F.col(id_col)], by=(group_col,))
    held_out = rows.join(quota, group_col).where(F.col("position") <= F.col("_quota")).select(id_col, F.lit("validation").alias("split"))
    return df.join(held_out, id_col, "left").select(*df.columns, F.coalesce("split", F.lit("train")).alias("split"))


def seeded_sample(df: DataFrame, n: int, seed: int = 42, key_col: str = "brand_id") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, each equally likely; a top-k by seeded hash."""
    return df.orderBy(rng.sort_key(seed, key_col), F.col(key_col)).limit(n)


def to_bool(df: DataFrame, cols: list[str]) -> DataFrame:
    """0/1 flags to booleans: non-zero is true, null stays null."""
    return df.withColumns({c: F.col(c) != 0 for c in cols})


def to_binary(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("int") for c in cols})


def placeholder_columns(df: DataFrame, prefix: str = PLACEHOLDER_PREFIX) -> DataFrame:
    """Per string column: whether any non-null value starts with ``prefix`` (all rows)."""
    strings = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    flags = df.agg(
        *[F.coalesce(F.bool_or(F.col(c).startswith(prefix)), F.lit(False)).alias(c) for c in strings]
    )
    stack = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("dropped")) for c in strings]))
    return flags.select(stack)


def drop_placeholder_columns(df: DataFrame, prefix: str = PLACEHOLDER_PREFIX) -> DataFrame:
    flagged = [r["column_name"] for r in placeholder_columns(df, prefix).where("dropped").collect()]
    return df.drop(*flagged)


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def binarize_by_mean(df: DataFrame, reference: DataFrame, cols: list[str]) -> DataFrame:
    """1 where the value is at least the reference mean, else 0 (nulls give 0)."""
    means = column_means(reference, cols)
    out = {}
    for c in cols:
        m = means[c]
        cond = (F.col(c) >= F.lit(m)) if m is not None else F.lit(False)
        out[c] = F.when(cond, F.lit(1)).otherwise(F.lit(0))
    return df.withColumns(out)


def composite_features(df: DataFrame) -> DataFrame:
    """Risk sum, market positioning and risk concentration per brand."""
    def z(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    risk = (
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), z("supply_chain_greenwashing_risk")))
        + z("deforestation_risk")
        + z("chemical_pollution_risk")
        + z("labor_exploitation_risk")
    )
    cap = F.col("market_cap_billion_usd")
    positioning = F.when(
        cap.isNotNull() & (cap > -1) & F.col("customer_loyalty_index").isNotNull() & F.col("positive_innovation_risk").isNotNull(),
        F.lit(0.5) * F.log1p(cap) + F.lit(0.3) * F.col("customer_loyalty_index") + F.lit(0.2) * F.col("positive_innovation_risk"),
    )
    parts = [F.col(c).cast("double") for c in ("deforestation_risk", "chemical_pollution_risk", "labor_exploitation_risk")]
    present = F.array_compact(F.array(*parts))
    concentration = F.when(
        F.size(present) > 0,
        F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x) / F.size(present),
    )
    return df.withColumns(
        {
            "environmental_risk_score": risk,
            "market_positioning": positioning,
            "env_risk_concentration": concentration,
        }
    )
