"""Exact running totals over a sorted column, without a single-task window.

A window ordered by value and partitioned only by a feature puts the whole
feature in one task.  Here each value gets a monotone bucket computed from
the value itself (its sign, binary exponent and leading mantissa bits, so
about 256 buckets per power of two).  The running sum is taken inside each
``(key, bucket)`` window, and each bucket's offset (the sum of all earlier
buckets, from the small table of non-empty buckets) is added back.  The
result is exact and the whole computation is one plan: no sketch pass and
no collect.  Ties must be collapsed first (one row per key and value), so a
value repeated a billion times is a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MANTISSA_BITS = 8
_EXP_SHIFT = 1100


def value_bucket(x: Column, mantissa_bits: int = MANTISSA_BITS) -> Column:
    """A long that never decreases as ``x`` increases (``x`` a non-NaN double)."""
    a = F.abs(x)
    e0 = F.floor(F.log2(a))
    scaled = a / F.pow(F.lit(2.0), e0)
    e = F.when(scaled >= 2.0, e0 + 1).when(scaled < 1.0, e0 - 1).otherwise(e0)
    frac = a / F.pow(F.lit(2.0), e) - F.lit(1.0)
    top = F.lit(float(2**mantissa_bits))
    m = F.least(F.greatest(F.floor(frac * top), F.lit(0)), F.lit(2**mantissa_bits - 1))
    mag = (F.least(F.greatest(e, F.lit(-_EXP_SHIFT)), F.lit(_EXP_SHIFT)) + F.lit(_EXP_SHIFT)) * F.lit(2**mantissa_bits) + m + F.lit(1)
    return F.when(x > 0, mag).when(x < 0, -mag).otherwise(F.lit(0)).cast("long")


def bucket_offsets(df: DataFrame, keys: list[str], value_col: str, sum_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with ``bucket``, small table ``(keys, bucket, _t_<c>, _o_<c>)`` of bucket totals and offsets)."""
    with_bucket = df.withColumn("bucket", value_bucket(F.col(value_col)))
    totals = with_bucket.groupBy(*keys, "bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumns({f"_o_{c}": F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)) for c in sum_cols})
    return with_bucket, offsets


def running_totals(df: DataFrame, keys: list[str], value_col: str, sum_cols: list[str], offsets=None) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same key with value <= this row's.

    ``df`` must hold one row per key and distinct value (pre-aggregate first).
    Also adds ``bucket`` and ``prev_<c>`` (the sum over strictly smaller values).
    """
    with_bucket, offs = offsets if offsets is not None else bucket_offsets(df, keys, value_col, sum_cols)
    w_run = Window.partitionBy(*keys, "bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    offs = offs.select(*keys, "bucket", *[f"_o_{c}" for c in sum_cols])
    out = with_bucket.join(offs, on=[*keys, "bucket"], how="inner")
    out = out.withColumns({f"cum_{c}": F.col(f"_o_{c}") + F.sum(c).over(w_run) for c in sum_cols})
    out = out.withColumns({f"prev_{c}": F.col(f"cum_{c}") - F.col(c) for c in sum_cols})
    return out.drop(*[f"_o_{c}" for c in sum_cols])
