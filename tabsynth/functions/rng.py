"""Counter-based random numbers as column expressions.

A value is a hash of ``(seed, stream, key columns)``, so it depends only on
the row's key, never on partitioning, task retries or executor loss.  That
keeps sampling jobs reproducible and lets a lost task be recomputed with the
same draws, which Spark's ``rand`` and ``randn`` do not promise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, stream: str | int, *keys) -> Column:
    """Uniform in the open interval (0, 1) from a 64-bit hash."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(str(stream)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def normal(seed: int, stream: str | int, *keys) -> Column:
    """Standard normal by Box-Muller from two independent uniforms."""
    u1 = uniform(seed, f"{stream}:a", *keys)
    u2 = uniform(seed, f"{stream}:b", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def sort_key(seed: int, *keys) -> Column:
    """A reproducible random ordering key."""
    return F.xxhash64(F.lit(int(seed)), F.lit("order"), *[F.col(k) if isinstance(k, str) else k for k in keys])
