"""Standard normal CDF and its inverse as Spark column expressions.

Neither Spark SQL nor the oracle engine has ``erf``; these are the
published rational approximations, evaluated JVM-side inside whole-stage
codegen.  ``cdf`` uses the Chebyshev fit of ``erfc`` from Numerical Recipes
(relative error below 1.2e-7); ``inverse_cdf`` is Acklam's algorithm
(relative error below 1.2e-9).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the erfc Chebyshev fit (Numerical Recipes, erfcc).
_ERFC = [
    -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
    0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
]

# Acklam's inverse normal CDF coefficients.
_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549671010229416e00, 4.374664141464968e00, 2.938163982698783e00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]
_P_LOW = 0.02425


def _poly(x: Column, coefs: list[float]) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def erfc(x: Column) -> Column:
    z = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    ans = t * F.exp(-z * z + _poly(t, list(reversed(_ERFC))))
    return F.when(x >= 0, ans).otherwise(F.lit(2.0) - ans)


def cdf(x: Column) -> Column:
    """Phi(x)."""
    return F.lit(0.5) * erfc(-x / F.lit(math.sqrt(2.0)))


def pdf(x: Column) -> Column:
    return F.exp(F.lit(-0.5) * x * x) / F.lit(math.sqrt(2.0 * math.pi))


def _acklam(p: Column) -> Column:
    q_low = F.sqrt(F.lit(-2.0) * F.log(p))
    low = _poly(q_low, _C) / (_poly(q_low, _D) * q_low + F.lit(1.0))
    q_high = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    high = -_poly(q_high, _C) / (_poly(q_high, _D) * q_high + F.lit(1.0))
    q = p - F.lit(0.5)
    r = q * q
    mid = _poly(r, _A) * q / (_poly(r, _B) * r + F.lit(1.0))
    return F.when(p < _P_LOW, low).when(p > 1 - _P_LOW, high).otherwise(mid)


def inverse_cdf(p: Column) -> Column:
    """Phi^-1(p) for p in (0, 1); null outside."""
    return F.when((p > 0) & (p < 1), _acklam(p))
