"""Distribution functions as column expressions, for indices that standardise a value."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this shape the gamma distribution is taken as a transformed normal one (Wilson
# and Hilferty); the standardised value is then off by less than 0.0001.
LARGE_SHAPE = 1000.0

# Coefficients of Acklam's rational approximation of the standard normal quantile, highest
# power first: numerator and denominator between the tails, then in the tails.
CENTRE_OVER = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
               1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
CENTRE_UNDER = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
                6.680131188771972e+01, -1.328068155288572e+01, 1.0]
TAIL_OVER = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
             -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
TAIL_UNDER = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
              3.754408661907416e+00, 1.0]
TAIL = 0.02425


def _polynomial(coefficients: list[float], x: Column) -> Column:
    out = F.lit(coefficients[0])
    for c in coefficients[1:]:
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of a probability, to about nine digits; infinite at 0 and 1."""
    centred = p - F.lit(0.5)
    square = centred * centred
    centre = centred * _polynomial(CENTRE_OVER, square) / _polynomial(CENTRE_UNDER, square)

    def tail(q: Column) -> Column:
        r = F.sqrt(F.lit(-2.0) * F.log(q))
        return _polynomial(TAIL_OVER, r) / _polynomial(TAIL_UNDER, r)

    return (F.when(p <= 0, F.lit(-math.inf)).when(p >= 1, F.lit(math.inf))
            .when(p < TAIL, tail(p)).when(p > 1 - TAIL, -tail(F.lit(1.0) - p)).otherwise(centre))


def _log_gamma_after(a: Column) -> Column:
    """ln Gamma(a + 1) for a > 0: Stirling's series seven steps further on."""
    y = a + F.lit(8.0)
    stirling = ((y - 0.5) * F.log(y) - y + F.lit(0.5 * math.log(2 * math.pi))
                + 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3.0))))
    steps = a + F.lit(1.0)
    for i in range(2, 8):
        steps = steps * (a + F.lit(float(i)))
    return stirling - F.log(steps)


def _normal_cdf(z: Column) -> Column:
    """Standard normal distribution function (Abramowitz and Stegun 26.2.17, error < 1e-7)."""
    t = 1 / (1 + F.lit(0.2316419) * F.abs(z))
    upper = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * t * _polynomial(
        [1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530], t)
    return F.when(z > 0, 1 - upper).otherwise(upper)


def gamma_cdf(x: Column, shape: Column) -> Column:
    """Distribution function of the gamma distribution with scale 1, 0 up to x = 0.

    The power series of the incomplete gamma function, with as many terms as the shape and
    the value need. Far above the shape, where less than 1e-12 is left, the result is 1.
    """
    spread = F.sqrt(F.greatest(x, shape))
    terms = F.ceil(F.greatest(x - shape, F.lit(0.0)) + 8 * spread + 30).cast("int")
    first = F.exp(shape * F.log(x) - x - _log_gamma_after(shape))
    step = lambda s, i: F.struct((s["term"] * x / (shape + i)).alias("term"),
                                 (s["total"] + s["term"] * x / (shape + i)).alias("total"))
    series = F.aggregate(F.sequence(F.lit(1), terms), F.struct(first.alias("term"), first.alias("total")),
                         step, lambda s: s["total"])
    z = 3 * F.sqrt(shape) * (F.pow(x / shape, F.lit(1 / 3)) - 1 + 1 / (9 * shape))
    return (F.when(x <= 0, F.lit(0.0)).when(shape > LARGE_SHAPE, _normal_cdf(z))
            .when(x > shape + 8 * F.sqrt(shape) + 60, F.lit(1.0)).otherwise(F.least(series, F.lit(1.0))))
