"""Numerically safe maths used by scoring and metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sigmoid(c) -> Column:
    """Logistic function without overflow: 1000 gives 1, -1000 gives 0."""
    z = _col(c)
    return F.when(z >= 0, 1.0 / (1.0 + F.exp(-z))).otherwise(F.exp(z) / (1.0 + F.exp(z)))


def softplus(c) -> Column:
    """ln(1 + e^z) computed as max(z, 0) + ln(1 + e^-|z|), finite for any finite z."""
    z = _col(c)
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def round_half_even(c, places: int = 4) -> Column:
    """Round on the scaled value with ties to even: 1/32 gives 0.0312 at four places."""
    scale = float(10**places)
    return F.rint(_col(c) * scale) / scale
