"""Tail probabilities of test statistics."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T


def chi_square_tail(statistic: float | None, degrees: int | None) -> float | None:
    """Chance that a chi-square variable with whole ``degrees`` of freedom exceeds ``statistic``.

    The finite sum of Poisson terms, or for odd degrees its counterpart with half steps."""
    if statistic is None or not degrees:
        return None
    half = statistic / 2
    if half <= 0:
        return 1.0
    shift = 0.5 if degrees % 2 else 0.0
    terms = (math.exp((i + shift) * math.log(half) - half - math.lgamma(i + shift + 1)) for i in range(degrees // 2))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if degrees % 2 else 0.0))


# For results with a row for each test; not for whole tables.
chi_square_p_value = F.udf(chi_square_tail, T.DoubleType())
