"""Numeric expressions: bands, rounding, log scaling, equal-width bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Population bands: right-closed intervals (0, 100], (100, 500], (500, 2000],
# (2000, 10000] with their labels.
POPULATION_EDGES = (0, 100, 500, 2000, 10000)
POPULATION_LABELS = ("Very Low", "Low", "Medium", "High")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bin_numeric(c: str | Column, edges: Sequence[float],
                labels: Sequence[str]) -> Column:
    """Label of the right-closed interval ``(edges[i], edges[i+1]]`` holding
    the value; null at or below the first edge, above the last, or null."""
    c = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bin_position(c: str | Column, edges: Sequence[float]) -> Column:
    """1-based position of the right-closed interval, null outside."""
    c = _col(c)
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("bigint")


def round_half_even(c: str | Column, decimals: int) -> Column:
    """Scale, round half to even, unscale: 1.015 -> 1.01 at two places,
    as the binary double value dictates."""
    scale = float(10 ** decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def log_scale(c: str | Column) -> Column:
    """Natural log of 1 + x; null at or below -1."""
    c = _col(c)
    return F.when(c > F.lit(-1.0), F.log1p(c))


def equal_width_bin(c: str | Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``c`` over ``[lo, hi]``; left-closed bins,
    the last also holds ``hi``. Callers widen a constant range first."""
    c = _col(c)
    raw = F.floor((c - lo) * F.lit(float(bins)) / (hi - lo)) + F.lit(1)
    return F.least(raw, F.lit(bins)).cast("bigint")


def widened_range(lo: Column, hi: Column) -> tuple[Column, Column]:
    """A constant range ``[v, v]`` becomes ``[v - 0.5, v + 0.5]``."""
    same = lo == hi
    return (F.when(same, lo - F.lit(0.5)).otherwise(lo).cast("double"),
            F.when(same, hi + F.lit(0.5)).otherwise(hi).cast("double"))
