"""Grouped analysis: counts, shares, crosstabs, rates and top-k.

Groups with a null key are dropped unless stated, as the analyses expect.
Every aggregate is planned as a partial (map-side) plus a final aggregate,
so hot keys are folded before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions.numeric import round_half_even
from wellspring.operators.common import ci_bounds, counts_zero_filled, rank_by, top_n


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def value_counts(df: DataFrame, col: str, decimals: int | None = 2) -> DataFrame:
    """Rows and percent of each non-null value, most frequent first."""
    counts = (df.where(F.col(col).isNotNull()).groupBy(col)
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    total = F.sum("rows").over(Window.partitionBy())
    pct = F.lit(100.0) * F.col("rows") / total
    if decimals is not None:
        pct = round_half_even(pct, decimals)
    out = counts.withColumn("pct", pct)
    return rank_by(out, [F.col("rows").desc(), F.col(col).asc()])


def combination_counts(df: DataFrame, families: dict[str, Sequence[str]],
                       width: int = 3) -> DataFrame:
    """Rows per observed value combination of each column family, as
    ``family, v1..v<width>, rows``; rows with a null in the family are left
    out of it."""
    parts = []
    for name, cols in families.items():
        vals = [F.col(c).cast("string").alias(f"v{i}") for i, c in enumerate(cols, 1)]
        vals += [F.lit(None).cast("string").alias(f"v{i}")
                 for i in range(len(cols) + 1, width + 1)]
        parts.append(df.where(_not_null(cols)).groupBy(*vals)
                       .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                       .select(F.lit(name).alias("family"), *[f"v{i}" for i in range(1, width + 1)], "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def crosstab_counts(df: DataFrame, row: str, col: str) -> DataFrame:
    """Two-way counts with absent cells as 0, over non-null values."""
    return counts_zero_filled(df.where(_not_null([row, col])), [row], col)


def crosstab_shares(df: DataFrame, row: str, col: str, scale: float = 100.0) -> DataFrame:
    """Row-normalised crosstab: share of each column value within a row
    value, 0 for absent pairs."""
    counts = crosstab_counts(df, row, col)
    total = F.sum("rows").over(Window.partitionBy(row))
    return counts.withColumn("share_pct", F.lit(scale) * F.col("rows") / total)


def class_shares(df: DataFrame, keys: Sequence[str], target: str,
                 classes: dict[str, str], denominator: Column | None = None) -> DataFrame:
    """Rows per key group and 100 x share of rows whose ``target`` equals
    each class; ``classes`` maps output column to class text."""
    denom = denominator if denominator is not None else F.count(F.lit(1))
    aggs = [F.count(F.lit(1)).cast("bigint").alias("rows"), denom.alias("_den")]
    for name, value in classes.items():
        aggs.append(F.count_if(F.col(target) == F.lit(value)).alias(f"_{name}"))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "rows", "_den",
                      *[F.try_divide(F.lit(100.0) * F.col(f"_{n}"), F.col("_den")).alias(n)
                        for n in classes])


def rate_matrix(df: DataFrame, row: str, col: str, target: str,
                classes: dict[str, str]) -> DataFrame:
    """Percent of each class for every observed (row, col) pair; null
    targets stay in the denominator; no zero filling."""
    out = class_shares(df.where(_not_null([row, col])), [row, col], target, classes)
    return out.drop("_den")


def failure_rate(df: DataFrame, keys: Sequence[str], flag: str = "is_failed") -> DataFrame:
    """rows, failed (sum of a 0/1 flag) and failure_rate per key group."""
    return (df.where(_not_null(keys)).groupBy(*keys)
              .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                   F.sum(flag).cast("bigint").alias("failed"))
              .withColumn("failure_rate", F.col("failed") / F.col("rows")))


def failure_rate_ci(df: DataFrame, keys: Sequence[str], flag: str = "is_failed",
                    z: float = 1.96) -> DataFrame:
    """The failure rate with a normal-approximation interval, clipped."""
    out = failure_rate(df, keys, flag)
    lo, hi = ci_bounds(F.col("failure_rate"), F.col("rows"), z)
    return out.withColumn("ci_low", lo).withColumn("ci_high", hi)


def group_mean(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """rows, rows with a value and the mean (null when none) per group."""
    return (df.where(_not_null(keys)).groupBy(*keys)
              .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                   F.count(value).cast("bigint").alias("valued_rows"),
                   F.avg(value).cast("double").alias("mean")))


def share_within_group(df: DataFrame, keys: Sequence[str], value: str,
                       name: str = "share_pct") -> DataFrame:
    """Value as a percent of its group total (window over the group)."""
    total = F.sum(value).over(Window.partitionBy(*keys))
    return df.withColumn(name, F.lit(100.0) * F.col(value) / total)


def pivot_wide(df: DataFrame, row: str, col: str, value: str,
               values: Sequence, fill=None) -> DataFrame:
    """Long to wide: one column per value of ``col`` (given explicitly)."""
    out = df.groupBy(row).pivot(col, list(values)).agg(F.first(value))
    return out.fillna(fill) if fill is not None else out


def pivot_mean(df: DataFrame, row: str, col: str, value: str, values: Sequence,
               decimals: int | None = None) -> DataFrame:
    """Matrix of means: one row per ``row`` value, one column per value of
    ``col`` (given explicitly); absent cells are null."""
    out = df.groupBy(row).pivot(col, list(values)).agg(F.avg(value))
    if decimals is None:
        return out
    return out.select(row, *[round_half_even(F.col(f"`{c}`"), decimals).alias(c)
                             for c in out.columns if c != row])


def sort_rows(df: DataFrame, by: Sequence[str], ascending: Sequence[bool] | bool = True,
              limit: int | None = None) -> DataFrame:
    """Sort with nulls last; with ``limit`` the first n rows (a distributed
    top-k)."""
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    order = [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, asc)]
    out = df.orderBy(*order)
    return out.limit(limit) if limit is not None else out


def top_values(df: DataFrame, col: str, n: int = 5, where: Column | None = None) -> DataFrame:
    """The ``n`` most frequent non-null values (ties by value), with rows
    and rank; planned as a distributed top-k."""
    base = df.where(where) if where is not None else df
    counts = (base.where(F.col(col).isNotNull()).groupBy(col)
                  .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    return top_n(counts, [F.col("rows").desc(), F.col(col).asc()], n)


def top_segments(df: DataFrame, keys: Sequence[str], flag: str = "is_failed",
                 n: int = 10) -> DataFrame:
    """The ``n`` key combinations with the highest failure rate (ties by
    keys ascending); no minimum group size."""
    rates = failure_rate(df, keys, flag)
    order = [F.col("failure_rate").desc()] + [F.col(k).asc() for k in keys]
    return top_n(rates, order, n)
