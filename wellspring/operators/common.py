"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` (no gaps; ties broken by the order).

    Meant for grouped results, whose size is bounded by the cardinality of
    their keys: the numbering runs in one ordered pass.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank; Spark plans the
    limit as a distributed top-k (each partition keeps n rows)."""
    top = df.orderBy(*order).limit(n)
    return rank_by(top, order, name)


def counts_zero_filled(df: DataFrame, row_keys: Sequence[str], col: str,
                       values: Column | None = None, within: Sequence[str] = (),
                       count_name: str = "rows") -> DataFrame:
    """Counts per (row keys, col) over rows where all are set, 0 where a row-key
    group lacks a value.

    The values are those of the array ``values``, or else those that occur: in the
    whole table, or among rows that share the row keys ``within``. Every later step
    works on the counts, so the table is grouped once, however many values it has."""
    counts = df.groupBy(*row_keys, col).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    rows = counts.select(*row_keys).distinct()
    if within:
        found = counts.groupBy(*within).agg(F.collect_set(col).alias("_values"))
        rows, values = rows.join(found, list(within)), F.col("_values")
    elif values is None:
        values = counts.agg(F.collect_set(col)).scalar()
    grid = rows.select(*row_keys, F.explode(values).alias(col))
    return grid.join(counts, [*row_keys, col], "left").select(
        *row_keys, col, F.coalesce(count_name, F.lit(0)).cast("bigint").alias(count_name))


def ci_bounds(rate: Column, n: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Normal-approximation interval ``p -/+ z sqrt(p(1-p)/n)`` clipped to [0, 1]."""
    half = F.lit(z) * F.sqrt(rate * (F.lit(1.0) - rate) / n)
    return (F.greatest(F.lit(0.0), rate - half), F.least(F.lit(1.0), rate + half))
