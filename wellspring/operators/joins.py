"""Joins between register values, labels and computed key lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.operators.common import top_n
from wellspring.schema import KEY


def join_labels(values: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Inner equi-join of values and labels on ``key``: values columns, then
    the label columns. Repeated keys multiply (a x b rows per key). Both sides
    are shuffled on the key, and each task looks its rows up in a table of its
    narrow labels, so the wide rows are never sorted; skewed keys are split by
    the skew-join rule."""
    rest = [c for c in labels.columns if c != key]
    return values.join(labels.hint("shuffle_hash"), on=key, how="inner").select(*values.columns, *rest)


def attach_labels(values: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Left equi-join: every values row survives, unlabelled ones with null
    label columns. Joined as in ``join_labels``."""
    rest = [c for c in labels.columns if c != key]
    return values.join(labels.hint("shuffle_hash"), on=key, how="left").select(*values.columns, *rest)


def keys_top_by_count(df: DataFrame, cols: Sequence[str], n: int,
                      count_name: str = "rows") -> DataFrame:
    """The ``n`` most frequent non-null key combinations, ties by the keys
    ascending, with ``count_name`` and ``rank``."""
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    counted = (df.where(present).groupBy(*cols)
                 .agg(F.count(F.lit(1)).alias(count_name)))
    order = [F.col(count_name).desc()] + [F.col(c).asc() for c in cols]
    return top_n(counted, order, n)


def filter_top(df: DataFrame, column: str, top_n_values: int = 5) -> DataFrame:
    """Rows whose ``column`` value is among the ``top_n_values`` most
    frequent. The key list is at most n rows, so it is broadcast."""
    top = keys_top_by_count(df, [column], top_n_values).select(column)
    return df.join(F.broadcast(top), on=column, how="left_semi")


def semi_join_keys(df: DataFrame, keys: DataFrame, cols: Sequence[str],
                   bounded: bool = True) -> DataFrame:
    """Rows of ``df`` whose key combination is in ``keys`` (null-safe).
    ``bounded`` keys (top-k lists) are broadcast."""
    right = F.broadcast(keys.select(*cols)) if bounded else keys.select(*cols)
    cond: Column | None = None
    for c in cols:
        term = df[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return df.join(right, on=cond, how="left_semi")


def filter_min_support(result: DataFrame, df: DataFrame, keys: Sequence[str],
                       min_rows: int = 50) -> DataFrame:
    """Keep result groups backed by at least ``min_rows`` rows of ``df``."""
    big = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") >= min_rows).drop("_n"))
    return result.join(big, on=list(keys), how="left_semi")
