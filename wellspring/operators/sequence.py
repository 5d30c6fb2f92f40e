"""Ordered sequences per key: the previous row of each row.

A plain ``lag`` over a window partitioned by key sends all rows of a key to
one task; a key that holds a third of the data would stall the job. Rows
are instead range-partitioned by key and order, which cuts a busy key into
slices: ``lag`` runs within each slice, and the first row of a slice takes its
predecessor from the last row of the key's slice before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.session import checkpoint_root


def previous_in_sequence(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value in the
    previous row of the same ``key`` by ``order`` (a total order). Null for a
    key's first row."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written, so that the slices stay as they are.
    sliced = (df.repartitionByRange(parts, key, *order)
                .withColumn("_slice", F.spark_partition_id()).checkpoint())
    within = Window.partitionBy(key, "_slice").orderBy(*order)
    lagged = sliced.select("*", F.row_number().over(within).alias("_pos"),
                           *[F.lag(c).over(within).alias(f"prev_{c}") for c in carry])
    last = sliced.groupBy(key, "_slice").agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    over_slices = Window.partitionBy(key).orderBy("_slice")
    incoming = last.select(key, "_slice", F.lag("_last").over(over_slices).alias("_in"))
    joined = lagged.join(incoming, [key, "_slice"], "left")
    first = F.col("_pos") == 1
    return joined.select(
        *df.columns,
        *[F.when(first, F.col("_in")[c]).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
          for c in carry])
