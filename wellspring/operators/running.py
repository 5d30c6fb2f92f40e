"""Running sums of ordered groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.session import checkpoint_root


def running_sums(df: DataFrame, keys: Sequence[str], order: str, sums: Sequence[str], few: bool = False) -> DataFrame:
    """Add for each column ``s`` of ``sums`` its sum over all rows of the same ``keys``
    (``<s>_all``) and over those whose ``order`` is not greater (``<s>_upto``). ``order`` is
    distinct within a group, and keys are not null. ``few`` says that the groups are few
    enough to be broadcast; otherwise Spark chooses the join.

    Rows are cut into ranges of keys and order. Each range sums its own rows, and the
    totals of the ranges before it are added, so no task holds a whole group."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written, so that the ranges stay as they are.
    ranged = df.repartitionByRange(parts, *keys, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.groupBy(*keys, "_range").agg(*[F.sum(s).alias(f"{s}_own") for s in sums])
    totals = totals.select(*keys, "_range", *[F.sum(f"{s}_own").over(group).alias(f"{s}_all") for s in sums],
                           *[F.coalesce(F.sum(f"{s}_own").over(before), F.lit(0)).alias(f"{s}_before") for s in sums])
    summed = ranged.select("*", *[F.sum(s).over(within).alias(f"{s}_within") for s in sums])
    return summed.join(F.broadcast(totals) if few else totals, [*keys, "_range"]).select(
        *df.columns, *[f"{s}_all" for s in sums], *[(F.col(f"{s}_before") + F.col(f"{s}_within")).alias(f"{s}_upto") for s in sums])
