"""Exact, linearly interpolated quantiles of groups of any size.

Values are counted and the counts summed up in order, which gives every value its
ranks; those at the needed ranks are kept. No task holds all values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.operators.running import running_sums


def quantiles(cells: DataFrame, keys: Sequence[str], qs: Sequence[float],
              value: str = "value", weight: str | None = None, few: bool = True) -> DataFrame:
    """``keys, n, q`` where ``q`` is the array of quantiles ``qs`` of the
    non-null ``value`` per key group (linear interpolation at q(n-1)).

    With ``weight``, a row stands for that many equal values. ``few`` says that the
    groups are few enough to be broadcast; otherwise Spark chooses the joins."""
    keys = list(keys)
    vals = cells.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"),
                                                        (F.col(weight) if weight else F.lit(1)).alias("_w"))
    if not keys:
        vals, keys = vals.withColumn("_all", F.lit(0)), ["_all"]
    counts = running_sums(vals.groupBy(*keys, "_v").agg(F.sum("_w").alias("_c")), keys, "_v", ["_c"], few)
    counts = counts.select(*keys, "_v", F.col("_c_all").cast("bigint").alias("n"), F.col("_c_upto").alias("_end"),
                           (F.col("_c_upto") - F.col("_c")).alias("_start"))
    # A quantile lies between the values of two neighbouring ranks, counted from 0.
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(float(q)) * (F.col("n") - 1)).alias("at")) for i, q in enumerate(qs)])
    met = F.filter(wanted, lambda w: (F.col("_start") <= F.ceil(w["at"])) & (F.floor(w["at"]) < F.col("_end")))
    low, high = F.min("_v"), F.max("_v")
    picked = counts.select(*keys, "n", "_v", F.explode(met).alias("_w")).groupBy(*keys, "n", "_w").agg(
        (low + (F.col("_w.at") - F.floor("_w.at")) * (high - low)).alias("_val"))
    out = picked.groupBy(*keys, "n").agg(F.sort_array(F.collect_list(F.struct("_w.i", "_val"))).alias("_s"))
    out = out.select(*keys, "n", F.transform("_s", lambda s: s["_val"]).alias("q"))
    return out.drop("_all") if "_all" in keys else out
