"""Distributions: equal-width histograms, box-plot statistics, 2-D grids.

Range bounds (min, max) are scalar subqueries or small per-column
aggregates joined back by broadcast: no data row goes to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions.numeric import equal_width_bin, widened_range
from wellspring.operators.quantiles import quantiles


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _bin_edges(bins: int, lo: Column, hi: Column) -> tuple[Column, Column]:
    b = F.col("bin")
    width = (hi - lo) / F.lit(float(bins))
    return lo + (b - F.lit(1)) * width, lo + b * width


def histogram(df: DataFrame, col: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width counts of non-null ``col``: bins shared by every group of
    ``by``, left-closed with the maximum in the last bin, a constant column
    spanning value +/- 0.5, and empty bins reported as 0."""
    vals = df.where(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("_v"))
    bounds = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    lo, hi = widened_range(bounds.select("lo").scalar(), bounds.select("hi").scalar())
    binned = vals.withColumn("bin", equal_width_bin("_v", lo, hi, bins))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    if by:
        frame = vals.select(*by).distinct()
    else:
        frame = vals.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0).drop("_n")
    frame = frame.withColumn("bin", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(bins).cast("bigint"))))
    low, high = _bin_edges(bins, lo, hi)
    return (frame.join(counts, [*by, "bin"], "left")
                 .select(*by, "bin", low.alias("bin_low"), high.alias("bin_high"),
                         F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def histogram_per_column(cells: DataFrame, bins: int) -> DataFrame:
    """Equal-width histogram of each column of a long ``column, value``
    frame, each over its own range; empty bins reported as 0."""
    bounds = cells.groupBy("column").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    lo, hi = widened_range(F.col("_lo"), F.col("_hi"))
    bounds = bounds.select("column", lo.alias("lo"), hi.alias("hi"))
    # One row per column: bounded, so broadcast.
    binned = cells.join(F.broadcast(bounds), "column").withColumn(
        "bin", equal_width_bin("value", F.col("lo"), F.col("hi"), bins))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    frame = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(bins).cast("bigint"))))
    low, high = _bin_edges(bins, F.col("lo"), F.col("hi"))
    return (frame.join(counts, ["column", "bin"], "left")
                 .select("column", "bin", low.alias("bin_low"), high.alias("bin_high"),
                         F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def quartiles(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact linear-interpolated quartiles of ``value`` per key group."""
    return quantiles(cells, keys, [0.25, 0.5, 0.75]).withColumnRenamed("q", "_q")


def with_empty(stats: DataFrame, groups: Sequence[str], key: str = "column") -> DataFrame:
    """``stats`` with a row for each of ``groups``, which ``key`` names: one without
    values has n and outliers 0 and null statistics."""
    named = stats.sparkSession.range(1).select(F.explode(F.array(*[F.lit(g) for g in groups])).alias(key))
    return named.join(stats, key, "left").select(
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c in ("n", "outliers") else F.col(c) for c in stats.columns])


def box_stats(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Box-plot statistics of ``value`` per key group of a long frame:
    quartiles, 1.5 IQR fences, whiskers (most extreme values inside the
    fences, inclusive), outliers (strictly outside) and n."""
    vals = cells.where(F.col("value").isNotNull())
    q = quartiles(vals, keys)
    iqr = F.col("_q")[2] - F.col("_q")[0]
    fences = q.select(*keys, "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("p75"),
                      (F.col("_q")[0] - F.lit(1.5) * iqr).alias("fence_low"),
                      (F.col("_q")[2] + F.lit(1.5) * iqr).alias("fence_high"))
    v = F.col("value")
    if not keys:
        # A single group: its statistics enter as scalar subqueries.
        scal = {c: fences.select(c).scalar() for c in ("p25", "median", "p75", "fence_low",
                                                         "fence_high", "n")}
        inside = (v >= scal["fence_low"]) & (v <= scal["fence_high"])
        tails = vals.agg(F.min(F.when(inside, v)).alias("whisker_low"),
                         F.max(F.when(inside, v)).alias("whisker_high"),
                         F.count_if(~inside).cast("bigint").alias("outliers"))
        return tails.select(*[scal[c].alias(c) for c in ("p25", "median", "p75", "fence_low",
                                                         "fence_high")],
                            "whisker_low", "whisker_high",
                            F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
                            F.coalesce(scal["n"], F.lit(0)).cast("bigint").alias("n"))
    # One row per group: bounded by the key cardinality, so broadcast.
    joined = vals.join(F.broadcast(fences), list(keys))
    inside = (v >= F.col("fence_low")) & (v <= F.col("fence_high"))
    tails = joined.groupBy(*keys).agg(
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.count_if(~inside).cast("bigint").alias("outliers"))
    stats = fences.join(tails, list(keys), "left")
    return stats.select(*keys, "p25", "median", "p75", "fence_low", "fence_high",
                        "whisker_low", "whisker_high",
                        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"), "n")


def fences_of(df: DataFrame, col: str) -> DataFrame:
    """One row: ``fence_low``, ``fence_high`` of the non-null ``col``."""
    q = quantiles(df.select(F.col(col).alias("value")), [], [0.25, 0.75])
    iqr = F.col("q")[1] - F.col("q")[0]
    return q.select((F.col("q")[0] - F.lit(1.5) * iqr).alias("fence_low"),
                    (F.col("q")[1] + F.lit(1.5) * iqr).alias("fence_high"))


def outlier_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` lies strictly outside the 1.5 IQR fences, with the
    fences attached; the fences are scalar subqueries."""
    fences = fences_of(df, col)
    lo = fences.select("fence_low").scalar()
    hi = fences.select("fence_high").scalar()
    v = F.col(col)
    return (df.where(v.isNotNull() & ((v < lo) | (v > hi)))
              .withColumn("fence_low", lo).withColumn("fence_high", hi))


def density_grid(df: DataFrame, x: str, y: str, by: Sequence[str], bins: int) -> DataFrame:
    """Counts per non-empty 2-D cell of equal-width bins of ``x`` and ``y``
    (ranges over all rows), per group of ``by``."""
    bounds = df.agg(F.min(x).cast("double").alias("xl"), F.max(x).cast("double").alias("xh"),
                    F.min(y).cast("double").alias("yl"), F.max(y).cast("double").alias("yh"))
    xl, xh = widened_range(bounds.select("xl").scalar(), bounds.select("xh").scalar())
    yl, yh = widened_range(bounds.select("yl").scalar(), bounds.select("yh").scalar())
    return (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
              .select(*by, equal_width_bin(F.col(x).cast("double"), xl, xh, bins).alias("x_bin"),
                      equal_width_bin(F.col(y).cast("double"), yl, yh, bins).alias("y_bin"))
              .groupBy(*by, "x_bin", "y_bin").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quartiles of each column in one pass; rank error is
    at most 1/accuracy of n. Returned values occur in the column."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).cast("bigint").alias(f"n{i}"),
                 F.percentile_approx(F.col(c).cast("double"),
                                     [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n"),
                             F.col(f"q{i}")[0].alias("p25"), F.col(f"q{i}")[1].alias("p50"),
                             F.col(f"q{i}")[2].alias("p75")) for i, c in enumerate(cols)])
    return wide.select(F.inline(arr))
