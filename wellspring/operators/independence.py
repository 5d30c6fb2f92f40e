"""Tests whether features and classes go together by more than chance.

Both tests work on counts of distinct values, so a value that many rows share
costs no more than one row after the first aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions.chances import chi_square_p_value
from wellspring.operators.running import running_sums
from wellspring.session import written


def _tested(found: DataFrame, statistic: Column, degrees: Column, effect: Column) -> DataFrame:
    """One row per feature; without two values and two classes there is nothing to test."""
    varied = (F.col("values") > 1) & (F.col("classes") > 1)
    rows = found.select("feature", "observations", F.when(varied, statistic).alias("statistic"), "values", "classes",
                        F.when(varied, degrees).otherwise(F.lit(0)).cast("bigint").alias("degrees_of_freedom"))
    return rows.select("feature", "observations", "statistic", "degrees_of_freedom",
                       chi_square_p_value("statistic", "degrees_of_freedom").alias("p_value"), effect.alias("effect"))


def chi_square_tests(cells: DataFrame) -> DataFrame:
    """Pearson's test of independence, uncorrected, for each ``feature`` of ``cells``
    (``feature, value, class``, none null). ``effect`` is Cramer's V."""
    counts = written(cells.groupBy("feature", "value", "class").agg(F.count(F.lit(1)).alias("n")), "feature_counts")
    by_value = counts.groupBy("feature", "value").agg(F.sum("n").alias("of_value"))
    by_class = counts.groupBy("feature", "class").agg(F.sum("n").alias("of_class"))
    sizes = by_value.groupBy("feature").agg(F.sum("of_value").alias("observations"), F.count(F.lit(1)).alias("values")).join(
        by_class.groupBy("feature").agg(F.count(F.lit(1)).alias("classes")), "feature")
    expected = F.col("of_value") * (F.col("of_class") / F.col("observations"))
    # Combinations that never occur add their expected number, which is what the others leave of all.
    found = (counts.join(by_value, ["feature", "value"]).join(by_class, ["feature", "class"]).join(sizes, "feature")
                   .groupBy("feature", "observations", "values", "classes")
                   .agg(F.sum((F.col("n") - expected) ** 2 / expected).alias("met"), F.sum(expected).alias("expected")))
    smaller = F.least(F.col("values"), F.col("classes")) - 1
    return _tested(found, F.col("met") + F.greatest(F.col("observations") - F.col("expected"), F.lit(0.0)),
                   (F.col("values") - 1) * (F.col("classes") - 1),
                   F.when(smaller > 0, F.sqrt(F.col("statistic") / F.nullif(F.col("observations") * smaller, F.lit(0)))))


def kruskal_wallis_tests(cells: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Kruskal-Wallis test, corrected for ties, whether the numbers of each ``feature`` of
    ``cells`` (``feature, value, class``, none null) differ between ``classes``. ``effect``
    is epsilon squared.

    Equal values share the mean of their ranks. Running sums over ranges of values give the
    ranks, so no task sorts a whole feature."""
    per_class = [F.count_if(F.col("class") == c).alias(f"n{i}") for i, c in enumerate(classes)]
    counts = cells.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"), *per_class)
    ranked = running_sums(counts, ["feature"], "value", ["n"], few=True)
    size = F.col("n_all").cast("double")
    # Distance of a value's mean rank from the middle rank.
    off = F.col("n_upto") - (F.col("n") - 1) / 2 - (size + 1) / 2
    ties = F.col("n").cast("double") ** 3 - F.col("n")
    sums = ranked.groupBy("feature", F.col("n_all").alias("observations")).agg(
        F.count(F.lit(1)).alias("values"), F.sum(ties).alias("ties"),
        *[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(classes))],
        *[F.sum(F.col(f"n{i}") * off).alias(f"off{i}") for i in range(len(classes))])
    occurring = sum([(F.col(f"n{i}") > 0).cast("bigint") for i in range(len(classes))], F.lit(0))
    spread = sum([F.coalesce(F.try_divide(F.col(f"off{i}") ** 2, F.col(f"n{i}")), F.lit(0.0)) for i in range(len(classes))], F.lit(0.0))
    size = F.col("observations").cast("double")
    untied = 1 - F.try_divide(F.col("ties"), size ** 3 - size)
    found = sums.withColumn("classes", occurring)
    return _tested(found, F.try_divide(12 * spread, size * (size + 1) * untied), F.col("classes") - 1,
                   F.try_divide(F.col("statistic"), F.col("observations") - 1))
