"""How far the values to be scored have moved from the training values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators.running import running_sums
from wellspring.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES, categorical_columns
from wellspring.sources.tables import load_register


def _value_counts(both: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """``column, value, a, b``: how often each value occurs in either table."""
    cells = both.select("_a", *[F.col(f"`{c}`").cast(kind).alias(c) for c in columns]).unpivot(["_a"], columns, "column", "value")
    return cells.where("value is not null").groupBy("column", "value").agg(
        F.sum("_a").alias("a"), F.sum(1 - F.col("_a")).alias("b"))


def distribution_distance(a: DataFrame, b: DataFrame) -> DataFrame:
    """``column, a_null_share, b_null_share, drift`` for every column of ``a``, which ``b``
    has too. ``drift`` is 0 for equal distributions of the non-null values and 1 for
    disjoint ones; null if either table has no value.

    For numbers it is the greatest difference of the two cumulative shares, for text and
    booleans half the sum of all differences of a value's shares. Both rest on counts of
    distinct values; running sums over ranges of values give the cumulative shares."""
    columns, words = a.columns, categorical_columns(a)
    numbers = [c for c in columns if c not in words]
    both = a.withColumn("_a", F.lit(1)).unionByName(b.withColumn("_a", F.lit(0)))
    sides = both.groupBy("_a").agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in columns])
    known = sides.unpivot(["_a", "rows"], columns, "column", "n")
    sizes = known.groupBy("column").agg(*[
        F.coalesce(F.sum(F.when(F.col("_a") == side, F.col(c))), F.lit(0)).alias(f"{c}_{name}")
        for side, name in ((1, "a"), (0, "b")) for c in ("n", "rows")])

    def shares(counts: DataFrame, x: str, y: str) -> DataFrame:
        return counts.join(F.broadcast(sizes), "column").withColumn(
            "gap", F.abs(F.try_divide(F.col(x), F.col("n_a")) - F.try_divide(F.col(y), F.col("n_b"))))

    moved = []
    if numbers:
        summed = running_sums(_value_counts(both, numbers, "double"), ["column"], "value", ["a", "b"])
        moved.append(shares(summed, "a_upto", "b_upto").groupBy("column").agg(F.max("gap").alias("drift")))
    if words:
        moved.append(shares(_value_counts(both, words, "string"), "a", "b").groupBy("column").agg((F.sum("gap") / 2).alias("drift")))
    drift = moved[0] if len(moved) == 1 else moved[0].unionByName(moved[1])
    null_share = [(1 - F.try_divide(F.col(f"n_{s}"), F.col(f"rows_{s}"))).alias(f"{s}_null_share") for s in "ab"]
    return sizes.join(drift, "column", "left").select("column", *null_share, "drift")


def feature_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Drift of each of the 39 register features from the training to the test register."""
    train, test = (load_register(spark, base, t).select(*FEATURES) for t in ("train_values", "test_values"))
    return distribution_distance(train, test).withColumnsRenamed(
        {"a_null_share": "train_null_share", "b_null_share": "test_null_share"})


FEATURE_DRIFT_REPORT_SQL = f"""
WITH n AS (
  UNPIVOT (SELECT side, {", ".join(f"{c}::DOUBLE AS {c}" for c in NUMERIC_FEATURES)} FROM
           (SELECT 1 AS side, * FROM train_values UNION ALL BY NAME SELECT 0 AS side, * FROM test_values))
  ON {", ".join(NUMERIC_FEATURES)} INTO NAME "column" VALUE v),
t AS (
  UNPIVOT (SELECT side, {", ".join(f"{c}::VARCHAR AS {c}" for c in CATEGORICAL_FEATURES)} FROM
           (SELECT 1 AS side, * FROM train_values UNION ALL BY NAME SELECT 0 AS side, * FROM test_values))
  ON {", ".join(CATEGORICAL_FEATURES)} INTO NAME "column" VALUE v),
nc AS (SELECT "column", v, sum(side) AS a, sum(1 - side) AS b FROM n GROUP BY ALL),
tc AS (SELECT "column", v, sum(side) AS a, sum(1 - side) AS b FROM t GROUP BY ALL),
s AS (SELECT "column", sum(a) AS a, sum(b) AS b FROM (SELECT "column", a, b FROM nc UNION ALL SELECT "column", a, b FROM tc) GROUP BY ALL),
cum AS (SELECT "column", sum(a) OVER w AS a, sum(b) OVER w AS b FROM nc WINDOW w AS (PARTITION BY "column" ORDER BY v)),
d AS (SELECT c."column", max(abs(c.a / nullif(s.a, 0) - c.b / nullif(s.b, 0))) AS drift FROM cum c JOIN s USING ("column") GROUP BY ALL
      UNION ALL
      SELECT c."column", sum(abs(c.a / nullif(s.a, 0) - c.b / nullif(s.b, 0))) / 2 FROM tc c JOIN s USING ("column") GROUP BY ALL),
f AS (SELECT unnest([{", ".join(f"'{c}'" for c in FEATURES)}]) AS "column")
SELECT f."column", 1 - coalesce(s.a, 0) / (SELECT count(*) FROM train_values) AS train_null_share,
       1 - coalesce(s.b, 0) / (SELECT count(*) FROM test_values) AS test_null_share, drift
FROM f LEFT JOIN s USING ("column") LEFT JOIN d USING ("column")
"""
