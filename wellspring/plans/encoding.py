"""Encoding jobs: category codes, label indexes, scaling, splits, weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.status import usable_status
from wellspring.operators.clean import fill_by_type
from wellspring.operators.encode import apply_ordinal, fit_ordinal
from wellspring.plans.base import training_rows
from wellspring.schema import CATEGORICAL_FEATURES, CLASSES, NUMERIC_FEATURES
from wellspring.session import run_folder
from wellspring.sources.tables import load_labels, load_register


def category_dictionary(train: DataFrame) -> DataFrame:
    """Codes for the 30 categorical features of ``train`` after the
    type-based fill (null is the value 'missing')."""
    return fit_ordinal(fill_by_type(train.select(*CATEGORICAL_FEATURES)), CATEGORICAL_FEATURES)


def fit_category_codes(spark: SparkSession, base: str) -> DataFrame:
    """Learn and persist the category dictionary of the training table."""
    path = run_folder(spark, "category_codes") + "/dictionary"
    category_dictionary(load_register(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def _text(c: str, t: str) -> str:
    if t == "boolean":
        return f"coalesce(CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END, 'missing')"
    return f"coalesce({c}, 'missing')"


def _dictionary_sql() -> str:
    from wellspring.schema import REGISTER_COLUMNS
    parts = [f"SELECT DISTINCT '{c}' AS \"column\", {_text(c, t)} AS value FROM train_values"
             for c, t in REGISTER_COLUMNS if c in CATEGORICAL_FEATURES]
    return ("SELECT \"column\", value, (row_number() OVER (PARTITION BY \"column\" "
            "ORDER BY value COLLATE \"binary\") - 1)::BIGINT AS code FROM (" + " UNION ALL ".join(parts) + ")")


FIT_CATEGORY_CODES_SQL = _dictionary_sql()


def encode_tables(train: DataFrame, test: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Train and test rows as numbers: numeric nulls 0, categorical values
    replaced by their codes (-1 when unseen in train)."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        filled = fill_by_type(df)
        return filled.select(F.lit(tag).alias("side"), "id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    both = side(train, "train").unionByName(side(test, "test"))
    return apply_ordinal(both, dictionary, CATEGORICAL_FEATURES).select(
        "side", "id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)


def encode_train_test(spark: SparkSession, base: str) -> DataFrame:
    """Fit codes on train only, persist the dictionary, write the encoded
    train and test rows and return them."""
    folder = run_folder(spark, "encode_train_test")
    train = load_register(spark, base)
    test = load_register(spark, base, "test_values")
    category_dictionary(train).write.parquet(f"{folder}/dictionary")
    dictionary = spark.read.parquet(f"{folder}/dictionary")
    encode_tables(train, test, dictionary).write.parquet(f"{folder}/encoded")
    return spark.read.parquet(f"{folder}/encoded")


def _encode_sql() -> str:
    from wellspring.schema import REGISTER_COLUMNS
    types = dict(REGISTER_COLUMNS)
    num = ", ".join(f"coalesce({c}, 0) AS {c}" for c in NUMERIC_FEATURES)
    cat = ", ".join(
        f"coalesce((SELECT code FROM d WHERE d.\"column\" = '{c}' AND d.value = {_text('t.' + c, types[c])}), -1)::BIGINT AS {c}"
        for c in CATEGORICAL_FEATURES)
    return (f"WITH d AS ({FIT_CATEGORY_CODES_SQL}), "
            f"u AS (SELECT 'train' AS side, * FROM train_values UNION ALL SELECT 'test', * FROM test_values) "
            f"SELECT side, id, {num}, {cat} FROM u t")


ENCODE_TRAIN_TEST_SQL = _encode_sql()


def encode_label(spark: SparkSession, base: str) -> DataFrame:
    """Class index 0, 1, 2 of the trimmed, lower-cased status (code-point
    order of the three names); null for anything else."""
    labels = load_labels(spark, base)
    idx = F.array_position(F.array(*[F.lit(c) for c in CLASSES]), usable_status("status_group"))
    return labels.select("id", "status_group",
                         F.when(idx > 0, idx - F.lit(1)).cast("bigint").alias("label"))


ENCODE_LABEL_SQL = """
SELECT id, status_group, CASE lower(trim(status_group)) WHEN 'functional' THEN 0
  WHEN 'functional needs repair' THEN 1 WHEN 'non functional' THEN 2 END::BIGINT AS label
FROM train_labels
"""


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    """Numeric features scaled by their mean and population standard
    deviation over the training table; constant columns give 0."""
    df = load_register(spark, base)
    stats = df.agg(*[x for c in NUMERIC_FEATURES for x in (
        F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}"))])
    # Each statistic is a scalar subquery; Spark merges them into one aggregate.
    m = {c: stats.select(f"_m_{c}").scalar() for c in NUMERIC_FEATURES}
    sd = {c: stats.select(f"_s_{c}").scalar() for c in NUMERIC_FEATURES}
    return df.select("id", *[
        F.when(F.col(c).isNull(), F.lit(None).cast("double"))
         .when(sd[c] == 0, F.lit(0.0))
         .otherwise((F.col(c) - m[c]) / sd[c]).alias(c)
        for c in NUMERIC_FEATURES])


STANDARD_SCALE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC_FEATURES) + \
    " FROM train_values) SELECT id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
    for c in NUMERIC_FEATURES) + " FROM train_values, s"


def holdout_fraction(key: str, seed: int) -> F.Column:
    """A uniform number in [0, 1) fixed by the key and seed alone."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col(key))
    return (F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0))


def assign_sides(df: DataFrame, key: str = "id", fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``side`` = 'validation' for about ``fraction`` of keys, else 'train';
    all rows of a key land on one side, whatever the partitioning."""
    return df.withColumn("side", F.when(holdout_fraction(key, seed) < F.lit(fraction),
                                        F.lit("validation")).otherwise(F.lit("train")))


def split_train_validation(spark: SparkSession, base: str, fraction: float = 0.2,
                           seed: int = 42) -> DataFrame:
    """Every labelled water point on a reproducible train or validation side."""
    values = load_register(spark, base).select("id")
    labels = load_labels(spark, base).select("id")
    ids = values.join(labels, "id", "left_semi").distinct()
    return assign_sides(ids, "id", fraction, seed)


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balancing weight n / (k x rows) per class of the labelled rows."""
    counts = training_rows(spark, base).groupBy(F.col("label_text").alias("status_group")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("weight", total / (F.lit(float(len(CLASSES))) * F.col("rows")))


CLASS_WEIGHTS_SQL = """
WITH j AS (SELECT lower(trim(l.status_group)) AS s FROM train_values v JOIN train_labels l ON v.id = l.id),
c AS (SELECT s, count(*) AS rows FROM j WHERE s IN ('functional', 'functional needs repair', 'non functional')
      GROUP BY s)
SELECT s AS status_group, rows::BIGINT AS rows, sum(rows) OVER () / (3.0 * rows) AS weight FROM c
"""
