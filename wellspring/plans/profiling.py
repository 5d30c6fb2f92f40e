"""Profiling jobs: what the register holds, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators import profile as P
from wellspring.operators.clean import fill_by_type
from wellspring.operators.common import rank_by
from wellspring.operators.joins import attach_labels
from wellspring.plans.base import labelled
from wellspring.schema import (CATEGORICAL_FEATURES, FEATURES, KEY, NUMERIC_FEATURES,
                               REGISTER_COLUMNS, REGISTER_NAMES, TEXT_COLUMNS)
from wellspring.sources.tables import load_intake, load_labels, load_register, load_table

_NUMERIC = [n for n, t in REGISTER_COLUMNS if t in ("bigint", "double")]


def _text(c: str, t: str) -> str:
    """SQL text of a cell as the profiles compare it."""
    if t == "boolean":
        return f"CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END"
    return f"CAST({c} AS VARCHAR)"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def table_shape(spark: SparkSession, base: str) -> DataFrame:
    """Rows and columns of the register."""
    return P.table_shape(load_table(spark, base, "train_values"))


TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS rows, 40::BIGINT AS columns FROM train_values"


def column_info(spark: SparkSession, base: str) -> DataFrame:
    """Position, name, type and non-null count of each register column."""
    return P.column_info(load_table(spark, base, "train_values"))


COLUMN_INFO_SQL = _union([
    f"SELECT {i}::BIGINT AS position, '{c}' AS \"column\", '{t}' AS type, "
    f"count({c})::BIGINT AS non_null FROM train_values"
    for i, (c, t) in enumerate(REGISTER_COLUMNS, 1)])


def dtype_counts(spark: SparkSession, base: str) -> DataFrame:
    """Register columns per SQL type."""
    return P.dtype_counts(load_table(spark, base, "train_values"))


DTYPE_COUNTS_SQL = """
SELECT CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' END AS type,
       count(*)::BIGINT AS columns
FROM (DESCRIBE train_values) GROUP BY 1
"""


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Null cells per register column and whether there are any."""
    return P.null_counts(load_register(spark, base))


NULL_COUNTS_SQL = _union([
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL) > 0 AS has_null FROM train_values"
    for c in REGISTER_NAMES])


def null_totals(spark: SparkSession, base: str) -> DataFrame:
    """Null cells, columns with nulls and rows with nulls of the register."""
    return P.null_totals(load_register(spark, base))


NULL_TOTALS_SQL = f"""
WITH c AS ({_union([f"SELECT count(*) FILTER (WHERE {c} IS NULL) AS n FROM train_values" for c in REGISTER_NAMES])})
SELECT (SELECT sum(n) FROM c)::BIGINT AS null_cells,
       (SELECT count(*) FROM c WHERE n > 0)::BIGINT AS columns_with_nulls,
       (SELECT count(*) FROM train_values WHERE {' OR '.join(f'{c} IS NULL' for c in REGISTER_NAMES)})::BIGINT
         AS rows_with_nulls
"""


def missing_report(spark: SparkSession, base: str) -> DataFrame:
    """Columns with nulls over the register with labels attached, worst
    first, with percent of rows."""
    # Only whether a cell is missing goes through the join, not its value.
    marks = [F.when(F.col(c).isNotNull(), F.lit(True)).alias(c) for c in FEATURES]
    df = attach_labels(load_register(spark, base).select(KEY, *marks), load_labels(spark, base))
    return P.missing_report(df).select("column", "missing", "missing_pct", "rank")


MISSING_REPORT_SQL = f"""
WITH j AS (SELECT v.*, l.status_group FROM train_values v LEFT JOIN train_labels l ON v.id = l.id),
c AS ({_union([f"SELECT '{c}' AS col, count(*) FILTER (WHERE {c} IS NULL) AS m, count(*) AS t FROM j"
               for c in REGISTER_NAMES + ['status_group']])})
SELECT col AS "column", m::BIGINT AS missing, round_even(100.0 * m / t, 2) AS missing_pct,
       row_number() OVER (ORDER BY m DESC, col) AS rank
FROM c WHERE m > 0
"""


def zero_counts(spark: SparkSession, base: str) -> DataFrame:
    """Zeros per numeric feature, most first."""
    return P.zero_counts(load_register(spark, base), NUMERIC_FEATURES)


ZERO_COUNTS_SQL = f"""
WITH c AS ({_union([f"SELECT '{c}' AS col, count(*) FILTER (WHERE {c} = 0) AS z, count(*) AS t FROM train_values"
                    for c in NUMERIC_FEATURES])})
SELECT col AS "column", z::BIGINT AS zeros, 100.0 * z / t AS zero_pct,
       row_number() OVER (ORDER BY z DESC, col) AS rank FROM c
"""

# Sentinel column sets whose zeros tend to fall on the same rows.
ZERO_SETS = {
    "construction_year+population+gps_height": ["construction_year", "population", "gps_height"],
    "construction_year+longitude": ["construction_year", "longitude"],
    "longitude": ["longitude"],
    "construction_year": ["construction_year"],
}


def zero_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Labelled rows where every column of a sentinel set is zero."""
    return P.zero_overlap(labelled(spark, base), ZERO_SETS)


ZERO_OVERLAP_SQL = _union([
    f"SELECT '{name}' AS column_set, count(*)::BIGINT AS rows FROM train_values v "
    f"JOIN train_labels l ON v.id = l.id WHERE {' AND '.join(f'{c} = 0' for c in cols)}"
    for name, cols in ZERO_SETS.items()])


def duplicate_count(spark: SparkSession, base: str) -> DataFrame:
    """Labelled rows repeating an earlier row, over all 41 columns and over
    the 39 features."""
    df = labelled(spark, base)
    features = [c for c in df.columns if c not in ("id", "status_group")]
    # Distinct full rows, then distinct feature rows over those: n rows and
    # m distinct full rows per feature group give both counts in one chain.
    full = df.groupBy(*[P._q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    feat = full.groupBy(*[P._q(c) for c in features]).agg(
        F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_m"))
    return feat.agg(
        F.coalesce(F.sum(F.col("_n") - F.col("_m")), F.lit(0)).cast("bigint").alias("duplicates_all"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates_features"))


_FEATURES = [c for c in REGISTER_NAMES if c != "id"]
DUPLICATE_COUNT_SQL = f"""
WITH j AS (SELECT v.*, l.status_group FROM train_values v JOIN train_labels l ON v.id = l.id)
SELECT (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM j)))::BIGINT AS duplicates_all,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(_FEATURES)} FROM j)))::BIGINT
         AS duplicates_features
FROM j
"""


def cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct values per register column, highest first."""
    return P.cardinality(load_register(spark, base))


CARDINALITY_SQL = f"""
WITH c AS ({_union([f"SELECT '{c}' AS col, count(DISTINCT {c}) AS d FROM train_values" for c in REGISTER_NAMES])})
SELECT col AS "column", d::BIGINT AS "distinct", row_number() OVER (ORDER BY d DESC, col) AS rank FROM c
"""


def approx_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct values per register column (HyperLogLog++)."""
    return P.approx_cardinality(load_register(spark, base))


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of the numeric columns."""
    return P.describe_numeric(load_register(spark, base), _NUMERIC)


DESCRIBE_NUMERIC_SQL = _union([
    f"SELECT '{c}' AS \"column\", count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
    f"stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25)::DOUBLE AS p25, quantile_cont({c}, 0.5)::DOUBLE AS median, "
    f"quantile_cont({c}, 0.75)::DOUBLE AS p75, max({c})::DOUBLE AS max FROM train_values"
    for c in _NUMERIC])


def describe_categorical(spark: SparkSession, base: str) -> DataFrame:
    """count, unique, top and freq of the text and boolean columns."""
    return P.describe_categorical(load_register(spark, base), CATEGORICAL_FEATURES)


def _categorical_sql(cols: list[tuple[str, str]]) -> str:
    ctes = ",\n".join(
        f"f_{c} AS (SELECT {_text(c, t)} AS v, count(*) AS n FROM train_values "
        f"WHERE {c} IS NOT NULL GROUP BY 1)" for c, t in cols)
    parts = [
        f"SELECT '{c}' AS \"column\", (SELECT count({c}) FROM train_values)::BIGINT AS count, "
        f"(SELECT count(*) FROM f_{c})::BIGINT AS \"unique\", "
        f"(SELECT v FROM f_{c} ORDER BY n DESC, v LIMIT 1) AS top, "
        f"(SELECT max(n) FROM f_{c})::BIGINT AS freq"
        for c, _ in cols]
    return "WITH " + ctes + "\n" + _union(parts)


_CATEGORICAL = [(c, t) for c, t in REGISTER_COLUMNS if t in ("string", "boolean")]
DESCRIBE_CATEGORICAL_SQL = _categorical_sql(_CATEGORICAL)


def describe_all(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per register column, statistics by column kind."""
    return P.describe_all(load_register(spark, base))


DESCRIBE_ALL_SQL = f"""
WITH num AS ({DESCRIBE_NUMERIC_SQL}),
cat AS ({DESCRIBE_CATEGORICAL_SQL})
SELECT "column", count, NULL::BIGINT AS "unique", NULL::VARCHAR AS top, NULL::BIGINT AS freq,
       mean, std, min, p25, median, p75, max FROM num
UNION ALL
SELECT "column", count, "unique", top, freq, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM cat
"""


def missingness_by_id_range(spark: SparkSession, base: str, buckets: int = 20) -> DataFrame:
    """Null share of each column within 20 equal-width ranges of id."""
    return P.missingness_by_range(load_register(spark, base), "id", buckets)


MISSINGNESS_BY_ID_RANGE_SQL = f"""
WITH b AS (SELECT min(id) AS lo, max(id) AS hi FROM train_values),
t AS (SELECT v.*, CASE WHEN b.hi = b.lo THEN 1
                  ELSE least(floor((v.id - b.lo)::DOUBLE * 20.0 / (b.hi - b.lo)::DOUBLE) + 1, 20) END AS bucket
      FROM train_values v, b)
{_union([f"SELECT bucket::BIGINT AS bucket, '{c}' AS \"column\", count(*)::BIGINT AS rows, "
         f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
         f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM t GROUP BY bucket"
         for c in REGISTER_NAMES])}
"""


def value_type_census(spark: SparkSession, base: str) -> DataFrame:
    """Cells per (column, value type) of a raw delivery, to find columns of
    mixed type."""
    return P.value_type_census(load_intake(spark, base), REGISTER_NAMES)


def _census_case(c: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in P.MISSING_TOKENS)
    return (f"CASE WHEN {c} IS NULL OR {c} IN ({tokens}) THEN 'null' "
            f"WHEN lower(trim({c})) IN ('true', 'false') THEN 'bool' "
            f"WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN 'int' "
            f"WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'float' "
            f"ELSE 'text' END")


VALUE_TYPE_CENSUS_SQL = _union([
    f"SELECT '{c}' AS \"column\", {_census_case(c)} AS value_type, count(*)::BIGINT AS cells "
    f"FROM intake_values GROUP BY 2" for c in REGISTER_NAMES])


def data_quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Per column: nulls, sentinel zeros, placeholder text, distinct count
    and the share of the most frequent value."""
    return P.data_quality_scorecard(load_register(spark, base))


def _scorecard_sql() -> str:
    ph = ", ".join(f"'{p}'" for p in P.PLACEHOLDERS)
    parts = []
    for c, t in REGISTER_COLUMNS:
        zeros = f"count(*) FILTER (WHERE {c} = 0)" if t in ("bigint", "double") else "NULL"
        place = (f"count(*) FILTER (WHERE lower(trim({c})) IN ({ph}))" if t == "string" else "NULL")
        parts.append(
            f"SELECT '{c}' AS \"column\", '{t}' AS type, count(*)::BIGINT AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, {zeros}::BIGINT AS zeros, "
            f"{place}::BIGINT AS placeholders, count(DISTINCT {c})::BIGINT AS \"distinct\", "
            f"(SELECT max(n) FROM (SELECT count(*) AS n FROM train_values WHERE {c} IS NOT NULL GROUP BY {c}))"
            f" / count(*) AS top_share FROM train_values")
    return _union(parts)


DATA_QUALITY_SCORECARD_SQL = _scorecard_sql()


def compare_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Type, nulls and distinct values per column before and after the
    type-based fill."""
    before = load_register(spark, base)
    return P.compare_profiles(before, fill_by_type(before))


def _compare_sql() -> str:
    parts = []
    for i, (c, t) in enumerate(REGISTER_COLUMNS, 1):
        if t == "boolean":
            after = f"coalesce({_text(c, t)}, 'missing')"
            t_after = "string"
        elif t == "string":
            after, t_after = f"coalesce({c}, 'missing')", t
        else:
            after, t_after = f"coalesce({c}, 0)", t
        parts.append(
            f"SELECT '{c}' AS \"column\", {i}::BIGINT AS position, '{t}' AS type_before, "
            f"'{t_after}' AS type_after, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls_before, "
            f"0::BIGINT AS nulls_after, count(DISTINCT {c})::BIGINT AS distinct_before, "
            f"count(DISTINCT {after})::BIGINT AS distinct_after FROM train_values")
    return _union(parts)


COMPARE_PROFILES_SQL = _compare_sql()


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise Pearson correlation of the numeric features."""
    return P.correlation_matrix(load_register(spark, base), NUMERIC_FEATURES)


def _corr_sql() -> str:
    parts = []
    for a in NUMERIC_FEATURES:
        for b in NUMERIC_FEATURES:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS n, "
                f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 "
                f"OR stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) = 0 "
                f"OR stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
                + ("ELSE 1.0 END" if a == b else f"ELSE greatest(-1.0, least(1.0, corr({a}, {b}))) END")
                + " AS r FROM train_values")
    return _union(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def redundant_column_check(spark: SparkSession, base: str) -> DataFrame:
    """For each ordered pair of text columns, whether the first determines
    the second."""
    return P.redundant_column_check(load_register(spark, base), TEXT_COLUMNS)


def _redundant_sql() -> str:
    parts = []
    for a in TEXT_COLUMNS:
        for b in TEXT_COLUMNS:
            if a == b:
                continue
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(DISTINCT {a})::BIGINT AS distinct_a, "
                f"count(DISTINCT ({a}, {b}))::BIGINT AS distinct_pairs, "
                f"count(DISTINCT {a}) = count(DISTINCT ({a}, {b})) AS determines "
                f"FROM train_values WHERE {a} IS NOT NULL AND {b} IS NOT NULL")
    return _union(parts)


REDUNDANT_COLUMN_CHECK_SQL = _redundant_sql()


def unseen_category_report(spark: SparkSession, base: str) -> DataFrame:
    """Per categorical column: test rows whose value never occurs in train
    (null counts as 'missing' on both sides)."""
    train = fill_by_type(load_register(spark, base).select(*CATEGORICAL_FEATURES))
    test = fill_by_type(load_register(spark, base, "test_values").select(*CATEGORICAL_FEATURES))
    seen = P.cells(train).distinct()
    test_cells = P.cells(test)
    unseen = test_cells.join(seen, ["column", "value"], "left_anti")
    per_col = unseen.groupBy("column").agg(
        F.count(F.lit(1)).cast("bigint").alias("unseen_rows"),
        F.count_distinct("value").cast("bigint").alias("unseen_values"))
    test_rows = P.table_shape(test).select("rows").scalar()
    names = spark.createDataFrame([(c,) for c in CATEGORICAL_FEATURES], "column string")
    out = names.join(per_col, "column", "left").withColumn("test_rows", test_rows)
    return out.select(
        "column", "test_rows",
        F.coalesce("unseen_rows", F.lit(0)).cast("bigint").alias("unseen_rows"),
        F.coalesce("unseen_values", F.lit(0)).cast("bigint").alias("unseen_values"),
        (F.coalesce("unseen_rows", F.lit(0)) / F.col("test_rows")).alias("unseen_share"))


def _unseen_sql() -> str:
    parts = []
    for c, t in _CATEGORICAL:
        v = f"coalesce({_text(c, t)}, 'missing')"
        parts.append(
            f"SELECT '{c}' AS \"column\", (SELECT count(*) FROM test_values)::BIGINT AS test_rows, "
            f"count(*)::BIGINT AS unseen_rows, count(DISTINCT v)::BIGINT AS unseen_values, "
            f"count(*) / (SELECT count(*) FROM test_values) AS unseen_share "
            f"FROM (SELECT {v} AS v FROM test_values) t "
            f"WHERE v NOT IN (SELECT {v} FROM train_values)")
    return _union(parts)


UNSEEN_CATEGORY_REPORT_SQL = _unseen_sql()


def approx_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of the numeric features in one pass."""
    from wellspring.operators.distributions import approx_quartiles as _aq
    return _aq(load_register(spark, base), NUMERIC_FEATURES)
