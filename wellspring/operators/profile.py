"""Profiling: shapes, types, nulls, zeros, duplicates and distinct counts.

Per-column statistics that need no grouping are computed in one aggregate
over the table (one scan, no shuffle beyond the final merge). Statistics per
value (distinct counts, most frequent value) unpivot the table into
``(column, value)`` cells and aggregate those, so the number of scans does
not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.functions.text import bool_to_text
from wellspring.operators.common import rank_by
from wellspring.schema import sql_type
from wellspring.session import written


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _per_column(df: DataFrame, metrics: dict[str, callable],
                cols: Sequence[str] | None = None) -> DataFrame:
    """One aggregate pass computing ``metrics[m](column)`` for each column,
    returned long: ``position, column, type, <metric>...``."""
    cols = list(cols) if cols is not None else df.columns
    types = {f.name: sql_type(f.dataType) for f in df.schema.fields}
    positions = {c: i for i, c in enumerate(df.columns, start=1)}
    aggs = []
    for i, c in enumerate(cols):
        for m, fn in metrics.items():
            aggs.append(fn(c).alias(f"m{i}_{m}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(positions[c]).cast("bigint").alias("position"),
                 F.lit(c).alias("column"), F.lit(types[c]).alias("type"),
                 *[F.col(f"m{i}_{m}").alias(m) for m in metrics])
        for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def cell_text(df: DataFrame, c: str) -> Column:
    """A cell as exact text for value counting: booleans ``True``/``False``,
    doubles with -0.0 folded into 0.0, everything else cast."""
    dt = df.schema[c].dataType
    col = _q(c)
    if isinstance(dt, T.BooleanType):
        return bool_to_text(col)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.when(col == 0, F.lit(0.0)).otherwise(col).cast("string")
    return col.cast("string")


def cells(df: DataFrame, cols: Sequence[str] | None = None,
          keep_null: bool = False) -> DataFrame:
    """Unpivot to one row per cell: ``column, value`` (text)."""
    cols = list(cols) if cols is not None else df.columns
    arr = F.array(*[F.struct(F.lit(c).alias("column"),
                             cell_text(df, c).alias("value")) for c in cols])
    out = df.select(F.inline(arr))
    return out if keep_null else out.where(F.col("value").isNotNull())


def value_frequencies(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column, value, n``: count of each non-null value of each column.
    Partial aggregation folds hot values before the shuffle."""
    return cells(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.lit(len(df.columns)).cast("bigint").alias("columns"))


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, SQL type and non-null count of every column."""
    out = _per_column(df, {"non_null": lambda c: F.count(_q(c)).cast("bigint")})
    return out.select("position", "column", "type", "non_null")


def dtype_counts(df: DataFrame) -> DataFrame:
    """Columns per SQL type, from the schema alone (no data is read)."""
    counts: dict[str, int] = {}
    for f in df.schema.fields:
        counts[sql_type(f.dataType)] = counts.get(sql_type(f.dataType), 0) + 1
    schema = "type string, columns bigint"
    return df.sparkSession.createDataFrame(sorted(counts.items()), schema)


def null_counts(df: DataFrame) -> DataFrame:
    out = _per_column(df, {"nulls": lambda c: F.count_if(_q(c).isNull()).cast("bigint")})
    return out.select("column", "nulls", (F.col("nulls") > 0).alias("has_null"))


def null_totals(df: DataFrame) -> DataFrame:
    """Null cells, columns with a null and rows with a null, in one pass."""
    per_col = [F.count_if(_q(c).isNull()) for c in df.columns]
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | _q(c).isNull()
    wide = df.agg(*[x.alias(f"n{i}") for i, x in enumerate(per_col)],
                  F.count_if(any_null).alias("rows_with_nulls"))
    cols = [F.col(f"n{i}") for i in range(len(per_col))]
    total = cols[0]
    with_null = (cols[0] > 0).cast("bigint")
    for c in cols[1:]:
        total = total + c
        with_null = with_null + (c > 0).cast("bigint")
    return wide.select(total.cast("bigint").alias("null_cells"),
                       with_null.cast("bigint").alias("columns_with_nulls"),
                       F.col("rows_with_nulls").cast("bigint"))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with nulls, worst first: count, percent of rows (2 places,
    half to even) and rank."""
    from wellspring.functions.numeric import round_half_even
    out = _per_column(df, {
        "missing": lambda c: F.count_if(_q(c).isNull()).cast("bigint"),
        "total": lambda c: F.count(F.lit(1)).cast("bigint")})
    out = out.where(F.col("missing") > 0).select(
        "column", "missing",
        round_half_even(F.lit(100.0) * F.col("missing") / F.col("total"), 2).alias("missing_pct"))
    return rank_by(out, [F.col("missing").desc(), F.col("column").asc()])


def zero_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    out = _per_column(df, {
        "zeros": lambda c: F.count_if(_q(c) == 0).cast("bigint"),
        "total": lambda c: F.count(F.lit(1)).cast("bigint")}, cols)
    out = out.select("column", "zeros",
                     F.try_divide(F.lit(100.0) * F.col("zeros"), F.col("total")).alias("zero_pct"))
    return rank_by(out, [F.col("zeros").desc(), F.col("column").asc()])


def zero_overlap(df: DataFrame, column_sets: dict[str, Sequence[str]]) -> DataFrame:
    """Rows where every column of a set equals 0 (null is not 0), per set."""
    aggs = []
    for i, (name, cols) in enumerate(column_sets.items()):
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.coalesce(_q(c) == 0, F.lit(False))
        aggs.append(F.count_if(cond).alias(f"s{i}"))
    wide = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(name).alias("column_set"),
                             F.col(f"s{i}").cast("bigint").alias("rows"))
                    for i, name in enumerate(column_sets)])
    return wide.select(F.inline(arr))


def duplicate_count(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows that repeat an earlier row over ``subset`` (nulls equal):
    sum over distinct rows of (copies - 1)."""
    cols = list(subset) if subset is not None else df.columns
    grouped = df.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias("_k"))
    return grouped.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint")
                       .alias("duplicates"))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column, ``column, distinct``;
    columns without values get 0."""
    cols = list(cols) if cols is not None else df.columns
    per_value = cells(df.select(*[_q(c) for c in cols])).distinct()
    found = per_value.groupBy("column").agg(F.count(F.lit(1)).cast("bigint").alias("distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(found, "column", "left")
                 .select("column", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct")))


def cardinality(df: DataFrame) -> DataFrame:
    out = distinct_counts(df)
    return rank_by(out, [F.col("distinct").desc(), F.col("column").asc()])


def approx_cardinality(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column.

    Cells are unpivoted and sketched per column: each partition builds one
    small sketch per column and only sketches are shuffled, never values.
    ``rsd`` is the relative standard deviation of an estimate."""
    est = cells(df).groupBy("column").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("distinct_estimate"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")
    out = names.join(est, "column", "left").select(
        "column", F.coalesce("distinct_estimate", F.lit(0)).cast("bigint").alias("distinct_estimate"))
    return rank_by(out, [F.col("distinct_estimate").desc(), F.col("column").asc()])


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, linear-interpolated quartiles, max."""
    cols = list(cols) if cols is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    from wellspring.operators.quantiles import quantiles
    metrics = {
        "count": lambda c: F.count(_q(c)).cast("bigint"),
        "mean": lambda c: F.avg(_q(c)).cast("double"),
        "std": lambda c: F.stddev_samp(_q(c)).cast("double"),
        "min": lambda c: F.min(_q(c)).cast("double"),
        "max": lambda c: F.max(_q(c)).cast("double"),
    }
    arr = F.array(*[F.struct(F.lit(c).alias("column"), _q(c).cast("double").alias("value")) for c in cols])
    q = quantiles(df.select(F.inline(arr)), ["column"], [0.25, 0.5, 0.75]).drop("n")
    out = _per_column(df, metrics, cols).join(q, "column", "left")
    return out.select("column", "count", "mean", "std", "min",
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("p75"), "max")


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, unique, most frequent value (ties to the smallest) and its
    frequency, for text and boolean columns."""
    cols = list(cols) if cols is not None else [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    freq = value_frequencies(df, cols)
    stats = freq.groupBy("column").agg(
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"))
    counts = _per_column(df, {"count": lambda c: F.count(_q(c)).cast("bigint")}, cols)
    return (counts.join(stats, "column", "left")
                  .select("column", "count",
                          F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
                          "top", "freq"))


def describe_all(df: DataFrame) -> DataFrame:
    """Numeric statistics for numeric columns, frequency statistics for the
    others; the statistics that do not apply are null."""
    num = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    cat = [f.name for f in df.schema.fields
           if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    parts = []
    if num:
        parts.append(describe_numeric(df, num))
    if cat:
        parts.append(describe_categorical(df, cat))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select("column", "count", "unique", "top", "freq", "mean", "std",
                      "min", "p25", "median", "p75", "max")


def missingness_by_range(df: DataFrame, key: str = "id", buckets: int = 20) -> DataFrame:
    """Null share of every column within equal-width ranges of ``key``.

    The key's min and max are scalar subqueries, so no row is collected."""
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    k = _q(key)
    bucket = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((k - lo).cast("double") * F.lit(float(buckets))
                        / (hi - lo).cast("double")) + F.lit(1), F.lit(buckets))).cast("bigint")
    keyed = df.withColumn("_bucket", bucket)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_q(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = keyed.groupBy("_bucket").agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("bigint").alias("nulls"))
                    for i, c in enumerate(df.columns)])
    return wide.select(F.col("_bucket").alias("bucket"), F.col("_rows").cast("bigint").alias("rows"),
                       F.inline(arr)).select(
        "bucket", "column", "rows", "nulls",
        (F.col("nulls") / F.col("rows")).alias("null_share"))


# Missing-value tokens of a raw delivery (exact, case-sensitive).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "None", "null", "NULL", "NaN", "nan")
INT_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def raw_value_type(c: Column) -> Column:
    """Type of a raw text cell: null, bool, int, float or text."""
    t = F.trim(c)
    return (F.when(c.isNull() | c.isin(*MISSING_TOKENS), F.lit("null"))
             .when(F.lower(t).isin("true", "false"), F.lit("bool"))
             .when(t.rlike(INT_TEXT), F.lit("int"))
             .when(t.rlike(DECIMAL_TEXT), F.lit("float"))
             .otherwise(F.lit("text")))


def value_type_census(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cells per (column, value type) over raw text columns."""
    arr = F.array(*[F.struct(F.lit(c).alias("column"),
                             raw_value_type(_q(c)).alias("value_type")) for c in cols])
    return (df.select(F.inline(arr)).groupBy("column", "value_type")
              .agg(F.count(F.lit(1)).cast("bigint").alias("cells")))


PLACEHOLDERS = ("", "0", "-", "none", "unknown", "missing")


def data_quality_scorecard(df: DataFrame) -> DataFrame:
    """Per column: type, rows, nulls, zeros (numeric), placeholder text
    (string), distinct values and the share of the top value."""
    types = {f.name: f.dataType for f in df.schema.fields}

    def zeros(c):
        if isinstance(types[c], T.NumericType):
            return F.count_if(_q(c) == 0).cast("bigint")
        return F.lit(None).cast("bigint")

    def placeholders(c):
        if isinstance(types[c], T.StringType):
            return F.count_if(F.lower(F.trim(_q(c))).isin(*PLACEHOLDERS)).cast("bigint")
        return F.lit(None).cast("bigint")

    base = _per_column(df, {
        "rows": lambda c: F.count(F.lit(1)).cast("bigint"),
        "nulls": lambda c: F.count_if(_q(c).isNull()).cast("bigint"),
        "zeros": zeros, "placeholders": placeholders})
    freq = value_frequencies(df).groupBy("column").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct"),
        F.max("n").alias("top_n"))
    return (base.join(freq, "column", "left").select(
        "column", "type", "rows", "nulls", "zeros", "placeholders",
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
        (F.col("top_n") / F.col("rows")).alias("top_share")))


def compare_profiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Type, nulls and distinct count of each column before and after a
    transformation, side by side by column name."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        info = _per_column(df, {"nulls": lambda c: F.count_if(_q(c).isNull()).cast("bigint")})
        dist = distinct_counts(df)
        return (info.join(dist, "column").select(
            "column", F.col("position").alias(f"position_{tag}"),
            F.col("type").alias(f"type_{tag}"), F.col("nulls").alias(f"nulls_{tag}"),
            F.col("distinct").alias(f"distinct_{tag}")))
    joined = side(before, "before").join(side(after, "after"), "column", "full")
    return joined.select(
        "column", F.coalesce("position_before", "position_after").alias("position"),
        "type_before", "type_after", "nulls_before", "nulls_after",
        "distinct_before", "distinct_after")


# Rows and bytes of text whose pairs of values are folded at once.
BLOCK_ROWS = 1 << 18
BLOCK_BYTES = 64 << 20
# Flags that fit in one number.
FLAGS = 63


def _value_numbers(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each cell's value within ``column``, null cells last, and two
    64-bit hashes of every value."""
    chunks = column.dictionary_encode().chunks
    values = chunks[-1].dictionary.to_pylist()
    numbers = np.concatenate([c.indices.fill_null(len(values)).to_numpy(zero_copy_only=False) for c in chunks])
    digests = b"".join(blake2b(v, digest_size=16).digest() for v in values)
    return numbers.astype(np.int64), np.frombuffer(digests, dtype=np.uint64).reshape(-1, 2)


def _distinct_numbers(numbers: np.ndarray, size: int) -> np.ndarray:
    """The distinct ``numbers``, all below ``size``."""
    if size > 16 * len(numbers):
        return np.unique(numbers)
    seen = np.zeros(size, dtype=bool)
    seen[numbers] = True
    return np.flatnonzero(seen)


def _folded_pairs(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of values of each two columns of ``block``, as two hashes, and
    each column's distinct values with a flag for every column that is set beside them."""
    columns = [_value_numbers(c) for c in block.columns]
    words = -(-len(columns) // FLAGS)
    beside = [np.zeros((words, len(hashes)), dtype=np.int64) for _, hashes in columns]

    def rows(kind: int, hashes: np.ndarray, flags: np.ndarray) -> pa.RecordBatch:
        x, y = (np.ascontiguousarray(hashes[:, k]).view(np.int64) for k in (0, 1))
        return pa.record_batch({"kind": pa.array(np.full(len(x), kind, dtype=np.int32)), "x": x, "y": y, "flags": flags})

    pairs = list(combinations(range(len(columns)), 2))
    for kind, (a, b) in enumerate(pairs):
        (left, left_hashes), (right, right_hashes) = columns[a], columns[b]
        width = len(right_hashes) + 1
        i, j = np.divmod(_distinct_numbers(left * width + right, (len(left_hashes) + 1) * width), width)
        both = (i < len(left_hashes)) & (j < len(right_hashes))
        i, j = i[both], j[both]
        beside[a][b // FLAGS, i] |= 1 << b % FLAGS
        beside[b][a // FLAGS, j] |= 1 << a % FLAGS
        # An odd factor tells (a, b) from (b, a) and loses no bit.
        yield rows(kind, left_hashes[i] * np.uint64(0x9E3779B97F4A7C15) + right_hashes[j], np.zeros(len(i), dtype=np.int64))
    for a, (_, hashes) in enumerate(columns):
        for word in range(words):
            yield rows(len(pairs) + a * words + word, hashes, beside[a][word])


def _fold_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS or sum(b.nbytes for b in held) >= BLOCK_BYTES:
            yield from _folded_pairs(pa.Table.from_batches(held))
            held = []
    if held:
        yield from _folded_pairs(pa.Table.from_batches(held))


def redundant_column_check(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For each ordered pair (a, b) of columns: distinct a values and
    distinct (a, b) pairs over rows where both are set, and whether a
    determines b.

    Every row has hundreds of pairs. Tasks fold the equal ones of a block of rows, so
    Spark groups and shuffles distinct pairs only, each as 128 bits of hashes."""
    texts = df.select(*[cell_text(df, c).cast("binary").alias(f"c{i}") for i, c in enumerate(cols)])
    folded = texts.mapInArrow(_fold_blocks, "kind int, x bigint, y bigint, flags bigint")
    distinct = folded.groupBy("kind", "x", "y").agg(F.bit_or("flags").alias("flags"))
    # One row per kind from here on: the count, and how many values have each flag.
    counts = distinct.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.count_if(F.getbit("flags", F.lit(k)) == 1) for k in range(min(FLAGS, len(cols)))]).alias("flagged"))
    words = -(-len(cols) // FLAGS)
    pairs = list(combinations(range(len(cols)), 2))
    both_ways = [(cols[a], cols[b], kind, len(pairs) + a * words + b // FLAGS, b % FLAGS)
                 for kind, pair in enumerate(pairs) for a, b in (pair, pair[::-1])]
    names = df.sparkSession.createDataFrame(both_ways, "col_a string, col_b string, pair int, own int, flag int")
    counts = written(counts, "value_pairs")
    found = names.join(counts.select(F.col("kind").alias("pair"), "n"), "pair", "left") \
        .join(counts.select(F.col("kind").alias("own"), "flagged"), "own", "left")
    out = found.select("col_a", "col_b", F.coalesce(F.get("flagged", "flag"), F.lit(0)).cast("bigint").alias("distinct_a"),
                       F.coalesce("n", F.lit(0)).cast("bigint").alias("distinct_pairs"))
    return out.withColumn("determines", F.col("distinct_a") == F.col("distinct_pairs"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, skipping nulls pair by pair; null
    when fewer than two rows or a constant column. Each row gives its pairs of
    values to one aggregate by pair, folded before the shuffle, with Spark's
    numerically stable co-moments."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    arr = F.array(*[F.struct(F.lit(i).alias("p"), _q(a).cast("double").alias("x"), _q(b).cast("double").alias("y"))
                    for i, (a, b) in enumerate(pairs)])
    moments = (df.select(F.inline(arr)).where("x IS NOT NULL AND y IS NOT NULL").groupBy("p")
                 .agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("c"),
                      F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy")))
    both_ways = [(i, a, b) for i, (a, b) in enumerate(pairs)] + [(i, b, a) for i, (a, b) in enumerate(pairs) if a != b]
    names = df.sparkSession.createDataFrame(both_ways, "p int, col_a string, col_b string")
    r = F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("c") / (F.col("sx") * F.col("sy")))))
    return names.join(moments, "p", "left").select(
        "col_a", "col_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0), r).alias("r"))
