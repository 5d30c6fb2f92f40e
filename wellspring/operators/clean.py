"""Cleaning: projections, fills, sentinel repair, de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.functions.text import bool_to_text


def select_columns(df: DataFrame, cols: Sequence[str],
                   ignore_missing: bool = False) -> DataFrame:
    present = set(df.columns)
    missing = [c for c in cols if c not in present]
    if missing and not ignore_missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*[c for c in cols if c in present])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop named columns; unlike ``DataFrame.drop`` unknown names fail."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*cols)


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Keep ``numeric`` or ``categorical`` (text and boolean) columns."""
    if kind == "numeric":
        want = (T.NumericType,)
    elif kind == "categorical":
        want = (T.StringType, T.BooleanType)
    else:
        raise ValueError(kind)
    return df.select(*[f.name for f in df.schema.fields
                       if isinstance(f.dataType, want) and f.name not in exclude])


def split_features_target(df: DataFrame, key: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Features frame and target frame, both keeping the key."""
    return df.drop(target), df.select(key, target)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def informative_values(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is neither 0 nor null."""
    return df.where(F.nullif(F.col(col), F.lit(0)).isNotNull())


def fill_constant(df: DataFrame, cols: Sequence[str], value: str = "unknown") -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def fill_by_type(df: DataFrame, text: str = "missing", number: int = 0,
                 exclude: Sequence[str] = ()) -> DataFrame:
    """No nulls remain: text nulls become ``text``, numeric nulls ``number``
    and booleans become the text ``True``/``False``/``text``. Idempotent."""
    out = {}
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BooleanType):
            out[f.name] = F.coalesce(bool_to_text(c), F.lit(text))
        elif isinstance(f.dataType, T.StringType):
            out[f.name] = F.coalesce(c, F.lit(text))
        elif isinstance(f.dataType, T.NumericType):
            out[f.name] = F.coalesce(c, F.lit(number).cast(f.dataType))
    return df.withColumns(out)


def stringify_categoricals(df: DataFrame, cols: Sequence[str],
                           null_token: str = "missing") -> DataFrame:
    """Make categorical columns uniform text; booleans as ``True``/``False``."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = {}
    for c in cols:
        col = F.col(c)
        txt = bool_to_text(col) if isinstance(types[c], T.BooleanType) else col.cast("string")
        out[c] = F.coalesce(txt, F.lit(null_token))
    return df.withColumns(out)


def zero_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sentinel zeros become null."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(0)) for c in cols})


def null_outside_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    return df.withColumn(col, F.when(F.col(col).between(lo, hi), F.col(col)))


def coerce_numeric(df: DataFrame, cols: Sequence[str], to: str = "double") -> DataFrame:
    """Unparseable values become null instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(to) for c in cols})


def drop_duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal to nulls) with its copy count.

    A plain aggregate over every column: map-side partial aggregation folds
    repeated rows before the shuffle."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias(count_name))


def drop_unlabelled(df: DataFrame, target: str) -> DataFrame:
    return df.where(F.col(target).isNotNull())


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column],
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (nulls lose).

    Uses an aggregate of ``max_by`` over a struct of the row, so a hot key is
    folded by partial aggregation instead of being sorted in one task."""
    cols = [c for c in df.columns]
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    ordering = F.struct(*order)
    aggs = [F.max_by(row, ordering).alias("_row")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    picked = df.groupBy(key).agg(*aggs)
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols],
                         *(extra or {}).keys())


def lump_rare(df: DataFrame, col: str, top: DataFrame, other: str = "other",
              name: str | None = None) -> DataFrame:
    """``col`` when its value is in ``top`` (one column, bounded size, so
    broadcast), ``other`` when not, null when null."""
    name = name or f"{col}_lumped"
    kept = F.broadcast(top.select(F.col(col).alias("_kept")))
    joined = df.join(kept, df[col] == kept["_kept"], "left")
    return joined.withColumn(
        name, F.when(F.col(col).isNull(), F.lit(None).cast("string"))
               .when(F.col("_kept").isNotNull(), F.col(col))
               .otherwise(F.lit(other))).drop("_kept")
