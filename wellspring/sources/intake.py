"""Typing a raw register delivery (every column text) to register types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.schema import REGISTER_COLUMNS

# Missing-value tokens of a delivery, matched exactly and case-sensitively.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "None", "null", "NULL", "NaN", "nan")
# Whole numbers: optional sign, digits, optionally '.' and only zeros.
BIGINT_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"
# Decimal or exponent numbers.
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TRUE_TEXT = ("True", "true", "TRUE")
FALSE_TEXT = ("False", "false", "FALSE")


def null_tokens(c: Column) -> Column:
    return F.when(~c.isin(*MISSING_TOKENS), c)


def typed(c: Column, sql_type: str) -> Column:
    """Text cell to ``sql_type``; anything that does not fit becomes null."""
    v = null_tokens(c)
    t = F.trim(v)
    if sql_type == "bigint":
        digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
        return F.when(t.rlike(BIGINT_TEXT), digits.try_cast("bigint"))
    if sql_type == "double":
        return F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))
    if sql_type == "boolean":
        return F.when(v.isin(*TRUE_TEXT), F.lit(True)).when(v.isin(*FALSE_TEXT), F.lit(False))
    return v


def type_register(df: DataFrame) -> DataFrame:
    """Type the 40 register columns of a raw delivery; other columns pass."""
    types = dict(REGISTER_COLUMNS)
    return df.withColumns({c: typed(F.col(c), t).alias(c) for c, t in types.items()})
