"""Status label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspring.schema import CLASSES, FAILED_CLASS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c: str | Column) -> Column:
    """Lower-case a label without trimming; null stays null."""
    return F.lower(_col(c))


def flag_equals(c: str | Column, value: str) -> Column:
    """1 when the column equals ``value``, else 0 (null included)."""
    return F.when(_col(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def failed_flag(c: str | Column = "status_group") -> Column:
    """1 when the lower-cased (untrimmed) status is ``non functional``."""
    return flag_equals(normalize_label(c), FAILED_CLASS)


def usable_status(c: str | Column = "status_group") -> Column:
    """Trimmed, lower-cased status when it names one of the three classes,
    else null (covers ``unknown``, null and any other text)."""
    norm = F.lower(F.trim(_col(c)))
    return F.when(norm.isin(*CLASSES), norm)
