"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bool_to_text(c: str | Column) -> Column:
    """Booleans written as ``True``/``False``; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def name_key(c: str | Column) -> Column:
    """Matching key for a free-text name: runs of white space collapsed to one
    space, trimmed, lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
