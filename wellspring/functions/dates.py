"""Date parsing and the three pump ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, strict: bool = False) -> Column:
    """Parse text written exactly as a valid ``YYYY-MM-DD`` calendar date.

    Lenient (default): anything else gives null. Strict: a non-null value
    that is not such a date fails the query.
    """
    c = _col(c)
    shaped = c.rlike(ISO_DATE)
    lenient = F.when(shaped, F.try_to_date(c, "yyyy-MM-dd"))
    if not strict:
        return lenient
    return (F.when(c.isNull(), F.lit(None).cast("date"))
             .when(lenient.isNotNull(), lenient)
             .otherwise(F.raise_error(F.concat(
                 F.lit("unparseable date: "), c)).cast("date")))


def date_parts(c: str | Column) -> tuple[Column, Column]:
    """(year, month) of a date column, as bigint."""
    c = _col(c)
    return F.year(c).cast("bigint"), F.month(c).cast("bigint")


def age_as_of(year: str | Column, as_of: int = 2026) -> Column:
    """Fixed year minus construction year; a 0 year stays a year (2026)."""
    return (F.lit(as_of) - _col(year)).cast("bigint")


def age_at_record(date_text: str | Column, year: str | Column) -> Column:
    """Recording year minus construction year; null when the year is 0 or
    null or the date does not parse; negative ages kept."""
    rec = F.year(parse_date(date_text)).cast("bigint")
    return (rec - F.nullif(_col(year), F.lit(0))).cast("bigint")


def validated_age(date_text: str | Column, year: str | Column,
                  lo: int = 0, hi: int = 100) -> Column:
    """Age at recording, null outside ``lo..hi`` inclusive."""
    age = age_at_record(date_text, year)
    return F.when(age.between(lo, hi), age)
