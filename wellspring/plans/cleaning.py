"""Cleaning jobs: fills, sentinel repair, de-duplication, dates and ages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.dates import (age_as_of, age_at_record, date_parts,
                                        parse_date, validated_age)
from wellspring.functions.status import failed_flag, normalize_label
from wellspring.operators import clean as C
from wellspring.operators.joins import keys_top_by_count
from wellspring.plans.base import labelled
from wellspring.plans.reporting import observed, reported
from wellspring.schema import REGISTER_COLUMNS, REGISTER_NAMES
from wellspring.sources.tables import load_register


def clean_fill_by_type(spark: SparkSession, base: str, table: str = "train_values") -> DataFrame:
    """Fill every null by type: text 'missing', numbers 0, booleans as the
    text 'True'/'False'/'missing'."""
    return C.fill_by_type(load_register(spark, base, table))


def _fill_sql(table: str) -> str:
    cols = []
    for c, t in REGISTER_COLUMNS:
        if t == "boolean":
            cols.append(f"coalesce(CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END, 'missing') AS {c}")
        elif t == "string":
            cols.append(f"coalesce({c}, 'missing') AS {c}")
        else:
            cols.append(f"coalesce({c}, 0) AS {c}")
    return f"SELECT {', '.join(cols)} FROM {table}"


CLEAN_FILL_BY_TYPE_SQL = _fill_sql("train_values")

# Text columns whose nulls the repair fills with 'unknown'.
UNKNOWN_FILL_COLUMNS = ["management", "payment", "water_quality", "source", "extraction_type"]
# Sentinel columns whose zeros the repair turns into nulls.
REPAIR_ZERO_COLUMNS = ["construction_year", "population", "gps_height", "longitude"]
# Ten columns that only repeat another column.
REDUNDANT_COLUMNS = ["scheme_name", "payment", "extraction_type", "extraction_type_class",
                     "quantity_group", "water_quality", "waterpoint_type", "source",
                     "source_class", "management_group"]


def repair_sentinels(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the repaired labelled table: 'unknown' fills, sentinel zeros to null,
    ten redundant columns dropped. The zero audit (all-three zeros, zero
    longitude, zero year and longitude) is counted on the way, before the
    repair, in the same pass."""
    df = labelled(spark, base)

    def z(c: str):
        return F.coalesce(F.col(c) == 0, F.lit(False))

    df = observed(df, "repair_sentinels", {
        "zero_year_population_height": F.count_if(
            z("construction_year") & z("population") & z("gps_height")),
        "zero_longitude": F.count_if(z("longitude")),
        "zero_year_and_longitude": F.count_if(z("construction_year") & z("longitude"))})
    df = C.fill_constant(df, UNKNOWN_FILL_COLUMNS, "unknown")
    df = C.zero_to_null(df, REPAIR_ZERO_COLUMNS)
    return reported(C.drop_columns(df, REDUNDANT_COLUMNS), "repair_sentinels")


def _repair_sql() -> str:
    cols = []
    for c in REGISTER_NAMES + ["status_group"]:
        if c in REDUNDANT_COLUMNS:
            continue
        if c in UNKNOWN_FILL_COLUMNS:
            cols.append(f"coalesce({c}, 'unknown') AS {c}")
        elif c in REPAIR_ZERO_COLUMNS:
            cols.append(f"nullif({c}, 0) AS {c}")
        else:
            cols.append(c)
    return (f"SELECT {', '.join(cols)} FROM (SELECT v.*, l.status_group FROM train_values v "
            f"JOIN train_labels l ON v.id = l.id)")


REPAIR_SENTINELS_SQL = _repair_sql()


def drop_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct register row with its number of copies; the
    number of removed rows is reported."""
    out = C.drop_duplicate_rows(load_register(spark, base))
    out = observed(out, "drop_duplicate_rows", {"rows_removed": F.sum(F.col("copies") - 1)})
    return reported(out, "drop_duplicate_rows")


DROP_DUPLICATE_ROWS_SQL = (f"SELECT {', '.join(REGISTER_NAMES)}, count(*)::BIGINT AS copies "
                           f"FROM train_values GROUP BY ALL")


def latest_record_per_id(spark: SparkSession, base: str) -> DataFrame:
    """One record per water point: the most recently recorded survey."""
    df = load_register(spark, base).withColumn("_d", parse_date("date_recorded"))
    out = C.latest_per_key(
        df, "id", [F.col("_d").isNotNull(), F.col("_d")],
        extra={"versions": F.count(F.lit(1)).cast("bigint"), "recorded_on": F.max("_d")})
    return out.drop("_d")


def parse_record_dates(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Recording dates parsed (lenient by default; ``strict`` fails on the
    first non-null unparseable date) with year and month."""
    df = load_register(spark, base).select("id", "date_recorded")
    d = parse_date("date_recorded", strict=strict)
    year, month = date_parts(F.col("recorded_on"))
    return df.withColumn("recorded_on", d).select(
        "id", "date_recorded", "recorded_on", year.alias("year_recorded"),
        month.alias("month_recorded"))


_DATE_SQL = ("CASE WHEN regexp_matches(date_recorded, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
             "THEN try_strptime(date_recorded, '%Y-%m-%d')::DATE END")
PARSE_RECORD_DATES_SQL = f"""
SELECT id, date_recorded, d AS recorded_on, year(d)::BIGINT AS year_recorded, month(d)::BIGINT AS month_recorded
FROM (SELECT id, date_recorded, {_DATE_SQL} AS d FROM train_values)
"""


def pump_ages(spark: SparkSession, base: str) -> DataFrame:
    """The three pump ages: as of 2026, at recording, and at recording
    limited to 0..100 years."""
    df = load_register(spark, base)
    return df.select(
        "id", "construction_year",
        F.year(parse_date("date_recorded")).cast("bigint").alias("record_year"),
        age_as_of("construction_year").alias("age_2026"),
        age_at_record("date_recorded", "construction_year").alias("age_at_record"),
        validated_age("date_recorded", "construction_year").alias("validated_age"))


PUMP_AGES_SQL = f"""
SELECT id, construction_year, ry AS record_year, (2026 - construction_year)::BIGINT AS age_2026,
       (ry - nullif(construction_year, 0))::BIGINT AS age_at_record,
       CASE WHEN ry - nullif(construction_year, 0) BETWEEN 0 AND 100
            THEN ry - nullif(construction_year, 0) END::BIGINT AS validated_age
FROM (SELECT *, year({_DATE_SQL})::BIGINT AS ry FROM train_values)
"""


def failure_flags(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased status and the binary failed flag per labelled row."""
    return labelled(spark, base).select(
        "id", "status_group", normalize_label("status_group").alias("status_lower"),
        failed_flag("status_group").alias("is_failed"))


FAILURE_FLAGS_SQL = """
SELECT v.id, l.status_group, lower(l.status_group) AS status_lower,
       CASE WHEN lower(l.status_group) = 'non functional' THEN 1 ELSE 0 END::BIGINT AS is_failed
FROM train_values v JOIN train_labels l ON v.id = l.id
"""


def lump_rare_categories(spark: SparkSession, base: str, top_n: int = 20) -> DataFrame:
    """Installer names outside the ``top_n`` most frequent become 'other'."""
    df = load_register(spark, base).select("id", "installer")
    top = keys_top_by_count(df, ["installer"], top_n).select("installer")
    return C.lump_rare(df, "installer", top, name="installer_lumped")


LUMP_RARE_CATEGORIES_SQL = """
WITH t AS (SELECT installer FROM train_values WHERE installer IS NOT NULL
           GROUP BY installer ORDER BY count(*) DESC, installer LIMIT 20)
SELECT id, installer, CASE WHEN installer IS NULL THEN NULL
                           WHEN installer IN (SELECT installer FROM t) THEN installer
                           ELSE 'other' END AS installer_lumped
FROM train_values
"""
