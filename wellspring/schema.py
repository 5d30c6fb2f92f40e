"""The register's data model: column names, types and roles.

The register holds one row per surveyed water point: ``id``, 39 features and,
in the labels table, a three-class ``status_group``. Roles (numeric,
categorical) are derived from a schema rather than hard-coded wherever an
operator accepts an arbitrary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

KEY = "id"
TARGET = "status_group"

# The three classes of the working status, in code-point order.
CLASSES = ("functional", "functional needs repair", "non functional")
FAILED_CLASS = "non functional"

# Register columns in table order with their SQL types.
REGISTER_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"), ("amount_tsh", "double"), ("date_recorded", "string"),
    ("funder", "string"), ("gps_height", "bigint"), ("installer", "string"),
    ("longitude", "double"), ("latitude", "double"), ("wpt_name", "string"),
    ("num_private", "bigint"), ("basin", "string"), ("subvillage", "string"),
    ("region", "string"), ("region_code", "bigint"), ("district_code", "bigint"),
    ("lga", "string"), ("ward", "string"), ("population", "bigint"),
    ("public_meeting", "boolean"), ("recorded_by", "string"),
    ("scheme_management", "string"), ("scheme_name", "string"),
    ("permit", "boolean"), ("construction_year", "bigint"),
    ("extraction_type", "string"), ("extraction_type_group", "string"),
    ("extraction_type_class", "string"), ("management", "string"),
    ("management_group", "string"), ("payment", "string"),
    ("payment_type", "string"), ("water_quality", "string"),
    ("quality_group", "string"), ("quantity", "string"),
    ("quantity_group", "string"), ("source", "string"), ("source_type", "string"),
    ("source_class", "string"), ("waterpoint_type", "string"),
    ("waterpoint_type_group", "string"),
]
REGISTER_NAMES = [name for name, _ in REGISTER_COLUMNS]

_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(),
          "string": T.StringType(), "boolean": T.BooleanType(),
          "timestamp": T.TimestampType(), "date": T.DateType()}


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


REGISTER_SCHEMA = struct(REGISTER_COLUMNS)
LABELS_SCHEMA = struct([("id", "bigint"), ("status_group", "string")])
REPORTS_SCHEMA = struct([
    ("report_id", "bigint"), ("id", "bigint"), ("reported_at", "timestamp"),
    ("received_at", "timestamp"), ("channel", "string"),
    ("status_group", "string"), ("reporter", "string"), ("note", "string"),
])
INTAKE_SCHEMA = struct([("source_file", "string"), ("line_number", "bigint")]
                       + [(n, "string") for n in REGISTER_NAMES])

# The nine numeric features (every numeric column but the key).
NUMERIC_FEATURES = [n for n, t in REGISTER_COLUMNS
                    if t in ("bigint", "double") and n != KEY]
# The 30 categorical features: 28 text columns and the two booleans.
CATEGORICAL_FEATURES = [n for n, t in REGISTER_COLUMNS
                        if t in ("string", "boolean")]
TEXT_COLUMNS = [n for n, t in REGISTER_COLUMNS if t == "string"]
FEATURES = [n for n in REGISTER_NAMES if n != KEY]

# Columns holding 0 as a stand-in for "unknown".
SENTINEL_ZERO_COLUMNS = ["construction_year", "population", "gps_height",
                         "longitude"]
# Six skewed numeric columns the distribution views look at.
DISTRIBUTION_COLUMNS = ["amount_tsh", "gps_height", "longitude", "latitude",
                        "num_private", "population"]


def sql_type(dt: T.DataType) -> str:
    """SQL name of a Spark type (``bigint``, ``double``, ``string``...)."""
    return dt.simpleString()


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType)]


def categorical_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.StringType, T.BooleanType))]


def column_types(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, sql_type(f.dataType)) for f in df.schema.fields]
