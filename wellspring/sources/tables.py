"""Typed readers for the Parquet tables of a register folder.

Readers with a schema select and cast its columns: added columns are left out, a
missing one is an error. ``load_table`` without a schema shows a file as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring import schema as S


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str,
               expected: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from folder ``base``, cast to ``expected``."""
    df = spark.read.parquet(table_path(base, name))
    if expected is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in expected.fields])


def load_register(spark: SparkSession, base: str,
                  name: str = "train_values") -> DataFrame:
    """Register values (``train_values`` or ``test_values``), 40 columns."""
    return load_table(spark, base, name, S.REGISTER_SCHEMA)


def load_labels(spark: SparkSession, base: str,
                name: str = "train_labels") -> DataFrame:
    return load_table(spark, base, name, S.LABELS_SCHEMA)


def load_reports(spark: SparkSession, base: str,
                 name: str = "status_reports") -> DataFrame:
    return load_table(spark, base, name, S.REPORTS_SCHEMA)


def load_intake(spark: SparkSession, base: str,
                name: str = "intake_values") -> DataFrame:
    """A raw delivery: every register column as text."""
    return load_table(spark, base, name, S.INTAKE_SCHEMA)
