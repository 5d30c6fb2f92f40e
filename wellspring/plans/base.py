"""Inputs shared by the jobs: the labelled register and its derivations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.dates import age_as_of, validated_age
from wellspring.functions.status import failed_flag, usable_status
from wellspring.operators.clean import fill_by_type
from wellspring.operators.joins import attach_labels, join_labels
from wellspring.sources.tables import load_labels, load_register


def labelled(spark: SparkSession, base: str) -> DataFrame:
    """Inner join of register values and labels on id (a x b rows per id)."""
    return join_labels(load_register(spark, base), load_labels(spark, base))


def attached(spark: SparkSession, base: str) -> DataFrame:
    """Left join: every register row, unlabelled ones with null status."""
    return attach_labels(load_register(spark, base), load_labels(spark, base))


def with_failed(df: DataFrame) -> DataFrame:
    return df.withColumn("is_failed", failed_flag("status_group"))


def with_validated_age(df: DataFrame, name: str = "pump_age") -> DataFrame:
    return df.withColumn(name, validated_age("date_recorded", "construction_year"))


def with_age_2026(df: DataFrame, name: str = "pump_age") -> DataFrame:
    """Age as of 2026 after the type-based fill (unknown year counts as 0)."""
    return df.withColumn(name, age_as_of(F.coalesce("construction_year", F.lit(0))))


def filled(df: DataFrame) -> DataFrame:
    """The type-based fill: no nulls, booleans as text."""
    return fill_by_type(df)


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Labelled rows whose normalised status is one of the three classes;
    ``label_text`` carries that class."""
    df = labelled(spark, base).withColumn("label_text", usable_status("status_group"))
    return df.where(F.col("label_text").isNotNull())
