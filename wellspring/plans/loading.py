"""Loading and joining the register with its labels."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators.clean import drop_unlabelled as _drop_unlabelled
from wellspring.plans.base import attached, labelled
from wellspring.operators.profile import column_info
from wellspring.plans.reporting import observed, reported
from wellspring.session import written
from wellspring.sources.csv import read_csv


def load_register_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Load CSV files into typed tables, written, and report what came in: ``file,
    position, column, type, rows, non_missing`` for every column of every file.

    ``paths`` maps a table's name to its file or folder. Types follow from all cells of a
    column, and missing cells become null."""
    def one(name: str, path: str) -> DataFrame:
        table = written(read_csv(spark, path), name)
        rows = table.agg(F.count(F.lit(1))).scalar()
        return column_info(table).select(F.lit(name).alias("file"), "position", "column", "type",
                                         rows.alias("rows"), F.col("non_null").alias("non_missing"))

    return reduce(DataFrame.unionByName, [one(*item) for item in paths.items()])


def load_join_train(spark: SparkSession, base: str) -> DataFrame:
    """The training table, written: typed values inner-joined to labels on id.
    Its row and column counts are logged."""
    df = labelled(spark, base)
    df = observed(df, "load_join_train", {"rows": F.count(F.lit(1)), "columns": F.max(F.lit(len(df.columns)))})
    return reported(df, "load_join_train")


LOAD_JOIN_TRAIN_SQL = ("SELECT v.*, l.status_group FROM train_values v "
                       "JOIN train_labels l ON v.id = l.id")


def attach_labels_left(spark: SparkSession, base: str) -> DataFrame:
    """Every register row with its labels; unlabelled rows kept."""
    return attached(spark, base)


ATTACH_LABELS_LEFT_SQL = ("SELECT v.*, l.status_group FROM train_values v "
                          "LEFT JOIN train_labels l ON v.id = l.id")


def drop_unlabelled(spark: SparkSession, base: str) -> DataFrame:
    """Rows a classifier can learn from: labels attached, null status
    (absent or stored) dropped."""
    return _drop_unlabelled(attached(spark, base), "status_group")


DROP_UNLABELLED_SQL = ATTACH_LABELS_LEFT_SQL + " WHERE l.status_group IS NOT NULL"
