"""Edge clauses with expected rows written out; the values are made up here."""

from __future__ import annotations

from pyspark.sql import functions as F

from wellspring.functions.text import name_key
from wellspring.operators.distributions import box_stats, with_empty
from wellspring.sources.intake import typed
from wellspring.sources.tables import load_reports
from wellspring.streaming import reports


def test_column_without_values_keeps_its_row(spark):
    cells = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "column string, value double")
    rows = {r["column"]: r for r in with_empty(box_stats(cells, ["column"]), ["a", "b"]).collect()}
    assert (rows["a"]["median"], rows["a"]["n"]) == (2.0, 2)
    assert (rows["b"]["median"], rows["b"]["n"], rows["b"]["outliers"]) == (None, 0, 0)


def test_number_text_ends_where_the_cell_ends(spark):
    df = spark.createDataFrame([(" 12 ",), ("12\n",), ("12.0",)], "v string")
    assert [r[0] for r in df.select(typed(F.col("v"), "bigint")).collect()] == [12, None, 12]


def test_name_key_ignores_leading_tabs(spark):
    df = spark.createDataFrame([("\tDistrict  Office ",)], "v string")
    assert df.select(name_key("v")).first()[0] == "district office"


def test_no_report_is_lost_when_files_are_out_of_order(spark, small, tmp_path):
    every = load_reports(spark, small)
    every.repartition(4, "report_id").write.parquet(str(tmp_path / "reports"))
    landed = reports.land_reports(spark, str(tmp_path / "reports"), str(tmp_path / "run"))
    assert landed.count() == every.select("report_id").distinct().count()
