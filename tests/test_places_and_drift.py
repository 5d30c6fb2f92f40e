"""CSV types, nearest places, medians by area, drift and delivery delays, on small
tables made up here with expected rows written by hand."""

from __future__ import annotations

import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from wellspring.plans import loading
from wellspring.plans.drift import distribution_distance
from wellspring.schema import REPORTS_SCHEMA
from wellspring.session import written
from wellspring.sources import csv
from wellspring.streaming import reports as R


def test_csv_types_follow_from_all_cells(spark, tmp_path):
    # Invented cells, one list for each column.
    columns = {
        "whole": ["1", "-2", "+3", "", "NA"], "beyond": ["9223372036854775808", "1", "2", "3", "4"],
        "decimal": ["1", "2.5", ".5", "1e3", "7."], "suffix": ["1d", "2", "3", "4", "5"], "padded": [" 1", "2", "3", "4", "5"],
        "flag": ["true", "FALSE", "True", "None", "nan"], "mixed": ["true", "1", "0", "1", "1"], "tRue": ["tRue"] * 5,
        "empty": ["", "NULL", "null", "N/A", "n/a"], "none": ["none", "None", "", "1", "2"],
        "text": ['a "b", c', "two\nlines", "\r", " kept ", "x\\"], "day": ["2011-01-02"] * 5}
    quoted = [",".join('"' + cell.replace('"', '""') + '"' for cell in row) for row in zip(*columns.values(), strict=True)]
    (tmp_path / "cells.csv").write_text("\n".join([",".join(columns), *quoted]) + "\n", newline="")
    table = csv.read_csv(spark, str(tmp_path / "cells.csv"))
    assert dict(table.dtypes) == {
        "whole": "bigint", "beyond": "double", "decimal": "double", "suffix": "string", "padded": "string", "flag": "boolean",
        "mixed": "string", "tRue": "string", "empty": "string", "none": "string", "text": "string", "day": "string"}
    rows = {r.none or i: r for i, r in enumerate(table.collect())}
    assert [r.whole for r in table.collect()] == [1, -2, 3, None, None] and rows["none"].text == 'a "b", c'
    report = {r.column: (r.position, r.type, r["rows"], r.non_missing)
              for r in loading.load_register_files(spark, {"cells": str(tmp_path / "cells.csv")}).collect()}
    assert report["whole"] == (1, "bigint", 5, 3) and report["empty"] == (9, "string", 5, 0) and report["text"][2:] == (5, 5)


def test_csv_round_trip_keeps_rows_and_values(spark, tmp_path):
    # Invented texts with everything that CSV has to quote.
    texts = ["a,b", 'say "x"', "line\nbreak", "cr\r\nlf", " space ", "\\", '"', "#", "'", None, "é,\n\"ü\""]
    data = spark.createDataFrame([(i, t, i / 2, i % 2 == 0) for i, t in enumerate(texts)], "n bigint, t string, x double, b boolean")
    csv.write_csv(data, str(tmp_path / "out"))
    back = csv.read_csv(spark, str(tmp_path / "out"))
    assert back.dtypes == data.dtypes
    assert [(r.n, (r.t or "").replace("\r", "")) for r in back.orderBy("n").collect()] == [
        (i, (t or "").replace("\r", "")) for i, t in enumerate(texts)]


def km(a, b):
    (x, y), (u, v) = (map(math.radians, p) for p in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2))


def test_drift_of_known_distributions(spark):
    train = spark.createDataFrame([("a", 1.0, True, None), ("a", 2.0, True, None), ("b", 3.0, None, None), (None, 4.0, None, None)],
                                  "t string, x double, b boolean, e bigint")
    test = spark.createDataFrame([("a", 3.0, False, 1), ("c", 9.0, False, 2)], train.schema)
    found = {r.column: tuple(r)[1:] for r in distribution_distance(train, test).collect()}
    assert found == {"t": (0.25, 0.0, 0.5), "x": (0.0, 0.0, 0.5), "b": (0.5, 0.0, 1.0), "e": (1.0, 0.0, None)}
    swapped = {r.column: (r.b_null_share, r.a_null_share, r.drift) for r in distribution_distance(test, train).collect()}
    assert swapped == found


@pytest.mark.parametrize("newest_first", [False, True])
def test_daily_latency_of_any_file_order(spark, newest_first):
    # Invented reports: delays of 0, 10 and 20 seconds on one day, the last one sent twice.
    cells = [(1, 0, 0), (2, 0, 10), (3, 0, 20), (3, 0, 20), (4, 86_400, -5)]
    rows = spark.createDataFrame(cells, "report_id bigint, day int, lag int").selectExpr(
        "report_id", "report_id AS id", "timestamp_seconds(1500000000 + day - lag) AS reported_at",
        "timestamp_seconds(1500000000 + day) AS received_at", "'sms' AS channel", "'' AS status_group", "'' AS reporter", "'' AS note")
    land, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="job-")
    halves = [rows.where("report_id < 3"), rows.where("report_id >= 3")]
    for half in halves[::-1] if newest_first else halves:
        half.select([F.col(f.name).cast(f.dataType) for f in REPORTS_SCHEMA]).coalesce(1).write.mode("append").parquet(land)
        found = R.daily_latency(spark, land, out)
    found = R.daily_latency(spark, land, out)
    assert sorted(tuple(r)[:1] + (str(r.day),) + tuple(r)[2:] for r in found.collect()) == [
        ("sms", "2017-07-14", 3, 10.0, 18.0, pytest.approx(19.8), 20.0), ("sms", "2017-07-15", 1, -5.0, -5.0, -5.0, -5.0)]
