"""Availability, survival, access, duplicates, tests of independence and the failure
forecast, on small tables made up here with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from wellspring.functions.chances import chi_square_tail
from wellspring.operators.independence import chi_square_tests, kruskal_wallis_tests
from wellspring.plans import forecast, service

UTC = dt.timezone.utc
WORKS, FAILED = "functional", "non functional"


def made_reports(spark, rows):
    """Invented reports ``(id, day of 2018, status)``, received an hour after they were made."""
    made = []
    for n, (point, day, status) in enumerate(rows):
        at = dt.datetime(2018, 1, 1, tzinfo=UTC) + dt.timedelta(days=day)
        made.append((point, at, at + dt.timedelta(hours=1), n, status))
    return spark.createDataFrame(made, "id bigint, reported_at timestamp, received_at timestamp, report_id bigint, status string")


def test_hours_are_split_where_months_begin(spark):
    # Works from 30 January, failed from 2 February, works again from 4 to 5 February.
    reports = made_reports(spark, [(1, 29, WORKS), (1, 32, FAILED), (1, 34, WORKS), (2, 35, WORKS)])
    hours = {(r.id, str(r.month)): (r.observed / service.HOUR_MICROS, r.working / service.HOUR_MICROS)
             for r in service.monthly_hours(reports).collect()}
    assert hours == {(1, "2018-01-01"): (48, 48), (1, "2018-02-01"): (96, 48)}


def test_spells_end_with_a_failure_or_the_last_report(spark):
    reports = made_reports(spark, [(1, 0, WORKS), (1, 5, "functional needs repair"), (1, 9, FAILED), (1, 10, FAILED),
                                   (1, 20, WORKS), (1, 26, WORKS), (2, 3, FAILED), (3, 7, WORKS)])
    spells = sorted((r.id, r.days, r.failed) for r in service.working_spells(reports).collect())
    assert spells == [(1, 6, False), (1, 9, True), (3, 0, False)]


def test_survival_counts_spells_that_lasted_as_long(spark):
    spells = spark.createDataFrame([("a", 1, True), ("a", 2, False), ("a", 3, True), ("a", 3, True), ("a", 4, False), ("b", 5, False)],
                                   "kind string, days bigint, failed boolean")
    curve = [(r.kind, r.days, r.at_risk, r.failures, round(r.survival, 9)) for r in service.survival(spells, "kind").orderBy("days").collect()]
    assert curve == [("a", 1, 5, 1, 0.8), ("a", 3, 3, 2, round(0.8 / 3, 9))]


def test_points_count_once_in_each_area(spark):
    register = spark.createDataFrame([(1, "r", "l", "w", 10), (1, "r", "l", "w", 30), (1, "r", "l", None, 20), (2, "r", "m", "w", 0), (3, None, "l", "w", 5)],
                                     "id bigint, region string, lga string, ward string, population bigint")
    status = spark.createDataFrame([(1, WORKS), (2, FAILED)], "id bigint, status string")
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in service.access_by_area(register, status).collect()}
    assert rows["total", "(all)", "(all)", "(all)"] == (3, 1, 1, 1, 30, 0, 1)
    assert rows["ward", "r", "l", "missing"] == (1, 1, 0, 0, 20, 0, 0)
    assert rows["region", "missing", "(all)", "(all)"] == (1, 0, 0, 1, 0, 0, 0)
    assert len(rows) == 1 + 2 + 3 + 4


def test_reports_come_before_labels_that_agree(spark):
    labels = spark.createDataFrame([(1, FAILED), (2, " Functional"), (2, WORKS), (3, WORKS), (3, FAILED), (4, None)], "id bigint, status_group string")
    status = service.current_status(made_reports(spark, [(1, 1, FAILED), (1, 2, WORKS)]), labels)
    assert {tuple(r) for r in status.collect()} == {(1, WORKS), (2, WORKS)}


@pytest.mark.parametrize("statistic,degrees,chance", [
    (3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (7.814727903251179, 3, 0.05), (18.307038053275146, 10, 0.05), (0.0, 4, 1.0)])
def test_chances_match_published_tables(statistic, degrees, chance):
    assert abs(chi_square_tail(statistic, degrees) - chance) < 1e-9


def test_statistics_of_small_tables(spark):
    # 10 and 20 of one value, 30 and 40 of the other; a feature with one value can't be tested.
    cells = [("f", v, c) for v, c, n in (("x", "p", 10), ("x", "q", 20), ("y", "p", 30), ("y", "q", 40)) for _ in range(n)] + [("g", "x", "p")]
    rows = {r.feature: r for r in chi_square_tests(spark.createDataFrame(cells, "feature string, value string, class string")).collect()}
    assert abs(rows["f"].statistic - 100 * (10 * 40 - 20 * 30) ** 2 / (30 * 70 * 40 * 60)) < 1e-9
    assert abs(rows["f"].effect - math.sqrt(rows["f"].statistic / 100)) < 1e-12
    assert (rows["g"].observations, rows["g"].degrees_of_freedom, rows["g"].statistic, rows["g"].p_value) == (1, 0, None, None)
    # Ranks 1, 2.5, 2.5 and 4, 5, so rank sums 6 and 9; one pair of ties.
    cells = [("n", 1.0, "p"), ("n", 2.0, "p"), ("n", 2.0, "p"), ("n", 3.0, "q"), ("n", 7.0, "q"), ("same", 1.0, "p"), ("same", 1.0, "q")]
    rows = {r.feature: r for r in kruskal_wallis_tests(spark.createDataFrame(cells, "feature string, value double, class string"), ["p", "q", "r"]).collect()}
    assert abs(rows["n"].statistic - (12 / 30 * (36 / 3 + 81 / 2) - 18) / (1 - 6 / 120)) < 1e-9
    assert rows["n"].degrees_of_freedom == 1 and rows["same"].statistic is None


def test_histories_see_nothing_from_later(spark):
    time = F.lit("2018-07-01T00:00:00Z").cast("timestamp")
    before = made_reports(spark, [(1, 10, FAILED), (1, 100, WORKS), (2, 100, WORKS), (3, 100, FAILED), (4, 300, WORKS)])
    after = made_reports(spark, [(1, 181, FAILED), (2, 271, FAILED), (2, 182, WORKS)])
    rows = {r.id: r for r in forecast.histories(before.unionByName(after), [time]).collect()}
    # The horizon begins on day 181 and ends before day 271.
    assert {i: r.label for i, r in rows.items()} == {1: 1.0, 2: 0.0}
    alone = {r.id: r for r in forecast.histories(before, [time]).collect()}
    assert all(alone[i][n] == rows[i][n] for i in rows for n in forecast.NUMBERS)


def test_forecast_beats_the_share_that_failed(spark):
    made = forecast.forecast_point_failures(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    assert made.where("failure_probability between 0 and 1").count() == made.select("id").distinct().count() > 0
    folder = os.path.dirname(os.path.dirname(made.inputFiles()[0]))
    quality = spark.read.parquet(f"{folder}/quality").first()
    assert quality.squared_error < quality.share_squared_error


def test_chances_without_failures_to_learn_from(spark):
    none = spark.createDataFrame([], "label double")
    points = spark.createDataFrame([(1,)], "id bigint")
    assert forecast.failure_chances(none, points).first().failure_probability == 0.5


def test_chances_in_a_session_that_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    traits = dict.fromkeys(forecast.TRAITS, "x")
    examples = spark.createDataFrame([{**dict.fromkeys(forecast.NUMBERS, float(i)), **traits, "label": float(i > 5)} for i in range(10)])
    chances = {r.recent: r.p for r in forecast.failure_chances(examples, examples.drop("label")).select(
        F.col("log_recent").alias("recent"), F.col("failure_probability").alias("p")).collect()}
    assert chances[0.0] < 0.5 < chances[9.0]


def test_access_keeps_no_table_of_points_and_areas(spark):
    register = spark.createDataFrame([(1, "r", "l", "w", 5), (1, "r", "l", "v", 9), (2, "r", "m", "w", 0)],
                                     "id bigint, region string, lga string, ward string, population bigint")
    made = service.access_by_area(register, spark.createDataFrame([(1, WORKS)], "id bigint, status string"))
    assert not re.search(r"Aggregate\(keys=\[id#[^]]*level#", made._jdf.queryExecution().sparkPlan().toString())
    rows = {(r.level, r.lga, r.ward): (r.points, r.people_served) for r in made.collect()}
    assert rows[("total", "(all)", "(all)")] == (2, 9)
    assert rows[("lga", "l", "(all)")] == (1, 9) and rows[("ward", "l", "w")] == (1, 5)
