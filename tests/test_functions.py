"""Edge cases of the column functions and small operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.functions import (age_as_of, age_at_record, bin_numeric,
                                  bool_to_text, failed_flag, log_scale,
                                  parse_date, round_half_even, usable_status,
                                  validated_age)
from wellspring.functions.numeric import POPULATION_EDGES, POPULATION_LABELS
from wellspring.operators import distributions as D
from wellspring.operators import profile as P
from wellspring.operators.grouped import top_values
from wellspring.sources.intake import typed


def col_values(df, c):
    return [r[0] for r in df.select(c).collect()]


def test_round_half_even(spark):
    df = spark.createDataFrame([(1.015,), (0.125,)], "x double")
    assert col_values(df.select(round_half_even("x", 2).alias("r")), "r") == [1.01, 0.12]


def test_three_ages(spark):
    df = spark.createDataFrame([("2011-05-01", y) for y in (0, 2013, 1900, 1911)],
                               "d string, y bigint")
    out = df.select(age_as_of("y").alias("a"), age_at_record("d", "y").alias("b"),
                    validated_age("d", "y").alias("c")).collect()
    assert [r.a for r in out] == [2026, 13, 126, 115]
    assert [r.b for r in out] == [None, -2, 111, 100]
    assert [r.c for r in out] == [None, None, None, 100]


def test_population_bands_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 100, 101, 10000, 10001)], "p bigint")
    got = col_values(df.select(bin_numeric("p", POPULATION_EDGES, POPULATION_LABELS).alias("b")), "b")
    assert got == [None, "Very Low", "Very Low", "Low", "High", None]


def test_failed_flag_and_usable_status(spark):
    df = spark.createDataFrame([("non functional",), ("functional needs repair",), (None,),
                                ("NON FUNCTIONAL",), (" non functional",)], "s string")
    assert col_values(df.select(failed_flag("s").alias("f")), "f") == [1, 0, 0, 1, 0]
    assert col_values(df.select(usable_status("s").alias("u")), "u") == [
        "non functional", "functional needs repair", None, "non functional", "non functional"]


def test_lenient_and_strict_dates(spark):
    df = spark.createDataFrame([("2013-02-28",), ("2013-02-31",), ("28/02/2013",), ("not a date",),
                                (None,), ("2013-2-28",)], "d string")
    got = col_values(df.select(parse_date("d").cast("string").alias("p")), "p")
    assert got == ["2013-02-28", None, None, None, None, None]
    with pytest.raises(Exception):
        df.select(parse_date("d", strict=True).alias("p")).collect()


def test_boolean_text_and_log(spark):
    df = spark.createDataFrame([(True, 0.0), (None, -1.0), (False, 3.0)], "b boolean, x double")
    out = df.select(bool_to_text("b").alias("t"), log_scale("x").alias("l")).collect()
    assert [r.t for r in out] == ["True", None, "False"]
    assert out[1].l is None and out[0].l == 0.0


def test_quartiles_interpolate(spark):
    cells = spark.createDataFrame([("c", float(v)) for v in (1, 2, 3, 4)], "column string, value double")
    r = D.quartiles(cells, ["column"]).first()
    assert r["_q"] == [1.75, 2.5, 3.25]


def test_box_stats(spark):
    cells = spark.createDataFrame([("c", float(v)) for v in (1, 2, 3, 4, 100)],
                                  "column string, value double")
    r = D.box_stats(cells, ["column"]).first()
    assert (r.p25, r.median, r.p75) == (2.0, 3.0, 4.0)
    assert (r.whisker_low, r.whisker_high, r.outliers, r.n) == (1.0, 4.0, 1, 5)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "x double")
    rows = D.histogram(df, "x", 2).orderBy("bin").collect()
    assert [r.rows for r in rows] == [2, 3]
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = D.histogram(const, "x", 2).orderBy("bin").collect()
    assert [(r.bin_low, r.bin_high, r.rows) for r in rows] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]


def test_top_value_ties_go_to_smallest(spark):
    df = spark.createDataFrame([(v,) for v in "bbaac"], "v string")
    assert top_values(df, "v", 1).first().v == "a"
    d = P.describe_categorical(df).first()
    assert (d.top, d.freq, d.unique, d["count"]) == ("a", 2, 3, 5)


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "x bigint")
    assert P.duplicate_count(df).first().duplicates == 1


def test_intake_tokens_and_numbers(spark):
    # Made-up delivery cells for the test.
    df = spark.createDataFrame([(x,) for x in ("None", "NA", "", "none", " 1,200", "12a", "7.00",
                                               "-3", "1e3", "TRUE", "0")], "t string")
    out = df.select(typed(F.col("t"), "string").alias("s"), typed(F.col("t"), "bigint").alias("i"),
                    typed(F.col("t"), "double").alias("d"), typed(F.col("t"), "boolean").alias("b")).collect()
    assert [r.s for r in out[:4]] == [None, None, None, "none"]
    assert [r.i for r in out] == [None, None, None, None, None, None, 7, -3, None, None, 0]
    assert out[8].d == 1000.0 and out[4].d is None
    assert [r.b for r in out[9:]] == [True, None]


def test_quantiles_match_percentile(spark):
    from wellspring.operators.quantiles import quantiles
    # Made-up values: repeats, a constant group, a single-value group, nulls.
    rows = [("a", float(v)) for v in (5, 1, 1, 3, 9, 9, 9, 2)] + [("b", 4.0)] * 5 + \
        [("c", 7.0), ("c", None), ("d", None)]
    cells = spark.createDataFrame(rows, "k string, value double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    direct = {r.k: (r.n, r.q) for r in cells.where("value IS NOT NULL").groupBy("k").agg(
        F.count("value").alias("n"), F.percentile("value", F.array(*[F.lit(q) for q in qs])).alias("q")).collect()}
    dist = {r.k: (r.n, r.q) for r in quantiles(cells, ["k"], qs).collect()}
    whole = quantiles(cells, [], qs).first()
    assert dist.keys() == direct.keys()
    for k in direct:
        assert dist[k][0] == direct[k][0]
        assert all(abs(a - b) < 1e-9 for a, b in zip(dist[k][1], direct[k][1]))
    assert whole.n == 14


def test_read_csv_tokens_and_quotes(spark, tmp_path):
    from wellspring.sources.csv import read_csv
    # Made-up file for the test: a quoted comma and doubled quotes, tokens.
    (tmp_path / "t.csv").write_text('id,name,n\n1,"a ""q"", b",None\n2,none,NA\n3,,7\n')
    rows = read_csv(spark, str(tmp_path / "t.csv"), T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("n", T.LongType())])).orderBy("id").collect()
    assert [(r.id, r.name, r.n) for r in rows] == [(1, 'a "q", b', None), (2, "none", None), (3, None, 7)]


def test_pivot_mean_and_sort_rows(spark):
    from wellspring.operators.grouped import pivot_mean, sort_rows
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 2.0), ("b", "y", 4.0)], "r string, c string, v double")
    out = {r.r: (r.x, r.y) for r in pivot_mean(df, "r", "c", "v", ["x", "y"], 1).collect()}
    assert out == {"a": (1.5, None), "b": (None, 4.0)}
    firsts = sort_rows(spark.createDataFrame([(None,), (2,), (1,)], "k bigint"), ["k"], False, 2).collect()
    assert [r.k for r in firsts] == [2, 1]


def test_crosstab_of_many_values(spark):
    from wellspring.operators.grouped import crosstab_counts
    # Made-up table: 10,001 column values, all in group 0 and one in group 1.
    df = spark.range(10_001).selectExpr("0 AS r", "concat('v', id) AS c").union(
        spark.createDataFrame([(1, "v7"), (1, "v7"), (1, None)], "r int, c string"))
    out = crosstab_counts(df, "r", "c")
    assert out.count() == 20_002
    assert {(r.r, r.c): r.rows for r in out.where("r = 1 AND rows > 0").collect()} == {(1, "v7"): 2}
