"""Jobs whose result is open within bounds: estimates, a kept row, trained models."""

from __future__ import annotations

import os

import duckdb

from wellspring.plans import cleaning, profiling
from wellspring.schema import REGISTER_NAMES
from wellspring.sources.tables import load_register


def test_estimated_distinct_counts_are_within_a_tenth(spark, odd):
    register = duckdb.sql(f"SELECT * FROM '{odd}/train_values.parquet'")
    exact = dict(zip(REGISTER_NAMES, duckdb.sql(f"SELECT {', '.join(f'count(DISTINCT {c})' for c in REGISTER_NAMES)} FROM register").fetchall()[0], strict=True))
    rows = profiling.approx_cardinality(spark, odd).orderBy("rank").collect()
    assert {r.column for r in rows} == set(exact)
    assert all(abs(r.distinct_estimate - exact[r.column]) <= 0.1 * exact[r.column] for r in rows)
    assert rows == sorted(rows, key=lambda r: (-r.distinct_estimate, r.column))


def test_quartiles_are_near_their_ranks(spark, odd):
    for r in profiling.approx_quartiles(spark, odd).collect():
        for share, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            n, below, upto = duckdb.sql(f"""SELECT count({r.column}), count(*) FILTER (WHERE {r.column} < {value}),
                                            count(*) FILTER (WHERE {r.column} <= {value}) FROM '{odd}/train_values.parquet'""").fetchall()[0]
            assert r.n == n and upto > below
            assert upto >= (share - 0.01) * n and below <= (share + 0.01) * n


def test_latest_record_is_a_row_of_its_id(spark, odd):
    kept = cleaning.latest_record_per_id(spark, odd).persist()
    register = load_register(spark, odd)
    assert kept.count() == register.select("id").distinct().count()
    assert kept.agg({"versions": "sum"}).first()[0] == register.count()
    assert kept.select(REGISTER_NAMES).exceptAll(register.distinct()).count() == 0
    newest = duckdb.sql(f"""SELECT id, max(try_cast(date_recorded AS DATE)) FROM '{odd}/train_values.parquet'
                            WHERE regexp_full_match(date_recorded, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') GROUP BY id""").fetchall()
    assert {r.id: r.recorded_on for r in kept.where("recorded_on is not null").collect()} == {i: d for i, d in newest if d}
    kept.unpersist()
