"""Hard negatives, nearest vectors and the filter audit against brute force, on rows
made up here."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellspring.llm import audit, collisions, negatives, vectors

NAN, INFINITE = float("nan"), float("inf")


def clustered(seed: int, n: int, width: int = 16) -> np.ndarray:
    """Half of the rows lie around five centres, the rest anywhere."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, width))
    near = np.arange(n) % 2 == 0
    rows[near] = rng.normal(size=(5, width))[rng.integers(0, 5, near.sum())] + 0.1 * rows[near]
    return rows


def vector_table(spark, rows, labels, odd=()):
    data = [(i, [float(x) for x in row], int(label), "own") for i, (row, label) in enumerate(zip(rows, labels, strict=True))]
    return spark.createDataFrame([*data, *odd], "vec_id long, v array<double>, label int, share string")


ODD = [(1000, None, 1, "x"), (1050, [1.0, None], 1, "x"), (1100, [NAN, 1.0], 1, "x"), (1150, [INFINITE], 1, "x"),
       (1200, [], 1, "x"), (None, [1.0, 2.0], 1, "x")]


@pytest.mark.parametrize("share", [64, 10_000])
def test_hard_negatives_match_brute_force(spark, share):
    rows = clustered(1, 400)
    rows[7] = rows[21] = rows[50]
    labels = np.random.default_rng(2).integers(0, 4, len(rows))
    table = negatives.integers(vector_table(spark, rows, labels, [*ODD, (1250, [1.0] * 16, None, "x")]), 256)
    found = negatives.hard_negatives(table, table.where("vec_id % 25 = 0"), share=share).collect()
    ints = np.floor(rows * 256).astype(int)
    expected = set()
    for a in range(0, 400, 25):
        score = [int(s) for s in ints @ ints[a]]
        first = sorted((i for i in range(400) if i != a and labels[i] == labels[a]), key=lambda i: (-score[i], i))[:5]
        for p in first:
            fit = [i for i in range(400) if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            for rank, i in enumerate(sorted(fit, key=lambda i: (-score[i], i))[:3], 1):
                expected.add((a, p, rank, i, score[p], score[i]))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_hard_negatives_of_few_rows_and_wide_scores(spark):
    table = vector_table(spark, [], [])
    assert negatives.hard_negatives(negatives.integers(table, 256), negatives.integers(table, 256)).count() == 0
    huge = negatives.integers(vector_table(spark, [[3e6], [3e6], [2e6], [1e6, 5.0]], [1, 1, 2, 2]), 256)
    found = negatives.hard_negatives(huge, huge.where("vec_id = 0")).collect()
    unit = 10 ** 12 * 256 ** 2
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 9 * unit, 6 * unit)]
    beyond = negatives.integers(vector_table(spark, [[3e9], [3e9], [2e9]], [1, 1, 2]), 256)
    assert negatives.hard_negatives(beyond, beyond.where("vec_id = 0")).count() == 0


def test_cells_come_in_order_and_end_early():
    rows = np.floor(clustered(3, 12_000)[::2] * 256).astype(np.int64)
    cells = negatives.Cells(np.arange(6000), np.zeros(6000, int), rows)
    query = rows[0]
    walk = list(cells.walk(query))
    assert sorted(c for _, c in walk) == list(range(cells.codes ** 2))
    assert all(a[0] >= b[0] for a, b in zip(walk, walk[1:], strict=False))
    for bound, cell in walk:
        inside = cells.table[cells.starts[cell]:cells.starts[cell + 1]] @ query
        assert inside.max(initial=-np.inf) <= bound
    scored = []
    original, cells.batches = cells.batches, lambda q: (scored.append(len(r)) or (b, r) for b, r in original(q))
    [(found, _)] = cells.highest(query, np.ones(6000, bool), [(-np.inf, np.inf)], 5)
    assert len(found) == 5 and sum(scored) < 4000


@pytest.mark.parametrize("share", [150, 10_000])
def test_nearest_by_angle_finds_neighbours(spark, share):
    rows = clustered(4, 1000, 32)
    rows[100] = rows[101] = 3 * rows[50]
    table = vector_table(spark, rows, np.zeros(1000), [*ODD, (1300, [0.0] * 32, 1, "x")])
    found = collisions.nearest_by_angle(table, table.where("vec_id % 10 = 0"), 5, share).collect()
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    cosines = units @ units.T
    by_query = {}
    for r in found:
        assert abs(r.score - cosines[r.query_id, r.vec_id]) < 1e-12 and r.query_id != r.vec_id
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == set(range(0, 1000, 10))
    hits = 0
    for query, got in by_query.items():
        got.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
        assert [(-r.score, r.vec_id) for r in got] == sorted((-r.score, r.vec_id) for r in got)
        best = sorted((i for i in range(1000) if i != query), key=lambda i: (-cosines[query, i], i))[:5]
        hits += len(set(best) & {r.vec_id for r in got})
    assert hits >= 0.95 * 500
    assert [r.vec_id for r in by_query[50]][:2] == [100, 101]


def test_nearest_by_angle_of_few_and_repeated_rows(spark):
    few = vector_table(spark, [[1, 0], [0, 1], [-1, 0]], [0, 0, 0], [(0, [0.0, 2.0], 0, "x"), (5, [1e200, 1e200], 0, "x")])
    found = collisions.nearest_by_angle(few, few.where("vec_id = 0"), 5).collect()
    # The smaller vector of the repeated id is asked, and neither of the two is found.
    assert [(r["rank"], r.vec_id, round(r.score, 9)) for r in sorted(found, key=lambda r: r["rank"])] == [
        (1, 1, 1.0), (2, 5, round(0.5 ** 0.5, 9)), (3, 2, 0.0)]
    assert collisions.nearest_by_angle(few.where("false"), few, 5).count() == 0


def test_shares_are_met_by_all_queries(spark):
    numbers = spark.range(500).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("double")).alias("v"))
    sums = vectors.meet(numbers, numbers.where("vec_id < 3"), lambda t: t["vec_id"].to_numpy().sum(),
                        lambda total, asked: [(asked["vec_id"].to_numpy(), np.full(len(asked), total))],
                        "query long, total long", 40)
    assert {r.query: r.t for r in sums.groupBy("query").agg(F.sum("total").alias("t")).collect()} == dict.fromkeys(range(3), 124_750)


def test_filter_audit_matches_brute_force(spark, tmp_path):
    rng = random.Random(5)
    kinds = ["word%d ", "same ", "BIG%d ", "cut|%d ", "\tÄ%d\n"]
    texts = ["".join((k if "%" not in k else k % rng.randrange(900)) for k in rng.choices(kinds, [8, rng.random() * 9, rng.random(), .01, 1], k=rng.randrange(150, 260)))
             for _ in range(60)]
    texts += [None, "", " \n", *texts[:9], texts[3], "word " * 300]
    docs = [(i, t, rng.choice(["a", "b", None, ""]), "own", "own") for i, t in enumerate(texts)]
    docs += [(None, texts[0], "a", "own", "own"), (None, "alone", "a", "own", "own"), (3, texts[3], "a", "own", "own"), (3, "other text", "b", "own", "own")]
    labels = [(i, rng.choice([0, 1, None]), rng.randrange(2)) for i in range(0, 60, 2)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, row string, digest string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit.corpus_filter_audit(spark, str(tmp_path)).collect()}

    import re
    smallest = {}
    for i, t, *_ in docs:
        if i is not None:
            smallest[t or ""] = min(i, smallest.get(t or "", i))
    known = {i: (q == 1, t == 1) for i, q, t in labels}
    rows = []
    for i, t, part, *_ in docs:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = ("A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
                 + "C" * (100 * len(re.findall("[A-Z]", t)) > 2 * len(t)) + "D" * bool(re.search(r"[#$%&*|]", t))
                 + "E" * (t in smallest and (i is None or smallest[t] < i)))
        rows.append((part or "", set(fails), *known.get(i, (False, False))))
    assert {f for r in rows for f in r[1]} == set("ABCDE")
    expected, shapley = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                own, before = [r for r in rows if r[0] == part], set(order[:step - 1])
                out = [r for r in own if name in r[1] and not r[1] & before]
                shapley[part, name] = shapley.get((part, name), 0) + len(out)
                expected[part, "".join(order), step] = (
                    sum(not r[1] & (before | {name}) for r in own), len(out), sum(name in r[1] and bool(r[1] & before) for r in own),
                    sum(r[1] == {name} for r in own), sum(r[2] for r in out), sum(r[3] for r in out))
    assert found == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
