"""Which columns determine others: pairs are folded in tasks, flags kept for any number of columns."""

import pyarrow as pa

from wellspring.operators.profile import _folded_pairs, redundant_column_check


def test_pairs_of_columns_are_folded_before_they_are_shuffled():
    block = pa.table({"a": pa.array([b"x", b"y", None] * 100), "b": pa.array([b"u", b"u", b"v"] * 100)})
    folded = pa.Table.from_batches(list(_folded_pairs(block))).to_pylist()
    # Two pairs, two values of the one column and two of the other.
    assert sorted(r["kind"] for r in folded) == [0, 0, 1, 1, 2, 2]


def test_values_are_counted_beside_any_number_of_columns(spark):
    # Column k is set in rows from k on, with k % 3 + 1 different values.
    width = 66
    data = [tuple(str(r % (k % 3 + 1)) if r >= k else None for k in range(width)) for r in range(width + 6)]
    cols = [f"c{k}" for k in range(width)]
    found = redundant_column_check(spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols)), cols).collect()
    assert len(found) == width * (width - 1)
    for row in found:
        a, b = cols.index(row.col_a), cols.index(row.col_b)
        pairs = {(r[a], r[b]) for r in data if r[a] is not None and r[b] is not None}
        assert (row.distinct_a, row.distinct_pairs) == (len({x for x, _ in pairs}), len(pairs))
