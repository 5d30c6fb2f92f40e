"""Vectors in shares of bounded size, each of which meets a stream of queries.

Vectors move once: they are dealt into shares by a hash, and every query goes to
every share. A task holds one share at a time, builds its index, and then reads the
queries batch by batch, so its memory depends neither on the number of vectors nor on
that of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Vectors that a task holds at a time.
SHARE = 16_384


def usable(vector: Column) -> Column:
    """Whether a vector of doubles has only finite components, and one at least."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(
        vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A column of number lists as rows of ``width`` (default: the longest list).
    Missing components count as 0; surplus ones are cut off."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(sizes.max(initial=0)) if width is None else width
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    table = np.zeros((len(sizes), width), values.dtype)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    table[row[place < width], place[place < width]] = values[place < width]
    return table


def meet(vectors: DataFrame, queries: DataFrame, build: Callable[[pa.Table], object],
         answer: Callable[[object, pa.RecordBatch], Iterator[tuple]], schema: str, share: int = SHARE) -> DataFrame:
    """What ``answer(index, queries)`` yields, as rows of ``schema``, for every share's
    index and all ``queries``. ``build`` makes the index of a share's ``vectors``.

    Both tables have ``vec_id`` and ``v``; columns that one of them lacks are null there.
    Shares are cut by range, so that few of them don't meet in one task by chance."""
    count = max(1, -(-vectors.count() // share))
    own = F.pmod(F.xxhash64("vec_id", "v"), F.lit(count)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    both = (vectors.select("*", own.alias("_share"), F.lit(0).alias("_side"))
                   .unionByName(queries.select("*", every.alias("_share"), F.lit(1).alias("_side")), True)
                   .repartitionByRange(count, "_share").sortWithinPartitions("_share", "_side"))
    wanted = T._parse_datatype_string(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, index = None, [], None
        for batch in batches:
            place = batch["_share"].to_numpy() * 2 + batch["_side"].to_numpy()
            for low, high in zip(*_runs(place), strict=True):
                piece, number, asked = batch.slice(low, high - low), place[low] >> 1, place[low] & 1
                if number != current:
                    current, held, index = number, [], None
                if not asked:
                    held.append(piece)
                elif held or index is not None:
                    if index is None:
                        index, held = build(pa.Table.from_batches(held).combine_chunks()), []
                    yield from packed(answer(index, piece), wanted)

    return both.mapInArrow(run, wanted)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin and end."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.append(0, cuts)[:len(values)], np.append(cuts, len(values))[:len(cuts) + (len(values) > 0)]


def packed(parts: Iterator[Sequence], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """Tuples of equally long arrays, one for each column of ``schema``, as one batch."""
    columns = list(zip(*parts, strict=True))
    if columns:
        kinds = {"bigint": np.int64, "int": np.int32, "double": np.float64}
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c).astype(kinds[f.dataType.simpleString()])) for c, f in zip(columns, schema, strict=True)],
            names=schema.names)


def first_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1. Tasks cut their own rows to
    ``k`` a group before any are exchanged."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank, place).where(F.col(rank) <= k)
