"""Hard negatives: vectors of other labels that score almost as high as a positive.

Vectors are cut in two halves, and each half has its own codebook. A pair of codes is
a cell. What a query's half can score with any vector of a code is bounded by the score
of the code's centre plus the query's length times the code's radius, so the sum of two
such bounds holds for a whole cell. A heap walks through the two sorted lists of bounds
and yields cells from the highest sum down. The walk ends once no cell that is left can
change what was found, so the result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm import vectors as V
from wellspring.llm.tables import stored

# Vectors in a cell on average, codes of a half at most, and rounds that fit them.
CELL = 128
CODES = 64
ROUNDS = 6
# Cells are scored together until they hold this many vectors.
BATCH = 512


def _exact(table: np.ndarray) -> np.ndarray:
    """Integers as doubles where these hold every score exactly, else as Python's."""
    largest = max(abs(int(table.min(initial=0))), int(table.max(initial=0)))
    return table.astype(np.float64 if largest ** 2 * max(table.shape[1], 1) < 2 ** 50 else object)


def _codebook(half: np.ndarray, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(centres, radii, code of each row)``, fitted to all rows."""
    centres = half[np.linspace(0, len(half) - 1, codes).astype(int)]
    for turn in range(ROUNDS + 1):
        far = (centres * centres).sum(1) - 2 * half @ centres.T
        code = far.argmin(1)
        if turn < ROUNDS:
            sizes = np.bincount(code, minlength=codes)
            order = np.argsort(code, kind="stable")
            used = np.flatnonzero(sizes)
            sums = np.add.reduceat(half[order], (np.cumsum(sizes) - sizes)[used], axis=0)
            centres[used] = sums / sizes[used, None]
    radii = np.zeros(codes)
    np.maximum.at(radii, code, np.sqrt(((half - centres[code]) ** 2).sum(1)))
    return centres, radii, code


class Cells:
    """Integer vectors of one share in the cells of two codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, table: np.ndarray):
        halves = np.array_split(table.astype(np.float64), 2, axis=1)
        self.codes = max(1, min(CODES, int((len(ids) / CELL) ** 0.5)))
        self.books = [_codebook(h, self.codes) for h in halves]
        cell = self.books[0][2] * self.codes + self.books[1][2]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.table = ids[order], labels[order], _exact(table[order])
        self.starts = np.searchsorted(cell[order], np.arange(self.codes ** 2 + 1))

    def walk(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """``(bound, cell)`` of all cells, highest bound first."""
        bounds, orders = [], []
        for half, (centres, radii, _) in zip(np.array_split(query.astype(np.float64), 2), self.books, strict=True):
            # A little is added for what doubles round off.
            bound = centres @ half + np.sqrt(half @ half) * radii
            bound += 1e-9 * (np.abs(bound) + np.sqrt(half @ half) * np.sqrt((centres ** 2).sum(1))) + 1e-6
            orders.append(np.argsort(-bound, kind="stable"))
            bounds.append(bound[orders[-1]])
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, int(orders[0][i] * self.codes + orders[1][j])
            if j + 1 < self.codes:
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if not j and i + 1 < self.codes:
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))

    def batches(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """``(bound, rows)``: rows of several cells, and what none of them or of those
        still to come can exceed."""
        top, rows, size = None, [], 0
        for bound, cell in self.walk(query):
            low, high = self.starts[cell], self.starts[cell + 1]
            if low < high:
                top = bound if top is None else top
                rows.append(np.arange(low, high))
                size += high - low
            if size >= BATCH:
                yield top, np.concatenate(rows)
                top, rows, size = None, [], 0
        if rows:
            yield top, np.concatenate(rows)

    def highest(self, query: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]],
                k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest score, highest score) the ``(rows, scores)`` of its
        ``k`` best among the rows that are ``wanted``, ties to the smaller id."""
        query = query if self.table.dtype == object else _exact(query[None])[0]
        found = [(np.zeros(0, np.int64), np.zeros(0, self.table.dtype)) for _ in windows]
        for bound, rows in self.batches(query):
            if all(bound < (scores[-1] if len(scores) == k else low)
                   for (low, _), (_, scores) in zip(windows, found, strict=True)):
                break
            rows = rows[wanted[rows]]
            scores = self.table[rows] @ query
            if scores.dtype == object:
                scores = np.clip(scores, -2 ** 63, 2 ** 63 - 1)
            for i, (low, high) in enumerate(windows):
                inside = (scores >= (found[i][1][-1] if len(found[i][1]) == k else low)) & (scores <= high)
                if inside.any():
                    every = np.append(found[i][0], rows[inside]), np.append(found[i][1], scores[inside])
                    best = np.lexsort((self.ids[every[0]], -every[1]))[:k]
                    found[i] = every[0][best], every[1][best]
        return found


def _build(part: pa.Table) -> Cells:
    return Cells(part["vec_id"].to_numpy(), part["label"].to_numpy(), V.matrix(part["v"].combine_chunks()))


def integers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, v`` with components floor(scale * x). Rows without an id or a
    label are left out, and so are vectors that are null or empty or hold a null or
    non-finite component."""
    v = F.col("v").cast("array<double>")
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & V.usable(v)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        F.transform(v, lambda x: F.floor(x * scale).cast("bigint")).alias("v"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, share: int = V.SHARE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``positives`` highest-scoring other rows of its label.
    For each, the first ``negatives`` rows of other labels are returned whose score is
    ``least`` to ``most`` percent of the positive's; higher scores come first, ties go to
    smaller ids. The score is the inner product of the integer arrays ``v``; missing
    components count as 0, and scores beyond 64 bits as the largest there is.

    Both inputs have ``vec_id``, ``label`` and ``v`` (see ``integers``). Rows of the
    anchor's id are none of its positives. Of anchors that share an id, the one with the
    smallest label and vector is used. A positive with a negative score has no negatives,
    as no score lies between 50 and 95 percent of it."""
    asked = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("a")).select("vec_id", "a.label", "a.v")

    def positive(cells: Cells, queries: pa.RecordBatch) -> Iterator[tuple]:
        for own, label, query in zip(queries["vec_id"].to_numpy(), queries["label"].to_numpy(),
                                     V.matrix(queries["v"], cells.table.shape[1]), strict=True):
            [(rows, scores)] = cells.highest(query, (cells.labels == label) & (cells.ids != own),
                                             [(-np.inf, np.inf)], positives)
            yield np.full(len(rows), own), cells.ids[rows], scores.astype(np.int64)

    def negative(cells: Cells, queries: pa.RecordBatch) -> Iterator[tuple]:
        for own, label, query, scores in zip(queries["vec_id"].to_numpy(), queries["label"].to_numpy(),
                                             V.matrix(queries["v"], cells.table.shape[1]), queries["scores"].to_pylist(),
                                             strict=True):
            # Whole scores that lie between the two percentages.
            windows = [(-(-least * s // 100), most * s // 100) for s in scores]
            for place, (rows, found) in enumerate(cells.highest(query, cells.labels != label, windows, negatives)):
                yield np.full(len(rows), own), np.full(len(rows), place), cells.ids[rows], found.astype(np.int64)

    best = V.first_rows(V.meet(vectors, asked, _build, positive, "anchor_id long, positive_id long, positive_score long", share),
                        ["anchor_id"], [F.desc("positive_score"), F.col("positive_id")], positives, "place")
    # At most as many as there are positives for an anchor.
    listed = stored(best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(
        F.struct("place", "positive_id", "positive_score"))).alias("of")).withColumnRenamed("anchor_id", "vec_id"), "positives")
    known = asked.join(listed, "vec_id")
    near = V.first_rows(
        V.meet(vectors, known.select("vec_id", "label", "v", F.col("of.positive_score").alias("scores")), _build, negative,
               "anchor_id long, place long, negative_id long, negative_score long", share),
        ["anchor_id", "place"], [F.desc("negative_score"), F.col("negative_id")], negatives)
    of = F.element_at("of", (F.col("place") + 1).cast("int"))
    return (near.join(listed.withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
                .select("anchor_id", of["positive_id"].alias("positive_id"), "rank", "negative_id",
                        of["positive_score"].alias("positive_score"), "negative_score"))
