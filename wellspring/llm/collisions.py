"""Nearest vectors by angle, found by counting collisions on random lines.

Every vector is projected on a set of random lines, and each line keeps its vectors
sorted. A query opens a window around its own place on every line. Vectors at distance
``R`` lie within ``R`` times a constant of it with a known probability, so the number of
windows that hold a vector tells how near it is. Those above a threshold are compared
exactly. Windows widen ("virtual rehashing") until the k-th best distance found is
within the radius that they stand for.

The threshold is set so that a vector within the radius is missed with probability
``MISS``. A share whose windows never yield k vectors is compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm import vectors as V
from wellspring.sources.tables import table_path

LINES = 64
MISS = 0.02
# Half a window's width for each unit of distance, the first radius, and its growth.
REACH = 1.0
FIRST_RADIUS = 0.1
GROWTH = 1.5
SEED = 20_240

# A vector within the radius lies in a window with this probability.
_INSIDE = 2 * NormalDist().cdf(REACH) - 1
NEEDED = math.ceil(LINES * _INSIDE - NormalDist().inv_cdf(1 - MISS) * math.sqrt(LINES * _INSIDE * (1 - _INSIDE)))
# Lines are laid end to end at this distance; no projection of a unit vector gets far from 0.
_APART = 64.0


class Lines:
    """Unit vectors of one share, sorted on every line."""

    def __init__(self, ids: np.ndarray, units: np.ndarray):
        self.ids, self.units = ids, units
        self.axes = np.random.default_rng(SEED).standard_normal((units.shape[1], LINES))
        self.starts = np.arange(LINES) * _APART
        places = (units @ self.axes).T
        self.order = np.argsort(places, axis=1, kind="stable")
        self.places = (np.take_along_axis(places, self.order, 1) + self.starts[:, None]).ravel()
        self.order = self.order.ravel()

    def nearest(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``(rows, cosines)`` of the ``k`` nearest vectors of other ids."""
        place = query @ self.axes + self.starts
        low = high = np.searchsorted(self.places, place)
        counts = np.zeros(len(self.ids), np.int64)
        left = self.ids != own
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        radius = FIRST_RADIUS
        while left.any():
            wider = np.searchsorted(self.places, place - REACH * radius), np.searchsorted(self.places, place + REACH * radius, "right")
            slices = zip(np.append(wider[0], high).tolist(), np.append(low, wider[1]).tolist(), strict=True)
            counts += np.bincount(np.concatenate([self.order[i:j] for i, j in slices]), minlength=len(counts))
            low, high = wider
            # Two unit vectors are never more than 2 apart: what is left then is compared too.
            fresh = np.flatnonzero(left & (counts >= NEEDED) if radius < 2 else left)
            left[fresh] = False
            rows = np.append(rows, fresh)
            scores = np.append(scores, (self.units[fresh] * query).sum(1))
            best = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
            farthest = math.sqrt(max(0.0, 2 - 2 * scores[-1])) if len(rows) == k else math.inf
            if farthest <= radius:
                break
            radius = min(GROWTH * radius, farthest)
        return rows, scores


def nearest_by_angle(vectors: DataFrame, queries: DataFrame, k: int, share: int = V.SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found with the largest cosine
    to each query, ties to the smaller id. Both inputs have ``vec_id`` and ``v``.

    Vectors that are null, empty or zero, or hold a null or non-finite component, take no
    part. Where vectors differ in length, missing components count as 0. A query is
    compared with all rows but those of its own id. Of queries that share an id, the one
    with the smallest vector is asked. Fewer candidates than ``k`` are all returned."""
    def ready(df: DataFrame) -> DataFrame:
        v = F.col("v").cast("array<double>")
        peak = F.array_max(F.transform(v, F.abs))
        # Divided by the largest component first, so that no square is too large or small.
        df = df.select(F.col("vec_id").cast("bigint").alias("vec_id"), v.alias("v")).where(
            F.col("vec_id").isNotNull() & V.usable(F.col("v"))).withColumn("peak", peak).where("peak > 0")
        return df.select("vec_id", F.transform("v", lambda x: x / F.col("peak")).alias("v"))

    def units(column: pa.Array, width: int | None = None) -> np.ndarray:
        whole = V.matrix(column)
        size = np.sqrt((whole * whole).sum(1, keepdims=True))
        return (whole if width is None else V.matrix(column, width)) / size

    def build(part: pa.Table) -> Lines:
        part = part.sort_by("vec_id")
        return Lines(part["vec_id"].to_numpy(), units(part["v"].combine_chunks()))

    def answer(lines: Lines, asked: pa.RecordBatch) -> Iterator[tuple]:
        for own, query in zip(asked["vec_id"].to_numpy(), units(asked["v"], lines.units.shape[1]), strict=True):
            rows, scores = lines.nearest(query, own, k)
            yield np.full(len(rows), own), lines.ids[rows], scores

    asked = ready(queries).groupBy("vec_id").agg(F.min("v").alias("v"))
    found = V.meet(ready(vectors), asked, build, answer, "query_id long, vec_id long, score double", share)
    return V.first_rows(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings, by cosine, of every fiftieth one."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", F.col("embedding").alias("v"))
    return nearest_by_angle(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
