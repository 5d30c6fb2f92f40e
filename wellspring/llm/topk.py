"""Exact top-k search by inner product, pruned a block at a time.

Vectors are stored in blocks of consecutive ids with each component's largest
and smallest value. Summed over a query's components, those extremes bound the
score of everything in a block. Blocks are visited from the highest bound down
and scored whole; once a block's bound is below the k-th best score so far, no
later block can change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.sources.tables import table_path

BLOCK = 256
# Vectors that one task scores, and queries it scores them for.
SHARE = 16_384
QUERIES = 4_096


def integer_vectors(vectors: DataFrame, column: str, scale: int = 64) -> DataFrame:
    """``vec_id, v``: components as floor(scale * x). Vectors that are null or
    hold a null, infinite or undefined component are left out."""
    x = F.col(column).cast("array<double>")
    usable = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return vectors.where(usable & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale)).alias("v"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; missing components count as 0. Doubles hold every
    sum exactly up to 2**53; larger components are kept as Python integers."""
    rows = vectors.tolist()
    if all(len(r) == width for r in rows):
        table = np.array(rows, np.int64).reshape(len(rows), width)
    else:
        table = np.zeros((len(rows), width), np.int64)
        for i, row in enumerate(rows):
            table[i, :len(row)] = row
    largest = max(abs(int(table.min(initial=0))), int(table.max(initial=0)))
    return table.astype(np.float64 if largest ** 2 * max(width, 1) < 2 ** 53 else object)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search(ids: np.ndarray, table: np.ndarray, asked: np.ndarray, queries: np.ndarray,
           k: int, block: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best other vectors: ``(query id, ids, scores)``."""
    order = np.argsort(ids, kind="stable")
    ids, table = ids[order], table[order]
    starts = np.arange(0, len(ids), block)
    high = np.maximum.reduceat(table, starts, axis=0)
    low = np.minimum.reduceat(table, starts, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = up @ high.T + down @ low.T
    visit = np.argsort(-bounds, axis=1, kind="stable")
    found = [(np.zeros(0, np.int64), np.zeros(0, table.dtype)) for _ in asked]
    alive = np.arange(len(asked))
    for turn in range(len(starts)):
        # Queries whose next block can still hold a better or an equal score.
        alive = np.array([q for q in alive if len(found[q][0]) < k
                          or bounds[q, visit[q, turn]] >= found[q][1][-1]], np.int64)
        if not len(alive):
            break
        chosen = visit[alive, turn]
        for b in np.unique(chosen):
            own = ids[starts[b]:starts[b] + block]
            group = alive[chosen == b]
            scores = queries[group] @ table[starts[b]:starts[b] + block].T
            for q, row in zip(group, scores, strict=True):
                worth = own != asked[q]
                if len(found[q][0]) == k:
                    worth &= row >= found[q][1][-1]
                if worth.any():
                    found[q] = _best(np.append(found[q][0], own[worth]), np.append(found[q][1], row[worth]), k)
    for query, (near, scores) in zip(asked, found, strict=True):
        yield int(query), near, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest inner products per
    query, vectors of the query's own id left out, ties to the smaller id. Both inputs
    have ``vec_id`` and integer arrays ``v``. Fewer candidates give fewer rows. Each
    row of ``queries`` has its own ``k`` matches, also where an id is repeated.

    Candidates are cut into shares and queries into groups, each pair of which
    is one task of bounded size that returns ``k`` rows per query."""
    shares = max(1, -(-vectors.count() // SHARE))
    groups = max(1, -(-queries.count() // QUERIES))
    # Cut by a hash, so ids may be spread in any way.
    cut = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = vectors.select("vec_id", "v", cut(shares).alias("share"),
                          F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    number = F.row_number().over(Window.partitionBy("vec_id").orderBy("v"))
    # Numbered before rows are repeated for each share.
    right = queries.withColumn("number", number).select("vec_id", "v", "number", cut(groups).alias("part"),
                           F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))

    def score(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "number": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(candidates) and len(wanted):
            width = max(candidates["v"].map(len).max(), wanted["v"].map(len).max())
            tables = _matrix(candidates["v"], width), _matrix(wanted["v"], width)
            if object in (tables[0].dtype, tables[1].dtype):
                tables = tables[0].astype(object), tables[1].astype(object)
            found = search(candidates["vec_id"].to_numpy(), tables[0], wanted["vec_id"].to_numpy(), tables[1], k)
            for own, (query, near, scores) in zip(wanted["number"], found, strict=True):
                out.append(pd.DataFrame({"query_id": query, "number": own, "vec_id": near, "score": scores.astype(np.int64)}))
        return pd.concat(out)

    near = left.groupBy("share", "part").cogroup(right.groupBy("share", "part")).applyInPandas(
        score, "query_id long, number long, vec_id long, score long")
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id", "score")))
    return (near.groupBy("query_id", "number").agg(F.slice(ordered, 1, k).alias("best"))
                .select("query_id", F.posexplode("best").alias("rank", "b"))
                .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"),
                        F.col("b.vec_id").alias("vec_id"), F.col("b.score").alias("score")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    vectors = integer_vectors(spark.read.parquet(table_path(folder, "embeddings")), "embedding")
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
