"""Text quality: boosted trees over document statistics.

Each text is reduced to a row of statistics. Gradient-boosted trees are grown
on histograms of those statistics from a bounded sample of labelled documents,
then laid out as flat arrays, so a batch of documents walks all trees with a
few array lookups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.llm.buffers import documents, held_out, per_document, slices, totals, words
from wellspring.sources.tables import table_path

# Labelled documents to learn from, at most; they are chosen by a hash of the id.
TRAINING_ROWS = 12_000
ACCEPT = 0.7

_CLASSES = ("upper", "lower", "digit", "space", "newline", "stop", "mark", "high")
_CLASS = np.full(256, _CLASSES.index("mark"), np.uint8)
_CLASS[0x41:0x5B] = _CLASSES.index("upper")
_CLASS[0x61:0x7B] = _CLASSES.index("lower")
_CLASS[0x30:0x3A] = _CLASSES.index("digit")
_CLASS[[0x20, 0x09]] = _CLASSES.index("space")
_CLASS[[0x0A, 0x0D]] = _CLASSES.index("newline")
_CLASS[[0x2C, 0x2E]] = _CLASSES.index("stop")
_CLASS[0x80:] = _CLASSES.index("high")

STATISTICS = ("bytes", "words", "word_bytes", *(f"{c}_share" for c in _CLASSES),
              "distinct_words", "repeated_neighbours", "repeated_pairs", "short_words", "doubled_marks")


def _distinct(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct keys of each owner."""
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[fresh], minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, computed over the whole text."""
    parts = [np.zeros((0, len(STATISTICS)), np.float32)]
    for low, high, data, offsets in slices(texts):
        n = high - low
        size = np.diff(offsets)
        kind = _CLASS[data]
        start, hashes, first = words(data, offsets)
        count = np.diff(first)
        owner = np.repeat(np.arange(n), count)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        pairs = hashes[1:] * np.uint64(3) + hashes[:-1] if len(hashes) else hashes
        paired = owner[1:] == owner[:-1]
        gap = np.diff(start, append=len(data))
        mark = kind == _CLASSES.index("mark")
        doubled = np.zeros(len(data), bool)
        doubled[1:] = mark[1:] & mark[:-1]
        letters, spoken = np.maximum(size, 1), np.maximum(count, 1)
        shares = [totals(kind == i, offsets) / letters for i in range(len(_CLASSES))]
        couples = np.bincount(owner[1:][paired], minlength=n)
        parts.append(np.column_stack([
            np.log1p(size), np.log1p(count), size / spoken, *shares,
            _distinct(hashes, owner, n) / spoken, totals(same, first) / spoken,
            1 - _distinct(pairs[paired] if len(hashes) else pairs, owner[1:][paired], n) / np.maximum(couples, 1),
            totals(gap <= 4, first) / spoken, totals(doubled, offsets) / letters]).astype(np.float32))
    return np.concatenate(parts)


@dataclass(frozen=True)
class Trees:
    """Trees of equal depth as arrays: node ``i`` has children ``2i+1`` and
    ``2i+2``; leaves hold the value added to the log-odds."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        odds = np.full(len(rows), self.start)
        inner = self.feature.shape[1]
        at = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            odds += leaf[node - inner]
        return 1 / (1 + np.exp(-odds))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 3, bins: int = 64,
              rate: float = 0.15, penalty: float = 1.0, least: float = 2.0) -> Trees:
    """Boost trees on the logistic loss. Statistics are cut into ``bins`` at
    their quantiles; each level adds up gradients per node, statistic and bin
    and splits where the gain is largest. Without labels of both kinds the
    result is the share of label 1 (one half if there are no rows)."""
    inner = 2 ** depth - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    if len(labels) == 0 or labels.min() == labels.max():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    width = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(edges[j], rows[:, j], "left") for j in range(width)], 1)
    cell = binned + np.arange(width) * bins
    odds = np.full(len(rows), start)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            spot = ((node - first)[:, None] * (width * bins) + cell).ravel()
            shape = (nodes, width, bins)
            g, h = (np.bincount(spot, np.repeat(v, width), nodes * width * bins).reshape(shape).cumsum(2)
                    for v in (slope, curve))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all ** 2 / (h_all + penalty)
            gain[(h < least) | (h_all - h < least)] = 0
            best = gain[:, :, :-1].reshape(nodes, -1)
            pick = best.argmax(1)
            column, cut = pick // (bins - 1), pick % (bins - 1)
            useful = best[np.arange(nodes), pick] > 0
            feature[first:first + nodes] = column
            threshold[first:first + nodes] = np.where(useful, edges[column, cut], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        leaf = rate * g / (h + penalty)
        odds += leaf[node - inner]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), start)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Learn from at most ``rows`` labelled documents. ``labels`` has doc_id and
    quality; null labels are passed over, and the smallest of several counts.
    Only their statistics reach the driver, never texts."""
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
                    .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    made = per_document(texts, [T.StructField("statistics", T.ArrayType(T.FloatType()))],
                        lambda t: [pa.array(list(statistics(t)), pa.list_(pa.float32()))], ["doc_id", "quality"])
    found = made.toPandas().sort_values("doc_id", kind="stable")
    table = np.array(found["statistics"].tolist(), np.float32).reshape(-1, len(STATISTICS))
    return fit_trees(table, found["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: Trees, carry: Sequence[str] = ("doc_id",),
                  name: str = "score") -> DataFrame:
    """``carry`` columns and ``name``, the probability that a text is good.
    Null and empty texts have statistics of 0 and are scored like any other."""
    return per_document(docs, [T.StructField(name, T.DoubleType())],
                        lambda t: [model.predict(statistics(t))], carry)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality labels without those of the documents kept for evaluation."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return labels.where(~held_out(F.col("doc_id"), 4, 2))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a quarter of the labels never reaches training."""
    docs = documents(spark, folder)
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, folder)))
    return scored.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
