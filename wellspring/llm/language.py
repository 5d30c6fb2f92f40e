"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed byte trigrams, and a
linear softmax turns that average into language probabilities. Both are trained
together by stochastic gradient descent on a bounded sample of documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.llm.buffers import LOWER, WORD_BYTE, documents, held_out, per_document, slices, totals

# Documents to learn from, at most; in each language they are chosen by a hash of the id.
TRAINING_ROWS = 3_000
HASH_BITS = 15
UNKNOWN = "und"

# Word characters other than digits; all else reads as one space.
_READ = np.where(WORD_BYTE, LOWER, 0x20).astype(np.uint8)
_READ[0x30:0x3A] = 0x20


def subwords(data: np.ndarray) -> np.ndarray:
    """Hashed trigram that starts at each byte (fewer at the very end)."""
    letters = np.full(len(data) + 2, 0x20, np.uint32)
    letters[:-2] = _READ[data]
    joined = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    # Each subword's embedding times the softmax weights, which is all that
    # scoring needs; one column per language.
    evidence: np.ndarray
    bias: np.ndarray
    # Scales log-odds so that scores match the accuracy seen in calibration.
    sharpness: float
    # Predictions with a lower score are marked as not reliable.
    threshold: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        parts = [np.zeros((0, len(self.languages)))]
        for _, _, data, offsets in slices(texts):
            seen = self.evidence[subwords(data)]
            mean = np.column_stack([totals(seen[:, i], offsets) for i in range(len(self.languages))])
            mean /= np.maximum(np.diff(offsets), 1)[:, None]
            parts.append(softmax((mean + self.bias) * self.sharpness))
        return np.concatenate(parts)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def fit_language(bags: Sequence[tuple[np.ndarray, np.ndarray]], names: Sequence[str], size: int = 8,
                 epochs: int = 12, rate: float = 1.0, seed: int = 5, precision: float = 0.99) -> LanguageModel:
    """Train on bags of ``(subword ids, shares)``, four fifths of them by
    gradient descent; the rest sets sharpness and threshold. The threshold is
    the lowest score above which predictions are right at rate ``precision``."""
    languages = tuple(sorted(set(names)))
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (1 << HASH_BITS, size))
    weights, bias = np.zeros((size, len(languages))), np.zeros(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, (table @ weights).astype(np.float32), bias, 1.0, 0.0)
    target = np.searchsorted(languages, names)
    order = rng.permutation(len(bags))
    train, check = np.split(order, [max(1, len(order) * 4 // 5)])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            ids, share = bags[i]
            mean = share @ table[ids]
            error = -softmax(mean @ weights + bias)
            error[target[i]] += 1
            back = weights @ error
            weights += step * np.outer(mean, error)
            bias += 0.01 * step * error
            table[ids] += step * len(ids) ** 0.5 * np.outer(share, back)
    evidence = (table @ weights).astype(np.float32)
    check = check if len(check) else train
    odds = np.stack([bags[i][1] @ evidence[bags[i][0]] for i in check]) + bias
    loss = {s: -np.log(softmax(odds * s)[np.arange(len(check)), target[check]] + 1e-12).mean()
            for s in (0.5, 1.0, 1.5, 2.0, 3.0, 5.0, 8.0)}
    sharpness = min(loss, key=loss.get)
    chance = softmax(odds * sharpness)
    score, right = chance.max(1), chance.argmax(1) == target[check]
    falling = np.argsort(-score, kind="stable")
    good = np.flatnonzero(np.cumsum(right[falling]) >= precision * np.arange(1, len(check) + 1))
    threshold = float(score[falling[good[-1]]]) if len(good) else 1.0
    return LanguageModel(languages, evidence, bias, sharpness, threshold)


def _bags(texts: pa.Array) -> list[pa.Array]:
    ids, shares = [], []
    for low, high, data, offsets in slices(texts):
        hashed = subwords(data)
        for i in range(high - low):
            own, count = np.unique(hashed[offsets[i]:offsets[i + 1]], return_counts=True)
            ids.append(own.astype(np.int32))
            shares.append((count / max(1, count.sum())).astype(np.float32))
    return [pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]


def train_language(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from at most ``rows`` rows of ``docs`` (doc_id, text, lang) that
    have a text and a language. Languages take turns, so a rare one gives all its texts
    before a frequent one fills the rest. Only subword shares reach the driver."""
    usable = F.col("lang").isNotNull() & F.col("text").isNotNull()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    chosen = (docs.where(usable).select("doc_id", "lang").dropDuplicates(["doc_id"]).withColumn("turn", turn)
                  .where(F.col("turn") <= rows).orderBy("turn", *order).limit(rows).drop("turn"))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("shares", T.ArrayType(T.FloatType()))]
    found = per_document(texts, fields, _bags, ["doc_id", "lang"]).toPandas().sort_values("doc_id", kind="stable")
    return fit_language(list(zip(found["ids"], found["shares"], strict=True)), found["lang"].tolist())


FIELDS = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
          T.StructField("reliable", T.BooleanType())]


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify_language(docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``lang_pred``, its calibrated ``score`` and whether the score is above
    the rejection threshold. Texts that are null or have no letter, and all
    texts if the model knows no language, are ``und`` with score 0."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        readable = np.array([_has_letter(t.as_py()) for t in texts], bool) & bool(model.languages)
        chance = model.probabilities(texts) if model.languages else np.zeros((len(texts), 1))
        best, score = chance.argmax(1), np.where(readable, chance.max(1), 0.0)
        named = [model.languages[b] if r else UNKNOWN for b, r in zip(best, readable, strict=True)]
        return [pa.array(named, pa.string()), pa.array(score, pa.float64()),
                pa.array(readable & (score >= model.threshold), pa.bool_())]

    return per_document(docs, FIELDS, compute, carry)


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from its text; a third of the
    documents never reaches training."""
    docs = documents(spark, folder)
    kept = held_out(F.col("doc_id"), 3, 1)
    found = identify_language(docs, train_language(docs.where(~kept)))
    return found.select("doc_id", kept.alias("held_out"), "lang_pred", "score", "reliable")
