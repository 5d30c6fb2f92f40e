"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before
it kept and ``folder`` holds the tables, and returns documents in the same columns;
the last returns token ids.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm import buffers, mixing, near, passages, pieces, quality
from wellspring.llm.tables import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, quality.training_labels(spark, folder))
    name = "quality of the text"
    scored = quality.score_quality(docs, model, docs.columns, name)
    return scored.where(F.col(f"`{name}`") >= quality.ACCEPT).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds. Documents of which nothing is
    left go; character counts follow the new texts."""
    rest = [c for c in docs.columns if c != "text"]
    left = passages.remove_repeats(docs, rest, text=True)
    left = left.where((F.col("kept_text") != "") | (F.col("n_removed") == 0)).withColumnRenamed("kept_text", "text")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that domains, languages and sources come near their target
    weights; none is taken twice, as duplicates have just been removed."""
    own = {c: f"document's {c}" for c in docs.columns if c in mixing.ADDED}
    mixed = mixing.mix_sources(docs.withColumnsRenamed(own), replace(mixing.DEFAULT_MIXTURE, epochs=1))
    return mixed.select(*[F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    coded = pieces.encode_texts(docs, pieces.read_model(), ["doc_id", "lang", "source"])
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("mixture", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents. Every stage's result is written
    to the shared folder and read again, so a lost executor costs one stage at most."""
    docs = buffers.documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
