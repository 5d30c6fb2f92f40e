"""Shuffled shards whose places can be computed from a row number.

Rows are numbered over the whole table, the number goes through a keyed
permutation of ``0 .. rows-1``, and the permuted number gives shard and slot by
division. The permutation is a Feistel network on a square just larger than the
table; a value that falls outside the table is sent through it again until it
falls inside. Nothing but built-in column functions is used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.llm.buffers import documents
from wellspring.session import checkpoint_root

ROUNDS = 4


def number_rows(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number rows from 0 in the order of ``keys``. Each range partition numbers
    its own rows and adds the counts of those before it. Rows with equal keys
    may fall in different partitions, so a key of any weight is spread."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(f"`{k}`").asc_nulls_first() for k in keys] + [F.col("_read").asc()]
    ranged = (df.withColumn("_read", F.monotonically_increasing_id())
                .repartitionByRange(parts, *order)
                .withColumn("_part", F.spark_partition_id()).checkpoint())
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition, whatever the size of the table.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return (ranged.withColumn("_place", place).join(F.broadcast(starts), "_part")
                  .withColumn(name, F.col("_start") + F.col("_place"))
                  .drop("_part", "_read", "_start", "_place"))


def _network(x: Column, side: int, seed: int) -> Column:
    """One pass through the network on ``0 .. side*side-1``."""
    first = F.struct(F.floor(x / F.lit(side)).cast("bigint").alias("l"), (x % F.lit(side)).alias("r"))
    turned = F.aggregate(
        F.array(*[F.lit(i) for i in range(ROUNDS)]), first,
        lambda s, i: F.struct(
            s["r"].alias("l"),
            F.pmod(s["l"] + F.pmod(F.xxhash64(s["r"], i, F.lit(seed)), F.lit(side)), F.lit(side)).alias("r")))
    return turned["l"] * F.lit(side) + turned["r"]


def permute(df: DataFrame, number: str, rows: int, seed: int, name: str) -> DataFrame:
    """Column ``name``: where the permutation of ``0 .. rows-1`` sends ``number``.

    At most ``side**2 - rows`` values lie outside the table, which bounds how
    often one can be sent on; nearly every row needs a single pass."""
    side = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    outside = side * side - rows
    once = df.withColumn("_once", _network(F.col(number).cast("bigint"), side, seed))
    again = F.aggregate(F.sequence(F.lit(0), F.lit(max(outside, 0))), F.col("_once"),
                        lambda x, _: F.when(x >= F.lit(rows), _network(x, side, seed)).otherwise(x))
    return once.withColumn(name, F.when(F.col("_once") < F.lit(rows), F.col("_once")).otherwise(again)).drop("_once")


def assign_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``df`` (columns of those names
    are replaced). ``keys`` fix the row order that the shuffle starts from, so
    equal tables give equal shards however their files are cut. Shard sizes
    differ by one row at most and slots run from 0 without gaps. Rows with equal
    keys are interchangeable; null keys come first; an empty table stays empty."""
    numbered = number_rows(df.drop("shard", "slot"), keys, "_number").checkpoint()
    placed = permute(numbered, "_number", numbered.count(), seed, "_placed")
    return (placed.withColumn("shard", (F.col("_placed") % shards).cast("int"))
                  .withColumn("slot", F.floor(F.col("_placed") / F.lit(shards)).cast("bigint"))
                  .drop("_number", "_placed"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts. Only ids, sizes and
    checksums travel; whoever writes the shards joins the texts in by id."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, ["doc_id", "text_crc32", "size"], 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
