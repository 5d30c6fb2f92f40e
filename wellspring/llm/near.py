"""Near-duplicate texts by weighted MinHash with darts.

A text is a weighted set: its runs of five words and how often each occurs. Every
element owns a stream of darts at hashed heights, one stream per unit of weight.
A text sees the darts that land low in its elements' regions, each dart belongs to
one of the signature's coordinates, and the lowest per coordinate is kept. Two texts
agree in a coordinate with the probability of their weighted Jaccard similarity.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.llm.buffers import documents, mix, per_document, slices, totals, words
from wellspring.llm.tables import components, stored

RUN = 5
SIMILAR = 0.8
# Texts are compared if they agree in all coordinates of a band: at similarity
# 0.8, all bands miss a pair in 3 of 100,000 cases.
BANDS, ROWS = 20, 4
COORDINATES = BANDS * ROWS
# Darts thrown per coordinate at first; texts with an empty one get more.
DARTS = 9.0
# Counters that say how rare an element is; elements may share one.
COUNTERS = 1 << 20
# Texts with one element in common are paired in squares of about this many.
SQUARE = 1_000

_HASH_BITS = 44
_STEP = np.uint64(0x9E3779B97F4A7C15)


def elements(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(element, owner)``: hashed word runs with their occurrence number, one for
    each unit of weight, sorted by text. A text of fewer than five words is one run;
    a text without words is one element made of its bytes."""
    _, hashed, first = words(data, offsets)
    count = np.diff(first)
    owner = np.repeat(np.arange(len(count)), count)
    left = first[1:][owner] - np.arange(len(hashed))
    padded = np.append(hashed, np.zeros(RUN - 1, np.uint64))
    run = np.zeros(len(hashed), np.uint64)
    for j in range(RUN):
        run = run * _STEP + np.where(left > j, padded[j:j + len(hashed)], np.uint64(0))
    whole = (left >= RUN) | ((count[owner] < RUN) & (left == count[owner]))
    bare = np.flatnonzero(count == 0)
    plain = np.array([int.from_bytes(blake2b(data[offsets[i]:offsets[i + 1]].tobytes(), digest_size=8).digest())
                      for i in bare], np.uint64)
    own = np.append(owner[whole], bare).astype(np.uint64) << np.uint64(_HASH_BITS)
    keyed = np.sort(own | np.append(mix(run[whole]), plain) >> np.uint64(64 - _HASH_BITS))
    fresh = np.ones(len(keyed), bool)
    fresh[1:] = keyed[1:] != keyed[:-1]
    at = np.arange(len(keyed))
    number = at - np.maximum.accumulate(np.where(fresh, at, 0))
    low = keyed & np.uint64((1 << _HASH_BITS) - 1)
    return mix(low + number.astype(np.uint64) * _STEP), (keyed >> np.uint64(_HASH_BITS)).astype(np.int64)


def signatures(element: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The lowest dart of each coordinate, one row per text."""
    lowest = np.full(n * COORDINATES, np.inf)
    size = np.bincount(owner, minlength=n)
    reach = DARTS * COORDINATES / np.maximum(size, 1)
    while len(element):
        limit, live, height = reach[owner], np.arange(len(element)), np.zeros(len(element))
        turn = 0
        while len(live):
            turn += 1
            dart = mix(element[live] + np.uint64(turn * int(_STEP) % 2 ** 64))
            # Gaps between a stream's darts are exponential.
            height[live] -= np.log(((dart >> np.uint64(12)) + np.uint64(1)).astype(np.float64) * 2.0 ** -52)
            seen = height[live] < limit[live]
            live, dart = live[seen], dart[seen]
            place = mix(dart) % np.uint64(COORDINATES)
            np.minimum.at(lowest, owner[live] * COORDINATES + place.astype(np.int64), height[live])
        short = np.isinf(lowest.reshape(n, -1)).any(1) & (size > 0)
        again = short[owner]
        element, owner = element[again], owner[again]
        reach = reach * 2
    return lowest.reshape(n, COORDINATES)


def _sketch(texts: pa.Array) -> list[pa.Array]:
    sums, bands = [], []
    for low, high, data, offsets in slices(texts):
        n = high - low
        element, owner = elements(data, offsets)
        ends = np.searchsorted(owner, np.arange(n + 1))
        sums.append(np.stack([totals(mix(element + np.uint64(k)).astype(np.int64), ends) for k in (1, 2)]))
        rows = signatures(element, owner, n).view(np.uint64).reshape(n, BANDS, ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
        for r in range(ROWS):
            key = mix(key * _STEP + rows[:, :, r])
        bands.append(key.astype(np.int64))
    first, second = np.concatenate(sums, 1) if sums else np.zeros((2, 0), np.int64)
    flat = np.concatenate(bands).ravel() if bands else np.zeros(0, np.int64)
    return [pa.array(first), pa.array(second),
            pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * BANDS), pa.array(flat))]


def _sets(texts: pa.Array) -> list[pa.Array]:
    """Each text's elements as sorted 32-bit numbers."""
    out = []
    for low, high, data, offsets in slices(texts):
        element, owner = elements(data, offsets)
        ends = np.searchsorted(owner, np.arange(high - low + 1))
        short = (element >> np.uint64(32)).astype(np.uint32)
        out += [np.unique(short[ends[i]:ends[i + 1]]).tobytes() for i in range(high - low)]
    return [pa.array(out, pa.binary())]


def _alike(pairs: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """``a, b, near`` for distinct ``pairs``, by exact weighted Jaccard similarity."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("members").alias("x")), "a")
                 .join(sets.select(F.col("doc_id").alias("b"), F.col("members").alias("y")), "b"))

    def compare(batches):
        for batch in batches:
            near = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)
                joined = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((joined[1:] == joined[:-1]).sum())
                near.append(shared >= similar * (len(joined) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near, pa.bool_())],
                                             names=["a", "b", "near"])

    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, near boolean")


def _to_first(members: DataFrame) -> DataFrame:
    """``a, b, band``: each member of a band's group with the group's smallest."""
    first = members.groupBy("band").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return members.join(first.drop("n"), "band").where("a != b").select("a", "b", "band")


def _unsettled(linked: DataFrame, roots: DataFrame) -> DataFrame:
    """``a, root`` of all members of the bands' groups that still hold several
    classes. In a group of two, the only pair has been compared."""
    members = linked.select("band", F.explode(F.array("a", "b")).alias("a")).distinct()
    rooted = members.join(roots, "a", "left").withColumn("root", F.coalesce("root", "a"))
    mixed = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                       F.count(F.lit(1)).alias("n")).where("n > 2 and low != high")
    return rooted.join(mixed, "band", "left_semi").select("a", "root").distinct()


def _rarest(texts: DataFrame, similar: float) -> DataFrame:
    """``a, root, size, at, element``: the start of each text's elements in the order
    of their rarity among ``texts`` (a, root, members). Similar texts have one of
    these in common, as they could not share enough of the rest."""
    def count(batches):
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            every = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32)
            seen += np.bincount(every % COUNTERS, minlength=COUNTERS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["counter", "n"])

    counted = texts.select("members").mapInArrow(count, "counter long, n long").groupBy("counter").agg(
        F.sum("n").alias("n")).toArrow()
    often = np.zeros(COUNTERS, np.int64)
    often[counted["counter"].to_numpy()] = counted["n"].to_numpy()

    def cut(batches):
        for batch in batches:
            first, size = [], []
            for x in batch.column(2):
                x = np.frombuffer(x.as_py(), np.uint32)
                size.append(len(x))
                order = np.lexsort((x, often[x % COUNTERS]))
                first.append(x[order[:len(x) - int(np.ceil(similar * len(x) - 1e-6)) + 1]].astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(size, pa.int32()),
                                              pa.array(first, pa.list_(pa.int64()))], names=["a", "root", "size", "first"])

    return texts.select("a", "root", "members").mapInArrow(cut, "a long, root long, size int, first array<long>").select(
        "a", "root", "size", F.posexplode("first").alias("at", "element"))


def _across(texts: DataFrame, similar: float) -> DataFrame:
    """``a, b``: all pairs of ``texts`` (a, root, members) with different roots that
    can be similar by the place of a common element in the order of rarity."""
    rare = stored(_rarest(texts, similar), "rarest")
    common = rare.groupBy("element").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                         F.ceil(F.count(F.lit(1)) / SQUARE).alias("cuts")).where("low != high")
    rare = rare.join(common.select("element", "cuts"), "element").withColumn("own", F.pmod(F.xxhash64("a"), "cuts"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("cuts") - 1))
    x = rare.select("element", F.col("own").alias("i"), every.alias("j"), "a", F.col("root").alias("root_a"),
                    F.col("size").alias("size_a"), (F.col("size") - F.col("at")).alias("left_a"))
    y = rare.select("element", every.alias("i"), F.col("own").alias("j"), F.col("a").alias("b"), F.col("root").alias("root_b"),
                    F.col("size").alias("size_b"), (F.col("size") - F.col("at")).alias("left_b"))
    # At the first element that two texts share, all others they share are ahead.
    enough = F.least("left_a", "left_b") >= similar / (1 + similar) * (F.col("size_a") + F.col("size_b")) - 1e-6
    return x.join(y, ["element", "i", "j"]).where((F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b")) & enough
                                                  ).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``doc_id, class_id``: the smallest id among the texts that ``doc_id`` is
    linked to by similarities of at least ``similar``; its own if there are none.

    Texts with equal weighted sets are one from the start. In each group of a band,
    members are compared with the smallest one, and those that differ from it with
    the smallest of them, which joins most of a family at little cost. Where a group
    still holds several classes, all pairs between them that can be similar are
    compared. Null reads as empty, and empty texts are alike. Rows without an id are
    left out."""
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    fields = [T.StructField("s1", T.LongType()), T.StructField("s2", T.LongType()),
              T.StructField("bands", T.ArrayType(T.LongType()))]
    sketches = stored(per_document(docs, fields, _sketch), "sketches")
    distinct = stored(sketches.groupBy("s1", "s2").agg(F.min("doc_id").alias("a"), F.first("bands").alias("bands")), "texts")
    # First pass: everyone in a band's group against the smallest.
    linked = stored(_to_first(distinct.select("a", F.explode("bands").alias("band"))), "candidates")
    pairs = linked.select("a", "b").distinct()
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(per_document(docs.dropDuplicates(["doc_id"]).join(named, "doc_id", "left_semi"),
                               [T.StructField("members", T.BinaryType())], _sets), "sets")
    compared = stored(_alike(pairs, sets, similar), "compared")
    # Second pass: those that differ from the smallest among themselves.
    apart = linked.join(compared.where(~F.col("near")), ["a", "b"]).select("a", "band")
    rest = _to_first(apart).select("a", "b").distinct().join(compared, ["a", "b"], "left_anti")
    links = compared.where("near").unionByName(_alike(rest, sets, similar).where("near")).select("a", "b")
    roots = components(links).select(F.col("node").alias("a"), "root")
    # Third pass: whatever is still apart, against all members of the other classes.
    unsettled = stored(_unsettled(linked, roots).join(sets.withColumnRenamed("doc_id", "a"), "a"), "unsettled")
    found = _alike(_across(unsettled, similar), sets, similar).where("near").select("a", "b")
    roots = components(found.unionByName(roots.withColumnRenamed("root", "b"))).select(F.col("node").alias("a"), "root")
    classes = distinct.select("s1", "s2", "a").join(roots, "a", "left").select(
        "s1", "s2", F.coalesce("root", "a").alias("class_id"))
    return sketches.select("doc_id", "s1", "s2").join(classes, ["s1", "s2"]).select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``docs`` with the smallest id of every class only, each row once. Rows without
    an id can't be told apart by it and stay, unless id and text are repeated."""
    classes = near_duplicates(docs, similar)
    surplus = classes.where("doc_id != class_id").select("doc_id").distinct()
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    return (docs.join(surplus, "doc_id", "left_anti").withColumn("_text", text)
                .dropDuplicates(["doc_id", "_text"]).select(*docs.columns))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates(documents(spark, folder))
