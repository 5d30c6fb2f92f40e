"""Repeated passages: remove what an earlier document already says.

A byte goes if it lies in a 50-byte string that also starts in a document with a
smaller id. All suffixes of all texts would have to be sorted to find these
strings, so suffixes at the places of a difference cover are named first: any two
places have a common distance, below the cover's period, at which both meet the
cover. A suffix whose cover places all have names of their own has no long tie with
another document and is left out. The rest is sorted a bucket at a time.

Documents are held in blocks of consecutive ids. Blocks and buckets exchange sorted
arrays of hashes and get back one bit for each, so texts move once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.llm.buffers import bound_batches, documents, mix, slices, totals

LENGTH = 50
PERIOD = 31
# The differences of these numbers modulo 31 are 1 to 30, each once.
COVER = (1, 5, 11, 24, 25, 27)
# A string that starts at most 30 bytes into a match of 50 ends within it.
NAMED = LENGTH - PERIOD + 1

BLOCK_BYTES = 6 << 20
BUCKET_BYTES = 16 << 20
_KNOTS = 512
# Bits of a string's hash. At 10**8 strings one false match is expected in 900 runs.
_STRING_BITS = 62
_LAST = 2 ** 63 - 1

EXCHANGE = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("block", T.IntegerType()),
                         T.StructField("kind", T.IntegerType()), T.StructField("data", T.BinaryType())])
# Kinds of exchanged data: sorted hashes, bits that answer them, a block's notes to itself.
_HASHES, _BITS, _COPIES, _TIED = range(4)


def pack(values: np.ndarray) -> bytes:
    """Sorted numbers as differences, in planes of four bits, so that their many
    leading zeros stand together and compress to nothing."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    planes = np.zeros((8, len(steps) + len(steps) % 2), np.uint8)
    planes[:, :len(steps)] = steps.view(np.uint8).reshape(-1, 8).T
    low, high = planes & 15, planes >> 4
    halves = [half[:, 0::2] | half[:, 1::2] << 4 for half in (low, high)]
    return len(steps).to_bytes(4, "little") + np.stack(halves).tobytes()


def unpack(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:4], "little")
    halves = np.frombuffer(data, np.uint8)[4:].reshape(2, 8, -1)
    planes = np.empty((8, 2 * halves.shape[2]), np.uint8)
    planes[:, 0::2] = halves[0] & 15 | halves[1] << 4
    planes[:, 1::2] = halves[0] >> 4 | halves[1] & 240
    return np.cumsum(np.ascontiguousarray(planes[:, :count].T).view("<u8").ravel(), dtype=np.uint64)


def _hashed(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each place on, read eight at a time and
    for a part of the places at once, which keeps what is in between small."""
    words = np.ndarray((max(len(data) - 7, 0),), "<u8", np.ascontiguousarray(data), strides=(1,))
    hashes = np.full(len(places), length, np.uint64)
    for low in range(0, len(places), 1 << 18):
        part, out = places[low:low + (1 << 18)], hashes[low:low + (1 << 18)]
        for at in [*range(0, length - 8, 8), length - 8]:
            out ^= words[part + at]
            out *= np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        out[:] = mix(out)
    return hashes


@dataclass
class Block:
    """The texts of one block in the order of their ids."""

    data: np.ndarray
    offsets: np.ndarray
    # Place of each text's id among the block's ids; equal ids share one.
    rank: np.ndarray
    # Texts that are long enough to match and no copy of an earlier one.
    usable: np.ndarray

    @classmethod
    def read(cls, table: pa.Table, copies: np.ndarray) -> Block:
        keys = table.column("_key").to_numpy()
        read = zstandard.ZstdDecompressor().decompress
        texts = pa.array([read(t.as_py()) for t in table.column("_text")], pa.large_binary()).cast(pa.large_string())
        parts = list(slices(texts, 1 << 62))
        _, _, data, offsets = parts[0] if parts else (0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64))
        return cls(data, offsets, np.unique(keys, return_inverse=True)[1],
                   (np.diff(offsets) >= LENGTH) & ~np.isin(table.column("_row").to_numpy(), copies))

    def names(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(place, name, rank)`` of the usable texts' cover places, names of ``bits`` bits."""
        size = np.diff(self.offsets)
        grid = np.flatnonzero(np.isin(np.arange(size.max(initial=0)) % PERIOD, COVER)).astype(np.int32)
        count = np.where(self.usable, np.searchsorted(grid, size - NAMED, "right"), 0)
        places = np.concatenate([grid[:0], *[grid[:n] + np.int32(at) for n, at in zip(count, self.offsets, strict=False)]])
        return places, _hashed(self.data, places, NAMED) >> np.uint64(64 - bits), np.repeat(self.rank, count)

    def strings(self, places: np.ndarray) -> np.ndarray:
        """Hashes of the whole strings that start at ``places``."""
        hashes = _hashed(self.data, places, LENGTH)
        hashes >>= np.uint64(64 - _STRING_BITS)
        return hashes

    def tied(self, places: np.ndarray) -> np.ndarray:
        """Whether each byte starts a suffix that meets one of ``places`` within
        a period and has a whole match's length left."""
        # No byte has more than six such places ahead.
        change = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(change, np.maximum(places - PERIOD + 1, 0), 1)
        np.add.at(change, places + 1, -1)
        fits = np.repeat(self.usable, np.diff(self.offsets))
        ends = self.offsets[1:][self.usable]
        for left in range(1, LENGTH):
            fits[ends - left] = False
        return (np.cumsum(change[:-1], dtype=np.int8) > 0) & fits


def _fresh(ordered: np.ndarray) -> np.ndarray:
    """Whether each of the sorted values differs from the one before it."""
    fresh = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
    return fresh


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. ``values`` are sorted in place."""
    values.sort()
    return values[_fresh(values)]


def _by_bucket(values: np.ndarray, bits: int, bucket_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted values of ``bits`` bits, cut by their highest ``bucket_bits``, which
    each bucket's values then go without."""
    cuts = np.searchsorted(values, np.arange(1 << bucket_bits, dtype=np.uint64) << np.uint64(bits - bucket_bits))
    for bucket, part in enumerate(np.split(values, cuts[1:])):
        yield bucket, part & np.uint64((1 << bits - bucket_bits) - 1)


def _rows(rows: list[tuple[int, int, int, bytes]]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.binary()), strict=True)],
                    names=EXCHANGE.names)


def _notes(table: pa.Table, kind: int) -> list[tuple[int, bytes]]:
    """``(bucket, data)`` of one kind, in the order of buckets."""
    return sorted((b, d) for b, k, d in zip(table["bucket"].to_pylist(), table["kind"].to_pylist(),
                                            table["data"].to_pylist(), strict=True) if k == kind)


def _answers(table: pa.Table, count: int) -> np.ndarray:
    """The bits that all buckets sent back, in the order of the hashes asked."""
    parts = [np.unpackbits(np.frombuffer(d, np.uint8)[4:], count=int.from_bytes(d[:4], "little")) for _, d in _notes(table, _BITS)]
    bits = np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)
    if len(bits) != count:
        raise ValueError(f"{count} hashes asked, {len(bits)} answered")
    return bits


def _copies(table: pa.Table) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(d, np.int64) for _, d in _notes(table, _COPIES)]])


def compare_bucket(table: pa.Table, earlier: bool) -> pa.Table:
    """Answer each block's hashes: whether another block sent the same one, or with
    ``earlier`` whether one of smaller ids did. Notes are handed on."""
    kinds = table["kind"].to_numpy()
    notes = table.filter(pa.array(kinds != _HASHES))
    asked = table.filter(pa.array(kinds == _HASHES)).sort_by("block")
    blocks = asked["block"].to_pylist()
    if not blocks:
        return notes
    bits = max(1, (len(blocks) - 1).bit_length())
    # Without the bucket's own bits, there is room for the sender.
    low = np.uint64((1 << bits) - 1)
    parts = [unpack(d.as_py()) << np.uint64(bits) | np.uint64(i) for i, d in enumerate(asked["data"])]
    sizes, both = [len(p) for p in parts], np.concatenate(parts)
    del parts
    both.sort()
    same = (both[1:] ^ both[:-1]) <= low
    seen = np.append(False, same)
    if not earlier:
        seen[:-1] |= same
    both &= low
    seen = seen[np.argsort(both.astype(np.uint16) if bits <= 16 else both, kind="stable")]
    bucket = table["bucket"][0].as_py()
    answers = [(bucket, block, _BITS, len(part).to_bytes(4, "little") + np.packbits(part).tobytes())
               for block, part in zip(blocks, np.split(seen, np.cumsum(sizes)[:-1]), strict=True)]
    return pa.concat_tables([notes.cast(_rows([]).schema), _rows(answers)])


def _numbered_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Add ``block``, which rises with ``_key``. Blocks are cut at quantiles of the
    ids, and evenly between those where there are more blocks than quantiles."""
    many = min(blocks, _KNOTS)
    cuts = docs.where(F.col("_key") < _LAST).approxQuantile("_key", [i / many for i in range(many + 1)], 0.1 / many)
    cuts = sorted({int(c) for c in cuts}) or [0]
    inside, key = -(-blocks // many), F.col("_key")
    level = F.greatest(F.size(F.filter(F.array(*[F.lit(c).cast("bigint") for c in cuts]), lambda c: c <= key)), F.lit(1))
    if inside == 1:
        return docs.withColumn("block", level)
    low, high = (F.element_at(F.array(*[F.lit(c).cast("double") for c in [*cuts, cuts[-1] + 1]]), level + i) for i in (0, 1))
    part = F.floor((key.cast("double") - low) / (high - low) * inside)
    return docs.withColumn("block", (level * inside + F.greatest(F.lit(0), F.least(part, F.lit(inside - 1)))).cast("int"))


FIELDS = [T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
          T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType())]
KEPT = T.StructField("kept_text", T.StringType())


def remove_repeats(docs: DataFrame, carry: list[str] | None = None, text: bool = False) -> DataFrame:
    """``carry`` columns (doc_id by default), sizes, and the digest of what is left
    of each text once repeated passages are gone; with ``text`` also ``kept_text``,
    without characters that were cut in two. Carried columns that have the name of a
    result are left out.

    Null reads as empty. Rows with one id don't match each other, and rows without an
    id come after all others. A text that equals one of a smaller id loses every byte
    if it has 50, as all its strings start there; such copies are found by a count of
    text hashes and take no part in the search. Strings are compared by 62-bit hashes."""
    spark = docs.sparkSession
    bound_batches(spark)
    results = [*FIELDS, *[KEPT] * text]
    carry = [c for c in carry or ["doc_id"] if c not in {f.name for f in results}]
    # Carried columns get plain names, so theirs can't meet the ones used here.
    source = docs.select(*[F.col(f"`{c}`").alias(f"_c{i}") for i, c in enumerate(carry)],
                         F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("_key"),
                         F.coalesce("text", F.lit("")).alias("_text"))
    # Several texts may have one id, or none, so copies are marked by id and text.
    source = source.withColumn("_row", F.xxhash64("_key", "_text"))
    size = source.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = _numbered_blocks(source, max(least, -(-size // BLOCK_BYTES)))
    bucket_bits = max(least, -(-size // BUCKET_BYTES)).bit_length()
    # Names only sift: about one in a hundred may be shared by chance.
    name_bits = max(bucket_bits + 8, min(44, (size * len(COVER) // PERIOD).bit_length() + 6))

    hashes = source.where(F.octet_length("_text") >= LENGTH).select(
        "_key", "_row", "block", F.xxhash64("_text").alias("h1"), F.xxhash64(F.lit(1), "_text").alias("h2"))
    first = hashes.groupBy("h1", "h2").agg(F.min("_key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copied = hashes.join(first, ["h1", "h2"]).where("_key > first").groupBy("block").agg(
        F.collect_set("_row").alias("rows"))

    def noted(copies: pa.Table) -> pa.Table:
        return _rows([(0, b, _COPIES, np.array(r, np.int64).tobytes())
                      for b, r in zip(copies["block"].to_pylist(), copies["rows"].to_pylist(), strict=True)])

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from noted(pa.Table.from_batches([batch])).to_batches()

    def name_cover(texts: pa.Table, notes: pa.Table) -> pa.Table:
        if not len(texts):
            return _rows([])
        number, copies = texts["block"][0].as_py(), _copies(notes)
        _, names, _ = Block.read(texts.sort_by("_key"), copies).names(name_bits)
        return _rows([(b, number, _HASHES, pack(v)) for b, v in _by_bucket(_distinct(names), name_bits, bucket_bits)]
                     + [(number % (1 << bucket_bits), number, _COPIES, copies.tobytes())])

    def sort_tied(texts: pa.Table, notes: pa.Table) -> pa.Table:
        if not len(texts):
            return _rows([])
        number, copies = texts["block"][0].as_py(), _copies(notes)
        block = Block.read(texts.sort_by("_key"), copies)
        places, names, rank = block.names(name_bits)
        distinct = _distinct(names.copy())
        shared = distinct[_answers(notes, len(distinct))]
        # Names that two texts of this very block have.
        local = np.sort(names << np.uint64(64 - name_bits) | rank.astype(np.uint64))
        low = np.uint64((1 << 64 - name_bits) - 1)
        twice = local[1:][((local[1:] ^ local[:-1]) <= low) & (local[1:] != local[:-1])] >> np.uint64(64 - name_bits)
        # A table of some of the bits may let a few more pass, which costs only time.
        table, mask = np.zeros(1 << 24, bool), np.uint64((1 << 24) - 1)
        table[(shared & mask).astype(np.int64)] = table[(twice & mask).astype(np.int64)] = True
        tied = block.tied(places[table[(names & mask).astype(np.int64)]])
        strings = _distinct(block.strings(np.flatnonzero(tied).astype(np.int32)))
        return _rows([(b, number, _HASHES, pack(v)) for b, v in _by_bucket(strings, _STRING_BITS, bucket_bits)]
                     + [(number % (1 << bucket_bits), number, kind, data) for kind, data in (
                         (_COPIES, copies.tobytes()), (_TIED, np.packbits(tied).tobytes()))])

    def cut(texts: pa.Table, notes: pa.Table) -> pa.Table:
        texts = texts.sort_by("_key")
        copies = _copies(notes)
        block = Block.read(texts, copies)
        data, offsets = block.data, block.offsets
        size = np.diff(offsets)
        # No byte lies in more than 50 of the strings.
        gone = np.zeros(len(data) + 1, np.int8)
        if tied := _notes(notes, _TIED):
            starts = np.flatnonzero(np.unpackbits(np.frombuffer(tied[0][1], np.uint8), count=len(data))).astype(np.int32)
            strings = block.strings(starts)
            # Equal strings come to stand together, those of smaller ids first.
            order = np.argsort(strings, kind="stable")
            fresh = _fresh(strings[order])
            del strings
            rank = block.rank[np.searchsorted(offsets, starts, "right") - 1].astype(np.int32)[order]
            starts = starts[order]
            # What an earlier block has comes before all texts of this one.
            first = np.where(_answers(notes, int(fresh.sum())), np.int32(-1), rank[fresh])
            repeated = starts[first[np.cumsum(fresh, dtype=np.int32) - 1] < rank]
            gone[repeated] += 1
            gone[repeated + LENGTH] -= 1
        removed = np.cumsum(gone[:-1], dtype=np.int8) > 0
        removed |= np.repeat((size >= LENGTH) & np.isin(texts["_row"].to_numpy(), copies), size)
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        joints = offsets[:-1][size > 0]
        begins[joints] = removed[joints]
        left = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        made = [pa.array(size), pa.array(totals(removed, offsets)), pa.array(totals(begins, offsets)),
                pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string())]
        if text:
            made.append(pa.array([x.decode("utf-8", "ignore") for x in left], pa.string()))
        return pa.table([texts[f"_c{i}"] for i in range(len(carry))] + made,
                        names=[f"_c{i}" for i in range(len(carry))] + [f.name for f in results])

    place = source.columns.index("_text")

    def press(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = pa.array([write(t.as_py().encode()) for t in batch.column(place)], pa.binary())
            yield batch.set_column(place, "_text", texts)

    pressed = T.StructType([T.StructField("_text", T.BinaryType()) if f.name == "_text" else f for f in source.schema])
    by_block = source.mapInArrow(press, pressed).groupBy("block")
    names = by_block.cogroup(copied.mapInArrow(note, EXCHANGE).groupBy("block")).applyInArrow(name_cover, EXCHANGE)
    shared = names.groupBy("bucket").applyInArrow(lambda t: compare_bucket(t, False), EXCHANGE)
    strings = by_block.cogroup(shared.groupBy("block")).applyInArrow(sort_tied, EXCHANGE)
    repeated = strings.groupBy("bucket").applyInArrow(lambda t: compare_bucket(t, True), EXCHANGE)
    schema = T.StructType([T.StructField(f"_c{i}", docs.schema[c].dataType) for i, c in enumerate(carry)] + results)
    done = by_block.cogroup(repeated.groupBy("block")).applyInArrow(cut, schema)
    return done.select(*[F.col(f"_c{i}").alias(c) for i, c in enumerate(carry)], *[f.name for f in results])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that earlier ones hold."""
    return remove_repeats(documents(spark, folder))
