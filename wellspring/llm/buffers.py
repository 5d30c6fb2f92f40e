"""Text columns as numpy byte arrays, and per-document jobs over them.

Arrow hands a text column to Python as one UTF-8 buffer with offsets. The
functions here work on that buffer directly, a bounded slice at a time, so a
task's memory does not depend on how many texts its partition holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.sources.tables import table_path

# Texts are worked on in slices of about this many bytes.
SLICE_BYTES = 1 << 20
# Rows go to Python in batches of about this many bytes, as texts can be long.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_TEXT = "text to read"


def documents(spark, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def bound_batches(spark) -> None:
    """Bound the batches that Python gets by their bytes, unless the session does."""
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def held_out(doc_id, parts: int, part: int):
    """Whether a document belongs to the part kept out of training:
    crc32 of the id written as text, modulo ``parts``, is ``part``."""
    crc = F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))
    return (crc % parts) == part


def per_document(docs: DataFrame, fields: Sequence[T.StructField],
                 compute: Callable[[pa.Array], Sequence], carry: Sequence[str] = ("doc_id",),
                 text: str = "text") -> DataFrame:
    """The ``carry`` columns of each row followed by ``fields``, which
    ``compute`` derives from an Arrow array of whole texts. A carried column
    that has the name of a result is left out in favour of the result."""
    names = {f.name for f in fields}
    carry = [c for c in carry if c not in names]
    schema = T.StructType([docs.schema[c] for c in carry] + list(fields))
    # A text that is carried anyway is sent once.
    same = text in carry and docs.schema[text].dataType == T.StringType()
    read = [] if same else [F.col(f"`{text}`").cast("string").alias(_TEXT)]
    source = docs.select(*[F.col(f"`{c}`") for c in carry], *read)
    width, place = len(carry), carry.index(text) if same else len(carry)
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column(place))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(width)] + [m if isinstance(m, pa.Array) else pa.array(m) for m in made],
                names=schema.names)

    return source.mapInArrow(run, schema)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` for runs of rows that hold
    about ``size`` bytes; a longer text comes alone. Null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, ends, values = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; empty spans give 0."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


# Words are runs of ASCII letters, digits and any non-ASCII characters.
WORD_BYTE = np.ones(256, bool)
WORD_BYTE[:0x30] = WORD_BYTE[0x3A:0x41] = WORD_BYTE[0x5B:0x61] = WORD_BYTE[0x7B:0x80] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(LOWER.astype(np.uint64) + np.uint64(1))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_table(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, ``n`` at least."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, hash, first word of each text)``: where each word starts, a
    64-bit hash of its lower-cased bytes, and the word offsets per text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD_BYTE[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A word never runs on from one text into the next.
    joints = offsets[(offsets > 0) & (offsets < len(data))]
    joints = joints[inside[joints] & inside[joints + 1]]
    begins[joints] = ends[joints] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _power_table(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * power[:len(data)], out=prefix[1:])
    hashes = mix((prefix[end] - prefix[start]) * inverse[start] + (end - start).astype(np.uint64))
    return start, hashes, np.searchsorted(start, offsets)
