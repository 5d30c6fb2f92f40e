"""Document fingerprints that are sensitive to edit distance (order MinHash).

A text is cut into words, runs of three words are numbered by occurrence, and
each of the fingerprint's places keeps the smallest few of the numbered runs
that hash to it. They are put back into text order and hashed together, so a
place agrees between two texts only if both hold the same runs in the same
order. Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.llm.buffers import documents

# Words in a run, and places in a fingerprint (a power of two).
RUN = 3
PLACES = 32

# A run is one number: its place, more bits of its hash, then its position.
_POSITION_BITS = 24
_POSITION = (1 << _POSITION_BITS) - 1
_PLACE_AT = 63 - (PLACES.bit_length() - 1)


def _packed(hashed: Column, position: Column) -> Column:
    high = F.shiftleft(F.shiftrightunsigned(hashed, _POSITION_BITS + 1), _POSITION_BITS)
    return high.bitwiseOR(position.cast("bigint"))


def _hash(x: Column) -> Column:
    return F.shiftright(x, _POSITION_BITS)


def _place(x: Column) -> Column:
    return F.shiftright(x, _PLACE_AT)


def _numbered(runs: Column) -> Column:
    """Sorted runs, each renamed by its number among its equals; first ones keep
    their name. Equal runs stand side by side in text order."""
    last = F.size(runs) - 1
    starts = F.filter(F.sequence(F.lit(0), last),
                      lambda i: (i == 0) | (_hash(F.get(runs, i)) != _hash(F.get(runs, i - 1))))
    numbers = F.flatten(F.transform(F.arrays_zip(starts.alias("a"), F.concat(
        F.slice(starts, F.lit(2), F.size(starts)), F.array(last + 1)).alias("b")),
        lambda s: F.sequence(F.lit(0), s["b"] - s["a"] - 1)))
    return F.sort_array(F.zip_with(runs, numbers, lambda r, n: F.when(n == 0, r).otherwise(
        _packed(F.xxhash64(_hash(r), n), r.bitwiseAND(F.lit(_POSITION))))))


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: one number per place that the text fills, holding the place
    and a hash of the two smallest runs there in text order. ``text`` must not be
    null. A text of fewer than three words has one run, of all its words; equal
    texts have equal fingerprints. Steps are columns of their own, so that none is
    computed twice."""
    # Unspaced text is cut into pieces, so that it has runs as well.
    words = F.regexp_extract_all(F.col(text), F.lit(r"\S{1,12}"), F.lit(0))
    steps = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    count = F.greatest(F.size("_words") - (RUN - 1), F.lit(1))
    steps = steps.withColumn("_runs", F.sort_array(F.transform(F.sequence(F.lit(0), count - 1), lambda i: _packed(
        F.xxhash64(*[F.get(F.col("_words"), i + j) for j in range(RUN)]), i)))).drop("_words")
    runs = F.col("_runs")
    repeated = F.exists(F.filter(runs, lambda x, i: _hash(x) == _hash(F.get(runs, i - 1))), lambda x: x.isNotNull())
    steps = steps.withColumn("_ranked", F.when(repeated, _numbered(runs)).otherwise(runs)).drop("_runs")
    ranked = F.col("_ranked")
    steps = steps.withColumn("_kept", F.filter(
        ranked, lambda x, i: (i < 2) | (_place(x) != _place(F.get(ranked, i - 2))))).drop("_ranked")
    kept = F.col("_kept")

    def signed(x: Column, i: Column) -> Column:
        partner = F.get(kept, i + 1)
        ordered = F.when(_place(partner) == _place(x), F.when(
            partner.bitwiseAND(F.lit(_POSITION)) > x.bitwiseAND(F.lit(_POSITION)),
            F.xxhash64(_hash(x), _hash(partner))).otherwise(F.xxhash64(_hash(partner), _hash(x)))
        ).otherwise(F.xxhash64(_hash(x)))
        return F.when((i == 0) | (_place(x) != _place(F.get(kept, i - 1))), F.shiftleft(_place(x), _PLACE_AT).bitwiseOR(
            F.shiftrightunsigned(ordered, 64 - _PLACE_AT)))

    return steps.withColumn(name, F.filter(F.transform(kept, signed), lambda x: x.isNotNull())).drop("_kept")


def likeness(a: str, b: str) -> Column:
    """Share of agreeing places among those that either fingerprint fills."""
    places = F.array_union(F.transform(a, _place), F.transform(b, _place))
    return F.size(F.array_intersect(a, b)) / F.size(places)


def with_next(df: DataFrame, ranges: int, text: str, made: dict[str, Column]) -> DataFrame:
    """Add columns ``made``, computed over each document's successor in descending
    ``doc_id`` (after the last comes the first). ``df`` has doc_id and ``text``;
    equal ids are ordered by a hash of their texts and null ids come last.

    Documents are cut into ranges of ids. Each range is ordered by itself and
    ends with a copy of the next range's first document, so no text moves more
    than once and no task holds more than its range."""
    cuts = df.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    knots = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]).cast("array<bigint>")
    higher = F.when(F.col("doc_id").isNull(), F.lit(len(cuts))).otherwise(
        F.size(F.filter(knots, lambda k: k > F.col("doc_id"))))
    cut = df.withColumn("_range", higher).withColumn("_hash", F.xxhash64(text))
    # One row per range from here on, whatever the size of the table.
    firsts = cut.groupBy("_range").agg(F.max(F.struct("doc_id", "_hash")).alias("_first"))
    before = F.coalesce(F.lag("_range").over(Window.orderBy("_range")), F.max("_range").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    firsts = firsts.select(before.alias("_before"), F.col("_range").alias("_own"), "_first")
    same = ((F.col("_range") == F.col("_own")) & F.col("doc_id").eqNullSafe(F.col("_first.doc_id"))
            & (F.col("_hash") == F.col("_first._hash")))
    copies = (cut.join(F.broadcast(firsts), same).withColumn("_range", F.col("_before"))
                 .select(*cut.columns, F.lit(1).alias("_copy")))
    order = Window.partitionBy("_range").orderBy("_copy", F.desc_nulls_last("doc_id"), F.desc("_hash"))
    both = cut.withColumn("_copy", F.lit(0)).unionByName(copies)
    return (both.select("*", *[F.lead(c).over(order).alias(n) for n, c in made.items()])
                .where(F.col("_copy") == 0).drop("_copy", "_range", "_hash"))


def printed(fingerprint: str) -> Column:
    """The fingerprint as text, 16 hex digits per place."""
    return F.concat_ws("", F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a copy whose second half is replaced by the
    start of the next document, with the likeness of the two and of neighbours."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    marked = add_fingerprint(docs, "text", "own")
    paired = with_next(marked, ranges, "text", {"next_text": F.col("text"), "next": F.col("own")})
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    changed = paired.select("doc_id", length.cast("bigint").alias("n_chars"), "own", "next", edited.alias("edited"))
    both = add_fingerprint(changed, "edited", "other")
    return both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       printed("own").alias("fingerprint"), printed("other").alias("edited_fingerprint"),
                       likeness("own", "other").alias("near_edited"), likeness("own", "next").alias("near_next"))
