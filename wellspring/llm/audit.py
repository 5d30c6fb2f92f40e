"""How document filters interact: what each removes, by the order they run in.

Every filter has a table of the rows that fail it. Rows that fail the same filters fare
alike in every order, so they are counted as one class. Anti and semi joins of the
classes with the failures then tell, for a filter after any set of others, which classes
survive, which it removes, and which it would have removed had they not gone before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.buffers import documents
from wellspring.llm.tables import stored
from wellspring.sources.tables import table_path

# The filters of the corpus: what fails each of them.
FILTERS = {
    "A": "under 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "over 2 percent of the characters are Latin capitals",
    "D": "holds one of # $ % & * |",
    "E": "an earlier document has the same text",
}


def filter_interactions(docs: DataFrame, failing: Mapping[str, DataFrame], losses: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step: ``part, filter_order, step,
    kept, removed, redundant, unique_fails``, a count ``<loss>_lost`` for each of
    ``losses``, and ``shapley``, a filter's removals summed over all orders.

    ``docs`` has ``row`` (the key of a row), ``part`` and a boolean for each loss;
    ``failing`` has for each filter, named by one letter, the ``row`` keys that fail it.
    Keys may be repeated on both sides. There are n! orders of n filters, so this is
    for a handful of them. Without documents there are no parts and no rows."""
    spark, names = docs.sparkSession, sorted(failing)
    failures = None
    for name in names:
        own = failing[name].select("row", F.lit(name).alias("filter"))
        failures = own if failures is None else failures.unionByName(own)
    fails = failures.groupBy("row").agg(F.array_join(F.array_sort(F.collect_set("filter")), "").alias("fails"))
    classes = stored(docs.join(fails, "row", "left").groupBy("part", F.coalesce("fails", F.lit("")).alias("fails"), *losses)
                         .agg(F.count(F.lit(1)).alias("n")), "classes")

    # A filter's turn: the filters that ran before it, in any order, and its own name.
    turns = [("".join(before), name) for name in names for size in range(len(names))
             for before in combinations([n for n in names if n != name], size)]
    turn = F.broadcast(spark.createDataFrame([(i, *t) for i, t in enumerate(turns)], "turn int, before string, filter string"))
    kinds = classes.select("fails").distinct()
    faces = kinds.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(len(turns) - 1)))).join(turn, "turn")
    breach = kinds.select("fails", F.explode(F.split("fails", "")).alias("filter")).where("filter != ''")
    earlier = (faces.select("fails", "turn", F.explode(F.split("before", "")).alias("filter"))
                    .join(breach, ["fails", "filter"], "left_semi").select("fails", "turn").distinct())
    survivors = faces.join(earlier, ["fails", "turn"], "left_anti")
    gone = faces.join(earlier, ["fails", "turn"], "left_semi")
    fate = None
    for rows, how, name in ((survivors, "left_anti", "kept"), (survivors, "left_semi", "removed"),
                            (gone, "left_semi", "redundant"), (gone, "left_anti", "none")):
        part = rows.join(breach, ["fails", "filter"], how).select("fails", "turn", "filter", F.lit(name).alias("fate"))
        fate = part if fate is None else fate.unionByName(part)

    def total(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    removed = F.col("fate") == "removed"
    counts = classes.join(fate, "fails").groupBy("part", "turn").agg(
        total(F.col("fate") == "kept").alias("kept"), total(removed).alias("removed"),
        total(F.col("fate") == "redundant").alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        *[total(removed & F.col(loss)).alias(f"{loss}_lost") for loss in losses])

    number = {t: i for i, t in enumerate(turns)}
    steps = [("".join(order), i + 1, number["".join(sorted(order[:i])), name], name)
             for order in permutations(names) for i, name in enumerate(order)]
    steps = spark.createDataFrame(steps, "filter_order string, step int, turn int, filter string")
    every = stored(counts.join(F.broadcast(steps), "turn"), "steps")
    shares = every.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return every.join(shares, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        *[f"{loss}_lost" for loss in losses], "shapley")


def failing_documents(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """``(rows, failing)`` for ``FILTERS``: each row of ``docs`` (doc_id, text, more) by
    a key made of its id and text, without the text, and the keys that fail each filter.

    Null reads as empty. Words are what stands between white space. A text that a
    smaller id has too fails E; rows without an id come after all others."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    tests = {"A": F.size("words") < 200, "B": 100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
             "C": 100 * capitals > 2 * F.char_length(text), "D": text.rlike("[#$%&*|]")}
    marked = docs.withColumn("words", words).withColumns({f"fails {k}": v for k, v in tests.items()}).withColumn(
        "digest", F.sha2(text, 256)).drop("words", "text")
    marked = stored(marked.withColumn("row", F.concat_ws(" ", "doc_id", "digest")), "marked")
    first = marked.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = marked.join(first, "digest").where("doc_id > first or (doc_id is null and first is not null)")
    return marked, {k: marked.where(F.col(f"fails {k}")).select("row") for k in tests} | {"E": again.select("row")}


def corpus_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from every source's documents, in all 120 orders, and
    how many good and toxic ones go with them."""
    labels = spark.read.parquet(table_path(folder, "labels")).groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = documents(spark, folder).select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part"))
    rows, failing = failing_documents(docs)
    known = rows.select("row", "doc_id", "part").join(labels, "doc_id", "left").fillna(False, ["good", "toxic"])
    return filter_interactions(known, failing, ["good", "toxic"])
