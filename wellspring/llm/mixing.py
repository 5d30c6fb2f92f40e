"""Mix sources to target weights under one token budget.

The budget flows down a tree of domain, language and source in proportion to
weights. A branch that holds fewer tokens than its part gives the rest to its
siblings, and only what all of them together cannot use goes back up to the
siblings of their parent. Each source then spends its part on documents in a
seeded order: whole epochs first, then the start of one more.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.llm.buffers import documents

LEVELS = ("domain", "lang", "source")
# Rows of one source that are put in order together, about.
SLICE_ROWS = 2_000


@dataclass(frozen=True)
class Mixture:
    """``weights`` of the branches per level, compared among siblings; a branch
    not named has weight 1. ``domains`` names the sources of each domain; others
    belong to ``web``. The budget is ``share`` of all tokens, and no document is
    taken more than ``epochs`` times."""

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    share: float = 0.9
    epochs: int = 4
    seed: int = 29

    def domain(self, source: Column) -> Column:
        found = F.lit("web")
        for name, sources in self.domains.items():
            found = F.when(source.isin(*sources), F.lit(name)).otherwise(found)
        return F.coalesce(found, F.lit("web"))

    def weight(self, level: str, branch: Column) -> Column:
        found = F.lit(1.0)
        for name, value in self.weights.get(level, {}).items():
            found = F.when(branch == name, F.lit(float(value))).otherwise(found)
        return found


DEFAULT_MIXTURE = Mixture(
    weights={"domain": {"web": 6, "reference": 3, "books": 2}, "lang": {"en": 6, "de": 2, "fr": 2, "es": 2}},
    domains={"reference": ["src10", "src11", "src12", "src13", "src14"],
             "books": ["src15", "src16", "src17", "src18", "src19"]})


def token_count(text: Column) -> Column:
    """About how many tokens a text has: one for four bytes of UTF-8, in any script, with
    or without spaces. Null and empty texts have none."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("bigint")


def divide(branches: DataFrame, parent: Sequence[str], name: str) -> DataFrame:
    """Divide each parent's ``given`` among its branches by ``weight``, none
    getting more than its ``room``; adds ``part``. In the order of room per
    weight, branches are filled as long as the level that the rest would reach
    is above them."""
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), name)
    filled = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    ranked = (branches.withColumn("_level", (F.col("given") - filled) / rest)
                      .withColumn("_at", F.row_number().over(order))
                      .withColumn("_full", F.col("room") <= F.col("_level") * F.col("weight")))
    level = F.min(F.when(~F.col("_full"), F.struct("_at", "_level"))).over(Window.partitionBy(*parent))["_level"]
    part = F.when(F.col("_full"), F.col("room")).otherwise(F.greatest(level, F.lit(0.0)) * F.col("weight"))
    return ranked.withColumn("part", part).drop("_level", "_at", "_full")


def budgets(held: DataFrame, mixture: Mixture, total: float) -> DataFrame:
    """``domain, lang, source, part``: the tokens each source may spend. ``held``
    has the tokens (``held``) of every source."""
    leaves = held.withColumn("room", F.col("held") * float(mixture.epochs))
    given = None
    for depth, level in enumerate(LEVELS):
        parent = list(LEVELS[:depth])
        branches = (leaves.groupBy(*parent, level).agg(F.sum("room").alias("room"))
                          .withColumn("weight", mixture.weight(level, F.col(level))))
        branches = branches.withColumn("given", F.lit(total)) if given is None else branches.join(given, parent)
        given = divide(branches, parent, level).select(*parent, level, F.col("part").alias("given"))
    return given.withColumnRenamed("given", "part")


# Columns that a mixture adds.
ADDED = ("domain", "tokens", "epoch", "taken")


def mix_sources(docs: DataFrame, mixture: Mixture = DEFAULT_MIXTURE, tokens: str | None = None) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, lang, source) once per epoch they
    are taken in, with ``domain``, ``tokens``, ``epoch`` (from 0) and ``taken``, the
    tokens used; that is all of them except for the document at the budget's edge.
    Existing columns of these names are replaced. Tokens are counted from the text, unless
    ``tokens`` names a column that has their number.

    Null and empty languages are one branch, and so are such sources. Documents without
    tokens cost nothing and are taken with the whole epochs and the order's start.
    Within a source, rows are cut into slices of the seeded order; slices are
    summed up first, so a source of any size is spread over many tasks."""
    own = [F.coalesce(F.col(c), F.lit("")).alias(f"_{c}") for c in ("lang", "source")]
    kept = [c for c in docs.columns if c not in ADDED]
    count = F.col(f"`{tokens}`") if tokens else token_count(F.col("text"))
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], mixture.domain(F.col("source")).alias("_domain"), *own,
                       count.alias("tokens"))
    path = [f"_{level}" for level in LEVELS]
    held = (rows.groupBy(*path).agg(F.sum("tokens").alias("held"), F.count(F.lit(1)).alias("rows"))
                .select(*[F.col(f"_{c}").alias(c) for c in LEVELS], "held", "rows"))
    size = held.agg(F.sum("held").alias("held"), F.max("rows").alias("rows")).first()
    total, bits = mixture.share * float(size["held"] or 0), max(0, math.ceil(math.log2((size["rows"] or 1) / SLICE_ROWS)))
    spend = (held.join(budgets(held, mixture, total), list(LEVELS))
                 .withColumn("_whole", F.when(F.col("held") > 0, F.floor(F.col("part") / F.col("held") + 1e-9)).otherwise(0))
                 .select(*[F.col(c).alias(f"_{c}") for c in LEVELS], "_whole",
                         F.greatest(F.round(F.col("part") - F.col("_whole") * F.col("held")), F.lit(0)).alias("_rest")))

    # 63 bits that order a source's rows; the highest ones name the slice.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "doc_id", "tokens"), 1)
    rows = rows.withColumn("_place", place).withColumn("_slice", F.shiftright("_place", 63 - bits) if bits else F.lit(0))
    earlier = Window.partitionBy(*path).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy(*path, "_slice").agg(F.sum("tokens").alias("_sum"))
                  .withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
                  .join(spend, path))
    before = Window.partitionBy(*path, "_slice").orderBy("_place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    taken = (rows.join(slices, [*path, "_slice"])
                 .withColumn("_left", F.col("_rest") - F.col("_start") - F.coalesce(F.sum("tokens").over(before), F.lit(0)))
                 .withColumn("_times", F.col("_whole") + (F.col("_left") > 0).cast("int"))
                 .where(F.col("_times") > 0)
                 .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times").cast("int") - 1))))
    used = F.when(F.col("epoch") < F.col("_whole"), F.col("tokens")).otherwise(F.least("tokens", "_left")).cast("bigint")
    return taken.select(*[F.col(f"`{c}`") for c in kept], F.col("_domain").alias("domain"), "tokens", "epoch",
                        used.alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on, how often, and with how many tokens."""
    rows = documents(spark, folder).select("doc_id", "lang", "source", token_count(F.col("text")).alias("tokens"))
    return mix_sources(rows, tokens="tokens")
