"""Breakdowns of the labelled register by age, period and name, and the summary
table of all of them for a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.dates import age_at_record
from wellspring.functions.status import normalize_label
from wellspring.operators import distributions as D
from wellspring.operators import grouped as G
from wellspring.plans.base import labelled, with_validated_age
from wellspring.plans.outcomes import VALIDATED_AGE_SQL, LABELLED_SQL, with_name_key
from wellspring.session import run_folder
from wellspring.sources.tables import load_register

CLASSES = ["functional", "functional needs repair", "non functional"]


def _with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status_group", normalize_label("status_group"))


def installer_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Installer names that are spelt in several ways, one row per spelling, for
    review before variants are merged."""
    names = with_name_key(load_register(spark, base).select("installer"), "installer")
    spellings = names.groupBy("installer_key", "installer").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    keys = spellings.groupBy("installer_key").agg(F.sum("rows").cast("bigint").alias("key_rows"),
                                                  F.count(F.lit(1)).alias("_spellings")).where("_spellings > 1")
    return spellings.join(keys, "installer_key").select("installer_key", "installer", "rows", "key_rows")


INSTALLER_NAME_VARIANTS_SQL = r"""
WITH s AS (SELECT lower(trim(regexp_replace(installer, '\s+', ' ', 'g'))) AS installer_key, installer,
                  count(*)::BIGINT AS rows FROM train_values GROUP BY ALL)
SELECT installer_key, installer, rows, sum(rows) OVER (PARTITION BY installer_key)::BIGINT AS key_rows
FROM s WHERE installer_key NOT IN ('', '0', '-')
QUALIFY count(*) OVER (PARTITION BY installer_key) > 1
"""


def status_by_construction_decade(spark: SparkSession, base: str) -> DataFrame:
    """Share of each status per construction decade; unknown years are a group of
    their own, and unusable labels count as other."""
    year = F.col("construction_year")
    decade = F.when(year > 0, F.concat((year - year % 10).cast("string"), F.lit("s"))).otherwise("unknown")
    named = {"failure_rate": "non functional", "functional_share": "functional",
             "needs_repair_share": "functional needs repair"}
    status = F.coalesce("status_group", F.lit(""))
    counts = _with_status(labelled(spark, base)).groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), *[F.count_if(status == s).alias(c) for c, s in named.items()],
        F.count_if(~status.isin(*CLASSES)).alias("other_share"))
    return counts.select("decade", "rows", *[(F.col(c) / F.col("rows")).alias(c) for c in [*named, "other_share"]])


STATUS_BY_CONSTRUCTION_DECADE_SQL = f"""
WITH j AS (SELECT CASE WHEN construction_year > 0 THEN (construction_year // 10 * 10) || 's' ELSE 'unknown' END AS decade,
                  lower(status_group) AS s FROM ({LABELLED_SQL}))
SELECT decade, count(*)::BIGINT AS rows, count(*) FILTER (WHERE s = 'non functional') / count(*) AS failure_rate,
       count(*) FILTER (WHERE s = 'functional') / count(*) AS functional_share,
       count(*) FILTER (WHERE s = 'functional needs repair') / count(*) AS needs_repair_share,
       count(*) FILTER (WHERE s IS NULL OR s NOT IN ('functional', 'non functional', 'functional needs repair'))
         / count(*) AS other_share
FROM j GROUP BY decade
"""


def age_box_stats_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of the pump age at recording for each status. Points with
    an unknown year are left out; ages below zero are kept, as a plot shows them."""
    ages = _with_status(labelled(spark, base)).where(F.col("status_group").isin(*CLASSES)).select(
        "status_group", age_at_record("date_recorded", "construction_year").cast("double").alias("value"))
    stats = D.with_empty(D.box_stats(ages, ["status_group"]), CLASSES, "status_group")
    return stats.select("status_group", "n", "p25", "median", "p75", "fence_low", "fence_high",
                        "whisker_low", "whisker_high", "outliers")


AGE_BOX_STATS_BY_STATUS_SQL = f"""
WITH a AS (SELECT lower(status_group) AS s, CASE WHEN regexp_matches(date_recorded, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                  THEN year(try_strptime(date_recorded, '%Y-%m-%d')) - nullif(construction_year, 0) END AS age
           FROM ({LABELLED_SQL})),
q AS (SELECT s, quantile_cont(age::DOUBLE, 0.25) AS p25, quantile_cont(age::DOUBLE, 0.5) AS median,
             quantile_cont(age::DOUBLE, 0.75) AS p75 FROM a WHERE age IS NOT NULL GROUP BY s),
f AS (SELECT *, p25 - 1.5 * (p75 - p25) AS lo, p75 + 1.5 * (p75 - p25) AS hi FROM q),
c AS (SELECT unnest({CLASSES}) AS s)
SELECT c.s AS status_group, count(age)::BIGINT AS n, any_value(p25) AS p25, any_value(median) AS median,
       any_value(p75) AS p75, any_value(lo) AS fence_low, any_value(hi) AS fence_high,
       min(age) FILTER (WHERE age BETWEEN lo AND hi)::DOUBLE AS whisker_low,
       max(age) FILTER (WHERE age BETWEEN lo AND hi)::DOUBLE AS whisker_high,
       count(*) FILTER (WHERE age NOT BETWEEN lo AND hi)::BIGINT AS outliers
FROM c LEFT JOIN f ON c.s = f.s LEFT JOIN a ON c.s = a.s GROUP BY c.s
"""


def mean_population_by_age_status(spark: SparkSession, base: str) -> DataFrame:
    """Mean population served at each pump age and status; a population of 0 is
    unknown and enters no mean."""
    df = _with_status(with_validated_age(labelled(spark, base))).withColumn(
        "population", F.nullif(F.col("population"), F.lit(0)))
    return G.group_mean(df, ["pump_age", "status_group"], "population").select(
        "pump_age", "status_group", "rows", F.col("valued_rows").alias("populated_rows"),
        F.col("mean").alias("mean_population"))


MEAN_POPULATION_BY_AGE_STATUS_SQL = f"""
WITH j AS (SELECT {VALIDATED_AGE_SQL} AS pump_age, lower(status_group) AS status_group, nullif(population, 0) AS p
           FROM ({LABELLED_SQL}))
SELECT pump_age::BIGINT AS pump_age, status_group, count(*)::BIGINT AS rows, count(p)::BIGINT AS populated_rows,
       avg(p) AS mean_population
FROM j WHERE pump_age IS NOT NULL AND status_group IS NOT NULL GROUP BY pump_age, status_group
"""

# The dashboard's filters, in the order in which a level names them.
CUBE = ["region", "extraction_type_class", "management_group", "quantity"]


def dashboard_status_cube(spark: SparkSession, base: str) -> DataFrame:
    """Write and return status counts for every mix of the dashboard's filters with
    all subtotals. The register is first grouped by all filters, so subtotals are
    made from combinations, not from rows."""
    counted = {"functional": CLASSES[0], "needs_repair": CLASSES[1], "non_functional": CLASSES[2]}
    status = F.coalesce("status_group", F.lit(""))
    cells = _with_status(labelled(spark, base)).groupBy(
        *[F.coalesce(c, F.lit("missing")).alias(c) for c in CUBE]).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(status == s).alias(f"n_{c}") for c, s in counted.items()])
    sums = cells.cube(*CUBE).agg(
        F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE]).alias("level"),
        F.sum("n").cast("bigint").alias("rows"), *[F.sum(f"n_{c}").cast("bigint").alias(c) for c in counted])
    # The subtotal over everything has no row if the register is empty.
    table = sums.where("rows > 0").select(
        F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"),
        *[F.coalesce(c, F.lit("(all)")).alias(c) for c in CUBE], "rows", *counted,
        (F.col("rows") - sum(F.col(c) for c in counted)).alias("other"),
        (F.col("non_functional") / F.col("rows")).alias("failure_rate"))
    path = run_folder(spark, "dashboard_status_cube") + "/table"
    table.write.parquet(path)
    return spark.read.parquet(path)


_LEVEL_SQL = " || ".join(f"CASE WHEN grouping({c}) = 0 THEN '+{c}' ELSE '' END" for c in CUBE)
DASHBOARD_STATUS_CUBE_SQL = f"""
WITH j AS (SELECT {', '.join(f"coalesce({c}, 'missing') AS {c}" for c in CUBE)}, lower(status_group) AS s
           FROM ({LABELLED_SQL})),
g AS (SELECT {_LEVEL_SQL} AS l, {', '.join(CUBE)}, count(*) AS n, count(*) FILTER (WHERE s = 'functional') AS f,
             count(*) FILTER (WHERE s = 'functional needs repair') AS r, count(*) FILTER (WHERE s = 'non functional') AS b
      FROM j GROUP BY CUBE ({', '.join(CUBE)}))
SELECT CASE WHEN l = '' THEN 'total' ELSE l[2:] END AS level, {', '.join(f"coalesce({c}, '(all)') AS {c}" for c in CUBE)},
       n::BIGINT AS rows, f::BIGINT AS functional, r::BIGINT AS needs_repair, b::BIGINT AS non_functional,
       (n - f - r - b)::BIGINT AS other, b / n AS failure_rate
FROM g WHERE n > 0
"""
