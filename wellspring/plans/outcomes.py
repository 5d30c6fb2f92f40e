"""Outcome analyses: how the working status varies across the register.

All start from the labelled register (values joined to labels on id) and
compare the status, or the binary failed flag (status lower-cased equals
``non functional``), across groups of water points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.numeric import (POPULATION_EDGES, POPULATION_LABELS,
                                          bin_numeric, bin_position,
                                          round_half_even)
from wellspring.functions.status import normalize_label
from wellspring.functions.text import name_key
from wellspring.operators import grouped as G
from wellspring.operators.common import ci_bounds, counts_zero_filled, rank_by
from wellspring.operators.joins import join_labels, keys_top_by_count, semi_join_keys
from wellspring.plans.base import (attached, filled, labelled, with_age_2026,
                                   with_failed, with_validated_age)
from wellspring.schema import REGISTER_NAMES
from wellspring.sources.tables import load_labels, load_register

# The labelled register in SQL: values inner-joined to labels on id.
LABELLED_SQL = ("SELECT v.*, l.status_group FROM train_values v "
                "JOIN train_labels l ON v.id = l.id")
ATTACHED_SQL = ("SELECT v.*, l.status_group FROM train_values v "
                "LEFT JOIN train_labels l ON v.id = l.id")
FAILED_SQL = "CASE WHEN lower(status_group) = 'non functional' THEN 1 ELSE 0 END"


def failure_rate_by_extraction_group(spark: SparkSession, base: str) -> DataFrame:
    """Extraction type groups ranked by their share of non-functional
    points (ties by group name)."""
    rates = G.failure_rate(with_failed(labelled(spark, base)), ["extraction_type_group"])
    out = rank_by(rates, [F.col("failure_rate").desc(), F.col("extraction_type_group").asc()])
    return out.select("extraction_type_group", "rows", "failed", "failure_rate", "rank")


FAILURE_RATE_BY_EXTRACTION_GROUP_SQL = f"""
WITH j AS ({LABELLED_SQL})
SELECT extraction_type_group, count(*)::BIGINT AS rows, sum({FAILED_SQL})::BIGINT AS failed,
       sum({FAILED_SQL}) / count(*) AS failure_rate,
       row_number() OVER (ORDER BY sum({FAILED_SQL}) / count(*) DESC, extraction_type_group) AS rank
FROM j WHERE extraction_type_group IS NOT NULL GROUP BY extraction_type_group
"""


def failure_rate_ci(spark: SparkSession, base: str) -> DataFrame:
    """Failure rate per extraction group with a 95% normal interval."""
    out = G.failure_rate_ci(with_failed(labelled(spark, base)), ["extraction_type_group"])
    return out.select("extraction_type_group", "rows", "failure_rate", "ci_low", "ci_high")


FAILURE_RATE_CI_SQL = f"""
WITH j AS ({LABELLED_SQL}),
g AS (SELECT extraction_type_group, count(*) AS n, avg({FAILED_SQL}) AS p FROM j
      WHERE extraction_type_group IS NOT NULL GROUP BY extraction_type_group)
SELECT extraction_type_group, n::BIGINT AS rows, p AS failure_rate,
       greatest(0.0, p - 1.96 * sqrt(p * (1 - p) / n)) AS ci_low,
       least(1.0, p + 1.96 * sqrt(p * (1 - p) / n)) AS ci_high
FROM g
"""


def management_status_report(spark: SparkSession, base: str, min_rows: int = 50) -> DataFrame:
    """Percent of each status per management type for groups of at least
    ``min_rows`` rows, best functional share first."""
    df = labelled(spark, base).where(F.col("management").isNotNull()) \
        .withColumn("_s", normalize_label("status_group"))
    classes = {"functional_pct": "functional",
               "needs_repair_pct": "functional needs repair",
               "non_functional_pct": "non functional"}
    counts = df.groupBy("management").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count("_s").alias("_den"),
        *[F.count_if(F.col("_s") == F.lit(v)).alias(f"_{k}") for k, v in classes.items()])
    counts = counts.where((F.col("rows") >= min_rows) & (F.col("_den") > 0))
    named = sum((F.col(f"_{k}") for k in classes), F.lit(0))
    out = counts.select(
        "management", "rows",
        *[(F.lit(100.0) * F.col(f"_{k}") / F.col("_den")).alias(k) for k in classes],
        (F.lit(100.0) * (F.col("_den") - named) / F.col("_den")).alias("other_pct"))
    out = rank_by(out, [F.col("functional_pct").desc(), F.col("management").asc()])
    return out.select("management", "rows", "functional_pct", "needs_repair_pct",
                      "non_functional_pct", "other_pct", "rank")


MANAGEMENT_STATUS_REPORT_SQL = f"""
WITH j AS (SELECT management, lower(status_group) AS s FROM ({LABELLED_SQL}) WHERE management IS NOT NULL),
g AS (SELECT management, count(*) AS rows, count(s) AS den,
             count(*) FILTER (WHERE s = 'functional') AS f,
             count(*) FILTER (WHERE s = 'functional needs repair') AS r,
             count(*) FILTER (WHERE s = 'non functional') AS nf
      FROM j GROUP BY management)
SELECT management, rows::BIGINT AS rows, 100.0 * f / den AS functional_pct,
       100.0 * r / den AS needs_repair_pct, 100.0 * nf / den AS non_functional_pct,
       100.0 * (den - f - r - nf) / den AS other_pct,
       row_number() OVER (ORDER BY 100.0 * f / den DESC, management) AS rank
FROM g WHERE rows >= 50 AND den > 0
"""

# The nine grouping features of the status profile.
OUTCOME_FEATURES = ["basin", "region", "extraction_type_class", "management_group",
                    "payment_type", "quality_group", "quantity_group", "source_type",
                    "waterpoint_type_group"]


def outcome_shares_by_feature(spark: SparkSession, base: str,
                              features: list[str] = OUTCOME_FEATURES) -> DataFrame:
    """Percent of each status among points with each value of each feature,
    for many features in one pass (unpivot, then one aggregate)."""
    df = attached(spark, base).where(F.col("status_group").isNotNull())
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                    for f in features])
    cells = df.select(F.inline(arr), "status_group").where(F.col("value").isNotNull())
    out = counts_zero_filled(cells, ["feature", "value"], "status_group", within=["feature"])
    return G.share_within_group(out, ["feature", "value"], "rows").select(
        "feature", "value", "status_group", "rows", "share_pct")


OUTCOME_SHARES_BY_FEATURE_SQL = f"""
WITH j AS ({ATTACHED_SQL}),
u AS (UNPIVOT (SELECT {', '.join(OUTCOME_FEATURES)}, status_group FROM j WHERE status_group IS NOT NULL)
      ON {', '.join(OUTCOME_FEATURES)} INTO NAME feature VALUE value),
c AS (SELECT feature, value, status_group, count(*) AS n FROM u GROUP BY ALL),
vals AS (SELECT DISTINCT feature, value FROM c),
sts AS (SELECT DISTINCT feature, status_group FROM c),
grid AS (SELECT vals.feature, vals.value, sts.status_group FROM vals JOIN sts ON vals.feature = sts.feature)
SELECT g.feature, g.value, g.status_group, coalesce(c.n, 0)::BIGINT AS rows,
       100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.feature, g.value) AS share_pct
FROM grid g LEFT JOIN c ON g.feature = c.feature AND g.value = c.value AND g.status_group = c.status_group
"""


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count and percent of each stored status value (with labels
    attached), most frequent first."""
    out = G.value_counts(attached(spark, base), "status_group")
    return out.select("status_group", "rows", "pct", "rank")


VALUE_COUNTS_SQL = f"""
WITH j AS ({ATTACHED_SQL}),
c AS (SELECT status_group, count(*) AS rows FROM j WHERE status_group IS NOT NULL GROUP BY status_group)
SELECT status_group, rows::BIGINT AS rows, round_even(100.0 * rows / sum(rows) OVER (), 2) AS pct,
       row_number() OVER (ORDER BY rows DESC, status_group) AS rank
FROM c
"""

# Related category families that may only repeat one another.
COMBINATION_FAMILIES = {
    "payment": ["payment", "payment_type"],
    "extraction": ["extraction_type", "extraction_type_group", "extraction_type_class"],
}


def combination_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per observed combination of each related column family."""
    return G.combination_counts(labelled(spark, base), COMBINATION_FAMILIES)


COMBINATION_COUNTS_SQL = f"""
WITH j AS ({LABELLED_SQL})
SELECT 'payment' AS family, payment AS v1, payment_type AS v2, NULL::VARCHAR AS v3, count(*)::BIGINT AS rows
FROM j WHERE payment IS NOT NULL AND payment_type IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'extraction', extraction_type, extraction_type_group, extraction_type_class, count(*)::BIGINT
FROM j WHERE extraction_type IS NOT NULL AND extraction_type_group IS NOT NULL
  AND extraction_type_class IS NOT NULL GROUP BY ALL
"""


def crosstab_counts(spark: SparkSession, base: str) -> DataFrame:
    """Extraction type by status after the type-based fill, absent pairs 0."""
    df = filled(labelled(spark, base).select("extraction_type", "status_group"))
    return G.crosstab_counts(df, "extraction_type", "status_group") \
        .select("extraction_type", "status_group", "rows")


CROSSTAB_COUNTS_SQL = f"""
WITH j AS (SELECT coalesce(extraction_type, 'missing') AS e, coalesce(status_group, 'missing') AS s
           FROM ({LABELLED_SQL})),
c AS (SELECT e, s, count(*) AS n FROM j GROUP BY e, s),
grid AS (SELECT a.e, b.s FROM (SELECT DISTINCT e FROM j) a, (SELECT DISTINCT s FROM j) b)
SELECT grid.e AS extraction_type, grid.s AS status_group, coalesce(c.n, 0)::BIGINT AS rows
FROM grid LEFT JOIN c ON grid.e = c.e AND grid.s = c.s
"""


def crosstab_shares(spark: SparkSession, base: str) -> DataFrame:
    """Percent of each status within each water quantity class."""
    df = labelled(spark, base).select("quantity", "status_group")
    return G.crosstab_shares(df, "quantity", "status_group") \
        .select("quantity", "status_group", "rows", "share_pct")


CROSSTAB_SHARES_SQL = f"""
WITH j AS (SELECT quantity AS q, status_group AS s FROM ({LABELLED_SQL})
           WHERE quantity IS NOT NULL AND status_group IS NOT NULL),
c AS (SELECT q, s, count(*) AS n FROM j GROUP BY q, s),
grid AS (SELECT a.q, b.s FROM (SELECT DISTINCT q FROM j) a, (SELECT DISTINCT s FROM j) b)
SELECT grid.q AS quantity, grid.s AS status_group, coalesce(c.n, 0)::BIGINT AS rows,
       100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY grid.q) AS share_pct
FROM grid LEFT JOIN c ON grid.q = c.q AND grid.s = c.s
"""


def rate_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Percent of each stored status class per (quantity, extraction group)."""
    classes = {"functional_pct": "functional", "non_functional_pct": "non functional",
               "needs_repair_pct": "functional needs repair"}
    out = G.rate_matrix(labelled(spark, base), "quantity", "extraction_type_group",
                        "status_group", classes)
    return out.select("quantity", "extraction_type_group", "rows", "functional_pct",
                      "non_functional_pct", "needs_repair_pct")


RATE_MATRIX_SQL = f"""
WITH j AS ({LABELLED_SQL})
SELECT quantity, extraction_type_group, count(*)::BIGINT AS rows,
       100.0 * count(*) FILTER (WHERE status_group = 'functional') / count(*) AS functional_pct,
       100.0 * count(*) FILTER (WHERE status_group = 'non functional') / count(*) AS non_functional_pct,
       100.0 * count(*) FILTER (WHERE status_group = 'functional needs repair') / count(*) AS needs_repair_pct
FROM j WHERE quantity IS NOT NULL AND extraction_type_group IS NOT NULL
GROUP BY quantity, extraction_type_group
"""


def _management_payment(spark: SparkSession, base: str) -> DataFrame:
    df = labelled(spark, base).withColumn("management", F.coalesce("management", F.lit("unknown")))
    return with_failed(df)


def failure_rate_by_management_payment(spark: SparkSession, base: str) -> DataFrame:
    """Failure rate of every (management, payment type) pair, highest first."""
    rates = G.failure_rate(_management_payment(spark, base), ["management", "payment_type"])
    out = rank_by(rates, [F.col("failure_rate").desc(), F.col("management").asc(),
                          F.col("payment_type").asc()])
    return out.select("management", "payment_type", "rows", "failed", "failure_rate", "rank")


_MGMT_PAY_SQL = f"""
WITH j AS (SELECT coalesce(management, 'unknown') AS management, payment_type, {FAILED_SQL} AS f
           FROM ({LABELLED_SQL}) WHERE payment_type IS NOT NULL),
g AS (SELECT management, payment_type, count(*) AS rows, sum(f) AS failed,
             sum(f) / count(*) AS failure_rate FROM j GROUP BY management, payment_type),
r AS (SELECT management, payment_type, rows::BIGINT AS rows, failed::BIGINT AS failed, failure_rate,
             row_number() OVER (ORDER BY failure_rate DESC, management, payment_type) AS rank FROM g)
"""
FAILURE_RATE_BY_MANAGEMENT_PAYMENT_SQL = _MGMT_PAY_SQL + "SELECT * FROM r"
TOP_SEGMENTS_SQL = _MGMT_PAY_SQL + "SELECT * FROM r WHERE rank <= 10"


def top_segments(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` (management, payment type) pairs with the highest failure
    rate; no minimum group size."""
    out = G.top_segments(_management_payment(spark, base), ["management", "payment_type"], n=n)
    return out.select("management", "payment_type", "rows", "failed", "failure_rate", "rank")


def rows_in_worst_segments(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Labelled rows of the ``n`` worst (management, payment type) pairs."""
    keys = ["management", "payment_type"]
    worst = G.top_segments(_management_payment(spark, base), keys, n=n)
    # Whole records meet their labels only if they are in one of the pairs.
    register = load_register(spark, base).withColumn("management", F.coalesce("management", F.lit("unknown")))
    return join_labels(semi_join_keys(register, worst, keys), load_labels(spark, base)).select(
        *REGISTER_NAMES, "status_group")


ROWS_IN_WORST_SEGMENTS_SQL = _MGMT_PAY_SQL + f"""
SELECT j.* REPLACE (coalesce(j.management, 'unknown') AS management)
FROM ({LABELLED_SQL}) j JOIN (SELECT * FROM r WHERE rank <= 10) w
  ON coalesce(j.management, 'unknown') = w.management AND j.payment_type = w.payment_type
"""

VALIDATED_AGE_SQL = """
CASE WHEN regexp_matches(date_recorded, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      AND year(try_strptime(date_recorded, '%Y-%m-%d')) - nullif(construction_year, 0) BETWEEN 0 AND 100
     THEN year(try_strptime(date_recorded, '%Y-%m-%d')) - nullif(construction_year, 0) END
"""


def mean_age_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Mean validated pump age per (lower-cased) status."""
    df = with_validated_age(labelled(spark, base)).withColumn(
        "status_group", normalize_label("status_group"))
    out = G.group_mean(df, ["status_group"], "pump_age")
    return out.select("status_group", "rows", F.col("valued_rows").alias("aged_rows"),
                      F.col("mean").alias("mean_age"))


MEAN_AGE_BY_STATUS_SQL = f"""
WITH j AS (SELECT lower(status_group) AS status_group, {VALIDATED_AGE_SQL} AS age FROM ({LABELLED_SQL}))
SELECT status_group, count(*)::BIGINT AS rows, count(age)::BIGINT AS aged_rows, avg(age) AS mean_age
FROM j WHERE status_group IS NOT NULL GROUP BY status_group
"""


def age_pivot_by_extraction_status(spark: SparkSession, base: str) -> DataFrame:
    """Mean validated age per (extraction group, status), one decimal."""
    df = with_validated_age(labelled(spark, base)).withColumn(
        "status_group", normalize_label("status_group"))
    out = G.group_mean(df, ["extraction_type_group", "status_group"], "pump_age")
    return out.select("extraction_type_group", "status_group", "rows",
                      round_half_even("mean", 1).alias("mean_age"))


AGE_PIVOT_BY_EXTRACTION_STATUS_SQL = f"""
WITH j AS (SELECT extraction_type_group, lower(status_group) AS status_group, {VALIDATED_AGE_SQL} AS age
           FROM ({LABELLED_SQL}))
SELECT extraction_type_group, status_group, count(*)::BIGINT AS rows, round_even(avg(age), 1) AS mean_age
FROM j WHERE extraction_type_group IS NOT NULL AND status_group IS NOT NULL
GROUP BY extraction_type_group, status_group
"""


def failure_rate_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Failure rate at each validated pump age."""
    df = with_failed(with_validated_age(labelled(spark, base)))
    return G.failure_rate(df, ["pump_age"]).select("pump_age", "rows", "failed", "failure_rate")


FAILURE_RATE_BY_AGE_SQL = f"""
WITH j AS (SELECT {VALIDATED_AGE_SQL} AS pump_age, {FAILED_SQL} AS f FROM ({LABELLED_SQL}))
SELECT pump_age::BIGINT AS pump_age, count(*)::BIGINT AS rows, sum(f)::BIGINT AS failed,
       sum(f) / count(*) AS failure_rate
FROM j WHERE pump_age IS NOT NULL GROUP BY pump_age
"""


def population_band_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per population band and lower-cased status, absent pairs 0."""
    df = labelled(spark, base).select(
        bin_numeric("population", POPULATION_EDGES, POPULATION_LABELS).alias("band"),
        normalize_label("status_group").alias("status_group"))
    df = df.where(F.col("band").isNotNull() & F.col("status_group").isNotNull())
    out = counts_zero_filled(df, ["status_group"], "band", F.array(*[F.lit(b) for b in POPULATION_LABELS]))
    order = F.create_map(*[x for i, b in enumerate(POPULATION_LABELS, 1)
                           for x in (F.lit(b), F.lit(i))])
    return out.select("band", order[F.col("band")].cast("bigint").alias("band_order"),
                      "status_group", "rows")


POPULATION_BAND_STATUS_COUNTS_SQL = f"""
WITH j AS (SELECT CASE WHEN population > 0 AND population <= 100 THEN 1
                       WHEN population > 100 AND population <= 500 THEN 2
                       WHEN population > 500 AND population <= 2000 THEN 3
                       WHEN population > 2000 AND population <= 10000 THEN 4 END AS b,
                  lower(status_group) AS s FROM ({LABELLED_SQL})),
k AS (SELECT * FROM j WHERE b IS NOT NULL AND s IS NOT NULL),
bands AS (SELECT * FROM (VALUES (1, 'Very Low'), (2, 'Low'), (3, 'Medium'), (4, 'High')) t(b, band)),
grid AS (SELECT bands.b, bands.band, st.s FROM bands, (SELECT DISTINCT s FROM k) st),
c AS (SELECT b, s, count(*) AS n FROM k GROUP BY b, s)
SELECT grid.band, grid.b::BIGINT AS band_order, grid.s AS status_group, coalesce(c.n, 0)::BIGINT AS rows
FROM grid LEFT JOIN c ON grid.b = c.b AND grid.s = c.s
"""


def top_values(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` regions with the most labelled records of unknown (0)
    construction year."""
    out = G.top_values(labelled(spark, base), "region", n, where=F.col("construction_year") == 0)
    return out.select("region", "rows", "rank")


TOP_VALUES_SQL = f"""
WITH c AS (SELECT region, count(*) AS rows FROM ({LABELLED_SQL})
           WHERE construction_year = 0 AND region IS NOT NULL GROUP BY region)
SELECT region, rows::BIGINT AS rows, rank FROM (
  SELECT *, row_number() OVER (ORDER BY rows DESC, region) AS rank FROM c) WHERE rank <= 5
"""


def filter_top_values(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Labelled rows from the ``n`` most common regions."""
    df = labelled(spark, base)
    top = keys_top_by_count(df, ["region"], n)
    return semi_join_keys(df, top, ["region"])


FILTER_TOP_VALUES_SQL = f"""
WITH j AS ({LABELLED_SQL}),
c AS (SELECT region, count(*) AS n FROM j WHERE region IS NOT NULL GROUP BY region),
t AS (SELECT region FROM c ORDER BY n DESC, region LIMIT 5)
SELECT j.* FROM j WHERE region IN (SELECT region FROM t)
"""


def with_name_key(df: DataFrame, name: str) -> DataFrame:
    """Add ``<name>_key``, under which spellings of one name meet, and leave out
    rows whose name is unknown."""
    key = f"{name}_key"
    return df.withColumn(key, name_key(name)).where(F.col(key).isNotNull() & ~F.col(key).isin("", "0", "-"))


def _reliability_ranking(spark: SparkSession, base: str, name: str, min_rows: int) -> DataFrame:
    key = f"{name}_key"
    rates = G.failure_rate(with_name_key(with_failed(labelled(spark, base)), name), [key]).where(F.col("rows") >= min_rows)
    lo, hi = ci_bounds(F.col("failure_rate"), F.col("rows"))
    rates = rates.withColumn("ci_low", lo).withColumn("ci_high", hi)
    out = rank_by(rates, [F.col("failure_rate").desc(), F.col(key).asc()])
    return out.select(key, "rows", "failed", "failure_rate", "ci_low", "ci_high", "rank")


def installer_reliability_ranking(spark: SparkSession, base: str, min_rows: int = 50) -> DataFrame:
    """Installers ranked by failure rate with a 95% interval; spelling
    variants merged by a normalised name key; small installers ignored."""
    return _reliability_ranking(spark, base, "installer", min_rows)


def funder_reliability_ranking(spark: SparkSession, base: str, min_rows: int = 50) -> DataFrame:
    """Funders ranked by the failure rate of their water points, as installers are."""
    return _reliability_ranking(spark, base, "funder", min_rows)


INSTALLER_RELIABILITY_RANKING_SQL = f"""
WITH j AS (SELECT lower(trim(regexp_replace(installer, '\\s+', ' ', 'g'))) AS k, {FAILED_SQL} AS f
           FROM ({LABELLED_SQL})),
g AS (SELECT k, count(*) AS rows, sum(f) AS failed, sum(f) / count(*) AS p FROM j
      WHERE k IS NOT NULL AND k NOT IN ('', '0', '-') GROUP BY k HAVING count(*) >= 50)
SELECT k AS installer_key, rows::BIGINT AS rows, failed::BIGINT AS failed, p AS failure_rate,
       greatest(0.0, p - 1.96 * sqrt(p * (1 - p) / rows)) AS ci_low,
       least(1.0, p + 1.96 * sqrt(p * (1 - p) / rows)) AS ci_high,
       row_number() OVER (ORDER BY p DESC, k) AS rank
FROM g
"""
FUNDER_RELIABILITY_RANKING_SQL = INSTALLER_RELIABILITY_RANKING_SQL.replace("installer", "funder")


def regional_failure_hotspots(spark: SparkSession, base: str, min_rows: int = 50) -> DataFrame:
    """Local areas whose failure rate stands out against their region."""
    df = with_failed(labelled(spark, base)).where(
        F.col("region").isNotNull() & F.col("lga").isNotNull())
    pairs = G.failure_rate(df, ["region", "lga"])
    regions = pairs.groupBy("region").agg(
        (F.sum("failed") / F.sum("rows")).alias("region_rate"))
    out = pairs.where(F.col("rows") >= min_rows).join(regions, "region")
    lo, hi = ci_bounds(F.col("failure_rate"), F.col("rows"))
    out = out.select("region", "lga", "rows", "failure_rate", "region_rate",
                     F.try_divide(F.col("failure_rate"), F.nullif(F.col("region_rate"), F.lit(0.0)))
                     .alias("lift"), lo.alias("ci_low"), hi.alias("ci_high"))
    return rank_by(out, [F.col("lift").desc_nulls_last(), F.col("region").asc(), F.col("lga").asc()])


REGIONAL_FAILURE_HOTSPOTS_SQL = f"""
WITH j AS (SELECT region, lga, {FAILED_SQL} AS f FROM ({LABELLED_SQL})
           WHERE region IS NOT NULL AND lga IS NOT NULL),
p AS (SELECT region, lga, count(*) AS rows, sum(f) / count(*) AS rate FROM j GROUP BY region, lga),
r AS (SELECT region, sum(f) / count(*) AS region_rate FROM j GROUP BY region),
o AS (SELECT p.region, p.lga, p.rows::BIGINT AS rows, p.rate AS failure_rate, r.region_rate,
             CASE WHEN r.region_rate = 0 THEN NULL ELSE p.rate / r.region_rate END AS lift,
             greatest(0.0, p.rate - 1.96 * sqrt(p.rate * (1 - p.rate) / p.rows)) AS ci_low,
             least(1.0, p.rate + 1.96 * sqrt(p.rate * (1 - p.rate) / p.rows)) AS ci_high
      FROM p JOIN r ON p.region = r.region WHERE p.rows >= 50)
SELECT *, row_number() OVER (ORDER BY lift DESC NULLS LAST, region, lga) AS rank FROM o
"""


def top_installer_status_counts(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Status counts for the ``n`` installers with the most rows, after the
    type-based fill; absent pairs 0."""
    df = filled(labelled(spark, base).select("installer", "status_group"))
    top = keys_top_by_count(df, ["installer"], n).select(
        "installer", F.col("rank").alias("installer_rank"))
    rows = df.join(F.broadcast(top), "installer")
    out = counts_zero_filled(rows, ["installer", "installer_rank"], "status_group")
    return out.select("installer", "installer_rank", "status_group", "rows")


TOP_INSTALLER_STATUS_COUNTS_SQL = f"""
WITH j AS (SELECT coalesce(installer, 'missing') AS installer, coalesce(status_group, 'missing') AS s
           FROM ({LABELLED_SQL})),
t AS (SELECT installer, row_number() OVER (ORDER BY count(*) DESC, installer) AS installer_rank
      FROM j GROUP BY installer QUALIFY installer_rank <= 10),
k AS (SELECT j.* FROM j JOIN t USING (installer)),
grid AS (SELECT t.installer, t.installer_rank, st.s FROM t, (SELECT DISTINCT s FROM k) st),
c AS (SELECT installer, s, count(*) AS n FROM k GROUP BY installer, s)
SELECT grid.installer, grid.installer_rank::BIGINT AS installer_rank, grid.s AS status_group,
       coalesce(c.n, 0)::BIGINT AS rows
FROM grid LEFT JOIN c ON grid.installer = c.installer AND grid.s = c.s
"""


def installer_mean_age_by_status(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Mean age as of 2026 for the ``n`` biggest installers, by status."""
    df = with_age_2026(filled(labelled(spark, base).select(
        "installer", "status_group", "construction_year")))
    top = keys_top_by_count(df, ["installer"], n).select("installer")
    rows = df.join(F.broadcast(top), "installer", "left_semi")
    out = G.group_mean(rows, ["installer", "status_group"], "pump_age")
    return out.select("installer", "status_group", "rows", F.col("mean").alias("mean_age"))


INSTALLER_MEAN_AGE_BY_STATUS_SQL = f"""
WITH j AS (SELECT coalesce(installer, 'missing') AS installer, coalesce(status_group, 'missing') AS status_group,
                  2026 - coalesce(construction_year, 0) AS age FROM ({LABELLED_SQL})),
t AS (SELECT installer FROM j GROUP BY installer ORDER BY count(*) DESC, installer LIMIT 5)
SELECT installer, status_group, count(*)::BIGINT AS rows, avg(age) AS mean_age
FROM j WHERE installer IN (SELECT installer FROM t) GROUP BY installer, status_group
"""


def top_region_extraction_counts(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Extraction type counts within the ``n`` regions with the most rows;
    absent pairs 0."""
    df = labelled(spark, base).select(
        F.coalesce("region", F.lit("missing")).alias("region"),
        F.coalesce("extraction_type", F.lit("missing")).alias("extraction_type"))
    top = keys_top_by_count(df, ["region"], n).select("region", F.col("rank").alias("region_rank"))
    rows = df.join(F.broadcast(top), "region")
    out = counts_zero_filled(rows, ["region", "region_rank"], "extraction_type")
    return out.select("region", "region_rank", "extraction_type", "rows")


TOP_REGION_EXTRACTION_COUNTS_SQL = f"""
WITH j AS (SELECT coalesce(region, 'missing') AS region, coalesce(extraction_type, 'missing') AS e
           FROM ({LABELLED_SQL})),
t AS (SELECT region, row_number() OVER (ORDER BY count(*) DESC, region) AS region_rank
      FROM j GROUP BY region QUALIFY region_rank <= 5),
k AS (SELECT j.* FROM j JOIN t USING (region)),
grid AS (SELECT t.region, t.region_rank, ex.e FROM t, (SELECT DISTINCT e FROM k) ex),
c AS (SELECT region, e, count(*) AS n FROM k GROUP BY region, e)
SELECT grid.region, grid.region_rank::BIGINT AS region_rank, grid.e AS extraction_type,
       coalesce(c.n, 0)::BIGINT AS rows
FROM grid LEFT JOIN c ON grid.region = c.region AND grid.e = c.e
"""
