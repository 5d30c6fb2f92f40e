"""The evidence behind the thirteen hypotheses about water point failure.

Every table is computed from the cleaned labelled register (type-based fill,
so 'missing' is a category) and returned in one long frame:
``hypothesis, evidence, dimension, category, status_group, measure, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.operators import distributions as D
from wellspring.operators import grouped as G
from wellspring.operators.independence import chi_square_tests, kruskal_wallis_tests
from wellspring.plans import distributions as PD
from wellspring.plans import outcomes as PO
from wellspring.plans.base import filled, labelled, training_rows, with_validated_age
from wellspring.schema import CLASSES
from wellspring.session import written

# Hypotheses and the statement each one tests.
HYPOTHESES = {
    "H1": "Pump (extraction) type relates to status",
    "H2": "The installer relates to status",
    "H3": "The region relates to status",
    "H4": "Older pumps fail more",
    "H5": "Population served and static head relate to status",
    "H6": "Water quality relates to status",
    "H7": "Management relates to status",
    "H8": "Age and installer together relate to status",
    "H9": "Pump types cluster by region",
    "H10": "Population served differs by status",
    "H11": "Extraction class relates to status",
    "H12": "Water quantity relates to status",
    "H13": "Source type relates to status",
}


def _long(df: DataFrame, hyp: str, evidence: str, dimension: str, category: F.Column,
          status: F.Column | None, measures: dict[str, F.Column]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(m).alias("measure"), c.cast("double").alias("value"))
                    for m, c in measures.items()])
    return df.select(F.lit(hyp).alias("hypothesis"), F.lit(evidence).alias("evidence"),
                     F.lit(dimension).alias("dimension"), category.cast("string").alias("category"),
                     (status if status is not None else F.lit(None)).cast("string").alias("status_group"),
                     F.inline(arr))


# Features counted by status, and the hypothesis each belongs to.
COUNTED = {"extraction_type": "H1", "region": "H3", "water_quality": "H6", "management": "H7",
           "extraction_type_class": "H11", "quantity": "H12", "source_type": "H13"}


def _by_status(df: DataFrame) -> DataFrame:
    """Status counts of every counted feature in one pass; absent cells as 0."""
    cells = F.array(*[F.struct(F.lit(h).alias("hypothesis"), F.lit(c).alias("dimension"), F.col(c).alias("category"))
                      for c, h in COUNTED.items()])
    counts = (df.select("status_group", F.inline(cells)).groupBy("hypothesis", "dimension", "category", "status_group")
                .agg(F.count(F.lit(1)).alias("rows")))
    counts = written(counts, "status_counts")
    grid = (counts.select("hypothesis", "dimension", "category").distinct()
                  .join(counts.select("dimension", "status_group").distinct(), "dimension"))
    full = grid.join(counts, ["hypothesis", "dimension", "category", "status_group"], "left").na.fill(0, ["rows"])
    total = F.sum("rows").over(Window.partitionBy("dimension", "category"))
    measures = F.array(F.struct(F.lit("rows").alias("measure"), F.col("rows").cast("double").alias("value")),
                       F.struct(F.lit("share_pct").alias("measure"), (100.0 * F.col("rows") / total).alias("value")))
    return full.withColumn("measures", measures).select(
        "hypothesis", F.concat("dimension", F.lit(" by status")).alias("evidence"), "dimension", "category",
        "status_group", F.inline("measures"))


def hypothesis_evidence(spark: SparkSession, base: str) -> DataFrame:
    """One long table holding the evidence of every hypothesis."""
    df = filled(labelled(spark, base))
    parts = [
        _by_status(df),
        _long(PO.top_installer_status_counts(spark, base), "H2", "top 10 installers by status",
              "installer", F.col("installer"), F.col("status_group"), {"rows": F.col("rows")}),
        _long(G.top_values(df, "region", 5), "H3", "top 5 regions", "region", F.col("region"),
              None, {"rows": F.col("rows"), "rank": F.col("rank")}),
        _long(PD.age_histogram_by_status(spark, base), "H4", "30-bin age histogram by status",
              "age_2026_bin", F.col("bin"), F.col("status_group"),
              {"bin_low": F.col("bin_low"), "bin_high": F.col("bin_high"), "rows": F.col("rows")}),
        _long(PD.density_grid(spark, base), "H5", "population by static head grid by status",
              "population_bin,amount_tsh_bin", F.concat_ws(",", "x_bin", "y_bin"),
              F.col("status_group"), {"rows": F.col("rows")}),
        _long(PO.installer_mean_age_by_status(spark, base), "H8",
              "mean age of the top 5 installers by status", "installer", F.col("installer"),
              F.col("status_group"), {"rows": F.col("rows"), "mean_age": F.col("mean_age")}),
        _long(PO.top_region_extraction_counts(spark, base), "H9",
              "extraction types in the top 5 regions", "region|extraction_type",
              F.concat_ws("|", "region", "extraction_type"), None, {"rows": F.col("rows")}),
        _long(D.box_stats(df.select("status_group", F.col("population").cast("double").alias("value")),
                          ["status_group"]), "H10", "population box statistics by status",
              "population", F.lit("population"), F.col("status_group"),
              {m: F.col(m) for m in ("p25", "median", "p75", "fence_low", "fence_high",
                                     "whisker_low", "whisker_high", "outliers", "n")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    statements = spark.createDataFrame(list(HYPOTHESES.items()), "hypothesis string, statement string")
    return out.join(F.broadcast(statements), "hypothesis").select(
        "hypothesis", "statement", "evidence", "dimension", "category", "status_group", "measure", "value")


# Features tested against status: categories by chi-square, numbers by Kruskal-Wallis.
TESTED_CATEGORIES = ["extraction_type", "installer", "region", "water_quality", "management",
                     "extraction_type_class", "quantity", "source_type"]
TESTED_NUMBERS = ["population", "pump_age"]


def hypothesis_tests(spark: SparkSession, base: str) -> DataFrame:
    """Whether each suspected cause goes with status by more than chance, and how strongly.

    Repeated rows of a water point count once. A feature without any value gets 0
    observations and no result."""
    rows = with_validated_age(training_rows(spark, base)).withColumn("class", F.col("label_text"))

    def cells(columns: list[str], value: F.Column) -> DataFrame:
        return rows.select("id", "class", *columns).unpivot(["id", "class"], columns, "feature", "raw") \
            .select("id", "class", "feature", value.alias("value")).where("value is not null").distinct()

    tests = chi_square_tests(cells(TESTED_CATEGORIES, F.coalesce("raw", F.lit("missing")))).unionByName(
        kruskal_wallis_tests(cells(TESTED_NUMBERS, F.when((F.col("feature") != "population") | (F.col("raw") != 0), F.col("raw"))), CLASSES))
    features = spark.createDataFrame([(f,) for f in TESTED_CATEGORIES + TESTED_NUMBERS], "feature string")
    return features.join(tests, "feature", "left").na.fill(0, ["observations", "degrees_of_freedom"])


def _tests_sql() -> str:
    categories = " UNION ALL ".join(f"SELECT DISTINCT '{c}' AS f, id, coalesce({c}, 'missing') AS v, s FROM j" for c in TESTED_CATEGORIES)
    return f"""
WITH j AS (SELECT v.*, lower(trim(status_group)) AS s,
                  CASE WHEN regexp_full_match(date_recorded, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN year(try_cast(date_recorded AS DATE)) - nullif(construction_year, 0) END AS age
           FROM train_values v JOIN train_labels l ON v.id = l.id
           WHERE lower(trim(status_group)) IN ('functional', 'functional needs repair', 'non functional')),
c AS ({categories}),
o AS (SELECT f, v, s, count(*) AS n FROM c GROUP BY ALL),
w AS (SELECT *, sum(n) OVER (PARTITION BY f, v) AS nv, sum(n) OVER (PARTITION BY f, s) AS ns, sum(n) OVER (PARTITION BY f) AS t FROM o),
x AS (SELECT f, t, t * (sum(n * n / (nv * ns)) - 1) AS stat, count(DISTINCT v) AS k, count(DISTINCT s) AS g FROM w GROUP BY f, t),
m AS (SELECT DISTINCT 'population' AS f, id, population AS v, s FROM j WHERE population <> 0
      UNION ALL SELECT DISTINCT 'pump_age', id, age, s FROM j WHERE age BETWEEN 0 AND 100),
r AS (SELECT f, s, v, rank() OVER (PARTITION BY f ORDER BY v) + (count(*) OVER (PARTITION BY f, v) - 1) / 2 AS r,
             count(*) OVER (PARTITION BY f, v) AS ties, count(*) OVER (PARTITION BY f) AS t FROM m),
q AS (SELECT f, s, t, count(*) AS n, sum(r) AS r, sum(ties::DOUBLE * ties - 1) AS ties FROM r GROUP BY ALL),
d AS (SELECT f, count(DISTINCT v) AS k FROM m GROUP BY f),
y AS (SELECT q.f, t, (12 / (t::DOUBLE * (t + 1)) * sum(r * r / n) - 3 * (t + 1)) / nullif(1 - sum(ties) / (t::DOUBLE ** 3 - t), 0) AS stat,
             any_value(k) AS k, count(*) AS g FROM q JOIN d ON q.f = d.f GROUP BY q.f, t),
a AS (SELECT f, t, k, g, stat, (k - 1) * (g - 1) AS df, sqrt(stat / (t * least(k - 1, g - 1))) AS e FROM x
      UNION ALL SELECT f, t, k, g, stat, g - 1, stat / (t - 1) FROM y)
SELECT f AS feature, t::BIGINT AS observations, CASE WHEN k > 1 AND g > 1 THEN stat END AS statistic,
       (CASE WHEN k > 1 AND g > 1 THEN df ELSE 0 END)::BIGINT AS degrees_of_freedom,
       CASE WHEN k > 1 AND g > 1 THEN  -- three classes make the degrees even
            list_sum(list_transform(range(df // 2), lambda i: exp(i * ln(stat / 2) - stat / 2 - lgamma(i + 1)))) END AS p_value,
       CASE WHEN k > 1 AND g > 1 THEN e END AS effect
FROM a
"""


HYPOTHESIS_TESTS_SQL = _tests_sql()
