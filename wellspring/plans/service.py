"""How reliably water points serve people: availability, survival and access by area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.status import usable_status
from wellspring.operators.sequence import previous_in_sequence
from wellspring.plans.reports import OBSERVED, status_turns, usable_reports
from wellspring.schema import FAILED_CLASS
from wellspring.session import written
from wellspring.sources.tables import load_labels, load_register

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000
MISSING = "missing"


def both_registers(spark: SparkSession, base: str) -> DataFrame:
    """All known water points, surveyed for training or still to be scored."""
    return load_register(spark, base).unionByName(load_register(spark, base, "test_values"))


def _named(df: DataFrame, register: DataFrame, column: str) -> DataFrame:
    """``df`` with each row repeated for every value of ``column`` that its id's register
    rows name, or once with 'missing'."""
    names = register.where(F.col(column).isNotNull()).select("id", column).distinct()
    return df.join(names, "id", "left").withColumn(column, F.coalesce(column, F.lit(MISSING)))


def monthly_hours(usable: DataFrame) -> DataFrame:
    """``id, month, observed, working``: microseconds of each month during which a point's
    status is known, and during which it worked.

    A status holds until the point's next report, the last one until the newest report of
    all. Months without observed time are left out."""
    usable = written(usable, "usable_reports")
    newest = usable.agg(F.max("reported_at")).scalar()
    passed = previous_in_sequence(usable, "id", OBSERVED, ["reported_at", "status"]).select(
        "id", F.col("prev_reported_at").alias("begin"), F.col("reported_at").alias("end"), F.col("prev_status").alias("status"))
    last = usable.groupBy("id").agg(F.max_by(F.struct("reported_at", "status"), F.struct(*OBSERVED)).alias("l")) \
        .select("id", F.col("l.reported_at").alias("begin"), newest.alias("end"), "l.status")
    held = passed.unionByName(last).where(F.col("begin") < F.col("end"))
    months = F.sequence(F.trunc("begin", "month"), F.trunc("end", "month"), F.expr("interval 1 month"))
    begin = F.greatest("begin", F.col("month").cast("timestamp"))
    end = F.least("end", F.add_months("month", 1).cast("timestamp"))
    time = F.unix_micros(end) - F.unix_micros(begin)
    parts = held.select("*", F.explode(months).alias("month")).select(
        "id", "month", time.alias("time"), (F.col("status") != FAILED_CLASS).alias("works"))
    return parts.where("time > 0").groupBy("id", "month").agg(
        F.sum("time").alias("observed"), F.sum(F.when(F.col("works"), F.col("time")).otherwise(F.lit(0))).alias("working"))


def monthly_availability(spark: SparkSession, base: str) -> DataFrame:
    """The share of observed time that water points worked, per month and management type."""
    hours = _named(monthly_hours(usable_reports(spark, base)), both_registers(spark, base), "management")

    def total(c: str) -> F.Column:
        # Microseconds of many points exceed 64 bits.
        return F.sum(F.col(c).cast("decimal(20,0)")).cast("double") / F.lit(float(HOUR_MICROS))

    return hours.groupBy("month", "management").agg(
        F.count(F.lit(1)).cast("bigint").alias("points"), total("observed").alias("observed_hours"),
        total("working").alias("working_hours")).withColumn("availability", F.col("working_hours") / F.col("observed_hours"))


MONTHLY_AVAILABILITY_SQL = """
WITH u AS (SELECT DISTINCT id, report_id, reported_at::TIMESTAMP AS reported_at, received_at, lower(trim(status_group)) AS s
           FROM status_reports
           WHERE lower(trim(status_group)) IN ('functional', 'functional needs repair', 'non functional')),
h AS (SELECT id, s <> 'non functional' AS works, reported_at AS b,
             coalesce(lead(reported_at) OVER (PARTITION BY id ORDER BY reported_at, received_at, report_id),
                      (SELECT max(reported_at) FROM u)) AS e FROM u),
m AS (SELECT *, unnest(generate_series(date_trunc('month', b)::TIMESTAMP, e, INTERVAL 1 MONTH)) AS month FROM h WHERE b < e),
t AS (SELECT id, month, works, epoch_us(least(e, month + INTERVAL 1 MONTH)) - epoch_us(greatest(b, month)) AS t FROM m),
p AS (SELECT id, month, sum(t) AS o, coalesce(sum(t) FILTER (WHERE works), 0) AS w FROM t WHERE t > 0 GROUP BY id, month),
g AS (SELECT DISTINCT id, management FROM (SELECT id, management FROM train_values UNION ALL SELECT id, management FROM test_values)
      WHERE management IS NOT NULL)
SELECT month::DATE AS month, coalesce(management, 'missing') AS management, count(*)::BIGINT AS points,
       sum(o) / 3.6e9 AS observed_hours, sum(w) / 3.6e9 AS working_hours, sum(w) / sum(o) AS availability
FROM p LEFT JOIN g ON p.id = g.id GROUP BY ALL
"""


def working_spells(usable: DataFrame) -> DataFrame:
    """``id, days, failed``: each unbroken run of reports of a point that works, from the
    first of them to the failure that ends it or, where none does, to the last of them."""
    usable = written(usable.withColumn("failed", F.col("status") == FAILED_CLASS).drop("status"), "usable_reports")
    turns = status_turns(usable)
    place = F.struct(*OBSERVED)
    ended = previous_in_sequence(turns, "id", OBSERVED, ["reported_at"]).where("failed and prev_reported_at is not null") \
        .select("id", F.col("prev_reported_at").alias("begin"), F.col("reported_at").alias("end"), "failed")
    newest = turns.groupBy("id").agg(F.max_by(F.struct("failed", "reported_at"), place).alias("t"))
    seen = usable.groupBy("id").agg(F.max("reported_at").alias("end"))
    going = newest.where("not t.failed").join(seen, "id").select("id", F.col("t.reported_at").alias("begin"), "end", "t.failed")
    days = F.floor((F.unix_micros("end") - F.unix_micros("begin")) / F.lit(DAY_MICROS)).cast("bigint")
    return ended.unionByName(going).select("id", days.alias("days"), "failed")


def survival(spells: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier curve of each ``group``: a row for each number of ``days`` after which
    spells failed, with the spells that lasted as long and the share that outlives it.

    Spells are counted by length first. A group has no more lengths than days were observed,
    so one task can hold them."""
    counts = spells.groupBy(group, "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("failures"))
    upwards = Window.partitionBy(group).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    onwards = Window.partitionBy(group).orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    curve = counts.withColumn("at_risk", F.sum("n").over(onwards))
    lasting = F.product(1 - F.col("failures") / F.col("at_risk")).over(upwards)
    return curve.withColumn("survival", lasting).where("failures > 0").select(
        group, "days", F.col("at_risk").cast("bigint").alias("at_risk"), F.col("failures").cast("bigint").alias("failures"), "survival")


def pump_survival_curves(spark: SparkSession, base: str) -> DataFrame:
    """The share of water points still working after each number of days, per extraction class."""
    spells = working_spells(usable_reports(spark, base))
    return survival(_named(spells, both_registers(spark, base), "extraction_type_class"), "extraction_type_class")


PUMP_SURVIVAL_CURVES_SQL = """
WITH u AS (SELECT DISTINCT id, report_id, reported_at, received_at, lower(trim(status_group)) = 'non functional' AS failed
           FROM status_reports
           WHERE lower(trim(status_group)) IN ('functional', 'functional needs repair', 'non functional')),
r AS (SELECT *, count(*) FILTER (WHERE failed) OVER w AS run, lead(reported_at) OVER w AS following FROM u
      WINDOW w AS (PARTITION BY id ORDER BY reported_at, received_at, report_id)),
s AS (SELECT id, bool_and(following IS NOT NULL) AS failed,
             (epoch_us(CASE WHEN bool_and(following IS NOT NULL) THEN max(following) ELSE max(reported_at) END)
              - epoch_us(min(reported_at))) // 86400000000 AS days
      FROM r WHERE NOT failed GROUP BY id, run),
g AS (SELECT DISTINCT id, extraction_type_class AS c FROM
      (SELECT id, extraction_type_class FROM train_values UNION ALL SELECT id, extraction_type_class FROM test_values)
      WHERE extraction_type_class IS NOT NULL),
n AS (SELECT coalesce(c, 'missing') AS c, days, count(*) AS n, count(*) FILTER (WHERE failed) AS f
      FROM s LEFT JOIN g ON s.id = g.id GROUP BY ALL),
k AS (SELECT *, sum(n) OVER (PARTITION BY c ORDER BY days DESC) AS at_risk FROM n)
SELECT c AS extraction_type_class, days::BIGINT AS days, at_risk::BIGINT AS at_risk, f::BIGINT AS failures,
       product(1 - f / at_risk) OVER (PARTITION BY c ORDER BY days) AS survival
FROM k WHERE f > 0
"""

# Nested places, the widest first.
PLACES = ("region", "lga", "ward")


def current_status(reports: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, status``: a point's newest usable report, or else what its usable labels say if
    they agree. Points without either are left out."""
    newest = reports.groupBy("id").agg(F.max_by("status", F.struct(*OBSERVED)).alias("reported"))
    named = labels.select("id", usable_status("status_group").alias("status")).where("status is not null")
    agreed = named.groupBy("id").agg(F.min("status").alias("labelled"), F.max("status").alias("other")) \
        .where("labelled = other").drop("other")
    return newest.join(agreed, "id", "full").select("id", F.coalesce("reported", "labelled").alias("status"))


def access_by_area(register: DataFrame, status: DataFrame) -> DataFrame:
    """Water points and people by status, for the whole register and each region, local
    government area and ward. A point with rows in several areas counts once in each."""
    rows = register.groupBy("id", *[F.coalesce(p, F.lit(MISSING)).alias(p) for p in PLACES]).agg(F.max("population").alias("population"))
    rows = rows.join(status, "id", "left")

    def counted(level: str, depth: int) -> F.Column:
        """The point in its area of this level, from the first of its rows there only."""
        names = [(F.col(p) if i < depth else F.lit("(all)")).alias(p) for i, p in enumerate(PLACES)]
        here = Window.partitionBy("id", *PLACES[:depth])
        if depth == len(PLACES):
            return F.struct(F.lit(level).alias("level"), *names, F.col("population").alias("people"))
        most = F.max("population").over(here.orderBy(*PLACES[depth:]).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        first = F.row_number().over(here.orderBy(*PLACES[depth:])) == 1
        return F.when(first, F.struct(F.lit(level).alias("level"), *names, most.alias("people")))

    # All levels use one order of the rows, so no task holds a table of points and areas.
    levels = [counted(level, depth).alias(f"_{depth}") for depth, level in enumerate(("total", *PLACES))]
    points = rows.select("status", *levels).select("status", F.inline(F.filter(
        F.array(*[f"_{depth}" for depth in range(len(levels))]), lambda area: area.isNotNull()))) \
        .withColumnRenamed("people", "population")
    failed = F.col("status") == FAILED_CLASS
    known = F.when(F.col("population") >= 1, F.col("population"))

    def people(where: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(where, known)), F.lit(0)).cast("bigint")

    return points.groupBy("level", *PLACES).agg(
        F.count(F.lit(1)).cast("bigint").alias("points"), F.count_if(~failed).cast("bigint").alias("working"),
        F.count_if(failed).cast("bigint").alias("failed"), F.count_if(F.col("status").isNull()).cast("bigint").alias("unknown_status"),
        people(~failed).alias("people_served"), people(failed).alias("people_cut_off"),
        F.count_if(known.isNull()).cast("bigint").alias("unknown_population"))


def water_access_by_area(spark: SparkSession, base: str) -> DataFrame:
    """How many people have a working water point and how many are cut off, by area."""
    return access_by_area(both_registers(spark, base), current_status(usable_reports(spark, base), load_labels(spark, base)))


WATER_ACCESS_BY_AREA_SQL = """
WITH r AS (SELECT id, arg_max(lower(trim(status_group)), (reported_at, received_at, report_id)) AS s FROM status_reports
           WHERE lower(trim(status_group)) IN ('functional', 'functional needs repair', 'non functional') GROUP BY id),
l AS (SELECT id, min(lower(trim(status_group))) AS s FROM train_labels
      WHERE lower(trim(status_group)) IN ('functional', 'functional needs repair', 'non functional')
      GROUP BY id HAVING count(DISTINCT lower(trim(status_group))) = 1),
v AS (SELECT id, coalesce(region, 'missing') AS region, coalesce(lga, 'missing') AS lga, coalesce(ward, 'missing') AS ward, population
      FROM (SELECT * FROM train_values UNION ALL BY NAME SELECT * FROM test_values)),
a AS (SELECT 'total' AS level, id, '(all)' AS region, '(all)' AS lga, '(all)' AS ward, population FROM v
      UNION ALL SELECT 'region', id, region, '(all)', '(all)', population FROM v
      UNION ALL SELECT 'lga', id, region, lga, '(all)', population FROM v
      UNION ALL SELECT 'ward', id, region, lga, ward, population FROM v),
p AS (SELECT level, region, lga, ward, a.id, any_value(coalesce(r.s, l.s)) AS s,
             CASE WHEN max(population) >= 1 THEN max(population) END AS n
      FROM a LEFT JOIN r ON a.id = r.id LEFT JOIN l ON a.id = l.id GROUP BY ALL)
SELECT level, region, lga, ward, count(*)::BIGINT AS points, count(*) FILTER (WHERE s <> 'non functional')::BIGINT AS working,
       count(*) FILTER (WHERE s = 'non functional')::BIGINT AS failed, count(*) FILTER (WHERE s IS NULL)::BIGINT AS unknown_status,
       coalesce(sum(n) FILTER (WHERE s <> 'non functional'), 0)::BIGINT AS people_served,
       coalesce(sum(n) FILTER (WHERE s = 'non functional'), 0)::BIGINT AS people_cut_off,
       count(*) FILTER (WHERE n IS NULL)::BIGINT AS unknown_population
FROM p GROUP BY ALL
"""
