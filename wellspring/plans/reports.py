"""Batch analyses of the status report history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.status import usable_status
from wellspring.operators.encode import dense_positions
from wellspring.operators.quantiles import quantiles
from wellspring.operators.sequence import previous_in_sequence
from wellspring.schema import CLASSES, FAILED_CLASS
from wellspring.session import written
from wellspring.sources.tables import load_reports

OBSERVED = ["reported_at", "received_at", "report_id"]


def distinct_reports(spark: SparkSession, base: str) -> DataFrame:
    """Each report once (resent copies are identical rows)."""
    return load_reports(spark, base).dropDuplicates(["report_id"])


def usable_reports(spark: SparkSession, base: str) -> DataFrame:
    """``id``, the columns that order its reports, and ``status``, for each report that
    names one of the three classes."""
    reports = distinct_reports(spark, base).withColumn("status", usable_status("status_group"))
    return reports.where(F.col("status").isNotNull()).select("id", *OBSERVED, "status")


def status_turns(usable: DataFrame) -> DataFrame:
    """The reports of ``usable`` (``id``, ordering columns, ``failed`` and others) at which a
    point fails or recovers, its first one included. A point's turns alternate."""
    turns = previous_in_sequence(usable, "id", OBSERVED, ["failed"]) \
        .where(F.col("prev_failed").isNull() | (F.col("prev_failed") != F.col("failed"))).drop("prev_failed")
    return written(turns, "status_turns")


def status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Counts of consecutive usable reports of a point going from one
    status to another, for all nine pairs of classes."""
    seq = previous_in_sequence(usable_reports(spark, base), "id", OBSERVED, ["status"])
    pairs = seq.where(F.col("prev_status").isNotNull()).groupBy(
        F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"),
        F.count_distinct("id").cast("bigint").alias("water_points"))
    grid = spark.createDataFrame([(a, b) for a in CLASSES for b in CLASSES],
                                 "from_status string, to_status string")
    return grid.join(pairs, ["from_status", "to_status"], "left").select(
        "from_status", "to_status", F.coalesce("transitions", F.lit(0)).cast("bigint").alias("transitions"),
        F.coalesce("water_points", F.lit(0)).cast("bigint").alias("water_points"))


STATUS_TRANSITIONS_SQL = """
WITH u AS (SELECT DISTINCT r.* REPLACE (lower(trim(status_group)) AS status_group) FROM status_reports r
           WHERE lower(trim(status_group)) IN ('functional', 'functional needs repair', 'non functional')),
s AS (SELECT id, status_group AS to_status,
             lag(status_group) OVER (PARTITION BY id ORDER BY reported_at, received_at, report_id) AS from_status
      FROM u),
c AS (SELECT from_status, to_status, count(*) AS t, count(DISTINCT id) AS w FROM s
      WHERE from_status IS NOT NULL GROUP BY ALL),
g AS (SELECT a.c AS from_status, b.c AS to_status FROM
      (VALUES ('functional'), ('functional needs repair'), ('non functional')) a(c),
      (VALUES ('functional'), ('functional needs repair'), ('non functional')) b(c))
SELECT g.from_status, g.to_status, coalesce(c.t, 0)::BIGINT AS transitions, coalesce(c.w, 0)::BIGINT AS water_points
FROM g LEFT JOIN c ON g.from_status = c.from_status AND g.to_status = c.to_status
"""


def report_latency_stats(spark: SparkSession, base: str) -> DataFrame:
    """Delivery delay per channel: exact quantiles, maximum, clock skew."""
    df = distinct_reports(spark, base).withColumn(
        "lag", (F.unix_micros("received_at") - F.unix_micros("reported_at")).cast("double")
        / F.lit(1_000_000.0))
    stats = df.groupBy("channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("reports"),
        F.count_if(F.col("lag") < 0).cast("bigint").alias("negative_lags"),
        F.max("lag").alias("max_lag_s"))
    q = quantiles(df.select("channel", F.col("lag").alias("value")), ["channel"], [0.5, 0.9, 0.99])
    out = stats.join(q.drop("n"), "channel", "left")
    return out.select("channel", "reports", "negative_lags", F.col("q")[0].alias("p50_lag_s"),
                      F.col("q")[1].alias("p90_lag_s"), F.col("q")[2].alias("p99_lag_s"), "max_lag_s")


REPORT_LATENCY_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM status_reports),
l AS (SELECT channel, (epoch_us(received_at) - epoch_us(reported_at)) / 1000000.0 AS lag FROM d)
SELECT channel, count(*)::BIGINT AS reports, count(*) FILTER (WHERE lag < 0)::BIGINT AS negative_lags,
       quantile_cont(lag, 0.5) AS p50_lag_s, quantile_cont(lag, 0.9) AS p90_lag_s,
       quantile_cont(lag, 0.99) AS p99_lag_s, max(lag) AS max_lag_s
FROM l GROUP BY channel
"""


def outage_history(spark: SparkSession, base: str) -> DataFrame:
    """The outages of every water point: unbroken runs of 'non functional' reports,
    when each began, when the next other report ended it, and how long it lasted."""
    usable = usable_reports(spark, base).select("id", *OBSERVED, (F.col("status") == FAILED_CLASS).alias("failed"))
    place = F.struct(*OBSERVED)
    numbered = written(dense_positions(usable.withColumn("_place", place), "id", "_place", "nth").drop("_place"),
                       "numbered_reports")
    turns = status_turns(numbered)
    ended = previous_in_sequence(turns, "id", OBSERVED, ["report_id", "reported_at", "nth"]) \
        .where(~F.col("failed") & F.col("prev_report_id").isNotNull()).select(
            "id", F.col("prev_report_id").alias("first_report_id"), F.col("prev_reported_at").alias("started_at"),
            F.col("reported_at").alias("ended_at"), (F.col("nth") - F.col("prev_nth")).alias("reports"))
    newest = turns.groupBy("id").agg(F.max_by(F.struct("failed", "report_id", "reported_at", "nth"), place).alias("t"))
    total = numbered.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    still_out = newest.where("t.failed").join(total, "id").select(
        "id", F.col("t.report_id").alias("first_report_id"), F.col("t.reported_at").alias("started_at"),
        F.lit(None).cast("timestamp").alias("ended_at"), (F.col("n") - F.col("t.nth")).alias("reports"))
    lasted = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return ended.unionByName(still_out).select("id", "first_report_id", "started_at", "ended_at",
                                               lasted.alias("duration_s"), "reports")


OUTAGE_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT id, report_id, reported_at, received_at,
                  lower(trim(status_group)) = 'non functional' AS failed
           FROM status_reports
           WHERE lower(trim(status_group)) IN ('functional', 'functional needs repair', 'non functional')),
r AS (SELECT *, lead(reported_at) OVER w AS following,
             count(*) FILTER (WHERE NOT failed) OVER w AS recoveries
      FROM u WINDOW w AS (PARTITION BY id ORDER BY reported_at, received_at, report_id))
SELECT id, arg_min(report_id, (reported_at, received_at, report_id)) AS first_report_id,
       min(reported_at) AS started_at,
       CASE WHEN bool_or(following IS NULL) THEN NULL ELSE max(following) END AS ended_at,
       CASE WHEN bool_or(following IS NULL) THEN NULL
            ELSE (epoch_us(max(following)) - epoch_us(min(reported_at))) / 1000000.0 END AS duration_s,
       count(*)::BIGINT AS reports
FROM r WHERE failed GROUP BY id, recoveries
"""
