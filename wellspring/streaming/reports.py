"""Status report streams: landing, latest status, daily counts, alerts,
regional failure shares and lateness audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.status import usable_status
from wellspring.operators.quantiles import quantiles
from wellspring.operators.sequence import previous_in_sequence
from wellspring.schema import REPORTS_SCHEMA
from wellspring.session import run_folder
from wellspring.streaming.tables import BatchLog, SnapshotTable

# Arrival order of the stream.
ARRIVAL = ["received_at", "report_id"]
# Order of a point's reports by observation.
OBSERVED = ["reported_at", "received_at", "report_id"]


def source_glob(path: str) -> str:
    """A glob that matches exactly ``path``, so a single file can feed a
    file stream (which otherwise wants a folder of arriving files)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def report_stream(spark: SparkSession, path: str) -> DataFrame:
    """The report stream, one micro-batch for all files that wait, resent copies
    dropped. Files may come in any order, so every report id seen is kept in the
    stream's state; a time limit on it would lose reports from older files."""
    return spark.readStream.schema(REPORTS_SCHEMA).parquet(source_glob(path)).dropDuplicates(["report_id"])


def run_stream(stream: DataFrame, folder: str, handler) -> None:
    """Run ``handler(batch_df, batch_id)`` over everything available now,
    checkpointing progress under ``folder``; returns when caught up."""
    q = (stream.writeStream.foreachBatch(handler)
               .option("checkpointLocation", f"{folder}/checkpoint")
               .trigger(availableNow=True).start())
    q.awaitTermination()


def utc_day(c: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def _usable(df: DataFrame) -> DataFrame:
    return df.withColumn("status", usable_status("status_group")).where(F.col("status").isNotNull())


# --- landing -----------------------------------------------------------

def land_reports(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Land each report once, whatever its lateness or status text."""
    log = BatchLog(spark, f"{folder}/reports")
    run_stream(report_stream(spark, source), folder, lambda df, b: log.write(df, b))
    return log.read(REPORTS_SCHEMA)


def stream_dedupe_reports(spark: SparkSession, base: str) -> DataFrame:
    """The report stream landed once per report_id."""
    return land_reports(spark, f"{base}/status_reports.parquet",
                        run_folder(spark, "stream_dedupe_reports"))


STREAM_DEDUPE_REPORTS_SQL = "SELECT DISTINCT * FROM status_reports"

# --- latest status -----------------------------------------------------

_LATEST_SCHEMA = ("id bigint, status_group string, reported_at timestamp, "
                  "received_at timestamp, report_id bigint, usable_reports bigint")


def _latest_merge(prev: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge per-id partial results: the newest report wins by
    (reported_at, received_at, report_id); usable counts add up."""
    both = updates if prev is None else prev.unionByName(updates)
    order = F.struct(*[F.col(c) for c in OBSERVED])
    row = F.struct("status_group", *OBSERVED)
    m = both.groupBy("id").agg(F.max_by(row, order).alias("_r"),
                               F.sum("usable_reports").cast("bigint").alias("usable_reports"))
    return m.select("id", "_r.status_group", "_r.reported_at", "_r.received_at",
                    "_r.report_id", "usable_reports")


def _batch_latest(df: DataFrame) -> DataFrame:
    u = _usable(df).withColumn("status_group", F.col("status"))
    order = F.struct(*[F.col(c) for c in OBSERVED])
    row = F.struct("status_group", *OBSERVED)
    return u.groupBy("id").agg(F.max_by(row, order).alias("_r"),
                               F.count(F.lit(1)).cast("bigint").alias("usable_reports")) \
        .select("id", "_r.status_group", "_r.reported_at", "_r.received_at", "_r.report_id",
                "usable_reports")


def latest_status(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Upsert each micro-batch's newest usable report per point into the
    status table; late reports win only if newer by observation time."""
    table = SnapshotTable(spark, f"{folder}/status")

    def handle(df: DataFrame, batch_id: int) -> None:
        updates = _batch_latest(df)
        table.commit(batch_id, lambda prev: _latest_merge(prev, updates))

    run_stream(report_stream(spark, source), folder, handle)
    return table.read(_LATEST_SCHEMA)


def stream_latest_status(spark: SparkSession, base: str) -> DataFrame:
    """Current status per water point from the report stream."""
    return latest_status(spark, f"{base}/status_reports.parquet",
                         run_folder(spark, "stream_latest_status"))


_USABLE_SQL = """
u AS (SELECT DISTINCT r.* REPLACE (lower(trim(status_group)) AS status_group) FROM status_reports r
      WHERE lower(trim(status_group)) IN ('functional', 'functional needs repair', 'non functional'))
"""
STREAM_LATEST_STATUS_SQL = f"""
WITH {_USABLE_SQL}
SELECT id, arg_max(status_group, (reported_at, received_at, report_id)) AS status_group,
       arg_max(reported_at, (reported_at, received_at, report_id)) AS reported_at,
       arg_max(received_at, (reported_at, received_at, report_id)) AS received_at,
       arg_max(report_id, (reported_at, received_at, report_id)) AS report_id,
       count(*)::BIGINT AS usable_reports
FROM u GROUP BY id
"""

# --- daily counts ------------------------------------------------------


def daily_status_counts(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Reports and distinct points per observation day and status, late
    reports included: each batch merges its (day, status, id) counts."""
    table = SnapshotTable(spark, f"{folder}/daily")

    def handle(df: DataFrame, batch_id: int) -> None:
        status = F.coalesce(usable_status("status_group"), F.lit("unusable"))
        updates = df.groupBy(utc_day("reported_at").alias("day"), status.alias("status"), "id") \
            .agg(F.count(F.lit(1)).cast("bigint").alias("reports"))

        def merge(prev):
            both = updates if prev is None else prev.unionByName(updates)
            return both.groupBy("day", "status", "id").agg(F.sum("reports").cast("bigint").alias("reports"))
        table.commit(batch_id, merge)

    run_stream(report_stream(spark, source), folder, handle)
    cells = table.read("day date, status string, id bigint, reports bigint")
    return cells.groupBy("day", "status").agg(
        F.sum("reports").cast("bigint").alias("reports"),
        F.count(F.lit(1)).cast("bigint").alias("water_points"))


def stream_daily_status_counts(spark: SparkSession, base: str) -> DataFrame:
    return daily_status_counts(spark, f"{base}/status_reports.parquet",
                               run_folder(spark, "stream_daily_status_counts"))


STREAM_DAILY_STATUS_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM status_reports)
SELECT CAST(timezone('UTC', reported_at) AS DATE) AS day,
       coalesce(CASE WHEN lower(trim(status_group)) IN ('functional', 'functional needs repair', 'non functional')
                     THEN lower(trim(status_group)) END, 'unusable') AS status,
       count(*)::BIGINT AS reports, count(DISTINCT id)::BIGINT AS water_points
FROM d GROUP BY ALL
"""

# --- failure alerts ----------------------------------------------------

_ALERT_SCHEMA = ("id bigint, report_id bigint, reported_at timestamp, "
                 "previous_status string, previous_report_id bigint")


def alerts_of(history: DataFrame) -> DataFrame:
    """Alerts over usable reports: a 'non functional' report whose previous
    report of the same point (by observation order) said otherwise."""
    seq = previous_in_sequence(history, "id", OBSERVED, ["status", "report_id"])
    return seq.where((F.col("status") == "non functional") & F.col("prev_status").isNotNull()
                     & (F.col("prev_status") != "non functional")).select(
        "id", "report_id", "reported_at", F.col("prev_status").alias("previous_status"),
        F.col("prev_report_id").alias("previous_report_id"), F.col("received_at").alias("_received_at"))


def failure_alerts(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Keep each point's usable reports; after every batch recompute the
    alerts of the points it touched, from each point's earliest new report
    on (a late report can move the alert of the report after it). The one
    report before that point is carried in as the anchor."""
    history = BatchLog(spark, f"{folder}/history")
    alerts = SnapshotTable(spark, f"{folder}/alerts")
    key = F.struct(*[F.col(c) for c in OBSERVED])

    def handle(df: DataFrame, batch_id: int) -> None:
        usable = _usable(df).select("id", "report_id", *OBSERVED[:2], "status").persist()
        history.write(usable, batch_id)
        # One row per touched point: the earliest report of this batch.
        low = usable.groupBy("id").agg(F.min(key).alias("_lo"))
        hist = history.read().join(low, "id")
        tail = hist.where(key >= F.col("_lo"))
        anchor = hist.where(key < F.col("_lo")).groupBy("id").agg(
            F.max_by(F.struct("report_id", *OBSERVED[:2], "status"), key).alias("_a"), F.first("_lo").alias("_lo")) \
            .select("id", "_a.*", "_lo")
        # An anchor is its point's first row here, so it never raises an alert itself.
        fresh = alerts_of(tail.unionByName(anchor))

        def merge(prev):
            if prev is None:
                return fresh
            stale = prev.join(low, "id").where(
                F.struct("reported_at", "_received_at", "report_id") >= F.col("_lo")).select("report_id")
            return prev.join(stale, "report_id", "left_anti").unionByName(fresh).select(*fresh.columns)
        alerts.commit(batch_id, merge)
        usable.unpersist()

    run_stream(report_stream(spark, source), folder, handle)
    return alerts.read(_ALERT_SCHEMA + ", _received_at timestamp").select(
        "id", "report_id", "reported_at", "previous_status", "previous_report_id")


def stream_failure_alerts(spark: SparkSession, base: str) -> DataFrame:
    return failure_alerts(spark, f"{base}/status_reports.parquet",
                          run_folder(spark, "stream_failure_alerts"))


STREAM_FAILURE_ALERTS_SQL = f"""
WITH {_USABLE_SQL},
s AS (SELECT id, report_id, reported_at, status_group,
             lag(status_group) OVER w AS previous_status, lag(report_id) OVER w AS previous_report_id
      FROM u WINDOW w AS (PARTITION BY id ORDER BY reported_at, received_at, report_id))
SELECT id, report_id, reported_at, previous_status, previous_report_id FROM s
WHERE status_group = 'non functional' AND previous_status IS NOT NULL AND previous_status <> 'non functional'
"""

# --- regional shares ---------------------------------------------------


def region_status(spark: SparkSession, source: str, regions: DataFrame, folder: str) -> DataFrame:
    """Per region, points with a current status and those currently
    'non functional'; refreshed after every batch."""
    status = SnapshotTable(spark, f"{folder}/status")
    figures = SnapshotTable(spark, f"{folder}/regions")
    pairs = regions.where(F.col("region").isNotNull()).select("id", "region").distinct()

    def handle(df: DataFrame, batch_id: int) -> None:
        updates = _batch_latest(df).persist()
        before = status.read(before=batch_id)
        status.commit(batch_id, lambda prev: _latest_merge(prev, updates))
        after = status.read().join(updates.select("id"), "id", "left_semi")
        delta = _region_delta(before, after, pairs)
        figures.commit(batch_id, lambda prev: _apply_delta(prev, delta))
        updates.unpersist()

    run_stream(report_stream(spark, source), folder, handle)
    return figures.read("region string, points bigint, failed_points bigint, failed_share double")


def _region_delta(before: DataFrame | None, after: DataFrame, pairs: DataFrame) -> DataFrame:
    """Change in (points, failed points) per region from the points whose
    current status this batch changed: only those points are joined."""
    now = after.select("id", (F.col("status_group") == "non functional").cast("bigint").alias("f"))
    if before is None:
        changed = now.select("id", F.lit(1).alias("d_points"), F.col("f").alias("d_failed"))
    else:
        old = before.join(after.select("id"), "id", "left_semi").select(
            "id", (F.col("status_group") == "non functional").cast("bigint").alias("f_old"))
        changed = now.join(old, "id", "left").select(
            "id", F.when(F.col("f_old").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("d_points"),
            (F.col("f") - F.coalesce("f_old", F.lit(0))).alias("d_failed"))
    return changed.join(pairs, "id").groupBy("region").agg(
        F.sum("d_points").alias("d_points"), F.sum("d_failed").alias("d_failed"))


def _apply_delta(prev: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Figures after adding a batch's per-region changes."""
    if prev is None:
        j = delta.select("region", F.col("d_points").alias("points"), F.col("d_failed").alias("failed_points"))
    else:
        j = prev.join(delta, "region", "full").select(
            "region",
            (F.coalesce("points", F.lit(0)) + F.coalesce("d_points", F.lit(0))).alias("points"),
            (F.coalesce("failed_points", F.lit(0)) + F.coalesce("d_failed", F.lit(0))).alias("failed_points"))
    out = j.select("region", F.col("points").cast("bigint"), F.col("failed_points").cast("bigint"))
    return out.where(F.col("points") > 0).withColumn(
        "failed_share", F.col("failed_points") / F.col("points"))


def stream_region_status(spark: SparkSession, base: str) -> DataFrame:
    """Live failed share per region, joining the stream to the register."""
    from wellspring.sources.tables import load_register
    regions = load_register(spark, base).select("id", "region").unionByName(
        load_register(spark, base, "test_values").select("id", "region"))
    return region_status(spark, f"{base}/status_reports.parquet", regions,
                         run_folder(spark, "stream_region_status"))


STREAM_REGION_STATUS_SQL = f"""
WITH latest AS ({STREAM_LATEST_STATUS_SQL}),
p AS (SELECT DISTINCT id, region FROM (SELECT id, region FROM train_values UNION ALL
                                       SELECT id, region FROM test_values) WHERE region IS NOT NULL)
SELECT p.region, count(*)::BIGINT AS points,
       count(*) FILTER (WHERE status_group = 'non functional')::BIGINT AS failed_points,
       count(*) FILTER (WHERE status_group = 'non functional') / count(*) AS failed_share
FROM latest JOIN p ON latest.id = p.id GROUP BY p.region
"""

# --- lateness audit ----------------------------------------------------

LATENESS_ALLOWANCE_SECONDS = 7 * 24 * 3600


def late_report_audit(spark: SparkSession, source: str, folder: str,
                      allowance_seconds: int = LATENESS_ALLOWANCE_SECONDS) -> DataFrame:
    """Route reports that were observed longer than the allowance before the newest
    observation known at their arrival to a side table, and count them per channel.

    Arrival times settle what was known, not the order of the files. An older file
    can thus change earlier answers, so all landed reports are judged when new ones
    have come."""
    rows = flag_late(land_reports(spark, source, folder), allowance_seconds)
    landed = BatchLog(spark, f"{folder}/reports").batches()
    if landed:
        SnapshotTable(spark, f"{folder}/late").commit(landed[-1], lambda _: rows.where("late").drop("late"))
    lag = F.unix_micros("received_at") - F.unix_micros("reported_at")
    return rows.groupBy("channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("reports"),
        F.count_if("late").cast("bigint").alias("late_reports"),
        (F.count_if("late") / F.count(F.lit(1))).alias("late_share"),
        F.max((lag / F.lit(1_000_000)).cast("bigint")).alias("max_lag_seconds"))


def flag_late(df: DataFrame, allowance_seconds: int) -> DataFrame:
    """``late`` per report: its observation time is older than the allowance
    before the newest observation of every report that arrived earlier.

    The running maximum is a prefix scan over arrival order: the reports are
    range-partitioned by arrival, each partition scans its own slice, and
    the maxima of earlier partitions are carried in from a small table."""
    from pyspark.sql import Window
    from wellspring.session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *ARRIVAL).withColumn("_pid", F.spark_partition_id()) \
        .checkpoint()
    part_max = ranged.groupBy("_pid").agg(F.max("reported_at").alias("_pm"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the layout, so broadcast.
    carried = part_max.select("_pid", F.max("_pm").over(earlier).alias("_carry"))
    within = Window.partitionBy("_pid").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("reported_at").over(within), F.col("_carry"))
    limit = F.timestamp_micros(F.unix_micros(seen) - F.lit(allowance_seconds * 1_000_000))
    return (ranged.join(F.broadcast(carried), "_pid")
                  .withColumn("late", F.coalesce(F.col("reported_at") < limit, F.lit(False)))
                  .drop("_pid", "_carry"))


def stream_late_report_audit(spark: SparkSession, base: str) -> DataFrame:
    return late_report_audit(spark, f"{base}/status_reports.parquet",
                             run_folder(spark, "stream_late_report_audit"))


STREAM_LATE_REPORT_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM status_reports),
s AS (SELECT *, max(reported_at) OVER (ORDER BY received_at, report_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM d)
SELECT channel, count(*)::BIGINT AS reports,
       count(*) FILTER (WHERE reported_at < m - INTERVAL 7 DAY)::BIGINT AS late_reports,
       count(*) FILTER (WHERE reported_at < m - INTERVAL 7 DAY) / count(*) AS late_share,
       max(trunc((epoch_us(received_at) - epoch_us(reported_at)) / 1000000.0))::BIGINT AS max_lag_seconds
FROM s GROUP BY channel
"""

# --- daily delivery delays ----------------------------------------------


def daily_latency(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Exact quantiles of the delivery delay per channel and UTC day of arrival.

    A batch adds how often each delay occurred on each day, to the microsecond, and
    rewrites nothing. The quantiles are taken from these counts when the table is read,
    so neither the order nor the grouping of reports matters."""
    log = BatchLog(spark, f"{folder}/delays")
    lag = F.unix_micros("received_at") - F.unix_micros("reported_at")

    def handle(df: DataFrame, batch_id: int) -> None:
        log.write(df.groupBy("channel", utc_day("received_at").alias("day"), lag.alias("lag")).agg(
            F.count(F.lit(1)).alias("n")), batch_id)

    run_stream(report_stream(spark, source), folder, handle)
    counts = log.read("channel string, day date, lag bigint, n bigint").withColumn("lag", F.col("lag") / 1e6)
    found = quantiles(counts, ["channel", "day"], [0.5, 0.9, 0.99, 1.0], "lag", "n", few=False)
    return found.select("channel", "day", F.col("n").alias("reports"), *[
        F.col("q")[i].alias(name) for i, name in enumerate(("p50_lag_s", "p90_lag_s", "p99_lag_s", "max_lag_s"))])


def stream_channel_daily_latency(spark: SparkSession, base: str) -> DataFrame:
    """Delivery delays per channel and day from the report stream."""
    return daily_latency(spark, f"{base}/status_reports.parquet", run_folder(spark, "stream_channel_daily_latency"))


STREAM_CHANNEL_DAILY_LATENCY_SQL = """
WITH d AS (SELECT DISTINCT ON (report_id) channel, CAST(timezone('UTC', received_at) AS DATE) AS day,
                  (epoch_us(received_at) - epoch_us(reported_at)) / 1e6 AS lag FROM status_reports)
SELECT channel, day, count(*)::BIGINT AS reports, quantile_cont(lag, 0.5) AS p50_lag_s, quantile_cont(lag, 0.9) AS p90_lag_s,
       quantile_cont(lag, 0.99) AS p99_lag_s, max(lag) AS max_lag_s
FROM d GROUP BY ALL
"""
