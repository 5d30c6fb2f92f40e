"""Loading deliveries and merging them into the register and the labels.

Merges are keyed by id and written as new tables: rows of affected keys are
replaced, others kept, in one anti-join plus union (no per-row updates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.status import usable_status
from wellspring.plans.reporting import log, observed, report, reported
from wellspring.schema import REGISTER_NAMES
from wellspring.session import run_folder
from wellspring.sources.intake import (BIGINT_TEXT, DOUBLE_TEXT, MISSING_TOKENS,
                                       type_register)
from wellspring.sources.tables import load_intake, load_labels, load_register, load_reports


def typed_intake(spark: SparkSession, base: str) -> DataFrame:
    """A delivery typed to the register schema, one row per delivered line
    (a line delivered twice is kept once)."""
    raw = load_intake(spark, base).dropDuplicates(["source_file", "line_number"])
    return type_register(raw)


def ingest_intake_values(spark: SparkSession, base: str) -> DataFrame:
    """Type a raw delivery, quarantine lines without a usable id, write the
    typed rows and the quarantine, and count rows read, typed, quarantined
    and redelivered."""
    folder = run_folder(spark, "ingest_intake_values")
    raw = load_intake(spark, base)
    raw = observed(raw, "ingest_intake_values.read", {"rows_read": F.count(F.lit(1))})
    lines = raw.dropDuplicates(["source_file", "line_number"])
    typed = type_register(lines.withColumn("_raw_id", F.col("id")))
    typed = observed(typed, "ingest_intake_values.typed", {
        "lines": F.count(F.lit(1)),
        "typed": F.count_if(F.col("id").isNotNull()),
        "quarantined": F.count_if(F.col("id").isNull())}).persist()
    quarantine = typed.where(F.col("id").isNull()).select(
        "source_file", "line_number",
        F.when(F.col("_raw_id").isNull() | F.col("_raw_id").isin(*MISSING_TOKENS),
               F.lit("missing id")).otherwise(F.lit("id is not a whole number")).alias("reason"))
    quarantine.write.parquet(f"{folder}/quarantine")
    good = typed.where(F.col("id").isNotNull()).select("source_file", "line_number", *REGISTER_NAMES)
    good.write.parquet(f"{folder}/register")
    typed.unpersist()
    read, kept = report("ingest_intake_values.read"), report("ingest_intake_values.typed")
    log.info("ingest_intake_values: %s redelivered", read["rows_read"] - kept["lines"])
    return spark.read.parquet(f"{folder}/register")


def _typed_sql(c: str, t: str) -> str:
    tokens = ", ".join(f"'{x}'" for x in MISSING_TOKENS)
    v = f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"
    if t == "bigint":
        return (f"CASE WHEN regexp_full_match(trim({v}), '{BIGINT_TEXT[1:-2]}') "
                f"THEN TRY_CAST(regexp_extract(trim({v}), '^([+-]?[0-9]+)', 1) AS BIGINT) END")
    if t == "double":
        return f"CASE WHEN regexp_full_match(trim({v}), '{DOUBLE_TEXT[1:-2]}') THEN TRY_CAST(trim({v}) AS DOUBLE) END"
    if t == "boolean":
        return (f"CASE WHEN {v} IN ('True', 'true', 'TRUE') THEN TRUE "
                f"WHEN {v} IN ('False', 'false', 'FALSE') THEN FALSE END")
    return v


def _typed_intake_sql() -> str:
    from wellspring.schema import REGISTER_COLUMNS
    cols = ", ".join(f"{_typed_sql(c, t)} AS {c}" for c, t in REGISTER_COLUMNS)
    return f"SELECT source_file, line_number, {cols} FROM (SELECT DISTINCT * FROM intake_values)"


INGEST_INTAKE_VALUES_SQL = f"SELECT * FROM ({_typed_intake_sql()}) WHERE id IS NOT NULL"


def upsert_intake_into_register(spark: SparkSession, base: str) -> DataFrame:
    """The register after merging a typed delivery keyed by id: every row of
    a delivered id is replaced by the id's last delivered line (greatest
    source file, then line); new ids are added. Replaced and inserted ids
    are counted; the merged register is written as a table."""
    folder = run_folder(spark, "upsert_intake_into_register")
    intake = typed_intake(spark, base).where(F.col("id").isNotNull())
    row = F.struct(*[F.col(c) for c in REGISTER_NAMES])
    winners = intake.groupBy("id").agg(
        F.max_by(row, F.struct("source_file", "line_number")).alias("_r")).select("_r.*")
    register = load_register(spark, base)
    known = register.select("id").distinct().withColumn("_known", F.lit(True))
    winners = winners.join(known, "id", "left")
    winners = observed(winners, "upsert_intake_into_register", {
        "replaced_ids": F.count_if(F.col("_known").isNotNull()),
        "inserted_ids": F.count_if(F.col("_known").isNull())}).drop("_known")
    winners = reported(winners, "upsert_intake_into_register")
    kept = register.join(winners.select("id"), "id", "left_anti")
    merged = kept.select(*REGISTER_NAMES, F.lit("register").alias("origin")).unionByName(
        winners.select(*REGISTER_NAMES, F.lit("intake").alias("origin")))
    merged.write.parquet(f"{folder}/register")
    return spark.read.parquet(f"{folder}/register")


UPSERT_INTAKE_INTO_REGISTER_SQL = f"""
WITH t AS (SELECT * FROM ({_typed_intake_sql()}) WHERE id IS NOT NULL),
w AS (SELECT * EXCLUDE (source_file, line_number, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, line_number DESC) AS rn FROM t)
      WHERE rn = 1)
SELECT *, 'register' AS origin FROM train_values WHERE id NOT IN (SELECT id FROM w)
UNION ALL
SELECT *, 'intake' AS origin FROM w
"""


def merge_reports_into_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labels upserted with the newest usable report per point; points
    without a report keep their stored label, or a conflict when their
    stored labels disagree. Written as a table keyed by id."""
    folder = run_folder(spark, "merge_reports_into_labels")
    reports = load_reports(spark, base).withColumn("s", usable_status("status_group")) \
        .where(F.col("s").isNotNull())
    newest = reports.groupBy("id").agg(F.max_by(
        F.struct("s", "report_id"), F.struct("reported_at", "received_at", "report_id")).alias("_r")) \
        .select("id", F.col("_r.s").alias("r_status"), F.col("_r.report_id").alias("report_id"))
    labels = load_labels(spark, base).withColumn("s", usable_status("status_group")) \
        .where(F.col("s").isNotNull()).groupBy("id").agg(
            F.min("s").alias("l_min"), F.max("s").alias("l_max"))
    j = labels.join(newest, "id", "full")
    out = j.select(
        "id",
        F.when(F.col("r_status").isNotNull(), F.col("r_status"))
         .when(F.col("l_min") == F.col("l_max"), F.col("l_min")).alias("status_group"),
        F.when(F.col("r_status").isNotNull(), F.lit("report"))
         .when(F.col("l_min") == F.col("l_max"), F.lit("label"))
         .otherwise(F.lit("conflict")).alias("origin"),
        F.col("report_id"))
    out.write.parquet(f"{folder}/labels")
    return spark.read.parquet(f"{folder}/labels")


MERGE_REPORTS_INTO_LABELS_SQL = """
WITH r AS (SELECT id, arg_max(lower(trim(status_group)), (reported_at, received_at, report_id)) AS rs,
                  arg_max(report_id, (reported_at, received_at, report_id)) AS rid
           FROM status_reports
           WHERE lower(trim(status_group)) IN ('functional', 'functional needs repair', 'non functional')
           GROUP BY id),
l AS (SELECT id, min(s) AS lo, max(s) AS hi FROM (SELECT id, lower(trim(status_group)) AS s FROM train_labels)
      WHERE s IN ('functional', 'functional needs repair', 'non functional') GROUP BY id)
SELECT coalesce(l.id, r.id) AS id,
       CASE WHEN r.rs IS NOT NULL THEN r.rs WHEN l.lo = l.hi THEN l.lo END AS status_group,
       CASE WHEN r.rs IS NOT NULL THEN 'report' WHEN l.lo = l.hi THEN 'label' ELSE 'conflict' END AS origin,
       r.rid AS report_id
FROM l FULL JOIN r ON l.id = r.id
"""
