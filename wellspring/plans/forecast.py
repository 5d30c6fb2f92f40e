"""Which working water points will soon be reported failed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.dates import parse_date
from wellspring.ml.models import save
from wellspring.plans.reports import OBSERVED, usable_reports
from wellspring.plans.service import MISSING, both_registers
from wellspring.schema import FAILED_CLASS
from wellspring.session import run_folder, written

FORECAST_TIME = "2018-10-01T00:00:00Z"
HORIZON_DAYS = 90
# Earlier times to learn from, one horizon apart; each leaves a year of history before it.
PAST_TIMES = 6
COUNTS = ["recent", "yearly", "all_time", "failures"]
NUMBERS = [*[f"log_{c}" for c in COUNTS], "log_quiet_days", "needs_repair"]
TRAITS = ["quantity", "extraction_type_class", "management_group"]


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def histories(reports: DataFrame, times: Sequence[Column]) -> DataFrame:
    """``id, at, status_group``, the features ``NUMBERS`` and ``label`` for every point that
    works at one of the ``times``, as its reports tell.

    Features see only what was both observed and received before that time. ``label`` is 1 if
    one of ``reports`` says that the point failed within the horizon from then on."""
    failed = F.col("status") == FAILED_CLASS
    known = (F.col("reported_at") < F.col("at")) & (F.col("received_at") < F.col("at"))
    ahead = F.col("reported_at").between(F.col("at"), F.col("at") + _days(HORIZON_DAYS) - F.expr("interval 1 microsecond"))

    def since(days: int) -> Column:
        return known & (F.col("reported_at") >= F.col("at") - _days(days))

    seen = reports.select("*", F.explode(F.array(*times)).alias("at")).where(known | (ahead & failed))
    points = seen.groupBy("id", "at").agg(
        F.max_by(F.when(known, F.struct("status", "reported_at")), F.when(known, F.struct(*OBSERVED))).alias("last"),
        F.count_if(since(HORIZON_DAYS)).alias("recent"), F.count_if(since(365)).alias("yearly"), F.count_if(known).alias("all_time"),
        F.count_if(since(365) & failed).alias("failures"), F.max(F.when(ahead & failed, 1.0).otherwise(0.0)).alias("label"))
    quiet = (F.unix_seconds("at") - F.unix_seconds("last.reported_at")) / 86400
    return points.where(F.col("last.status") != FAILED_CLASS).select(
        "id", "at", F.col("last.status").alias("status_group"), *[F.log1p(c).alias(f"log_{c}") for c in COUNTS],
        F.log1p(quiet).alias("log_quiet_days"), (F.col("last.status") != "functional").cast("double").alias("needs_repair"), "label")


def _traits(register: DataFrame) -> DataFrame:
    """``id`` and its ``TRAITS`` as surveyed last."""
    newest = F.max(F.struct(parse_date("date_recorded").alias("day"), *TRAITS))
    return register.groupBy("id").agg(newest.alias("r")).select("id", *[F.col(f"r.{t}").alias(t) for t in TRAITS])


def _pipeline() -> Pipeline:
    coded, hot = [f"{t}_code" for t in TRAITS], [f"{t}_hot" for t in TRAITS]
    return Pipeline(stages=[
        StringIndexer(inputCols=TRAITS, outputCols=coded, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=coded, outputCols=hot, handleInvalid="keep"),
        VectorAssembler(inputCols=NUMBERS + hot, outputCol="assembled"),
        StandardScaler(inputCol="assembled", outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=50)])


def failure_chances(examples: DataFrame, points: DataFrame) -> DataFrame:
    """``points`` with ``failure_probability``, learned from ``examples``. Without any
    example that failed, or without one that didn't, it is the share that did, kept off 0
    and 1 by one more of each."""
    n, failed = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if failed in (0, n):
        return points.withColumn("failure_probability", F.lit((failed + 1) / (n + 2)))
    # A model just fitted holds on to its session, which can't be sent to tasks once the
    # session has observed metrics. One read back doesn't.
    model = PipelineModel.load(save(points.sparkSession, _pipeline().fit(examples), "failure_chances"))
    scored = model.transform(points)
    return scored.select(*points.columns, vector_to_array("probability")[1].alias("failure_probability"))


def forecast_point_failures(spark: SparkSession, base: str, at: str = FORECAST_TIME) -> DataFrame:
    """The chance that each working point is reported failed within 90 days of ``at``.

    Learned from earlier times whose 90 days had ended by then. Before that, the latest of
    these is held out and forecast from the others; ``quality``, written beside the forecast,
    holds the mean squared error there and that of always giving the share that failed."""
    now = F.lit(at).cast("timestamp")
    reports = usable_reports(spark, base).where((F.col("reported_at") < now) & (F.col("received_at") < now))
    times = [now - _days(HORIZON_DAYS * k) for k in range(PAST_TIMES + 1)]
    points = histories(reports, times).join(_traits(both_registers(spark, base)), "id", "left").na.fill(MISSING, TRAITS)
    points = written(points, "point_histories")
    past, newest_past = points.where(F.col("at") < now), F.col("at") == times[1]

    held_out = failure_chances(past.where(~newest_past), past.where(newest_past))
    folder = run_folder(spark, "forecast_point_failures")
    held_out.agg(F.count(F.lit(1)).alias("points"), F.avg((F.col("failure_probability") - F.col("label")) ** 2).alias("squared_error"),
                 F.var_pop("label").alias("share_squared_error")).write.parquet(f"{folder}/quality")
    forecast = failure_chances(past, points.where(F.col("at") == now))
    forecast.select("id", "status_group", "failure_probability").write.parquet(f"{folder}/forecast")
    return spark.read.parquet(f"{folder}/forecast")
