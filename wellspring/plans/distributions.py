"""Distribution jobs: the numbers behind histograms, box plots and scatter
plots of the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.numeric import log_scale
from wellspring.operators import distributions as D
from wellspring.operators.profile import _q
from wellspring.plans.base import attached, filled, labelled, with_age_2026
from wellspring.schema import CLASSES, DISTRIBUTION_COLUMNS, REGISTER_COLUMNS

_NUMERIC = [n for n, t in REGISTER_COLUMNS if t in ("bigint", "double")]
_LABELLED = "SELECT v.*, l.status_group FROM train_values v JOIN train_labels l ON v.id = l.id"
_ATTACHED = "SELECT v.*, l.status_group FROM train_values v LEFT JOIN train_labels l ON v.id = l.id"


def _cells(df: DataFrame, cols: list[str], keys: list[str] = ()) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("column"), _q(c).cast("double").alias("value"))
                    for c in cols])
    return df.select(*keys, F.inline(arr))


def age_histogram_by_status(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    """30 shared equal-width bins of the age as of 2026 (unknown years give
    2026), per stored status after the type-based fill."""
    df = with_age_2026(filled(labelled(spark, base).select("construction_year", "status_group")))
    return D.histogram(df, "pump_age", bins, by=["status_group"])


AGE_HISTOGRAM_BY_STATUS_SQL = f"""
WITH j AS (SELECT coalesce(status_group, 'missing') AS status_group,
                  (2026 - coalesce(construction_year, 0))::DOUBLE AS a FROM ({_LABELLED})),
r0 AS (SELECT min(a) AS lo, max(a) AS hi FROM j),
r AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r0),
b AS (SELECT status_group, least(floor((a - r.lo) * 30.0 / (r.hi - r.lo)) + 1, 30) AS bin FROM j, r),
c AS (SELECT status_group, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT s.status_group, g.bin FROM (SELECT DISTINCT status_group FROM j) s,
         (SELECT unnest(range(1, 31)) AS bin) g)
SELECT grid.status_group, grid.bin::BIGINT AS bin, r.lo + (grid.bin - 1) * ((r.hi - r.lo) / 30.0) AS bin_low,
       r.lo + grid.bin * ((r.hi - r.lo) / 30.0) AS bin_high, coalesce(c.n, 0)::BIGINT AS rows
FROM grid CROSS JOIN r LEFT JOIN c ON grid.status_group = c.status_group AND grid.bin = c.bin
"""


def nonzero_values_histogram(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    """50-bin histograms of six skewed columns over their non-zero values."""
    cells = _cells(attached(spark, base), DISTRIBUTION_COLUMNS)
    cells = cells.where(F.col("value").isNotNull() & (F.col("value") != 0))
    return D.histogram_per_column(cells, bins)


def _nonzero_hist_sql() -> str:
    unions = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS col, {c}::DOUBLE AS x FROM j WHERE {c} IS NOT NULL AND {c} <> 0"
        for c in DISTRIBUTION_COLUMNS)
    return f"""
WITH j AS ({_ATTACHED}), u AS ({unions}),
r AS (SELECT col, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM u GROUP BY col),
c AS (SELECT u.col, least(floor((x - r.lo) * 50.0 / (r.hi - r.lo)) + 1, 50) AS bin, count(*) AS n
      FROM u JOIN r ON u.col = r.col GROUP BY ALL),
grid AS (SELECT r.*, g.bin FROM r, (SELECT unnest(range(1, 51)) AS bin) g)
SELECT grid.col AS "column", grid.bin::BIGINT AS bin, lo + (grid.bin - 1) * ((hi - lo) / 50.0) AS bin_low,
       lo + grid.bin * ((hi - lo) / 50.0) AS bin_high, coalesce(c.n, 0)::BIGINT AS rows
FROM grid LEFT JOIN c ON grid.col = c.col AND grid.bin = c.bin
"""


NONZERO_VALUES_HISTOGRAM_SQL = _nonzero_hist_sql()


def _box_sql(source: str, keys: str = "") -> str:
    """Box statistics of ``x`` in ``source``, grouped by ``keys``."""
    k = f"{keys}, " if keys else ""
    join = " AND ".join(f"s.{c.strip()} = q.{c.strip()}" for c in keys.split(",")) if keys else "TRUE"
    return f"""
WITH s AS ({source}),
q AS (SELECT {k}count(x) AS n, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS p75 FROM s WHERE x IS NOT NULL {'GROUP BY ' + keys if keys else ''}),
f AS (SELECT *, p25 - 1.5 * (p75 - p25) AS fence_low, p75 + 1.5 * (p75 - p25) AS fence_high FROM q),
t AS (SELECT {''.join(f'f.{c.strip()}, ' for c in keys.split(',')) if keys else ''}
             min(x) FILTER (WHERE x >= fence_low AND x <= fence_high) AS whisker_low,
             max(x) FILTER (WHERE x >= fence_low AND x <= fence_high) AS whisker_high,
             count(*) FILTER (WHERE x < fence_low OR x > fence_high) AS outliers
      FROM s JOIN f ON {join.replace('q.', 'f.')} WHERE x IS NOT NULL
      {'GROUP BY ' + ', '.join('f.' + c.strip() for c in keys.split(',')) if keys else ''})
SELECT {''.join(f'f.{c.strip()}, ' for c in keys.split(',')) if keys else ''}
       f.p25, f.median, f.p75, f.fence_low, f.fence_high, t.whisker_low, t.whisker_high,
       coalesce(t.outliers, 0)::BIGINT AS outliers, f.n::BIGINT AS n
FROM f {'LEFT JOIN t ON ' + ' AND '.join(f'f.{c.strip()} = t.{c.strip()}' for c in keys.split(',')) if keys else ', t'}
"""


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of every numeric column of the labelled table."""
    return D.with_empty(D.box_stats(_cells(labelled(spark, base), _NUMERIC), ["column"]), _NUMERIC)


BOX_STATS_SQL = 'SELECT col AS "column", * EXCLUDE (col) FROM (' + _box_sql("\nUNION ALL\n".join(
    f"SELECT '{c}' AS col, {c}::DOUBLE AS x FROM ({_LABELLED})" for c in _NUMERIC), "col") + ")"


def box_stats_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of six columns per status, zeros removed; every
    (column, status) pair appears, empty ones with n 0."""
    df = attached(spark, base).where(F.col("status_group").isin(*CLASSES))
    cells = _cells(df, DISTRIBUTION_COLUMNS, ["status_group"])
    cells = cells.where(F.col("value").isNotNull() & (F.col("value") != 0))
    stats = D.box_stats(cells, ["column", "status_group"])
    grid = spark.createDataFrame([(c, s) for c in DISTRIBUTION_COLUMNS for s in CLASSES],
                                 "column string, status_group string")
    out = grid.join(stats, ["column", "status_group"], "left")
    return out.select("column", "status_group", "p25", "median", "p75", "fence_low",
                      "fence_high", "whisker_low", "whisker_high",
                      F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _box_by_status_sql() -> str:
    src = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS col, status_group AS st, {c}::DOUBLE AS x FROM ({_ATTACHED}) "
        f"WHERE status_group IN ('functional', 'functional needs repair', 'non functional') "
        f"AND {c} IS NOT NULL AND {c} <> 0" for c in DISTRIBUTION_COLUMNS)
    inner = _box_sql(src, "col, st")
    grid = " UNION ALL ".join(f"SELECT '{c}' AS col, '{s}' AS st" for c in DISTRIBUTION_COLUMNS
                              for s in CLASSES)
    return f"""
WITH b AS ({inner}), g AS ({grid})
SELECT g.col AS "column", g.st AS status_group, b.p25, b.median, b.p75, b.fence_low, b.fence_high,
       b.whisker_low, b.whisker_high, coalesce(b.outliers, 0)::BIGINT AS outliers,
       coalesce(b.n, 0)::BIGINT AS n
FROM g LEFT JOIN b ON g.col = b.col AND g.st = b.st
"""


BOX_STATS_BY_STATUS_SQL = _box_by_status_sql()


def outlier_rows(spark: SparkSession, base: str) -> DataFrame:
    """Labelled rows whose static head lies outside the box-plot fences."""
    df = labelled(spark, base).select("id", "amount_tsh", "status_group")
    return D.outlier_rows(df, "amount_tsh")


OUTLIER_ROWS_SQL = f"""
WITH j AS ({_LABELLED}),
q AS (SELECT quantile_cont(amount_tsh, 0.25) AS a, quantile_cont(amount_tsh, 0.75) AS b FROM j),
f AS (SELECT a - 1.5 * (b - a) AS fence_low, b + 1.5 * (b - a) AS fence_high FROM q)
SELECT id, amount_tsh, status_group, fence_low, fence_high FROM j, f
WHERE amount_tsh < fence_low OR amount_tsh > fence_high
"""


def density_grid(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Counts on a 20 x 20 grid of population by static head, per status,
    after the type-based fill."""
    df = filled(labelled(spark, base).select("population", "amount_tsh", "status_group"))
    return D.density_grid(df, "population", "amount_tsh", ["status_group"], bins) \
        .select("status_group", "x_bin", "y_bin", "rows")


DENSITY_GRID_SQL = f"""
WITH j AS (SELECT coalesce(status_group, 'missing') AS s, coalesce(population, 0)::DOUBLE AS x,
                  coalesce(amount_tsh, 0)::DOUBLE AS y FROM ({_LABELLED})),
r0 AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM j),
r AS (SELECT CASE WHEN xl = xh THEN xl - 0.5 ELSE xl END AS xl, CASE WHEN xl = xh THEN xh + 0.5 ELSE xh END AS xh,
             CASE WHEN yl = yh THEN yl - 0.5 ELSE yl END AS yl, CASE WHEN yl = yh THEN yh + 0.5 ELSE yh END AS yh
      FROM r0)
SELECT s AS status_group, least(floor((x - xl) * 20.0 / (xh - xl)) + 1, 20)::BIGINT AS x_bin,
       least(floor((y - yl) * 20.0 / (yh - yl)) + 1, 20)::BIGINT AS y_bin, count(*)::BIGINT AS rows
FROM j, r GROUP BY ALL
"""


def log_amount_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of log(1 + static head), nulls filled with 0."""
    df = labelled(spark, base).select(
        log_scale(F.coalesce("amount_tsh", F.lit(0.0))).alias("value"))
    return D.box_stats(df)


LOG_AMOUNT_BOX_STATS_SQL = _box_sql(
    f"SELECT CASE WHEN coalesce(amount_tsh, 0) > -1 THEN ln(1 + coalesce(amount_tsh, 0)) END AS x "
    f"FROM ({_LABELLED})")
