"""Tables that streaming micro-batches write exactly once.

``BatchLog`` appends one folder per micro-batch; rewriting a batch replaces
its folder, so a replayed batch leaves no copy. ``SnapshotTable`` keeps
versions of a keyed table: batch ``n`` reads the newest committed version,
merges its updates and commits version ``n``; a version that was already
committed is never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers ``n`` of sub-folders ``<prefix>=n`` that hold ``_SUCCESS``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "="):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


class BatchLog:
    """Append-only table written one folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:012d}")

    def batches(self) -> list[int]:
        return _committed(self.spark, self.path, "batch")

    def read(self, schema=None) -> DataFrame:
        """Every committed batch (the batch number is dropped)."""
        paths = [f"{self.path}/batch={b:012d}" for b in self.batches()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.option("basePath", self.path).parquet(*paths).drop("batch")


class SnapshotTable:
    """A keyed table kept as committed versions, one per merging batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def versions(self) -> list[int]:
        return _committed(self.spark, self.path, "v")

    def read(self, schema=None, before: int | None = None) -> DataFrame | None:
        """The newest committed version (older than ``before`` if given)."""
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.path}/v={vs[-1]:012d}")

    def commit(self, batch_id: int, merge) -> None:
        """Write version ``batch_id`` = ``merge(previous)`` unless that
        version is already committed (a replayed batch)."""
        if batch_id in self.versions():
            return
        prev = self.read(before=batch_id)
        merge(prev).write.mode("overwrite").parquet(f"{self.path}/v={batch_id:012d}")
