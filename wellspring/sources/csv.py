"""Reading register CSV files.

Cells are read as text with doubled-quote escaping, the missing-value
tokens become null ('none' stays text), and columns are then typed: to a given
schema with the same rules as a raw delivery, or to what all their cells fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.schema import sql_type
from wellspring.sources.intake import DOUBLE_TEXT, null_tokens, typed

# Booleans in lower, upper or title case.
BOOLEAN_TEXT = ("true", "false", "TRUE", "FALSE", "True", "False")
# Whole numbers, without the fraction that a delivery may give them.
WHOLE_TEXT = r"^[+-]?[0-9]+\z"


def _fits(cell: Column) -> dict[str, Column]:
    """Whether a cell fits each type, from the narrowest on; null for a missing cell."""
    return {"bigint": F.when(cell.isNotNull(), cell.rlike(WHOLE_TEXT) & cell.try_cast("bigint").isNotNull()),
            "double": cell.rlike(DOUBLE_TEXT), "boolean": cell.isin(*BOOLEAN_TEXT)}


def infer_types(cells: DataFrame) -> dict[str, str]:
    """The narrowest type that all non-null cells of each text column fit: ``bigint``,
    ``double``, ``boolean`` or else ``string``, which empty columns get too.

    All columns are settled by one aggregate, whose parts Spark merges, so no cell is
    left out and the table is read once."""
    if not cells.columns:
        return {}
    found = cells.agg(*[F.struct(*[F.bool_and(fits).alias(name) for name, fits in _fits(F.col(f"`{c}`")).items()]).alias(f"c{i}")
                        for i, c in enumerate(cells.columns)]).first()
    return {c: next((name for name, fits in found[i].asDict().items() if fits), "string") for i, c in enumerate(cells.columns)}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header; quoted cells may hold commas, quotes and line
    breaks. With ``schema`` every named column is typed, and cells that don't fit become
    null. Without it types are inferred from all cells, and none is lost."""
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
                .option("inferSchema", False).csv(path))
    if schema is None:
        cells = raw.select([null_tokens(F.col(f"`{c}`")).alias(c) for c in raw.columns])
        return cells.select([F.col(f"`{c}`").cast(kind).alias(c) for c, kind in infer_types(cells).items()])
    return raw.select([typed(F.col(f"`{f.name}`"), sql_type(f.dataType)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header, as ``read_csv`` reads them: quotes where
    needed, nulls as empty cells, spaces kept."""
    df.write.csv(path, header=True, escape='"', nullValue="", emptyValue='""',
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
