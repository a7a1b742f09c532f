"""DataFrame helpers, mainly for moving small datasets such as reports and batch numbers between Python and Spark."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_small_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows. Using Arrow avoids Python workers and gives exact size statistics."""
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = zip(*rows, strict=True) if rows else [()] * len(struct)
    return spark.createDataFrame(
        pa.table([pa.array(values) for values in columns], struct.names), struct
    )


def collect_bounded(df: DataFrame) -> list[Row]:
    """Collect a small DataFrame (one row per run, extract or chunk). Raise rather than truncate if it is too large."""
    rows = df.limit(MAX_SMALL_ROWS + 1).collect()
    if len(rows) > MAX_SMALL_ROWS:
        raise ValueError(f"expected at most {MAX_SMALL_ROWS} rows of {df.columns}")
    return rows


def collect_as_frame(df: DataFrame) -> DataFrame:
    """Return the result of ``collect_bounded`` as a DataFrame that is computed once and safe to broadcast."""
    return create_small_frame(
        df.sparkSession, collect_bounded(df), df.schema.toNullable().toDDL()
    )


def collect_sorted_distinct(df: DataFrame, column: str | Column) -> list[Any]:
    """Collect the distinct values of a run, extract or chunk number column, sorted ascending with nulls last."""
    rows = collect_bounded(df.select(column).distinct())
    return sorted(
        (value for (value,) in rows), key=lambda value: (value is None, value)
    )
