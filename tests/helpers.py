"""Helpers for building small DataFrames and inspecting test results."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidemark.runtime.frames import create_small_frame
from tidemark.sinks.lake import LakeTable


def create_df(schema: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from literal rows in the active session."""
    return create_small_frame(SparkSession.active(), rows, schema)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order and counting duplicates."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def assert_rows_equal(df: DataFrame, *expected: Sequence) -> None:
    assert row_multiset(df) == Counter(map(tuple, expected))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [value for (value,) in df.select(column).orderBy(column).collect()]


def day_of_2024(day: float) -> datetime:
    """Return the datetime for the given day of 2024, where day 1 is January 1."""
    return datetime(2024, 1, 1) + timedelta(days=day - 1)


def list_data_folders(table: LakeTable) -> set[str]:
    """Return the names of all of a table's data directories on disk, including unpublished writes."""
    return {path.name for path in Path(table.data.path).glob("*")}


def list_published_folders(table: LakeTable) -> set[str]:
    return {part.folder for version in table.history() for part in version.needed}


def count_rows_on_disk(table: LakeTable) -> int:
    """Count the rows in all of a table's Parquet files, regardless of each file's purpose."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(table.data.path).glob("*/*.parquet")
    )


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute a query and sum a metric over the physical plan nodes whose name starts with ``node_prefix``."""
    plan = df._jdf.queryExecution().executedPlan()
    df.collect()
    total, stack = 0, [plan]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith(node_prefix):
            total += node.metrics().apply(metric).value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total
