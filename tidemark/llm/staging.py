"""Staging tables on the cluster's shared storage, and helpers for joining them.

A materialized table survives executor loss. It also has no partitioning, so Spark can split skewed join keys across
many tasks, which it cannot do for a join that directly follows an aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.runtime.folders import OwnedFolder, escape_glob, create_scratch_folder
from tidemark.runtime.tuning import BROADCAST_BYTES

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-row overhead of a broadcast hash table, excluding the key itself.
BYTES_PER_LOOKUP_ROW = 96

# Above this limit, shuffle metadata outgrows the data, so each task processes more data instead.
MAX_TASKS = 200_000


def estimate_task_count(size: float, size_per_task: int, min_tasks: int) -> int:
    """Estimate the task count for a shuffle whose partitions Spark cannot resize automatically."""
    return max(min(ceil(size / size_per_task), MAX_TASKS), min_tasks)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the corpus, so the plan is the same at any size.

    Without the hint, Spark decides to broadcast based on compressed size on disk, which can be 1/20 of in-memory size.
    """
    return left.join(right.hint("merge"), on, how)


def with_join_hint(rows: DataFrame, key: str) -> DataFrame:
    """Add a broadcast hint if the table's measured size is small enough, otherwise a sort-merge hint.

    Assumes the table has only a key and a few numeric columns.
    """
    (num_bytes,) = rows.agg(
        F.sum(F.octet_length(F.col(key).cast("string")) + BYTES_PER_LOOKUP_ROW)
    ).first()
    return rows.hint(
        "broadcast"
        if (num_bytes or 0) <= BROADCAST_BYTES.of(rows.sparkSession)
        else "merge"
    )


class Staging:
    """Manage the staging tables of one operator call. Temporary tables are deleted when the ``with`` block exits."""

    def __init__(self, label: str):
        self._label = label
        self._working: list[OwnedFolder] = []

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *exc_info) -> None:
        while self._working:
            self._working.pop().remove()

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize rows as a temporary table that is valid only inside the ``with`` block."""
        self._working.append(create_scratch_folder(rows.sparkSession, self._label))
        return _write(rows, self._working[-1])

    def only_table(self, rows: DataFrame) -> DataFrame:
        """Materialize rows as a temporary table, then delete all earlier temporary tables."""
        latest = self.table(rows)
        while len(self._working) > 1:
            self._working.pop(0).remove()
        return latest

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize rows that back the operator's lazy result. They are retained until the application ends."""
        return _write(rows, create_scratch_folder(rows.sparkSession, self._label))

    def bucketed_result(
        self, parts: Sequence[DataFrame], keys: Sequence[str], num_buckets: int
    ) -> DataFrame:
        """Like ``result``, but bucketed so that grouping by ``keys`` avoids a shuffle. Writes parts sequentially."""
        spark = parts[0].sparkSession
        folder = create_scratch_folder(spark, self._label)
        name = folder.name.replace("-", "_")
        # A table uses the same path for writes and reads, so the path cannot be glob-escaped for readers.
        options = {"path": folder.uri, "__globPaths__": "false", "compression": "zstd"}
        try:
            with session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
                for rows in parts:
                    rows.write.bucketBy(num_buckets, *keys).saveAsTable(
                        name, "parquet", "append", **options
                    )
            return spark.table(name)
        finally:
            # Drop only the catalog entry. The files remain, and the DataFrame retains the bucketing metadata.
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def _write(rows: DataFrame, folder: OwnedFolder) -> DataFrame:
    # Clean up shuffle files as soon as the write finishes instead of waiting for garbage collection.
    with session_setting(rows.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(folder.path, mode="append", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder.path))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config for jobs that run inside the ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # If the value was already set, another thread may have set it and is responsible for restoring it.
        if previous_value != value:
            spark.conf.set(name, previous_value)
