"""A source backed by a folder of raw extracts, one ``<table>.parquet`` per table."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tidemark.functions.names import quoted
from tidemark.functions.times import Period
from tidemark.runtime.folders import Folder, escape_glob
from tidemark.sources.base import FrameTable, Selection
from tidemark.sources.catalog import Catalog
from tidemark.spec import TableSpec

SUFFIX = ".parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a folder of extracts."""
    return spark.read.parquet(escape_glob(f"{folder}/{name}{SUFFIX}"))


class ParquetTable(FrameTable):
    """A table read directly from Parquet files, with file pruning for time filters.

    Spark does no data skipping on TIMESTAMP_NTZ columns, so the column is scanned once to collect per-file min/max
    statistics, which are cached for all reads of this instance.
    """

    def __init__(self, rows: DataFrame, source_types: Mapping[str, str]):
        super().__init__(rows, source_types)
        self._ranges: dict[str, list[Row]] = {}

    def _candidates(self, selection: Selection) -> DataFrame:
        df, period = self._rows, selection.period
        if selection.stamp and selection.since:
            period = Period(selection.stamp, selection.since)
        if (
            not period
            or df.schema[period.column].dataType != TimestampNTZType()
            or len(df.inputFiles()) < 2
        ):
            return df
        file_paths = [
            stats.path
            for stats in self._file_ranges(period.column)
            if _may_overlap_period(stats, period)
        ]
        return df.filter(F.col("_metadata.file_path").isin(file_paths))

    def _file_ranges(self, column: str) -> list[Row]:
        """Collect per-file column statistics. One row per file is no more than Spark itself holds to plan the scan."""
        if column not in self._ranges:
            ts = F.col(quoted(column))
            aggs = (
                F.min(ts).alias("first"),
                F.max(ts).alias("last"),
                F.bool_or(ts.isNull()).alias("has_null"),
            )
            self._ranges[column] = (
                self._rows.groupBy(F.col("_metadata.file_path").alias("path"))
                .agg(*aggs)
                .collect()
            )
        return self._ranges[column]


def _may_overlap_period(stats: Row, period: Period) -> bool:
    if period.is_unknown or stats.first is None:
        return period.is_unknown and stats.has_null
    return stats.last >= (period.start or datetime.min) and (
        period.end is None or stats.first < period.end
    )


class ParquetSource:
    """A source over the extracts in a folder at construction time, optionally limited to those in ``extracts``.

    If given, the source database's catalog determines which tables to sync and which columns are unreadable.
    A table that is in the catalog but has no extract is treated as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog | None = None,
        extracts: Collection[str] | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._catalog = catalog
        available_tables = [
            name.removesuffix(SUFFIX)
            for name in Folder(spark, folder).names(f"*{SUFFIX}")
        ]
        self._extracts = [
            name for name in available_tables if extracts is None or name in extracts
        ]
        self._unreadable: Mapping[str, Mapping[str, str]] = (
            catalog.unreadable_columns() if catalog else {}
        )

    def table_names(self) -> list[str]:
        return self._catalog.table_names() if self._catalog else self._extracts

    def open(self, spec: TableSpec) -> ParquetTable | None:
        if spec.name not in self._extracts:
            return None
        return ParquetTable(
            read_table(self._spark, self._folder, spec.name),
            self._unreadable.get(spec.name, {}),
        )
