"""Source interfaces used by a sync, and a DataFrame-backed implementation."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import CountMismatch, MissingChangeColumn, NoSuchTable
from tidemark.functions.names import find_column, quoted
from tidemark.functions.times import Period, time_literal
from tidemark.spec import DEFAULT_CHANGE_COLUMN, TableSpec


@dataclass(frozen=True)
class Selection:
    """Row filters for a source read. The defaults select the whole table.

    Attributes:
        stamp: The table's change timestamp column. Without one, ``since`` and ``until`` are ignored.
        since: Exclusive lower bound on the change timestamp. Excludes rows with a null timestamp.
        until: Inclusive upper bound on the change timestamp. Keeps rows with a null timestamp.
        period: A time range filter on another time column.
        proves_absence: Whether rows missing from the read will be deleted, so it must be verified as complete.
    """

    stamp: str | None = None
    since: datetime | None = None
    until: datetime | None = None
    period: Period | None = None
    proves_absence: bool = False


@dataclass(frozen=True)
class Scan:
    """A lazy read of a source table.

    Attributes:
        rows: The rows with their raw column names.
        safe_watermark: The maximum change timestamp when the read began, or None if there was none. Partitions of a
            live table are read at different times, so a later timestamp in one guarantees nothing about the others.
        check_count: Called with the number of settled rows read; raises if it does not match the source.
        settled_sql: Spark SQL predicate for settled rows: those unchanged since the read began, which must all be read.
    """

    rows: DataFrame
    safe_watermark: datetime | None = datetime.max
    check_count: Callable[[int], None] = lambda row_count: None
    settled_sql: str = "true"


def require_complete(
    table: str, selection: Selection, rows_read: int, before: int, after: int
) -> None:
    """Raise ``CountMismatch`` unless the settled row count is between the source's counts before and after the read.

    A row committed during the read may or may not be included. That could mask a missing row, so a read used for
    delete detection must contain at least as many rows as the source has afterwards.
    """
    min_rows = after if selection.proves_absence else min(before, after)
    if not min_rows <= rows_read <= max(before, after):
        raise CountMismatch(
            f"{rows_read} rows of {table} arrived, and it had {before} before and {after} after the read"
        )


class SourceTable(Protocol):
    column_types: Mapping[str, str]
    """The native source type of each column, keyed by raw name and in table order."""

    def scan(self, selection: Selection) -> Scan: ...


class Source(Protocol):
    def table_names(self) -> list[str]:
        """List all tables and views that a run should consider."""

    def open(self, spec: TableSpec) -> SourceTable | None:
        """Return the table in its current state, or None if there is nothing to read."""


def open_table(source: Source, spec: TableSpec) -> SourceTable:
    """Open a source table, raising ``NoSuchTable`` if it is missing."""
    table = source.open(spec)
    if table is None:
        raise NoSuchTable(f"the source has no table {spec.name}")
    return table


def resolve_change_column(columns: Iterable[str], spec: TableSpec) -> str | None:
    """Return the raw name of the table's change column, if any. Raise if the spec requires one and it is missing."""
    change_column = find_column(columns, spec.change_column or DEFAULT_CHANGE_COLUMN)
    if change_column is None and (spec.change_column or spec.keep_source_stamp):
        raise MissingChangeColumn(
            f"{spec.name} has no column {spec.change_column or DEFAULT_CHANGE_COLUMN}"
        )
    return change_column


class FrameTable:
    """A source table backed by a DataFrame. ``source_types`` supplies the original column types where needed."""

    def __init__(self, rows: DataFrame, source_types: Mapping[str, str]):
        self._rows = rows
        self.column_types = {
            name: source_types.get(name, data_type) for name, data_type in rows.dtypes
        }

    def scan(self, selection: Selection) -> Scan:
        df = self._candidates(selection)
        if selection.period:
            df = df.filter(selection.period.condition(df))
        if selection.stamp:
            change_col = F.col(quoted(selection.stamp))
            data_type = df.schema[selection.stamp].dataType
            if selection.since:
                df = df.filter(change_col > time_literal(selection.since, data_type))
            if selection.until:
                df = df.filter(
                    change_col.isNull()
                    | (change_col <= time_literal(selection.until, data_type))
                )
        return Scan(df)

    def _candidates(self, selection: Selection) -> DataFrame:
        """Return a superset of the selected rows."""
        return self._rows


class FrameSource:
    """A source backed by named DataFrames, each wrapped in a ``table_type``."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        source_types: Mapping[str, str] | None = None,
        table_type: type[FrameTable] = FrameTable,
    ):
        self._tables = tables
        self._table_type = table_type
        self._source_types = source_types or {}

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def open(self, spec: TableSpec) -> FrameTable | None:
        return (
            self._table_type(self._tables[spec.name], self._source_types)
            if spec.name in self._tables
            else None
        )
