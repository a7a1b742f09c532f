"""Extract raw source rows and normalize them for the lake and the warehouse."""

import logging
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import MissingChangeColumn
from tidemark.functions.names import clean_name, with_clean_names
from tidemark.runtime.folders import Folder, OwnedFolder, escape_glob
from tidemark.runtime.retry import RetryPolicy
from tidemark.sources.base import (
    Scan,
    Selection,
    Source,
    SourceTable,
    resolve_change_column,
    open_table,
)
from tidemark.spec import TableSpec

log = logging.getLogger(__name__)

# Source types (matched exactly) whose values are not extracted, and the type of the nulls that replace them.
UNREADABLE_TYPES = ("money", "sql_variant")
NULLED_TYPE = "varchar(50)"


def get_nulled_columns(
    column_types: Mapping[str, str], readable: Collection[str] = ()
) -> list[str]:
    """Return the columns with unreadable types, except those whose cleaned name is in ``readable``."""
    unreadable = [
        name
        for name, data_type in column_types.items()
        if data_type in UNREADABLE_TYPES
    ]
    return [name for name in unreadable if clean_name(name) not in readable]


def normalize_columns(
    df: DataFrame, column_types: Mapping[str, str], readable: Collection[str] = ()
) -> DataFrame:
    """Clean the column names and replace the columns from ``get_nulled_columns`` with null strings."""
    nulled_columns = [
        name
        for name in get_nulled_columns(column_types, readable)
        if name in df.columns
    ]
    df = with_clean_names(df)
    if not nulled_columns:
        return df
    log.warning(
        "columns %s have a type that cannot be read and arrive as null", nulled_columns
    )
    return df.withColumns(
        dict.fromkeys(map(clean_name, nulled_columns), F.expr("CAST(NULL AS STRING)"))
    )


def extract(
    source: Source, spec: TableSpec, since: datetime | None = None
) -> DataFrame:
    """Return a table's normalized rows, limited to those changed after ``since`` if given."""
    table = open_table(source, spec)
    return normalize_columns(
        _scan(table, spec, since).rows, table.column_types, spec.readable_columns
    )


def extract_to_files(
    source: Source,
    spec: TableSpec,
    folder: str,
    since: datetime | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Stage an ``extract`` in a new subfolder of ``folder``, validate its count against the source, and return it."""

    def stage_extract() -> DataFrame:
        table = open_table(source, spec)
        scan = _scan(table, spec, since)
        df = normalize_columns(scan.rows, table.column_types, spec.readable_columns)
        staging_folder = OwnedFolder(Folder(df.sparkSession, folder), "extract")
        try:
            df.write.parquet(staging_folder.path, mode="append")
            staged_df = df.sparkSession.read.schema(df.schema).parquet(
                escape_glob(staging_folder.path)
            )
            scan.check_count(
                staged_df.toDF(*scan.rows.columns).filter(scan.settled_sql).count()
            )
        except Exception:
            staging_folder.remove()
            raise
        return staged_df

    return retry.call(f"reading {spec.name}", stage_extract)


def _scan(table: SourceTable, spec: TableSpec, since: datetime | None) -> Scan:
    change_column = resolve_change_column(table.column_types, spec)
    if since and change_column is None:
        raise MissingChangeColumn(
            f"{spec.name} has no change column to compare with {since}"
        )
    return table.scan(Selection(change_column, since))
