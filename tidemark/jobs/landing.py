"""Read a source table exactly once and land it as files for all downstream steps.

A lazy DataFrame over a live table can return different rows on each evaluation. Materializing it ensures
that the lake, warehouse, row counts and watermark all reflect the same extract.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.errors import BadSettings
from tidemark.functions.audit import Audit, with_audit_columns, with_soft_delete_columns
from tidemark.functions.names import clean_name
from tidemark.functions.row_keys import get_content_columns, with_row_key
from tidemark.functions.times import parse_time, to_ntz_sql
from tidemark.sinks.parquet_writes import WriteResult
from tidemark.sources.base import Scan, resolve_change_column
from tidemark.sources.extract import normalize_columns
from tidemark.spec import SOURCE_TIMESTAMP_COLUMN, TableSpec


@dataclass(frozen=True)
class LandedExtract:
    """A materialized extract, with its source row count and safe watermark."""

    written: WriteResult
    rows_read: int
    watermark: datetime | None


def prepare_source_rows(
    df: DataFrame, spec: TableSpec, column_types: Mapping[str, str], audit: Audit
) -> DataFrame:
    """Normalize raw source rows for storage, prepending the row key (if configured) and appending the audit columns."""
    change_column = resolve_change_column(df.columns, spec)
    df = normalize_columns(df, column_types, spec.readable_columns)
    if spec.key_column:
        df = with_row_key(
            df,
            spec.key_column,
            exclude=spec.unhashed_columns,
            null_safe=spec.null_safe_key,
        )
    if missing_keys := [
        key for key in spec.business_keys if key not in get_content_columns(df)
    ]:
        raise BadSettings(
            f"{spec.name}: the business keys {missing_keys} are not among {get_content_columns(df)}"
        )
    if spec.keep_source_stamp:
        df = df.withColumn(SOURCE_TIMESTAMP_COLUMN, F.col(clean_name(change_column)))
    if spec.soft_deletes:
        df = with_soft_delete_columns(df)
    return with_audit_columns(df, audit)


def max_change_timestamp_sql(df: DataFrame, spec: TableSpec) -> str:
    """Return SQL for the maximum change timestamp of raw source rows, as a string (null without a change column)."""
    change_column = resolve_change_column(df.columns, spec)
    return f"CAST(max({to_ntz_sql(df.schema[change_column]) if change_column else 'NULL'}) AS STRING)"


def compute_safe_watermark(scan: Scan, max_change_ts: str | None) -> datetime | None:
    """Return the maximum change timestamp read, capped at the point up to which the scan is known to be complete."""
    if max_change_ts is None or scan.safe_watermark is None:
        return None
    return min(parse_time(max_change_ts), scan.safe_watermark)


def land_extract(
    scan: Scan,
    spec: TableSpec,
    column_types: Mapping[str, str],
    audit: Audit,
    write: Callable[[DataFrame], WriteResult],
) -> LandedExtract:
    """Prepare and write the scanned rows, observing counts and the max timestamp without a second pass or shuffle."""
    observation = Observation()
    metric_exprs = (
        F.expr("count(*) AS rows_read"),
        F.expr(f"count(if({scan.settled_sql}, 1, NULL)) AS settled_rows"),
        F.expr(f"{max_change_timestamp_sql(scan.rows, spec)} AS newest_stamp"),
    )
    write_result = write(
        prepare_source_rows(
            scan.rows.observe(observation, *metric_exprs), spec, column_types, audit
        )
    )
    metrics = observation.get
    scan.check_count(metrics["settled_rows"])
    return LandedExtract(
        write_result,
        metrics["rows_read"],
        compute_safe_watermark(scan, metrics["newest_stamp"]),
    )
