"""The five audit columns that tell downstream jobs when, by whom and from where a row was loaded."""

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import ColumnNameCollision
from tidemark.functions.times import time_literal, utc_now

log = logging.getLogger(__name__)

# Audit column names, in the order they are appended to every loaded table.
CREATED_DATE = "etl_created_date"
LAST_UPDATE_DATE = "etl_last_update_date"
CREATED_BY = "created_by"
TO_PROCESS = "to_process"
SOURCE_SYSTEM = "edw_external_source_system"
AUDIT_COLUMNS = (CREATED_DATE, LAST_UPDATE_DATE, CREATED_BY, TO_PROCESS, SOURCE_SYSTEM)

# Columns added to replicas that use soft deletes.
IS_DELETED = "is_deleted"
DELETED_AT = "deleted_at"

DEFAULT_SOURCE_SYSTEM = "source_db"


@dataclass(frozen=True)
class Audit:
    """Audit values for one run. The run time is fixed up front so that all tables and retries share it."""

    run_time: datetime = field(default_factory=utc_now)
    source_system: str = DEFAULT_SOURCE_SYSTEM
    created_by: str = "ETL_PROCESS"


def with_audit_columns(df: DataFrame, audit: Audit) -> DataFrame:
    """Append the audit columns, replacing source columns with the same name (case-insensitive)."""
    colliding_columns = [
        column for column in df.columns if column.lower() in AUDIT_COLUMNS
    ]
    if colliding_columns:
        log.warning(
            "source columns %s are replaced by audit columns", colliding_columns
        )
    run_time = time_literal(audit.run_time)
    return df.drop(*colliding_columns).withColumns(
        {
            CREATED_DATE: run_time,
            LAST_UPDATE_DATE: run_time,
            CREATED_BY: F.lit(audit.created_by),
            TO_PROCESS: F.lit(True),
            SOURCE_SYSTEM: F.lit(audit.source_system),
        }
    )


def with_soft_delete_columns(df: DataFrame) -> DataFrame:
    """Append ``is_deleted`` (false) and ``deleted_at`` (null), marking every row as active."""
    colliding_columns = [
        column for column in df.columns if column.lower() in (IS_DELETED, DELETED_AT)
    ]
    if colliding_columns:
        raise ColumnNameCollision(
            f"source columns {colliding_columns} clash with the delete marks"
        )
    return df.withColumns({IS_DELETED: F.lit(False), DELETED_AT: time_literal(None)})
