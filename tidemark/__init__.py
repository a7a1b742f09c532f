"""Tidemark replicates relational tables to a data lake and a warehouse and keeps them in sync with the source."""

from tidemark.functions.times import Period
from tidemark.jobs.adoption import adopt_table
from tidemark.jobs.backfill import MonthlyBackfill
from tidemark.jobs.maintenance import restore
from tidemark.jobs.preview import preview_all
from tidemark.jobs.read_plan import Action
from tidemark.jobs.repair import (
    recover_columns,
    resync_table,
    sweep_table,
    verify_table,
)
from tidemark.jobs.reports import Outcome, RunReport, TableReport
from tidemark.jobs.table_sync import sync_table
from tidemark.jobs.targets import Targets
from tidemark.runtime.database import BulkConnector, Database
from tidemark.runtime.retry import RetryPolicy
from tidemark.sinks.jdbc import JdbcWarehouse
from tidemark.sinks.lake import Lake
from tidemark.sinks.warehouse import ParquetWarehouse
from tidemark.sources.base import FrameSource
from tidemark.sources.parquet import ParquetSource
from tidemark.spec import Mode, TableSpec

__all__ = [
    "Action",
    "BulkConnector",
    "Database",
    "FrameSource",
    "JdbcWarehouse",
    "Lake",
    "Mode",
    "MonthlyBackfill",
    "Outcome",
    "ParquetSource",
    "ParquetWarehouse",
    "Period",
    "RetryPolicy",
    "RunReport",
    "TableReport",
    "TableSpec",
    "Targets",
    "adopt_table",
    "preview_all",
    "recover_columns",
    "restore",
    "resync_table",
    "sweep_table",
    "sync_table",
    "verify_table",
]
