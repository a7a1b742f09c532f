"""Per-table and per-run sync reports."""

from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import RunFailed
from tidemark.jobs.read_plan import Action
from tidemark.operators.changes import Churn
from tidemark.runtime.frames import create_small_frame
from tidemark.sinks.warehouse import LoadCounts

REPORT_COLUMNS = {
    "table_name": "string",
    "outcome": "string",
    "action": "string",
    "read_attempts": "int",
    "rows_read": "bigint",
    "lake_version": "int",
    "lake_rows": "bigint",
    "warehouse_rows": "bigint",
    "has_row_key": "boolean",
    "old_watermark": "timestamp_ntz",
    "new_watermark": "timestamp_ntz",
    "error_text": "string",
}


class Outcome(StrEnum):
    """The final status of a table's sync."""

    LOADED = "loaded"
    EMPTY = "empty"
    EXCLUDED = "excluded"
    REFUSED = "refused"
    NAME_CLASH = "name_clash"
    READ_FAILED = "read_failed"
    WRITE_FAILED = "write_failed"


@dataclass
class TableReport:
    """Sync results for one table. A field stays None if the run did not reach the step that sets it."""

    table_name: str
    outcome: Outcome | None = None
    action: Action | None = None
    read_attempts: int = 0
    rows_read: int | None = None
    churn: Churn | None = None
    lake_version: int | None = None
    lake_rows: int | None = None
    warehouse: LoadCounts | None = None
    has_row_key: bool = False
    old_watermark: datetime | None = None
    new_watermark: datetime | None = None
    error_text: str | None = None

    @property
    def warehouse_rows(self) -> int | None:
        return self.warehouse.rows if self.warehouse else None


@dataclass(frozen=True)
class RunReport:
    """Sync results for each discovered table, and whether each required table was found."""

    tables: list[TableReport]
    required_present: dict[str, bool]

    @property
    def failures(self) -> dict[str, str]:
        """Error messages of the failed tables, keyed by table name."""
        return {
            table.table_name: table.error_text
            for table in self.tables
            if table.error_text
        }

    def raise_if_failed(self) -> None:
        if self.failures:
            details = "; ".join(
                f"{name} ({error})" for name, error in self.failures.items()
            )
            raise RunFailed(
                f"{len(self.failures)} of {len(self.tables)} tables failed: {details}"
            )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            [getattr(table, column) for column in REPORT_COLUMNS]
            for table in self.tables
        ]
        return create_small_frame(
            spark,
            rows,
            ", ".join(
                f"{name} {data_type}" for name, data_type in REPORT_COLUMNS.items()
            ),
        )
