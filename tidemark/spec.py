"""Per-table sync configuration and sync modes."""

from dataclasses import dataclass, fields
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, Row

from tidemark.functions.audit import CREATED_DATE, LAST_UPDATE_DATE
from tidemark.operators.merge import MergeRule

# The source's change timestamp. An audit column of the same name replaces it on load.
DEFAULT_CHANGE_COLUMN = LAST_UPDATE_DATE

# Preserves the source's change timestamp for tables that set ``keep_source_stamp``.
SOURCE_TIMESTAMP_COLUMN = "source_updated_at"


class Mode(StrEnum):
    """How much of the source a run reads, and how it writes to the targets."""

    INCREMENTAL = "incremental"
    """Upsert rows changed since the watermark. Falls back to a full read if a table cannot be read incrementally."""

    SNAPSHOT = "snapshot"
    """Read the full table and merge by key, deleting rows that are no longer in the source."""

    HISTORICAL = "historical"
    """Read the full table and overwrite the targets' data and schema."""


@dataclass(frozen=True)
class TableSpec:
    """Configuration for one source table. If only the name is set, every run copies the full table to the lake.

    Attributes:
        name: The source table name, also used as its directory name in the lake.
        key_column: Name of the row key column. If unset, no row key is added.
        target_table: The warehouse table. If unset, the table is written to the lake only.
        is_excluded: Never extract the table.
        is_required: Report before each run whether the table exists in the source.
        business_keys: Merge keys, given as normalized column names. Defaults to the row key,
            in which case a changed row is treated as a new row.
        change_column: The column that incremental reads compare with the watermark; it must exist in the table.
            Defaults to ``etl_last_update_date`` if present.
        overlap: Lookback window before the watermark that is re-read to catch rows that became visible late.
        is_feed: The source holds changes or log rows, never the full table, so missing rows are not deleted.
        keep_source_stamp: Store the source's change timestamp as ``source_updated_at``.
        version_order: Stored columns that order the versions of a key; the highest is the latest.
        protect_newer: Prevent an upsert from replacing a row with one that ranks lower in ``version_order``.
        keep_created_date: Preserve the existing row's ``etl_created_date`` on upsert.
        soft_deletes: Store ``is_deleted`` and ``deleted_at`` for delete sweeps to set. Full syncs still hard-delete.
        changed_only: A full sync leaves unchanged rows untouched, including their audit columns.
        max_delete_share: Reject a full sync that would delete more than this fraction of the target's rows.
        allow_empty: Allow a full read that returns no rows to empty the target.
        null_safe_key: Use the row key variant that encodes nulls and separators unambiguously.
        unhashed_columns: Metadata columns that are stored but excluded from the row key.
        readable_columns: Columns to extract even though their source type is normally loaded as null.
        split_columns: Integer or temporal columns used to range-partition a database table for parallel reads.
            By default, a large table uses its business keys, or else its first two eligible columns, integers first.
            Full syncs and delete sweeps always prefer the business keys, so that rows cannot move between partitions.
        slices: Maximum number of partitions read in parallel from a database table.
    """

    name: str
    key_column: str | None = None
    target_table: str | None = None
    is_excluded: bool = False
    is_required: bool = False
    business_keys: tuple[str, ...] = ()
    change_column: str | None = None
    overlap: timedelta = timedelta(0)
    is_feed: bool = False
    keep_source_stamp: bool = False
    version_order: tuple[str, ...] = ()
    protect_newer: bool = False
    keep_created_date: bool = False
    soft_deletes: bool = False
    changed_only: bool = False
    max_delete_share: float = 1.0
    allow_empty: bool = False
    null_safe_key: bool = False
    unhashed_columns: tuple[str, ...] = ()
    readable_columns: tuple[str, ...] = ()
    split_columns: tuple[str, ...] = ()
    slices: int = 8

    def __post_init__(self) -> None:
        # The string "false" would be truthy, and a bare column name would be iterated character by character.
        for field in fields(self):
            value = getattr(self, field.name)
            if field.type is bool and not isinstance(value, bool):
                raise ValueError(f"{self.name}: {field.name} must be true or false")
            if field.default == () and isinstance(value, str):
                raise ValueError(f"{self.name}: {field.name} must be a list of columns")
        if not 0 <= self.max_delete_share <= 1:
            raise ValueError(f"{self.name}: max_delete_share must lie between 0 and 1")
        if self.overlap < timedelta(0):
            raise ValueError(f"{self.name}: a negative overlap would skip rows")
        if self.is_feed or self.changed_only:
            self.required_keys()
        if self.protect_newer and not self.version_order:
            raise ValueError(f"{self.name}: protect_newer needs version_order")
        if SOURCE_TIMESTAMP_COLUMN in self.version_order and not self.keep_source_stamp:
            raise ValueError(
                f"{self.name}: ordering by {SOURCE_TIMESTAMP_COLUMN} needs keep_source_stamp"
            )

    @property
    def keys(self) -> tuple[str, ...]:
        """The merge keys; empty for a table that can only be overwritten."""
        return self.business_keys or ((self.key_column,) if self.key_column else ())

    def required_keys(self) -> tuple[str, ...]:
        """Return ``keys``, raising ``ValueError`` if there are none."""
        if not self.keys:
            raise ValueError(
                f"{self.name} needs key_column or business_keys to match rows by"
            )
        return self.keys

    @property
    def merge_rule(self) -> MergeRule:
        preserved_columns = (CREATED_DATE,) if self.keep_created_date else ()
        return MergeRule(
            self.required_keys(),
            self.version_order,
            self.protect_newer,
            self.key_column,
            preserved_columns,
        )


def specs_from_config(config_df: DataFrame) -> list[TableSpec]:
    """Build one spec per row of a config table. The optional ``business_keys`` column is comma-separated."""

    def parse_spec(row: Row) -> TableSpec:
        keys = tuple(
            (row.asDict().get("business_keys") or "").replace(",", " ").split()
        )
        flags = row.is_excluded, row.is_required
        return TableSpec(
            row.table_name,
            row.key_column or None,
            row.target_table,
            *flags,
            business_keys=keys,
        )

    return [parse_spec(row) for row in config_df.collect()]
