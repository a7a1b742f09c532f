"""The warehouse sink, which holds the replica of each configured table that analysts query."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import validate_row_count, validate_delete_ratio
from tidemark.functions.names import all_not_null
from tidemark.operators.changes import count_churn
from tidemark.operators.key_set import KeySet
from tidemark.runtime.folders import Folder, encode_folder_name
from tidemark.sinks import lake_edits
from tidemark.sinks.lake import LakeTable
from tidemark.sinks.versions import Operation


@dataclass(frozen=True)
class Load:
    """A batch of rows to load into the warehouse.

    Attributes:
        rows: A deterministic DataFrame that returns the same rows on every evaluation.
        keys: The merge key columns.
        row_count: The expected row count.
        row_key: The row key column, used later for parallel reads of the table.
        keep_other_columns: Whether a merge preserves columns found only in the database table instead of failing.
        max_delete_share: A mirror is rejected if it would delete more than this fraction of the table.
    """

    rows: DataFrame
    keys: Sequence[str]
    row_count: int
    row_key: str | None = None
    keep_other_columns: bool = False
    max_delete_share: float = 1.0


@dataclass(frozen=True)
class LoadCounts:
    """Counts of the rows affected by a load, and the table's resulting row count."""

    inserted: int
    updated: int
    deleted: int
    rows: int


class Warehouse(Protocol):
    """Interface for warehouse sinks. Every write is atomic and idempotent."""

    def exists(self, table: str) -> bool: ...

    def count(self, table: str) -> int: ...

    def read(self, table: str, row_key: str | None = None) -> DataFrame:
        """Read the table. Passing its row key column allows a parallel read."""

    def overwrite(self, table: str, load: Load) -> LoadCounts:
        """Replace the table's rows and schema."""

    def mirror(self, table: str, load: Load) -> LoadCounts:
        """Upsert a full extract and delete all other rows, preserving the table and its indexes and grants."""

    def patch(
        self, table: str, upserted: Load, deleted: Load | None = None
    ) -> LoadCounts:
        """Upsert rows with unique keys into an existing table, and delete the rows with the ``deleted`` keys."""


class ParquetWarehouse:
    """A warehouse backed by a second set of lake tables, for teams that query with Spark and have no database."""

    def __init__(self, spark: SparkSession, folder: str):
        self._root = Folder(spark, folder)

    def exists(self, table: str) -> bool:
        return self._table(table).exists()

    def count(self, table: str) -> int:
        return self._table(table).version().rows

    def read(self, table: str, row_key: str | None = None) -> DataFrame:
        return self._table(table).read()

    def overwrite(self, table: str, load: Load) -> LoadCounts:
        with self._table(table).draft() as txn:
            write_result = txn.write(load.rows)
            validate_row_count(
                f"warehouse table {table}", write_result.rows, load.row_count
            )
            row_count = txn.publish(Operation.LOAD, write_result).rows
            return LoadCounts(row_count, 0, txn.base.rows if txn.base else 0, row_count)

    def mirror(self, table: str, load: Load) -> LoadCounts:
        if not self.exists(table):
            return self.overwrite(table, load)
        churn = count_churn(
            self.read(table), load.rows.filter(all_not_null(load.keys)), load.keys
        )
        validate_delete_ratio(
            table, churn.deleted, churn.target_rows, load.max_delete_share
        )
        row_count = self.overwrite(table, load).rows
        return LoadCounts(
            row_count - churn.matched,
            churn.matched,
            churn.target_rows - churn.matched,
            row_count,
        )

    def patch(
        self, table: str, upserted: Load, deleted: Load | None = None
    ) -> LoadCounts:
        with self._table(table).draft() as txn:
            target_df = txn.stored()
            deletes_df = (
                deleted.rows
                if deleted
                else upserted.rows.select(*upserted.keys).limit(0)
            )
            delete_count = (
                KeySet(deletes_df, upserted.keys).matching(target_df).count()
                if deleted
                else 0
            )
            row_count = lake_edits.apply_patch(
                txn, upserted.rows, deletes_df, Operation.UPSERT
            ).rows
            net_inserted = row_count - txn.base.rows + delete_count
        # Existing duplicates of an upserted key collapse into one row, so the table can also shrink.
        inserted = max(net_inserted, 0)
        return LoadCounts(
            inserted,
            upserted.row_count - inserted,
            delete_count + inserted - net_inserted,
            row_count,
        )

    def _table(self, name: str) -> LakeTable:
        return LakeTable(self._root.child(encode_folder_name(name)))
