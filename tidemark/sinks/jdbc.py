"""JDBC warehouse sink. Executors write to ``<table>_STAGE``, then the target is updated in one transaction."""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import SchemaMismatch, validate_row_count, validate_delete_ratio
from tidemark.functions.names import find_column, quoted
from tidemark.runtime.database import ROW_COUNT_SQL, Database, Transaction
from tidemark.runtime.dialects import quote_identifier, quote_table_name
from tidemark.sinks.warehouse import Load, LoadCounts
from tidemark.sources.slices import build_hash_range_predicates

log = logging.getLogger(__name__)

STAGE_SUFFIX = "_STAGE"
DELETED_KEYS_SUFFIX = "_STAGE_DELETED"

# String keys use a bounded VARCHAR because some databases cannot compare or index unbounded text.
# This is the minimum width; columns are widened to fit longer keys.
MIN_KEY_WIDTH = 255
ROW_KEY_WIDTH = 64


@dataclass(frozen=True)
class _StagingTable:
    """A staging table, its load, and the maximum byte length of each string key column."""

    table: str
    load: Load
    key_widths: Mapping[str, int]

    def require_complete(self, transaction: Transaction) -> None:
        validate_row_count(
            f"stage table {self.table}",
            transaction.count(self.table),
            self.load.row_count,
        )


class JdbcWarehouse:
    """A ``Warehouse`` backed by any database that supports ``MERGE``.

    A task retried after executor loss can insert duplicate rows. The staging table's row count is therefore
    validated in the transaction that uses it, and a mismatch fails the load so that it is retried from scratch.

    With ``unquoted_names``, table and column names follow the database's identifier case folding for both
    lookup and creation, so analysts can query them without quotes.
    """

    def __init__(self, database: Database, unquoted_names: bool = False):
        self.database = database
        self._unquoted_names = unquoted_names

    def exists(self, table: str) -> bool:
        with self.database.transaction() as transaction:
            return transaction.table_exists(self._spelled(table))

    def count(self, table: str) -> int:
        with self.database.transaction() as transaction:
            return transaction.count(self._spelled(table))

    def read(self, table: str, row_key: str | None = None) -> DataFrame:
        table, predicates = self._spelled(table), None
        if row_key:
            with self.database.transaction() as transaction:
                key = _SqlTable(transaction, table).column(row_key)
            predicates = build_hash_range_predicates(key, self.database.connections)
        return self.database.read(
            f"SELECT * FROM {quote_table_name(table)}", predicates
        )

    def overwrite(self, table: str, load: Load) -> LoadCounts:
        table = self._spelled(table)
        with (
            self._staged(table + STAGE_SUFFIX, load) as staging,
            self.database.transaction() as transaction,
        ):
            return self._swap_in(transaction, staging, table)

    def mirror(self, table: str, load: Load) -> LoadCounts:
        table = self._spelled(table)
        with (
            self._staged(table + STAGE_SUFFIX, load) as staging,
            self.database.transaction() as transaction,
        ):
            if not transaction.table_exists(table):
                return self._swap_in(transaction, staging, table)
            return _Merge(transaction, table, load.keys).mirror(staging)

    def patch(
        self, table: str, upserts: Load, deletes: Load | None = None
    ) -> LoadCounts:
        table = self._spelled(table)
        with (
            self._staged(table + STAGE_SUFFIX, upserts) as staged_upserts,
            (
                self._staged(table + DELETED_KEYS_SUFFIX, deletes)
                if deletes
                else nullcontext()
            ) as staged_deletes,
            self.database.transaction() as transaction,
        ):
            merge = _Merge(transaction, table, upserts.keys)
            merge.upsert(staged_upserts)
            if staged_deletes:
                merge.delete_staged(staged_deletes)
            return merge.counts()

    @cached_property
    def _spelled(self) -> Callable[[str], str]:
        if not self._unquoted_names:
            return str
        with self.database.transaction() as transaction:
            return transaction.name_folding()

    @contextmanager
    def _staged(self, table: str, load: Load) -> Iterator[_StagingTable]:
        """Create and populate a staging table, and always drop it on exit."""
        staging = _StagingTable(table, load, _measure_key_widths(load))
        key_types = {
            self._spelled(key): f"VARCHAR({max(width, MIN_KEY_WIDTH)})"
            for key, width in staging.key_widths.items()
        }
        self._drop(table)
        try:
            self.database.create_table(
                table, load.rows.toDF(*map(self._spelled, load.rows.columns)), key_types
            )
            if load.keys and self.database.dialect.needs_key_index:
                with self.database.transaction() as transaction:
                    sql_table = _SqlTable(transaction, table)
                    keys = ", ".join(map(sql_table.column, load.keys))
                    transaction.execute(
                        f"CREATE INDEX ix_{uuid.uuid4().hex} ON {sql_table.name} ({keys})"
                    )
            yield staging
        finally:
            self._drop(table)

    def _drop(self, staging_table: str) -> None:
        with self.database.transaction() as transaction:
            if transaction.table_exists(staging_table):
                transaction.execute(f"DROP TABLE {quote_table_name(staging_table)}")

    def _swap_in(
        self, transaction: Transaction, staging: _StagingTable, table: str
    ) -> LoadCounts:
        """Replace the target with the staging table by rename or swap, without copying rows."""
        dialect = self.database.dialect
        exists = transaction.table_exists(table)
        replaced_count = transaction.count(table) if exists else 0
        if not exists:
            statements = [dialect.rename_sql]
        elif dialect.swap_sql:
            statements = [dialect.swap_sql]
        else:
            statements = ["DROP TABLE {table}", dialect.rename_sql]
        quoted_names = {
            "stage": quote_table_name(staging.table),
            "table": quote_table_name(table),
        }
        for statement in statements:
            transaction.execute(
                statement.format(
                    **quoted_names, bare_table=quote_identifier(table.split(".")[-1])
                )
            )
        row_count = transaction.count(table)
        validate_row_count(
            f"warehouse table {table}", row_count, staging.load.row_count
        )
        return LoadCounts(row_count, 0, replaced_count, row_count)


def _measure_key_widths(load: Load) -> dict[str, int]:
    string_columns = [name for name, dtype in load.rows.dtypes if dtype == "string"]
    widths = {name: ROW_KEY_WIDTH for name in string_columns if name == load.row_key}
    if string_keys := [
        name for name in string_columns if name in load.keys and name != load.row_key
    ]:
        max_lengths = load.rows.agg(
            *(F.max(F.octet_length(quoted(name))) for name in string_keys)
        ).first()
        widths |= {name: width or 0 for name, width in zip(string_keys, max_lengths)}
    return widths


class _SqlTable:
    """A table's quoted name and column types. Column name casing may differ between the database and the lake."""

    def __init__(self, transaction: Transaction, table: str):
        self.name = quote_table_name(table)
        self.column_types = transaction.column_types(table)

    def has(self, column: str) -> bool:
        return find_column(self.column_types, column) is not None

    def fits(self, column: str, width: int) -> bool:
        """Return False if the column is a VARCHAR narrower than ``width``."""
        match = re.fullmatch(
            r"VARCHAR\((\d+)\)",
            self.column_types.get(find_column(self.column_types, column), ""),
        )
        return not match or width <= int(match[1])

    def column(self, column: str) -> str:
        return quote_identifier(find_column(self.column_types, column) or column)


class _Merge:
    """Applies staged changes to a target table in one transaction and tracks row counts."""

    def __init__(self, transaction: Transaction, table: str, keys: Sequence[str]):
        self._transaction = transaction
        self._table = table
        self._target = _SqlTable(transaction, table)
        self._keys = keys
        self._rows_before = transaction.count(table)
        self._upserted = 0
        self._deleted = 0

    def mirror(self, staging: _StagingTable) -> LoadCounts:
        """Upsert the staged rows and delete all other rows from the target."""
        source = _SqlTable(self._transaction, staging.table)
        load = staging.load
        match_sql = self._staged_sql(source)
        if self._count_keys(source) == load.row_count:
            self.upsert(staging)
            unmatched_count = self._delete(f"NOT EXISTS (SELECT 1 {match_sql})")
        else:
            # An initial load keeps duplicate and null keys. MERGE cannot match those rows, so they are reinserted.
            unmatched_count = self._delete(f"NOT EXISTS (SELECT 1 {match_sql})")
            self._delete(f"(SELECT COUNT(*) {match_sql}) > 1")
            self.upsert(staging)
        validate_delete_ratio(
            self._table, unmatched_count, self._rows_before, load.max_delete_share
        )
        counts = self.counts()
        validate_row_count(
            f"warehouse table {self._table}", counts.rows, load.row_count
        )
        return counts

    def upsert(self, staging: _StagingTable) -> None:
        """Update the staged columns of matched rows and insert unmatched rows."""
        target = self._target
        source = _SqlTable(self._transaction, staging.table)
        staged_count = staging.load.row_count
        self._align_with(source, staging)
        staging.require_complete(self._transaction)
        columns = ", ".join(map(target.column, source.column_types))
        values = ", ".join(f"s.{source.column(name)}" for name in source.column_types)
        assignments = ", ".join(
            f"{target.column(name)} = s.{source.column(name)}"
            for name in source.column_types
            if find_column(self._keys, name) is None
        )
        affected_count = self._transaction.execute(
            f"MERGE INTO {target.name} t USING {source.name} s ON {self._same_key('t', source)}"
            + (f" WHEN MATCHED THEN UPDATE SET {assignments}" if assignments else "")
            + f" WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
        )
        if affected_count > staged_count:
            # A key matched duplicate target rows from an earlier load. Deduplicate them, as the lake does.
            self.delete_staged(staging)
            insert_sql = f"INSERT INTO {target.name} ({columns}) SELECT {values} FROM {source.name} s"
            self._deleted -= self._transaction.execute(insert_sql)
        self._upserted += staged_count

    def delete_staged(self, staging: _StagingTable) -> None:
        staging.require_complete(self._transaction)
        self._delete(
            f"EXISTS (SELECT 1 {self._staged_sql(_SqlTable(self._transaction, staging.table))})"
        )

    def counts(self) -> LoadCounts:
        row_count = self._transaction.count(self._table)
        inserted_count = row_count - self._rows_before + self._deleted
        return LoadCounts(
            inserted_count, self._upserted - inserted_count, self._deleted, row_count
        )

    def _delete(self, condition: str) -> int:
        deleted_count = self._transaction.execute(
            f"DELETE FROM {self._target.name} WHERE {condition}"
        )
        self._deleted += deleted_count
        return deleted_count

    def _count_keys(self, source: _SqlTable) -> int:
        """Count distinct keys, excluding those with a null in any key column."""
        keys = [source.column(key) for key in self._keys]
        not_null_sql = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        distinct_sql = (
            f"SELECT DISTINCT {', '.join(keys)} FROM {source.name} WHERE {not_null_sql}"
        )
        return int(
            self._transaction.first_row(
                f"SELECT {ROW_COUNT_SQL} FROM ({distinct_sql}) k"
            )[0]
        )

    def _staged_sql(self, source: _SqlTable) -> str:
        """Build the FROM and WHERE clauses of a correlated subquery for staged rows matching a target row's key."""
        return f"FROM {source.name} s WHERE {self._same_key(self._target.name, source)}"

    def _same_key(self, alias: str, source: _SqlTable) -> str:
        return " AND ".join(
            f"{alias}.{self._target.column(key)} = s.{source.column(key)}"
            for key in self._keys
        )

    def _align_with(self, source: _SqlTable, staging: _StagingTable) -> None:
        """Evolve the target schema by adding new staged columns and widening key columns that are too narrow."""
        target = self._target
        missing_columns = [name for name in target.column_types if not source.has(name)]
        if missing_columns and not staging.load.keep_other_columns:
            raise SchemaMismatch(
                f"the batch lacks the columns {missing_columns} of {self._table}; reload it in historical mode"
            )
        new_columns = [name for name in source.column_types if not target.has(name)]
        alter_clauses = [
            f"ADD {quote_identifier(name)} {source.column_types[name]}"
            for name in new_columns
        ]
        for key, width in staging.key_widths.items():
            if not target.fits(key, width):
                alter_clauses.append(
                    f"ALTER COLUMN {target.column(key)} SET DATA TYPE VARCHAR({width})"
                )
        for clause in alter_clauses:
            log.info("altering warehouse table %s: %s", self._table, clause)
            self._transaction.execute(f"ALTER TABLE {target.name} {clause}")
