"""Versioned lake tables: folders of Parquet files written by Spark, listed in one small manifest per version.

Data files are immutable, and a version becomes visible only when its manifest is committed. A failed job therefore
leaves the table unchanged, readers never see a partial load, and earlier versions stay readable. Row-level changes
are merge-on-read: they write the new rows and position deletes for the old ones, which readers apply by anti join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.errors import ConcurrentUpdate, NoSuchTable, VersionExpired
from tidemark.functions.audit import DEFAULT_SOURCE_SYSTEM
from tidemark.runtime.folders import (
    Folder,
    OwnedFolder,
    encode_folder_name,
    escape_glob,
)
from tidemark.runtime.tuning import BROADCAST_BYTES
from tidemark.sinks.journal import GaplessJournal
from tidemark.sinks.parquet_writes import WriteResult, create_write_folder, write_rows
from tidemark.sinks.versions import (
    FILE,
    FOLDER,
    PLACE,
    ROW,
    Operation,
    Part,
    Parts,
    Patch,
    Version,
    file_filter_sql,
)
from tidemark.sinks.views import CatalogView
from tidemark.sinks.watermarks import Watermark

RAW_STAGE = "RAW"

ROW_LOCATION_SQL = (
    f"substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1) AS {FOLDER}",
    f"_metadata.file_name AS {FILE}",
    f"_metadata.row_index AS {ROW}",
)

# Estimated size of one (file name, row index) entry in a broadcast hash table.
BYTES_PER_ROW_LOCATION = 160


class LakeTable:
    """A versioned Parquet table in one folder, with an optional catalog ``view`` of its latest version.

    Attributes:
        own_folders: Data folders created through this instance, keyed by name. It never deletes any others.
        open_folders: Names of the data folders that belong to an open transaction.
    """

    def __init__(self, folder: Folder, view: CatalogView | None = None):
        self.spark = folder.spark
        self.path = folder.path
        self.data = folder.child("data")
        self.view = view
        self.own_folders: dict[str, OwnedFolder] = {}
        self.open_folders: set[str] = set()
        self._versions = GaplessJournal(folder.child("versions"), "version.json")

    def exists(self) -> bool:
        return self._versions.has(1)

    def current(self) -> Version | None:
        """Return the latest version, or None if the table does not exist."""
        number = self._versions.last_number()
        return (
            None if number is None else Version.from_json(self._versions.read(number))
        )

    def version(self, number: int | None = None) -> Version:
        """Return the given version (the latest by default). Raise ``NoSuchTable`` if it does not exist."""
        number = self._versions.last_number() if number is None else number
        if number is None or not self._versions.has(number):
            raise NoSuchTable(f"{self.path} has no version {number or 'at all'}")
        return Version.from_json(self._versions.read(number))

    def history(self) -> list[Version]:
        """Return the unexpired versions, oldest first."""
        latest = self.current()
        return (
            [
                self.version(number)
                for number in range(latest.oldest_kept, latest.number + 1)
            ]
            if latest
            else []
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version. Later writes do not affect the result."""
        return self._read(self.version())

    def read_version(self, version: Version) -> DataFrame:
        """Read the table as of an unexpired version."""
        if version.number < self.version().oldest_kept:
            raise VersionExpired(f"version {version.number} of {self.path} has expired")
        return self._read(version)

    def read_parts(self, parts: Iterable[Part], schema: StructType | str) -> DataFrame:
        """Read the parts without applying position deletes. Columns added after they were written are null."""
        parts = list(parts)
        paths = [escape_glob(f"{self.data.path}/{part.folder}") for part in parts]
        df = self.spark.read.schema(schema).parquet(*paths)
        retired_files = [name for p in parts for name in p.retired]
        return (
            df.filter(f"NOT {file_filter_sql(retired_files)}") if retired_files else df
        )

    def read_placed(self, parts: Iterable[Part], schema: StructType) -> DataFrame:
        """Return ``read_parts`` with the row location columns (``PLACE``) appended."""
        return self.read_parts(parts, schema).selectExpr("*", *ROW_LOCATION_SQL)

    def places(self, delete_parts: Parts) -> DataFrame:
        """Read the position deletes: the file name and row index of each superseded row."""
        return self.read_parts(delete_parts, f"{FILE} string, {ROW} bigint")

    def join_places(
        self, located_df: DataFrame, delete_parts: Parts, how: str
    ) -> DataFrame:
        """Keep or exclude rows by joining to position deletes. Row locations are unique, so the join has no skew."""
        return located_df.join(
            self.places(delete_parts).hint(self._join_hint(delete_parts)),
            [FILE, ROW],
            how,
        )

    def files(self, version: Version) -> DataFrame:
        """Return the folder, name, ``size`` and ``rows`` of a version's data files without reading data columns."""
        df = self.read_parts(version.parts, version.schema).selectExpr(
            *ROW_LOCATION_SQL[:2], "_metadata.file_size AS size"
        )
        return df.groupBy(FOLDER, FILE, "size").agg(F.count("*").alias("rows"))

    def draft(self, base: Version | None = None) -> LakeTransaction:
        """Begin a transaction from ``base``, which defaults to the latest version."""
        return LakeTransaction(self, base or self.current())

    def write(self, df: DataFrame) -> WriteResult:
        """Write data that a later run may commit. Unlike a transaction's writes, it is kept if left uncommitted."""
        folder = create_write_folder(self.data)
        self.own_folders[folder.name] = folder
        return write_rows(df, folder)

    def overwrite(self, df: DataFrame, **properties: Any) -> Version:
        """Replace the table's rows and schema."""
        with self.draft() as transaction:
            return transaction.publish(
                Operation.LOAD, transaction.write(df), **properties
            )

    def publish(self, base: Version | None, version: Version) -> Version:
        """Commit ``version`` as the successor of ``base``. Raise ``ConcurrentUpdate`` on a write conflict."""
        oldest_retained = max(version.oldest_kept, base.oldest_kept if base else 1)
        version = replace(
            version, number=base.number + 1 if base else 1, oldest_kept=oldest_retained
        )
        if not self._versions.claim(version.number, version.to_json()):
            raise ConcurrentUpdate(
                f"another writer published version {version.number} of {self.path}"
            )
        self.update_view()
        return version

    def update_view(self) -> None:
        """Point the view at the latest version, rechecking afterwards so that a slow writer cannot leave it stale."""
        view_version = None
        while self.view and (version := self.current()) != view_version:
            self.view.show(version, self.data, self._join_hint(version.superseded))
            view_version = version

    def _read(self, version: Version) -> DataFrame:
        unmodified_df = self.read_parts(
            [part for part in version.parts if not part.superseded], version.schema
        )
        if not version.superseded:
            return unmodified_df
        modified_df = self.read_placed(
            [part for part in version.parts if part.superseded], version.schema
        )
        return unmodified_df.union(
            self.join_places(modified_df, version.superseded, "left_anti").drop(*PLACE)
        )

    def _join_hint(self, delete_parts: Parts) -> str:
        estimated_bytes = BYTES_PER_ROW_LOCATION * sum(
            part.rows for part in delete_parts
        )
        return (
            "broadcast"
            if estimated_bytes <= BROADCAST_BYTES.of(self.spark)
            else "merge"
        )


class LakeTransaction:
    """An optimistic transaction that commits only if ``base`` is still the current version.

    Use it as a context manager: any uncommitted data it wrote is deleted on exit.
    """

    def __init__(self, table: LakeTable, base: Version | None):
        self.table = table
        self.base = base
        self._parts = base.parts if base else ()
        self._superseded = base.superseded if base else ()
        self._folders: list[OwnedFolder] = []
        self._in_use: set[str] = set()

    def __enter__(self) -> LakeTransaction:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._folders:
            if folder.name in self._in_use:
                self.table.own_folders[folder.name] = folder
            else:
                folder.remove()
            self.table.open_folders.discard(folder.name)

    def stored(self) -> DataFrame:
        """Read the transaction's base version."""
        return self.table.read_version(self._existing_base())

    def locate(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Return live base rows matching ``row_filter``, with their locations. Deletes are applied after filtering."""
        base = self._existing_base()
        matched_df = row_filter(
            self.table.read_placed(base.parts, schema or base.schema)
        )
        return (
            self.table.join_places(matched_df, base.superseded, "left_anti")
            if base.superseded
            else matched_df
        )

    def write(self, df: DataFrame) -> WriteResult:
        """Write ``df`` to a new data folder in the table."""
        folder = create_write_folder(self.table.data)
        self.table.open_folders.add(folder.name)
        self._folders.append(folder)
        return write_rows(df, folder)

    def supersede(self, located_df: DataFrame) -> None:
        """Write position deletes for rows from ``locate``, to be committed by ``amend``. Pass each row only once."""
        position_deletes = self.write(located_df.select(*PLACE))
        counts = dict(position_deletes.read().groupBy(FOLDER).count().collect())
        parts = (
            part._replace(superseded=part.superseded + counts.get(part.folder, 0))
            for part in self._parts
        )
        self._parts = tuple(part for part in parts if part.superseded < part.rows)
        if any(part.folder in counts for part in self._parts):
            self._superseded += (
                Part(position_deletes.folder.name, sum(counts.values()), len(PLACE)),
            )
        elif not any(part.superseded for part in self._parts):
            self._superseded = ()

    def amend(
        self,
        operation: Operation,
        write_result: WriteResult,
        patch: Patch,
        **properties: Any,
    ) -> Version:
        """Commit the remaining base rows plus the newly written rows. No version is created if nothing changed."""
        parts = (*self._parts, *write_result.parts)
        if (
            self.base
            and parts == self.base.parts
            and len(write_result.schema) == len(self.base.schema)
        ):
            self.table.update_view()
            return self.base
        return self.commit(
            Version(
                operation,
                write_result.schema,
                parts,
                self._superseded,
                patch,
                properties,
            )
        )

    def publish(
        self, operation: Operation, write_result: WriteResult, **properties: Any
    ) -> Version:
        """Commit the written rows, replacing all existing rows."""
        return self.commit(
            Version(
                operation,
                write_result.schema,
                write_result.parts,
                properties=properties,
            )
        )

    def commit(self, version: Version) -> Version:
        # Mark the folders as in use first: if the commit outcome is unknown, the table may reference them.
        pending_folders = {part.folder for part in version.needed} - self._in_use
        self._in_use |= pending_folders
        try:
            return self.table.publish(self.base, version)
        except ConcurrentUpdate:
            self._in_use -= pending_folders
            raise

    def _existing_base(self) -> Version:
        if self.base is None:
            raise NoSuchTable(f"there is no lake table in {self.table.path}")
        return self.base


class Lake:
    """The tables of one source system in ``<root>/<stage>/<source system>/<table>``, and their sync state.

    If ``database`` is set, each table is also registered as a view of the same name in that Spark catalog database.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source_system: str = DEFAULT_SOURCE_SYSTEM,
        stage: str = RAW_STAGE,
        database: str | None = None,
    ):
        self.spark = spark
        self.source_system = source_system
        folder = Folder(spark, root)
        self._database = database
        self._tables = folder.child(stage).child(source_system)
        self._state = folder.child("STATE").child(stage).child(source_system)
        self._opened: dict[str, LakeTable] = {}

    def table(self, name: str) -> LakeTable:
        view = CatalogView(self._database, name) if self._database else None
        return self._opened.setdefault(
            name, LakeTable(self._tables.child(encode_folder_name(name)), view)
        )

    def state(self, name: str) -> Folder:
        """Return the folder where jobs store their sync state for a table."""
        return self._state.child("tables").child(encode_folder_name(name))

    def watermark(self, name: str) -> Watermark:
        return Watermark(self.state(name).child("watermark"))

    def accepted_columns(self) -> LakeTable:
        """Return the table holding the source schema baseline last accepted by an operator."""
        return LakeTable(self._state.child("columns"))
