"""Version metadata that records which Parquet folders make up each snapshot of a lake table."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from typing import Any, NamedTuple

from pyspark.sql.types import StructType

# Columns that identify a stored row's position. Spark gives every file a unique name.
FOLDER, FILE, ROW = PLACE = ("_lake_folder", "_lake_file", "_lake_row")


class Operation(StrEnum):
    """The operation that created a version."""

    LOAD = "load"
    RESTORE = "restore"
    MIRROR = "mirror"
    REPLACE = "replace"
    UPSERT = "upsert"
    APPEND = "append"
    UPDATE = "update"
    DELETE = "delete"
    COMPACT = "compact"
    EXPIRE = "expire"


class Part(NamedTuple):
    """The output folder of a single write, as referenced by a version.

    Attributes:
        rows: Number of rows in the active files.
        columns: Number of columns in the table at write time.
        superseded: Number of rows in the active files that have since been replaced or deleted.
        retired: Files that are no longer active because compaction has rewritten them.
    """

    folder: str
    rows: int
    columns: int
    superseded: int = 0
    retired: tuple[str, ...] = ()


Parts = tuple[Part, ...]


def row_count(parts: Iterable[Part]) -> int:
    return sum(part.rows - part.superseded for part in parts)


def parts_from_json(records: list[list]) -> Parts:
    return tuple(Part(*fields, tuple(retired)) for *fields, retired in records)


def file_filter_sql(file_names: Iterable[str]) -> str:
    """Build a file name predicate that lets Spark prune files before opening them."""
    return f"_metadata.file_name IN ({', '.join(map(repr, ['', *file_names]))})"


class Patch(NamedTuple):
    """The changes that a replica needs to advance to the table's next version.

    Attributes:
        upserted: The inserted or updated rows.
        deleted: The deleted keys.
    """

    upserted: Parts = ()
    deleted: Parts = ()


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    Attributes:
        parts: Folders containing the data files.
        superseded: Folders containing the positions of replaced or deleted rows (position deletes).
        patch: Changes since the previous version, or None after a full overwrite.
        properties: Custom metadata that the writer stores with the version.
        number: Version number, starting at 1 and assigned on commit.
        oldest_kept: The oldest retained version. Earlier versions have expired.
    """

    operation: Operation
    schema: StructType
    parts: Parts = ()
    superseded: Parts = ()
    patch: Patch | None = None
    properties: Mapping[str, Any] = field(default_factory=dict)
    number: int = 0
    oldest_kept: int = 1

    @property
    def rows(self) -> int:
        return row_count(self.parts)

    @property
    def needed(self) -> Parts:
        """All parts that this version references."""
        patch = self.patch or Patch()
        return (*self.parts, *self.superseded, *patch.upserted, *patch.deleted)

    @staticmethod
    def from_json(text: str) -> Version:
        record = json.loads(text)
        parsed_fields = {
            "operation": Operation(record["operation"]),
            "schema": StructType.fromJson(record["schema"]),
            "parts": parts_from_json(record["parts"]),
            "superseded": parts_from_json(record["superseded"]),
            "patch": (
                Patch(*map(parts_from_json, record["patch"]))
                if record["patch"]
                else None
            ),
        }
        return Version(**record | parsed_fields)

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()})
