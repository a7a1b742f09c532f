"""Maintain a permanent Spark catalog view over a lake table, so that plain SQL can query its current rows."""

import re
from itertools import groupby

from tidemark.errors import BadSettings
from tidemark.functions.names import find_column, quoted
from tidemark.runtime.folders import Folder, escape_glob
from tidemark.sinks.versions import FILE, ROW, Part, Parts, Version, file_filter_sql


class CatalogView:
    """The view ``<database>.<table>``. Characters that catalogs reject are hex-encoded, e.g. a space as ``_20_``."""

    def __init__(self, database: str, table: str):
        self._database = quoted(database)
        encoded_name = re.sub(
            "[^a-z0-9_]", lambda match: f"_{ord(match[0]):x}_", table.lower()
        )
        self.name = f"{self._database}.{quoted(encoded_name)}"

    def show(self, version: Version, data_dir: Folder, join_hint: str) -> None:
        """Point the view at a version. The update is atomic, so readers see either the old or the new version."""
        spark = data_dir.spark
        query = _version_sql(version, data_dir, join_hint)
        comment = "Current rows of " + re.sub(r"['\\]", "_", data_dir.uri)
        if not spark.catalog.tableExists(self.name):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")
            spark.sql(f"CREATE VIEW {self.name} COMMENT '{comment}' AS {query}")
        elif spark.catalog.getTable(self.name).description == comment:
            spark.sql(f"ALTER VIEW {self.name} AS {query}")
        else:
            raise BadSettings(
                f"the name {self.name} is taken by something other than the view on {data_dir.path}"
            )


def _version_sql(version: Version, data_dir: Folder, join_hint: str) -> str:
    def get_group_key(part: Part) -> tuple[int, bool]:
        return part.columns, bool(part.superseded)

    def build_relation(parts: Parts) -> str:
        return "parquet." + quoted(
            f"{escape_glob(data_dir.uri)}/{{{','.join(part.folder for part in parts)}}}"
        )

    def build_projection(columns: list[str]) -> str:
        return ", ".join(
            f"{quoted(field.name) if find_column(columns, field.name) else _null_sql(field.dataType.simpleString())}"
            f" AS {quoted(field.name)}"
            for field in version.schema
        )

    selects = []
    # Schema evolution is additive between reloads, so parts with the same column count have the same columns.
    for (column_count, has_deletes), group in groupby(
        sorted(version.parts, key=get_group_key), get_group_key
    ):
        parts, columns = tuple(group), version.schema.names
        if column_count < len(columns):
            columns = data_dir.spark.read.parquet(
                escape_glob(data_dir.child(parts[0].folder).path)
            ).columns
        position_sql = f"_metadata.file_name AS {FILE}, _metadata.row_index AS {ROW}"
        retired_filter = file_filter_sql(
            name for part in parts for name in part.retired
        )
        subquery = f"(SELECT *, {position_sql} FROM {build_relation(parts)} WHERE NOT {retired_filter}) stored"
        hint = f"/*+ {join_hint}(superseded) */ " if has_deletes else ""
        anti_join = (
            f" LEFT ANTI JOIN {build_relation(version.superseded)} superseded USING ({FILE}, {ROW})"
            if has_deletes
            else ""
        )
        selects.append(
            f"SELECT {hint}{build_projection(columns)} FROM {subquery}{anti_join}"
        )
    return " UNION ALL ".join(selects) or f"SELECT {build_projection([])} WHERE false"


def _null_sql(data_type: str) -> str:
    return f"CAST(NULL AS {data_type})"
