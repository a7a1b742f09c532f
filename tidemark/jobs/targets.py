"""The lake and warehouse targets that a sync writes to."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import validate_row_count
from tidemark.functions.audit import Audit
from tidemark.functions.times import utc_now
from tidemark.operators.merge import latest_per_key, require_compatible_schema
from tidemark.runtime.folders import encode_folder_name
from tidemark.runtime.frames import create_small_frame
from tidemark.runtime.retry import RetryPolicy
from tidemark.sinks.journal import Journal
from tidemark.sinks.lake import LakeTransaction, Lake, LakeTable
from tidemark.sinks.lease import Lease
from tidemark.sinks.versions import FOLDER, PLACE, Operation, Patch, Version, row_count
from tidemark.sinks.warehouse import Load, LoadCounts, Warehouse
from tidemark.spec import TableSpec

log = logging.getLogger(__name__)

# Version property that marks a full reload, which also replaces the warehouse table and its schema.
IS_RELOAD = "is_reload"


@dataclass(frozen=True)
class Targets:
    """A lake, an optional warehouse, and the retry policy for source and warehouse calls.

    The warehouse is always loaded from the lake, never from the source, so both keep
    the same version of each row.
    """

    lake: Lake
    warehouse: Warehouse | None = None
    retry: RetryPolicy = RetryPolicy()

    def audit(self, run_time: datetime | None = None) -> Audit:
        """Return the audit metadata for rows loaded at ``run_time``, which defaults to now."""
        return Audit(run_time or utc_now(), self.lake.source_system)

    def has_warehouse_table(self, spec: TableSpec) -> bool:
        return self.warehouse is not None and spec.target_table is not None

    def warehouse_table_exists(self, spec: TableSpec) -> bool:
        target = spec.target_table
        return self.has_warehouse_table(spec) and self.retry.call(
            f"finding {target}", lambda: self.warehouse.exists(target)
        )

    def update_warehouse(self, spec: TableSpec) -> LoadCounts | None:
        """Sync the warehouse table to the current lake version and validate its row count.

        The last loaded version is tracked, so this also catches up after failed loads and lake-only writes.
        A lease serializes jobs because they share the staging table. Returns None if there was nothing to do.
        """
        if not self.has_warehouse_table(spec):
            log.info("%s has no warehouse table", spec.name)
            return None
        table = self.lake.table(spec.name)
        target = spec.target_table
        state_dir = (
            self.lake.state(spec.name)
            .child("warehouse")
            .child(encode_folder_name(target))
        )
        with Lease(state_dir.child("lease")):
            load_journal = Journal(state_dir, "rows.txt")
            exists = self.warehouse_table_exists(spec)
            last_loaded = load_journal.last_number() if exists else None
            version = table.current()
            if version is None or version.number == last_loaded:
                return None
            if (
                exists
                and last_loaded is None
                and not version.rows
                and not spec.allow_empty
            ):
                log.warning(
                    "the lake has no rows of %s yet, so %s is left as it is",
                    spec.name,
                    target,
                )
                return None
            load_version = (
                partial(self._update, spec, table, last_loaded)
                if exists
                else partial(self._replace, spec, table)
            )
            counts = self.retry.call(
                f"loading {target}", partial(load_version, version)
            )
            validate_row_count(f"warehouse table {target}", counts.rows, version.rows)
            load_journal.claim(version.number, f"{counts.rows}\n")
            return counts

    def _replace(
        self, spec: TableSpec, table: LakeTable, version: Version
    ) -> LoadCounts:
        return self.warehouse.overwrite(
            spec.target_table, _load(table.read_version(version), version.rows, spec)
        )

    def _update(
        self,
        spec: TableSpec,
        table: LakeTable,
        last_loaded: int | None,
        version: Version,
    ) -> LoadCounts:
        """Apply the changes since the last loaded version if the lake retains them all; otherwise run a full merge.

        The table is only replaced after a reload or restore, or if it has no keys.
        """
        target = spec.target_table
        first_pending = last_loaded + 1 if last_loaded else version.number
        pending_commits = [
            table.version(number) for number in range(first_pending, version.number + 1)
        ]
        if not spec.keys or any(map(_requires_full_reload, pending_commits)):
            return self._replace(spec, table, version)
        if last_loaded is None:
            # Another job populated the table, so this merge's deletes have not been checked against the threshold.
            max_delete_share = 0.0 if spec.is_feed else spec.max_delete_share
            full_load = _load(table.read_version(version), version.rows, spec)
            return self.warehouse.mirror(
                target, replace(full_load, max_delete_share=max_delete_share)
            )
        loaded_schema = table.version(last_loaded).schema
        require_compatible_schema(loaded_schema, version.schema)
        if first_pending >= version.oldest_kept and all(
            commit.patch for commit in pending_commits
        ):
            if loaded_schema == version.schema and all(
                commit.patch == Patch() for commit in pending_commits
            ):
                counts = LoadCounts(0, 0, 0, self.warehouse.count(target))
            else:
                with table.draft(version) as scratch_txn:
                    counts = self.warehouse.patch(
                        target, *_compute_net_patch(scratch_txn, pending_commits, spec)
                    )
            if counts.rows == version.rows:
                return counts
            log.warning(
                "%s has %d rows and the lake %d; reloading it by a merge",
                target,
                counts.rows,
                version.rows,
            )
        return self.warehouse.mirror(
            target, _load(table.read_version(version), version.rows, spec)
        )


def _requires_full_reload(version: Version) -> bool:
    is_reload = version.patch is None and version.properties.get(IS_RELOAD, False)
    return is_reload or version.operation == Operation.RESTORE


def _load(df: DataFrame, num_rows: int, spec: TableSpec) -> Load:
    return Load(df, spec.keys, num_rows, spec.key_column, keep_other_columns=True)


def _compute_net_patch(
    scratch_txn: LakeTransaction, commits: Sequence[Version], spec: TableSpec
) -> tuple[Load, Load | None]:
    """Collapse the patches of consecutive commits into the rows to upsert and the keys to delete, in one scan."""
    table, latest = scratch_txn.table, commits[-1]
    if (
        len(commits) == 1
        and latest.operation in (Operation.UPSERT, Operation.APPEND)
        and not latest.patch.deleted
    ):
        return (
            _load(
                table.read_parts(latest.patch.upserted, latest.schema),
                row_count(latest.patch.upserted),
                spec,
            ),
            None,
        )
    part_metadata = {
        part: (part.folder, commit.number, is_deleted)
        for commit in commits
        for parts, is_deleted in (
            (commit.patch.upserted, False),
            (commit.patch.deleted, True),
        )
        for part in parts
    }
    metadata_df = create_small_frame(
        table.spark,
        part_metadata.values(),
        f"{FOLDER} string, _version int, _deleted boolean",
    )
    changes_df = (
        table.read_placed(part_metadata, latest.schema)
        .join(F.broadcast(metadata_df), FOLDER)
        .drop(*PLACE)
    )
    net_changes_df = scratch_txn.write(
        latest_per_key(changes_df, spec.keys, ["_version"]).drop("_version")
    ).read()
    upsert_count, delete_count = net_changes_df.selectExpr(
        "count_if(NOT _deleted)", "count_if(_deleted)"
    ).first()
    upsert_load = _load(
        net_changes_df.filter("NOT _deleted").drop("_deleted"), upsert_count, spec
    )
    return upsert_load, (
        Load(
            net_changes_df.filter("_deleted").select(*spec.keys),
            spec.keys,
            delete_count,
        )
        if delete_count
        else None
    )
