"""Lake table version maintenance: restore an earlier version and expose changes to consumers."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tidemark.errors import ConcurrentUpdate, validate_row_count
from tidemark.functions.audit import TO_PROCESS
from tidemark.jobs.targets import Targets
from tidemark.operators.changes import build_change_feed
from tidemark.operators.merge import evolve_schema
from tidemark.sinks import lake_edits
from tidemark.sinks.lake import LakeTable
from tidemark.sinks.versions import PLACE, Operation, Version
from tidemark.spec import TableSpec


def restore(targets: Targets, spec: TableSpec, version_number: int) -> Version:
    """Roll a table back to an earlier version by republishing its files, without copying lake rows.

    The warehouse and watermark are rolled back too, so the next incremental run rereads the reverted changes.
    """
    table = targets.lake.table(spec.name)
    watermark = targets.lake.watermark(spec.name)
    restore_point = table.version(version_number)
    current = table.version()
    validate_row_count(
        f"version {version_number} of {spec.name}",
        table.read_version(restore_point).count(),
        restore_point.rows,
    )
    # Roll back the watermark first: an older watermark is always safe, but a newer one with older data skips rows.
    watermark.store(current.number + 1, watermark.as_of(version_number))
    properties = {**restore_point.properties, "restored_from": version_number}
    version = table.publish(
        current,
        replace(
            restore_point,
            operation=Operation.RESTORE,
            patch=None,
            properties=properties,
        ),
    )
    targets.update_warehouse(spec)
    return version


def mark_processed(table: LakeTable, processed_version: Version) -> Version:
    """Clear ``to_process`` once a consumer has processed a version. Fails if the table has changed since."""
    if table.version().number != processed_version.number:
        raise ConcurrentUpdate(
            f"{table.path} has changed since version {processed_version.number}"
        )
    with table.draft(processed_version) as txn:
        return lake_edits.clear_flag(txn, TO_PROCESS)


def get_changes_between(
    table: LakeTable,
    old: Version,
    new: Version,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return the change feed from one version to a later one, skipping stored rows that both share."""
    before_df = _read_unshared_rows(table, old, new)
    after_df = _read_unshared_rows(table, new, old)
    return build_change_feed(evolve_schema(before_df, after_df), after_df, keys, ignore)


def _read_unshared_rows(
    table: LakeTable, version: Version, other: Version
) -> DataFrame:
    """Read the rows of ``version`` in files that ``other`` does not reference, or at positions it has superseded."""
    other_parts = {(part.folder, part.retired): part.superseded for part in other.parts}
    unshared_parts = tuple(
        part for part in version.parts if (part.folder, part.retired) not in other_parts
    )
    modified_parts = [
        part for part in version.parts if other_parts.get((part.folder, part.retired))
    ]
    superseded_in_other = tuple(set(other.superseded) - set(version.superseded))
    superseded_df = table.join_places(
        table.read_placed(modified_parts, version.schema),
        superseded_in_other,
        "left_semi",
    )
    superseded_df = table.join_places(
        superseded_df, version.superseded, "left_anti"
    ).drop(*PLACE)
    return table.read_version(replace(version, parts=unshared_parts)).union(
        superseded_df
    )
