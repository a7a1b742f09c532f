"""Repair drift that incremental runs miss: deletes, and updates that did not advance the change timestamp.

The first functions take a lake table and a DataFrame. The rest operate on a synced table: they read its source
under the retry policy, validate each read before publishing, and keep its warehouse replica in sync.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import (
    BadSettings,
    ReplicaMismatch,
    DeleteRefused,
    SchemaMismatch,
    validate_row_count,
    validate_delete_ratio,
)
from tidemark.functions.audit import DELETED_AT, IS_DELETED
from tidemark.functions.names import all_not_null, clean_name
from tidemark.functions.row_keys import get_content_columns, with_row_key
from tidemark.functions.times import Period, time_literal, utc_now
from tidemark.jobs.landing import LandedExtract, land_extract
from tidemark.jobs.targets import IS_RELOAD, Targets
from tidemark.operators.changes import build_change_feed
from tidemark.operators.merge import latest_per_key
from tidemark.operators.reconcile import compare_replicas, has_same_rows
from tidemark.operators.skew import lookup_join
from tidemark.runtime.folders import materialize
from tidemark.runtime.frames import collect_as_frame
from tidemark.sinks import lake_edits
from tidemark.sinks.lake import LakeTransaction, LakeTable
from tidemark.sinks.versions import Operation, Version
from tidemark.sources.base import Selection, Source, resolve_change_column, open_table
from tidemark.sources.extract import extract
from tidemark.spec import SOURCE_TIMESTAMP_COLUMN, TableSpec


def repair_drift(
    table: LakeTable,
    source_df: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Reconcile the table with a full extract by changing only the rows that differ, and return those changes.

    Columns in ``ignore``, such as the audit columns, are excluded from the comparison.
    """
    with table.draft() as txn:
        changes_df = materialize(
            build_change_feed(txn.stored(), source_df, keys, ignore), "repairs"
        )
        repaired_version = lake_edits.apply_changes(txn, changes_df, keys)
    if not has_same_rows(
        table.read_version(repaired_version).drop(*ignore), source_df.drop(*ignore)
    ):
        raise ReplicaMismatch(
            f"{table.path} still differs from its source after the repair"
        )
    return changes_df


def sync_soft_deletes(
    table: LakeTable,
    source_df: DataFrame,
    keys: Sequence[str],
    deleted_at: datetime,
    max_delete_share: float = 1.0,
) -> Version:
    """Soft-delete rows whose key is missing from the source, and restore those whose key has reappeared.

    Only the source's key columns are read. Rows that are already soft-deleted keep their deletion timestamp.
    """
    with table.draft() as txn:
        return _sync_soft_deletes(txn, source_df, keys, deleted_at, max_delete_share)


def resync_period(
    table: LakeTable, source_df: DataFrame, keys: Sequence[str], period: Period
) -> Version:
    """Reload a period, including deletes, from a source with unique keys. All other rows are unchanged."""
    in_period = period.condition(source_df)
    with table.draft(table.version()) as txn:
        return lake_edits.replace_where(
            txn, in_period, txn.write(source_df.filter(in_period)), keys
        )


def sweep_table(
    source: Source, spec: TableSpec, targets: Targets, run_time: datetime | None = None
) -> Version:
    """Propagate source deletes to the lake and warehouse, as soft deletes if ``soft_deletes`` is set."""
    table = targets.lake.table(spec.name)
    keys = _get_delete_keys(spec)
    with table.draft(table.version()) as txn:
        landed = _land_verified_extract(source, spec, targets, txn, columns=keys)
        if not spec.allow_empty and not landed.rows_read:
            raise DeleteRefused(
                f"{spec.name}: the source is empty, and allow_empty is not set"
            )
        if spec.soft_deletes:
            version = _sync_soft_deletes(
                txn,
                landed.written.read(),
                keys,
                run_time or utc_now(),
                spec.max_delete_share,
            )
        else:
            stored_df = txn.stored().select(*keys, F.lit(False).alias(IS_DELETED))
            deleted_keys_df = _find_keys_with_stale_delete_flag(
                txn, stored_df, landed.written.read(), keys, spec.max_delete_share
            )
            version = lake_edits.delete_keys(txn, deleted_keys_df)
    targets.update_warehouse(spec)
    return version


def resync_table(
    source: Source,
    spec: TableSpec,
    targets: Targets,
    period: Period,
    run_time: datetime | None = None,
) -> Version:
    """Reload the source rows within ``period`` into the lake and warehouse, leaving the watermark unchanged."""
    table = targets.lake.table(spec.name)
    keys = _get_delete_keys(spec)
    with table.draft(table.version()) as txn:
        landed = _land_verified_extract(
            source, spec, targets, txn, period=period, run_time=run_time
        )
        batch = txn.write(
            latest_per_key(landed.written.read(), keys, spec.version_order)
        )
        in_period = replace(period, column=clean_name(period.column)).condition(
            batch.read()
        )
        version = lake_edits.replace_where(txn, in_period, batch, keys)
    targets.update_warehouse(spec)
    return version


def recover_columns(source: Source, spec: TableSpec, targets: Targets) -> Version:
    """Backfill and retype the ``readable_columns`` that earlier loads stored as nulls, and recompute the row keys.

    Only these columns and the business keys are extracted. The columns stay null in rows missing from the source.
    No rows are added or deleted, and all other values and the watermark are unchanged. The warehouse table is
    replaced because the column types change.
    """
    table = targets.lake.table(spec.name)
    keys = spec.business_keys
    columns = spec.readable_columns
    if not columns or not keys or spec.key_column in keys:
        raise BadSettings(
            f"{spec.name} needs readable_columns, and business keys that do not include the row key"
        )
    with table.draft(table.version()) as txn:
        stored_df = txn.stored()
        source_df = _land_verified_extract(
            source, spec, targets, txn, columns=(*keys, *columns)
        ).written.read()
        backfilled_df = lookup_join(
            stored_df.drop(*columns),
            latest_per_key(source_df, keys, columns),
            keys,
            "left",
        )
        backfilled_df = backfilled_df.select(*stored_df.columns)
        if spec.key_column:
            metadata_columns = [SOURCE_TIMESTAMP_COLUMN] * spec.keep_source_stamp + [
                IS_DELETED,
                DELETED_AT,
            ] * spec.soft_deletes
            unhashed_columns = (*spec.unhashed_columns, *metadata_columns)
            backfilled_df = with_row_key(
                backfilled_df,
                spec.key_column,
                exclude=unhashed_columns,
                null_safe=spec.null_safe_key,
            )
        written = txn.write(backfilled_df)
        validate_row_count(f"the lake copy of {spec.name}", written.rows, txn.base.rows)
        version = txn.publish(Operation.LOAD, written, **{IS_RELOAD: True})
    targets.update_warehouse(spec)
    return version


def verify_table(source: Source, spec: TableSpec, targets: Targets) -> DataFrame:
    """Check all synced columns in the lake and warehouse against the source using ``compare_replicas``."""

    def compare() -> DataFrame:
        replicas = {"lake": targets.lake.table(spec.name).read()}
        if targets.has_warehouse_table(spec):
            replicas["warehouse"] = targets.warehouse.read(
                spec.target_table, spec.key_column
            )
        if spec.soft_deletes:
            replicas = {
                name: df.filter(~F.col(IS_DELETED).eqNullSafe(True))
                for name, df in replicas.items()
            }
        source_df = extract(source, spec)
        return collect_as_frame(
            compare_replicas(
                source_df.select(
                    *get_content_columns(source_df, *filter(None, [spec.key_column]))
                ),
                replicas,
            )
        )

    return targets.retry.call(f"verifying {spec.name}", compare)


def _land_verified_extract(
    source: Source,
    spec: TableSpec,
    targets: Targets,
    txn: LakeTransaction,
    columns: Sequence[str] = ("*",),
    period: Period | None = None,
    run_time: datetime | None = None,
) -> LandedExtract:
    """Land the given lake columns of an extract, verifying its completeness against the source's row counts."""

    def read() -> LandedExtract:
        table = open_table(source, spec)
        scan = table.scan(
            Selection(
                resolve_change_column(table.column_types, spec),
                period=period,
                proves_absence=True,
            )
        )
        audit = targets.audit(run_time)
        return land_extract(
            scan,
            spec,
            table.column_types,
            audit,
            lambda df: txn.write(df.select(*columns)),
        )

    return targets.retry.call(f"reading {spec.name}", read)


def _sync_soft_deletes(
    txn: LakeTransaction,
    source_df: DataFrame,
    keys: Sequence[str],
    deleted_at: datetime,
    max_delete_share: float,
) -> Version:
    stored_df = txn.stored()
    if IS_DELETED not in stored_df.columns:
        raise SchemaMismatch(
            f"{txn.table.path} has no delete marks; load it with soft_deletes"
        )
    is_deleted = F.col(IS_DELETED).eqNullSafe(True)
    assignments = {
        IS_DELETED: ~is_deleted,
        DELETED_AT: F.when(~is_deleted, time_literal(deleted_at)),
    }
    return lake_edits.update_keys(
        txn,
        _find_keys_with_stale_delete_flag(
            txn, stored_df, source_df, keys, max_delete_share
        ),
        assignments,
    )


def _get_delete_keys(spec: TableSpec) -> tuple[str, ...]:
    if spec.is_feed:
        raise DeleteRefused(
            f"{spec.name} is a feed, so a row that the source lacks has not been deleted"
        )
    return spec.required_keys()


def _find_keys_with_stale_delete_flag(
    txn: LakeTransaction,
    stored_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    max_delete_share: float,
) -> DataFrame:
    """Return stored keys that are active but missing from the source, or soft-deleted but present in it.

    Uses a single aggregation over the keys of both sides, so duplicate and hot keys do not cause skew.
    """
    combined_df = stored_df.select(
        *keys, IS_DELETED, F.lit(True).alias("_stored")
    ).unionByName(
        source_df.select(*keys, F.lit(False).alias("_stored")), allowMissingColumns=True
    )
    key_status_df = (
        combined_df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.expr(f"count_if(_stored AND {IS_DELETED} IS NOT TRUE) AS _alive_rows"),
            F.expr(f"bool_or({IS_DELETED} IS TRUE) AS _is_marked"),
            F.expr("bool_or(NOT _stored) AS _in_source"),
        )
    )
    stale_keys_df = txn.write(
        key_status_df.filter("if(_in_source, _is_marked, _alive_rows > 0)")
    ).read()
    if max_delete_share < 1:
        (delete_count,) = stale_keys_df.selectExpr(
            "coalesce(sum(_alive_rows), 0)"
        ).first()
        validate_delete_ratio(
            txn.table.path, delete_count, txn.base.rows, max_delete_share
        )
    return stale_keys_df.select(*keys)
