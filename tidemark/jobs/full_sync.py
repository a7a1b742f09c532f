"""Merge a full extract into a lake table: update matched keys, insert new ones and delete missing ones atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import validate_row_count, validate_delete_ratio
from tidemark.functions.audit import AUDIT_COLUMNS, CREATED_DATE
from tidemark.jobs.landing import LandedExtract
from tidemark.operators.changes import Churn, build_change_feed, count_churn
from tidemark.operators.merge import (
    MergeRule,
    latest_per_key,
    deduplicate_with_count,
    evolve_schema,
    select_rows_to_upsert,
)
from tidemark.sinks import lake_edits
from tidemark.sinks.lake import LakeTransaction
from tidemark.sinks.versions import Operation, Version
from tidemark.spec import SOURCE_TIMESTAMP_COLUMN, TableSpec


def merge_full_extract(
    transaction: LakeTransaction, landed: LandedExtract, spec: TableSpec
) -> tuple[Version, Churn]:
    """Merge the extract and publish the result, failing if deletes would exceed the spec's threshold.

    Change counts and the delete check compare keys only. Unless ``changed_only`` is set, every matched row is
    fully replaced, so the result is the extract deduplicated by key and no existing rows need to be copied.
    """
    source_df = landed.written.read()
    target_df = transaction.stored() if transaction.base else source_df.limit(0)
    churn = count_churn(target_df, source_df, spec.keys)
    validate_delete_ratio(
        spec.name, churn.deleted, churn.target_rows, spec.max_delete_share
    )
    has_duplicates = churn.source_keys < landed.rows_read
    if has_duplicates:
        source_df = latest_per_key(source_df, spec.keys, spec.version_order)
    if spec.changed_only and transaction.base:
        staged_changes = transaction.write(
            _compute_change_feed(
                evolve_schema(target_df, source_df), source_df, spec, churn
            )
        )
        return (
            lake_edits.apply_changes(transaction, staged_changes.read(), spec.keys),
            churn,
        )
    preserve_created_date = spec.keep_created_date and churn.matched > 0
    if preserve_created_date:
        source_df = select_rows_to_upsert(
            target_df, source_df, MergeRule(spec.keys, keep=(CREATED_DATE,))
        )
    write_result = (
        transaction.write(source_df)
        if has_duplicates or preserve_created_date
        else landed.written
    )
    validate_row_count(
        f"the lake copy of {spec.name}", write_result.rows, churn.source_keys
    )
    return transaction.publish(Operation.MIRROR, write_result), churn


def _compute_change_feed(
    target_df: DataFrame, source_df: DataFrame, spec: TableSpec, churn: Churn
) -> DataFrame:
    """Build a change feed by diffing the target against an extract with unique keys. Updates keep their created date."""
    if churn.target_keys < churn.target_rows:
        # An initial load retains duplicate keys, so deduplicating them must also count as a change.
        target_df = deduplicate_with_count(target_df, spec.keys, "_copies")
        source_df = source_df.withColumn("_copies", F.lit(1).cast("bigint"))
    ignored_columns = (*AUDIT_COLUMNS, SOURCE_TIMESTAMP_COLUMN, *spec.unhashed_columns)
    return build_change_feed(
        target_df, source_df, spec.keys, ignored_columns, keep=(CREATED_DATE,)
    ).drop("_copies")
