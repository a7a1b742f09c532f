"""Row-level changes to a lake table, each committed as one version.

An edit scans only the columns that it filters on. It writes the new rows and the positions of the superseded rows
without rewriting existing files (merge-on-read), so write volume scales with the change rather than the table.
Batches are read more than once and must be deterministic, as staged files are.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import all_not_null, quoted
from tidemark.operators.changes import ACTION, CHANGED_COLUMNS
from tidemark.operators.key_set import KeySet, require_non_null_keys
from tidemark.operators.merge import (
    MergeRule,
    latest_per_key,
    require_compatible_schema,
    select_rows_to_upsert,
)
from tidemark.runtime.threads import parallel_map
from tidemark.sinks.lake import LakeTransaction
from tidemark.sinks.parquet_writes import WriteResult
from tidemark.sinks.versions import Operation, Patch, Version


def upsert(draft: LakeTransaction, batch: DataFrame, rule: MergeRule) -> Version:
    """Upsert one row per key in the batch, creating the table or adding columns as needed."""
    incoming_df = latest_per_key(batch, rule.keys, rule.version_order)
    if draft.base is None:
        write_result = draft.write(incoming_df)
        require_non_null_keys(write_result.read(), rule.keys)
        return draft.amend(Operation.UPSERT, write_result, Patch(write_result.parts))

    key_set = KeySet(batch, rule.keys)
    matched_df = find_matching_rows(draft, key_set, batch)
    if rule.consulted:
        incoming_df = select_rows_to_upsert(matched_df, incoming_df, rule)
    if rule.protect_newer:
        # Supersede only the keys that were actually upserted. A replayed batch has none.
        write_result = draft.write(incoming_df)
        if write_result.rows:
            draft.supersede(
                find_matching_rows(
                    draft, key_set.narrowed_to(write_result.read()), batch
                )
            )
    else:
        (write_result,) = _replace_rows(draft, matched_df, incoming_df)
    return draft.amend(Operation.UPSERT, write_result, Patch(write_result.parts))


def append_new(draft: LakeTransaction, batch: DataFrame, rule: MergeRule) -> Version:
    """Insert one row for each key in the batch that is not already in the table.

    If the key has columns besides the row key, only those are used to look up existing keys,
    so the batch is hashed just once.
    """
    lookup_keys = KeySet(
        batch, [key for key in rule.keys if key != rule.fingerprint] or rule.keys
    )
    new_df = latest_per_key(batch, rule.keys, rule.version_order)
    if draft.base:
        existing_keys_df = (
            find_matching_rows(draft, lookup_keys, batch).select(*rule.keys).distinct()
        )
        new_df = new_df.join(
            existing_keys_df.hint("merge"), list(rule.keys), "left_anti"
        ).select(*batch.columns)
    write_result = draft.write(new_df)
    return draft.amend(Operation.APPEND, write_result, Patch(write_result.parts))


def apply_patch(
    draft: LakeTransaction,
    upserts_df: DataFrame,
    deletes_df: DataFrame,
    operation: Operation,
) -> Version:
    """Upsert ``upserts_df`` and delete the keys in ``deletes_df``, which must contain only key columns.

    Keys must be unique across both DataFrames.
    """
    key_set = KeySet(
        upserts_df.select(*deletes_df.columns).union(deletes_df), deletes_df.columns
    )
    upserted, deleted = _replace_rows(
        draft, find_matching_rows(draft, key_set, upserts_df), upserts_df, deletes_df
    )
    return draft.amend(operation, upserted, Patch(upserted.parts, deleted.parts))


def apply_changes(
    draft: LakeTransaction, changes_df: DataFrame, keys: Sequence[str]
) -> Version:
    """Apply the inserts, updates and deletes produced by ``build_change_feed``."""
    is_delete = F.col(ACTION) == "delete"
    upserts_df = changes_df.filter(~is_delete).drop(ACTION, CHANGED_COLUMNS)
    return apply_patch(
        draft, upserts_df, changes_df.filter(is_delete).select(*keys), Operation.MIRROR
    )


def delete_keys(draft: LakeTransaction, chosen: DataFrame) -> Version:
    """Delete the rows whose key is in ``chosen``, which must contain only key columns and no duplicates."""
    return apply_patch(draft, draft.stored().limit(0), chosen, Operation.DELETE)


def replace_where(
    draft: LakeTransaction, condition: Column, batch: WriteResult, keys: Sequence[str]
) -> Version:
    """Replace the rows matching a condition with a staged batch that has unique keys.

    Existing rows that share a key with the batch are also replaced, since a row may have moved into the range.
    """
    batch_keys = KeySet(batch.read(), keys)
    moved_in_df = find_matching_rows(draft, batch_keys, batch.read()).filter(
        ~condition.eqNullSafe(True)
    )
    in_range_df = draft.locate(lambda df: df.filter(condition), batch.schema)
    deletes_df = batch_keys.not_matching(
        in_range_df.filter(all_not_null(keys)).select(*keys)
    ).distinct()
    (deleted,) = _replace_rows(draft, in_range_df.unionByName(moved_in_df), deletes_df)
    return draft.amend(Operation.REPLACE, batch, Patch(batch.parts, deleted.parts))


def update_keys(
    draft: LakeTransaction, chosen: DataFrame, values: Mapping[str, Column]
) -> Version:
    """Update the rows whose key is in ``chosen``, which must contain only key columns."""
    write_result = _update(
        draft, draft.locate(KeySet(chosen, chosen.columns).matching), values
    )
    return draft.amend(Operation.UPDATE, write_result, Patch(write_result.parts))


def clear_flag(draft: LakeTransaction, flag: str) -> Version:
    """Set a boolean column to false in every row. The flag is local bookkeeping, so the change is not replicated."""
    write_result = _update(
        draft, draft.locate(lambda df: df.filter(F.col(flag))), {flag: F.lit(False)}
    )
    return draft.amend(Operation.UPDATE, write_result, Patch(), **draft.base.properties)


def find_matching_rows(
    draft: LakeTransaction, key_set: KeySet, batch: DataFrame
) -> DataFrame:
    """Return the rows matching the keys, with their positions, in the batch's schema, which must be compatible."""
    matched_df = draft.locate(key_set.matching, batch.schema)
    require_compatible_schema(draft.base.schema, batch.schema)
    return matched_df


def _update(
    draft: LakeTransaction, matched_df: DataFrame, values: Mapping[str, Column]
) -> WriteResult:
    updated_df = matched_df.withColumns(dict(values)).select(
        *map(quoted, draft.base.schema.names)
    )
    return _replace_rows(draft, matched_df, updated_df)[0]


def _replace_rows(
    draft: LakeTransaction, superseded_df: DataFrame, *new_dfs: DataFrame
) -> list[WriteResult]:
    """Mark existing rows as superseded while writing and counting the new rows in parallel."""

    def write_and_count(df: DataFrame) -> tuple[WriteResult, int]:
        write_result = draft.write(df)
        return write_result, write_result.rows

    tasks = [
        partial(draft.supersede, superseded_df),
        *(partial(write_and_count, df) for df in new_dfs),
    ]
    return [
        write_result
        for write_result, _ in parallel_map(draft.table.spark, call, tasks)[1:]
    ]
