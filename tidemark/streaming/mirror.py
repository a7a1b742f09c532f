"""Keep a table in sync with a stream of row versions, deletes or log rows.

Rows are deduplicated against the table itself, so late data is always handled, no state store grows without bound,
and replaying a micro-batch after a failure is idempotent. Each micro-batch adds small files, which the stream
compacts periodically so that it does not slow down over time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.jobs.landing import prepare_source_rows
from tidemark.jobs.targets import Targets
from tidemark.operators.key_set import KeySet
from tidemark.operators.merge import MergeRule, latest_per_key, select_rows_to_upsert
from tidemark.runtime.retry import retry_on_conflict
from tidemark.runtime.tuning import COMPACT_EVERY_BATCHES
from tidemark.sinks import lake_edits, upkeep
from tidemark.sinks.lake import LakeTransaction, LakeTable
from tidemark.sinks.versions import Operation, Version
from tidemark.spec import TableSpec
from tidemark.streaming.deliveries import with_checkpoint

ApplyBatchFn = Callable[[LakeTransaction, DataFrame, MergeRule], Version]

# Rewrite a large file only once this fraction of its rows is superseded, so cost scales with the change volume.
MAX_SUPERSEDED_RATIO = 0.2


def upsert_stream(
    stream: DataFrame,
    spec: TableSpec,
    targets: Targets,
    source_types: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Upsert the latest version of each key, handling late, duplicate and out-of-order records."""
    _require_version_order(spec)
    return _build_stream_writer(
        stream, spec, targets, source_types or {}, lake_edits.upsert
    )


def cdc_stream(
    stream: DataFrame,
    is_delete: str,
    spec: TableSpec,
    targets: Targets,
    source_types: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Apply a CDC feed like ``upsert_stream``, with the boolean column ``is_delete`` marking delete events.

    A delete needs only the key and the ``version_order`` columns, and wins ties. Each key's latest delete is stored
    in a tombstone table, so a late-arriving older version cannot reinsert the row. A newer version does reinsert it.
    """
    _require_version_order(spec)
    deletes = LakeTable(targets.lake.state(spec.name).child("deletes"))
    events_df = stream.withColumn(is_delete, F.col(is_delete).eqNullSafe(True))
    spec = replace(spec, unhashed_columns=(*spec.unhashed_columns, is_delete))
    return _build_stream_writer(
        events_df,
        spec,
        targets,
        source_types or {},
        partial(_apply_cdc_events, deletes, is_delete),
        [deletes],
    )


def append_stream(
    stream: DataFrame,
    spec: TableSpec,
    targets: Targets,
    source_types: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Append each key exactly once, no matter how late a duplicate arrives."""
    return _build_stream_writer(
        stream, spec, targets, source_types or {}, lake_edits.append_new
    )


def _require_version_order(spec: TableSpec) -> None:
    if not spec.protect_newer:
        raise ValueError(
            f"{spec.name}: a stream has no order, so it needs version_order and protect_newer"
        )


def _apply_cdc_events(
    deletes: LakeTable,
    is_delete: str,
    draft: LakeTransaction,
    events: DataFrame,
    rule: MergeRule,
) -> Version:
    """Commit a micro-batch's upserts and deletes as a single table version.

    Tombstones are committed first. If the job fails between the commits, the replay reads them and finishes the batch.
    """
    keys = KeySet(events, rule.keys)
    ordering_rule = MergeRule(rule.keys, rule.version_order, protect_newer=True)
    with deletes.draft() as tombstone_txn:
        lake_edits.upsert(
            tombstone_txn,
            events.filter(F.col(is_delete)).select(
                *rule.keys, *ordering_rule.consulted
            ),
            ordering_rule,
        )
    tombstones_df = keys.matching(deletes.read()).withColumn(is_delete, F.lit(True))
    rule = replace(rule, version_order=(*rule.version_order, is_delete))
    latest_df = latest_per_key(
        events.unionByName(tombstones_df, allowMissingColumns=True),
        rule.keys,
        rule.version_order,
    )
    if draft.base is None:
        return lake_edits.upsert(
            draft, latest_df.filter(~F.col(is_delete)).drop(is_delete), ordering_rule
        )
    existing_df = lake_edits.find_matching_rows(draft, keys, events).withColumn(
        is_delete, F.lit(False)
    )
    changes_df = draft.write(select_rows_to_upsert(existing_df, latest_df, rule)).read()
    upserts_df = changes_df.filter(~F.col(is_delete)).drop(is_delete)
    deletes_df = changes_df.filter(F.col(is_delete))
    return lake_edits.apply_patch(
        draft, upserts_df, deletes_df.select(*rule.keys), Operation.UPSERT
    )


def _compact(table: LakeTable, spec: TableSpec) -> Version:
    with table.draft() as txn:
        return upkeep.compact(
            txn, spec.business_keys, max_superseded_share=MAX_SUPERSEDED_RATIO
        )


def _build_stream_writer(
    stream: DataFrame,
    spec: TableSpec,
    targets: Targets,
    source_types: Mapping[str, str],
    apply_batch: ApplyBatchFn,
    auxiliary_tables: Sequence[LakeTable] = (),
) -> DataStreamWriter:
    table = targets.lake.table(spec.name)
    rule = spec.merge_rule
    compaction_interval = COMPACT_EVERY_BATCHES.of(stream.sparkSession)

    def commit_batch(df: DataFrame) -> Version:
        with table.draft() as txn:
            return apply_batch(txn, df, rule)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = prepare_source_rows(batch_df, spec, source_types, targets.audit())
        retry_on_conflict(lambda: commit_batch(prepared_df))
        targets.update_warehouse(spec)
        if compaction_interval and (batch_id + 1) % compaction_interval == 0:
            for lake_table in (table, *auxiliary_tables):
                retry_on_conflict(partial(_compact, lake_table, spec))

    return with_checkpoint(
        stream.writeStream.foreachBatch(process_batch), targets.lake, spec.name
    )
