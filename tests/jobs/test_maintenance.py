from dataclasses import replace

import pytest

from tests.helpers import assert_rows_equal, day_of_2024
from tests.jobs.leads import SPEC, make_leads_source, stored, watermark
from tidemark import restore, sync_table
from tidemark.errors import ConcurrentUpdate
from tidemark.functions.audit import AUDIT_COLUMNS, TO_PROCESS
from tidemark.jobs.maintenance import get_changes_between, mark_processed
from tidemark.sinks.upkeep import compact


def test_restore_rolls_back_lake_warehouse_and_watermark(both_targets):
    sync_table(make_leads_source((1, "good", 1)), SPEC, both_targets)
    sync_table(make_leads_source((1, "bad", 2), (2, "bad", 99)), SPEC, both_targets)
    assert (
        restore(both_targets, SPEC, 1).parts
        == both_targets.lake.table(SPEC.name).version(1).parts
    )
    assert stored(both_targets) == {1: "good"} and watermark(
        both_targets
    ) == day_of_2024(1)
    sync_table(make_leads_source((2, "mended", 2)), SPEC, both_targets)
    assert stored(both_targets) == {1: "good", 2: "mended"}


def test_mark_processed_rejects_stale_version(targets):
    table = targets.lake.table(SPEC.name)
    sync_table(make_leads_source((1, "a", 1)), SPEC, targets)
    processed_version = mark_processed(table, table.version())
    sync_table(make_leads_source((2, "a", 2)), SPEC, targets)
    with pytest.raises(ConcurrentUpdate):
        mark_processed(table, processed_version)
    assert stored(targets, TO_PROCESS) == {1: False, 2: True}


def test_change_feed_returns_net_changes_between_versions(any_scale, targets):
    table = targets.lake.table(SPEC.name)
    spec = replace(SPEC, key_column=None)
    sync_table(make_leads_source((1, "a", 1), (2, "a", 1), (3, "a", 1)), spec, targets)
    sync_table(make_leads_source((1, "b", 2), (2, "b", 2)), spec, targets)
    sync_table(make_leads_source((1, "a", 3), (4, "new", 3)), spec, targets)
    changes_df = get_changes_between(
        table, table.version(1), table.version(), ["id"], ignore=AUDIT_COLUMNS
    )
    assert_rows_equal(
        changes_df.drop(*AUDIT_COLUMNS),
        (2, "b", "update", "status"),
        (4, "new", "insert", None),
    )


def test_change_feed_is_correct_across_restore_and_compaction(targets):
    table = targets.lake.table(SPEC.name)
    spec = replace(SPEC, key_column=None)
    sync_table(make_leads_source((1, "a", 1), (2, "a", 1), (3, "a", 1)), spec, targets)
    reverted_version = table.version(
        sync_table(make_leads_source((1, "undone", 2)), spec, targets).lake_version
    )
    restore(targets, spec, 1)
    sync_table(make_leads_source((2, "b", 2)), spec, targets)
    with table.draft() as draft:
        for version in (draft.base, compact(draft)):
            changes_df = get_changes_between(
                table, reverted_version, version, ["id"], ignore=AUDIT_COLUMNS
            )
            assert_rows_equal(changes_df.select("id", "status"), (1, "a"), (2, "b"))
