"""Test that the warehouse catches up with the lake, regardless of how many versions it lags behind."""

from dataclasses import replace

import pytest

from tests.helpers import assert_rows_equal, day_of_2024, create_df
from tests.jobs.leads import SPEC, make_leads_source, stored
from tidemark import (
    FrameSource,
    JdbcWarehouse,
    Lake,
    Mode,
    adopt_table,
    sweep_table,
    sync_table,
)
from tidemark.errors import DeleteRefused, SchemaMismatch
from tidemark.sinks import upkeep
from tidemark.sinks.versions import Operation, Patch
from tidemark.sinks.warehouse import Load, LoadCounts


def test_lagging_warehouse_receives_only_net_changes(both_targets):
    lake_only = replace(both_targets, warehouse=None)
    sync_table(
        make_leads_source((1, "kept", 1), (2, "a", 1), (3, "a", 1)), SPEC, both_targets
    )
    sync_table(make_leads_source((2, "b", 2), (4, "short-lived", 2)), SPEC, lake_only)
    sweep_table(make_leads_source((1, "kept", 1)), SPEC, lake_only)
    sync_table(make_leads_source((2, "back", 3), (5, "new", 3)), SPEC, lake_only)
    assert both_targets.update_warehouse(SPEC) == LoadCounts(
        inserted=1, updated=1, deleted=1, rows=3
    )
    assert stored(both_targets) == {1: "kept", 2: "back", 5: "new"}
    assert both_targets.update_warehouse(SPEC) is None


def test_next_incremental_run_applies_missed_reload(both_targets):
    sync_table(make_leads_source((1, "a", 1)), SPEC, both_targets)
    sync_table(
        make_leads_source((2, "reloaded", 1)),
        SPEC,
        replace(both_targets, warehouse=None),
        Mode.HISTORICAL,
    )
    sync_table(make_leads_source((3, "new", 2)), SPEC, both_targets)
    assert stored(both_targets) == {2: "reloaded", 3: "new"}


def test_missed_full_sync_is_merged_without_replacing_table(both_targets):
    sync_table(make_leads_source((1, "a", 1), (2, "a", 1)), SPEC, both_targets)
    sync_table(
        make_leads_source((2, "b", 1)),
        SPEC,
        replace(both_targets, warehouse=None),
        Mode.SNAPSHOT,
    )
    report = sync_table(make_leads_source((3, "new", 2)), SPEC, both_targets)
    assert report.warehouse == LoadCounts(inserted=1, updated=1, deleted=1, rows=2)


def test_lake_compaction_sends_no_rows_to_warehouse(both_targets):
    sync_table(make_leads_source((1, "a", 1), (2, "a", 1)), SPEC, both_targets)
    with both_targets.lake.table(SPEC.name).draft() as draft:
        upkeep.compact(draft, everything=True)
    assert both_targets.update_warehouse(SPEC) == LoadCounts(0, 0, 0, 2)


def test_warehouse_table_with_missing_rows_is_reloaded(both_targets, caplog):
    sync_table(make_leads_source((1, "a", 1), (2, "a", 1)), SPEC, both_targets)
    partial_df = both_targets.lake.table(SPEC.name).read().filter("id = 1")
    both_targets.warehouse.overwrite(SPEC.target_table, Load(partial_df, SPEC.keys, 1))
    sync_table(make_leads_source((3, "new", 2)), SPEC, both_targets)
    assert stored(both_targets) == {1: "a", 2: "a", 3: "new"}
    assert "reloading" in caplog.text


@pytest.mark.parametrize("gap", [1, 31, 200])
def test_sends_only_changes_regardless_of_version_gap(both_targets, gap):
    table = both_targets.lake.table(SPEC.name)
    sync_table(make_leads_source((1, "a", 1), (2, "a", 1)), SPEC, both_targets)
    sync_table(
        make_leads_source((2, "b", 2)), SPEC, replace(both_targets, warehouse=None)
    )
    for _ in range(gap - 1):
        table.publish(
            table.version(),
            replace(table.version(), operation=Operation.UPDATE, patch=Patch()),
        )
    assert both_targets.update_warehouse(SPEC) == LoadCounts(
        inserted=0, updated=1, deleted=0, rows=2
    )
    assert stored(both_targets) == {1: "a", 2: "b"}


def test_falls_back_to_full_merge_when_missed_versions_have_expired(both_targets):
    sync_table(make_leads_source((1, "a", 1), (2, "a", 1)), SPEC, both_targets)
    for day in (2, 3):
        sync_table(
            make_leads_source((2, str(day), day)),
            SPEC,
            replace(both_targets, warehouse=None),
        )
    assert upkeep.expire_versions(
        both_targets.lake.table(SPEC.name), keep_versions=1
    ).removed
    assert both_targets.update_warehouse(SPEC) == LoadCounts(
        inserted=0, updated=2, deleted=0, rows=2
    )
    assert stored(both_targets) == {1: "a", 2: "3"}


def test_full_sync_with_column_type_change_does_not_replace_warehouse_table(
    both_targets,
):
    sync_table(make_leads_source((1, "a", 1)), SPEC, both_targets)
    with pytest.raises(SchemaMismatch, match="historical"):
        sync_table(
            FrameSource({"leads": create_df("id int, status int", (1, 7))}),
            SPEC,
            both_targets,
            Mode.SNAPSHOT,
        )
    assert_rows_equal(
        both_targets.warehouse.read(SPEC.target_table).select("status"), ["a"]
    )


@pytest.fixture
def inherited(spark, targets, database, tmp_path):
    """Yield targets with no sync state and a warehouse table loaded by another job, with an extra column and index."""
    targets = replace(targets, warehouse=JdbcWarehouse(database))
    other_job_targets = replace(targets, lake=Lake(spark, f"{tmp_path}/other"))
    sync_table(
        make_leads_source(*((key, "a", 1) for key in (1, 2, 3))),
        SPEC,
        other_job_targets,
    )
    with database.transaction() as transaction:
        transaction.execute(
            """ALTER TABLE "stg_leads" ADD note VARCHAR(9) DEFAULT 'new'"""
        )
        transaction.execute("""UPDATE "stg_leads" SET note = 'old'""")
        transaction.execute('CREATE INDEX by_id ON "stg_leads" ("id", note)')
    yield targets
    with database.transaction() as transaction:
        # This fails if the table has been replaced.
        transaction.execute("DROP INDEX by_id")


def read_warehouse_notes(targets):
    return targets.warehouse.read(SPEC.target_table).select("id", "status", "note")


def test_inherited_table_preserves_extra_column_and_index_across_sync_modes(inherited):
    source = make_leads_source((1, "a", 1), (2, "b", 5), (4, "a", 5))
    adopt_table(source, SPEC, inherited, day_of_2024(1))
    sync_table(source, SPEC, inherited)
    assert_rows_equal(
        read_warehouse_notes(inherited),
        (1, "a", "old"),
        (2, "b", "old"),
        (4, "a", "new"),
    )
    sync_table(make_leads_source((2, "c", 6)), SPEC, inherited)
    sync_table(
        make_leads_source((2, "c", 6), (4, "d", 7)), SPEC, inherited, Mode.SNAPSHOT
    )
    assert_rows_equal(read_warehouse_notes(inherited), (2, "c", "old"), (4, "d", "new"))


def test_initial_run_merges_duplicate_and_null_keys_into_inherited_table(inherited):
    sync_table(
        make_leads_source((1, "b", 2), (2, "b", 2), (2, "c", 2), (None, "b", 2)),
        SPEC,
        inherited,
    )
    assert_rows_equal(
        read_warehouse_notes(inherited),
        (1, "b", "old"),
        (2, "b", "new"),
        (2, "c", "new"),
        (None, "b", "new"),
    )


@pytest.mark.parametrize("guard", [{"max_delete_share": 0.5}, {"is_feed": True}])
def test_inherited_table_is_guarded_against_mass_deletes(inherited, guard):
    adopt_table(make_leads_source(), SPEC, inherited, watermark=None)
    sync_table(make_leads_source(), SPEC, inherited)
    with pytest.raises(DeleteRefused):
        sync_table(make_leads_source((1, "b", 2)), replace(SPEC, **guard), inherited)
    assert_rows_equal(
        read_warehouse_notes(inherited), *((key, "a", "old") for key in (1, 2, 3))
    )
