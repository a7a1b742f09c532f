from dataclasses import replace
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from tests.helpers import (
    list_data_folders,
    day_of_2024,
    create_df,
    list_published_folders,
)
from tests.jobs.leads import SPEC, make_leads_source, stored, watermark
from tidemark import (
    Action,
    FrameSource,
    Mode,
    Outcome,
    TableSpec,
    adopt_table,
    sync_table,
)
from tidemark.errors import BadSettings, DeleteRefused, SchemaMismatch
from tidemark.functions.audit import AUDIT_COLUMNS, CREATED_DATE, LAST_UPDATE_DATE
from tidemark.sinks.warehouse import LoadCounts
from tidemark.sinks.watermarks import Watermark


def test_initial_run_loads_all_rows_and_sets_watermark_from_source_timestamp(
    both_targets,
):
    report = sync_table(
        make_leads_source((1, "a", 3), (2, "b", None)),
        SPEC,
        both_targets,
        run_time=day_of_2024(50),
    )
    assert both_targets.lake.table("leads").read().columns == [
        "lead_key",
        "id",
        "status",
        *AUDIT_COLUMNS,
    ]
    assert stored(both_targets, LAST_UPDATE_DATE) == {
        1: day_of_2024(50),
        2: day_of_2024(50),
    }
    assert (
        report.outcome,
        report.rows_read,
        report.lake_rows,
        report.warehouse_rows,
    ) == (Outcome.LOADED, 2, 2, 2)
    assert watermark(both_targets) == day_of_2024(3)


def test_incremental_run_upserts_rows_after_watermark_and_preserves_others(
    both_targets,
):
    sync_table(
        make_leads_source((1, "a", 1), (2, "a", 3), (3, "a", 3)), SPEC, both_targets
    )
    report = sync_table(
        make_leads_source((2, "same stamp", 3), (3, "changed", 4), (4, "added", 5)),
        SPEC,
        both_targets,
    )
    assert stored(both_targets) == {1: "a", 2: "a", 3: "changed", 4: "added"}
    assert (report.action, report.rows_read, report.warehouse) == (
        Action.UPSERT,
        2,
        LoadCounts(1, 1, 0, 4),
    )
    assert watermark(both_targets) == day_of_2024(5)


def test_snapshot_run_deletes_missing_rows_and_deduplicates_by_key(both_targets):
    sync_table(
        make_leads_source((1, "a", 9), (2, "a", 1), (2, "a", 1)), SPEC, both_targets
    )
    report = sync_table(
        make_leads_source((2, "b", 1), (3, "c", 2), (3, "c", 2)),
        SPEC,
        both_targets,
        Mode.SNAPSHOT,
    )
    assert stored(both_targets) == {2: "b", 3: "c"}
    assert (report.churn.inserted, report.churn.matched, report.churn.deleted) == (
        1,
        1,
        1,
    )
    assert watermark(both_targets) == day_of_2024(2)


def test_column_type_change_requires_historical_run(both_targets):
    sync_table(make_leads_source((1, "a", 1)), SPEC, both_targets)
    retyped_source = FrameSource(
        {
            "leads": create_df(
                "id int, status int, etl_last_update_date timestamp_ntz",
                (2, 7, day_of_2024(2)),
            )
        }
    )
    with pytest.raises(SchemaMismatch):
        sync_table(retyped_source, SPEC, both_targets)
    assert watermark(both_targets) == day_of_2024(1)
    sync_table(retyped_source, SPEC, both_targets, Mode.HISTORICAL)
    assert stored(both_targets) == {2: 7}


@pytest.mark.parametrize("mode", [Mode.INCREMENTAL, Mode.SNAPSHOT])
def test_new_source_column_propagates_to_lake_and_warehouse(both_targets, mode):
    sync_table(make_leads_source((1, "a", 1)), SPEC, both_targets)
    schema = "id int, added int, status string, etl_last_update_date timestamp_ntz"
    source = FrameSource(
        {
            "leads": create_df(
                schema, (1, None, "a", day_of_2024(1)), (2, 7, "b", day_of_2024(2))
            )
        }
    )
    sync_table(source, SPEC, both_targets, mode)
    assert stored(both_targets, "added") == {1: None, 2: 7}


def test_unconfigured_table_always_uses_full_load_and_skips_warehouse(targets):
    targets = replace(targets, warehouse=Mock(spec=[]))
    spec = TableSpec("leads")
    sync_table(make_leads_source((1, "a", 9)), spec, targets)
    assert (
        sync_table(
            make_leads_source((2, "older", 1), (3, "unstamped", None)), spec, targets
        ).action
        == Action.OVERWRITE
    )
    assert stored(replace(targets, warehouse=None)) == {2: "older", 3: "unstamped"}


@pytest.mark.parametrize("key", ["ID", "etl_last_update_date"])
def test_initial_run_rejects_business_key_that_would_not_be_stored(targets, key):
    with pytest.raises(BadSettings, match=key):
        sync_table(
            make_leads_source((1, "a", 1)), replace(SPEC, business_keys=(key,)), targets
        )


def test_overlap_captures_late_arriving_rows_without_rewinding_watermark(targets):
    spec = replace(SPEC, overlap=timedelta(days=2))
    sync_table(make_leads_source((1, "a", 5)), spec, targets)
    sync_table(make_leads_source((2, "late", 4), (3, "too late", 3)), spec, targets)
    assert stored(targets) == {1: "a", 2: "late"} and watermark(targets) == day_of_2024(
        5
    )


def test_future_timestamp_logs_warning(targets, caplog):
    sync_table(make_leads_source((1, "a", 1_000_000)), SPEC, targets)
    assert "stamp in the future" in caplog.text


def test_backlog_can_be_processed_in_batches(targets):
    source = make_leads_source((1, "a", None), (2, "a", 2), (3, "a", 3), (4, "a", 4))
    assert [
        sync_table(source, SPEC, targets, until=until).rows_read
        for until in (day_of_2024(2), day_of_2024(3), None)
    ] == [2, 1, 1]
    assert len(stored(targets)) == 4


def test_timestamp_ltz_change_column_works_in_any_session_time_zone(
    any_scale, spark, targets
):
    spec = replace(SPEC, change_column="changed at")
    df = spark.range(3).selectExpr(
        "id", "timestamp_seconds(1704067200 + id) AS `changed at`"
    )
    sync_table(FrameSource({"leads": df.filter("id = 0")}), spec, targets)
    assert watermark(targets) == day_of_2024(1)
    assert sync_table(FrameSource({"leads": df}), spec, targets).rows_read == 2


def test_changed_only_skips_unchanged_rows_and_preserves_created_date(both_targets):
    spec = replace(SPEC, changed_only=True)
    initial_source = make_leads_source(
        (1, "same", 1),
        (2, "a", 1),
        (3, "gone", 1),
        *[(4, "twice", 1), (5, "twice", 1)] * 2,
    )
    sync_table(initial_source, spec, both_targets, run_time=day_of_2024(10))
    updated_source = make_leads_source(
        (1, "same", 2), (2, "b", 1), (4, "twice", 1), (5, "once", 1), (6, "new", 1)
    )
    sync_table(updated_source, spec, both_targets, Mode.SNAPSHOT, day_of_2024(20))
    assert stored(both_targets, CREATED_DATE) == {
        1: day_of_2024(10),
        2: day_of_2024(10),
        4: day_of_2024(10),
        5: day_of_2024(10),
        6: day_of_2024(20),
    }
    assert stored(both_targets, LAST_UPDATE_DATE) == {
        1: day_of_2024(10),
        2: day_of_2024(20),
        4: day_of_2024(20),
        5: day_of_2024(20),
        6: day_of_2024(20),
    }


def test_full_sync_can_preserve_created_date(targets):
    spec = replace(SPEC, keep_created_date=True)
    sync_table(
        make_leads_source((1, "a", 1), (2, "a", 1)),
        spec,
        targets,
        run_time=day_of_2024(10),
    )
    sync_table(
        make_leads_source((2, "b", 2), (3, "a", 2)),
        spec,
        targets,
        Mode.SNAPSHOT,
        day_of_2024(20),
    )
    assert stored(targets, CREATED_DATE) == {2: day_of_2024(10), 3: day_of_2024(20)}


def test_watermark_advances_even_if_no_rows_changed(targets):
    spec = replace(SPEC, changed_only=True)
    versions = [
        sync_table(
            make_leads_source((1, "a", day)), spec, targets, Mode.SNAPSHOT
        ).lake_version
        for day in (1, 1, 2)
    ]
    assert versions == [1, 1, 2] and watermark(targets) == day_of_2024(2)


def test_upsert_by_row_key_logs_warning(targets, caplog):
    for day in (1, 2):
        sync_table(
            make_leads_source((1, str(day), day)),
            replace(SPEC, business_keys=()),
            targets,
        )
    assert "stays beside its new version" in caplog.text


@pytest.mark.parametrize(
    "remaining", [[(1, "a", 2)], []], ids=["most rows", "all rows"]
)
def test_rejects_full_sync_exceeding_delete_threshold(targets, remaining):
    spec = replace(SPEC, max_delete_share=0.5)
    sync_table(make_leads_source((1, "a", 1), (2, "a", 1), (3, "a", 1)), spec, targets)
    with pytest.raises(DeleteRefused):
        sync_table(make_leads_source(*remaining), spec, targets, Mode.SNAPSHOT)
    table = targets.lake.table("leads")
    assert (table.version().number, watermark(targets)) == (1, day_of_2024(1))
    assert list_data_folders(table) == list_published_folders(table)


def test_empty_source_truncates_targets_only_on_full_sync_with_allow_empty(
    both_targets,
):
    sync_table(make_leads_source((1, "a", 1)), SPEC, both_targets)
    allow_empty_spec = replace(SPEC, allow_empty=True)
    assert (
        sync_table(make_leads_source(), SPEC, both_targets, Mode.HISTORICAL).outcome
        == Outcome.EMPTY
    )
    assert (
        sync_table(
            make_leads_source(), allow_empty_spec, both_targets, Mode.INCREMENTAL
        ).outcome
        == Outcome.EMPTY
    )
    assert stored(both_targets) == {1: "a"}
    sync_table(make_leads_source(), allow_empty_spec, both_targets, Mode.SNAPSHOT)
    assert stored(both_targets) == {} and watermark(both_targets) == day_of_2024(1)


@pytest.mark.parametrize("step", ["warehouse", "watermark"])
def test_next_run_recovers_from_failure_after_lake_write(
    both_targets, monkeypatch, step
):
    sync_table(make_leads_source((1, "a", 1)), SPEC, both_targets)
    source = make_leads_source((1, "b", 2), (2, "b", 2))
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patch_target = (
            (both_targets.warehouse, "patch")
            if step == "warehouse"
            else (Watermark, "store")
        )
        patcher.setattr(*patch_target, Mock(side_effect=ConnectionError))
        sync_table(source, SPEC, both_targets)
    assert watermark(both_targets) == day_of_2024(1)
    assert sync_table(source, SPEC, both_targets).rows_read == 2
    assert stored(both_targets) == {1: "b", 2: "b"} and watermark(
        both_targets
    ) == day_of_2024(2)


def test_retries_after_concurrent_update_without_publishing_stale_extract(targets):
    sync_table(make_leads_source((1, "a", 1)), SPEC, targets)
    stale_source = make_leads_source((1, "stale", 2))
    fresh_source = make_leads_source((1, "fresh", 3))

    def open_with_concurrent_sync():
        sync_table(fresh_source, SPEC, targets)
        yield stale_source.open(SPEC)
        yield fresh_source.open(SPEC)

    report = sync_table(
        Mock(open=Mock(side_effect=open_with_concurrent_sync())),
        SPEC,
        targets,
        Mode.SNAPSHOT,
    )
    assert report.read_attempts == 2
    assert stored(targets) == {1: "fresh"} and watermark(targets) == day_of_2024(3)


def test_source_is_scanned_once_per_run(both_targets):
    sync_table(make_leads_source((1, "a", 1)), SPEC, both_targets)
    # The status is nondeterministic, so the lake and warehouse match only if both come from a single evaluation.
    nondeterministic_df = both_targets.lake.spark.range(2).selectExpr(
        "int(id) AS id",
        "reflect('java.util.UUID', 'randomUUID') AS status",
        "localtimestamp() AS etl_last_update_date",
    )
    sync_table(FrameSource({"leads": nondeterministic_df}), SPEC, both_targets)
    assert len(stored(both_targets)) == 2


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, both_targets):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    df = spark.range(100, numPartitions=2).selectExpr("id", "'a' AS status")
    report = sync_table(
        FrameSource({"leads": df.mapInArrow(fail_on_first_attempt, df.schema)}),
        SPEC,
        both_targets,
    )
    assert (report.read_attempts, report.rows_read, len(stored(both_targets))) == (
        1,
        100,
        100,
    )


@pytest.mark.parametrize(
    "mark, action, rows_read",
    [(day_of_2024(2), Action.UPSERT, 1), (None, Action.MIRROR, 3)],
)
def test_adopted_table_resumes_from_previous_job_watermark(
    both_targets, mark, action, rows_read
):
    source = make_leads_source((1, "a", None), (2, "b", 2), (3, "c", 3))
    adopt_table(source, SPEC, both_targets, mark)
    report = sync_table(source, SPEC, both_targets)
    assert (report.action, report.old_watermark, report.rows_read) == (
        action,
        mark,
        rows_read,
    )
    adopt_table(source, SPEC, both_targets, day_of_2024(1))
    assert stored(both_targets) == {1: "a", 2: "b", 3: "c"} and watermark(
        both_targets
    ) == day_of_2024(3)
