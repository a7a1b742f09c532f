"""Test streaming loads. The query starts and stops for each input batch, which also exercises checkpoint recovery."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_rows_equal, day_of_2024, create_df, values
from tests.jobs.leads import SPEC, stored
from tests.sessions import session_settings
from tidemark import TableSpec, Targets
from tidemark.runtime.tuning import COMPACT_EVERY_BATCHES
from tidemark.sinks.lake import LakeTable
from tidemark.streaming.deliveries import run_available_now, read_parquet_stream
from tidemark.streaming.mirror import append_stream, cdc_stream, upsert_stream
from tidemark.streaming.progress import progress_stream
from tidemark.streaming.snapshots import SnapshotMirror

VERSIONED_SCHEMA = "id int, status string, rank int"
RANKED_SPEC = replace(SPEC, version_order=("rank",), protect_newer=True)


class FileStreamInput:
    def __init__(self, spark, folder, schema: str):
        folder.mkdir()
        self._folder, self._schema = str(folder), schema
        self.stream = read_parquet_stream(spark, self._folder, schema)

    def deliver(self, writer, *rows) -> None:
        create_df(self._schema, *rows).write.mode("append").parquet(self._folder)
        run_available_now(writer)


@pytest.fixture
def open_inbox(spark, tmp_path):
    return lambda schema: FileStreamInput(spark, tmp_path / "inbox", schema)


def test_late_and_duplicate_records_do_not_overwrite_newer_versions(
    open_inbox, both_targets
):
    source = open_inbox(VERSIONED_SCHEMA)
    writer = upsert_stream(source.stream, RANKED_SPEC, both_targets)
    source.deliver(writer, (1, "third", 3), (1, "first", 1), (2, "first", 1))
    source.deliver(
        writer,
        (1, "second", 2),
        (1, "first", 1),
        (2, "second", 2),
        (3, "unranked", None),
    )
    assert stored(both_targets) == {1: "third", 2: "second", 3: "unranked"}


def test_cdc_reinserts_deleted_row_only_for_newer_version(open_inbox, both_targets):
    source = open_inbox(f"{VERSIONED_SCHEMA}, gone boolean")

    def apply_events(*events) -> dict:
        source.deliver(
            cdc_stream(source.stream, "gone", RANKED_SPEC, both_targets), *events
        )
        return stored(both_targets)

    initial_events = [
        (1, "a", 1, False),
        (2, "a", 1, None),
        (3, "a", 5, False),
        (4, None, 3, True),
        (5, "a", 1, False),
    ]
    assert apply_events(*initial_events) == {1: "a", 2: "a", 3: "a", 5: "a"}
    assert apply_events(
        *((key, None, 3, True) for key in (1, 2, 3, 9)), (5, None, 1, True)
    ) == {3: "a"}
    assert apply_events(
        (1, "late", 2, False), (2, "back", 4, False), (4, "late", 2, False)
    ) == {2: "back", 3: "a"}
    version = both_targets.lake.table(SPEC.name).version()
    apply_events(*initial_events, (2, None, 3, True))
    assert (
        both_targets.lake.table(SPEC.name).version() == version
        and "gone" not in version.schema.names
    )


def test_stream_compacts_small_files_and_preserves_tombstones(
    spark, open_inbox, both_targets
):
    source = open_inbox(f"{VERSIONED_SCHEMA}, gone boolean")
    table = both_targets.lake.table(SPEC.name)
    with session_settings(spark, {COMPACT_EVERY_BATCHES.setting: "2"}):
        writer = cdc_stream(source.stream, "gone", RANKED_SPEC, both_targets)
    source.deliver(
        writer,
        (1, "a", 1, False),
        (2, "a", 1, False),
        (3, "a", 1, False),
        (4, None, 3, True),
    )
    source.deliver(writer, (1, "b", 2, False), (2, None, 3, True))
    for compacted_table in (
        table,
        LakeTable(both_targets.lake.state(SPEC.name).child("deletes")),
    ):
        assert (
            len(compacted_table.version().parts),
            compacted_table.version().superseded,
        ) == (1, ())
    source.deliver(
        writer, (2, "late", 2, False), (3, "b", 2, False), (4, "late", 2, False)
    )
    assert stored(both_targets) == {1: "b", 3: "b"} and len(table.version().parts) == 2


def test_upsert_stream_requires_version_order(open_inbox, targets):
    with pytest.raises(ValueError, match="version_order"):
        upsert_stream(open_inbox(VERSIONED_SCHEMA).stream, SPEC, targets)


@pytest.mark.parametrize("load", [upsert_stream, append_stream])
def test_batch_replay_after_failure_is_idempotent(
    open_inbox, targets, monkeypatch, load
):
    source = open_inbox(VERSIONED_SCHEMA)
    writer = load(source.stream, RANKED_SPEC, targets)
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(Targets, "update_warehouse", Mock(side_effect=ConnectionError))
        source.deliver(writer, (1, "a", 1), (2, "a", 1))
    table = targets.lake.table(SPEC.name)
    version = table.version()
    run_available_now(writer)
    assert table.version() == version and stored(targets) == {1: "a", 2: "a"}


def test_append_stream_deduplicates_by_content_across_batches(
    any_scale, open_inbox, targets
):
    source = open_inbox("id int, status string, bid int")
    writer = append_stream(
        source.stream, TableSpec("log", "row_key"), targets, {"bid": "money"}
    )
    source.deliver(writer, (1, "a", 1), (1, "a", 2), (None, None, None))
    source.deliver(writer, (1, "a", 3), (1, "b", 1), (None, None, None))
    assert values(targets.lake.table("log").read(), "status") == [None, "a", "b"]


def test_snapshot_deletes_no_rows_until_complete(open_inbox, both_targets):
    source = open_inbox("extract int, id int, status string")

    def create_mirror() -> SnapshotMirror:
        return SnapshotMirror(source.stream, "extract", SPEC, both_targets)

    source.deliver(create_mirror().writer(), (1, 1, "a"), (1, 2, "a"))
    assert both_targets.lake.table(SPEC.name).current() is None
    source.deliver(create_mirror().writer(), (1, 3, "a"), (4, 1, "a"))
    assert stored(both_targets, "since_snapshot") == {1: 1, 2: 1, 3: 1}
    source.deliver(
        create_mirror().writer(), (4, 3, "a"), (5, 1, "b"), (5, 1, "b"), (5, 2, "a")
    )
    assert stored(both_targets, "since_snapshot") == {1: 1, 3: 1}
    create_mirror().finish()
    assert stored(both_targets, "since_snapshot") == {1: 1, 2: 5} and stored(
        both_targets, "copies"
    ) == {1: 2, 2: 1}


@pytest.mark.parametrize("extract", [1, None])
def test_completed_or_null_snapshot_id_fails_stream(open_inbox, targets, extract):
    source = open_inbox("extract int, id int, status string")
    writer = SnapshotMirror(source.stream, "extract", SPEC, targets).writer()
    source.deliver(writer, (1, 1, "a"), (2, 1, "a"))
    with pytest.raises(StreamingQueryException, match="OutOfOrderSnapshot"):
        source.deliver(writer, (extract, 2, "a"))
    assert stored(targets) == {1: "a"}


def test_progress_updates_after_each_batch_and_includes_late_rows(open_inbox, lake):
    source = open_inbox("stamp timestamp_ntz, sent timestamp_ntz")
    writer = progress_stream(source.stream, "stamp", "sent", lake, "progress")
    source.deliver(
        writer,
        (day_of_2024(90), day_of_2024(90 - 1 / 24)),
        (day_of_2024(1), None),
        (None, day_of_2024(1)),
    )
    assert_rows_equal(
        lake.table("progress").read(),
        (day_of_2024(1), 1, 0, day_of_2024(1)),
        (day_of_2024(90), 1, 0, day_of_2024(90)),
    )
    source.deliver(writer, (day_of_2024(1.01), day_of_2024(0)))
    assert_rows_equal(
        lake.table("progress").read(),
        (day_of_2024(1), 2, 1, day_of_2024(1.01)),
        (day_of_2024(90), 1, 0, day_of_2024(90)),
    )
