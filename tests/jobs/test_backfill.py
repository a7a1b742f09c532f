from datetime import datetime

import pytest

from tests.helpers import day_of_2024, create_df
from tests.jobs.leads import SPEC, stored, watermark
from tidemark import FrameSource, MonthlyBackfill, sync_table
from tidemark.errors import SchemaMismatch

SCHEMA = (
    "id int, status string, created timestamp_ntz, etl_last_update_date timestamp_ntz"
)
CREATED_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    day_of_2024(1),
    day_of_2024(40),
    datetime(9999, 12, 31),
    None,
]
ROWS = [
    (key, "a", created, day_of_2024(key + 1))
    for key, created in enumerate(CREATED_TIMESTAMPS)
]


class FailingBackfill(MonthlyBackfill):
    def record(self, progress) -> None:
        if len(progress.loaded_in) == 3:
            raise ConnectionError
        super().record(progress)


def make_source(rows, schema: str = SCHEMA) -> FrameSource:
    return FrameSource({SPEC.name: create_df(schema, *rows)})


def fail_backfill_in_third_chunk(targets) -> MonthlyBackfill:
    backfill = FailingBackfill(make_source(ROWS), SPEC, targets, "created")
    with pytest.raises(ConnectionError):
        backfill.run()
    return backfill


def test_failed_backfill_publishes_nothing_and_resumes_after_completed_chunks(
    both_targets,
):
    completed_parts = fail_backfill_in_third_chunk(both_targets).progress().parts
    assert (
        both_targets.lake.table(SPEC.name).current() is None
        and watermark(both_targets) is None
    )

    resumed = MonthlyBackfill(make_source(ROWS), SPEC, both_targets, "created")
    version = resumed.run()
    assert resumed.progress().loaded_in == {
        "2023-12": 1,
        "2024-01": 1,
        "2024-02": 2,
        "9999-12": 2,
        "unknown": 2,
    }
    assert set(completed_parts) < set(version.parts)
    assert len(stored(both_targets)) == len(ROWS) and watermark(
        both_targets
    ) == day_of_2024(5)
    assert resumed.run() == version


def test_first_incremental_run_captures_changes_to_completed_chunks(targets):
    fail_backfill_in_third_chunk(targets)
    updated_source = make_source(
        [
            (0, "early chunk", CREATED_TIMESTAMPS[0], day_of_2024(8)),
            *ROWS[1:4],
            (4, "late chunk", None, day_of_2024(9)),
        ]
    )
    MonthlyBackfill(updated_source, SPEC, targets, "created").run()
    sync_table(updated_source, SPEC, targets)
    assert stored(targets) == {
        0: "early chunk",
        1: "a",
        2: "a",
        3: "a",
        4: "late chunk",
    }


def test_rejects_schema_mismatch_between_chunks(targets):
    fail_backfill_in_third_chunk(targets)
    with pytest.raises(SchemaMismatch):
        MonthlyBackfill(
            make_source(ROWS, SCHEMA.replace("id int", "id bigint")),
            SPEC,
            targets,
            "created",
        ).run()


def test_empty_source_creates_no_table(targets):
    assert MonthlyBackfill(make_source([]), SPEC, targets, "created").run() is None
    assert targets.lake.table(SPEC.name).current() is None
