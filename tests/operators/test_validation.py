from tests.helpers import assert_rows_equal, create_df
from tidemark.jobs.quarantine import quarantine_invalid_rows


def test_rows_are_accepted_or_quarantined_with_first_failure_reason(any_scale, lake):
    rows = [
        (1, "a"),
        *[(2, None)] * 5,
        (3, None),
        *[(3, "")] * 4,
        (None, "a"),
        (None, "a"),
        (None, "b"),
    ]
    quarantine_table = lake.table("quarantine")
    valid_df = quarantine_invalid_rows(
        create_df("id int, note string", *rows), ["id"], quarantine_table
    )
    assert_rows_equal(valid_df, (1, "a"), (2, None))
    assert_rows_equal(
        quarantine_table.read(),
        (2, None, "repeat", 5, 4),
        (3, None, "conflict", 1, 1),
        (3, "", "conflict", 4, 4),
        (None, "a", "null_key", 2, 2),
        (None, "b", "null_key", 1, 1),
    )
