import pytest

from tests.helpers import assert_rows_equal, day_of_2024, create_df
from tidemark.operators.blind_spots import (
    compute_batch_watermarks,
    find_undetected_changes,
    find_missed_versions,
    evaluate_overlap_margins,
)

MICROS_PER_DAY = 86_400_000_000


@pytest.fixture
def loaded():
    return create_df("stamp timestamp_ntz", [day_of_2024(5)], [None])


@pytest.fixture
def changes():
    return create_df(
        "commit int, batch int, id int, stamp timestamp_ntz",
        (1, 1, 1, day_of_2024(5)),
        (2, 1, 2, None),
        (3, 2, 1, day_of_2024(8)),
        (4, 7, 3, day_of_2024(6)),
        (4, 7, 3, day_of_2024(6)),
    )


def test_batch_watermark_is_max_timestamp_before_batch(loaded, changes):
    assert compute_batch_watermarks(loaded, changes, "batch", "stamp") == {
        1: day_of_2024(5),
        2: day_of_2024(5),
        7: day_of_2024(8),
    }
    assert (
        compute_batch_watermarks(loaded.limit(0), changes, "batch", "stamp")[1] is None
    )


def test_missed_versions_include_reason_and_superseded_flag(loaded, changes):
    missed_df = find_missed_versions(
        loaded, changes, ["id"], "batch", "stamp", ["commit"]
    )
    assert_rows_equal(
        missed_df.select("commit", "reason", "behind_micros", "superseded"),
        (1, "equal", 0, True),
        (2, "unstamped", None, False),
        (4, "late", 2 * MICROS_PER_DAY, False),
    )


def test_wider_overlap_margin_recovers_and_rereads_more_rows(loaded, changes):
    tradeoff_df = evaluate_overlap_margins(
        loaded, changes, "batch", "stamp", [0, 48, 96]
    )
    assert_rows_equal(tradeoff_df, (0, 0, 4, 0), (48, 1, 3, 2), (96, 3, 1, 3))


def test_finds_changes_undetected_by_row_key_or_watermark():
    schema = "id int, home string, cell string, stamp timestamp_ntz"
    old_df = create_df(
        schema, *[(key, "a", None, day_of_2024(1)) for key in range(1, 5)]
    )
    new_df = create_df(
        schema,
        (1, None, "a", day_of_2024(2)),
        (2, "b", None, day_of_2024(1)),
        (3, "b", None, day_of_2024(2)),
        (4, "a", None, None),
    )
    assert_rows_equal(
        find_undetected_changes(
            old_df, new_df, ["id"], "stamp", ["id", "home", "cell"]
        ),
        (1, True, False, day_of_2024(1), day_of_2024(2)),
        (2, False, True, day_of_2024(1), day_of_2024(1)),
    )
