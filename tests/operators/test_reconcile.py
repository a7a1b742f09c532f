import pytest

from tests.helpers import assert_rows_equal, day_of_2024, create_df
from tidemark.operators.reconcile import (
    compare_replicas,
    find_drift_ranges,
    find_orphan_keys,
    has_same_rows,
)

SCHEMA = "id bigint, a string, b string"
ROWS = [(1, "x", None), (2, "", "y")]


def test_has_same_rows_ignores_row_order():
    assert has_same_rows(create_df(SCHEMA, *ROWS), create_df(SCHEMA, *reversed(ROWS)))
    assert has_same_rows(create_df(SCHEMA), create_df(SCHEMA))


@pytest.mark.parametrize(
    "other",
    [
        [(1, None, "x"), ROWS[1]],
        [ROWS[0], (2, None, "y")],
        [*ROWS, ROWS[0], ROWS[0]],
        [],
    ],
    ids=["value moved", "null for empty", "two more copies", "empty"],
)
def test_has_same_rows_detects_content_differences(other):
    assert not has_same_rows(create_df(SCHEMA, *ROWS), create_df(SCHEMA, *other))


def test_compare_replicas_allows_extra_columns_and_wider_types():
    source_df = create_df("id int, a string", (1, "x"), (1, "x"), (2, None))
    replicas = {
        "faithful": create_df(
            "extra int, A string, ID bigint", (0, "x", 1), (0, None, 2)
        ),
        "drifted": create_df("id int, a string", (1, "x"), (2, ""), (3, "z")),
    }
    assert_rows_equal(
        compare_replicas(source_df, replicas),
        ("faithful", 2, 0, 0, True),
        ("drifted", 3, 1, 2, False),
    )


def test_row_duplicated_only_in_replica_counts_as_extra():
    comparison_df = compare_replicas(
        create_df(SCHEMA, *ROWS), {"doubled": create_df(SCHEMA, *ROWS, ROWS[0])}
    )
    assert_rows_equal(comparison_df, ("doubled", 3, 0, 1, False))


def test_drift_ranges_nest_and_cover_negative_keys():
    source_df = create_df(SCHEMA, (-1, "x", None), (3, "x", None), (20, "x", None))
    mirror_df = create_df(SCHEMA, (-1, None, "x"), (3, "x", None))
    ranges_df = find_drift_ranges(source_df, mirror_df, "id", [100, 10])
    assert_rows_equal(
        ranges_df, (100, -100, 1, 1), (10, -10, 1, 1), (100, 0, 2, 1), (10, 20, 1, 0)
    )


def test_drift_ranges_reject_non_divisible_widths():
    with pytest.raises(ValueError, match="divide"):
        find_drift_ranges(create_df(SCHEMA), create_df(SCHEMA), "id", [10, 25])


def test_null_foreign_keys_are_not_orphans():
    child_df = create_df(
        "parent int, stamp timestamp_ntz",
        (1, None),
        (2, None),
        (2, day_of_2024(1)),
        (3, None),
        (None, day_of_2024(2)),
    )
    assert_rows_equal(
        find_orphan_keys(
            child_df, "parent", create_df("id int", [1], [None]), "id", "stamp"
        ),
        (2, 2, day_of_2024(1)),
        (3, 1, None),
    )
