import pytest

from tests.helpers import assert_rows_equal, create_df
from tidemark.errors import NullKeys
from tidemark.operators.changes import (
    Churn,
    build_change_feed,
    count_changes_per_column,
    count_churn,
    check_delete_limits,
)

# The "action" column deliberately shares its name with a column added by the change feed.
SCHEMA = "id int, action string, score double, stamp int"
OLD = [
    (1, "a", float("nan"), 1),
    (2, "a", 1.0, 1),
    (3, None, 1.0, 1),
    (4, "gone", None, 1),
]
NEW = [
    (1, "a", float("nan"), 2),
    (2, "A", None, 2),
    (3, "", 1.0, 2),
    (5, None, None, None),
]


def test_change_feed_lists_changed_columns_using_exact_comparison():
    feed_df = build_change_feed(
        create_df(SCHEMA, *OLD), create_df(SCHEMA, *NEW), ["id"], ignore=["stamp"]
    )
    assert_rows_equal(
        feed_df,
        (2, "A", None, 2, "update", "action,score"),
        (3, "", 1.0, 2, "update", "action"),
        (4, "gone", None, 1, "delete", None),
        (5, None, None, None, "insert", None),
    )
    assert_rows_equal(
        count_changes_per_column(feed_df), ("action", 2, 1), ("score", 1, 0)
    )


def test_key_only_table_has_no_updates():
    feed_df = build_change_feed(
        create_df("id int", [1], [2]), create_df("id int", [2], [3]), ["id"]
    )
    assert_rows_equal(feed_df, (1, "delete", None), (3, "insert", None))


def test_churn_counts_inserted_keys_and_deleted_rows():
    target_df = create_df("id int", [1], [1], [2], [2], [None])
    source_df = create_df("id int", [2], [3], [3])
    assert count_churn(target_df, source_df, ["id"]) == Churn(
        inserted=1, matched=1, deleted=3, target_rows=5, target_keys=3
    )


def test_count_churn_rejects_null_source_keys():
    with pytest.raises(NullKeys):
        count_churn(create_df("id int", [1]), create_df("id int", [None]), ["id"])


def test_delete_limit_is_inclusive_and_applies_to_empty_candidates():
    target_df = create_df("id int", [1], [2], [3], [4])
    candidates_df = create_df(
        "id int, candidate string",
        (1, "half"),
        (1, "half"),
        (2, "half"),
        (9, "half"),
        (1, "most"),
    )
    assert_rows_equal(
        check_delete_limits(
            target_df, candidates_df, ["id"], 0.5, expected=["half", "empty"]
        ),
        ("half", 4, 1, 2, 2, 0.5, True),
        ("most", 4, 0, 1, 3, 0.75, False),
        ("empty", 4, 0, 0, 4, 1.0, False),
    )
