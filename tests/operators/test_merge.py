import pytest

from tests.helpers import assert_rows_equal, create_df, values
from tidemark.errors import SchemaMismatch
from tidemark.operators.merge import (
    MergeRule,
    delete_missing,
    collapse_snapshots,
    latest_per_key,
    deduplicate_with_count,
    upsert,
    select_rows_to_upsert,
)

VERSIONED_SCHEMA = "id int, rank int, note string"


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest():
    df = create_df(
        VERSIONED_SCHEMA,
        (1, None, "a"),
        (1, 2, None),
        (1, 1, "c"),
        (2, None, "d"),
        (None, 1, "e"),
    )
    assert_rows_equal(
        latest_per_key(df, ["id"], ["rank"]),
        (1, 2, None),
        (2, None, "d"),
        (None, 1, "e"),
    )


def test_deduplicate_with_count_counts_rows_per_key():
    df = create_df("note string, id int", ("a", 1), ("a", 1), (None, 2))
    assert_rows_equal(
        deduplicate_with_count(df, ["id"], "copies"), (1, "a", 2), (2, None, 1)
    )


def test_upsert_updates_inserts_and_keeps_rows():
    target_df = create_df("id int, note string", (1, "old"), (2, "old"))
    batch_df = create_df(
        "id int, email string, note string",
        (2, "b@example.com", None),
        (3, None, "new"),
    )
    assert_rows_equal(
        upsert(target_df, batch_df, ["id"]),
        (1, None, "old", "kept"),
        (2, "b@example.com", None, "updated"),
        (3, None, "new", "inserted"),
    )


@pytest.mark.parametrize("schema", ["id int", "id int, note int"])
def test_upsert_rejects_missing_column_or_type_change(schema):
    with pytest.raises(SchemaMismatch, match="note"):
        upsert(create_df("id int, note string"), create_df(schema), ["id"])


def test_collapse_snapshots_returns_latest_values_with_first_and_last_snapshot():
    df = create_df(
        "extract int, id int, note string", (1, 1, "a"), (7, 1, None), (2, 2, "b")
    )
    assert_rows_equal(
        collapse_snapshots(df, ["id"], "extract"), (1, None, 1, 7), (2, "b", 2, 2)
    )


def test_older_or_identical_versions_are_not_upserted():
    target_df = create_df(
        VERSIONED_SCHEMA, *[(key, 5, "stored") for key in range(1, 6)]
    )
    batch_df = create_df(
        VERSIONED_SCHEMA,
        (1, 4, "older"),
        (2, 5, "stored"),
        (3, 5, "tie"),
        (4, 6, "newer"),
        (5, None, "none"),
        (6, None, "new"),
    )
    rule = MergeRule(["id"], ["rank"], protect_newer=True, fingerprint="note")
    assert values(select_rows_to_upsert(target_df, batch_df, rule), "note") == [
        "new",
        "newer",
        "tie",
    ]


def test_update_preserves_keep_columns_even_if_null():
    target_df = create_df(VERSIONED_SCHEMA, (1, 1, "first"), (2, 1, None))
    batch_df = create_df(
        VERSIONED_SCHEMA, (1, 2, "second"), (2, 2, "second"), (3, 2, "second")
    )
    upserts_df = select_rows_to_upsert(
        target_df, batch_df, MergeRule(["id"], keep=["note"])
    )
    assert_rows_equal(upserts_df, (1, 2, "first"), (2, 2, None), (3, 2, "second"))


@pytest.mark.parametrize(
    "source_keys, survivors",
    [([1, 1, None, 9], [None, *[1] * 5]), ([None], []), ([], [])],
)
def test_delete_missing_with_null_and_duplicate_keys(any_scale, source_keys, survivors):
    target_df = create_df("id int", *[[1]] * 5, [2], [None])
    source_df = create_df("id int", *([key] for key in source_keys))
    assert values(delete_missing(target_df, source_df, ["id"]), "id") == survivors
