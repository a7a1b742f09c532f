import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    row_multiset,
    list_data_folders,
    create_df,
    list_published_folders,
    count_rows_on_disk,
    values,
)
from tidemark.errors import NullKeys, SchemaMismatch
from tidemark.operators.merge import MergeRule
from tidemark.sinks import lake_edits

SCHEMA = "id bigint, rank int, note string"
LATEST_WINS = MergeRule(["id"], ["rank"], protect_newer=True)


@pytest.fixture
def table(spark, lake):
    """Create a table with IDs 0 to 39, all with rank 5, in four files of ten rows."""
    leads_table = lake.table("leads")
    leads_table.overwrite(
        spark.range(40, numPartitions=4).selectExpr(
            "id", "5 AS rank", "'stored' AS note"
        )
    )
    yield leads_table
    assert list_data_folders(leads_table) == list_published_folders(leads_table)


def apply_edit(table, edit_fn, *args):
    with table.draft() as draft:
        version = edit_fn(draft, *args)
    assert version.rows == table.read().count()
    return version


def count_retained_initial_files(table) -> int:
    return len(
        set(table.read_version(table.version(1)).inputFiles())
        & set(table.read().inputFiles())
    )


def get_changed_notes(table) -> dict:
    return dict(
        table.read().filter("NOT note <=> 'stored'").select("id", "note").collect()
    )


def test_upsert_does_not_rewrite_existing_files(any_scale, table):
    batch_df = create_df(
        SCHEMA,
        (3, 1, "beaten"),
        *[(3, 2, None)] * 5,
        (35, 1, "updated"),
        (99, None, "added"),
    )
    assert (
        apply_edit(table, lake_edits.upsert, batch_df, MergeRule(["id"], ["rank"])).rows
        == 41
    )
    assert get_changed_notes(table) == {3: None, 35: "updated", 99: "added"}
    assert count_retained_initial_files(table) == 4


def test_upsert_ignores_stale_records_and_replay_creates_no_version(any_scale, table):
    batch_df = create_df(SCHEMA, (3, 4, "older"), (35, 6, "newer"))
    version = apply_edit(table, lake_edits.upsert, batch_df, LATEST_WINS)
    assert (
        get_changed_notes(table) == {35: "newer"}
        and count_retained_initial_files(table) == 4
    )
    assert apply_edit(table, lake_edits.upsert, batch_df, LATEST_WINS) == version


def test_added_column_is_null_in_existing_files(table):
    apply_edit(
        table,
        lake_edits.upsert,
        create_df(f"added int, {SCHEMA}", (7, 3, 6, "updated")),
        MergeRule(["id"]),
    )
    assert row_multiset(table.read(), "added") == {(None,): 39, (7,): 1}
    assert count_retained_initial_files(table) == 4


@pytest.mark.parametrize(
    "schema, row, error",
    [(SCHEMA, (None, 6, ""), NullKeys), ("id bigint", [1], SchemaMismatch)],
)
def test_invalid_batch_leaves_table_unchanged(table, schema, row, error):
    with pytest.raises(error):
        apply_edit(table, lake_edits.upsert, create_df(schema, row), MergeRule(["id"]))
    assert table.version().number == 1


def test_null_keys_are_rejected_on_initial_load(lake):
    with pytest.raises(NullKeys):
        apply_edit(
            lake.table("new"),
            lake_edits.upsert,
            create_df(SCHEMA, (None, 1, "")),
            MergeRule(["id"]),
        )
    assert lake.table("new").current() is None


def test_append_inserts_each_new_key_once_and_retains_files(any_scale, table):
    batch_df = create_df(SCHEMA, (3, 9, "known"), *[(99, 1, "added")] * 5)
    assert (
        apply_edit(table, lake_edits.append_new, batch_df, MergeRule(["id"])).rows == 41
    )
    assert (
        get_changed_notes(table) == {99: "added"}
        and count_retained_initial_files(table) == 4
    )


def test_delete_ignores_unknown_keys(any_scale, spark, table):
    version = apply_edit(table, lake_edits.delete_keys, spark.range(-5, 10))
    assert values(table.read(), "id") == list(range(10, 40)) and version.rows == 30


def test_replace_where_upserts_rows_that_moved_into_range(any_scale, table):
    with table.draft() as draft:
        batch = draft.write(create_df(SCHEMA, (1, 6, "reloaded"), (35, 6, "moved")))
        version = lake_edits.replace_where(draft, F.col("id") < 3, batch, ["id"])
    assert values(table.read(), "id") == [1, *range(3, 40)]
    assert (
        get_changed_notes(table) == {1: "reloaded", 35: "moved"}
        and count_retained_initial_files(table) == 4
    )
    assert values(table.read_parts(version.patch.deleted, version.schema), "id") == [
        0,
        2,
    ]


def test_update_sets_columns_for_matching_keys(any_scale, table):
    apply_edit(
        table,
        lake_edits.update_keys,
        create_df("id bigint", [3], [99]),
        {"note": F.upper("note")},
    )
    assert (
        get_changed_notes(table) == {3: "STORED"}
        and count_retained_initial_files(table) == 4
    )


def test_scattered_upserts_have_at_most_2x_write_amplification(any_scale, spark, lake):
    table = lake.table("large")
    expected = dict.fromkeys(range(3_200), "stored")
    table.overwrite(
        spark.range(3_200, numPartitions=32).selectExpr(
            "id", "5 AS rank", "'stored' AS note"
        )
    )
    for run, rule in enumerate(
        [MergeRule(["id"]), LATEST_WINS, MergeRule(["id"], keep=["rank"])]
    ):
        changes, count_before = dict.fromkeys(
            range(0, 3_400, 20 + 10 * run), f"run {run}"
        ), count_rows_on_disk(table)
        apply_edit(
            table,
            lake_edits.upsert,
            create_df(SCHEMA, *((key, 6 + run, note) for key, note in changes.items())),
            rule,
        )
        assert count_rows_on_disk(table) - count_before <= 2 * len(changes)
        expected |= changes
    assert row_multiset(table.read(), "id", "note") == dict.fromkeys(
        expected.items(), 1
    )


def test_fully_replaced_table_needs_no_join_on_read(spark, table):
    apply_edit(table, lake_edits.delete_keys, spark.range(5))
    version = apply_edit(
        table, lake_edits.update_keys, spark.range(40), {"note": F.lit("new")}
    )
    assert (version.rows, len(version.parts), version.superseded) == (35, 1, ())
