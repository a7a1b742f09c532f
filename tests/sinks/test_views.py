"""Test that a separate Spark session can query a lake table by name alone."""

import uuid

import pytest

from tests.helpers import assert_rows_equal, row_multiset, create_df
from tests.sessions import session_settings
from tidemark import Lake, TableSpec, Targets, restore
from tidemark.errors import BadSettings
from tidemark.operators.merge import MergeRule
from tidemark.runtime.tuning import MAX_FILE_ROWS
from tidemark.sinks import lake_edits, upkeep


@pytest.fixture
def database_name() -> str:
    return f"raw_{uuid.uuid4().hex}"


def test_view_returns_current_rows_after_each_operation(
    any_scale, spark, tmp_path, database_name
):
    lake = Lake(spark, str(tmp_path / "it's [odd] é"), database=database_name)
    reader_session = spark.newSession()
    table = lake.table("Lead list")

    def read_and_verify_view():
        view_df = reader_session.sql(f"SELECT * FROM {database_name}.lead_20_list")
        assert view_df.dtypes == table.read().dtypes and row_multiset(
            view_df
        ) == row_multiset(table.read())
        return view_df

    def edit_and_read_view(edit_fn, *args):
        with table.draft() as draft:
            edit_fn(draft, *args)
        return read_and_verify_view()

    table.overwrite(spark.range(30, numPartitions=3))
    assert read_and_verify_view().count() == 30
    evolved_df = create_df("note string, id bigint", ("changed", 1), ("added", 99))
    assert_rows_equal(
        edit_and_read_view(lake_edits.upsert, evolved_df, MergeRule(["id"])).filter(
            "note IS NOT NULL"
        ),
        *evolved_df.collect(),
    )
    assert edit_and_read_view(lake_edits.delete_keys, spark.range(5)).count() == 26
    with session_settings(spark, {MAX_FILE_ROWS.setting: "100"}):
        assert edit_and_read_view(upkeep.compact).count() == 26
    assert edit_and_read_view(lake_edits.delete_keys, spark.range(100)).count() == 0
    restore(Targets(lake), TableSpec("Lead list"), 1)
    assert read_and_verify_view().columns == ["id"]


def test_view_name_collision_is_rejected(spark, tmp_path, database_name):
    first_lake, second_lake = (
        Lake(spark, str(tmp_path / name), database=database_name)
        for name in ("first", "second")
    )
    first_lake.table("leads").overwrite(create_df("id int", [1]))
    with pytest.raises(BadSettings, match="taken"):
        second_lake.table("leads").overwrite(create_df("id int", [2]))
    assert_rows_equal(spark.table(f"{database_name}.leads"), [1])
