from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.helpers import assert_rows_equal, row_multiset, create_df
from tidemark import BulkConnector, Database, JdbcWarehouse
from tidemark.errors import CountMismatch, SchemaMismatch
from tidemark.functions.row_keys import ROW_KEY, with_row_key
from tidemark.runtime.database import Transaction
from tidemark.sinks.jdbc import STAGE_SUFFIX
from tidemark.sinks.warehouse import Load, LoadCounts

TABLE = "stg leads"


@pytest.fixture
def warehouse(both_targets):
    return both_targets.warehouse


def load(*rows, schema: str = "id string, note string") -> Load:
    return Load(create_df(schema, *rows), ["id"], len(rows))


def test_round_trip_preserves_values_and_types(warehouse):
    source_df = with_row_key(
        create_df(
            "text string, `order` bigint, price decimal(19,4), born date, moment timestamp_ntz, flag boolean",
            (None, None, None, None, None, None),
            (
                "",
                -(2**63),
                Decimal("-0.0001"),
                date(1900, 1, 1),
                datetime(2024, 3, 10, 2, 30, 0, 1),
                False,
            ),
            (
                " É😀\r\n'\" " * 5_000,
                2**63 - 1,
                Decimal(0),
                date(9999, 12, 31),
                datetime(1900, 1, 1),
                True,
            ),
        )
    )
    warehouse.overwrite(TABLE, Load(source_df, [ROW_KEY], 3))
    stored_df = warehouse.read(TABLE, ROW_KEY)
    assert stored_df.dtypes == source_df.dtypes and row_multiset(
        stored_df
    ) == row_multiset(source_df)


def test_overwrite_replaces_rows_and_schema_and_preserves_duplicates(warehouse):
    assert not warehouse.exists(TABLE)
    warehouse.overwrite(TABLE, load(("a", "old")))
    assert warehouse.overwrite(TABLE, load([1], [1], schema="id int")) == LoadCounts(
        2, 0, 1, 2
    )
    assert_rows_equal(warehouse.read(TABLE), [1], [1])
    assert warehouse.count(TABLE) == 2 and not warehouse.exists(TABLE + STAGE_SUFFIX)


def test_mirror_updates_inserts_and_deletes(warehouse):
    assert warehouse.mirror(TABLE, load(("a", "old"), ("b", "old"))) == LoadCounts(
        2, 0, 0, 2
    )
    assert warehouse.mirror(
        TABLE, load(("b", None), ("c", "new"), ("d", ""))
    ) == LoadCounts(2, 1, 1, 3)
    assert_rows_equal(warehouse.read(TABLE), ("b", None), ("c", "new"), ("d", ""))


def test_patch_deletes_only_given_keys_and_is_idempotent(warehouse):
    warehouse.overwrite(TABLE, load(("a", "old"), ("b", "old"), ("c", "old")))
    patch = load(("b", "new"), ("d", "new")), load(
        ["a"], ["never stored"], schema="id string"
    )
    assert warehouse.patch(TABLE, *patch) == LoadCounts(1, 1, 1, 3)
    assert warehouse.patch(TABLE, *patch) == LoadCounts(0, 2, 0, 3)
    assert_rows_equal(warehouse.read(TABLE), ("b", "new"), ("c", "old"), ("d", "new"))


def test_patch_deduplicates_existing_rows_for_upserted_keys(warehouse):
    warehouse.overwrite(TABLE, load(*[("a", "old")] * 3, *[("b", "old")] * 2))
    assert warehouse.patch(TABLE, load(("a", "new"))) == LoadCounts(0, 1, 2, 3)
    assert_rows_equal(warehouse.read(TABLE), ("a", "new"), ("b", "old"), ("b", "old"))


def test_patch_allows_new_columns_and_rejects_missing_columns(warehouse):
    warehouse.overwrite(TABLE, load(("a", "old")))
    evolved_schema = "id string, note string, price decimal(4,2), remark string"
    warehouse.patch(
        TABLE, load(("b", "new", Decimal("1.5"), ""), schema=evolved_schema)
    )
    assert_rows_equal(
        warehouse.read(TABLE),
        ("a", "old", None, None),
        ("b", "new", Decimal("1.5"), ""),
    )
    with pytest.raises(SchemaMismatch):
        warehouse.patch(TABLE, load(("c", "new")))


def test_row_count_mismatch_leaves_target_unchanged(warehouse):
    warehouse.overwrite(TABLE, load(("a", "old")))
    with pytest.raises(CountMismatch):
        warehouse.overwrite(
            TABLE, Load(load(("b", "new"), ("b", "new")).rows, ["id"], row_count=1)
        )
    assert_rows_equal(warehouse.read(TABLE), ("a", "old"))


def test_failure_between_merge_and_delete_rolls_back(database, monkeypatch):
    warehouse = JdbcWarehouse(database)
    original_execute = Transaction.execute
    warehouse.overwrite(TABLE, load(("a", "old"), ("b", "old")))

    def fail_on_delete(transaction, sql):
        if sql.startswith("DELETE"):
            raise ConnectionError
        return original_execute(transaction, sql)

    monkeypatch.setattr(Transaction, "execute", fail_on_delete)
    with pytest.raises(ConnectionError):
        warehouse.mirror(TABLE, load(("b", "new"), ("c", "new")))
    assert_rows_equal(warehouse.read(TABLE), ("a", "old"), ("b", "old"))
    assert not warehouse.exists(TABLE + STAGE_SUFFIX)


def test_orphaned_staging_table_is_replaced(database):
    warehouse = JdbcWarehouse(database)
    database.create_table(TABLE + STAGE_SUFFIX, create_df("leftover int", [1]))
    warehouse.mirror(TABLE, load(("a", "new")))
    assert_rows_equal(warehouse.read(TABLE), ("a", "new"))


def test_merges_into_externally_created_table_with_uppercase_identifiers(database):
    with database.transaction() as transaction:
        transaction.execute("CREATE TABLE EDW.LEADS (ID VARCHAR(64), NOTE CLOB)")
        transaction.execute(
            "INSERT INTO EDW.LEADS VALUES ('a', 'old'), (NULL, 'no key')"
        )
    warehouse = JdbcWarehouse(database)
    assert warehouse.read("EDW.LEADS", "id").count() == 2
    assert warehouse.mirror("EDW.LEADS", load(("a", "new"))) == LoadCounts(0, 1, 1, 1)
    assert warehouse.overwrite("EDW.LEADS", load(("b", "new"))).deleted == 1


def test_loads_rows_through_bulk_connector(spark, database):
    driver_options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    connector = BulkConnector("jdbc", {"url": database.url})
    warehouse = JdbcWarehouse(
        Database(spark, database.url, driver_options, bulk=connector)
    )
    warehouse.overwrite(TABLE, load(("a", "new")))
    assert_rows_equal(warehouse.read(TABLE), ("a", "new"))


def test_supports_long_string_keys_of_increasing_length(warehouse):
    warehouse.overwrite(TABLE, load(("a" * 300, "old")))
    warehouse.patch(TABLE, load(("é" * 1_000, "new")))
    assert_rows_equal(warehouse.read(TABLE), ("a" * 300, "old"), ("é" * 1_000, "new"))


def test_supports_unquoted_identifiers(database):
    warehouse = JdbcWarehouse(database, unquoted_names=True)
    warehouse.overwrite("stg_leads", load(("a", "old")))
    warehouse.patch(
        "stg_leads", load(("b", "new", 7), schema="id string, note string, Added_ int")
    )
    with database.transaction() as transaction:
        assert transaction.first_row(
            "SELECT count(id), max(added_) FROM stg_leads"
        ) == ["2", "7"]
    assert warehouse.count("stg_leads") == 2 and not warehouse.exists(
        "stg_leads" + STAGE_SUFFIX
    )


@pytest.mark.parametrize(
    "write", [JdbcWarehouse.overwrite, JdbcWarehouse.mirror, JdbcWarehouse.patch]
)
def test_concurrent_delete_from_staging_table_leaves_target_unchanged(
    database, monkeypatch, write
):
    warehouse = JdbcWarehouse(database)
    original_staged = JdbcWarehouse._staged
    warehouse.overwrite(TABLE, load(("a", "old")))

    @contextmanager
    def stage_and_delete_row(*args):
        with original_staged(*args) as stage:
            with database.transaction() as transaction:
                transaction.execute(f"""DELETE FROM "{stage.table}" WHERE "id" = 'c'""")
            yield stage

    monkeypatch.setattr(JdbcWarehouse, "_staged", stage_and_delete_row)
    with pytest.raises(CountMismatch):
        write(warehouse, TABLE, load(("b", "new"), ("c", "new")))
    assert_rows_equal(warehouse.read(TABLE), ("a", "old"))
