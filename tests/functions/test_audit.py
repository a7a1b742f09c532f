import pytest

from tests.helpers import assert_rows_equal, day_of_2024, create_df
from tidemark.errors import ColumnNameCollision
from tidemark.functions.audit import (
    AUDIT_COLUMNS,
    Audit,
    with_audit_columns,
    with_soft_delete_columns,
)


def test_appends_audit_columns():
    df = with_audit_columns(create_df("id int", [1]), Audit(day_of_2024(5), "crm"))
    assert df.columns == ["id", *AUDIT_COLUMNS]
    assert_rows_equal(
        df, (1, day_of_2024(5), day_of_2024(5), "ETL_PROCESS", True, "crm")
    )


def test_replaces_conflicting_source_column_with_warning(caplog):
    df = with_audit_columns(
        create_df("ETL_Created_Date int, id int", (9, 1)), Audit(day_of_2024(5))
    )
    assert df.columns == ["id", *AUDIT_COLUMNS]
    assert df.first().etl_created_date == day_of_2024(5)
    assert "ETL_Created_Date" in caplog.text


def test_soft_delete_columns_default_to_not_deleted_and_reject_name_collisions():
    assert_rows_equal(
        with_soft_delete_columns(create_df("id int", [1])), (1, False, None)
    )
    with pytest.raises(ColumnNameCollision):
        with_soft_delete_columns(create_df("Is_Deleted boolean"))
