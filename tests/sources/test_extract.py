import pytest

from tests.helpers import assert_rows_equal, day_of_2024, create_df, values
from tidemark import FrameSource, TableSpec
from tidemark.errors import MissingChangeColumn, ColumnNameCollision, NoSuchTable
from tidemark.sources.extract import extract

SPEC = TableSpec("leads")


def test_columns_are_nulled_only_on_exact_type_name_match(caplog):
    source_df = create_df("`bid $` int, b int, c int, d int", (1, 2, 3, 4))
    source = FrameSource(
        {"leads": source_df},
        {"bid $": "money", "b": "sql_variant", "c": "MONEY", "d": "smallmoney"},
    )
    extracted_df = extract(source, SPEC)
    assert extracted_df.dtypes == [
        ("bid_", "string"),
        ("b", "string"),
        ("c", "int"),
        ("d", "int"),
    ]
    assert_rows_equal(extracted_df, (None, None, 3, 4))
    assert "bid $" in caplog.text


def test_excludes_rows_at_watermark_or_with_null_timestamp():
    source_df = create_df(
        "id int, ETL_Last_Update_Date timestamp_ntz",
        (0, None),
        (1, day_of_2024(1)),
        (2, day_of_2024(1.0000001)),
    )
    assert values(
        extract(FrameSource({"leads": source_df}), SPEC, since=day_of_2024(1)), "id"
    ) == [2]


@pytest.mark.parametrize(
    "schema, spec, since, error",
    [
        ("id int", SPEC, day_of_2024(1), MissingChangeColumn),
        (
            "id int",
            TableSpec("leads", change_column="changed_at"),
            None,
            MissingChangeColumn,
        ),
        ("`a b` int, `a-b` int", SPEC, None, ColumnNameCollision),
        ("id int", TableSpec("Leads"), None, NoSuchTable),
    ],
)
def test_invalid_schema_or_missing_table_raises(schema, spec, since, error):
    with pytest.raises(error):
        extract(FrameSource({"leads": create_df(schema)}), spec, since)
