from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from tests.helpers import create_df
from tests.sessions import session_settings
from tidemark.functions.row_keys import ROW_KEY, key_checksum, with_row_key

# Pairs of distinct rows whose values concatenate to the same string.
COLLIDING_ROWS = [
    ("a", None),
    (None, "a"),
    ("a||b", "c"),
    ("a", "b||c"),
    ("", None),
    (None, None),
]


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def keys(df, **options) -> list[str]:
    return [row[ROW_KEY] for row in with_row_key(df, **options).collect()]


@pytest.mark.parametrize(
    "schema, row, text",
    [
        ("a bigint, b boolean, c string", (-1, True, " É "), "-1||true|| É "),
        (
            "a date, b decimal(10,4)",
            (date(1900, 1, 1), Decimal("0.5")),
            "1900-01-01||0.5000",
        ),
        ("a timestamp_ntz", (datetime(2024, 3, 5, 7, 8),), "2024-03-05 07:08:00"),
        (
            "a timestamp_ntz",
            (datetime(2024, 3, 5, 7, 8, 0, 120000),),
            "2024-03-05 07:08:00.12",
        ),
        ("a string, b string, c string", ("x", None, "y"), "x||y"),
        ("a string, b string", ("", ""), "||"),
        ("a string, b string", (None, None), ""),
    ],
)
def test_key_hashes_non_null_values_as_strings(schema, row, text):
    assert keys(create_df(schema, row)) == [sha256_hex(text)]


def test_hash_excludes_audit_columns_and_existing_key():
    df = with_row_key(
        create_df("id int, Created_By string, ROW_KEY string", (1, "someone", "stale"))
    )
    assert df.first().asDict() == {
        ROW_KEY: sha256_hex("1"),
        "id": 1,
        "Created_By": "someone",
    }
    assert df.columns[0] == ROW_KEY


@pytest.mark.parametrize("null_safe", [False, True])
def test_key_hashes_empty_string_when_all_columns_are_excluded(null_safe):
    assert keys(create_df("created_by string", ["someone"]), null_safe=null_safe) == [
        sha256_hex("")
    ]


def test_only_null_safe_key_distinguishes_colliding_rows():
    df = create_df("a string, b string", *COLLIDING_ROWS)
    assert len(set(keys(df))) == len(COLLIDING_ROWS) // 2
    assert len(set(keys(df, null_safe=True))) == len(COLLIDING_ROWS)


def test_null_safe_key_length_prefix_counts_code_points():
    assert keys(
        create_df("a string, b string, c string", ("😀b", None, "")), null_safe=True
    ) == [sha256_hex("2:😀b-0:")]


def test_timestamp_ltz_key_is_independent_of_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = spark.sql("SELECT TIMESTAMP_LTZ '2024-07-10 02:30:00.5Z' AS moment")
        assert keys(df) == [sha256_hex("2024-07-10 02:30:00.5")]


def test_checksum_sums_first_six_hex_digits():
    df = create_df("row_key string", ["0000ff99"], ["0000ff99"], ["100000aa"])
    assert df.agg(key_checksum()).first()[0] == 2 * 0xFF + 0x100000
    assert df.limit(0).agg(key_checksum()).first()[0] == 0
