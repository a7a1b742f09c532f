import pytest

from tests.helpers import assert_rows_equal, day_of_2024, create_df
from tidemark.operators.profile import count_pending_rows, profile_columns


def test_distinct_counts_are_exact_even_for_long_values():
    long_prefix = "x" * 5_000
    texts = [
        None,
        "",
        "a||b",
        "😀",
        long_prefix + "1",
        long_prefix + "2",
        long_prefix + "2",
    ]
    numbers = [None, None, 0.0, -0.0, float("nan"), float("nan"), 1.5]
    assert_rows_equal(
        profile_columns(
            create_df("text string, number double", *zip(texts, numbers)),
            nulled=["number"],
        ),
        ("text", 7, 1, 5, 5_001, 1, 0),
        ("number", 7, 2, 3, None, None, 5),
    )


@pytest.mark.parametrize(
    "change_column, watermark, expected",
    [
        (
            "stamp",
            day_of_2024(1),
            (3, 1, day_of_2024(1), 1, day_of_2024(2), day_of_2024(2), False),
        ),
        (
            "stamp",
            day_of_2024(9),
            (3, 1, day_of_2024(9), 0, day_of_2024(2), day_of_2024(9), True),
        ),
        ("stamp", None, (3, 1, None, 3, day_of_2024(2), day_of_2024(2), False)),
        (None, day_of_2024(1), (3, 3, day_of_2024(1), 3, None, day_of_2024(1), False)),
    ],
)
def test_pending_count_matches_rows_read_by_next_run(
    change_column, watermark, expected
):
    df = create_df("stamp timestamp_ntz", [None], [day_of_2024(1)], [day_of_2024(2)])
    assert_rows_equal(count_pending_rows(df, change_column, watermark), expected)
