from decimal import Decimal

import pytest

from tests.helpers import assert_rows_equal, day_of_2024, create_df
from tidemark.runtime.frames import (
    MAX_SMALL_ROWS,
    collect_bounded,
    collect_sorted_distinct,
    create_small_frame,
)
from tidemark.runtime.threads import parallel_map

SCHEMA = "id int, moment timestamp_ntz, price decimal(10,4), names array<string>"


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None, None, None)], [(1, day_of_2024(1), Decimal("0.5"), ["a"])]],
)
def test_create_small_frame_applies_declared_schema(spark, rows):
    result_df = create_small_frame(spark, rows, SCHEMA)
    assert (
        ", ".join(f"{name} {data_type}" for name, data_type in result_df.dtypes)
        == SCHEMA
    )
    assert [tuple(row) for row in result_df.collect()] == rows


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_bounded(spark.range(MAX_SMALL_ROWS + 1))


def test_collect_sorted_distinct_deduplicates_and_sorts_nulls_last():
    assert collect_sorted_distinct(
        create_df("n int", [10], [None], [2], [10]), "n"
    ) == [2, 10, None]


def test_parallel_map_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "data")
    try:
        results = parallel_map(
            spark,
            lambda n: (spark.range(n).count(), sc.getLocalProperty("team")),
            [3, 1, 2],
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [(3, "data"), (1, "data"), (2, "data")]


def test_create_df_rejects_rows_of_unequal_length():
    assert_rows_equal(create_df("a int, b int", (1, 2)), (1, 2))
    with pytest.raises(ValueError):
        create_df("a int, b int", (1, 2), (3,))
