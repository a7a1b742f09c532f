from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, create_df
from tidemark.llm.repeated_rows import (
    BLOCK_BITS,
    number_duplicates,
    split_by_duplicate_id,
)
from tidemark.llm.staging import Staging


def test_split_returns_input_unchanged_when_ids_are_unique():
    df = create_df("id bigint", (1,), (2,), (None,))
    with Staging("test") as staging:
        unique_df, duplicates_df = split_by_duplicate_id(df, "id", staging)
    assert unique_df is df and duplicates_df is None


def test_numbers_duplicates_by_id_and_content(any_scale):
    expected = [
        (1, "a", 1),
        (2, "a", 1),
        (2, "a", 2),
        (2, "b", 1),
        (None, None, 1),
        (None, None, 2),
        (None, "a", 1),
    ]
    df = create_df(
        "id bigint, block string", *(row[:2] for row in expected)
    ).repartition(3)
    assert_rows_equal(
        number_duplicates(df, "id", F.struct("id", "block"), "number"), *expected
    )


def test_row_numbers_are_consecutive_across_blocks_and_partitions(spark):
    row_count = 3 << BLOCK_BITS
    df = spark.range(row_count, numPartitions=2).selectExpr("7 AS id")
    numbered_df = number_duplicates(df, "id", F.struct("id"), "number")
    assert_rows_equal(
        numbered_df.agg(F.min("number"), F.max("number"), F.count_distinct("number")),
        (1, row_count, row_count),
    )
