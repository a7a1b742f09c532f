"""Handle rows with identical id and content, which cause skew that hash partitioning on those columns cannot fix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import unused_column_name
from tidemark.llm.staging import Staging, with_join_hint, shuffle_join

# Rows are numbered in blocks of at most 2 ** BLOCK_BITS consecutive rows from the same partition.
BLOCK_BITS = 16


def split_by_duplicate_id(
    df: DataFrame, id_column: str, staging: Staging
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with unique ids and rows with duplicate ids (None if there are no duplicates).

    Only the id column is read to detect duplicates. Null ids are treated as equal.
    """
    key_column = unused_column_name(df, "id")
    keyed_df = df.withColumn(key_column, F.struct(F.col(id_column).alias("id")))
    duplicate_keys = staging.result(
        keyed_df.groupBy(key_column).count().filter("count > 1").select(key_column)
    )
    if duplicate_keys.isEmpty():
        return df, None
    duplicate_keys = with_join_hint(duplicate_keys, key_column)
    return keyed_df.join(duplicate_keys, key_column, "left_anti").drop(
        key_column
    ), keyed_df.join(duplicate_keys, key_column, "left_semi").drop(key_column)


def number_duplicates(
    df: DataFrame, id_column: str, group_key: Column, number_column: str
) -> DataFrame:
    """Assign 1-based row numbers within each ``group_key``, which must be non-null and differ for different ids.

    Rows are numbered within blocks and offset by the row count of preceding blocks, so only the block counts are
    shuffled to a single task. Row positions are materialised first so that task retries produce the same numbers.
    """
    key_column, position_column, block_column, offset_column = (
        unused_column_name(df, name)
        for name in ("identity", "place", "block", "before")
    )
    with Staging("repeated-rows") as staging:
        unique_df, duplicates_df = split_by_duplicate_id(df, id_column, staging)
        unique_df = unique_df.withColumn(number_column, F.lit(1).cast("bigint"))
        if duplicates_df is None:
            return unique_df
        indexed_df = staging.result(
            duplicates_df.withColumns(
                {
                    key_column: group_key,
                    position_column: F.monotonically_increasing_id(),
                }
            )
        )
        indexed_df = indexed_df.withColumn(
            block_column, F.shiftright(position_column, BLOCK_BITS)
        )
        offset = F.sum("count").over(
            Window.partitionBy(key_column).orderBy(block_column)
        ) - F.col("count")
        block_offsets = staging.result(
            indexed_df.groupBy(key_column, block_column)
            .count()
            .select(key_column, block_column, offset.alias(offset_column))
        )
    row_number = F.col(offset_column) + F.row_number().over(
        Window.partitionBy(key_column, block_column).orderBy(position_column)
    )
    numbered_df = shuffle_join(
        indexed_df, block_offsets, [key_column, block_column]
    ).withColumn(number_column, row_number)
    return unique_df.union(
        numbered_df.drop(key_column, position_column, block_column, offset_column)
    )
