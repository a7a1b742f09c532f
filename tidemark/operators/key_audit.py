"""Audit row keys for duplicates and collisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.row_keys import (
    ROW_KEY,
    get_content_columns,
    null_safe_row_key,
    row_key,
)

NULL_SAFE_KEY = "safe_key"


def count_rows_per_key(
    df: DataFrame, group_by: Sequence[str] = (), key: str = ROW_KEY
) -> DataFrame:
    """Return the distinct keys in each group with their row counts as ``copies``."""
    return df.groupBy(*group_by, key).agg(F.count("*").alias("copies"))


def sample_smallest_keys(
    df: DataFrame, group_by: Sequence[str], sample_size: int = 5, key: str = ROW_KEY
) -> DataFrame:
    """Return the smallest distinct keys per group, numbered by ``sample_no``, as a reproducible random sample.

    Each task first selects its own smallest keys. Spark applies that rank limit before the shuffle,
    so only a few keys per task are shuffled, whereas a plain ``distinct`` would shuffle all of them.
    """
    local_rank = F.dense_rank().over(
        Window.partitionBy("_task", *group_by).orderBy(key)
    )
    ranked = df.select(
        *group_by, key, F.spark_partition_id().alias("_task")
    ).withColumn("_rank", local_rank)
    candidates = (
        ranked.filter(F.col("_rank") <= sample_size).select(*group_by, key).distinct()
    )
    global_rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(key))
    return candidates.select(*group_by, global_rank.alias("sample_no"), key).filter(
        F.col("sample_no") <= sample_size
    )


def summarize_contents_by_key(df: DataFrame) -> DataFrame:
    """Return each distinct row's plain and null-safe keys, values, ``copies`` and ``contents_in_key``.

    Duplicates are aggregated first. Each window partition then holds only the distinct rows that concatenate
    to the same string, so its size does not grow with the table.
    """
    columns = get_content_columns(df)
    row_counts = df.groupBy(*columns).agg(F.count("*").alias("copies"))
    keys = null_safe_row_key(df, columns).alias(NULL_SAFE_KEY), row_key(
        df, columns
    ).alias(ROW_KEY)
    return row_counts.select(*keys, "*").withColumn(
        "contents_in_key", F.count("*").over(Window.partitionBy(ROW_KEY))
    )


def find_key_collisions(df: DataFrame) -> DataFrame:
    """Return distinct rows that share a plain row key, which a merge on that key would treat as the same row."""
    return (
        summarize_contents_by_key(df).filter("contents_in_key > 1").drop(NULL_SAFE_KEY)
    )


def build_rekey_map(df: DataFrame) -> DataFrame:
    """Map each distinct row's plain key to its null-safe key. ``was_shared`` flags plain keys that collided."""
    return summarize_contents_by_key(df).selectExpr(
        NULL_SAFE_KEY, ROW_KEY, "copies", "contents_in_key > 1 AS was_shared"
    )
