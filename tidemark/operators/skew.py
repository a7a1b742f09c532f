"""Mitigate data skew so that a hot key's rows are not all processed by one task.

Adaptive query execution splits skewed joins only when both sides come directly from a shuffle. That excludes
windows, as well as the joins against aggregated key sets that syncs rely on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import quoted
from tidemark.runtime.tuning import HOT_KEY_ROWS

# Caps the keys collected and broadcast. Any further key has under 1/10,000 of the rows and is processed normally.
MAX_HOT_KEYS = 10_000

# Expected sample size for a key at the hot-key threshold, which estimates its row count to about 10%.
SAMPLED_ROWS_PER_HOT_KEY = 100


def build_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches hot keys, or None if there are none.

    Hot keys are detected by sampling the key columns and identified by a 64-bit hash, which also handles
    null and nested keys. Misclassifying a key affects how its rows are processed, but never the result.
    """
    cast_keys = [
        f"CAST({quoted(key)} AS {df.schema[key].dataType.simpleString()})"
        for key in keys
    ]
    key_hash_sql = f"xxhash64({', '.join(cast_keys)})"
    hot_key_threshold = HOT_KEY_ROWS.of(df.sparkSession)
    sample_fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
    counts_df = (
        df.selectExpr(f"{key_hash_sql} AS key_hash")
        .sample(sample_fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    hot_keys_df = counts_df.filter(F.col("count") > hot_key_threshold * sample_fraction)
    hashes = [
        str(row.key_hash)
        for row in hot_keys_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
    return F.expr(f"{key_hash_sql} IN ({', '.join(hashes)})") if hashes else None


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to a lookup table of any size that has at most one row per key.

    Hot keys use a broadcast join against their few lookup rows, so their rows are not shuffled;
    all other keys use a sort-merge join. ``how`` is inner, left, left_semi or left_anti.
    """
    join_keys = list(keys)
    is_hot = build_hot_key_condition(df, keys)
    if is_hot is None:
        return df.join(lookup_df.hint("merge"), join_keys, how)
    hot_joined_df = df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), join_keys, how
    )
    return (
        df.filter(~is_hot)
        .join(lookup_df.hint("merge"), join_keys, how)
        .unionByName(hot_joined_df)
    )
