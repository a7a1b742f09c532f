"""Cheap estimates for sizing a sync before it runs. Tasks shuffle small sketches instead of rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tidemark.functions.names import quoted
from tidemark.runtime.tuning import BROADCAST_BYTES

# Per-task sketches are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 64

# 2^14 entries give a relative standard error of 0.8% on the distinct key count.
THETA_LOG_ENTRIES = 14

# With 8192 items per level, the normalized rank error is well under 0.1%.
QUANTILE_SKETCH_ITEMS = 8192

# Setting one bit in each of a block's eight words, at 24 bits per key, gives about 1 false positive in 10,000.
BLOOM_WORDS = 8
BLOOM_BITS_PER_KEY = 24


def estimate_churn(df: DataFrame, snapshot_column: str, key: Column) -> DataFrame:
    """Return each snapshot's row count and estimated distinct keys, inserts and deletes versus the previous one.

    Theta sketches support set difference, so no join on the keys is needed.
    """
    log_entries = F.lit(THETA_LOG_ENTRIES)
    # Hash the keys first because the sketch ignores empty strings.
    partial_df = _group_for_partial_merge(
        df.select(snapshot_column, F.xxhash64(key).alias("_key")), snapshot_column
    ).agg(
        F.count("*").alias("_rows"),
        F.theta_sketch_agg("_key", log_entries).alias("_keys"),
    )
    merged_df = partial_df.groupBy(snapshot_column).agg(
        F.sum("_rows").alias("source_rows"),
        F.theta_union_agg("_keys", log_entries).alias("_keys"),
    )
    # There is only one row per snapshot, so an unpartitioned window is safe.
    return merged_df.withColumn(
        "_earlier", F.lag("_keys").over(Window.orderBy(snapshot_column))
    ).selectExpr(
        quoted(snapshot_column),
        "source_rows",
        "theta_sketch_estimate(_keys) AS est_keys",
        "theta_sketch_estimate(coalesce(theta_difference(_keys, _earlier), _keys)) AS est_inserts",
        "coalesce(theta_sketch_estimate(theta_difference(_earlier, _keys)), 0) AS est_deletes",
    )


def estimate_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    probabilities: Mapping[int, float],
) -> DataFrame:
    """Estimate quantiles of an integer column using KLL sketches.

    Returns one row per group with non-null values and per ``label`` in ``probabilities``, with the exact
    ``count`` and a quantile ``value`` that occurs in the data.
    """
    non_null_df = df.select(*group_by, value_column).filter(
        F.col(value_column).isNotNull()
    )
    partial_df = _group_for_partial_merge(non_null_df, *group_by).agg(
        F.kll_sketch_agg_bigint(value_column, QUANTILE_SKETCH_ITEMS).alias("_kll")
    )
    merged_df = partial_df.groupBy(*group_by).agg(
        F.kll_merge_agg_bigint("_kll").alias("_kll")
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "_kll", F.lit(list(probabilities.values()))
    ).alias("value")
    labelled_quantiles = F.arrays_zip(
        F.lit(list(probabilities)).alias("label"), quantiles
    )
    return merged_df.select(
        *group_by,
        F.kll_sketch_get_n_bigint("_kll").alias("count"),
        F.inline(labelled_quantiles),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return non-null ID values that occur in at least ``share`` of the rows, with ``est_rows``, using one scan.

    Every value at or above ``share`` is reported, and none below half of it: the frequent-items sketch's
    error is under a quarter of ``share``, and the cutoff is three quarters of it.
    """
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share) + 1
    quoted_columns = [quoted(column) for column in columns]
    partial_df = _group_for_partial_merge(df.select(*columns)).agg(
        F.count("*").alias("_rows"),
        *[
            F.expr(f"approx_top_k_accumulate({name}, {max_items_tracked}) AS {name}")
            for name in quoted_columns
        ],
    )
    merged_df = (
        partial_df.unpivot("_rows", list(columns), "column_name", "_sketch")
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("total_rows"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_items_tracked}), {top_k}) AS _top"
            ),
        )
    )
    return (
        merged_df.selectExpr(
            "column_name", "total_rows", "inline(_top) AS (key_value, est_rows)"
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("est_rows") >= 0.75 * share * F.col("total_rows"))
        )
        .select("column_name", "key_value", "total_rows", "est_rows")
    )


def filter_definitely_absent(
    df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is definitely absent from the source. A few may be missed due to false positives.

    The source keys are loaded into a split-block Bloom filter, stored as a DataFrame with one row per block.
    It is built with a regular aggregate, and broadcast only if its computed size is within the limit.
    """
    probed_df, is_absent_sql = _probe_bloom_filter(
        df, source_df, keys, source_df.count()
    )
    return probed_df.filter(is_absent_sql).select(*df.columns)


def filter_possibly_present(
    df: DataFrame, source_df: DataFrame, keys: Sequence[str], source_count: int
) -> DataFrame:
    """Return rows whose key may be in the source, or all rows if the Bloom filter is too large to broadcast."""
    if not _can_broadcast(df, _bloom_block_count(source_count)):
        return df
    probed_df, is_absent_sql = _probe_bloom_filter(df, source_df, keys, source_count)
    return probed_df.filter(f"NOT ({is_absent_sql})").select(*map(quoted, df.columns))


def _bloom_block_count(key_count: int) -> int:
    return max(1, math.ceil(key_count * BLOOM_BITS_PER_KEY / (64 * BLOOM_WORDS)))


def _can_broadcast(df: DataFrame, block_count: int) -> bool:
    return block_count * 8 * (BLOOM_WORDS + 4) <= BROADCAST_BYTES.of(df.sparkSession)


def _probe_bloom_filter(
    df: DataFrame, source_df: DataFrame, keys: Sequence[str], source_count: int
) -> tuple[DataFrame, str]:
    """Return the rows joined to their block of the source's Bloom filter, and a SQL predicate for absent keys."""
    block_count = _bloom_block_count(source_count)
    cast_keys_sql = ", ".join(
        f"CAST({quoted(key)} AS {dict(source_df.dtypes)[key]})" for key in keys
    )
    hash_exprs = [
        f"pmod(xxhash64({cast_keys_sql}), {block_count}) AS _block",
        f"xxhash64({cast_keys_sql}, 'bits') AS _bits",
    ]
    masks = {
        f"_word{i}": f"shiftleft(1L, CAST(shiftright(_bits, {6 * i}) & 63 AS INT))"
        for i in range(BLOOM_WORDS)
    }

    bloom_df = (
        source_df.selectExpr(*hash_exprs)
        .groupBy("_block")
        .agg(*[F.expr(f"bit_or({masks[word]}) AS {word}") for word in masks])
    )
    join_hint = "broadcast" if _can_broadcast(df, block_count) else "merge"
    probed_df = df.selectExpr("*", *hash_exprs).join(
        bloom_df.hint(join_hint), "_block", "left"
    )
    return probed_df, " OR ".join(
        f"coalesce({word}, 0) & {masks[word]} = 0" for word in masks
    )


def _group_for_partial_merge(df: DataFrame, *group_by: str) -> GroupedData:
    return df.withColumn("_merge_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        *group_by, "_merge_group"
    )
