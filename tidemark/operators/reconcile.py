"""Reconcile a mirror with its source, and tables with each other, without row-level joins."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import quoted
from tidemark.functions.row_keys import ROW_KEY, key_prefix_to_int, null_safe_row_key
from tidemark.runtime.frames import union_all


def compare_groups(
    source_df: DataFrame, mirror_df: DataFrame, group_by: Column, key: str = ROW_KEY
) -> DataFrame:
    """Return both sides' row counts and row key checksums per group, and whether they match.

    Each task aggregates to one row per group, so very little data is shuffled.
    """

    def tag_side(df: DataFrame, is_source: bool) -> DataFrame:
        return df.select(
            group_by,
            key_prefix_to_int(key).alias("_number"),
            F.lit(is_source).alias("_source"),
        )

    combined_df = tag_side(source_df, True).union(tag_side(mirror_df, False))
    totals_df = combined_df.groupBy(combined_df.columns[0]).agg(
        F.expr("count_if(_source) AS source_rows"),
        F.expr("count_if(NOT _source) AS mirror_rows"),
        F.expr("sum(if(_source, _number, 0)) AS source_checksum"),
        F.expr("sum(if(_source, 0, _number)) AS mirror_checksum"),
    )
    return totals_df.withColumn(
        "is_match",
        F.expr("source_rows = mirror_rows AND source_checksum = mirror_checksum"),
    )


def has_same_rows(source_df: DataFrame, mirror_df: DataFrame) -> bool:
    """Return whether two tables contain the same rows, including duplicate counts. No data rows are shuffled."""
    return (
        not _compare_group_digests(source_df, mirror_df).select("_differs").first()[0]
    )


def compare_replicas(
    source_df: DataFrame, replicas: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the ``stored_rows``, distinct missing rows and extra rows of each replica, named in ``copy``.

    A replica may deduplicate source rows, but must not contain any row more often than the source does.
    Rows are compared as strings on the source's columns, so a replica may have extra columns and wider types.
    Only row digests are shuffled, in a single shuffle for all replicas.
    """

    def compute_digests(df: DataFrame, side: int) -> DataFrame:
        projected_df = df.select(*source_df.columns).toDF(*source_df.columns)
        digest = F.unhex(null_safe_row_key(projected_df, projected_df.columns))
        return projected_df.select(digest.alias("_digest"), F.lit(side).alias("_side"))

    dfs = [source_df, *replicas.values()]
    digest_counts_df = (
        union_all(compute_digests(df, side) for side, df in enumerate(dfs))
        .groupBy("_digest")
        .agg(
            *[
                F.count_if(F.col("_side") == side).alias(f"_rows{side}")
                for side in range(len(dfs))
            ]
        )
    )

    def build_summary(name: str, side: int) -> Column:
        return F.struct(
            F.lit(name).alias("copy"),
            F.expr(f"coalesce(sum(_rows{side}), 0) AS stored_rows"),
            F.expr(f"count_if(_rows0 > 0 AND _rows{side} = 0) AS missing_rows"),
            F.expr(
                f"coalesce(sum(greatest(_rows{side} - _rows0, 0)), 0) AS extra_rows"
            ),
        )

    summary_df = digest_counts_df.agg(
        F.array(
            *[build_summary(name, side) for side, name in enumerate(replicas, 1)]
        ).alias("_copies")
    )
    return summary_df.selectExpr("inline(_copies)").withColumn(
        "is_match", F.expr("missing_rows + extra_rows = 0")
    )


def find_drift_ranges(
    source_df: DataFrame, mirror_df: DataFrame, key: str, widths: Sequence[int]
) -> DataFrame:
    """For each width, return the integer key ranges in which the two sides differ, with each side's row count.

    The ranges form a hash tree. Its leaves are computed in one pass over each side and rolled up to
    each level, so the tables are scanned once rather than once per width as in a top-down search.
    """
    widths = sorted(widths)
    if any(larger % smaller for smaller, larger in pairwise(widths)):
        raise ValueError(f"each of the widths {widths} must divide the next")
    leaves_df = _compare_group_digests(
        source_df, mirror_df, _range_start(F.col(key), F.lit(widths[0])).alias("_leaf")
    )
    grouped_by_range = leaves_df.withColumn(
        "range_width", F.explode(F.lit(widths).cast("array<bigint>"))
    ).groupBy(
        "range_width",
        _range_start(F.col("_leaf"), F.col("range_width")).alias("range_start"),
    )
    totals_df = grouped_by_range.agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("mirror_rows").alias("mirror_rows"),
        F.bool_or("_differs").alias("_differs"),
    )
    return totals_df.filter("_differs").drop("_differs")


def find_orphan_keys(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    change_column: str,
) -> DataFrame:
    """Return each non-null foreign key missing from the parent, with its child row count and latest change time.

    The child is aggregated before the join, so hot keys do not skew it.
    """
    child_keys_df = (
        child_df.filter(F.col(foreign_key).isNotNull())
        .groupBy(F.col(foreign_key).alias("missing_id"))
        .agg(
            F.count("*").alias("orphan_rows"),
            F.max(change_column).alias("last_changed_at"),
        )
    )
    return child_keys_df.join(
        parent_df.select(F.col(parent_key).alias("missing_id")),
        "missing_id",
        "left_anti",
    )


def _range_start(key: Column, width: Column) -> Column:
    return key - F.pmod(key, width)


def _compare_group_digests(
    source_df: DataFrame, mirror_df: DataFrame, *group_by: Column
) -> DataFrame:
    """Return each side's row count and a ``_differs`` flag per group.

    A 126-bit digest of each row is added for the source and subtracted for the mirror, so equal rows cancel in any
    order. Unlike with XOR, duplicates on one side do not cancel. Digests are summed in chunks to avoid overflow.
    """
    # xxhash64 skips nulls, so prefix each value with a null flag.
    hash_args_sql = ", ".join(
        f"{quoted(name)} IS NULL, CAST({quoted(name)} AS {dtype})"
        for name, dtype in source_df.dtypes
    )
    hashes = [
        F.expr(f"xxhash64({salt}, {hash_args_sql}) AS _hash{salt}") for salt in (0, 1)
    ]
    chunks = [
        f"shiftright(_hash{salt}, {21 * chunk}) & {2**21 - 1}"
        for salt in (0, 1)
        for chunk in range(3)
    ]

    def hash_with_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*group_by, *hashes, F.lit(sign).alias("_sign"))

    combined_df = hash_with_sign(source_df, 1).union(hash_with_sign(mirror_df, -1))
    mismatch_sql = " OR ".join(f"sum(_sign * ({chunk})) != 0" for chunk in chunks)
    return combined_df.groupBy(*combined_df.columns[: len(group_by)]).agg(
        F.expr("count_if(_sign > 0) AS source_rows"),
        F.expr("count_if(_sign < 0) AS mirror_rows"),
        F.expr(f"coalesce({mismatch_sql}, false) AS _differs"),
    )
