"""Derive change history from successive full snapshots of a table with no key or change column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidemark.functions.names import columns_except, quoted
from tidemark.functions.row_keys import (
    ROW_KEY,
    get_content_columns,
    hash_row_text,
    concat_row_values,
)
from tidemark.functions.times import to_ntz_sql
from tidemark.operators.skew import lookup_join
from tidemark.runtime.folders import materialize
from tidemark.runtime.frames import collect_sorted_distinct


def compute_key_lifetimes(
    df: DataFrame,
    snapshot_column: str,
    keys: Sequence[str],
    snapshot_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return one row per key and maximal run of consecutive snapshots that contain it.

    The columns are ``first_snapshot``, ``last_snapshot``, ``snapshots_seen`` and ``deleted_in``, the snapshot after
    the run, if any. ``snapshot_ids`` lists all snapshots in ascending order and defaults to those present in ``df``.
    Needs one shuffle, in which each key carries one bit per snapshot regardless of how many duplicates it has.
    """
    snapshot_ids = (
        collect_sorted_distinct(df, snapshot_column)
        if snapshot_ids is None
        else snapshot_ids
    )
    snapshot_array = F.lit(list(snapshot_ids)).cast(
        ArrayType(df.schema[snapshot_column].dataType)
    )
    indexed_df = df.select(
        *keys,
        F.array_position(snapshot_array, F.col(snapshot_column))
        .cast("int")
        .alias("_place"),
    )
    run_start = F.col("_first")
    run_end = F.col("_last")
    return _find_consecutive_runs(indexed_df, keys, len(snapshot_ids)).select(
        *keys,
        F.element_at(snapshot_array, run_start).alias("first_snapshot"),
        F.element_at(snapshot_array, run_end).alias("last_snapshot"),
        (run_end - run_start + 1).cast("bigint").alias("snapshots_seen"),
        F.try_element_at(snapshot_array, run_end + 1).alias("deleted_in"),
    )


def build_row_key_history(df: DataFrame, snapshot_column: str) -> DataFrame:
    """Apply ``compute_key_lifetimes`` by row key. Groups by the unhashed row text, so it is hashed once per run."""
    row_text_df = df.select(
        snapshot_column,
        concat_row_values(df, get_content_columns(df, snapshot_column)).alias(ROW_KEY),
    )
    return compute_key_lifetimes(row_text_df, snapshot_column, [ROW_KEY]).withColumn(
        ROW_KEY, hash_row_text(F.col(ROW_KEY))
    )


def diff_snapshots(df: DataFrame, snapshot_column: str) -> DataFrame:
    """Return the distinct rows inserted (``is_insert``) or deleted in each snapshot relative to the previous one."""
    columns = columns_except(df, snapshot_column)
    snapshot_ids = collect_sorted_distinct(df, snapshot_column)
    changes_df = compute_key_lifetimes(
        df, snapshot_column, columns, snapshot_ids
    ).selectExpr(
        f"stack(2, first_snapshot, true, deleted_in, false) AS ({quoted(snapshot_column)}, is_insert)",
        *map(quoted, columns),
    )
    return changes_df.filter(F.col(snapshot_column) > min(snapshot_ids, default=0))


def infer_updates(df: DataFrame, snapshot_column: str) -> DataFrame:
    """Match a deleted and an inserted row that differ in exactly one column, if neither has another candidate.

    Returns the inserted row with ``changed_column`` and ``old_value``, the deleted row's value as a string.

    Uses blocking to avoid pairwise comparison. Each row is exploded once per column, with that column masked to form
    the blocking key. Candidates are the rows of the opposite change type in the same group, so group counts suffice.
    """
    columns = columns_except(df, snapshot_column)
    columns_sql = ", ".join(map(quoted, columns))
    masked_sql = ", ".join(
        f"if(changed_column = {name!r}, NULL, {quoted(name)}) AS {quoted(name)}"
        for name in columns
    )
    exploded_df = (
        materialize(diff_snapshots(df, snapshot_column), "snapshot-changes")
        .withColumn("changed_column", F.explode(F.lit(columns)))
        .selectExpr(
            f"struct({quoted(snapshot_column)}, changed_column, {masked_sql}) AS _group",
            f"struct({quoted(snapshot_column)}, {columns_sql}) AS _row",
            "is_insert",
        )
    )
    candidate_groups_df = (
        exploded_df.groupBy("_group")
        .agg(
            F.expr("count_if(is_insert) AS _gained"),
            F.expr("count_if(NOT is_insert) AS _lost"),
        )
        .filter("_gained > 0 AND _lost > 0")
    )
    single_candidate_df = (
        lookup_join(exploded_df, candidate_groups_df, ["_group"], "inner")
        .groupBy("_row", "is_insert")
        .agg(
            F.expr("sum(if(is_insert, _lost, _gained)) AS _candidates"),
            F.first("_group").alias("_group"),
        )
        .filter("_candidates = 1")
    )
    pairs_df = (
        single_candidate_df.groupBy("_group")
        .agg(
            F.expr("max(if(is_insert, _row, NULL)) AS _new"),
            F.expr("max(if(is_insert, NULL, _row)) AS _old"),
        )
        .filter("_new IS NOT NULL AND _old IS NOT NULL")
    )
    when_clauses = " ".join(
        f"WHEN {name!r} THEN CAST({to_ntz_sql(df.schema[name])} AS STRING)"
        for name in columns
    )
    return pairs_df.select("_new", "_group.changed_column", "_old.*").selectExpr(
        "_new.*",
        "changed_column",
        f"CASE changed_column {when_clauses} END AS old_value",
    )


def _find_consecutive_runs(
    indexed_df: DataFrame, keys: Sequence[str], position_count: int
) -> DataFrame:
    """Return ``_first`` and ``_last`` of each run of consecutive 1-based ``_place`` values per key (gaps and islands).

    A key's positions are aggregated into a bitmap of 64-bit words, padded with an unset bit at each end.
    """
    word_count = (position_count + 1) // 64 + 1
    word_exprs = [
        f"bit_or(if(_place div 64 = {i}, shiftleft(1L, _place % 64), 0))"
        for i in range(word_count)
    ]
    bitmap_df = indexed_df.groupBy(*keys).agg(
        F.expr(f"array({', '.join(word_exprs)}) AS _words")
    )

    def is_bit_set_sql(position: str) -> str:
        return f"bit_get(_words[({position}) div 64], ({position}) % 64) = 1"

    def run_boundaries_sql(neighbour: str) -> str:
        return f"filter(sequence(1, {position_count}), place -> {is_bit_set_sql('place')} AND NOT {is_bit_set_sql(neighbour)})"

    runs_sql = f"inline(arrays_zip({run_boundaries_sql('place - 1')}, {run_boundaries_sql('place + 1')})) AS (_first, _last)"
    return bitmap_df.selectExpr(*map(quoted, keys), runs_sql)
