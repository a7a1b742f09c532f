"""Diff two snapshots of a table and determine the actions a full sync would take."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import NullKeys
from tidemark.functions.names import all_not_null, columns_except, quoted
from tidemark.operators.merge import MERGE_ACTION, join_old_and_new, side_struct_sql

# Change feed metadata columns. The underscore prefix avoids collisions with a table's own ``action`` column.
ACTION = "_action"
CHANGED_COLUMNS = "_changed_columns"


@dataclass(frozen=True)
class Churn:
    """Counts of keys inserted, keys matched and rows deleted by a full sync from an extract."""

    inserted: int
    matched: int
    deleted: int
    target_rows: int
    target_keys: int

    @property
    def source_keys(self) -> int:
        return self.inserted + self.matched


def build_change_feed(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key that differs between two tables with unique keys.

    Each row contains the new values (the old values for a delete), ``ACTION`` (insert, update or delete) and, for
    an update, ``CHANGED_COLUMNS``. Comparisons are exact and null-safe, and exclude the columns in ``ignore``.
    Updated rows retain their old values for the columns in ``keep``.
    """
    compared = columns_except(new, *keys, *ignore)
    diff_sql = f"_old IS NULL OR _new IS NULL OR {side_struct_sql('_old', compared)} != {side_struct_sql('_new', compared)}"
    name_exprs = [
        f"if(_old.{quoted(name)} <=> _new.{quoted(name)}, NULL, {name!r})"
        for name in compared
    ]

    def build_value_sql(column: str) -> str:
        preferred, fallback = ("_old", "_new") if column in keep else ("_new", "_old")
        return f"if({preferred} IS NULL, {fallback}.{quoted(column)}, {preferred}.{quoted(column)}) AS {quoted(column)}"

    changed = join_old_and_new(old, new, keys).filter(diff_sql)
    return changed.selectExpr(
        *map(build_value_sql, new.columns),
        f"CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete' ELSE 'update' END AS {ACTION}",
        f"if(_old IS NULL OR _new IS NULL, NULL, concat_ws(',', {', '.join(name_exprs) or 'NULL'})) AS {CHANGED_COLUMNS}",
    )


def rename_change_feed_columns(feed: DataFrame) -> DataFrame:
    """Rename the metadata columns to ``action`` and ``changed_columns`` for downstream consumers."""
    return feed.withColumnsRenamed(
        {ACTION: "action", CHANGED_COLUMNS: "changed_columns"}
    )


def count_changes_per_column(feed: DataFrame) -> DataFrame:
    """Count ``updates`` per changed column in a change feed. ``sole_updates`` counts those changing no other column."""
    updates = feed.filter(F.col(ACTION) == "update").select(
        F.split(CHANGED_COLUMNS, ",").alias("_names")
    )
    exploded = updates.select(
        F.explode("_names").alias("column_name"),
        (F.size("_names") == 1).alias("_alone"),
    )
    return exploded.groupBy("column_name").agg(
        F.count("*").alias("updates"), F.count_if("_alone").alias("sole_updates")
    )


def classify_key_actions(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per source or target key with its full sync ``ACTION``: insert, match or delete."""
    action_sql = "CASE WHEN target_rows = 0 THEN 'insert' WHEN source_rows = 0 THEN 'delete' ELSE 'match' END"
    return _count_rows_per_key(target, source, keys).select(
        *keys, F.expr(action_sql).alias(ACTION)
    )


def with_merge_action(
    synced: DataFrame, previous: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row after a full sync as ``updated`` if its key already existed, otherwise ``inserted``."""
    existing_keys = (
        previous.select(*keys).distinct().withColumn(MERGE_ACTION, F.lit("updated"))
    )
    return synced.join(existing_keys.hint("merge"), list(keys), "left").fillna(
        {MERGE_ACTION: "inserted"}
    )


def count_churn(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> Churn:
    """Return totals for the actions reported by ``classify_key_actions``.

    Only the key columns are read and shuffled. Raises ``NullKeys`` if the source contains a null key.
    """
    key_counts = _count_rows_per_key(target, source, keys).withColumn(
        "_has_key", all_not_null(keys)
    )
    null_key_count, *totals = key_counts.selectExpr(
        "sum(source_rows) FILTER (WHERE NOT _has_key)",
        "count_if(target_rows = 0)",
        "count_if(target_rows > 0 AND source_rows > 0)",
        "coalesce(sum(target_rows) FILTER (WHERE source_rows = 0), 0)",
        "coalesce(sum(target_rows), 0)",
        "count_if(target_rows > 0)",
    ).first()
    if null_key_count:
        raise NullKeys(f"{null_key_count} rows have a null in the key {list(keys)}")
    return Churn(*totals)


def check_delete_limits(
    target: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    max_delete_share: float,
    expected: Sequence[str] = (),
) -> DataFrame:
    """Check whether a full sync of each extract in ``candidates.candidate`` would stay within the delete limit.

    All candidates are evaluated with one shuffle of the keys. Names in ``expected`` are evaluated even if they
    have no rows, because an empty extract would delete the entire target.
    """
    tagged = candidates.select(*keys, "candidate").unionByName(
        target.select(*keys), allowMissingColumns=True
    )
    per_key = tagged.groupBy(*keys).agg(
        F.count_if(F.col("candidate").isNull()).alias("held"),
        F.collect_set("candidate").alias("candidates"),
    )
    placeholder = target.sparkSession.range(1).select(
        F.lit(list(expected)).cast("array<string>").alias("candidates")
    )
    candidate_stats = (
        per_key.unionByName(placeholder, allowMissingColumns=True)
        .select(F.explode("candidates").alias("candidate"), "held")
        .groupBy("candidate")
        .agg(
            F.count_if(F.col("held") == 0).alias("would_insert"),
            F.count_if(F.col("held") > 0).alias("would_match"),
            F.coalesce(F.sum("held"), F.lit(0)).alias("surviving_rows"),
        )
        .withColumn("target_rows", target.agg(F.count("*")).scalar())
    )
    delete_count = F.col("target_rows") - F.col("surviving_rows")
    return candidate_stats.select(
        "candidate",
        "target_rows",
        "would_insert",
        "would_match",
        delete_count.alias("would_delete"),
        F.coalesce(F.try_divide(delete_count, "target_rows"), F.lit(0.0)).alias(
            "delete_share"
        ),
        (delete_count <= max_delete_share * F.col("target_rows")).alias("allowed"),
    )


def _count_rows_per_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count target and source rows per key. Unlike a join, the aggregation is robust to duplicate and skewed keys."""
    tagged = target.select(*keys, F.lit(True).alias("_stored")).union(
        source.select(*keys, F.lit(False))
    )
    return tagged.groupBy(*keys).agg(
        F.expr("count_if(_stored) AS target_rows"),
        F.expr("count_if(NOT _stored) AS source_rows"),
    )
