"""Upserts and deletes implemented as DataFrame transformations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.errors import SchemaMismatch
from tidemark.functions.names import all_not_null, columns_except, pack_struct, quoted
from tidemark.operators.skew import lookup_join

MERGE_ACTION = "merge_action"


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging a batch into a target table.

    Attributes:
        keys: Merge key columns.
        version_order: Columns that order a key's versions, nulls lowest. If empty, an arbitrary version is chosen.
        protect_newer: Update a target row only if the incoming version is newer, or equal with a different fingerprint.
        fingerprint: A column that changes with a row's content, such as its row key.
        keep: Columns whose target value is preserved on update.
    """

    keys: Sequence[str]
    version_order: Sequence[str] = ()
    protect_newer: bool = False
    fingerprint: str | None = None
    keep: Sequence[str] = ()

    @property
    def consulted(self) -> list[str]:
        """The non-key target columns needed to apply the rule."""
        comparison_columns = (
            [*self.version_order, self.fingerprint] if self.protect_newer else []
        )
        return [
            name
            for name in dict.fromkeys([*comparison_columns, *self.keep])
            if name and name not in self.keys
        ]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_order: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key by ``version_order`` (nulls lowest), or an arbitrary row if no order is given.

    Uses an aggregate, so each task reduces a hot key to one row before the shuffle.
    """
    row_struct = pack_struct(df.columns)
    latest_row = (
        F.max_by(row_struct, pack_struct(version_order))
        if version_order
        else F.first(row_struct)
    )
    select_exprs = [
        quoted(name) if name in keys else f"_latest.{quoted(name)}"
        for name in df.columns
    ]
    return df.groupBy(*keys).agg(latest_row.alias("_latest")).selectExpr(*select_exprs)


def deduplicate_with_count(
    df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Return an arbitrary row per key, key columns first, with the key's row count in ``count_column``."""
    any_row = F.first(pack_struct(columns_except(df, *keys))).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(any_row, F.count("*").alias(count_column))
        .select(*keys, "_row.*", count_column)
    )


def latest_with_version_count(
    df: DataFrame,
    keys: Sequence[str],
    version_order: Sequence[str],
    version_column: str,
) -> DataFrame:
    """Return ``latest_per_key`` plus ``versions``, the distinct count of ``version_column`` per key.

    Counting in the same aggregate would shuffle every version in full; a separate one shuffles only the IDs.
    """
    counts_df = df.groupBy(*keys).agg(
        F.count_distinct(version_column).alias("versions")
    )
    latest_df = latest_per_key(df, keys, version_order)
    return latest_df.join(counts_df.hint("merge"), list(keys)).select(
        *df.columns, "versions"
    )


def collapse_snapshots(
    df: DataFrame, keys: Sequence[str], snapshot_column: str
) -> DataFrame:
    """Collapse snapshots, each with unique keys, into one batch equivalent to upserting them in order.

    Returns each key's latest values, and the ``first_snapshot`` and ``last_snapshot`` in which it appears.
    """
    collapsed_df = df.groupBy(*keys).agg(
        F.max_by(
            pack_struct(columns_except(df, *keys, snapshot_column)), snapshot_column
        ).alias("_last"),
        F.min(snapshot_column).alias("first_snapshot"),
        F.max(snapshot_column).alias("last_snapshot"),
    )
    return collapsed_df.select(*keys, "_last.*", "first_snapshot", "last_snapshot")


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables with unique keys, returning the keys and the row structs ``_old`` and ``_new``."""
    old_packed_df = old_df.select(*keys, pack_struct(new_df.columns).alias("_old"))
    new_packed_df = new_df.select(*keys, pack_struct(new_df.columns).alias("_new"))
    return old_packed_df.join(new_packed_df, list(keys), "full_outer")


def side_struct_sql(side: str, columns: Sequence[str]) -> str:
    """Build SQL for a struct of the given fields of ``_old`` or ``_new``, for comparing the two sides."""
    return f"struct({', '.join(f'{side}.{quoted(column)}' for column in columns)})"


def upsert(target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the target with the batch upserted, plus ``merge_action``: inserted, updated or kept.

    Both sides must have one row per key (see ``latest_per_key``). Each is computed and shuffled once.
    Columns that exist only in the batch are null in kept rows.
    """
    action_sql = "CASE WHEN _old IS NULL THEN 'inserted' WHEN _new IS NULL THEN 'kept' ELSE 'updated' END"
    joined_df = join_old_and_new(evolve_schema(target_df, batch_df), batch_df, keys)
    merged_df = joined_df.selectExpr(
        "coalesce(_new, _old) AS _row", f"{action_sql} AS {MERGE_ACTION}"
    )
    return merged_df.select("_row.*", MERGE_ACTION)


def select_rows_to_upsert(
    target_df: DataFrame, batch_df: DataFrame, rule: MergeRule
) -> DataFrame:
    """Apply the merge rule to a batch with unique keys and return the rows to write, with their final values.

    Only the keys and ``consulted`` columns are read from the target, so full target rows are never shuffled.
    """
    projected_df = latest_per_key(
        target_df.select(*rule.keys, *rule.consulted), rule.keys, rule.consulted
    )
    existing_df = projected_df.select(
        *rule.keys, pack_struct(projected_df.columns).alias("_old")
    )
    joined_df = batch_df.join(existing_df.hint("merge"), list(rule.keys), "left")
    is_new = F.col("_old").isNull()
    if rule.protect_newer:
        new_version = pack_struct(rule.version_order)
        old_version = F.expr(side_struct_sql("_old", rule.version_order))
        is_changed = (
            F.col(rule.fingerprint) != F.col("_old")[rule.fingerprint]
            if rule.fingerprint
            else F.lit(False)
        )
        joined_df = joined_df.filter(
            is_new
            | (new_version > old_version)
            | ((new_version == old_version) & is_changed)
        )
    preserved_columns = {
        name: F.when(is_new, F.col(name)).otherwise(F.col("_old")[name])
        for name in rule.keep
    }
    return joined_df.withColumns(preserved_columns).select(*batch_df.columns)


def require_compatible_schema(
    target_schema: StructType, batch_schema: StructType
) -> None:
    """Raise ``SchemaMismatch`` if a target column is missing from the batch or has a different type."""
    batch_types = {
        field.name.lower(): field.dataType.simpleString() for field in batch_schema
    }
    target_types = [
        (field.name, field.dataType.simpleString()) for field in target_schema
    ]
    if mismatches := [
        f"{name} {dtype}"
        for name, dtype in target_types
        if batch_types.get(name.lower()) != dtype
    ]:
        raise SchemaMismatch(
            f"the batch lacks the target's columns {mismatches}; reload the table in historical mode"
        )


def evolve_schema(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Add the batch's new columns to the target as nulls. The batch must not drop columns or change their types."""
    require_compatible_schema(target_df.schema, batch_df.schema)
    new_columns = columns_except(batch_df, *target_df.columns)
    return target_df.withColumns(
        {name: F.lit(None).cast(batch_df.schema[name].dataType) for name in new_columns}
    )


def delete_missing(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows that remain after ``DELETE WHERE key NOT IN (the source's non-null keys)``.

    As in SQL, a row with a null key is retained unless the source has no non-null keys. ``NOT IN`` itself
    is avoided because Spark always broadcasts its subquery, regardless of size.
    """
    has_key = all_not_null(keys)
    source_keys_df = source_df.select(*keys).filter(has_key)
    if source_keys_df.isEmpty():
        return target_df.limit(0)
    matched_df = lookup_join(
        target_df.filter(has_key), source_keys_df.distinct(), keys, "left_semi"
    )
    return target_df.filter(~has_key).unionByName(matched_df)
