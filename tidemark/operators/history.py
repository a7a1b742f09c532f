"""Build SCD Type 2 validity periods from successive versions of keyed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.names import pack_struct
from tidemark.operators.skew import build_hot_key_condition
from tidemark.runtime.folders import materialize

PERIOD_COLUMNS = ("version_no", "valid_from", "valid_to", "is_current")


def build_scd2_history(
    versions: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Keep each version that differs from its predecessor in a ``tracked`` column, and add its validity period.

    ``order_by`` sorts the versions of a key, nulls first, and its first column is the effective timestamp.
    Rows that tie on ``order_by`` must be duplicates. The added columns are ``PERIOD_COLUMNS``.

    A regular key uses a single window partition. A hot key is split into slices that are processed in parallel.
    """
    is_hot = build_hot_key_condition(versions, keys)
    # Repartition first to avoid also shuffling the struct of tracked columns that the window compares.
    regular = (versions if is_hot is None else versions.filter(~is_hot)).repartition(
        *keys
    )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    changed = _drop_unchanged_versions(
        regular, pack_struct(tracked), F.lag(pack_struct(tracked)).over(window)
    )
    history = _with_validity_periods(changed, window, order_by).select(
        *versions.columns, *PERIOD_COLUMNS
    )
    if is_hot is None:
        return history
    return history.union(
        _build_hot_key_history(versions.filter(is_hot), keys, order_by, tracked).select(
            *history.columns
        )
    )


def _build_hot_key_history(
    versions: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Build the history of hot keys by range partitioning their versions into equally sized slices.

    Values needed from neighboring slices come from a summary with one row per key and slice.
    Its row count is less than the number of partitions plus the number of hot keys, so it is broadcast.
    """
    partitioned = versions.dropDuplicates([*keys, *order_by]).repartitionByRange(
        *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the slices before reuse to keep them consistent.
    sliced = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()), "history-slices"
    )
    sliced = sliced.withColumn("_key", pack_struct(keys))
    slice_keys = ["_key", "_slice"]
    window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    cross_slice_window = Window.partitionBy("_key").orderBy("_slice")

    last_values = sliced.groupBy(*slice_keys).agg(
        F.max_by(pack_struct(tracked), pack_struct(order_by)).alias("_last")
    )
    previous_slice_values = last_values.select(
        *slice_keys, F.lag("_last").over(cross_slice_window).alias("_before")
    )
    previous = F.coalesce(F.lag(pack_struct(tracked)).over(window), "_before")
    joined = sliced.repartition(*slice_keys).join(
        F.broadcast(previous_slice_values), slice_keys
    )
    changed = _drop_unchanged_versions(joined, pack_struct(tracked), previous)

    stats = changed.groupBy(*slice_keys).agg(
        F.count("*").alias("_rows"), F.min(pack_struct(order_by)).alias("_first")
    )
    bounds = stats.select(
        *slice_keys,
        (F.sum("_rows").over(cross_slice_window) - F.col("_rows")).alias("_earlier"),
        F.lead("_first").over(cross_slice_window).alias("_after"),
    )
    return _with_validity_periods(
        changed.join(F.broadcast(bounds), slice_keys),
        window,
        order_by,
        "_earlier",
        "_after",
    )


def _drop_unchanged_versions(
    df: DataFrame, current: Column, previous: Column
) -> DataFrame:
    return df.withColumn("_repeat", current.eqNullSafe(previous)).filter("NOT _repeat")


def _with_validity_periods(
    df: DataFrame,
    window: WindowSpec,
    order_by: Sequence[str],
    offset_sql: str = "0",
    successor_sql: str = "NULL",
) -> DataFrame:
    """Add ``PERIOD_COLUMNS`` to each version.

    ``offset_sql`` gives the number of the key's versions before the window partition, and ``successor_sql``
    gives the sort key of the first version after it.
    """
    successor = F.coalesce(
        F.lead(pack_struct(order_by)).over(window), F.expr(successor_sql)
    )
    return df.withColumn("_successor", successor).withColumns(
        {
            "version_no": F.row_number().over(window).cast("bigint")
            + F.expr(offset_sql),
            "valid_from": F.col(order_by[0]),
            "valid_to": F.col("_successor")[order_by[0]],
            "is_current": F.col("_successor").isNull(),
        }
    )
