"""Detect changes missed by a sync based on row keys and watermarks."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import columns_except, pack_struct, quoted
from tidemark.functions.row_keys import concat_row_values
from tidemark.functions.times import max_timestamp, micros_between, time_literal, to_ntz
from tidemark.operators.skew import lookup_join
from tidemark.runtime.frames import collect_bounded, create_small_frame


def find_undetected_changes(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    hashed: Sequence[str],
) -> DataFrame:
    """Return the keys whose rows changed between two full extracts in a way that a sync would miss.

    ``hidden_from_key``: the row key over the ``hashed`` columns is unchanged.
    ``hidden_from_watermark``: the new timestamp is null or no later than the old extract's maximum.
    """
    content = pack_struct(columns_except(new, *keys, ts_col))

    def project_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *keys, content.alias(f"_{side}"), F.col(ts_col).alias(f"{side}_stamp")
        )

    changed = (
        project_side(old, "old")
        .join(project_side(new, "new"), list(keys))
        .filter("_old != _new")
    )
    # Build the hash input after the join so that it is computed only for changed rows.
    for side in ("_old", "_new"):
        unpacked = changed.select("*", f"{side}.*")
        changed = unpacked.select(
            *changed.columns, concat_row_values(unpacked, hashed).alias(f"{side}_text")
        )
    watermark = old.agg(F.max(ts_col)).scalar()
    is_skipped = F.col("new_stamp").isNull() | (F.col("new_stamp") <= watermark)
    return changed.select(
        *keys,
        F.expr("_old_text = _new_text AS hidden_from_key"),
        (watermark.isNotNull() & is_skipped).alias("hidden_from_watermark"),
        "old_stamp",
        "new_stamp",
    ).filter("hidden_from_key OR hidden_from_watermark")


def compute_batch_watermarks(
    loaded: DataFrame, changes: DataFrame, batch_col: str, ts_col: str
) -> dict[int, datetime | None]:
    """Return each batch's starting watermark, in batch order: the maximum timestamp loaded or read before it."""
    timestamps = changes.select(batch_col, ts_col).unionByName(
        loaded.select(ts_col), allowMissingColumns=True
    )
    # The initial load has no batch number.
    max_ts_by_batch = dict(
        collect_bounded(
            timestamps.groupBy(batch_col).agg(F.max(to_ntz(timestamps, ts_col)))
        )
    )
    watermark = max_ts_by_batch.pop(None, None)
    watermarks = {}
    for batch_id in sorted(max_ts_by_batch):
        watermarks[batch_id] = watermark
        watermark = max_timestamp(watermark, max_ts_by_batch[batch_id])
    return watermarks


def find_missed_versions(
    loaded: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    batch_col: str,
    ts_col: str,
    commit_order: Sequence[str],
) -> DataFrame:
    """Return the row versions that a strict watermark filter skips permanently.

    ``reason`` is unstamped, equal or late, and ``behind_micros`` is the lag behind the watermark. A version is
    ``superseded``, and safe to miss, if a later version in ``commit_order`` is read for the same key.
    """
    watermarks = compute_batch_watermarks(loaded, changes, batch_col, ts_col).items()
    runs = create_small_frame(
        changes.sparkSession,
        watermarks,
        f"{quoted(batch_col)} bigint, watermark timestamp_ntz",
    )
    versions = changes.select(
        *commit_order, batch_col, *keys, to_ntz(changes, ts_col)
    ).join(F.broadcast(runs), batch_col)
    ts, watermark = F.col(ts_col), F.col("watermark")
    is_read = watermark.isNull() | (ts > watermark).eqNullSafe(True)
    last_read = (
        versions.filter(is_read)
        .groupBy(*keys)
        .agg(F.max(pack_struct(commit_order)).alias("_last_read"))
    )
    return lookup_join(
        versions.filter(~is_read).distinct(), last_read, keys, "left"
    ).select(
        *commit_order,
        batch_col,
        *keys,
        "watermark",
        F.when(ts.isNull(), "unstamped")
        .when(ts == watermark, "equal")
        .otherwise("late")
        .alias("reason"),
        micros_between(ts, watermark).alias("behind_micros"),
        (F.col("_last_read") > pack_struct(commit_order))
        .eqNullSafe(True)
        .alias("superseded"),
    )


def evaluate_overlap_margins(
    loaded: DataFrame,
    changes: DataFrame,
    batch_col: str,
    ts_col: str,
    margin_hours: Sequence[int],
) -> DataFrame:
    """Count the rows that would be recovered, still missed and redundantly reread for each overlap margin.

    Each row is compared with the watermarks of its own run and all later runs. Tasks pre-aggregate by margin,
    so only the partial totals are shuffled.
    """
    watermarks = compute_batch_watermarks(loaded, changes, batch_col, ts_col)
    cutoffs = F.array(*map(time_literal, watermarks.values())).cast(
        "array<timestamp_ntz>"
    )
    runs = create_small_frame(
        changes.sparkSession,
        enumerate(watermarks, 1),
        f"_run int, {quoted(batch_col)} bigint",
    )
    shifted_changes = (
        changes.select(batch_col, to_ntz(changes, ts_col).alias("_stamp"))
        .join(F.broadcast(runs), batch_col)
        .withColumn("margin_hours", F.explode(F.lit(list(margin_hours))))
        .withColumn("_shifted", F.expr("_stamp + CAST(margin_hours AS INTERVAL HOUR)"))
    )

    def is_read(column: str, watermark: Column) -> Column:
        return watermark.isNull() | (F.col(column) > watermark).eqNullSafe(True)

    run_cutoff = F.element_at(cutoffs, F.col("_run"))
    later_cutoffs = F.slice(cutoffs, F.col("_run") + 1, len(watermarks))
    return shifted_changes.groupBy("margin_hours").agg(
        F.count_if(
            is_read("_shifted", run_cutoff) & ~is_read("_stamp", run_cutoff)
        ).alias("recovered_rows"),
        F.count_if(~is_read("_shifted", run_cutoff)).alias("missed_rows"),
        F.sum(
            F.size(F.filter(later_cutoffs, lambda cutoff: is_read("_shifted", cutoff)))
        ).alias("reread_rows"),
    )
