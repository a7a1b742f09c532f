"""Validate a batch before a merge, which requires unique, non-null keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import all_not_null, pack_struct
from tidemark.operators.key_set import KeySet
from tidemark.runtime.folders import materialize


@dataclass(frozen=True)
class ValidationResult:
    """A batch split into accepted and quarantined rows.

    Attributes:
        accepted: The rows that can be merged, one per key.
        quarantined: The distinct rows with a ``problem``, their count (``copies``), and how many of those were
            quarantined (``quarantined_rows``). The problem is the first that applies: ``null_key``; ``conflict`` if
            a different row has the same key; ``repeat`` for exact duplicates, in which case one copy is accepted.
    """

    accepted: DataFrame
    quarantined: DataFrame


def validate_batch(batch_df: DataFrame, keys: Sequence[str]) -> ValidationResult:
    """Split a batch into accepted and quarantined rows.

    A key has a conflict if its minimum and maximum rows differ. This takes one aggregate, which reduces even a hot
    key to two rows per task. Only rows with null or conflicting keys are then processed again.
    """
    row_struct = pack_struct(batch_df.columns)
    has_key = all_not_null(keys)
    agg_exprs = (
        F.min(row_struct).alias("_least"),
        F.max(row_struct).alias("_greatest"),
        F.count("*").alias("copies"),
    )
    aggregated_df = batch_df.filter(has_key).groupBy(*keys).agg(*agg_exprs)
    key_summary_df = materialize(
        aggregated_df.selectExpr(
            "_least.*", "_least != _greatest AS _conflict", "copies"
        ),
        "key-summary",
    )
    accepted_df = key_summary_df.filter("NOT _conflict").drop("_conflict")

    conflicts_df = KeySet(key_summary_df.filter("_conflict"), keys).matching(batch_df)
    rejected_df = (
        batch_df.filter(~has_key)
        .unionByName(conflicts_df)
        .groupBy(*batch_df.columns)
        .agg(F.count("*").alias("copies"))
    )
    reason = F.when(has_key, "conflict").otherwise("null_key").alias("problem")
    duplicates_df = accepted_df.filter("copies > 1").select(
        *batch_df.columns, F.lit("repeat"), "copies", F.col("copies") - 1
    )
    quarantined_df = rejected_df.select(
        *batch_df.columns, reason, "copies", F.col("copies").alias("quarantined_rows")
    )
    return ValidationResult(
        accepted_df.drop("copies"), quarantined_df.union(duplicates_df)
    )
