"""Quarantine the rows of a batch that cannot be merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.errors import validate_row_count
from tidemark.operators.validation import validate_batch
from tidemark.sinks.lake import LakeTable


def quarantine_invalid_rows(
    batch_df: DataFrame, keys: Sequence[str], quarantine: LakeTable
) -> DataFrame:
    """Write duplicates and rows with null or conflicting keys to ``quarantine``, and return the valid rows.

    Checks that the quarantined and valid row counts add up to the batch's row count.
    """
    result = validate_batch(batch_df, keys)
    quarantine.overwrite(result.quarantined)
    counts_df = (
        quarantine.read()
        .selectExpr("quarantined_rows AS n")
        .union(result.accepted.selectExpr("1"))
    )
    validate_row_count(
        "the validated batch",
        counts_df.selectExpr("coalesce(sum(n), 0)").first()[0],
        batch_df.count(),
    )
    return result.accepted
