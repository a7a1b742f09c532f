"""Filter a very large table by the keys of a batch with minimal shuffling."""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidemark.errors import NullKeys
from tidemark.functions.names import all_not_null, quoted
from tidemark.operators.sketches import filter_possibly_present
from tidemark.operators.skew import lookup_join
from tidemark.runtime.tuning import BROADCAST_BYTES

# Per-entry overhead of a broadcast hash table, excluding the key itself.
BYTES_PER_ENTRY = 48


def require_non_null_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``NullKeys`` if any key column contains a null. Parquet statistics answer this without a scan."""
    if df.filter(~all_not_null(keys)).count():
        raise NullKeys(f"some rows have a null in the key {list(keys)}")


class KeySet:
    """The keys of a batch, with statistics computed once to choose the cheapest safe join strategy.

    A small key set is broadcast, so the large table is not shuffled. For a larger one, a Bloom filter is
    broadcast if it fits, so few non-matching rows are shuffled.
    Each join re-reads the batch, so it must be deterministic, such as a file-backed DataFrame.
    """

    def __init__(self, batch_df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self._values = batch_df.select(*self.keys)
        quoted_keys = [quoted(key) for key in keys]
        integral_keys = [
            quoted(key)
            for key in keys
            if isinstance(batch_df.schema[key].dataType, IntegralType)
        ]
        key_bytes_sql = " + ".join(
            f"octet_length(CAST({name} AS STRING))" for name in quoted_keys
        )
        self._rows, null_key_count, size_bytes, *key_bounds = batch_df.selectExpr(
            "count(*)",
            f"count_if({' OR '.join(f'{name} IS NULL' for name in quoted_keys)})",
            f"coalesce(sum({key_bytes_sql} + {BYTES_PER_ENTRY}), 0)",
            *[f"array(min({name}), max({name}))" for name in integral_keys],
        ).first()
        if null_key_count:
            raise NullKeys(f"{null_key_count} rows have a null in the key {self.keys}")
        self.is_small = size_bytes <= BROADCAST_BYTES.of(batch_df.sparkSession)
        range_predicates = [
            f"{name} BETWEEN {low} AND {high}"
            for name, (low, high) in zip(integral_keys, key_bounds)
            if low is not None
        ]
        self._in_range = " AND ".join(range_predicates) or "true"

    def narrowed_to(self, subset_df: DataFrame) -> KeySet:
        """Return the key set for a subset of the batch. Reuses the batch's statistics as bounds, so no job runs."""
        subset = copy.copy(self)
        subset._values = subset_df.select(*self.keys)
        return subset

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. The key range is pushed down to the scan to skip row groups."""
        df = df.filter(self._in_range)
        if not self.is_small:
            df = filter_possibly_present(df, self._values, self.keys, self._rows)
        return self._join(df, "left_semi")

    def not_matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set, including rows with a null key."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            return df.join(F.broadcast(self._values), self.keys, how)
        return lookup_join(df, self._values.distinct(), self.keys, how)
