"""Find minimal approximate keys for a table without a declared key."""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import columns_except, pack_struct, quoted
from tidemark.operators.skew import build_hot_key_condition
from tidemark.runtime.frames import create_small_frame, union_all

ColumnSet = frozenset[str]

# Hashes sampled per column set, giving an estimation error of about 1%.
SKETCH_ENTRIES = 8192

RESULT_SCHEMA = (
    "key_columns string, key_size int, distinct_keys bigint, distinct_rows bigint"
)


def find_approximate_keys(
    rows: DataFrame,
    within: Sequence[str] = (),
    percent: int = 95,
    max_size: int | None = None,
) -> DataFrame:
    """Return the minimal column sets whose distinct count is at least ``percent`` of the distinct row count.

    The ``within`` columns, such as a snapshot ID, are implicitly part of every set. The result is exact, but few
    sets need an exact count. The search proceeds by increasing size and skips supersets of keys. A candidate is
    pruned if the product of its column cardinalities is too low, and otherwise estimated with a sketch. Only sets
    on the estimated boundary are counted exactly: all supersets of a key are keys, and all subsets of a non-key are
    non-keys. A wrong estimate only costs an extra pass. Tables with many low-cardinality columns can have a very
    large number of keys; use ``max_size`` to limit the number of columns per key.
    """
    columns = columns_except(rows, *within)
    search = _KeySearch(
        _DistinctCounter(rows, within, columns), frozenset(columns), percent
    )
    results = [
        (
            ",".join(column for column in columns if column in key),
            len(key),
            count,
            search.distinct_rows,
        )
        for key, count in search.run(max_size or len(columns)).items()
    ]
    return create_small_frame(rows.sparkSession, sorted(results), RESULT_SCHEMA)


class _DistinctCounter:
    """Computes upper-bound, approximate and exact distinct counts for many column sets. Null counts as a value."""

    def __init__(self, rows: DataFrame, within: Sequence[str], columns: Sequence[str]):
        self._rows = rows
        self._within = list(within)
        self._columns = [*within, *columns]

    @cached_property
    def _totals(self) -> tuple[int, dict[str, int]]:
        """The total row count and the distinct count of each column."""
        row_count, *cardinalities = self._rows.agg(
            F.count("*"), *(F.count_distinct(pack_struct([c])) for c in self._columns)
        ).first()
        return row_count, dict(zip(self._columns, cardinalities))

    def bound(self, chosen: ColumnSet) -> int:
        return math.prod(self._totals[1][column] for column in (*self._within, *chosen))

    def estimate(self, candidates: Sequence[ColumnSet]) -> dict[ColumnSet, float]:
        """Estimate distinct counts from hashes below a threshold, scaled so the sample does not grow with the table."""
        sample_fraction = min(Fraction(SKETCH_ENTRIES, self._totals[0] or 1), 1)
        input_columns = [*self._within, *sorted(frozenset().union(*candidates))]
        column_hashes_df = self._rows.selectExpr(
            *(
                f"xxhash64({i}, {quoted(name)}) AS _{i}"
                for i, name in enumerate(input_columns)
            )
        )
        xor_sql = " ^ ".join(
            f"if({self._has_sql(candidates, name)}, _{i}, 0L)"
            for i, name in enumerate(input_columns)
        )
        set_hashes_df = _explode_by_column_set(column_hashes_df, candidates).selectExpr(
            "_set", f"xxhash64({xor_sql}) & {2**63 - 1} AS _hash"
        )
        sketch_df = set_hashes_df.filter(
            F.col("_hash") <= int((2**63 - 1) * sample_fraction)
        ).distinct()
        counts = dict(sketch_df.groupBy("_set").count().collect())
        return {
            candidate: float(counts.get(set_index, 0) / sample_fraction)
            for set_index, candidate in enumerate(candidates)
        }

    def count(self, candidates: Collection[ColumnSet]) -> dict[ColumnSet, int]:
        """Return exact distinct counts. Sets with the same highest-cardinality column share one shuffle."""
        sets_by_anchor = defaultdict(list)
        for candidate in candidates:
            sets_by_anchor[max(sorted(candidate), key=self._totals[1].get)].append(
                candidate
            )
        counts_df = union_all(
            self._distinct_values(column_sets)
            .groupBy(F.lit(anchor).alias("anchor"), "_set")
            .count()
            for anchor, column_sets in sets_by_anchor.items()
        )
        counts = Counter()
        for anchor, set_index, count in counts_df.collect():
            counts[sets_by_anchor[anchor][set_index]] = count
        return {candidate: counts[candidate] for candidate in candidates}

    def _distinct_values(self, candidates: Sequence[ColumnSet]) -> DataFrame:
        """Return each set's distinct values, repartitioning by the common columns to avoid further shuffles."""
        common_columns = [*self._within, *sorted(frozenset.intersection(*candidates))]
        other_columns = sorted(
            frozenset().union(*candidates).difference(common_columns)
        )
        masked_exprs = [
            f"if({self._has_sql(candidates, name)}, {quoted(name)}, NULL) AS {quoted(name)}"
            for name in other_columns
        ]

        def select_distinct(rows: DataFrame) -> DataFrame:
            return (
                _explode_by_column_set(rows, candidates)
                .selectExpr("_set", *map(quoted, common_columns), *masked_exprs)
                .distinct()
            )

        if not other_columns:
            return select_distinct(self._rows)
        is_hot = build_hot_key_condition(self._rows, common_columns)
        if is_hot is None:
            return select_distinct(self._rows.repartition(*map(quoted, common_columns)))
        # To avoid skew, deduplicate hot-key rows map-side and then shuffle them by all their columns.
        hot_distinct_df = select_distinct(self._rows.filter(is_hot))
        return select_distinct(
            self._rows.filter(~is_hot).repartition(*map(quoted, common_columns))
        ).union(hot_distinct_df)

    def _has_sql(self, candidates: Sequence[ColumnSet], column: str) -> str:
        return f"array({', '.join(str(column in candidate or column in self._within) for candidate in candidates)})[_set]"


class _KeySearch:
    """Level-wise key search that tracks exact and estimated distinct counts for one table's column sets."""

    def __init__(self, counter: _DistinctCounter, everything: ColumnSet, percent: int):
        self._counter = counter
        self._everything = everything
        self._percent = percent
        self._exact: dict[ColumnSet, int] = {}
        self._guessed: dict[ColumnSet, float] = {}

    @property
    def distinct_rows(self) -> int:
        return self._exact[self._everything]

    def run(self, max_size: int) -> dict[ColumnSet, int]:
        """Return the minimal keys with their exact distinct counts."""
        while True:
            keys, maximal_non_keys = self._walk(max_size)
            unverified = (keys - self._exact.keys()) | {
                candidate
                for candidate in maximal_non_keys
                if self._proof(candidate) is None
            }
            if not unverified:
                return {key: self._exact[key] for key in keys}
            self._exact |= self._counter.count(
                {*unverified, self._everything} - self._exact.keys()
            )

    def _walk(self, max_size: int) -> tuple[set[ColumnSet], set[ColumnSet]]:
        """Return the minimal keys and maximal non-keys according to the current counts and estimates."""
        keys, maximal_non_keys, non_keys = set(), set(), {frozenset()}
        for _ in range(max_size):
            supersets = {
                non_key | {column}
                for non_key in non_keys
                for column in self._everything - non_key
            }
            candidates = {
                candidate
                for candidate in supersets
                if non_keys.issuperset(_immediate_subsets(candidate))
            }
            non_keys = candidates - self._likely(candidates)
            keys |= candidates - non_keys
            maximal_non_keys = (
                maximal_non_keys.difference(*map(_immediate_subsets, non_keys))
                | non_keys
            )
        return keys, maximal_non_keys

    def _likely(self, candidates: set[ColumnSet]) -> set[ColumnSet]:
        if not self._guessed:
            self._guessed = self._counter.estimate([self._everything])
        threshold = (
            self._percent
            * self._exact.get(self._everything, self._guessed[self._everything])
            / 100
        )
        is_key = {candidate: self._proof(candidate) for candidate in candidates}
        undecided = {
            candidate
            for candidate in candidates
            if is_key[candidate] is None and self._counter.bound(candidate) >= threshold
        }
        if to_estimate := undecided - self._guessed.keys():
            self._guessed |= self._counter.estimate(list(to_estimate))
        return {
            candidate
            for candidate in candidates
            if is_key[candidate]
            or (candidate in undecided and self._guessed[candidate] >= threshold)
        }

    def _proof(self, chosen: ColumnSet) -> bool | None:
        """Return whether a column set is a key, or None if the exact counts so far are inconclusive."""
        if self._exact and not self._suffices(self._counter.bound(chosen)):
            return False
        for counted_set, count in self._exact.items():
            if (
                counted_set <= chosen
                if self._suffices(count)
                else chosen <= counted_set
            ):
                return self._suffices(count)
        return None

    def _suffices(self, count: int) -> bool:
        return 100 * count >= self._percent * self.distinct_rows


def _explode_by_column_set(
    rows: DataFrame, column_sets: Sequence[ColumnSet]
) -> DataFrame:
    """Replicate each row once per column set, with the set's index in ``_set``."""
    return rows.selectExpr("*", f"explode(sequence(0, {len(column_sets) - 1})) AS _set")


def _immediate_subsets(chosen: ColumnSet) -> list[ColumnSet]:
    return [chosen - {column} for column in chosen]
