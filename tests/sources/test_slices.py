import sqlite3
from collections import Counter
from contextlib import closing

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import day_of_2024, create_df
from tidemark.sources.slices import (
    compute_uniform_bounds,
    build_hash_range_predicates,
    compute_quantile_bounds,
    build_range_predicates,
)

VALUES = st.none() | st.integers(-2, 2)
BOUNDS = st.sets(st.tuples(VALUES) | st.tuples(VALUES, VALUES), max_size=6)


def query_partitions(rows: list[tuple], predicates: list[str]) -> list[list[tuple]]:
    """Return the rows matching each predicate in SQLite, asserting that every row is in exactly one partition."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE t (a, b)")
        connection.executemany("INSERT INTO t VALUES (?, ?)", rows)
        partitions = [
            connection.execute(f"SELECT * FROM t WHERE {predicate}").fetchall()
            for predicate in predicates
        ]
    assert Counter(row for partition in partitions for row in partition) == Counter(
        rows
    )
    return partitions


@settings(database=None, deadline=None, derandomize=True)
@given(BOUNDS)
def test_every_row_is_in_exactly_one_partition_for_any_bounds(bounds):
    sorted_bounds = sorted(
        bounds, key=lambda bound: [-9 if value is None else value for value in bound]
    )
    values = [None, *range(-3, 4)]
    query_partitions(
        [(a, b) for a in values for b in values],
        build_range_predicates(["a", "b"], sorted_bounds),
    )


def test_partitions_are_balanced_despite_gaps_nulls_and_skew():
    rows = [([7, None, i**3][i % 3], i) for i in range(6_000)]
    bounds = compute_quantile_bounds(create_df("a bigint, b bigint", *rows), slices=8)
    sizes = list(
        map(len, query_partitions(rows, build_range_predicates(["a", "b"], bounds)))
    )
    assert len(sizes) == 8 and max(sizes) < 1.3 * len(rows) / 8


def test_empty_input_has_no_quantile_bounds():
    assert compute_quantile_bounds(create_df("a bigint"), slices=8) == []


def test_uniform_bounds_are_distinct():
    assert compute_uniform_bounds(0, 100, 4) == [(25,), (50,), (75,)]
    assert compute_uniform_bounds(5, 5, 4) == [(5,)]
    assert compute_uniform_bounds(day_of_2024(1), day_of_2024(2), 2) == [
        (day_of_2024(1.5),)
    ]


def test_hash_range_predicates_cover_non_hash_values():
    rows = [
        (key, 0)
        for key in [None, "", " ", "0", "0000", "3fff9", "4000", "F", "ffffff", "z"]
    ]
    assert [
        len(query_partitions(rows, build_hash_range_predicates("a", num_partitions)))
        for num_partitions in (1, 4)
    ] == [1, 4]
