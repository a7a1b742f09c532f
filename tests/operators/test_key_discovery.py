import random
from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import row_multiset, create_df, sum_plan_metric, values
from tidemark.operators import key_discovery
from tidemark.operators.key_discovery import find_approximate_keys

COLUMN_CARDINALITIES = {"a": 2, "b": 12, "c": 30, "d": 200, "e": 1}


def brute_force_keys(rows: list[dict], percent: int) -> Counter:
    def count_distinct(columns) -> int:
        return len({tuple(row[column] for column in columns) for row in rows})

    total = count_distinct(COLUMN_CARDINALITIES)
    minimal_keys = []
    for size in range(1, len(COLUMN_CARDINALITIES) + 1):
        for columns in combinations(COLUMN_CARDINALITIES, size):
            if 100 * count_distinct(columns) >= percent * total and not any(
                set(key) < set(columns) for key in minimal_keys
            ):
                minimal_keys.append(columns)
    return Counter(
        (",".join(key), len(key), count_distinct(key), total) for key in minimal_keys
    )


@pytest.mark.parametrize(
    "sketch_entries",
    [key_discovery.SKETCH_ENTRIES, 2],
    ids=["good guess", "useless guess"],
)
def test_key_discovery_is_exact_regardless_of_sketch_accuracy(
    any_scale, monkeypatch, sketch_entries
):
    monkeypatch.setattr(key_discovery, "SKETCH_ENTRIES", sketch_entries)
    rng = random.Random(5)
    rows = [
        {
            name: rng.randrange(cardinality) or None
            for name, cardinality in COLUMN_CARDINALITIES.items()
        }
        for _ in range(150)
    ]
    df = create_df(
        "a int, b int, c int, d int, e int",
        *(tuple(row.values()) for row in rows + rows[:1] * 75),
    )
    expected = brute_force_keys(rows, 85)
    assert (
        len(expected) > 1
        and row_multiset(find_approximate_keys(df, percent=85)) == expected
    )


def test_key_discovery_supports_wide_tables(spark):
    unique_exprs = [f"id + {i} AS unique{i}" for i in range(70)]
    keys_df = find_approximate_keys(
        spark.range(100).selectExpr(
            "id % 10 AS ones", "id DIV 10 AS tens", "0 AS constant", *unique_exprs
        )
    )
    assert set(values(keys_df, "key_columns")) == {
        "ones,tens",
        *(f"unique{i}" for i in range(70)),
    }


def test_distinct_counts_for_multiple_column_sets_share_one_shuffle(spark):
    df = spark.range(5_000).selectExpr(
        "id DIV 2 AS a",
        *(f"id % {cardinality} AS c{cardinality}" for cardinality in range(2, 12)),
    )
    column_sets = [frozenset({"a", column}) for column in df.columns[1:]]
    counts_df = (
        key_discovery._DistinctCounter(df, [], df.columns)
        ._distinct_values(column_sets)
        .groupBy("_set")
        .count()
    )
    assert sum_plan_metric(counts_df, "Exchange", "shuffleRecordsWritten") < 1.1 * 5_000
