"""Compare sketch estimates with exact results, using enough rows to force the sketches to discard entries."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, create_df, values
from tidemark.operators.sketches import (
    estimate_churn,
    find_heavy_hitters,
    estimate_quantiles,
    filter_definitely_absent,
)


def test_churn_estimates_are_within_five_percent(spark):
    keys = {1: range(0, 100_000), 2: range(30_000, 110_000), 7: range(30_000, 110_000)}
    ranges_df = create_df(
        "extract int, low int, high int",
        *[(n, key_range[0], key_range[-1]) for n, key_range in keys.items()] * 2,
    )
    df = ranges_df.selectExpr("extract", "explode(sequence(low, high)) AS key")
    previous_keys = set()
    for estimate in (
        estimate_churn(df, "extract", F.col("key")).orderBy("extract").collect()
    ):
        current_keys = set(keys.pop(estimate.extract))
        exact_counts = (
            len(current_keys),
            len(current_keys - previous_keys),
            len(previous_keys - current_keys),
        )
        assert estimate.source_rows == 2 * len(current_keys)
        assert estimate[2:] == pytest.approx(
            exact_counts, abs=0.05 * len(current_keys | previous_keys)
        )
        previous_keys = current_keys
    assert not keys


def test_churn_estimate_counts_empty_string_as_key():
    df = create_df("extract int, key string", (1, ""), (1, ""), (2, "a"))
    assert_rows_equal(
        estimate_churn(df, "extract", F.col("key")), (1, 2, 1, 1, 0), (2, 1, 1, 1, 1)
    )


def test_quantiles_are_ascending_input_values_within_rank_tolerance(spark):
    df = spark.range(200_000).selectExpr(
        "'all' AS part",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 50 > 0 THEN (id - 70000) * abs(id - 70000) END AS n",
    )
    sorted_values = [value for value in values(df, "n") if value is not None]
    quantiles = (
        estimate_quantiles(
            df, ["part"], "n", {step: step / 16 for step in range(1, 16)}
        )
        .orderBy("label")
        .collect()
    )
    assert [row.label for row in quantiles] == list(range(1, 16))
    assert [row.value for row in quantiles] == sorted(row.value for row in quantiles)
    for row in quantiles:
        lower_rank = bisect_left(sorted_values, row.value)
        upper_rank = bisect_right(sorted_values, row.value)
        assert row["count"] == len(sorted_values) and lower_rank < upper_rank
        assert (
            lower_rank / len(sorted_values) - 0.005
            <= row.label / 16
            <= upper_rank / len(sorted_values) + 0.005
        )


def test_all_null_group_has_no_quantiles():
    df = create_df("part int, n bigint", (1, None), (2, 2**62 + 1))
    assert_rows_equal(
        estimate_quantiles(df, ["part"], "n", {50: 0.5}), (2, 1, 50, 2**62 + 1)
    )


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark):
    df = spark.range(100_000).selectExpr(
        """CASE WHEN id % 100 = 1 THEN -1 WHEN id % 250 = 2 THEN -2 WHEN id % 3 = 0 THEN -3
                WHEN id % 7 > 0 THEN id END AS skewed""",
        "id AS unique",
    )
    exact_counts = Counter(values(df, "skewed"))
    heavy_hitters = find_heavy_hitters(df, ["skewed", "unique"], share=0.01).collect()
    assert {(row.column_name, row.key_value) for row in heavy_hitters} == {
        ("skewed", -1),
        ("skewed", -3),
    }
    assert all(
        row.total_rows == 100_000
        and abs(row.est_rows - exact_counts[row.key_value]) <= 500
        for row in heavy_hitters
    )


def test_filter_definitely_absent_returns_nearly_all_deleted_keys_and_no_live_keys(
    spark, any_scale
):
    mirror_df = spark.range(60_000).selectExpr("CAST(id AS INT) AS id")
    source_df = spark.range(20_000, 70_000)
    absent_keys = values(filter_definitely_absent(mirror_df, source_df, ["id"]), "id")
    assert set(absent_keys) <= set(range(20_000))
    assert len(absent_keys) == len(set(absent_keys)) >= 0.99 * 20_000


def test_all_keys_are_absent_from_empty_source():
    assert values(
        filter_definitely_absent(
            create_df("id int", [1], [2]), create_df("id int"), ["id"]
        ),
        "id",
    ) == [1, 2]
