from collections import Counter
from itertools import accumulate, count
from math import exp, lgamma, log
from statistics import mean, pvariance

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, create_df
from tidemark.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    tempered_weights,
)

WEIGHTS = fixed_weights({"web": 2, "books": 1, None: 1, "absent": 5})


@pytest.fixture
def docs(spark):
    """Return 6,000 web texts (size 10) and 1,000 each of books (40), spam (10) and null source (10). Sizes include the separator."""
    source_expr = "CASE WHEN id < 6000 THEN 'web' WHEN id < 7000 THEN 'books' WHEN id < 8000 THEN 'spam' END AS source"
    return spark.range(9000).selectExpr(
        "id AS doc_id", source_expr, "repeat('é', if(source = 'books', 39, 9)) AS text"
    )


def test_poisson_quantile_matches_reference():
    def reference_quantile(probability: float, rate: float) -> int:
        pmf = (exp(k * log(rate) - rate - lgamma(k + 1)) for k in count())
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
            if rate
            else 0
        )

    cases = [
        (probability, rate)
        for probability in (1e-9, 0.3, 0.5, 0.999999)
        for rate in (0.0, 0.01, 1.0, 7.5, 2000.0)
    ]
    input_df = create_df("fraction double, rate double", *cases)
    result = input_df.select("*", poisson_quantile(input_df.fraction, input_df.rate))
    assert_rows_equal(result, *((*case, reference_quantile(*case)) for case in cases))


def test_sampling_rates_scale_source_sizes_to_target_shares(docs):
    assert_rows_equal(
        compute_sampling_rates(docs, WEIGHTS, epochs=2),
        ("web", 60_000, 0.5, 2.0),
        ("books", 40_000, 0.25, 1.5),
        (None, 10_000, 0.25, 6.0),
        ("spam", 10_000, 0.0, 0.0),
    )


def test_temperature_flattens_source_distribution(docs):
    shares = dict(
        compute_sampling_rates(docs, tempered_weights(2))
        .select("source", "target_share")
        .collect()
    )
    assert shares["books"] == pytest.approx(2 * shares["spam"]) and sum(
        shares.values()
    ) == pytest.approx(1)


def test_mix_matches_weights_with_poisson_copy_counts(any_scale, docs):
    mixed_rows = mix_sources(docs, WEIGHTS, epochs=2).collect()
    source_sizes = Counter()
    for row in mixed_rows:
        source_sizes[row.source] += len(row.text) + 1
    assert source_sizes == pytest.approx(
        {"web": 120_000, "books": 60_000, None: 60_000}, rel=0.08
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    web_counts = [copy_counts[doc_id] for doc_id in range(6000)]
    assert (mean(web_counts), pvariance(web_counts)) == pytest.approx((2, 2), rel=0.08)
    assert {(row.doc_id, row.copy_no) for row in mixed_rows} == {
        (doc_id, n + 1) for doc_id in copy_counts for n in range(copy_counts[doc_id])
    }


def test_order_is_shuffled_and_depends_only_on_seed(docs):
    def collect_mixed_ids(df, seed: int) -> list[int]:
        return [
            row.doc_id
            for row in mix_sources(df, tempered_weights(1), seed=seed).collect()
        ]

    baseline_ids = collect_mixed_ids(docs, 1)
    assert (
        baseline_ids
        == collect_mixed_ids(docs.repartition(3), 1)
        != collect_mixed_ids(docs, 2)
    )
    assert mean(baseline_ids[:500]) == pytest.approx(mean(baseline_ids), rel=0.1)


def test_heavily_duplicated_row_keeps_target_share_without_partition_skew(
    any_scale, spark, docs
):
    duplicates_df = spark.range(6000).selectExpr(
        "-1L AS doc_id", "'logs' AS source", "'same text' AS text"
    )
    skewed_df = docs.union(duplicates_df)
    weights = fixed_weights({"web": 1, "logs": 1})
    mixed_rows = (
        mix_sources(skewed_df, weights)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 9000, "logs": 9000}, rel=0.05
    )
    rows_per_partition = Counter(row.task for row in mixed_rows if row.source == "logs")
    assert rows_per_partition == pytest.approx(
        dict.fromkeys(range(8), 9000 / 8), rel=0.15
    )
    assert [row[:-1] for row in mixed_rows] == [
        tuple(row) for row in mix_sources(skewed_df.repartition(3), weights).collect()
    ]


def test_large_mix_uses_more_partitions_and_preserves_order(docs):
    mixed_df = mix_sources(docs, WEIGHTS, epochs=2, partition_size=10_000)
    assert mixed_df.select(F.spark_partition_id()).distinct().count() == 24
    assert mixed_df.collect() == mix_sources(docs, WEIGHTS, epochs=2).collect()


def test_plan_has_one_shuffle_and_no_python_udfs(docs, capsys):
    mix_sources(docs, WEIGHTS).explain()
    plan = capsys.readouterr().out
    assert plan.count("- Exchange") == 1 and not any(
        node in plan for node in ("Python", "Arrow", "Pandas")
    )


def test_empty_weights_produce_empty_mix(docs):
    assert mix_sources(docs, fixed_weights({})).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        fixed_weights({"web": -1})
