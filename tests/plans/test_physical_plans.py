"""Check the physical plan properties that let the jobs scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.helpers import day_of_2024, create_df, sum_plan_metric
from tests.sessions import LARGE_SCALE_CONF, session_settings
from tidemark import ParquetSource, TableSpec
from tidemark.functions.audit import Audit
from tidemark.jobs.landing import prepare_source_rows
from tidemark.operators.key_set import KeySet
from tidemark.plans import history, merges, repairs, row_keys, sizing
from tidemark.plans.lead_db import RESPONSES, SOURCE_TYPES
from tidemark.runtime.tuning import BROADCAST_BYTES, HOT_KEY_ROWS
from tidemark.sources.extract import extract
from tidemark.sources.parquet import read_table

SHUFFLES_BY_JOB = {
    row_keys.distinct_row_keys: 1,
    merges.change_log_by_row_key: 1,
    merges.change_log_by_lead: 2,
    merges.upsert_by_row_key: 2,
    merges.delete_missing_keys: 2,
    history.row_key_lifetimes: 1,
    repairs.reconcile_by_day: 4,
    sizing.prefilter_deleted_keys: 2,
}


@pytest.fixture
def folder(databases) -> str:
    return databases["typical"]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("job", SHUFFLES_BY_JOB, ids=lambda job: job.__name__)
def test_large_table_plans_avoid_broadcast_cartesian_and_single_partition(
    spark, folder, plan_of, job
):
    with session_settings(
        spark, LARGE_SCALE_CONF | {HOT_KEY_ROWS.setting: str(HOT_KEY_ROWS.default)}
    ):
        plan = plan_of(job(spark, folder))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)
    assert count_shuffles(plan) == SHUFFLES_BY_JOB[job]


def test_watermark_filter_is_pushed_down_to_scan(spark, folder, plan_of):
    plan = plan_of(
        extract(
            ParquetSource(spark, folder), TableSpec("lead_intake"), since=day_of_2024(1)
        )
    )
    assert "GreaterThan(etl_last_update_date,2024-01-01T00:00)" in plan


def test_load_avoids_shuffle_and_prunes_nulled_columns(spark, folder, plan_of):
    plan = plan_of(
        prepare_source_rows(
            read_table(spark, folder, RESPONSES.name), RESPONSES, SOURCE_TYPES, Audit()
        )
    )
    assert count_shuffles(plan) == 0
    assert "bid_amount" not in re.search("ReadSchema: .*", plan)[0]


def test_small_key_set_is_matched_without_shuffle(spark, folder, plan_of):
    keys = KeySet(create_df("lead_id bigint", [5], [9]), ["lead_id"])
    plan = plan_of(keys.matching(read_table(spark, folder, "lead_intake")))
    assert count_shuffles(plan) == 0
    assert "GreaterThanOrEqual(lead_id,5), LessThanOrEqual(lead_id,9)" in plan


def test_key_set_above_broadcast_threshold_prefilters_table_before_shuffle(spark):
    target_df = spark.range(100_000).selectExpr(
        "id", "sha2(string(id), 256) AS row_key"
    )
    with session_settings(spark, {BROADCAST_BYTES.setting: "20000"}):
        keys = KeySet(target_df.filter("id % 100 = 0"), ["row_key"])
        matched_df = keys.matching(target_df)
    assert not keys.is_small and matched_df.count() == 1_000
    assert sum_plan_metric(matched_df, "Exchange", "shuffleRecordsWritten") < 10_000


def test_key_sampling_applies_window_group_limit_before_shuffle(spark, folder, plan_of):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        plan_of(row_keys.sample_row_keys(spark, folder)),
        re.MULTILINE,
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
