"""Jobs that load a single lake table from full extracts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.row_keys import ROW_KEY
from tidemark.functions.times import time_literal
from tidemark.jobs.maintenance import mark_processed
from tidemark.jobs.table_sync import sync_table
from tidemark.jobs.targets import Targets
from tidemark.operators.changes import with_merge_action
from tidemark.plans.lead_db import (
    JULY_RUN,
    JUNE_RUN,
    LEADS,
    RESPONSES,
    new_lake,
    read_synced_table,
    read_tables,
    make_source,
)
from tidemark.plans.lead_db_sql import JULY_AUDIT_SQL, KEYED_LEAD_SQL, ROW_KEY_SQL
from tidemark.sources.parquet import read_table
from tidemark.spec import Mode, TableSpec

CHANGED_LEADS = TableSpec(
    "lead_intake", business_keys=("lead_id",), changed_only=True, allow_empty=True
)


def historical_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload a previously loaded lead table, ignoring its watermark. An empty extract is skipped."""
    prior_df, current_df = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake"
    )
    targets, spec = Targets(new_lake(spark)), LEADS
    sync_table(make_source(spec, prior_df), spec, targets, run_time=JUNE_RUN)
    sync_table(make_source(spec, current_df), spec, targets, Mode.HISTORICAL, JULY_RUN)
    return read_synced_table(targets.lake, spec, current_df)


LOADED_LEADS_SQL = f"""
SELECT * EXCLUDE (etl_last_update_date), {JULY_AUDIT_SQL} FROM (SELECT {KEYED_LEAD_SQL} FROM lead_intake)
"""

RELOADED_LEADS_SQL = f"""
{LOADED_LEADS_SQL}
UNION ALL SELECT * EXCLUDE (etl_last_update_date), {JULY_AUDIT_SQL.replace("2024-07", "2024-06")}
FROM (SELECT {KEYED_LEAD_SQL} FROM lead_intake_prior) WHERE NOT EXISTS (FROM lead_intake)
"""


def first_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first incremental sync of delivery responses. With no watermark or target table, it loads every row."""
    responses_df = read_table(spark, data_dir, "delivery_responses")
    targets = Targets(new_lake(spark))
    sync_table(
        make_source(RESPONSES, responses_df), RESPONSES, targets, run_time=JULY_RUN
    )
    return read_synced_table(targets.lake, RESPONSES, responses_df)


LOADED_RESPONSES_SQL = f"""
SELECT {ROW_KEY_SQL["delivery_responses"]} AS row_key,
       * EXCLUDE (etl_last_update_date)
         REPLACE (CAST(NULL AS VARCHAR) AS bid_amount, CAST(NULL AS VARCHAR) AS buyer_ref),
       {JULY_AUDIT_SQL}
FROM delivery_responses
"""


def snapshot_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the current lead snapshot over the prior load by row key, and label each row with its merge action."""
    prior_df, current_df = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake"
    )
    targets = Targets(new_lake(spark))
    spec = replace(LEADS, allow_empty=True)
    sync_table(make_source(spec, prior_df), spec, targets, run_time=JUNE_RUN)
    pre_merge_df = read_synced_table(targets.lake, spec, prior_df)
    sync_table(make_source(spec, current_df), spec, targets, Mode.SNAPSHOT, JULY_RUN)
    return with_merge_action(
        read_synced_table(targets.lake, spec, current_df), pre_merge_df, [ROW_KEY]
    )


MIRRORED_LEADS_SQL = f"""
SELECT *, CASE WHEN row_key IN (SELECT {ROW_KEY_SQL["lead_intake"]} FROM lead_intake_prior)
               THEN 'updated' ELSE 'inserted' END AS merge_action
FROM ({LOADED_LEADS_SQL})
"""


def unconfigured_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the application log twice. It has no sync config, so each run is a full load to the lake only."""
    logs_df = read_table(spark, data_dir, "intake_logs")
    targets = Targets(new_lake(spark))
    spec = TableSpec("intake_logs")
    prior_logs_df = logs_df.filter(F.col("logged_at") < time_literal(JUNE_RUN))
    sync_table(make_source(spec, prior_logs_df), spec, targets, run_time=JUNE_RUN)
    sync_table(make_source(spec, logs_df), spec, targets, run_time=JULY_RUN)
    return read_synced_table(targets.lake, spec, logs_df)


LOADED_LOGS_SQL = (
    f"SELECT * EXCLUDE (etl_last_update_date), {JULY_AUDIT_SQL} FROM intake_logs"
)


def sync_changed_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the current lead extract after the prior load is marked processed, flagging only new or changed rows.

    Unchanged leads keep all their audit values; changed leads keep their creation date.
    """
    prior_df, current_df = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake"
    )
    targets = Targets(new_lake(spark))
    spec = CHANGED_LEADS
    table = targets.lake.table(spec.name)
    sync_table(make_source(spec, prior_df), spec, targets, run_time=JUNE_RUN)
    if initial_version := table.current():
        mark_processed(table, initial_version)
    sync_table(make_source(spec, current_df), spec, targets, Mode.SNAPSHOT, JULY_RUN)
    return read_synced_table(targets.lake, spec, current_df)


CHANGED_ONLY_LEADS_SQL = """
WITH changed AS (
    SELECT * EXCLUDE (mortgage_amount, etl_last_update_date) FROM lead_intake
    EXCEPT SELECT * EXCLUDE (mortgage_amount, etl_last_update_date) FROM lead_intake_prior
), flagged AS (
    SELECT *, lead_id IN (SELECT lead_id FROM changed) AS is_changed,
           lead_id IN (SELECT lead_id FROM lead_intake_prior) AS was_loaded
    FROM lead_intake
)
SELECT * EXCLUDE (etl_last_update_date, is_changed, was_loaded) REPLACE (CAST(NULL AS VARCHAR) AS mortgage_amount),
       if(was_loaded, TIMESTAMP '2024-06-01', TIMESTAMP '2024-07-01') AS etl_created_date,
       if(is_changed, TIMESTAMP '2024-07-01', TIMESTAMP '2024-06-01') AS etl_last_update_date,
       'ETL_PROCESS' AS created_by, is_changed AS to_process, 'source_db' AS edw_external_source_system
FROM flagged
"""
