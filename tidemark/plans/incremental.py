"""Incremental sync jobs in which each run resumes from the watermark stored by the previous run."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.audit import CREATED_DATE, LAST_UPDATE_DATE
from tidemark.functions.names import columns_except
from tidemark.functions.row_keys import ROW_KEY
from tidemark.functions.times import time_literal
from tidemark.jobs.table_sync import sync_table
from tidemark.jobs.targets import Targets
from tidemark.operators.merge import evolve_schema
from tidemark.plans.lead_db import (
    JULY_RUN,
    JUNE_RUN,
    LEADS_BY_ID,
    RESPONSES,
    STAMP,
    new_lake,
    read_synced_table,
    read_tables,
    make_source,
)
from tidemark.plans.lead_db_sql import (
    BATCH_WATERMARKS_SQL,
    KEYED_LEAD_SQL,
    LEAD_VERSIONS_SQL,
    ROW_KEY_SQL,
)
from tidemark.runtime.frames import collect_sorted_distinct, create_small_frame
from tidemark.sources.base import FrameSource
from tidemark.sources.parquet import read_table
from tidemark.spec import SOURCE_TIMESTAMP_COLUMN

# Run times for the delivery response syncs. The first two defer rows timestamped at or after their run time.
RESPONSE_RUN_TIMES = (datetime(2024, 3, 1), datetime(2024, 5, 1), JULY_RUN)


def incremental_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prior lead extract, then upsert each change feed batch by lead ID, retaining unchanged leads."""
    initial_df, changes_df = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake_changes"
    )
    targets = Targets(new_lake(spark))
    feed_spec = replace(LEADS_BY_ID, is_feed=True)
    sync_table(
        make_source(LEADS_BY_ID, evolve_schema(initial_df, changes_df)),
        LEADS_BY_ID,
        targets,
        run_time=JUNE_RUN,
    )
    for batch_no in collect_sorted_distinct(changes_df, "batch_no"):
        sync_table(
            make_source(feed_spec, changes_df.filter(F.col("batch_no") == batch_no)),
            feed_spec,
            targets,
        )
    return read_synced_table(targets.lake, feed_spec, changes_df).select(
        ROW_KEY,
        *columns_except(initial_df, STAMP),
        SOURCE_TIMESTAMP_COLUMN,
        F.col("batch_no").alias("loaded_batch"),
    )


UPSERTED_LEADS_SQL = f"""
SELECT * EXCLUDE (etl_last_update_date, change_id, batch_no, committed_at, watermark),
       etl_last_update_date AS source_updated_at, batch_no AS loaded_batch
FROM (SELECT {KEYED_LEAD_SQL} FROM ({LEAD_VERSIONS_SQL})) LEFT JOIN ({BATCH_WATERMARKS_SQL}) USING (batch_no)
WHERE watermark IS NULL OR etl_last_update_date > watermark
QUALIFY 1 = row_number() OVER (
    PARTITION BY lead_id ORDER BY batch_no DESC NULLS LAST, etl_last_update_date DESC NULLS LAST, change_id DESC)
"""


def incremental_append_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the delivery response log, which has no primary key, in three runs that upsert by row key.

    Each row's audit dates identify the first and last run that read its key.
    """
    responses_df = read_table(spark, data_dir, "delivery_responses")
    spec = replace(
        RESPONSES,
        is_feed=True,
        keep_source_stamp=True,
        version_order=(SOURCE_TIMESTAMP_COLUMN,),
        keep_created_date=True,
    )
    targets = Targets(new_lake(spark))
    for run_time in RESPONSE_RUN_TIMES:
        cutoff = (
            None
            if run_time == RESPONSE_RUN_TIMES[-1]
            else run_time - timedelta(microseconds=1)
        )
        sync_table(
            make_source(spec, responses_df),
            spec,
            targets,
            run_time=run_time,
            until=cutoff,
        )

    def get_run_number(audit_date_col: str) -> Column:
        return F.array_position(
            F.array(*map(time_literal, RESPONSE_RUN_TIMES)), F.col(audit_date_col)
        ).cast("int")

    return read_synced_table(targets.lake, spec, responses_df).select(
        ROW_KEY,
        "response_id",
        SOURCE_TIMESTAMP_COLUMN,
        get_run_number(CREATED_DATE).alias("first_run"),
        get_run_number(LAST_UPDATE_DATE).alias("last_run"),
    )


SYNCED_RESPONSES_SQL = f"""
WITH replies AS (
    SELECT {ROW_KEY_SQL["delivery_responses"]} AS row_key, response_id, etl_last_update_date AS stamp
    FROM delivery_responses
), runs(run_no, cutoff, watermark) AS (
    SELECT 1, TIMESTAMP '2024-03-01', NULL
    UNION ALL SELECT 2, TIMESTAMP '2024-05-01', max(stamp) FROM replies WHERE stamp < TIMESTAMP '2024-03-01'
    UNION ALL SELECT 3, TIMESTAMP 'infinity', max(stamp) FROM replies WHERE stamp < TIMESTAMP '2024-05-01'
)
SELECT row_key, response_id, max(stamp) AS source_updated_at, min(run_no) AS first_run, max(run_no) AS last_run
FROM replies JOIN runs ON (stamp IS NULL OR stamp < cutoff) AND (watermark IS NULL OR stamp > watermark)
GROUP BY ALL
"""


def incremental_sync_with_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the change feed with a 24-hour lookback window, never overwriting a newer version.

    ``recovered`` flags late-arriving versions that a strict watermark filter would have missed.
    """
    initial_df, changes_df = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake_changes"
    )
    spec = replace(
        LEADS_BY_ID, key_column=None, overlap=timedelta(hours=24), protect_newer=True
    )
    targets = Targets(new_lake(spark))
    feed_spec = replace(spec, is_feed=True)
    sync_table(
        FrameSource({spec.name: evolve_schema(initial_df, changes_df)}),
        spec,
        targets,
        run_time=JUNE_RUN,
    )
    batch_watermarks = []
    for batch_no in collect_sorted_distinct(changes_df, "batch_no"):
        visible_df = changes_df.filter(F.col("batch_no") <= batch_no)
        batch_watermarks.append(
            (
                batch_no,
                sync_table(
                    FrameSource({spec.name: visible_df}), feed_spec, targets
                ).old_watermark,
            )
        )

    watermarks_df = create_small_frame(
        spark, batch_watermarks, "batch_no int, watermark timestamp_ntz"
    )
    synced_df = read_synced_table(targets.lake, feed_spec, changes_df, source_types={})
    return synced_df.join(F.broadcast(watermarks_df), "batch_no", "left").selectExpr(
        *columns_except(initial_df, STAMP),
        f"{SOURCE_TIMESTAMP_COLUMN} AS {STAMP}",
        "change_id",
        f"coalesce({SOURCE_TIMESTAMP_COLUMN} <= watermark, false) AS recovered",
    )


OVERLAP_SYNCED_LEADS_SQL = f"""
SELECT * EXCLUDE (batch_no, committed_at, watermark), coalesce(etl_last_update_date <= watermark, false) AS recovered
FROM ({LEAD_VERSIONS_SQL}) LEFT JOIN ({BATCH_WATERMARKS_SQL}) USING (batch_no)
WHERE watermark IS NULL OR etl_last_update_date > watermark - INTERVAL 24 HOUR
QUALIFY 1 = row_number() OVER (
    PARTITION BY lead_id ORDER BY etl_last_update_date DESC NULLS LAST, change_id DESC NULLS LAST)
"""
