"""Reconcile the lake and warehouse against the source, and bring a lagging warehouse up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.row_keys import ROW_KEY, key_checksum
from tidemark.jobs.adoption import adopt_table
from tidemark.jobs.repair import sweep_table, verify_table
from tidemark.jobs.table_sync import sync_table
from tidemark.jobs.targets import Targets
from tidemark.plans.lead_db import (
    JULY_RUN,
    JUNE_RUN,
    new_lake_and_warehouse,
    read_tables,
    make_source,
)
from tidemark.plans.lead_db_sql import CHECKSUM_SQL, KEYED_LEAD_SQL
from tidemark.sinks.warehouse import LoadCounts
from tidemark.sources.base import Source
from tidemark.spec import Mode, TableSpec

CURRENT_LEADS = TableSpec(
    "lead_intake",
    ROW_KEY,
    "stg_lead_intake",
    business_keys=("lead_id",),
    allow_empty=True,
)

# CTEs for the incremental batch that follows the prior extract, and the resulting lake state.
LAKE_AHEAD_SQL = """
mark AS (SELECT max(etl_last_update_date) FROM lead_intake_prior),
batch AS (FROM lead_intake WHERE (FROM mark) IS NULL OR etl_last_update_date > (FROM mark)),
lake AS (FROM batch UNION ALL FROM lead_intake_prior ANTI JOIN batch USING (lead_id) WHERE (FROM mark) IS NOT NULL)
"""


def audit_mirror_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both replicas of the lead table with the source after a run that updated only the lake."""
    source, targets = _set_up_lagging_warehouse(spark, data_dir)
    return verify_table(source, CURRENT_LEADS, targets)


REPLICA_COMPARISON_SQL = f"WITH {LAKE_AHEAD_SQL}" + " UNION ALL ".join(f"""(
    WITH held AS (SELECT * EXCLUDE (mortgage_amount, etl_last_update_date) FROM {table}),
         wanted AS (SELECT * EXCLUDE (mortgage_amount, etl_last_update_date) FROM lead_intake)
    SELECT *, missing_rows + extra_rows = 0 AS is_match FROM (
        SELECT '{replica}' AS copy, (SELECT count(*) FROM held) AS stored_rows,
               (SELECT count(*) FROM (FROM wanted EXCEPT FROM held)) AS missing_rows,
               (SELECT count(*) FROM (FROM held EXCEPT ALL FROM wanted)) AS extra_rows)
    )""" for replica, table in (("lake", "lake"), ("warehouse", "lead_intake_prior")))


def warehouse_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply net changes to a warehouse that missed an incremental run and a delete sweep, and return the totals."""
    source, targets = _set_up_lagging_warehouse(spark, data_dir)
    sweep_table(source, CURRENT_LEADS, Targets(targets.lake))
    load_counts = targets.update_warehouse(CURRENT_LEADS) or LoadCounts(0, 0, 0, 0)
    return targets.warehouse.read(CURRENT_LEADS.target_table, ROW_KEY).agg(
        F.lit(load_counts.inserted).cast("bigint").alias("rows_inserted"),
        F.lit(load_counts.updated).cast("bigint").alias("rows_updated"),
        F.lit(load_counts.deleted).cast("bigint").alias("rows_deleted"),
        F.count("*").alias("warehouse_rows"),
        key_checksum().alias("key_checksum"),
    )


CAUGHT_UP_TOTALS_SQL = f"""
WITH {LAKE_AHEAD_SQL}
SELECT (SELECT count(*) FROM batch ANTI JOIN lead_intake_prior USING (lead_id)) AS rows_inserted,
       (SELECT count(*) FROM batch SEMI JOIN lead_intake_prior USING (lead_id)) AS rows_updated,
       (SELECT count(*) FROM lead_intake_prior ANTI JOIN lead_intake USING (lead_id)) AS rows_deleted,
       count(*) AS warehouse_rows, {CHECKSUM_SQL} AS key_checksum
FROM (SELECT {KEYED_LEAD_SQL} FROM lake SEMI JOIN lead_intake USING (lead_id))
"""


def _set_up_lagging_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Source, Targets]:
    """Load the prior extract into both targets, then incrementally sync the current extract to the lake only."""
    prior_df, current_df = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake"
    )
    source = make_source(CURRENT_LEADS, current_df)
    targets = new_lake_and_warehouse(spark)
    prior_source = make_source(CURRENT_LEADS, prior_df)
    adopt_table(prior_source, CURRENT_LEADS, targets, watermark=None)
    sync_table(prior_source, CURRENT_LEADS, targets, Mode.HISTORICAL, JUNE_RUN)
    sync_table(source, CURRENT_LEADS, Targets(targets.lake), run_time=JULY_RUN)
    return source, targets
