"""Plans for the individual merge steps: validation, deduplication, preview, delete guard, upsert and delete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.row_keys import ROW_KEY
from tidemark.jobs.quarantine import quarantine_invalid_rows
from tidemark.operators.changes import (
    build_change_feed,
    count_changes_per_column,
    check_delete_limits,
    classify_key_actions,
    rename_change_feed_columns,
)
from tidemark.operators.merge import (
    MergeRule,
    delete_missing,
    collapse_snapshots,
    latest_with_version_count,
    upsert,
)
from tidemark.plans.lead_db import STAMP, with_sync_row_key, new_lake, read_tables
from tidemark.plans.lead_db_sql import KEYED_LEAD_SQL, lead_changes_sql
from tidemark.sinks import lake_edits
from tidemark.sources.parquet import read_table

ALLOCATION_KEYS = ("lead_id", "agent_id")

MAX_DELETE_SHARE = 0.5


def validate_merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each allocation extract into accepted and quarantined rows, write both, and return the quarantine table."""
    snapshots = read_table(spark, data_dir, "allocation_snapshots")
    lake = new_lake(spark)
    quarantine_table = lake.table("lead_allocations_quarantine")
    accepted_df = quarantine_invalid_rows(
        snapshots, ["snapshot_no", *ALLOCATION_KEYS], quarantine_table
    )
    lake.table("lead_allocations_accepted").overwrite(accepted_df)
    return quarantine_table.read()


VALIDATED_ALLOCATIONS_SQL = """
SELECT * EXCLUDE (copies),
       CASE WHEN lead_id IS NULL OR agent_id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY snapshot_no, lead_id, agent_id) > 1 THEN 'conflict'
            WHEN copies > 1 THEN 'repeat' END AS problem,
       copies
FROM (SELECT *, count(*) AS copies FROM allocation_snapshots GROUP BY ALL)
"""

QUARANTINED_ALLOCATIONS_SQL = f"""
SELECT *, if(problem = 'repeat', copies - 1, copies) AS quarantined_rows
FROM ({VALIDATED_ALLOCATIONS_SQL}) WHERE problem IS NOT NULL
"""


def latest_version_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each change batch to the latest version per lead, so a merge matches each target row at most once."""
    changes = read_table(spark, data_dir, "lead_intake_changes")
    return latest_with_version_count(
        changes, ["batch_no", "lead_id"], [STAMP, "change_id"], "change_id"
    )


LATEST_PER_BATCH_SQL = """
SELECT *, count(*) OVER (PARTITION BY batch_no, lead_id) AS versions
FROM (SELECT DISTINCT * FROM lead_intake_changes)
QUALIFY 1 = row_number() OVER (
    PARTITION BY batch_no, lead_id ORDER BY etl_last_update_date DESC NULLS LAST, change_id DESC)
"""


def upsert_by_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current lead extract into the prior one by row key, keeping every distinct version of a lead."""
    target, batch = read_tables(spark, data_dir, "lead_intake_prior", "lead_intake")
    return upsert(with_sync_row_key(target), with_sync_row_key(batch), [ROW_KEY])


KEYED_EXTRACTS_SQL = f"""
target AS (SELECT {KEYED_LEAD_SQL} FROM lead_intake_prior), batch AS (SELECT {KEYED_LEAD_SQL} FROM lead_intake)
"""

ROW_KEY_UPSERT_SQL = f"""
WITH {KEYED_EXTRACTS_SQL}
SELECT *, if(row_key IN (SELECT row_key FROM target), 'updated', 'inserted') AS merge_action FROM batch
UNION ALL SELECT *, 'kept' FROM target ANTI JOIN batch USING (row_key)
"""


def upsert_by_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all allocation extracts by lead and agent, quarantining rows with null or conflicting keys."""
    snapshots = read_table(spark, data_dir, "allocation_snapshots")
    lake = new_lake(spark)
    accepted_df = quarantine_invalid_rows(
        snapshots,
        ["snapshot_no", *ALLOCATION_KEYS],
        lake.table("lead_allocations_quarantine"),
    )
    batch = collapse_snapshots(accepted_df, ALLOCATION_KEYS, "snapshot_no")
    table = lake.table("lead_allocations")
    with table.draft() as draft:
        lake_edits.upsert(
            draft, batch, MergeRule(ALLOCATION_KEYS, keep=["first_snapshot"])
        )
    return table.read()


BUSINESS_KEY_UPSERT_SQL = f"""
SELECT * EXCLUDE (snapshot_no, problem, copies),
       min(snapshot_no) OVER allocation AS first_snapshot, snapshot_no AS last_snapshot
FROM ({VALIDATED_ALLOCATIONS_SQL}) WHERE problem IS NULL OR problem = 'repeat'
WINDOW allocation AS (PARTITION BY lead_id, agent_id)
QUALIFY snapshot_no = max(snapshot_no) OVER allocation
"""


def delete_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first allocation extract after deleting the leads missing from the last extract."""
    snapshots = read_table(spark, data_dir, "allocation_snapshots")
    snapshot_bounds = snapshots.agg(F.min("snapshot_no"), F.max("snapshot_no")).first()
    target, source = (
        snapshots.filter(F.col("snapshot_no") == snapshot_no).drop("snapshot_no")
        for snapshot_no in snapshot_bounds
    )
    return delete_missing(target, source, ["lead_id"])


SURVIVING_ALLOCATIONS_SQL = """
WITH source AS (
    SELECT lead_id FROM allocation_snapshots
    WHERE snapshot_no = (SELECT max(snapshot_no) FROM allocation_snapshots) AND lead_id IS NOT NULL
)
SELECT * EXCLUDE (snapshot_no) FROM allocation_snapshots
WHERE snapshot_no = (SELECT min(snapshot_no) FROM allocation_snapshots)
  AND (lead_id NOT IN (FROM source)) IS NOT TRUE
"""


def change_log_by_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a full sync of the lead table and return the row keys it would insert, match and delete."""
    target, source = read_tables(spark, data_dir, "lead_intake_prior", "lead_intake")
    return rename_change_feed_columns(
        classify_key_actions(
            with_sync_row_key(target), with_sync_row_key(source), [ROW_KEY, "lead_id"]
        )
    )


ROW_KEY_ACTIONS_SQL = f"""
WITH {KEYED_EXTRACTS_SQL}
SELECT row_key, coalesce(batch.lead_id, target.lead_id) AS lead_id,
       CASE WHEN target.lead_id IS NULL THEN 'insert' WHEN batch.lead_id IS NULL THEN 'delete'
            ELSE 'match' END AS action
FROM target FULL JOIN batch USING (row_key)
"""


def change_log_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two full lead extracts into a change feed that lists the changed columns."""
    return rename_change_feed_columns(_build_lead_change_feed(spark, data_dir))


LEAD_CHANGE_FEED_SQL = lead_changes_sql("lead_intake_prior", "lead_intake")


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure churn per lead column: count the updates that change it and those that change only that column."""
    return count_changes_per_column(_build_lead_change_feed(spark, data_dir))


COLUMN_CHANGE_COUNTS_SQL = f"""
SELECT column_name, count(*) AS updates, count(*) FILTER (changed_columns = column_name) AS sole_updates
FROM (SELECT changed_columns, unnest(string_split(changed_columns, ',')) AS column_name FROM ({LEAD_CHANGE_FEED_SQL}))
GROUP BY ALL
"""


def mass_delete_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the full extract and each change batch, check whether mirroring it would stay within the delete limit."""
    target, full_extract, changes = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake", "lead_intake_changes"
    )
    batches = changes.selectExpr("lead_id", "concat('batch_', batch_no) AS candidate")
    candidates = batches.union(full_extract.selectExpr("lead_id", "'full'"))
    return check_delete_limits(
        target, candidates, ["lead_id"], MAX_DELETE_SHARE, expected=["full"]
    )


DELETE_LIMIT_CHECKS_SQL = """
WITH candidates AS (
    SELECT 'full' AS candidate, lead_id FROM lead_intake
    UNION SELECT 'full', NULL
    UNION SELECT 'batch_' || batch_no, lead_id FROM lead_intake_changes
), counted AS (
    SELECT candidate, (SELECT count(*) FROM lead_intake_prior) AS target_rows,
           count(c.lead_id) - count(t.lead_id) AS would_insert, count(t.lead_id) AS would_match
    FROM candidates c LEFT JOIN lead_intake_prior t USING (lead_id) GROUP BY candidate
)
SELECT *, target_rows - would_match AS would_delete,
       if(target_rows = 0, 0, would_delete / target_rows) AS delete_share, 2 * would_delete <= target_rows AS allowed
FROM counted
"""


def _build_lead_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    prior_df, current_df = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake"
    )
    return build_change_feed(prior_df, current_df, ["lead_id"], ignore=[STAMP])
