"""Detect and repair drift between an incrementally loaded mirror and its source."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.audit import with_soft_delete_columns
from tidemark.functions.row_keys import ROW_KEY
from tidemark.functions.times import Period
from tidemark.jobs.repair import (
    sync_soft_deletes,
    recover_columns,
    repair_drift,
    resync_period,
)
from tidemark.jobs.targets import Targets
from tidemark.operators.changes import ACTION
from tidemark.operators.reconcile import (
    compare_groups,
    find_drift_ranges,
    find_orphan_keys,
)
from tidemark.plans.lead_db import (
    JULY_RUN,
    LEAD_COLUMNS,
    LEADS,
    STAMP,
    build_mirror_from_changes,
    with_sync_row_key,
    new_lake,
    new_table,
    read_tables,
    seed,
    make_source,
)
from tidemark.plans.lead_db_sql import (
    CHECKSUM_SQL,
    MIRROR_FROM_CHANGES_SQL,
    KEYED_LEAD_SQL,
    ROW_KEY_SQL,
    row_text_sql,
)
from tidemark.runtime.frames import union_all

RANGE_WIDTHS = (1_048_576, 65_536, 4_096, 256, 16)

RELOADED_MONTH = Period("received_at", datetime(2024, 3, 1), datetime(2024, 4, 1))

# (child table, parent table, join key)
FOREIGN_KEYS = (
    ("delivery_responses", "lead_intake", "lead_id"),
    ("intake_logs", "lead_intake", "lead_id"),
    ("lead_intake", "counties", "county_id"),
)


def reconcile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lead mirror with its source using row counts and key checksums per received date."""
    source, mirror = _load_source_and_mirror(spark, data_dir)
    return compare_groups(
        with_sync_row_key(source),
        with_sync_row_key(mirror),
        F.col("received_at").cast("date").alias("received_on"),
    )


DAILY_TOTALS_SQL = f"""
WITH source AS (
    SELECT CAST(received_at AS DATE) AS day, count(*) AS n, {CHECKSUM_SQL} AS checksum
    FROM (SELECT {KEYED_LEAD_SQL} FROM lead_intake) GROUP BY ALL
), mirror AS (
    SELECT CAST(received_at AS DATE) AS day, count(*) AS n, {CHECKSUM_SQL} AS checksum
    FROM (SELECT {KEYED_LEAD_SQL} FROM ({MIRROR_FROM_CHANGES_SQL})) GROUP BY ALL
)
SELECT coalesce(source.day, mirror.day) AS received_on,
       coalesce(source.n, 0) AS source_rows, coalesce(mirror.n, 0) AS mirror_rows,
       coalesce(source.checksum, 0) AS source_checksum, coalesce(mirror.checksum, 0) AS mirror_checksum,
       source_rows = mirror_rows AND source_checksum = mirror_checksum AS is_match
FROM source FULL JOIN mirror ON source.day IS NOT DISTINCT FROM mirror.day
"""


def locate_drift_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successively narrower ID ranges where the lead mirror and source differ; only these need re-extracting."""
    source, mirror = _load_source_and_mirror(spark, data_dir)
    return find_drift_ranges(source, mirror, "lead_id", RANGE_WIDTHS)


DRIFT_RANGES_SQL = f"""
WITH mirror AS ({MIRROR_FROM_CHANGES_SQL}),
     differing AS ((FROM mirror EXCEPT FROM lead_intake) UNION ALL (FROM lead_intake EXCEPT FROM mirror)),
     sides AS (SELECT lead_id, true AS in_source FROM lead_intake UNION ALL SELECT lead_id, false FROM mirror)
SELECT range_width, lead_id & -range_width AS range_start,
       count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS mirror_rows
FROM (SELECT *, lead_id IN (SELECT lead_id FROM differing) AS differs,
             CAST(unnest({list(RANGE_WIDTHS)}) AS BIGINT) AS range_width FROM sides)
GROUP BY ALL HAVING bool_or(differs)
"""


def repair_mirror_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the missing, stale and extra rows of the stored lead mirror from a full extract, and return them."""
    source, mirror = _load_source_and_mirror(spark, data_dir)
    table = new_table("lead_intake", mirror)
    drift_expr = f"CASE {ACTION} WHEN 'insert' THEN 'missing' WHEN 'delete' THEN 'extra' ELSE 'stale' END AS drift"
    return repair_drift(table, source, ["lead_id"]).selectExpr(
        *source.columns, drift_expr
    )


MIRROR_REPAIRS_SQL = f"""
WITH mirror AS ({MIRROR_FROM_CHANGES_SQL})
SELECT *, if(lead_id IN (SELECT lead_id FROM mirror), 'stale', 'missing') AS drift
FROM (FROM lead_intake EXCEPT FROM mirror)
UNION ALL SELECT *, 'extra' FROM mirror ANTI JOIN lead_intake USING (lead_id)
"""


def sweep_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete the mirrored leads that were hard-deleted from the source, reading only the source IDs."""
    source, mirror = _load_source_and_mirror(spark, data_dir)
    table = new_table("lead_intake", with_soft_delete_columns(mirror))
    sync_soft_deletes(table, source.select("lead_id"), ["lead_id"], JULY_RUN)
    return table.read()


SWEPT_MIRROR_SQL = f"""
SELECT *, CASE WHEN is_deleted THEN TIMESTAMP '2024-07-01' END AS deleted_at
FROM (SELECT *, lead_id NOT IN (SELECT lead_id FROM lead_intake) AS is_deleted FROM ({MIRROR_FROM_CHANGES_SQL}))
"""


def resync_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the leads received in March 2024 into a table seeded from the prior extract."""
    prior_df, source = read_tables(spark, data_dir, "lead_intake_prior", "lead_intake")
    table = new_table("lead_intake", prior_df)
    resync_period(table, source, ["lead_id"], RELOADED_MONTH)
    resynced_df = table.read()
    # After the resync, every row in the reloaded month comes from the batch.
    return resynced_df.withColumn(
        "origin",
        F.when(RELOADED_MONTH.condition(resynced_df), "batch").otherwise("target"),
    )


RESYNCED_LEADS_SQL = """
WITH batch AS (FROM lead_intake WHERE strftime(received_at, '%Y-%m') = '2024-03')
SELECT *, 'batch' AS origin FROM batch
UNION ALL SELECT *, 'target' FROM lead_intake_prior ANTI JOIN batch USING (lead_id)
WHERE strftime(received_at, '%Y-%m') IS DISTINCT FROM '2024-03'
"""


def backfill_nulled_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill mortgage amounts that were loaded as nulls, and return each lead with its old and new row keys."""
    prior_df, current_df = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake"
    )
    targets = Targets(new_lake(spark))
    spec = replace(LEADS, business_keys=("lead_id",))
    seed(targets, spec, prior_df)
    table = targets.lake.table(spec.name)
    old_keys = table.read().select("lead_id", F.col(ROW_KEY).alias("old_row_key"))
    recover_columns(
        make_source(spec, current_df),
        replace(spec, readable_columns=("mortgage_amount",)),
        targets,
    )
    return (
        table.read()
        .join(old_keys.hint("merge"), "lead_id")
        .select(ROW_KEY, *LEAD_COLUMNS, "old_row_key")
    )


RECOVERED_AMOUNTS_SQL = f"""
SELECT sha256({row_text_sql(LEAD_COLUMNS)}) AS row_key, {", ".join(LEAD_COLUMNS)},
       {ROW_KEY_SQL["lead_intake"]} AS old_row_key
FROM (SELECT * EXCLUDE (mortgage_amount) FROM lead_intake_prior)
LEFT JOIN (SELECT lead_id, mortgage_amount FROM lead_intake) USING (lead_id)
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no parent row, which can occur when tables are extracted at different times."""
    table_names = ("lead_intake", "delivery_responses", "intake_logs", "counties")
    tables = dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    return union_all(
        find_orphan_keys(
            tables[child], column, tables[parent], column, STAMP
        ).selectExpr(
            f"'{child}' AS child_table",
            "missing_id",
            f"'{parent}' AS parent_table",
            "orphan_rows",
            "last_changed_at",
        )
        for child, parent, column in FOREIGN_KEYS
    )


ORPHANS_SQL = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, {column} AS missing_id, '{parent}' AS parent_table,
           count(*) AS orphan_rows, max(etl_last_update_date) AS last_changed_at
    FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY ALL
    """ for child, parent, column in FOREIGN_KEYS)


def _load_source_and_mirror(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    source, prior_df, changes = read_tables(
        spark, data_dir, "lead_intake", "lead_intake_prior", "lead_intake_changes"
    )
    return source, build_mirror_from_changes(prior_df, changes)
