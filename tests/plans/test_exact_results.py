"""Compare each built-in job that has an exact result with its reference SQL on typical, edge-case and empty data."""

import pytest

from tests.sql_comparison import (
    assert_matches_sql,
    compare_jobs_concurrently,
    get_selected_jobs,
)
from tidemark.plans import (
    catalog,
    copies,
    history,
    incremental,
    loads,
    merges,
    publishing,
    repairs,
    row_keys,
    runs,
    sizing,
    watermarks,
)

SQL_BY_JOB = {
    runs.run_all_tables_historical: runs.HISTORICAL_RUN_SQL,
    runs.run_all_tables_incremental: runs.INCREMENTAL_RUN_SQL,
    loads.historical_table_load: loads.RELOADED_LEADS_SQL,
    loads.first_table_load: loads.LOADED_RESPONSES_SQL,
    loads.snapshot_table_sync: loads.MIRRORED_LEADS_SQL,
    loads.unconfigured_table_load: loads.LOADED_LOGS_SQL,
    loads.sync_changed_rows_only: loads.CHANGED_ONLY_LEADS_SQL,
    incremental.incremental_table_sync: incremental.UPSERTED_LEADS_SQL,
    incremental.incremental_append_sync: incremental.SYNCED_RESPONSES_SQL,
    incremental.incremental_sync_with_overlap: incremental.OVERLAP_SYNCED_LEADS_SQL,
    catalog.route_tables: catalog.TABLE_ROUTES_SQL,
    catalog.check_required_tables: catalog.REQUIRED_TABLES_SQL,
    catalog.discover_columns: catalog.EXTRACTED_COLUMNS_SQL,
    catalog.clean_column_names: catalog.CLEAN_NAMES_SQL,
    catalog.detect_schema_drift: catalog.SCHEMA_DRIFT_SQL,
    watermarks.read_watermarks: watermarks.PARSED_WATERMARKS_SQL,
    watermarks.pending_rows_by_table: watermarks.PENDING_ROWS_SQL,
    watermarks.changes_hidden_from_sync: watermarks.UNDETECTED_CHANGES_SQL,
    watermarks.rows_missed_by_watermark: watermarks.MISSED_VERSIONS_SQL,
    watermarks.compare_overlap_margins: watermarks.OVERLAP_TRADEOFF_SQL,
    row_keys.distinct_row_keys: row_keys.KEY_COUNTS_SQL,
    row_keys.sample_row_keys: row_keys.SMALLEST_KEYS_SQL,
    row_keys.row_key_collisions: row_keys.KEY_COLLISIONS_SQL,
    row_keys.null_safe_rekey: row_keys.REKEY_MAP_SQL,
    row_keys.discover_business_keys: row_keys.APPROXIMATE_KEYS_SQL,
    merges.validate_merge_batch: merges.QUARANTINED_ALLOCATIONS_SQL,
    merges.latest_version_per_batch: merges.LATEST_PER_BATCH_SQL,
    merges.upsert_by_row_key: merges.ROW_KEY_UPSERT_SQL,
    merges.upsert_by_business_key: merges.BUSINESS_KEY_UPSERT_SQL,
    merges.delete_missing_keys: merges.SURVIVING_ALLOCATIONS_SQL,
    merges.change_log_by_row_key: merges.ROW_KEY_ACTIONS_SQL,
    merges.change_log_by_lead: merges.LEAD_CHANGE_FEED_SQL,
    merges.column_change_counts: merges.COLUMN_CHANGE_COUNTS_SQL,
    merges.mass_delete_guard: merges.DELETE_LIMIT_CHECKS_SQL,
    history.lead_version_history: history.LEAD_HISTORY_SQL,
    history.row_key_lifetimes: history.KEY_LIFETIMES_SQL,
    history.pair_deletes_with_inserts: history.INFERRED_UPDATES_SQL,
    history.restore_earlier_version: history.RESTORED_VERSIONS_SQL,
    history.changes_since_version: history.NET_CHANGES_SQL,
    repairs.reconcile_by_day: repairs.DAILY_TOTALS_SQL,
    repairs.locate_drift_ranges: repairs.DRIFT_RANGES_SQL,
    repairs.repair_mirror_drift: repairs.MIRROR_REPAIRS_SQL,
    repairs.sweep_hard_deletes: repairs.SWEPT_MIRROR_SQL,
    repairs.resync_date_range: repairs.RESYNCED_LEADS_SQL,
    repairs.orphan_references: repairs.ORPHANS_SQL,
    repairs.backfill_nulled_column: repairs.RECOVERED_AMOUNTS_SQL,
    publishing.read_lake_by_plain_sql: publishing.STATUS_TOTALS_BY_PHASE_SQL,
    copies.audit_mirror_copies: copies.REPLICA_COMPARISON_SQL,
    copies.warehouse_catch_up: copies.CAUGHT_UP_TOTALS_SQL,
    sizing.profile_source_columns: sizing.COLUMN_PROFILES_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    return compare_jobs_concurrently(
        spark, data_dir, get_selected_jobs(request, SQL_BY_JOB)
    )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize(
    "wrong",
    [
        "SELECT 2 AS n",
        "SELECT 1 AS n UNION ALL SELECT 1",
        "SELECT 1 AS m",
        "SELECT CAST(1 AS BIGINT) AS n",
    ],
)
def test_comparison_detects_value_count_name_and_type_mismatches(
    spark, tmp_path, wrong
):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql("SELECT 1 AS n"), wrong, str(tmp_path))
