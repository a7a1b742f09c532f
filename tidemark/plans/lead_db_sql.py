"""DuckDB SQL fragments shared by the reference queries of the prebuilt jobs."""

from collections.abc import Iterable

from tidemark.plans.lead_db import ALLOCATION_COLUMNS, LEAD_COLUMNS, SOURCE_TYPES


def row_text_sql(columns: Iterable[str]) -> str:
    return f"concat_ws('||', {', '.join(f'CAST({column} AS VARCHAR)' for column in columns)})"


# The hash input for each table's row key, followed by the expressions derived from it.
ROW_TEXT_SQL = {
    "lead_intake": row_text_sql(
        column for column in LEAD_COLUMNS if column not in SOURCE_TYPES
    ),
    "delivery_responses": row_text_sql(
        "response_id delivery_id lead_id response_type http_status latency_ms response_body sent_at".split()
    ),
    "phone_blacklist": row_text_sql("phone alt_phone reason remark added_on".split()),
    "intake_logs": row_text_sql(
        "log_id lead_id log_level log_text elapsed_seconds logged_at".split()
    ),
    "counties": row_text_sql(
        "county_id county_name state_code utc_offset is_active".split()
    ),
    "allocation_snapshots": row_text_sql(ALLOCATION_COLUMNS),
}
ROW_KEY_SQL = {
    table: f"sha256({hash_input})" for table, hash_input in ROW_TEXT_SQL.items()
}
KEYED_LEAD_SQL = f"{ROW_KEY_SQL['lead_intake']} AS row_key, * REPLACE (CAST(NULL AS VARCHAR) AS mortgage_amount)"
KEYED_ALLOCATIONS_SQL = f"SELECT {ROW_KEY_SQL['allocation_snapshots']} AS row_key, * FROM allocation_snapshots"
CHECKSUM_SQL = "CAST(coalesce(sum(CAST('0x' || row_key[:6] AS BIGINT)), 0) AS BIGINT)"

SNAPSHOT_ORDER_SQL = """
SELECT snapshot_no, row_number() OVER w AS place, lag(snapshot_no) OVER w AS earlier, lead(snapshot_no) OVER w AS later
FROM (SELECT DISTINCT snapshot_no FROM allocation_snapshots) WINDOW w AS (ORDER BY snapshot_no)
"""

LEAD_VERSIONS_SQL = "SELECT * FROM lead_intake_prior UNION ALL BY NAME SELECT DISTINCT * FROM lead_intake_changes"

LATEST_LEADS_SQL = f"""
SELECT * FROM ({LEAD_VERSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY committed_at DESC NULLS LAST, change_id DESC) = 1
"""

MIRROR_FROM_CHANGES_SQL = (
    f"SELECT * EXCLUDE (change_id, batch_no, committed_at) FROM ({LATEST_LEADS_SQL})"
)

BATCH_WATERMARKS_SQL = f"""
SELECT batch_no,
       (SELECT max(etl_last_update_date) FROM ({LEAD_VERSIONS_SQL}) v
        WHERE v.batch_no IS NULL OR v.batch_no < b.batch_no) AS watermark
FROM (SELECT DISTINCT batch_no FROM lead_intake_changes) b
"""

JULY_AUDIT_SQL = """
TIMESTAMP '2024-07-01' AS etl_created_date, TIMESTAMP '2024-07-01' AS etl_last_update_date,
'ETL_PROCESS' AS created_by, true AS to_process, 'source_db' AS edw_external_source_system
"""


def lead_changes_sql(old_table: str, new_table: str) -> str:
    """Build a query for the change feed between two states of the lead table."""
    diff_exprs = ", ".join(
        f"if(o.{column} IS DISTINCT FROM n.{column}, '{column}', NULL)"
        for column in LEAD_COLUMNS
    )
    return f"""
    SELECT n.*, 'update' AS action, concat_ws(',', {diff_exprs}) AS changed_columns
    FROM {new_table} n JOIN {old_table} o USING (lead_id) WHERE changed_columns <> ''
    UNION ALL SELECT *, 'insert', NULL FROM {new_table} ANTI JOIN {old_table} USING (lead_id)
    UNION ALL SELECT *, 'delete', NULL FROM {old_table} ANTI JOIN {new_table} USING (lead_id)
    """
