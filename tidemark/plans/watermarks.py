"""Inspect stored watermarks and the rows that the next incremental run would read or miss."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.names import find_column
from tidemark.functions.row_keys import get_content_columns
from tidemark.operators.blind_spots import (
    find_undetected_changes,
    find_missed_versions,
    evaluate_overlap_margins,
)
from tidemark.operators.profile import count_pending_rows
from tidemark.plans.lead_db import (
    COMMIT_ORDER,
    DATA_TABLES,
    SOURCE_TYPES,
    STAMP,
    union_with_table_name,
    read_tables,
)
from tidemark.plans.lead_db_sql import (
    BATCH_WATERMARKS_SQL,
    KEYED_LEAD_SQL,
    ROW_TEXT_SQL,
)
from tidemark.sources.parquet import read_table
from tidemark.sources.watermark_files import parse_watermarks, collect_valid_watermarks

OVERLAP_MARGIN_HOURS = (0, 1, 6, 24, 72, 168)

# The names of the tables with data, and all their rows as (table name, hash input, change timestamp).
DATA_TABLES_SQL = f"SELECT unnest({list(DATA_TABLES)}) AS table_name"
SOURCE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {ROW_TEXT_SQL[table]} AS row_text,"
    f" {'NULL' if table == 'phone_blacklist' else STAMP} AS stamp FROM {table}"
    for table in DATA_TABLES
)


def read_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the watermark files and classify each as valid, missing or invalid."""
    return parse_watermarks(read_table(spark, data_dir, "watermark_files"))


PARSED_WATERMARKS_SQL = r"""
SELECT table_name, first_line,
       CASE WHEN first_line IS NULL THEN 'missing' WHEN watermark IS NULL THEN 'invalid' ELSE 'valid' END AS status,
       watermark
FROM (
    SELECT table_name,
           nullif(regexp_replace(regexp_extract(file_text, '^[^\r\n]*'),
                                 '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS first_line,
           CASE WHEN regexp_full_match(first_line, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND first_line NOT LIKE '0000%' THEN TRY_CAST(first_line AS TIMESTAMP) END AS watermark
    FROM watermark_files
)
"""


def pending_rows_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and rows pending incremental sync per source table, and flag watermarks ahead of the data."""
    watermark_files, *tables = read_tables(
        spark, data_dir, "watermark_files", *DATA_TABLES
    )
    watermarks = collect_valid_watermarks(watermark_files)
    return union_with_table_name(
        (
            name,
            count_pending_rows(
                df, find_column(df.columns, STAMP), watermarks.get(name)
            ),
        )
        for name, df in zip(DATA_TABLES, tables)
    )


PENDING_ROWS_SQL = f"""
SELECT table_name, count(row_text) AS source_rows, count(row_text) - count(stamp) AS unstamped_rows, watermark,
       count(row_text) FILTER (watermark IS NULL OR table_name = 'phone_blacklist' OR stamp > watermark)
           AS pending_rows,
       max(stamp) AS newest_stamp, greatest(watermark, newest_stamp) AS next_watermark,
       coalesce(watermark > newest_stamp, false) AS watermark_ahead
FROM ({DATA_TABLES_SQL})
LEFT JOIN ({PARSED_WATERMARKS_SQL}) USING (table_name)
LEFT JOIN ({SOURCE_ROWS_SQL}) USING (table_name)
GROUP BY table_name, watermark
"""


def changes_hidden_from_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads that changed between the two full extracts in ways the row key or the watermark cannot detect."""
    prior_df, current_df = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake"
    )
    return find_undetected_changes(
        prior_df,
        current_df,
        ["lead_id"],
        STAMP,
        hashed=get_content_columns(current_df, *SOURCE_TYPES),
    )


UNDETECTED_CHANGES_SQL = f"""
WITH old AS (SELECT etl_last_update_date AS stamp, {KEYED_LEAD_SQL} FROM lead_intake_prior),
     new AS (SELECT etl_last_update_date AS stamp, {KEYED_LEAD_SQL} FROM lead_intake),
     changed AS (SELECT * EXCLUDE (etl_last_update_date) FROM lead_intake
                 EXCEPT SELECT * EXCLUDE (etl_last_update_date) FROM lead_intake_prior)
SELECT lead_id, old.row_key = new.row_key AS hidden_from_key,
       coalesce(coalesce(new.stamp, '-infinity') <= (SELECT max(stamp) FROM old), false) AS hidden_from_watermark,
       old.stamp AS old_stamp, new.stamp AS new_stamp
FROM old JOIN new USING (lead_id) SEMI JOIN changed USING (lead_id)
WHERE hidden_from_key OR hidden_from_watermark
"""


def rows_missed_by_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lead versions that a strict watermark filter never reads because they arrive late or have no timestamp."""
    prior_df, changes = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake_changes"
    )
    return find_missed_versions(
        prior_df, changes, ["lead_id"], "batch_no", STAMP, COMMIT_ORDER
    ).drop("committed_at")


MISSED_VERSIONS_SQL = f"""
WITH versions AS (
    SELECT DISTINCT change_id, batch_no, lead_id, committed_at, etl_last_update_date AS stamp, watermark,
           watermark IS NULL OR coalesce(stamp > watermark, false) AS is_read
    FROM lead_intake_changes JOIN ({BATCH_WATERMARKS_SQL}) USING (batch_no)
)
SELECT change_id, batch_no, lead_id, watermark,
       CASE WHEN stamp IS NULL THEN 'unstamped' WHEN stamp = watermark THEN 'equal' ELSE 'late' END AS reason,
       epoch_us(watermark) - epoch_us(stamp) AS behind_micros,
       EXISTS (FROM versions later WHERE later.is_read AND later.lead_id = missed.lead_id
               AND (later.committed_at, later.change_id) > (missed.committed_at, missed.change_id)) AS superseded
FROM versions missed WHERE NOT is_read
"""


def compare_overlap_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare overlap margins on the change feed by late-arriving rows recovered versus rows re-read."""
    prior_df, changes = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake_changes"
    )
    return evaluate_overlap_margins(
        prior_df, changes, "batch_no", STAMP, OVERLAP_MARGIN_HOURS
    )


OVERLAP_TRADEOFF_SQL = f"""
WITH chances AS (
    SELECT unnest({list(OVERLAP_MARGIN_HOURS)}) AS margin_hours, run.batch_no = c.batch_no AS is_own_run,
           etl_last_update_date AS stamp, watermark
    FROM lead_intake_changes c JOIN ({BATCH_WATERMARKS_SQL}) run ON run.batch_no >= c.batch_no
), judged AS (
    SELECT *, watermark IS NULL OR coalesce(stamp > watermark - to_hours(margin_hours), false) AS is_read FROM chances
)
SELECT margin_hours, count(*) FILTER (is_own_run AND is_read AND stamp <= watermark) AS recovered_rows,
       count(*) FILTER (is_own_run AND NOT is_read) AS missed_rows,
       count(*) FILTER (NOT is_own_run AND is_read) AS reread_rows
FROM judged GROUP BY ALL
"""
