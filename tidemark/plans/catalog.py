"""Pre-run checks that report how a sync will handle each source table and column."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.audit import DEFAULT_SOURCE_SYSTEM
from tidemark.plans.lead_db import read_catalog, read_tables
from tidemark.runtime.frames import create_small_frame
from tidemark.sinks.lake import RAW_STAGE
from tidemark.sources.catalog import (
    check_required,
    name_clashes,
    schema_drift,
    table_names,
)
from tidemark.sources.parquet import read_table

SYNCED_TABLES_SQL = (
    "SELECT DISTINCT table_name FROM source_tables WHERE lower(table_schema) = 'dbo'"
)


def route_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's load strategy (skip, merge or overwrite) and destination."""
    catalog, config_df = read_catalog(spark, data_dir)
    return catalog.routes(config_df, f"{RAW_STAGE}/{DEFAULT_SOURCE_SYSTEM}")


TABLE_ROUTES_SQL = f"""
SELECT table_name,
       CASE WHEN is_excluded THEN 'excluded' WHEN c.key_column <> '' THEN 'merge' ELSE 'overwrite' END AS route,
       CASE WHEN route = 'merge' THEN c.key_column END AS key_column,
       CASE WHEN route <> 'excluded' THEN c.target_table END AS target_table,
       CASE WHEN route <> 'excluded' THEN 'RAW/source_db/' || table_name END AS lake_path,
       table_name IN (SELECT table_name FROM source_columns
                      WHERE is_current AND lower(table_schema) = 'dbo'
                        AND lower(column_name) = 'etl_last_update_date') AS has_change_column
FROM ({SYNCED_TABLES_SQL}) LEFT JOIN sync_config c USING (table_name)
"""


def check_required_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table required by the sync config exists in the source, logging a warning if not."""
    tables_df, config_df = read_tables(spark, data_dir, "source_tables", "sync_config")
    required_tables = [
        name
        for (name,) in config_df.filter("is_required").select("table_name").collect()
    ]
    presence_by_table = check_required(required_tables, table_names(tables_df))
    return create_small_frame(
        spark, presence_by_table.items(), "table_name string, is_present boolean"
    )


REQUIRED_TABLES_SQL = f"""
SELECT table_name, table_name IN ({SYNCED_TABLES_SQL}) AS is_present FROM sync_config WHERE is_required
"""


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns to extract, flagging those that are loaded as null because their type is unsupported."""
    catalog, config_df = read_catalog(spark, data_dir)
    return catalog.extracted_columns(config_df)


EXTRACTED_COLUMNS_SQL = f"""
SELECT table_schema, table_name, column_name, ordinal_position, data_type,
       data_type IN ('money', 'sql_variant') AS is_nulled,
       CASE WHEN is_nulled THEN 'varchar(50)' ELSE data_type END AS extract_type
FROM source_columns
WHERE is_current AND lower(table_schema) = 'dbo' AND table_name IN ({SYNCED_TABLES_SQL})
  AND table_name NOT IN (SELECT table_name FROM sync_config WHERE is_excluded)
"""


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sanitized name of each source column, flagging tables that must be rejected for name collisions."""
    return name_clashes(
        read_table(spark, data_dir, "source_columns").filter("is_current")
    )


CLEAN_NAMES_SQL = r"""
WITH cleaned AS (
    SELECT table_schema, table_name, column_name, regexp_replace(column_name, '[^\pL\pN_]+', '_', 'g') AS clean_name
    FROM source_columns WHERE is_current
), judged AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY table_schema, table_name, clean_name) > 1 THEN 'exact'
                   WHEN count(*) OVER (PARTITION BY table_schema, table_name, lower(clean_name)) > 1 THEN 'case'
                   ELSE 'none' END AS clash
    FROM cleaned
)
SELECT *, bool_or(clash <> 'none') OVER (PARTITION BY table_schema, table_name) AS table_refused FROM judged
"""


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return columns added, dropped, retyped or reordered since the last run; each breaks merges or alters row keys."""
    columns_df = read_table(spark, data_dir, "source_columns")
    return schema_drift(
        columns_df.filter("NOT is_current"), columns_df.filter("is_current")
    )


SCHEMA_DRIFT_SQL = """
SELECT table_schema, table_name, column_name,
       CASE WHEN o.data_type IS NULL THEN 'added' WHEN n.data_type IS NULL THEN 'dropped'
            WHEN o.data_type <> n.data_type THEN 'retyped'
            WHEN o.ordinal_position <> n.ordinal_position THEN 'moved' END AS drift,
       o.data_type AS old_type, o.ordinal_position AS old_position,
       n.data_type AS new_type, n.ordinal_position AS new_position
FROM (FROM source_columns WHERE NOT is_current) o
FULL JOIN (FROM source_columns WHERE is_current) n USING (table_schema, table_name, column_name)
WHERE drift IS NOT NULL
"""
