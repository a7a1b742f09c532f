"""End-to-end runs that sync every table of the lead database to the lake and warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.adoption import adopt_all
from tidemark.jobs.run import sync_all
from tidemark.plans.catalog import SYNCED_TABLES_SQL
from tidemark.plans.lead_db import (
    DATA_TABLES,
    JULY_RUN,
    JUNE_RUN,
    new_lake_and_warehouse,
    read_catalog,
)
from tidemark.plans.watermarks import (
    DATA_TABLES_SQL,
    PARSED_WATERMARKS_SQL,
    SOURCE_ROWS_SQL,
)
from tidemark.sources.parquet import ParquetSource, read_table
from tidemark.sources.watermark_files import collect_valid_watermarks
from tidemark.spec import Mode, specs_from_config


def run_all_tables_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover and reload every source table into the lake and warehouse, save watermarks, and report per table."""
    catalog, config = read_catalog(spark, data_dir)
    source = ParquetSource(spark, data_dir, catalog, DATA_TABLES)
    report = sync_all(
        source,
        specs_from_config(config),
        new_lake_and_warehouse(spark),
        Mode.HISTORICAL,
        JULY_RUN,
    )
    return report.to_frame(spark).selectExpr(
        "table_name",
        "outcome",
        "rows_read AS source_rows",
        "lake_rows",
        "warehouse_rows",
        "has_row_key",
        "new_watermark AS watermark",
    )


HISTORICAL_RUN_SQL = f"""
WITH totals AS (SELECT table_name, count(*) AS n, max(stamp) AS newest FROM ({SOURCE_ROWS_SQL}) GROUP BY ALL)
SELECT table_name,
       CASE WHEN is_excluded THEN 'excluded' WHEN n IS NULL THEN 'empty' ELSE 'loaded' END AS outcome,
       CASE WHEN outcome <> 'excluded' THEN coalesce(n, 0) END AS source_rows,
       CASE WHEN outcome = 'loaded' THEN n END AS lake_rows,
       CASE WHEN outcome = 'loaded' AND target_table IS NOT NULL THEN n END AS warehouse_rows,
       outcome = 'loaded' AND coalesce(key_column, '') <> '' AS has_row_key,
       CASE WHEN outcome = 'loaded' THEN newest END AS watermark
FROM ({SYNCED_TABLES_SQL}) LEFT JOIN sync_config USING (table_name) LEFT JOIN totals USING (table_name)
"""


def run_all_tables_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adopt the tables at their stored watermarks, then run one incremental sync to the lake and warehouse.

    The report covers the tables that have data.
    """
    catalog, config = read_catalog(spark, data_dir)
    source = ParquetSource(spark, data_dir, catalog, DATA_TABLES)
    targets = new_lake_and_warehouse(spark)
    specs = specs_from_config(config)
    watermarks = collect_valid_watermarks(
        read_table(spark, data_dir, "watermark_files")
    )
    adopt_all(source, specs, targets, watermarks, JUNE_RUN)
    report = sync_all(source, specs, targets, run_time=JULY_RUN).to_frame(spark)
    return report.filter(
        F.col("table_name").isin(*DATA_TABLES) & (F.col("outcome") != "excluded")
    ).selectExpr(
        "table_name",
        "action",
        "old_watermark",
        "rows_read",
        "if(outcome = 'empty', coalesce(lake_rows, 0), lake_rows) AS lake_rows",
        "new_watermark",
    )


INCREMENTAL_RUN_SQL = f"""
WITH planned AS (
    SELECT table_name, watermark AS old_watermark,
           CASE WHEN coalesce(key_column, '') = '' THEN 'overwrite'
                WHEN watermark IS NOT NULL AND table_name <> 'phone_blacklist' THEN 'upsert'
                ELSE 'mirror' END AS action
    FROM ({DATA_TABLES_SQL}) SEMI JOIN ({SYNCED_TABLES_SQL}) USING (table_name)
    LEFT JOIN sync_config USING (table_name)
    LEFT JOIN ({PARSED_WATERMARKS_SQL}) USING (table_name)
    WHERE is_excluded IS NOT TRUE
)
SELECT table_name, action, old_watermark,
       count(row_text) FILTER (action <> 'upsert' OR stamp > old_watermark) AS rows_read,
       CASE WHEN action = 'overwrite' THEN count(row_text) ELSE count(DISTINCT row_text) END AS lake_rows,
       coalesce(max(stamp) FILTER (action <> 'upsert' OR stamp > old_watermark), old_watermark) AS new_watermark
FROM planned LEFT JOIN ({SOURCE_ROWS_SQL}) USING (table_name)
GROUP BY table_name, action, old_watermark
"""
