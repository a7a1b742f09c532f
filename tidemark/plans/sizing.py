"""Data profiles and estimates for sizing and configuring a sync."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.row_keys import get_content_columns, concat_row_values
from tidemark.functions.times import micros_between
from tidemark.operators.profile import profile_columns
from tidemark.operators.sketches import (
    estimate_churn,
    find_heavy_hitters,
    estimate_quantiles,
    filter_definitely_absent,
)
from tidemark.operators.volume import DateRange, flag_volume_anomalies
from tidemark.plans.lead_db import (
    DATA_TABLES,
    SOURCE_TYPES,
    STAMP,
    union_with_table_name,
    read_tables,
)
from tidemark.sources.parquet import read_table

SPLIT_COLUMNS = {
    "lead_intake": "lead_id",
    "delivery_responses": "response_id",
    "intake_logs": "log_id",
}
NUM_SLICES = 16

LAG_PERCENTILES = (50, 90, 95, 99)

TRAINING_DAYS = DateRange(date(2024, 1, 1), date(2024, 5, 31))
MONITORED_DAYS = DateRange(date(2024, 6, 1), date(2024, 6, 28))


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: nulls, distinct values, max length, separator matches and values nulled on load."""
    tables = zip(DATA_TABLES, read_tables(spark, data_dir, *DATA_TABLES))
    return union_with_table_name(
        (name, profile_columns(df, nulled=SOURCE_TYPES)) for name, df in tables
    )


COLUMN_PROFILES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS total_rows,
           (SELECT count(*) FROM {table}) - count(text) AS null_rows,
           count(DISTINCT if(column_type = 'DOUBLE' AND text = '-0.0', '0.0', text)) AS distinct_values,
           if(column_type = 'VARCHAR', CAST(max(length(text)) AS INT), NULL) AS max_length,
           if(column_type = 'VARCHAR', count(*) FILTER (contains(text, '||')), NULL) AS separator_rows,
           if(column_name IN {tuple(SOURCE_TYPES)}, count(text), 0) AS lost_rows
    FROM (DESCRIBE {table})
    LEFT JOIN (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE text)
        USING (column_name)
    GROUP BY column_name, column_type
    """ for table in DATA_TABLES)


def estimate_sync_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row key inserts and deletes per allocation extract. Low churn favors merge; high favors overwrite."""
    snapshots = read_table(spark, data_dir, "allocation_snapshots")
    return estimate_churn(
        snapshots,
        "snapshot_no",
        concat_row_values(snapshots, get_content_columns(snapshots, "snapshot_no")),
    )


def estimate_split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ID boundaries that split each large table into 16 roughly equal partitions, despite gaps in the IDs."""
    tables = zip(SPLIT_COLUMNS, read_tables(spark, data_dir, *SPLIT_COLUMNS))
    ids = union_with_table_name(
        (name, df.select(F.col(SPLIT_COLUMNS[name]).alias("id"))) for name, df in tables
    )
    bounds = estimate_quantiles(
        ids,
        ["table_name"],
        "id",
        {bound_no: bound_no / NUM_SLICES for bound_no in range(1, NUM_SLICES)},
    )
    return bounds.selectExpr(
        "table_name", "label AS bound_no", "count AS total_rows", "value AS bound_value"
    )


def estimate_commit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch percentiles of the lag from lead change timestamp to commit, to size the overlap margin."""
    changes = read_table(spark, data_dir, "lead_intake_changes").filter(
        F.col(STAMP).isNotNull()
    )
    commit_lag = micros_between(F.col(STAMP), F.col("committed_at")).alias("lag")
    versions = changes.select("change_id", "batch_no", commit_lag).distinct()
    lag_quantiles = estimate_quantiles(
        versions,
        ["batch_no"],
        "lag",
        {percentile: percentile / 100 for percentile in LAG_PERCENTILES},
    )
    return lag_quantiles.selectExpr(
        "batch_no", "label AS percentile_no", "count AS versions", "value AS lag_micros"
    )


def estimate_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endpoints and leads with at least 1% of the delivery responses, which would skew partitions or merges."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "delivery_responses"),
        ["delivery_id", "lead_id"],
        share=0.01,
    )


def prefilter_deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deleted leads using a sketch of the source IDs. May miss a few, but never returns an existing lead."""
    mirror, source = read_tables(spark, data_dir, "lead_intake_prior", "lead_intake")
    return filter_definitely_absent(
        mirror.select("lead_id", "vendor_id", "received_at"),
        source.select("lead_id"),
        ["lead_id"],
    )


def detect_load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days in June when an endpoint's response count deviates from its January-to-May daily baseline."""
    responses = read_table(spark, data_dir, "delivery_responses")
    return flag_volume_anomalies(
        responses, "delivery_id", STAMP, TRAINING_DAYS, MONITORED_DAYS
    )
