"""Lead database table specs, and the source and target helpers shared by the prebuilt jobs."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.audit import Audit
from tidemark.functions.row_keys import ROW_KEY, with_row_key
from tidemark.jobs.landing import prepare_source_rows
from tidemark.jobs.table_sync import TableSync
from tidemark.jobs.targets import Targets
from tidemark.operators.merge import latest_per_key
from tidemark.runtime.database import Database, EmbeddedDatabase
from tidemark.runtime.folders import create_scratch_folder
from tidemark.runtime.frames import union_all
from tidemark.runtime.threads import parallel_map
from tidemark.sinks.jdbc import JdbcWarehouse
from tidemark.sinks.lake import Lake, LakeTable
from tidemark.sinks.warehouse import ParquetWarehouse
from tidemark.sources.base import FrameSource
from tidemark.sources.catalog import Catalog
from tidemark.sources.extract import normalize_columns
from tidemark.sources.parquet import read_table
from tidemark.spec import DEFAULT_CHANGE_COLUMN, SOURCE_TIMESTAMP_COLUMN, TableSpec

DATABASE_URL_SETTING = "spark.tidemark.database.url"

DATA_TABLES = (
    "lead_intake",
    "delivery_responses",
    "phone_blacklist",
    "intake_logs",
    "counties",
)

STAMP = DEFAULT_CHANGE_COLUMN

# Columns whose source data type is unsupported for extraction.
SOURCE_TYPES = {
    "mortgage_amount": "money",
    "bid_amount": "money",
    "buyer_ref": "sql_variant",
}

# Lead columns (excluding the trailing change timestamp) and allocation columns, in table order.
LEAD_COLUMNS = tuple(
    "lead_id vendor_id county_id lead_type lead_status first_name last_name home_phone cell_phone email"
    " birth_date mortgage_amount is_exclusive notes received_at".split()
)
ALLOCATION_COLUMNS = (
    "lead_id",
    "agent_id",
    "lead_level",
    "allocation_status",
    "price",
    "allocated_on",
    "returned_on",
)

# Metadata columns added by the change feed, and the sort keys that put its versions in commit order.
FEED_COLUMNS = ("change_id", "batch_no", "committed_at")
COMMIT_ORDER = ("committed_at", "change_id")

# Run times for loading the prior and current full extracts.
JUNE_RUN = datetime(2024, 6, 1)
JULY_RUN = datetime(2024, 7, 1)

LEADS = TableSpec("lead_intake", ROW_KEY, "stg_lead_intake")
ALLOCATIONS = TableSpec("lead_allocations", ROW_KEY, "stg_lead_allocations")

# The row key determines response_id, so merging on both matches the same rows and enables file skipping by ID.
RESPONSES = TableSpec(
    "delivery_responses",
    ROW_KEY,
    "stg_delivery_responses",
    business_keys=("response_id", ROW_KEY),
)

# Lead table with one row per lead, used when upserting from the change feed.
LEADS_BY_ID = TableSpec(
    "lead_intake",
    ROW_KEY,
    "stg_lead_intake",
    business_keys=("lead_id",),
    change_column=STAMP,
    keep_source_stamp=True,
    version_order=(SOURCE_TIMESTAMP_COLUMN, "change_id"),
    unhashed_columns=FEED_COLUMNS,
)

# Like LEADS_BY_ID, but keeps the latest committed version regardless of arrival order.
LEADS_BY_COMMIT = replace(
    LEADS_BY_ID, version_order=COMMIT_ORDER, protect_newer=True, allow_empty=True
)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named extracts, resolving their schemas in parallel."""
    return parallel_map(spark, lambda name: read_table(spark, data_dir, name), names)


def read_catalog(spark: SparkSession, data_dir: str) -> tuple[Catalog, DataFrame]:
    """Return the current source catalog and the sync config."""
    tables_df, columns_df, config_df = read_tables(
        spark, data_dir, "source_tables", "source_columns", "sync_config"
    )
    return Catalog(tables_df, columns_df.filter("is_current")), config_df


def union_with_table_name(results: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Union per-table results, adding ``table_name`` as the first column."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results
    )


def make_source(spec: TableSpec, df: DataFrame) -> FrameSource:
    """Create a source that serves ``df`` as the table named by ``spec``."""
    return FrameSource({spec.name: df}, SOURCE_TYPES)


def with_sync_row_key(df: DataFrame, *unhashed_cols: str) -> DataFrame:
    """Normalize raw rows and add the row key that a sync would compute."""
    return with_row_key(normalize_columns(df, SOURCE_TYPES), exclude=unhashed_cols)


def build_mirror_from_changes(
    initial_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return the initial load with the latest version of each lead upserted. Deletes are not applied."""
    latest_df = latest_per_key(changes_df, ["lead_id"], COMMIT_ORDER).drop(
        *FEED_COLUMNS
    )
    return initial_df.join(
        changes_df.select("lead_id").distinct(), "lead_id", "left_anti"
    ).unionByName(latest_df)


def new_lake(spark: SparkSession, database: str | None = None) -> Lake:
    """Create an empty lake in the cluster's shared scratch directory."""
    return Lake(spark, create_scratch_folder(spark, "lake").path, database=database)


def new_lake_and_warehouse(spark: SparkSession) -> Targets:
    """Create an empty lake paired with the configured JDBC warehouse, falling back to an empty Parquet warehouse."""
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url:
        return Targets(new_lake(spark), JdbcWarehouse(Database(spark, url)))
    return Targets(
        new_lake(spark),
        ParquetWarehouse(spark, create_scratch_folder(spark, "warehouse").path),
    )


def seed(targets: Targets, spec: TableSpec, df: DataFrame) -> None:
    """Seed new targets with ``df``, even if it is empty, without storing a watermark."""
    TableSync(make_source(spec, df), spec, targets, run_time=JUNE_RUN).seed()


def new_table(name: str, df: DataFrame) -> LakeTable:
    """Write ``df`` unchanged to a table in a new lake and return the table."""
    table = new_lake(df.sparkSession).table(name)
    table.overwrite(df)
    return table


def read_synced_table(
    lake: Lake,
    spec: TableSpec,
    raw_df: DataFrame,
    source_types: Mapping[str, str] = SOURCE_TYPES,
) -> DataFrame:
    """Read a synced lake table.

    Empty extracts create no table; in that case, return an empty DataFrame with the target schema for ``raw_df``.
    """
    table = lake.table(spec.name)
    return (
        table.read()
        if table.exists()
        else prepare_source_rows(raw_df.limit(0), spec, source_types, Audit())
    )


def new_table_name(prefix: str) -> str:
    """Generate a unique table name so that a job in a shared database starts from a clean state."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to an embedded one (single node only) that is closed on exit."""
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url:
        yield Database(spark, url)
    else:
        with closing(EmbeddedDatabase(spark)) as database:
            yield database
