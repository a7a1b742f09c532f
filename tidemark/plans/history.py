"""Jobs that track row history and table versions, which a current-state mirror does not retain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import columns_except
from tidemark.functions.row_keys import key_checksum
from tidemark.jobs.maintenance import get_changes_between, restore
from tidemark.jobs.targets import Targets
from tidemark.operators.changes import rename_change_feed_columns
from tidemark.operators.history import build_scd2_history
from tidemark.operators.merge import MergeRule
from tidemark.operators.snapshots import infer_updates, build_row_key_history
from tidemark.plans.lead_db import (
    ALLOCATION_COLUMNS,
    ALLOCATIONS,
    COMMIT_ORDER,
    FEED_COLUMNS,
    LEAD_COLUMNS,
    STAMP,
    with_sync_row_key,
    new_lake,
    new_table,
    read_tables,
)
from tidemark.plans.lead_db_sql import (
    CHECKSUM_SQL,
    MIRROR_FROM_CHANGES_SQL,
    KEYED_ALLOCATIONS_SQL,
    LEAD_VERSIONS_SQL,
    SNAPSHOT_ORDER_SQL,
    lead_changes_sql,
)
from tidemark.runtime.frames import (
    collect_sorted_distinct,
    create_small_frame,
    union_all,
)
from tidemark.sinks import lake_edits
from tidemark.sources.parquet import read_table

VERSION_REPORT_SCHEMA = "version_no int, operation string, snapshot_no int, is_current boolean, lake_rows bigint, key_checksum bigint"


def lead_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 history of each lead from the initial load and the change feed."""
    initial_df, changes_df = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake_changes"
    )
    versions_df = initial_df.unionByName(changes_df, allowMissingColumns=True)
    history_df = build_scd2_history(
        versions_df,
        ["lead_id"],
        COMMIT_ORDER,
        tracked=columns_except(initial_df, STAMP),
    )
    return new_table("lead_intake_history", history_df.drop(*FEED_COLUMNS)).read()


LEAD_HISTORY_SQL = f"""
WITH changed AS (
    SELECT * EXCLUDE (content)
    FROM (SELECT *, struct_pack({", ".join(LEAD_COLUMNS)}) AS content FROM ({LEAD_VERSIONS_SQL}))
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY lead_id ORDER BY committed_at NULLS FIRST, change_id)
)
SELECT * EXCLUDE (change_id, batch_no, committed_at), row_number() OVER timeline AS version_no,
       committed_at AS valid_from, lead(committed_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changed WINDOW timeline AS (PARTITION BY lead_id ORDER BY committed_at NULLS FIRST, change_id)
"""


def row_key_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive allocation snapshots in which each row key appears."""
    return build_row_key_history(
        read_table(spark, data_dir, "allocation_snapshots"), "snapshot_no"
    )


KEY_LIFETIMES_SQL = f"""
WITH sightings AS (
    SELECT row_key, snapshot_no, later, place - row_number() OVER (PARTITION BY row_key ORDER BY place) AS run
    FROM (SELECT DISTINCT row_key, snapshot_no FROM ({KEYED_ALLOCATIONS_SQL}))
    JOIN ({SNAPSHOT_ORDER_SQL}) USING (snapshot_no)
)
SELECT row_key, min(snapshot_no) AS first_snapshot, max(snapshot_no) AS last_snapshot, count(*) AS snapshots_seen,
       last(later ORDER BY snapshot_no) AS deleted_in
FROM sightings GROUP BY row_key, run
"""


def pair_deletes_with_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer updates to the allocation table, which appear as unrelated deletes and inserts when compared by row key."""
    return infer_updates(
        read_table(spark, data_dir, "allocation_snapshots"), "snapshot_no"
    )


INFERRED_UPDATES_SQL = f"""
WITH carried AS (
    SELECT later AS snapshot_no, {", ".join(ALLOCATION_COLUMNS)}
    FROM allocation_snapshots JOIN ({SNAPSHOT_ORDER_SQL}) USING (snapshot_no)
), candidates AS (
    SELECT n AS gained, o AS lost,
           [d FOR d IN [{", ".join(
               f"{{name: '{c}', was: CAST(o.{c} AS VARCHAR), differs: o.{c} IS DISTINCT FROM n.{c}}}"
               for c in ALLOCATION_COLUMNS)}] IF d.differs][1] AS difference
    FROM (FROM allocation_snapshots EXCEPT FROM carried) n
    JOIN (FROM carried EXCEPT FROM allocation_snapshots) o ON o.snapshot_no = n.snapshot_no
    WHERE {" + ".join(f"CAST(o.{c} IS DISTINCT FROM n.{c} AS INT)" for c in ALLOCATION_COLUMNS)} = 1
)
SELECT gained.*, difference.name AS changed_column, difference.was AS old_value FROM candidates
QUALIFY count(*) OVER (PARTITION BY gained) = 1 AND count(*) OVER (PARTITION BY lost) = 1
"""


def restore_earlier_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit each allocation snapshot as a table version, roll back the last one, and summarize every version."""
    snapshots_df = read_table(spark, data_dir, "allocation_snapshots")
    targets = Targets(new_lake(spark))
    table = targets.lake.table(ALLOCATIONS.name)
    for snapshot_no in collect_sorted_distinct(snapshots_df, "snapshot_no"):
        table.overwrite(
            with_sync_row_key(
                snapshots_df.filter(F.col("snapshot_no") == snapshot_no).drop(
                    "snapshot_no"
                )
            ),
            snapshot_no=snapshot_no,
        )
    latest_version = table.current()
    if latest_version is None:
        return create_small_frame(spark, [], VERSION_REPORT_SCHEMA)
    restore(targets, ALLOCATIONS, max(latest_version.number - 1, 1))
    versions = table.history()
    return union_all(
        table.read_version(version).agg(
            F.lit(version.number).alias("version_no"),
            F.lit(version.operation.value).alias("operation"),
            F.lit(version.properties["snapshot_no"]).alias("snapshot_no"),
            F.lit(version is versions[-1]).alias("is_current"),
            F.count("*").alias("lake_rows"),
            key_checksum().alias("key_checksum"),
        )
        for version in versions
    )


RESTORED_VERSIONS_SQL = f"""
WITH loads AS (
    SELECT CAST(place AS INT) AS version_no, 'load' AS operation, snapshot_no, false AS is_current,
           count(*) AS lake_rows, {CHECKSUM_SQL} AS key_checksum
    FROM ({KEYED_ALLOCATIONS_SQL}) JOIN ({SNAPSHOT_ORDER_SQL}) USING (snapshot_no) GROUP BY ALL
), bad AS (SELECT max(version_no) FROM loads)
SELECT * FROM loads
UNION ALL SELECT * REPLACE ((FROM bad) + 1 AS version_no, 'restore' AS operation, true AS is_current)
FROM (FROM loads WHERE version_no = greatest((FROM bad) - 1, 1))
"""


def changes_since_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the stored initial load and return the net changes between the two versions."""
    initial_df, changes_df = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake_changes"
    )
    table = new_table("lead_intake", initial_df)
    with table.draft() as draft:
        latest_version = lake_edits.upsert(
            draft, changes_df, MergeRule(["lead_id"], COMMIT_ORDER)
        )
    net_changes_df = get_changes_between(
        table, draft.base, latest_version, ["lead_id"], ignore=[STAMP, *FEED_COLUMNS]
    )
    return rename_change_feed_columns(net_changes_df.drop(*FEED_COLUMNS))


NET_CHANGES_SQL = lead_changes_sql("lead_intake_prior", f"({MIRROR_FROM_CHANGES_SQL})")
