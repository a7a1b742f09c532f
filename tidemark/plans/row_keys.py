"""Row key audits and business key discovery for the lead database."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.row_keys import ROW_KEY, with_row_key
from tidemark.operators.key_audit import (
    NULL_SAFE_KEY,
    find_key_collisions,
    count_rows_per_key,
    build_rekey_map,
    sample_smallest_keys,
)
from tidemark.operators.key_discovery import find_approximate_keys
from tidemark.plans.lead_db import (
    ALLOCATION_COLUMNS,
    union_with_table_name,
    with_sync_row_key,
    new_lake,
    read_tables,
)
from tidemark.plans.lead_db_sql import ROW_KEY_SQL
from tidemark.sources.parquet import read_table

KEYED_TABLES = ("lead_intake", "delivery_responses", "phone_blacklist", "counties")


def distinct_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct row keys of every keyed table with their row counts."""
    return count_rows_per_key(_load_all_row_keys(spark, data_dir), ["table_name"])


KEY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {ROW_KEY_SQL[table]} AS row_key, count(*) AS copies FROM {table} GROUP BY ALL"
    for table in KEYED_TABLES
)


def sample_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five smallest row keys of every keyed table as a deterministic sample for comparing loads."""
    return sample_smallest_keys(_load_all_row_keys(spark, data_dir), ["table_name"])


SMALLEST_KEYS_SQL = f"""
SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY row_key) AS INT) AS sample_no, row_key
FROM ({KEY_COUNTS_SQL}) QUALIFY sample_no <= 5
"""


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct blacklist rows whose row keys collide because nulls are skipped or values contain the separator."""
    return find_key_collisions(read_table(spark, data_dir, "phone_blacklist"))


BLACKLIST_CONTENTS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY row_key) AS contents_in_key
FROM (SELECT {ROW_KEY_SQL["phone_blacklist"]} AS row_key, phone, alt_phone, reason, remark, added_on, count(*) AS copies
      FROM phone_blacklist GROUP BY ALL)
"""

KEY_COLLISIONS_SQL = (
    f"SELECT * FROM ({BLACKLIST_CONTENTS_SQL}) WHERE contents_in_key > 1"
)


def null_safe_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blacklist with null-safe keys, then write and return the mapping from old keys to new keys."""
    blacklist_df = read_table(spark, data_dir, "phone_blacklist")
    lake = new_lake(spark)
    lake.table("phone_blacklist").overwrite(
        with_row_key(blacklist_df, NULL_SAFE_KEY, null_safe=True)
    )
    key_map_table = lake.table("phone_blacklist_key_map")
    key_map_table.overwrite(build_rekey_map(blacklist_df))
    return key_map_table.read()


REKEY_MAP_SQL = f"""
SELECT sha256(array_to_string(
           [coalesce(length(v) || ':' || v, '-')
            FOR v IN [phone, alt_phone, reason, remark, CAST(added_on AS VARCHAR)]], '')) AS safe_key,
       row_key, copies, contents_in_key > 1 AS was_shared
FROM ({BLACKLIST_CONTENTS_SQL})
"""


def discover_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate upsert keys: minimal column sets that identify at least 95% of an allocation extract's rows."""
    return find_approximate_keys(
        read_table(spark, data_dir, "allocation_snapshots"),
        within=["snapshot_no"],
        percent=95,
    )


APPROXIMATE_KEYS_SQL = f"""
WITH counts AS (
    SELECT 127 - left_out AS chosen, count(*) AS n
    FROM (SELECT grouping({", ".join(reversed(ALLOCATION_COLUMNS))}) AS left_out
          FROM allocation_snapshots GROUP BY snapshot_no, CUBE ({", ".join(ALLOCATION_COLUMNS)}))
    GROUP BY ALL
), qualified AS (
    SELECT chosen, coalesce(n, 0) AS distinct_keys, coalesce(max(n) OVER (), 0) AS distinct_rows
    FROM range(1, 128) r(chosen) LEFT JOIN counts USING (chosen)
    QUALIFY 100 * distinct_keys >= 95 * distinct_rows
)
SELECT array_to_string([name FOR name, place IN {list(ALLOCATION_COLUMNS)} IF chosen & (1 << (place - 1)) > 0], ',')
           AS key_columns,
       CAST(bit_count(chosen) AS INT) AS key_size, distinct_keys, distinct_rows
FROM qualified q
WHERE NOT EXISTS (FROM qualified part WHERE part.chosen <> q.chosen AND part.chosen & q.chosen = part.chosen)
"""


def _load_all_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = zip(KEYED_TABLES, read_tables(spark, data_dir, *KEYED_TABLES))
    return union_with_table_name(
        (name, with_sync_row_key(df).select(ROW_KEY)) for name, df in tables
    )
