from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    row_multiset,
    list_data_folders,
    create_df,
    list_published_folders,
    count_rows_on_disk,
    values,
)
from tests.sessions import session_settings
from tidemark import Lake
from tidemark.errors import VersionExpired
from tidemark.operators.merge import MergeRule
from tidemark.runtime.tuning import MAX_FILE_ROWS, TARGET_FILE_BYTES
from tidemark.sinks import lake_edits
from tidemark.sinks.upkeep import CleanupResult, compact, expire_versions

# Lower the small-file threshold so that a ten-row file does not count as small.
LARGE_FILES_CONF = {MAX_FILE_ROWS.setting: "100"}


@pytest.fixture
def table(spark, lake):
    """Create a table with IDs 0 to 39 in four files of ten rows."""
    leads_table = lake.table("leads")
    leads_table.overwrite(
        spark.range(40, numPartitions=4).selectExpr("id", "'stored' AS note")
    )
    return leads_table


def upsert(table, *ids: int):
    batch_df = create_df("id bigint, note string", *((key, "new") for key in ids))
    with table.draft() as draft:
        return lake_edits.upsert(draft, batch_df, MergeRule(["id"]))


def compact_and_verify(table, **options):
    """Compact the table, assert that its rows are unchanged, and return the resulting version."""
    with table.draft() as draft:
        version = compact(draft, **options)
    assert (
        row_multiset(table.read()) == row_multiset(table.read_version(draft.base))
        and version.rows == draft.base.rows
    )
    return version


def test_compaction_merges_small_files_and_is_idempotent(any_scale, table):
    upsert(table, 3, 35, 99)
    version = compact_and_verify(table)
    assert values(table.files(version), "rows") == [41] and not version.superseded
    assert compact_and_verify(table) == version


def test_compaction_can_skip_large_files_with_few_superseded_rows(spark, table):
    upsert(table, 0, 1, 2, 35)
    with session_settings(spark, LARGE_FILES_CONF):
        assert values(
            table.files(compact_and_verify(table, max_superseded_share=0.2)), "rows"
        ) == [10, 10, 10, 11]
        assert values(table.files(compact_and_verify(table)), "rows") == [9, 10, 10, 11]
    assert upsert(table, 0, 15).rows == table.read().count() == 40


def test_clustering_writes_files_with_disjoint_key_ranges(spark, table):
    table.overwrite(table.read().repartition(4))
    with session_settings(spark, {TARGET_FILE_BYTES.setting: "2000"}):
        compact_and_verify(table, cluster_by=["id"], everything=True)
    file_stats = (
        table.read()
        .groupBy("_metadata.file_name")
        .agg(F.min("id"), F.max("id"), F.count("*"))
        .collect()
    )
    assert len(file_stats) > 1 and all(
        max_id - min_id + 1 == row_count for _, min_id, max_id, row_count in file_stats
    )


def test_expiry_removes_only_data_unreferenced_by_retained_versions(spark, table):
    upsert(table, 3)
    with session_settings(spark, LARGE_FILES_CONF):
        compact_and_verify(table)
    expected_rows = row_multiset(table.read())
    assert expire_versions(table, keep_versions=2) == CleanupResult()
    assert row_multiset(table.read_version(table.version(2))) == expected_rows
    assert len(expire_versions(table, keep_versions=1).removed) == 3
    assert (
        row_multiset(table.read()) == expected_rows and count_rows_on_disk(table) == 40
    )
    assert expire_versions(table, keep_versions=1) == CleanupResult()
    with pytest.raises(VersionExpired):
        table.read_version(table.version(2))


def test_uncommitted_write_is_removed_only_when_stale_and_inactive(table):
    abandoned_write = table.write(table.read())
    assert expire_versions(table, keep_versions=1) == CleanupResult()
    with table.draft() as draft:
        active_write = draft.write(table.read())
        assert expire_versions(table, 1, abandoned_after=timedelta(0)) == CleanupResult(
            removed=[abandoned_write.folder.path]
        )
        assert active_write.rows == 40
    assert list_data_folders(table) == list_published_folders(table)


def test_data_from_other_runs_is_reported_but_not_removed(spark, table, tmp_path):
    reopened_table = Lake(spark, str(tmp_path / "lake")).table("leads")
    reopened_table.overwrite(spark.range(1))
    result = expire_versions(reopened_table, keep_versions=1)
    assert not result.removed and [Path(path).is_dir() for path in result.left] == [
        True
    ]
