from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.helpers import (
    assert_rows_equal,
    list_data_folders,
    day_of_2024,
    create_df,
    list_published_folders,
    values,
)
from tests.sessions import session_settings
from tidemark.errors import ConcurrentUpdate, NoSuchTable
from tidemark.runtime.folders import Folder
from tidemark.runtime.tuning import MAX_FILE_ROWS
from tidemark.sinks.journal import GaplessJournal, Journal
from tidemark.sinks.versions import Operation


def test_overwrite_replaces_rows_and_schema_without_affecting_readers(lake):
    table = lake.table("odd [name]* é")
    first_version = table.overwrite(
        create_df("id int, gone string", (1, "a"), (1, "a")), note="first"
    )
    original_df = table.read()
    second_version = table.overwrite(create_df("id string", ["b"]))
    assert_rows_equal(table.read(), ["b"])
    assert_rows_equal(original_df, (1, "a"), (1, "a"))
    assert_rows_equal(table.read_version(table.version(1)), (1, "a"), (1, "a"))
    assert table.history() == [first_version, second_version]
    assert (first_version.rows, first_version.properties) == (2, {"note": "first"})


def test_table_path_includes_stage_and_source_system(lake, tmp_path):
    assert lake.table("leads").path == f"{tmp_path}/lake/RAW/source_db/leads"


def test_empty_table_preserves_schema(lake):
    table = lake.table("leads")
    assert table.overwrite(create_df("id int")).rows == 0
    assert table.read().dtypes == [("id", "int")] and table.read().isEmpty()


def test_large_partition_is_split_into_multiple_files(spark, lake):
    with session_settings(spark, {MAX_FILE_ROWS.setting: "4"}):
        version = lake.table("leads").overwrite(spark.range(10, numPartitions=1))
    assert values(lake.table("leads").files(version), "rows") == [2, 4, 4]


def test_missing_table_or_version_raises(lake):
    table = lake.table("leads")
    assert table.current() is None
    with pytest.raises(NoSuchTable):
        table.read()
    table.overwrite(create_df("id int", [1]))
    with pytest.raises(NoSuchTable):
        table.version(2)


def test_failed_write_leaves_no_partial_output(spark, lake):
    table = lake.table("leads")
    table.overwrite(create_df("id bigint", [1]))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(100, numPartitions=4).selectExpr(
                "if(id = 99, raise_error('broken'), id) AS id"
            )
        )
    assert values(table.read(), "id") == [1]
    assert list_data_folders(table) == list_published_folders(table)


def test_conflicting_commit_fails_and_cleans_up(lake):
    table = lake.table("leads")
    with pytest.raises(ConcurrentUpdate), table.draft() as stale_draft:
        written = stale_draft.write(create_df("id int", [1]))
        table.overwrite(create_df("id int", [2]))
        stale_draft.publish(Operation.LOAD, written)
    assert values(table.read(), "id") == [2]
    assert list_data_folders(table) == list_published_folders(table)


def test_exactly_one_writer_claims_each_sequence_number(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path)), "record.txt")
    with ThreadPoolExecutor(8) as pool:
        for number in (9, 10, 11):
            futures = {
                text: pool.submit(journal.claim, number, text) for text in "abcdefgh"
            }
            assert [text for text, future in futures.items() if future.result()] == [
                journal.read(number)
            ]
    assert journal.numbers() == [9, 10, 11] and journal.last_number() == 11


def test_gapless_journal_finds_last_record_without_full_scan(
    spark, tmp_path, monkeypatch
):
    for number in range(1, 1001):
        (tmp_path / f"{number:012d}").mkdir()
    journal = GaplessJournal(Folder(spark, str(tmp_path)), "record.txt")
    monkeypatch.setattr(journal, "has", Mock(wraps=journal.has))
    assert journal.last_number() == 1000 and journal.has.call_count < 40


def test_version_metadata_size_is_independent_of_file_count(spark, lake):
    single_file_version, multi_file_version = (
        lake.table(str(num_files)).overwrite(spark.range(100, numPartitions=num_files))
        for num_files in (1, 50)
    )
    assert len(multi_file_version.to_json()) == len(single_file_version.to_json())


def test_stale_run_does_not_overwrite_watermark_of_later_version(lake):
    watermark = lake.watermark("leads")
    assert watermark.read() is None
    watermark.store(5, day_of_2024(2.5))
    watermark.store(3, day_of_2024(9))
    assert watermark.read() == day_of_2024(2.5)
    assert [watermark.as_of(number) for number in (2, 4, 5)] == [
        None,
        day_of_2024(9),
        day_of_2024(2.5),
    ]


def test_corrupt_watermark_is_treated_as_missing(lake, caplog):
    # The truncated timestamp is synthetic test data.
    Journal(lake.state("leads").child("watermark"), "watermark.txt").claim(1, "2024-0")
    assert lake.watermark("leads").read() is None
    assert "damaged" in caplog.text
