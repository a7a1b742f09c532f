"""Test reading and parsing watermark files. All file contents, including the corrupt ones, are synthetic."""

from datetime import datetime

from tests.helpers import day_of_2024, create_df
from tidemark.sources.watermark_files import (
    parse_watermarks,
    read_watermark_files,
    collect_valid_watermarks,
)

MISSING_WATERMARKS = [None, "", "  \n2024-01-01 00:00:00"]
INVALID_WATERMARKS = [
    "2024-01-01",
    "2024-01-01T00:00:00",
    "2024-01-01 00:00:00+01:00",
    "2024-01-01 00:00:00.",
    "2024-01-01 00:00:00.1234567",
    "2024-01-01 24:00:00",
    "2023-02-29 00:00:00",
    "0000-01-01 00:00:00",
]
VALID_WATERMARKS = {
    " 2024-01-01 00:00:00 \r\n2030-01-01 00:00:00": day_of_2024(1),
    "2024-02-29 23:59:59.000001": datetime(2024, 2, 29, 23, 59, 59, 1),
    "9999-12-31 00:00:00.5\n": datetime(9999, 12, 31, 0, 0, 0, 500000),
}


def test_watermark_requires_complete_valid_timestamp_on_first_line():
    expected = {
        text: ("valid", watermark) for text, watermark in VALID_WATERMARKS.items()
    }
    expected |= dict.fromkeys(MISSING_WATERMARKS, ("missing", None)) | dict.fromkeys(
        INVALID_WATERMARKS, ("invalid", None)
    )
    files_df = create_df(
        "table_name string, file_text string", *((text, text) for text in expected)
    )
    assert {
        row.table_name: (row.status, row.watermark)
        for row in parse_watermarks(files_df).collect()
    } == expected


def test_reads_plain_files_and_spark_output_directories(spark, tmp_path):
    (tmp_path / "mark_Lead Intake+é.txt").write_text(f"{day_of_2024(1)}\n")
    (tmp_path / "mark_damaged.txt").write_text("2024-0")
    (tmp_path / "unrelated.txt").write_text(f"{day_of_2024(9)}\n")
    create_df("value string", [str(day_of_2024(2))]).coalesce(1).write.text(
        str(tmp_path / "mark_County.txt")
    )
    files_df = read_watermark_files(spark, str(tmp_path), "mark_{table}.txt")
    assert collect_valid_watermarks(files_df) == {
        "Lead Intake+é": day_of_2024(1),
        "County": day_of_2024(2),
    }
