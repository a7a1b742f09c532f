"""Read watermarks written by another job as text files, one per table."""

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.runtime.folders import escape_glob

FIRST_LINE_PATTERN = r"\A[^\r\n]*"
SURROUNDING_WHITESPACE_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"


def read_watermark_files(
    spark: SparkSession, directory: str, file_name_template: str = "{table}.txt"
) -> DataFrame:
    """Return ``table_name`` and ``file_text`` for each directory entry that matches ``file_name_template``.

    An entry may be a plain file, or a directory with a single part file as produced by Spark's text writer.
    """
    prefix, suffix = file_name_template.split("{table}")
    files_df = spark.read.text(
        f"{escape_glob(directory)}/{escape_glob(prefix)}*{escape_glob(suffix)}",
        wholetext=True,
    )
    file_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    entry_path = F.regexp_replace(file_path, r"/part-[0-9]{5}[^/]*\z", "")
    table_name = F.regexp_extract(
        entry_path, rf"/{re.escape(prefix)}([^/]*){re.escape(suffix)}\z", 1
    )
    return files_df.select(
        table_name.alias("table_name"), F.col("value").alias("file_text")
    )


def parse_watermarks(files_df: DataFrame) -> DataFrame:
    """Parse ``file_text`` into ``first_line``, ``status`` and, if valid, ``watermark`` for each ``table_name``.

    Only a full timestamp without a time zone is valid: guessing at other formats could permanently skip rows.
    """
    first_line = F.regexp_replace(
        F.regexp_extract("file_text", FIRST_LINE_PATTERN, 0),
        SURROUNDING_WHITESPACE_PATTERN,
        "",
    )
    line = F.col("first_line")
    watermark = F.col("watermark")
    return (
        files_df.select(
            "table_name", F.nullif(first_line, F.lit("")).alias("first_line")
        )
        .withColumn(
            "watermark",
            F.when(line.rlike(TIMESTAMP_PATTERN), line.try_cast("timestamp_ntz")),
        )
        .withColumn(
            "status",
            F.when(line.isNull(), "missing")
            .when(watermark.isNull(), "invalid")
            .otherwise("valid"),
        )
        .select("table_name", "first_line", "status", "watermark")
    )


def collect_valid_watermarks(files_df: DataFrame) -> dict[str, datetime]:
    """Return the valid watermarks keyed by table name."""
    return dict(
        parse_watermarks(files_df)
        .filter("status = 'valid'")
        .select("table_name", "watermark")
        .collect()
    )
