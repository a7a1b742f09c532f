"""Sync a small sample table twice: ``python -m examples.first_sync <new lake directory>``."""

import sys
from datetime import datetime

from pyspark.sql import SparkSession

from tidemark import FrameSource, Lake, TableSpec, Targets, sync_table

SCHEMA = "lead_id int, status string, etl_last_update_date timestamp_ntz"
MONDAY = datetime(2024, 6, 3)
TUESDAY = datetime(2024, 6, 4)
SOURCE_BY_DAY = [
    [(1, "new", MONDAY), (2, "new", MONDAY)],
    [(1, "new", MONDAY), (2, "sold", TUESDAY), (3, "new", TUESDAY)],
]


def main(lake_dir: str) -> None:
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    spec = TableSpec("leads", key_column="lead_key", business_keys=("lead_id",))
    targets = Targets(Lake(spark, lake_dir))
    for rows in SOURCE_BY_DAY:
        report = sync_table(
            FrameSource({"leads": spark.createDataFrame(rows, SCHEMA)}), spec, targets
        )
        print(
            f"{report.action}: read {report.rows_read} rows, watermark {report.new_watermark}"
        )
        targets.lake.table("leads").read().orderBy("lead_id").show()


if __name__ == "__main__":
    main(sys.argv[1])
