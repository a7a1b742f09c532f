"""Size thresholds that control execution strategy. Each can be overridden in the Spark session config."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1 << 20


@dataclass(frozen=True)
class Threshold:
    """An integer Spark session setting with a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# A join side is broadcast only if its measured size is within this limit.
BROADCAST_BYTES = Threshold("spark.tidemark.broadcastBytes", 64 * MIB)

# Keys with more rows than this are treated as skewed and bypass shuffles that would send them to a single task.
HOT_KEY_ROWS = Threshold("spark.tidemark.hotKeyRows", 50_000)

# Maximum rows per lake file, which bounds the compaction cost of a changed row.
MAX_FILE_ROWS = Threshold("spark.tidemark.maxFileRows", 5_000_000)

# Approximate target file size when compacting small files.
TARGET_FILE_BYTES = Threshold("spark.tidemark.targetFileBytes", 256 * MIB)

# Number of micro-batches between compactions of a stream's tables. Set to 0 to disable.
COMPACT_EVERY_BATCHES = Threshold("spark.tidemark.compactEveryBatches", 50)
