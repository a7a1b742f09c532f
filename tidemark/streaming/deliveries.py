"""Read incoming files as a stream, and run streaming queries from their checkpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidemark.sinks.lake import Lake


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_path``, reading at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_path)


def with_checkpoint(
    writer: DataStreamWriter, lake: Lake, table_name: str
) -> DataStreamWriter:
    """Set the stream's checkpoint location to a path in the table's state directory."""
    return writer.option(
        "checkpointLocation", lake.state(table_name).child("stream").path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
