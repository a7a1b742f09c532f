"""Monitor a streaming load with hourly metrics based on the change timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.functions.times import truncate_to_hour
from tidemark.sinks.lake import Lake
from tidemark.streaming.deliveries import with_checkpoint


def aggregate_hourly_progress(
    df: DataFrame, change_column: str, event_time_column: str
) -> DataFrame:
    """Return the row count, late row count and high-water mark for each hour of ``change_column``.

    A row is late if its change timestamp is more than an hour after its event time.
    """
    is_late = F.col(change_column) > F.col(event_time_column) + F.expr(
        "INTERVAL 1 HOUR"
    )
    return (
        df.filter(F.col(change_column).isNotNull())
        .groupBy(truncate_to_hour(F.col(change_column)).alias("hour_start"))
        .agg(
            F.count("*").alias("changed_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.max(change_column).alias("high_water_mark"),
        )
    )


def progress_stream(
    stream: DataFrame,
    change_column: str,
    event_time_column: str,
    lake: Lake,
    table_name: str,
) -> DataStreamWriter:
    """Overwrite the lake table ``table_name`` with the ``aggregate_hourly_progress`` result after every micro-batch.

    There is no event-time watermark, so late rows are never dropped. State size stays manageable because it is
    one small row per hour, regardless of input volume.
    """

    def write_metrics(metrics_df: DataFrame, batch_id: int) -> None:
        lake.table(table_name).overwrite(metrics_df.repartition(1))

    writer = (
        aggregate_hourly_progress(stream, change_column, event_time_column)
        .writeStream.outputMode("complete")
        .foreachBatch(write_metrics)
    )
    return with_checkpoint(writer, lake, table_name)
