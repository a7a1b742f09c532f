"""Apply Python functions to Arrow batches in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tidemark.llm.shipping import ship_package
from tidemark.llm.staging import session_setting

SLICE_BYTES = 1 << 20


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to ``SLICE_BYTES`` within a ``with`` block, for rows that expand during processing."""
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES)
    )


def batch_udf(func: Callable, return_type: DataType | str) -> Callable[..., Column]:
    """Ship this package to the executors and wrap ``func`` in an ``arrow_udf``."""
    ship_package(SparkSession.active())
    return F.arrow_udf(func, return_type)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable, schema: StructType
) -> DataFrame:
    """Ship this package and apply ``func`` per group with ``applyInArrow``. The caller must bound the group size."""
    ship_package(df.sparkSession)
    # Spark resolves the columns without quoting their names, so temporarily rename them by position.
    column_names = df.columns
    positional_df = df.toDF(*(f"_{position}" for position in range(len(column_names))))
    groups = positional_df.groupBy(*(f"_{column_names.index(key)}" for key in keys))
    # Spark passes timestamps in the session time zone, but requires returned timestamps to be in UTC.
    arrow_schema = to_arrow_schema(schema)
    return groups.applyInArrow(
        lambda group: func(group.rename_columns(column_names)).cast(arrow_schema),
        schema,
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable,
    schema: StructType,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames by key. Their column names must not require quoting."""
    ship_package(left_df.sparkSession)
    groups = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    arrow_schema = to_arrow_schema(schema)
    return groups.applyInArrow(
        lambda left, right: func(left, right).cast(arrow_schema), schema
    )


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches where the numeric or boolean ``keys`` change, yielding (key values, slice) pairs."""
    for batch in filter(len, batches):
        key_values = np.column_stack(
            [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        )
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tuple(key_values[start]), batch[start:stop]


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of at most ``limit`` bytes, not counting the last text in each slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def text_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` with each row's text and the values of any additional columns."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(
                list(map(func, *(column[row_slice].to_pylist() for column in columns))),
                arrow_type,
            )
            for row_slice in slice_by_bytes(columns[0])
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    return batch_udf(apply, spark_type)


def explode_texts(
    df: DataFrame, extractor: Callable[[str], Sequence[Sequence]], fields_ddl: str
) -> DataFrame:
    """Replace the ``text`` column with one row per extracted item. ``extractor`` returns one list per field."""
    item_schema = StructType.fromDDL(fields_ddl)
    schema = StructType([*df.drop("text").schema, *item_schema])
    column_names = schema.names
    item_types = to_arrow_schema(item_schema).types

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                extracted = [
                    extractor(text) for text in batch["text"][row_slice].to_pylist()
                ]
                parent_indices = np.repeat(
                    np.arange(row_slice.start, row_slice.stop),
                    [len(lists[0]) for lists in extracted],
                )
                columns = [
                    pa.array(list(chain.from_iterable(lists)), arrow_type)
                    for lists, arrow_type in zip(zip(*extracted), item_types)
                ]
                yield pa.record_batch(
                    [
                        *batch.drop_columns("text").take(parent_indices).columns,
                        *columns,
                    ],
                    column_names,
                )

    return map_batches(df, explode, schema)


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
