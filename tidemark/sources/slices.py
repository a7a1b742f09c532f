"""Partition a database table into ranges of roughly equal size for parallel reads.

Spark's ``partitionColumn`` splits the value range into equal strides, which leaves most rows in one
partition when ids are sparse or skewed. This module uses quantiles as partition bounds instead.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from tidemark.functions.times import parse_time
from tidemark.runtime.dialects import quote_identifier

SAMPLE_ROWS_PER_SLICE = 250

# Source text types that a database can sort, and characters that need no escaping in any dialect's literals.
SORTABLE_TEXT = re.compile(
    r"(n?(var)?char|character|uniqueidentifier|uuid)\b", re.IGNORECASE
)
PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.@+/()-]*")

# Numeric and temporal types are preferred: unlike text, they sort the same way in every database.
SplitValue = int | date | datetime

# A partition's lower bound, as values of the leading split columns. Nulls sort first.
SplitBound = tuple[SplitValue | None, ...]


def get_splittable_columns(schema: StructType) -> list[str]:
    """Return candidate split columns: integers first, as ids are usually indexed, then dates and timestamps."""
    integer_columns = [
        field.name for field in schema if _is_integer_type(field.dataType)
    ]
    return integer_columns + [
        field.name
        for field in schema
        if isinstance(field.dataType, DateType | TimestampNTZType)
    ]


def get_sortable_text_columns(column_types: Mapping[str, str]) -> list[str]:
    return [
        name
        for name, source_type in column_types.items()
        if SORTABLE_TEXT.match(source_type)
    ]


def parse_split_value(text: str, data_type: DataType) -> SplitValue:
    """Parse a split column value from the string returned by the database."""
    if _is_integer_type(data_type):
        return int(text)
    return (
        date.fromisoformat(text)
        if isinstance(data_type, DateType)
        else parse_time(text)
    )


def compute_uniform_bounds(
    low: SplitValue, high: SplitValue, slices: int
) -> list[SplitBound]:
    """Compute evenly spaced partition bounds, for use when only the value range is known."""
    return sorted(
        {
            (_truncate_to_seconds(low + (high - low) * i // slices),)
            for i in range(1, slices)
        }
    )


def compute_quantile_bounds(
    split_values_df: DataFrame, slices: int
) -> list[SplitBound]:
    """Compute partition bounds that balance row counts, using a fixed-size random sample of the split columns.

    A bound includes the secondary columns only when its first column's value is a hot key that would cause skew.
    """
    sampled_rows = (
        split_values_df.orderBy(F.rand(seed=0))
        .limit(slices * SAMPLE_ROWS_PER_SLICE)
        .collect()
    )
    sample = sorted(
        (tuple(map(_truncate_to_seconds, row)) for row in sampled_rows),
        key=_bound_sort_key,
    )
    leading_values = [row[0] for row in sample]
    bounds = set()
    for i in range(1, slices if sample else 1):
        row = sample[len(sample) * i // slices]
        is_hot_key = 2 * slices * leading_values.count(row[0]) > len(sample)
        bounds.add(row if is_hot_key else row[:1])
    return sorted(bounds, key=_bound_sort_key)


def build_range_predicates(
    columns: Sequence[str], bounds: Sequence[SplitBound]
) -> list[str]:
    """Build SQL partition predicates so that every row matches exactly one, even if it contains nulls."""
    quoted_columns = [quote_identifier(column) for column in columns]
    return [
        f"{_at_or_after_predicate(quoted_columns, low)} AND {'1 = 1' if high is None else _before_predicate(quoted_columns, high)}"
        for low, high in pairwise([(), *bounds, None])
    ]


def build_text_range_predicates(column: str, bounds: Iterable[str]) -> list[str]:
    """Build partition predicates for a text column. Each excludes all earlier ranges, so any collation works."""
    quoted_column = quote_identifier(column)
    predicates = []
    exclusions = []
    for bound in dict.fromkeys(
        filter(None, (PLAIN_TEXT.match(text)[0] for text in bounds))
    ):
        predicates.append(" AND ".join([*exclusions, f"{quoted_column} < '{bound}'"]))
        exclusions.append(f"{quoted_column} >= '{bound}'")
    return [
        *predicates,
        f"({quoted_column} IS NULL OR {' AND '.join(exclusions) or '1 = 1'})",
    ]


def build_hash_range_predicates(key: str, slices: int) -> list[str]:
    """Build partition predicates for a quoted row key column. Hashes are uniform, so equal ranges are balanced."""
    bounds = sorted({f"{0x10000 * i // slices:04x}" for i in range(slices)})
    predicates = [
        f"{key} >= '{low}' AND {key} < '{high}'" for low, high in pairwise(bounds)
    ]
    return [
        *predicates,
        f"({key} >= '{bounds[-1]}' OR {key} < '{bounds[0]}' OR {key} IS NULL)",
    ]


def _at_or_after_predicate(quoted_columns: Sequence[str], bound: SplitBound) -> str:
    """Build a SQL predicate matching rows that sort at or after ``bound``."""
    if not bound:
        return "1 = 1"
    column = quoted_columns[0]
    rest = _at_or_after_predicate(quoted_columns[1:], bound[1:])
    if bound[0] is None:
        return f"({column} IS NOT NULL OR {rest})"
    value = _to_sql_literal(bound[0])
    return f"{column} >= {value}" + (
        f" AND ({column} > {value} OR {rest})" if bound[1:] else ""
    )


def _before_predicate(quoted_columns: Sequence[str], bound: SplitBound) -> str:
    """Build a SQL predicate matching rows that sort before ``bound``."""
    if not bound:
        return "1 = 0"
    column = quoted_columns[0]
    rest = _before_predicate(quoted_columns[1:], bound[1:])
    if bound[0] is None:
        return f"({column} IS NULL AND {rest})"
    value = _to_sql_literal(bound[0])
    return f"({column} IS NULL OR {column} < {value}" + (
        f" OR {column} = {value} AND {rest})" if bound[1:] else ")"
    )


def _to_sql_literal(value: SplitValue) -> str:
    return f"'{value}'" if isinstance(value, date) else str(value)


def _truncate_to_seconds(value: SplitValue | None) -> SplitValue | None:
    """Drop fractional seconds from a timestamp, as not every temporal type can be compared with them."""
    return value.replace(microsecond=0) if isinstance(value, datetime) else value


def _bound_sort_key(bound: SplitBound) -> list[tuple]:
    return [() if value is None else (value,) for value in bound]


def _is_integer_type(data_type: DataType) -> bool:
    return isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    )
