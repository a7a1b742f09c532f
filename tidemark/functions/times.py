"""Timestamp expressions that are independent of the session time zone.

Python ``datetime`` values in this library are naive. They are treated as UTC when used with a timezone-aware column.
"""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, TimestampType

from tidemark.functions.names import quoted


@dataclass(frozen=True)
class Period:
    """A half-open time range ``[start, end)`` on ``column``.

    Either bound is optional. With no bounds it is the unknown period, which matches rows where the column is null.
    """

    column: str
    start: datetime | None = None
    end: datetime | None = None

    @property
    def is_unknown(self) -> bool:
        return self.start is None and self.end is None

    def condition(self, df: DataFrame) -> Column:
        """Build the filter for this period, using simple comparisons to allow predicate pushdown."""
        column = F.col(quoted(self.column))
        data_type = df.schema[self.column].dataType
        predicate = column.isNull() if self.is_unknown else column.isNotNull()
        if self.start:
            predicate &= column >= time_literal(self.start, data_type)
        if self.end:
            predicate &= column < time_literal(self.end, data_type)
        return predicate


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def max_timestamp(*timestamps: datetime | None) -> datetime | None:
    """Return the latest non-null timestamp, or None if there is none."""
    return max(filter(None, timestamps), default=None)


def format_timestamp(moment: datetime) -> str:
    """Format as ``YYYY-MM-DD HH:MM:SS``, plus any fractional seconds without trailing zeros."""
    text = moment.isoformat(" ")
    return text.rstrip("0") if moment.microsecond else text


def parse_time(text: str | None) -> datetime | None:
    """Parse an ISO timestamp (inverse of ``format_timestamp``). Offsets are converted to UTC; None returns None."""
    if text is None:
        return None
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def time_literal(moment: datetime | None, like: DataType | None = None) -> Column:
    """Return a TIMESTAMP_NTZ literal, or a UTC one if ``like`` is timezone-aware, to preserve predicate pushdown."""
    if moment is None:
        return F.expr("CAST(NULL AS TIMESTAMP_NTZ)")
    if isinstance(like, TimestampType):
        return F.expr(f"TIMESTAMP_LTZ '{format_timestamp(moment)}Z'")
    return F.expr(f"TIMESTAMP_NTZ '{format_timestamp(moment)}'")


def to_ntz_sql(field: StructField) -> str:
    """Return SQL that converts a timezone-aware column to TIMESTAMP_NTZ in UTC and leaves other types unchanged."""
    if isinstance(field.dataType, TimestampType):
        return f"timestampadd(MICROSECOND, unix_micros({quoted(field.name)}), TIMESTAMP_NTZ '1970-01-01')"
    return quoted(field.name)


def to_ntz(df: DataFrame, column: str) -> Column:
    """Apply ``to_ntz_sql`` to a column, preserving its name."""
    return F.expr(to_ntz_sql(df.schema[column])).alias(column)


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds. Unlike ``timestampdiff``, this never uses the session time zone."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def truncate_to_hour(moment: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. ``date_trunc`` would shift values that fall in a daylight saving gap."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(moment), F.month(moment), F.day(moment), F.hour(moment), zero, zero
    )
