"""Row keys: SHA-256 hashes of a row's content, for tables with or without a primary key.

A row key identifies content rather than an entity: an updated row gets a new key, and duplicate rows share one.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.audit import AUDIT_COLUMNS
from tidemark.functions.names import columns_except
from tidemark.functions.times import to_ntz_sql

ROW_KEY = "row_key"
SEPARATOR = "||"


def get_content_columns(rows: DataFrame, *exclude: str) -> list[str]:
    """Return the columns to hash: all except the audit columns and those in ``exclude``."""
    return columns_except(rows, *AUDIT_COLUMNS, *exclude)


def concat_row_values(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Concatenate non-null values with ``||``. Two rows share a row key if and only if these strings are equal."""
    return F.expr(
        f"concat_ws({', '.join([repr(SEPARATOR), *_cast_to_strings_sql(rows, columns)])})"
    )


def hash_row_text(text: Column) -> Column:
    """Return the SHA-256 hash of a serialized row as lowercase hex."""
    return F.sha2(text, 256)


def row_key(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return the default row key. Nulls are skipped and ``||`` is not escaped, so distinct rows can collide."""
    return hash_row_text(concat_row_values(rows, columns))


def null_safe_row_key(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return a row key that avoids collisions by encoding each value as ``length:text`` and null as ``-``."""
    encoded_exprs = [
        f"coalesce(concat(length({expr}), ':', {expr}), '-')"
        for expr in _cast_to_strings_sql(rows, columns)
    ]
    return hash_row_text(F.expr(f"concat({', '.join(encoded_exprs)})"))


def with_row_key(
    rows: DataFrame,
    name: str = ROW_KEY,
    *,
    exclude: Iterable[str] = (),
    null_safe: bool = False,
) -> DataFrame:
    """Add the row key as the first column. An existing column with that name is replaced and not hashed."""
    key_fn = null_safe_row_key if null_safe else row_key
    return rows.drop(name).select(
        key_fn(rows, get_content_columns(rows, name, *exclude)).alias(name), "*"
    )


def key_prefix_to_int(key: Column | str = ROW_KEY) -> Column:
    """Convert the first six hex digits of a key to an integer."""
    return F.conv(F.substring(key, 1, 6), 16, 10).cast("bigint")


def key_checksum(key: Column | str = ROW_KEY) -> Column:
    """Sum ``key_prefix_to_int`` into an order-independent checksum that any SQL engine can reproduce (0 if empty)."""
    return F.coalesce(F.sum(key_prefix_to_int(key)), F.lit(0))


def _cast_to_strings_sql(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [f"CAST({to_ntz_sql(rows.schema[column])} AS STRING)" for column in columns]
