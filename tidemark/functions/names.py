"""Helpers that make column names safe for the lake and for warehouse SQL."""

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.errors import ColumnNameCollision


def clean_name(name: str) -> str:
    """Replace each sequence of characters other than Unicode letters, numbers and ``_`` with a single ``_``."""
    return re.sub(r"\W+", "_", name)


def clean_name_expr(name_col: Column | str) -> Column:
    """Column equivalent of ``clean_name``. Uses an explicit character class because the JVM's ``\\W`` is ASCII-only."""
    return F.regexp_replace(name_col, r"[^\p{L}\p{N}_]+", "_")


def with_clean_names(df: DataFrame) -> DataFrame:
    """Sanitize all column names. Spark is case-insensitive, so names that differ only in case also collide."""
    cleaned_names = [clean_name(name) for name in df.columns]
    name_counts = Counter(name.lower() for name in cleaned_names)
    colliding_columns = [
        raw_name
        for raw_name, name in zip(df.columns, cleaned_names)
        if name_counts[name.lower()] > 1
    ]
    if colliding_columns:
        raise ColumnNameCollision(
            f"columns {colliding_columns} cannot be told apart once cleaned"
        )
    return df if cleaned_names == df.columns else df.toDF(*cleaned_names)


def find_column(columns: Iterable[str], name: str) -> str | None:
    """Return the entry in ``columns`` that matches ``name`` (case-insensitive), or None."""
    return next((column for column in columns if column.lower() == name.lower()), None)


def columns_except(df: DataFrame, *exclude: str) -> list[str]:
    """Return the column names of ``df`` in order, omitting those in ``exclude`` (case-insensitive)."""
    excluded_names = {name.lower() for name in exclude}
    return [column for column in df.columns if column.lower() not in excluded_names]


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def pack_struct(columns: Iterable[str]) -> Column:
    """Pack columns into a struct. Structs compare field by field; nulls are equal to each other and sort first."""
    return F.expr(f"struct({', '.join(map(quoted, columns))})")


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns))
