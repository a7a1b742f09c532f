"""Profile source tables before loading them."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import quoted
from tidemark.functions.row_keys import SEPARATOR
from tidemark.functions.times import time_literal, to_ntz
from tidemark.runtime.frames import create_small_frame

# Longer strings are replaced by the SHA-256 of the full value to reduce shuffle size.
MAX_SHUFFLED_TEXT_LENGTH = 128


def profile_columns(df: DataFrame, nulled: Collection[str] = ()) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and maximum string length.

    Also counts strings containing the row key separator, and values lost in the ``nulled`` columns, whose types
    cannot be extracted. The table is scanned once: it is unpivoted to one row per cell, with one value column
    per data type to avoid casts, and equal cells are aggregated before the shuffle.
    """
    dtypes = list(dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)]))
    value_columns = ["_text", *(f"_slot{i}" for i in range(1, len(dtypes)))]
    cells_sql = [
        f"{position}, {quoted(name)} IS NULL, "
        + ", ".join(
            quoted(name) if dtype == column_dtype else f"CAST(NULL AS {dtype})"
            for dtype in dtypes
        )
        for position, (name, column_dtype) in enumerate(df.dtypes)
    ]
    unpivoted_df = df.selectExpr(
        f"stack({len(cells_sql)}, {', '.join(cells_sql)}) AS (_position, _is_null, {', '.join(value_columns)})"
    ).withColumns(
        {
            "_length": F.length("_text"),
            "_has_separator": F.col("_text").contains(SEPARATOR),
            "_text": F.expr(
                f"if(length(_text) > {MAX_SHUFFLED_TEXT_LENGTH}, sha2(_text, 256), _text)"
            ),
        }
    )
    value_counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("_rows")
    )
    stats_df = value_counts_df.groupBy("_position").agg(
        F.expr("sum(_rows) AS _total"),
        F.expr("sum(if(_is_null, _rows, 0)) AS _nulls"),
        F.expr("count_if(NOT _is_null) AS _distinct"),
        F.expr("max(_length) AS max_length"),
        F.expr("sum(if(_has_separator, _rows, 0)) AS _separators"),
    )
    column_metadata_df = create_small_frame(
        df.sparkSession,
        [
            (position, name, dtype == "string", name in nulled)
            for position, (name, dtype) in enumerate(df.dtypes)
        ],
        "_position int, column_name string, _is_text boolean, _lost boolean",
    )
    return column_metadata_df.join(
        F.broadcast(stats_df), "_position", "left"
    ).selectExpr(
        "column_name",
        "coalesce(_total, 0) AS total_rows",
        "coalesce(_nulls, 0) AS null_rows",
        "coalesce(_distinct, 0) AS distinct_values",
        "max_length",
        "if(_is_text, coalesce(_separators, 0), NULL) AS separator_rows",
        "if(_lost, coalesce(_total - _nulls, 0), 0) AS lost_rows",
    )


def count_pending_rows(
    df: DataFrame, change_column: str | None, watermark: datetime | None
) -> DataFrame:
    """Return one row with the total row count, the count the next incremental run would read, and watermark status."""
    change_ts = to_ntz(df, change_column) if change_column else time_literal(None)
    watermark_ts = time_literal(watermark)
    return df.agg(
        F.count("*").alias("source_rows"),
        F.count_if(change_ts.isNull()).alias("unstamped_rows"),
        watermark_ts.alias("watermark"),
        (
            F.count_if(change_ts > watermark_ts)
            if change_column and watermark
            else F.count("*")
        ).alias("pending_rows"),
        F.max(change_ts).alias("newest_stamp"),
    ).selectExpr(
        "*",
        "greatest(watermark, newest_stamp) AS next_watermark",
        "coalesce(watermark > newest_stamp, false) AS watermark_ahead",
    )
