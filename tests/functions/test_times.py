from datetime import datetime

import pytest

from tests.helpers import day_of_2024, create_df, values
from tidemark.functions.times import (
    Period,
    max_timestamp,
    micros_between,
    parse_time,
    truncate_to_hour,
    time_literal,
    format_timestamp,
)

# Falls in the daylight saving gap in New York, the time zone used by the large-scale config.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


@pytest.mark.parametrize(
    "text",
    ["2024-01-10 00:00:00", "2024-01-10 00:00:00.5", "0001-01-01 00:00:00.000001"],
)
def test_timestamp_string_round_trip(text):
    assert format_timestamp(parse_time(text)) == text


def test_parse_time_converts_offset_to_utc():
    assert parse_time("2024-01-01 02:00:00 +02:00") == day_of_2024(1)


def test_max_timestamp_ignores_nulls():
    assert max_timestamp(None, day_of_2024(2), day_of_2024(1)) == day_of_2024(2)
    assert max_timestamp(None, None) is None


@pytest.mark.parametrize(
    "start, end, inside",
    [
        (day_of_2024(2), day_of_2024(3), [2]),
        (day_of_2024(2), None, [2, 3]),
        (None, day_of_2024(2), [1]),
        (None, None, [0]),
    ],
)
def test_period_includes_start_and_excludes_end(start, end, inside):
    df = create_df(
        "id int, `sent at` timestamp_ntz",
        (0, None),
        (1, day_of_2024(1)),
        (2, day_of_2024(2)),
        (3, day_of_2024(3)),
    )
    assert (
        values(df.filter(Period("sent at", start, end).condition(df)), "id") == inside
    )


def test_period_on_timestamp_ltz_column_uses_utc(spark, any_scale):
    df = spark.sql("SELECT TIMESTAMP_LTZ '2024-01-02 00:00:00Z' AS moment")
    assert (
        df.filter(
            Period("moment", day_of_2024(2), day_of_2024(2.01)).condition(df)
        ).count()
        == 1
    )


def test_timestamp_arithmetic_ignores_daylight_saving(spark, any_scale):
    gap_timestamp = time_literal(DST_GAP_TIMESTAMP)
    midnight = time_literal(datetime(2024, 3, 10))
    result = (
        spark.range(1)
        .select(
            truncate_to_hour(gap_timestamp), micros_between(gap_timestamp, midnight)
        )
        .first()
    )
    assert tuple(result) == (datetime(2024, 3, 10, 2), -9_000_000_000)
