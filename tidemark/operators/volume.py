"""Model the expected daily row count of each feed and flag volume anomalies."""

from collections import Counter
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import compress
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import to_ntz
from tidemark.runtime.folders import materialize
from tidemark.runtime.frames import collect_bounded, create_small_frame

LOAD_DATE = "load_date"

# Per-weekday row count at which a feed's own seasonality has the same weight as the global seasonality.
SEASONALITY_PRIOR_ROWS = 400

# Days more than this many standard deviations from the fit are outages or spikes, and are excluded from training.
OUTLIER_DEVIATIONS = 4

# Converts the median absolute deviation (MAD) to a standard deviation for normally distributed data.
MAD_SCALE_FACTOR = 1.4826

# With this many days or fewer, a trend cannot be separated from weekly seasonality.
MIN_TREND_DAYS = 14

FITTING_PASSES = 4


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range."""

    first: date
    last: date

    def dates(self) -> list[date]:
        return [
            self.first + timedelta(days)
            for days in range((self.last - self.first).days + 1)
        ]

    def includes(self, column: str) -> Column:
        return F.col(column).between(self.first, self.last)


class VolumeBaseline(NamedTuple):
    """The expected row count across all feeds for each forecast date, and the non-outlier training dates."""

    expected: np.ndarray
    ordinary: list[date]


def flag_volume_anomalies(
    df: DataFrame,
    feed_col: str,
    timestamp_col: str,
    training: DateRange,
    scoring: DateRange,
) -> DataFrame:
    """Return ``actual_rows``, ``expected_rows`` and ``is_unusual`` per scoring date for each feed with training data.

    A feed's expected count is the global baseline scaled by its share of rows on non-outlier training days for that
    weekday. The share is shrunk towards the feed's overall share, so low-volume feeds follow the global seasonality
    and high-volume feeds keep their own. Deviations of more than four Poisson standard deviations are flagged.
    """
    dated_df = df.select(
        feed_col, to_ntz(df, timestamp_col).cast("date").alias(LOAD_DATE)
    )
    is_in_scope = F.col(feed_col).isNotNull() & (
        training.includes(LOAD_DATE) | scoring.includes(LOAD_DATE)
    )
    daily_df = materialize(
        dated_df.filter(is_in_scope).groupBy(feed_col, LOAD_DATE).count(),
        "daily-volume",
    )
    totals = Counter(
        dict(
            collect_bounded(
                daily_df.filter(training.includes(LOAD_DATE))
                .groupBy(LOAD_DATE)
                .sum("count")
            )
        )
    )
    baseline = fit_volume_baseline(
        training.dates(), [totals[day] for day in training.dates()], scoring.dates()
    )
    weekday_totals = [
        sum(totals[day] for day in baseline.ordinary if day.weekday() == weekday)
        for weekday in range(7)
    ]
    calendar_df = create_small_frame(
        df.sparkSession,
        [
            (day, float(total), weekday_totals[day.weekday()])
            for day, total in zip(scoring.dates(), baseline.expected)
        ],
        f"{LOAD_DATE} date, _common double, _weekday_total bigint",
    )
    feed_dates_df = (
        _summarize_feeds(daily_df, feed_col, training, baseline.ordinary, scoring)
        .withColumn(
            LOAD_DATE, F.explode(F.sequence(F.lit(scoring.first), F.lit(scoring.last)))
        )
        .join(F.broadcast(calendar_df), LOAD_DATE)
    )
    share = F.col("_ordinary_rows") / max(sum(weekday_totals), 1)
    observed_count = F.get("_by_weekday", F.weekday(LOAD_DATE))
    baseline_count = share * F.col("_weekday_total")
    seasonality = (observed_count + SEASONALITY_PRIOR_ROWS) / (
        baseline_count + SEASONALITY_PRIOR_ROWS
    )
    return feed_dates_df.select(
        feed_col,
        LOAD_DATE,
        F.coalesce(F.try_element_at("_actual", LOAD_DATE), F.lit(0)).alias(
            "actual_rows"
        ),
        (F.col("_common") * share * seasonality).alias("expected_rows"),
    ).withColumn(
        "is_unusual",
        F.expr("abs(actual_rows - expected_rows) > 4 * sqrt(expected_rows + 1)"),
    )


def fit_volume_baseline(
    dates: list[date], totals: list[int], forecast_dates: list[date]
) -> VolumeBaseline:
    """Fit a linear trend with multiplicative weekday seasonality to the daily totals, excluding outliers."""
    counts = np.array(totals, dtype=float)
    offsets, forecast_offsets = (
        np.array([(day - dates[0]).days for day in period])
        for period in (dates, forecast_dates)
    )
    weekdays = offsets % 7
    # Initialize with medians: one spike could skew a mean enough to make every date on that weekday an outlier.
    fitted = np.array([np.median(counts[weekdays == weekday]) for weekday in weekdays])
    slope = 0.0
    intercept = counts[_is_inlier(counts, fitted)].mean()
    for _ in range(FITTING_PASSES):
        inliers = _is_inlier(counts, fitted)
        trend = np.maximum(intercept + slope * offsets, 0)
        factors = (np.bincount(weekdays, counts * inliers, 7) + 1) / (
            np.bincount(weekdays, trend * inliers, 7) + 1
        )
        if inliers.sum() > MIN_TREND_DAYS:
            scale = factors[weekdays][inliers]
            slope, intercept = np.polyfit(
                offsets[inliers], counts[inliers] / scale, 1, w=np.sqrt(scale)
            )
        fitted = np.maximum(intercept + slope * offsets, 0) * factors[weekdays]
    expected = (
        np.maximum(intercept + slope * forecast_offsets, 0)
        * factors[forecast_offsets % 7]
    )
    return VolumeBaseline(expected, list(compress(dates, inliers)))


def _is_inlier(counts: np.ndarray, fitted: np.ndarray) -> np.ndarray:
    """Return a mask of non-outlier days. The MAD widens the threshold for counts overdispersed relative to Poisson."""
    deviations = np.abs(counts - fitted) / np.sqrt(fitted + 1)
    return deviations <= OUTLIER_DEVIATIONS * max(
        1.0, MAD_SCALE_FACTOR * np.median(deviations)
    )


def _summarize_feeds(
    daily_df: DataFrame,
    feed_col: str,
    training: DateRange,
    inlier_dates: list[date],
    scoring: DateRange,
) -> DataFrame:
    """For each feed with training data, count rows on inlier dates (total and by weekday) and on each scoring date."""
    date_literals = ", ".join(f"DATE '{day}'" for day in inlier_dates)
    counts_df = daily_df.withColumn(
        "_ordinary", F.expr(f"if({LOAD_DATE} IN ({date_literals}), count, 0)")
    )
    weekday_sums = [
        F.expr(f"sum(if(weekday({LOAD_DATE}) = {weekday}, _ordinary, 0))")
        for weekday in range(7)
    ]
    scoring_entry = F.when(scoring.includes(LOAD_DATE), F.struct(LOAD_DATE, "count"))
    summary_df = counts_df.groupBy(feed_col).agg(
        F.bool_or(training.includes(LOAD_DATE)).alias("_is_trained"),
        F.sum("_ordinary").alias("_ordinary_rows"),
        F.array(*weekday_sums).alias("_by_weekday"),
        F.map_from_entries(F.collect_list(scoring_entry)).alias("_actual"),
    )
    return summary_df.filter("_is_trained")
