"""Forecast hourly bookings from a trend with multiplicative weekday and hour-of-day seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    hypot,
    lit,
    median,
    pmod,
    sqrt,
    try_divide,
    when,
)

from clinicflow.functions import times
from clinicflow.functions.numbers import floor_div, coalesce_zero
from clinicflow.operators import calendar
from clinicflow.plans.bookings.trends import bookings_per_hour

# Time scale of the zero-slope prior, which stops the trend from fitting the weekly cycle.
_TREND_PRIOR_HOURS = times.WEEK_HOURS
# An hour whose residual is this many typical deviations gets half weight in the next fit.
_HALF_WEIGHT_DEVIATIONS = 4
_REFIT_ITERATIONS = 2


def forecast_demand(
    messages: DataFrame, cut_off: datetime, horizon_hours: int = 336
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` bookings from ``cut_off``, a timezone-aware whole hour.

    The model is fitted only on messages before the cut-off. They are aggregated to hourly counts
    first, so the cost of fitting is independent of message volume.
    """
    if cut_off.tzinfo is None or cut_off.timestamp() % times.HOUR_SECONDS:
        raise ValueError("cut_off must be a whole UTC hour with a time zone")
    first_hour = int(cut_off.timestamp()) // times.HOUR_SECONDS
    forecast_periods = calendar.generate_periods(
        messages.sparkSession, "hour", first_hour, horizon_hours
    )
    counts = bookings_per_hour(messages).filter(
        col("hour") < first_hour + horizon_hours
    )
    series = calendar.fill_gaps(
        counts.join(forecast_periods, "hour", "full"), "hour"
    ).fillna(0)

    is_history = col("hour") < first_hour
    observed = when(is_history, col("bookings"))
    fitted = _fit_forecast(
        series.withColumns({"seen": observed, "trust": when(is_history, 1.0)})
    )
    for _ in range(_REFIT_ITERATIONS):
        fitted = _fit_forecast(_apply_cauchy_weights(fitted))
    return fitted.filter(~is_history).select(
        times.hour_start(col("hour")).alias("hour_start"),
        col("bookings").alias("actual"),
        "forecast",
    )


def _apply_cauchy_weights(fitted: DataFrame) -> DataFrame:
    """Downweight outliers with Cauchy weights, since spikes and outages are not expected to recur."""
    residual = F.abs(col("seen") - col("forecast")) / sqrt(col("forecast") + 1)
    scale = hypot(median("error").over(calendar.full_series_window()), lit(1.0))
    scaled_residual = col("error") / (_HALF_WEIGHT_DEVIATIONS * scale)
    return fitted.withColumn("error", residual).withColumn(
        "trust", 1 / (1 + scaled_residual**2)
    )


def _fit_forecast(series: DataFrame) -> DataFrame:
    """Compute ``forecast`` for all hours from the observed counts (``seen``), weighted by ``trust``."""
    full_window = calendar.full_series_window()
    hour = col("hour")
    season = col("season")
    sample_weight = col("trust")
    weighted_count = sample_weight * col("seen")

    def ratio_of_sums(
        numerator: Column, denominator: Column, window: WindowSpec = full_window
    ) -> Column:
        return try_divide(
            F.sum(numerator).over(window), F.sum(denominator).over(window)
        )

    def seasonal_factor(group: Column) -> Column:
        group_mean = ratio_of_sums(
            weighted_count, sample_weight, Window.partitionBy(group)
        )
        return coalesce(
            try_divide(group_mean, ratio_of_sums(weighted_count, sample_weight)),
            lit(1.0),
        )

    weekday = pmod(floor_div(hour, 24), lit(7))
    hour_of_day = pmod(hour, lit(24))
    seasonal = series.withColumn(
        "season", seasonal_factor(weekday) * seasonal_factor(hour_of_day)
    )

    # Least squares on seen / season, weighted by season because busy hours estimate the level best.
    weight = sample_weight * season
    time = col("time")
    centred = seasonal.withColumn("time", hour - ratio_of_sums(weight * hour, weight))
    slope = ratio_of_sums(
        weighted_count * time, weight * (time * time + _TREND_PRIOR_HOURS**2)
    )
    trend = coalesce_zero(ratio_of_sums(weighted_count, weight) + slope * time)
    return centred.withColumn("forecast", season * greatest(trend, lit(0.0)))
