"""Forecast airport demand one hour ahead so that the bus can be dispatched in advance.

The baseline is each terminal's mean count for the hour of day. A linear model learns two
corrections: how much to smooth a noisy hourly mean, and how much recent deviations from it persist.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from kerbline.city import NEW_YORK, City
from kerbline.learning.holdout import HOLDOUT, with_holdout
from kerbline.learning.least_squares import moments, solve, weighted_sum
from kerbline.plans.airport.hourly import hour_of_day
from kerbline.plans.airport.timetable import hourly_series, is_busiest_terminal
from kerbline.sources.tables import read_events
from kerbline.storage.scratch import checkpoint_to_parquet

LAG_HOURS = (1, 2, 3)
SHRINKAGE = 0.3
# Additive smoothing for count ratios, so a few events in a quiet hour don't give an extreme ratio.
SMOOTHING_EVENTS = 3


def forecast_demand(
    events: DataFrame,
    holdout: timedelta = HOLDOUT,
    city: City = NEW_YORK,
    outlier_factor: float | None = None,
) -> DataFrame:
    """Return each terminal's actual count and one-hour-ahead forecast for the holdout hours.

    If `outlier_factor` is set, the model's input counts are clipped to that multiple of the
    terminal's 99th percentile plus `SMOOTHING_EVENTS`, so one spike can't dominate the fit.
    """
    return _build_forecasts(events, holdout, city, outlier_factor).select(
        "terminal",
        "window_end_ms",
        col("ride_count").alias("actual_count"),
        "predicted_count",
    )


def forecast_busiest(
    events: DataFrame,
    holdout: timedelta = HOLDOUT,
    city: City = NEW_YORK,
    outlier_factor: float | None = None,
) -> DataFrame:
    """Return the actual and predicted busiest terminal for each holdout hour with events.

    Predicts the terminal most often busiest at that hour of day, unless another terminal's
    forecast exceeds its own by more than the Poisson noise expected of such a count.
    """
    forecast = col("predicted_count")
    rank_key = struct("wins", "terminal")
    is_most_often_busiest = rank_key == F.max(rank_key).over(
        Window.partitionBy("window_end_ms")
    )
    noise_margin = when(is_most_often_busiest, sqrt(forecast + 1)).otherwise(0)
    return (
        _build_forecasts(events, holdout, city, outlier_factor)
        .withColumn("score", forecast + noise_margin)
        .groupBy("window_end_ms")
        .agg(
            F.max(when(col("won"), col("terminal"))).alias("actual_terminal"),
            F.max(struct("score", "terminal"))["terminal"].alias("predicted_terminal"),
        )
        .where(col("actual_terminal").isNotNull())
    )


def _build_forecasts(
    events: DataFrame, holdout: timedelta, city: City, outlier_factor: float | None
) -> DataFrame:
    """Fit the model and return the holdout hours with `predicted_count` and `wins`.

    `wins` counts how often the terminal was busiest at that hour of day in the training data.
    """
    count = col("tamed_count")
    baseline = col("usual")
    is_train = ~col("held_out")
    terminal_window = Window.partitionBy("terminal")
    series_window = terminal_window.orderBy("window_end_ms")
    hour_window = Window.partitionBy("terminal", "hour_of_day")

    p99_count = percentile(when(is_train, col("ride_count")), 0.99).over(
        terminal_window
    )
    clipped_count = col("ride_count")
    if outlier_factor is not None:
        clipped_count = least(
            clipped_count, outlier_factor * p99_count + SMOOTHING_EVENTS
        )
    # Use a leave-one-out mean so that training rows see the same noise as forecast rows.
    train_flag = is_train.cast("int")
    train_count = when(is_train, count).otherwise(0)
    leave_one_out_mean = try_divide(
        F.sum(train_count).over(hour_window) - train_count,
        F.sum(train_flag).over(hour_window) - train_flag,
    )
    log_ratio = log((count + SMOOTHING_EVENTS) / (baseline + SMOOTHING_EVENTS))

    def lag_baseline(offset: int) -> Column:
        return coalesce(F.lag(baseline, offset).over(series_window), baseline)

    features = {
        "to_neighbours": (lag_baseline(1) + lag_baseline(23)) / 2 - baseline,
        "to_overall": avg(when(is_train, count)).over(terminal_window) - baseline,
        **{
            f"carry_{lag}": baseline * F.lag(log_ratio, lag).over(series_window)
            for lag in LAG_HOURS
        },
    }
    series = hourly_series(events, city).select(
        "*", hour_of_day(city), is_busiest_terminal().alias("won")
    )
    examples = checkpoint_to_parquet(
        with_holdout(series, col("window_end_ms"), holdout)
        .withColumn("tamed_count", clipped_count)
        .withColumn("usual", coalesce(leave_one_out_mean, lit(0.0)))
        .withColumn("wins", count_if(is_train & col("won")).over(hour_window))
        .withColumns(features)
        .fillna(0.0, list(features))
    )
    feature_cols = [col(name) for name in features]
    weights = solve(
        moments(examples.where(is_train), feature_cols, count - baseline),
        shrinkage=SHRINKAGE,
    )
    prediction = greatest(baseline + weighted_sum(feature_cols, weights), lit(0.0))
    return examples.where("held_out").withColumn("predicted_count", prediction)


def terminal_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each terminal's event count one hour ahead, for the feed's last three days."""
    return forecast_demand(read_events(spark, tables))


def busiest_terminal_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast the busiest terminal one hour ahead, for the feed's last three days."""
    return forecast_busiest(read_events(spark, tables))
