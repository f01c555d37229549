"""Predict which busy cells will be popular in the next window."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    sqrt,
    timestamp_millis,
    unix_millis,
    when,
)

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import HOUR_MS, MINUTE_MS
from kerbline.learning.holdout import HOLDOUT, with_holdout
from kerbline.learning.least_squares import weighted_sum
from kerbline.operators.rides import locate_city_events
from kerbline.operators.windows import (
    SLIDING_QUARTER_HOUR,
    WindowConfig,
    with_window_end,
)
from kerbline.plans.popularity.places import CELL_SERIES_KEY, POPULARITY_THRESHOLD
from kerbline.sources.tables import read_events


def forecast_popularity(
    events: DataFrame,
    min_count: int = 5,
    threshold: int = POPULARITY_THRESHOLD,
    windows: WindowConfig = SLIDING_QUARTER_HOUR,
    holdout: timedelta = HOLDOUT,
    city: City = NEW_YORK,
) -> DataFrame:
    """Predict the `probability` that each cell's next window is popular.

    Only holdout windows with at least `min_count` events are scored. Windows overlap, so part of
    the next count is already known. If that part reaches the threshold, the probability is 1.
    Otherwise a logistic regression estimates it from the number of events still needed and the
    cell's recent event rate.
    """
    examples = _build_examples(events, threshold, windows, city).where(
        col("ride_count") >= min_count
    )
    examples = with_holdout(examples, col("window_end_ms"), holdout)

    shortfall = greatest(threshold - col("carried"), lit(0))
    window_rate = col("ride_count") * (windows.slide_ms / windows.size_ms)
    past_hour_rate = col("past_hour") * (windows.slide_ms / HOUR_MS)
    features = [
        sqrt(value)
        for value in (
            shortfall,
            window_rate,
            past_hour_rate,
            col("newest"),
            col("last_minute"),
        )
    ]
    probability = _fit_probability(
        examples.where(~col("held_out") & (shortfall > 0)), features
    )
    return examples.where("held_out").select(
        *CELL_SERIES_KEY,
        "window_end_ms",
        "ride_count",
        "next_popular",
        when(shortfall == 0, 1.0).otherwise(probability).alias("probability"),
    )


def _build_examples(
    events: DataFrame, threshold: int, windows: WindowConfig, city: City
) -> DataFrame:
    """Return each window's count, its features as of window end, and the `next_popular` label."""
    event_ms = unix_millis("event_time")
    count = col("ride_count")
    pane = windows.pane_of("event_time")
    in_last_minute = event_ms >= pane + (windows.pane_ms - MINUTE_MS)
    panes = (
        locate_city_events(events, city)
        .groupBy(*CELL_SERIES_KEY, pane.alias("pane_ms"))
        .agg(
            F.count("*").alias("ride_count"),
            count_if(in_last_minute).alias("last_minute"),
        )
        .repartition(*CELL_SERIES_KEY)
    )

    def sum_recent(lookback_ms: int, value: Column) -> Column:
        is_recent = col("window_end_ms") - col("pane_ms") <= lookback_ms
        return F.sum(when(is_recent, value).otherwise(0))

    series_window = Window.partitionBy(*CELL_SERIES_KEY).orderBy("window_end_ms")
    next_count = F.sum(count).over(
        series_window.rangeBetween(windows.slide_ms, windows.slide_ms)
    )
    return (
        with_window_end(panes, windows, timestamp_millis("pane_ms"))
        .groupBy(*CELL_SERIES_KEY, "window_end_ms")
        .agg(
            F.sum(count).alias("ride_count"),
            sum_recent(windows.size_ms - windows.slide_ms, count).alias("carried"),
            sum_recent(windows.slide_ms, count).alias("newest"),
            sum_recent(windows.pane_ms, col("last_minute")).alias("last_minute"),
        )
        .withColumn(
            "past_hour",
            F.sum("newest").over(series_window.rangeBetween(1 - HOUR_MS, 0)),
        )
        .withColumn("next_popular", coalesce(next_count, lit(0)) >= threshold)
    )


def _fit_probability(train_df: DataFrame, features: list[Column]) -> Column:
    """Fit a logistic regression for `next_popular` and return its probability expression.

    Returns a constant if the training data has fewer than two classes.
    """
    num_rows, num_positive = train_df.agg(
        F.count("*"), count_if("next_popular")
    ).first()
    if num_positive in (0, num_rows):
        return lit(num_positive / num_rows if num_rows else 0.0)
    examples = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("next_popular").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.5 / num_rows, tol=1e-4).fit(examples)
    return 1 / (
        1 + exp(-weighted_sum(features, model.coefficients.tolist()) - model.intercept)
    )


def popular_place_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each busy cell's popularity five minutes ahead, for the last three days."""
    return forecast_popularity(read_events(spark, tables))
