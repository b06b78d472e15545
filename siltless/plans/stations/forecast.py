"""One-hour-ahead forecasts of available bikes per station."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    greatest,
    hour,
    lag,
    lit,
    sqrt,
    struct,
    weekday,
    when,
)

from siltless.functions.times import hour_start, time_literal
from siltless.runtime.scratch import checkpoint

log = logging.getLogger(__name__)

# Pseudo-count of zero-change hours, which shrinks small-sample averages toward zero.
SMOOTHING = 0.5
REGULARIZATION = 1e-3


@dataclass(frozen=True)
class Backtest:
    """Holdout predictions, with the RMSE of the model and of the previous-hour baseline."""

    predictions: DataFrame
    model_rmse: float | None
    persistence_rmse: float | None


def hourly_steps(history: DataFrame) -> DataFrame:
    """Pair each station's last bike count per hour with the previous hour's, where both exist.

    Readings are aggregated by hour first, so each window partition has at most one row per hour.
    """
    last_reading = F.max(struct("last_reported", "dt", "num_bikes_available"))
    hourly = history.groupBy(
        hour_start("last_reported").alias("hour_start"), "station_id"
    ).agg(last_reading["num_bikes_available"].alias("actual_bikes"))
    station_window = Window.partitionBy("station_id").orderBy("hour_start")
    return (
        hourly.withColumn("previous_bikes", lag("actual_bikes").over(station_window))
        .withColumn("pause", col("hour_start") - lag("hour_start").over(station_window))
        .where(col("pause") == expr("INTERVAL 1 HOUR"))
        .select("station_id", "hour_start", "previous_bikes", "actual_bikes")
    )


def _build_features() -> Column:
    """Build two smoothed features: mean hourly change, and mean bikes minus ``previous_bikes``.

    Means are computed over training rows by station, hour of day and weekday/weekend. Each row is
    excluded from its own means (leave-one-out), as target leakage would make the model overfit.
    """
    seasonal_window = Window.partitionBy(
        "station_id", weekday("hour_start") < 5, hour("hour_start")
    )

    def sum_leave_one_out(value: Column) -> Column:
        training_value = when(col("is_training"), value).otherwise(0)
        return F.sum(training_value).over(seasonal_window) - training_value

    num_hours = sum_leave_one_out(lit(1))
    change_sum = sum_leave_one_out(col("change"))
    deviation_sum = sum_leave_one_out(col("actual_bikes")) - num_hours * col(
        "previous_bikes"
    )
    return array(
        change_sum / (num_hours + SMOOTHING), deviation_sum / (num_hours + SMOOTHING)
    )


def _rmse(prediction_col: str) -> Column:
    return sqrt(avg(F.pow(col(prediction_col).cast("double") - col("actual_bikes"), 2)))


def backtest(history: DataFrame, cutoff: datetime) -> Backtest:
    """Fit a linear model of the hourly change on the hours before ``cutoff`` and predict the rest.

    Falls back to predicting no change if the training set is empty.
    """
    steps = hourly_steps(history)
    dataset = checkpoint(
        steps.withColumn(
            "is_training", col("hour_start") < hour_start(time_literal(cutoff))
        )
        .withColumn(
            "change", col("actual_bikes").cast("double") - col("previous_bikes")
        )
        .withColumn("features", _build_features())
    ).withColumn("features", array_to_vector(col("features")))
    training = dataset.where("is_training")
    holdout = dataset.where("NOT is_training")
    if training.isEmpty():
        holdout = holdout.withColumn("prediction", lit(0.0))
    else:
        model = LinearRegression(labelCol="change", regParam=REGULARIZATION).fit(
            training
        )
        holdout = model.transform(holdout)
    predicted_bikes = greatest(col("previous_bikes") + col("prediction"), lit(0.0))
    predictions = holdout.select(
        *steps.columns, predicted_bikes.alias("predicted_bikes")
    )
    metrics = predictions.agg(_rmse("predicted_bikes"), _rmse("previous_bikes")).first()
    log.info("Forecast RMSE %s, against %s for repeating the previous hour", *metrics)
    return Backtest(predictions, *metrics)
