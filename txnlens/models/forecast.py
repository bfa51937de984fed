"""Hourly throughput forecast, for the dashboard and for sizing the scorer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from txnlens.functions.times import HOUR, micros, window_index
from txnlens.sources import tables
from txnlens.workspace import materialize


def forecast_last_hours(history: DataFrame, hours: int = 168) -> DataFrame:
    """Backtest the last ``hours`` of arrivals using only earlier data, returning forecast and actual counts.

    The model is the mean count for the hour of day, multiplied by a day-of-week factor.
    It has 31 parameters, whereas a mean per hour of the week would have 168 noisy ones.
    """
    arrivals = history.select(
        "txn_id", window_index("received_at", HOUR).alias("hour")
    ).distinct()
    counts = materialize(
        arrivals.groupBy("hour").agg(count("*").alias("actual_count")), "hourly-counts"
    )
    first_hour, last_hour = counts.agg(
        zeroifnull(F.min("hour")), zeroifnull(F.max("hour"))
    ).first()
    cutoff = last_hour + 1 - hours
    calendar = history.sparkSession.range(
        first_hour, last_hour + 1 if cutoff > first_hour else first_hour
    ).toDF("hour")

    hour = col("hour")
    is_train = col("hour") < cutoff
    by_hour = Window.partitionBy(pmod(hour, lit(24)))
    by_weekday = Window.partitionBy(pmod(floor(hour / 24), lit(7)))
    train_count = when(is_train, col("actual_count"))
    overall_mean = counts.select(
        try_divide(F.sum(train_count), lit(cutoff - first_hour))
    ).scalar()
    factor = try_divide(
        F.sum(train_count).over(by_weekday),
        F.sum(when(is_train, col("usual"))).over(by_weekday),
    )
    return (
        calendar.join(counts, "hour", "left")
        .fillna(0)
        .withColumn("usual", coalesce(avg(train_count).over(by_hour), overall_mean))
        .withColumn("forecast_count", col("usual") * coalesce(factor, lit(1.0)))
        .filter(~is_train)
        .select(
            timestamp_micros(hour * micros(HOUR)).alias("hour_start"),
            "actual_count",
            "forecast_count",
        )
    )


def throughput_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly throughput for the archive's last week."""
    return forecast_last_hours(tables.history(spark, data_dir))
