"""Derived trip features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.functions.columns import col
from tripforge.functions.dates import is_weekend, micros_between, week_of_month, whole_second_micros


def trip_duration_hours(df: DataFrame, pickup: str, dropoff: str, name: str = "duration_hours") -> DataFrame:
    """Dropoff minus pickup in hours, keeping fractions of a second."""
    return df.withColumn(name, micros_between(col(pickup), col(dropoff)) / F.lit(3_600_000_000.0))


def trip_duration_minutes(df: DataFrame, pickup: str, dropoff: str, name: str = "trip_duration") -> DataFrame:
    """Dropoff minus pickup in minutes, both first truncated to whole seconds."""
    seconds = (whole_second_micros(col(dropoff)) - whole_second_micros(col(pickup))) / F.lit(1_000_000)
    return df.withColumn(name, (seconds / F.lit(60.0)).cast("double"))


def weekend_flag(df: DataFrame, ts: str, name: str = "is_weekend", as_int: bool = False) -> DataFrame:
    flag = is_weekend(col(ts))
    return df.withColumn(name, flag.cast("int") if as_int else flag)


def average_speed(df: DataFrame, distance: str = "trip_distance", hours: str = "duration_hours",
                  name: str = "avg_speed_mph") -> DataFrame:
    """Distance over hours; -1 where the distance marks a failed meter, null for a
    zero duration."""
    d = col(distance)
    return df.withColumn(name, F.when(d == -1, F.lit(-1.0)).otherwise(F.try_divide(d, col(hours))))


def week_of_month_column(df: DataFrame, ts: str, name: str = "week_number") -> DataFrame:
    return df.withColumn(name, week_of_month(col(ts)))
