"""Open-high-low-close-volume roll-ups of minute bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.clock import floor_minutes

OHLCV = ("open", "high", "low", "close", "volume")


def ohlcv_aggregates(ts: str = "date") -> list[Column]:
    """Aggregates of a bucket of bars.

    ``open`` is the open of the earliest bar whose open is not null and
    ``close`` the close of the latest bar whose close is not null; ``high``,
    ``low`` and ``volume`` ignore nulls.  All are null when their inputs are.
    """
    t = F.col(ts)
    return [
        F.min(F.when(F.col("open").isNotNull(), F.struct(t.alias("t"), F.col("open").alias("v"))))
        .getField("v").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(F.when(F.col("close").isNotNull(), F.struct(t.alias("t"), F.col("close").alias("v"))))
        .getField("v").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    ]


def daily_bars(facts: DataFrame) -> DataFrame:
    """One bar per symbol and calendar day of the bar time."""
    return (facts.groupBy("symbol", F.to_date("date").alias("day"))
            .agg(*ohlcv_aggregates(), F.min("date").alias("first_bar"), F.max("date").alias("last_bar")))


def bars_at_interval(bars: DataFrame, minutes: int = 60) -> DataFrame:
    """Bars rolled up to buckets of ``minutes``, aligned to midnight of the wall clock."""
    if minutes <= 0 or 1440 % minutes:
        raise ValueError("interval must be a positive divisor of 1440 minutes")
    return (bars.groupBy("symbol", floor_minutes(F.col("date"), minutes).alias("bucket_start"))
            .agg(*ohlcv_aggregates()))
