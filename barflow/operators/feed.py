"""The delayed minute feed: session gate, lagged target minute, and what each tick publishes.

The producer wakes every minute; when its clock reading (the tick, on the
exchange wall clock) lies in the session window it publishes the bars of the
minute that started ``lag`` minutes earlier.  Ticks here are data, so any
range of them can be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import settings
from barflow.functions.clock import (add_minutes, at_minute_of_day, in_session, lagged_minute, utc_reading,
                                     wall_clock)

QUOTE_COLUMNS = ("date", "symbol") + settings.BAR_FIELDS


def gate_ticks(ticks: DataFrame, tick: str = "tick", open_hm=settings.SESSION_OPEN,
               close_hm=settings.SESSION_CLOSE, lag: int = settings.PUBLISH_LAG_MINUTES) -> DataFrame:
    """Add ``passes`` and ``target`` (the lagged minute, null unless the tick passes)."""
    t = F.col(tick)
    passes = in_session(t, open_hm, close_hm)
    return ticks.withColumn("passes", passes).withColumn("target", F.when(passes, lagged_minute(t, lag)))


def session_gate(runs: DataFrame, open_hm=settings.SESSION_OPEN, close_hm=settings.SESSION_CLOSE,
                 lag: int = settings.PUBLISH_LAG_MINUTES, tz: str = settings.EXCHANGE_TZ,
                 keep=("dag_id",)) -> DataFrame:
    """One row per scheduler run that started: its tick, whether it passes, and its target.

    Copies of a run in the export count once; a retry is its own run.
    """
    started = runs.where(F.col("started_at").isNotNull()).dropDuplicates(["run_id"])
    ticked = started.select("run_id", *keep, wall_clock(F.col("started_at"), tz).alias("tick"))
    return gate_ticks(ticked, "tick", open_hm, close_hm, lag)


def delayed_feed(gated: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each passing run, the bars whose time equals its target minute, once per run."""
    runs = gated.where("passes").select("run_id", "tick", "target")
    return (runs.join(quotes.select(*QUOTE_COLUMNS), F.col("target") == F.col("date"))
            .select("run_id", "tick", *QUOTE_COLUMNS))


def empty_slices(gated: DataFrame, quotes: DataFrame) -> DataFrame:
    """Passing runs whose target minute has no bar, so they publish nothing."""
    runs = gated.where("passes").select("run_id", "tick", "target")
    minutes = quotes.select(F.col("date").alias("target")).distinct()
    return runs.join(minutes, "target", "left_anti").select("run_id", "tick", "target")


def minute_slice(bars: DataFrame, target) -> DataFrame:
    """Bars whose time equals ``target`` exactly; not an as-of lookup.

    ``target`` is a wall-clock reading, as text or a naive datetime; it is
    passed as text so that no time zone is applied to it.
    """
    text = target.isoformat(sep=" ") if hasattr(target, "isoformat") else str(target)
    return bars.where(F.col("date") == F.lit(text).cast("timestamp_ntz"))


def retried_minutes(runs: DataFrame) -> DataFrame:
    """Scheduled minutes that ran more than once, with how many runs passed and how many targets they had."""
    return (session_gate(runs, keep=("dag_id", "logical_ts")).groupBy("dag_id", "logical_ts")
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if("passes").alias("passing"),
                 F.count_distinct("target").alias("targets"))
            .where(F.col("runs") >= 2))


def tick_outages(runs: DataFrame, run_type: str = "scheduled") -> DataFrame:
    """Runs of scheduled minutes without a run, per job, within each UTC day.

    Consecutive distinct scheduled minutes more than one minute apart on the
    same UTC day bound an outage.  Windows are per (job, day), so no task
    holds more than a day of minutes.
    """
    minutes = (runs.where(F.col("run_type") == run_type).select("dag_id", "logical_ts").distinct()
               .withColumn("_day", F.to_date(utc_reading(F.col("logical_ts")))))
    w = Window.partitionBy("dag_id", "_day").orderBy("logical_ts")
    paired = minutes.withColumn("_prev", F.lag("logical_ts").over(w))
    gap = F.timestamp_diff("SECOND", F.col("_prev"), F.col("logical_ts"))
    return (paired.where(gap > 60)
            .select("dag_id",
                    F.timestamp_add("MINUTE", F.lit(1), F.col("_prev")).alias("gap_start"),
                    F.timestamp_add("MINUTE", F.lit(-1), F.col("logical_ts")).alias("gap_end"),
                    (F.timestamp_diff("MINUTE", F.col("_prev"), F.col("logical_ts")) - 1).cast("int")
                    .alias("minutes")))


def as_of_bars(gated: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each passing run and symbol, the latest bar at or before the target on the target's day.

    The bars of a symbol's day, at most one per minute, are gathered into one
    array; runs meet those arrays by day and take their bar from each.
    """
    runs = gated.where("passes").select("run_id", "target", F.to_date("target").alias("_day"))
    days = (quotes.groupBy("symbol", F.to_date("date").alias("_day"))
            .agg(F.collect_list(F.struct(F.col("date").alias("bar_date"), "close")).alias("_bars")))
    latest = F.array_max(F.filter("_bars", lambda bar: bar["bar_date"] <= F.col("target")))
    found = runs.join(days, "_day").withColumn("_last", latest).where("_last IS NOT NULL")
    return found.select(
        "run_id", "symbol", "target", F.col("_last.bar_date").alias("bar_date"),
        F.col("_last.close").alias("close"),
        F.timestamp_diff("MINUTE", F.col("_last.bar_date"), F.col("target")).cast("int").alias("age_minutes"))


def replay_ticks(bars: DataFrame) -> DataFrame:
    """Stand-in clock ticks: every minute at second 0 from the first to the last calendar day of the bars.

    Days are generated first and minutes per day after, so the minutes are
    generated in parallel rather than by one task.
    """
    span = bars.agg(F.min(F.to_date("date")).alias("_first"), F.max(F.to_date("date")).alias("_last"))
    days = span.select(F.explode(F.sequence("_first", "_last")).alias("_day")).repartition("_day")
    return days.select(F.explode(F.sequence(F.lit(0), F.lit(1439))).alias("_m"), "_day") \
        .select(at_minute_of_day(F.col("_day"), 0).alias("_midnight"), "_m") \
        .select(add_minutes(F.col("_midnight"), F.col("_m")).alias("tick"))


def replay_feed(bars: DataFrame, open_hm=settings.SESSION_OPEN, close_hm=settings.SESSION_CLOSE,
                lag: int = settings.PUBLISH_LAG_MINUTES) -> DataFrame:
    """The bars that replayed ticks publish, each with the tick that publishes it."""
    gated = gate_ticks(replay_ticks(bars), "tick", open_hm, close_hm, lag).where("passes")
    return (gated.join(bars.select(*QUOTE_COLUMNS), F.col("target") == F.col("date"))
            .select("tick", *QUOTE_COLUMNS))
