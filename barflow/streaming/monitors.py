"""Continuously maintained views of the feed: hourly bars, latest bars, reject counts, minute feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import settings
from barflow.functions.clock import as_event_time, floor_minutes
from barflow.operators.bars import bars_at_interval
from barflow.operators.facts import calendar_rows
from barflow.operators.feed import QUOTE_COLUMNS, session_gate
from barflow.operators.messages import classify_messages, valid_bars
from barflow.sinks.tables import KeyedTable

_VERSION = "_batch"


def _versioned(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.withColumn(_VERSION, F.lit(batch_id).cast("bigint"))


def versioned_table(path: str, keys, values) -> KeyedTable:
    """A keyed table whose rows are replaced by later batches."""
    return KeyedTable(path, list(keys), list(values), [_VERSION])


# hourly bars -----------------------------------------------------------------

def valid_records(stream: DataFrame) -> DataFrame:
    return valid_bars(classify_messages(stream))


def minute_table(path: str) -> KeyedTable:
    """One record per symbol and minute: the last in feed order, whichever batch it came in."""
    return KeyedTable(path, ["symbol", "date"], list(settings.BAR_FIELDS), list(settings.FEED_ORDER),
                      partition_by=["day"])


HOURLY_VALUES = ("open", "high", "low", "close", "volume", "bars")


def hourly_refresher(minutes: KeyedTable, hourly: KeyedTable):
    """A batch writer: store the batch's minutes, then recompute only the hours they touch.

    What was seen before is in the minute table alone, so the stream keeps no
    state.  The table is partitioned by day, and only the days of the batch
    are read again.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        records = batch.withColumn("day", F.to_date("date")).checkpoint()
        minutes.write_batch(records, batch_id)
        touched = records.select("symbol", floor_minutes(F.col("date"), 60).alias("bucket_start"), "day").distinct()
        current = minutes.read(batch.sparkSession, within=touched.select("day").distinct())
        current = current.join(touched.drop("day"), (current.symbol == touched.symbol) &
                               (floor_minutes(current.date, 60) == touched.bucket_start), "left_semi")
        hourly.write_batch(_versioned(bars_at_interval(current, 60), batch_id), batch_id)

    return refresh


# latest bar ------------------------------------------------------------------

def latest_bar_updates(stream: DataFrame) -> DataFrame:
    """Per symbol, the greatest (date, feed order) record; the aggregate's state is keyed by symbol."""
    best = F.max(F.struct(F.col("date"), *[F.col(c) for c in settings.FEED_ORDER],
                          *[F.col(c) for c in settings.BAR_FIELDS]))
    return valid_bars(classify_messages(stream)).groupBy("symbol").agg(best.alias("_best"))


def latest_rows(batch: DataFrame, batch_id: int) -> DataFrame:
    return _versioned(batch.select("symbol", F.col("_best.date").alias("date"),
                                   *[F.col(f"_best.{c}").alias(c) for c in settings.BAR_FIELDS]), batch_id)


LATEST_VALUES = ("date",) + settings.BAR_FIELDS


# reject counts ---------------------------------------------------------------

def reject_count_updates(stream: DataFrame) -> DataFrame:
    classified = classify_messages(stream).where(F.col("reason").isNotNull())
    return classified.groupBy("reason").agg(F.count(F.lit(1)).alias("records"), F.max("kafka_ts").alias("last_ts"))


def reject_rows(batch: DataFrame, batch_id: int) -> DataFrame:
    return _versioned(batch, batch_id)


REJECT_VALUES = ("records", "last_ts")


# minute feed -----------------------------------------------------------------

def minute_feed_stream(runs: DataFrame, quotes: DataFrame) -> DataFrame:
    """Scheduler runs as they arrive, each run once, joined to the bars of its target minute.

    Run ids seen before are held in the deduplication state, so a copy of a
    run arriving in a later batch emits nothing.  The static quotes are
    joined on the target minute; when they carry a ``day`` partition column
    the join also matches it, so a micro-batch reads only its days.
    """
    gated = session_gate(runs).where("passes")
    cond = F.col("target") == F.col("date")
    if "day" in quotes.columns:
        gated = gated.withColumn("_target_day", F.to_date("target"))
        cond = cond & (F.col("_target_day") == F.col("day"))
    return gated.join(quotes, cond).select("run_id", "tick", *QUOTE_COLUMNS)


# watermarked dates -----------------------------------------------------------

def watermarked_dates(stream: DataFrame, delay: str = "1 day") -> DataFrame:
    """Calendar rows deduplicated with a watermark on the bar time.

    State for a datetime is dropped once the watermark passes it, and bar
    times older than the watermark are dropped as too late.
    """
    valid = valid_bars(classify_messages(stream))
    rows = calendar_rows(valid).withColumn("_event", as_event_time(F.col("datetime")))
    return rows.withWatermark("_event", delay).dropDuplicates(["datetime", "_event"]).drop("_event")
