"""Streams that watch the feed's delivery: symbols that fall silent, and runs whose bars arrive late or never."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow import settings
from barflow.functions.clock import in_session, wall_clock
from barflow.functions.text import norm_symbol
from barflow.operators.audits import latency_seconds
from barflow.operators.feed import gate_ticks
from barflow.operators.messages import classify_messages, valid_bars
from barflow.sinks.tables import BatchAppendTable

MICROS_PER_MINUTE = 60_000_000

# silent symbols ----------------------------------------------------------------


def life_signs(records: DataFrame, threshold_s: float = settings.LATE_THRESHOLD_S) -> DataFrame:
    """The broker time of every record, with its symbol if it is a valid bar that came in time, else null."""
    alive = F.col("reason").isNull() & (latency_seconds(F.col("date")) <= threshold_s)
    return classify_messages(records).select(F.when(alive, norm_symbol(F.col("symbol"))).alias("symbol"),
                                             F.unix_micros("kafka_ts").alias("at"))


@dataclass
class SilenceWatch:
    """Raises one alert for each silence of a symbol that outlasts ``limit`` minutes and ends its limit in the session.

    After each batch the state holds every symbol's last sign of life and
    whether its alert is out; the row without a symbol keeps the stream's clock
    up to date.  A batch reads the state of the one before it and overwrites its own
    on a retry, so restarts raise nothing twice.
    """

    root: str
    limit: int = 30

    @property
    def alerts(self) -> BatchAppendTable:
        return BatchAppendTable(f"{self.root}/alerts")

    @property
    def _state(self) -> BatchAppendTable:
        return BatchAppendTable(f"{self.root}/last-seen")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        length = self.limit * MICROS_PER_MINUTE
        # Within a span as long as the limit no silence can outlast it, so only its ends matter.
        rows = (batch.groupBy("symbol", F.floor(F.col("at") / length).alias("_span"))
                .agg(F.min("at").alias("first"), F.max("at").alias("last"))
                .select("symbol", "first", "last", F.lit(False).alias("raised")))
        if batch_id > 0:
            rows = rows.union(self._state.read_batch(batch.sparkSession, batch_id - 1))
        rows = rows.checkpoint()
        clock = rows.agg(F.max("last")).first()[0]
        if clock is None:
            clock = 0
        order = Window.partitionBy("symbol").orderBy("first", "last")
        seen = F.max(F.struct("last", "raised")).over(order.rowsBetween(Window.unboundedPreceding, 0))
        walked = rows.select("symbol", seen.alias("seen"), F.lead("first").over(order).alias("next"))
        silent = F.coalesce("next", F.lit(clock)) - F.col("seen.last") > length
        alert_at = F.timestamp_micros(F.col("seen.last") + length)
        self.alerts.write_batch(
            walked.where(silent & ~F.col("seen.raised") & F.col("symbol").isNotNull())
            .select("symbol", F.timestamp_micros("seen.last").alias("last_seen"), alert_at.alias("alert_at"))
            .where(in_session(wall_clock(F.col("alert_at")))), batch_id)
        self._state.write_batch(
            walked.where("next IS NULL").select("symbol", F.col("seen.last").alias("first"), F.col("seen.last").alias("last"),
                                                (silent | F.col("seen.raised")).alias("raised")), batch_id)


# deliveries --------------------------------------------------------------------

def run_windows(runs: DataFrame) -> DataFrame:
    """The scheduler runs that publish a minute, with the minute in which each started; copies are kept."""
    started = runs.where(F.col("started_at").isNotNull()).select(
        "run_id", F.date_trunc("minute", "started_at").alias("opens"), wall_clock(F.col("started_at")).alias("tick"))
    return gate_ticks(started).where("passes").select("run_id", "opens", "target")


def run_arrivals(runs: DataFrame, records: DataFrame, hours: int = 24, runs_delay: str = "30 days",
                 records_delay: str = "1 day") -> DataFrame:
    """Each record that carries a run's target minute and reaches the topic within ``hours`` of the run's start.

    Both inputs are streams.  A record is kept until no run that started before
    it can still come, and a run until its window is over, each after its
    stream's delay.  Backfills and manual runs are exported by their scheduled
    minute and start up to weeks after it, hence the long delay of the runs.
    """
    opened = (run_windows(runs).withWatermark("opens", runs_delay).dropDuplicates(["run_id", "opens"]))
    bars = (valid_bars(classify_messages(records)).select("date", F.col("kafka_ts").alias("arrived"))
            .withWatermark("arrived", records_delay))
    within = ((F.col("target") == F.col("date")) & (F.col("arrived") >= F.col("opens"))
              & (F.col("arrived") < F.col("opens") + F.expr(f"INTERVAL {int(hours)} HOURS")))
    return opened.join(bars, within).select("run_id", "opens", "arrived")


def _deliveries(on_time: Column, late: Column, first: Column) -> list[Column]:
    return [F.sum(on_time).alias("on_time"), F.sum(late).alias("late"), F.min(first).alias("first_arrival")]


def arrival_counter(table: BatchAppendTable, minutes: int = 5):
    """A batch writer: count each run's records of the batch that came within ``minutes`` of its start, and later ones."""
    def write(batch: DataFrame, batch_id: int) -> None:
        soon = F.col("arrived") < F.col("opens") + F.expr(f"INTERVAL {int(minutes)} MINUTES")
        table.write_batch(batch.groupBy("run_id").agg(
            *_deliveries(soon.cast("bigint"), (~soon).cast("bigint"), F.col("arrived"))), batch_id)

    return write


def delivery_report(spark: SparkSession, windows: DataFrame, counted: BatchAppendTable) -> DataFrame:
    """One row per run, with what arrived for it over all batches; runs without a record count 0."""
    sums = counted.read(spark).groupBy("run_id").agg(*_deliveries(F.col("on_time"), F.col("late"), F.col("first_arrival")))
    return (windows.select("run_id", "target").distinct().join(sums, "run_id", "left")
            .select("run_id", "target", F.coalesce("on_time", F.lit(0)).alias("on_time"),
                    F.coalesce("late", F.lit(0)).alias("late"), "first_arrival"))
