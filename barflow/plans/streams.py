"""Streaming jobs over the landed feed and scheduler tables, run to completion and read back.

Each job reads its table as a file stream from the earliest record, writes
under a fresh folder below the shared checkpoint folder with one checkpoint
per sink, and returns the table it maintains.  On a cluster the same
functions take a Kafka ``StreamSource`` and a continuous trigger.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.audits import landed_by_day
from barflow.operators.dimensions import star_join
from barflow.operators.messages import classify_messages, valid_bars
from barflow.plans.producer import publish_minute_feed, universe_quotes
from barflow.session import new_run_folder
from barflow.sinks.tables import BatchAppendTable
from barflow.sources.tables import (SCHEDULE_TICK_SCHEMA, StreamSource, company_profiles, exchange_venues, feed_records,
                                    feed_stream_source, landed_table_stream, published_topic_source)
from barflow.streaming import monitors, watch
from barflow.streaming.load import (WarehouseLayout, WarehouseLoad, date_keyed_table, deduplicated_dates,
                                    keyed_date_batch)
from barflow.streaming.sinks import Store, Trigger, await_all, start_batches, start_file_append, start_keyed

RECORD_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_ts", "topic", "value")


def run_warehouse_load(spark: SparkSession, source: StreamSource, root: str, append_store: bool = True,
                       keyed_store: bool = True, trigger: Trigger | None = None,
                       database: str | None = None, store: Store | None = None) -> WarehouseLoad:
    """The loading job: decode, quarantine and load the feed into both stores.

    The tables are registered in ``database``, by default one of the load's
    own that is named after a checksum of ``root``.
    """
    database = database or f"dw_stock_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"
    load = WarehouseLoad(source, WarehouseLayout(root, database), append_store, keyed_store,
                         trigger or Trigger(), store or Store())
    load.run(spark)
    return load


def warehouse_stream_load(spark, data_dir):
    load = run_warehouse_load(spark, feed_stream_source(data_dir), new_run_folder(spark, "warehouse"))
    return load.keyed_facts(spark)


def feed_to_warehouse(spark, data_dir):
    """The whole path of the feed: publish the vendor's bars, load the topic, fill the dimensions, join the star."""
    root = new_run_folder(spark, "feed-to-warehouse")
    topic = f"{root}/topic"
    if not publish_minute_feed(spark, data_dir, topic):
        spark.createDataFrame([], "seq BIGINT, value BINARY").write.parquet(topic)
    load = run_warehouse_load(spark, published_topic_source(topic), root)
    load.load_dimensions(spark, company_profiles(spark, data_dir), exchange_venues(spark, data_dir))
    return star_join(load.keyed_facts(spark), *load.dimensions(spark))


def external_store_load(spark, data_dir, format: str = "orc", options: dict | None = None,
                        table_option: str = "dbtable"):
    """Facts and calendar rows appended to the store that ``format`` and ``options`` name, and joined from there.

    ``table_option`` is the connector's option for the table's name; file formats need none.
    """
    root = new_run_folder(spark, "external-store")
    load = run_warehouse_load(spark, feed_stream_source(data_dir), root, keyed_store=False,
                              store=Store(format, options or {}, table_option))
    dates = load.date_table(spark).withColumnRenamed("date", "trade_date")
    return (load.fact_table(spark).join(dates, F.col("date") == F.col("datetime")).drop("datetime"))


def daily_load_report(spark, data_dir):
    """Account for every landed record, day by day; a warehouse whose tables do not add up is an error."""
    load = run_warehouse_load(spark, feed_stream_source(data_dir), new_run_folder(spark, "load-report"))
    load.load_dimensions(spark, company_profiles(spark, data_dir), exchange_venues(spark, data_dir))
    current = load.layout.fact_keyed().read(spark, with_order=True)
    report = landed_by_day(feed_records(spark, data_dir, ["kafka_ts"]), load.quarantine(spark), current,
                           *load.dimensions(spark)).checkpoint()
    valid, facts = report.agg(F.sum(F.col("superseded") + F.col("current")), F.sum("current")).first()
    appended = load.fact_table(spark)
    written = (appended.count(), appended.select("date", "symbol").distinct().count())
    if (valid or 0, facts or 0) != written:
        raise ValueError(f"{valid} valid records and {facts} facts landed, but the append table holds {written}")
    return report


def message_stream_scan(spark, data_dir):
    """Every record of the topic from the earliest offset, landed with its metadata and read back."""
    root = new_run_folder(spark, "topic-scan")
    records = feed_stream_source(data_dir).read(spark).select(*RECORD_COLUMNS)
    await_all([start_file_append(records, f"{root}/records", f"{root}/checkpoint", Trigger(), "topic_scan")])
    return spark.read.parquet(f"{root}/records")


def stream_date_dedup(spark, data_dir):
    """Calendar rows appended once per bar time, with deduplication state in the checkpoint."""
    root = new_run_folder(spark, "date-dedup")
    valid = valid_bars(classify_messages(feed_stream_source(data_dir).read(spark)))
    await_all([start_file_append(deduplicated_dates(valid), f"{root}/date_dim", f"{root}/checkpoint", Trigger(),
                                 "date_dedup")])
    return spark.read.parquet(f"{root}/date_dim")


def date_dim_upsert(spark, data_dir):
    """Calendar rows of each micro-batch written to a table keyed by datetime."""
    root = new_run_folder(spark, "date-upsert")
    table = date_keyed_table(f"{root}/date_dim")
    classified = classify_messages(feed_stream_source(data_dir).read(spark))
    await_all([start_keyed(classified, table, f"{root}/checkpoint", Trigger(), "date_upsert", keyed_date_batch)])
    return table.read(spark)


def _run_keyed_monitor(spark, updates: DataFrame, table, prepare, name: str, root: str) -> None:
    await_all([start_keyed(updates, table, f"{root}/checkpoint", Trigger(), name, prepare, output_mode="update")])


def stream_hourly_bars(spark, data_dir):
    root = new_run_folder(spark, "hourly-bars")
    table = monitors.versioned_table(f"{root}/hourly", ["symbol", "bucket_start"], monitors.HOURLY_VALUES)
    minutes = monitors.minute_table(f"{root}/minutes")
    records = monitors.valid_records(feed_stream_source(data_dir).read(spark))
    await_all([start_batches(records, f"{root}/checkpoint", Trigger(), "hourly_bars",
                             monitors.hourly_refresher(minutes, table))])
    return table.read(spark)


def stream_latest_bar(spark, data_dir):
    root = new_run_folder(spark, "latest-bar")
    table = monitors.versioned_table(f"{root}/latest", ["symbol"], monitors.LATEST_VALUES)
    updates = monitors.latest_bar_updates(feed_stream_source(data_dir).read(spark))
    _run_keyed_monitor(spark, updates, table, monitors.latest_rows, "latest_bar", root)
    return table.read(spark)


def stream_reject_counts(spark, data_dir):
    root = new_run_folder(spark, "reject-counts")
    table = monitors.versioned_table(f"{root}/rejects", ["reason"], monitors.REJECT_VALUES)
    updates = monitors.reject_count_updates(feed_stream_source(data_dir).read(spark))
    _run_keyed_monitor(spark, updates, table, monitors.reject_rows, "reject_counts", root)
    return table.read(spark)


def stream_minute_feed(spark, data_dir):
    """Scheduler runs streamed in, each passing run emitting the universe's bars of its target minute.

    The universe's final vendor bars are written once as a static table
    partitioned by day, which the stream joins on the target minute.
    """
    root = new_run_folder(spark, "minute-feed-stream")
    universe_quotes(spark, data_dir).withColumn("day", F.to_date("date")) \
        .write.partitionBy("day").parquet(f"{root}/quotes")
    quotes = spark.read.parquet(f"{root}/quotes")
    runs = landed_table_stream(data_dir, "schedule_ticks", SCHEDULE_TICK_SCHEMA).read(spark)
    out = monitors.minute_feed_stream(runs, quotes)
    await_all([start_file_append(out, f"{root}/published", f"{root}/checkpoint", Trigger(), "minute_feed")])
    return spark.read.parquet(f"{root}/published")


def watermarked_date_dedup(spark, data_dir, delay: str = "1 day"):
    root = new_run_folder(spark, "date-watermark")
    rows = monitors.watermarked_dates(feed_stream_source(data_dir).read(spark), delay)
    await_all([start_file_append(rows, f"{root}/date_dim", f"{root}/checkpoint", Trigger(), "date_watermark")])
    return spark.read.parquet(f"{root}/date_dim")


def watch_silence(spark: SparkSession, source: StreamSource, root: str, limit: int = 30,
                  trigger: Trigger | None = None) -> watch.SilenceWatch:
    """Alert when a symbol sends no bar in time for ``limit`` minutes of the session."""
    silence = watch.SilenceWatch(root, limit)
    await_all([start_batches(watch.life_signs(source.read(spark)), f"{root}/checkpoint", trigger or Trigger(), "silence",
                             silence.write_batch)])
    return silence


def silent_symbol_alerts(spark, data_dir, limit: int = 30):
    """Every silence of a symbol that the feed's alerting would have reported while the topic streamed in."""
    return watch_silence(spark, feed_stream_source(data_dir), new_run_folder(spark, "silence"), limit).alerts.read(spark)


def watch_deliveries(spark: SparkSession, runs: StreamSource, records: StreamSource, root: str,
                     trigger: Trigger | None = None) -> DataFrame:
    """Join scheduler runs and messages as both stream in, and report what arrived for each run."""
    counted, trigger = BatchAppendTable(f"{root}/arrivals"), trigger or Trigger()
    arrivals = watch.run_arrivals(runs.read(spark), records.read(spark))
    await_all([
        start_file_append(watch.run_windows(runs.read(spark)), f"{root}/runs", f"{root}/checkpoints/runs", trigger, "run_windows"),
        start_batches(arrivals, f"{root}/checkpoints/arrivals", trigger, "run_arrivals", watch.arrival_counter(counted))])
    return watch.delivery_report(spark, spark.read.parquet(f"{root}/runs"), counted)


def tick_delivery_join(spark, data_dir):
    """Whether the bars of each scheduler run's target minute reached the topic, in time or late."""
    return watch_deliveries(spark, landed_table_stream(data_dir, "schedule_ticks", SCHEDULE_TICK_SCHEMA),
                            feed_stream_source(data_dir), new_run_folder(spark, "deliveries"))
