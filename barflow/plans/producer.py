"""Jobs of the producer side: vendor frames, scheduler ticks and the publishing of the delayed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import settings
from barflow.functions.clock import wall_clock
from barflow.functions.codec import encode_bar
from barflow.operators import analytics, bars, feed, vendor
from barflow.session import new_run_folder
from barflow.sinks.tables import publish_messages
from barflow.sources import tables


def bars_unpivot(spark, data_dir):
    return vendor.unpivot_frames(tables.vendor_frames(spark, data_dir))


def exchange_wall_clock(spark, data_dir, tz: str = settings.EXCHANGE_TZ):
    return vendor.bar_wall_clock(tables.vendor_frames(spark, data_dir).select("bar_start"), tz)


def quote_history_scan(spark, data_dir, list_name: str = "watchlist", start_date: str | None = None,
                       end_date: str | None = None):
    return vendor.quote_history(tables.vendor_frames(spark, data_dir), tables.symbol_lists(spark, data_dir),
                                list_name, start_date, end_date)


def universe_quotes(spark, data_dir):
    return quote_history_scan(spark, data_dir, "universe")


def bars_at_interval(spark, data_dir, minutes: int = 60):
    return bars.bars_at_interval(quote_history_scan(spark, data_dir), minutes)


def total_return_index(spark, data_dir):
    """Watchlist closes made comparable across splits and dividends."""
    return analytics.total_return_index(vendor.daily_closes_and_actions(
        tables.vendor_frames(spark, data_dir), tables.symbol_lists(spark, data_dir)))


def return_correlation(spark, data_dir):
    """How closely the minute returns of each pair of watchlist symbols move together."""
    return analytics.return_correlation(analytics.minute_returns(quote_history_scan(spark, data_dir).where("close > 0")))


def frame_revisions(spark, data_dir):
    return vendor.frame_revisions(vendor.unpivot_frames(tables.vendor_frames(spark, data_dir)))


def corporate_action_events(spark, data_dir):
    return vendor.corporate_actions(tables.vendor_frames(spark, data_dir))


def tick_session_gate(spark, data_dir, open_hm=settings.SESSION_OPEN, close_hm=settings.SESSION_CLOSE,
                      lag: int = settings.PUBLISH_LAG_MINUTES):
    return feed.session_gate(tables.schedule_ticks(spark, data_dir), open_hm, close_hm, lag)


def minute_slice(spark, data_dir, target=None):
    """Bars of one exchange minute; by default the latest minute the frames hold.

    The latest day is found from the frames' bar times alone, and only that
    day's bars are unpivoted.  Should it have no bar of the list, the search goes on before it.
    """
    if target is not None:
        day = str(target)[:10]
        return feed.minute_slice(quote_history_scan(spark, data_dir, start_date=day, end_date=day), target)
    times = tables.vendor_frames(spark, data_dir).select(wall_clock(F.col("bar_start")).alias("wall"), "bar_start")
    last = times.agg(F.max(F.to_date("wall"))).first()[0]
    while last is not None:
        quotes = quote_history_scan(spark, data_dir, start_date=str(last), end_date=str(last))
        latest = quotes.agg(F.max("date")).first()[0]
        if latest is not None:
            return feed.minute_slice(quotes, latest)
        # The zone's offset is less than a day, so the bound on the instant leaves out no earlier day.
        last = (times.where(F.col("bar_start") < F.to_timestamp(F.date_add(F.lit(str(last)), 1)))
                .where(F.to_date("wall") < F.lit(str(last)).cast("date")).agg(F.max(F.to_date("wall"))).first()[0])
    return quote_history_scan(spark, data_dir).limit(0)


def delayed_minute_feed(spark, data_dir):
    return feed.delayed_feed(tick_session_gate(spark, data_dir), universe_quotes(spark, data_dir))


def empty_tick_slices(spark, data_dir):
    return feed.empty_slices(tick_session_gate(spark, data_dir), universe_quotes(spark, data_dir))


def retried_ticks(spark, data_dir):
    return feed.retried_minutes(tables.schedule_ticks(spark, data_dir))


def tick_gaps(spark, data_dir):
    return feed.tick_outages(tables.schedule_ticks(spark, data_dir))


def as_of_bar_lookup(spark, data_dir):
    return feed.as_of_bars(tick_session_gate(spark, data_dir), quote_history_scan(spark, data_dir))


def minute_replay_backfill(spark, data_dir):
    return feed.replay_feed(universe_quotes(spark, data_dir))


def encode_feed(published: DataFrame) -> DataFrame:
    """Messages for delayed-feed rows, with ``seq`` increasing in (tick, run_id, symbol).

    Rows are range-sorted on that key and numbered with
    ``monotonically_increasing_id``, which grows with the partition index and
    the position inside a partition, so ``seq`` follows the sort without a
    single-task numbering.
    """
    encoded = published.select(
        "tick", "run_id", "symbol",
        encode_bar(F.col("date"), F.col("symbol"), F.col("close"), F.col("high"), F.col("low"), F.col("open"),
                   F.col("volume")).alias("value"))
    return (encoded.orderBy("tick", "run_id", "symbol")
            .select("run_id", "symbol", "value", F.monotonically_increasing_id().alias("seq")))


def encode_messages(spark, data_dir):
    return encode_feed(delayed_minute_feed(spark, data_dir))


def publish_minute_feed(spark: SparkSession, data_dir: str, target: str, runs: DataFrame | None = None,
                        format: str = "parquet", options: dict | None = None) -> bool:
    """The publishing job: gate the runs, slice their lagged minutes from the universe's vendor bars,
    encode every bar as JSON and append the messages to the topic table in one write.

    The frame layout is checked before anything is read; a wrong layout
    fails the job.  Returns False, writing nothing, when no run has bars.
    """
    frames = tables.vendor_frames(spark, data_dir)
    vendor.frame_codes(frames)
    runs = runs if runs is not None else tables.schedule_ticks(spark, data_dir)
    quotes = vendor.quote_history(frames, tables.symbol_lists(spark, data_dir), "universe")
    messages = encode_feed(feed.delayed_feed(feed.session_gate(runs), quotes))
    return publish_messages(messages, target, format, options)


def minute_feed_publish(spark, data_dir):
    """Publish the delayed feed of all scheduler runs to a fresh message table and read it back."""
    target = f"{new_run_folder(spark, 'minute-feed')}/messages"
    if not publish_minute_feed(spark, data_dir, target):
        return spark.createDataFrame([], "run_id BIGINT, symbol STRING, value BINARY, seq BIGINT")
    return spark.read.parquet(target)
