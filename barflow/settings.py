"""Defaults of the feed.  Every transform takes these as parameters."""

# Exchange clock of the Warsaw market; bars carry its wall-clock time.
EXCHANGE_TZ = "Europe/Warsaw"

# Suffix that turns a ticker into a feed symbol.
SYMBOL_SUFFIX = ".WA"

# The producer publishes the bar that started this many minutes before its tick.
PUBLISH_LAG_MINUTES = 16

# Session window of the scheduler tick, inclusive, as (hour, minute).
SESSION_OPEN = (9, 15)
SESSION_CLOSE = (17, 15)

# Class attribute of the company table on a listing page.
LISTING_TABLE_CLASS = "table table-text table-text-left custom-border"

# The five bar measures, in message order, and the two corporate-action
# fields that vendor frames carry besides them.
BAR_FIELDS = ("close", "high", "low", "open", "volume")
ACTION_FIELDS = ("dividends", "stock_splits")
FRAME_FIELDS = BAR_FIELDS + ACTION_FIELDS

# Order of records on the topic: broker time, then partition, then offset.
FEED_ORDER = ("kafka_ts", "kafka_partition", "kafka_offset")

# Late-arrival threshold: the deliberate lag plus five minutes, in seconds.
LATE_THRESHOLD_S = (PUBLISH_LAG_MINUTES + 5) * 60


def minute_of_day(hm):
    """Minutes since midnight of an (hour, minute) pair."""
    return hm[0] * 60 + hm[1]


def published_window(open_hm=SESSION_OPEN, close_hm=SESSION_CLOSE, lag=PUBLISH_LAG_MINUTES):
    """Bar minutes (since midnight) that gated ticks publish: 08:59 to 16:59 by default."""
    return minute_of_day(open_hm) - lag, minute_of_day(close_hm) - lag
