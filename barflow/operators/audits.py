"""Feed health: delivery latency, late arrivals, resends and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import settings
from barflow.functions.clock import wall_to_instant
from barflow.functions.codec import utf8_text
from barflow.functions.text import norm_symbol


def latency_seconds(date: Column, tz: str = settings.EXCHANGE_TZ) -> Column:
    """Seconds from a bar's start on the exchange clock to its record's broker time."""
    return (F.unix_micros("kafka_ts") - F.unix_micros(wall_to_instant(date, tz))) / 1e6


def feed_latency(valid: DataFrame, tz: str = settings.EXCHANGE_TZ) -> DataFrame:
    """Seconds from each bar's start, as a UTC instant, to its record's broker time."""
    bar_utc = wall_to_instant(F.col("date"), tz)
    return valid.select("kafka_partition", "kafka_offset", "date", "symbol", bar_utc.alias("bar_utc"),
                        latency_seconds(F.col("date"), tz).alias("latency_s"), "kafka_ts")


def late_records(latency: DataFrame, threshold_s: float = settings.LATE_THRESHOLD_S) -> DataFrame:
    """Records later than the threshold; ``first_seen`` marks the first valid record of its bar key.

    The first record per key is found by an aggregate, which combines copies
    before the shuffle, and joined back to the late records only; a key
    with very many copies is split by adaptive skew-join handling rather
    than landing whole in one window.
    """
    order = F.struct(*[F.col(c) for c in settings.FEED_ORDER])
    firsts = latency.groupBy("date", "symbol").agg(F.min(order).alias("_first"))
    late = latency.where(F.col("latency_s") > threshold_s).withColumn("_order", order)
    return late.join(firsts, ["date", "symbol"]).select(
        "kafka_partition", "kafka_offset", "date", "symbol", "latency_s",
        (F.col("_order") == F.col("_first")).alias("first_seen"))


def landed_by_day(records: DataFrame, rejects: DataFrame, current: DataFrame, stock: DataFrame,
                  exchange: DataFrame) -> DataFrame:
    """What became of the records that landed on each UTC day.

    A record is rejected, current (its values are in the keyed facts) or
    superseded by another one.  ``current`` is the keyed fact table with its
    feed order; facts without a company, or with one but no exchange, are counted.
    """
    companies = stock.select(F.col("symbol").alias("_symbol"), F.col("exchange").alias("_code"))
    venues = exchange.select(F.col("exchange").alias("_venue"))
    facts = (current.select("kafka_ts", norm_symbol(F.col("symbol")).alias("symbol"))
             .join(companies, F.col("symbol") == F.col("_symbol"), "left")
             .join(venues, F.col("_code") == F.col("_venue"), "left"))

    def marked(rows, **flags):
        names = ("landed", "rejected", "current", "no_company", "no_exchange")
        return rows.select(F.to_date("kafka_ts").alias("day"),
                           *[flags.get(n, F.lit(False)).cast("bigint").alias(n) for n in names])

    yes = F.lit(True)
    known = F.col("_symbol").isNotNull()
    rows = marked(records, landed=yes).union(marked(rejects, rejected=yes)).union(
        marked(facts, current=yes, no_company=~known, no_exchange=known & F.col("_venue").isNull()))
    sums = rows.groupBy("day").agg(*[F.sum(c).alias(c) for c in rows.columns[1:]])
    return sums.select("day", "landed", "rejected", (F.col("landed") - F.col("rejected") - F.col("current"))
                       .alias("superseded"), "current", "no_company", "no_exchange")


def resend_audit(records: DataFrame) -> DataFrame:
    """Payloads sent more than once byte for byte."""
    sent = records.where(F.col("value").isNotNull() & (F.length("value") > 0))
    groups = sent.groupBy("value").agg(F.count(F.lit(1)).alias("copies"), F.min("kafka_ts").alias("first_ts"),
                                       F.max("kafka_ts").alias("last_ts"),
                                       F.count_distinct("kafka_partition").alias("partitions"))
    return groups.where(F.col("copies") >= 2).select(utf8_text(F.col("value")).alias("raw"), "copies", "first_ts",
                                                     "last_ts", "partitions")


def correction_audit(valid: DataFrame) -> DataFrame:
    """Bar keys whose valid records disagree, with the first and the final close in feed order."""
    values = F.struct(*[F.col(f) for f in settings.BAR_FIELDS])
    order = F.struct(*[F.col(c) for c in settings.FEED_ORDER])
    return (valid.groupBy("date", "symbol")
            .agg(F.count_distinct(values).alias("versions"), F.count(F.lit(1)).alias("records"),
                 F.min_by("close", order).alias("first_close"), F.max_by("close", order).alias("final_close"))
            .where(F.col("versions") >= 2))
