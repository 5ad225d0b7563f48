"""Jobs over the feed topic: decoding, quarantine, the fact and date tables, and analytics on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import settings
from barflow.functions.text import norm_symbol
from barflow.operators import analytics, approx, audits, bars, changes, dimensions, facts, messages
from barflow.operators.vendor import list_members, quote_history
from barflow.session import new_run_folder
from barflow.sinks.tables import BatchAppendTable, KeyedTable, fact_keyed_table
from barflow.sources import tables


def _records(spark, data_dir):
    return tables.feed_records(spark, data_dir)


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.valid_feed(_records(spark, data_dir))


def keyed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.upsert_facts(valid_records(spark, data_dir))


def decode_messages(spark, data_dir):
    return messages.decode_messages(_records(spark, data_dir))


def message_rejects(spark, data_dir):
    """Rejected records with their reason, written to a quarantine table and read back."""
    rejects = messages.rejected_records(messages.classify_messages(_records(spark, data_dir)))
    quarantine = BatchAppendTable(f"{new_run_folder(spark, 'quarantine')}/quarantine")
    quarantine.write_batch(rejects, 0)
    return quarantine.read(spark)


def fact_append(spark, data_dir):
    """Every valid bar appended to the fact table, duplicates kept; read back from the table."""
    table = BatchAppendTable(f"{new_run_folder(spark, 'fact-append')}/stock_data_fact")
    table.write_batch(facts.fact_rows(valid_records(spark, data_dir)), 0)
    return table.read(spark)


def fact_upsert(spark, data_dir):
    """The keyed fact table: valid bars written to a change log keyed by (date, symbol), read as latest rows."""
    table = fact_keyed_table(f"{new_run_folder(spark, 'fact-upsert')}/stock_data_fact")
    valid = valid_records(spark, data_dir).withColumn("day", F.to_date("date"))
    table.write_batch(valid, 0)
    return table.read(spark)


def quarantine_recovery(spark, data_dir):
    """Mend rejected records whose only fault is their form and merge them into the keyed facts.

    Each takes its original place in feed order, so none replaces a newer
    value; ``current`` tells which ones count now.  The rest stay quarantined.
    """
    root = new_run_folder(spark, "recovery")
    rejected = F.col("reason").isNotNull()
    classified = (messages.classify_messages(_records(spark, data_dir))
                  .withColumn("value", F.when(rejected, F.col("value"))).checkpoint())
    rejects = messages.rejected_records(classified)
    recovered = messages.recovered_records(rejects).checkpoint()
    table = fact_keyed_table(f"{root}/stock_data_fact")
    for number, rows in enumerate((messages.valid_bars(classified), recovered)):
        table.write_batch(rows.withColumn("day", F.to_date("date")), number)
    place = ["kafka_partition", "kafka_offset"]
    BatchAppendTable(f"{root}/quarantine").write_batch(rejects.join(recovered, place, "left_anti"), 0)
    winners = table.read(spark, with_order=True).select(*place, F.lit(True).alias("_wins"))
    return recovered.join(winners, place, "left").select(
        *recovered.columns, F.coalesce("_wins", F.lit(False)).alias("current"))


def keyed_fact_compaction(spark, data_dir):
    """Fold each week's changes of the keyed facts into a snapshot and report what every compaction replaced.

    Batches are numbered by the weeks since the year 1, which began on a Monday.
    """
    first = F.lit("0001-01-01").cast("date")
    week = F.floor(F.datediff(F.to_date("kafka_ts"), first) / 7).cast("int")
    valid = valid_records(spark, data_dir).withColumn("day", F.to_date("date")).withColumn("batch_id", week).checkpoint()
    table = fact_keyed_table(f"{new_run_folder(spark, 'compaction')}/stock_data_fact")
    table.write_batches(valid)
    replaced = spark.createDataFrame(list(table.compact_each(spark).items()), "batch_id INT, files_replaced BIGINT")
    if replaced.isEmpty():
        return valid.limit(0).select(F.to_date("kafka_ts").alias("week_start"), *[F.lit(0).cast("bigint").alias(c) for c in (
            "keys", "rows_replaced", "rows_added", "snapshot_rows", "files_replaced")])
    return replaced.join(table.batch_report(spark), "batch_id").select(
        F.date_add(first, F.col("batch_id") * 7).alias("week_start"),
        (F.col("rows_replaced") + F.col("rows_added")).alias("keys"), "rows_replaced", "rows_added",
        F.col("total_rows").alias("snapshot_rows"), "files_replaced")


def diff_keyed_facts(spark: SparkSession, old: KeyedTable, new: KeyedTable) -> DataFrame:
    """The facts that differ between two copies of the keyed table.

    Both are read once for their checksums; after that only the days that
    differ are read, and of those only the hours that do are compared.
    """
    hours = changes.differing_hours(old.read(spark), new.read(spark)).checkpoint()
    days = sorted(r["day"] for r in hours.select("day").distinct().collect())

    def touched(table):
        rows = table.read(spark, where=F.col("day").isin(days))
        return rows.join(hours, (F.to_date("date") == hours["day"]) & (F.hour("date") == hours["hour"]), "left_semi")

    return changes.fact_changes(touched(old), touched(new))


def warehouse_diff(spark, data_dir, days: int = 7):
    """What changed in the keyed facts over the feed's last ``days``: a copy without them against the current one."""
    root = new_run_folder(spark, "diff")
    valid = valid_records(spark, data_dir).withColumn("day", F.to_date("date")).checkpoint()
    last = _records(spark, data_dir).agg(F.max(F.unix_micros("kafka_ts"))).first()[0] or 0
    before = F.unix_micros("kafka_ts") < last - days * 86_400_000_000
    old, new = fact_keyed_table(f"{root}/old"), fact_keyed_table(f"{root}/new")
    old.write_batch(valid.where(before), 0)
    new.write_batch(valid, 0)
    return diff_keyed_facts(spark, old, new)


def fact_version_history(spark, data_dir):
    """Every version of each bar the feed published, so that a backtest sees what was known at the time."""
    return facts.fact_versions(valid_records(spark, data_dir))


def date_dim_build(spark, data_dir):
    return facts.date_dim(valid_records(spark, data_dir))


def daily_bars(spark, data_dir):
    return bars.daily_bars(keyed_facts(spark, data_dir))


def vwap_daily(spark, data_dir):
    return analytics.vwap_daily(keyed_facts(spark, data_dir))


def minute_returns(spark, data_dir):
    return analytics.minute_returns(keyed_facts(spark, data_dir))


def rolling_volatility(spark, data_dir):
    return analytics.rolling_volatility(keyed_facts(spark, data_dir))


def moving_average_close(spark, data_dir):
    return analytics.moving_average_close(keyed_facts(spark, data_dir))


def overnight_gaps(spark, data_dir):
    return analytics.overnight_gaps(bars.daily_bars(keyed_facts(spark, data_dir)))


def top_volume_daily(spark, data_dir, k: int = 5):
    return analytics.top_volume(bars.daily_bars(keyed_facts(spark, data_dir)), k)


def price_spikes(spark, data_dir, n: int = 10, limit: float = 0.05):
    return analytics.price_spikes(keyed_facts(spark, data_dir), n, limit)


def intraday_volume_profile(spark, data_dir):
    return analytics.intraday_volume_profile(keyed_facts(spark, data_dir))


def forward_filled_minutes(spark, data_dir):
    return analytics.forward_filled_minutes(keyed_facts(spark, data_dir))


def bar_gaps(spark, data_dir):
    return analytics.bar_gaps(keyed_facts(spark, data_dir))


def volume_by_weekday_hour(spark, data_dir):
    return analytics.volume_by_weekday_hour(keyed_facts(spark, data_dir))


def feed_latency(spark, data_dir):
    return audits.feed_latency(valid_records(spark, data_dir)).drop("kafka_ts")


def late_records(spark, data_dir, threshold_s: float = settings.LATE_THRESHOLD_S):
    # Read twice: for each bar's first record and for the late ones.
    latency = audits.feed_latency(valid_records(spark, data_dir)).checkpoint()
    return audits.late_records(latency, threshold_s)


def resend_audit(spark, data_dir):
    return audits.resend_audit(tables.feed_records(spark, data_dir, ("kafka_partition", "kafka_ts", "value")))


def correction_audit(spark, data_dir):
    return audits.correction_audit(valid_records(spark, data_dir))


def approx_distinct_symbols_daily(spark, data_dir):
    return approx.distinct_symbols_daily(valid_records(spark, data_dir))


def approx_volume_quantiles(spark, data_dir):
    return approx.volume_quantiles(keyed_facts(spark, data_dir))


def approx_latency_quantiles(spark, data_dir):
    return approx.latency_quantiles(audits.feed_latency(valid_records(spark, data_dir)))


def symbol_universe_filter(spark, data_dir, list_name: str = "universe"):
    members = list_members(tables.symbol_lists(spark, data_dir), list_name)
    kept = keyed_facts(spark, data_dir).join(members, "symbol", "left_semi")
    return kept.select(*facts.FACT_COLUMNS)


def symbol_coverage_daily(spark, data_dir):
    members = list_members(tables.symbol_lists(spark, data_dir), "universe")
    return analytics.symbol_coverage(keyed_facts(spark, data_dir), members)


def unknown_symbols(spark, data_dir):
    stock = dimensions.stock_dim(tables.company_profiles(spark, data_dir))
    return analytics.unknown_symbols(keyed_facts(spark, data_dir), stock)


def star_join(spark, data_dir):
    stock = dimensions.stock_dim(tables.company_profiles(spark, data_dir))
    exchange = dimensions.exchange_dim(tables.exchange_venues(spark, data_dir))
    return dimensions.star_join(keyed_facts(spark, data_dir), stock, exchange)


def sector_daily_turnover(spark, data_dir):
    return analytics.sector_turnover(star_join(spark, data_dir))


def exchange_daily_turnover(spark, data_dir):
    return analytics.exchange_turnover(star_join(spark, data_dir))


def sector_index(spark, data_dir):
    """How each sector performs: the mean daily return of its companies, chained into an index."""
    valid = valid_records(spark, data_dir).withColumn("symbol", norm_symbol(F.col("symbol")))
    return analytics.sector_index(facts.upsert_facts(valid), dimensions.stock_dim(tables.company_profiles(spark, data_dir)))


def turnover_cube(spark, data_dir):
    """Traded value by month, exchange and sector with every subtotal, in the currency it was traded in."""
    return analytics.turnover_cube(star_join(spark, data_dir))


def reversal_patterns(spark, data_dir, n: int = 3):
    """Where a price turns after at least ``n`` steps in one direction, followed by as many in the other."""
    return analytics.reversals(keyed_facts(spark, data_dir), n)


def facts_by_current_symbol(spark, data_dir):
    resolution = dimensions.resolve_renames(tables.company_profiles(spark, data_dir))
    return dimensions.facts_by_current_symbol(keyed_facts(spark, data_dir), resolution)


def feed_vendor_reconciliation(spark, data_dir):
    """Warehouse facts, keyed by normalised symbol, against the watchlist's final vendor bars."""
    lists = tables.symbol_lists(spark, data_dir)
    valid = valid_records(spark, data_dir).withColumn("symbol", norm_symbol(F.col("symbol")))
    feed = facts.upsert_facts(valid.join(list_members(lists, "watchlist"), "symbol", "left_semi"))
    vendor = quote_history(tables.vendor_frames(spark, data_dir), lists)
    return analytics.reconcile(feed, vendor)
