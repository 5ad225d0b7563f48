"""Analytics over the keyed fact table: daily statistics, returns, windows, gaps and coverage.

Windows that stay within a day are partitioned by (symbol, day), which holds
at most one row per minute.  Windows that run across days use
``with_predecessors`` so that a symbol's whole history never lands in one
task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import settings
from barflow.functions.calendar import calendar_attributes
from barflow.functions.clock import add_minutes, at_minute_of_day, floor_minutes, in_published_session, minute_of_day
from barflow.functions.text import norm_symbol
from barflow.operators.common import null_safe_equal, with_predecessors


def _day(col="date"):
    return F.to_date(col)


def vwap_daily(facts: DataFrame) -> DataFrame:
    """Volume-weighted average close per symbol and day, over bars with close and volume."""
    rows = facts.where(F.col("close").isNotNull() & F.col("volume").isNotNull())
    agg = rows.groupBy("symbol", _day().alias("day")).agg(
        F.sum(F.col("close") * F.col("volume")).alias("_cv"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"))
    return agg.select("symbol", "day", F.when(F.col("volume") != 0, F.col("_cv") / F.col("volume")).alias("vwap"),
                      "volume", "bars")


def _returns_within_days(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("close").isNotNull()).withColumn("_day", _day())
    w = Window.partitionBy("symbol", "_day").orderBy("date")
    prev_close = F.lag("close").over(w)
    return rows.select("symbol", "_day", "date", F.lag("date").over(w).alias("prev_date"), "close",
                       F.when(prev_close != 0, F.col("close") / prev_close - 1).alias("ret"))


def minute_returns(facts: DataFrame) -> DataFrame:
    """Each bar's simple return against the symbol's previous bar with a close on the same day."""
    return _returns_within_days(facts).drop("_day")


def rolling_volatility(facts: DataFrame, bars: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``bars`` returns of the day, null until all of them exist."""
    w = Window.partitionBy("symbol", "_day").orderBy("date").rowsBetween(-(bars - 1), 0)
    return _returns_within_days(facts).select(
        "symbol", "date", F.when(F.count("ret").over(w) == bars, F.stddev_samp("ret").over(w)).alias("vol20"))


def return_correlation(returns: DataFrame) -> DataFrame:
    """Pearson correlation of the minute returns of each pair of symbols.

    Returns are paired when they cover the same span.  A span holds one return
    per symbol, so its pairs grow with the symbol list alone, and Spark adds
    them up before the shuffle.
    """
    spans = (returns.where(F.col("ret").isNotNull()).groupBy("date", "prev_date")
             .agg(F.array_sort(F.collect_list(F.struct("symbol", "ret"))).alias("found")))
    pairs = F.flatten(F.transform("found", lambda a, i: F.transform(
        F.slice("found", i + 2, F.size("found")), lambda b: F.struct(
            a["symbol"].alias("symbol_a"), b["symbol"].alias("symbol_b"), a["ret"].alias("a"), b["ret"].alias("b")))))
    sums = spans.select(F.inline(pairs)).groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("a", "b").alias("both"), F.stddev_pop("a").alias("of_a"),
        F.stddev_pop("b").alias("of_b"), ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("vary"))
    ratio = F.try_divide("both", F.col("of_a") * F.col("of_b"))
    return sums.where("n >= 2").select("symbol_a", "symbol_b", "n", F.when(
        F.col("vary") & ratio.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))).alias("correlation"))


def total_return_index(daily: DataFrame) -> DataFrame:
    """Daily closes chained with splits and dividends, from 1 on each symbol's first day.

    ``daily`` has ``close``, ``split`` and ``dividend`` per symbol and day, each
    null where there is none.  An event on a day without a close counts towards
    the symbol's next day with one.  Windows hold a symbol's days, not its minutes.
    """
    ahead = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    due = daily.withColumn("_due", F.min(F.when(F.col("close").isNotNull(), F.col("day"))).over(ahead))
    days = due.where(F.col("_due").isNotNull()).groupBy("symbol", F.col("_due").alias("day")).agg(
        F.max("close").alias("close"), F.coalesce(F.product("split"), F.lit(1.0)).alias("split"),
        F.coalesce(F.sum("dividend"), F.lit(0.0)).alias("dividend"))
    w = Window.partitionBy("symbol").orderBy("day")
    before = F.lag("close").over(w)
    ratios = days.select(
        "symbol", "day", "close", F.when(before.isNull(), 1.0).otherwise(F.col("split")).alias("split"),
        F.when(before.isNull(), 0.0).otherwise(F.col("dividend")).alias("dividend"),
        (F.col("split") * (F.col("close") + F.col("dividend")) / before).alias("ratio"))
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ratios.withColumn("total_return", F.product(F.coalesce("ratio", F.lit(1.0))).over(so_far))


def moving_average_close(facts: DataFrame, bars: int = 20) -> DataFrame:
    """Mean close of each bar and the ``bars - 1`` before it, across days; null until they exist."""
    rows = facts.where(F.col("close").isNotNull()).select("symbol", "date", "close")
    laid = with_predecessors(rows, ["symbol"], _day(), ["date"], reach=bars - 1)
    w = Window.partitionBy("symbol", "_block").orderBy("_pos").rowsBetween(-(bars - 1), 0)
    out = laid.select("symbol", "date", "close", "_copy", F.avg("close").over(w).alias("_avg"),
                      F.count(F.lit(1)).over(w).alias("_n"))
    return out.where(~F.col("_copy")).select("symbol", "date", "close",
                                             F.when(F.col("_n") == bars, F.col("_avg")).alias("sma20"))


def price_spikes(facts: DataFrame, n: int = 10, limit: float = 0.05) -> DataFrame:
    """Bars whose close deviates by more than ``limit`` from the median close of the ``n`` bars before it."""
    rows = facts.where(F.col("close").isNotNull()).select("symbol", "date", "close")
    laid = with_predecessors(rows, ["symbol"], _day(), ["date"], reach=n)
    w = Window.partitionBy("symbol", "_block").orderBy("_pos").rowsBetween(-n, -1)
    prior = F.array_sort(F.collect_list("close").over(w))
    out = laid.select("symbol", "date", "close", "_copy", prior.alias("_prior"))
    upper = F.try_element_at("_prior", F.lit(n // 2 + 1))
    mid = upper if n % 2 == 1 else (F.try_element_at("_prior", F.lit(max(n // 2, 1))) + upper) / 2
    med = out.where(~F.col("_copy") & (F.size("_prior") == n)).withColumn("median", mid)
    dev = med.withColumn("deviation", F.col("close") / F.col("median") - 1)
    return dev.where((F.abs("deviation") > limit) & (F.col("median") > 0)).select(
        "symbol", "date", "close", "median", "deviation")


def overnight_gaps(daily: DataFrame) -> DataFrame:
    """Each day's open against the symbol's previous trading day's close.

    The window runs over the daily bars, one row per symbol and day.
    """
    w = Window.partitionBy("symbol").orderBy("day")
    prev_close = F.lag("close").over(w)
    rows = daily.select("symbol", "day", F.lag("day").over(w).alias("prev_day"), prev_close.alias("prev_close"),
                        "open")
    gap = F.when(F.col("prev_close") != 0, F.col("open") / F.col("prev_close") - 1)
    return rows.where(F.col("prev_day").isNotNull()).withColumn("gap", gap)


def top_volume(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most traded symbols of each day, ties broken by symbol."""
    w = Window.partitionBy("day").orderBy(F.col("volume").desc(), F.col("symbol").asc())
    ranked = daily.where(F.col("volume").isNotNull()).select("day", F.row_number().over(w).alias("rank"),
                                                             "symbol", "volume")
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def _session(facts: DataFrame) -> DataFrame:
    return facts.where(in_published_session(F.col("date")))


def intraday_volume_profile(facts: DataFrame) -> DataFrame:
    """Each symbol's mean share of session volume per minute slot 0 (08:59) to 480 (16:59).

    A day counts when its session volume is positive; a missing bar counts as 0.
    Each day is counted at its first bar, so the facts are read once.
    """
    first, last = settings.published_window()
    rows = _session(facts).withColumn("_day", _day()).withColumn("slot", (minute_of_day(F.col("date")) - first)
                                                                  .cast("int"))
    day = Window.partitionBy("symbol", "_day")
    shares = (rows.withColumn("_opens", F.row_number().over(day.orderBy("date")) == 1)
              .withColumn("_dv", F.sum("volume").over(day)).where(F.col("_dv") > 0)
              .withColumn("_share", F.coalesce(F.col("volume"), F.lit(0.0)) / F.col("_dv")))
    by_slot = shares.groupBy("symbol", "slot").agg(F.sum("_share").alias("_sum"), F.count_if("_opens").alias("_days"))
    # A symbol has at most one entry per slot here.
    profiles = by_slot.groupBy("symbol").agg(F.sum("_days").alias("days"), F.map_from_entries(
        F.collect_list(F.struct("slot", "_sum"))).alias("_sums"))
    grid = profiles.select("symbol", "days", "_sums", F.explode(F.sequence(F.lit(0), F.lit(last - first))).alias("slot"))
    return grid.select("symbol", "slot", (F.coalesce(F.try_element_at("_sums", "slot"), F.lit(0.0)) / F.col("days"))
                       .alias("share"), "days")


def forward_filled_minutes(facts: DataFrame) -> DataFrame:
    """Each symbol's session closes on a full minute grid from its first bar of the day to 16:59.

    Each bar spreads its close over the minutes up to the next bar of the day,
    so no grid needs to be joined back.  Of several bars within a minute the
    last one counts.
    """
    _, last = settings.published_window()
    rows = _session(facts).where(F.col("close").isNotNull()).groupBy(
        "symbol", _day().alias("_day"), floor_minutes(F.col("date")).alias("_m")).agg(F.max_by("close", "date").alias("close"))
    w = Window.partitionBy("symbol", "_day").orderBy("_m")
    end = F.coalesce(add_minutes(F.lead("_m").over(w), -1), at_minute_of_day(F.col("_day"), last))
    runs = rows.select("symbol", "_m", "close", end.alias("_end"))
    spread = runs.select("symbol", "_m", "close",
                         F.explode(F.sequence("_m", "_end", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    return spread.select("symbol", "minute", "close", (F.col("minute") != F.col("_m")).alias("filled"))


def bar_gaps(facts: DataFrame) -> DataFrame:
    """Runs of published session minutes without a bar, per symbol and day with a session bar.

    Each bar yields the gap before it, and the day's last bar also the one after it.
    """
    first, last = settings.published_window()
    minutes = _session(facts).select("symbol", _day().alias("day"), floor_minutes(F.col("date")).alias("_m")) \
        .distinct()
    w = Window.partitionBy("symbol", "day").orderBy("_m")
    before = F.coalesce(F.lag("_m").over(w), add_minutes(at_minute_of_day(F.col("day"), first), -1))
    bars = minutes.select("symbol", "day", "_m", before.alias("_prev"), F.lead("_m").over(w).isNull().alias("_closes"))

    def gap(start, end):
        return F.struct(start.alias("gap_start"), end.alias("gap_end"))

    inner = gap(add_minutes(F.col("_prev"), 1), add_minutes(F.col("_m"), -1))
    closing = gap(add_minutes(F.col("_m"), 1), at_minute_of_day(F.col("day"), last))
    gaps = bars.select("symbol", "day", F.inline(F.array(inner, F.when(F.col("_closes"), closing)))) \
        .where("gap_start <= gap_end")
    return gaps.withColumn("minutes", (F.timestamp_diff("MINUTE", F.col("gap_start"), F.col("gap_end")) + 1)
                           .cast("int"))


def volume_by_weekday_hour(facts: DataFrame) -> DataFrame:
    """Volume, bars and distinct days per weekday (Sunday = 1) and hour of the exchange clock."""
    cal = calendar_attributes(F.col("date"))
    return facts.groupBy(cal["weekday"].alias("weekday"), cal["hour"].alias("hour")).agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"),
        F.count_distinct(cal["date"]).alias("days"))


def _turnover():
    traded = F.when(F.col("close").isNotNull() & F.col("volume").isNotNull(), F.col("close") * F.col("volume"))
    return F.coalesce(F.sum(traded), F.lit(0.0)).alias("turnover")


def sector_turnover(star: DataFrame) -> DataFrame:
    return star.groupBy("trade_date", "sector").agg(
        _turnover(), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"),
        F.count_distinct("symbol").alias("symbols"))


def exchange_turnover(star: DataFrame) -> DataFrame:
    return star.groupBy("trade_date", "exchange", "currency").agg(_turnover(), F.count(F.lit(1)).alias("bars"))


def symbol_coverage(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Universe symbols with bars per day, against the size of the universe."""
    universe = members.select("symbol").distinct().withColumn("_in", F.lit(True))
    size = universe.count()
    daily = facts.select(_day().alias("day"), norm_symbol(F.col("symbol")).alias("symbol")).distinct()
    marked = daily.join(universe, "symbol", "left")
    agg = marked.groupBy("day").agg(F.count(F.when(F.col("_in"), 1)).alias("symbols"),
                                    F.count(F.when(F.col("_in").isNull(), 1)).alias("other_symbols"))
    return agg.select("day", "symbols", F.lit(size).cast("bigint").alias("universe"),
                      (F.col("symbols") / F.lit(size) if size else F.lit(None).cast("double")).alias("coverage"),
                      "other_symbols")


def unknown_symbols(facts: DataFrame, stock: DataFrame) -> DataFrame:
    """Fact symbols, as stored, that match no company once trimmed and upper-cased."""
    known = stock.select(F.col("symbol").alias("_k")).distinct()
    seen = facts.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"),
                                       F.max("date").alias("last_date"))
    return seen.join(known, norm_symbol(F.col("symbol")) == F.col("_k"), "left_anti")


def reconcile(feed_facts: DataFrame, vendor: DataFrame) -> DataFrame:
    """Warehouse facts against the vendor's final bars, minute by minute.

    Only (symbol, day) pairs that both sides cover are compared.
    ``feed_facts`` must already hold one row per normalised (date, symbol).
    Both sides are laid on top of each other, so one shuffle by symbol and day
    serves the comparison of days and of minutes.
    """
    values = F.struct(*settings.BAR_FIELDS)
    kind = feed_facts.select(values).schema[0].dataType

    def side(rows, name):
        return rows.select("symbol", _day().alias("day"), "date",
                           *[(values if n == name else F.lit(None)).cast(kind).alias(n) for n in ("feed", "vendor")])

    whole_day = Window.partitionBy("symbol", "day")
    rows = side(feed_facts, "feed").union(side(vendor, "vendor")).withColumn(
        "_both", F.max(F.col("feed").isNotNull()).over(whole_day) & F.max(F.col("vendor").isNotNull()).over(whole_day))
    minutes = rows.where("_both").groupBy("symbol", "day", "date").agg(
        F.first("feed", ignorenulls=True).alias("feed"), F.first("vendor", ignorenulls=True).alias("vendor"))
    status = (F.when(F.col("feed").isNull(), "vendor_only").when(F.col("vendor").isNull(), "feed_only")
              .when(F.col("feed") == F.col("vendor"), "match").otherwise("mismatch"))
    return minutes.select("date", "symbol", status.alias("status"), F.col("feed.close").alias("feed_close"),
                          F.col("vendor.close").alias("vendor_close"))


def turnover_cube(star: DataFrame) -> DataFrame:
    """Turnover per currency for each subset of month, exchange and sector; ``level`` tells which of them are totalled.

    Bars are first added up per symbol at the finest level, so the subtotals
    repeat few rows.
    """
    axes = ["month", "exchange", "sector"]
    finest = star.select("currency", F.to_date(F.date_trunc("month", "trade_date")).alias("month"), "exchange", "sector",
                         "symbol", (F.col("close") * F.col("volume")).alias("value")).groupBy(
        "currency", *axes, "symbol").agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("bars"))
    subsets = [["currency", *kept] for size in range(4) for kept in combinations(axes, size)]
    return finest.groupingSets(subsets, "currency", *axes).agg(
        F.grouping_id("currency", *axes).cast("int").alias("level"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("turnover"), F.sum("bars").alias("bars"),
        F.count_distinct("symbol").alias("symbols")).select("level", "currency", *axes, "turnover", "bars", "symbols")


def sector_index(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Each sector's daily returns, as the plain mean over its companies, chained into an index.

    A day's close is that of its latest bar above 0.  The windows run over one
    row per symbol and day, then over one per sector and day.
    """
    daily = (facts.where("close > 0").groupBy("symbol", F.to_date("date").alias("day"))
             .agg(F.max_by("close", "date").alias("close")))
    change = F.col("close") / F.lag("close").over(Window.partitionBy("symbol").orderBy("day")) - 1
    sectors = companies.where("sector IS NOT NULL").select("symbol", "sector")
    means = (daily.withColumn("ret", change).join(sectors, "symbol").groupBy("sector", "day")
             .agg(F.count("ret").alias("symbols"), F.coalesce(F.avg("ret"), F.lit(0.0)).alias("ret")))
    so_far = Window.partitionBy("sector").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return means.withColumn("level", F.product(1 + F.col("ret")).over(so_far))


def reversals(facts: DataFrame, n: int = 3) -> DataFrame:
    """Bars between a fall and a rise of at least ``n`` steps each (``bottom``), or a rise and a fall (``top``).

    Steps in one direction are gathered into one row per series, and each series
    is compared with the one before it.  Windows hold one day of one symbol.
    """
    day = Window.partitionBy("symbol", "day").orderBy("date")
    bar = F.struct("date", "close")
    steps = (facts.where(F.col("close").isNotNull()).withColumn("day", F.to_date("date"))
             .select("symbol", "day", "date", bar.alias("to"), F.lag(bar).over(day).alias("since"))
             .where(F.col("since").isNotNull())
             .withColumn("way", F.when(F.col("to.close") > F.col("since.close"), 1)
                         .when(F.col("to.close") < F.col("since.close"), -1).otherwise(0)))
    turned = F.coalesce(F.lag("way").over(day) != F.col("way"), F.lit(False)).cast("int")
    series = (steps.withColumn("turned", turned).withColumn("series", F.sum("turned").over(day))
              .groupBy("symbol", "day", "series", "way")
              .agg(F.count(F.lit(1)).alias("steps"), F.min("since").alias("since"), F.max("to").alias("to")))
    before = F.lag(F.struct("way", "steps", "since")).over(Window.partitionBy("symbol", "day").orderBy("series"))
    return (series.withColumn("before", before)
            .where((F.col("way") * F.col("before.way") == -1) & (F.col("steps") >= n) & (F.col("before.steps") >= n))
            .select("symbol", F.col("since.date").alias("date"), F.when(F.col("way") == 1, "bottom").otherwise("top").alias("kind"),
                    F.col("since.close").alias("close"), F.col("before.since.date").alias("start_date"),
                    F.col("before.since.close").alias("start_close"), F.col("to.date").alias("end_date"),
                    F.col("to.close").alias("end_close")))
