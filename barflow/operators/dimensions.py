"""Company and exchange dimensions, profile history, ticker renames and the star join."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.calendar import calendar_attributes
from barflow.functions.text import norm_symbol, utrim
from barflow.operators.common import latest_by, null_safe_equal


def profile_versions(profiles: DataFrame) -> DataFrame:
    """Company profiles with symbols and exchange codes trimmed and upper-cased."""
    return profiles.select("profile_id", norm_symbol(F.col("symbol")).alias("symbol"), "name", "sector",
                           "industry", F.upper(utrim(F.col("exchange"))).alias("exchange"), "updated_at")


def stock_dim(profiles: DataFrame) -> DataFrame:
    """One current row per normalised symbol, from its latest profile version.

    A missing ``.WA`` is not added, and renames are not followed.
    """
    return latest_by(profile_versions(profiles), ["symbol"], ["updated_at", "profile_id"],
                     ["name", "sector", "industry", "exchange"])


def venue_versions(venues: DataFrame) -> DataFrame:
    """Exchange venues with their codes trimmed and upper-cased."""
    return venues.select(F.upper(utrim(F.col("exchange"))).alias("exchange"), "country", "currency",
                         "updated_at", "venue_id")


def exchange_dim(venues: DataFrame) -> DataFrame:
    """One current row per exchange code, from its latest version."""
    return latest_by(venue_versions(venues), ["exchange"], ["updated_at", "venue_id"], ["country", "currency"])


def profile_history(profiles: DataFrame) -> DataFrame:
    """Validity intervals of each company's attributes.

    A version equal to the one before it (nulls equal) is dropped; each
    remaining version is valid until the next remaining one.
    """
    attrs = ["name", "sector", "industry", "exchange"]
    p = profile_versions(profiles)
    order = Window.partitionBy("symbol").orderBy("updated_at", "profile_id")
    prev = [F.lag(a).over(order) for a in attrs]
    first = F.row_number().over(order) == 1
    changed = p.withColumn("_keep", first | ~null_safe_equal([F.col(a) for a in attrs], prev))
    kept = changed.where("_keep").drop("_keep")
    nxt = F.lead("updated_at").over(order)
    return kept.select("profile_id", "symbol", F.col("updated_at").alias("valid_from"),
                       nxt.alias("valid_to"), *attrs, nxt.isNull().alias("is_current"))


def rename_edges(profiles: DataFrame) -> DataFrame:
    """One outgoing rename edge per old symbol, from its latest version."""
    edges = profiles.select(norm_symbol(F.col("previous_symbol")).alias("src"),
                            norm_symbol(F.col("symbol")).alias("dst"), "updated_at", "profile_id")
    return latest_by(edges.where(F.col("src").isNotNull()), ["src"], ["updated_at", "profile_id"], ["dst"])


def resolve_renames(profiles: DataFrame) -> DataFrame:
    """The symbol each symbol ever used is known by now, and the number of renames to it.

    Pointer jumping: every symbol keeps a pointer and a hop count, and each
    round replaces the pointer by the pointer's pointer, so a chain of any
    length resolves in about log2(length) joins.  A walk that revisits a
    symbol never reaches a symbol without an outgoing edge; after enough
    rounds to cover every chain it is reported with nulls.  Each round is
    checkpointed to keep the plan short.
    """
    edges = rename_edges(profiles)
    nodes = (profiles.select(norm_symbol(F.col("symbol")).alias("symbol"))
             .unionByName(profiles.select(norm_symbol(F.col("previous_symbol")).alias("symbol")))
             .where(F.col("symbol").isNotNull()).distinct())
    state = (nodes.join(edges.withColumnRenamed("src", "symbol"), "symbol", "left")
             .select("symbol",
                     F.coalesce("dst", "symbol").alias("ptr"),
                     F.when(F.col("dst").isNull(), 0).otherwise(1).cast("bigint").alias("hops"),
                     F.col("dst").isNull().alias("done")))
    state = state.checkpoint()
    rounds = math.ceil(math.log2(max(state.count(), 2))) + 1
    for _ in range(rounds):
        if state.where(~F.col("done")).isEmpty():
            break
        nxt = state.select(F.col("symbol").alias("_n"), F.col("ptr").alias("_p"), F.col("hops").alias("_h"),
                           F.col("done").alias("_d"))
        state = (state.join(nxt, F.col("ptr") == F.col("_n"), "left")
                 .select("symbol",
                         F.when(F.col("done"), F.col("ptr")).otherwise(F.col("_p")).alias("ptr"),
                         F.when(F.col("done"), F.col("hops")).otherwise(F.col("hops") + F.col("_h")).alias("hops"),
                         (F.col("done") | F.col("_d")).alias("done"))
                 .checkpoint())
    return state.select("symbol",
                        F.when(F.col("done"), F.col("ptr")).alias("current_symbol"),
                        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"))


def star_join(facts: DataFrame, stock: DataFrame, exchange: DataFrame) -> DataFrame:
    """Each fact with its calendar, company and exchange attributes; no fact is dropped or repeated.

    Calendar attributes are computed from the fact's own time: every one of
    them is a function of the timestamp, and the date dimension holds a row
    for every fact time, so this equals the join on ``date = datetime``
    without its shuffle.
    """
    cal = calendar_attributes(F.col("date"))
    with_cal = facts.select("*", cal["date"].alias("trade_date"),
                            *[cal[k].alias(k) for k in ("year", "month", "quarter", "week", "weekday", "hour",
                                                        "minute")])
    companies = stock.select(F.col("symbol").alias("_sym"), "name", "sector", "industry",
                                               "exchange")
    venues = exchange.select(F.col("exchange").alias("_exch"), "country", "currency")
    joined = (with_cal.join(companies, norm_symbol(F.col("symbol")) == F.col("_sym"), "left")
              .join(venues, F.col("exchange") == F.col("_exch"), "left"))
    return joined.select("date", "symbol", "close", "high", "low", "open", "volume", "trade_date", "year",
                         "month", "quarter", "week", "weekday", "hour", "minute", "name", "sector", "industry",
                         "exchange", "country", "currency")


def facts_by_current_symbol(facts: DataFrame, resolution: DataFrame) -> DataFrame:
    """Facts restated under each company's current ticker; unresolved symbols keep their own."""
    res = resolution.select(F.col("symbol").alias("_s"), F.col("current_symbol").alias("_c"))
    normed = facts.withColumn("norm_symbol", norm_symbol(F.col("symbol")))
    return (normed.join(res, F.col("norm_symbol") == F.col("_s"), "left")
            .select("date", "symbol", "norm_symbol", F.coalesce("_c", "norm_symbol").alias("current_symbol"),
                    "close", "volume"))
