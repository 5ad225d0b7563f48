"""Fact rows and the calendar dimension derived from valid bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import settings
from barflow.functions.calendar import calendar_columns
from barflow.operators.common import latest_by, null_safe_equal
from barflow.operators.messages import BAR_COLUMNS

FACT_COLUMNS = BAR_COLUMNS


def fact_rows(valid: DataFrame) -> DataFrame:
    """Every valid bar as a fact row; resends and corrections stay separate rows."""
    return valid.select(*FACT_COLUMNS)


def upsert_facts(valid: DataFrame, order=settings.FEED_ORDER) -> DataFrame:
    """One fact per (date, symbol): the last record in feed order wins as a whole row."""
    return latest_by(valid, ["date", "symbol"], list(order), list(settings.BAR_FIELDS))


def fact_versions(valid: DataFrame) -> DataFrame:
    """Every published version of each bar, with the time span in which it was current.

    Records that repeat the values before them start no version.  They are
    dropped within each hour first, so that a bar resent very often does not
    bring all its copies into one window.
    """
    def changes(rows: DataFrame, *keys) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*settings.FEED_ORDER)
        before = [F.lag(f).over(w) for f in settings.BAR_FIELDS]
        started = (F.row_number().over(w) == 1) | ~null_safe_equal([F.col(f) for f in settings.BAR_FIELDS], before)
        return rows.withColumn("_started", started).where("_started").drop("_started")

    hourly = changes(valid.withColumn("_hour", F.date_trunc("hour", "kafka_ts")), "date", "symbol", "_hour")
    w = Window.partitionBy("date", "symbol").orderBy(*settings.FEED_ORDER)
    return changes(hourly, "date", "symbol").select(
        *FACT_COLUMNS, F.row_number().over(w).alias("version"), F.col("kafka_ts").alias("known_from"),
        F.lead("kafka_ts").over(w).alias("known_to"))


def calendar_rows(bars: DataFrame, ts: str = "date") -> DataFrame:
    """Calendar attributes of each row's bar time; duplicates kept."""
    return bars.select(*calendar_columns(F.col(ts)))


def date_dim(valid: DataFrame, ts: str = "date") -> DataFrame:
    """One calendar row per distinct bar time.

    Distinct times are found first and the attributes derived after, which is
    the same as deduplicating whole rows since every attribute depends on the
    time alone.
    """
    times = valid.select(F.col(ts).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    return times.select(*calendar_columns(F.col("_t")))
