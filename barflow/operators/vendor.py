"""Vendor quote frames: layout check, unpivot, final bars, revisions and corporate actions.

A frame row holds one fetch's bar for one minute and one column per field and
symbol, named ``<field>_<code>`` with the code in lower case and without the
``.WA`` suffix.  Where a symbol has no bar its fields are null or NaN; NaN is
treated as null throughout.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from barflow import settings
from barflow.functions.clock import wall_clock
from barflow.functions.text import norm_symbol
from barflow.operators.common import latest_by

FRAME_KEYS = ("frame_id", "fetched_at", "bar_start")
_COLUMN = re.compile(r"^(%s)_(.+)$" % "|".join(sorted(settings.FRAME_FIELDS, key=len, reverse=True)))


class FrameLayoutError(ValueError):
    """The vendor frames do not have the expected columns."""


def frame_codes(frames: DataFrame) -> list[str]:
    """Symbol codes of a frame table, after checking its layout.

    Every code must have all seven fields as ``DOUBLE`` columns, and the key
    columns must be present; anything else fails the job.
    """
    fields = {f.name: f.dataType for f in frames.schema.fields}
    missing = [k for k in FRAME_KEYS if k not in fields]
    if missing:
        raise FrameLayoutError(f"vendor frames lack {missing}")
    by_code: dict[str, set[str]] = {}
    for name, dtype in fields.items():
        if name in FRAME_KEYS:
            continue
        m = _COLUMN.match(name)
        if not m:
            raise FrameLayoutError(f"unexpected vendor frame column {name!r}")
        if not isinstance(dtype, DoubleType):
            raise FrameLayoutError(f"vendor frame column {name!r} is {dtype.simpleString()}, not double")
        by_code.setdefault(m.group(2), set()).add(m.group(1))
    if not by_code:
        raise FrameLayoutError("vendor frames have no symbol columns")
    for code, present in sorted(by_code.items()):
        lacking = set(settings.FRAME_FIELDS) - present
        if lacking:
            raise FrameLayoutError(f"symbol {code!r} lacks {sorted(lacking)}")
    return sorted(by_code)


def _num(frames_col: str) -> Column:
    return F.nanvl(F.col(f"`{frames_col}`"), F.lit(None).cast("double"))


def code_symbol(code: str) -> str:
    return code.upper() + settings.SYMBOL_SUFFIX


def unpivot_frames(frames: DataFrame, codes: list[str] | None = None, keep_actions: bool = False) -> DataFrame:
    """One row per frame row and symbol that has any of its seven fields.

    Measures come out with NaN as null; the dividend and split columns are
    dropped unless ``keep_actions``.  A row whose prices are null but whose
    dividend or split is present is kept.
    """
    codes = codes or frame_codes(frames)
    entries = [
        F.struct(F.lit(code_symbol(c)).alias("symbol"),
                 *[_num(f"{f}_{c}").alias(f) for f in settings.FRAME_FIELDS])
        for c in codes
    ]
    long = frames.select(*FRAME_KEYS, F.inline(F.array(*entries)))
    present = F.lit(False)
    for f in settings.FRAME_FIELDS:
        present = present | F.col(f).isNotNull()
    kept = long.where(present)
    extra = list(settings.ACTION_FIELDS) if keep_actions else []
    return kept.select("frame_id", "fetched_at", F.col("bar_start").alias("date"), "symbol",
                       *settings.BAR_FIELDS, *extra)


def bar_wall_clock(frames: DataFrame, tz: str = settings.EXCHANGE_TZ) -> DataFrame:
    """Each distinct bar instant with its exchange wall-clock reading."""
    return frames.select(F.col("bar_start").alias("date")).distinct() \
        .select("date", wall_clock(F.col("date"), tz).alias("wall"))


def list_members(lists: DataFrame, list_name: str) -> DataFrame:
    """Current members of a named symbol list, trimmed and upper-cased, each once."""
    return (lists.where((F.col("list_name") == list_name) & F.col("removed_at").isNull())
            .select(norm_symbol(F.col("symbol")).alias("symbol")).distinct())


def quote_history(frames: DataFrame, lists: DataFrame, list_name: str = "watchlist",
                  start_date: str | None = None, end_date: str | None = None,
                  tz: str = settings.EXCHANGE_TZ) -> DataFrame:
    """One final bar per (exchange minute, symbol) of a symbol list over a date range.

    A later fetch replaces an earlier one (latest ``fetched_at``, ties to the
    larger ``frame_id``), so a bar still forming when first fetched ends with
    its final values.  The date range is pushed to the scan as a bound on the
    UTC bar instant, with a day of margin for the zone offset, and then
    applied exactly to the wall-clock date.
    """
    if start_date:
        frames = frames.where(F.col("bar_start") >= F.to_timestamp(F.date_sub(F.lit(start_date), 1)))
    if end_date:
        frames = frames.where(F.col("bar_start") < F.to_timestamp(F.date_add(F.lit(end_date), 2)))
    bars = unpivot_frames(frames).withColumn("date", wall_clock(F.col("date"), tz))
    if start_date:
        bars = bars.where(F.to_date("date") >= F.lit(start_date).cast("date"))
    if end_date:
        bars = bars.where(F.to_date("date") <= F.lit(end_date).cast("date"))
    members = list_members(lists, list_name)
    bars = bars.join(members, "symbol", "left_semi")
    final = latest_by(bars, ["date", "symbol"], ["fetched_at", "frame_id"],
                      [*settings.BAR_FIELDS, "fetched_at"])
    return final.select("date", "symbol", *settings.BAR_FIELDS, "fetched_at")


def daily_closes_and_actions(frames: DataFrame, lists: DataFrame, list_name: str = "watchlist",
                             tz: str = settings.EXCHANGE_TZ) -> DataFrame:
    """Per list symbol and exchange day: the last close above 0, the product of splits and the sum of dividends.

    Each is null on a day without any.  Of several fetches of a bar the latest
    gives the close, and the latest that reports an event gives its value.
    """
    bars = (unpivot_frames(frames, keep_actions=True).withColumn("date", wall_clock(F.col("date"), tz))
            .join(list_members(lists, list_name), "symbol", "left_semi"))
    fetch = F.struct("fetched_at", "frame_id")
    final = bars.groupBy("symbol", "date").agg(
        F.max_by("close", fetch).alias("close"),
        *[F.max_by(f, F.when(F.col(f) > 0, fetch)).alias(f) for f in settings.ACTION_FIELDS])
    return final.groupBy("symbol", F.to_date("date").alias("day")).agg(
        F.max_by("close", F.when(F.col("close") > 0, F.col("date"))).alias("close"),
        F.product("stock_splits").alias("split"), F.sum("dividends").alias("dividend"))


def frame_revisions(unpivoted: DataFrame) -> DataFrame:
    """Vendor bars whose values differ between fetches, with the first and last close."""
    values = F.struct(*[F.col(f) for f in settings.BAR_FIELDS])
    fetch = F.struct("fetched_at", "frame_id")
    return (unpivoted.groupBy("date", "symbol")
            .agg(F.count_distinct(values).alias("versions"),
                 F.count_distinct("frame_id").alias("frames"),
                 F.min_by("close", fetch).alias("first_close"),
                 F.max_by("close", fetch).alias("last_close"))
            .where(F.col("versions") >= 2))


def corporate_actions(frames: DataFrame, codes: list[str] | None = None,
                      tz: str = settings.EXCHANGE_TZ) -> DataFrame:
    """Dividend and split events in the frames, one per (symbol, wall-clock bar time, kind).

    ``value`` comes from the latest fetch reporting the event and
    ``first_seen`` is the earliest fetch that does.
    """
    codes = codes or frame_codes(frames)
    entries = []
    for c in codes:
        for field, kind in (("dividends", "dividend"), ("stock_splits", "split")):
            entries.append(F.struct(F.lit(code_symbol(c)).alias("symbol"), F.lit(kind).alias("kind"),
                                    _num(f"{field}_{c}").alias("value")))
    events = frames.select(*FRAME_KEYS, F.inline(F.array(*entries))).where(F.col("value") > 0)
    return (events.groupBy("symbol", wall_clock(F.col("bar_start"), tz).alias("date"), "kind")
            .agg(F.max_by("value", F.struct("fetched_at", "frame_id")).alias("value"),
                 F.min("fetched_at").alias("first_seen")))
