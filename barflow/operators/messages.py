"""Decode feed records, classify them, and split valid bars from rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import settings
from barflow.functions.codec import decode_frame, is_one_object, reject_reason, utf8_text

RECORD_META = ("kafka_partition", "kafka_offset", "kafka_ts")
# The names of a message's fields, in message order.
MESSAGE_FIELDS = ("Date", "Symbol", "Close", "High", "Low", "Open", "Volume")
BAR_COLUMNS = ("date", "symbol") + settings.BAR_FIELDS


def decode_messages(records: DataFrame) -> DataFrame:
    """One row per record: its position, the decoded bar fields and ``corrupt``.

    Nothing is filtered; the symbol is kept exactly as sent.
    """
    return decode_frame(records, "value", RECORD_META)


def classify_messages(records: DataFrame) -> DataFrame:
    """Decoded records with ``reason``: null for a valid bar, else why it is rejected.

    The payload is kept as ``value`` so that rejects can be quarantined with it.
    """
    decoded = decode_frame(records, "value", (*RECORD_META, "value"))
    return decoded.withColumn("reason", reject_reason(F.col("value"), F.col("corrupt"), F.col("date"),
                                                      F.col("symbol")))


def valid_bars(classified: DataFrame) -> DataFrame:
    """Records that pass: not corrupt, with a date and a symbol; decoded fields and position."""
    return classified.where(F.col("reason").isNull()).select(*RECORD_META, *BAR_COLUMNS)


def rejected_records(classified: DataFrame) -> DataFrame:
    """Records that fail, with the reason and the payload as text."""
    return classified.where(F.col("reason").isNotNull()).select(
        *RECORD_META, "reason", utf8_text(F.col("value")).alias("raw"))


def _repaired(raw: Column) -> Column:
    """The payload with faults of form mended: a one-object array opened, field names in their case, numbers unquoted.

    An unescaped quote before a name and a colon after it occur around field
    names only, so no text value is touched.
    """
    inner = F.regexp_extract(raw, r"(?s)^[ \t\n\r]*\[(.*)\][ \t\n\r]*$", 1)
    text = F.when(is_one_object(inner), inner).otherwise(raw)
    for name in MESSAGE_FIELDS:
        text = F.regexp_replace(text, rf'"(?i:{name})"(?=[ \t\n\r]*:)', f'"{name}"')
    measures = "|".join(MESSAGE_FIELDS[2:])
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(text, rf'("(?:{measures})"[ \t\n\r]*:[ \t\n\r]*)"({number})"', "$1$2")


def recovered_records(rejects: DataFrame) -> DataFrame:
    """Rejected records that are valid bars once their form is mended, as decoded bars in their place on the topic.

    A record in which two fields share one of the seven names stays rejected.
    """
    mended = rejects.select(*RECORD_META, _repaired(F.col("raw")).alias("text"))
    keys = F.json_object_keys("text")
    doubled = F.size(F.filter(keys, lambda k: k.isin(*MESSAGE_FIELDS))) > F.size(F.array_intersect(
        keys, F.array(*[F.lit(n) for n in MESSAGE_FIELDS])))
    single = mended.where(~F.coalesce(doubled, F.lit(False)))
    return valid_feed(single.select(*RECORD_META, F.col("text").cast("binary").alias("value")))


def valid_feed(records: DataFrame) -> DataFrame:
    return valid_bars(classify_messages(records))
