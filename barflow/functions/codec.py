"""The feed's JSON message codec, as column expressions.

A message is one UTF-8 JSON object with the case-sensitive fields ``Date``
(epoch milliseconds of the exchange wall clock, counted as if it were UTC),
``Symbol`` and the five measures.  Decoding is permissive: a field of the
wrong JSON type becomes null and marks the record corrupt, the other fields
keep their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.clock import epoch_ntz, ntz_micros

# Parse schema: Date as text, so that both a JSON integer and a quoted one
# arrive as digits; Symbol as a variant, so that its JSON type can be checked.
_PARSE_SCHEMA = ("Date STRING, Symbol VARIANT, Close DOUBLE, High DOUBLE, Low DOUBLE, "
                 "Open DOUBLE, Volume DOUBLE, _corrupt STRING")
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    # A quoted "NaN" is a string, not a number.
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}

# Epoch milliseconds of 0001-01-01 00:00:00 and of the last millisecond of 9999.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999

DECODED_COLUMNS = ("date", "symbol", "close", "high", "low", "open", "volume", "corrupt")


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text, with U+FFFD in place of invalid sequences."""
    return F.make_valid_utf8(value.cast("string"))


def epoch_ms_text_to_wall(ms_text: Column) -> Column:
    """Epoch-millisecond digits to a zone-less timestamp in whole seconds.

    Null unless the text is an integer whose instant falls in years 1 to 9999.
    Milliseconds are floored, also before 1970.
    """
    digits = F.regexp_replace(ms_text, r"^(-?)0+(?=[0-9])", "$1")
    ms = F.when(digits.rlike(r"^-?[0-9]+$"), digits.try_cast("bigint"))
    in_range = ms.between(_MIN_MS, _MAX_MS)
    seconds = (ms - F.pmod(ms, F.lit(1000))) / 1000
    return F.when(in_range, F.timestamp_add("SECOND", seconds.cast("bigint"), epoch_ntz()))


def is_one_object(text: Column) -> Column:
    """Whether the text can only be a single JSON object with nothing but white space around it.

    The parser stops at the object's end, so this has to be settled before.  In
    an ordinary message the only closing brace is the last character; if it
    parses at all, nothing follows.  Any other text is set as the only element
    of an array and as one field among others, and fits both only if nothing
    follows.
    """
    flat = text.rlike(r"^[ \t\n\r]*\{[^}]*\}[ \t\n\r]*\z")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.get_json_object(F.concat(F.lit('{"a":'), text, F.lit(',"b":1}')), "$.b") == "1"
    return F.coalesce(F.when(flat, True).otherwise(text.rlike(r"^\s*\{") & alone & closed), F.lit(False))


def parse_message(value: Column) -> Column:
    """An array holding the parsed message struct, for ``inline``.

    Text that is not one JSON object is replaced by text that no parser
    accepts, so all of its fields are null and it counts as corrupt.

    Parsing through a generator makes it happen once per record: Catalyst
    does not push filters below a generator, whereas it would copy a parse in
    a projection into every filter that uses one of its fields.
    """
    text = utf8_text(value)
    return F.array(F.from_json(F.when(is_one_object(text), text).otherwise("?"), _PARSE_SCHEMA, _PARSE_OPTIONS))


def decoded_fields(value: Column) -> list[Column]:
    """Bar columns plus ``corrupt`` from the parsed fields that ``inline(parse_message(...))`` yields.

    ``corrupt`` is true when a measure or ``Symbol`` has the wrong JSON type,
    or when the text is not a JSON object; a null or empty payload gives all
    fields null and ``corrupt`` false.
    """
    sym = F.col("Symbol")
    sym_type = F.schema_of_variant(sym)
    symbol_is_text = sym_type == F.lit("STRING")
    symbol_wrong_type = sym.isNotNull() & ~symbol_is_text & (sym_type != F.lit("VOID"))
    present = value.isNotNull() & (F.length(value) > 0)
    corrupt = present & (F.col("_corrupt").isNotNull() | F.coalesce(symbol_wrong_type, F.lit(False)))
    return [
        epoch_ms_text_to_wall(F.col("Date")).alias("date"),
        F.when(symbol_is_text, F.variant_get(sym, "$", "string")).alias("symbol"),
        F.col("Close").alias("close"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Open").alias("open"),
        F.col("Volume").alias("volume"),
        F.coalesce(corrupt, F.lit(False)).alias("corrupt"),
    ]


def decode_frame(df: DataFrame, value: str = "value", keep=()) -> DataFrame:
    """``keep`` columns and the decoded bar fields of each row's message payload.

    The payload column stays available as ``value`` when it is kept.  The fields
    go through a generator too, so that a filter on the bar time reads it and
    does not work it out anew at each mention.
    """
    parsed = df.select(*keep, *([] if value in keep else [value]), F.inline_outer(parse_message(F.col(value))))
    fields = parsed.select(*keep, F.array(F.struct(*decoded_fields(F.col(value)))).alias("_fields"))
    # The array always has its one element; the outer form spares a check of its size.
    return fields.select(*keep, F.inline_outer("_fields"))


def reject_reason(value: Column, corrupt: Column, date: Column, symbol: Column) -> Column:
    """Why a decoded record is rejected, or null when it is a valid bar."""
    return (F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
            .when(corrupt, F.lit("corrupt"))
            .when(date.isNull(), F.lit("no_date"))
            .when(symbol.isNull(), F.lit("no_symbol")))


def wall_to_epoch_ms(wall: Column) -> Column:
    """Epoch milliseconds of a zone-less timestamp counted as if it were UTC."""
    return F.floor(ntz_micros(wall) / 1000).cast("bigint")


def _null_nan(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def encode_bar(date: Column, symbol: Column, close: Column, high: Column, low: Column,
               open_: Column, volume: Column) -> Column:
    """A bar as a UTF-8 JSON message with explicit nulls, fields in message order.

    Doubles are written in full precision, and NaN as null.
    """
    body = F.struct(
        wall_to_epoch_ms(date).alias("Date"),
        symbol.alias("Symbol"),
        _null_nan(close).alias("Close"),
        _null_nan(high).alias("High"),
        _null_nan(low).alias("Low"),
        _null_nan(open_).alias("Open"),
        _null_nan(volume).alias("Volume"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")
