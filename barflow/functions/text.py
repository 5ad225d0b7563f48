"""Symbol and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow import settings

# Unicode white space, plus the four separator controls that Python's
# str.strip also removes.
_WS = r"[\p{IsWhite_Space}\x1c-\x1f]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"


def utrim(c: Column) -> Column:
    """Trim all Unicode white space at both ends, including tabs and no-break spaces.

    Spark's ``trim`` removes only ASCII spaces.
    """
    return F.regexp_replace(c, _EDGE_WS, "")


def norm_symbol(c: Column) -> Column:
    """A symbol trimmed of Unicode white space and upper-cased."""
    return F.upper(utrim(c))


def ticker_to_symbol(ticker: Column, suffix: str = settings.SYMBOL_SUFFIX) -> Column:
    return F.concat(ticker, F.lit(suffix))
