"""A plain-Python decoder of feed messages, written from the message rules, to check the Spark decoder."""

import datetime as dt
import json
import math
import re

MEASURES = ("Close", "High", "Low", "Open", "Volume")
_EPOCH = dt.datetime(1970, 1, 1)
_MIN_S = -62135596800
_MAX_S = 253402300799


def _reject_constant(name):
    raise ValueError(name)


def decode(value):
    """(date, symbol, close, high, low, open, volume, corrupt) of one payload."""
    empty = (None,) * 7
    if value is None or len(value) == 0:
        return (*empty, False)
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return (*empty, True)
    if not isinstance(obj, dict):
        return (*empty, True)
    corrupt = False
    out = []
    for name in MEASURES:
        v = obj.get(name)
        if v is None:
            out.append(None)
        elif isinstance(v, bool) or not isinstance(v, (int, float)):
            corrupt = True
            out.append(None)
        else:
            out.append(float(v))
    sym = obj.get("Symbol")
    if sym is not None and not isinstance(sym, str):
        corrupt, sym = True, None
    raw = obj.get("Date")
    ms = None
    if isinstance(raw, int) and not isinstance(raw, bool):
        ms = raw
    elif isinstance(raw, str) and re.fullmatch(r"-?[0-9]+", raw):
        ms = int(raw)
    date = None
    if ms is not None:
        seconds = math.floor(ms / 1000) if abs(ms) < 2**52 else ms // 1000
        if _MIN_S <= seconds <= _MAX_S:
            date = _EPOCH + dt.timedelta(seconds=seconds)
    return (date, sym, *out, corrupt)


def reason(value, decoded):
    date, sym, *_, corrupt = decoded
    if value is None or len(value) == 0:
        return "empty"
    if corrupt:
        return "corrupt"
    if date is None:
        return "no_date"
    if sym is None:
        return "no_symbol"
    return None
