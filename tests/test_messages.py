import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barflow.functions.codec import encode_bar
from barflow.operators import messages
from barflow.operators.messages import decode_messages, classify_messages, rejected_records
from barflow.plans import warehouse
from tests.conftest import data_dir
from tests.plain_decoder import decode, reason

SAMPLE = {"Date": 1705314600000, "Symbol": "S01.WA", "Close": 10.5, "High": 11.0, "Low": 9.5, "Open": 10.0,
          "Volume": 1200.0}
T1030 = dt.datetime(2024, 1, 15, 10, 30)


def _msg(**changes):
    body = dict(SAMPLE)
    for k, v in changes.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body).encode()


_DROP = object()

# Payloads made up for the test, one per message rule, with the expected outcome.
CASES = [
    (_msg(), (T1030, "S01.WA", 10.5), False, None),
    (_msg(Date=1705314600999), (T1030, "S01.WA", 10.5), False, None),
    (_msg(Date="1705314600000"), (T1030, "S01.WA", 10.5), False, None),
    (_msg(Close=None), (T1030, "S01.WA", None), False, None),
    (_msg(Close=_DROP), (T1030, "S01.WA", None), False, None),
    (_msg(Extra="x" * 5000), (T1030, "S01.WA", 10.5), False, None),
    (_msg(Close="oops"), (T1030, "S01.WA", None), True, "corrupt"),
    (_msg(Close="1.5"), (T1030, "S01.WA", None), True, "corrupt"),
    (_msg(Close="NaN"), (T1030, "S01.WA", None), True, "corrupt"),
    (_msg(Symbol=7), (T1030, None, 10.5), True, "corrupt"),
    (_msg(Date="abc"), (None, "S01.WA", 10.5), False, "no_date"),
    (_msg(Date=9223372036854775807), (None, "S01.WA", 10.5), False, "no_date"),
    (_msg(Date=1.5), (None, "S01.WA", 10.5), False, "no_date"),
    (_msg(Symbol=None), (T1030, None, 10.5), False, "no_symbol"),
    (json.dumps({k.lower(): v for k, v in SAMPLE.items()}).encode(), (None, None, None), False, "no_date"),
    (b'{"Date": 1705314600000, "Sym', (None, None, None), True, "corrupt"),
    (b"[" + _msg() + b"]", (None, None, None), True, "corrupt"),
    (b"", (None, None, None), False, "empty"),
    (None, (None, None, None), False, "empty"),
    (_msg(Symbol=" A0AP.WA "), (T1030, " A0AP.WA ", 10.5), False, None),
    (b" \n" + _msg() + b"\n ", (T1030, "S01.WA", 10.5), False, None),
    (_msg() + b" tail", (None, None, None), True, "corrupt"),
    (_msg() + _msg(), (None, None, None), True, "corrupt"),
    (_msg() + b"] tail", (None, None, None), True, "corrupt"),
    (_msg() + b', "more": 1', (None, None, None), True, "corrupt"),
    (_msg().replace(b'"', b"'"), (None, None, None), True, "corrupt"),
    (b" \n\t", (None, None, None), True, "corrupt"),
    (_msg(Date="0000000000001705314600000"), (T1030, "S01.WA", 10.5), False, None),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(0, i, dt.datetime(2024, 1, 15, 10, 47), case[0]) for i, case in enumerate(CASES)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary")
    return {r.kafka_offset: r for r in classify_messages(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_message_rules(classified, i):
    _, (date, symbol, close), corrupt, why = CASES[i]
    row = classified[i]
    assert (row.date, row.symbol, row.close, row.corrupt, row.reason) == (date, symbol, close, corrupt, why)


def test_decoder_matches_plain_python_on_every_landed_record(spark):
    for scale in ("sf0.01", "odd"):
        path = f"{data_dir(scale)}/feed_records.parquet"
        got = {(r.kafka_partition, r.kafka_offset): tuple(r)[3:] for r in
               decode_messages(spark.read.parquet(path)).collect()}
        table = pq.read_table(path, columns=["kafka_partition", "kafka_offset", "value"]).to_pylist()
        assert len(got) == len(table)
        for rec in table:
            want = decode(rec["value"])
            assert got[(rec["kafka_partition"], rec["kafka_offset"])] == want, rec["value"][:200]


def test_rejects_match_plain_python(spark):
    path = f"{data_dir('sf0.01')}/feed_records.parquet"
    got = {(r.kafka_partition, r.kafka_offset): (r.reason, r.raw) for r in
           rejected_records(classify_messages(spark.read.parquet(path))).collect()}
    want = {}
    for rec in pq.read_table(path, columns=["kafka_partition", "kafka_offset", "value"]).to_pylist():
        why = reason(rec["value"], decode(rec["value"]))
        if why:
            raw = None if rec["value"] is None else rec["value"].decode("utf-8", errors="replace")
            want[(rec["kafka_partition"], rec["kafka_offset"])] = (why, raw)
    assert got == want


def test_encode_then_decode_returns_the_bar(spark):
    bars = spark.createDataFrame(
        [(T1030, "S01.WA", 10.5, 11.0, 9.5, 10.0, 1200.0),
         (T1030, "S02.WA", None, 0.1 + 0.2, 1e-7, 123456789.123456789, None),
         (dt.datetime(1969, 12, 31, 23, 59), "S03.WA", float("nan"), 1.0, 1.0, 1.0, 0.0)],
        "date timestamp_ntz, symbol string, close double, high double, low double, open double, volume double")
    enc = bars.select(encode_bar(*[F.col(c) for c in bars.columns]).alias("value"),
                      F.lit(0).alias("kafka_partition"), F.lit(0).cast("bigint").alias("kafka_offset"),
                      F.current_timestamp().alias("kafka_ts"))
    back = decode_messages(enc).select("date", "symbol", "close", "high", "low", "open", "volume", "corrupt")
    want = [(*r[:2], *[None if v != v else v for v in r[2:]], False) for r in bars.collect()]
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == sorted(want, key=lambda r: r[1])
    text = json.loads(enc.first().value.decode())
    assert list(text) == ["Date", "Symbol", "Close", "High", "Low", "Open", "Volume"]
    assert text["Date"] == 1705314600000


def test_rejected_records_are_recovered_when_only_their_form_is_wrong(spark):
    # Made-up payloads, partly malformed on purpose.
    good = '{"Date": 1705312800000, "Symbol": "A", "Close": 1.5}'
    payloads = {
        1: f" [{good}] ", 2: good.upper(), 3: good.replace("1.5", '"-1.5e0"'), 4: f"[{good}, {good}]", 5: f"[[{good}]]",
        6: good.replace("1.5", '"1,5"'), 7: good.replace("1.5", '"01"'), 8: good.replace("Date", "date"),
        9: good.replace('"Close"', '"close": 2, "Close"').replace("Date", "date"), 10: "", 11: "no json",
        12: '{"date": 1705312800000, "SYMBOL": "\\"close\\": \\"1\\"", "extra": {"close": "1"}}',
        13: good.replace('"A"', "7").replace("Date", "date"),
    }
    records = spark.createDataFrame([(0, k, dt.datetime(2024, 1, 15), v.encode()) for k, v in payloads.items()],
                                    "kafka_partition int, kafka_offset long, kafka_ts timestamp, value binary")
    rejects = messages.rejected_records(messages.classify_messages(records))
    assert rejects.count() == len(payloads)
    found = {r.kafka_offset: (r.symbol, r.close) for r in messages.recovered_records(rejects).collect()}
    assert found == {1: ("A", 1.5), 2: ("A", 1.5), 3: ("A", -1.5), 8: ("A", 1.5), 12: ('"close": "1"', None)}


def test_a_recovered_record_replaces_no_newer_value(spark):
    found = warehouse.quarantine_recovery(spark, data_dir("sf0.01"))
    valid = warehouse.valid_records(spark, data_dir("sf0.01"))
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    last = valid.unionByName(found.drop("current")).groupBy("date", "symbol").agg(F.max(order).alias("last"))
    checked = found.join(last, ["date", "symbol"]).where(F.col("current") != (F.col("last") == order))
    assert found.count() > 0 and checked.isEmpty()
