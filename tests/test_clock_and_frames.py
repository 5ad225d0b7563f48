import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from barflow.functions.clock import wall_clock, wall_to_instant
from barflow.operators.feed import gate_ticks
from barflow.operators.vendor import FrameLayoutError, frame_codes, unpivot_frames


@pytest.mark.parametrize("tick,passes,target", [
    ("2024-01-15 09:14:59", False, None),
    ("2024-01-15 09:15:00", True, "2024-01-15 08:59:00"),
    ("2024-01-13 12:00:45", True, "2024-01-13 11:44:00"),
    ("2024-01-15 17:15:59", True, "2024-01-15 16:59:00"),
    ("2024-01-15 17:16:00", False, None),
])
def test_gate_and_lag(spark, tick, passes, target):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(tick),)], "tick timestamp_ntz")
    row = gate_ticks(df).first()
    assert row.passes == passes
    assert row.target == (dt.datetime.fromisoformat(target) if target else None)


@pytest.mark.parametrize("utc,wall", [
    ("2024-01-15 09:30", "2024-01-15 10:30"),
    ("2024-07-15 08:30", "2024-07-15 10:30"),
    ("2024-10-27 00:30", "2024-10-27 02:30"),
    ("2024-10-27 01:30", "2024-10-27 02:30"),
])
def test_wall_clock(spark, utc, wall):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(utc).replace(tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(wall_clock(F.col("t")).alias("w")).first().w == dt.datetime.fromisoformat(wall)


def test_wall_clock_does_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 15, 8, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(wall_clock(F.col("t")).alias("w")).select("w", wall_to_instant(F.col("w")).alias("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.w == dt.datetime(2024, 7, 15, 10, 30)


FIELDS = ["close", "high", "low", "open", "volume", "dividends", "stock_splits"]


def _frames(spark, values_by_code):
    cols = ["frame_id bigint", "fetched_at timestamp", "bar_start timestamp"]
    row = [1, dt.datetime(2024, 1, 15, 12), dt.datetime(2024, 1, 15, 9, 30)]
    for code, values in values_by_code.items():
        for f, v in zip(FIELDS, values):
            cols.append(f"{f}_{code} double")
            row.append(v)
    return spark.createDataFrame([tuple(row)], ", ".join(cols))


def test_unpivot_rules(spark):
    nan, none = math.nan, None
    frames = _frames(spark, {
        "aaa": [1.0, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0],
        "bbb": [none, none, none, none, none, none, none],
        "ccc": [nan, nan, nan, nan, nan, nan, nan],
        "ddd": [none, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0],
        "eee": [none, none, none, none, none, 0.4, nan],
    })
    rows = {r.symbol: r for r in unpivot_frames(frames).collect()}
    assert sorted(rows) == ["AAA.WA", "DDD.WA", "EEE.WA"]
    assert rows["DDD.WA"].close is None and rows["DDD.WA"].high == 2.0
    assert [rows["EEE.WA"][f] for f in FIELDS[:5]] == [None] * 5
    assert "dividends" not in unpivot_frames(frames).columns


def test_wrong_frame_layout_fails(spark):
    good = _frames(spark, {"aaa": [1.0] * 7})
    assert frame_codes(good) == ["aaa"]
    with pytest.raises(FrameLayoutError):
        frame_codes(good.drop("volume_aaa"))
    with pytest.raises(FrameLayoutError):
        frame_codes(good.withColumn("close_aaa", F.lit("x")))
