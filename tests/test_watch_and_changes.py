"""Monitors over many batches and restarts, table differences, and price reversals against a plain walk."""

import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from barflow.operators import analytics
from barflow.plans import producer_sql, streams, warehouse, warehouse_sql
from barflow.sinks.tables import fact_keyed_table
from barflow.sources.tables import FEED_RECORD_SCHEMA, SCHEDULE_TICK_SCHEMA, StreamSource
from tests.conftest import data_dir
from tests.sqlcheck import compare, duck
from tests.test_plans import formatted_plan

SMALL = "sf0.001"


def land(spark, name, order, landing, first, last, parts=6):
    """Write some of the parts that a table is cut into by ``order``, one file each, in order."""
    rows = spark.read.parquet(os.path.join(data_dir(SMALL), f"{name}.parquet"))
    ranked = rows.withColumn("_part", F.expr(f"ntile({parts}) OVER (ORDER BY {order})"))
    for part in range(first, last + 1):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(landing)


def test_silences_are_raised_once_over_batches_and_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    source = StreamSource(path=landing, schema=FEED_RECORD_SCHEMA, max_per_trigger=1)
    for first, last in ((1, 3), (4, 4), (5, 6)):
        land(spark, "feed_records", "kafka_ts, kafka_partition, kafka_offset", landing, first, last)
        silence = streams.watch_silence(spark, source, f"{scratch}/watch")
    assert silence.alerts.read(spark).count() > 0
    compare(silence.alerts.read(spark), duck(data_dir(SMALL)), warehouse_sql.SILENT_SYMBOLS)


@pytest.mark.parametrize("ahead", ["runs", "records"])
def test_deliveries_do_not_depend_on_which_stream_is_ahead(spark, scratch, ahead):
    sources = {"runs": StreamSource(path=f"{scratch}/runs", schema=SCHEDULE_TICK_SCHEMA, max_per_trigger=2),
               "records": StreamSource(path=f"{scratch}/records", schema=FEED_RECORD_SCHEMA, max_per_trigger=1)}
    tables = {"runs": ("schedule_ticks", "logical_ts, run_id"),
              "records": ("feed_records", "kafka_ts, kafka_partition, kafka_offset")}
    behind = "records" if ahead == "runs" else "runs"
    for stream, first, last in ((ahead, 1, 3), (behind, 1, 1), (ahead, 4, 4), (behind, 2, 4)):
        land(spark, *tables[stream], f"{scratch}/{stream}", first, last, parts=4)
        if stream == behind:
            report = streams.watch_deliveries(spark, sources["runs"], sources["records"], f"{scratch}/watch")
    assert report.where("on_time > 0").count() > 0
    compare(report, duck(data_dir(SMALL)), producer_sql.DELIVERED_RUNS)


def test_planted_differences_are_found_and_equal_days_are_left_out(spark, scratch):
    start = dt.datetime(2024, 1, 1, 10)
    rows = [(start + dt.timedelta(days=d, minutes=m), s, 1.0, 2.0, None, 3.0, float(m), dt.datetime(2024, 3, 1), 0, m)
            for d in range(10) for m in range(0, 180, 20) for s in ("A", "a ")]
    schema = ("date timestamp_ntz, symbol string, close double, high double, low double, open double, volume double, "
              "kafka_ts timestamp, kafka_partition int, kafka_offset long")
    old = spark.createDataFrame(rows, schema).withColumn("day", F.to_date("date"))
    at = lambda day, minute, symbol: (F.col("date") == F.lit(start + dt.timedelta(days=day, minutes=minute)).cast(
        "timestamp_ntz")) & (F.col("symbol") == symbol)
    # One measure moves to another column, one fact goes, one appears.
    new = (old.withColumns({"low": F.when(at(3, 20, "A"), F.col("high")).otherwise(F.col("low")),
                            "high": F.when(at(3, 20, "A"), None).otherwise(F.col("high"))})
           .where(~at(5, 40, "a ")).withColumn("symbol", F.when(at(7, 60, "A"), "B").otherwise(F.col("symbol"))))
    tables = [fact_keyed_table(f"{scratch}/{name}") for name in ("old", "new")]
    for table, copy in zip(tables, (old, new)):
        table.write_batch(copy, 0)
    found = warehouse.diff_keyed_facts(spark, *tables)
    assert sorted((r.date.day, r.symbol, r.change, r.fields, r.old_close, r.new_close) for r in found.collect()) == [
        (4, "A", "changed", ["high", "low"], 1.0, 1.0), (6, "a ", "removed", None, 1.0, None),
        (8, "A", "removed", None, 1.0, None), (8, "B", "added", None, None, 1.0)]
    back = {(r.symbol, r.change) for r in warehouse.diff_keyed_facts(spark, *tables[::-1]).collect()}
    assert back == {("A", "changed"), ("a ", "added"), ("A", "added"), ("B", "removed")}
    assert warehouse.diff_keyed_facts(spark, tables[0], tables[0]).isEmpty()
    assert len(re.findall(r"PartitionFilters: .*day#\d+ IN \(2024-01-04,2024-01-06,2024-01-08\)", formatted_plan(found))) >= 2


def plain_reversals(bars, n):
    """Walk one day's closes and compare each series of steps with the next."""
    series = []
    for (_, a), (_, b), i in zip(bars, bars[1:], range(len(bars))):
        way = (b > a) - (b < a)
        if series and series[-1][0] == way:
            series[-1][2] = i + 1
        else:
            series.append([way, i, i + 1])
    return [(bars[s2][0], "bottom" if w2 == 1 else "top", bars[s2][1], *bars[s1], *bars[e2])
            for (w1, s1, e1), (w2, s2, e2) in zip(series, series[1:])
            if w1 * w2 == -1 and e1 - s1 >= n and e2 - s2 >= n]


@pytest.mark.parametrize("n", [1, 2, 3])
def test_reversals_equal_a_plain_walk(spark, n):
    chance = random.Random(n)
    rows = []
    for symbol in ("A", "B"):
        for day in (1, 2):
            close, way = 50.0, 1
            for minute in range(200):
                way = -way if chance.random() < 0.3 else way
                close += way * chance.choice([0, 1, 1, 1, 1])
                rows.append((dt.datetime(2024, 1, day, 9) + dt.timedelta(minutes=minute), symbol,
                             close if chance.random() < 0.95 else None))
    facts = spark.createDataFrame(rows, "date timestamp_ntz, symbol string, close double").repartition(3)
    expected = []
    for symbol in ("A", "B"):
        for day in (1, 2):
            bars = [(t, c) for t, s, c in rows if s == symbol and t.day == day and c is not None]
            expected += [(symbol, *r) for r in plain_reversals(bars, n)]
    assert expected and sorted(map(tuple, analytics.reversals(facts, n).collect())) == sorted(expected)
