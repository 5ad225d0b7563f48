import datetime as dt
import json
import math
import os

import pytest

from pyspark.sql import functions as F

from barflow.operators import bars
from barflow.operators.messages import decode_messages
from barflow.plans import producer, streams, warehouse
from barflow.sources.tables import FEED_RECORD_SCHEMA, StreamSource
from barflow.streaming import monitors
from barflow.streaming.sinks import Trigger, await_all, start_batches, start_file_append
from tests.conftest import data_dir
from tests.sqlcheck import duck

SF = "sf0.01"


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(None if isinstance(v, float) and math.isnan(v) else
                         (round(v, 9) if isinstance(v, float) else v) for v in r))
    return sorted(out, key=repr)


def test_hourly_stream_equals_batch_rollup(spark):
    got = streams.stream_hourly_bars(spark, data_dir(SF))
    want = bars.bars_at_interval(warehouse.keyed_facts(spark, data_dir(SF)), 60)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_latest_bar_stream_equals_batch(spark):
    got = streams.stream_latest_bar(spark, data_dir(SF))
    kf = warehouse.keyed_facts(spark, data_dir(SF))
    want = kf.groupBy("symbol").agg(F.max_by(F.struct(*kf.columns), "date").alias("r")).select("r.*")
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_reject_count_stream_equals_batch(spark):
    got = streams.stream_reject_counts(spark, data_dir(SF))
    want = warehouse.message_rejects(spark, data_dir(SF)).groupBy("reason").agg(
        F.count(F.lit(1)).alias("records"), F.max("kafka_ts").alias("last_ts"))
    assert _rows(got) == _rows(want)


def test_topic_scan_delivers_every_record_once(spark):
    got = streams.message_stream_scan(spark, data_dir(SF))
    want = spark.read.parquet(f"{data_dir(SF)}/feed_records.parquet").select(*got.columns)
    assert got.count() == want.count() == got.select("kafka_partition", "kafka_offset").distinct().count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_watermarked_dates_are_unique_and_known(spark):
    got = streams.watermarked_date_dedup(spark, data_dir(SF))
    assert got.count() == got.select("datetime").distinct().count()
    assert got.exceptAll(warehouse.date_dim_build(spark, data_dir(SF))).isEmpty()


def test_latency_quantiles_lie_near_the_exact_ones(spark):
    latencies = warehouse.feed_latency(spark, data_dir(SF)).groupBy(F.to_date("date").alias("day")).agg(
        F.sort_array(F.collect_list("latency_s")).alias("sorted"))
    rows = warehouse.approx_latency_quantiles(spark, data_dir(SF)).join(latencies, "day").collect()
    assert rows
    for r in rows:
        assert r.n == len(r.sorted) and r.max_s == r.sorted[-1]
        for share, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            at, slack = share * r.n, 2 + r.n // 1000
            assert r.sorted[max(0, int(at) - slack)] <= value <= r.sorted[min(r.n - 1, int(at) + slack)]


def _message(t, sym, close):
    # A made-up feed message.
    ms = int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    return json.dumps({"Date": ms, "Symbol": sym, "Close": close, "High": close, "Low": close, "Open": close,
                       "Volume": 1.0}).encode()


def test_monitors_across_batches_with_late_corrections(spark, scratch):
    t10, t15, t1001 = (dt.datetime(2024, 1, 15, 10, 0), dt.datetime(2024, 1, 15, 15, 0),
                       dt.datetime(2024, 1, 15, 10, 1))
    kts = dt.datetime(2024, 1, 15, 9)
    batches = [[(t10, "A", 1.0), (t10, "B", 2.0)], [(t15, "A", 3.0)], [(t10, "A", 4.0), (t1001, "A", 5.0)]]
    landing = os.path.join(scratch, "landing")
    offset = 0
    for b in batches:
        rows = []
        for t, s, c in b:
            rows.append((0, offset, kts + dt.timedelta(minutes=offset), "stock_data", None, _message(t, s, c)))
            offset += 1
        spark.createDataFrame(rows, FEED_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    source = StreamSource(path=landing, schema=FEED_RECORD_SCHEMA, max_per_trigger=1)
    load = streams.run_warehouse_load(spark, source, os.path.join(scratch, "load"))
    assert load.fact_table(spark).count() == 5
    keyed = {(r.date, r.symbol): r.close for r in load.keyed_facts(spark).collect()}
    assert keyed == {(t10, "A"): 4.0, (t10, "B"): 2.0, (t15, "A"): 3.0, (t1001, "A"): 5.0}
    assert sorted(r.datetime for r in load.date_table(spark).collect()) == [t10, t1001, t15]
    assert load.keyed_dates(spark).count() == 3

    hourly = monitors.versioned_table(os.path.join(scratch, "hourly"), ["symbol", "bucket_start"],
                                      monitors.HOURLY_VALUES)
    minutes = monitors.minute_table(os.path.join(scratch, "minutes"))
    await_all([start_batches(monitors.valid_records(source.read(spark)), os.path.join(scratch, "hourly-cp"),
                             Trigger(), "hourly_test", monitors.hourly_refresher(minutes, hourly))])
    got = {(r.symbol, r.bucket_start): (r.open, r.close, r.bars) for r in hourly.read(spark).collect()}
    assert got[("A", t10)] == (4.0, 5.0, 2)
    assert got[("A", t15)] == (3.0, 3.0, 1)


def test_published_messages_decode_to_the_feed(spark):
    published = producer.minute_feed_publish(spark, data_dir(SF))
    feed = producer.delayed_minute_feed(spark, data_dir(SF))
    assert published.count() == feed.count()
    assert published.select("seq").distinct().count() == published.count()
    decoded = decode_messages(published.select(F.lit(0).alias("kafka_partition"), F.col("seq").alias("kafka_offset"),
                                               F.current_timestamp().alias("kafka_ts"), "value", "run_id"))
    assert decoded.where("corrupt").isEmpty()
    back = decoded.select("date", "symbol", "close", "high", "low", "open", "volume")
    assert _rows(back) == _rows(feed.select(*back.columns))


def test_seq_follows_tick_run_symbol(spark):
    enc = producer.encode_messages(spark, data_dir(SF)).join(
        producer.delayed_minute_feed(spark, data_dir(SF)).select("run_id", "symbol", "tick"), ["run_id", "symbol"])
    rows = [(r.tick, r.run_id, r.symbol, r.seq) for r in enc.collect()]
    assert [r[3] for r in sorted(rows)] == sorted(r[3] for r in rows)


def test_approximations_stay_within_their_bounds(spark):
    con = duck(data_dir(SF))
    from barflow.plans.warehouse_sql import FEED_CTES
    exact = dict(con.execute(f"WITH {FEED_CTES} SELECT CAST(date AS DATE), count(DISTINCT symbol) FROM valid "
                             "GROUP BY ALL").fetchall())
    for r in warehouse.approx_distinct_symbols_daily(spark, data_dir(SF)).collect():
        assert abs(r.est_symbols - exact[r.day]) <= max(1, math.ceil(0.05 * exact[r.day]))
    vols = {}
    for r in warehouse.keyed_facts(spark, data_dir(SF)).where("volume IS NOT NULL").collect():
        vols.setdefault(r.symbol, []).append(r.volume)
    for r in warehouse.approx_volume_quantiles(spark, data_dir(SF)).collect():
        values = sorted(vols[r.symbol])
        assert r.n == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= math.ceil(0.01 * len(values))


def test_facts_by_current_symbol_keeps_every_fact(spark):
    got = warehouse.facts_by_current_symbol(spark, data_dir(SF))
    assert got.count() == warehouse.keyed_facts(spark, data_dir(SF)).count()
    assert got.where("current_symbol IS NULL").isEmpty()


def _landed(spark, scratch):
    landing = os.path.join(scratch, "landing")
    t = dt.datetime(2024, 1, 15, 10, 0)
    rows = [(0, i, t + dt.timedelta(minutes=20 + i), "stock_data", None, _message(t + dt.timedelta(minutes=i), "A", 1.0))
            for i in range(5)]
    spark.createDataFrame(rows, FEED_RECORD_SCHEMA).coalesce(1).write.parquet(landing)
    return StreamSource(path=landing, schema=FEED_RECORD_SCHEMA)


def test_the_keyed_store_can_be_switched_off(spark, scratch):
    source = _landed(spark, scratch)
    load = streams.run_warehouse_load(spark, source, os.path.join(scratch, "load"), keyed_store=False)
    assert load.fact_table(spark).count() == 5 and load.date_table(spark).count() == 5
    with pytest.raises(FileNotFoundError):
        load.keyed_facts(spark)


def test_only_rejects_keep_their_payload_in_staging(spark, scratch):
    source = _landed(spark, scratch)
    # A broken message made up for the test.
    broken = [(0, 5, dt.datetime(2024, 1, 15, 10, 30), "stock_data", None, b"{broken")]
    spark.createDataFrame(broken, FEED_RECORD_SCHEMA).write.mode("append").parquet(source.path)
    load = streams.run_warehouse_load(spark, source, os.path.join(scratch, "load"), keyed_store=False)
    staged = spark.read.parquet(load.layout.staged).where("value IS NOT NULL")
    assert [(r.reason, bytes(r.value)) for r in staged.collect()] == [("corrupt", b"{broken")]
    assert [r.raw for r in load.quarantine(spark).collect()] == ["{broken"]


def test_compaction_keeps_the_keyed_rows(spark, scratch):
    source = _landed(spark, scratch)
    load = streams.run_warehouse_load(spark, source, os.path.join(scratch, "load"))
    before_facts, before_dates = _rows(load.keyed_facts(spark)), _rows(load.keyed_dates(spark))
    load.compact_keyed(spark)
    assert _rows(load.keyed_facts(spark)) == before_facts
    assert _rows(load.keyed_dates(spark)) == before_dates


def test_bar_times_behind_the_watermark_are_dropped(spark, scratch):
    start = dt.datetime(2024, 1, 15, 10)
    times = [start, start + dt.timedelta(days=5), start + dt.timedelta(hours=1), start + dt.timedelta(days=5, hours=1)]
    for i, t in enumerate(times):
        spark.createDataFrame([(0, i, t, "topic", None, _message(t, "A", 1.0))], FEED_RECORD_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/topic")
        source = StreamSource(path=f"{scratch}/topic", schema=FEED_RECORD_SCHEMA)
        seen = monitors.watermarked_dates(source.read(spark), "1 day")
        await_all([start_file_append(seen, f"{scratch}/dates", f"{scratch}/checkpoint", Trigger(), "late_dates")])
    found = {r.datetime for r in spark.read.parquet(f"{scratch}/dates").collect()}
    assert found == {times[0], times[1], times[3]}
