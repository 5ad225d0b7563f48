"""Tables of several files, loads on other paths, failures, and keyed tables after a crash."""

import datetime as dt
import glob
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from barflow.operators.analytics import forward_filled_minutes
from barflow.plans import streams, warehouse_sql
from barflow.sinks.tables import KeyedTable
from barflow.sources.tables import FEED_RECORD_SCHEMA, StreamSource
from barflow.streaming.sinks import Store, Trigger, await_all, await_any_failure, start_batches
from tests.conftest import data_dir
from tests.sqlcheck import compare, duck


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The small tables, with the streamed ones as folders of several files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for path in glob.glob(os.path.join(data_dir("sf0.001"), "*.parquet")):
        name = os.path.basename(path)
        if name in ("feed_records.parquet", "schedule_ticks.parquet"):
            spark.read.parquet(path).repartition(3).write.parquet(os.path.join(root, name))
        else:
            os.symlink(path, os.path.join(root, name))
    return root


@pytest.mark.parametrize("job", [
    streams.message_stream_scan, streams.stream_date_dedup, streams.date_dim_upsert, streams.warehouse_stream_load,
    streams.stream_hourly_bars, streams.stream_latest_bar, streams.stream_reject_counts, streams.stream_minute_feed])
def test_a_folder_of_files_streams_like_a_single_file(spark, folders, job):
    several, single = job(spark, folders), job(spark, data_dir("sf0.001"))
    assert several.exceptAll(single).isEmpty() and single.exceptAll(several).isEmpty() and not single.isEmpty()


def rates(spark):
    return spark.readStream.format("rate").option("rowsPerSecond", 5).load()


def test_the_first_failure_stops_slower_queries(spark, scratch):
    def fail(batch, number):
        raise ValueError("made to fail")

    trigger = Trigger(available_now=False, interval="1 second")
    slow = start_batches(rates(spark), f"{scratch}/slow", trigger, "slow", lambda batch, number: None)
    broken = start_batches(rates(spark), f"{scratch}/broken", trigger, "broken", fail)
    began = time.time()
    with pytest.raises(Exception, match="made to fail"):
        await_all([slow, broken])
    assert time.time() - began < 30 and not slow.isActive


def test_a_continuous_load_outlives_queries_that_ended_before(spark, scratch):
    trigger = Trigger(available_now=False, interval="1 second")
    earlier = start_batches(rates(spark), f"{scratch}/earlier", trigger, "earlier", lambda batch, number: None)
    earlier.stop()
    seen = []

    def note(batch, number):
        seen.append(number)
        if len(seen) == 3:
            raise ValueError("made to end")

    with pytest.raises(Exception, match="made to end"):
        await_any_failure([start_batches(rates(spark), f"{scratch}/own", trigger, "own", note)])
    assert len(seen) == 3


def test_loads_on_uri_roots_have_tables_of_their_own(spark, scratch):
    source = StreamSource(path=os.path.join(data_dir("sf0.001"), "feed_records.parquet*"), schema=FEED_RECORD_SCHEMA)
    loads = [streams.run_warehouse_load(spark, source, f"file://{scratch}/{name}-prod", keyed_store=False)
             for name in ("a", "b")]
    assert loads[0].layout.database != loads[1].layout.database
    assert loads[0].fact_table(spark).count() == loads[1].fact_table(spark).count() > 0


@pytest.mark.parametrize("format", ["orc", "csv", "json"])
def test_every_file_format_gives_the_same_facts_back(spark, scratch, format):
    source = StreamSource(path=os.path.join(data_dir("odd"), "feed_records.parquet*"), schema=FEED_RECORD_SCHEMA)
    load = streams.run_warehouse_load(spark, source, f"{scratch}/load", keyed_store=False, store=Store(format))
    assert glob.glob(f"{scratch}/load/warehouse/stock_data_fact/*.{format}*")
    con = duck(data_dir("odd"))
    compare(load.fact_table(spark), con, warehouse_sql.APPENDED_FACTS)
    compare(load.date_table(spark), con, warehouse_sql.CALENDAR_OF_BAR_TIMES)
    compare(spark.table(f"{load.layout.database}.stock_data_fact"), con, warehouse_sql.APPENDED_FACTS)


class LineStore(DataSource):
    """A made-up connector that takes batches only, as many do: it appends rows to one folder of text files per table."""

    @classmethod
    def name(cls):
        return "lines"

    def schema(self):
        return "line string"

    def writer(self, schema, overwrite):
        return LineWriter(os.path.join(self.options["root"], self.options["tablename"]))


class LineWriter(DataSourceWriter):
    def __init__(self, folder):
        self.folder = folder

    def write(self, rows):
        os.makedirs(self.folder, exist_ok=True)
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as out:
            out.writelines(f"{row[0]}\n" for row in rows)
        return WriterCommitMessage()


def test_append_sinks_reach_a_store_that_takes_batches_only(spark, scratch):
    spark.dataSource.register(LineStore)
    source = StreamSource(path=os.path.join(data_dir("sf0.001"), "feed_records.parquet*"), schema=FEED_RECORD_SCHEMA)
    store = Store("lines", {"root": f"{scratch}/store"}, table_option="tableName")
    load = streams.run_warehouse_load(spark, source, f"{scratch}/load", store=store)
    times = [r.date for r in load.keyed_facts(spark).select("date").distinct().collect()]
    for table in ("stock_data_fact", "date_dim"):
        lines = [line.strip() for path in glob.glob(f"{scratch}/store/{table}/*") for line in open(path)]
        assert set(lines) == set(map(str, times)) and (table == "stock_data_fact" or len(lines) == len(times))


def test_an_unknown_store_stops_the_load(spark, scratch):
    source = StreamSource(path=os.path.join(data_dir("sf0.001"), "feed_records.parquet*"), schema=FEED_RECORD_SCHEMA)
    with pytest.raises(Exception, match="nosuchstore"):
        streams.run_warehouse_load(spark, source, f"{scratch}/load", keyed_store=False, store=Store("nosuchstore"))


def keyed(scratch):
    return KeyedTable(f"{scratch}/table", ["k"], ["v"], ["n"], partition_by=["day"])


def rows(spark, first, last, n):
    return spark.range(first, last, 1, 4).select(F.col("id").alias("k"), F.lit(n).alias("v"), F.lit(n).alias("n"),
                                                 (F.col("id") % 2).alias("day"))


def test_a_keyed_table_holds_winners_in_few_files(spark, scratch):
    table = keyed(scratch)
    table.write_batch(rows(spark, 0, 100, 1).union(rows(spark, 0, 100, 2)), 0)
    assert spark.read.parquet(table.log_path).count() == 100
    assert len(glob.glob(f"{table.log_path}/batch_id=0/day=0/*.parquet")) == 1
    assert {r.v for r in table.read(spark).collect()} == {2}


def test_a_keyed_table_without_rows_is_empty(spark, scratch):
    table = keyed(scratch)
    table.write_batch(rows(spark, 0, 0, 1), 0)
    assert table.read(spark).columns == ["k", "v"] and table.read(spark).count() == 0


def test_compaction_leaves_out_a_batch_that_broke_off(spark, scratch):
    table = keyed(scratch)
    table.write_batch(rows(spark, 0, 4, 1), 0)
    table.write_batch(rows(spark, 4, 6, 1), 1)
    os.remove(f"{table.log_path}/batch_id=1/_SUCCESS")
    assert table.compact(spark) == 0
    table.write_batch(rows(spark, 4, 10, 1), 1)
    assert table.read(spark).count() == 10
    assert table.compact(spark) == 1 and table.read(spark).count() == 10


def test_compaction_leaves_untouched_days_as_they_are(spark, scratch):
    table = KeyedTable(f"{scratch}/days", ["k"], ["v"], ["seq"], partition_by=["day"])

    def batch(day, values, seq):
        return spark.createDataFrame([(k, v, seq, day) for k, v in values.items()], "k long, v long, seq long, day date")

    first, second, third = (dt.date(2024, 1, n) for n in (1, 2, 3))
    table.write_batch(batch(first, {1: 10, 2: 20}, 1).union(batch(second, {3: 30}, 1)), 0)
    assert table.files_due(spark) == 2 and table.compact(spark) == 0
    table.write_batch(batch(second, {3: 31, 4: 40}, 2).union(batch(third, {5: 50}, 2)), 1)
    expected = {1: 10, 2: 20, 3: 31, 4: 40, 5: 50}
    assert {r.k: r.v for r in table.read(spark).collect()} == expected
    # Two new log files and the second day's snapshot file.
    assert table.files_due(spark) == 3 and table.compact(spark) == 1
    assert sorted(p for p in os.listdir(f"{table.snapshot_path}/upto=1") if "=" in p) == ["day=2024-01-02", "day=2024-01-03"]
    assert {r.k: r.v for r in table.read(spark).collect()} == expected
    assert {r.k: r.v for r in table.read(spark, where=F.col("day") == first).collect()} == {1: 10, 2: 20}
    # A batch without rows, and a compaction without a new batch, change nothing.
    table.write_batch(batch(third, {9: 9}, 3).where("false"), 2)
    assert table.compact(spark) == 2 and table.compact(spark) == 2 and table.files_due(spark) == 0
    assert {r.k: r.v for r in table.read(spark).collect()} == expected


def test_a_backlog_is_folded_as_batch_by_batch(spark, scratch):
    changes = [(0, 1, 1, 10), (0, 2, 1, 20), (0, 3, 2, 30), (1, 3, 2, 31), (1, 4, 3, 40), (3, 1, 1, 11), (3, 5, 3, 50)]
    df = spark.createDataFrame([(b, k, v, b, dt.date(2024, 1, day)) for b, k, day, v in changes],
                               "batch_id int, k long, v long, seq long, day date")
    single, backlog = (KeyedTable(f"{scratch}/{name}", ["k"], ["v"], ["seq"], partition_by=["day"]) for name in ("one", "all"))
    replaced = {}
    for number in (0, 1, 3):
        single.write_batch(df.where(F.col("batch_id") == number), number)
        replaced[number] = single.files_due(spark)
        single.compact(spark)
    jobs = []
    written = KeyedTable._write_numbered
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "_write_numbered", lambda self, *args: jobs.append(args[2]) or written(self, *args))
        backlog.write_batches(df)
        assert backlog.compact_each(spark) == replaced
        assert jobs == ["batch_id", "upto"]

    def snapshots(table):
        return sorted((r.upto, r.day, r.k, r.v, r.seq) for r in spark.read.parquet(table.snapshot_path).collect())

    assert snapshots(backlog) == snapshots(single)
    assert sorted(backlog.read(spark).collect()) == sorted(single.read(spark).collect())
    assert backlog.compact_each(spark) == {}
    # A later batch is folded into the snapshot that is there.
    for table in (single, backlog):
        table.write_batch(df.where("batch_id = 1").withColumn("seq", F.lit(9)), 4)
    due = single.files_due(spark)
    assert single.compact(spark) == 4 and backlog.compact_each(spark) == {4: due}
    assert snapshots(backlog) == snapshots(single)


def test_the_last_bar_of_a_minute_fills_it(spark):
    day = dt.datetime(2024, 1, 15, 16, 57)
    bars = [(day, "A", 1.0), (day + dt.timedelta(seconds=15), "A", 2.0), (day + dt.timedelta(minutes=2), "A", 3.0)]
    filled = forward_filled_minutes(spark.createDataFrame(bars, "date timestamp_ntz, symbol string, close double"))
    assert [(r.minute.minute, r.close, r.filled) for r in filled.orderBy("minute").collect()] == [
        (57, 2.0, False), (58, 2.0, True), (59, 3.0, False)]
