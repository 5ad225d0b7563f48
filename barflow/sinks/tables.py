"""File-backed warehouse sinks that survive retries and restarts.

``BatchAppendTable`` writes each micro-batch into its own folder named by
batch id, overwriting it, so a batch retried after a failure replaces its
earlier partial write instead of adding to it.

``KeyedTable`` is a keyed store on plain files: every batch appends its rows
with an ordering column to a change log, and readers see one row per key,
the greatest in that order.  Replaying rows changes nothing, because a
replayed row carries the same order.  ``compact`` folds the log into a
snapshot: the partitions that new batches touch are written to a new folder,
and all others stay where they are, so its work follows the changes and
readers never see a half-written table.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from barflow import settings
from barflow.operators.common import latest_by, null_safe_equal


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a path pattern, on any file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [f.getPath().toString() for f in found]


def _numbers(spark: SparkSession, pattern: str) -> list[int]:
    """The numbers in the folder names ``<label>=<number>`` of the paths that match a pattern."""
    return [int(re.findall(r"=(\d+)", path)[-1]) for path in _paths(spark, pattern)]


def _finished(spark: SparkSession, path: str, label: str) -> list[int]:
    return _numbers(spark, f"{path}/{label}=*/_SUCCESS")


def _finish(spark: SparkSession, path: str, label: str, numbers: Sequence[int]) -> None:
    """Mark the folders ``<label>=<number>`` as finished, in the order given."""
    files = spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for number in numbers:
        files.create(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{label}={number}/_SUCCESS")).close()


@dataclass
class BatchAppendTable:
    """An append-only table with exactly one copy of each batch."""

    path: str
    partition_by: Sequence[str] = ()

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        writer = df.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        rows = _read_or_none(spark, self.path)
        if rows is None:
            raise FileNotFoundError(self.path)
        return rows.drop("batch_id")

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{self.path}/batch_id={batch_id}")


@dataclass
class KeyedTable:
    """Latest row per key over an append-only change log.

    ``order`` names the columns that decide the winner; they are stored in the
    log.  ``partition_by`` lays the log out by a coarse column, such as the
    day, so that readers of a range prune the rest.
    """

    path: str
    keys: Sequence[str]
    values: Sequence[str]
    order: Sequence[str]
    partition_by: Sequence[str] = ()

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def _stored(self) -> list[str]:
        """The columns beside the keys: values, order and partition columns."""
        return list(dict.fromkeys(c for c in (*self.values, *self.order, *self.partition_by) if c not in self.keys))

    def _write(self, rows: DataFrame, path: str) -> None:
        """Write one row per key.  Rows of a partition are gathered, so that it gets few files."""
        latest = latest_by(rows, list(self.keys), list(self.order), self._stored)
        if self.partition_by:
            latest.hint("rebalance", *self.partition_by).write.mode("overwrite") \
                .partitionBy(*self.partition_by).parquet(path)
        else:
            latest.write.mode("overwrite").parquet(path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select(*self.keys, *self._stored)
        # An empty partitioned write leaves no file to read the columns from.
        rows.limit(0).write.mode("ignore").parquet(f"{self.path}/columns")
        self._write(rows, f"{self.log_path}/batch_id={batch_id}")

    def _write_numbered(self, rows: DataFrame, path: str, label: str, numbers: Sequence[int]) -> None:
        """Write one row per key and number in the column ``label``; all numbers in one job, each to its own folder."""
        apart = [label, *self.partition_by]
        latest = latest_by(rows, [label, *self.keys], list(self.order), self._stored)
        latest.hint("rebalance", *apart).write.mode("append").partitionBy(*apart).parquet(path)
        _finish(rows.sparkSession, path, label, numbers)

    def write_batches(self, df: DataFrame) -> None:
        """Write a backlog of batches, numbered in the column ``batch_id``, in one job.  ``df`` is read twice."""
        numbers = sorted(n for n, in df.select("batch_id").distinct().collect())
        rows = df.select("batch_id", *self.keys, *self._stored)
        rows.drop("batch_id").limit(0).write.mode("ignore").parquet(f"{self.path}/columns")
        self._write_numbered(rows, self.log_path, "batch_id", numbers)

    @property
    def snapshot_path(self) -> str:
        return f"{self.path}/snapshot"

    def _folders(self, spark: SparkSession, path: str, label: str) -> list[tuple[int, str, str]]:
        """Number, partition and folder of each partition that the finished writes ``<label>=<number>`` hold."""
        finished = set(_finished(spark, path, label))
        found = []
        for folder in _paths(spark, f"{path}/{label}=*" + "".join(f"/{c}=*" for c in self.partition_by)):
            number, partition = re.search(rf"/{label}=(\d+)((?:/[^/]+=[^/]*)*)$", folder).groups()
            if int(number) in finished:
                found.append((int(number), partition, folder))
        return sorted(found)

    def _snapshot(self, spark: SparkSession) -> dict[str, str]:
        """The newest folder of each partition in the snapshot."""
        return {partition: folder for _, partition, folder in self._folders(spark, self.snapshot_path, "upto")}

    def _stored_rows(self, spark: SparkSession, snapshot: list[str], log: DataFrame | None) -> DataFrame:
        columns = _read_or_none(spark, f"{self.path}/columns")
        if columns is None:
            raise FileNotFoundError(self.path)
        parts = [columns]
        if snapshot:
            parts.append(spark.read.option("basePath", self.snapshot_path).parquet(*snapshot).drop("upto"))
        if log is not None:
            parts.append(log.drop("batch_id"))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def changes(self, spark: SparkSession) -> DataFrame:
        """The snapshot plus the log rows written after it."""
        upto = max(_finished(spark, self.snapshot_path, "upto"), default=-1)
        log = _read_or_none(spark, self.log_path)
        return self._stored_rows(spark, list(self._snapshot(spark).values()),
                                 None if log is None else log.where(F.col("batch_id") > upto))

    def batch_report(self, spark: SparkSession) -> DataFrame:
        """Per logged batch with rows: how many keys it replaced and added, and the table's rows after it."""
        carried = (spark.read.parquet(self.log_path).groupBy(*self.keys)
                   .agg(F.array_sort(F.collect_set("batch_id")).alias("batches"))
                   .select(F.posexplode("batches").alias("earlier", "batch_id")))
        counts = carried.groupBy("batch_id").agg(F.count_if(F.col("earlier") > 0).alias("rows_replaced"),
                                                 F.count_if(F.col("earlier") == 0).alias("rows_added"))
        # One row per batch, so a single window is small.
        so_far = Window.partitionBy(F.lit(0)).orderBy("batch_id")
        return counts.withColumn("total_rows", F.sum("rows_added").over(so_far))

    def read(self, spark: SparkSession, with_order: bool = False, within: DataFrame | None = None,
             where: Column | None = None) -> DataFrame:
        """Latest row per key.

        ``within`` holds values of some partition columns, and ``where`` is a
        condition on them; only the partitions that meet it are read.
        """
        rows = self.changes(spark)
        if where is not None:
            rows = rows.where(where)
        if within is not None:
            rows = rows.join(within, within.columns, "left_semi")
        extra = [c for c in self.order if c not in self.keys]
        latest = latest_by(rows, list(self.keys), list(self.order), [*self.values, *extra])
        return latest if with_order else latest.select(*self.keys, *self.values)

    def _span(self, spark: SparkSession) -> tuple[int, int]:
        """The last batch in the snapshot, and the last one that can be folded.

        A batch counts as finished once its job has committed; one that is
        being written, or broke off, stays in the log with all later ones.
        """
        done = set(_finished(spark, self.log_path, "batch_id"))
        broken = min(set(_numbers(spark, f"{self.log_path}/batch_id=*")) - done, default=None)
        last = max((b for b in done if broken is None or b < broken), default=-1)
        return max(_finished(spark, self.snapshot_path, "upto"), default=-1), last

    def _due(self, spark: SparkSession) -> tuple[int, list[str], list[str]]:
        """The last batch that can be folded, and the snapshot and log folders that this replaces."""
        upto, last = self._span(spark)
        log = [x for x in self._folders(spark, self.log_path, "batch_id") if upto < x[0] <= last]
        touched = {partition for _, partition, _ in log}
        snapshot = [folder for partition, folder in self._snapshot(spark).items() if partition in touched]
        return max(last, upto), snapshot, [folder for _, _, folder in log]

    def files_due(self, spark: SparkSession) -> int:
        """How many files the next compaction replaces."""
        _, snapshot, log = self._due(spark)
        return sum(len(_paths(spark, f"{folder}/part-*")) for folder in snapshot + log)

    def compact(self, spark: SparkSession) -> int:
        """Fold the finished batches into the snapshot and return the last one's id, or -1 if there is none.

        Only partitions that these batches touch are read and written.
        """
        last, snapshot, log = self._due(spark)
        if last not in _finished(spark, self.snapshot_path, "upto") and last >= 0:
            batches = spark.read.option("basePath", self.log_path).parquet(*log) if log else None
            self._write(self._stored_rows(spark, snapshot, batches), f"{self.snapshot_path}/upto={last}")
        return last


    def _files(self, spark: SparkSession, path: str, label: str) -> Counter:
        """The number of files per number and partition of the writes ``<label>=<number>``."""
        files = _paths(spark, f"{path}/{label}=*" + "".join(f"/{c}=*" for c in self.partition_by) + "/part-*")
        found = (re.search(rf"/{label}=(\d+)((?:/[^/]+=[^/]*)*)/part-[^/]*$", file).groups() for file in files)
        return Counter((int(number), partition) for number, partition in found)

    def compact_each(self, spark: SparkSession) -> dict[int, int]:
        """Fold a backlog of finished batches one after another, and return how many files each of them replaced.

        Every batch gets the snapshot that ``compact`` leaves if it runs right
        after that batch, but all snapshots are written in one job: a row goes
        to each later batch that touches its partition.
        """
        upto, last = self._span(spark)
        if last <= upto:
            return {}
        log = spark.read.parquet(self.log_path).where(F.col("batch_id").between(upto + 1, last))
        parts = list(self.partition_by)
        touched = log.groupBy(*[F.col(c).alias(f"_{c}") for c in parts]).agg(F.collect_set("batch_id").alias("_batches"))
        stored = self._stored_rows(spark, list(self._snapshot(spark).values()), None).withColumn("batch_id", F.lit(upto))
        rows = stored.unionByName(log).join(touched, null_safe_equal([F.col(c) for c in parts],
                                                                     [F.col(f"_{c}") for c in parts]))
        later = F.filter("_batches", lambda batch: batch >= F.col("batch_id"))
        numbers = [n for n in sorted(_finished(spark, self.log_path, "batch_id")) if upto < n <= last]
        self._write_numbered(rows.select(*self.keys, *self._stored, F.explode(later).alias("upto")),
                             self.snapshot_path, "upto", numbers)
        logged, newest, replaced = self._files(spark, self.log_path, "batch_id"), {}, dict.fromkeys(numbers, 0)
        for (number, partition), files in sorted(self._files(spark, self.snapshot_path, "upto").items()):
            if number in replaced:
                replaced[number] += logged[number, partition] + newest.get(partition, 0)
            newest[partition] = files
        return replaced


def fact_keyed_table(path: str) -> KeyedTable:
    """Facts keyed by bar time and symbol, laid out by day; the last record in feed order wins."""
    return KeyedTable(path, ["date", "symbol"], list(settings.BAR_FIELDS), list(settings.FEED_ORDER),
                      partition_by=["day"])


def stock_dim_table(path: str) -> KeyedTable:
    """Companies keyed by symbol; the newest version wins."""
    return KeyedTable(path, ["symbol"], ["name", "sector", "industry", "exchange"], ["updated_at", "profile_id"])


def exchange_dim_table(path: str) -> KeyedTable:
    """Exchanges keyed by code; the newest version wins."""
    return KeyedTable(path, ["exchange"], ["country", "currency"], ["updated_at", "venue_id"])


WAREHOUSE_DDL = {
    "stock_data_fact": "date TIMESTAMP_NTZ, symbol STRING, close DOUBLE, high DOUBLE, low DOUBLE, "
                       "open DOUBLE, volume DOUBLE",
    "date_dim": "datetime TIMESTAMP_NTZ, date DATE, year INT, month INT, day INT, quarter INT, week INT, "
                "weekday INT, hour INT, minute INT, second INT",
    "stock_info_dim": "symbol STRING, name STRING, sector STRING, industry STRING, exchange STRING",
    "exchange_info_dim": "exchange STRING, country STRING, currency STRING",
}


def _quoted(value: str) -> str:
    """A value as an SQL text literal."""
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def create_warehouse(spark: SparkSession, database: str, location: str,
                     stored: dict[str, tuple[str, dict]] | None = None) -> list[str]:
    """Create the warehouse namespace and its four tables if they are absent.

    ``stored`` gives the file format and options of tables that are not in Parquet.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, columns in WAREHOUSE_DDL.items():
        format, options = (stored or {}).get(name, ("parquet", {}))
        pairs = ", ".join(f"'{k}' {_quoted(v)}" for k, v in options.items())
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING {format} "
                  f"{f'OPTIONS ({pairs}) ' if pairs else ''}LOCATION '{location}/{name}'")
    return list(WAREHOUSE_DDL)


def replace_rows(rows: DataFrame, database: str, name: str, location: str) -> None:
    """Make ``rows`` the content of a warehouse table.

    They go to a new folder below ``location``, and the table then points
    there, so a reader sees the old rows or the new ones and no file is
    overwritten.
    """
    folder = f"{location}/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    rows.sparkSession.sql(f"ALTER TABLE `{database}`.`{name}` SET LOCATION '{folder}'")


def publish_messages(messages: DataFrame, path: str | None = None, format: str = "parquet",
                     options: dict | None = None) -> bool:
    """Append messages to the topic table in one distributed write.

    With ``format="kafka"`` the ``value`` column goes to the topic named in
    ``options``; otherwise the rows land as files under ``path``.  Nothing is
    written, and False returned, when there are no messages.
    """
    messages = messages.persist()
    try:
        if messages.isEmpty():
            return False
        _publish(messages, path, format, options or {})
        return True
    finally:
        messages.unpersist()


def _publish(messages: DataFrame, path: str | None, format: str, options: dict) -> None:
    if format == "kafka":
        messages.select("value").write.format("kafka").options(**options).save()
    else:
        messages.write.mode("append").format(format).options(**options).save(path)
