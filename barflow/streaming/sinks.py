"""Streaming writers shared by the jobs, each with its own checkpoint.

Append sinks to files use Spark's file sink, which commits each micro-batch in
its metadata log exactly once, so a batch retried after a failure is not
written twice and readers never see an uncommitted batch.  Other stores get
each micro-batch through their connector's batch writer; a batch that is
retried after the store has taken it is stored twice.  Keyed sinks go through
``foreachBatch`` into a ``KeyedTable`` whose per-batch folders are
overwritten on retry.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barflow.sinks.tables import KeyedTable


@dataclass
class Trigger:
    """``available_now`` runs until the input seen at start is processed; otherwise a fixed interval."""

    available_now: bool = True
    interval: str = "1 minute"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


# Formats that keep a table in a folder of files, and the options that bring every value back as it was written.
FILE_FORMATS = {
    "parquet": {}, "orc": {}, "avro": {}, "json": {},
    "csv": {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"', "multiLine": "true"},
}


@dataclass
class Store:
    """Where append sinks write: a Spark format and its options.

    A file format keeps each table in the folder it is given.  For any other
    connector ``table_option`` is the option that names the table, such as
    ``dbtable`` for JDBC or ``table`` for Cassandra.
    """

    format: str = "parquet"
    options: dict = field(default_factory=dict)
    table_option: str = "dbtable"

    @property
    def in_files(self) -> bool:
        return self.format.lower() in FILE_FORMATS

    @property
    def all_options(self) -> dict:
        return {**FILE_FORMATS.get(self.format.lower(), {}), **self.options}

    def start_append(self, df: DataFrame, table: str, path: str, checkpoint: str, trigger: Trigger,
                     name: str) -> StreamingQuery:
        """Append a stream to ``table``; a file format puts it under ``path``."""
        if self.in_files:
            return start_file_append(df, path, checkpoint, trigger, name, format=self.format, options=self.all_options)

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.format(self.format).options(**self.options).option(self.table_option, table).mode("append").save()

        return start_batches(df, checkpoint, trigger, name, write)

    def read(self, spark: SparkSession, table: str, path: str, schema: str) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.all_options)
        return reader.schema(schema).load(path) if self.in_files else reader.option(self.table_option, table).load()


def start_file_append(df: DataFrame, path: str, checkpoint: str, trigger: Trigger, name: str,
                      partition_by=(), format: str = "parquet", options: dict | None = None) -> StreamingQuery:
    """Append a stream to files under ``path``."""
    writer = (df.writeStream.format(format).outputMode("append").queryName(name)
              .option("path", path).option("checkpointLocation", checkpoint).options(**(options or {})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return trigger.apply(writer).start()


def start_keyed(df: DataFrame, table: KeyedTable, checkpoint: str, trigger: Trigger, name: str,
                prepare=None, output_mode: str = "append") -> StreamingQuery:
    """Feed each micro-batch, after ``prepare``, into a keyed table under the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(prepare(batch, batch_id) if prepare else batch, batch_id)

    writer = (df.writeStream.outputMode(output_mode).queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return trigger.apply(writer).start()


def start_batches(df: DataFrame, checkpoint: str, trigger: Trigger, name: str, writer,
                  output_mode: str = "append") -> StreamingQuery:
    """Hand each micro-batch and its id to ``writer``, which must be idempotent per batch id."""
    w = (df.writeStream.outputMode(output_mode).queryName(name)
         .option("checkpointLocation", checkpoint).foreachBatch(writer))
    return trigger.apply(w).start()


def _watch(queries: list[StreamingQuery], until) -> None:
    """Wait until ``until`` holds for the queries' activity; a failure or an interrupt stops them all."""
    try:
        while True:
            active = [q for q in queries if q.isActive]
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            if until(active):
                return
            active[0].awaitTermination(0.2)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for bounded queries to end; the first failure, of whichever query, stops the others and is raised."""
    _watch(queries, lambda active: not active)


def await_any_failure(queries: list[StreamingQuery]) -> None:
    """Wait for continuous queries until one of them ends; then stop the rest and raise its error, if any."""
    _watch(queries, lambda active: len(active) < len(queries))
