"""Batch and streaming readers of the landed tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a data folder.
Readers select only the columns a job names, so the scan reads no others.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

FEED_RECORD_SCHEMA = StructType([
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("kafka_ts", TimestampType()),
    StructField("topic", StringType()),
    StructField("msg_key", BinaryType()),
    StructField("value", BinaryType()),
])

SCHEDULE_TICK_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("dag_id", StringType()),
    StructField("logical_ts", TimestampType()),
    StructField("queued_at", TimestampType()),
    StructField("started_at", TimestampType()),
    StructField("try_number", IntegerType()),
    StructField("run_type", StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def feed_records(spark, data_dir, columns=("kafka_partition", "kafka_offset", "kafka_ts", "value")):
    """The landed topic."""
    return read_table(spark, data_dir, "feed_records", columns)


def vendor_frames(spark, data_dir):
    return read_table(spark, data_dir, "vendor_frames")


def schedule_ticks(spark, data_dir):
    return read_table(spark, data_dir, "schedule_ticks")


def listing_snapshots(spark, data_dir):
    return read_table(spark, data_dir, "listing_snapshots")


def company_profiles(spark, data_dir):
    return read_table(spark, data_dir, "company_profiles")


def exchange_venues(spark, data_dir):
    return read_table(spark, data_dir, "exchange_venues")


def symbol_lists(spark, data_dir):
    return read_table(spark, data_dir, "symbol_lists")


@dataclass
class StreamSource:
    """Where a stream of landed records comes from.

    ``format`` is ``kafka`` for the topic itself, with the connector's options
    (``kafka.bootstrap.servers``, ``subscribe``); the Kafka columns are then
    renamed to the landed names.  Any file format reads a folder of landed
    files instead; ``columns`` are SQL expressions that give its rows the landed
    names where they have others.
    """

    path: str | None = None
    format: str = "parquet"
    schema: StructType | None = None
    options: dict = field(default_factory=dict)
    max_per_trigger: int | None = None
    columns: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(self.format)
        if self.format == "kafka":
            opts = {"startingOffsets": "earliest", "failOnDataLoss": "true", **self.options}
            if self.max_per_trigger:
                opts["maxOffsetsPerTrigger"] = str(self.max_per_trigger)
            df = reader.options(**opts).load()
            return df.selectExpr("partition AS kafka_partition", "offset AS kafka_offset",
                                 "timestamp AS kafka_ts", "topic", "key AS msg_key", "value")
        if self.schema is not None:
            reader = reader.schema(self.schema)
        opts = dict(self.options)
        if self.max_per_trigger:
            opts["maxFilesPerTrigger"] = str(self.max_per_trigger)
        files = reader.options(**opts).load(self.path)
        return files.selectExpr(*self.columns) if self.columns else files


def published_topic_source(path: str) -> StreamSource:
    """The messages that the publishing job wrote to a folder, as topic records stamped with their file's time."""
    return StreamSource(path=path, schema=StructType([StructField("seq", LongType()), StructField("value", BinaryType())]),
                        columns=("0 AS kafka_partition", "seq AS kafka_offset",
                                 "_metadata.file_modification_time AS kafka_ts", "value"))


def landed_table_stream(data_dir: str, name: str, schema: StructType, max_files: int | None = None) -> StreamSource:
    """A file stream over one landed table, whether it is a single file or a folder of files."""
    return StreamSource(path=f"{table_path(data_dir, name)}*", schema=schema, max_per_trigger=max_files)


def feed_stream_source(data_dir: str, max_files: int | None = None) -> StreamSource:
    return landed_table_stream(data_dir, "feed_records", FEED_RECORD_SCHEMA, max_files)
