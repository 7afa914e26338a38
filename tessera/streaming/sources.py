"""Streaming sources.

Tables land as Parquet folders (or single files); reading one as a stream
picks up files as they arrive.  Broker and socket sources are declared here
too; their transports need connector jars or a live endpoint.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tessera.storage import is_directory


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table (a folder, or one file) as a stream with its own
    schema.  ``max_files_per_trigger`` bounds each micro-batch."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder``, one row per line."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(folder)


def kafka_source(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to one broker topic; rows have the record layout (key,
    value, topic, partition, offset, timestamp, timestampType)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def kafka_assign_source(spark: SparkSession, servers: str, topic: str,
                        starts: dict[int, int]) -> DataFrame:
    """Read given partitions of a topic from given offsets (-2 = earliest)."""
    assign = json.dumps({topic: sorted(int(p) for p in starts)})
    offsets = json.dumps({topic: {str(p): int(o) for p, o in starts.items()}})
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("assign", assign)
        .option("startingOffsets", offsets)
        .load()
    )


def socket_source(spark: SparkSession, host: str, port: int, timestamps: bool = False) -> DataFrame:
    """Text lines from a TCP socket, optionally with their arrival time."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", int(port))
        .option("includeTimestamp", str(bool(timestamps)).lower()).load()
    )
