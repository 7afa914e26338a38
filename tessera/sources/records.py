"""Encoding and decoding of keyed log records (the message-broker record
layout: key binary, value binary, topic, partition, offset, timestamp)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tessera.functions import json_string_literal

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_int_key(key: ColumnOrName) -> Column:
    """A 4-byte big-endian two's-complement key -> int (NULL if not 4 bytes)."""
    k = _col(key)
    unsigned = F.conv(F.hex(k), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(k) == 4, signed.cast("int"))


def encode_int_key(value: ColumnOrName) -> Column:
    """The low-order 4 bytes of an integer, big-endian (so it decodes as the
    value modulo 2^32 read as a signed int)."""
    low = _col(value).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(low), 8, "0"))


def decode_records(df: DataFrame, int_key_topics: tuple[str, ...] = ("numbers",)) -> DataFrame:
    """Keys and values as text; keys of ``int_key_topics`` as 4-byte ints."""
    int_topic = F.col("topic").isin(list(int_key_topics))
    return df.select(
        "topic", "partition", "offset",
        F.when(int_topic, decode_int_key("key")).alias("key_int"),
        F.when(~int_topic, F.col("key").cast("string")).alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
        "timestamp",
    )


def encode_records(df: DataFrame, key: ColumnOrName, value: ColumnOrName, topic: str,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows -> publishable records: 4-byte int key and UTF-8 value bytes."""
    return df.select(
        *keep, F.lit(topic).alias("topic"), encode_int_key(key).alias("key"),
        F.encode(_col(value), "UTF-8").alias("value"),
    )


def log_sink_writer(records: DataFrame, servers: str, topic: str) -> DataFrameWriter:
    """A configured batch writer that publishes ``key``/``value`` records to
    a broker topic; call ``.save()`` to send."""
    return (
        records.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", servers).option("topic", topic)
    )


def wrap_envelope(line: ColumnOrName, with_schema: bool = True) -> Column:
    """A text value as JSON: ``{"schema":{"type":"string","optional":false},
    "payload":LINE}``, or the bare JSON string without the envelope."""
    text = _col(line)
    if not with_schema:
        return F.when(text.isNotNull(), json_string_literal(text))
    schema = F.struct(F.lit("string").alias("type"), F.lit(False).alias("optional"))
    return F.when(
        text.isNotNull(), F.to_json(F.struct(schema.alias("schema"), text.alias("payload")))
    )


def unwrap_envelope(value_text: ColumnOrName, with_schema: bool = True) -> Column:
    """The payload of an enveloped value (JSON text for objects, the string
    itself for string payloads); or the string of a bare JSON value."""
    v = _col(value_text)
    if with_schema:
        return F.get_json_object(v, "$.payload")
    return F.get_json_object(F.concat(F.lit('{"v":'), v, F.lit("}")), "$.v")
