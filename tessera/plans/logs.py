"""Jobs over the keyed message log and the received text lines, as batch
tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import aggregates, logs
from tessera.sources import records
from tessera.storage import read_table, scratch_dir


def record_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys and values decoded to text (or 4-byte ints for 'numbers')."""
    return records.decode_records(read_table(spark, base_dir, "log_records"))


RECORD_DECODE_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN topic = 'numbers' AND octet_length(key) = 4 THEN
            CAST(CASE WHEN CAST(('0x' || hex(key)) AS BIGINT) >= 2147483648
                      THEN CAST(('0x' || hex(key)) AS BIGINT) - 4294967296
                      ELSE CAST(('0x' || hex(key)) AS BIGINT) END AS INTEGER) END AS key_int,
       CASE WHEN topic <> 'numbers' THEN decode(key) END AS key_text,
       decode(value) AS value_text, "timestamp"
FROM log_records
"""


def record_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines -> records with a 4-byte int key and a UTF-8 value."""
    lines = read_table(spark, base_dir, "feed_lines")
    return records.encode_records(lines, "line_id", "value", "lines", keep=("line_id",))


RECORD_ENCODE_SQL = """
SELECT line_id, 'lines' AS topic,
       unhex(lpad(hex(line_id & 4294967295), 8, '0')) AS key,
       encode(value) AS value
FROM feed_lines
"""


def row_multiplicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct log record with the number of identical rows."""
    return aggregates.row_multiplicity(read_table(spark, base_dir, "log_records"))


ROW_MULTIPLICITY_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, count(*) AS n
FROM log_records GROUP BY ALL
"""


def salary_compaction(staff_pay: DataFrame) -> DataFrame:
    """Latest salary per employee key from staff-pay records (deletes
    honoured), with the value's single JSON field split into name and amount."""
    latest = logs.compact_by_key(staff_pay, "key", "value", "offset", carry=("partition",))
    pair = F.from_json(F.col("value").cast("string"), "map<string,string>")
    return latest.select(
        F.col("key").cast("string").alias("employee_key"),
        F.map_keys(pair)[0].alias("name"),
        F.map_values(pair)[0].cast("long").alias("amount"),
        "partition", "offset",
    )


def salary_log_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staff-pay log compacted to the latest value per employee."""
    log = read_table(spark, base_dir, "log_records")
    return salary_compaction(log.where(F.col("topic") == "staff-pay"))


SALARY_LOG_COMPACTION_SQL = """
WITH r AS (SELECT DISTINCT key, value, "partition", "offset" FROM log_records
           WHERE topic = 'staff-pay'),
     l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM r)
SELECT decode(key) AS employee_key,
       json_keys(decode(value))[1] AS name,
       CAST(json_extract_string(decode(value), '$.*')[1] AS BIGINT) AS amount,
       "partition", "offset"
FROM l WHERE rn = 1 AND value IS NOT NULL
"""


def pay_history(staff_pay: DataFrame, block: int = logs.OFFSET_BLOCK) -> DataFrame:
    """Every version of each employee's name and amount: the record that opened
    it and the one that replaced or ended it.  Records that repeat what is in
    force change nothing; those without a key are skipped."""
    pair = F.from_json(F.col("value").cast("string"), "map<string,string>")
    told = logs.dedupe_records(staff_pay.where("key IS NOT NULL")).select(
        F.col("key").cast("string").alias("employee_key"), "offset", "timestamp",
        F.when(F.col("value").isNotNull(), F.struct(
            F.map_keys(pair)[0].alias("name"), F.map_values(pair)[0].cast("long").alias("amount"))).alias("pay"))
    return logs.value_history(told, "employee_key", "pay", block=block).select(
        "employee_key", "version", "pay.name", "pay.amount", F.col("begun.offset").alias("from_offset"),
        F.col("begun.timestamp").alias("valid_from"), F.col("ended.offset").alias("to_offset"), F.col("ended.timestamp").alias("valid_to"))


def salary_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's pay history, rebuilt from the staff-pay log."""
    return pay_history(read_table(spark, base_dir, "log_records").where(F.col("topic") == "staff-pay"))


SALARY_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT decode(key) AS k, decode(value) AS v, "offset" AS o, "timestamp" AS t FROM log_records
           WHERE topic = 'staff-pay' AND key IS NOT NULL),
     p AS (SELECT k, o, t, v IS NULL AS gone, json_keys(v)[1] AS name,
                  CAST(json_extract_string(v, '$.*')[1] AS BIGINT) AS amount FROM r),
     b AS (SELECT *, lag(gone, 1, true) OVER w AS was_gone, lag(name) OVER w AS old_name, lag(amount) OVER w AS old_amount
           FROM p WINDOW w AS (PARTITION BY k ORDER BY o)),
     c AS (SELECT *, lead(o) OVER w AS to_o, lead(t) OVER w AS to_t FROM b
           WHERE gone <> was_gone OR (NOT gone AND (name IS DISTINCT FROM old_name OR amount IS DISTINCT FROM old_amount))
           WINDOW w AS (PARTITION BY k ORDER BY o))
SELECT k AS employee_key, CAST(row_number() OVER (PARTITION BY k ORDER BY o) AS INTEGER) AS version, name, amount,
       o AS from_offset, t AS valid_from, to_o AS to_offset, to_t AS valid_to
FROM c WHERE NOT gone
"""


def topic_partition_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: offset range, gaps, late records and time span."""
    return logs.partition_offset_report(read_table(spark, base_dir, "log_records"))


TOPIC_PARTITION_OFFSETS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records),
     w AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM r)
SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS n_missing,
       count(*) FILTER (WHERE "timestamp" < prev_max) AS n_late,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM w GROUP BY topic, "partition"
"""


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: landed rows, distinct records, repeats and NULL values."""
    return logs.delivery_report(read_table(spark, base_dir, "log_records"))


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT topic, count(*) AS n_rows,
       count(DISTINCT ("partition", "offset")) AS n_records,
       count(*) - count(DISTINCT ("partition", "offset")) AS n_repeats,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM log_records GROUP BY topic
"""


def replay_numbers(log: DataFrame, starts: Mapping[int, int] | None = None) -> DataFrame:
    """The 'numbers' topic, decoded: all of it, or the partitions in ``starts``
    from their start offsets on."""
    numbers = log.where(F.col("topic") == "numbers")
    kept = logs.dedupe_records(numbers) if starts is None else logs.replay_from_offsets(numbers, starts)
    return kept.select(
        "partition", "offset", records.decode_int_key("key").alias("key_int"),
        F.col("value").cast("string").alias("value"), "timestamp",
    )


def offset_replay(spark: SparkSession, base_dir: str,
                  starts: Mapping[int, int] | None = None) -> DataFrame:
    """Replay the numbers topic; by default every partition from the earliest offset."""
    return replay_numbers(read_table(spark, base_dir, "log_records"), starts)


OFFSET_REPLAY_SQL = """
SELECT DISTINCT "partition", "offset",
       CAST(CASE WHEN CAST(('0x' || hex(key)) AS BIGINT) >= 2147483648
                 THEN CAST(('0x' || hex(key)) AS BIGINT) - 4294967296
                 ELSE CAST(('0x' || hex(key)) AS BIGINT) END AS INTEGER) AS key_int,
       decode(value) AS value, "timestamp"
FROM log_records WHERE topic = 'numbers'
"""

# Topic -> search index.
POST_INDEXES = {"feed-posts": "index1"}


def post_documents(log: DataFrame) -> DataFrame:
    feed = log.where(F.col("topic") == "feed-posts").withColumn(
        "payload", records.unwrap_envelope(F.col("value").cast("string"))
    )
    return logs.search_documents(feed, POST_INDEXES, "payload")


def post_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed-post records as search documents, also written as bulk-load
    lines to a fresh folder."""
    docs = post_documents(read_table(spark, base_dir, "log_records"))
    logs.bulk_lines(docs).write.mode("errorifexists").text(scratch_dir(spark, "post_bulk"))
    return docs


POST_SEARCH_INDEX_SQL = """
SELECT DISTINCT 'index1' AS "index",
       topic || '+' || CAST("partition" AS VARCHAR) || '+' || CAST("offset" AS VARCHAR) AS doc_id,
       CAST(json_extract(decode(value), '$.payload') AS VARCHAR) AS document
FROM log_records WHERE topic = 'feed-posts'
"""
