"""Streaming jobs: tables read as streams, processed incrementally with a
checkpoint per query, and delivered through idempotent versioned sinks.

Each job runs its queries until the available input is processed, then
returns the sink's table as a batch DataFrame.  Running a job again from the
same checkpoint continues where it stopped and applies nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import logs
from tessera.plans.logs import SALARY_LOG_COMPACTION_SQL
from tessera.plans.posts import TRACKED_TERMS, match_tracked_terms
from tessera.sources import records
from tessera.storage import scratch_dir, table_path
from tessera.streaming import runner, sinks, words
from tessera.streaming.sources import table_stream

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("count", T.LongType())])
WINDOWED_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("word", T.StringType()), T.StructField("count", T.LongType()),
])
TOTAL_SCHEMA = T.StructType([T.StructField("n", T.LongType())])


def _space_words_sql(col: str) -> str:
    """DuckDB: split on single spaces, dropping trailing empty pieces."""
    return (f"CASE WHEN {col} = '' THEN [''] WHEN rtrim({col}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({col}, ' '), ' ') END")


def _windows_sql(ts: str, slide: str) -> str:
    """DuckDB: the two window starts (size = 2 x slide) holding ``ts``."""
    return (f"unnest([time_bucket(INTERVAL '{slide}', {ts}) - INTERVAL '{slide}', "
            f"time_bucket(INTERVAL '{slide}', {ts})])")


def _stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, table_path(base_dir, name), max_files)


def _log_lines(log: DataFrame, topic: str) -> DataFrame:
    return log.where(F.col("topic") == topic)


def stream_sql_count(stream: DataFrame, view: str) -> DataFrame:
    """Running row total expressed as SQL text over a streaming view."""
    stream.createOrReplaceTempView(view)
    return stream.sparkSession.sql(f"SELECT count(*) AS n FROM {view}")


def count_logged_words(log: DataFrame, run: str) -> DataFrame:
    """Count the words of the file-lines topic in ``log``, any stream in the
    record layout (``streaming.sources.kafka_source`` gives one), together with a
    running record total in SQL.  Call it again with the same ``run`` folder to go
    on from its checkpoints."""
    spark = log.sparkSession
    lines = _log_lines(log, "file-lines").select(
        records.unwrap_envelope(F.col("value").cast("string")).alias("line"))
    counts, total = f"{run}/word_counts", f"{run}/record_total"
    runner.fan_out([
        runner.Branch("file_lines_word_count", words.word_count(words.words_of(lines, "line")),
                      "complete", sinks.snapshot_writer(counts)),
        runner.Branch("log_record_total", stream_sql_count(log, "log_records_stream"),
                      "complete", sinks.snapshot_writer(total)),
    ], f"{run}/checkpoints")
    return sinks.read_snapshot(spark, counts, WORD_COUNT_SCHEMA)


def kafka_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word counts over the payload lines of the file-lines topic."""
    return count_logged_words(_stream(spark, base_dir, "log_records"), scratch_dir(spark, "kafka_word_count"))


KAFKA_WORD_COUNT_SQL = f"""
WITH l AS (SELECT json_extract_string(decode(value), '$.payload') AS line
           FROM log_records WHERE topic = 'file-lines')
SELECT word, count(*) AS count
FROM (SELECT unnest({_space_words_sql('line')}) AS word FROM l WHERE line IS NOT NULL)
GROUP BY word
"""


def stream_sql_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of log rows through SQL over a streaming view."""
    log = _stream(spark, base_dir, "log_records")
    run = scratch_dir(spark, "stream_sql_total")
    branch = runner.Branch("log_rows_sql_total", stream_sql_count(log, "log_rows_stream"),
                           "complete", sinks.snapshot_writer(f"{run}/out"))
    runner.run_once(branch, f"{run}/checkpoint")
    return sinks.read_snapshot(spark, f"{run}/out", TOTAL_SCHEMA)


STREAM_SQL_TOTAL_SQL = """
SELECT count(*) AS n FROM log_records
"""


def count_logged_words_by_window(log: DataFrame, run: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Count the words of the numbers topic in ``log``, any stream in the record
    layout, per sliding window on record time; a second query keeps running
    totals.  Call it again with the same ``run`` folder to go on."""
    spark = log.sparkSession
    values = _log_lines(log, "numbers").select(
        F.col("value").cast("string").alias("text"), "timestamp",
        records.decode_int_key("key").alias("key_int"))
    w = words.words_of(values, "text", keep=["timestamp"])
    runner.fan_out([
        runner.Branch("numbers_windowed", words.windowed_word_count(w, "timestamp", size, slide),
                      "complete", sinks.snapshot_writer(f"{run}/windowed")),
        runner.Branch("numbers_word_totals", words.word_count(w), "complete",
                      sinks.snapshot_writer(f"{run}/totals")),
    ], f"{run}/checkpoints")
    return sinks.read_snapshot(spark, f"{run}/windowed", WINDOWED_SCHEMA)


def kafka_windowed_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of the numbers topic per sliding window, sorted by window and word."""
    log = _stream(spark, base_dir, "log_records")
    return count_logged_words_by_window(log, scratch_dir(spark, "kafka_windowed_word_count")).orderBy("window_start", "word")


KAFKA_WINDOWED_WORD_COUNT_SQL = f"""
WITH w AS (SELECT "timestamp" AS ts, unnest({_space_words_sql('decode(value)')}) AS word
           FROM log_records WHERE topic = 'numbers' AND value IS NOT NULL),
     s AS (SELECT {_windows_sql('ts', '5 seconds')} AS window_start, word FROM w)
SELECT window_start, window_start + INTERVAL '10 seconds' AS window_end, word, count(*) AS count
FROM s GROUP BY ALL ORDER BY window_start, word
"""


def count_line_words_by_window(lines: DataFrame, run: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Count the words of ``lines``, any stream of ``value`` and ``timestamp``
    (``streaming.sources.socket_source`` with time stamps gives one), per sliding
    window on arrival time.  Call it again with the same ``run`` folder to go on."""
    spark = lines.sparkSession
    w = words.words_of(lines, "value", keep=["timestamp"])
    branch = runner.Branch("lines_windowed", words.windowed_word_count(w, "timestamp", size, slide),
                           "complete", sinks.snapshot_writer(f"{run}/out"))
    runner.run_once(branch, f"{run}/checkpoint")
    return sinks.read_snapshot(spark, f"{run}/out", WINDOWED_SCHEMA)


def socket_windowed_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of received lines per sliding window, sorted by window and word."""
    lines = _stream(spark, base_dir, "feed_lines")
    return count_line_words_by_window(lines, scratch_dir(spark, "socket_windowed_word_count")).orderBy("window_start", "word")


SOCKET_WINDOWED_WORD_COUNT_SQL = f"""
WITH w AS (SELECT "timestamp" AS ts, unnest({_space_words_sql('value')}) AS word
           FROM feed_lines WHERE value IS NOT NULL),
     s AS (SELECT {_windows_sql('ts', '5 seconds')} AS window_start, word FROM w)
SELECT window_start, window_start + INTERVAL '10 seconds' AS window_end, word, count(*) AS count
FROM s GROUP BY ALL ORDER BY window_start, word
"""


def stream_fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two named queries over one line source, running word totals and
    windowed counts, each with its own checkpoint; both results as one table."""
    lines = _stream(spark, base_dir, "feed_lines")
    w = words.words_of(lines, "value", keep=["timestamp"])
    run = scratch_dir(spark, "stream_fan_out")
    runner.fan_out([
        runner.Branch("word_totals", words.word_count(w), "complete",
                      sinks.snapshot_writer(f"{run}/word_totals")),
        runner.Branch("windowed", words.windowed_word_count(w, "timestamp"), "complete",
                      sinks.snapshot_writer(f"{run}/windowed")),
    ], f"{run}/checkpoints")
    totals = sinks.read_snapshot(spark, f"{run}/word_totals", WORD_COUNT_SCHEMA).select(
        F.lit("word_totals").alias("query_name"),
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"), "word", "count")
    windowed = sinks.read_snapshot(spark, f"{run}/windowed", WINDOWED_SCHEMA).select(
        F.lit("windowed").alias("query_name"), "window_start", "window_end", "word", "count")
    return totals.unionByName(windowed)


STREAM_FAN_OUT_SQL = f"""
WITH w AS (SELECT "timestamp" AS ts, unnest({_space_words_sql('value')}) AS word
           FROM feed_lines WHERE value IS NOT NULL),
     s AS (SELECT {_windows_sql('ts', '5 seconds')} AS window_start, word FROM w)
SELECT 'word_totals' AS query_name, NULL::TIMESTAMPTZ AS window_start, NULL::TIMESTAMPTZ AS window_end,
       word, count(*) AS count
FROM w GROUP BY word
UNION ALL
SELECT 'windowed', window_start, window_start + INTERVAL '10 seconds', word, count(*)
FROM s GROUP BY window_start, word
"""

RECORD_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.StringType()),
])


def file_lines_to_records(spark: SparkSession, base_dir: str, with_schema: bool = True) -> DataFrame:
    """Tailed lines -> keyless records whose value wraps the line in a
    schema-and-payload JSON envelope (or bare JSON)."""
    lines = _stream(spark, base_dir, "feed_lines")
    recs = lines.where(F.col("value").isNotNull()).select(
        "line_id", F.lit("file-lines").alias("topic"), F.lit(None).cast("binary").alias("key"),
        records.wrap_envelope("value", with_schema).alias("value"))
    run = scratch_dir(spark, "file_lines_to_records")
    branch = runner.Branch("lines_to_records", recs, "append", sinks.append_writer(f"{run}/out"))
    runner.run_once(branch, f"{run}/checkpoint")
    runner.run_once(branch, f"{run}/checkpoint")
    return sinks.read_appended(spark, f"{run}/out", RECORD_SCHEMA)


FILE_LINES_TO_RECORDS_SQL = """
SELECT line_id, 'file-lines' AS topic, NULL::BLOB AS key,
       '{"schema":{"type":"string","optional":false},"payload":' || to_json(value) || '}' AS value
FROM feed_lines WHERE value IS NOT NULL
"""

SALARY_SCHEMA = T.StructType([
    T.StructField("employee_key", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("amount", T.LongType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

#: Micro-batches in which the salary log is read.
SALARY_BATCHES = 4


def salary_changes(staff_pay: DataFrame) -> DataFrame:
    """Latest record per employee key as an updating aggregate, keeping
    deletes (a NULL latest value) so the target can drop the key."""
    latest = staff_pay.groupBy("key").agg(
        F.max_by(F.struct("value", "offset", "partition"), "offset").alias("_last"))
    pair = F.from_json(F.col("_last.value").cast("string"), "map<string,string>")
    return latest.select(
        F.col("key").cast("string").alias("employee_key"),
        F.map_keys(pair)[0].alias("name"),
        F.map_values(pair)[0].cast("long").alias("amount"),
        F.col("_last.partition").alias("partition"),
        F.col("_last.offset").alias("offset"),
        F.col("_last.value").isNull().alias("deleted"),
    )


def run_salary_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files: int | None = None, run: Callable[[runner.Branch, str], None] = runner.run_once) -> None:
    """Process the available staff-pay records: append each key's latest state
    to the table of changes at ``target``.  ``run`` says how far to go."""
    log = table_stream(spark, source, max_files)
    changes = salary_changes(log.where(F.col("topic") == "staff-pay"))
    run(runner.Branch("salary_compaction", changes, "update", sinks.append_writer(target)), checkpoint)


def current_salaries(spark: SparkSession, target: str) -> DataFrame:
    """The salary in force of each employee, from the table of changes."""
    return sinks.read_latest(spark, target, SALARY_SCHEMA, ["employee_key"], deleted="deleted")


def salary_stream_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compacted salaries maintained from the log as an updating stream:
    run, stop after part of the log, restart from the checkpoint, and read the
    current rows.  A batch takes a share of the files, so that a log of many files
    needs no more batches than one of few."""
    run = scratch_dir(spark, "salary_stream")
    source = table_path(base_dir, "log_records")
    files = -(-len(spark.read.parquet(source).inputFiles()) // SALARY_BATCHES)
    run_salary_stream(spark, source, f"{run}/target", f"{run}/checkpoint", files, runner.run_first_batch)
    run_salary_stream(spark, source, f"{run}/target", f"{run}/checkpoint", files)
    return current_salaries(spark, f"{run}/target")


SALARY_STREAM_RESTART_SQL = SALARY_LOG_COMPACTION_SQL

# Payload fields written to the relational target.
POST_FIELDS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
])
POST_TARGET_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType())] + list(POST_FIELDS.fields))


def post_rows(log: DataFrame) -> DataFrame:
    """Whitelisted payload fields of feed-post records with their coordinates."""
    feed = log.where(F.col("topic") == "feed-posts")
    payload = F.from_json(records.unwrap_envelope(F.col("value").cast("string")), POST_FIELDS)
    return feed.select("topic", "partition", "offset", payload.alias("p")).select(
        "topic", "partition", "offset", *[F.col(f"p.{f}").alias(f) for f in POST_FIELDS.fieldNames()])


def run_post_upserts(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Append the available feed posts under ``source`` to the changes at
    ``target``, and return the current rows: one per (topic, partition, offset)."""
    rows = post_rows(table_stream(spark, source))
    runner.run_once(runner.Branch("post_upserts", rows, "append", sinks.append_writer(target)), checkpoint)
    return sinks.read_latest(spark, target, POST_TARGET_SCHEMA, logs.RECORD_ID)


def post_upsert_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed posts in a target keyed by (topic, partition, offset), where a
    record that is delivered again replaces its row."""
    run = scratch_dir(spark, "post_upsert")
    return run_post_upserts(spark, table_path(base_dir, "log_records"), f"{run}/target", f"{run}/checkpoint")


POST_UPSERT_SINK_SQL = """
WITH f AS (SELECT DISTINCT topic, "partition", "offset",
                  json_extract(decode(value), '$.payload') AS p
           FROM log_records WHERE topic = 'feed-posts')
SELECT topic, "partition", "offset", CAST(json_extract_string(p, '$.id') AS BIGINT) AS id,
       json_extract_string(p, '$.created_at') AS created_at, json_extract_string(p, '$.text') AS text,
       json_extract_string(p, '$.lang') AS lang,
       CAST(json_extract_string(p, '$.is_retweet') AS BOOLEAN) AS is_retweet
FROM f
"""


def _posts_schema(spark: SparkSession, base_dir: str) -> T.StructType:
    return spark.read.parquet(table_path(base_dir, "posts")).schema


def run_post_dedupe(spark: SparkSession, source: str, out: str, checkpoint: str,
                    schema: T.StructType) -> DataFrame:
    """Process the available posts under ``source`` into the deduplicated
    output (append mode, dedupe state in the checkpoint) and read it back."""
    posts = table_stream(spark, source)
    branch = runner.Branch("post_dedupe", posts.dropDuplicates(["id"]), "append",
                           sinks.append_writer(out))
    runner.run_once(branch, checkpoint)
    return sinks.read_appended(spark, out, schema)


def post_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post id from the feed read as a stream; a restart from
    the checkpoint emits nothing again."""
    run = scratch_dir(spark, "post_dedupe")
    source = table_path(base_dir, "posts")
    schema = _posts_schema(spark, base_dir)
    run_post_dedupe(spark, source, f"{run}/out", f"{run}/checkpoint", schema)
    return run_post_dedupe(spark, source, f"{run}/out", f"{run}/checkpoint", schema)


POST_DEDUPE_SQL = """
SELECT DISTINCT * FROM posts
"""

HOURLY_LANG_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("lang", T.StringType()),
    T.StructField("n_posts", T.LongType()), T.StructField("n_retweets", T.LongType()),
])


def run_posts_hourly(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Process the available posts under ``source`` into hourly distinct
    counts per language (complete mode) and read the latest snapshot."""
    posts = table_stream(spark, source).dropDuplicates(["id"])
    hourly = posts.groupBy(F.window("created_at", "1 hour").alias("w"), "lang").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if("is_retweet").alias("n_retweets"))
    result = hourly.select(F.col("w.start").alias("window_start"), "lang", "n_posts", "n_retweets")
    branch = runner.Branch("posts_hourly_by_lang", result, "complete", sinks.snapshot_writer(out))
    runner.run_once(branch, checkpoint)
    return sinks.read_snapshot(spark, out, HOURLY_LANG_SCHEMA)


def posts_hourly_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posts per UTC hour of creation and language, from the feed
    read as a stream (repeated deliveries counted once)."""
    run = scratch_dir(spark, "posts_hourly_by_lang")
    source = table_path(base_dir, "posts")
    run_posts_hourly(spark, source, f"{run}/out", f"{run}/checkpoint")
    return run_posts_hourly(spark, source, f"{run}/out", f"{run}/checkpoint")


POSTS_HOURLY_BY_LANG_SQL = """
SELECT time_bucket(INTERVAL '1 hour', created_at) AS window_start, lang,
       count(*) AS n_posts, count(*) FILTER (WHERE is_retweet) AS n_retweets
FROM (SELECT DISTINCT * FROM posts) GROUP BY ALL
"""


def watermarked_word_count(spark: SparkSession, base_dir: str, delay: str = "10 minutes",
                           size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Sliding-window word counts with a watermark bounding state; windows
    are emitted once final (append mode) and rows later than the watermark
    are dropped."""
    run = scratch_dir(spark, "watermarked_word_count")
    lines = _stream(spark, base_dir, "feed_lines").withWatermark("timestamp", delay)
    w = words.words_of(lines, "value", keep=["timestamp"])
    branch = runner.Branch("watermarked_words", words.windowed_word_count(w, "timestamp", size, slide),
                           "append", sinks.append_writer(f"{run}/out"))
    runner.run_once(branch, f"{run}/checkpoint")
    return sinks.read_appended(spark, f"{run}/out", WINDOWED_SCHEMA)


TRACKED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()), T.StructField("matched_terms", T.ArrayType(T.StringType())),
])


def run_tracked_terms(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Add the available posts under ``source`` that mention a tracked term to
    the output, once per post, and read it back."""
    matched = match_tracked_terms(table_stream(spark, source).dropDuplicates(["id"]), TRACKED_TERMS, "en")
    runner.run_once(runner.Branch("tracked_terms", matched, "append", sinks.append_writer(out)), checkpoint)
    return sinks.read_appended(spark, out, TRACKED_SCHEMA)


def tracked_term_feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tracked-term filter over the posts read as a stream, once per post."""
    run = scratch_dir(spark, "tracked_term_feed")
    return run_tracked_terms(spark, table_path(base_dir, "posts"), f"{run}/out", f"{run}/checkpoint")


TRACKED_TERM_FEED_STREAM_SQL = """
WITH t AS (
  SELECT DISTINCT id, created_at, text,
         list_sort(list_distinct(list_filter(
           regexp_split_to_array(lower(text), '[^\\p{L}\\p{Nd}]+'),
           lambda w: w IN ('programming', 'java', 'kafka', 'scala')))) AS matched_terms
  FROM posts WHERE lang = 'en')
SELECT * FROM t WHERE len(matched_terms) > 0
"""


TRAFFIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("n_records", T.LongType()), T.StructField("n_bytes", T.LongType()), T.StructField("alert", T.BooleanType()),
])


def watch_traffic(log: DataFrame, out: str, checkpoint: str, limit: int = 5) -> DataFrame:
    """Count the records and bytes of each topic and UTC hour in ``log``, any
    stream in the record layout, and return the latest counts.

    Repeated deliveries count once, and late records in their own hour, however
    late.  An hour is written to ``alerts`` below ``out`` once, when it reaches
    ``limit`` records.  Call it again to go on from the checkpoint."""
    spark = log.sparkSession
    length = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    hours = log.dropDuplicates(["topic", "partition", "offset"]).groupBy("topic", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count("*").alias("n_records"), F.sum(length).cast("long").alias("n_bytes"))
    counted = hours.select("topic", F.col("w.start").alias("window_start"), "n_records", "n_bytes",
                           (F.col("n_records") >= limit).alias("alert"))

    def save(latest: DataFrame, epoch: int) -> None:
        # One row per topic and hour, read for both outputs.
        latest = latest.persist()
        told = sinks.read_appended(latest.sparkSession, f"{out}/alerts", TRAFFIC_SCHEMA).select("topic", "window_start")
        sinks.write_batch(latest.where("alert").join(told, ["topic", "window_start"], "left_anti"), f"{out}/alerts", epoch)
        sinks.write_batch(latest, f"{out}/hours", epoch)
        latest.unpersist()

    runner.run_once(runner.Branch("log_traffic", counted, "complete", save), checkpoint)
    return sinks.read_snapshot(spark, f"{out}/hours", TRAFFIC_SCHEMA)


def log_traffic_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and bytes per topic and hour of the message log, read as a
    stream, with an alert for busy hours."""
    run = scratch_dir(spark, "log_traffic")
    return watch_traffic(table_stream(spark, table_path(base_dir, "log_records")), f"{run}/out", f"{run}/checkpoint")


LOG_TRAFFIC_ALERTS_SQL = """
SELECT topic, time_bucket(INTERVAL '1 hour', "timestamp") AS window_start, count(*) AS n_records,
       CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS n_bytes,
       count(*) >= 5 AS alert
FROM (SELECT DISTINCT * FROM log_records) GROUP BY ALL
"""
