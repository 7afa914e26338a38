import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans import streams
from tessera.plans.streams import WORD_COUNT_SCHEMA
from tessera.streaming import runner, sinks, words
from tessera.streaming.sources import table_stream, text_file_stream

LINES = ["a b", "b  c", "", "   ", "a", "c c a "]


def write_line_files(spark, folder):
    """One Parquet file per line, the fourth one arriving out of order."""
    base = datetime(2024, 1, 1)
    for i, line in enumerate(LINES):
        ts = base + timedelta(seconds=7 * i - (40 if i == 3 else 0))
        spark.createDataFrame([(i, line, ts)], "line_id long, value string, timestamp timestamp") \
            .coalesce(1).write.mode("append").parquet(folder)


def batch_counts(spark, folder):
    lines = spark.read.parquet(folder)
    return {r.word: r["count"] for r in words.word_count(words.words_of(lines, "value")).collect()}


def test_stream_equals_batch_across_a_restart(spark, tmp_folder):
    src = f"{tmp_folder}/lines"
    write_line_files(spark, src)
    out, ckpt = f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    stream = table_stream(spark, src, max_files_per_trigger=1)
    branch = runner.Branch("restart_counts", words.word_count(words.words_of(stream, "value")),
                           "complete", sinks.snapshot_writer(out))
    runner.run_once(branch, ckpt)
    first = sinks.committed_batches(spark, out)
    runner.run_once(branch, ckpt)
    assert sinks.committed_batches(spark, out) == first
    got = {r.word: r["count"] for r in sinks.read_snapshot(spark, out, WORD_COUNT_SCHEMA).collect()}
    assert got == batch_counts(spark, src)


def test_windowed_counts_put_each_word_in_two_windows(spark, tmp_folder):
    src = f"{tmp_folder}/lines"
    write_line_files(spark, src)
    lines = spark.read.parquet(src)
    w = words.words_of(lines, "value", keep=["timestamp"])
    counted = words.windowed_word_count(w, "timestamp").collect()
    assert sum(r["count"] for r in counted) == 2 * w.count()
    assert all((r.window_end - r.window_start).total_seconds() == 10 for r in counted)


def test_latest_changes_survive_deletes_replays_and_new_columns(spark, tmp_folder):
    target = f"{tmp_folder}/target"
    write = sinks.append_writer(target)
    schema = T.StructType.fromDDL("k string, v int, extra int")

    def rows():
        got = [tuple(r) for r in sinks.read_latest(spark, target, schema, ["k"], deleted="gone").collect()]
        assert len(got) == len({k for k, _, _ in got})
        return {k: (v, extra) for k, v, extra in got}

    assert rows() == {}
    first = spark.createDataFrame([("a", 1, False), ("b", 2, False), ("d", 4, None), (None, 9, False)], "k string, v int, gone boolean")
    second = spark.createDataFrame([("a", 5, False, 7), ("b", None, True, None), ("c", 3, False, 8), ("c", 3, False, 8), (None, 8, False, 9)],
                                   "k string, v int, gone boolean, extra int")
    write(first, 0)
    assert rows() == {"a": (1, None), "b": (2, None), "d": (4, None), None: (9, None)}
    for _ in range(2):
        write(second, 1)
        assert rows() == {"a": (5, 7), "c": (3, 8), "d": (4, None), None: (8, 9)}
    write(spark.createDataFrame([("d", True)], "k string, gone boolean"), 2)
    write(first.limit(0), 3)
    write(spark.createDataFrame([("b", 6)], "k string, v int"), 4)
    assert rows() == {"a": (5, 7), "b": (6, None), "c": (3, 8), None: (8, 9)}


# Each job with the table it reads, the key that parts its arrivals, and how it runs.
RESTARTED = {
    "salaries": ("log_records", "offset", lambda spark, source, run: (
        streams.run_salary_stream(spark, source, f"{run}/out", f"{run}/state", max_files=1), streams.current_salaries(spark, f"{run}/out"))[1]),
    "upserts": ("log_records", "offset", lambda spark, source, run: streams.run_post_upserts(spark, source, f"{run}/out", f"{run}/state")),
    "dedupe": ("posts", "id", lambda spark, source, run: streams.run_post_dedupe(
        spark, source, f"{run}/out", f"{run}/state", spark.read.parquet(source).schema)),
    "hourly": ("posts", "id", lambda spark, source, run: streams.run_posts_hourly(spark, source, f"{run}/out", f"{run}/state")),
    "terms": ("posts", "id", lambda spark, source, run: streams.run_tracked_terms(spark, source, f"{run}/out", f"{run}/state")),
    "traffic": ("log_records", "offset", lambda spark, source, run: streams.watch_traffic(table_stream(spark, source), f"{run}/out", f"{run}/state")),
}


@pytest.mark.parametrize("job", sorted(RESTARTED))
def test_jobs_go_on_after_a_restart_and_ignore_redeliveries(spark, data_dir, tmp_folder, job):
    name, key, run = RESTARTED[job]
    table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    table.where(F.col(key) % 2 == 0).write.parquet(f"{tmp_folder}/arrivals")
    run(spark, f"{tmp_folder}/arrivals", f"{tmp_folder}/run")
    # The rest arrives, and everything else once more.
    table.write.mode("append").parquet(f"{tmp_folder}/arrivals")
    got = run(spark, f"{tmp_folder}/arrivals", f"{tmp_folder}/run")
    table.write.parquet(f"{tmp_folder}/whole")
    want = run(spark, f"{tmp_folder}/whole", f"{tmp_folder}/at-once")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
    if job != "upserts":
        kept = [f for _, _, names in os.walk(f"{tmp_folder}/run/state/state") for f in names]
        assert any(f.endswith((".changelog", ".zip")) for f in kept), "state is not kept on disk"


def test_a_failing_query_stops_the_others_at_once(spark, tmp_folder):
    rate = spark.readStream.format("rate").load()

    def fail(batch, epoch):
        raise ValueError("made to fail")

    good, bad = runner.Branch("endless", rate, "append", lambda batch, epoch: None), runner.Branch("broken", rate, "append", fail)
    began = time.time()
    with pytest.raises(RuntimeError, match="broken"):
        runner.fan_out([good, bad], f"{tmp_folder}/failing", available_now=False)
    assert time.time() - began < 60 and not runner.active_names(spark)


def test_waiting_for_any_query_ends_with_the_first(spark, tmp_folder):
    write_line_files(spark, f"{tmp_folder}/lines")
    rate = spark.readStream.format("rate").load()
    endless = runner.start(runner.Branch("endless", rate, "append", lambda batch, epoch: None), f"{tmp_folder}/a", available_now=False)
    short = runner.start(runner.Branch("short", table_stream(spark, f"{tmp_folder}/lines"), "append", lambda batch, epoch: None), f"{tmp_folder}/b")
    runner.wait([endless, short], until_any=True)
    assert not endless.isActive and not short.isActive and short.exception() is None


def test_duplicate_query_names_are_rejected(spark, tmp_folder):
    src = f"{tmp_folder}/lines"
    write_line_files(spark, src)
    stream = table_stream(spark, src)
    w = words.words_of(stream, "value")
    b = runner.Branch("same", words.word_count(w), "complete", sinks.snapshot_writer(f"{tmp_folder}/o"))
    with pytest.raises(ValueError):
        runner.fan_out([b, b], f"{tmp_folder}/ck")


def test_named_sink_into_memory(spark, tmp_folder):
    src = f"{tmp_folder}/lines"
    write_line_files(spark, src)
    counts = words.word_count(words.words_of(table_stream(spark, src), "value"))
    q = runner.sink(counts, "memory_counts", f"{tmp_folder}/ck", "complete", "memory", available_now=True)
    q.awaitTermination()
    got = {r.word: r["count"] for r in spark.table("memory_counts").collect()}
    assert got == batch_counts(spark, src)


def test_text_file_stream_counts_equal_batch(spark, tmp_folder):
    folder = f"{tmp_folder}/text"
    for line in LINES:
        spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(folder)
    stream = text_file_stream(spark, folder, max_files_per_trigger=2)
    out = f"{tmp_folder}/out"
    branch = runner.Branch("text_counts", words.word_count(words.words_of(stream, "value")),
                           "complete", sinks.snapshot_writer(out))
    runner.run_once(branch, f"{tmp_folder}/ck")
    got = {r.word: r["count"] for r in sinks.read_snapshot(spark, out, WORD_COUNT_SCHEMA).collect()}
    batch = spark.read.text(folder)
    want = {r.word: r["count"] for r in words.word_count(words.words_of(batch, "value")).collect()}
    assert got == want and sum(want.values()) > 0


def test_salary_log_of_many_files_needs_few_batches(spark, tmp_folder, monkeypatch):
    source = f"{tmp_folder}/log_records.parquet"
    for i in range(9):  # made-up pay records
        spark.createDataFrame([("staff-pay", bytearray(b"k%d" % (i % 4)), bytearray(b'{"N": %d}' % i), 0, i)],
                              "topic string, key binary, value binary, partition int, offset long").coalesce(1).write.mode("append").parquet(source)
    batches = []
    read = sinks.read_latest
    monkeypatch.setattr(sinks, "read_latest", lambda spark, target, *rest, **kw: batches.extend(
        sinks.committed_batches(spark, target)) or read(spark, target, *rest, **kw))
    got = streams.salary_stream_restart(spark, tmp_folder).collect()
    assert {r.employee_key: r.amount for r in got} == {"k0": 8, "k1": 5, "k2": 6, "k3": 7}
    assert 1 < len(batches) <= streams.SALARY_BATCHES
