"""Starting, naming and waiting for streaming queries.

Every query gets its own checkpoint folder, so it can be stopped and
restarted without losing or repeating work.  Query names must be unique
among the session's active queries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.sinks import BatchFn


#: Keyed state lives in RocksDB on the executors' disks, so queries that remember
#: every record ever seen need no memory for it; checkpoints store its changes only.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
#: How long a failure may go unnoticed while other queries run.
WATCH_SECONDS = 0.5


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries that start within keep their state on disk; the session's own
    settings return afterwards."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass
class Branch:
    """One named query of a fan-out: its result stream, output mode and
    batch writer."""

    name: str
    stream: DataFrame
    mode: str
    writer: BatchFn


def active_names(spark: SparkSession) -> set[str]:
    return {q.name for q in spark.streams.active if q.name}


def start(branch: Branch, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start one named query writing each micro-batch through its writer.

    ``available_now`` processes what is there and stops; otherwise the
    query runs on ``processing_time`` triggers until stopped."""
    spark = branch.stream.sparkSession
    if branch.name in active_names(spark):
        raise ValueError(f"a streaming query named {branch.name!r} is already running")
    writer = (
        branch.stream.writeStream.queryName(branch.name).outputMode(branch.mode)
        .option("checkpointLocation", checkpoint).foreachBatch(branch.writer)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_on_disk(spark):
        return writer.start()


def sink(stream: DataFrame, name: str, checkpoint: str, mode: str = "complete",
         fmt: str = "console", options: dict | None = None,
         available_now: bool = False) -> StreamingQuery:
    """Start a named query into any streaming sink format (console output is
    not truncated).  Names must be unique among running queries."""
    spark = stream.sparkSession
    if name in active_names(spark):
        raise ValueError(f"a streaming query named {name!r} is already running")
    writer = (stream.writeStream.queryName(name).outputMode(mode).format(fmt)
              .option("checkpointLocation", checkpoint))
    if fmt == "console":
        writer = writer.option("truncate", "false")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(spark):
        return writer.start()


def wait(queries: Sequence[StreamingQuery], until_any: bool = False) -> None:
    """Wait until all queries have ended, or until any one has.

    If one fails, whichever it is, the error is raised at once.  In every case
    the queries that still run are stopped."""
    try:
        while True:
            running = [q for q in queries if q.isActive]
            for q in queries:
                if q.exception() is not None:
                    raise RuntimeError(f"query {q.name} failed: {q.exception()}")
            if not running or (until_any and len(running) < len(queries)):
                return
            try:
                running[0].awaitTermination(WATCH_SECONDS)
            except StreamingQueryException:
                pass  # raised above, with the query's name
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def fan_out(branches: Sequence[Branch], checkpoint_root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start several named queries (one checkpoint each).  Wait for all if they
    process what is there, or else until any one ends; a failure stops the rest.

    Duplicate names, among the branches or against running queries, are
    rejected before anything starts."""
    names = [b.name for b in branches]
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate query names: {names}")
    if branches:
        clash = set(names) & active_names(branches[0].stream.sparkSession)
        if clash:
            raise ValueError(f"queries already running: {sorted(clash)}")
    started: list[StreamingQuery] = []
    try:
        for b in branches:
            started.append(start(b, f"{checkpoint_root}/{b.name}", available_now))
    except Exception:
        for q in started:
            q.stop()
        raise
    wait(started, until_any=not available_now)
    return started


def run_once(branch: Branch, checkpoint: str) -> None:
    """Process everything available for one query, then stop."""
    wait([start(branch, checkpoint, available_now=True)])


def run_first_batch(branch: Branch, checkpoint: str) -> None:
    """Process one micro-batch of a query and stop it, leaving the rest of the
    input to a later run from the same checkpoint."""
    query = start(branch, checkpoint, available_now=False, processing_time="1 day")
    try:
        while query.isActive and query.lastProgress is None:
            query.awaitTermination(WATCH_SECONDS)
        if query.exception() is not None:
            raise RuntimeError(f"query {query.name} failed: {query.exception()}")
    finally:
        query.stop()
