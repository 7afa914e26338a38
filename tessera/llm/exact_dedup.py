"""Exact deduplication as a stateful stream.

Every document becomes a small record: the SHA-256 of its text, its id and
where its content lies (file and row).  The records are read as a stream and
folded into keyed state that lives on disk (RocksDB, checkpointed to the
shared folder) and never expires: per digest the number of documents and the
document to keep.  Where a digest is hit more than once, the full texts are
compared, so even colliding digests cannot merge different documents.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.storage import scratch_dir
from tessera.streaming.sources import table_stream

#: State lives in RocksDB, and its local copy goes once a batch is committed to
#: the shared folder, so executors need little disk however many parts it has.
_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(docs: DataFrame) -> DataFrame:
    """Each document as a struct, and its ``place``, the file and row that hold
    it.  A table that is not read straight from files is written to the shared
    folder first."""
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    try:
        return docs.select(F.struct("*").alias("document"), place)
    except AnalysisException:
        return stored(docs, "documents").select(F.struct("*").alias("document"), place)


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {name: spark.conf.get(name) for name in _ON_DISK}
    for name, value in _ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def fold_records(spark: SparkSession, records: str, state: str) -> DataFrame:
    """Fold the records that have arrived in folder ``records`` into the keyed
    state kept under ``state``, and return that state: ``digest``,
    ``group_size`` and ``keep``, the (id, place) of the largest id.

    Call it again when more records have arrived: only those are read.
    """
    stream = table_stream(spark, records)
    groups = stream.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max(F.struct("doc_id", "place")).alias("keep"))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/changes/batch={batch}")

    with _state_on_disk(spark):
        (groups.writeStream.outputMode("update").foreachBatch(save)
         .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    changes = spark.read.schema(groups.schema).parquet(f"{state}/changes/*")
    # A group only grows, so its largest size is its latest state.
    latest = changes.groupBy("digest").agg(F.max(F.struct("group_size", "keep")).alias("last"))
    return latest.select("digest", "last.group_size", "last.keep")


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Find for every document the one that stays among those of equal text:
    that with the largest ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    texts equal empty ones.  Of rows that repeat id and text, one stays.  An
    empty table gives an empty result.

    Returns one row per document: ``doc_id, keep_id, group_size, kept,
    digest`` and its ``place``.
    """
    return _copies(_located(docs), digest)


def _copies(located: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    spark = located.sparkSession
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    texts = located.select(F.col("document.doc_id").cast("long").alias("doc_id"), text.alias("text"), digest(text).alias("digest"), "place")
    folder = scratch_dir(spark, "exact-copies")
    texts.select("digest", "doc_id", "place").write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    if records.isEmpty():
        groups = records.groupBy("digest").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "place")).alias("keep"))
    else:
        groups = stored(fold_records(spark, f"{folder}/records", f"{folder}/state"), "copy-groups")
    found = records.join(groups, "digest").select("digest", "doc_id", "place", "group_size", "keep")

    # All texts of a group are equal if its least one equals its greatest one.
    # The hits are written first, so a large group is folded where it lies.
    hits = stored(texts.join(groups.filter("group_size > 1").select("digest"), "digest", "left_semi").select("digest", "text"), "hits")
    mixed = stored(hits.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                   .filter("low <> high").select("digest"), "colliding-digests")
    if not mixed.isEmpty():
        apart = texts.join(mixed, "digest", "left_semi")
        by_text = apart.groupBy("text").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "place")).alias("keep"))
        found = found.join(mixed, "digest", "left_anti").unionByName(apart.join(by_text, "text").drop("text"))
    return found.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                        (F.col("place") == F.col("keep.place")).alias("kept"), "digest", "place")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that :func:`exact_copies` keeps, with all their columns."""
    located = _located(docs)
    dropped = _copies(located, sha256).filter("NOT kept").select("place")
    return located.join(dropped, "place", "left_anti").select("document.*")
