"""Idempotent, versioned Parquet sinks for ``foreachBatch``.

Each micro-batch ``e`` is written to ``<target>/batch_id=<e>`` and counts
as committed once Spark's ``_SUCCESS`` marker is there.  When a restart
replays a batch, a committed version is left as it is, so a batch is
applied once however often it runs.

* snapshot: each batch carries the whole result (complete mode); the
  latest committed version is the table.
* append: each batch carries new rows; the table is every committed batch.
* changes: each batch carries the latest state of the keys it touches; the
  table is the last change of every key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.storage import list_children, path_exists

BATCH = "batch_id"

BatchFn = Callable[[DataFrame, int], None]


def batch_path(target: str, epoch: int) -> str:
    return f"{target.rstrip('/')}/{BATCH}={int(epoch)}"


def committed_batches(spark: SparkSession, target: str) -> list[int]:
    """Ids of fully written batches, ascending."""
    out = []
    for name in list_children(spark, target):
        if name.startswith(f"{BATCH}="):
            epoch = int(name.split("=", 1)[1])
            if path_exists(spark, f"{batch_path(target, epoch)}/_SUCCESS"):
                out.append(epoch)
    return sorted(out)


def write_batch(df: DataFrame, target: str, epoch: int) -> None:
    """Write one batch version unless it is already committed.  A partial
    folder left by a failed attempt of the same batch is replaced."""
    spark = df.sparkSession
    path = batch_path(target, epoch)
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(path)


def snapshot_writer(target: str) -> BatchFn:
    def write(df: DataFrame, epoch: int) -> None:
        write_batch(df, target, epoch)
    return write


def append_writer(target: str) -> BatchFn:
    return snapshot_writer(target)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_snapshot(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The latest committed version (empty when nothing was written)."""
    done = committed_batches(spark, target)
    if not done:
        return _empty(spark, schema)
    return spark.read.schema(schema).parquet(batch_path(target, done[-1]))


def read_appended(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Every committed batch's rows."""
    done = committed_batches(spark, target)
    if not done:
        return _empty(spark, schema)
    return spark.read.schema(schema).parquet(*[batch_path(target, e) for e in done])


def read_latest(spark: SparkSession, target: str, schema: T.StructType, keys: Sequence[str],
                deleted: str | None = None) -> DataFrame:
    """The current rows of a table of changes that ``append_writer`` wrote: the
    row of the last batch that touched each key, with ``schema``'s columns.

    A key goes if its last change has true in the boolean column ``deleted``.
    NULL is a key like any other, and columns that a batch lacks are NULL.
    Within a batch the rows of a key must be equal."""
    done = committed_batches(spark, target)
    if not done:
        return _empty(spark, schema)
    written = T.StructType([*schema.fields, *([T.StructField(deleted, T.BooleanType())] if deleted else [])])
    changes = spark.read.option("basePath", target).schema(written.add(BATCH, T.LongType())).parquet(*[batch_path(target, e) for e in done])
    others = [name for name in written.fieldNames() if name not in {*keys, BATCH}]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH).alias("last"))
    if deleted:
        last = last.where(~F.coalesce(F.col("last")[deleted], F.lit(False)))
    return last.select(*[F.col(name) if name in keys else F.col("last")[name].alias(name) for name in schema.fieldNames()])
