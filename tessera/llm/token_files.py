"""Token ids stored as ORC files.

ORC run-length encodes the ids, keeps minimum and maximum document ids per
stripe and row group, and holds a Bloom filter on them, so readers take
stripes in parallel and skip those without the documents they look for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder, shared_definition, text_batches

FILE_SCHEMA = "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      stripe_bytes: int = 64 << 20) -> None:
    """Encode every document, append ``end_id`` and write the ids to ``path``
    in ascending ``doc_id`` order, over as many files as the session shuffles
    to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts hold only ``end_id``; null ids come first; repeated rows
    are written each, next to each other; an empty table gives files without
    rows.
    """
    definition = shared_definition(docs.sparkSession, tokenizer)

    def encoded(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        shard, start = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        encode = encoder(definition.value).encode
        for batch in text_batches(batches, "text"):
            packed = [ids + end for ids in encode(batch.column("text"))]
            sizes = np.array([len(ids) // 4 for ids in packed], dtype=np.int64)
            ends = np.cumsum(sizes)
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                           pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(sizes), shard, dtype=np.int32)),
                 pa.array(start + ends - sizes), pa.array(sizes), ids],
                names=["doc_id", "shard", "start_in_shard", "n_tokens", "ids"])
            start += int(ends[-1])

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(encoded, FILE_SCHEMA).write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.stripe.size", str(stripe_bytes)).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows.  Filters on ``doc_id`` skip stripes and row groups."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read every document's ids back: ``doc_id``, the count of ids before it
    (``start``), its own count (``n_tokens``) and the CRC-32 of its ids."""

    def checked(batches):
        import zlib

        import pyarrow as pa

        for batch in batches:
            ids = batch.column("ids")
            at = ids.offsets.to_numpy()
            values = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
            sums = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            kept = [n for n in batch.schema.names if n != "ids"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(sums, pa.int64())],
                                             names=[*kept, "ids_crc32"])

    stored = read_token_files(spark, path)
    sums = stored.mapInArrow(checked, "doc_id long, shard int, start_in_shard long, n_tokens long, ids_crc32 long")
    # One row per file: small however large the files are.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (stored.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return sums.join(shards, "shard").select(
        "doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32")
