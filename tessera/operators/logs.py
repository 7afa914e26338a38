"""Operators over keyed logs: deduplication, compaction, replay and
per-partition reports.

Logs arrive with repeated deliveries (identical rows sharing topic,
partition and offset) and hot keys.  Every grouping here aggregates
partially before the shuffle, and ordered scans are split into bounded
offset blocks so no task holds a whole topic partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


RECORD_ID = ["topic", "partition", "offset"]
EARLIEST = -2
# Offsets per block for ordered scans within a topic partition.
OFFSET_BLOCK = 1 << 20


def dedupe_records(df: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset)."""
    return df.dropDuplicates(RECORD_ID)


def compact_by_key(df: DataFrame, key: str = "key", value: str = "value",
                   order: str = "offset", carry: tuple[str, ...] = ("partition",)) -> DataFrame:
    """The latest record per key (highest ``order``); a NULL latest value is a
    delete and removes the key.

    ``max_by`` is a partial aggregate, so a key holding a large share of the
    log sends one partial row per task, not its whole history.
    """
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(value, order, *carry), order).alias("_last")
    )
    return latest.where(F.col(f"_last.{value}").isNotNull()).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in (value, order, *carry)]
    )


def value_history(records: DataFrame, key: str, value: str, order: str = "offset", time: str = "timestamp",
                  block: int = OFFSET_BLOCK) -> DataFrame:
    """Every version of each key's value: ``key, version, value``, the ``begun``
    (``order`` and ``time``) of the record that opened it, and the ``ended`` of
    the one that replaced or deleted it (NULL while in force).

    ``records`` holds one row per record.  A NULL value deletes, and a record
    that repeats what is in force changes nothing.  Records are put in order
    within blocks of ``block`` offsets; what holds at a block's start, when its
    last version ends and how many versions came before are carried from block
    to block, so the records of one key can be spread over many tasks.
    """
    blocks, inside = Window.partitionBy(key).orderBy("_block"), Window.partitionBy(key, "_block").orderBy(order)
    staged = records.select(key, value, F.struct(order, time).alias("begun"), F.col(order), F.floor(F.col(order) / block).alias("_block"))
    held = staged.groupBy(key, "_block").agg(F.max_by(value, order).alias("_held"))
    held = held.select(key, "_block", F.lag("_held").over(blocks).alias("_held"))
    before = F.when(F.row_number().over(inside) == 1, F.col("_held")).otherwise(F.lag(value).over(inside))
    changes = staged.join(held, [key, "_block"]).withColumn("_before", before).where(~F.col(value).eqNullSafe(F.col("_before")))
    firsts = changes.groupBy(key, "_block").agg(F.min("begun").alias("_first"), F.count(value).alias("_opened"))
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select(key, "_block", F.lead("_first").over(blocks).alias("_next"),
                           F.coalesce(F.sum("_opened").over(earlier), F.lit(0)).alias("_versions"))
    ended = changes.join(firsts, [key, "_block"]).withColumn("ended", F.coalesce(F.lead("begun").over(inside), F.col("_next")))
    return ended.where(F.col(value).isNotNull()).select(
        key, (F.col("_versions") + F.row_number().over(inside)).cast("int").alias("version"), value, "begun", "ended")


def replay_from_offsets(df: DataFrame, starts: Mapping[int, int]) -> DataFrame:
    """Records of the listed partitions from their start offset on
    (``-2`` = earliest); partitions not listed are not read.  One row per
    record."""
    if not starts:
        return df.limit(0)
    cond = None
    for part, start in starts.items():
        c = F.col("partition") == F.lit(int(part))
        if int(start) != EARLIEST:
            c = c & (F.col("offset") >= F.lit(int(start)))
        cond = c if cond is None else cond | c
    return dedupe_records(df.where(cond))


def late_flags(records: DataFrame, block: int = OFFSET_BLOCK, raw: DataFrame | None = None) -> DataFrame:
    """Add ``late``: the record's timestamp is earlier than the largest
    timestamp among records with a smaller offset in its topic partition.

    The running maximum is computed in two levels: a per-block maximum
    prefix over the (few) blocks of each partition, then a running maximum
    inside each block.  Each window group is therefore at most ``block``
    rows, however long a partition grows.  Block maxima may be taken from
    ``raw`` rows that still hold repeated deliveries (repeats are identical,
    so the maxima agree), which spares a second deduplication.
    """
    part = ["topic", "partition"]
    block_of = F.floor(F.col("offset") / F.lit(block))
    source = records if raw is None else raw
    blocks = source.groupBy(*part, block_of.alias("_block")).agg(F.max("timestamp").alias("_bmax"))
    before = Window.partitionBy(*part).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, "_block", F.max("_bmax").over(before).alias("_prior"))
    r = records.withColumn("_block", block_of)
    inside = Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    flagged = r.join(blocks, [*part, "_block"], "left").withColumn(
        "_prev", F.greatest(F.col("_prior"), F.max("timestamp").over(inside))
    )
    return flagged.withColumn(
        "late", F.coalesce(F.col("timestamp") < F.col("_prev"), F.lit(False))
    ).drop("_block", "_prior", "_prev")


def partition_offset_report(df: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, late
    records and time span (repeated deliveries count once)."""
    cols = df.select(*RECORD_ID, "timestamp")
    recs = late_flags(dedupe_records(cols), block, raw=cols)
    return recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if("late").alias("n_late"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    ).select(
        "topic", "partition", "n_records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_missing"),
        "n_late", "first_ts", "last_ts",
    )


def delivery_report(df: DataFrame) -> DataFrame:
    """Per topic: landed rows, distinct records, repeats and NULL values,
    as two aggregation levels (no global distinct)."""
    per_record = df.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("value").isNull()).alias("_nulls")
    )
    return per_record.groupBy("topic").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum("_nulls").alias("n_null_values"),
    ).select("topic", "n_rows", "n_records",
             (F.col("n_rows") - F.col("n_records")).alias("n_repeats"), "n_null_values")


def search_documents(df: DataFrame, index_map: Mapping[str, str], payload: str) -> DataFrame:
    """Records -> search documents: index from the topic, id from topic,
    partition and offset joined by '+'; the message key is ignored."""
    mapping = F.create_map(*[x for k, v in index_map.items() for x in (F.lit(k), F.lit(v))])
    return dedupe_records(df).select(
        mapping[F.col("topic")].alias("index"),
        F.concat_ws("+", "topic", F.col("partition").cast("string"),
                    F.col("offset").cast("string")).alias("doc_id"),
        F.col(payload).alias("document"),
    )


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Bulk-load text: an action line followed by the document, per document."""
    action = F.to_json(F.struct(F.struct(
        F.col("index").alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    return docs.select(F.concat_ws("\n", action, F.col("document")).alias("value"))
