"""Feature preparation: frequency-ordered category indices, feature
vectors and categorical-slot detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (
    IndexToString,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import aggregates

def string_indexer(cols: Sequence[str], outs: Sequence[str], invalid: str = "skip") -> StringIndexer:
    """Label -> double index by descending frequency, ties by label
    ascending; numbers are indexed as text.  ``invalid='skip'`` drops rows
    with NULL or unseen labels when applied, ``'error'`` fails."""
    return StringIndexer(inputCols=list(cols), outputCols=list(outs),
                         stringOrderType="frequencyDesc", handleInvalid=invalid)


def index_labels(spark: SparkSession, model: StringIndexerModel, cols: Sequence[str]) -> DataFrame:
    """The fitted ``(column, index, label)`` dictionary (model-sized)."""
    rows = [(c, float(i), lab) for c, labels in zip(cols, model.labelsArray)
            for i, lab in enumerate(labels)]
    return spark.createDataFrame(rows, "column string, index double, label string")


def label_table(df: DataFrame, col: str) -> DataFrame:
    """The index that :func:`string_indexer` fits, as a table ``label, index,
    n``: labels by descending count ``n``, ties ascending, NULL left out.  Labels
    are numbered where they lie, so a column may have more than a driver can hold."""
    counts = df.select(F.col(col).cast("string").alias("label")).where("label IS NOT NULL").groupBy("label").agg(F.count("*").alias("n"))
    ids = aggregates.consecutive_ids(counts, [F.desc("n"), F.asc("label")], "index")
    return ids.select("label", F.col("index").cast("double"), "n")


def apply_label_table(df: DataFrame, labels: DataFrame, col: str, out: str, unseen: str = "skip") -> DataFrame:
    """Add the index of each row's label as ``out``.  Rows whose label is NULL
    or not in the table are dropped (``skip``), or all get the first index that
    is free (``keep``)."""
    if unseen not in ("skip", "keep"):
        raise ValueError(f"unseen must be 'skip' or 'keep', not {unseen!r}")
    found = labels.select(F.col("label").alias("_label"), F.col("index").alias(out))
    joined = df.join(found, F.col(col).cast("string") == F.col("_label"), "inner" if unseen == "skip" else "left").drop("_label")
    if unseen == "skip":
        return joined
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(float(labels.count()))))


def index_to_string(col: str, out: str, labels: Sequence[str] | None = None) -> IndexToString:
    """Index -> label, from the column's fitted metadata or given labels."""
    if labels is None:
        return IndexToString(inputCol=col, outputCol=out)
    return IndexToString(inputCol=col, outputCol=out, labels=list(labels))


def assemble_features(numeric: Sequence[str], indexed: Sequence[str] = (), out: str = "features") -> VectorAssembler:
    """Numeric columns followed by indexed ones, as one vector."""
    return VectorAssembler(inputCols=list(numeric) + list(indexed), outputCol=out)


def vector_indexer(col: str, out: str, max_categories: int) -> VectorIndexer:
    """Re-codes slots with at most ``max_categories`` distinct values as
    0-based categories (0.0 first, the rest ascending); others unchanged."""
    return VectorIndexer(inputCol=col, outputCol=out, maxCategories=max_categories)


def categorical_slots(parsed: DataFrame, width: int, max_categories: int = 10) -> DataFrame:
    """Value-to-category maps of the sparse feature slots that take at most
    ``max_categories`` distinct values (implicit entries are 0.0).

    ``parsed`` has ``indices`` and ``values`` arrays.  One row per
    categorical slot and value: slot, value, category.  Computed from the
    explicit entries with two aggregations; each ranking window holds at
    most ``max_categories`` rows.
    """
    spark = parsed.sparkSession
    n_rows = parsed.count()
    entries = parsed.select(F.inline(F.arrays_zip(
        F.col("indices").alias("slot"), F.col("values").alias("value"))))
    explicit = entries.groupBy("slot", "value").agg(F.count(F.lit(1)).alias("c"))
    per_slot = explicit.groupBy("slot").agg(
        F.sum("c").alias("present"), F.count(F.lit(1)).alias("n_explicit"),
        F.count_if(F.col("value") == 0.0).alias("has_zero"),
    )
    slots = spark.range(width).select(F.col("id").cast("int").alias("slot"))
    summary = slots.join(per_slot, "slot", "left").select(
        "slot",
        F.coalesce("n_explicit", F.lit(0)).alias("n_explicit"),
        ((F.coalesce("present", F.lit(0)) < F.lit(n_rows)) & (F.coalesce("has_zero", F.lit(0)) == 0))
        .alias("adds_zero"),
    ).withColumn("n_values", F.col("n_explicit") + F.col("adds_zero").cast("int"))
    categorical = summary.where(F.col("n_values") <= max_categories)
    zeros = categorical.where("adds_zero").select("slot", F.lit(0.0).alias("value"))
    values = explicit.join(categorical.select("slot"), "slot").select("slot", "value") \
        .unionByName(zeros)
    rank = Window.partitionBy("slot").orderBy((F.col("value") != 0.0), "value")
    return values.select("slot", "value", (F.row_number().over(rank) - 1).cast("int").alias("category"))
