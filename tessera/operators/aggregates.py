"""Aggregation and ranking operators.

All of them aggregate with partial (map-side) aggregation before the
shuffle, so a hot key only sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def group_count(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Rows per key combination; NULL is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def row_multiplicity(df: DataFrame, out: str = "n") -> DataFrame:
    """Group by every column and count identical rows (NULL equals NULL)."""
    return group_count(df, df.columns, out)


def group_mean(df: DataFrame, keys: Sequence[str], col: str | Column, out: str) -> DataFrame:
    """Mean per group; NULL is skipped, NaN propagates."""
    return df.groupBy(*keys).agg(F.avg(col).alias(out))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as
    numbers, in one pass over the data."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ])
    return wide.select(F.inline(rows))


def count_distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct count of column combinations (NULL counts as a value)
    and the row count, as two aggregation levels instead of one big
    ``countDistinct``."""
    per_value = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    )


def reduce_sum(df: DataFrame, col: str, out: str = "total") -> DataFrame:
    """Associative reduction by addition: one row, NULL on empty input."""
    return df.agg(F.sum(col).alias(out))


def fold_sum(col: str, zero: int | float = 10) -> Column:
    """Sum with a starting value added exactly once, whatever the partitioning."""
    return F.coalesce(F.sum(col), F.lit(0)) + F.lit(zero)


def word_counts(df: DataFrame, tokens: str, word: str = "word", out: str = "n") -> DataFrame:
    """Total occurrences of each token over all rows."""
    return (
        df.select(F.explode(tokens).alias(word))
        .groupBy(word)
        .agg(F.count(F.lit(1)).alias(out))
    )


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Global sort (a range-partitioned sort, not a single task)."""
    return df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int = 150, order: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows; with ``order`` the first by that order (a
    per-partition top-n merge), otherwise the first that the scan yields."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def consecutive_ids(df: DataFrame, order: Sequence[str | Column], out: str = "row_id") -> DataFrame:
    """Number all rows 0, 1, 2, ... in ``order`` without gathering them into
    one partition.

    The rows are range-sorted; each row's position inside its sorted
    partition comes from ``monotonically_increasing_id`` (partition id in the
    upper bits, position in the lower 33), and each partition's starting
    number is the running total of the partition sizes, a table of one row
    per partition.  ``order`` must be a total order for the numbering to be
    repeatable.  The sorted rows are checkpointed once, which also cuts the
    lineage behind the numbering.
    """
    # Checkpointed (to the shared checkpoint folder) so both uses below see
    # the same partitions, whatever adaptive execution does on a re-run.
    sorted_rows = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"),
    )
    numbered = sorted_rows.join(F.broadcast(starts), "_part")
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return numbered.select(
        (F.coalesce(F.col("_start"), F.lit(0)) + position).alias(out),
        *[c for c in df.columns],
    )


def top_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``by`` (ties by ``tiebreak`` ascending),
    numbered from 1.  Spark plans this as a per-partition top-k followed by a
    merge of at most ``k`` rows per task, never a full sort."""
    order = [F.desc(by)] + [F.asc(c) for c in tiebreak]
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_memberships(probs: str | Column, k: int) -> Column:
    """Per row, the ``k`` largest ``(index, probability)`` pairs of a
    probability array, heaviest first, ties to the lower index.

    Returns an array of structs ``(rank, index, weight)``."""
    p = F.col(probs) if isinstance(probs, str) else probs
    pairs = F.transform(p, lambda x, i: F.struct((-x).alias("neg"), i.alias("index")))
    ranked = F.slice(F.array_sort(pairs), 1, k)
    return F.transform(
        ranked,
        lambda s, i: F.struct(
            (i + 1).alias("rank"), s["index"].alias("index"), (-s["neg"]).alias("weight")
        ),
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Per group, approximate quantiles with rank error about 1/accuracy.

    Each result is an actual value of the group.  One row per group and
    probability: keys..., q, value."""
    agg = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(col, list(probs), accuracy).alias("_qs")
    )
    qs = F.array(*[F.lit(float(q)) for q in probs])
    return agg.select(
        *keys,
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_qs").alias("value"))),
    )
