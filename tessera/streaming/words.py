"""Word-count transformations shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import split_on_spaces


def words_of(df: DataFrame, text: str | Column, keep: Sequence[str] = ()) -> DataFrame:
    """One row per space-separated word (trailing empty pieces dropped, NULL
    text gives none), with the ``keep`` columns."""
    return df.select(*keep, F.explode(split_on_spaces(text)).alias("word"))


def word_count(words: DataFrame) -> DataFrame:
    """Running count per word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def windowed_word_count(words: DataFrame, ts: str, size: str = "10 seconds",
                        slide: str = "5 seconds") -> DataFrame:
    """Count per sliding window and word; windows are half-open and aligned
    to the epoch, so with a 5 s slide each word falls in two 10 s windows."""
    counted = words.groupBy(F.window(ts, size, slide).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "word", "count")
