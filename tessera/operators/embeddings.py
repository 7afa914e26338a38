"""Word vectors from factorised co-occurrence counts.

Words are counted with their neighbours over the cluster, and the count matrix
is factorised by alternating least squares.  Vocabulary, counts and vectors stay
tables throughout, so their size is bounded by the cluster, not by a driver.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import text
from tessera.storage import scratch_dir


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def neighbour_counts(df: DataFrame, tokens: str, window: int = 5) -> DataFrame:
    """``a, b, weight``: how often two tokens stand within ``window`` places of
    each other, a pair ``d`` places apart counting ``1/d``.  Each pair of words
    is there both ways round.

    The counts are written to the shared folder, as a fit reads them many times."""
    def apart(d: int):
        length = F.greatest(F.size(tokens) - d, F.lit(0))
        pairs = F.arrays_zip(F.slice(tokens, 1, length).alias("a"), F.slice(tokens, d + 1, length).alias("b"))
        return F.transform(pairs, lambda p: F.struct(p["a"].alias("a"), p["b"].alias("b"), F.lit(1.0 / d).alias("weight")))

    near = df.select(F.inline(F.concat(*(apart(d) for d in range(1, window + 1)))))
    once = near.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("weight").alias("weight"))
    once = _kept(once, "neighbour-counts")
    return once.union(once.where("a <> b").select("b", "a", "weight"))


def word_vectors(df: DataFrame, tokens: str, size: int = 3, window: int = 5, rounds: int = 5, seed: int = 1) -> DataFrame:
    """A vector for every token in the lists of column ``tokens``: ``word`` and
    ``vector``, an array of ``size`` numbers.  Words that share neighbours get
    similar vectors; one that never has a neighbour gets zeros."""
    words = _kept(text.build_vocabulary(df, tokens, size=-1).select(F.col("term").alias("word"), "term_id"), "numbered-words")
    counts = neighbour_counts(df, tokens, window)
    numbered = counts.join(words.select(F.col("word").alias("a"), F.col("term_id").alias("row")), "a").join(
        words.select(F.col("word").alias("b"), F.col("term_id").alias("column")), "b").select("row", "column", "weight")
    numbered = _kept(numbered, "numbered-counts")
    none = F.array_repeat(F.lit(0.0), size)
    if numbered.isEmpty():
        return words.select("word", none.alias("vector"))
    factors = ALS(rank=size, maxIter=rounds, regParam=0.1, implicitPrefs=True, seed=seed,
                  userCol="row", itemCol="column", ratingCol="weight").fit(numbered).userFactors
    return words.join(factors, words["term_id"] == factors["id"], "left").select(
        "word", F.coalesce(F.col("features").cast("array<double>"), none).alias("vector"))


def word_counts(df: DataFrame, key: str, tokens: str, rows: int = 1000) -> DataFrame:
    """``key, word, n``: how often each word is in each row's list.  Rows are
    counted where they lie, ``rows`` at a time, without a shuffle."""
    def counted(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                words = part.column(1).flatten().dictionary_encode(null_encoding="encode")
                sizes = part.column(1).value_lengths().fill_null(0).to_numpy()
                different = max(len(words.dictionary), 1)
                found, n = np.unique(np.repeat(np.arange(len(part)), sizes) * different + words.indices.to_numpy(), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(found // different)), words.dictionary.take(pa.array(found % different)), pa.array(n, pa.int64())],
                    names=[key, "word", "n"])

    return df.select(key, tokens).mapInArrow(counted, f"{key} {df.schema[key].dataType.simpleString()}, word string, n long")


def mean_vectors(df: DataFrame, tokens: str, words: DataFrame, size: int = 3, out: str = "vector") -> DataFrame:
    """Replace column ``tokens`` by the mean of its words' vectors, repeats
    counted; zeros where there are none.

    Sums are decimal, so equal lists get equal means however the work is split."""
    rows = df.withColumn("_list", F.unhex(F.sha2(F.to_json(tokens), 256)))
    counts = word_counts(rows, "_list", tokens)
    sums = [F.sum((F.col("n") * F.col("vector")[i]).cast("decimal(28,12)")) for i in range(size)]
    # The planner takes the counts for as small as the stored texts and would broadcast them.
    means = counts.join(words.hint("shuffle_hash"), "word").groupBy("_list").agg(
        F.array(*(total.cast("double") / F.sum("n") for total in sums)).alias("_mean"))
    return rows.join(means, "_list", "left").select(
        *[c for c in df.columns if c != tokens], F.coalesce("_mean", F.array_repeat(F.lit(0.0), size)).alias(out))
