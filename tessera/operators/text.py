"""Text operators: tokens, stop words, n-grams, hashed and vocabulary term
counts.

Tokenising and counting are Spark expressions and aggregations.  Only the
vocabulary (a bounded list of terms) reaches the driver, to build the
count-vector model.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, HashingTF, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import letter_tokens, split_on_spaces, split_whitespace_chars, term_tokens
from tessera.operators import aggregates



def tokenize_whitespace(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Lower-case and split at each whitespace character (inner empties stay)."""
    return df.withColumn(out, split_whitespace_chars(col))


def tokenize_words(df: DataFrame, col: str, out: str = "tokens", min_len: int = 3) -> DataFrame:
    """Letter-only lower-cased tokens of at least ``min_len`` characters."""
    return df.withColumn(out, letter_tokens(col, min_len))


def parse_stopwords(text: str) -> list[str]:
    """A stop-word list given as one text: split on commas, then each part on
    whitespace.  Entries are not lower-cased."""
    return [w for part in (text or "").split(",") for w in re.split(r"\s+", part.strip()) if w]


def remove_stopwords(df: DataFrame, col: str, stopwords: str | Sequence[str],
                     out: str | None = None) -> DataFrame:
    """Drop every occurrence of a listed word (case-sensitive); order and
    repeats of the other tokens are kept."""
    words = parse_stopwords(stopwords) if isinstance(stopwords, str) else list(stopwords)
    stop = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    return df.withColumn(out or col, F.filter(F.col(col), lambda x: ~F.array_contains(stop, x)))


def ngrams(tokens: str | Column, n: int = 3) -> Column:
    """Space-joined runs of ``n`` consecutive tokens; fewer than ``n`` tokens
    gives an empty array."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    starts = F.sequence(F.lit(1), F.size(t) - F.lit(n - 1))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(t, i, n), " "))
    return F.when(t.isNull(), F.lit(None)).when(F.size(t) < n, F.array().cast("array<string>")) \
        .otherwise(grams)


def split_words(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per space-separated piece with its 0-based position (trailing
    empty pieces dropped; NULL gives no rows)."""
    return df.select(*keep, F.posexplode(split_on_spaces(col)).alias("position", "word")) \
        .withColumn("position", F.col("position").cast("int"))


def hashing_tf(df: DataFrame, col: str, out: str = "features", num_features: int = 1000) -> DataFrame:
    """Term counts in ``num_features`` hashed buckets."""
    return HashingTF(inputCol=col, outputCol=out, numFeatures=num_features).transform(df)


def whitespace_tokenizer(col: str, out: str = "tokens") -> Tokenizer:
    """The pipeline stage equivalent of :func:`tokenize_whitespace`."""
    return Tokenizer(inputCol=col, outputCol=out)


def build_vocabulary(df: DataFrame, tokens: str, size: int = 1000) -> DataFrame:
    """The ``size`` most frequent tokens (count descending, token ascending),
    numbered from 0; ``size=-1`` keeps every token.

    Capped: a per-partition top-k merge of at most ``size`` rows.  Uncapped:
    a distributed range sort numbered by partition offsets, which needs no
    single-partition window.
    """
    counts = df.select(F.explode(tokens).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("term")]
    if size >= 0:
        top = counts.orderBy(*order).limit(size)
        return top.select(
            (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_id"),
            "term", "n",
        )
    numbered = aggregates.consecutive_ids(counts, order, "term_id")
    return numbered.select(F.col("term_id").cast("int"), "term", "n")


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The vocabulary as a driver-side list in id order, as large as the size
    it was built with."""
    return [r["term"] for r in vocabulary.orderBy("term_id").select("term").collect()]


def term_count_model(terms: Sequence[str], tokens: str, out: str = "features") -> CountVectorizerModel:
    """Count-vector model over a fixed vocabulary: unknown tokens are dropped."""
    return CountVectorizerModel.from_vocabulary(list(terms), inputCol=tokens, outputCol=out)


def sparse_entries(vec: str | Column) -> tuple[Column, Column]:
    """(ids of non-zero slots ascending, their values) of an ML vector.  A
    sparse vector is read as it is stored, never at full width."""
    parts = F.unwrap_udt(F.col(vec) if isinstance(vec, str) else vec)
    sparse, values = parts["type"] == 0, parts["values"]
    slots = F.when(sparse, parts["indices"]).otherwise(F.transform(values, lambda _, i: i))
    pairs = F.filter(F.arrays_zip(slots.alias("i"), values.alias("x")), lambda s: s["x"] != 0)
    return F.transform(pairs, lambda s: s["i"]), F.transform(pairs, lambda s: s["x"])


def filter_tracked_terms(df: DataFrame, terms: Sequence[str], lang: str, text_col: str = "text",
                         lang_col: str = "lang", out: str = "matched_terms") -> DataFrame:
    """Rows in language ``lang`` whose lower-cased letter/digit tokens include
    a tracked term, with the distinct matched terms ascending.  Works on
    batch and streaming DataFrames alike."""
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    matched = F.array_sort(F.array_intersect(term_tokens(text_col), wanted))
    return df.where(F.col(lang_col) == lang).withColumn(out, matched).where(F.size(out) > 0)
