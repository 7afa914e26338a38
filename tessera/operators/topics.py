"""Topic models over term-count vectors, and their result tables.

One fit feeds every report: the heaviest terms per topic, every word's
weight per topic, and each document's topic weights.  The vocabulary is
bounded (its size is checked before it becomes a model), so joining term ids
back to words broadcasts that table after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import aggregates, text
from tessera.storage import scratch_dir


@dataclass
class TopicFit:
    """A fitted topic model with the inputs it was fitted on."""

    model: LDAModel
    vocabulary: DataFrame
    terms: list[str]
    documents: DataFrame


def lda_fit(
    docs: DataFrame,
    tokens: str = "tokens",
    k: int = 5,
    vocab_size: int = 1000,
    max_iter: int = 10,
    optimizer: str = "em",
    seed: int = 1,
    alpha: float | None = None,
    beta: float | None = None,
    checkpoint_interval: int = 10,
) -> TopicFit:
    """Build the vocabulary, count terms per document and fit ``k`` topics.

    Priors left as None are chosen automatically.  EM checkpoints every
    ``checkpoint_interval`` iterations into the session's checkpoint folder,
    which keeps the lineage of long fits short.
    """
    vocabulary = text.build_vocabulary(docs, tokens, vocab_size).persist()
    terms = text.vocabulary_terms(vocabulary)
    counts = text.term_count_model(terms, tokens, "features").transform(docs)
    lda = LDA(k=k, maxIter=max_iter, optimizer=optimizer, seed=seed,
              checkpointInterval=checkpoint_interval, featuresCol="features")
    if alpha is not None:
        lda.setDocConcentration([float(alpha)] * k)
    if beta is not None:
        lda.setTopicConcentration(float(beta))
    cached = counts.persist()
    try:
        model = lda.fit(cached)
    finally:
        cached.unpersist()
    return TopicFit(model, vocabulary, terms, counts)


def word_topic_weights(fit: TopicFit, top_n: int | None = None) -> DataFrame:
    """``(term, term_id, topic, weight)`` for every vocabulary word and
    topic.  With ``top_n`` only each topic's ``top_n`` heaviest words keep
    their weight; the others get 0."""
    described = fit.model.describeTopics(len(fit.terms))
    long = described.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank0", "tw"),
    ).select(
        "topic", F.col("tw.termIndices").cast("int").alias("term_id"),
        F.when(F.col("rank0") < (top_n if top_n is not None else 1 << 30), F.col("tw.termWeights"))
        .otherwise(F.lit(0.0)).alias("weight"),
    )
    vocab = fit.vocabulary.select("term_id", "term")
    return long.join(vocab, "term_id").select("term", "term_id", "topic", "weight")


def lda_top_terms(fit: TopicFit, n: int = 10) -> DataFrame:
    """Each topic's ``n`` heaviest terms: topic, rank (1-based), term, weight."""
    described = fit.model.describeTopics(n)
    long = described.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("r", "tw"),
    ).select(
        "topic", (F.col("r") + 1).cast("int").alias("rank"),
        F.col("tw.termIndices").cast("int").alias("term_id"),
        F.col("tw.termWeights").alias("weight"),
    )
    vocab = fit.vocabulary.select("term_id", "term")
    return long.join(vocab, "term_id").select("topic", "rank", "term", "weight")


def lda_doc_topics(fit: TopicFit, docs: DataFrame | None = None, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Topic weights inferred afresh for each document, in topic order."""
    counted = fit.documents if docs is None else text.term_count_model(
        fit.terms, "tokens", "features").transform(docs)
    return fit.model.transform(counted).select(
        *keep, vector_to_array("topicDistribution").alias("topic_weights"))


def lda_top_topics(fit: TopicFit, n: int = 5, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Each document's ``n`` heaviest topics: rank, topic, weight (ties to
    the lower topic)."""
    weights = lda_doc_topics(fit, keep=keep)
    ranked = weights.select(*keep, F.inline(aggregates.top_memberships("topic_weights", n)))
    return ranked.select(*keep, F.col("rank").cast("int"), F.col("index").cast("int").alias("topic"),
                         "weight")


def vocabulary_with_counts(fit: TopicFit) -> DataFrame:
    return fit.vocabulary.select("term_id", "term", "n")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """EM topic fits checkpoint their graph; make sure a folder is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_dir(spark, "checkpoints"))
