"""Topic-model jobs over the article corpus.

One EM fit (k = 5, 1,000-term vocabulary, 10 iterations, seed 1) feeds the
top-terms, word-weight and document-topic reports.  A second, online fit with fixed
priors gives freshly inferred document weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import letter_tokens
from tessera.functions.timefns import utc_day
from tessera.operators import topics
from tessera.plans.text import article_tokens
from tessera.storage import read_table


def article_topic_fit(spark: SparkSession, base_dir: str, optimizer: str = "em",
                      alpha: float | None = None, beta: float | None = None) -> topics.TopicFit:
    """A five-topic fit of the article corpus as it is now.  Pass it to several
    reports to fit once for all of them."""
    topics.ensure_checkpoint_dir(spark)
    return topics.lda_fit(article_tokens(spark, base_dir), "tokens", k=5, vocab_size=1000, max_iter=10,
                          optimizer=optimizer, seed=1, alpha=alpha, beta=beta)


def lda_em_topics(spark: SparkSession, base_dir: str, fit: topics.TopicFit | None = None) -> DataFrame:
    """Each topic's ten heaviest terms with their weights."""
    return topics.lda_top_terms(fit or article_topic_fit(spark, base_dir), 10)


def word_topic_weights(spark: SparkSession, base_dir: str, top_n: int | None = None,
                       fit: topics.TopicFit | None = None) -> DataFrame:
    """Every vocabulary word's weight in every topic (``top_n`` keeps only
    each topic's heaviest words and writes 0 elsewhere)."""
    return topics.word_topic_weights(fit or article_topic_fit(spark, base_dir), top_n)


def doc_top_topics(spark: SparkSession, base_dir: str, n: int = 5, fit: topics.TopicFit | None = None) -> DataFrame:
    """Each article's topics, heaviest first, with weights."""
    return topics.lda_top_topics(fit or article_topic_fit(spark, base_dir), n, keep=("id",))


def lda_online_topics(spark: SparkSession, base_dir: str,
                      lookup: Sequence[int] | None = None) -> DataFrame:
    """Topic weights inferred for every article by an online fit with
    document prior 1.3 and term prior 1.02; ``lookup`` keeps only articles
    whose trimmed id equals one of the given numbers."""
    fit = article_topic_fit(spark, base_dir, optimizer="online", alpha=1.3, beta=1.02)
    weights = topics.lda_doc_topics(fit, keep=("id",))
    if lookup is not None:
        wanted = [int(x) for x in lookup]
        weights = weights.where(F.trim("id").try_cast("decimal(38,0)").isin(wanted))
    return weights


def online_word_weights_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word weights of the online fit limited to each topic's top 10 terms."""
    fit = article_topic_fit(spark, base_dir, optimizer="online", alpha=1.3, beta=1.02)
    return topics.word_topic_weights(fit, top_n=10)


def word_topic_weights_top10(spark: SparkSession, base_dir: str, fit: topics.TopicFit | None = None) -> DataFrame:
    """Word weights of the EM fit keeping only each topic's ten heaviest
    words; every other word gets 0."""
    return word_topic_weights(spark, base_dir, top_n=10, fit=fit)


def post_topic_trends(spark: SparkSession, base_dir: str, fit: topics.TopicFit | None = None) -> DataFrame:
    """Each article topic's mean weight in the posts of a UTC day.  Posts
    without a vocabulary term are left out; repeated posts count once."""
    posts = read_table(spark, base_dir, "posts").dropDuplicates(["id"]).where("text IS NOT NULL").select(
        utc_day("created_at").alias("day"), letter_tokens("text").alias("tokens"))
    scored = topics.lda_doc_topics(fit or article_topic_fit(spark, base_dir), posts, keep=("day",))
    # A text without known terms gets zero for every topic.
    known = scored.where(F.exists("topic_weights", lambda w: w > 0))
    return known.select("day", F.posexplode("topic_weights").alias("topic", "weight")).groupBy("day", "topic").agg(
        F.count("*").alias("n_posts"), F.avg("weight").alias("share"))
