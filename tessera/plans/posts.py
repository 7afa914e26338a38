"""Jobs over the social feed posts: search-style filters, the tracked-term
feed filter, sampling and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import aggregates, columns, features, sampling, text
from tessera.operators.topics import ensure_checkpoint_dir
from tessera.storage import read_table

# Terms the feed source tracks.
TRACKED_TERMS = ["programming", "java", "kafka", "scala"]


def _one_per_post(df: DataFrame) -> DataFrame:
    # Repeated deliveries are identical rows sharing an id: keep one.
    return df.dropDuplicates(["id"])


def retweet_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts that are retweets (a term query on is_retweet), once each."""
    posts = read_table(spark, base_dir, "posts")
    hits = columns.filter_term(posts, "is_retweet", True)
    return _one_per_post(hits.select(
        "id", "created_at", "text", "lang", F.col("user.screen_name").alias("screen_name")
    ))


RETWEET_SEARCH_SQL = """
SELECT DISTINCT id, created_at, text, lang, "user".screen_name AS screen_name
FROM posts WHERE is_retweet
"""


def friend_count_search(spark: SparkSession, base_dir: str, min_friends: int = 500) -> DataFrame:
    """Posts whose author has more than ``min_friends`` friends, once each."""
    posts = read_table(spark, base_dir, "posts")
    hits = columns.filter_range(posts, "user.friends_count", min_friends)
    return _one_per_post(hits.select(
        "id", F.col("user.screen_name").alias("screen_name"),
        F.col("user.friends_count").alias("friends_count"),
    ))


FRIEND_COUNT_SEARCH_SQL = """
SELECT DISTINCT id, "user".screen_name AS screen_name, "user".friends_count AS friends_count
FROM posts WHERE "user".friends_count > 500
"""


def match_tracked_terms(posts: DataFrame, terms: Sequence[str], lang: str) -> DataFrame:
    """Posts in ``lang`` with at least one token equal to a tracked term, with
    the distinct matched terms in ascending order.  Works on a batch or a
    streaming DataFrame alike."""
    hits = text.filter_tracked_terms(posts.select("id", "created_at", "text", "lang"), terms, lang)
    return hits.select("id", "created_at", "text", "matched_terms")


def tracked_term_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """English posts mentioning programming, java, kafka or scala, once each."""
    posts = read_table(spark, base_dir, "posts")
    return _one_per_post(match_tracked_terms(posts, TRACKED_TERMS, "en"))


TRACKED_TERM_FEED_SQL = """
WITH t AS (
  SELECT DISTINCT id, created_at, text,
         list_sort(list_distinct(list_filter(
           regexp_split_to_array(lower(text), '[^\\p{L}\\p{Nd}]+'),
           lambda w: w IN ('programming', 'java', 'kafka', 'scala')))) AS matched_terms
  FROM posts WHERE lang = 'en')
SELECT * FROM t WHERE len(matched_terms) > 0
"""


def seeded_sample(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Each post row kept independently with probability ``fraction``."""
    return sampling.sample_rows(read_table(spark, base_dir, "posts"), fraction, seed)


def group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post rows per language and retweet flag, repeats included."""
    return aggregates.group_count(read_table(spark, base_dir, "posts"), ["lang", "is_retweet"])


GROUP_COUNTS_SQL = """
SELECT lang, is_retweet, count(*) AS n FROM posts GROUP BY lang, is_retweet
"""


#: A retweet names the author it repeats up to the first colon.
RETWEETED = "^RT @([^:]*):"


def rank_authors(posts: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """Rank authors by who retweets them: in each round an author hands its
    rank to those it retweets, in proportion, and authors who retweet nobody
    hand theirs to all.  Retweets of oneself and repeated posts do not count."""
    ensure_checkpoint_dir(posts.sparkSession)
    own = _one_per_post(posts.select("id", "is_retweet", "text", F.col("user.screen_name").alias("fan"))).where("fan IS NOT NULL")
    links = (own.where(F.col("is_retweet") & F.col("text").rlike(RETWEETED))
             .select("fan", F.regexp_extract("text", RETWEETED, 1).alias("author")).where("fan <> author")
             .groupBy("fan", "author").agg(F.count("*").alias("n"))
             .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("fan"))).checkpoint())
    liked = links.groupBy("author").agg(F.sum("n").alias("n_retweets"), F.count("*").alias("n_retweeters"))
    fans = links.select("fan").distinct().withColumn("hands_on", F.lit(True))
    names = own.select("fan").union(links.select("author")).distinct().toDF("screen_name").checkpoint()
    n = max(names.count(), 1)
    ranks = (names.join(liked, names["screen_name"] == liked["author"], "left").join(fans, names["screen_name"] == fans["fan"], "left")
             .select("screen_name", F.coalesce("n_retweets", F.lit(0)).alias("n_retweets"),
                     F.coalesce("n_retweeters", F.lit(0)).alias("n_retweeters"), F.col("hands_on").isNull().alias("idle"),
                     F.lit(1.0 / n).alias("rank")).checkpoint())
    for _ in range(rounds):
        idle = ranks.where("idle").agg(F.sum("rank")).first()[0] or 0.0
        gains = (links.join(ranks.select(F.col("screen_name").alias("fan"), "rank"), "fan")
                 .groupBy("author").agg(F.sum(F.col("share") * F.col("rank")).alias("gain")))
        rank = (1 - damping) / n + damping * (F.coalesce("gain", F.lit(0.0)) + idle / n)
        # Each round starts from stored ranks, so plans do not grow.
        ranks = ranks.join(gains, ranks["screen_name"] == gains["author"], "left").select(
            "screen_name", "n_retweets", "n_retweeters", "idle", rank.alias("rank")).checkpoint()
    return ranks.drop("idle")


def author_retweet_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed's authors ranked by who retweets them."""
    return rank_authors(read_table(spark, base_dir, "posts"))


def post_author_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post with its author as a number, as models take categories: 0 is
    the author with most posts.  Posts without an author are left out."""
    posts = read_table(spark, base_dir, "posts").dropDuplicates(["id"]).select("id", F.col("user.screen_name").alias("author"))
    return features.apply_label_table(posts, features.label_table(posts, "author"), "author", "author_index")


POST_AUTHOR_CODES_SQL = """
WITH p AS (SELECT DISTINCT id, "user".screen_name AS author FROM posts),
     a AS (SELECT author, CAST(row_number() OVER (ORDER BY count(*) DESC, author) - 1 AS DOUBLE) AS author_index
           FROM p WHERE author IS NOT NULL GROUP BY author)
SELECT id, author, author_index FROM p JOIN a USING (author)
"""
