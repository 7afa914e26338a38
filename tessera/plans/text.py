"""Jobs over the article corpus, the labelled snippets and the received
text lines: tokens, counts, vocabularies and per-period word summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import letter_tokens, split_on_spaces, split_on_whitespace_runs
from tessera.operators import aggregates, embeddings, text
from tessera.storage import read_table

_LETTER_TOKENS_SQL = """
list_filter(list_transform(regexp_split_to_array(text, '[\\s.,!;?:"'']+'), lambda x: lower(x)),
            lambda x: regexp_full_match(x, '\\p{L}+') AND length(x) >= 3)"""

_JAVA_SPACE_SPLIT_SQL = """
CASE WHEN value = '' THEN ['']
     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(value, ' '), ' ') END"""


def _articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles with text."""
    return read_table(spark, base_dir, "articles").where(F.col("text").isNotNull())


def article_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles with text, each with its letter-only lower-case tokens."""
    return _articles(spark, base_dir).select("id", letter_tokens("text").alias("tokens"))


def token_trigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each article's whitespace tokens (case kept) as word trigrams."""
    t = _articles(spark, base_dir).select("id", split_on_whitespace_runs("text").alias("t"))
    return t.select("id", F.size("t").cast("int").alias("n_tokens"),
                    text.ngrams("t", 3).alias("trigrams"))


TOKEN_TRIGRAMS_SQL = """
WITH t AS (SELECT id, list_filter(regexp_split_to_array(
              regexp_replace(text, '^\\s+|\\s+$', '', 'g'), '\\s+'), lambda x: x <> '') AS t
           FROM articles WHERE text IS NOT NULL)
SELECT id, CAST(len(t) AS INTEGER) AS n_tokens,
       list_transform(range(greatest(len(t) - 2, 0)),
                      lambda i: t[i + 1] || ' ' || t[i + 2] || ' ' || t[i + 3]) AS trigrams
FROM t
"""


def word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every kept token across the corpus."""
    return aggregates.word_counts(article_tokens(spark, base_dir), "tokens", "word", "n")


WORD_TOTALS_SQL = f"""
SELECT w AS word, count(*) AS n
FROM (SELECT unnest({_LETTER_TOKENS_SQL}) AS w FROM articles WHERE text IS NOT NULL)
GROUP BY w
"""


def whitespace_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each snippet lower-cased and split at every whitespace character."""
    s = read_table(spark, base_dir, "snippets")
    return text.tokenize_whitespace(s.select("snippet_id", "text"), "text").select(
        "snippet_id", "tokens")


WHITESPACE_TOKENS_SQL = """
SELECT snippet_id,
       CASE WHEN lower(text) = '' THEN ['']
            WHEN regexp_replace(lower(text), '\\s+$', '') = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(regexp_replace(lower(text), '\\s+$', ''), '\\s') END AS tokens
FROM snippets
"""


def top_token_stoplist(tokens: DataFrame, k: int = 20, extra: str = "Zzz Qqq") -> str:
    """A stop-word text: the ``k`` most frequent tokens joined with ', ',
    followed by ``extra``."""
    counts = aggregates.word_counts(tokens, "tokens", "word", "n")
    top = aggregates.top_k(counts, "n", k, tiebreak=["word"]).orderBy("rank").collect()
    return ", ".join([r["word"] for r in top] + [extra])


def stopword_removal(spark: SparkSession, base_dir: str, stopwords: str | None = None) -> DataFrame:
    """Each article's kept tokens without the listed stop words (case-sensitive).

    By default the list is the 20 most frequent tokens plus two capitalised
    words that never match."""
    tokens = article_tokens(spark, base_dir)
    stop = top_token_stoplist(tokens) if stopwords is None else stopwords
    return text.remove_stopwords(tokens, "tokens", stop)


STOPWORD_REMOVAL_SQL = f"""
WITH tok AS (SELECT id, {_LETTER_TOKENS_SQL} AS tokens FROM articles WHERE text IS NOT NULL),
     cnt AS (SELECT w, count(*) AS n FROM (SELECT unnest(tokens) AS w FROM tok) GROUP BY w),
     stop AS (SELECT list(w) AS ws FROM (SELECT w FROM cnt ORDER BY n DESC, w LIMIT 20))
SELECT id, list_filter(tokens, lambda x: NOT list_contains(ws, x)) AS tokens FROM tok, stop
"""


def hashed_term_counts(spark: SparkSession, base_dir: str, num_features: int = 1000) -> DataFrame:
    """Per snippet: total hashed term count and number of non-empty buckets."""
    s = read_table(spark, base_dir, "snippets").select("snippet_id", "text")
    tf = text.hashing_tf(text.whitespace_tokenizer("text").transform(s), "tokens",
                         "tf", num_features)
    _, counts = text.sparse_entries("tf")
    return tf.select(
        "snippet_id",
        F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x).alias("total"),
        F.size(counts).cast("int").alias("n_buckets"),
    )


def vocabulary_build(spark: SparkSession, base_dir: str, size: int = 1000) -> DataFrame:
    """The ``size`` most frequent kept tokens numbered from 0."""
    return text.build_vocabulary(article_tokens(spark, base_dir), "tokens", size)


VOCABULARY_BUILD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, w) - 1 AS INTEGER) AS term_id, w AS term, n
FROM (SELECT w, count(*) AS n
      FROM (SELECT unnest({_LETTER_TOKENS_SQL}) AS w FROM articles WHERE text IS NOT NULL)
      GROUP BY w ORDER BY n DESC, w LIMIT 1000)
"""


def vocabulary_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept token numbered from 0, the most frequent first."""
    return vocabulary_build(spark, base_dir, size=-1)


VOCABULARY_FULL_SQL = VOCABULARY_BUILD_SQL.replace(" LIMIT 1000", "")


def doc_term_counts(spark: SparkSession, base_dir: str, size: int = 1000) -> DataFrame:
    """Each article's counts over the vocabulary: ids ascending, counts as doubles."""
    tokens = article_tokens(spark, base_dir)
    terms = text.vocabulary_terms(text.build_vocabulary(tokens, "tokens", size))
    vec = text.term_count_model(terms, "tokens", "tf").transform(tokens)
    ids, values = text.sparse_entries("tf")
    return vec.select("id", ids.cast("array<int>").alias("term_ids"), values.alias("counts"))


DOC_TERM_COUNTS_SQL = f"""
WITH tok AS (SELECT row_number() OVER () AS rid, id, {_LETTER_TOKENS_SQL} AS tokens
             FROM articles WHERE text IS NOT NULL),
     cnt AS (SELECT w, count(*) AS n FROM (SELECT unnest(tokens) AS w FROM tok) GROUP BY w),
     vocab AS (SELECT w, CAST(row_number() OVER (ORDER BY n DESC, w) - 1 AS INTEGER) AS term_id
               FROM (SELECT * FROM cnt ORDER BY n DESC, w LIMIT 1000)),
     pairs AS (SELECT rid, term_id, CAST(count(*) AS DOUBLE) AS c
               FROM (SELECT rid, unnest(tokens) AS w FROM tok) JOIN vocab USING (w)
               GROUP BY rid, term_id)
SELECT tok.id,
       coalesce(list(term_id ORDER BY term_id) FILTER (WHERE term_id IS NOT NULL), []) AS term_ids,
       coalesce(list(c ORDER BY term_id) FILTER (WHERE term_id IS NOT NULL), []) AS counts
FROM tok LEFT JOIN pairs USING (rid) GROUP BY tok.rid, tok.id
"""


def split_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per space-separated piece of each received line."""
    lines = read_table(spark, base_dir, "feed_lines")
    return text.split_words(lines, "value", keep=["line_id"])


SPLIT_WORDS_SQL = f"""
WITH w AS (SELECT line_id, {_JAVA_SPACE_SPLIT_SQL} AS words FROM feed_lines WHERE value IS NOT NULL)
SELECT line_id, CAST(i - 1 AS INTEGER) AS position, words[i] AS word
FROM w, generate_series(1, len(words)) AS g(i)
"""


def line_words(lines: DataFrame) -> DataFrame:
    """Non-empty space-separated words of each non-NULL line, exploded."""
    words = F.filter(split_on_spaces("value"), lambda w: w != "")
    return lines.where(F.col("value").isNotNull()).select(
        "timestamp", F.explode(words).alias("word"))


def top_k_terms(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty words of the received lines."""
    words = line_words(read_table(spark, base_dir, "feed_lines"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return aggregates.top_k(counts, "n", k, tiebreak=["word"]).select(
        F.col("rank").cast("int"), "word", "n")


TOP_K_TERMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n
      FROM (SELECT unnest({_JAVA_SPACE_SPLIT_SQL}) AS word FROM feed_lines WHERE value IS NOT NULL)
      WHERE word <> '' GROUP BY word ORDER BY n DESC, word LIMIT 20)
"""


def hourly_word_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour of arrival: lines, words, distinct words and the top word."""
    lines = read_table(spark, base_dir, "feed_lines").where(F.col("value").isNotNull())
    hour = F.window("timestamp", "1 hour").start
    words = F.filter(split_on_spaces("value"), lambda w: w != "")
    per_line = lines.select(hour.alias("window_start"), words.alias("words"))
    per_hour = per_line.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.size("words")).cast("long").alias("n_words"),
    )
    per_word = per_line.select("window_start", F.explode("words").alias("word")) \
        .groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("c"))
    top = per_word.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("word"))).alias("best"),
    )
    return per_hour.join(top, "window_start", "left").select(
        "window_start", "n_lines", "n_words",
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        F.col("best.word").alias("top_word"),
        (-F.col("best.neg")).cast("long").alias("top_count"),
    )


HOURLY_WORD_TRENDS_SQL = f"""
WITH l AS (SELECT date_trunc('hour', "timestamp") AS window_start,
                  list_filter({_JAVA_SPACE_SPLIT_SQL}, lambda w: w <> '') AS words
           FROM feed_lines WHERE value IS NOT NULL),
     h AS (SELECT window_start, count(*) AS n_lines, CAST(sum(len(words)) AS BIGINT) AS n_words
           FROM l GROUP BY window_start),
     w AS (SELECT window_start, word, count(*) AS c
           FROM (SELECT window_start, unnest(words) AS word FROM l) GROUP BY ALL),
     t AS (SELECT window_start, count(*) AS n_distinct,
                  arg_min(word, (-c, word)) AS top_word, max(c) AS top_count
           FROM w GROUP BY window_start)
SELECT h.window_start, n_lines, n_words, coalesce(n_distinct, 0) AS n_distinct,
       top_word, top_count
FROM h LEFT JOIN t USING (window_start)
"""


def approx_distinct_words(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per UTC day of arrival: exact non-NULL line count and a HyperLogLog
    estimate of distinct words, in one aggregation."""
    lines = read_table(spark, base_dir, "feed_lines").where(F.col("value").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / F.lit(86400)).cast("int"))
    words = F.filter(split_on_spaces("value"), lambda w: w != "")
    exploded = lines.select(day.alias("day"), F.posexplode_outer(words).alias("pos", "word"))
    per_day = exploded.groupBy("day").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_lines"),
        F.count("word").alias("_n_words"),
        F.approx_count_distinct("word", rsd).alias("approx_distinct"),
    )
    return per_day.where(F.col("_n_words") > 0).select("day", "n_lines", "approx_distinct")


def learned_word_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """A vector of three numbers for each word of the articles, learned from the
    words around it."""
    tokens = _articles(spark, base_dir).select(split_on_whitespace_runs("text").alias("tokens"))
    return embeddings.word_vectors(tokens, "tokens", size=3)


def word_vectors(spark: SparkSession, base_dir: str, words: DataFrame | None = None) -> DataFrame:
    """Each article's mean of its words' vectors, which are learned anew unless
    ``words`` gives them."""
    tokens = _articles(spark, base_dir).select("id", split_on_whitespace_runs("text").alias("tokens"))
    words = learned_word_vectors(spark, base_dir) if words is None else words
    return embeddings.mean_vectors(tokens, "tokens", words, size=3)
