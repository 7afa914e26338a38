from collections import Counter

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tessera.operators import text
from tessera.plans import classify

DOCS = [
    (1, ["b", "a", "c", "a"]),
    (2, ["c", "b", "d"]),
    (3, []),
    (4, ["a", "e", "b", "b"]),
]


def docs(spark):
    return spark.createDataFrame(DOCS, "id int, tokens array<string>")


def brute_vocab(size):
    counts = Counter(t for _, ts in DOCS for t in ts)
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    return ordered if size < 0 else ordered[:size]


def test_build_vocabulary_capped_and_uncapped(spark):
    for size in (3, -1):
        got = [(r.term_id, r.term, r.n) for r in text.build_vocabulary(docs(spark), "tokens", size)
               .orderBy("term_id").collect()]
        assert got == [(i, t, n) for i, (t, n) in enumerate(brute_vocab(size))]


def test_term_counts_drop_unknown_and_keep_empty_documents(spark):
    vocab = text.vocabulary_terms(text.build_vocabulary(docs(spark), "tokens", 3))
    counted = text.term_count_model(vocab, "tokens", "tf").transform(docs(spark))
    ids, values = text.sparse_entries("tf")
    rows = {r.id: (r.i, r.v) for r in counted.select("id", ids.alias("i"), values.alias("v")).collect()}
    for doc_id, tokens in DOCS:
        c = Counter(t for t in tokens if t in vocab)
        expected = sorted((vocab.index(t), float(n)) for t, n in c.items())
        assert list(zip(*rows[doc_id])) == expected if expected else rows[doc_id] == ([], [])


def test_remove_stopwords_is_case_sensitive_and_keeps_repeats(spark):
    df = spark.createDataFrame([(["the", "The", "cat", "the", "dog"],)], "t array<string>")
    out = text.remove_stopwords(df, "t", "the, Dog  cat,").first().t
    assert out == ["The", "dog"]
    assert text.parse_stopwords("a, b  c,, D") == ["a", "b", "c", "D"]


def test_ngrams_edges(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d"],), (["a", "b"],), ([],)], "t array<string>")
    got = [r.g for r in df.select(text.ngrams("t", 3).alias("g")).collect()]
    assert got == [["a b c", "b c d"], [], []]
    repeated = spark.createDataFrame([(["x", "x", None, "x"],), (None,)], "t array<string>")
    assert [r.g for r in repeated.select(text.ngrams("t", 1).alias("g")).collect()][1] is None

def test_hashing_totals_equal_token_counts(spark):
    df = spark.createDataFrame([("A a b  c",), ("",), ("x",)], "text string")
    tf = text.hashing_tf(text.whitespace_tokenizer("text").transform(df), "tokens", "tf", 1000)
    rows = tf.select(F.size("tokens").alias("n"),
                     F.aggregate(vector_to_array("tf"), F.lit(0.0), lambda a, x: a + x).alias("total")).collect()
    assert all(r.n == r.total for r in rows)


def test_split_words_positions(spark):
    df = spark.createDataFrame([(1, " a b  "), (2, None), (3, "")], "line_id long, value string")
    got = [(r.line_id, r.position, r.word) for r in text.split_words(df, "value", ["line_id"]).collect()]
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, "b"), (3, 0, "")]


def test_snippets_with_repeated_ids_survive_the_round_trip(spark, tmp_folder):
    rows = [(i % 3 or None, text, label) for i, (text, label) in enumerate(
        [("good day", 1.0), ("bad night", 0.0), ("good night", 1.0), ("bad day", 0.0), ("day", None), ("so bad", None)])]
    spark.createDataFrame(rows, "snippet_id long, text string, label double").write.parquet(f"{tmp_folder}/snippets.parquet")
    got = classify.unfitted_stages_roundtrip(spark, tmp_folder).collect()
    assert sorted(str(r.snippet_id) for r in got) == sorted(str(r[0]) for r in rows)
