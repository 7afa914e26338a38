import random
import re
from zlib import crc32

import numpy as np

from tessera.llm import toxicity


def test_held_out_texts_are_told_apart(spark):
    made = random.Random(6)
    plain = ["ra" + made.choice("bcdfg") + made.choice("aeiou") + made.choice("lmnr") for _ in range(60)]
    # Invented stand-ins for insults: one stem with changing endings.
    insult = lambda: "zwork" + made.choice(["el", "a", "ish", "en", "ot"])
    rows = []
    for i in range(600):
        words = [made.choice(plain) for _ in range(made.choice([6, 40, 300]))]
        if i % 5 == 0:
            words = [insult() if made.random() < 0.05 or k == 0 else w for k, w in enumerate(words)]
        made.shuffle(words)
        rows.append((i, " ".join(words), int(i % 5 == 0), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, score string")
    labels = docs.selectExpr("doc_id", "label AS toxic").filter("doc_id < 400")
    odd = spark.createDataFrame([(-1, None, 0, ""), (-2, "", 0, ""), (-3, "123 !!", 0, ""), (5, "zworkel", 0, "")], docs.schema)
    classifier = toxicity.train_on_labels(docs, labels)
    got = [(r["doc_id"], r["score"]) for r in toxicity.score_toxicity(docs.union(odd), classifier).collect()]
    assert len(got) == 604 and all(0 <= s <= 1 for _, s in got)
    scores = dict(got[:600])
    wrong = [i for i in range(400, 600) if (scores[i] >= 0.5) != (i % 5 == 0)]
    assert len(wrong) <= 4
    empty = {s for i, s in got if i < 0}
    assert len(empty) == 1 and empty.pop() < 0.5


def test_labels_of_one_kind_give_their_share(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        rows = toxicity.score_toxicity(docs, toxicity.train_on_labels(docs, known)).collect()
        assert [r["score"] < 0.01 for r in rows] == [True, True]
    assert toxicity.score_toxicity(docs.limit(0), toxicity.train_on_labels(docs, labels)).collect() == []


def test_words_scored_together_keep_their_own_sums(spark):
    weights = np.random.default_rng(3).normal(size=toxicity.BUCKETS).astype(np.float32)
    texts = ["A straße, a naïve façade and plain words", "plain WORDS again", "слово и plain", "a" * 300, "a", "1 2", "", None, "a"]
    docs = spark.createDataFrame([(i if i else None, text) for i, text in enumerate(texts)], "doc_id long, text string").coalesce(1)

    def features(word):
        edged = f" {word} "
        return [crc32(edged[i:i + n].encode()) % toxicity.BUCKETS for n in toxicity.ORDERS for i in range(len(edged) - n + 1)]

    def score(text):
        words = re.findall(r"[^\W\d_]+", (text or "").lower())
        margin = 0.25 + sum(float(weights[features(word)].sum()) for word in words) / max(1, len(words))
        return float(1 / (1 + np.exp(-np.clip(np.array([margin]), -30, 30)))[0])

    got = toxicity.score_toxicity(docs, toxicity.Classifier(weights, 0.25)).collect()
    assert [r["doc_id"] for r in got] == [None, *range(1, len(texts))]
    assert np.allclose([r["score"] for r in got], [score(text) for text in texts], rtol=1e-12, atol=0)
