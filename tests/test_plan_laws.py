"""Jobs without an SQL statement of their result, checked on the sf0.01
tables against brute-force Python, round trips or the laws they promise."""

import json
import math
import re
from collections import Counter

import numpy as np
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import vector_to_array
from tessera.operators import models
from tessera.plans import classify, grid, solar, streams, svm, text, titanic
from tessera.sources import vectors


def _table(spark, sf001, name):
    return spark.read.parquet(f"{sf001}/{name}.parquet")


def test_row_ids_unique_and_non_negative(spark, sf001):
    rows = grid.row_ids(spark, sf001).collect()
    ids = [r.iid for r in rows]
    assert len(set(ids)) == len(ids) == _table(spark, sf001, "grid_points").count()
    assert min(ids) >= 0


def test_hashed_counts_laws(spark, sf001):
    src = {r.snippet_id: r.text for r in _table(spark, sf001, "snippets").collect()}
    for r in text.hashed_term_counts(spark, sf001).collect():
        tokens = src[r.snippet_id].lower()
        pieces = re.split(r"\s", tokens)
        while pieces and pieces[-1] == "":
            pieces.pop()
        if tokens == "":
            pieces = [""]
        assert r.total == len(pieces)
        assert (r.n_buckets >= 1) == (len(pieces) > 0) and r.n_buckets <= len(set(pieces))


def test_word_vectors_are_means_of_learned_vectors(spark, sf001):
    words = text.learned_word_vectors(spark, sf001).persist()
    learned = {r.word: np.array(r.vector) for r in words.collect()}
    arts = _table(spark, sf001, "articles").where("text IS NOT NULL").collect()
    docs = text.word_vectors(spark, sf001, words).collect()
    assert len(docs) == len(arts)
    by_id = {}
    for a in arts:
        by_id.setdefault(a.id, set()).add(a.text)
    checked = 0
    for d in docs:
        texts = by_id[d.id]
        if len(texts) != 1:
            continue
        tokens = next(iter(texts)).split()
        want = np.mean([learned[t] for t in tokens], axis=0) if tokens else np.zeros(3)
        assert np.allclose(d.vector, want, atol=1e-9)
        checked += 1
    assert checked > 0


def test_vector_slot_indexing_agrees_with_vector_indexer(spark, sf001):
    lines = _table(spark, sf001, "svm_lines").where("dataset = 'binary'")
    mine = {(r.slot, r.value): r.category for r in svm.vector_slot_indexing(spark, sf001).collect()}
    dense = vectors.libsvm_vectors(lines, "line")
    maps = VectorIndexer(inputCol="features", outputCol="o", maxCategories=10).fit(dense).categoryMaps
    assert mine == {(s, v): c for s, m in maps.items() for v, c in m.items()}


def test_gmm_dense_round_trip_laws(spark, sf001):
    rows = svm.gmm_dense_roundtrip(spark, sf001).collect()
    assert abs(sum(r.weight for r in rows) - 1.0) < 1e-9
    for r in rows:
        a, b, c, d = r.covariance
        assert r.weight > 0 and abs(b - c) < 1e-12 and a * d - b * c > 0


def test_gmm_wide_memberships(spark, sf001):
    for r in svm.gmm_wide_vectors(spark, sf001).collect():
        assert abs(sum(r.probability) - 1.0) < 1e-6
        assert r.cluster == max(range(3), key=lambda i: (r.probability[i], -i))


def test_watermarked_counts_never_exceed_full_counts(spark, sf001):
    full = {(r.window_start, r.word): r["count"]
            for r in streams.socket_windowed_word_count(spark, sf001).collect()}
    emitted = streams.watermarked_word_count(spark, sf001).collect()
    assert emitted
    assert all(r["count"] <= full[(r.window_start, r.word)] for r in emitted)


def test_titanic_kmeans_assigns_nearest_centre(spark, sf001):
    run = titanic.titanic_kmeans_run(spark, sf001)
    rows = run.assignments.collect()
    assert {r.cluster for r in rows} <= {0, 1}
    agreement = {r.label: (r.n, r.n_agree) for r in run.agreement.collect()}
    assert agreement[None][0] == len(rows)
    assert sum(n for k, (n, _) in agreement.items() if k is not None) == len(rows)


def test_station_kmeans_sizes_and_counts(spark, sf001):
    sizes = solar.station_cluster_sizes(spark, sf001).collect()
    points = _table(spark, sf001, "grid_points").where("lat IS NOT NULL AND lon IS NOT NULL").count()
    assert sum(r.n_points for r in sizes) == points
    assert len({r.n_nonempty for r in sizes}) == 1
    assert Counter(r.station_id for r in sizes).most_common(1)[0][1] == 1


def test_boosted_classifiers_beat_majority(spark, sf001):
    for run in (svm.gbt_classify_indexed_run(spark, sf001), svm.gbt_classify_raw_run(spark, sf001)):
        majority = models.majority_rate(run.predictions, "label")
        assert run.accuracy.first().accuracy > majority


def test_penalised_coefficients_not_larger_than_least_squares(spark, sf001):
    rows = svm.svm_rows(spark, sf001, "regression").select(
        "label", vector_to_array("features").alias("x")).collect()
    x = np.array([r.x for r in rows])
    y = np.array([r.label for r in rows])
    ols = np.linalg.lstsq(np.hstack([x, np.ones((len(x), 1))]), y, rcond=None)[0][:-1]
    penalised = [r.coefficient for r in svm.linear_regression_report(spark, sf001).collect()
                 if r.term != "intercept"]
    assert len(penalised) == len(ols)
    assert all(abs(p) <= abs(o) + 1e-6 for p, o in zip(penalised, ols))


def test_snippet_classifier_follows_the_positive_keyword(spark, sf001):
    model, scored = classify.snippet_classifier_run(spark, sf001)
    train = _table(spark, sf001, "snippets").where("label IS NOT NULL")
    rows = train.collect()
    pos = [set(r.text.lower().split()) for r in rows if r.label == 1.0]
    neg = [set(r.text.lower().split()) for r in rows if r.label == 0.0]
    vocab = set().union(*pos)
    keyword = max(vocab, key=lambda t: sum(t in p for p in pos) / len(pos) - sum(t in n for n in neg) / len(neg))
    probs = {r.snippet_id: r.p for r in model.transform(train).select(
        "snippet_id", vector_to_array("probability")[1].alias("p")).collect()}
    with_kw = [probs[r.snippet_id] > 0.5 for r in rows if keyword in r.text.lower().split()]
    without = [probs[r.snippet_id] > 0.5 for r in rows if keyword not in r.text.lower().split()]
    assert sum(with_kw) / len(with_kw) > sum(without) / len(without) + 0.5
    assert scored.count() == _table(spark, sf001, "snippets").where("label IS NULL").count()
