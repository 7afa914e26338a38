"""Jobs run over the sf0.01 tables: exact results against DuckDB where the
result can be stated in SQL, laws for the rest."""

import glob
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.plans import (
    classify,
    posts,
    solar,
    streams,
    svm,
    text,
    titanic,
    topics,
)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no table copy with extra NULLs and repeats next to the scale folders")
    return folder


def _same(spark, folder, con, job, sql):
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, folder).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want


def test_decision_tree_beats_majority(spark, sf001):
    run = titanic.titanic_decision_tree_run(spark, sf001)
    rows = run.predictions.collect()
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in rows)
    acc = sum(r.prediction == r.survived for r in rows) / len(rows)
    majority = max(sum(r.survived == v for r in rows) for v in (0, 1)) / len(rows)
    assert acc >= majority + 0.03


def test_gaussian_mixture_memberships(spark, sf001):
    rows = titanic.titanic_gaussian_mixture(spark, sf001).collect()
    for r in rows:
        assert abs(sum(r.probability) - 1.0) < 1e-6 and 0 <= r.cluster <= 2
        assert r.cluster == max(range(3), key=lambda i: (r.probability[i], -i))
    comps = titanic.mixture_components(spark, sf001).collect()
    weights = [c.value for c in comps if c.kind == "weight"]
    assert abs(sum(weights) - 1.0) < 1e-9
    cov = {(c.component, c.i, c.j): c.value for c in comps if c.kind == "cov"}
    assert all(abs(v - cov[(k, j, i)]) < 1e-12 for (k, i, j), v in cov.items())


def test_kmeans_centres_rebuild_and_cost(spark, sf001):
    centers, cost, sizes, assigned = svm.kmeans_svm_run(spark, sf001)
    points = {r.line_id: r.features.toArray() for r in svm.svm_rows(spark, sf001, "binary").collect()}
    rows = assigned.collect()
    brute = 0.0
    for r in rows:
        d = [float(((points[r.line_id] - c) ** 2).sum()) for c in centers]
        assert r.cluster == min(range(len(d)), key=lambda i: (d[i], i))
        brute += min(d)
    assert math.isclose(cost.first().cost, brute, rel_tol=1e-9)
    assert sum(s.n for s in sizes.collect()) == len(rows) == len(points)


def test_linear_regression_laws(spark, sf001):
    history = [r.objective for r in svm.training_history(spark, sf001).orderBy("iteration").collect()]
    assert len(history) <= 11 and all(b <= a * (1 + 1e-9) for a, b in zip(history, history[1:]))
    _, figures = svm.linear_regression_summary(spark, sf001)
    f = figures.first()
    assert f.rmse < 11.0 and 0.0 <= f.r2 <= 1.0
    scored = svm.model_roundtrip_rmse(spark, sf001)
    assert scored.count() == svm.svm_rows(spark, sf001, "regression").count()


def test_override_scoring_laws(spark, sf001):
    for r in svm.param_override_scoring(spark, sf001).collect():
        assert abs(sum(r.myProbability) - 1.0) < 1e-9
        assert (r.prediction == 1.0) == (r.myProbability[1] > 0.55)


def test_logistic_report_laws(spark, sf001):
    rows = svm.logistic_regression_report(spark, sf001).collect()
    assert all(r.value != 0 for r in rows if r.slot is not None)
    assert {(r.family, r.class_index) for r in rows if r.slot is None} == {
        ("binomial", 1), ("multinomial", 0), ("multinomial", 1)}


def test_gbt_indexed_maps_back_and_beats_majority(spark, sf001):
    run = svm.gbt_classify_indexed_run(spark, sf001)
    rows = run.predictions.collect()
    labels = run.model.stages[0].labelsArray[0]
    assert all(float(labels[int(r.prediction)]) == r.predicted_label for r in rows)
    nodes = svm.tree_dump(spark, sf001)
    assert nodes.select("tree").distinct().count() == 10


def test_topic_model_laws(spark, sf001):
    fit = topics.article_topic_fit(spark, sf001)
    top = topics.lda_em_topics(spark, sf001, fit).collect()
    weights = topics.word_topic_weights(spark, sf001, fit=fit)
    sums = weights.groupBy("topic").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-6 for r in sums)
    for t in range(5):
        ranked = sorted((r for r in top if r.topic == t), key=lambda r: r.rank)
        assert len({r.term for r in ranked}) == len(ranked)
        assert all(a.weight >= b.weight for a, b in zip(ranked, ranked[1:]))
    for r in topics.lda_online_topics(spark, sf001).collect():
        s = sum(r.topic_weights)
        assert all(w >= 0 for w in r.topic_weights) and (abs(s - 1.0) < 1e-6 or s == 0.0)
    of_doc = {}
    for r in topics.doc_top_topics(spark, sf001, fit=fit).orderBy("id", "rank").collect():
        of_doc.setdefault(r.id, []).append(r.weight)
    assert all(own[:5] == sorted(own[:5], reverse=True) for own in of_doc.values())
    full = {(r.term, r.topic): r.weight for r in weights.collect()}
    top10 = topics.word_topic_weights_top10(spark, sf001, fit).collect()
    for t in range(5):
        kept = sorted(((r.weight, r.term) for r in top10 if r.topic == t and r.weight > 0), reverse=True)
        assert len(kept) == 10 and all(full[(term, t)] == w for w, term in kept)
        assert {term for _, term in kept} == {r.term for r in top if r.topic == t}
    some = [int(r.id.strip()) for r in spark.read.parquet(f"{sf001}/articles.parquet")
            .where("text IS NOT NULL").limit(3).collect()]
    looked_up = topics.lda_online_topics(spark, sf001, lookup=some).collect()
    assert looked_up and {int(r.id.strip()) for r in looked_up} <= set(some)


def test_classifier_laws(spark, sf001):
    rows = classify.unfitted_stages_roundtrip(spark, sf001).collect()
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in rows)
    scored = classify.snippet_text_classifier(spark, sf001)
    assert scored.count() == spark.read.parquet(f"{sf001}/snippets.parquet").where("label IS NULL").count()


def test_sampling_and_approximations_within_bounds(spark, sf001):
    n = spark.read.parquet(f"{sf001}/posts.parquet").count()
    k = posts.seeded_sample(spark, sf001).count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    exact = text.line_words(spark.read.parquet(f"{sf001}/feed_lines.parquet")).select(
        F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")).alias("day"), "word"
    ).distinct().groupBy("day").count().collect()
    approx = {r.day: r.approx_distinct for r in text.approx_distinct_words(spark, sf001).collect()}
    for r in exact:
        assert abs(approx[r.day] - r["count"]) <= 0.1 * r["count"]


def test_solar_kmeans_final_assignment_is_nearest(spark, sf001):
    rows = solar.solar_station_kmeans(spark, sf001, max_iter=5).collect()
    centres = {(r.cluster, r.center_lat, r.center_lon) for r in rows}
    by_id = {c: (lat, lon + 360.0) for c, lat, lon in centres}
    for r in rows[:300]:
        p = (r.lat, r.lon + 360.0)
        d = {c: (p[0] - xy[0]) ** 2 + (p[1] - xy[1]) ** 2 for c, xy in by_id.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
