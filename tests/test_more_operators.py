import json
import random

import pytest
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import aggregates, columns, features, models
from tessera.sources import files, vectors


def test_sql_over_view_sort_limit_and_reduce(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    assert columns.sql_over_view(df, "numbers_view", "SELECT sum(x) AS s FROM numbers_view").first().s == 6
    assert [r.x for r in aggregates.sort_rows(df, [F.desc("x")]).collect()] == [3, 2, 1]
    assert [r.x for r in aggregates.limit_rows(df, 2, order=["x"]).collect()] == [1, 2]
    assert aggregates.reduce_sum(df, "x").first().total == 6
    assert aggregates.reduce_sum(df.where("x > 5"), "x").first().total is None


def test_overrides_merge_in_order_and_leave_estimator_unchanged(spark):
    rows = [(float(i % 2), [float(i % 2), float(i % 3)]) for i in range(40)]
    df = spark.createDataFrame(rows, "label double, f array<double>").select(
        "label", array_to_vector("f").alias("features"))
    base = models.logistic_regression(10, 0.01, 0.0)
    model = models.fit_with_overrides(base, df, {"maxIter": 20}, {"maxIter": 30},
                                      {"probabilityCol": "p"})
    params = {r.param: r.value for r in models.effective_params(spark, model, ["maxIter", "probabilityCol"]).collect()}
    assert params == {"maxIter": "30", "probabilityCol": "p"}
    assert base.getMaxIter() == 10 and base.getProbabilityCol() == "probability"


def test_categorical_slots_agree_with_vector_indexer(spark):
    lines = ["1 1:5 3:7", "0 1:5 2:1 3:8", "1 2:2 3:9", "0 1:6 3:10 4:1"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    parsed = vectors.parse_libsvm(df)
    mine = {(r.slot, r.value): r.category for r in features.categorical_slots(parsed, 4, 3).collect()}
    dense = vectors.libsvm_vectors(df)
    maps = VectorIndexer(inputCol="features", outputCol="o", maxCategories=3).fit(dense).categoryMaps
    theirs = {(slot, value): cat for slot, m in maps.items() for value, cat in m.items()}
    assert mine == theirs


def test_kmeans_centres_and_mixture_wrappers(spark):
    pts = [[0.0, 0.0], [0.1, 0.0], [0.0, 0.1], [9.0, 9.0], [9.1, 9.0], [9.0, 9.1]]
    df = spark.createDataFrame([(p,) for p in pts], "f array<double>").select(
        array_to_vector("f").alias("features"))
    model = models.kmeans(df, k=2, seed=1)
    centres = models.cluster_centers(spark, model).collect()
    assert len(centres) == 4
    xs = sorted(round(r.value, 6) for r in centres if r.dim == 0)
    assert xs == [round(0.1 / 3, 6), round(27.1 / 3, 6)]
    mixture = models.gaussian_mixture(df, k=2, seed=1)
    assert abs(sum(mixture.weights) - 1.0) < 1e-9


def test_pipeline_fit_score_and_tree_nodes(spark):
    rows = [(float(i % 2), [float(i % 2) + 0.1 * (i % 5), float(i % 7)]) for i in range(60)]
    df = spark.createDataFrame(rows, "label double, f array<double>").select(
        "label", array_to_vector("f").alias("features"))
    model, scored = models.pipeline_fit_score([models.decision_tree("label", "features", 3)], df, df)
    assert scored.where("prediction = label").count() == 60
    nodes = models.tree_nodes(spark, model.stages[0]).collect()
    assert any(n.is_leaf for n in nodes) and any(not n.is_leaf for n in nodes)


def test_catalog_sink_overwrites(spark, tmp_folder):
    df = files.table_from_rows(spark, [(1, "a"), (2, "b")], "k int, v string")
    files.sink_table(df, "tessera_test_table", "k", f"{tmp_folder}/t")
    files.sink_table(df, "tessera_test_table", "k", f"{tmp_folder}/t")
    assert sorted(spark.table("tessera_test_table").select("k", "v").collect()) == sorted(df.collect())
    assert files.table_from_rows(spark, 3).count() == 3


def test_label_table_indexes_as_the_fitted_indexer_does(spark):
    made = random.Random(6)
    rows = [(i, made.choice(["b", "a", "B", "é", "", "zz", str(made.randrange(40)), None])) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(5)
    seen = df.where("k < 400 AND v IS NOT NULL")
    labels = features.label_table(df.where("k < 400"), "v")
    for unseen in ("skip", "keep"):
        want = features.string_indexer(["v"], ["i"], unseen).fit(seen).transform(df)
        got = features.apply_label_table(df, labels, "v", "i", unseen)
        assert sorted(got.select("k", "i").collect()) == sorted(want.select("k", "i").collect())


def test_cast_helpers_and_index_labels(spark):
    df = spark.createDataFrame([(["a", None], [["b"]], b"hi", 2.0, True)],
                               "s array<string>, n array<array<string>>, c binary, g double, e boolean")
    row = columns.cast_all_to_string(df).first()
    assert row.s == "[a, null]" and row.n == "[[b]]" and row.g == "2.0" and row.e == "true"
    ports = spark.createDataFrame([(p,) for p in ["York", "Bath", "York", None, "Hull", "Bath", "York"]], "port string")
    model = features.string_indexer(["port"], ["i"]).fit(ports.na.drop())
    labels = [(r["index"], r["label"]) for r in features.index_labels(spark, model, ["port"]).collect()]
    assert labels == [(0.0, "York"), (1.0, "Bath"), (2.0, "Hull")]
    back = features.index_to_string("i", "name", [r[1].upper() for r in labels]).transform(model.transform(ports.na.drop()))
    assert all(r.name == r.port.upper() for r in back.collect())
    with pytest.raises(ValueError):
        columns.cast_column(df, "missing", "int")
