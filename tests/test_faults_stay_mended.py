"""Results that must not depend on caches, defaults or padding."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import json_decode
from tessera.operators import models
from tessera.plans import logs, svm, topics


def test_topics_follow_the_articles_under_the_same_path(spark, tmp_folder):
    def terms(words):
        rows = [(str(i), " ".join(words[i % 3:] + words)) for i in range(12)]
        spark.createDataFrame(rows, "id string, text string").coalesce(1).write.mode("overwrite").parquet(f"{tmp_folder}/articles.parquet")
        return {r.term for r in topics.lda_em_topics(spark, tmp_folder).collect()}

    assert terms(["river", "stone", "bridge", "water"]) == {"river", "stone", "bridge", "water"}
    assert terms(["violin", "choir", "organ", "drum"]) == {"violin", "choir", "organ", "drum"}


def test_strict_json_takes_one_standard_object_only(spark):
    schema = T.StructType([T.StructField("nick", T.StringType())])
    # Deliberately damaged texts: (text, lenient, strict).
    cases = [('{"nick":"a"}', True, True), ("{'nick': 'b'}", True, False), ("{nick:\"c\"}", True, False),
             ('{"nick":"a"} junk', False, False), ('{"nick":"a"}{"nick":"b"}', False, False), ('{"nick":"a"},{"nick":"b"}', False, False),
             ('\n {"nick":"a"}\n', True, True), ('{"nick":"a"', False, False), ("[]", False, False), ("", False, False)]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
    got = df.select(json_decode("t", schema, lenient=True)["ok"].alias("l"), json_decode("t", schema)["ok"].alias("s")).collect()
    assert [(c[0], r.l, r.s) for c, r in zip(cases, got)] == cases


def test_replay_reads_every_partition(spark):
    log = spark.createDataFrame([("numbers", p, 0) for p in range(5)], "topic string, partition int, offset long").select(
        "*", F.lit(b"\x00\x00\x00\x01").alias("key"), F.lit(b"note").alias("value"),
        F.lit("2024-01-01").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    assert sorted(r.partition for r in logs.replay_numbers(log).collect()) == [0, 1, 2, 3, 4]
    assert [r.partition for r in logs.replay_numbers(log, {3: 0}).collect()] == [3]


def test_logistic_objective_never_rises(spark, sf001):
    history = [r.objective for r in svm.logistic_training_history(spark, sf001).orderBy("iteration").collect()]
    assert 1 < len(history) <= 11 and all(b <= a * (1 + 1e-9) for a, b in zip(history, history[1:]))


def test_predictions_follow_from_the_dumped_trees(spark, sf001):
    run = svm.gbt_regress_indexed_run(spark, sf001)
    slot_index, trees = run.model.stages
    nodes = svm.weighted_nodes(spark, trees).collect()
    by_tree = {tree: {r.node: r for r in nodes if r.tree == tree} for tree in range(10)}
    for own in by_tree.values():
        children = [c for r in own.values() for c in (r.left, r.right) if c is not None]
        assert sorted([0, *children]) == sorted(own)

    def leaf(own, x, node=0):
        r = own[node]
        if r.slot is None:
            return r.tree_weight * r.prediction
        left = x[r.slot] <= r.threshold if r.left_categories is None else x[r.slot] in r.left_categories
        return leaf(own, x, r.left if left else r.right)

    lines = slot_index.transform(svm.svm_rows(spark, sf001, "regression")).select("line_id", "indexed").collect()
    lines = {r.line_id: r.indexed.toArray() for r in lines}
    scored = run.predictions.collect()
    assert scored and all(abs(sum(leaf(own, lines[r.line_id]) for own in by_tree.values()) - r.prediction) < 1e-9 for r in scored)


def test_boosted_regression_holds_on_lines_not_seen(spark, data_dir):
    scored = svm.gbt_regress_indexed(spark, f"{data_dir}/sf0.1")
    spread, error = scored.agg(F.stddev("label"), F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()
    assert error < 1.1 * spread


def test_a_saved_pipeline_does_not_load_as_another_kind(spark, sf001, tmp_folder):
    fitted = Pipeline(stages=[models.linear_regression()]).fit(svm.svm_rows(spark, sf001, "regression"))
    fitted.write().save(f"{tmp_folder}/model")
    assert PipelineModel.load(f"{tmp_folder}/model").stages[0].intercept == fitted.stages[0].intercept
    for kind in (LinearRegressionModel, KMeansModel):
        with pytest.raises(Exception, match="(?i)class|metadata"):
            kind.load(f"{tmp_folder}/model")
