"""Model fitting helpers, reports and evaluation.

Estimators are MLlib's; this module adds fitting with merged parameter
overrides, model reports as tables, and evaluators written as plain
aggregations.  Model-sized data (coefficients, centres, tree nodes) is the
only thing that moves to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel, KMeans, KMeansModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.storage import scratch_dir


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` cached while an iterative fit passes over it many times,
    then release it.  Lost cached blocks are recomputed from lineage."""
    cached = df.persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def linear_regression(max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8,
                      **kw: Any) -> LinearRegression:
    """Elastic-net least squares (features standardised inside the fit)."""
    return LinearRegression(maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net, **kw)


def logistic_regression(max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8,
                        family: str = "auto", **kw: Any) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net,
                              family=family, **kw)


def decision_tree(label: str, features: str, max_depth: int = 5, seed: int = 1) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol=label, featuresCol=features, maxDepth=max_depth, seed=seed)


def gbt_classifier(label: str, features: str, max_iter: int = 10, seed: int = 1) -> GBTClassifier:
    return GBTClassifier(labelCol=label, featuresCol=features, maxIter=max_iter, seed=seed)


def gbt_regressor(label: str, features: str, max_iter: int = 10, seed: int = 1) -> GBTRegressor:
    return GBTRegressor(labelCol=label, featuresCol=features, maxIter=max_iter, seed=seed)


def tuned_trees(estimator: GBTRegressor, df: DataFrame, key: str, depths: Sequence[int] = (1, 2, 4),
                leaf_rows: Sequence[int] = (1, 20), folds: int = 3) -> GBTRegressionModel:
    """Fit boosted trees with the depth and smallest leaf that have the lowest
    error in cross-validation.  Rows go to folds by a hash of ``key``."""
    grid = ParamGridBuilder().addGrid(estimator.maxDepth, depths).addGrid(estimator.minInstancesPerNode, leaf_rows).build()
    error = RegressionEvaluator(labelCol=estimator.getLabelCol(), metricName="rmse")
    staged = df.withColumn("fold", F.pmod(F.xxhash64(key), F.lit(folds)).cast("int"))
    with persisted(staged) as cached:
        return CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=error, numFolds=folds,
                              foldCol="fold", parallelism=4).fit(cached).bestModel


def merge_overrides(estimator: Estimator, *maps: Mapping[str, Any]) -> dict:
    """Merge override maps in order (later values win) into a param map."""
    merged: dict = {}
    for m in maps:
        for name, value in m.items():
            merged[estimator.getParam(name)] = value
    return merged


def fit_with_overrides(estimator: Estimator, df: DataFrame, *maps: Mapping[str, Any]) -> Model:
    """Fit a copy of ``estimator`` with merged overrides; the estimator
    itself keeps its own settings."""
    return estimator.fit(df, merge_overrides(estimator, *maps))


def effective_params(spark: SparkSession, model: Model, names: Sequence[str]) -> DataFrame:
    """The values a fitted model actually used, as (param, value) text rows."""
    rows = [(n, str(model.getOrDefault(model.getParam(n)))) for n in names]
    return spark.createDataFrame(rows, "param string, value string")


def objective_history(spark: SparkSession, model: Model) -> DataFrame:
    """Iteration (0 = start) and objective value of a fitted linear model."""
    history = list(model.summary.objectiveHistory)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)],
                                 "iteration int, objective double")


def tree_nodes(spark: SparkSession, model: Model, name: str = "trees") -> DataFrame:
    """Every node of every tree in a fitted tree model, one row each.

    The model is written to a fresh folder and its node table read back, so
    the rows come straight from Spark's own model storage: tree id, node id,
    prediction, impurity, gain, children and split (feature, threshold or
    left categories)."""
    path = scratch_dir(spark, name)
    model.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "nodeData" in data.columns:
        # Ensembles store (treeID, nodeData) rows; a single tree stores nodes flat.
        nodes = data.select(F.col("treeID").cast("int").alias("tree"), "nodeData.*")
    else:
        nodes = data.select(F.lit(0).alias("tree"), "*")
    return nodes.select(
        "tree",
        F.col("id").alias("node"),
        "prediction",
        "impurity",
        "gain",
        F.col("leftChild").alias("left_child"),
        F.col("rightChild").alias("right_child"),
        F.col("split.featureIndex").alias("feature"),
        F.col("split.leftCategoriesOrThreshold").alias("threshold_or_categories"),
        F.col("split.numCategories").alias("num_categories"),
        (F.col("leftChild") < 0).alias("is_leaf"),
    )


def eval_rmse(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows used and root mean squared error (rows with NULL label skipped)."""
    used = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = (F.col(label) - F.col(prediction)).cast("double")
    return used.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def eval_accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, accuracy (share with prediction = label) and test error."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).withColumn(
        "test_error", F.lit(1.0) - F.col("accuracy"))


def majority_rate(df: DataFrame, label: str = "label") -> float:
    """Share of the most frequent label value (a baseline for accuracy)."""
    counts = df.groupBy(label).count().collect()
    total = sum(r["count"] for r in counts)
    return max(r["count"] for r in counts) / total if total else 0.0


def pipeline_fit_score(stages: Sequence, train: DataFrame, test: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the stages in order on ``train`` (persisted during the fit) and
    score ``test`` with the fitted pipeline."""
    with persisted(train) as cached:
        model = Pipeline(stages=list(stages)).fit(cached)
    return model, model.transform(test)


def kmeans(df: DataFrame, k: int = 2, seed: int = 1, max_iter: int = 20,
           features: str = "features") -> KMeansModel:
    """Euclidean k-means with parallel k-means++ initialisation."""
    with persisted(df) as cached:
        return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=features,
                      initMode="k-means||").fit(cached)


def cluster_centers(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """Fitted centres as plain numbers: (cluster, dim, value) rows."""
    rows = [(i, j, float(v)) for i, c in enumerate(model.clusterCenters()) for j, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster int, dim int, value double")


def gaussian_mixture(df: DataFrame, k: int = 3, seed: int = 1, features: str = "features") -> GaussianMixtureModel:
    """Full-covariance Gaussian mixture fitted by expectation-maximisation."""
    with persisted(df) as cached:
        return GaussianMixture(k=k, seed=seed, featuresCol=features).fit(cached)
