"""Model jobs over the passenger manifest: category indexing, a survival
decision tree, k-means and a Gaussian mixture.

Repeated passenger rows are collapsed first where a job asks for one row
per passenger.  Train/test splits hash the passenger id, so they do not
depend on partitioning and a passenger's copies fall on one side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import Imputer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import aggregates, clustering, columns, features, models, sampling
from tessera.storage import read_table, scratch_dir

SPLIT_SEED = 42
DEFAULT_PORT = "S"


def _passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passengers")


def _one_per_passenger(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["passenger_id"])


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return sampling.train_test_split(df, (0.7, 0.3), SPLIT_SEED, key="passenger_id")


def category_indexing_run(spark: SparkSession, base_dir: str):
    p = _passengers(spark, base_dir)
    indexer = features.string_indexer(["embarked"], ["embarked_index"], invalid="skip")
    model = indexer.fit(p.where(F.col("pclass") == 1))
    labels = model.labelsArray[0]
    custom = [lab + "1" for lab in labels]
    indexed = model.transform(p.select("passenger_id", "embarked"))
    indexed = features.index_to_string("embarked_index", "label").transform(indexed)
    indexed = features.index_to_string("embarked_index", "custom_label", custom).transform(indexed)
    dictionary = features.index_labels(spark, model, ["embarked"])
    return indexed.select("passenger_id", "embarked", "embarked_index", "label", "custom_label"), \
        dictionary


def category_indexing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Port index fitted on first-class passengers (frequency order), applied
    to all passengers dropping unseen ports, mapped back to labels."""
    return category_indexing_run(spark, base_dir)[0]


CATEGORY_INDEXING_SQL = """
WITH f AS (SELECT embarked, count(*) AS c FROM passengers
           WHERE pclass = 1 AND embarked IS NOT NULL GROUP BY embarked),
     idx AS (SELECT embarked, CAST(row_number() OVER (ORDER BY c DESC, embarked) - 1 AS DOUBLE) AS i
             FROM f)
SELECT p.passenger_id, p.embarked, idx.i AS embarked_index, p.embarked AS label,
       p.embarked || '1' AS custom_label
FROM passengers p JOIN idx USING (embarked)
"""


@dataclass
class TreeRun:
    predictions: DataFrame
    model: PipelineModel
    accuracy: DataFrame


def _survival_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _one_per_passenger(_passengers(spark, base_dir)).select(
        "passenger_id", F.col("survived").cast("double").alias("label"), "survived",
        F.col("age").cast("double"), F.col("sibsp").cast("double"),
        F.col("parch").cast("double"), F.col("fare").cast("double"),
        F.col("pclass").cast("double"), "sex",
        F.coalesce("embarked", F.lit(DEFAULT_PORT)).alias("embarked"),
    )


def _survival_features(unseen: str) -> list:
    """Stages that fill gaps with training means, index categories and
    assemble the vector; ``unseen`` categories are skipped or kept."""
    return [
        Imputer(inputCols=["age", "fare"], outputCols=["age_f", "fare_f"], strategy="mean"),
        features.string_indexer(["sex", "embarked"], ["sex_index", "embarked_index"], unseen),
        features.assemble_features(["age_f", "sibsp", "parch", "fare_f", "pclass"],
                                   ["sex_index", "embarked_index"]),
    ]


def titanic_decision_tree_run(spark: SparkSession, base_dir: str, max_depth: int = 5) -> TreeRun:
    train, test = _split(_survival_rows(spark, base_dir))
    stages = [*_survival_features("skip"), models.decision_tree("label", "features", max_depth)]
    with models.persisted(train) as cached:
        model = Pipeline(stages=stages).fit(cached)
    scored = model.transform(test).select(
        "passenger_id", "survived", "prediction",
        vector_to_array("probability")[1].alias("probability"),
    )
    return TreeRun(scored, model, models.eval_accuracy(scored, "survived", "prediction"))


def titanic_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival predicted for held-out passengers by a depth-5 tree fitted on
    a keyed 70% split, with training-mean imputation and category indices."""
    return titanic_decision_tree_run(spark, base_dir).predictions


def _titanic_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per passenger with means filled over all passengers, the
    default port and frequency-ordered sex and port indices."""
    p = _one_per_passenger(_passengers(spark, base_dir))
    p = columns.impute_mean(p, ["age", "fare"]).withColumn(
        "embarked", F.coalesce("embarked", F.lit(DEFAULT_PORT)))
    indexer = features.string_indexer(["sex", "embarked"], ["sex_index", "embarked_index"], "error")
    return indexer.fit(p).transform(p)


@dataclass
class KMeansRun:
    assignments: DataFrame
    centers: list
    agreement: DataFrame


def titanic_kmeans_run(spark: SparkSession, base_dir: str, k: int = 2, max_iter: int = 2000,
                       seed: int = 1) -> KMeansRun:
    p = _titanic_features(spark, base_dir)
    assembled = features.assemble_features(
        ["pclass", "age", "sibsp", "parch", "fare", "sex_index", "embarked_index"]).transform(p)
    train, test = _split(assembled)
    with models.persisted(train) as cached:
        model = KMeans(k=k, maxIter=max_iter, seed=seed).fit(cached)
    assigned = model.transform(test).select(
        "passenger_id", "survived", F.col("prediction").cast("int").alias("cluster"))
    centers = [[float(v) for v in c] for c in model.clusterCenters()]
    agreement = clustering.cluster_label_agreement(assigned, "survived", "cluster")
    return KMeansRun(assigned, centers, agreement)


def titanic_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out passengers assigned to one of two unscaled k-means clusters."""
    return titanic_kmeans_run(spark, base_dir).assignments


@dataclass
class MixtureRun:
    memberships: DataFrame
    model: GaussianMixtureModel


def titanic_gaussian_mixture_run(spark: SparkSession, base_dir: str, k: int = 3,
                                 seed: int = 1) -> MixtureRun:
    p = _one_per_passenger(_passengers(spark, base_dir))
    p = columns.impute_mean(p, ["age", "fare"])
    assembled = features.assemble_features(["age", "fare"]).transform(p)
    train, test = _split(assembled)
    with models.persisted(train) as cached:
        model = GaussianMixture(k=k, seed=seed).fit(cached)
    scored = model.transform(test).select(
        "passenger_id", F.col("prediction").cast("int").alias("cluster"),
        vector_to_array("probability").alias("probability"))
    return MixtureRun(scored, model)


def titanic_gaussian_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out passengers' component and memberships in a three-component
    mixture over age and fare."""
    return titanic_gaussian_mixture_run(spark, base_dir).memberships


def mixture_component_rows(spark: SparkSession, model: GaussianMixtureModel) -> DataFrame:
    """Weight, mean and covariance of each component as long rows."""
    rows = []
    for c, g in enumerate(model.gaussians):
        rows.append((c, "weight", None, None, float(model.weights[c])))
        rows += [(c, "mean", i, None, float(v)) for i, v in enumerate(g.mean.toArray())]
        cov = g.cov.toArray()
        rows += [(c, "cov", i, j, float(cov[i][j])) for i in range(len(cov)) for j in range(len(cov))]
    return spark.createDataFrame(rows, "component int, kind string, i int, j int, value double")


def mixture_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of the passenger mixture as (component, kind, i, j, value)."""
    return mixture_component_rows(spark, titanic_gaussian_mixture_run(spark, base_dir).model)


def top_memberships(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Each held-out passenger's ``k`` most probable components, heaviest first."""
    m = titanic_gaussian_mixture(spark, base_dir)
    return m.select("passenger_id", F.inline(aggregates.top_memberships("probability", k)))


def category_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted (column, index, label) dictionary of the first-class port index."""
    return category_indexing_run(spark, base_dir)[1]


CATEGORY_DICTIONARY_SQL = """
SELECT 'embarked' AS "column", CAST(row_number() OVER (ORDER BY count(*) DESC, embarked) - 1 AS DOUBLE) AS "index",
       embarked AS label
FROM passengers WHERE pclass = 1 AND embarked IS NOT NULL GROUP BY embarked
"""


def titanic_cluster_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per survival label and overall: held-out passengers and those whose
    k-means cluster id equals the label (raw counts, not accuracy)."""
    return titanic_kmeans_run(spark, base_dir).agreement


def passenger_top_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each held-out passenger's three most probable mixture components."""
    return top_memberships(spark, base_dir, 3)


def decision_tree_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out passengers, accuracy and test error of the survival tree."""
    return titanic_decision_tree_run(spark, base_dir).accuracy


def survival_model_comparison(spark: SparkSession, base_dir: str, folds: int = 3) -> DataFrame:
    """Four kinds of survival model, cross-validated over the same folds of the
    training passengers and scored on the held-out ones.  The one with the best
    cross-validated accuracy is chosen and saved."""
    kinds = {
        "boosted_trees": models.gbt_classifier("label", "features", 10),
        "decision_tree": models.decision_tree("label", "features", 5),
        "logistic_regression": models.logistic_regression(50, 0.01, 0.0),
        "random_forest": RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=20, seed=1),
    }
    accuracy = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
    # Every distinct probability is a threshold, so ties count half.
    area = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability", numBins=0)
    fold = F.pmod(F.xxhash64("passenger_id"), F.lit(folds)).cast("int")
    train, test = _split(_survival_rows(spark, base_dir).where("label IS NOT NULL").withColumn("fold", fold))
    rows, fitted = [], {}
    with models.persisted(train) as seen, models.persisted(test) as held_out:
        n_test = held_out.count()
        for name, classifier in kinds.items():
            stages = Pipeline(stages=[*_survival_features("keep"), classifier])
            run = CrossValidator(estimator=stages, estimatorParamMaps=[{}], evaluator=accuracy, numFolds=folds, foldCol="fold").fit(seen)
            fitted[name] = run.bestModel
            scored = run.bestModel.transform(held_out)
            rows.append((name, float(run.avgMetrics[0]), n_test, float(accuracy.evaluate(scored)), float(area.evaluate(scored))))
    chosen = min(rows, key=lambda row: (-row[1], row[0]))[0]
    fitted[chosen].write().save(scratch_dir(spark, "survival-model"))
    return spark.createDataFrame([(*row, row[0] == chosen) for row in rows],
                                 "model string, cv_accuracy double, n_test long, accuracy double, auc double, chosen boolean")
