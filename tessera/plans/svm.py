"""Jobs over LIBSVM and dense point lines: parsing, boosted trees,
regressions, k-means and Gaussian mixtures, and model round trips.

Splits are keyed on ``line_id`` through a hash, so they do not depend on
partitioning.  Reports that a job must also produce (accuracy, error,
coefficients, tree dumps) come from the ``*_run`` functions, which return
the fitted models alongside the result tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clustering, features, mixtures, models, sampling, text
from tessera.sources import vectors
from tessera.storage import read_table, scratch_dir

SPLIT_SEED = 42
# Bound the model-round-trip job asserts on the training error.
ROUNDTRIP_RMSE_BOUND = 11.0


def _lines(spark: SparkSession, base_dir: str, dataset: str) -> DataFrame:
    return read_table(spark, base_dir, "svm_lines").where(F.col("dataset") == dataset)


def svm_rows(spark: SparkSession, base_dir: str, dataset: str) -> DataFrame:
    """``line_id, label, features`` (sparse) of one dataset."""
    return vectors.libsvm_vectors(_lines(spark, base_dir, dataset), "line", keep=["line_id"])


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return sampling.train_test_split(df, (0.7, 0.3), SPLIT_SEED, key="line_id")


def libsvm_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label, 0-based indices, values and per-dataset width of every line."""
    lines = read_table(spark, base_dir, "svm_lines")
    parsed = vectors.parse_libsvm(lines, "line", keep=["line_id", "dataset"])
    return vectors.with_width(parsed, ["dataset"]).select(
        "line_id", "dataset", "label", "indices", "values", "width")


LIBSVM_PARSE_SQL = """
WITH p AS (SELECT line_id, dataset, regexp_split_to_array(trim(line), '\\s+') AS parts FROM svm_lines),
     q AS (SELECT line_id, dataset, CAST(parts[1] AS DOUBLE) AS label,
                  list_transform(parts[2:], lambda x: CAST(split_part(x, ':', 1) AS INTEGER) - 1) AS indices,
                  list_transform(parts[2:], lambda x: CAST(split_part(x, ':', 2) AS DOUBLE)) AS "values"
           FROM p)
SELECT line_id, dataset, label, indices, "values",
       CAST(max(list_max(indices) + 1) OVER (PARTITION BY dataset) AS INTEGER) AS width
FROM q
"""


def dense_vector_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dense point line as an array of doubles."""
    g = read_table(spark, base_dir, "gmm_lines")
    return g.select("line_id", vectors.parse_dense_line("line").alias("features"))


DENSE_VECTOR_PARSE_SQL = """
SELECT line_id, list_transform(string_split(trim(line), ' '), lambda x: CAST(x AS DOUBLE)) AS features
FROM gmm_lines
"""


@dataclass
class ClassifierRun:
    predictions: DataFrame
    model: PipelineModel
    accuracy: DataFrame


def gbt_classify_indexed_run(spark: SparkSession, base_dir: str, max_iter: int = 10,
                             max_categories: int = 4) -> ClassifierRun:
    rows = svm_rows(spark, base_dir, "binary")
    with models.persisted(rows) as cached:
        label_index = features.string_indexer(["label"], ["label_index"]).fit(cached)
        slot_index = features.vector_indexer("features", "indexed", max_categories).fit(cached)
        train, test = _split(cached)
        stages = [
            label_index, slot_index,
            models.gbt_classifier("label_index", "indexed", max_iter),
            features.index_to_string("prediction", "predicted_text", label_index.labelsArray[0]),
        ]
        model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).select(
        "line_id", "label", "prediction",
        F.col("predicted_text").cast("double").alias("predicted_label"),
    )
    accuracy = models.eval_accuracy(scored, "label", "predicted_label")
    return ClassifierRun(scored, model, accuracy)


def gbt_classify_indexed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees on indexed labels and slots; held-out predictions as
    label indices and mapped back to labels."""
    return gbt_classify_indexed_run(spark, base_dir).predictions


def tree_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every split and leaf of the indexed boosted-tree classifier."""
    run = gbt_classify_indexed_run(spark, base_dir)
    return models.tree_nodes(spark, run.model.stages[2], "gbt_trees")


@dataclass
class RegressionRun:
    predictions: DataFrame
    model: PipelineModel
    rmse: DataFrame


def gbt_regress_indexed_run(spark: SparkSession, base_dir: str, max_iter: int = 10,
                            max_categories: int = 4) -> RegressionRun:
    rows = svm_rows(spark, base_dir, "regression")
    with models.persisted(rows) as cached:
        slot_index = features.vector_indexer("features", "indexed", max_categories).fit(cached)
        train, test = _split(cached)
        trees = models.tuned_trees(models.gbt_regressor("label", "indexed", max_iter), slot_index.transform(train), "line_id")
    model = PipelineModel([slot_index, trees])
    scored = model.transform(test).select("line_id", "label", "prediction")
    return RegressionRun(scored, model, models.eval_rmse(scored))


def gbt_regress_indexed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted regression trees with categorical-slot indexing, their depth and
    leaves chosen on the training lines; held-out predictions."""
    return gbt_regress_indexed_run(spark, base_dir).predictions


def gbt_classify_raw_run(spark: SparkSession, base_dir: str, max_iter: int = 10) -> ClassifierRun:
    rows = svm_rows(spark, base_dir, "binary")
    train, test = _split(rows)
    with models.persisted(train) as cached:
        model = Pipeline(stages=[models.gbt_classifier("label", "features", max_iter)]).fit(cached)
    scored = model.transform(test).select("line_id", "label", "prediction")
    return ClassifierRun(scored, model, models.eval_accuracy(scored))


def gbt_classify_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees on raw 0/1 labels and raw features; held-out predictions."""
    return gbt_classify_raw_run(spark, base_dir).predictions


def _fit_linear(spark: SparkSession, base_dir: str):
    rows = svm_rows(spark, base_dir, "regression")
    with models.persisted(rows) as cached:
        return rows, models.linear_regression(10, 0.3, 0.8).fit(cached)


def linear_regression_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net coefficients: one row per term (intercept, x1..xN)."""
    _, model = _fit_linear(spark, base_dir)
    coefs = [("intercept", float(model.intercept))] + [
        (f"x{i + 1}", float(v)) for i, v in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(coefs, "term string, coefficient double")


def linear_regression_summary(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training residuals per row, and RMSE, R-squared and iteration count."""
    rows, model = _fit_linear(spark, base_dir)
    s = model.summary
    residuals = model.transform(rows).select(
        "line_id", (F.col("label") - F.col("prediction")).alias("residual"))
    figures = spark.createDataFrame(
        [(float(s.rootMeanSquaredError), float(s.r2), int(s.totalIterations))],
        "rmse double, r2 double, iterations int")
    return residuals, figures


def training_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objective value per iteration of the elastic-net linear fit."""
    _, model = _fit_linear(spark, base_dir)
    return models.objective_history(spark, model)


def logistic_regression_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binomial and multinomial elastic-net logistic regression: non-zero
    coefficients per class and slot, and intercepts."""
    rows = svm_rows(spark, base_dir, "binary")
    out = []
    with models.persisted(rows) as cached:
        binomial = models.logistic_regression(10, 0.3, 0.8, family="binomial").fit(cached)
        multinomial = models.logistic_regression(10, 0.3, 0.8, family="multinomial").fit(cached)
    out.append(("binomial", 1, None, float(binomial.intercept)))
    out += [("binomial", 1, i, float(v)) for i, v in enumerate(binomial.coefficients.toArray()) if v != 0]
    matrix = multinomial.coefficientMatrix.toArray()
    for k, intercept in enumerate(multinomial.interceptVector.toArray()):
        out.append(("multinomial", k, None, float(intercept)))
        out += [("multinomial", k, i, float(v)) for i, v in enumerate(matrix[k]) if v != 0]
    return spark.createDataFrame(out, "family string, class_index int, slot int, value double")


def logistic_training_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objective value per iteration of the binomial elastic-net logistic fit."""
    with models.persisted(svm_rows(spark, base_dir, "binary")) as cached:
        model = models.logistic_regression(10, 0.3, 0.8, family="binomial").fit(cached)
        return models.objective_history(spark, model)


def regression_tree_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every node of the boosted regression trees, with each tree's weight."""
    return weighted_nodes(spark, gbt_regress_indexed_run(spark, base_dir).model.stages[1])


def weighted_nodes(spark: SparkSession, trees: GBTRegressionModel) -> DataFrame:
    """The nodes of boosted trees, such that predictions can be worked out: go
    left at a slot's threshold or below it, or in one of its left categories,
    and sum the weighted leaves."""
    weights = spark.createDataFrame([(i, float(w)) for i, w in enumerate(trees.treeWeights)], "tree int, tree_weight double")
    inner, categorical = ~F.col("is_leaf"), F.col("num_categories") > 0
    return models.tree_nodes(spark, trees, "regression-trees").join(weights, "tree").select(
        "tree", "tree_weight", "node", F.when(inner, F.col("left_child")).alias("left"),
        F.when(inner, F.col("right_child")).alias("right"), F.when(inner, F.col("feature")).alias("slot"),
        F.when(inner & ~categorical, F.col("threshold_or_categories")[0]).alias("threshold"),
        F.when(inner & categorical, F.col("threshold_or_categories")).alias("left_categories"), "prediction")


# Override maps applied in order at fit time; later values win.
SCORING_OVERRIDES = [
    {"maxIter": 20}, {"maxIter": 30}, {"regParam": 0.1}, {"threshold": 0.55},
    {"probabilityCol": "myProbability"},
]


def _override_fit(spark: SparkSession, base_dir: str):
    rows = svm_rows(spark, base_dir, "binary")
    base = models.logistic_regression(10, 0.01, 0.0)
    with models.persisted(rows) as cached:
        model = models.fit_with_overrides(base, cached, *SCORING_OVERRIDES)
    if base.getMaxIter() != 10 or base.getRegParam() != 0.01:
        raise AssertionError("fitting with overrides changed the base estimator")
    return rows, model


def param_override_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression fitted with merged overrides; every line scored
    with the renamed probability column and raised threshold."""
    rows, model = _override_fit(spark, base_dir)
    return model.transform(rows).select(
        "line_id", "label", vector_to_array("myProbability").alias("myProbability"), "prediction")


def scoring_effective_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parameters the override-fitted model actually used."""
    _, model = _override_fit(spark, base_dir)
    return models.effective_params(
        spark, model, ["maxIter", "regParam", "threshold", "probabilityCol"])


def kmeans_svm_run(spark: SparkSession, base_dir: str, k: int = 2, seed: int = 1, max_iter: int = 20):
    rows = svm_rows(spark, base_dir, "binary")
    centers = [[float(v) for v in c] for c in models.kmeans(rows, k, seed, max_iter).clusterCenters()]
    slots, values = text.sparse_entries("features")
    assigned = clustering.assign_sparse(rows.select("line_id", slots.alias("indices"), values.alias("values")), "indices", "values", centers)
    cost = assigned.agg(F.sum("d2").alias("cost"))
    return centers, cost, clustering.cluster_sizes(assigned), assigned


def kmeans_svm_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 2-means centres of the binary vectors as (cluster, slot, value)."""
    centers, _, _, _ = kmeans_svm_run(spark, base_dir)
    rows = [(i, j, v) for i, c in enumerate(centers) for j, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster int, slot int, value double")


def _wide_mixture(spark: SparkSession, base_dir: str, k: int, seed: int) -> tuple[DataFrame, mixtures.Mixture]:
    """The binary vectors in sparse form, and a mixture fitted on them that
    starts from k-means centres."""
    wide = svm_rows(spark, base_dir, "binary")
    slots, values = text.sparse_entries("features")
    rows = wide.select("line_id", slots.cast("array<int>").alias("indices"), values.alias("values"))
    starts = np.array(models.kmeans(wide, k, seed).clusterCenters())
    with models.persisted(rows) as cached:
        return rows, mixtures.fit_wide_mixture(cached, starts.shape[1], starts)


def gmm_wide_vectors(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Three-component Gaussian mixture on the wide binary vectors; each
    line's component and memberships."""
    rows, mixture = _wide_mixture(spark, base_dir, k, seed)
    return mixtures.score_wide_mixture(rows, mixture, ["line_id"])


def gmm_wide_weights(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Component weights of the three-component mixture on the wide vectors."""
    _, mixture = _wide_mixture(spark, base_dir, k, seed)
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(mixture.weights)],
                                 "component int, weight double")


def _mixture_rows(model: GaussianMixtureModel) -> list[tuple]:
    out = []
    for i, g in enumerate(model.gaussians):
        cov = g.cov.toArray()
        out.append((i, float(model.weights[i]), [float(v) for v in g.mean.toArray()],
                    [float(v) for row in cov for v in row]))
    return out


def gmm_dense_roundtrip(spark: SparkSession, base_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Two-component mixture on the dense points, saved and reloaded; each
    component's weight, mean and row-major covariance from the reloaded model."""
    g = read_table(spark, base_dir, "gmm_lines")
    points = g.select("line_id", array_to_vector(vectors.parse_dense_line("line")).alias("features"))
    with models.persisted(points) as cached:
        model = GaussianMixture(k=k, seed=seed).fit(cached)
    path = scratch_dir(spark, "gmm_model")
    model.write().save(path)
    restored = GaussianMixtureModel.load(path)
    if _mixture_rows(restored) != _mixture_rows(model):
        raise AssertionError("reloaded mixture differs from the fitted one")
    return spark.createDataFrame(
        _mixture_rows(restored),
        "component int, weight double, mean array<double>, covariance array<double>")


def model_roundtrip_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """A one-stage linear pipeline, written, restored and used to score the
    training rows; predictions must equal the original's and RMSE stay
    below the bound."""
    rows = svm_rows(spark, base_dir, "regression")
    with models.persisted(rows) as cached:
        fitted = Pipeline(stages=[models.linear_regression(10, 0.3, 0.8)]).fit(cached)
    path = scratch_dir(spark, "linear_pipeline")
    fitted.write().save(path)
    restored = PipelineModel.load(path)
    scored = restored.transform(rows).select("line_id", "label", "prediction")
    before = fitted.transform(rows).select("line_id", F.col("prediction").alias("p0"))
    check = scored.join(before, "line_id").agg(
        F.count_if(F.col("prediction") != F.col("p0")).alias("diff"),
        F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("rmse"),
    ).first()
    if check["diff"]:
        raise AssertionError(f"{check['diff']} predictions changed after the round trip")
    if check["rmse"] is not None and check["rmse"] >= ROUNDTRIP_RMSE_BOUND:
        raise AssertionError(f"training RMSE {check['rmse']} is not below {ROUNDTRIP_RMSE_BOUND}")
    return scored


def vector_slot_indexing(spark: SparkSession, base_dir: str, max_categories: int = 10) -> DataFrame:
    """Categorical slots (at most 10 distinct values) of the binary vectors
    and each one's value-to-category map."""
    parsed = vectors.parse_libsvm(_lines(spark, base_dir, "binary"), "line")
    width = parsed.agg(F.max(F.array_max("indices") + 1)).first()[0] or 0
    return features.categorical_slots(parsed, int(width), max_categories)


def regression_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training residual (label - prediction) of every regression line under
    the elastic-net fit."""
    return linear_regression_summary(spark, base_dir)[0]


def gbt_indexed_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out rows, accuracy and test error of the indexed boosted-tree
    classifier."""
    return gbt_classify_indexed_run(spark, base_dir).accuracy


def gbt_regress_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out rows and root mean squared error of the boosted regression trees."""
    return gbt_regress_indexed_run(spark, base_dir).rmse


def regression_fit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training RMSE, R-squared and iteration count of the elastic-net fit."""
    return linear_regression_summary(spark, base_dir)[1]


def kmeans_svm_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost (sum of squared distances to the nearer centre) and rows per
    cluster of the seeded 2-means fit on the binary vectors."""
    _, cost, sizes, _ = kmeans_svm_run(spark, base_dir)
    total = cost.first()["cost"]
    return sizes.select(F.col("cluster").cast("int"), F.col("n"), F.lit(total).alias("cost"))


def vector_slot_recoding(spark: SparkSession, base_dir: str, max_categories: int = 10) -> DataFrame:
    """The binary vectors with every categorical slot's value replaced by its
    category number, as tree models take them: slots and values that are not 0."""
    rows = svm_rows(spark, base_dir, "binary")
    with models.persisted(rows) as cached:
        indexer = features.vector_indexer("features", "indexed", max_categories).fit(cached)
    slots, values = text.sparse_entries("indexed")
    return indexer.transform(rows).select("line_id", "label", slots.cast("array<int>").alias("indices"), values.alias("values"))


VECTOR_SLOT_RECODING_SQL = f"""
WITH q AS (SELECT line_id, label, indices, "values" FROM ({LIBSVM_PARSE_SQL}) WHERE dataset = 'binary'),
     e AS (SELECT line_id, unnest(indices) AS i, unnest("values") AS v FROM q),
     seen AS (SELECT i, v FROM e UNION
              SELECT i, 0.0 FROM e GROUP BY i HAVING count(*) < (SELECT count(*) FROM q)),
     c AS (SELECT i, v, row_number() OVER (PARTITION BY i ORDER BY v <> 0, v) - 1 AS category,
                  count(*) OVER (PARTITION BY i) AS n FROM seen),
     r AS (SELECT line_id, i, CASE WHEN n <= 10 THEN category ELSE v END AS v FROM e JOIN c USING (i, v))
SELECT q.line_id, q.label, coalesce(list(r.i ORDER BY r.i) FILTER (WHERE r.v <> 0), []) AS indices,
       coalesce(list(CAST(r.v AS DOUBLE) ORDER BY r.i) FILTER (WHERE r.v <> 0), []) AS "values"
FROM q LEFT JOIN r USING (line_id) GROUP BY q.line_id, q.label
"""
