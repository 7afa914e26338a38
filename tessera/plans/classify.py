"""Text classification over the labelled snippets: lower-case whitespace
tokens, hashed term counts and logistic regression, with the fitted model
and the unfitted stages written to storage and read back."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models, text
from tessera.storage import read_table, scratch_dir

#: How far apart two fits on the same rows may put a probability.
ROUNDING = 1e-6


def text_classifier_pipeline(num_features: int = 1000, max_iter: int = 10, reg: float = 0.001) -> Pipeline:
    """Tokenise (lower case, split at whitespace), hash into ``num_features``
    term-count buckets, fit logistic regression."""
    return Pipeline(stages=[
        text.whitespace_tokenizer("text", "tokens"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        LogisticRegression(maxIter=max_iter, regParam=reg, featuresCol="tf", labelCol="label"),
    ])


def _score(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return model.transform(rows).select(
        *keep, vector_to_array("probability")[1].alias("probability"), "prediction")


def _snippets(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    s = read_table(spark, base_dir, "snippets").select("snippet_id", "text", "label")
    return s, s.where(F.col("label").isNotNull()), s.where(F.col("label").isNull())


def _count_differences(rows: DataFrame, a: PipelineModel, b: PipelineModel, within: float = 0.0) -> int:
    """How many rows two fitted models score differently: probabilities more than
    ``within`` apart, or other predictions unless the probability is that close to
    one half.  Each row gets both scores, so ids may repeat or be NULL."""
    first = _score(a, rows, ("text",)).withColumnsRenamed({"probability": "first", "prediction": "first_prediction"})
    near = F.abs(F.col("probability") - F.col("first")) <= within
    even = F.abs(F.col("probability") - 0.5) <= within
    same = (F.col("probability").eqNullSafe(F.col("first")) | F.coalesce(near, F.lit(False))) & (
        F.col("prediction").eqNullSafe(F.col("first_prediction")) | F.coalesce(even, F.lit(False)))
    return _score(b, first, ("first", "first_prediction")).where(~same).count()


def _settings(pipeline: Pipeline) -> list[tuple]:
    """Kind and parameter values of each stage."""
    return [(type(stage), {param.name: value for param, value in stage.extractParamMap().items()})
            for stage in pipeline.getStages()]


def snippet_text_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on labelled snippets, save and reload the fitted model, and score
    the unlabelled ones: probability of label 1.0 and prediction."""
    return snippet_classifier_run(spark, base_dir)[1]


def snippet_classifier_run(spark: SparkSession, base_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The reloaded fitted classifier and its scores for the unlabelled snippets."""
    _, train, unlabelled = _snippets(spark, base_dir)
    pipeline = text_classifier_pipeline()
    pipeline.write().save(scratch_dir(spark, "snippet_stages"))
    with models.persisted(train) as cached:
        fitted = pipeline.fit(cached)
    path = scratch_dir(spark, "snippet_model")
    fitted.write().save(path)
    restored = PipelineModel.load(path)
    scored = _score(restored, unlabelled, ("snippet_id", "text"))
    if _count_differences(unlabelled, restored, fitted):
        raise AssertionError("the reloaded model scores differently from the fitted one")
    return restored, scored


def unfitted_stages_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the unfitted stages, reload and fit them on labelled snippets,
    score every snippet; the result must equal fitting the original stages.

    The stages' settings must be exactly equal.  Two fits may differ by rounding,
    since a cluster adds up partial sums in the order in which tasks end."""
    everything, train, _ = _snippets(spark, base_dir)
    pipeline = text_classifier_pipeline()
    path = scratch_dir(spark, "snippet_unfitted_stages")
    pipeline.write().save(path)
    reloaded = Pipeline.load(path)
    if _settings(reloaded) != _settings(pipeline):
        raise AssertionError("the reloaded stages have other settings than the saved ones")
    with models.persisted(train) as cached:
        from_saved = reloaded.fit(cached)
        original = pipeline.fit(cached)
    if _count_differences(everything, from_saved, original, within=ROUNDING):
        raise AssertionError("stages fitted after a round trip score differently")
    return _score(from_saved, everything, ("snippet_id",)).select("snippet_id", "prediction", "probability")
