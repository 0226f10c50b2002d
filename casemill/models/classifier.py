"""Binary classifiers bundled with their preprocessing pipeline and alert threshold."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.concurrency import run_concurrently
from casemill.models.evaluation import (
    DEFAULT_GOALS,
    AlertGoals,
    precision_recall_curve,
    find_recall_threshold,
)
from casemill.models.preprocessing import WEIGHT_COLUMN, ModelInputs, fit_preprocessing
from casemill.workspace import new_temp_path, scratch

SEED = 42


@dataclass(frozen=True)
class ClassifierSpec:
    """A named classifier type with its hyperparameters."""

    name: str
    estimator: Callable[..., Estimator]


LOGISTIC_REGRESSION = ClassifierSpec(
    "logistic regression on one-hot codes",
    partial(LogisticRegression, regParam=0.005, maxIter=50, tol=1e-4),
)
RANDOM_FOREST = ClassifierSpec(
    "random forest of 24 trees, depth 7",
    partial(
        RandomForestClassifier,
        numTrees=24,
        maxDepth=7,
        minInstancesPerNode=10,
        seed=SEED,
    ),
)
DECISION_TREE = ClassifierSpec(
    "decision tree, depth 6",
    partial(DecisionTreeClassifier, maxDepth=6, minInstancesPerNode=20, seed=SEED),
)


@dataclass(frozen=True)
class RiskModel:
    """A fitted pipeline that maps dataset columns to a probability, with an optional alert threshold."""

    pipeline: PipelineModel
    threshold: float | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and, if the model has a threshold, ``threshold`` and the 0/1 ``predicted`` column."""
        transformed_df = self.pipeline.transform(df)
        score = (
            F.col("_rate")
            if "_rate" in transformed_df.columns
            else vector_to_array(F.col("_probability"))[1]
        )
        scored_df = transformed_df.select(*df.columns, score.alias("score"))
        if self.threshold is None:
            return scored_df
        predicted = (F.col("score") >= self.threshold).cast("int")
        return scored_df.withColumns(
            {"threshold": F.lit(self.threshold), "predicted": predicted}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().session(spark).save(f"{path}/pipeline")
        threshold = F.lit(self.threshold).cast("double").alias("threshold")
        spark.range(1, numPartitions=1).select(threshold).write.parquet(
            f"{path}/threshold"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        threshold = (
            spark.read.schema("threshold double")
            .parquet(f"{path}/threshold")
            .first()[0]
        )
        return cls(
            PipelineModel.read().session(spark).load(f"{path}/pipeline"), threshold
        )


def _drop_training_summary(model: Model, spark: SparkSession) -> Model:
    """Drop a model's training summary by saving and reloading the model.

    The summary references the SparkSession, which makes the model non-serializable in any session
    that has used an ``Observation``.
    """
    if not getattr(model, "hasSummary", False):
        return model
    with scratch(spark):
        path = new_temp_path(spark, "model")
        model.write().session(spark).save(path)
        return type(model).read().session(spark).load(path)


def fit_classifiers(
    examples_df: DataFrame, inputs: ModelInputs, specs: Sequence[ClassifierSpec]
) -> list[RiskModel]:
    """Fit shared preprocessing and one classifier per spec on the output of ``deduplicate_with_weights``.

    If either class is absent, the returned models predict a constant score.
    """
    min_label, max_label = examples_df.agg(F.min("target"), F.max("target")).first()
    if min_label == max_label:
        constant_scorer = SQLTransformer(
            statement=f"SELECT *, {max_label or 0}D AS _rate FROM __THIS__"
        )
        return [RiskModel(PipelineModel([constant_scorer]))] * len(specs)
    preprocessing = fit_preprocessing(examples_df, inputs)
    features_df = preprocessing.transform(examples_df)

    def fit(spec: ClassifierSpec) -> RiskModel:
        estimator = spec.estimator(
            featuresCol="_features",
            labelCol="target",
            weightCol=WEIGHT_COLUMN,
            probabilityCol="_probability",
            rawPredictionCol="_margin",
            predictionCol="_prediction",
        )
        model = _drop_training_summary(
            estimator.fit(features_df), examples_df.sparkSession
        )
        return RiskModel(PipelineModel([*preprocessing.stages, model]))

    return run_concurrently(
        examples_df.sparkSession, [partial(fit, spec) for spec in specs]
    )


def fit_classifier(
    examples_df: DataFrame,
    inputs: ModelInputs,
    spec: ClassifierSpec = LOGISTIC_REGRESSION,
) -> RiskModel:
    return fit_classifiers(examples_df, inputs, [spec])[0]


def with_recall_threshold(
    model: RiskModel, examples_df: DataFrame, goals: AlertGoals = DEFAULT_GOALS
) -> RiskModel:
    """Return the model with the highest threshold that meets the recall goal on ``deduplicate_with_weights`` output."""
    threshold = find_recall_threshold(
        precision_recall_curve(model.score(examples_df), weight=WEIGHT_COLUMN), goals
    )
    return replace(model, threshold=1.0 if threshold is None else threshold)


def with_best_f1_threshold(model: RiskModel, examples_df: DataFrame) -> RiskModel:
    """Return the model with the threshold that maximizes F1 on ``deduplicate_with_weights`` output."""
    curve_df = precision_recall_curve(model.score(examples_df), weight=WEIGHT_COLUMN)
    return replace(
        model,
        threshold=curve_df.agg(
            F.max_by("threshold", F.struct("f1", "threshold"))
        ).first()[0],
    )
