"""Pipeline stages, fitted on training data, that turn dataset columns into a feature vector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.concurrency import run_concurrently
from casemill.operators import profile, quantiles
from casemill.workspace import materialize

WEIGHT_COLUMN = "_weight"

# Values are clipped at this many interquartile ranges below Q1 and above Q3.
OUTLIER_IQR_MULTIPLIER = 3


@dataclass(frozen=True)
class ModelInputs:
    """A model's numeric (``quantities``) and categorical (``codes``) input columns."""

    quantities: tuple[str, ...]
    codes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.quantities, *self.codes)


def deduplicate_with_weights(train_df: DataFrame, inputs: ModelInputs) -> DataFrame:
    """Deduplicate the training rows, weighting each by its number of occurrences.

    This is the only scan of the input: preprocessing, classifier and threshold are all fitted on the result.
    """
    return materialize(
        profile.group_identical_rows(train_df, inputs.columns, by=["target"]).agg(
            F.count("*").alias(WEIGHT_COLUMN)
        )
    )


def _category_to_string_sql(name: str, data_type: str) -> str:
    """Return SQL that converts a category to a string. Numbers are cast to double first, so 6 and 6.0 match."""
    string_expr = (
        name
        if data_type == "string"
        else f"CAST(nanvl(CAST({name} AS DOUBLE), NULL) + 0.0D AS STRING)"
    )
    # The '=' prefix avoids empty strings, which are invalid indicator names, and collisions with the missing category.
    return f"coalesce('=' || {string_expr}, '{profile.MISSING_CATEGORY}')"


def _fit_numeric_features(
    examples_df: DataFrame, columns: tuple[str, ...]
) -> list[str]:
    """Return SQL for each numeric column's median-imputed, clipped value and its missing-value indicator."""
    distribution_df = profile.compute_numeric_distribution(
        examples_df, columns, WEIGHT_COLUMN
    )
    quartiles_df = distribution_df.groupBy("column_name").agg(
        F.array(*map(quantiles.quantile, (0.25, 0.5, 0.75)))
    )
    quartiles = dict(quartiles_df.collect())
    expressions = []
    for name in columns:
        q1, median, q3 = quartiles.get(name, (0, 0, 0))
        clip_margin = OUTLIER_IQR_MULTIPLIER * max(q3 - q1, 1)
        value = f"nanvl(CAST({name} AS DOUBLE), NULL)"
        expressions += [
            f"least(greatest(coalesce({value}, {median}D), {q1 - clip_margin}D), {q3 + clip_margin}D) AS _value_{name}",
            f"CAST({value} IS NULL AS DOUBLE) AS _missing_{name}",
        ]
    return expressions


def fit_preprocessing(examples_df: DataFrame, inputs: ModelInputs) -> PipelineModel:
    """Fit a pipeline that imputes missing values, clips outliers, one-hot encodes categories and adds ``_features``.

    Each category gets its own indicator, and categories not seen in training share an extra one.
    """
    spark = examples_df.sparkSession
    dtypes = dict(examples_df.dtypes)
    string_cols, index_cols, one_hot_cols = (
        [f"_{step}_{name}" for name in inputs.codes]
        for step in ("text", "slot", "one_hot")
    )
    string_exprs = [
        f"{_category_to_string_sql(name, dtypes[name])} AS {alias}"
        for name, alias in zip(inputs.codes, string_cols)
    ]
    categories_df = examples_df.selectExpr(*string_exprs)
    indexer = StringIndexer(
        inputCols=string_cols,
        outputCols=index_cols,
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    numeric_exprs, indexer = run_concurrently(
        spark,
        [
            lambda: _fit_numeric_features(examples_df, inputs.quantities),
            lambda: indexer.fit(categories_df),
        ],
    )
    numeric_cols = [
        f"_{prefix}_{name}"
        for name in inputs.quantities
        for prefix in ("value", "missing")
    ]
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {', '.join([*numeric_exprs, *string_exprs])} FROM __THIS__"
            ),
            indexer,
            OneHotEncoder(
                inputCols=index_cols, outputCols=one_hot_cols, dropLast=False
            ).fit(indexer.transform(categories_df)),
            VectorAssembler(
                inputCols=numeric_cols + one_hot_cols, outputCol="_features"
            ),
        ]
    )
