"""Baseline for comparing trained models: a lookup table of observed positive rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.values import named, nan_as_null
from casemill.operators.joins import LookupTable
from casemill.schemas import WARNING_FLAG

RISK_GROUP_COLUMNS = (
    "reporter_qualification",
    "worst_reaction_outcome",
    WARNING_FLAG,
    "is_concomitant_present",
)


class GroupRateBaseline:
    """Predicts each group's positive rate in the training data. Missing values form their own category."""

    def __init__(
        self, train_df: DataFrame, group_columns: Sequence[str] = RISK_GROUP_COLUMNS
    ):
        self._types = {name: train_df.schema[name].dataType for name in group_columns}
        keys = self._group_keys(train_df)
        counts_df = train_df.groupBy(*named(keys)).agg(
            F.count("*").alias("_rows"), F.sum("target").alias("_positives")
        )
        self._counts = LookupTable(counts_df, list(keys))
        self.overall_rate: float | None = self._counts.entries.agg(
            F.sum("_positives") / F.sum("_rows")
        ).first()[0]

    def _group_keys(self, df: DataFrame) -> dict[str, Column]:
        values = nan_as_null(df, self._types)
        return {
            f"_group_{name}": value.cast(self._types[name])
            for name, value in values.items()
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``: the positive rate of the row's group, or the overall rate for an unseen group."""
        score = F.coalesce(
            F.col("_positives") / F.col("_rows"), F.lit(self.overall_rate)
        )
        return self._counts.attach(df.withColumns(self._group_keys(df))).select(
            *df.columns, score.alias("score")
        )
