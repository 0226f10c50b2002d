"""Exact quantiles from value counts.

Spark's ``percentile`` holds all distinct values of a group in the memory of a single task. Here
they stay distributed: cumulative counts give each value's positions in the sorted column, and a
quantile is interpolated from the one or two values at its position.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.operators.ordering import running_sums


def with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the cumulative counts and totals used below to ``(*by, value, n)`` counts of distinct non-null values."""
    n = F.col("n")
    return running_sums(
        counts,
        ["value"],
        {"n_up_to": n},
        {"n_total": n, "value_total": n * F.col("value")},
        by,
    )


@cache
def quantile(share: float) -> Column:
    """Return an aggregate for the value at sorted position ``share * (n - 1)``, linearly interpolated."""
    position = (F.col("n_total") - 1) * share
    lower, upper = (
        F.min(F.when(F.col("n_up_to") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def mean() -> Column:
    """Return an aggregate for the mean."""
    return F.max(F.col("value_total") / F.col("n_total"))


def sample_std() -> Column:
    """Return an aggregate for the sample standard deviation, using deviations from the precomputed mean."""
    deviation = F.col("value") - F.col("value_total") / F.col("n_total")
    sum_of_squares = F.when(F.count("*") == 1, 0.0).otherwise(
        F.sum(F.col("n") * deviation * deviation)
    )
    return F.sqrt(F.try_divide(sum_of_squares, F.sum("n") - 1))
