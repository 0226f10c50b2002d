"""Train/test splitting and leakage checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.values import percent, total

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

TEST_SPLIT_MODULUS = 5


def assign_split(
    df: DataFrame,
    id_column: str,
    target: Column,
    test_modulus: int = TEST_SPLIT_MODULUS,
) -> DataFrame:
    """Add ``target`` and ``split_name``. The split is based on the id, so it stays stable as data grows.

    Rows whose target is neither 0 nor 1 are "unlabelled": they are scored but not used for training.
    """
    train_or_test = F.when(F.col(id_column) % test_modulus == 0, TEST).otherwise(TRAIN)
    split = F.when(F.col("target").isin(0, 1), train_or_test).otherwise(UNLABELLED)
    return df.withColumn("target", target).withColumn("split_name", split)


def filter_by_split(df: DataFrame, *split_names: str) -> DataFrame:
    return df.filter(F.col("split_name").isin(*split_names))


def count_case_leakage(examples: DataFrame, case_column: str) -> DataFrame:
    """Return a one-row summary of test rows that share a case with a training row, which inflates metrics."""
    n_test = F.col("n_test")
    is_shared = (
        F.isnotnull(case_column) & (F.col("n_train") > 0) & (F.col("n_test") > 0)
    )
    n_leaked = total(F.when(is_shared, n_test))
    return (
        examples.groupBy(case_column)
        .agg(
            *[
                F.count_if(F.col("split_name") == name).alias(f"n_{name}")
                for name in (TRAIN, TEST)
            ]
        )
        .agg(
            F.count(case_column).alias("n_cases"),
            F.count_if(is_shared).alias("n_shared_cases"),
            total(n_test).alias("n_test_reports"),
            n_leaked.alias("n_seen_in_training"),
            percent(n_leaked, total(n_test)).alias("seen_pct"),
        )
    )
